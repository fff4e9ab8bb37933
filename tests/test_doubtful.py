"""Dogs are held while their shelter's pages are incomplete, as in a replay pull by pull."""

from __future__ import annotations

import datetime as dt
import os
from collections import defaultdict

import pytest

from shelterflow.operators import doubtful
from shelterflow.operators import collapse, reshape
from shelterflow.plans import publishing
from shelterflow.plans.context import Listings
from tests.builders import (PULL_1, animal, animal_pages, org, organization_pages,
                            page)
from tests.conftest import data_root


def incomplete(pages, directory):
    """(pull, organization) of listings with a failed page, a gap or no page."""
    found, numbers, names = set(), defaultdict(set), {(p.snapshot_at, p.file_name) for p in pages
                                                     if not p.error and p.animals is not None}
    for p in pages:
        key = (p.snapshot_at, p.request.organization)
        numbers[key]
        if p.error or p.animals is None:
            if (p.snapshot_at, p.file_name.replace(".json", "_retry1.json")) not in names:
                found.add(key)
    pulls = {p.snapshot_at for p in pages}
    for p in directory:
        for o in (p.organizations or []) if not p.error else []:
            if p.snapshot_at in pulls and o.id and (p.snapshot_at, o.id) not in numbers:
                found.add((p.snapshot_at, o.id))
    return found


def replay(pages, doubt):
    """What publishing pull by pull holds, and the ids active at the end."""
    shown = defaultdict(lambda: defaultdict(set))
    for p in pages:
        for a in (p.animals or []) if not p.error else []:
            if a.id is not None:
                shown[p.snapshot_at][a.id].add(p.request.organization)
    pulls, seen, active, held = sorted({p.snapshot_at for p in pages}), {}, set(), set()
    for k in pulls:
        seen |= dict.fromkeys(shown[k], k)
        active |= set(shown[k])
        cutoff = dt.datetime.combine(k.date(), dt.time()) - dt.timedelta(days=1)
        for dog in [d for d in active if seen[d] < cutoff]:
            if any((k, o) in doubt for o in shown[seen[dog]][dog]):
                again = min((x for x in pulls if x > k and dog in shown[x]), default=None)
                held.add((k, dog, seen[dog], again))
            else:
                active.remove(dog)
    return held, active


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_held_dogs_equal_a_replay(spark, tmp_path, folder):
    ctx = Listings(spark, os.path.join(data_root(), folder))
    pages = ctx.animal_pages.select("file_name", "snapshot_at", "request", "animals",
                                    "error").collect()
    doubt = incomplete(pages, ctx.organization_pages.collect())
    gaps = publishing.doubtful.page_gaps(ctx.animal_pages).collect()
    held, active = replay(pages, doubt | {(g.snapshot_at, g.organization) for g in gaps})
    got = publishing.hold_doubtful_delistings(spark, ctx.landed.data_dir, str(tmp_path)).collect()
    assert held
    assert {(r.snapshot_at, r.animals_id, r.last_seen, r.seen_again) for r in got} == held
    assert len(got) == len(held)
    registry = spark.read.parquet(f"{tmp_path}/registry")
    kept = registry.where("active_indicator = 1 AND animals_id IS NOT NULL").collect()
    assert {r.animals_id for r in kept} == active
