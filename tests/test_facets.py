"""Bitmap search finds the same dogs as filters, and counts what a further filter would show."""

from __future__ import annotations

import itertools
import os

import pytest

from shelterflow.operators import facets, reports
from shelterflow.plans.context import Listings
from shelterflow.plans.reports import FACET_COLUMNS
from tests.conftest import data_root

CHOICES = {"age": ["Young", "Adult"], "primary_colors": ["Black", "Brindle"],
           "good_with_children": [True], "tags": ["CALM", "FRIENDLY"]}


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_every_combination_equals_the_filters(spark, tmp_path, folder):
    ctx = Listings(spark, os.path.join(data_root(), folder))
    ctx.active.write.parquet(f"{tmp_path}/dogs")
    dogs = spark.read.parquet(f"{tmp_path}/dogs")
    tags = reports.active_tag_sets(dogs, ctx.latest_sightings("id", "tags", dedupe=False))
    facets.facet_index(dogs, FACET_COLUMNS, tags).write.parquet(f"{tmp_path}/index")
    index = spark.read.parquet(f"{tmp_path}/index")
    for n in (1, 2, 4):
        for names in itertools.combinations(CHOICES, n):
            chosen = {name: CHOICES[name] for name in names}
            columns = {k: v for k, v in chosen.items() if k != "tags"}
            want = reports.search_animals(dogs, tags, columns, chosen.get("tags", ()))
            found = facets.dogs_found(dogs, facets.search(index, chosen))
            assert (sorted(r.animals_id for r in found.select("animals_id").collect())
                    == sorted(r.animals_id for r in want.select("animals_id").collect())), names


def test_ids_of_any_size_and_counts_beside_a_choice(spark):
    dogs = spark.createDataFrame(
        [(-40_000, "Young", "S"), (0, "Young", "L"), (32_768, "Adult", "S"), (32_769, "Adult", None),
         (9_000_000_000, "Young", "S"), (None, "Young", "S")],
        "animals_id BIGINT, age STRING, size STRING")
    tags = spark.createDataFrame([(0, "CALM")], "animals_id BIGINT, tags STRING")
    index = facets.facet_index(dogs, ["age", "size"], tags).persist()
    found = facets.dogs_found(dogs, facets.search(index, {"age": ["Young"], "size": ["S", "L"]}))
    assert {r.animals_id for r in found.collect()} == {-40_000, 0, 9_000_000_000}
    counts = {(r.facet, r.value): r.dogs for r in
              facets.facet_counts(index, {"age": ["Young"]}).collect()}
    assert counts == {("age", "Young"): 3, ("age", "Adult"): 2, ("size", "S"): 2, ("size", "L"): 1,
                      ("tags", "CALM"): 1}
    both = {(r.facet, r.value): r.dogs for r in
            facets.facet_counts(index, {"age": ["Adult"], "size": ["L"]}).collect()}
    assert both == {("age", "Young"): 1, ("age", "Adult"): 0, ("size", "S"): 1, ("size", "L"): 0,
                    ("tags", "CALM"): 0}
    assert facets.search(index.limit(0), {"age": ["Young"]}).count() == 0
