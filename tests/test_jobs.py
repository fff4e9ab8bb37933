"""The weekly job: equal to the closed-form registry, restartable, idempotent, ordered."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from shelterflow import schemas
from shelterflow.plans import history, quality
from shelterflow.plans.context import Listings
from shelterflow.plans.weekly import PullRejected, StopRequested, WeeklyLoad
from tests.compare import rows_of_spark

NOW = dt.datetime(2024, 1, 14, 23, 0)
OLD = dt.datetime(2023, 12, 31)


def run_root() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


@pytest.fixture(scope="module")
def first_pulls(spark, sf_small):
    ctx = Listings(spark, sf_small)
    pulls = [r[0] for r in ctx.calendar.orderBy("snapshot_at").collect()][:3]
    return ctx, pulls


@pytest.fixture(scope="module")
def finished_job(spark, first_pulls):
    ctx, pulls = first_pulls
    job = WeeklyLoad(spark, ctx.landed, run_root())
    job.run(pulls=pulls)
    return job


def test_job_registry_equals_closed_form(finished_job, first_pulls):
    ctx, pulls = first_pulls
    assert rows_of_spark(finished_job.registry()) == rows_of_spark(ctx.registry(pulls[-1]))


def test_job_logs_three_steps_per_pull(finished_job, first_pulls):
    _, pulls = first_pulls
    steps = finished_job.run_log().where(F.col("kind") != "arrivals").collect()
    assert len(steps) == 3 * len(pulls)
    assert all(r.modified_timestamp >= r.created_timestamp for r in steps)


def test_rerun_changes_nothing(spark, finished_job, first_pulls):
    _, pulls = first_pulls
    before = rows_of_spark(finished_job.registry())
    again = WeeklyLoad(spark, finished_job.landed, finished_job.root)
    again.run(pulls=pulls)
    assert rows_of_spark(again.registry()) == before
    assert again.qc_rows().count() == finished_job.qc_rows().count()


def test_restart_after_any_step_gives_the_same_registry(spark, finished_job, first_pulls):
    ctx, pulls = first_pulls
    root = run_root()
    count = {"n": 0}
    stop_at = {2, 4, 7, 9, 14}

    def stop_at_chosen_steps(step, pull):
        count["n"] += 1
        if count["n"] in stop_at:
            raise StopRequested(step)

    stops = 0
    while True:
        try:
            WeeklyLoad(spark, ctx.landed, root, stop_hook=stop_at_chosen_steps).run(pulls=pulls)
            break
        except StopRequested:
            stops += 1
    # Staging steps of one pull run concurrently, so two chosen stop points can
    # fall in the same run; every run but the last still ended in a stop.
    assert 1 <= stops <= len(stop_at)
    resumed = WeeklyLoad(spark, ctx.landed, root)
    assert rows_of_spark(resumed.registry()) == rows_of_spark(finished_job.registry())
    assert rows_of_spark(resumed.qc_rows()) == rows_of_spark(finished_job.qc_rows())
    steps = resumed.run_log().where(F.col("kind") != "arrivals").count()
    assert steps == 3 * len(pulls)


def test_older_pull_is_rejected(spark, first_pulls):
    ctx, pulls = first_pulls
    job = WeeklyLoad(spark, ctx.landed, run_root())
    job.run(pulls=[pulls[1]])
    with pytest.raises(PullRejected):
        job.run(pulls=[pulls[0]])


def test_stop_between_version_and_marker(spark, finished_job, first_pulls):
    """For the first pull and a later one, the version without a marker is written again."""
    ctx, pulls = first_pulls
    root = run_root()
    for pull in pulls[:2]:
        stopped = WeeklyLoad(spark, ctx.landed, root)
        stopped.raw_to_stage(pull)
        stopped.store.write_version(pull, stopped.read_stage(pull, "dogs"))
        WeeklyLoad(spark, ctx.landed, root).run(pulls=[pull])
    resumed = WeeklyLoad(spark, ctx.landed, root)
    resumed.run(pulls=pulls)
    assert rows_of_spark(resumed.registry()) == rows_of_spark(finished_job.registry())
    with pytest.raises(PullRejected):
        resumed.store.write_version(pulls[0], resumed.registry())


def _stage_row(id_, name, **extra):
    row = {c: None for c in schemas.STAGE_ANIMAL_COLUMNS}
    row.update(animals_id=id_, animal_name=name, min_processed_date=NOW, max_processed_date=NOW,
               cnt=1, min_current_page=1, max_current_page=1)
    row.update(extra)
    return row


def test_finished_staging_steps_are_not_repeated(spark, finished_job, first_pulls):
    ctx, pulls = first_pulls
    root, done = run_root(), []

    def stop_after_each_step(step, pull):
        done.append((step, pull))
        raise StopRequested(step)

    for _ in range(3 + len(pulls)):
        try:
            WeeklyLoad(spark, ctx.landed, root, stop_hook=stop_after_each_step).run(pulls=pulls)
            break
        except StopRequested:
            continue
    assert sorted(s for s, _ in done) == ["arrivals"] + 3 * ["publish"] + [
        "stage_animals", "stage_organizations"]
    resumed = WeeklyLoad(spark, ctx.landed, root)
    assert rows_of_spark(resumed.registry()) == rows_of_spark(finished_job.registry())


def test_error_bodies_are_counted_while_staging(spark, sf_medium):
    ctx = Listings(spark, sf_medium)
    pages = ctx.organization_pages.dropDuplicates(["file_name"])
    want = pages.groupBy("snapshot_at").agg(F.count_if(F.col("error").isNotNull()).alias("pages"))
    job = WeeklyLoad(spark, ctx.landed, run_root())
    for _ in range(2):
        job.stage_organizations(job.pulls())
        assert rows_of_spark(job.error_bodies()) == rows_of_spark(want)


@pytest.mark.parametrize("write", [quality.quarantine_bad_pages, history.attribute_change_history])
def test_writing_again_adds_no_rows(spark, sf_small, write):
    table = run_root()
    first = rows_of_spark(write(spark, sf_small, table))
    assert first and rows_of_spark(write(spark, sf_small, table)) == first


def test_publishing_moves_what_the_job_staged(spark, first_pulls):
    ctx, pulls = first_pulls
    job = WeeklyLoad(spark, ctx.landed, run_root())
    job.stage_organizations(pulls[:1])
    job.stage_animals(pulls[:1])
    staged = rows_of_spark(job.read_stage(pulls[0], "dog_photos"))
    folder = os.path.join("dog_photos", f"run={pulls[0]:%Y%m%dT%H%M%S}")
    files = {f for f in os.listdir(job.path("stage", folder)) if f.endswith(".parquet")}
    for _ in range(2):  # The second time is a restart after a stop before the pull's marker.
        job.refresh_reference_tables(pulls[0])
        assert files and files <= set(os.listdir(job.path("published_tables", folder)))
        photos = job.reference_table("dog_photos", pulls[0])
        assert {tuple(r) for r in photos.select(*schemas.AUDIT_COLUMNS).distinct().collect()} == {
            (pulls[0], pulls[0], 1)}
        assert rows_of_spark(photos.drop(*schemas.AUDIT_COLUMNS)) == staged
