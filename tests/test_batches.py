"""Staging several pulls at once equals staging them one by one; grouped positions."""

from __future__ import annotations

import datetime as dt
import itertools
import tempfile

import pytest
from pyspark.sql import functions as F

from shelterflow import schemas
from shelterflow.operators import collapse, reshape, runlog
from shelterflow.operators.ordering import global_position
from shelterflow.plans.context import Listings
from shelterflow.plans.weekly import STAGE_DATASETS, WeeklyLoad
from shelterflow.sources.landed import Landed
from tests import builders
from tests.compare import rows_of_spark


def test_grouped_positions_restart_in_every_group(spark):
    # Made up for the test: a hot group, a group of one, repeated and NULL values.
    rows = ([("a", f"t{i:03d}") for i in range(40)] + [("b", "x")]
            + [("c", "t1"), ("c", "t1"), ("c", None), ("c", "t0")])
    df = spark.createDataFrame(rows, "g STRING, v STRING")
    got = global_position(df, ["v"], by=["g"], partitions=5).collect()
    by_group = {}
    for r in got:
        by_group.setdefault(r.g, []).append((r.position, r.v))
    for g, items in by_group.items():
        items.sort()
        assert [p for p, _ in items] == list(range(1, len(items) + 1))
        values = [v for _, v in items]
        assert values == sorted(values, key=lambda v: (v is not None, v))


def test_ungrouped_positions_cover_all_rows(spark):
    df = spark.range(0, 97).withColumn("k", (F.col("id") * 7) % 13)
    got = sorted((r.position, r.k) for r in global_position(df, ["k"], partitions=6).collect())
    assert [p for p, _ in got] == list(range(1, 98))
    assert [k for _, k in got] == sorted(k for _, k in got)


def _stage_rows(job: WeeklyLoad, dataset: str):
    return rows_of_spark(job.read_stage_all(dataset))


@pytest.fixture(scope="module")
def three_pulls(spark, sf_small):
    ctx = Listings(spark, sf_small)
    pulls = [r[0] for r in ctx.calendar.orderBy("snapshot_at").collect()][:3]
    return ctx, pulls


def test_batch_staging_equals_pull_by_pull(spark, three_pulls):
    ctx, pulls = three_pulls
    together = WeeklyLoad(spark, ctx.landed, tempfile.mkdtemp(prefix="batch-", dir="/tmp"))
    together.run(pulls=pulls, publish=False)
    one_by_one = WeeklyLoad(spark, ctx.landed, tempfile.mkdtemp(prefix="single-", dir="/tmp"),
                            stage_batch=1)
    one_by_one.run(pulls=pulls, publish=False)
    for dataset in STAGE_DATASETS:
        assert _stage_rows(together, dataset) == _stage_rows(one_by_one, dataset), dataset
    assert (rows_of_spark(together.run_log().where(F.col("kind") == "arrivals")
                          .drop("kind"))
            == rows_of_spark(one_by_one.run_log().where(F.col("kind") == "arrivals")
                             .drop("kind")))
    steps = together.run_log().where(F.col("kind") != "arrivals")
    assert steps.count() == 2 * len(pulls)


def test_reading_one_pull_sees_only_that_pull(spark, three_pulls):
    ctx, pulls = three_pulls
    job = WeeklyLoad(spark, ctx.landed, tempfile.mkdtemp(prefix="read-", dir="/tmp"))
    job.run(pulls=pulls, publish=False)
    for pull, dataset in itertools.product(pulls, ["dogs", "organizations", "dog_photos"]):
        one = job.read_stage(pull, dataset)
        run = pull.strftime("%Y%m%dT%H%M%S")
        everything = job.read_stage_all(dataset).where(F.col("run") == run)
        assert rows_of_spark(one) == rows_of_spark(everything.select(*one.columns)), dataset


def test_job_writes_the_validation_report_of_every_pull(spark, sf_small, three_pulls):
    from shelterflow.plans import quality as quality_plans
    ctx, pulls = three_pulls
    job = WeeklyLoad(spark, ctx.landed, tempfile.mkdtemp(prefix="valid-", dir="/tmp"))
    job.run(pulls=pulls, publish=False)
    want = quality_plans.validate_snapshot(spark, sf_small).where(
        F.col("snapshot_at").isin([F.lit(p) for p in pulls]))
    assert rows_of_spark(job.validation()) == rows_of_spark(want)


def test_gated_job_stops_before_a_failing_pull(spark, sf_medium):
    from shelterflow.plans import quality as quality_plans
    from shelterflow.plans.weekly import PullFailedValidation
    ctx = Listings(spark, sf_medium)
    report = {r.snapshot_at: r.passed
              for r in quality_plans.validate_snapshot(spark, sf_medium).collect()}
    pulls = sorted(report)
    failing = [i for i, p in enumerate(pulls) if not report[p] and i > 0
               and report[pulls[i - 1]]]
    if not failing:
        pytest.skip("no failing pull after a passing one in these tables")
    stop = failing[0]
    start = max(i for i in range(stop) if i == 0 or not report[pulls[i - 1]])
    chosen = pulls[start:stop + 1]
    gated = WeeklyLoad(spark, ctx.landed, tempfile.mkdtemp(prefix="gated-", dir="/tmp"),
                       gate=True)
    with pytest.raises(PullFailedValidation):
        gated.run(pulls=chosen)
    assert gated.published() == chosen[:-1]
    plain = WeeklyLoad(spark, ctx.landed, tempfile.mkdtemp(prefix="plain-", dir="/tmp"))
    plain.run(pulls=chosen[:-1])
    assert rows_of_spark(gated.registry()) == rows_of_spark(plain.registry())


def test_every_landed_file_is_logged_once(spark, three_pulls):
    """Files of a pull are logged with it, those in no pull's folder as a run of their own."""
    ctx, pulls = three_pulls
    calendar = ctx.calendar.select("snapshot_at")
    stray = [("raw/1999-01-01/a.json", "a.json"), ("raw/lost/b.json", "b.json"), ("c.json", "c.json")]
    listing = ctx.landed.landing_files().unionByName(
        spark.createDataFrame(stray, "path STRING, file_name STRING"), allowMissingColumns=True)
    with_pull = runlog.log_raw_arrivals_by_pull(listing, calendar)
    without = runlog.log_arrivals_without_pull(listing, calendar, pulls[-1])
    assert {"a.json", "b.json", "c.json"} <= {r.entry_name for r in without.collect()}
    assert with_pull.count() + without.count() == listing.count() + calendar.count()


def test_dropping_copies_leaves_pages_where_they_are_read(spark, tmp_path):
    photo = {size: f"https://photos.example/1/{size}.jpg" for size in
             ("small", "medium", "large", "full")}
    once = builders.page("a.json", builders.PULL_1, [builders.animal(1, photos=[photo, photo])])
    twice = builders.page("b.json", builders.PULL_1, [builders.animal(2, photos=[photo])])
    for part in ([once, twice], [twice, twice]):
        builders.animal_pages(spark, part).write.mode("append").parquet(
            f"{tmp_path}/animal_pages.parquet")
    landed = Landed(spark, str(tmp_path))
    pages = reshape.without_copies(landed.animal_pages())
    assert sorted(r.file_name for r in pages.collect()) == ["a.json", "b.json"]
    assert "hashpartitioning" not in pages._jdf.queryExecution().executedPlan().toString()

    sightings = reshape.explode_sightings(pages, "animals", schemas.ATTRIBUTE_FIELDS[:8],
                                          dedupe=False)
    assert {r.rec.id for r in sightings.collect()} == {1, 2}
    plan = sightings._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("isnotnull(animals#") <= 1

    job = WeeklyLoad(spark, landed, f"{tmp_path}/job")
    job.stage_animals([builders.PULL_1])
    assert job.read_stage(builders.PULL_1, "dog_photos").count() == 3
    assert [r.cnt for r in job.read_stage(builders.PULL_1, "dogs").collect()] == [1, 1]


def test_sightings_are_shuffled_once_for_their_stage_folders(spark, three_pulls):
    ctx, pulls = three_pulls
    job = WeeklyLoad(spark, ctx.landed, tempfile.mkdtemp(prefix="folders-", dir="/tmp"))
    flat = reshape.flatten_animals(reshape.without_copies(ctx.landed.animal_pages()), extras=False,
                                   dedupe=False)
    staged = job._collapsed_by_folder(flat, len(pulls))
    assert rows_of_spark(staged) == rows_of_spark(collapse.stage_animals(flat))
    plan = staged._jdf.queryExecution().executedPlan().toString()
    assert plan.split("== Initial Plan ==")[-1].count("Exchange hashpartitioning") == 1, plan
