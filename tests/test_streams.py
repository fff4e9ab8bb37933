"""Streams: each page file counted once, whatever the batches, order, copies or restarts."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from shelterflow.plans import streams
from shelterflow.plans.context import Listings
from shelterflow.plans.weekly import WeeklyLoad
from shelterflow.sources.landed import read_animal_pages
from shelterflow.streaming import pages as ps
from tests import builders
from tests.compare import assert_same, duck, rows_of_spark


@pytest.fixture(scope="module")
def landing(spark, sf_small):
    """The small animal pages split into one parquet file per pull, newest first, plus a
    re-delivered copy of one pull's file."""
    pages = read_animal_pages(spark, os.path.join(sf_small, "animal_pages.parquet"))
    pulls = [r[0] for r in pages.select("snapshot_at").distinct()
             .orderBy(F.col("snapshot_at").desc()).collect()]
    staging_dir = tempfile.mkdtemp(prefix="landing-src-", dir="/tmp")
    files = []
    for i, pull in enumerate(pulls):
        out = f"{staging_dir}/pull{i}"
        pages.where(F.col("snapshot_at") == F.lit(pull)).coalesce(1).write.parquet(out)
        files.append(next(f"{out}/{n}" for n in os.listdir(out) if n.endswith(".parquet")))
    return sf_small, files


def _land(files, folder, names, start=1_700_000_000):
    """Copy files in, giving them increasing modification times in list order."""
    os.makedirs(folder, exist_ok=True)
    for i, (src, name) in enumerate(zip(files, names)):
        target = os.path.join(folder, name)
        with open(src, "rb") as a, open(target, "wb") as b:
            b.write(a.read())
        os.utime(target, (start + 10 * i, start + 10 * i))


def _consume(spark, folder, root, consumers, after=None):
    sink = ps.PageLedgerSink(spark, root, consumers, after)
    ps.run_available(ps.page_stream(spark, folder, files_per_trigger=2), sink, f"{root}/checkpoint")
    return sink


def test_stream_reads_a_table_folder(spark, sf_small, tmp_path):
    pages = read_animal_pages(spark, os.path.join(sf_small, "animal_pages.parquet"))
    pages.repartition(4).write.parquet(str(tmp_path / "animal_pages.parquet"))
    for query in (streams.stream_listing_counts, streams.stream_late_pages):
        assert rows_of_spark(query(spark, str(tmp_path))) == rows_of_spark(query(spark, sf_small))


def test_batches_order_copies_and_restart_do_not_change_counts(spark, landing):
    data_dir, files = landing
    folder = tempfile.mkdtemp(prefix="landing-", dir="/tmp")
    root = tempfile.mkdtemp(prefix="stream-", dir="/tmp")
    consumers = {"organization_page_counts": ps.organization_page_counts,
                 "organization_animal_ids": ps.organization_animal_ids,
                 "sighting_firsts": ps.sighting_firsts,
                 "file_summaries": ps.file_summaries}
    half = len(files) // 2
    _land(files[:half], folder, [f"animal_pages_{i:02d}.parquet" for i in range(half)])
    first = _consume(spark, folder, root, consumers)
    # A restart over the same checkpoint, with the rest of the files and a
    # re-delivered copy of an already consumed file under a new name.
    _land(files[half:] + [files[0]], folder,
          [f"animal_pages_{i:02d}.parquet" for i in range(half, len(files))]
          + ["animal_pages_redelivered.parquet"])
    second = _consume(spark, folder, root, consumers)
    assert len(first.batches) >= 2 and second.batches
    con = duck(data_dir)
    assert_same(ps.listing_counts(second), con, streams.STREAM_LISTING_COUNTS_SQL)
    assert_same(ps.deduped_sightings(second), con, streams.STREAM_DEDUPE_SIGHTINGS_SQL)
    assert_same(ps.ingested_files(second), con, streams.INGEST_NEW_PAGES_STREAM_SQL)


def test_replayed_batch_rewrites_instead_of_adding(spark, landing):
    data_dir, files = landing
    root = tempfile.mkdtemp(prefix="stream-", dir="/tmp")
    sink = ps.PageLedgerSink(spark, root, {"sighting_firsts": ps.sighting_firsts})
    batch = spark.read.parquet(files[0])
    sink(batch, 0)
    sink(batch, 0)
    sink(batch, 1)
    once = ps.PageLedgerSink(spark, tempfile.mkdtemp(prefix="stream-", dir="/tmp"),
                             {"sighting_firsts": ps.sighting_firsts})
    once(batch, 0)
    assert rows_of_spark(ps.deduped_sightings(sink)) == rows_of_spark(ps.deduped_sightings(once))


def test_stream_stages_each_complete_pull_once(spark, landing):
    """Across restarts the stream's staging equals the weekly job's, and only new pages add work."""
    sf_dir, files = landing
    folder, root = (tempfile.mkdtemp(prefix=p, dir="/tmp") for p in ("land-", "stage-"))
    files = files[::-1]
    consumers = {"landed_pages": ps.landed_pages}
    staged = []
    for count in (2, 3, 3, 5):
        names = [f"animal_pages_{k}.parquet" for k in range(count)]
        _land([f for f, n in zip(files, names) if not os.path.exists(f"{folder}/{n}")] or [],
              folder, [n for n in names if not os.path.exists(f"{folder}/{n}")],
              1_700_000_000 + 100 * count)
        sink = _consume(spark, folder, root, consumers, streams.stage_complete_pulls)
        staged.append(streams.staging_job(sink).read_stage_all("dogs").select("run").distinct()
                      .count())
    assert staged == [1, 2, 2, 4]
    streams.stage_complete_pulls(sink, -1, final=True)
    job = WeeklyLoad(spark, Listings(spark, sf_dir).landed, tempfile.mkdtemp(prefix="b-", dir="/tmp"))
    job.stage_animals(job.pulls()[:5])
    for dataset in ("dogs", "dog_tags", "dog_photos", "reference_tags"):
        assert (rows_of_spark(streams.staging_job(sink).read_stage_all(dataset))
                == rows_of_spark(job.read_stage_all(dataset))), dataset


def test_new_pages_stay_where_they_are_read(spark, tmp_path):
    """Copies in a batch and files of earlier batches are dropped without shuffling pages."""
    pages = [builders.page(name, builders.PULL_1, [builders.animal(1)])
             for name in ("a.json", "b.json", "b.json", "seen.json")]
    builders.animal_pages(spark, pages).write.parquet(f"{tmp_path}/pages")
    seen = spark.createDataFrame([("seen.json",)], "file_name STRING")
    new = ps.without_known(ps.with_place(spark.read.parquet(f"{tmp_path}/pages")), seen)
    assert sorted(r.file_name for r in new.collect()) == ["a.json", "b.json"]
    assert "hashpartitioning" not in new._jdf.queryExecution().executedPlan().toString()
