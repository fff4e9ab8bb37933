"""Sources and sinks: JSON page files, the landing-zone listing, catalog tables."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from shelterflow.operators import reshape, runlog
from shelterflow.sources import tables
from shelterflow.sources.landed import list_landing_zone, scan_json_pages
from tests.builders import PULL_1, animal


def _write(folder, name, text):
    path = os.path.join(folder, name)
    with open(path, "w") as f:
        f.write(text)
    return path


def test_json_pages_read_with_declared_schema(spark):
    folder = tempfile.mkdtemp(prefix="json-pages-", dir="/tmp")
    # Made up for the test: two good pages, an error body and a truncated page.
    good = {"snapshot_at": "2024-01-07T06:00:00Z", "fetched_at": "2024-01-07T06:05:00Z",
            "request": {"type": "dog", "organization": "FL1", "page": 1, "limit": 20},
            "animals": [animal(1), animal(2, primary_photo_cropped=None)],
            "pagination": {"count_per_page": 20, "current_page": 1}}
    _write(folder, "dog_listing_page_a.json", json.dumps(good, indent=2))
    _write(folder, "dog_listing_page_b.json",
           json.dumps(dict(good, animals=[animal(3)], pagination={"current_page": 2})))
    _write(folder, "dog_listing_page_c.json", json.dumps({"error": {"status": 429}}))
    _write(folder, "dog_listing_page_d.json", json.dumps(good)[:40])
    pages = scan_json_pages(spark, folder + "/*.json")
    rows = {r.file_name: r for r in pages.collect()}
    assert set(rows) == {f"dog_listing_page_{c}.json" for c in "abcd"}
    assert rows["dog_listing_page_c.json"].error.status == 429
    assert rows["dog_listing_page_d.json"].animals is None
    sightings = reshape.explode_records(pages)
    assert sorted(r.animals_id for r in sightings.collect()) == [1, 2, 3]


def test_json_glob_without_match_fails(spark):
    folder = tempfile.mkdtemp(prefix="json-pages-", dir="/tmp")
    with pytest.raises(Exception):
        scan_json_pages(spark, folder + "/nothing_*.json").count()


def test_landing_zone_listing_is_a_spark_scan(spark):
    root = tempfile.mkdtemp(prefix="landing-", dir="/tmp")
    folder = os.path.join(root, "raw", "2024-01-07")
    os.makedirs(folder)
    # Made up for the test: a page file, an empty marker and a log file.
    a = _write(folder, "dog_listing_page_20240107_FL1_0000001.json", "{}")
    _write(folder, "_SUCCESS", "")
    b = _write(folder, "request_log.txt", "x")
    stamp = dt.datetime(2024, 1, 7, 6, 30, 15, tzinfo=dt.timezone.utc).timestamp()
    os.utime(a, (stamp, stamp))
    os.utime(b, (stamp, stamp))
    listing = list_landing_zone(spark, root)
    manifest = {r.file_name: r.modified_timestamp for r in runlog.file_manifest(listing).collect()}
    assert manifest == {"dog_listing_page_20240107_FL1_0000001.json": "2024-01-07 06:30:15",
                        "request_log.txt": "2024-01-07 06:30:15"}


def test_catalog_tables_register_and_drop(spark):
    root = tempfile.mkdtemp(prefix="catalog-", dir="/tmp")
    tables.create_database(spark, "listings_test", root + "/db")
    df = spark.createDataFrame([(1, "a")], "id INT, v STRING")
    tables.replace_table(df, root + "/t1")
    tables.register_table(spark, "listings_test.t", root + "/t1")
    assert spark.table("listings_test.t").count() == 1
    tables.append_table(df, root + "/t1")
    tables.register_table(spark, "listings_test.t", root + "/t1")
    assert spark.table("listings_test.t").count() == 2
    tables.drop_tables(spark, ["listings_test.t", "listings_test.missing"])
    assert not spark.catalog.tableExists("listings_test.t")
    assert tables.table_exists(spark, root + "/t1")


def test_create_table_refuses_to_overwrite(spark):
    root = tempfile.mkdtemp(prefix="sink-", dir="/tmp")
    df = spark.createDataFrame([(PULL_1, 1)], "pull TIMESTAMP, active_indicator INT")
    tables.create_table(df, root + "/r", ["active_indicator"])
    with pytest.raises(Exception):
        tables.create_table(df, root + "/r", ["active_indicator"])


def test_replace_partitions_keeps_other_partitions(spark):
    root = tempfile.mkdtemp(prefix="sink-", dir="/tmp")
    one = spark.createDataFrame([("a", 1), ("b", 2)], "run STRING, v INT")
    tables.replace_partitions(one, root + "/p", ["run"])
    tables.replace_partitions(spark.createDataFrame([("a", 3)], "run STRING, v INT"),
                              root + "/p", ["run"])
    got = sorted((r.run, r.v) for r in spark.read.parquet(root + "/p").collect())
    assert got == [("a", 3), ("b", 2)]
    assert spark.read.parquet(root + "/p").where(F.col("run") == "b").count() == 1
