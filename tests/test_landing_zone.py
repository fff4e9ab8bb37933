"""The weekly chain from JSON page files, and the names that readers see."""

from __future__ import annotations

import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from shelterflow.plans import publishing, quality
from shelterflow.plans.context import Listings
from shelterflow.plans.weekly import REFERENCE_TABLES, WeeklyLoad
from shelterflow.sources.landing_zone import UNREADABLE, LandingZone
from tests.builders import PULL_1, PULL_2, PULL_3, animal, org
from tests.compare import rows_of_spark


def write(zone, kind, pull, name, text, copy=""):
    folder = os.path.join(zone, kind, f"pull={pull:%Y%m%dT%H%M%S}", copy)
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", encoding="utf-8") as file:
        file.write(text)


def body(records, page=1, kind="animals", **options):
    return json.dumps({kind: records, "pagination": {"current_page": page}}, **options)


@pytest.fixture(scope="module")
def zone():
    """Made-up files: a copy, a truncated page, an error body, and a dog that comes back."""
    root = tempfile.mkdtemp(prefix="zone-", dir="/tmp")
    rex = animal(1, name="Rex 🐕 &amp; co", description="two\nlines", tags=["Calm", None])
    for pull, dogs in ((PULL_1, [rex, animal(2)]), (PULL_2, [animal(2)]), (PULL_3, [rex])):
        name = f"dog_listing_page_{pull:%Y%m%d}_FL1_1.json"
        write(root, "animal_pages", pull, name, body(dogs, indent=2))
        write(root, "animal_pages", pull, name, body(dogs), "redelivered")
        write(root, "organization_pages", pull, f"org_listing_page_{pull:%Y%m%d}_FL_1.json",
              body([org("FL1")], kind="organizations"))
    write(root, "animal_pages", PULL_2, f"dog_listing_page_{PULL_2:%Y%m%d}_FL1_2.json",
          body([animal(3)], 2)[:60])
    write(root, "animal_pages", PULL_3, f"dog_listing_page_{PULL_3:%Y%m%d}_FL2_1.json",
          json.dumps({"error": {"status": 429}}))
    return root


@pytest.fixture(scope="module")
def job(spark, zone):
    return publishing.load_files(spark, zone, tempfile.mkdtemp(prefix="job-", dir="/tmp"))


def test_pages_take_pull_and_request_from_their_place(spark, zone):
    rows = {r.file_name: r for r in LandingZone(spark, zone).animal_pages().collect()}
    assert len(rows) == 5
    first = rows["dog_listing_page_20240107_FL1_1.json"]
    assert (first.snapshot_at, first.request.organization, first.request.page) == (PULL_1, "FL1", 1)
    assert first.animals[0].description == "two\nlines"
    assert rows["dog_listing_page_20240114_FL1_2.json"].error.title == UNREADABLE
    assert rows["dog_listing_page_20240121_FL2_1.json"].error.status == 429


def test_registry_from_files(job):
    rows = {r.animals_id: r for r in job.registry().collect()}
    assert set(rows) == {1, 2}
    assert rows[1].animal_name == "Rex 🐕 &amp; co"
    assert (rows[1].row_created, rows[1].row_modified, rows[1].active_indicator) == (
        PULL_1, PULL_3, 1)
    assert (rows[2].row_modified, rows[2].active_indicator, rows[2].cnt) == (PULL_2, 0, 1)


def test_broken_pages_show_in_validation(job):
    rows = {r.snapshot_at: r for r in job.validation().collect()}
    assert [rows[p].unrecovered_errors for p in (PULL_1, PULL_2, PULL_3)] == [0, 1, 1]
    assert [rows[p].duplicate_files for p in (PULL_1, PULL_2, PULL_3)] == [1, 1, 1]


def test_files_of_published_pulls_are_not_read_again(spark, zone, job):
    before = rows_of_spark(job.registry())
    again = publishing.load_files(spark, zone, job.root)
    assert again.written_stage == [] and rows_of_spark(again.registry()) == before


def test_a_pull_writes_active_and_newly_inactive_rows_only(spark, job):
    written = spark.read.parquet(job.path("registry"))
    kept = {(r.run, r.animals_id) for r in written.where("active_indicator = 0").collect()}
    assert kept == {("20240114T060000", 1), ("20240121T060000", 2)}
    assert [tuple(r) for r in spark.read.parquet(job.path("returned")).collect()] == [
        (1, "20240121T060000")]
    # The oldest pull's active rows are gone; the last two are there for running queries.
    assert {r.run for r in written.where("active_indicator = 1").select("run").collect()} == {
        "20240114T060000", "20240121T060000"}


def test_names_switch_together(spark, sf_small):
    ctx = Listings(spark, sf_small)
    root = tempfile.mkdtemp(prefix="named-", dir="/tmp")
    job = WeeklyLoad(spark, ctx.landed, root, database="names_test")
    pulls = job.pulls()[:2]
    seen = []

    def while_publishing(step, pull):
        """Read through the names after each step; an unpublished pull must not show."""
        if job.published():
            current = {t: {r[0] for r in spark.table(f"names_test.{t}").select("row_created")
                           .distinct().collect()} for t in REFERENCE_TABLES}
            latest = spark.table("names_test.dogs").agg(F.max("row_modified")).first()[0]
            seen.append((job.published()[-1], {latest}.union(*current.values())))

    job.stop_hook = while_publishing
    for pull in pulls:
        job.run([pull])
    assert len(seen) > len(pulls)
    assert all(tables == {published} for published, tables in seen)
    assert rows_of_spark(spark.table("names_test.dogs")) == rows_of_spark(ctx.registry(pulls[-1]))
    links = spark.table("names_test.dog_tags").select("animals_id").distinct()
    assert links.join(spark.table("names_test.dogs"), "animals_id", "left_anti").count() == 0
    plan = spark.table("names_test.dog_photos")._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(run" in plan


def test_fields_are_found_in_the_documents(spark, tmp_path):
    """Made-up documents: a field appears, one changes its type, and one goes."""
    pages = {PULL_1: {"animals": [{"id": 1, "tags": ["a", None, ""]}, {"id": 2, "tags": []}]},
             PULL_2: {"animals": [{"id": "3", "chip": {"no": None}}], "error": None},
             PULL_3: {"animals": [{"id": 4, "chip": {"no": True}}]}}
    for pull, document in pages.items():
        for copy in ("", "redelivered/0"):
            write(f"{tmp_path}/zone", "animal_pages", pull, f"p{pull:%d}.json",
                  json.dumps(document, indent=1), copy)
    write(f"{tmp_path}/zone", "organization_pages", PULL_1, "broken.json", '{"organizations": [')
    found = quality.landed_schema_history(spark, f"{tmp_path}/zone", str(tmp_path)).collect()
    assert {r[1:] for r in found} == {
        ("animals", "array", 3, 3, PULL_1, PULL_3), ("animals[]", "object", 4, 3, PULL_1, PULL_3),
        ("animals[].id", "number", 3, 2, PULL_1, PULL_3),
        ("animals[].id", "string", 1, 1, PULL_2, PULL_2),
        ("animals[].tags", "array", 2, 1, PULL_1, PULL_1),
        ("animals[].tags[]", "string", 2, 1, PULL_1, PULL_1),
        ("animals[].chip", "object", 2, 2, PULL_2, PULL_3),
        ("animals[].chip.no", "boolean", 1, 1, PULL_3, PULL_3)}
    changes = spark.read.parquet(f"{tmp_path}/field_changes").collect()
    assert {(r.snapshot_at, r.field_path, r.value_type, r.change) for r in changes} == {
        (PULL_2, "animals[].id", "string", "new"), (PULL_2, "animals[].id", "number", "gone"),
        (PULL_2, "animals[].tags", "array", "gone"), (PULL_2, "animals[].tags[]", "string", "gone"),
        (PULL_2, "animals[].chip", "object", "new"), (PULL_3, "animals[].id", "number", "new"),
        (PULL_3, "animals[].id", "string", "gone"), (PULL_3, "animals[].chip.no", "boolean", "new")}
