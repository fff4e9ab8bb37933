"""The archive gives every page back, and files go only for pages that it holds."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from shelterflow.plans import publishing
from shelterflow.plans.context import Listings
from shelterflow.sources.archive import ArchiveIncomplete, PageArchive
from tests.builders import PULL_1, PULL_2, animal, animal_pages, page
from tests.compare import rows_of_spark
from tests.conftest import data_root


def test_archive_and_files_are_whole(spark, tmp_path):
    ctx = Listings(spark, os.path.join(data_root(), "odd"))
    first = rows_of_spark(publishing.archive_published_pages(spark, ctx.landed.data_dir,
                                                             str(tmp_path)))
    again = publishing.archive_published_pages(spark, ctx.landed.data_dir, str(tmp_path))
    assert rows_of_spark(again) == first
    archive = PageArchive(spark, f"{tmp_path}/archive")
    for kind in ("animal_pages", "organization_pages"):
        assert rows_of_spark(archive.pages(kind)) == rows_of_spark(getattr(ctx, kind).distinct())
    files = spark.read.parquet(f"{tmp_path}/landed_files")
    landed = ctx.landed.landing_files()
    assert rows_of_spark(files.select(*landed.columns)) == rows_of_spark(landed)


def test_late_pages_are_appended_and_a_changed_page_stops_the_run(spark, tmp_path):
    archive = PageArchive(spark, str(tmp_path))
    early, late = page("a.json", PULL_1, [animal(1)]), page("b.json", PULL_2, None)
    archive.add("animal_pages", animal_pages(spark, [early, early]))
    archive.add("animal_pages", animal_pages(spark, [late]))
    assert archive.pages("animal_pages").count() == 2
    changed = animal_pages(spark, [page("b.json", PULL_2, [])])
    with pytest.raises(ArchiveIncomplete):
        archive.add("animal_pages", changed)
    listing = spark.createDataFrame([("a.json",), ("A.json",), (None,)], "file_name STRING")
    files = archive.split_files(listing, ["animal_pages"]).where(F.col("removable")).collect()
    assert [f.file_name for f in files] == ["a.json"]
