"""Late pages applied to a published registry give the registry built from all pages."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from shelterflow.operators import collapse, late_pages, reshape
from shelterflow.plans import publishing
from shelterflow.plans.context import Listings
from tests.compare import rows_of_spark
from tests.conftest import data_root


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def listings(request, spark):
    return Listings(spark, os.path.join(data_root(), request.param))


def apply(published, landed, late, as_of):
    pulls = [r.snapshot_at for r in late.select("snapshot_at").distinct().collect()]
    return late_pages.corrected_registry(published, landed, late_pages.dogs_on(late), pulls, as_of)


def test_the_job_writes_the_registry_and_a_report(spark, listings, tmp_path):
    publishing.apply_late_pages(spark, listings.landed.data_dir, str(tmp_path))
    corrected = spark.read.parquet(f"{tmp_path}/corrected").select(*listings.registry().columns)
    assert rows_of_spark(corrected) == rows_of_spark(listings.registry())
    late = listings.animal_pages.where("fetched_at > snapshot_at + INTERVAL 24 HOURS")
    report = spark.read.parquet(f"{tmp_path}/late_pages")
    assert (report.agg(F.sum("pages")).first()[0] or 0) == late.select("file_name").distinct().count()
