"""Animal versions kept pull by pull equal those collapsed from all pages at once."""

from __future__ import annotations

import os

import pytest

from shelterflow.plans import staging
from shelterflow.plans.context import Listings
from tests.compare import rows_of_spark
from tests.conftest import data_root


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_new_pulls_are_merged_into_the_table(spark, tmp_path, folder):
    data_dir = os.path.join(data_root(), folder)
    pulls = [r.snapshot_at for r in
             Listings(spark, data_dir).calendar.orderBy("snapshot_at").collect()]
    for up_to in (pulls[0], pulls[0], pulls[4], pulls[-2], None, None):
        kept = staging.keep_animal_versions(spark, data_dir, str(tmp_path), up_to)
    assert rows_of_spark(kept) == rows_of_spark(staging.collapse_animals(spark, data_dir))
    assert spark.read.parquet(f"{tmp_path}/reached").count() == 4
    # The last run reads what is written, no page.
    assert all(str(tmp_path) in file for file in kept.inputFiles())
