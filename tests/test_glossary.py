"""The glossary covers every published column and counts its values exactly."""

from __future__ import annotations

import os

from shelterflow.operators.glossary import glossary
from shelterflow.plans import reports
from shelterflow.plans.context import Listings
from tests.conftest import data_root


def test_counts_equal_those_of_the_rows(spark):
    data_dir = os.path.join(data_root(), "odd")
    tables = reports.published_tables(Listings(spark, data_dir))
    found = {(r.table_name, r.column_name): r for r in
             reports.field_glossary(spark, data_dir).collect()}
    assert len(found) == sum(len(t.columns) for t in tables.values())
    for name, table in tables.items():
        rows = table.collect()
        assert rows
        for column in table.columns:
            values = [r[column] for r in rows if r[column] is not None]
            row = found[name, column]
            assert (row.row_count, row.filled, row.distinct_values) == (
                len(rows), len(values), len(set(values))), (name, column)
            assert row.definition and row.load == ("upsert" if name == "dogs" else "refresh")


def test_an_empty_table_keeps_its_columns(spark):
    table = spark.createDataFrame([], "tags STRING, position INT")
    rows = glossary({"reference_tags": table}).orderBy("column_name").collect()
    assert [tuple(r)[1:3] + tuple(r)[4:] for r in rows] == [
        ("position", "int", None, "refresh", 0, 0, 0),
        ("tags", "string", "animals[].tags[]", "refresh", 0, 0, 0)]
