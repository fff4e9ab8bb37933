"""Which fields and types JSON documents hold, found in the documents and not in a schema."""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

FIELD = ["source", "field_path", "value_type"]
TYPES = {dict: "object", list: "array", str: "string", bool: "boolean", int: "number",
         float: "number"}


def fields_in(document: str | None) -> Iterator[tuple[str, str]]:
    """(path, type) of each value in a document that is not null, the root left out.

    A file that is no whole document has no fields; validation reports it as a failed page.
    """
    try:
        values = [("", json.loads(document or "null"))]
    except json.JSONDecodeError:
        return
    while values:
        path, value = values.pop()
        if value is None:
            continue
        if path:
            yield path, TYPES[type(value)]
        if isinstance(value, dict):
            values += [(f"{path}.{name}" if path else name, v) for name, v in value.items()]
        elif isinstance(value, list):
            values += [(f"{path}[]", v) for v in value]


def field_counts(documents: DataFrame) -> DataFrame:
    """Values per source, pull, field and type, for rows (source, snapshot_at, document).

    Each batch of documents is summed up where it is read, so only counts are shuffled.
    """
    def count(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = Counter((source, pull, *field) for source, pull, document in zip(
                batch["source"], batch["snapshot_at"], batch["document"])
                            for field in fields_in(document))
            yield pd.DataFrame([(*key, n) for key, n in found.items()],
                               columns=["source", "snapshot_at", "field_path", "value_type", "n"])

    return (documents.select("source", "snapshot_at", "document")
            .mapInPandas(count, "source STRING, snapshot_at TIMESTAMP, field_path STRING, "
                                "value_type STRING, n BIGINT")
            .groupBy("source", "snapshot_at", "field_path", "value_type")
            .agg(F.sum("n").alias("occurrences")))


def field_history(counts: DataFrame) -> DataFrame:
    """Per field and type: its values, the pulls that had it, the first and the last of them."""
    return counts.groupBy(*FIELD).agg(
        F.sum("occurrences").alias("occurrences"),
        F.count_distinct("snapshot_at").cast("int").alias("pulls"),
        F.min("snapshot_at").alias("first_seen"), F.max("snapshot_at").alias("last_seen"))


def field_changes(counts: DataFrame) -> DataFrame:
    """Fields that are 'new' or 'gone' in a pull, compared with the pull before it."""
    pulls = (counts.select("source", "snapshot_at").distinct()
             .withColumn("before", F.lag("snapshot_at").over(
                 Window.partitionBy("source").orderBy("snapshot_at")))
             .withColumn("after", F.lead("snapshot_at").over(
                 Window.partitionBy("source").orderBy("snapshot_at"))))
    times = Window.partitionBy(*FIELD).orderBy("snapshot_at")
    seen = (counts.join(F.broadcast(pulls), ["source", "snapshot_at"])
            .withColumns({"earlier": F.lag("snapshot_at").over(times),
                          "later": F.lead("snapshot_at").over(times)}))
    new = (seen.where(F.col("before").isNotNull() & ~F.col("earlier").eqNullSafe(F.col("before")))
           .select("snapshot_at", *FIELD, F.lit("new").alias("change")))
    gone = (seen.where(F.col("after").isNotNull() & ~F.col("later").eqNullSafe(F.col("after")))
            .select(F.col("after").alias("snapshot_at"), *FIELD, F.lit("gone").alias("change")))
    return new.unionByName(gone)
