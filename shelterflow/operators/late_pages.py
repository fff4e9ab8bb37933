"""Pages that arrive after their pull was published: correct the registry, don't rebuild it.

Only pulls with late pages are read again, and only for the dogs on those pages. A dog's
row changes when a late page shows it in its last pull or a later one; an earlier sighting
can only move back the time it was first seen. Applying the same pages again gives the
same registry, in whatever order they arrive.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelterflow import schemas
from shelterflow.functions.columns import any_differs
from shelterflow.operators import collapse, reshape
from shelterflow.operators.registry import KEY, PULL, expire, latest_rows

HOUR = 3600 * 1_000_000


def is_late(hours: int = 24) -> Column:
    """Whether a page was fetched more than ``hours`` after its pull started."""
    late = F.unix_micros("fetched_at") - F.unix_micros("snapshot_at") > hours * HOUR
    return F.coalesce(late, F.lit(False))


def pages_per_pull(late: DataFrame) -> DataFrame:
    """How many late page files and records each pull has; error bodies hold no records."""
    records = F.when(F.col("error").isNull(), F.size("animals"))
    return (reshape.distinct_files(late.withColumn("animals", F.col("animals.id")))
            .groupBy("snapshot_at")
            .agg(F.count(F.lit(1)).alias("pages"),
                 F.coalesce(F.sum(F.greatest(records, F.lit(0))), F.lit(0)).alias("records")))


def dogs_on(pages: DataFrame) -> DataFrame:
    """The distinct ids on some pages."""
    return (reshape.explode_sightings(pages, "animals", ["id"], dedupe=False)
            .select(F.col("rec.id").alias(KEY)).where(F.col(KEY).isNotNull()).distinct())


def corrected_registry(registry: DataFrame, pages: DataFrame, dogs: DataFrame,
                       pulls: Sequence[dt.datetime], as_of: dt.datetime, days: int = 1
                       ) -> DataFrame:
    """``registry`` as it were if the late pages had been there in time.

    ``pages`` are all landed pages, ``dogs`` the ids on late ones, and ``pulls`` the pulls
    that have late pages (at most one value for each weekly run).
    """
    again = reshape.flatten_animals(pages.where(F.col("snapshot_at").isin(list(pulls))),
                                    extras=False)
    newest = latest_rows(collapse.stage_animals(again.join(dogs, KEY, "left_semi")))
    old, new = registry.where(F.col(KEY).isNotNull()).alias("o"), newest.alias("n")
    newer = F.col("n.row_modified") >= F.col("o.row_modified")
    known = old.join(new, F.col(f"o.{KEY}") == F.col(f"n.{KEY}"), "left").select(
        *[F.when(newer, F.col(f"n.{c}")).otherwise(F.col(f"o.{c}")).alias(c)
          for c in [*schemas.STAGE_ANIMAL_COLUMNS, "row_modified"]],
        F.least("o.row_created", "n.row_created").alias("row_created"))
    unknown = newest.join(old.select(KEY), KEY, "left_anti")

    # Rows without an id can't be told apart, so those of the pulls concerned are staged anew.
    without_id = (collapse.stage_animals(again.where(F.col(KEY).isNull()))
                  .withColumns({"row_created": F.col(PULL), "row_modified": F.col(PULL)}))
    untouched = registry.where(F.col(KEY).isNull() & ~F.col(PULL).isin(list(pulls)))
    rows = (known.unionByName(unknown).unionByName(without_id)
            .unionByName(untouched.drop("active_indicator")))
    return (expire(rows.withColumn("active_indicator", F.lit(1)), as_of, days)
            .select(*schemas.REGISTRY_COLUMNS))


def registry_changes(published: DataFrame, corrected: DataFrame, dogs: DataFrame) -> DataFrame:
    """Those of ``dogs`` whose registry row is new or differs, with its state before and after."""
    before = published.join(dogs, KEY, "left_semi").alias("p")
    after = corrected.join(dogs, KEY, "left_semi").alias("c")
    missing = F.col(f"p.{KEY}").isNull()
    return (after.join(before, F.col(f"c.{KEY}") == F.col(f"p.{KEY}"), "left")
            .where(missing | any_differs(schemas.REGISTRY_COLUMNS, "p", "c"))
            .select(F.col(f"c.{KEY}").alias(KEY),
                    F.col("p.active_indicator").alias("published_active"),
                    F.col("c.active_indicator").alias("corrected_active"),
                    F.col("p.row_modified").alias("published_modified"),
                    F.col("c.row_modified").alias("corrected_modified"),
                    F.when(~missing, any_differs(schemas.ANIMAL_COLUMNS, "p", "c"))
                    .alias("attributes_changed")))
