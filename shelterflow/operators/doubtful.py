"""Keep dogs listed while their shelter's pages are incomplete.

A dog that is missing from a pull is taken for gone. If the pages of its shelter failed in
that pull, it may well be there still. Such a dog is held: it stays active until a pull with
complete pages lacks it too.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelterflow.functions.columns import insert_before_json
from shelterflow.operators.quality import RETRY_MARKER, listed_organizations, page_gaps
from shelterflow.operators.registry import KEY, PULL, expiry_pulls, keyed_history, registry_as_of


def incomplete_listings(animal_pages: DataFrame, organization_pages: DataFrame,
                        calendar: DataFrame) -> DataFrame:
    """(snapshot_at, organization, reason) for each listing that a pull did not fetch whole.

    The reasons are 'failed page' (no refetch worked), 'missing page' (a gap in the page
    numbers) and 'no pages' (the shelter is in the directory of the pull).
    """
    files = animal_pages.select("file_name", "snapshot_at",
                                F.col("request.organization").alias("organization"),
                                (F.col("error").isNotNull() | F.col("animals").isNull())
                                .alias("failed"))
    worked = files.where(~F.col("failed")).select("snapshot_at", F.col("file_name").alias("retry"))
    failed = (files.where("failed")
              .withColumn("retry", insert_before_json("file_name", RETRY_MARKER))
              .join(worked, ["snapshot_at", "retry"], "left_anti"))
    listed = (listed_organizations(organization_pages)
              .withColumnRenamed("org_id", "organization")
              .join(F.broadcast(calendar.select("snapshot_at")), "snapshot_at", "left_semi"))
    absent = listed.join(files, ["snapshot_at", "organization"], "left_anti")
    columns = ["snapshot_at", "organization"]
    return (failed.select(*columns, F.lit("failed page").alias("reason"))
            .unionByName(page_gaps(animal_pages).select(*columns, F.lit("missing page")
                                                        .alias("reason")))
            .unionByName(absent.select(*columns, F.lit("no pages").alias("reason")))
            .where(F.col("organization").isNotNull()).distinct())


def held_dogs(animal_pages: DataFrame, stage: DataFrame, incomplete: DataFrame,
              calendar: DataFrame, days: int = 1) -> DataFrame:
    """One row for each pull and dog that the pull would have made inactive but for its pages.

    A dog last seen in pull L is due at the first pull whose cutoff passes L. It is held
    there and in the pulls right after, as long as each has an incomplete listing among those
    that showed the dog in L. The first complete one lets it go, and later failures
    don't bring it back. Only incomplete listings are joined, not every pull a dog is absent from.
    """
    index = calendar.select("snapshot_at", "pull_index")
    due = (expiry_pulls(calendar, days).where("expires_at is not null")
           .join(index, F.col("expires_at") == F.col("snapshot_at"))
           .select(F.col("modified_at").alias("last_seen"), F.col("pull_index").alias("due_index")))
    missing = (keyed_history(stage)
               .select(KEY, "organization_id", F.col(PULL).alias("last_seen"),
                       F.col("next_pull").alias("seen_again"))
               .join(F.broadcast(due), "last_seen")
               .join(F.broadcast(index.select(F.col("snapshot_at").alias("seen_again"),
                                              F.col("pull_index").alias("next_index"))),
                     "seen_again", "left")
               .where(F.col("next_index").isNull() | (F.col("due_index") < F.col("next_index"))))
    shown = (animal_pages.where("error is null")
             .select(F.col("snapshot_at").alias("last_seen"),
                     F.col("request.organization").alias("organization"),
                     F.explode("animals.id").alias(KEY)).distinct())
    doubtful = (incomplete.select("snapshot_at", "organization").distinct()
                .join(F.broadcast(index), "snapshot_at"))
    pulls = (missing.join(shown, [KEY, "last_seen"]).join(doubtful, "organization")
             .where((F.col("pull_index") >= F.col("due_index"))
                    & (F.col("next_index").isNull() | (F.col("pull_index") < F.col("next_index"))))
             .select("snapshot_at", KEY, "organization_id", "last_seen", "seen_again",
                     "pull_index", "due_index").distinct())
    place = F.row_number().over(Window.partitionBy(KEY, "last_seen").orderBy("pull_index"))
    return (pulls.withColumn("place", place)
            .where(F.col("pull_index") - F.col("due_index") == F.col("place") - 1)
            .select("snapshot_at", KEY, "organization_id", "last_seen", "seen_again"))


def registry_with_held(stage: DataFrame, held: DataFrame, as_of: dt.datetime, days: int = 1
                       ) -> DataFrame:
    """The registry after the pull ``as_of``, with the dogs held in that pull still active."""
    kept = (held.where(F.col("snapshot_at") == F.lit(as_of))
            .select(KEY, F.lit(1).alias("held")))
    return (registry_as_of(stage, as_of, days).join(kept, KEY, "left")
            .withColumn("active_indicator", F.coalesce("held", "active_indicator")).drop("held"))
