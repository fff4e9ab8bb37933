"""Listing history across pulls: arrivals, returns, departures and versions.

Everything here is keyed on animals_id (or org_id). Windows are partitioned by
that id, and an id has at most one row per weekly pull, so no window partition
grows with the data; per-pull totals are then plain aggregates.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelterflow import schemas
from shelterflow.functions.columns import any_differs, differing_columns

PULL = "min_processed_date"


def indexed_presence(presence: DataFrame, calendar: DataFrame) -> DataFrame:
    """(animals_id, snapshot_at, pull_index) with the previous and next pull index seen."""
    w = Window.partitionBy("animals_id").orderBy("pull_index")
    return (presence.join(F.broadcast(calendar.select("snapshot_at", "pull_index")), "snapshot_at")
            .withColumn("prev_index", F.lag("pull_index").over(w))
            .withColumn("next_index", F.lead("pull_index").over(w)))


def weekly_listing_changes(presence: DataFrame, calendar: DataFrame) -> DataFrame:
    """Per pull: listed, new, returned, continuing and delisted animals.

    Each (animal, pull) row emits its own arrival kind at pull k and, when the
    animal is missing from pull k+1, a departure at k+1; one aggregate over
    those events gives every count.
    """
    p = indexed_presence(presence, calendar)
    k = F.col("pull_index")
    arrival = (F.when(F.col("prev_index").isNull(), "new")
               .when(F.col("prev_index") == k - 1, "continuing").otherwise("returned"))
    departs = F.col("next_index").isNull() | (F.col("next_index") > k + 1)
    events = F.array(F.struct(k.alias("at"), arrival.alias("kind")),
                     F.when(departs, F.struct((k + 1).alias("at"), F.lit("delisted").alias("kind"))))
    counts = (p.select(F.explode(events).alias("e")).where(F.col("e").isNotNull())
              .groupBy(F.col("e.at").alias("pull_index"))
              .agg(*[F.count(F.when(F.col("e.kind") == c, 1)).alias(c)
                     for c in ["new", "returned", "continuing", "delisted"]]))
    zero = F.lit(0).cast("bigint")
    return (calendar.select("snapshot_at", "pull_index")
            .join(counts, "pull_index", "left")
            .select("snapshot_at",
                    (F.coalesce("new", zero) + F.coalesce("returned", zero)
                     + F.coalesce("continuing", zero)).alias("listed"),
                    *[F.coalesce(c, zero).alias(c)
                      for c in ["new", "returned", "continuing", "delisted"]]))


def reactivated_animals(presence: DataFrame, calendar: DataFrame) -> DataFrame:
    """Animals that were missing for at least one pull and came back, with how often."""
    p = indexed_presence(presence, calendar)
    return (p.groupBy("animals_id")
            .agg(F.count(F.when(F.col("prev_index") < F.col("pull_index") - 1, 1))
                 .cast("int").alias("returns"),
                 F.min("snapshot_at").alias("first_seen"),
                 F.max("snapshot_at").alias("last_seen"))
            .where(F.col("returns") > 0))


def organization_activity(sightings: DataFrame, presence: DataFrame, latest_pull) -> DataFrame:
    """Per pull and organization: listed animals, first-time and final listings."""
    span = presence.groupBy("animals_id").agg(F.min("snapshot_at").alias("first_pull"),
                                              F.max("snapshot_at").alias("last_pull"))
    listed = (sightings.where(F.col("rec.id").isNotNull() & F.col("rec.organization_id").isNotNull())
              .select("snapshot_at", F.col("rec.organization_id").alias("organization_id"),
                      F.col("rec.id").alias("animals_id")).distinct())
    latest = F.lit(latest_pull).cast("timestamp")
    return (listed.join(span, "animals_id")
            .groupBy("snapshot_at", "organization_id")
            .agg(F.count(F.lit(1)).alias("listed"),
                 F.count(F.when(F.col("first_pull") == F.col("snapshot_at"), 1)).alias("new"),
                 F.count(F.when((F.col("last_pull") == F.col("snapshot_at"))
                                & (F.col("snapshot_at") != latest), 1)).alias("leaving")))


def versions(per_pull: DataFrame, key: str, attributes: Sequence[str], keep: Sequence[str],
             changed: bool = False) -> DataFrame:
    """Every version of each key's attributes with its validity interval.

    ``per_pull`` holds at most one row per (key, pull). A version starts at a
    key's first pull and whenever any attribute differs from the previous
    pull it was seen in (NULLs equal); missing pulls do not end a version.
    Both windows are partitioned by the key and hold one row per pull it was
    seen in, so none grows with the data. ``changed`` adds the sorted names
    of the attributes that differ from the previous version (empty for the
    first).
    """
    w = Window.partitionBy(key).orderBy(PULL)
    attrs = F.struct(*[F.col(c) for c in attributes])
    marked = (per_pull.withColumn("_prev", F.lag(attrs).over(w))
              .withColumn("_this", attrs)
              .withColumn("_starts", F.col("_prev").isNull()
                          | any_differs(attributes, "_prev", "_this")))
    starts = marked.where("_starts")
    extra = []
    if changed:
        extra = [F.when(F.col("_prev").isNull(), F.array().cast("array<string>"))
                 .otherwise(differing_columns(attributes, "_prev", "_this"))
                 .alias("changed_columns")]
    return (starts.select(key, F.row_number().over(w).cast("int").alias("version"),
                          F.col(PULL).alias("valid_from"),
                          F.lead(PULL).over(w).alias("valid_to"),
                          *keep, *extra))


def attribute_versions(keyed: DataFrame) -> DataFrame:
    """Every version of each animal's attributes with its validity interval."""
    return versions(keyed, "animals_id", schemas.ANIMAL_COLUMNS,
                    ["age", "status", "animal_name", "organization_id"])


ORGANIZATION_HISTORY_COLUMNS = ["name", "email", "city", "state", "postcode", "adoption_url"]


def organization_versions(latest_orgs_per_pull: DataFrame) -> DataFrame:
    """Every version of each organization's published details, with the fields that changed."""
    return versions(latest_orgs_per_pull, "org_id", schemas.ORGANIZATION_COLUMNS,
                    ORGANIZATION_HISTORY_COLUMNS, changed=True)


def status_transitions(keyed: DataFrame) -> DataFrame:
    """Counts of (status, next status) between an animal's consecutive appearances."""
    w = Window.partitionBy("animals_id").orderBy(PULL)
    pairs = (keyed.select("animals_id", PULL, F.col("status").alias("from_status"),
                          F.lead("status").over(w).alias("to_status"),
                          F.lead(PULL).over(w).alias("_next"))
             .where(F.col("_next").isNotNull()))
    return pairs.groupBy("from_status", "to_status").agg(F.count(F.lit(1)).alias("transitions"))


def last_rows(keyed: DataFrame) -> DataFrame:
    """Each animal's row from the last pull it was seen in, plus pulls seen and first pull."""
    order = F.struct(F.col(PULL).alias("_pull"),
                     *[F.col(c) for c in schemas.STAGE_ANIMAL_COLUMNS])
    return (keyed.groupBy("animals_id")
            .agg(F.max(order).alias("_last"), F.count(F.lit(1)).alias("pulls_seen"),
                 F.min(PULL).alias("first_seen"))
            .select("animals_id", "pulls_seen", "first_seen",
                    *[F.col(f"_last.{c}").alias(c) for c in schemas.STAGE_ANIMAL_COLUMNS
                      if c != "animals_id"]))


def listing_duration_by_breed(keyed: DataFrame) -> DataFrame:
    """Pulls listed per animal, summarized per primary breed of its last row.

    The median uses Spark's exact percentile, whose state is a count per
    distinct value; pulls listed takes at most one value per pull.
    """
    last = last_rows(keyed)
    return (last.groupBy("primary_breed")
            .agg(F.count(F.lit(1)).alias("animals"),
                 F.avg("pulls_seen").alias("mean_pulls"),
                 F.percentile(F.col("pulls_seen"), F.lit(0.5)).alias("median_pulls")))


def stale_listings(active: DataFrame, presence: DataFrame, min_pulls: int = 8) -> DataFrame:
    """Active dogs seen in at least ``min_pulls`` pulls."""
    seen = presence.groupBy("animals_id").agg(F.count(F.lit(1)).cast("int").alias("pulls_seen"),
                                              F.min("snapshot_at").alias("first_seen"))
    return (active.select("animals_id", "organization_id").join(seen, "animals_id")
            .where(F.col("pulls_seen") >= min_pulls))


def adoption_rate_by_org(keyed: DataFrame, latest_pull) -> DataFrame:
    """Per organization, of animals that left the listings, how many left as adopted."""
    last = last_rows(keyed).where(F.col(PULL) < F.lit(latest_pull).cast("timestamp"))
    return (last.groupBy("organization_id")
            .agg(F.count(F.lit(1)).alias("left"),
                 F.count(F.when(F.col("status") == "adopted", 1)).alias("adopted"))
            .withColumn("adopted_share", F.col("adopted") / F.col("left")))


def organization_changes(latest_orgs_per_pull: DataFrame) -> DataFrame:
    """Organizations whose details changed from the previous pull they were in."""
    w = Window.partitionBy("org_id").orderBy(PULL)
    attrs = F.struct(*[F.col(c) for c in schemas.ORGANIZATION_COLUMNS])
    return (latest_orgs_per_pull
            .withColumn("_prev", F.lag(attrs).over(w))
            .withColumn("previous_at", F.lag(PULL).over(w))
            .withColumn("_this", attrs)
            .where(F.col("_prev").isNotNull())
            .withColumn("changed_columns",
                        differing_columns(schemas.ORGANIZATION_COLUMNS, "_prev", "_this"))
            .where(F.size("changed_columns") > 0)
            .select("org_id", F.col(PULL).alias("snapshot_at"), "previous_at", "changed_columns"))


def adoption_curves(keyed: DataFrame) -> DataFrame:
    """Per age group, the share of dogs still waiting after so many days (Kaplan-Meier).

    A dog counts as adopted if its last row says so. Any other dog counts as waiting until
    its last pull and then leaves the group at risk. Dogs are counted per age and number of
    days first, so the windows see one row for each distance between two pulls.
    """
    span = F.unix_micros(F.max(PULL)) - F.unix_micros(F.min(PULL))
    dogs = keyed.groupBy("animals_id").agg(
        F.min_by("age", PULL).alias("age"),
        F.floor(span / (86400 * 1_000_000)).cast("int").alias("days"),
        F.coalesce(F.max_by("status", PULL) == "adopted", F.lit(False)).alias("left_adopted"))
    of_age = Window.partitionBy("age")
    return (dogs.groupBy("age", "days")
            .agg(F.count(F.lit(1)).alias("dogs"), F.count_if("left_adopted").alias("adopted"))
            .withColumn("at_risk", F.sum("dogs").over(of_age.orderBy(F.desc("days"))))
            .withColumn("waiting_share", F.product(1 - F.col("adopted") / F.col("at_risk"))
                        .over(of_age.orderBy("days")))
            .where(F.col("adopted") > 0)
            .select("age", "days", "at_risk", "adopted", "waiting_share"))
