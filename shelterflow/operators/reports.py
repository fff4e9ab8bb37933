"""Report queries over the registry and the latest pull.

Inputs are DataFrames (active dogs, latest organization rows, sightings), so
each report is a small plan: filters, one or two aggregates, and joins whose
small side is either keyed and shuffled or bounded by construction.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelterflow.functions.columns import (days_between_utc_dates, normalized_tag_or_null,
                                           parse_published)


def with_days_waiting(dogs: DataFrame, as_of: dt.datetime | Column) -> DataFrame:
    """Dogs with a parseable publication date, plus days_waiting to the as-of date."""
    as_of_col = as_of if isinstance(as_of, Column) else F.lit(as_of).cast("timestamp")
    return (dogs.withColumn("_published_at", parse_published("published"))
            .where(F.col("_published_at").isNotNull())
            .withColumn("days_waiting", days_between_utc_dates("_published_at", as_of_col))
            .drop("_published_at"))


def organization_names(latest_orgs: DataFrame) -> DataFrame:
    return latest_orgs.select(F.col("org_id").alias("organization_id"),
                              F.col("name").alias("organization_name"))


def longest_waiting(active: DataFrame, latest_orgs: DataFrame, as_of: dt.datetime,
                    k: int = 10) -> DataFrame:
    """The k active dogs listed longest, ties by id, with their organization's name.

    The top-k is taken before the organization lookup, so the join sees k rows.
    """
    top = (with_days_waiting(active, as_of)
           .orderBy(F.col("days_waiting").desc(), F.col("animals_id").asc())
           .limit(k)
           .select("animals_id", "animal_name", "organization_id", "days_waiting"))
    ranked = top.withColumn(
        "rank", F.row_number().over(Window.orderBy(F.col("days_waiting").desc(),
                                                   F.col("animals_id").asc())).cast("int"))
    return (ranked.join(organization_names(latest_orgs), "organization_id", "left")
            .select("rank", "animals_id", "animal_name", "organization_id",
                    "organization_name", "days_waiting"))


def longest_waiting_by_group(active: DataFrame, as_of: dt.datetime, by: str = "organization_id",
                             k: int = 3) -> DataFrame:
    """Per group, the k dogs waiting longest.

    ``row_number() <= k`` lets Spark insert a group limit before the shuffle,
    so a large organization contributes at most k rows per map task.
    """
    w = Window.partitionBy(by).orderBy(F.col("days_waiting").desc(), F.col("animals_id").asc())
    return (with_days_waiting(active.where(F.col(by).isNotNull()), as_of)
            .withColumn("rank", F.row_number().over(w).cast("int"))
            .where(F.col("rank") <= k)
            .select(by, "rank", "animals_id", "days_waiting"))


def top_values(df: DataFrame, column: str, k: int, count_name: str = "dogs",
               count_expr: Column | None = None) -> DataFrame:
    """Most frequent non-NULL values of ``column``; rank = 1 + values with a higher count.

    Ranks come from the histogram of counts (how many values have each
    count), not from a window over every value: a rank is one plus the values
    of all higher counts. The histogram has one row per distinct count, at
    most about sqrt(2 * rows) of them, and at most ``k`` of its rows have a
    rank within ``k``, so that is all that is broadcast back to the values.
    """
    counts = (df.where(F.col(column).isNotNull()).groupBy(column)
              .agg((count_expr if count_expr is not None else F.count(F.lit(1))).alias(count_name)))
    higher = (Window.orderBy(F.col(count_name).desc())
              .rowsBetween(Window.unboundedPreceding, -1))
    ranks = (counts.groupBy(count_name).agg(F.count(F.lit(1)).alias("_values"))
             .select(count_name,
                     (F.coalesce(F.sum("_values").over(higher), F.lit(0)) + 1).cast("int")
                     .alias("rank"))
             .where(F.col("rank") <= k))
    return counts.join(F.broadcast(ranks), count_name).select(column, count_name, "rank")


def search_animals(active: DataFrame, dog_tags: DataFrame,
                   facets: dict[str, Sequence], tags: Sequence[str] = ()) -> DataFrame:
    """Faceted search: any value within a facet, all facets together.

    A facet value True/False matches a boolean column. Tag facets are a
    semi-join to (animals_id, tags) rows, so a dog is returned once.
    """
    cond = F.lit(True)
    for column, values in facets.items():
        cond = cond & F.col(column).isin(list(values))
    found = active.where(cond)
    if tags:
        wanted = dog_tags.where(F.col("tags").isin(list(tags))).select("animals_id").distinct()
        found = found.join(wanted, "animals_id", "left_semi")
    return found


def drill_down(active: DataFrame, levels: Sequence[str], count_name: str = "dogs") -> DataFrame:
    """Counts at each level of a hierarchy, with subtotals and a grand total (rollup).

    level 0 is the finest grouping; each higher level drops one more column.
    NULL values of a column form their own group at the finest levels.
    """
    n = len(levels)
    gid = F.grouping_id(*levels)
    grouped = active.rollup(*levels).agg(F.count(F.lit(1)).alias(count_name), gid.alias("_gid"))
    # grouping_id has one bit per column, first column highest; a rollup level
    # drops trailing columns, so its bits are 2^m - 1 for m dropped columns.
    level = F.lit(0)
    for m in range(1, n + 1):
        level = F.when(F.col("_gid") == (2 ** m - 1), F.lit(m)).otherwise(level)
    return grouped.select(*levels, level.cast("int").alias("level"), count_name)


def photo_carousel(active: DataFrame, photos: DataFrame, latest_orgs: DataFrame) -> DataFrame:
    """Each distinct photo of an active dog, with its name and organization."""
    distinct_photos = (photos.where(F.col("full_photo").isNotNull() & F.col("animals_id").isNotNull())
                       .select("animals_id", "full_photo").distinct())
    dogs = active.select("animals_id", "animal_name", "organization_id")
    return (distinct_photos.join(dogs, "animals_id")
            .join(organization_names(latest_orgs), "organization_id", "left")
            .select("animals_id", "full_photo", "animal_name", "organization_id",
                    "organization_name"))


def tag_sets(sightings: DataFrame) -> DataFrame:
    """Distinct (animals_id, normalized tag) over the given sightings."""
    return (sightings.where(F.col("rec.id").isNotNull())
            .select(F.col("rec.id").alias("animals_id"),
                    F.explode(F.array_distinct(F.filter(
                        F.transform("rec.tags", normalized_tag_or_null),
                        lambda t: t.isNotNull()))).alias("tags"))
            .distinct())


def active_tag_sets(active: DataFrame, sightings: DataFrame) -> DataFrame:
    return tag_sets(sightings).join(active.select("animals_id"), "animals_id", "left_semi")


# First elements of a tag pair handled per slice of one dog's tag set.
PAIR_ANCHORS = 64


def tag_cooccurrence(dog_tags: DataFrame, anchors: int = PAIR_ANCHORS) -> DataFrame:
    """Unordered tag pairs found together on a dog, with the number of dogs.

    The pairs are the result itself, so they are formed inside each dog's own
    tag set (one listing's tags) and counted with a partial aggregate; there
    is no join of the tag table with itself. A set's pairs are cut into
    slices of ``anchors`` first elements and the slices are rebalanced over
    tasks, so a single very long tag list neither builds all its pairs in one
    row nor in one task.
    """
    sets = (dog_tags.groupBy("animals_id").agg(F.array_sort(F.collect_set("tags")).alias("s"))
            .where(F.size("s") >= 2))
    slices = (sets.select("s", F.explode(F.sequence(F.lit(0), F.size("s") - 1,
                                                    F.lit(anchors))).alias("lo"))
              .hint("rebalance"))
    pairs = slices.select(F.explode(F.expr(
        f"flatten(transform(sequence(lo, least(lo + {anchors}, size(s)) - 1), i -> "
        "transform(slice(s, i + 2, size(s)), b -> named_struct('tag_a', s[i], 'tag_b', b))))"
    )).alias("p")).where(F.col("p").isNotNull())
    return (pairs.groupBy(F.col("p.tag_a").alias("tag_a"), F.col("p.tag_b").alias("tag_b"))
            .agg(F.count(F.lit(1)).alias("dogs")))


def breed_mix(active: DataFrame) -> DataFrame:
    """Per primary breed: dogs, share marked mixed, share with a secondary breed."""
    return (active.groupBy("primary_breed")
            .agg(F.count(F.lit(1)).alias("dogs"),
                 F.sum(F.when(F.col("mixed"), 1).otherwise(0)).alias("_mixed"),
                 F.count("mixed").alias("_mixed_known"),
                 F.count("secondary_breed").alias("_secondary"))
            .select("primary_breed", "dogs",
                    F.when(F.col("_mixed_known") > 0,
                           F.col("_mixed") / F.col("_mixed_known")).alias("mixed_share"),
                    (F.col("_secondary") / F.col("dogs")).alias("secondary_share")))


def description_mentions(dogs: DataFrame, word: str) -> DataFrame:
    """Dogs whose description mentions ``word`` (case ignored, whole word), with the count."""
    import re
    pattern = r"(?i)(?<![\p{L}\p{N}])" + re.escape(word) + r"(?![\p{L}\p{N}])"
    mentions = F.size(F.regexp_extract_all(F.coalesce(F.col("description"), F.lit("")),
                                           F.lit(pattern), F.lit(0)))
    return (dogs.withColumn("mentions", mentions.cast("int"))
            .where(F.col("mentions") > 0)
            .select("animals_id", "animal_name", "mentions"))


def waiting_time_by_org(active: DataFrame, latest_orgs: DataFrame, as_of: dt.datetime) -> DataFrame:
    stats = (with_days_waiting(active, as_of).groupBy("organization_id")
             .agg(F.count(F.lit(1)).alias("dogs"),
                  F.avg("days_waiting").alias("mean_days"),
                  F.max("days_waiting").cast("int").alias("max_days")))
    return (stats.join(organization_names(latest_orgs), "organization_id", "left")
            .select("organization_id", "organization_name", "dogs", "mean_days", "max_days"))


def org_directory(latest_orgs: DataFrame, active: DataFrame) -> DataFrame:
    counts = (active.where(F.col("organization_id").isNotNull())
              .groupBy(F.col("organization_id").alias("org_id"))
              .agg(F.count(F.lit(1)).alias("active_dogs")))
    return (latest_orgs.select("org_id", "name", "city", "state")
            .join(counts, "org_id", "left")
            .select("org_id", "name", "city", "state",
                    F.coalesce(F.col("active_dogs"), F.lit(0)).cast("bigint").alias("active_dogs")))


def photo_coverage(active: DataFrame, sightings: DataFrame) -> DataFrame:
    """Per organization, the share of active dogs with a photo in the given sightings."""
    with_photo = (sightings.where(F.col("rec.id").isNotNull()
                                  & F.exists("rec.photos.full", lambda u: u.isNotNull()))
                  .select(F.col("rec.id").alias("animals_id")).distinct()
                  .withColumn("_has", F.lit(1)))
    return (active.select("animals_id", "organization_id")
            .join(with_photo, "animals_id", "left")
            .groupBy("organization_id")
            .agg(F.count(F.lit(1)).alias("dogs"), F.count("_has").alias("with_photo"))
            .withColumn("share", F.col("with_photo") / F.col("dogs")))


# Waiting-time bands shown by the dashboard: (upper bound in days, label).
WAITING_BANDS = [(7, "under 1 week"), (28, "1-4 weeks"), (91, "1-3 months"),
                 (182, "3-6 months")]
WAITING_BAND_OVER = "6 months or more"


def waiting_band(days: str | Column) -> Column:
    d = F.col(days) if isinstance(days, str) else days
    out = F.lit(WAITING_BAND_OVER)
    for bound, label in reversed(WAITING_BANDS):
        out = F.when(d < bound, F.lit(label)).otherwise(out)
    return F.when(d.isNull(), F.lit("unknown")).otherwise(out)


def dashboard_columns(active: DataFrame, sightings: DataFrame, latest_orgs: DataFrame,
                      as_of: dt.datetime) -> DataFrame:
    """Per active dog: display name, waiting time and band, behavior, photos, tags, place.

    Photo and tag facts are aggregated per id from the latest pull's sightings
    (one shuffle; a dog's repeated identical lists merge map-side), then
    joined to the active dogs and organization names.
    """
    as_of_col = F.lit(as_of).cast("timestamp")
    per_dog = (sightings.where(F.col("rec.id").isNotNull())
               .select(F.col("rec.id").alias("animals_id"),
                       F.col("rec.photos.full").alias("photos"),
                       F.col("rec.primary_photo_cropped.full").alias("cropped"),
                       F.filter(F.transform("rec.tags", normalized_tag_or_null),
                                lambda t: t.isNotNull()).alias("tags"))
               .groupBy("animals_id")
               .agg(F.array_distinct(F.flatten(F.collect_set("photos"))).alias("photos"),
                    F.max("cropped").alias("primary_photo_url"),
                    F.array_sort(F.array_distinct(F.flatten(F.collect_set("tags")))).alias("tags")))
    behavior = F.concat_ws(", ", F.when(F.col("good_with_children"), F.lit("children")),
                           F.when(F.col("good_with_cats"), F.lit("cats")),
                           F.when(F.col("good_with_dogs"), F.lit("dogs")))
    days = days_between_utc_dates(parse_published("published"), as_of_col)
    return (active.join(per_dog, "animals_id", "left")
            .join(organization_names(latest_orgs), "organization_id", "left")
            .select("animals_id",
                    F.trim(F.col("animal_name")).alias("display_name"),
                    "organization_id", "organization_name",
                    F.concat_ws(", ", F.nullif(F.col("city"), F.lit("")), "state").alias("location"),
                    days.alias("days_waiting"),
                    waiting_band(days).alias("waiting_band"),
                    F.when(F.length(behavior) > 0, F.concat(F.lit("good with "), behavior))
                    .alias("good_with"),
                    F.coalesce(F.size(F.filter("photos", lambda p: p.isNotNull())), F.lit(0))
                    .alias("photo_count"),
                    "primary_photo_url",
                    F.coalesce(F.size("tags"), F.lit(0)).alias("tag_count"),
                    F.array_join("tags", ", ").alias("tags_display"),
                    "age", "size", "status"))
