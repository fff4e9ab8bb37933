"""Collapse sightings into distinct versions, and pick one version per key.

Collapsing groups sightings by every attribute column, so a record that is
identical on several pages becomes one row with its page range and count,
while a record whose attributes changed between pages keeps one row per
version. Picking one row per key then resolves those versions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelterflow import schemas
from shelterflow.functions.columns import normalized_tag_or_null, trim_space_and_tab
from shelterflow.operators.ordering import global_position


def collapse(flat: DataFrame, attributes: Sequence[str], by: Sequence[str] = ()) -> DataFrame:
    """Group by ``by`` + ``attributes`` (NULLs group together) with lineage columns.

    cnt counts sightings with a non-NULL page (not distinct pages). The
    aggregate runs partial-then-final around one exchange, so a hot key is
    combined map-side before it is shuffled.
    """
    return (flat.groupBy(*by, *attributes)
            .agg(F.min("current_page").alias("min_current_page"),
                 F.max("current_page").alias("max_current_page"),
                 F.count("current_page").alias("cnt"),
                 F.min("processed_date").alias("min_processed_date"),
                 F.max("processed_date").alias("max_processed_date")))


def collapse_animals(flat_animals: DataFrame) -> DataFrame:
    """All sightings of all pulls -> one row per distinct 32-attribute combination."""
    return collapse(flat_animals, schemas.ANIMAL_COLUMNS).select(*schemas.STAGE_ANIMAL_COLUMNS)


def merge_versions(known: DataFrame, new: DataFrame) -> DataFrame:
    """Two collapsed animal tables of different pulls as one, as if collapsed together."""
    return (known.unionByName(new).groupBy(*schemas.ANIMAL_COLUMNS)
            .agg(F.min("min_current_page").alias("min_current_page"),
                 F.max("max_current_page").alias("max_current_page"),
                 F.sum("cnt").alias("cnt"),
                 F.min("min_processed_date").alias("min_processed_date"),
                 F.max("max_processed_date").alias("max_processed_date"))
            .select(*schemas.STAGE_ANIMAL_COLUMNS))


def collapse_organizations(flat_orgs: DataFrame) -> DataFrame:
    """All organization sightings -> one row per distinct 23-attribute combination."""
    return (collapse(flat_orgs, schemas.ORGANIZATION_COLUMNS)
            .select(*schemas.STAGE_ORGANIZATION_COLUMNS))


def stage_animals(flat_animals: DataFrame) -> DataFrame:
    """Each pull collapsed on its own: one row per (pull, distinct animal version)."""
    return (collapse(flat_animals, schemas.ANIMAL_COLUMNS, by=["processed_date"])
            .select(*schemas.STAGE_ANIMAL_COLUMNS))


def stage_organizations(flat_orgs: DataFrame) -> DataFrame:
    """Each pull collapsed on its own: one row per (pull, distinct organization version)."""
    return (collapse(flat_orgs, schemas.ORGANIZATION_COLUMNS, by=["processed_date"])
            .select(*schemas.STAGE_ORGANIZATION_COLUMNS))


def _first_by_order(df: DataFrame, keys: Sequence[str], order: Sequence[Column],
                    columns: Sequence[str]) -> DataFrame:
    """Keep the row with the smallest ``order`` tuple per key, as an aggregate.

    Ties break on the values of ``columns``, one after the other.
    ``min(struct(order..., columns...))`` is an aggregate with a partial step,
    so no window sort over a whole key group is needed and hot keys combine
    map-side. Struct ordering is field by field, NULL first, strings by code
    point and false before true. The keys are taken from the grouping itself, so a
    join on them finds the rows where the aggregate left them.
    """
    packed = F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order)],
                      *[F.col(c) for c in columns if c not in keys]).alias("_best")
    return (df.groupBy(*keys).agg(F.min(packed).alias("_best"))
            .select(*[F.col(c if c in keys else f"_best.{c}").alias(c) for c in columns]))


def latest_per_key(stage: DataFrame) -> DataFrame:
    """One staged dog row per (animals_id, pull): highest max_current_page wins.

    Ties break on the 32 attribute values, ascending, NULL first. Rows with a
    NULL animals_id are dropped here.
    """
    order = [F.col("max_current_page").isNull(), -F.col("max_current_page")]
    return _first_by_order(stage.where(F.col("animals_id").isNotNull()),
                           ["animals_id", "min_processed_date"], order,
                           schemas.STAGE_ANIMAL_COLUMNS)


def latest_organizations(stage_orgs: DataFrame) -> DataFrame:
    """One organization row per (org_id, pull): highest max_current_page, then smallest name."""
    order = [F.col("max_current_page").isNull(), -F.col("max_current_page"),
             F.col("name").isNull(), F.col("name")]
    return _first_by_order(stage_orgs.where(F.col("org_id").isNotNull()),
                           ["org_id", "min_processed_date"], order,
                           schemas.STAGE_ORGANIZATION_COLUMNS)


def normalized_tags(tags: DataFrame) -> DataFrame:
    """Tag rows with the tag normalized; NULL and empty results dropped."""
    return (tags.withColumn("tags", normalized_tag_or_null("tags"))
            .where(F.col("tags").isNotNull()))


def tag_vocabulary(tags: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Distinct normalized tags, sorted by code point, with a 1-based position.

    With ``by`` (such as the pull), each group gets its own vocabulary and
    positions, all computed in one pass.
    """
    distinct = normalized_tags(tags.select(*by, "tags")).distinct()
    return global_position(distinct, ["tags"], by=by).select(*by, "position", "tags")


def dog_tag_links(sightings: DataFrame, per_pull: bool = False) -> DataFrame:
    """One row per (animals_id, normalized tag) with first/last seen and sightings.

    Each sighting's list is normalized and de-duplicated in the row before it
    is exploded, so a tag repeated in one list counts once for that sighting
    and the only shuffle is the final aggregate on (animals_id, tags).
    ``per_pull`` keeps the pulls apart: one row per (pull, animals_id, tag).
    """
    per_sighting = (sightings.where(F.col("rec.id").isNotNull())
                    .select(F.col("rec.id").alias("animals_id"),
                            F.col("snapshot_at").alias("processed_date"),
                            F.explode(F.array_distinct(F.filter(
                                F.transform("rec.tags", normalized_tag_or_null),
                                lambda t: t.isNotNull()))).alias("tags")))
    keys = ["processed_date", "animals_id", "tags"] if per_pull else ["animals_id", "tags"]
    return (per_sighting.groupBy(*keys)
            .agg(F.min("processed_date").alias("first_seen"),
                 F.max("processed_date").alias("last_seen"),
                 F.count(F.lit(1)).alias("sightings")))


def tag_normalization_audit(tags: DataFrame) -> DataFrame:
    """Which raw spellings collapse into each normalized tag, with occurrences.

    both_trimmed strips leading and trailing spaces and tabs from the
    normalized tag, showing tags that stay apart only by trailing white space.
    """
    raw = tags.where(F.col("tags").isNotNull()).select(F.col("tags").alias("raw"))
    return (raw.groupBy("raw").agg(F.count(F.lit(1)).alias("sightings"))
            .withColumn("normalized", normalized_tag_or_null("raw"))
            .where(F.col("normalized").isNotNull())
            .select("normalized", "raw", trim_space_and_tab("normalized").alias("both_trimmed"),
                    "sightings"))
