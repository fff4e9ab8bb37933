"""Checks on landed pages before they are published.

A pull that lost pages looks, to the registry, like a wave of delistings, so
these checks find error bodies that were never refetched, gaps in page
numbers, records without ids, duplicated files, late fetches, and records that
point at organizations the pull does not list.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelterflow import schemas
from shelterflow.functions.columns import insert_before_json, published_form
from shelterflow.operators.reshape import distinct_files

PAGE_BLOCK = 1_000_000
RETRY_MARKER = "_retry1"


def _sources(animal_pages: DataFrame, organization_pages: DataFrame, columns: list[str | Column]):
    a = animal_pages.select(F.lit("animal_pages").alias("source"), *columns)
    o = organization_pages.select(F.lit("organization_pages").alias("source"), *columns)
    return a.unionByName(o)


def present_pages(pages: DataFrame) -> DataFrame:
    """Distinct (snapshot_at, organization, page) of pages that hold records."""
    return (distinct_files(pages.select("file_name", "snapshot_at", "request", "pagination",
                                        "error", F.col("animals.id").isNull().alias("_no_array")))
            .where(F.col("error").isNull() & ~F.col("_no_array"))
            .select("snapshot_at", F.col("request.organization").alias("organization"),
                    F.col("pagination.current_page").alias("page"))
            .where(F.col("page").isNotNull())
            .distinct())


def page_gaps(pages: DataFrame, chunk: int = 4096) -> DataFrame:
    """Page numbers missing between present pages of one organization's block.

    Every integer between a block's lowest and highest present page is
    generated and the present ones are removed with an anti-join on the full
    key. Ranges are generated in chunks of ``chunk`` numbers, so one large
    organization's range is spread over many rows before the join shuffles it.
    """
    present = present_pages(pages).withColumn(
        "block", F.floor((F.col("page") - 1) / PAGE_BLOCK))
    bounds = present.groupBy("snapshot_at", "organization", "block").agg(
        F.min("page").alias("lo"), F.max("page").alias("hi"))
    starts = bounds.select("snapshot_at", "organization", "hi",
                           F.explode(F.sequence("lo", "hi", F.lit(chunk).cast("bigint")))
                           .alias("start"))
    candidates = starts.select(
        "snapshot_at", "organization",
        F.explode(F.sequence("start", F.least(F.col("start") + (chunk - 1), F.col("hi"))))
        .alias("page"))
    return (candidates.join(present.select("snapshot_at", "organization", "page"),
                            ["snapshot_at", "organization", "page"], "left_anti")
            .select("snapshot_at", "organization", F.col("page").alias("missing_page")))


def error_pages(animal_pages: DataFrame, organization_pages: DataFrame) -> DataFrame:
    """Error bodies per (source, pull, status), and how many a refetch recovered."""
    cols = ["file_name", "snapshot_at", F.col("error.status").alias("error_status"),
            F.col("error").isNotNull().alias("is_error")]
    pages = _sources(animal_pages, organization_pages, cols)
    errors = pages.where("is_error").select("source", "file_name", "snapshot_at",
                                            "error_status").distinct()
    good = (pages.where(~F.col("is_error")).select("source", F.col("file_name").alias("retry_name"))
            .distinct().withColumn("recovered", F.lit(1)))
    return (errors.withColumn("retry_name", insert_before_json("file_name", RETRY_MARKER))
            .join(good, ["source", "retry_name"], "left")
            .groupBy("source", "snapshot_at", "error_status")
            .agg(F.count_distinct("file_name").alias("error_files"),
                 F.count_distinct(F.when(F.col("recovered") == 1, F.col("file_name")))
                 .alias("recovered"))
            .withColumn("unrecovered", F.col("error_files") - F.col("recovered")))


def duplicate_pages(animal_pages: DataFrame, organization_pages: DataFrame) -> DataFrame:
    """Page files landed more than once, per source."""
    pages = _sources(animal_pages, organization_pages, ["file_name", "snapshot_at"])
    return (pages.groupBy("source", "file_name")
            .agg(F.min("snapshot_at").alias("snapshot_at"), F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") > 1)
            .select("source", "file_name", "snapshot_at", "copies"))


def late_pages(animal_pages: DataFrame, organization_pages: DataFrame,
               late_after_hours: int = 24, next_pull_days: int = 7) -> DataFrame:
    """Pages fetched more than a day after their pull started."""
    cols = ["file_name", "snapshot_at", "fetched_at"]
    pages = _sources(distinct_files(animal_pages.select(*cols)),
                     distinct_files(organization_pages.select(*cols)), cols)
    seconds = F.unix_micros("fetched_at") - F.unix_micros("snapshot_at")
    return (pages.where(seconds > late_after_hours * 3600 * 1_000_000)
            .select("source", "file_name", "snapshot_at", "fetched_at",
                    F.floor(seconds / (3600 * 1_000_000)).cast("bigint").alias("hours_late"),
                    (seconds >= next_pull_days * 86400 * 1_000_000).alias("after_next_pull")))


def quarantine(animal_pages: DataFrame, organization_pages: DataFrame) -> DataFrame:
    """Items that cannot be staged: error bodies, pages without records, records without id."""
    # Of the records only the ids are read.
    a = distinct_files(animal_pages.withColumn("animals", F.col("animals.id")))
    o = distinct_files(organization_pages.withColumn("organizations", F.col("organizations.id")))

    def page_level(df: DataFrame, source: str, records: str) -> DataFrame:
        return df.select(
            F.lit(source).alias("source"), "file_name", "snapshot_at",
            F.when(F.col("error").isNotNull(), "error_body")
            .when(F.col(records).isNull(), "no_records").alias("reason"),
            F.col("error.status").alias("error_status"),
            F.lit(None).cast("int").alias("position")).where(F.col("reason").isNotNull())

    null_ids = (a.where(F.col("error").isNull() & F.col("animals").isNotNull())
                .select("file_name", "snapshot_at", F.posexplode("animals").alias("pos", "rec"))
                .where(F.col("rec").isNull())
                .select(F.lit("animal_pages").alias("source"), "file_name", "snapshot_at",
                        F.lit("null_id").alias("reason"),
                        F.lit(None).cast("int").alias("error_status"),
                        (F.col("pos") + 1).cast("int").alias("position")))
    return (page_level(a, "animal_pages", "animals")
            .unionByName(page_level(o, "organization_pages", "organizations"))
            .unionByName(null_ids))


def validate_snapshot(animal_pages: DataFrame, sightings: DataFrame, gaps: DataFrame) -> DataFrame:
    """One row per pull with the counts that decide whether it may be published."""
    names = animal_pages.select("file_name", "snapshot_at",
                                F.col("error").isNotNull().alias("is_error"))
    per_file = names.groupBy("snapshot_at", "file_name").agg(
        F.count(F.lit(1)).alias("rows"), F.max("is_error").alias("is_error"))
    good = (per_file.where(~F.col("is_error"))
            .select("snapshot_at", F.col("file_name").alias("retry_name")))
    unrecovered = (per_file.where("is_error")
                   .withColumn("retry_name", insert_before_json("file_name", RETRY_MARKER))
                   .join(good, ["snapshot_at", "retry_name"], "left_anti")
                   .groupBy("snapshot_at").agg(F.count(F.lit(1)).alias("unrecovered_errors")))
    files = per_file.groupBy("snapshot_at").agg(
        F.count(F.lit(1)).alias("pages"),
        F.sum(F.when(F.col("rows") > 1, 1).otherwise(0)).cast("bigint").alias("duplicate_files"))
    nulls = (sightings.where(F.col("rec.id").isNull()).groupBy("snapshot_at")
             .agg(F.count(F.lit(1)).alias("null_ids")))
    missing = gaps.groupBy("snapshot_at").agg(F.count(F.lit(1)).alias("missing_pages"))
    out = (files.join(unrecovered, "snapshot_at", "left")
           .join(missing, "snapshot_at", "left")
           .join(nulls, "snapshot_at", "left"))
    zero = F.lit(0).cast("bigint")
    out = out.select("snapshot_at", "pages",
                     F.coalesce("unrecovered_errors", zero).alias("unrecovered_errors"),
                     F.coalesce("missing_pages", zero).alias("missing_pages"),
                     F.coalesce("null_ids", zero).alias("null_ids"),
                     "duplicate_files")
    return out.withColumn("passed", (F.col("unrecovered_errors") == 0)
                          & (F.col("missing_pages") == 0) & (F.col("null_ids") == 0))


def conflicting_copies(stage: DataFrame) -> DataFrame:
    """Ids staged more than once in a pull, with the attribute columns that differ.

    A column differs when its values are not all equal across the copies,
    NULLs equal each other: min and max disagree, or some but not all are NULL.
    Everything is computed by one aggregate on (pull, id).
    """
    aggs = [F.count(F.lit(1)).alias("versions")]
    for c in schemas.ANIMAL_COLUMNS:
        aggs += [F.min(c).alias(f"_min_{c}"), F.max(c).alias(f"_max_{c}"),
                 F.count(c).alias(f"_n_{c}")]
    grouped = (stage.where(F.col("animals_id").isNotNull())
               .groupBy(F.col("min_processed_date").alias("snapshot_at"), "animals_id")
               .agg(*aggs).where(F.col("versions") > 1))
    flags = [F.when((F.col(f"_min_{c}") != F.col(f"_max_{c}"))
                    | ((F.col(f"_n_{c}") > 0) & (F.col(f"_n_{c}") < F.col("versions"))),
                    F.lit(c)) for c in schemas.ANIMAL_COLUMNS]
    return grouped.select("snapshot_at", "animals_id", "versions",
                          F.array_sort(F.filter(F.array(*flags), lambda x: x.isNotNull()))
                          .alias("differing_columns"))


def listed_organizations(organization_pages: DataFrame) -> DataFrame:
    """Distinct (snapshot_at, org_id) listed on the organization pages of each pull."""
    from shelterflow.operators.reshape import explode_sightings
    return (explode_sightings(organization_pages, "organizations", ["id"], dedupe=False)
            .select("snapshot_at", F.col("rec.id").alias("org_id"))
            .where(F.col("org_id").isNotNull()).distinct())


def orphan_animals(sightings: DataFrame, orgs: DataFrame) -> DataFrame:
    """Animals whose organization id is NULL or not listed in the same pull."""
    s = (sightings.where(F.col("rec.id").isNotNull())
         .select("snapshot_at", F.col("rec.id").alias("animals_id"),
                 F.col("rec.organization_id").alias("organization_id")).distinct())
    known = orgs.select("snapshot_at", F.col("org_id").alias("organization_id"))
    return s.join(known, ["snapshot_at", "organization_id"], "left_anti").select(
        "snapshot_at", "animals_id", "organization_id")


def organizations_without_listings(orgs: DataFrame, sightings: DataFrame) -> DataFrame:
    """Organizations listed in a pull with no animal sighting in that pull."""
    listed = (sightings.select("snapshot_at", F.col("rec.organization_id").alias("org_id"))
              .where(F.col("org_id").isNotNull()).distinct())
    return orgs.join(listed, ["snapshot_at", "org_id"], "left_anti").select("snapshot_at", "org_id")


def published_at_parse_audit(sightings: DataFrame) -> DataFrame:
    """Sightings per pull by the form of their publication date."""
    return (sightings.groupBy("snapshot_at", published_form("rec.published_at").alias("format"))
            .agg(F.count(F.lit(1)).alias("sightings")))


def partial_pulls(pages: DataFrame, calendar: DataFrame) -> DataFrame:
    """Organizations with records in pulls k-1 and k+1 but none in pull k.

    Record counts per (organization, pull) are aggregated first. Within one
    organization (a window over at most one row per pull), a pull with
    records whose next pull with records is two pulls later brackets exactly
    one empty pull.
    """
    files = distinct_files(pages.select("file_name", "snapshot_at", "request", "error",
                                        F.size("animals.id").alias("n")))
    n = F.when(F.col("error").isNull(), F.greatest(F.col("n"), F.lit(0))).otherwise(0)
    idx = F.broadcast(calendar.select("snapshot_at", "pull_index"))
    seen = (files.groupBy(F.col("request.organization").alias("organization"), "snapshot_at")
            .agg(F.sum(n).alias("records"))
            .where(F.col("records") > 0)
            .join(idx, "snapshot_at"))
    w = Window.partitionBy("organization").orderBy("pull_index")
    gaps = (seen.withColumn("next_index", F.lead("pull_index").over(w))
            .withColumn("records_after", F.lead("records").over(w))
            .where(F.col("next_index") == F.col("pull_index") + 2)
            .select("organization", (F.col("pull_index") + 1).alias("k"),
                    F.col("records").alias("records_before"), "records_after"))
    return (gaps.join(F.broadcast(calendar.select(F.col("pull_index").alias("k"), "snapshot_at")),
                      "k")
            .select("snapshot_at", "organization",
                    F.col("records_before").cast("bigint"), F.col("records_after").cast("bigint")))
