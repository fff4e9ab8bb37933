"""The landing-zone listing and the run log: classify, log, and summarize.

Run-log times are text in 'yyyy-MM-dd HH:mm:ss' form; they are parsed only
when a report needs durations.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelterflow.functions.columns import classify_by_rules, log_text, parse_log_text
from shelterflow.operators.ordering import global_position

# Landed file names and the category each one is logged under; a later rule
# wins when several match.
ARRIVAL_RULES = [
    ("dog_listing_page", "Read In Pages of Dogs"),
    ("org_listing_page", "Read In Pages of Organizations"),
]

INGESTION_ENTRY = "Ingestion Timestamps"
INGESTION_CATEGORY = "Ingestion"
RAW_TO_STAGE_CATEGORY = "Raw To Stage Timestamps"
PRESENTATION_CATEGORY = "Stage to Presentation Timestamps"

LOG_COLUMNS = ["entry_name", "created_timestamp", "modified_timestamp", "timestamp_category"]


def _ts(value: dt.datetime | Column) -> Column:
    return value if isinstance(value, Column) else F.lit(value).cast("timestamp")


def data_files(listing: DataFrame) -> DataFrame:
    """Non-empty files whose name does not start with '_' or '.'."""
    return listing.where((F.col("size_bytes") > 0) & ~F.col("file_name").startswith("_")
                         & ~F.col("file_name").startswith("."))


def file_manifest(listing: DataFrame) -> DataFrame:
    """Data files with size and modification time as text."""
    return data_files(listing).select("path", "file_name", "size_bytes",
                                      log_text("modified_at").alias("modified_timestamp"))


def folder_date(path: str | Column) -> Column:
    """The pull date in raw/<yyyy-mm-dd>/..., also for re-delivered subfolders."""
    p = F.col(path) if isinstance(path, str) else path
    return F.try_to_date(F.get(F.split(p, "/"), F.lit(1)), "yyyy-MM-dd")


def classify_raw_files(listing: DataFrame) -> DataFrame:
    """Files, bytes and empty files per (pull folder date, category)."""
    category = classify_by_rules("file_name", ARRIVAL_RULES)
    return (listing.groupBy(folder_date("path").alias("folder_date"), category.alias("category"))
            .agg(F.count(F.lit(1)).alias("files"),
                 F.sum("size_bytes").cast("bigint").alias("total_bytes"),
                 F.sum(F.when(F.col("size_bytes") == 0, 1).otherwise(0)).cast("bigint")
                 .alias("empty_files")))


def _header_row(now_text: Column, *keep: str) -> list[Column]:
    return [*keep, F.lit(INGESTION_ENTRY).alias("entry_name"),
            now_text.alias("created_timestamp"), now_text.alias("modified_timestamp"),
            F.lit(INGESTION_CATEGORY).alias("timestamp_category")]


def _file_rows(listing: DataFrame, now: Column, *keep: str) -> DataFrame:
    """One categorized row per landed file; ``now`` is the run time of the row's pull."""
    files = listing.select(*keep, F.col("file_name").alias("entry_name"),
                           log_text("modified_at").alias("created_timestamp"),
                           log_text("modified_at").alias("modified_timestamp"),
                           F.col("file_name").alias("timestamp_category"),
                           log_text(now).alias("_now_text"))
    files = files.withColumn(
        "modified_timestamp",
        F.when(F.col("timestamp_category").contains("Ingestion"), F.col("_now_text"))
        .otherwise(F.col("modified_timestamp")))
    return (files.withColumn("timestamp_category",
                             classify_by_rules("entry_name", ARRIVAL_RULES,
                                               F.col("timestamp_category")))
            .drop("_now_text"))


def log_raw_arrivals(listing: DataFrame, now: dt.datetime | Column) -> DataFrame:
    """A header row for the run plus one categorized row per landed file."""
    spark = listing.sparkSession
    header = spark.range(1).select(*_header_row(log_text(_ts(now))))
    return header.unionByName(_file_rows(listing, _ts(now)))


def log_raw_arrivals_by_pull(listing: DataFrame, pulls: DataFrame) -> DataFrame:
    """:func:`log_raw_arrivals` for several pulls at once, with their snapshot_at.

    ``pulls`` holds one row per pull (snapshot_at); each landed file goes to
    the pull of its folder date. That table is one row per weekly run, so it
    is broadcast to the listing.
    """
    days = F.broadcast(pulls.select("snapshot_at", F.to_date("snapshot_at").alias("_day")))
    files = listing.join(days, folder_date("path") == F.col("_day")).drop("_day")
    header = pulls.select(*_header_row(log_text("snapshot_at"), "snapshot_at"))
    return header.unionByName(_file_rows(files, F.col("snapshot_at"), "snapshot_at"))


def log_arrivals_without_pull(listing: DataFrame, pulls: DataFrame, now: dt.datetime) -> DataFrame:
    """One categorized row per landed file whose folder has no date or not that of a pull."""
    days = F.broadcast(pulls.select(F.to_date("snapshot_at").alias("_day")).distinct())
    return _file_rows(listing.join(days, folder_date("path") == F.col("_day"), "left_anti"),
                      _ts(now))


STEP_TIME_FORMAT = "%Y-%m-%d %H:%M:%S"


def step_row(spark, entry: str, category: str, begin: dt.datetime, end: dt.datetime) -> DataFrame:
    """One run-log row for a finished step."""
    return spark.createDataFrame(
        [(entry, begin.strftime(STEP_TIME_FORMAT), end.strftime(STEP_TIME_FORMAT), category)],
        ", ".join(f"{c} STRING" for c in LOG_COLUMNS))


def step_rows(spark, entry: str, category: str, begin: dt.datetime, end: dt.datetime,
              pulls: list[dt.datetime]) -> DataFrame:
    """One run-log row per pull (with its snapshot_at) for a step that ran for all of them."""
    times = (begin.strftime(STEP_TIME_FORMAT), end.strftime(STEP_TIME_FORMAT))
    return spark.createDataFrame(
        [(p, entry, *times, category) for p in pulls],
        "snapshot_at TIMESTAMP, " + ", ".join(f"{c} STRING" for c in LOG_COLUMNS))


def log_timeline(log: DataFrame) -> DataFrame:
    """The whole log in time order with an explicit 1-based position."""
    ordered = global_position(log, ["modified_timestamp", "entry_name", "created_timestamp",
                                    "timestamp_category"])
    return ordered.select("position", *LOG_COLUMNS)


def admin_log(log: DataFrame) -> DataFrame:
    """Each logged step with parsed start, end and duration in seconds."""
    started = parse_log_text("created_timestamp")
    ended = parse_log_text("modified_timestamp")
    return (log.select("entry_name", "timestamp_category", started.alias("started"),
                       ended.alias("ended"))
            .withColumn("duration_seconds",
                        (F.unix_micros(F.col("ended").cast("timestamp"))
                         - F.unix_micros(F.col("started").cast("timestamp"))) / 1_000_000)
            .withColumn("duration_seconds", F.col("duration_seconds").cast("bigint")))


def admin_log_summary(log: DataFrame) -> DataFrame:
    """Per day and category: first start, last end, entries and total step time."""
    return (admin_log(log).where(F.col("started").isNotNull())
            .groupBy(F.to_date("started").alias("run_date"), "timestamp_category")
            .agg(F.min("started").alias("first_start"), F.max("ended").alias("last_end"),
                 F.count(F.lit(1)).alias("entries"),
                 F.sum("duration_seconds").cast("bigint").alias("total_seconds")))


def landing_reconciliation(listing: DataFrame, animal_pages: DataFrame,
                           organization_pages: DataFrame) -> DataFrame:
    """Per pull date: landed page files against page files that reached the tables."""
    page_name = (F.col("file_name").endswith(".json")
                 & (F.col("file_name").contains("dog_listing_page")
                    | F.col("file_name").contains("org_listing_page")))
    landed = (listing.where(page_name)
              .select(folder_date("path").alias("folder_date"), "file_name").distinct()
              .withColumn("_landed", F.lit(1)))
    tables = (animal_pages.select("file_name", "snapshot_at")
              .unionByName(organization_pages.select("file_name", "snapshot_at"))
              .select(F.to_date("snapshot_at").alias("folder_date"), "file_name").distinct()
              .withColumn("_table", F.lit(1)))
    both = landed.join(tables, ["folder_date", "file_name"], "full_outer")
    return (both.groupBy("folder_date")
            .agg(F.count("_landed").alias("landed"), F.count("_table").alias("in_tables"),
                 F.count(F.when(F.col("_table").isNull(), 1)).alias("landed_only"),
                 F.count(F.when(F.col("_landed").isNull(), 1)).alias("tables_only")))
