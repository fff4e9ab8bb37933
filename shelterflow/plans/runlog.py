"""Plans over the landing-zone listing and the run log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelterflow.operators import runlog
from shelterflow.plans.context import Listings


def file_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Data files of the landing zone with size and modification time as text."""
    return runlog.file_manifest(Listings(spark, data_dir).landed.landing_files())


def classify_raw_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files and bytes per pull folder and name-rule category."""
    return runlog.classify_raw_files(Listings(spark, data_dir).landed.landing_files())


def log_raw_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arrival log rows for the landing zone, stamped with the listing's latest time.

    The run's clock is the latest modification time in the listing, truncated to
    the second, so the rows are reproducible from the data.
    """
    listing = Listings(spark, data_dir).landed.landing_files()
    now = listing.agg(F.date_trunc("second", F.max("modified_at"))).first()[0]
    return runlog.log_raw_arrivals(listing, now)


def log_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole run log in time order with positions."""
    return runlog.log_timeline(Listings(spark, data_dir).landed.run_log())


def admin_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each logged step with parsed start, end and duration."""
    return runlog.admin_log(Listings(spark, data_dir).landed.run_log())


def admin_log_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The run log per day and category: first start, last end, entries, total seconds."""
    return runlog.admin_log_summary(Listings(spark, data_dir).landed.run_log())


def landing_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed page files against page files in the page tables, per pull date."""
    ctx = Listings(spark, data_dir)
    return runlog.landing_reconciliation(ctx.landed.landing_files(), ctx.animal_pages,
                                         ctx.organization_pages)


# ------------------------------------------------------------ reference SQL

FILE_MANIFEST_SQL = """
SELECT path, file_name, size_bytes, strftime(modified_at, '%Y-%m-%d %H:%M:%S') AS modified_timestamp
FROM landing_files
WHERE size_bytes > 0 AND NOT starts_with(file_name, '_') AND NOT starts_with(file_name, '.')"""

CATEGORY_SQL = """CASE WHEN contains(file_name, 'org_listing_page') THEN 'Read In Pages of Organizations'
       WHEN contains(file_name, 'dog_listing_page') THEN 'Read In Pages of Dogs'
       ELSE file_name END"""

CLASSIFY_RAW_FILES_SQL = f"""
SELECT TRY_CAST(split_part(path, '/', 2) AS DATE) AS folder_date, {CATEGORY_SQL} AS category,
  COUNT(*) AS files, CAST(SUM(size_bytes) AS BIGINT) AS total_bytes,
  CAST(SUM(CASE WHEN size_bytes = 0 THEN 1 ELSE 0 END) AS BIGINT) AS empty_files
FROM landing_files GROUP BY ALL"""

LOG_RAW_ARRIVALS_SQL = f"""
WITH clock AS (SELECT strftime(date_trunc('second', MAX(modified_at)), '%Y-%m-%d %H:%M:%S') AS now
               FROM landing_files)
SELECT 'Ingestion Timestamps' AS entry_name, now AS created_timestamp, now AS modified_timestamp,
  'Ingestion' AS timestamp_category FROM clock
UNION ALL
SELECT file_name, strftime(modified_at, '%Y-%m-%d %H:%M:%S'),
  CASE WHEN contains(file_name, 'Ingestion') THEN now
       ELSE strftime(modified_at, '%Y-%m-%d %H:%M:%S') END,
  {CATEGORY_SQL}
FROM landing_files, clock"""

LOG_TIMELINE_SQL = """
SELECT CAST(row_number() OVER (ORDER BY modified_timestamp COLLATE "C", entry_name COLLATE "C",
  created_timestamp COLLATE "C", timestamp_category COLLATE "C") AS INTEGER) AS position,
  entry_name, created_timestamp, modified_timestamp, timestamp_category
FROM run_log"""

ADMIN_LOG_SQL = """
SELECT entry_name, timestamp_category,
  try_strptime(created_timestamp, '%Y-%m-%d %H:%M:%S') AS started,
  try_strptime(modified_timestamp, '%Y-%m-%d %H:%M:%S') AS ended,
  CAST(epoch(try_strptime(modified_timestamp, '%Y-%m-%d %H:%M:%S'))
       - epoch(try_strptime(created_timestamp, '%Y-%m-%d %H:%M:%S')) AS BIGINT) AS duration_seconds
FROM run_log"""

ADMIN_LOG_SUMMARY_SQL = f"""
SELECT CAST(started AS DATE) AS run_date, timestamp_category, MIN(started) AS first_start,
  MAX(ended) AS last_end, COUNT(*) AS entries, CAST(SUM(duration_seconds) AS BIGINT) AS total_seconds
FROM ({ADMIN_LOG_SQL}) WHERE started IS NOT NULL GROUP BY ALL"""

LANDING_RECONCILIATION_SQL = """
WITH landed AS (
  SELECT DISTINCT TRY_CAST(split_part(path, '/', 2) AS DATE) AS folder_date, file_name
  FROM landing_files
  WHERE ends_with(file_name, '.json')
    AND (contains(file_name, 'dog_listing_page') OR contains(file_name, 'org_listing_page'))),
tabled AS (
  SELECT DISTINCT CAST(snapshot_at AS DATE) AS folder_date, file_name FROM (
    SELECT file_name, snapshot_at FROM animal_pages
    UNION ALL SELECT file_name, snapshot_at FROM organization_pages))
SELECT coalesce(l.folder_date, t.folder_date) AS folder_date, COUNT(l.file_name) AS landed,
  COUNT(t.file_name) AS in_tables,
  COUNT(*) FILTER (WHERE t.file_name IS NULL) AS landed_only,
  COUNT(*) FILTER (WHERE l.file_name IS NULL) AS tables_only
FROM landed l FULL OUTER JOIN tabled t ON l.folder_date = t.folder_date AND l.file_name = t.file_name
GROUP BY 1"""
