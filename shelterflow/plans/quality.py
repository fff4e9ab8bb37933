"""Plans that check landed pages before publishing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelterflow import schemas
from shelterflow.operators import json_fields, quality
from shelterflow.plans.context import Listings
from shelterflow.plans.staging import (FLAT_ANIMALS_SQL, SIGHTINGS_SQL, STAGE_ANIMALS_SQL)
from shelterflow.session import new_run_path
from shelterflow.sources import tables
from shelterflow.sources.landing_zone import LandingZone


def page_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Page numbers missing from an organization's listing in a pull."""
    return quality.page_gaps(Listings(spark, data_dir).animal_pages)


def error_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Error bodies per source, pull and status, with how many a refetch recovered."""
    ctx = Listings(spark, data_dir)
    return quality.error_pages(ctx.animal_pages, ctx.organization_pages)


def duplicate_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Page files landed more than once."""
    ctx = Listings(spark, data_dir)
    return quality.duplicate_pages(ctx.animal_pages, ctx.organization_pages)


def late_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pages fetched over a day after their pull started; flags those after the next pull."""
    ctx = Listings(spark, data_dir)
    return quality.late_pages(ctx.animal_pages, ctx.organization_pages)


def quarantine_bad_pages(spark: SparkSession, data_dir: str, table: str | None = None
                         ) -> DataFrame:
    """Write error bodies, pages without a records array and records without an id to a table.

    Each pull has a folder of its own in ``table``, so a second run replaces its items.
    """
    ctx = Listings(spark, data_dir)
    items = quality.quarantine(ctx.animal_pages, ctx.organization_pages)
    table = table or new_run_path(spark, "quarantine")
    tables.replace_partitions(
        items.withColumn("run", F.date_format("snapshot_at", "yyyyMMdd'T'HHmmss")), table, ["run"],
        rebalance=True)
    return spark.read.schema(items.schema).parquet(table).select(*items.columns)


def landed_schema_history(spark: SparkSession, zone: str, root: str | None = None) -> DataFrame:
    """Which fields and types the JSON page files of a landing zone hold, from pull to pull.

    Under ``root`` it writes the ``field_counts`` of each pull and the ``field_changes``: the
    fields that are new or gone since the pull before.
    """
    root = root or new_run_path(spark, "landed-fields")
    tables.replace_table(json_fields.field_counts(LandingZone(spark, zone).documents()),
                         f"{root}/field_counts")
    counts = spark.read.parquet(f"{root}/field_counts")
    tables.replace_table(json_fields.field_changes(counts), f"{root}/field_changes")
    return json_fields.field_history(counts)


def validate_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per pull: unrecovered errors, missing pages, NULL ids, duplicates, and a verdict."""
    ctx = Listings(spark, data_dir)
    return quality.validate_snapshot(ctx.animal_pages, ctx.sightings("id"),
                                     quality.page_gaps(ctx.animal_pages))


def conflicting_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Animals staged more than once in a pull, naming the differing columns."""
    return quality.conflicting_copies(Listings(spark, data_dir).stage_animals)


def orphan_animals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Animals whose organization is missing or not listed in the same pull."""
    ctx = Listings(spark, data_dir)
    return quality.orphan_animals(ctx.sighting_set("id", "organization_id"),
                                  quality.listed_organizations(ctx.organization_pages))


def organizations_without_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Organizations present in a pull with no animal sighting in it."""
    ctx = Listings(spark, data_dir)
    return quality.organizations_without_listings(
        quality.listed_organizations(ctx.organization_pages),
        ctx.sighting_set("organization_id"))


def published_at_parse_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sightings per pull by the form of their publication date."""
    return quality.published_at_parse_audit(Listings(spark, data_dir).sightings("published_at"))


def partial_pull_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Organizations whose records vanished for exactly one pull."""
    ctx = Listings(spark, data_dir)
    return quality.partial_pulls(ctx.animal_pages, ctx.calendar)


# ------------------------------------------------------------ reference SQL

PAGE_GAPS_SQL = """
WITH files AS (SELECT DISTINCT ON (file_name) * FROM animal_pages),
present AS (
  SELECT DISTINCT snapshot_at, request.organization AS organization,
    pagination.current_page AS page
  FROM files WHERE error IS NULL AND animals IS NOT NULL AND pagination.current_page IS NOT NULL),
nexts AS (
  SELECT *, lead(page) OVER (PARTITION BY snapshot_at, organization, (page - 1) // 1000000
                             ORDER BY page) AS nxt
  FROM present)
SELECT snapshot_at, organization, missing_page FROM (
  SELECT snapshot_at, organization, unnest(range(page + 1, nxt)) AS missing_page
  FROM nexts WHERE nxt > page + 1)"""

ERROR_PAGES_SQL = """
WITH pages AS (
  SELECT 'animal_pages' AS source, file_name, snapshot_at, error FROM animal_pages
  UNION ALL
  SELECT 'organization_pages', file_name, snapshot_at, error FROM organization_pages),
errs AS (SELECT DISTINCT source, file_name, snapshot_at, error.status AS error_status
         FROM pages WHERE error IS NOT NULL),
good AS (SELECT DISTINCT source, file_name FROM pages WHERE error IS NULL)
SELECT source, snapshot_at, error_status, COUNT(DISTINCT file_name) AS error_files,
  COUNT(DISTINCT CASE WHEN EXISTS (
    SELECT 1 FROM good g WHERE g.source = e.source
      AND g.file_name = regexp_replace(e.file_name, '\\.json$', '_retry1.json'))
    THEN file_name END) AS recovered,
  COUNT(DISTINCT file_name) - COUNT(DISTINCT CASE WHEN EXISTS (
    SELECT 1 FROM good g WHERE g.source = e.source
      AND g.file_name = regexp_replace(e.file_name, '\\.json$', '_retry1.json'))
    THEN file_name END) AS unrecovered
FROM errs e GROUP BY source, snapshot_at, error_status"""

DUPLICATE_PAGES_SQL = """
SELECT source, file_name, MIN(snapshot_at) AS snapshot_at, COUNT(*) AS copies FROM (
  SELECT 'animal_pages' AS source, file_name, snapshot_at FROM animal_pages
  UNION ALL
  SELECT 'organization_pages', file_name, snapshot_at FROM organization_pages)
GROUP BY source, file_name HAVING COUNT(*) > 1"""

LATE_PAGES_SQL = """
SELECT source, file_name, snapshot_at, fetched_at,
  CAST(floor(epoch_us(fetched_at - snapshot_at) / 3600000000) AS BIGINT) AS hours_late,
  fetched_at >= snapshot_at + INTERVAL 7 DAY AS after_next_pull
FROM (
  SELECT DISTINCT 'animal_pages' AS source, file_name, snapshot_at, fetched_at FROM animal_pages
  UNION
  SELECT DISTINCT 'organization_pages', file_name, snapshot_at, fetched_at FROM organization_pages)
WHERE fetched_at > snapshot_at + INTERVAL 24 HOUR"""

QUARANTINE_BAD_PAGES_SQL = """
WITH a AS (SELECT DISTINCT ON (file_name) * FROM animal_pages),
o AS (SELECT DISTINCT ON (file_name) * FROM organization_pages)
SELECT 'animal_pages' AS source, file_name, snapshot_at,
  CASE WHEN error IS NOT NULL THEN 'error_body' ELSE 'no_records' END AS reason,
  error.status AS error_status, CAST(NULL AS INTEGER) AS position
FROM a WHERE error IS NOT NULL OR animals IS NULL
UNION ALL
SELECT 'organization_pages', file_name, snapshot_at,
  CASE WHEN error IS NOT NULL THEN 'error_body' ELSE 'no_records' END,
  error.status, CAST(NULL AS INTEGER)
FROM o WHERE error IS NOT NULL OR organizations IS NULL
UNION ALL
SELECT 'animal_pages', file_name, snapshot_at, 'null_id', CAST(NULL AS INTEGER), position FROM (
  SELECT file_name, snapshot_at, CAST(generate_subscripts(animals, 1) AS INTEGER) AS position,
    unnest(animals) AS rec FROM a WHERE error IS NULL AND animals IS NOT NULL)
WHERE rec.id IS NULL"""

VALIDATE_SNAPSHOT_SQL = f"""
WITH {SIGHTINGS_SQL},
per_file AS (SELECT snapshot_at, file_name, COUNT(*) AS n, bool_or(error IS NOT NULL) AS is_error
             FROM animal_pages GROUP BY snapshot_at, file_name),
gaps AS ({PAGE_GAPS_SQL.replace("WITH files", "WITH files2").replace("FROM files", "FROM files2")})
SELECT *, unrecovered_errors = 0 AND missing_pages = 0 AND null_ids = 0 AS passed FROM (
SELECT p.snapshot_at, COUNT(*) AS pages,
  COUNT(*) FILTER (WHERE is_error AND NOT EXISTS (
    SELECT 1 FROM per_file g WHERE g.snapshot_at = p.snapshot_at AND NOT g.is_error
      AND g.file_name = regexp_replace(p.file_name, '\\.json$', '_retry1.json')))
    AS unrecovered_errors,
  (SELECT COUNT(*) FROM gaps WHERE gaps.snapshot_at = p.snapshot_at) AS missing_pages,
  (SELECT COUNT(*) FROM sightings s WHERE s.snapshot_at = p.snapshot_at AND s.rec.id IS NULL)
    AS null_ids,
  COUNT(*) FILTER (WHERE n > 1) AS duplicate_files
FROM per_file p GROUP BY p.snapshot_at)"""

CONFLICTING_COPIES_SQL = f"""
WITH {SIGHTINGS_SQL}, {FLAT_ANIMALS_SQL}, {STAGE_ANIMALS_SQL},
multi AS (SELECT min_processed_date AS snapshot_at, animals_id, COUNT(*) AS versions
          FROM stage_dogs WHERE animals_id IS NOT NULL
          GROUP BY min_processed_date, animals_id HAVING COUNT(*) > 1),
cols AS (
  SELECT min_processed_date AS snapshot_at, animals_id, unnest(map_entries(map {{
    {", ".join(f"'{c}': CAST({c} AS VARCHAR)" for c in schemas.ANIMAL_COLUMNS)}
  }})) AS e
  FROM stage_dogs WHERE animals_id IS NOT NULL),
diff AS (
  SELECT snapshot_at, animals_id, e.key AS col FROM cols
  GROUP BY snapshot_at, animals_id, e.key
  HAVING COUNT(DISTINCT coalesce(e.value, chr(0) || 'null')) > 1)
SELECT m.snapshot_at, m.animals_id, m.versions,
  coalesce((SELECT list_sort(list(col)) FROM diff d
            WHERE d.snapshot_at = m.snapshot_at AND d.animals_id = m.animals_id),
           CAST([] AS VARCHAR[])) AS differing_columns
FROM multi m"""

LISTED_ORGS_SQL = """listed AS (
  SELECT DISTINCT snapshot_at, rec.id AS org_id FROM org_sightings WHERE rec.id IS NOT NULL)"""

ORPHAN_ANIMALS_SQL = f"""
WITH {SIGHTINGS_SQL}, {LISTED_ORGS_SQL}
SELECT DISTINCT snapshot_at, rec.id AS animals_id, rec.organization_id AS organization_id
FROM sightings s
WHERE rec.id IS NOT NULL AND (rec.organization_id IS NULL OR NOT EXISTS (
  SELECT 1 FROM listed l WHERE l.snapshot_at = s.snapshot_at AND l.org_id = s.rec.organization_id))"""

ORGANIZATIONS_WITHOUT_LISTINGS_SQL = f"""
WITH {SIGHTINGS_SQL}, {LISTED_ORGS_SQL}
SELECT snapshot_at, org_id FROM listed l
WHERE NOT EXISTS (SELECT 1 FROM sightings s
                  WHERE s.snapshot_at = l.snapshot_at AND s.rec.organization_id = l.org_id)"""

PUBLISHED_AT_PARSE_AUDIT_SQL = f"""
WITH {SIGHTINGS_SQL},
forms AS (
  SELECT snapshot_at, rec.published_at AS p,
    CASE WHEN regexp_full_match(rec.published_at,
      '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}[+-][0-9]{{4}}')
      THEN try_strptime(rec.published_at, '%Y-%m-%dT%H:%M:%S%z') END AS parsed
  FROM sightings)
SELECT snapshot_at,
  CASE WHEN p IS NULL THEN 'null' WHEN p = '' THEN 'empty'
       WHEN parsed IS NOT NULL AND p LIKE '%+0000' THEN 'utc'
       WHEN parsed IS NOT NULL THEN 'offset' ELSE 'invalid' END AS format,
  COUNT(*) AS sightings
FROM forms GROUP BY ALL"""

PARTIAL_PULL_DETECTION_SQL = """
WITH files AS (SELECT DISTINCT ON (file_name) * FROM animal_pages),
pulls AS (SELECT snapshot_at, row_number() OVER (ORDER BY snapshot_at) AS k
          FROM (SELECT DISTINCT snapshot_at FROM animal_pages)),
orgs AS (SELECT DISTINCT request.organization AS organization FROM animal_pages),
rec AS (SELECT request.organization AS organization, snapshot_at,
          SUM(CASE WHEN error IS NULL THEN coalesce(len(animals), 0) ELSE 0 END) AS records
        FROM files GROUP BY ALL),
grid AS (SELECT o.organization, p.snapshot_at, p.k, coalesce(r.records, 0) AS records
         FROM orgs o CROSS JOIN pulls p
         LEFT JOIN rec r ON r.organization IS NOT DISTINCT FROM o.organization
                        AND r.snapshot_at = p.snapshot_at),
w AS (SELECT *, lag(records) OVER (PARTITION BY organization ORDER BY k) AS records_before,
             lead(records) OVER (PARTITION BY organization ORDER BY k) AS records_after
      FROM grid)
SELECT snapshot_at, organization, CAST(records_before AS BIGINT) AS records_before,
  CAST(records_after AS BIGINT) AS records_after
FROM w WHERE records = 0 AND records_before > 0 AND records_after > 0"""
