"""Plans that publish pulls into the registry and the published tables.

Plans named after a job run the weekly job (:mod:`shelterflow.plans.weekly`)
into a fresh folder under the session's checkpoint root and return what the
job wrote, read back. Plans that describe one event of the merge (matched,
inserted, expired rows) derive it for every pull in closed form from the
staged rows, without replaying the merges.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelterflow import schemas
from shelterflow.operators import collapse, doubtful, reshape
from shelterflow.operators import late_pages as late
from shelterflow.operators import registry as reg
from shelterflow.operators.runlog import folder_date
from shelterflow.plans.context import Listings
from shelterflow.plans.staging import REGISTRY_PRELUDE_SQL, SIGHTINGS_SQL, FLAT_ANIMALS_SQL
from shelterflow.plans.staging import (FLAT_ORGANIZATIONS_SQL, LATEST_PER_KEY_SQL,
                                       NORMALIZED_TAG_SQL, STAGE_ANIMALS_SQL,
                                       STAGE_ORGANIZATIONS_SQL)
from shelterflow.plans.weekly import REFERENCE_TABLES, StopRequested, WeeklyLoad
from shelterflow.session import new_run_path
from shelterflow.sources import tables
from shelterflow.sources.archive import PageArchive
from shelterflow.sources.landed import Landed
from shelterflow.sources.landing_zone import LandingZone


def _job(spark: SparkSession, data_dir: str, label: str, **kwargs) -> WeeklyLoad:
    ctx = Listings(spark, data_dir)
    return WeeklyLoad(spark, ctx.landed, new_run_path(spark, label), **kwargs)


def weekly_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the whole weekly chain for every pull; return the registry after the last."""
    job = _job(spark, data_dir, "weekly-load")
    job.run()
    return job.registry()


def publish_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish every pull in order; return the current-state registry after the latest."""
    job = _job(spark, data_dir, "publish")
    job.run()
    return job.registry()


def registry_as_of(spark: SparkSession, data_dir: str, as_of: dt.datetime | None = None
                   ) -> DataFrame:
    """The registry as it stood after every pull, or after the pull ``as_of`` alone."""
    ctx = Listings(spark, data_dir)
    if as_of is not None:
        return ctx.registry(as_of).select(F.lit(as_of).cast("timestamp").alias("as_of"), "*")
    pulls = [row.snapshot_at for row in ctx.calendar.select("snapshot_at").collect()]
    return reg.registry_after_each(ctx.stage_animals, pulls, ctx.days)


def stage_to_presentation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish every pull; return the QC cohort rows appended after each pull."""
    job = _job(spark, data_dir, "stage-to-presentation")
    job.run()
    return job.qc_rows()


def raw_to_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log arrivals and stage every pull; return rows written per pull and dataset."""
    job = _job(spark, data_dir, "raw-to-stage")
    job.run(publish=False)
    return job.stage_counts()


def log_step(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the weekly chain; return the step rows it appended to the run log."""
    job = _job(spark, data_dir, "log-step")
    job.run()
    return (job.run_log().where(F.col("kind") != "arrivals")
            .select("entry_name", "created_timestamp", "modified_timestamp", "timestamp_category"))


def resume_after_stop(spark: SparkSession, data_dir: str, stop_every: int = 3) -> DataFrame:
    """Run the weekly chain, stopping it after every ``stop_every``-th step and restarting.

    Each restart is a new job object over the same folder, as after a crash:
    published pulls and finished staging steps are skipped. The registry returned is the
    one after the last pull.
    """
    ctx = Listings(spark, data_dir)
    root = new_run_path(spark, "resume")
    steps = {"n": 0}

    def stopper(step: str, pull: dt.datetime) -> None:
        steps["n"] += 1
        if steps["n"] % stop_every == 0:
            raise StopRequested(f"stopped after {step} of {pull}")

    while True:
        job = WeeklyLoad(spark, ctx.landed, root, stop_hook=stopper)
        try:
            job.run()
            return job.registry()
        except StopRequested:
            continue


def load_files(spark: SparkSession, zone: str, root: str) -> WeeklyLoad:
    """Run the weekly chain from the JSON page files of a landing zone.

    Only pulls that ``root`` has not published are read. Returns the finished job.
    """
    files, pages = LandingZone(spark, zone), f"{root}/pages"
    job = WeeklyLoad(spark, Landed(spark, pages), root)
    landed = files.pulls()
    pending = job.pending(landed) if landed else []
    if pending:
        files.convert(pages, pending)
        job.run(pending)
    return job


def publish_named_tables(spark: SparkSession, data_dir: str, database: str | None = None
                         ) -> DataFrame:
    """Run the weekly chain, then count each published table through its name."""
    job = _job(spark, data_dir, "named")
    job.database = database or "listings_" + job.root.rsplit("-", 1)[-1]
    job.run()
    counts = [spark.table(f"{job.database}.{name}").agg(
        F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("row_count"),
        F.count(F.when(F.col("active_indicator") == 1, 1)).alias("active_rows"))
        for name in ["dogs", *REFERENCE_TABLES, "qc_log"]]
    return reduce(DataFrame.unionByName, counts)


def initial_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the registry from the earliest pull, partitioned by the active flag."""
    job = _job(spark, data_dir, "initial-load")
    first = job.pulls()[0]
    job.run(pulls=[first])
    return job.registry()


def refresh_reference_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the latest pull and replace the organization, photo and tag tables with it."""
    ctx = Listings(spark, data_dir)
    job = WeeklyLoad(spark, ctx.landed, new_run_path(spark, "refresh"))
    latest = ctx.latest_organization_pull
    job.stage_organizations([latest])
    job.stage_animals([latest])
    job.refresh_reference_tables(latest)
    return job.reference_table("organizations", latest).select(
        *schemas.STAGE_ORGANIZATION_COLUMNS, *schemas.AUDIT_COLUMNS)


def qc_cohort_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """QC cohort counts of the registry after the latest pull, appended to a QC table."""
    ctx = Listings(spark, data_dir)
    rows = reg.qc_cohort_counts(ctx.registry(), ctx.latest_pull)
    path = new_run_path(spark, "qc") + "/qc_cohort_counts"
    tables.append_table(rows, path)
    return spark.read.parquet(path)


def upsert_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the latest pull into the registry of the pull before it, without expiry."""
    ctx = Listings(spark, data_dir)
    pulls = [r[0] for r in ctx.calendar.orderBy("snapshot_at").select("snapshot_at").collect()]
    latest = pulls[-1]
    source = reg.publish_source(ctx.stage_animals_of(latest))
    if len(pulls) > 1:
        target = ctx.registry(pulls[-2])
    else:
        target = reg.empty_registry(spark)
    return reg.upsert(target, source, latest)


def upsert_matched(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every pull, the registry rows the merge updated and whether they changed."""
    ctx = Listings(spark, data_dir)
    return reg.upsert_matched_events(ctx.stage_animals, ctx.calendar)


def upsert_inserted(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every pull, the rows the merge inserted."""
    return reg.upsert_inserted_events(Listings(spark, data_dir).stage_animals)


def expire_stale(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every pull, the registry rows the expiry rule switched off."""
    ctx = Listings(spark, data_dir)
    return reg.expire_events(ctx.staged_ids, ctx.calendar)


def registry_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """QC cohort counts after every pull, derived without replaying the merges."""
    ctx = Listings(spark, data_dir)
    return reg.cohort_counts_per_pull(ctx.staged_ids, ctx.calendar)


def apply_late_pages(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Correct the published registry by the pages that came too late; list the dogs it changes.

    Under ``root`` it writes the registry as published without those pages (``published``), the
    ``corrected`` one, and how many late pages and records each pull had (``late_pages``).
    """
    ctx = Listings(spark, data_dir)
    root = root or new_run_path(spark, "late-pages")
    pages = ctx.animal_pages
    on_time = collapse.stage_animals(
        reshape.flatten_animals(pages.where(~late.is_late()), extras=False))
    tables.replace_table(reg.registry_as_of(on_time, ctx.latest_pull, ctx.days),
                         f"{root}/published")
    tables.replace_table(late.pages_per_pull(pages.where(late.is_late())), f"{root}/late_pages")
    tables.replace_table(late.dogs_on(pages.where(late.is_late())), f"{root}/dogs")
    dogs, published = spark.read.parquet(f"{root}/dogs"), spark.read.parquet(f"{root}/published")
    pulls = [r.snapshot_at for r in spark.read.parquet(f"{root}/late_pages").collect()]
    tables.replace_table(late.corrected_registry(published, pages, dogs, pulls, ctx.latest_pull,
                                                 ctx.days), f"{root}/corrected", ["active_indicator"])
    corrected = spark.read.parquet(f"{root}/corrected").select(*schemas.REGISTRY_COLUMNS)
    return late.registry_changes(published, corrected, dogs)


def archive_published_pages(spark: SparkSession, data_dir: str, root: str | None = None
                            ) -> DataFrame:
    """Archive all landed pages; per date, count what the landing zone can give up and what stays.

    Under ``root`` it writes the ``archive`` and the list of ``landed_files``, in one folder those
    that may be removed and in another those that stay.
    """
    ctx = Listings(spark, data_dir)
    root = root or new_run_path(spark, "archive")
    archive = PageArchive(spark, f"{root}/archive")
    kinds = {"animal_pages": "animals", "organization_pages": "organizations"}
    for kind in kinds:
        archive.add(kind, getattr(ctx, kind))
    tables.replace_table(archive.split_files(ctx.landed.landing_files(), list(kinds)),
                         f"{root}/landed_files", ["removable"])
    counted = ["pages", "records", "removed_files", "removed_bytes", "kept_files", "kept_bytes"]
    files = spark.read.parquet(f"{root}/landed_files")
    size = F.coalesce("size_bytes", F.lit(0))
    parts = [files.select(folder_date("path").alias("folder_date"), F.lit(0).alias("pages"),
                          F.lit(0).alias("records"),
                          *[F.when(F.col("removable") == gone, value).otherwise(0).alias(name)
                            for gone, name, value in ((True, "removed_files", F.lit(1)),
                                                      (True, "removed_bytes", size),
                                                      (False, "kept_files", F.lit(1)),
                                                      (False, "kept_bytes", size))])]
    for kind, records in kinds.items():
        held = F.when(F.col("error").isNull() & F.col(records).isNotNull(), F.size(f"{records}.id"))
        parts.append(archive.pages(kind).select(
            F.to_date("snapshot_at").alias("folder_date"), F.lit(1).alias("pages"),
            F.coalesce(held, F.lit(0)).alias("records"),
            *[F.lit(0).alias(name) for name in counted[2:]]))
    return (reduce(DataFrame.unionByName, parts).groupBy("folder_date")
            .agg(*[F.sum(name).cast("bigint").alias(name) for name in counted]))


def hold_doubtful_delistings(spark: SparkSession, data_dir: str, root: str | None = None
                             ) -> DataFrame:
    """Publish without delisting dogs whose shelter's pages failed; list the dogs held, per pull.

    Under ``root`` it writes the ``incomplete_listings`` of each pull, the dogs ``held``, and the
    ``registry`` after the latest pull, in which the dogs held there are active.
    """
    ctx = Listings(spark, data_dir)
    root = root or new_run_path(spark, "held")
    tables.replace_table(doubtful.incomplete_listings(ctx.animal_pages, ctx.organization_pages,
                                                      ctx.calendar), f"{root}/incomplete_listings")
    incomplete = spark.read.parquet(f"{root}/incomplete_listings")
    tables.replace_table(doubtful.held_dogs(ctx.animal_pages, ctx.stage_animals, incomplete,
                                            ctx.calendar, ctx.days), f"{root}/held")
    held = spark.read.parquet(f"{root}/held")
    tables.replace_table(doubtful.registry_with_held(ctx.stage_animals, held, ctx.latest_pull,
                                                     ctx.days), f"{root}/registry",
                         ["active_indicator"])
    return held


# ------------------------------------------------------------ reference SQL

ARCHIVE_PUBLISHED_PAGES_SQL = """
WITH pages AS (
  SELECT DISTINCT file_name, snapshot_at, CASE WHEN error IS NULL THEN len(animals) END AS records
  FROM animal_pages
  UNION ALL
  SELECT DISTINCT file_name, snapshot_at,
    CASE WHEN error IS NULL THEN len(organizations) END FROM organization_pages),
files AS (
  SELECT TRY_CAST(NULLIF(regexp_extract(path, 'raw/([0-9]{4}-[0-9]{2}-[0-9]{2})/', 1), '') AS DATE)
      AS d, size_bytes, file_name IS NOT NULL AND file_name IN
        (SELECT file_name FROM pages WHERE file_name IS NOT NULL) AS gone
  FROM landing_files),
counts AS (
  SELECT CAST(snapshot_at AS DATE) AS d, 1 AS p, COALESCE(records, 0) AS r, 0 AS gf, 0 AS gb,
    0 AS kf, 0 AS kb FROM pages
  UNION ALL
  SELECT d, 0, 0, CAST(gone AS INT), CASE WHEN gone THEN size_bytes ELSE 0 END,
    CAST(NOT gone AS INT), CASE WHEN gone THEN 0 ELSE size_bytes END FROM files)
SELECT d AS folder_date, CAST(SUM(p) AS BIGINT) AS pages, CAST(SUM(r) AS BIGINT) AS records,
  CAST(SUM(gf) AS BIGINT) AS removed_files, CAST(SUM(gb) AS BIGINT) AS removed_bytes,
  CAST(SUM(kf) AS BIGINT) AS kept_files, CAST(SUM(kb) AS BIGINT) AS kept_bytes
FROM counts GROUP BY d"""

PUBLISH_SNAPSHOT_SQL = REGISTRY_PRELUDE_SQL + "\nSELECT * FROM registry"

QC_COHORT_COUNTS_SQL = REGISTRY_PRELUDE_SQL + """
SELECT row_created, row_modified, active_indicator, COUNT(*) AS cnt,
  latest.s AS presentation_layer_done
FROM registry, latest GROUP BY row_created, row_modified, active_indicator, latest.s"""

KEYED_EVENTS_SQL = f"""WITH {SIGHTINGS_SQL}, {FLAT_ANIMALS_SQL}, {STAGE_ANIMALS_SQL},
{LATEST_PER_KEY_SQL},
pulls AS (SELECT snapshot_at, lag(snapshot_at) OVER (ORDER BY snapshot_at) AS previous_at,
            date_trunc('day', snapshot_at) - INTERVAL 1 DAY AS cutoff
          FROM (SELECT DISTINCT snapshot_at FROM animal_pages)),
hist AS (
  SELECT *, lag(min_processed_date) OVER w AS prev_pull,
    lead(min_processed_date) OVER w AS next_pull,
    MIN(min_processed_date) OVER w AS first_pull,
    lag(struct_pack({", ".join(schemas.ANIMAL_COLUMNS)})) OVER w AS prev
  FROM keyed WINDOW w AS (PARTITION BY animals_id ORDER BY min_processed_date))"""

UPSERT_INSERTED_SQL = KEYED_EVENTS_SQL + """
SELECT min_processed_date AS snapshot_at, animals_id, organization_id, animal_name, published
FROM hist WHERE prev_pull IS NULL
UNION ALL
SELECT min_processed_date, animals_id, organization_id, animal_name, published
FROM stage_dogs WHERE animals_id IS NULL"""

UPSERT_MATCHED_SQL = KEYED_EVENTS_SQL + f"""
SELECT h.min_processed_date AS snapshot_at, h.animals_id, h.first_pull AS row_created,
  h.prev_pull AS previous_modified,
  CAST(CASE WHEN h.prev_pull < pp.cutoff THEN 0 ELSE 1 END AS INTEGER) AS was_active,
  h.prev IS DISTINCT FROM struct_pack({", ".join(schemas.ANIMAL_COLUMNS)}) AS changed
FROM hist h JOIN pulls p ON p.snapshot_at = h.min_processed_date
LEFT JOIN pulls pp ON pp.snapshot_at = p.previous_at
WHERE h.prev_pull IS NOT NULL"""

EXPIRE_STALE_SQL = KEYED_EVENTS_SQL + """,
rows_ AS (
  SELECT animals_id, min_processed_date AS modified_at, next_pull FROM hist
  UNION ALL
  SELECT animals_id, min_processed_date, NULL FROM stage_dogs WHERE animals_id IS NULL),
expiry AS (
  SELECT a.snapshot_at AS modified_at, MIN(b.snapshot_at) AS expires_at
  FROM pulls a JOIN pulls b ON b.snapshot_at > a.snapshot_at AND a.snapshot_at < b.cutoff
  GROUP BY a.snapshot_at)
SELECT e.expires_at AS snapshot_at, r.animals_id, r.modified_at AS row_modified
FROM rows_ r JOIN expiry e USING (modified_at)
WHERE r.next_pull IS NULL OR e.expires_at < r.next_pull"""

STAGE_TO_PRESENTATION_SQL = KEYED_EVENTS_SQL + """,
spans AS (
  SELECT first_pull AS row_created, min_processed_date AS row_modified, next_pull FROM hist
  UNION ALL
  SELECT min_processed_date, min_processed_date, NULL FROM stage_dogs WHERE animals_id IS NULL)
SELECT s.row_created, s.row_modified,
  CAST(CASE WHEN s.row_modified < p.cutoff THEN 0 ELSE 1 END AS INTEGER) AS active_indicator,
  COUNT(*) AS cnt, p.snapshot_at AS presentation_layer_done
FROM spans s JOIN pulls p
  ON p.snapshot_at >= s.row_modified AND (s.next_pull IS NULL OR p.snapshot_at < s.next_pull)
GROUP BY ALL"""

WEEKLY_LOAD_SQL = PUBLISH_SNAPSHOT_SQL
RESUME_AFTER_STOP_SQL = PUBLISH_SNAPSHOT_SQL

INITIAL_LOAD_SQL = KEYED_EVENTS_SQL + f""",
first_pull AS (SELECT MIN(snapshot_at) AS s FROM animal_pages)
SELECT {", ".join(schemas.STAGE_ANIMAL_COLUMNS)}, s AS row_created, s AS row_modified,
  CAST(1 AS INTEGER) AS active_indicator
FROM keyed, first_pull WHERE min_processed_date = s
UNION ALL
SELECT {", ".join(schemas.STAGE_ANIMAL_COLUMNS)}, s, s, CAST(1 AS INTEGER)
FROM stage_dogs, first_pull WHERE animals_id IS NULL AND min_processed_date = s"""

RAW_TO_STAGE_SQL = f"""WITH {SIGHTINGS_SQL}, {FLAT_ANIMALS_SQL}, {STAGE_ANIMALS_SQL},
{FLAT_ORGANIZATIONS_SQL}, {STAGE_ORGANIZATIONS_SQL},
pulls AS (SELECT DISTINCT snapshot_at FROM (
  SELECT snapshot_at FROM animal_pages UNION ALL SELECT snapshot_at FROM organization_pages)),
datasets AS (SELECT * FROM (VALUES ('organizations'), ('dogs'), ('dog_photos'),
  ('dog_cropped_photos'), ('dog_tags'), ('reference_tags')) AS t(dataset)),
norm_tags AS (
  SELECT DISTINCT file_name, position, snapshot_at, animals_id, tags FROM (
    SELECT file_name, position, snapshot_at, rec.id AS animals_id,
      {NORMALIZED_TAG_SQL} AS tags
    FROM (SELECT file_name, position, snapshot_at, rec, unnest(rec.tags) AS t FROM sightings))
  WHERE tags IS NOT NULL),
counts AS (
  SELECT min_processed_date AS snapshot_at, 'dogs' AS dataset, COUNT(*) AS n
  FROM stage_dogs GROUP BY 1
  UNION ALL SELECT min_processed_date, 'organizations', COUNT(*) FROM stage_orgs GROUP BY 1
  UNION ALL SELECT snapshot_at, 'dog_photos', COUNT(*)
    FROM (SELECT snapshot_at, unnest(rec.photos) AS p FROM sightings) GROUP BY 1
  UNION ALL SELECT snapshot_at, 'dog_cropped_photos', COUNT(*) FROM sightings GROUP BY 1
  UNION ALL SELECT snapshot_at, 'dog_tags', COUNT(DISTINCT (animals_id, tags))
    FROM norm_tags WHERE animals_id IS NOT NULL GROUP BY 1
  UNION ALL SELECT snapshot_at, 'reference_tags', COUNT(DISTINCT tags) FROM norm_tags GROUP BY 1)
SELECT p.snapshot_at, d.dataset, CAST(coalesce(c.n, 0) AS BIGINT) AS row_count
FROM pulls p CROSS JOIN datasets d
LEFT JOIN counts c ON c.snapshot_at = p.snapshot_at AND c.dataset = d.dataset"""

PUBLISH_NAMED_TABLES_SQL = f"""WITH staged AS ({RAW_TO_STAGE_SQL}),
registry AS ({PUBLISH_SNAPSHOT_SQL}), qc AS ({STAGE_TO_PRESENTATION_SQL})
SELECT dataset AS table_name, row_count, row_count AS active_rows FROM staged
WHERE dataset <> 'dogs' AND snapshot_at = (SELECT MAX(snapshot_at) FROM animal_pages)
UNION ALL SELECT 'dogs', COUNT(*), COUNT(*) FILTER (active_indicator = 1) FROM registry
UNION ALL SELECT 'qc_log', COUNT(*), COUNT(*) FILTER (active_indicator = 1) FROM qc"""

REFRESH_REFERENCE_TABLES_SQL = f"""WITH {SIGHTINGS_SQL}, {FLAT_ORGANIZATIONS_SQL},
{STAGE_ORGANIZATIONS_SQL},
latest AS (SELECT MAX(snapshot_at) AS s FROM organization_pages)
SELECT stage_orgs.*, latest.s AS row_created, latest.s AS row_modified,
  CAST(1 AS INTEGER) AS active_indicator
FROM stage_orgs, latest WHERE min_processed_date = latest.s"""

UPSERT_REGISTRY_SQL = KEYED_EVENTS_SQL + f""",
latest AS (SELECT MAX(snapshot_at) AS s FROM animal_pages),
prev AS (SELECT MAX(snapshot_at) AS p FROM pulls, latest WHERE snapshot_at < latest.s),
target AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT h.*, row_number() OVER (PARTITION BY animals_id ORDER BY min_processed_date DESC) rn,
      first_pull AS row_created, min_processed_date AS row_modified
    FROM hist h, prev WHERE min_processed_date <= prev.p) WHERE rn = 1),
target_all AS (
  SELECT {", ".join(schemas.STAGE_ANIMAL_COLUMNS)}, row_created, row_modified FROM target
  UNION ALL
  SELECT {", ".join(schemas.STAGE_ANIMAL_COLUMNS)}, min_processed_date, min_processed_date
  FROM stage_dogs, prev WHERE animals_id IS NULL AND min_processed_date <= prev.p),
target_reg AS (
  SELECT t.*, CAST(CASE WHEN row_modified < date_trunc('day', prev.p) - INTERVAL 1 DAY
                   THEN 0 ELSE 1 END AS INTEGER) AS active_indicator
  FROM target_all t, prev),
source AS (
  SELECT {", ".join(schemas.STAGE_ANIMAL_COLUMNS)} FROM keyed, latest WHERE min_processed_date = latest.s
  UNION ALL
  SELECT {", ".join(schemas.STAGE_ANIMAL_COLUMNS)} FROM stage_dogs, latest
  WHERE animals_id IS NULL AND min_processed_date = latest.s)
SELECT {", ".join(f"s.{c}" for c in schemas.STAGE_ANIMAL_COLUMNS)}, coalesce(t.row_created, latest.s) AS row_created,
  latest.s AS row_modified, CAST(1 AS INTEGER) AS active_indicator
FROM source s LEFT JOIN target_reg t ON t.animals_id = s.animals_id, latest
UNION ALL
SELECT t.* FROM target_reg t
WHERE t.animals_id IS NULL OR t.animals_id NOT IN (
  SELECT animals_id FROM source WHERE animals_id IS NOT NULL)"""

# The registry without late pages: they count as pages without records, so their pull stays.
ON_TIME_PAGES_SQL = """animal_pages AS (
  SELECT * REPLACE (CASE WHEN fetched_at > snapshot_at + INTERVAL 24 HOURS THEN NULL
                    ELSE animals END AS animals) FROM main.animal_pages)"""

APPLY_LATE_PAGES_SQL = f"""WITH
published AS ({PUBLISH_SNAPSHOT_SQL.replace("WITH ", f"WITH {ON_TIME_PAGES_SQL}, ", 1)}),
corrected AS ({PUBLISH_SNAPSHOT_SQL})
SELECT c.animals_id, p.active_indicator AS published_active, c.active_indicator AS corrected_active,
  p.row_modified AS published_modified, c.row_modified AS corrected_modified,
  CASE WHEN p.animals_id IS NOT NULL THEN {" OR ".join(
      f"p.{c} IS DISTINCT FROM c.{c}" for c in schemas.ANIMAL_COLUMNS)} END AS attributes_changed
FROM corrected c LEFT JOIN published p ON p.animals_id = c.animals_id
WHERE c.animals_id IS NOT NULL AND (p.animals_id IS NULL OR {" OR ".join(
    f"p.{c} IS DISTINCT FROM c.{c}" for c in schemas.REGISTRY_COLUMNS)})"""
