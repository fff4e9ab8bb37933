"""Plans over the listing history of every pull."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelterflow.operators import collapse, history
from shelterflow.plans.context import Listings
from shelterflow.plans.staging import (FLAT_ANIMALS_SQL, FLAT_ORGANIZATIONS_SQL, LATEST_PER_KEY_SQL,
                                       REGISTRY_PRELUDE_SQL, SIGHTINGS_SQL, STAGE_ANIMALS_SQL,
                                       STAGE_ORGANIZATIONS_SQL)
from shelterflow import schemas
from shelterflow.session import new_run_path
from shelterflow.sources import tables


def weekly_listing_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per pull: animals listed, new, returning after a gap, continuing, and delisted."""
    ctx = Listings(spark, data_dir)
    return history.weekly_listing_changes(ctx.presence, ctx.calendar)


def reactivated_animals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Animals that disappeared for at least one pull and came back."""
    ctx = Listings(spark, data_dir)
    return history.reactivated_animals(ctx.presence, ctx.calendar)


def organization_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per pull and organization: listed, first-time and final listings."""
    ctx = Listings(spark, data_dir)
    return history.organization_activity(ctx.sighting_set("id", "organization_id"), ctx.presence,
                                         ctx.latest_pull)


def attribute_change_history(spark: SparkSession, data_dir: str, table: str | None = None
                             ) -> DataFrame:
    """Write every version of each animal's attributes with validity intervals to a table.

    The table is replaced as a whole, so a pull that is run again adds no version.
    """
    ctx = Listings(spark, data_dir)
    table = table or new_run_path(spark, "history")
    tables.replace_table(history.attribute_versions(collapse.latest_per_key(ctx.stage_animals)),
                         table)
    return spark.read.parquet(table)


def status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """How listing status moves between an animal's consecutive appearances."""
    return history.status_transitions(
        collapse.latest_per_key(Listings(spark, data_dir).stage_animals))


def adoption_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the share of dogs still waiting for adoption falls with time listed, per age group."""
    return history.adoption_curves(collapse.latest_per_key(Listings(spark, data_dir).stage_animals))


def listing_duration_by_breed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly pulls listed per animal, summarized per primary breed."""
    return history.listing_duration_by_breed(
        collapse.latest_per_key(Listings(spark, data_dir).stage_animals))


def stale_listings(spark: SparkSession, data_dir: str, min_pulls: int = 8) -> DataFrame:
    """Active dogs listed in at least eight weekly pulls."""
    ctx = Listings(spark, data_dir)
    return history.stale_listings(ctx.active, ctx.presence, min_pulls)


def adoption_rate_by_org(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per organization, how many animals that left were last seen as adopted."""
    ctx = Listings(spark, data_dir)
    return history.adoption_rate_by_org(collapse.latest_per_key(ctx.stage_animals),
                                        ctx.latest_pull)


def org_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Organizations whose published details changed from one pull to the next."""
    ctx = Listings(spark, data_dir)
    return history.organization_changes(collapse.latest_organizations(ctx.stage_organizations))


def organization_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of each organization's details with validity intervals.

    Each organization's row per pull (the one from its latest page) is walked
    in time order; a new version starts whenever any of the 23 details
    differs from the pull before, and names the details that changed.
    """
    ctx = Listings(spark, data_dir)
    return history.organization_versions(collapse.latest_organizations(ctx.stage_organizations))


# ------------------------------------------------------------ reference SQL

PRESENCE_SQL = f"""{SIGHTINGS_SQL},
pulls AS (SELECT snapshot_at, row_number() OVER (ORDER BY snapshot_at) AS k
          FROM (SELECT DISTINCT snapshot_at FROM animal_pages)),
presence AS (
  SELECT p.*, lag(k) OVER (PARTITION BY animals_id ORDER BY k) AS prev_k,
    lead(k) OVER (PARTITION BY animals_id ORDER BY k) AS next_k
  FROM (SELECT DISTINCT rec.id AS animals_id, s.snapshot_at, pulls.k
        FROM sightings s JOIN pulls USING (snapshot_at) WHERE rec.id IS NOT NULL) p)"""

WEEKLY_LISTING_CHANGES_SQL = f"""WITH {PRESENCE_SQL}
SELECT pulls.snapshot_at,
  (SELECT COUNT(*) FROM presence p WHERE p.k = pulls.k) AS listed,
  (SELECT COUNT(*) FROM presence p WHERE p.k = pulls.k AND prev_k IS NULL) AS new,
  (SELECT COUNT(*) FROM presence p WHERE p.k = pulls.k AND prev_k < pulls.k - 1) AS returned,
  (SELECT COUNT(*) FROM presence p WHERE p.k = pulls.k AND prev_k = pulls.k - 1) AS continuing,
  (SELECT COUNT(*) FROM presence p WHERE p.k = pulls.k - 1
     AND (next_k IS NULL OR next_k > pulls.k)) AS delisted
FROM pulls"""

REACTIVATED_ANIMALS_SQL = f"""WITH {PRESENCE_SQL}
SELECT animals_id, CAST(COUNT(*) FILTER (WHERE prev_k < k - 1) AS INTEGER) AS returns,
  MIN(snapshot_at) AS first_seen, MAX(snapshot_at) AS last_seen
FROM presence GROUP BY animals_id HAVING COUNT(*) FILTER (WHERE prev_k < k - 1) > 0"""

ORGANIZATION_ACTIVITY_SQL = f"""WITH {PRESENCE_SQL},
span AS (SELECT animals_id, MIN(snapshot_at) AS f, MAX(snapshot_at) AS l FROM presence GROUP BY 1),
latest AS (SELECT MAX(snapshot_at) AS s FROM animal_pages),
listed AS (SELECT DISTINCT snapshot_at, rec.organization_id AS organization_id, rec.id AS animals_id
           FROM sightings WHERE rec.id IS NOT NULL AND rec.organization_id IS NOT NULL)
SELECT snapshot_at, organization_id, COUNT(*) AS listed,
  COUNT(*) FILTER (WHERE f = snapshot_at) AS new,
  COUNT(*) FILTER (WHERE l = snapshot_at AND snapshot_at <> latest.s) AS leaving
FROM listed JOIN span USING (animals_id), latest GROUP BY snapshot_at, organization_id"""

KEYED_PRELUDE_SQL = f"WITH {SIGHTINGS_SQL}, {FLAT_ANIMALS_SQL}, {STAGE_ANIMALS_SQL}, {LATEST_PER_KEY_SQL}"

STATUS_TRANSITIONS_SQL = KEYED_PRELUDE_SQL + """
SELECT from_status, to_status, COUNT(*) AS transitions FROM (
  SELECT status AS from_status,
    lead(status) OVER (PARTITION BY animals_id ORDER BY min_processed_date) AS to_status,
    lead(min_processed_date) OVER (PARTITION BY animals_id ORDER BY min_processed_date) AS nxt
  FROM keyed)
WHERE nxt IS NOT NULL GROUP BY ALL"""

ATTRIBUTE_CHANGE_HISTORY_SQL = KEYED_PRELUDE_SQL + f""",
marked AS (
  SELECT *, lag(struct_pack({", ".join(schemas.ANIMAL_COLUMNS)}))
    OVER (PARTITION BY animals_id ORDER BY min_processed_date) AS prev
  FROM keyed),
starts AS (
  SELECT * FROM marked
  WHERE prev IS NULL OR prev IS DISTINCT FROM struct_pack({", ".join(schemas.ANIMAL_COLUMNS)}))
SELECT animals_id,
  CAST(row_number() OVER (PARTITION BY animals_id ORDER BY min_processed_date) AS INTEGER) AS version,
  min_processed_date AS valid_from,
  lead(min_processed_date) OVER (PARTITION BY animals_id ORDER BY min_processed_date) AS valid_to,
  age, status, animal_name, organization_id
FROM starts"""

LAST_ROWS_SQL = """last_rows AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, COUNT(*) OVER (PARTITION BY animals_id) AS pulls_seen,
      MIN(min_processed_date) OVER (PARTITION BY animals_id) AS first_seen,
      row_number() OVER (PARTITION BY animals_id ORDER BY min_processed_date DESC) AS rn
    FROM keyed) WHERE rn = 1)"""

ADOPTION_CURVES_SQL = KEYED_PRELUDE_SQL + """,
dogs AS (
  SELECT first(age ORDER BY min_processed_date) AS age,
    CAST(floor(epoch(MAX(min_processed_date) - MIN(min_processed_date)) / 86400) AS INTEGER) AS days,
    COALESCE(last(status ORDER BY min_processed_date) = 'adopted', false) AS left_adopted
  FROM keyed GROUP BY animals_id),
steps AS (SELECT age, days, COUNT(*) FILTER (left_adopted) AS adopted FROM dogs GROUP BY age, days),
risks AS (
  SELECT s.*, (SELECT COUNT(*) FROM dogs d
               WHERE d.age IS NOT DISTINCT FROM s.age AND d.days >= s.days) AS at_risk
  FROM steps s WHERE adopted > 0)
SELECT age, days, at_risk, adopted,
  product(1 - adopted / at_risk) OVER (PARTITION BY age ORDER BY days) AS waiting_share
FROM risks"""

LISTING_DURATION_BY_BREED_SQL = KEYED_PRELUDE_SQL + f""", {LAST_ROWS_SQL}
SELECT primary_breed, COUNT(*) AS animals, AVG(pulls_seen) AS mean_pulls,
  quantile_cont(pulls_seen, 0.5) AS median_pulls
FROM last_rows GROUP BY primary_breed"""

ADOPTION_RATE_BY_ORG_SQL = KEYED_PRELUDE_SQL + f""", {LAST_ROWS_SQL},
latest AS (SELECT MAX(snapshot_at) AS s FROM animal_pages)
SELECT organization_id, COUNT(*) AS "left", COUNT(*) FILTER (WHERE status = 'adopted') AS adopted,
  COUNT(*) FILTER (WHERE status = 'adopted') / COUNT(*) AS adopted_share
FROM last_rows, latest WHERE min_processed_date < latest.s GROUP BY organization_id"""

STALE_LISTINGS_SQL = REGISTRY_PRELUDE_SQL + """,
seen AS (SELECT rec.id AS animals_id, COUNT(DISTINCT snapshot_at) AS n, MIN(snapshot_at) AS f
         FROM sightings WHERE rec.id IS NOT NULL GROUP BY 1)
SELECT a.animals_id, a.organization_id, CAST(n AS INTEGER) AS pulls_seen, f AS first_seen
FROM active a JOIN seen USING (animals_id) WHERE n >= 8"""

# One row per organization and pull: the row from its latest page.
ORG_PER_PULL_SQL = f"""WITH {SIGHTINGS_SQL}, {FLAT_ORGANIZATIONS_SQL}, {STAGE_ORGANIZATIONS_SQL},
per_pull AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY org_id, min_processed_date
      ORDER BY max_current_page DESC NULLS LAST, name ASC NULLS LAST,
      {", ".join(f"{c} ASC NULLS FIRST" for c in schemas.ORGANIZATION_COLUMNS)}) AS rn
    FROM stage_orgs WHERE org_id IS NOT NULL) WHERE rn = 1)"""

ORG_CHANGES_SQL = ORG_PER_PULL_SQL + f""",
pairs AS (
  SELECT *, lag(struct_pack({", ".join(schemas.ORGANIZATION_COLUMNS)}))
      OVER (PARTITION BY org_id ORDER BY min_processed_date) AS prev,
    lag(min_processed_date) OVER (PARTITION BY org_id ORDER BY min_processed_date) AS previous_at
  FROM per_pull)
SELECT org_id, min_processed_date AS snapshot_at, previous_at, changed_columns FROM (
  SELECT *, list_sort([{", ".join(
      f"CASE WHEN prev.{c} IS DISTINCT FROM {c} THEN '{c}' END"
      for c in schemas.ORGANIZATION_COLUMNS)}]) AS raw_cols FROM pairs WHERE prev IS NOT NULL)
  , LATERAL (SELECT list_filter(raw_cols, lambda x: x IS NOT NULL) AS changed_columns)
WHERE len(changed_columns) > 0"""

ORG_DETAILS = ", ".join(schemas.ORGANIZATION_COLUMNS)

ORGANIZATION_HISTORY_SQL = ORG_PER_PULL_SQL + f""",
marked AS (
  SELECT *, lag(struct_pack({ORG_DETAILS}))
    OVER (PARTITION BY org_id ORDER BY min_processed_date) AS prev
  FROM per_pull),
starts AS (
  SELECT * FROM marked WHERE prev IS NULL OR prev IS DISTINCT FROM struct_pack({ORG_DETAILS}))
SELECT org_id,
  CAST(row_number() OVER (PARTITION BY org_id ORDER BY min_processed_date) AS INTEGER) AS version,
  min_processed_date AS valid_from,
  lead(min_processed_date) OVER (PARTITION BY org_id ORDER BY min_processed_date) AS valid_to,
  {", ".join(history.ORGANIZATION_HISTORY_COLUMNS)},
  CASE WHEN prev IS NULL THEN []::VARCHAR[]
       ELSE list_sort(list_filter([{", ".join(
           f"CASE WHEN prev.{c} IS DISTINCT FROM {c} THEN '{c}' END"
           for c in schemas.ORGANIZATION_COLUMNS)}], lambda x: x IS NOT NULL)) END AS changed_columns
FROM starts"""
