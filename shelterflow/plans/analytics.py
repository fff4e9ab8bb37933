"""Approximate summaries, re-post detection, and the adoption-outcome model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelterflow.functions.columns import normalized_tag_or_null
from shelterflow.operators import approx, collapse, linkage
from shelterflow.operators.reports import with_days_waiting
from shelterflow.plans.context import Listings
from shelterflow.plans.staging import REGISTRY_PRELUDE_SQL, SIGHTINGS_SQL
from shelterflow.plans.reports import WAITING_SQL

WAITING_QUANTILES = (0.5, 0.9, 0.99)


def approx_distinct_animals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct animals each organization listed over all pulls."""
    s = Listings(spark, data_dir).sighting_set("id", "organization_id").select(
        F.col("rec.organization_id").alias("organization_id"), F.col("rec.id").alias("animals_id"))
    return (approx.approx_distinct(s, "organization_id", "animals_id")
            .withColumnRenamed("estimate", "animals_estimate"))


def approx_waiting_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated median, 90th and 99th percentile of days active dogs have waited."""
    ctx = Listings(spark, data_dir)
    waiting = with_days_waiting(ctx.active, ctx.latest_pull)
    return approx.approx_quantiles(waiting, "days_waiting", WAITING_QUANTILES)


def approx_top_tags(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Estimated ten most frequent normalized tags over all sightings."""
    tags = (Listings(spark, data_dir).sightings("tags")
            .select(F.explode("rec.tags").alias("raw"))
            .select(normalized_tag_or_null("raw").alias("tags")))
    return (approx.approx_top_items(tags, "tags", k)
            .withColumnRenamed("estimate", "sightings_estimate"))


def relisted_animals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids probably re-posting one dog: linked through any shared photo, transitively."""
    return linkage.relisted_groups(Listings(spark, data_dir).sighting_set("id", "photos"))


def dogs_across_reposts(spark: SparkSession, data_dir: str) -> DataFrame:
    """One record per real dog, with its true waiting time and the organizations it passed."""
    ctx = Listings(spark, data_dir)
    groups = linkage.relisted_groups(ctx.sighting_set("id", "photos"))
    return linkage.dogs_across_reposts(collapse.latest_per_key(ctx.stage_animals), groups,
                                       ctx.latest_pull, ctx.days)


# ------------------------------------------------------------ reference SQL
# Exact values the estimates are checked against (the tests allow the
# documented error).

EXACT_DISTINCT_ANIMALS_SQL = f"""WITH {SIGHTINGS_SQL}
SELECT rec.organization_id AS organization_id,
  CAST(COUNT(DISTINCT rec.id) AS DOUBLE) AS animals_estimate
FROM sightings WHERE rec.id IS NOT NULL AND rec.organization_id IS NOT NULL GROUP BY 1"""

EXACT_WAITING_DAYS_SQL = REGISTRY_PRELUDE_SQL + f""", {WAITING_SQL}
SELECT days_waiting FROM waiting"""

EXACT_TAG_COUNTS_SQL = f"""WITH {SIGHTINGS_SQL},
raw AS (SELECT unnest(rec.tags) AS t FROM sightings)
SELECT tags, COUNT(*) AS n FROM (
  SELECT CASE WHEN length(ltrim(upper(t), ' ')) > 0 THEN ltrim(upper(t), ' ') END AS tags FROM raw)
WHERE tags IS NOT NULL GROUP BY tags"""

# Connected components by iterated minimum labels, written as a recursive query.
RELISTED_ANIMALS_SQL = f"""WITH RECURSIVE {SIGHTINGS_SQL},
edges AS (
  SELECT DISTINCT rec.id AS animals_id, u AS url FROM (
    SELECT rec, unnest(rec.photos).full AS u FROM sightings WHERE rec.id IS NOT NULL)
  WHERE u IS NOT NULL),
pairs AS (
  SELECT DISTINCT a.animals_id AS x, b.animals_id AS y FROM edges a JOIN edges b USING (url)),
reach(x, y) AS (
  SELECT x, y FROM pairs
  UNION
  SELECT r.x, p.y FROM reach r JOIN pairs p ON p.x = r.y),
comp AS (SELECT x AS animals_id, MIN(y) AS group_id FROM reach GROUP BY x),
sized AS (SELECT *, COUNT(*) OVER (PARTITION BY group_id) AS n FROM comp)
SELECT animals_id, group_id, CAST(n AS INTEGER) AS group_size FROM sized WHERE n >= 2"""

DOGS_ACROSS_REPOSTS_SQL = REGISTRY_PRELUDE_SQL + f""",
groups AS ({RELISTED_ANIMALS_SQL}),
dogs AS (
  SELECT COALESCE(g.group_id, k.animals_id) AS dog_id, k.*,
    CASE WHEN regexp_full_match(published,
        '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}[+-][0-9]{{4}}')
      THEN try_strptime(published, '%Y-%m-%dT%H:%M:%S%z') END AS p,
    k.animals_id IN (SELECT animals_id FROM active) AS is_active
  FROM keyed k LEFT JOIN groups g USING (animals_id)),
summed AS (
  SELECT dog_id, COUNT(DISTINCT animals_id) AS ids, COUNT(DISTINCT organization_id) AS organizations,
    COUNT(DISTINCT min_processed_date) AS pulls_seen, MIN(min_processed_date) AS first_seen,
    MAX(min_processed_date) AS last_seen, MIN(p) AS first_published, bool_or(is_active) AS active
  FROM dogs GROUP BY dog_id)
SELECT summed.*, CASE WHEN active THEN
  date_diff('day', CAST(first_published AS DATE), CAST(latest.s AS DATE)) END AS days_waiting
FROM summed, latest"""


def adoption_outcome_model(spark: SparkSession, data_dir: str, horizon: int = 4) -> DataFrame:
    """Score active, still adoptable dogs by how likely they leave as adopted within four pulls.

    The result carries the held-out area under the ROC curve of the same
    model family as a column, so a reader can judge the scores.
    """
    from shelterflow.operators import model
    ctx = Listings(spark, data_dir)
    keyed = collapse.latest_per_key(ctx.stage_animals)
    examples = model.features(model.labelled_examples(keyed, ctx.calendar, horizon)).persist()
    auc = model.holdout_auc(examples)
    scored = model.score_active(examples, ctx.active.withColumn(
        "min_processed_date", F.lit(ctx.latest_pull).cast("timestamp")))
    return scored.withColumn("holdout_auc", F.lit(auc))


def report_custom_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dashboard's derived columns for each active dog of the latest pull."""
    from shelterflow.operators import reports
    ctx = Listings(spark, data_dir)
    sightings = ctx.latest_sightings("id", "photos", "primary_photo_cropped.full", "tags",
                                     dedupe=False)
    return reports.dashboard_columns(ctx.active, sightings, ctx.latest_organizations,
                                     ctx.latest_pull)
