"""Report plans over the registry after the latest pull.

"Active dogs" throughout are registry rows after the latest pull with
active_indicator = 1 and a non-NULL animals_id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelterflow.operators import collapse, facets, glossary, likeness, reports, reshape
from shelterflow.operators.registry import stamp_audit
from shelterflow.schemas import PARENT_FIELDS
from shelterflow.plans.context import Listings
from shelterflow.plans.staging import NORMALIZED_TAG_SQL, REGISTRY_PRELUDE_SQL
from shelterflow.session import new_run_path
from shelterflow.sources import tables

SEARCH_FACETS = {"age": ["Young", "Adult"], "primary_colors": ["Black", "Brindle"],
                 "good_with_children": [True]}
SEARCH_TAGS = ["CALM"]
FACET_COLUMNS = ["age", "primary_colors", "good_with_children", "good_with_cats", "good_with_dogs"]


def longest_waiting(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Which active dogs have waited longest since publication, and at which organization."""
    ctx = Listings(spark, data_dir)
    return reports.longest_waiting(ctx.active, ctx.latest_organizations, ctx.latest_pull, k)


def longest_waiting_by_org(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """For each organization, the k active dogs that have waited longest."""
    ctx = Listings(spark, data_dir)
    return reports.longest_waiting_by_group(ctx.active, ctx.latest_pull, "organization_id", k)


def top_values(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The most frequent primary breeds among active dogs, ties at the cut included."""
    ctx = Listings(spark, data_dir)
    return reports.top_values(ctx.active, "primary_breed", k).select("primary_breed", "dogs", "rank")


def search_animals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active young or adult, black or brindle dogs good with children and tagged CALM."""
    ctx = Listings(spark, data_dir)
    dog_tags = reports.tag_sets(ctx.latest_sightings("id", "tags", dedupe=False))
    return (reports.search_animals(ctx.active, dog_tags, SEARCH_FACETS, SEARCH_TAGS)
            .select("animals_id", "animal_name", "organization_id", "age", "primary_colors"))


def facet_counts(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """How many active dogs each filter value of the search page would show beside the others.

    The bitmap index is written under ``root``, one folder for each facet, and then read.
    """
    ctx = Listings(spark, data_dir)
    root = root or new_run_path(spark, "facets")
    tags = reports.active_tag_sets(ctx.active, ctx.latest_sightings("id", "tags", dedupe=False))
    tables.replace_table(facets.facet_index(ctx.active, FACET_COLUMNS, tags), root, ["facet"])
    return facets.facet_counts(spark.read.parquet(root), {**SEARCH_FACETS, "tags": SEARCH_TAGS})


def drill_down(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active dogs by primary breed, then age, with subtotals and a grand total."""
    ctx = Listings(spark, data_dir)
    return reports.drill_down(ctx.active.select("primary_breed", "age"), ["primary_breed", "age"])


def photo_carousel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct photo of an active dog in the latest pull, with name and organization."""
    ctx = Listings(spark, data_dir)
    photos = ctx.latest_sightings("id", "photos", dedupe=False).select(
        F.col("rec.id").alias("animals_id"), F.explode("rec.photos.full").alias("full_photo"))
    return reports.photo_carousel(ctx.active, photos, ctx.latest_organizations)


def top_tags(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The most frequent normalized tags among active dogs' latest-pull tag sets."""
    ctx = Listings(spark, data_dir)
    sets = reports.active_tag_sets(ctx.active, ctx.latest_sightings("id", "tags", dedupe=False))
    return reports.top_values(sets, "tags", k).select("tags", "dogs", "rank")


def tag_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of normalized tags found together on an active dog in the latest pull."""
    ctx = Listings(spark, data_dir)
    return reports.tag_cooccurrence(
        reports.active_tag_sets(ctx.active, ctx.latest_sightings("id", "tags", dedupe=False)))


def breed_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per primary breed among active dogs: count, mixed share, secondary-breed share."""
    return reports.breed_mix(Listings(spark, data_dir).active)


def description_search(spark: SparkSession, data_dir: str, word: str = "fenced") -> DataFrame:
    """Active dogs whose description mentions a word (whole word, case ignored)."""
    return reports.description_mentions(Listings(spark, data_dir).active, word)


def waiting_time_by_org(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per organization, mean and longest days its active dogs have waited."""
    ctx = Listings(spark, data_dir)
    return reports.waiting_time_by_org(ctx.active, ctx.latest_organizations, ctx.latest_pull)


def org_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest organization directory with each one's number of active dogs."""
    ctx = Listings(spark, data_dir)
    return reports.org_directory(ctx.latest_organizations, ctx.active)


def photo_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per organization, the share of active dogs with a photo in the latest pull."""
    ctx = Listings(spark, data_dir)
    return reports.photo_coverage(ctx.active,
                                  ctx.latest_sightings("id", "photos", dedupe=False))


def similar_dogs(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """For each active dog the k active dogs most like it, if a visitor's first choice is gone."""
    return likeness.similar_dogs(Listings(spark, data_dir).active, k)


def published_tables(ctx: Listings) -> dict[str, DataFrame]:
    """The tables that readers see after the latest pull, by name."""
    sightings = ctx.latest_sightings(*PARENT_FIELDS, "photos", "tags", "primary_photo_cropped")
    latest = {"dog_photos": reshape.explode_photos_from(sightings),
              "dog_cropped_photos": reshape.primary_photo_from(sightings),
              "reference_tags": collapse.tag_vocabulary(reshape.explode_tags_from(sightings)),
              "dog_tags": collapse.dog_tag_links(sightings)}
    organizations = ctx.stage_organizations_of(ctx.latest_organization_pull)
    return {"dogs": ctx.registry(),
            "organizations": stamp_audit(organizations, ctx.latest_organization_pull),
            **{name: stamp_audit(rows, ctx.latest_pull) for name, rows in latest.items()}}


def field_glossary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every published column with its meaning, its landed field and how well it is filled."""
    return glossary.glossary(published_tables(Listings(spark, data_dir)))


def active_dogs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The active dogs of the registry after the latest pull."""
    return Listings(spark, data_dir).active


# ------------------------------------------------------------ reference SQL
# Each query below runs after the registry prelude, which defines the
# registry, active dogs and latest organization rows as views.

WAITING_SQL = """waiting AS (
  SELECT a.*, date_diff('day', CAST(p AS DATE), CAST(latest.s AS DATE)) AS days_waiting
  FROM (SELECT *, CASE WHEN regexp_full_match(published,
          '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}[+-][0-9]{4}')
          THEN try_strptime(published, '%Y-%m-%dT%H:%M:%S%z') END AS p FROM active) a, latest
  WHERE p IS NOT NULL)"""

LONGEST_WAITING_SQL = REGISTRY_PRELUDE_SQL + f""", {WAITING_SQL}
SELECT CAST(rank AS INTEGER) AS rank, animals_id, animal_name, w.organization_id,
  o.name AS organization_name, CAST(days_waiting AS INTEGER) AS days_waiting
FROM (SELECT *, row_number() OVER (ORDER BY days_waiting DESC, animals_id) AS rank FROM waiting) w
LEFT JOIN latest_orgs o ON o.org_id = w.organization_id
WHERE rank <= 10"""

LONGEST_WAITING_BY_ORG_SQL = REGISTRY_PRELUDE_SQL + f""", {WAITING_SQL}
SELECT organization_id, CAST(rank AS INTEGER) AS rank, animals_id,
  CAST(days_waiting AS INTEGER) AS days_waiting
FROM (SELECT *, row_number() OVER (PARTITION BY organization_id
        ORDER BY days_waiting DESC, animals_id) AS rank
      FROM waiting WHERE organization_id IS NOT NULL)
WHERE rank <= 3"""

TOP_VALUES_SQL = REGISTRY_PRELUDE_SQL + """
SELECT primary_breed, dogs, CAST(rank AS INTEGER) AS rank FROM (
  SELECT primary_breed, COUNT(*) AS dogs, rank() OVER (ORDER BY COUNT(*) DESC) AS rank
  FROM active WHERE primary_breed IS NOT NULL GROUP BY primary_breed)
WHERE rank <= 5"""

LATEST_TAG_SETS_SQL = f"""latest_tags AS (
  SELECT DISTINCT rec.id AS animals_id, {NORMALIZED_TAG_SQL} AS tags
  FROM (SELECT rec, unnest(rec.tags) AS t FROM sightings, latest
        WHERE sightings.snapshot_at = latest.s AND rec.id IS NOT NULL)),
active_tags AS (
  SELECT * FROM latest_tags
  WHERE tags IS NOT NULL AND animals_id IN (SELECT animals_id FROM active))"""

SEARCH_ANIMALS_SQL = REGISTRY_PRELUDE_SQL + f""", {LATEST_TAG_SETS_SQL}
SELECT animals_id, animal_name, organization_id, age, primary_colors FROM active
WHERE age IN ('Young', 'Adult') AND primary_colors IN ('Black', 'Brindle')
  AND good_with_children AND animals_id IN (SELECT animals_id FROM active_tags WHERE tags = 'CALM')"""

FACET_COUNTS_SQL = REGISTRY_PRELUDE_SQL + f""", {LATEST_TAG_SETS_SQL},
flags AS (
  SELECT *, age IN ('Young', 'Adult') AS by_age, primary_colors IN ('Black', 'Brindle') AS by_color,
    good_with_children AS by_children,
    animals_id IN (SELECT animals_id FROM active_tags WHERE tags = 'CALM') AS by_tag FROM active),
shown AS (
  SELECT 'age' AS facet, age AS value, by_color AND by_children AND by_tag AS fits FROM flags
  UNION ALL
  SELECT 'primary_colors', primary_colors, by_age AND by_children AND by_tag FROM flags
  UNION ALL
  SELECT 'good_with_children', CAST(good_with_children AS VARCHAR), by_age AND by_color AND by_tag
  FROM flags
  UNION ALL
  SELECT 'good_with_cats', CAST(good_with_cats AS VARCHAR),
    by_age AND by_color AND by_children AND by_tag FROM flags
  UNION ALL
  SELECT 'good_with_dogs', CAST(good_with_dogs AS VARCHAR),
    by_age AND by_color AND by_children AND by_tag FROM flags
  UNION ALL
  SELECT 'tags', tags, by_age AND by_color AND by_children
  FROM active_tags JOIN flags USING (animals_id))
SELECT facet, value, COUNT(*) FILTER (fits) AS dogs
FROM shown WHERE value IS NOT NULL GROUP BY facet, value"""

DRILL_DOWN_SQL = REGISTRY_PRELUDE_SQL + """
SELECT primary_breed, age, CAST(0 AS INTEGER) AS level, COUNT(*) AS dogs
FROM active GROUP BY primary_breed, age
UNION ALL
SELECT primary_breed, NULL, 1, COUNT(*) FROM active GROUP BY primary_breed
UNION ALL
SELECT NULL, NULL, 2, COUNT(*) FROM active"""

PHOTO_CAROUSEL_SQL = REGISTRY_PRELUDE_SQL + """,
photos AS (
  SELECT DISTINCT rec.id AS animals_id, photo.full AS full_photo
  FROM (SELECT rec, unnest(rec.photos) AS photo FROM sightings, latest
        WHERE sightings.snapshot_at = latest.s)
  WHERE photo.full IS NOT NULL AND rec.id IS NOT NULL)
SELECT p.animals_id, p.full_photo, a.animal_name, a.organization_id, o.name AS organization_name
FROM photos p JOIN active a ON a.animals_id = p.animals_id
LEFT JOIN latest_orgs o ON o.org_id = a.organization_id"""

TOP_TAGS_SQL = REGISTRY_PRELUDE_SQL + f""", {LATEST_TAG_SETS_SQL}
SELECT tags, dogs, CAST(rank AS INTEGER) AS rank FROM (
  SELECT tags, COUNT(*) AS dogs, rank() OVER (ORDER BY COUNT(*) DESC) AS rank
  FROM active_tags GROUP BY tags)
WHERE rank <= 10"""

TAG_COOCCURRENCE_SQL = REGISTRY_PRELUDE_SQL + f""", {LATEST_TAG_SETS_SQL}
SELECT a.tags AS tag_a, b.tags AS tag_b, COUNT(*) AS dogs
FROM active_tags a JOIN active_tags b
  ON a.animals_id = b.animals_id AND a.tags COLLATE "C" < b.tags COLLATE "C"
GROUP BY a.tags, b.tags"""

BREED_MIX_SQL = REGISTRY_PRELUDE_SQL + """
SELECT primary_breed, COUNT(*) AS dogs,
  CASE WHEN COUNT(mixed) > 0 THEN SUM(CASE WHEN mixed THEN 1 ELSE 0 END) / COUNT(mixed) END
    AS mixed_share,
  COUNT(secondary_breed) / COUNT(*) AS secondary_share
FROM active GROUP BY primary_breed"""

DESCRIPTION_SEARCH_SQL = REGISTRY_PRELUDE_SQL + """
SELECT animals_id, animal_name, CAST(mentions AS INTEGER) AS mentions FROM (
  SELECT animals_id, animal_name,
    len(list_filter(
      regexp_split_to_array(lower(coalesce(description, '')), '[^[:alnum:]]+'),
      lambda x: x = 'fenced')) AS mentions
  FROM active)
WHERE mentions > 0"""

WAITING_TIME_BY_ORG_SQL = REGISTRY_PRELUDE_SQL + f""", {WAITING_SQL}
SELECT w.organization_id, o.name AS organization_name, COUNT(*) AS dogs,
  AVG(days_waiting) AS mean_days, CAST(MAX(days_waiting) AS INTEGER) AS max_days
FROM waiting w LEFT JOIN latest_orgs o ON o.org_id = w.organization_id
GROUP BY w.organization_id, o.name"""

ORG_DIRECTORY_SQL = REGISTRY_PRELUDE_SQL + """
SELECT o.org_id, o.name, o.city, o.state,
  (SELECT COUNT(*) FROM active a WHERE a.organization_id = o.org_id) AS active_dogs
FROM latest_orgs o"""

PHOTO_COVERAGE_SQL = REGISTRY_PRELUDE_SQL + """,
with_photo AS (
  SELECT DISTINCT rec.id AS animals_id FROM sightings, latest
  WHERE sightings.snapshot_at = latest.s AND rec.id IS NOT NULL
    AND len(list_filter(rec.photos, lambda p: p.full IS NOT NULL)) > 0)
SELECT organization_id, COUNT(*) AS dogs, COUNT(w.animals_id) AS with_photo,
  COUNT(w.animals_id) / COUNT(*) AS share
FROM active a LEFT JOIN with_photo w ON w.animals_id = a.animals_id
GROUP BY organization_id"""

SIMILAR_DOGS_SQL = REGISTRY_PRELUDE_SQL + """, dated AS (
  SELECT *, CASE WHEN regexp_full_match(published,
      '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}[+-][0-9]{4}')
    THEN try_strptime(published, '%Y-%m-%dT%H:%M:%S%z') END AS p FROM active),
pairs AS (
  SELECT a.animals_id, b.animals_id AS similar_id, b.p,
    COALESCE(CAST(a.primary_breed = b.primary_breed AS INTEGER), 0)
    + COALESCE(CAST(a.primary_colors = b.primary_colors AS INTEGER), 0)
    + COALESCE(CAST(a.age = b.age AS INTEGER), 0)
    + COALESCE(CAST(a.size = b.size AS INTEGER), 0)
    + COALESCE(CAST(a.good_with_children = b.good_with_children AS INTEGER), 0)
    + COALESCE(CAST(a.good_with_cats = b.good_with_cats AS INTEGER), 0)
    + COALESCE(CAST(a.good_with_dogs = b.good_with_dogs AS INTEGER), 0) AS shared
  FROM dated a JOIN dated b ON a.animals_id != b.animals_id)
SELECT animals_id, CAST(similar_rank AS INTEGER) AS similar_rank, similar_id, shared
FROM (SELECT *, row_number() OVER (PARTITION BY animals_id
        ORDER BY shared DESC, p NULLS LAST, similar_id) AS similar_rank
      FROM pairs WHERE shared > 0)
WHERE similar_rank <= 5"""
