"""Plans from landed pages to flat and staged datasets.

Each plan has, where SQL can state its result, a reference query over the
landed tables (as views named after them) used by the tests.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelterflow import schemas
from shelterflow.operators import collapse, reshape
from shelterflow.plans.context import Listings
from shelterflow.session import new_run_path
from shelterflow.sources import tables

# ------------------------------------------------------------ reference SQL

# Distinct page files and their record sightings, shared by the SQL below.
SIGHTINGS_SQL = """
animal_files AS (SELECT DISTINCT ON (file_name) * FROM animal_pages),
sightings AS (
  SELECT file_name, snapshot_at, pagination.current_page AS current_page,
         CAST(generate_subscripts(animals, 1) AS INTEGER) AS position,
         unnest(animals) AS rec
  FROM animal_files WHERE error IS NULL AND animals IS NOT NULL
),
org_files AS (SELECT DISTINCT ON (file_name) * FROM organization_pages),
org_sightings AS (
  SELECT file_name, snapshot_at, pagination.current_page AS current_page,
         unnest(organizations) AS rec
  FROM org_files WHERE error IS NULL AND organizations IS NOT NULL
)"""

ANIMAL_ATTRIBUTES_SQL = """rec.id AS animals_id, rec.organization_id AS organization_id,
  rec.name AS animal_name, rec.age AS age, rec.description AS description,
  rec.breeds."primary" AS primary_breed, rec.breeds.secondary AS secondary_breed,
  rec.breeds.mixed AS mixed, rec.breeds."unknown" AS breed_unknown,
  rec.attributes.declawed AS declawed, rec.attributes.house_trained AS housetrained,
  rec.attributes.shots_current AS shots_current, rec.attributes.spayed_neutered AS spayed_neutered,
  rec.attributes.special_needs AS special_needs, rec.coat AS coat,
  rec.colors."primary" AS primary_colors, rec.colors.secondary AS secondary_colors,
  rec.colors.tertiary AS tertiary_colors, rec.environment.children AS good_with_children,
  rec.environment.cats AS good_with_cats, rec.environment.dogs AS good_with_dogs,
  rec.published_at AS published, rec.size AS size, rec.status AS status,
  rec.status_changed_at AS status_changed_at, rec.type AS type, rec.url AS url,
  rec.contact.address.address1 AS address1, rec.contact.address.address2 AS address2,
  rec.contact.address.city AS city, rec.contact.address.state AS state,
  rec.contact.address.postcode AS postcode"""

ORGANIZATION_ATTRIBUTES_SQL = """rec.id AS org_id, rec.name AS name,
  rec.mission_statement AS mission_statement, rec.address.address1 AS address1,
  rec.address.address2 AS address2, rec.address.city AS city, rec.address.state AS state,
  rec.address.postcode AS postcode, rec.adoption.policy AS adoption_policy,
  rec.adoption.url AS adoption_url, rec.email AS email,
  rec.social_media.facebook AS facebook, rec.social_media.instagram AS instagram,
  rec.social_media.twitter AS twitter, rec.social_media.youtube AS youtube,
  rec.social_media.pinterest AS pinterest, rec.hours.sunday AS sunday,
  rec.hours.monday AS monday, rec.hours.tuesday AS tuesday, rec.hours.wednesday AS wednesday,
  rec.hours.thursday AS thursday, rec.hours.friday AS friday, rec.hours.saturday AS saturday"""

ANIMAL_COLUMN_LIST_SQL = ", ".join(schemas.ANIMAL_COLUMNS)
ORGANIZATION_COLUMN_LIST_SQL = ", ".join(schemas.ORGANIZATION_COLUMNS)

LINEAGE_SQL = """MIN(current_page) AS min_current_page, MAX(current_page) AS max_current_page,
  COUNT(current_page) AS cnt, MIN(processed_date) AS min_processed_date,
  MAX(processed_date) AS max_processed_date"""

FLAT_ANIMALS_SQL = f"""flat_animals AS (
  SELECT {ANIMAL_ATTRIBUTES_SQL}, current_page, snapshot_at AS processed_date, rec.tags AS tags
  FROM sightings)"""

FLAT_ORGANIZATIONS_SQL = f"""flat_orgs AS (
  SELECT {ORGANIZATION_ATTRIBUTES_SQL}, current_page, snapshot_at AS processed_date
  FROM org_sightings)"""

STAGE_ANIMALS_SQL = f"""stage_dogs AS (
  SELECT {ANIMAL_COLUMN_LIST_SQL}, {LINEAGE_SQL}
  FROM flat_animals GROUP BY processed_date, {ANIMAL_COLUMN_LIST_SQL})"""

STAGE_ORGANIZATIONS_SQL = f"""stage_orgs AS (
  SELECT {ORGANIZATION_COLUMN_LIST_SQL}, {LINEAGE_SQL}
  FROM flat_orgs GROUP BY processed_date, {ORGANIZATION_COLUMN_LIST_SQL})"""

LATEST_PER_KEY_SQL = f"""keyed AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY animals_id, min_processed_date
      ORDER BY max_current_page DESC NULLS LAST,
        {", ".join(f"{c} ASC NULLS FIRST" for c in schemas.ANIMAL_COLUMNS)}) AS rn
    FROM stage_dogs WHERE animals_id IS NOT NULL)
  WHERE rn = 1)"""

READ_ANIMAL_PAGES_SQL = """
SELECT file_name, snapshot_at, fetched_at, pagination.current_page AS current_page,
  CAST(len(animals) AS INTEGER) AS record_count, error.status AS error_status,
  request.organization AS organization
FROM animal_pages"""

READ_ORGANIZATION_PAGES_SQL = """
SELECT file_name, snapshot_at, fetched_at, pagination.current_page AS current_page,
  CAST(len(organizations) AS INTEGER) AS record_count, error.status AS error_status,
  request.state AS state
FROM organization_pages"""

EXPLODE_RECORDS_SQL = f"""WITH {SIGHTINGS_SQL}
SELECT file_name, snapshot_at, current_page, position, rec.id AS animals_id,
  rec.organization_id AS organization_id FROM sightings"""

FLATTEN_ANIMALS_SQL = f"""WITH {SIGHTINGS_SQL}
SELECT {ANIMAL_ATTRIBUTES_SQL}, current_page, snapshot_at AS processed_date,
  rec.tags AS tags, rec.primary_photo_cropped AS primary_photo_cropped, rec.videos AS videos
FROM sightings"""

FLATTEN_ORGANIZATIONS_SQL = f"""WITH {SIGHTINGS_SQL}, {FLAT_ORGANIZATIONS_SQL}
SELECT * FROM flat_orgs"""

PARENT_SQL = """current_page, rec.id AS animals_id, rec.name AS animal_name, rec.age AS age,
  rec.description AS description, rec.breeds."primary" AS primary_breed,
  snapshot_at AS processed_date"""

EXPLODE_TAGS_SQL = f"""WITH {SIGHTINGS_SQL}
SELECT * FROM (SELECT {PARENT_SQL}, unnest(rec.tags) AS tags FROM sightings)"""

EXPLODE_PHOTOS_SQL = f"""WITH {SIGHTINGS_SQL}
SELECT current_page, animals_id, animal_name, age, description, primary_breed, processed_date,
  photo.full AS full_photo, photo.large AS large_photo, photo.medium AS medium_photo,
  photo.small AS small_photo
FROM (SELECT {PARENT_SQL}, unnest(rec.photos) AS photo FROM sightings)"""

PRIMARY_PHOTO_SQL = f"""WITH {SIGHTINGS_SQL}
SELECT {PARENT_SQL},
  rec.primary_photo_cropped.full AS primary_cropped_photos_full,
  rec.primary_photo_cropped.large AS primary_cropped_photos_large,
  rec.primary_photo_cropped.medium AS primary_cropped_photos_medium,
  rec.primary_photo_cropped.small AS primary_cropped_photos_small
FROM sightings"""

COLLAPSE_ANIMALS_SQL = f"""WITH {SIGHTINGS_SQL}, {FLAT_ANIMALS_SQL}
SELECT {ANIMAL_COLUMN_LIST_SQL}, {LINEAGE_SQL}
FROM flat_animals GROUP BY {ANIMAL_COLUMN_LIST_SQL}"""

COLLAPSE_ORGANIZATIONS_SQL = f"""WITH {SIGHTINGS_SQL}, {FLAT_ORGANIZATIONS_SQL}
SELECT {ORGANIZATION_COLUMN_LIST_SQL}, {LINEAGE_SQL}
FROM flat_orgs GROUP BY {ORGANIZATION_COLUMN_LIST_SQL}"""

STAGE_ANIMALS_RESULT_SQL = f"""WITH {SIGHTINGS_SQL}, {FLAT_ANIMALS_SQL}, {STAGE_ANIMALS_SQL}
SELECT * FROM stage_dogs"""

STAGE_ORGANIZATIONS_RESULT_SQL = f"""WITH {SIGHTINGS_SQL}, {FLAT_ORGANIZATIONS_SQL},
{STAGE_ORGANIZATIONS_SQL}
SELECT * FROM stage_orgs"""

LATEST_PER_KEY_RESULT_SQL = f"""WITH {SIGHTINGS_SQL}, {FLAT_ANIMALS_SQL}, {STAGE_ANIMALS_SQL},
{LATEST_PER_KEY_SQL}
SELECT * FROM keyed"""

NORMALIZED_TAG_SQL = "CASE WHEN length(ltrim(upper(t), ' ')) > 0 THEN ltrim(upper(t), ' ') END"

TAG_NORMALIZATION_AUDIT_SQL = f"""WITH {SIGHTINGS_SQL},
raw AS (SELECT unnest(rec.tags) AS t FROM sightings)
SELECT normalized, t AS raw, regexp_replace(normalized, '^[ \t]+|[ \t]+$', '', 'g') AS both_trimmed,
  COUNT(*) AS sightings
FROM (SELECT t, {NORMALIZED_TAG_SQL} AS normalized FROM raw WHERE t IS NOT NULL)
WHERE normalized IS NOT NULL GROUP BY normalized, t"""

TAG_VOCABULARY_SQL = f"""WITH {SIGHTINGS_SQL},
raw AS (SELECT unnest(rec.tags) AS t FROM sightings),
vocab AS (SELECT DISTINCT {NORMALIZED_TAG_SQL} AS tags FROM raw)
SELECT CAST(row_number() OVER (ORDER BY tags COLLATE "C") AS INTEGER) AS position, tags
FROM vocab WHERE tags IS NOT NULL"""

DOG_TAG_LINKS_SQL = f"""WITH {SIGHTINGS_SQL},
raw AS (SELECT file_name, position, rec.id AS animals_id, snapshot_at,
               unnest(rec.tags) AS t FROM sightings WHERE rec.id IS NOT NULL),
norm AS (SELECT DISTINCT file_name, position, animals_id, snapshot_at,
                {NORMALIZED_TAG_SQL} AS tags FROM raw)
SELECT animals_id, tags, MIN(snapshot_at) AS first_seen, MAX(snapshot_at) AS last_seen,
  COUNT(*) AS sightings
FROM norm WHERE tags IS NOT NULL GROUP BY animals_id, tags"""


# ------------------------------------------------------------------ plans


def _page_summary(pages: DataFrame, records: str, request_field: str) -> DataFrame:
    return pages.select(
        "file_name", "snapshot_at", "fetched_at",
        F.col("pagination.current_page").alias("current_page"),
        F.size(f"{records}.id").alias("_n"),
        F.col(f"{records}.id").isNull().alias("_null"),
        F.col("error.status").alias("error_status"),
        F.col(f"request.{request_field}").alias(request_field),
    ).select("file_name", "snapshot_at", "fetched_at", "current_page",
             F.when(F.col("_null"), None).otherwise(F.col("_n")).cast("int").alias("record_count"),
             "error_status", F.col(request_field).alias(
                 "organization" if request_field == "organization" else request_field))


def read_animal_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each landed animal page: identity, page number, record count and error status."""
    return _page_summary(Listings(spark, data_dir).animal_pages, "animals", "organization")


def read_organization_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each landed organization page: identity, page number, record count and error status."""
    return _page_summary(Listings(spark, data_dir).organization_pages, "organizations", "state")


def explode_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per animal record sighting, with the page it came from."""
    return reshape.explode_records(Listings(spark, data_dir).animal_pages)


def flatten_animals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each animal sighting as 32 attribute columns plus page, time and nested extras."""
    return Listings(spark, data_dir).flat_animals


def flatten_organizations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each organization sighting as 23 attribute columns plus page and time."""
    return Listings(spark, data_dir).flat_organizations


def explode_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per raw tag of each animal sighting, with parent columns."""
    return reshape.explode_tags(Listings(spark, data_dir).animal_pages)


def explode_photos(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per photo of each animal sighting, with parent columns."""
    return reshape.explode_photos(Listings(spark, data_dir).animal_pages)


def primary_photo(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per animal sighting with its cropped primary-photo URLs."""
    return reshape.primary_photo(Listings(spark, data_dir).animal_pages)


def collapse_animals(spark: SparkSession, data_dir: str) -> DataFrame:
    """All animal sightings of all pulls collapsed to distinct attribute combinations."""
    return collapse.collapse_animals(Listings(spark, data_dir).flat_animals)


def keep_animal_versions(spark: SparkSession, data_dir: str, root: str | None = None,
                         up_to: dt.datetime | None = None) -> DataFrame:
    """Keep the table of distinct animal versions current, reading only pulls that it lacks.

    ``root`` holds the table after each run, and which pull it reaches. A run that stopped
    is repeated as a whole, and one without new pulls changes nothing. Pages that arrive for a
    pull already in the table are not added; :func:`collapse_animals` rebuilds it with them.
    """
    ctx = Listings(spark, data_dir)
    root = root or new_run_path(spark, "animal-versions")
    pages, known = ctx.animal_pages, None
    if up_to is not None:
        pages = pages.where(F.col("snapshot_at") <= F.lit(up_to))
    if tables.table_exists(spark, f"{root}/reached"):
        reached = spark.read.parquet(f"{root}/reached").orderBy(F.desc("snapshot_at")).first()
        pages = pages.where(F.col("snapshot_at") > F.lit(reached.snapshot_at))
        known = spark.read.parquet(f"{root}/{reached.folder}")
    latest = pages.agg(F.max("snapshot_at")).first()[0]
    if latest is None and known is not None:
        return known
    versions = collapse.collapse_animals(reshape.flatten_animals(pages, extras=False))
    if known is not None:
        versions = collapse.merge_versions(known, versions)
    if latest is None:
        return versions
    folder = latest.strftime("%Y%m%dT%H%M%S")
    tables.replace_table(versions, f"{root}/{folder}")
    reached = spark.createDataFrame([(latest, folder)], "snapshot_at TIMESTAMP, folder STRING")
    tables.append_table(reached, f"{root}/reached")
    return spark.read.parquet(f"{root}/{folder}")


def collapse_organizations(spark: SparkSession, data_dir: str) -> DataFrame:
    """All organization sightings of all pulls collapsed to distinct attribute combinations."""
    return collapse.collapse_organizations(Listings(spark, data_dir).flat_organizations)


def stage_animals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each pull's distinct animal versions with page and time lineage."""
    return Listings(spark, data_dir).stage_animals


def stage_organizations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each pull's distinct organization versions with page and time lineage."""
    return Listings(spark, data_dir).stage_organizations


def latest_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """One staged dog row per (animals_id, pull), the copy from the latest page."""
    return collapse.latest_per_key(Listings(spark, data_dir).stage_animals)


def tag_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sorted vocabulary of normalized tags with positions."""
    tags = Listings(spark, data_dir).sightings("tags").select(F.explode("rec.tags").alias("tags"))
    return collapse.tag_vocabulary(tags)


def tag_normalization_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw tag spellings per normalized tag, and tags apart only by trailing white space."""
    tags = Listings(spark, data_dir).sightings("tags").select(F.explode("rec.tags").alias("tags"))
    return collapse.tag_normalization_audit(tags)


def dog_tag_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each animal's normalized tags with first/last seen and sighting counts."""
    return collapse.dog_tag_links(Listings(spark, data_dir).sightings("id", "tags"))


# The registry after the latest pull in closed form: each id's row from the
# latest pull it was in, first pull as row_created, last as row_modified, and
# NULL-id rows of every pull; expiry against the latest pull's cutoff.
REGISTRY_SQL = f"""{STAGE_ANIMALS_SQL},
{LATEST_PER_KEY_SQL},
latest AS (SELECT MAX(snapshot_at) AS s FROM animal_pages),
reg_keyed AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, min_processed_date AS row_modified,
      MIN(min_processed_date) OVER (PARTITION BY animals_id) AS row_created,
      row_number() OVER (PARTITION BY animals_id ORDER BY min_processed_date DESC) AS rn
    FROM keyed) WHERE rn = 1),
reg_all AS (
  SELECT {", ".join(schemas.STAGE_ANIMAL_COLUMNS)}, row_created, row_modified FROM reg_keyed
  UNION ALL
  SELECT {", ".join(schemas.STAGE_ANIMAL_COLUMNS)}, min_processed_date, min_processed_date
  FROM stage_dogs WHERE animals_id IS NULL),
registry AS (
  SELECT reg_all.*, CAST(CASE WHEN row_modified < date_trunc('day', latest.s) - INTERVAL 1 DAY
                        THEN 0 ELSE 1 END AS INTEGER) AS active_indicator
  FROM reg_all, latest),
active AS (SELECT * FROM registry WHERE active_indicator = 1 AND animals_id IS NOT NULL),
latest_org_pull AS (SELECT MAX(snapshot_at) AS s FROM organization_pages),
latest_orgs AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT so.*, row_number() OVER (PARTITION BY org_id
      ORDER BY max_current_page DESC NULLS LAST, name ASC NULLS LAST) AS rn
    FROM stage_orgs so, latest_org_pull l
    WHERE so.min_processed_date = l.s AND org_id IS NOT NULL) WHERE rn = 1)"""

REGISTRY_PRELUDE_SQL = (f"WITH {SIGHTINGS_SQL}, {FLAT_ANIMALS_SQL}, {FLAT_ORGANIZATIONS_SQL}, "
                        f"{STAGE_ORGANIZATIONS_SQL}, {REGISTRY_SQL}")

PUBLISHED_REGISTRY_SQL = REGISTRY_PRELUDE_SQL + "\nSELECT * FROM registry"
