"""From landed pages to flat sightings, tags, photos and cropped photos.

A page row holds an array of records. Rows that share a file_name are copies of
one landed file, so pages are de-duplicated by file_name before records are
counted; error bodies and pages without a records array hold no records.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelterflow import schemas
from shelterflow.session import stored


def distinct_files(pages: DataFrame) -> DataFrame:
    """One row per landed file: copies of a file_name are identical, keep one.

    The de-duplication is an aggregate on file_name with a map-side partial
    step, so a file re-delivered many times costs one row per map task.
    """
    return pages.dropDuplicates(["file_name"])


def without_copies(pages: DataFrame) -> DataFrame:
    """Like :func:`distinct_files`, for pages read from Parquet, without shuffling them all.

    Which rows are copies is found from the names alone and stored by file and row. While that
    table is small, Spark brings it to the pages, which stay where they are read.
    """
    place = F.struct("_metadata.file_path", "_metadata.row_index")
    listing = pages.select("file_name", place.alias("place"))
    repeated = (listing.groupBy(F.col("file_name").alias("name"))
                .agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("files"))
                .where("files > 1"))
    copies = stored(listing.join(repeated, F.expr("file_name <=> name")).where("place != first")
                    .select(F.col("place.file_path").alias("_file"),
                            F.col("place.row_index").alias("_row")), "copies")
    placed = pages.select("*", F.col("_metadata.file_path").alias("_file"),
                          F.col("_metadata.row_index").alias("_row"))
    return placed.join(copies, ["_file", "_row"], "left_anti").drop("_file", "_row")


def record_pages(pages: DataFrame, records: str = "animals", dedupe: bool = True) -> DataFrame:
    """Files that can hold records (no error body, array present), copies dropped.

    ``dedupe=False`` keeps copies; callers that only build distinct sets use it
    to skip the shuffle, since a copy cannot change a set.
    """
    files = distinct_files(pages) if dedupe else pages
    return files.where(F.col("error").isNull() & F.col(records).isNotNull())


def _flat_name(path: str) -> str:
    return path.replace(".", "__")


def project_records(records: str, fields: Sequence[str]) -> Column:
    """The records array cut down to the given leaf fields, as an array of flat structs.

    Each field is read as ``records.path`` (an array of that field), which is
    what lets Spark prune every other nested field from the Parquet scan; the
    arrays are zipped back into one struct per element.
    """
    return F.arrays_zip(*[F.col(f"{records}.{p}").alias(_flat_name(p)) for p in fields])


def rebuild_record(flat: Column, fields: Sequence[str]) -> Column:
    """The nested record struct again, holding only ``fields``."""
    tree: dict = {}
    for path in fields:
        node = tree
        parts = path.split(".")
        for part in parts[:-1]:
            node = node.setdefault(part, {})
        node[parts[-1]] = path

    def build(node: dict) -> Column:
        return F.struct(*[(build(v) if isinstance(v, dict) else flat[_flat_name(v)]).alias(k)
                          for k, v in node.items()])
    return build(tree)


def explode_sightings(pages: DataFrame, records: str = "animals",
                      fields: Sequence[str] | None = None, dedupe: bool = True) -> DataFrame:
    """One row per record element of every distinct, non-error page.

    Columns: file_name, snapshot_at, current_page, position (1-based), rec.
    NULL or empty arrays give no rows. With ``fields``, only those leaf fields
    of each record are read, de-duplicated and exploded; ``rec`` then holds
    just them, in their usual nesting. ``dedupe=False`` keeps the sightings of
    re-delivered copies (for callers that only build distinct sets).
    """
    if fields is not None:
        if not dedupe:
            # Tested on one field: a test of the zipped array is one of every field, and with
            # many fields above a join Spark's planner takes minutes over what follows from them.
            pages = pages.where(F.size(f"{records}.{fields[0]}") > 0)
        narrow = pages.select("file_name", "snapshot_at", "pagination", "error",
                              project_records(records, fields).alias(records))
        held = record_pages(narrow, records) if dedupe else narrow.where(F.col("error").isNull())
        explode = F.posexplode if dedupe else F.posexplode_outer
        exploded = held.select("file_name", "snapshot_at",
                               F.col("pagination.current_page").alias("current_page"),
                               explode(records).alias("pos", "_flat"))
        return (exploded.withColumn("rec", rebuild_record(F.col("_flat"), fields))
                .withColumn("position", (F.col("pos") + 1).cast("int"))
                .drop("pos", "_flat"))
    return (record_pages(pages, records, dedupe)
            .select("file_name", "snapshot_at",
                    F.col("pagination.current_page").alias("current_page"),
                    F.posexplode(records).alias("pos", "rec"))
            .withColumn("position", (F.col("pos") + 1).cast("int"))
            .drop("pos"))


def explode_records(pages: DataFrame) -> DataFrame:
    """Animal sightings keyed by (file_name, position) with id and organization."""
    return explode_sightings(pages, "animals", ["id", "organization_id"]).select(
        "file_name", "snapshot_at", "current_page", "position",
        F.col("rec.id").alias("animals_id"),
        F.col("rec.organization_id").alias("organization_id"))


def _animal_attribute_columns(prefix: str = "rec"):
    return [F.col(f"{prefix}.{path}").alias(name) for name, path in schemas.ANIMAL_ATTRIBUTES]


def flatten_animal_sightings(sightings: DataFrame, extras: bool = True) -> DataFrame:
    """Sightings from :func:`explode_sightings` -> 32 attributes, page, time, nested extras.

    With ``extras=False`` the still-nested tags, cropped photo and videos are
    left out (staging groups by the attributes only).
    """
    nested = [F.col("rec.tags").alias("tags"),
              F.col("rec.primary_photo_cropped").alias("primary_photo_cropped"),
              F.col("rec.videos").alias("videos")] if extras else []
    return sightings.select(
        *_animal_attribute_columns(),
        F.col("current_page"),
        F.col("snapshot_at").alias("processed_date"),
        *nested,
    )


FLATTEN_FIELDS = schemas.ATTRIBUTE_FIELDS + ["tags", "primary_photo_cropped", "videos"]


def flatten_animals(pages: DataFrame, extras: bool = True, dedupe: bool = True) -> DataFrame:
    """One flat row per animal sighting over all pulls."""
    fields = FLATTEN_FIELDS if extras else schemas.ATTRIBUTE_FIELDS
    return flatten_animal_sightings(explode_sightings(pages, "animals", fields, dedupe), extras)


def flatten_organizations(pages: DataFrame, dedupe: bool = True) -> DataFrame:
    """One flat row per organization sighting: 23 attributes, page, processing time."""
    return explode_sightings(pages, "organizations", dedupe=dedupe).select(
        *[F.col(f"rec.{path}").alias(name) for name, path in schemas.ORGANIZATION_ATTRIBUTES],
        F.col("current_page"),
        F.col("snapshot_at").alias("processed_date"),
    )


def _parent_columns() -> list:
    return [
        F.col("current_page"),
        F.col("rec.id").alias("animals_id"),
        F.col("rec.name").alias("animal_name"),
        F.col("rec.age").alias("age"),
        F.col("rec.description").alias("description"),
        F.col("rec.breeds.primary").alias("primary_breed"),
        F.col("snapshot_at").alias("processed_date"),
    ]


def explode_tags_from(sightings: DataFrame) -> DataFrame:
    """One row per raw tag element (NULL elements kept), with parent columns."""
    return sightings.select(*_parent_columns(), F.explode("rec.tags").alias("tags"))


def explode_photos_from(sightings: DataFrame) -> DataFrame:
    """One row per photo element, with the four URLs and parent columns."""
    return (sightings.select(*_parent_columns(), F.explode("rec.photos").alias("photo"))
            .select(*schemas.ANIMAL_PARENT_COLUMNS,
                    F.col("photo.full").alias("full_photo"),
                    F.col("photo.large").alias("large_photo"),
                    F.col("photo.medium").alias("medium_photo"),
                    F.col("photo.small").alias("small_photo")))


def primary_photo_from(sightings: DataFrame) -> DataFrame:
    """One row per sighting with the four cropped primary-photo URLs (NULL struct -> NULLs)."""
    return sightings.select(
        *_parent_columns(),
        F.col("rec.primary_photo_cropped.full").alias("primary_cropped_photos_full"),
        F.col("rec.primary_photo_cropped.large").alias("primary_cropped_photos_large"),
        F.col("rec.primary_photo_cropped.medium").alias("primary_cropped_photos_medium"),
        F.col("rec.primary_photo_cropped.small").alias("primary_cropped_photos_small"),
    )


def explode_tags(pages: DataFrame) -> DataFrame:
    return explode_tags_from(explode_sightings(pages, "animals",
                                               schemas.PARENT_FIELDS + ["tags"]))


def explode_photos(pages: DataFrame) -> DataFrame:
    return explode_photos_from(explode_sightings(pages, "animals",
                                                 schemas.PARENT_FIELDS + ["photos"]))


def primary_photo(pages: DataFrame) -> DataFrame:
    return primary_photo_from(explode_sightings(pages, "animals",
                                                schemas.PARENT_FIELDS + ["primary_photo_cropped"]))
