"""The landing zone: page files as the listing API delivers them, one JSON document each.

A document holds only what the API returns: records and pagination, or an error body.
Everything else comes from where the file lies: the pull from its folder
(``<zone>/<kind of page>/pull=<yyyyMMddTHHmmss>/``, at any depth below), the request from
its name, and the time of the fetch from its modification time. A re-delivered file lies
in a folder of its own and is a copy by its name.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelterflow import schemas
from shelterflow.sources import tables
from shelterflow.sources.landed import list_landing_zone

PULL_FORMAT = "yyyyMMdd'T'HHmmss"
#: What stands in for the error body of a file that is no whole JSON document.
UNREADABLE = "Unreadable page file"
FILE_NAME = r"^[a-z]+_listing_page_\d{8}_(.+)_(\d+)(?:_retry\d+)?\.json$"


def pull_time(pull: str | Column) -> Column:
    return F.to_timestamp(pull, PULL_FORMAT)


class LandingZone:
    """Readers of the files below one folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _pages(self, kind: str, records: str, record_ddl: str, request: dict[str, Column]
               ) -> DataFrame:
        """Page rows as the page tables have them, and the pull's folder name.

        The schema is declared, so a field that is null or absent everywhere still has its
        type. A truncated file is a page with an error body, so that validation counts it.
        """
        ddl = (f"{records} ARRAY<{record_ddl}>, pagination {schemas.PAGINATION_DDL},"
               f" error {schemas.ERROR_DDL}, _corrupt_record STRING, pull STRING")
        pages = (self.spark.read.schema(ddl).option("multiLine", True).option("mode", "PERMISSIVE")
                 .option("pathGlobFilter", "*.json").json(f"{self.root}/{kind}"))
        unreadable = F.struct(F.lit(None).cast("int").alias("status"),
                              F.lit(UNREADABLE).alias("title"),
                              F.lit(None).cast("string").alias("detail"))
        broken = F.col("_corrupt_record").isNotNull() & F.col(records).isNull()
        return pages.select(
            F.col("_metadata.file_name").alias("file_name"), pull_time("pull").alias("snapshot_at"),
            F.col("_metadata.file_modification_time").alias("fetched_at"),
            F.struct(*[c.alias(name) for name, c in request.items()]).alias("request"),
            records, "pagination",
            F.when(F.col("error").isNull() & broken, unreadable).otherwise(F.col("error"))
            .alias("error"), "pull")

    def animal_pages(self) -> DataFrame:
        name = F.col("_metadata.file_name")
        return self._pages("animal_pages", "animals", schemas.ANIMAL_RECORD_DDL, {
            "type": F.lit(None).cast("string"),
            "organization": F.nullif(F.regexp_extract(name, FILE_NAME, 1), F.lit("")),
            "page": F.regexp_extract(name, FILE_NAME, 2).try_cast("bigint"),
            "limit": F.lit(None).cast("int")})

    def organization_pages(self) -> DataFrame:
        name = F.col("_metadata.file_name")
        return self._pages("organization_pages", "organizations", schemas.ORGANIZATION_RECORD_DDL, {
            "state": F.nullif(F.regexp_extract(name, FILE_NAME, 1), F.lit("")),
            "page": F.regexp_extract(name, FILE_NAME, 2).try_cast("bigint"),
            "limit": F.lit(None).cast("int")})

    def landing_files(self) -> DataFrame:
        """The listing of all files, with paths that begin with ``raw/<yyyy-mm-dd>/``."""
        listing = list_landing_zone(self.spark, self.root)
        path = F.regexp_replace("path", r"^.*/([^/]+)/pull=(\d{4})(\d\d)(\d\d)T\d+/",
                                "raw/$2-$3-$4/$1/")
        return listing.withColumn("path", path).withColumn(
            "folder", F.regexp_extract("path", r"^(.*/)[^/]*$", 1))

    def documents(self) -> DataFrame:
        """(source, snapshot_at, file_name, document) of each page file, its text unparsed.

        Of files with the same name in one source only the first path is read. Names are
        compared in the listing, so no text is shuffled.
        """
        kinds = [f"{self.root}/{kind}" for kind in ("animal_pages", "organization_pages")]
        path = F.col("_metadata.file_path")
        source = F.regexp_extract(path, r"/([^/]+)/pull=\d{8}T\d{6}/", 1)
        pull = F.regexp_extract(path, r"/pull=(\d{8}T\d{6})/", 1)

        def files(format_: str, **options: str) -> DataFrame:
            return (self.spark.read.format(format_).option("recursiveFileLookup", "true")
                    .option("pathGlobFilter", "*.json").options(**options).load(kinds))

        listing = files("binaryFile").select(source.alias("source"), path.alias("path"),
                                             F.col("_metadata.file_name").alias("file_name"))
        named = F.count(F.lit(1)).alias("files"), F.min("path").alias("first")
        repeated = listing.groupBy("source", "file_name").agg(*named).where("files > 1")
        copies = (listing.join(repeated, ["source", "file_name"])
                  .where("path != first").select("path"))
        return (files("text", wholetext="true")
                .select(source.alias("source"), pull_time(pull).alias("snapshot_at"),
                        F.col("_metadata.file_name").alias("file_name"),
                        F.col("value").alias("document"), path.alias("path"))
                .join(copies, "path", "left_anti").drop("path"))

    def pulls(self) -> list[dt.datetime]:
        """The pulls that have folders, in time order. Only the listing is read."""
        pull = F.regexp_extract("path", r"/pull=(\d{8}T\d{6})/", 1)
        rows = (list_landing_zone(self.spark, self.root).select(pull.alias("pull"))
                .where("pull != ''").distinct().select(pull_time("pull").alias("at")).orderBy("at"))
        return [r.at for r in rows.collect()]

    def convert(self, folder: str, pulls: list[dt.datetime]) -> None:
        """Write the pages of some pulls and the listing as tables for the weekly job.

        Documents are parsed once here, so that later steps read only the columns they need.
        Repeating it for a pull replaces the pull's pages.
        """
        keys = [p.strftime("%Y%m%dT%H%M%S") for p in pulls]
        for kind, pages in (("animal_pages", self.animal_pages()),
                            ("organization_pages", self.organization_pages())):
            tables.replace_partitions(pages.where(F.col("pull").isin(keys)),
                                      f"{folder}/{kind}.parquet", ["pull"], rebalance=True)
        tables.replace_table(self.landing_files(), f"{folder}/landing_files.parquet")
