"""Readers of the landed data, each with a declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelterflow import schemas
from shelterflow.session import table_path


def read_animal_pages(spark: SparkSession, path: str) -> DataFrame:
    """Animal page rows (one per landed page file, copies included)."""
    return spark.read.schema(schemas.ANIMAL_PAGE_DDL).parquet(path)


def read_organization_pages(spark: SparkSession, path: str) -> DataFrame:
    """Organization page rows (one per landed page file, copies included)."""
    return spark.read.schema(schemas.ORGANIZATION_PAGE_DDL).parquet(path)


def read_landing_files(spark: SparkSession, path: str) -> DataFrame:
    """The landing-zone listing: one row per file found."""
    return spark.read.schema(schemas.LANDING_FILES_DDL).parquet(path)


def read_run_log(spark: SparkSession, path: str) -> DataFrame:
    """The append-only run log, times as text."""
    return spark.read.schema(schemas.RUN_LOG_DDL).parquet(path)


def scan_json_pages(spark: SparkSession, glob: str, ddl: str = schemas.ANIMAL_PAGE_BODY_DDL
                    ) -> DataFrame:
    """Read page files landed as JSON documents, one document per file.

    A page file holds one JSON object, so it is read with ``multiLine``. A
    truncated file yields a row whose fields are all NULL instead of failing
    the batch, so it shows up as a page without records. The page's
    file_name is the file's own name.
    """
    return (spark.read.schema(ddl).option("multiLine", True).option("mode", "PERMISSIVE")
            .json(glob).withColumn("file_name", F.col("_metadata.file_name")))


def list_landing_zone(spark: SparkSession, root: str) -> DataFrame:
    """List the files under a landing folder without reading their contents.

    Uses Spark's file listing, so it scales with the number of files and runs
    in the cluster. Spark's listing reports no creation time, so ``created_at``
    is NULL; hidden names (``_``/``.`` prefixed) are skipped by Spark itself.
    """
    listing = (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
               .load(root).select("path", "length", "modificationTime"))
    return listing.select(
        F.col("path"),
        F.regexp_extract("path", r"^(.*/)[^/]*$", 1).alias("folder"),
        F.regexp_extract("path", r"([^/]*)$", 1).alias("file_name"),
        F.col("length").cast("bigint").alias("size_bytes"),
        F.lit(None).cast("timestamp").alias("created_at"),
        F.col("modificationTime").alias("modified_at"),
    )


class Landed:
    """The four landed tables of one data folder, read lazily."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def animal_pages(self) -> DataFrame:
        return read_animal_pages(self.spark, table_path(self.data_dir, "animal_pages"))

    def organization_pages(self) -> DataFrame:
        return read_organization_pages(self.spark, table_path(self.data_dir, "organization_pages"))

    def landing_files(self) -> DataFrame:
        return read_landing_files(self.spark, table_path(self.data_dir, "landing_files"))

    def run_log(self) -> DataFrame:
        return read_run_log(self.spark, table_path(self.data_dir, "run_log"))
