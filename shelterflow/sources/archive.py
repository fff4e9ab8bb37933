"""Pack landed pages into an archive, so that their many small files can be given up.

A file is only given up for a page that the archive is proven to hold: every page is
compared with its archived copy, column by column, before a list of files is made. The
archive never deletes anything itself; whoever runs it removes the listed files.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelterflow.operators.reshape import distinct_files
from shelterflow.sources import tables


class ArchiveIncomplete(RuntimeError):
    """The archive lacks a page or holds another version of it, so no file may go."""


def page_digests(pages: DataFrame) -> DataFrame:
    """A digest of all columns of each page. NULL and empty values give different ones."""
    exact = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}
    columns = sorted(pages.columns)
    return pages.select(F.sha2(F.to_json(F.struct(*columns), exact), 256).alias("digest"))


class PageArchive:
    """One Parquet table for each kind of page below ``root``; each file_name is in it once."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def pages(self, kind: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.root}/{kind}")

    def add(self, kind: str, pages: DataFrame) -> None:
        """Append the pages that the archive lacks, then prove that it holds them all.

        After a stop in the middle, adding the same pages again completes the archive.
        """
        new = distinct_files(pages)
        if tables.table_exists(self.spark, f"{self.root}/{kind}"):
            known = self.pages(kind).select(F.col("file_name").alias("known"))
            new = new.join(known, new.file_name.eqNullSafe(known.known), "left_anti")
        tables.append_table(new, f"{self.root}/{kind}")
        lost = page_digests(pages).join(page_digests(self.pages(kind)), "digest", "left_anti")
        if not lost.isEmpty():
            raise ArchiveIncomplete(f"{kind} under {self.root} differs from the landed pages")

    def split_files(self, listing: DataFrame, kinds: list[str]) -> DataFrame:
        """The landed files, with ``removable`` telling whether the archive has their page."""
        names = reduce(DataFrame.union, [self.pages(k).select("file_name") for k in kinds])
        names = names.where("file_name is not null").distinct().withColumn("held", F.lit(True))
        return (listing.join(names, "file_name", "left")
                .withColumn("removable", F.col("held").isNotNull()).drop("held"))
