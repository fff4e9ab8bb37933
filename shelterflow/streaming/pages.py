"""Landed page files consumed as a stream, each file exactly once.

The stream source is Spark's file source over the landing folder; its
checkpoint records which files were read, so a restart never reads a file
twice. A page file can still land twice (a re-delivery, or a copy inside one
file), so every micro-batch goes through :class:`PageLedgerSink`:

* copies within the batch are dropped by file_name, without shuffling pages,
* files already in the ledger are dropped with an anti-join that reads only
  the ledger partitions of the pulls present in the batch, so the
  de-duplication state is bounded by pull,
* each consumer derives its rows from the new files only and writes them to
  its own table partitioned by (pull, batch epoch),
* the new file names are added to the ledger last.

Writes replace the (pull, epoch) partitions, so a batch that is replayed after
a failure rewrites the same rows. Results are aggregates over the consumer
tables (counts, sums and minimums merge across batches), so they do not
depend on how files were split into batches or in which order they came.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelterflow import schemas
from shelterflow.session import stored
from shelterflow.sources import tables

# Where a row of the stream was read: its file and, in a Parquet file, its row.
PLACE = "_place"

Consumer = Callable[[DataFrame, "PageLedgerSink"], DataFrame]


def with_place(pages: DataFrame) -> DataFrame:
    return pages.select("*", F.struct("_metadata.file_path", "_metadata.row_index").alias(PLACE))


def page_stream(spark: SparkSession, folder: str, pattern: str = "animal_pages*.parquet",
                files_per_trigger: int | None = None, fmt: str = "parquet") -> DataFrame:
    """A streaming DataFrame of animal page rows landing in ``folder``.

    What matches ``pattern`` may be a Parquet file or a folder of part files.
    ``fmt="json"`` reads one JSON page document per file (the landing format of
    the listing API); the page's file_name is then the file's own name.
    """
    if fmt == "json":
        from shelterflow.schemas import ANIMAL_PAGE_BODY_DDL
        reader = (spark.readStream.schema(ANIMAL_PAGE_BODY_DDL).option("multiLine", True)
                  .option("pathGlobFilter", pattern))
    else:
        reader = spark.readStream.schema(schemas.ANIMAL_PAGE_DDL)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    if fmt == "json":
        return reader.json(folder).select("*", F.col("_metadata.file_name").alias("file_name"),
                                          F.struct("_metadata.file_path").alias(PLACE))
    return with_place(reader.parquet(f"{folder}/{pattern}"))


def run_key(pull: dt.datetime) -> str:
    return pull.strftime("%Y%m%dT%H%M%S")


def without_known(files: DataFrame, seen: DataFrame | None) -> DataFrame:
    """The rows of a batch without copies and without the files that ``seen`` names.

    Which rows to drop is found from names alone and stored by place. While they are few, Spark
    brings them to the pages, which are neither shuffled nor held in memory.
    """
    listing = files.select("file_name", PLACE)
    repeated = (listing.groupBy(F.col("file_name").alias("name"))
                .agg(F.min(PLACE).alias("first"), F.count(F.lit(1)).alias("files"))
                .where("files > 1"))
    dropped = (listing.join(repeated, F.expr("file_name <=> name")).where(f"{PLACE} != first")
               .select(PLACE))
    if seen is not None:
        dropped = dropped.unionByName(
            listing.join(seen.select("file_name"), "file_name", "left_semi").select(PLACE))
    return files.join(stored(dropped, "known-pages"), PLACE, "left_anti").drop(PLACE)


@dataclass
class PageLedgerSink:
    """foreachBatch sink that hands each new page file to a set of consumers once."""

    spark: SparkSession
    root: str
    consumers: dict[str, Consumer]
    after_batch: Callable[["PageLedgerSink", int], None] | None = None
    batches: list[int] = field(default_factory=list)

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def read(self, name: str, runs: list[str] | None = None, before_epoch: int | None = None
             ) -> DataFrame | None:
        """A consumer table (or the ledger), optionally only some pulls and earlier epochs.

        With ``runs``, only those pulls' folders are listed and read, so a
        micro-batch's look-up does not grow with the pulls already streamed.
        None when there is nothing to read.
        """
        root = self.path(name)
        if runs is not None:
            folders = [f"{root}/run={r}" for r in runs
                       if tables.path_exists(self.spark, f"{root}/run={r}")]
            if not folders:
                return None
            df = self.spark.read.option("basePath", root).parquet(*folders)
        elif tables.table_exists(self.spark, root):
            df = self.spark.read.parquet(root)
        else:
            return None
        if before_epoch is not None:
            df = df.where(F.col("epoch") < before_epoch)
        return df

    def __call__(self, batch: DataFrame, epoch_id: int) -> None:
        if PLACE not in batch.columns:  # Not a batch of page_stream: its rows get a place here.
            batch = with_place(stored(batch, "batch"))
        files = batch.withColumn("run", F.date_format("snapshot_at", "yyyyMMdd'T'HHmmss"))
        runs = [r[0] for r in files.select("run").distinct().collect()]
        if not runs:
            return
        new = without_known(files, self.read("ledger", runs, epoch_id))
        self._current_runs = runs
        self._current_epoch = epoch_id
        for name, consumer in self.consumers.items():
            out = consumer(new, self).withColumns({"epoch": F.lit(epoch_id)})
            if "run" not in out.columns:
                raise ValueError(f"consumer {name} must keep the run column")
            # Whole pages are written by the tasks that read them.
            tables.replace_partitions(out, self.path(name), ["run", "epoch"],
                                      rebalance=consumer is not landed_pages)
        tables.replace_partitions(
            new.select("file_name", "snapshot_at", "run").withColumn("epoch", F.lit(epoch_id)),
            self.path("ledger"), ["run", "epoch"], rebalance=True)
        self.batches.append(epoch_id)
        if self.after_batch is not None:
            self.after_batch(self, epoch_id)

    def prior(self, name: str) -> DataFrame | None:
        """Rows a consumer wrote in earlier batches for the pulls of the current batch."""
        return self.read(name, self._current_runs, self._current_epoch)


def run_available(stream: DataFrame, sink: PageLedgerSink, checkpoint: str) -> None:
    """Process every file available now, in micro-batches, then stop."""
    query = (stream.writeStream.foreachBatch(sink)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


# ------------------------------------------------------------------ consumers


def file_summaries(new: DataFrame, sink: PageLedgerSink) -> DataFrame:
    """One row per new page file: page number, record count and error status."""
    return new.select(
        "file_name", "snapshot_at", F.col("pagination.current_page").alias("current_page"),
        F.when(F.col("animals").isNull(), None).otherwise(F.size("animals")).cast("int")
        .alias("record_count"),
        F.col("error.status").alias("error_status"), "run")


def organization_page_counts(new: DataFrame, sink: PageLedgerSink) -> DataFrame:
    """Per (pull, requested organization): pages, error pages and records of new files."""
    records = F.when(F.col("error").isNull(), F.coalesce(F.size("animals"), F.lit(0)))
    return (new.groupBy("run", "snapshot_at",
                        F.col("request.organization").alias("organization"))
            .agg(F.count(F.lit(1)).alias("pages"),
                 F.count(F.when(F.col("error").isNotNull(), 1)).alias("error_pages"),
                 F.sum(F.greatest(F.coalesce(records, F.lit(0)), F.lit(0))).alias("records")))


def organization_animal_ids(new: DataFrame, sink: PageLedgerSink) -> DataFrame:
    """(pull, organization, id) triples not seen in earlier batches."""
    triples = (new.where(F.col("error").isNull())
               .select("run", "snapshot_at", F.col("request.organization").alias("organization"),
                       F.explode("animals.id").alias("animals_id"))
               .where(F.col("animals_id").isNotNull()).distinct())
    prior = sink.prior("organization_animal_ids")
    if prior is None:
        return triples
    return triples.join(prior.select("run", "organization", "animals_id"),
                        ["run", "organization", "animals_id"], "left_anti")


def sighting_firsts(new: DataFrame, sink: PageLedgerSink) -> DataFrame:
    """Per (pull, id) in new files: lowest page and number of elements."""
    return (new.where(F.col("error").isNull())
            .select("run", "snapshot_at", F.col("pagination.current_page").alias("page"),
                    F.explode("animals.id").alias("animals_id"))
            .where(F.col("animals_id").isNotNull())
            .groupBy("run", "snapshot_at", "animals_id")
            .agg(F.min("page").alias("first_page"), F.count(F.lit(1)).alias("copies")))


def lateness_split(late_after_hours: int = 48) -> Consumer:
    """Per pull: records on on-time and late new pages, and late files."""
    def consume(new: DataFrame, sink: PageLedgerSink) -> DataFrame:
        late = (F.unix_micros("fetched_at") - F.unix_micros("snapshot_at")
                > late_after_hours * 3600 * 1_000_000)
        records = F.when(F.col("error").isNull(), F.coalesce(F.size("animals"), F.lit(0))).otherwise(0)
        return (new.withColumn("_late", late).withColumn("_records", F.greatest(records, F.lit(0)))
                .groupBy("run", "snapshot_at")
                .agg(F.sum(F.when(~F.col("_late"), F.col("_records")).otherwise(0)).alias("on_time_records"),
                     F.sum(F.when(F.col("_late"), F.col("_records")).otherwise(0)).alias("late_records"),
                     F.count(F.when(F.col("_late"), 1)).alias("late_pages")))
    return consume


def late_page_rows(late_after_hours: int = 48) -> Consumer:
    """The late pages themselves, kept aside in a side table."""
    def consume(new: DataFrame, sink: PageLedgerSink) -> DataFrame:
        late = (F.unix_micros("fetched_at") - F.unix_micros("snapshot_at")
                > late_after_hours * 3600 * 1_000_000)
        return new.where(late).select("file_name", "snapshot_at", "fetched_at", "run")
    return consume


def landed_pages(new: DataFrame, sink: PageLedgerSink) -> DataFrame:
    """The new page rows themselves, kept for staging complete pulls."""
    return new


# ------------------------------------------------------------------ results


def ingested_files(sink: PageLedgerSink) -> DataFrame:
    return sink.read("file_summaries").select("file_name", "snapshot_at", "current_page",
                                              "record_count", "error_status")


def listing_counts(sink: PageLedgerSink) -> DataFrame:
    pages = (sink.read("organization_page_counts")
             .groupBy("snapshot_at", "organization")
             .agg(F.sum("pages").alias("pages"), F.sum("error_pages").alias("error_pages"),
                  F.sum("records").cast("bigint").alias("records")))
    ids = sink.read("organization_animal_ids")
    if ids is None:
        return pages.withColumn("animals", F.lit(0).cast("bigint"))
    animals = (ids.groupBy("snapshot_at", "organization")
               .agg(F.count(F.lit(1)).alias("animals")))
    return (pages.join(animals, ["snapshot_at", "organization"], "left")
            .select("snapshot_at", "organization", F.col("pages").cast("bigint"),
                    F.col("error_pages").cast("bigint"), "records",
                    F.coalesce("animals", F.lit(0)).cast("bigint").alias("animals")))


def deduped_sightings(sink: PageLedgerSink) -> DataFrame:
    return (sink.read("sighting_firsts").groupBy("snapshot_at", "animals_id")
            .agg(F.min("first_page").alias("first_page"),
                 F.sum("copies").cast("bigint").alias("copies")))


def lateness_totals(sink: PageLedgerSink) -> DataFrame:
    return (sink.read("lateness").groupBy("snapshot_at")
            .agg(F.sum("on_time_records").cast("bigint").alias("on_time_records"),
                 F.sum("late_records").cast("bigint").alias("late_records"),
                 F.sum("late_pages").cast("bigint").alias("late_pages")))
