"""Streaming plans: each reads the landed animal pages of a folder as a file stream.

Each plan runs its stream to completion (every available file, then stop) with
a checkpoint under the session's checkpoint root, and returns the result
table it maintained, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelterflow.plans.weekly import WeeklyLoad
from shelterflow.session import new_run_path, use_utc
from shelterflow.streaming import pages as ps
from shelterflow.streaming.registry import StreamRegistry


def _run(spark: SparkSession, data_dir: str, label: str, consumers, after_batch=None,
         files_per_trigger: int | None = None) -> ps.PageLedgerSink:
    use_utc(spark)
    root = new_run_path(spark, label)
    sink = ps.PageLedgerSink(spark, root, consumers, after_batch)
    ps.run_available(ps.page_stream(spark, data_dir, files_per_trigger=files_per_trigger),
                     sink, f"{root}/checkpoint")
    return sink


class StreamedPages:
    """The animal pages that a stream has kept, as the weekly job reads them."""

    def __init__(self, sink: ps.PageLedgerSink):
        self.sink = sink

    def animal_pages(self) -> DataFrame:
        return self.sink.read("landed_pages")


def staging_job(sink: ps.PageLedgerSink) -> WeeklyLoad:
    return WeeklyLoad(sink.spark, StreamedPages(sink), sink.path("staging"))


def stage_complete_pulls(sink: ps.PageLedgerSink, epoch: int, final: bool = False) -> None:
    """Stage each pull once a later one has started to arrive, or at the end of the stream.

    What is staged is read from the staging job's log, so a restart repeats nothing. Only
    a pull of which more pages have come is staged again.
    """
    arrived = (sink.read("ledger").groupBy("snapshot_at").agg(F.max("epoch").alias("epoch"))
               .orderBy("snapshot_at").collect())
    complete = arrived if final else arrived[:-1]
    job = staging_job(sink)
    new = set(job.unstaged([r.snapshot_at for r in complete]))
    new |= {r.snapshot_at for r in complete if r.epoch == epoch and not final}
    if new:
        job.stage_animals(sorted(new))


def ingest_new_pages_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume landed page files once each and stage complete pulls; one row per page file."""
    sink = _run(spark, data_dir, "ingest-stream",
                {"file_summaries": ps.file_summaries, "landed_pages": ps.landed_pages},
                stage_complete_pulls)
    stage_complete_pulls(sink, -1, final=True)
    return ps.ingested_files(sink)


def stream_listing_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running page, record and animal counts per pull and requested organization."""
    sink = _run(spark, data_dir, "listing-counts-stream",
                {"organization_page_counts": ps.organization_page_counts,
                 "organization_animal_ids": ps.organization_animal_ids})
    return ps.listing_counts(sink)


def stream_dedupe_sightings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sightings of each animal per pull: the first page it appeared on and its copies."""
    sink = _run(spark, data_dir, "dedupe-stream", {"sighting_firsts": ps.sighting_firsts})
    return ps.deduped_sightings(sink)


def stream_late_pages(spark: SparkSession, data_dir: str, late_after_hours: int = 48) -> DataFrame:
    """Per pull, records on on-time and late pages; late pages go to a side table."""
    sink = _run(spark, data_dir, "late-stream",
                {"lateness": ps.lateness_split(late_after_hours),
                 "late_pages": ps.late_page_rows(late_after_hours)})
    return ps.lateness_totals(sink)


def stream_upsert_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """The registry kept current from the page stream, merging each pull once complete."""
    use_utc(spark)
    root = new_run_path(spark, "registry-stream")
    registry = StreamRegistry(spark, f"{root}/registry_store")
    sink = ps.PageLedgerSink(spark, root, {"landed_pages": ps.landed_pages},
                             lambda s, epoch: registry.sync(s))
    ps.run_available(ps.page_stream(spark, data_dir), sink, f"{root}/checkpoint")
    registry.sync(sink, final=True)
    return registry.current()


# ------------------------------------------------------------ reference SQL
# Batch statements of what each stream holds once every file has been read.

INGEST_NEW_PAGES_STREAM_SQL = """
SELECT DISTINCT ON (file_name) file_name, snapshot_at, pagination.current_page AS current_page,
  CAST(len(animals) AS INTEGER) AS record_count, error.status AS error_status
FROM animal_pages"""

STREAM_LISTING_COUNTS_SQL = """
WITH files AS (SELECT DISTINCT ON (file_name) * FROM animal_pages),
ids AS (
  SELECT snapshot_at, organization, COUNT(DISTINCT animals_id) AS animals FROM (
    SELECT snapshot_at, request.organization AS organization, unnest(animals).id AS animals_id
    FROM files WHERE error IS NULL) WHERE animals_id IS NOT NULL GROUP BY ALL)
SELECT f.snapshot_at, f.organization, f.pages, f.error_pages, f.records,
  coalesce(ids.animals, 0) AS animals
FROM (SELECT snapshot_at, request.organization AS organization, COUNT(*) AS pages,
        COUNT(*) FILTER (WHERE error IS NOT NULL) AS error_pages,
        CAST(SUM(CASE WHEN error IS NULL THEN coalesce(len(animals), 0) ELSE 0 END) AS BIGINT)
          AS records
      FROM files GROUP BY ALL) f
LEFT JOIN ids ON ids.snapshot_at = f.snapshot_at
  AND ids.organization IS NOT DISTINCT FROM f.organization"""

STREAM_DEDUPE_SIGHTINGS_SQL = """
WITH files AS (SELECT DISTINCT ON (file_name) * FROM animal_pages)
SELECT snapshot_at, animals_id, MIN(page) AS first_page, COUNT(*) AS copies FROM (
  SELECT snapshot_at, pagination.current_page AS page, unnest(animals).id AS animals_id
  FROM files WHERE error IS NULL)
WHERE animals_id IS NOT NULL GROUP BY ALL"""

STREAM_LATE_PAGES_SQL = """
WITH files AS (SELECT DISTINCT ON (file_name) *,
                 fetched_at > snapshot_at + INTERVAL 48 HOUR AS late,
                 CASE WHEN error IS NULL THEN coalesce(len(animals), 0) ELSE 0 END AS n
               FROM animal_pages)
SELECT snapshot_at,
  CAST(SUM(CASE WHEN NOT late THEN n ELSE 0 END) AS BIGINT) AS on_time_records,
  CAST(SUM(CASE WHEN late THEN n ELSE 0 END) AS BIGINT) AS late_records,
  COUNT(*) FILTER (WHERE late) AS late_pages
FROM files GROUP BY snapshot_at"""
