"""The weekly job: landed pages -> stage datasets -> published tables and logs.

For the pulls not yet published, the job

1. logs the files that arrived for each pull and writes its validation row
   (unrecovered error pages, page gaps, NULL ids, duplicated files),
2. stages organizations (partitioned by a hash of the city),
3. stages dogs (partitioned by a hash of the organization), tag vocabulary, dog-tag links,
   photos and cropped photos,

all pulls of a batch together (one job per dataset, one run partition per
pull; a weekly run has one pull, a backfill many), and then, pull by pull in
time order,

4. publishes (a gated job first stops on a pull whose validation failed):
   writes the pull's organization, photo, cropped-photo, tag and dog-tag tables,
   merges the pull into the active rows of the registry, expires stale rows, appends
   QC counts and a step log row, and finally records the pull as published.

Every write is keyed by its pull, so a rerun of a step replaces what that step
wrote before and never adds duplicate rows. What a pull wrote becomes visible
only when its published marker is written, after everything else, so a
job that stops mid-pull leaves the last published tables in force. On
restart, published pulls are skipped and a pull older than the last published
one is rejected.

With a ``database`` the tables also have names. All names read the pull that one view
(``current_pull``) holds, so replacing that view switches them together.
"""

from __future__ import annotations

import datetime as dt
import threading
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from shelterflow import schemas
from shelterflow.operators import collapse, quality, reshape, runlog
from shelterflow.operators.registry import (expire, merge_ids, publish_source, qc_cohort_counts,
                                            registry_ddl, stamp_audit, upsert, upsert_stored)
from shelterflow.session import use_utc
from shelterflow.sources import tables
from shelterflow.sources.landed import Landed

STAGE_DATASETS = ["organizations", "dogs", "dog_photos", "dog_cropped_photos", "dog_tags",
                  "reference_tags"]
REFERENCE_TABLES = ["organizations", "dog_photos", "dog_cropped_photos", "reference_tags",
                    "dog_tags"]


COLUMN_TYPES = {
    **dict.fromkeys(["animals_id", "current_page", "min_current_page", "max_current_page", "cnt",
                     "sightings"], "BIGINT"),
    **dict.fromkeys(["processed_date", "min_processed_date", "max_processed_date", "first_seen",
                     "last_seen"], "TIMESTAMP"),
    **dict.fromkeys(["mixed", "breed_unknown", "declawed", "housetrained", "shots_current",
                     "spayed_neutered", "special_needs", "good_with_children", "good_with_cats",
                     "good_with_dogs"], "BOOLEAN"),
    **dict.fromkeys(["position", "organization_id_key", "city_key"], "INT")}


def _stage_ddl(*columns: str) -> str:
    return ", ".join(f"{c} {COLUMN_TYPES.get(c, 'STRING')}" for c in columns)


SIZES = ["full", "large", "medium", "small"]

# Declared schemas of the stage datasets. A dataset can be without rows in every pull.
STAGE_DDL = {
    "dogs": _stage_ddl(*schemas.STAGE_ANIMAL_COLUMNS, "organization_id_key"),
    "organizations": _stage_ddl(*schemas.STAGE_ORGANIZATION_COLUMNS, "city_key"),
    "dog_photos": _stage_ddl(*schemas.ANIMAL_PARENT_COLUMNS, *[f"{s}_photo" for s in SIZES]),
    "dog_cropped_photos": _stage_ddl(*schemas.ANIMAL_PARENT_COLUMNS,
                                     *[f"primary_cropped_photos_{s}" for s in SIZES]),
    "dog_tags": _stage_ddl("animals_id", "tags", "first_seen", "last_seen", "sightings"),
    "reference_tags": _stage_ddl("position", "tags"),
}

QC_COLUMNS = ["row_created", "row_modified", "active_indicator", "cnt", "presentation_layer_done"]

# The run of landed files that belong to no pull. It sorts before the key of any pull.
NO_PULL = "0-no-pull"

# Folders of a pull over which the organizations, or cities, of a stage dataset are spread.
STAGE_FOLDERS = 32

# A column that only carries each row's pull to the stage writer.
PULL_CARRIER = "_pull"

STEP_ORGANIZATIONS = "Raw to Stage Organizations"
STEP_DOGS = "Raw to Stage Dogs"
STEP_PUBLISH = "Stage to Presentation - All Tables"


class StopRequested(RuntimeError):
    """Raised by a stop hook to end a run after a step (used to test restarts)."""


class PullRejected(RuntimeError):
    """A pull older than the last published pull cannot be published."""


class PullFailedValidation(RuntimeError):
    """A gated job stops before publishing a pull whose validation failed."""


def write_registry_version(target: DataFrame | None, staged_dogs: DataFrame, pull: dt.datetime,
                           path: str, days: int = 1) -> None:
    """Write ``target`` merged with one pull's staged dogs and expired, partitioned by flag.

    With no target the pull creates the registry. A version at ``path`` is replaced: it was
    left by a run that stopped before its marker made the version current.
    """
    ts = F.lit(pull).cast("timestamp")
    source = publish_source(staged_dogs)
    merged = upsert(target, source, ts) if target is not None else stamp_audit(source, ts)
    tables.replace_table(expire(merged, ts, days).select(*schemas.REGISTRY_COLUMNS), path,
                         ["active_indicator"])


def run_concurrently(actions: list[Callable[[], None]]) -> None:
    """Run independent Spark actions as concurrent jobs and wait for all of them.

    Each action writes a different output, so submitting them together lets the
    scheduler fill the cluster instead of running one small job at a time.
    """
    with ThreadPoolExecutor(max_workers=max(1, len(actions))) as pool:
        for future in [pool.submit(a) for a in actions]:
            future.result()


def pull_key(pull: dt.datetime) -> str:
    return pull.strftime("%Y%m%dT%H%M%S")


def run_key(pull: Column, pulls: list[dt.datetime]) -> Column:
    """The run folder key of each row's pull, looked up in a map of the batch's pulls.

    The keys are made once on the driver from the pulls themselves, so the
    folder of a pull is the same whichever process computes it.
    """
    return F.create_map(*[v for p in pulls for v in (F.lit(p), F.lit(pull_key(p)))])[pull]


def folder_of(column: str) -> Column:
    """The stage folder of an organization or a city."""
    return F.pmod(F.hash(column), F.lit(STAGE_FOLDERS))


def wall_clock() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


@dataclass
class RegistryStore:
    """The registry of every published pull, and the marker table.

    A pull writes the active rows in full, and of the inactive ones only those that it
    expires. Dogs inactive for longer stay in the folder of the pull that expired them
    and are not written again, however many pile up. A dog that comes back is noted in
    ``returned``, which outdates its rows in older folders.

    What a pull wrote becomes current only when :meth:`commit` appends its marker, so
    readers never see a half-written registry.
    """

    spark: SparkSession
    root: str
    days: int = 1
    _markers: list[dt.datetime] | None = field(default=None, repr=False)
    _written: list[str] = field(default_factory=list, repr=False)

    def path(self, *parts: str) -> str:
        return "/".join([self.root, *parts])

    def published(self) -> list[dt.datetime]:
        """Every published pull, oldest first.

        Read from the marker table once and kept up to date by :meth:`commit`;
        one small row per published pull.
        """
        if self._markers is None:
            markers = self.path("published")
            self._markers = []
            if tables.table_exists(self.spark, markers):
                rows = (self.spark.read.parquet(markers).select("snapshot_at").distinct()
                        .orderBy("snapshot_at").collect())
                self._markers = [r[0] for r in rows]
        return list(self._markers)

    def is_published(self, pull: dt.datetime) -> bool:
        return pull in self.published()

    def check_order(self, pull: dt.datetime) -> None:
        published = self.published()
        if published and pull < published[-1] and not self.is_published(pull):
            raise PullRejected(f"pull {pull} is older than the last published {published[-1]}")

    def rows_sql(self, run: str) -> str:
        """The registry as of a run key, given as a SQL expression."""
        columns = ", ".join(schemas.REGISTRY_COLUMNS)
        rows, returned = (f"parquet.`{self.path(name)}`" for name in ("registry", "returned"))
        return f"""
            SELECT {columns} FROM {rows} WHERE run = {run} AND active_indicator = 1
            UNION ALL
            SELECT {columns} FROM {rows}
            WHERE run <= {run} AND active_indicator = 0 AND animals_id IS NULL
            UNION ALL
            SELECT {columns} FROM {rows} LEFT JOIN
              (SELECT animals_id AS returned_id, max(run) AS returned_run FROM {returned}
               WHERE run <= {run} GROUP BY animals_id) ON animals_id = returned_id
            WHERE run <= {run} AND active_indicator = 0 AND animals_id IS NOT NULL
              AND (returned_run IS NULL OR returned_run < run)"""

    def as_of(self, pull: dt.datetime) -> DataFrame:
        """The whole registry after a pull that has been written."""
        return self.spark.sql(self.rows_sql(f"'{pull_key(pull)}'"))

    def current(self) -> DataFrame:
        published = self.published()
        if not published:
            raise RuntimeError("no pull has been published")
        return self.as_of(published[-1])

    def write_version(self, pull: dt.datetime, staged_dogs: DataFrame) -> None:
        """Merge one pull's staged dogs into the active rows and expire stale ones.

        The first pull creates the registry. A later one reads the active rows of the
        last, the ids and first-seen times of the inactive ones, and the pull. A
        published pull is refused; one that was written but not committed is replaced.
        """
        if self.is_published(pull):
            raise PullRejected(f"{pull} is already published")
        now = F.lit(pull).cast("timestamp")
        published = self.published()
        if published:
            last = pull_key(published[-1])
            written = self.spark.read.schema(registry_ddl() + ", run STRING").parquet(
                self.path("registry"))
            active = written.where((F.col("run") == last) & (F.col("active_indicator") == 1))
            archive = (written.where((F.col("run") <= last) & (F.col("active_indicator") == 0)
                                     & F.col("animals_id").isNotNull())
                       .select("animals_id", "row_created"))
            ids = merge_ids(active, staged_dogs, archive)
            merged = upsert_stored(active, staged_dogs, now, ids)
            returned = ids.where("versions > 0 AND was_active = 0 AND first_seen IS NOT NULL")
        else:
            merged = stamp_audit(publish_source(staged_dogs), now)
            returned = staged_dogs.limit(0)
        run = f"run={pull_key(pull)}"
        rows = expire(merged, now, self.days).select(*schemas.REGISTRY_COLUMNS)
        run_concurrently([
            lambda: tables.replace_table(rows, self.path("registry", run), ["active_indicator"]),
            lambda: tables.replace_table(returned.select("animals_id"),
                                         self.path("returned", run))])
        self._written.append(run)

    def commit(self, pull: dt.datetime) -> None:
        """Make what a pull wrote current by appending its marker."""
        marker = self.spark.createDataFrame([(pull, wall_clock())],
                                            "snapshot_at TIMESTAMP, published_at TIMESTAMP")
        tables.append_table(marker, self.path("published"))
        self._markers = self.published() + [pull]

    def drop_outdated(self) -> None:
        """Remove active rows that this object wrote for pulls before the last two.

        Queries that began before the latest publish still find the ones before it.
        """
        for run in self._written[:-2]:
            tables.remove_written_path(self.spark,
                                       self.path("registry", run, "active_indicator=1"))
        self._written = self._written[-2:]


@dataclass
class WeeklyLoad:
    spark: SparkSession
    landed: Landed
    root: str
    days: int = 1
    stop_hook: Callable[[str, dt.datetime], None] | None = None
    drop_stage_after_publish: bool = True
    stage_batch: int | None = None
    gate: bool = False
    database: str | None = None
    written_stage: list[tuple[str, str]] = field(default_factory=list)

    def __post_init__(self) -> None:
        use_utc(self.spark)
        self.store = RegistryStore(self.spark, self.root, self.days)
        self._pending_log: list[DataFrame] = []
        self._log_lock = threading.Lock()
        self._flush_lock = threading.Lock()

    # ------------------------------------------------------------ paths
    def path(self, *parts: str) -> str:
        return "/".join([self.root, *parts])

    def stage_path(self, dataset: str) -> str:
        return self.path("stage", dataset)

    def _write_stage(self, pulls: list[dt.datetime], dataset: str, df: DataFrame,
                     pull_col: str, partition_by: list[str]) -> None:
        """Replace the partitions of the given pulls in a stage dataset.

        ``pull_col`` names the column holding each row's pull; a column that
        is there only to carry the pull is dropped once it has keyed the run
        folder. Folders are laid out by run and by a hash of each partition
        column: the rows of one organization share a folder, and a pull has at most
        ``STAGE_FOLDERS`` of them, however many organizations it lists.

        Datasets without partition columns get their audit columns here, so that publishing
        needn't write them again.
        """
        if not partition_by:
            df = stamp_audit(df, F.col(pull_col))
        keyed = df.withColumns({
            "run": run_key(F.col(pull_col), pulls),
            **{f"{c}_key": folder_of(c) for c in partition_by}})
        if pull_col == PULL_CARRIER:
            keyed = keyed.drop(pull_col)
        tables.replace_partitions(keyed, self.stage_path(dataset),
                                  ["run", *[f"{c}_key" for c in partition_by]],
                                  rebalance=dataset == "organizations")
        with self._log_lock:
            self.written_stage.extend((dataset, pull_key(p)) for p in pulls)

    # ------------------------------------------------------------ bookkeeping
    def pulls(self) -> list[dt.datetime]:
        """Distinct pull times, one per weekly run, in order."""
        rows = (self.landed.animal_pages().select("snapshot_at")
                .unionByName(self.landed.organization_pages().select("snapshot_at"))
                .distinct().orderBy("snapshot_at").collect())
        return [r[0] for r in rows]

    def published(self) -> list[dt.datetime]:
        return self.store.published()

    def _step_done(self, step: str, pull: dt.datetime) -> None:
        if self.stop_hook is not None:
            self.stop_hook(step, pull)

    def _log_rows(self, pulls: list[dt.datetime], kind: str, rows: DataFrame) -> None:
        """Queue a finished step's log rows (with snapshot_at) for :meth:`flush_log`."""
        with self._log_lock:
            self._pending_log.append(rows.select(
                *runlog.LOG_COLUMNS, run_key(F.col("snapshot_at"), pulls).alias("run"),
                F.lit(kind).alias("kind")))

    def flush_log(self) -> None:
        """Write queued log rows in one job, replacing each (pull, entry) partition.

        Rows of a step that did not finish are never queued, and a step that is
        run again replaces its earlier rows, so a pull never logs a step twice. Steps
        that run at the same time write one after the other.
        """
        with self._flush_lock:
            with self._log_lock:
                pending, self._pending_log = self._pending_log, []
            if pending:
                tables.replace_partitions(reduce(DataFrame.unionByName, pending),
                                          self.path("run_log"), ["run", "kind"], rebalance=True)

    def _unfinished(self, pulls: list[dt.datetime], *folder: str) -> list[dt.datetime]:
        """The pulls without the folder that a finished step leaves behind."""
        name, *inside = folder
        return [p for p in pulls if not tables.path_exists(
            self.spark, self.path(name, f"run={pull_key(p)}", *inside))]

    def _log_step(self, pulls: list[dt.datetime], entry: str, category: str,
                  begin: dt.datetime, end: dt.datetime) -> None:
        """One row per pull for a step that ran for all of them from begin to end."""
        self._log_rows(pulls, entry,
                       runlog.step_rows(self.spark, entry, category, begin, end, pulls))
        self.flush_log()

    def _pages(self, pages: DataFrame, pulls: list[dt.datetime]) -> DataFrame:
        """The batch's pages; the filter on snapshot_at reaches the Parquet scan."""
        return pages.where(F.col("snapshot_at").isin([F.lit(p) for p in pulls]))

    # ------------------------------------------------------------ steps
    def log_arrivals(self, pulls: list[dt.datetime]) -> None:
        """Per pull, a header row plus the pull folder's landed files.

        Files that lie in no pull's folder are logged as a run of their own, anew each time.
        """
        def calendar(times: list[dt.datetime]) -> DataFrame:
            return self.spark.createDataFrame([(p,) for p in times], "snapshot_at TIMESTAMP")

        files = self.landed.landing_files()
        self._log_rows(pulls, "arrivals",
                       runlog.log_raw_arrivals_by_pull(files, calendar(pulls)))
        stray = runlog.log_arrivals_without_pull(files, calendar(self.pulls()), pulls[-1])
        with self._log_lock:
            self._pending_log.append(stray.select(
                *runlog.LOG_COLUMNS, F.lit(NO_PULL).alias("run"), F.lit("arrivals").alias("kind")))
        self.flush_log()
        self._step_done("arrivals", pulls[-1])

    def validate(self, pulls: list[dt.datetime]) -> None:
        """Write each pull's validation row (errors, gaps, NULL ids, copies) beside the run log.

        The report is kept per pull in ``validation``; a gated job reads it
        before publishing and stops on a pull that did not pass.
        """
        pages = self._pages(self.landed.animal_pages(), pulls)
        report = quality.validate_snapshot(
            pages, reshape.explode_sightings(pages, "animals", ["id"]), quality.page_gaps(pages))
        tables.replace_partitions(
            report.withColumn("run", run_key(F.col("snapshot_at"), pulls)),
            self.path("validation"), ["run"], rebalance=True)

    def validation(self) -> DataFrame:
        """The validation rows of every staged pull."""
        return self.spark.read.parquet(self.path("validation")).drop("run")

    def check_validation(self, pull: dt.datetime) -> None:
        """Raise :class:`PullFailedValidation` unless the pull's validation row passed."""
        folder = self.path("validation", f"run={pull_key(pull)}")
        rows = (self.spark.read.option("basePath", self.path("validation")).parquet(folder)
                .select("passed").collect()) if tables.path_exists(self.spark, folder) else []
        if not rows or not all(r.passed for r in rows):
            raise PullFailedValidation(f"pull {pull} did not pass validation")

    def stage_organizations(self, pulls: list[dt.datetime]) -> None:
        """Collapse each pull's organization sightings into the stage dataset.

        Pages with an error body hold no organizations. They are counted while the dataset
        is written, and the counts are kept in ``error_bodies``.
        """
        begin = wall_clock()
        files = reshape.distinct_files(self._pages(self.landed.organization_pages(), pulls))
        errors = Observation()
        files = files.observe(errors, *[
            F.count_if(F.col("error").isNotNull() & (F.col("snapshot_at") == F.lit(p)))
            .alias(pull_key(p)) for p in pulls])
        staged = collapse.stage_organizations(reshape.flatten_organizations(files, dedupe=False))
        self._write_stage(pulls, "organizations", staged, "min_processed_date", ["city"])
        counts = [(p, errors.get[pull_key(p)], pull_key(p)) for p in pulls]
        tables.replace_partitions(
            self.spark.createDataFrame(counts, "snapshot_at TIMESTAMP, pages BIGINT, run STRING"),
            self.path("error_bodies"), ["run"], rebalance=True)
        self._log_step(pulls, STEP_ORGANIZATIONS, runlog.RAW_TO_STAGE_CATEGORY, begin,
                       wall_clock())
        self._step_done("stage_organizations", pulls[-1])

    def stage_animals(self, pulls: list[dt.datetime]) -> None:
        """Stage each pull's dogs, tag vocabulary, dog-tag links, photos and cropped photos.

        The five datasets are written as concurrent jobs, every pull kept apart by its own
        column. Each job reads only the record fields that it needs, so nothing of the batch
        is held in memory or on disk between them.
        """
        begin = wall_clock()
        pages = reshape.without_copies(self._pages(self.landed.animal_pages(), pulls))

        def sightings(*fields: str) -> DataFrame:
            return reshape.explode_sightings(pages, "animals", list(fields), dedupe=False)

        tags = sightings("tags").select(F.col("snapshot_at").alias(PULL_CARRIER),
                                        F.explode("rec.tags").alias("tags"))
        outputs = {
            "dogs": (self._collapsed_by_folder(
                reshape.flatten_animals(pages, extras=False, dedupe=False), len(pulls)),
                "min_processed_date", ["organization_id"]),
            "reference_tags": (collapse.tag_vocabulary(tags, by=[PULL_CARRIER]), PULL_CARRIER, []),
            "dog_tags": (collapse.dog_tag_links(sightings("id", "tags"), per_pull=True)
                         .withColumnRenamed("processed_date", PULL_CARRIER), PULL_CARRIER, []),
            "dog_photos": (reshape.explode_photos_from(
                sightings(*schemas.PARENT_FIELDS, "photos")), "processed_date", []),
            "dog_cropped_photos": (reshape.primary_photo_from(
                sightings(*schemas.PARENT_FIELDS, "primary_photo_cropped")), "processed_date", []),
        }
        run_concurrently([
            lambda n=name, d=df, c=col, ps=parts: self._write_stage(pulls, n, d, c, ps)
            for name, (df, col, parts) in outputs.items()])
        self._log_step(pulls, STEP_DOGS, runlog.RAW_TO_STAGE_CATEGORY, begin, wall_clock())
        self._step_done("stage_animals", pulls[-1])

    def _collapsed_by_folder(self, flat: DataFrame, pulls: int) -> DataFrame:
        """:func:`collapse.stage_animals` with the dogs of one stage folder in one task.

        Sightings are dealt out by folder before they are collapsed, so they move only once. With
        few pulls a folder is cut into slices, so that no folder holds more than an eighth of
        all dogs in one task, even if one organization lists them all.
        """
        slices = F.lit(-(-8 // pulls))
        folder = {"_folder": folder_of("organization_id"),
                  "_slice": F.pmod(F.hash("animals_id", "animal_name", "url"), slices)}
        dealt = flat.withColumns(folder).repartition("processed_date", *folder)
        return (collapse.collapse(dealt, schemas.ANIMAL_COLUMNS, by=["processed_date", *folder])
                .select(*schemas.STAGE_ANIMAL_COLUMNS))

    def unstaged(self, pulls: list[dt.datetime]) -> list[dt.datetime]:
        """The pulls whose animals have not been staged."""
        return self._unfinished(pulls, "run_log", f"kind={STEP_DOGS}")

    def read_stage(self, pull: dt.datetime, dataset: str) -> DataFrame:
        """One pull's rows of a stage dataset.

        Only the pull's run folder is listed and read, so the cost does not
        grow with the pulls staged before it. A pull that wrote no rows has no
        folder and reads as an empty table.
        """
        root = self.stage_path(dataset)
        folder = f"{root}/run={pull_key(pull)}"
        if tables.path_exists(self.spark, folder):
            df = (self.spark.read.schema(f"{STAGE_DDL[dataset]}, run STRING")
                  .option("basePath", root).parquet(folder))
        else:
            df = self.read_stage_all(dataset).where(F.col("run") == pull_key(pull))
        if dataset == "dogs":
            return df.select(*schemas.STAGE_ANIMAL_COLUMNS)
        if dataset == "organizations":
            return df.select(*schemas.STAGE_ORGANIZATION_COLUMNS)
        return df.drop("run")

    def drop_stage(self, pull: dt.datetime) -> None:
        """Remove the pull's stage partitions that this job wrote in this process."""
        key = pull_key(pull)
        for dataset, run in list(self.written_stage):
            if run == key:
                tables.remove_written_path(self.spark, f"{self.stage_path(dataset)}/run={key}")
                self.written_stage.remove((dataset, run))

    def publish(self, pull: dt.datetime) -> None:
        """Publish one staged pull: reference tables, registry, QC rows, log, marker, names.

        The reference tables and the registry are independent writes and run as
        concurrent jobs; the QC rows are counted from the written registry.
        """
        if self.store.is_published(pull):
            return
        self.store.check_order(pull)
        if self.gate:
            self.check_validation(pull)
        begin = wall_clock()
        run_concurrently([*self._refresh_actions(pull),
                          lambda: self.store.write_version(pull, self.read_stage(pull, "dogs"))])
        qc = (qc_cohort_counts(self.store.as_of(pull), F.lit(pull).cast("timestamp"))
              .withColumn("run", F.lit(pull_key(pull))))
        tables.replace_partitions(qc, self.path("qc_cohort_counts"), ["run"], rebalance=True)
        self._log_step([pull], STEP_PUBLISH, runlog.PRESENTATION_CATEGORY, begin, wall_clock())
        self.store.commit(pull)
        self.switch_names()
        self.store.drop_outdated()
        if self.drop_stage_after_publish:
            self.drop_stage(pull)
        self._step_done("publish", pull)

    def error_bodies(self) -> DataFrame:
        """Organization pages per pull that held an error body."""
        return self.spark.read.parquet(self.path("error_bodies")).drop("run")

    def _refresh(self, pull: dt.datetime, table: str) -> None:
        """Publish one reference table of a pull.

        What this object staged and would drop after publishing is moved instead of copied. A
        table without staged rows that is there already was moved before an earlier stop.
        """
        run = f"run={pull_key(pull)}"
        staged, published = f"{self.stage_path(table)}/{run}", self.path("published_tables", table, run)
        is_staged = tables.path_exists(self.spark, staged)
        is_published = tables.path_exists(self.spark, published)
        if is_published and not is_staged and tables.table_exists(self.spark, published):
            return
        own = self.drop_stage_after_publish and (table, pull_key(pull)) in self.written_stage
        if own and is_staged and not is_published and table != "organizations":
            tables.move_table(self.spark, staged, published)
        else:
            tables.replace_table(stamp_audit(self.read_stage(pull, table),
                                             F.lit(pull).cast("timestamp")), published)

    def _refresh_actions(self, pull: dt.datetime) -> list[Callable[[], None]]:
        return [lambda t=table: self._refresh(pull, t) for table in REFERENCE_TABLES]

    def refresh_reference_tables(self, pull: dt.datetime) -> None:
        """Write the pull's organization, photo, cropped-photo, tag and dog-tag tables."""
        run_concurrently(self._refresh_actions(pull))

    def reference_table(self, table: str, pull: dt.datetime | None = None) -> DataFrame:
        """A reference table as a pull wrote it, by default the last published one."""
        pull = pull or self.published()[-1]
        return self.spark.read.parquet(
            self.path("published_tables", table, f"run={pull_key(pull)}"))

    def switch_names(self) -> None:
        """Let the names in the database show the last published pull, all at once.

        The views of the tables are made once; each reads the pull that ``current_pull``
        holds, a constant that Spark uses to pick the folder. A database belongs to one root.
        """
        if self.database is None or not self.published():
            return
        run = f"(SELECT run FROM {self.database}.current_pull)"
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {self.database}")
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.database}.current_pull AS "
                       f"SELECT '{pull_key(self.published()[-1])}' AS run")
        views = {"dogs": self.store.rows_sql(run)}
        for table in REFERENCE_TABLES:
            columns = ", ".join(f"`{c}`" for c in self.reference_table(table).columns)
            path = self.path("published_tables", table)
            views[table] = f"SELECT {columns} FROM parquet.`{path}` WHERE run = {run}"
        for name, folder, columns in (("qc_log", "qc_cohort_counts", QC_COLUMNS),
                                      ("run_log", "run_log", runlog.LOG_COLUMNS)):
            views[name] = (f"SELECT {', '.join(columns)} FROM parquet.`{self.path(folder)}` "
                           f"WHERE run <= {run}")
        for name, query in views.items():
            self.spark.sql(f"CREATE VIEW IF NOT EXISTS {self.database}.{name} AS {query}")

    # ------------------------------------------------------------ reading back
    def registry(self) -> DataFrame:
        return self.store.current()

    def qc_rows(self) -> DataFrame:
        return (self.spark.read.parquet(self.path("qc_cohort_counts"))
                .select(*QC_COLUMNS))

    def run_log(self) -> DataFrame:
        return self.spark.read.parquet(self.path("run_log"))

    def read_stage_all(self, dataset: str) -> DataFrame:
        """Every pull's rows of a stage dataset, with the run key column."""
        return (self.spark.read.schema(f"{STAGE_DDL[dataset]}, run STRING")
                .parquet(self.stage_path(dataset)))

    def stage_counts(self) -> DataFrame:
        """Rows written to each stage dataset per pull; 0 where a pull wrote none."""
        pulls = self.spark.createDataFrame([(p, pull_key(p)) for p in self.pulls()],
                                           "snapshot_at TIMESTAMP, run STRING")
        grid = pulls.select("snapshot_at", "run", F.explode(
            F.array(*[F.lit(d) for d in STAGE_DATASETS])).alias("dataset"))
        counts = None
        for dataset in STAGE_DATASETS:
            if not tables.table_exists(self.spark, self.stage_path(dataset)):
                continue
            c = (self.read_stage_all(dataset).groupBy("run")
                 .agg(F.count(F.lit(1)).alias("row_count")).withColumn("dataset", F.lit(dataset)))
            counts = c if counts is None else counts.unionByName(c)
        if counts is None:
            return grid.select("snapshot_at", "dataset", F.lit(0).cast("bigint").alias("row_count"))
        return (grid.join(counts, ["run", "dataset"], "left")
                .select("snapshot_at", "dataset",
                        F.coalesce("row_count", F.lit(0)).cast("bigint").alias("row_count")))

    # ------------------------------------------------------------ driving
    def raw_to_stage(self, pulls: list[dt.datetime] | dt.datetime, again: bool = True) -> None:
        """Log arrivals, validate and stage organizations and animals of the given pulls.

        Pulls are staged together: every stage dataset is written by one job
        for the whole batch, each pull into its own run partition. The steps read different
        inputs and write different outputs, so they are submitted together as
        concurrent Spark jobs. Without ``again``, steps that an earlier job finished for a
        pull are left out; their log rows tell.
        """
        batch = [pulls] if isinstance(pulls, dt.datetime) else list(pulls)
        steps = [(self.log_arrivals, ("run_log", "kind=arrivals")), (self.validate, ("validation",)),
                 (self.stage_organizations, ("run_log", f"kind={STEP_ORGANIZATIONS}")),
                 (self.stage_animals, ("run_log", f"kind={STEP_DOGS}"))]
        todo = [(step, batch if again else self._unfinished(batch, *done)) for step, done in steps]
        run_concurrently([lambda s=step, p=left: s(p) for step, left in todo if left])

    def pending(self, pulls: list[dt.datetime] | None = None) -> list[dt.datetime]:
        """The pulls still to publish, in the given order (all pulls by default).

        Published pulls are skipped; a pull older than the last published one
        is rejected.
        """
        published = self.published()
        last = published[-1] if published else None
        todo = []
        for pull in pulls or self.pulls():
            if pull in published:
                continue
            if last is not None and pull < last:
                raise PullRejected(f"pull {pull} is older than the last published {last}")
            todo.append(pull)
        return todo

    def run(self, pulls: list[dt.datetime] | None = None, publish: bool = True) -> None:
        """Stage and publish every pending pull in order.

        Pending pulls are staged in batches of ``stage_batch`` pulls (all of
        them when unset), then published one by one, since each merge starts
        from the registry the previous pull left.
        """
        todo = self.pending(pulls)
        size = self.stage_batch or max(1, len(todo))
        for start in range(0, len(todo), size):
            batch = todo[start:start + size]
            self.raw_to_stage(batch, again=False)
            if publish:
                for pull in batch:
                    self.publish(pull)
