"""Shared derived datasets of one data folder, built once per plan."""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelterflow.functions.columns import expiry_cutoff
from shelterflow.operators import collapse, reshape
from shelterflow.operators.registry import active_as_of, pull_calendar, registry_as_of
from shelterflow.session import use_utc
from shelterflow.sources.landed import Landed


class Listings:
    """Lazy views over the landed listing tables of one folder."""

    def __init__(self, spark: SparkSession, data_dir: str, days: int = 1):
        use_utc(spark)
        self.spark = spark
        self.landed = Landed(spark, data_dir)
        self.days = days

    @cached_property
    def animal_pages(self) -> DataFrame:
        return self.landed.animal_pages()

    @cached_property
    def organization_pages(self) -> DataFrame:
        return self.landed.organization_pages()

    @cached_property
    def animal_sightings(self) -> DataFrame:
        """Sightings with every record field (prefer :meth:`sightings` with a field list)."""
        return reshape.explode_sightings(self.animal_pages, "animals")

    def sightings(self, *fields: str) -> DataFrame:
        """Sightings whose ``rec`` holds only the named record fields."""
        return reshape.explode_sightings(self.animal_pages, "animals", list(fields))

    def sighting_set(self, *fields: str) -> DataFrame:
        """Like :meth:`sightings` but copies of a file are kept: only for distinct sets."""
        return reshape.explode_sightings(self.animal_pages, "animals", list(fields), dedupe=False)

    @cached_property
    def flat_animals(self) -> DataFrame:
        return reshape.flatten_animals(self.animal_pages)

    @cached_property
    def flat_organizations(self) -> DataFrame:
        return reshape.flatten_organizations(self.organization_pages)

    @cached_property
    def stage_animals(self) -> DataFrame:
        return collapse.stage_animals(reshape.flatten_animals(self.animal_pages, extras=False))

    @cached_property
    def staged_ids(self) -> DataFrame:
        """Ids and pulls of the staged dogs, for questions about when a dog was listed.

        An id counts once a pull. Rows without an id differ by their attributes alone, which
        are read for the pulls that have such rows and for no other.
        """
        ids = self.sighting_set("id").select("snapshot_at", F.col("rec.id").alias("animals_id"))
        unnamed = [F.lit(r.snapshot_at) for r in ids.where("animals_id IS NULL")
                   .select("snapshot_at").distinct().collect()]
        keyed = self.presence.select("animals_id",
                                     F.col("snapshot_at").alias("min_processed_date"))
        if not unnamed:
            return keyed
        pages = self.animal_pages.where(F.col("snapshot_at").isin(unnamed))
        stage = collapse.stage_animals(reshape.flatten_animals(pages, extras=False))
        return keyed.unionByName(stage.where("animals_id IS NULL").select(*keyed.columns))

    @cached_property
    def stage_organizations(self) -> DataFrame:
        return collapse.stage_organizations(self.flat_organizations)

    @cached_property
    def latest_pull(self) -> dt.datetime:
        """The latest snapshot_at of the animal pages (one scalar)."""
        return self.animal_pages.agg(F.max("snapshot_at")).first()[0]

    @cached_property
    def latest_organization_pull(self) -> dt.datetime:
        return self.organization_pages.agg(F.max("snapshot_at")).first()[0]

    @cached_property
    def calendar(self) -> DataFrame:
        return pull_calendar(self.animal_pages.select("snapshot_at"), self.days)

    def registry(self, as_of: dt.datetime | None = None) -> DataFrame:
        """The registry after the pull ``as_of`` (default the latest).

        Later pulls are dropped at the page scan, before the collapse.
        """
        as_of = as_of or self.latest_pull
        pages = self.animal_pages.where(F.col("snapshot_at") <= F.lit(as_of))
        stage = collapse.stage_animals(reshape.flatten_animals(pages, extras=False))
        return registry_as_of(stage, as_of, self.days)

    @cached_property
    def active(self) -> DataFrame:
        """Active dogs of the latest pull; reads only the pulls that can hold any."""
        cutoff = expiry_cutoff(F.lit(self.latest_pull), self.days)
        pages = self.animal_pages.where(F.col("snapshot_at") >= cutoff)
        return active_as_of(collapse.stage_animals(reshape.flatten_animals(pages, extras=False)))

    def stage_animals_of(self, pull: dt.datetime) -> DataFrame:
        """Stage rows of one pull, collapsed from that pull's pages only.

        The pull filter sits on the pages, so it reaches the Parquet scan; a
        filter on the collapsed rows could not pass the aggregate.
        """
        pages = self.animal_pages.where(F.col("snapshot_at") == F.lit(pull))
        return collapse.stage_animals(reshape.flatten_animals(pages, extras=False))

    def stage_organizations_of(self, pull: dt.datetime) -> DataFrame:
        """Organization stage rows of one pull, collapsed from that pull's pages only."""
        pages = self.organization_pages.where(F.col("snapshot_at") == F.lit(pull))
        return collapse.stage_organizations(reshape.flatten_organizations(pages))

    @cached_property
    def latest_organizations(self) -> DataFrame:
        """One row per org_id from the latest organization pull's stage rows."""
        return collapse.latest_organizations(
            self.stage_organizations_of(self.latest_organization_pull))

    def latest_sightings(self, *fields: str, dedupe: bool = True) -> DataFrame:
        """Sightings of the latest pull only (the pull filter reaches the page scan)."""
        pages = self.animal_pages.where(F.col("snapshot_at") == F.lit(self.latest_pull))
        return reshape.explode_sightings(pages, "animals", list(fields), dedupe)

    @cached_property
    def presence(self) -> DataFrame:
        """Distinct (animals_id, snapshot_at) for every pull an id was seen in."""
        return (self.sighting_set("id").where(F.col("rec.id").isNotNull())
                .select(F.col("rec.id").alias("animals_id"), "snapshot_at").distinct())
