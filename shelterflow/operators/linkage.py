"""Group animal ids that are the same dog re-posted: connected components over shared photos.

Ids and photo URLs form a bipartite graph. Each round propagates the smallest
id label across it with two aggregates (per URL, then per id), so a URL shared
by a huge number of ids is combined map-side like any other key. Rounds
continue until no label changes; the working labels are written to the
session's checkpoint folder every few rounds to keep the plan short and to
survive lost executors.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelterflow.functions.columns import (days_between_utc_dates, expiry_cutoff,
                                           parse_published)
from shelterflow.session import stored


def connected_components(edges: DataFrame, node: str = "animals_id", via: str = "url",
                         checkpoint_every: int = 3) -> DataFrame:
    """(node, component) where component is the smallest node reachable through ``via``.

    ``edges`` holds distinct (node, via) pairs. Iterates to convergence.
    """
    edges = stored(edges.select(node, via).distinct(), "edges")
    labels = edges.select(node).distinct().withColumn("component", F.col(node))
    rounds = 0
    while True:
        via_label = (edges.join(labels, node).groupBy(via)
                     .agg(F.min("component").alias("via_component")))
        new_labels = (edges.join(via_label, via).groupBy(node)
                      .agg(F.min("via_component").alias("component")))
        rounds += 1
        if rounds % checkpoint_every == 0:
            new_labels = stored(new_labels, "labels")
        else:
            new_labels = new_labels.persist()
        changed = (new_labels.alias("n").join(labels.alias("o"), node)
                   .where(F.col("n.component") < F.col("o.component")).limit(1).count())
        labels.unpersist()
        labels = new_labels
        if changed == 0:
            return labels


def relisted_groups(sightings: DataFrame) -> DataFrame:
    """Ids sharing any photo URL, transitively, in groups of two or more."""
    edges = (sightings.where(F.col("rec.id").isNotNull())
             .select(F.col("rec.id").alias("animals_id"),
                     F.explode("rec.photos.full").alias("url"))
             .where(F.col("url").isNotNull()))
    components = connected_components(edges)
    sizes = components.groupBy("component").agg(F.count(F.lit(1)).cast("int").alias("group_size"))
    return (components.join(sizes, "component").where(F.col("group_size") >= 2)
            .select("animals_id", F.col("component").alias("group_id"), "group_size"))


def dogs_across_reposts(keyed: DataFrame, groups: DataFrame, as_of: dt.datetime, days: int = 1
                        ) -> DataFrame:
    """One row per real dog: all ids of a group of re-posts, or a single id, summed up.

    ``keyed`` has one row per id and pull; ``groups`` comes from :func:`relisted_groups`.
    The dog has waited since its earliest publication under any of its ids.
    """
    now = F.lit(as_of).cast("timestamp")
    rows = (keyed.select("animals_id", "organization_id", F.col("min_processed_date").alias("pull"),
                         parse_published("published").alias("published_at"))
            .join(groups.select("animals_id", "group_id"), "animals_id", "left"))
    return (rows.groupBy(F.coalesce("group_id", "animals_id").alias("dog_id"))
            .agg(F.count_distinct("animals_id").cast("int").alias("ids"),
                 F.count_distinct("organization_id").cast("int").alias("organizations"),
                 F.count_distinct("pull").cast("int").alias("pulls_seen"),
                 F.min("pull").alias("first_seen"), F.max("pull").alias("last_seen"),
                 F.min("published_at").alias("first_published"))
            .withColumn("active", F.col("last_seen") >= expiry_cutoff(now, days))
            .withColumn("days_waiting", F.when(F.col("active"),
                                               days_between_utc_dates("first_published", now))))
