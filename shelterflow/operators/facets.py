"""Faceted search on bitmaps of dog ids, so that each click reads an index and not the dogs.

The index has a bitmap for each facet value and block of ids. Values of one facet are
combined by OR and facets by AND, whatever the combination. A value's bitmap holds every
dog with that value, so a choice of filters costs as much as its bitmaps, which take one
bit for each id in a block where a dog has the value.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def facet_index(dogs: DataFrame, columns: Sequence[str], dog_tags: DataFrame) -> DataFrame:
    """(facet, value, block, ids) for the columns and for 'tags'; NULL is no value.

    ``dog_tags`` has rows (animals_id, tags). Rows without an id are left out.
    """
    cells = F.array(*[F.struct(F.lit(c).alias("facet"), F.col(c).cast("string").alias("value"))
                      for c in columns])
    rows = (dogs.select("animals_id", F.inline(cells))
            .unionByName(dog_tags.select("animals_id", F.lit("tags").alias("facet"),
                                         F.col("tags").alias("value"))))
    return (rows.where(F.col("value").isNotNull() & F.col("animals_id").isNotNull())
            .groupBy("facet", "value", F.bitmap_bucket_number("animals_id").alias("block"))
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position("animals_id")).alias("ids")))


def _chosen(index: DataFrame, chosen: Mapping[str, Sequence]) -> DataFrame:
    """(by, block, ids): per chosen facet, the dogs with any of its values."""
    wanted = F.lit(False)
    for facet, values in chosen.items():
        texts = [str(v).lower() if isinstance(v, bool) else str(v) for v in values]
        wanted = wanted | ((F.col("facet") == facet) & F.col("value").isin(texts))
    return (index.where(wanted).groupBy(F.col("facet").alias("by"), "block")
            .agg(F.bitmap_or_agg("ids").alias("ids")))


def search(index: DataFrame, chosen: Mapping[str, Sequence]) -> DataFrame:
    """(block, ids) of the dogs with any chosen value in each chosen facet."""
    return (_chosen(index, chosen).groupBy("block")
            .agg(F.bitmap_and_agg("ids").alias("ids"), F.count(F.lit(1)).alias("facets"))
            .where(F.col("facets") == len(chosen)).select("block", "ids"))


def _has_bit(bitmap: str, position: Column) -> Column:
    byte = F.conv(F.hex(F.substring(bitmap, (position / 8).cast("int") + 1, F.lit(1))), 16, 10)
    return F.getbit(byte.cast("int"), (position % 8).cast("int")) == 1


def dogs_found(dogs: DataFrame, found: DataFrame) -> DataFrame:
    """The rows of ``dogs`` whose ids are in the bitmaps of :func:`search`."""
    return (dogs.withColumn("block", F.bitmap_bucket_number("animals_id")).join(found, "block")
            .where(_has_bit("ids", F.bitmap_bit_position("animals_id"))).drop("block", "ids"))


def facet_counts(index: DataFrame, chosen: Mapping[str, Sequence]) -> DataFrame:
    """(facet, value, dogs): how many dogs each value would show beside the present choice.

    Choices in other facets apply; those in the value's own facet don't, since a visitor can
    add the value to them. Values that would show no dog are listed with 0.
    """
    others = F.lit(len(chosen)) - F.col("facet").isin(list(chosen)).cast("int")
    beside = (index.select("facet", "value", "block")
              .join(_chosen(index, chosen), "block").where("facet != by")
              .select("facet", "value", "block", "ids"))
    return (index.select("facet", "value", "block", "ids").unionByName(beside)
            .groupBy("facet", "value", "block")
            .agg(F.bitmap_and_agg("ids").alias("ids"), F.count(F.lit(1)).alias("bitmaps"))
            .groupBy("facet", "value")
            .agg(F.sum(F.when(F.col("bitmaps") == others + 1, F.bitmap_count("ids")).otherwise(0))
                 .alias("dogs")))
