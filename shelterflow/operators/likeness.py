"""Find the dogs most like each dog, without comparing all dogs with each other.

Two dogs share a set of columns when their values there are equal and not NULL. Every
combination of columns and values is a bucket of the dogs that have them. A dog's best ``k``
are among the first ``k`` dogs of its buckets: whoever comes later in the bucket of all
columns it shares has ``k`` dogs before it that share at least as much. Dogs with the same
values share one profile, so buckets are looked up once for each profile. The work grows
with the number of dogs, and no bucket is gathered whole.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelterflow.functions.columns import parse_published

LIKENESS_COLUMNS = ["primary_breed", "primary_colors", "age", "size", "good_with_children",
                    "good_with_cats", "good_with_dogs"]


def _in_buckets(profiles: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Each row once for every non-empty set of its non-NULL columns: ``mask`` and ``bucket``."""
    known = sum((F.when(F.col(f"profile.{c}").isNull(), 0).otherwise(1 << i)
                 for i, c in enumerate(columns)), F.lit(0))

    def inside(mask: Column) -> Column:
        return mask.bitwiseAND(known) == mask

    masks = F.filter(F.sequence(F.lit(1), F.lit((1 << len(columns)) - 1)), inside)
    return (profiles.withColumn("mask", F.explode(masks))
            .withColumn("bucket", F.struct(*[
                F.when(F.col("mask").bitwiseAND(F.lit(1 << i)) != 0, F.col(f"profile.{c}")).alias(c)
                for i, c in enumerate(columns)])))


def _first(dogs: DataFrame, k: int, *by: str) -> DataFrame:
    """The first ``k`` dogs of each group; Spark keeps no more than that before the shuffle."""
    place = F.row_number().over(Window.partitionBy(*by).orderBy("dog"))
    return dogs.withColumn("place", place).where(F.col("place") <= k).drop("place")


def similar_dogs(dogs: DataFrame, k: int = 5, columns: Sequence[str] = LIKENESS_COLUMNS
                 ) -> DataFrame:
    """For each dog the ``k`` others that share most columns: (animals_id, similar_rank,
    similar_id, shared).

    Ties go to the dog published earlier (unreadable dates last), then to the smaller id.
    ``dogs`` has one row for each animals_id. Dogs that share nothing are not listed.
    """
    published = parse_published("published")
    rows = dogs.select("animals_id", F.struct(*columns).alias("profile"),
                       F.struct(published.isNull().alias("undated"), published.alias("published"),
                                F.col("animals_id").alias("id")).alias("dog"))
    # One more than asked for, since a dog is in all of its own buckets.
    first = _first(rows.select("profile", "dog"), k + 1, "profile")
    leading = (_first(_in_buckets(first, columns), k + 1, "mask", "bucket")
               .groupBy("mask", "bucket").agg(F.collect_list("dog").alias("dogs")))
    sought = _in_buckets(rows.select("profile").distinct(), columns)
    same_bucket = ((sought.mask == leading.mask) & sought.bucket.eqNullSafe(leading.bucket))
    shared = (sought.join(leading, same_bucket)
              .select("profile", F.bit_count(sought.mask).alias("shared"),
                      F.explode("dogs").alias("dog"))
              .groupBy("profile", "dog").agg(F.max("shared").alias("shared")))
    best = (shared.groupBy("profile")
            .agg(F.array_sort(F.collect_list(F.struct((-F.col("shared")).alias("order"), "dog")))
                 .alias("best"))
            .select(F.col("profile").alias("of"), F.slice("best", 1, k + 1).alias("best")))
    others = F.slice(F.filter("best", lambda b: b.dog.id != F.col("animals_id")), 1, k)
    return (rows.join(best, rows.profile.eqNullSafe(best.of))
            .select("animals_id", F.posexplode(others).alias("place", "other"))
            .select("animals_id", (F.col("place") + 1).cast("int").alias("similar_rank"),
                    F.col("other.dog.id").alias("similar_id"),
                    (-F.col("other.order")).cast("int").alias("shared")))
