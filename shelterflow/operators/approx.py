"""Approximate aggregates in bounded memory: distinct counts, quantiles, heavy hitters.

Each is a mergeable sketch aggregate, so partial sketches are built map-side
and only sketches cross the shuffle, however large or skewed a group is.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_distinct(df: DataFrame, by: str, column: str, lg_config_k: int = 14) -> DataFrame:
    """Distinct-count estimate of ``column`` per ``by`` from an HLL sketch.

    The sketch keeps exact coupons while a group is small, so small counts are
    exact; at lgConfigK=14 the relative standard error is about 0.8%.
    """
    return (df.where(F.col(column).isNotNull() & F.col(by).isNotNull())
            .groupBy(by)
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg(column, lg_config_k))
                 .cast("double").alias("estimate")))


def approx_quantiles(df: DataFrame, column: str, quantiles: Sequence[float],
                     accuracy: int = 10_000) -> DataFrame:
    """One row per quantile q: a value of ``column`` whose rank is within n/accuracy of q*n."""
    qs = list(quantiles)
    est = df.agg(F.percentile_approx(F.col(column), qs, accuracy).alias("v"))
    return est.select(F.posexplode("v").alias("i", "value")).select(
        F.element_at(F.array(*[F.lit(float(q)) for q in qs]), F.col("i") + 1).alias("q"),
        F.col("value").cast("double").alias("value"))


def approx_top_items(df: DataFrame, column: str, k: int, max_items_tracked: int = 10_000
                     ) -> DataFrame:
    """The k most frequent values with estimated counts from a frequent-items sketch."""
    top = df.where(F.col(column).isNotNull()).agg(
        F.expr(f"approx_top_k({column}, {k}, {max_items_tracked})").alias("top"))
    return top.select(F.explode("top").alias("t")).select(
        F.col("t.item").alias(column), F.col("t.count").cast("double").alias("estimate"))
