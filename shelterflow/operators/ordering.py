"""Exact 1-based positions in a global sort order, computed in parallel.

An unpartitioned window would move every row to one task. Instead rows are
range-partitioned on the sort key and written (so the partition of each
row is fixed), each partition's row count is taken, and a row's position is
its rank inside its partition plus the rows in all earlier partitions. The
only data gathered in one place is one count per partition.

With ``by`` columns, positions restart in every group: rows are range
partitioned on the group columns first, and a row's offset counts only the
rows of its own group in earlier partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelterflow.session import stored


def global_position(df: DataFrame, order: Sequence[str | Column], name: str = "position",
                    partitions: int | None = None, by: Sequence[str] = ()) -> DataFrame:
    """``df`` plus ``name``: the row's 1-based position in ``order`` (ties in any order).

    With ``by``, the position is counted within each group of equal ``by``
    values; group values must not be NULL. The offsets table has at most one row per (partition, group) that
    meets in a partition, which is bounded by partitions + groups.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    order_cols = [F.col(o) if isinstance(o, str) else o for o in order]
    ranged = stored(df.repartitionByRange(n, *[F.col(b) for b in by], *order_cols)
                    .withColumn("_part", F.spark_partition_id()), "ranges")
    sizes = ranged.groupBy(*by, "_part").agg(F.count(F.lit(1)).alias("_rows"))
    earlier = (Window.partitionBy(*by).orderBy("_part")
               .rowsBetween(Window.unboundedPreceding, -1))
    offsets = sizes.select(*by, "_part", F.sum("_rows").over(earlier).alias("_before"))
    local = F.row_number().over(Window.partitionBy("_part", *by).orderBy(*order_cols))
    return (ranged.withColumn("_local", local)
            .join(F.broadcast(offsets), ["_part", *by])
            .withColumn(name, (F.coalesce(F.col("_before"), F.lit(0)) + F.col("_local")).cast("int"))
            .drop("_part", "_local", "_before"))
