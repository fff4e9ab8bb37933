"""Path-based table sinks: replace, append, create-once and per-pull partitions.

Tables are Parquet folders under a run root, so they live on whatever shared
storage the cluster uses. Writes that may be repeated after a failure replace
exactly one pull's partition (dynamic partition overwrite), so rerunning a
step never duplicates rows.

Tables are compressed with zstd: most of their bytes are descriptions and photo
addresses, which take far less room that way than with Spark's default.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession


def _writer(df: DataFrame, mode: str) -> DataFrameWriter:
    return df.write.mode(mode).option("compression", "zstd")


def replace_table(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Replace the table's rows and schema (static overwrite)."""
    writer = _writer(df, "overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def append_table(df: DataFrame, path: str) -> None:
    """Append rows, creating the table on first use."""
    _writer(df, "append").parquet(path)


def create_table(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Create a table; fail if it already exists."""
    writer = _writer(df, "errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def replace_partitions(df: DataFrame, path: str, partition_by: Sequence[str],
                       rebalance: bool = False) -> None:
    """Replace only the partitions present in ``df``; other partitions stay.

    ``rebalance`` first hashes rows on the partition columns with an adaptive
    rebalance: each task then writes few folders, so a folder gets a few
    files instead of one per task, while a hot folder (a large organization)
    is split over several tasks and small ones are merged.
    """
    if rebalance:
        df = df.hint("rebalance", *partition_by)
    (_writer(df, "overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_by).parquet(path))


def table_exists(spark: SparkSession, path: str) -> bool:
    """True when a readable Parquet table exists at ``path``."""
    try:
        spark.read.parquet(path).schema
    except AnalysisException:
        return False
    return True


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on its file system."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hadoop_path)


def read_table(spark: SparkSession, path: str, ddl: str | None = None) -> DataFrame:
    reader = spark.read
    if ddl:
        reader = reader.schema(ddl)
    return reader.parquet(path)


def move_table(spark: SparkSession, path: str, new_path: str) -> None:
    """Give a table's folder another path on the same storage; nothing may be there yet."""
    jvm = spark.sparkContext._jvm
    old, new = jvm.org.apache.hadoop.fs.Path(path), jvm.org.apache.hadoop.fs.Path(new_path)
    fs = old.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.mkdirs(new.getParent())
    if fs.exists(new) or not fs.rename(old, new):
        raise OSError(f"{path} could not be moved to {new_path}")


def remove_written_path(spark: SparkSession, path: str) -> None:
    """Delete a folder the calling job itself wrote earlier in the same run.

    Goes through the Hadoop file system of the path, so it works on any
    storage Spark writes to.
    """
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.delete(hadoop_path, True)


def create_database(spark: SparkSession, name: str, location: str) -> None:
    """Create a catalog database stored at ``location`` if it does not exist."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{name}` LOCATION '{location}'")


def register_table(spark: SparkSession, name: str, path: str) -> None:
    """Register (or re-point) a catalog table over a Parquet folder.

    The catalog entry only names the folder, so replacing a table's data is a
    folder write and re-pointing a name is one metadata statement.
    """
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.sql(f"CREATE TABLE {name} USING parquet LOCATION '{path}'")
    spark.catalog.refreshTable(name)


def drop_tables(spark: SparkSession, names: list[str]) -> None:
    """Drop catalog tables that exist; registered folders are left in place."""
    for name in names:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
