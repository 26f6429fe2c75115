"""Lake folders: partitioned Parquet tables and NDJSON landing folders.

All writes replace whole partitions (dynamic partition overwrite), so a
retried job that recomputes the same partitions leaves the same files behind
instead of appending duplicates.
"""

from __future__ import annotations

from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from hearthlake.session import path_exists


def write_partitions(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str],
    sort_by: Sequence[str] = (),
    fmt: str = "parquet",
    cluster: bool = False,
    observe: tuple[Observation, Column] | None = None,
) -> None:
    """Replace the partitions of ``path`` that ``df`` holds rows for.

    Rows are sorted within each write task, so every file is ordered by
    ``sort_by``. With ``cluster`` the rows are first range-partitioned on
    the partition and sort columns: each task then holds a contiguous key
    range, so a write spanning many partitions makes a few files per
    partition instead of one per task and partition, and a large partition
    is still split over several tasks.

    ``observe`` is an aggregate over the rows, taken while they are written.
    """
    if cluster:
        df = df.repartitionByRange(*partition_by, *sort_by)
    if observe:
        # After the range partitioning, which reads its input twice.
        df = df.observe(*observe)
    out = df.sortWithinPartitions(*partition_by, *sort_by) if sort_by else df
    (
        out.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .format(fmt)
        .save(path)
    )


def partition_values(spark: SparkSession, path: str, column: str) -> list[str]:
    """The values of ``column`` that the table at ``path`` has partitions for, by
    their folders' names; ``column`` is its first partition column."""
    if not path_exists(spark, path):
        return []
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    found = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(folder)
    names = [status.getPath().getName() for status in found]
    values = [unquote(name.removeprefix(f"{column}=")) for name in names if name.startswith(f"{column}=")]
    return [value for value in values if value != "__HIVE_DEFAULT_PARTITION__"]


def read_if_exists(spark: SparkSession, path: str, schema=None, fmt: str = "parquet") -> DataFrame | None:
    """The table at ``path``, or None if the folder does not exist.

    Only absence means "no table yet"; any other read error propagates.
    """
    if not path_exists(spark, path):
        return None
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path)


def read_evolving(spark: SparkSession, path: str) -> DataFrame | None:
    """A table whose schema grows over time (new columns in later
    partitions), read with every file's columns merged; None if absent."""
    if not path_exists(spark, path):
        return None
    return spark.read.option("mergeSchema", "true").parquet(path)


def read_partitioned(
    spark: SparkSession, path: str, partition_cols: Sequence[str], fmt: str = "parquet"
) -> DataFrame | None:
    """Read a partitioned table keeping its partition values as text.

    Partition values such as load timestamps would otherwise be inferred as
    numbers or timestamps; the file schema is read first (merged over all
    files, as later partitions may carry more columns) and the partition
    columns are declared as strings.
    """
    if not path_exists(spark, path):
        return None
    from pyspark.sql.types import StringType, StructField, StructType

    inferred = spark.read.format(fmt).option("mergeSchema", "true").load(path).schema
    fields = [
        StructField(f.name, StringType(), True) if f.name in partition_cols else f for f in inferred.fields
    ]
    return spark.read.format(fmt).schema(StructType(fields)).load(path)


def write_ndjson_days(df: DataFrame, path: str, record_col: str, day_col: str) -> None:
    """One NDJSON text file set per day folder (``<day_col>=YYYY-MM-DD``), one
    record per line; rewriting a day replaces that day's folder."""
    write_partitions(df.select(F.col(record_col).alias("value"), day_col), path, [day_col], fmt="text")


def read_ndjson_days(spark: SparkSession, path: str, day_col: str = "load_date") -> DataFrame:
    """Landing lines from NDJSON day folders (``<day_col>=YYYY-MM-DD``): one
    row per line with ``line_id`` (unique, increasing within each file),
    the day and the raw ``line``. Strict parsing is left to the landing job,
    so a bad line refuses its day instead of failing the read."""
    lines = spark.read.option("lineSep", "\n").text(path)
    return lines.select(
        F.monotonically_increasing_id().alias("line_id"),
        F.col(day_col).cast("date").alias(day_col),
        F.col("value").alias("line"),
    )
