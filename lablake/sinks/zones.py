"""Writing and reading zone tables.

Zone tables are Parquet folders.  Deliveries are dealt to a fixed number of
groups, and tables are partitioned by group: a folder for each delivery would
make the time to write and list a table grow with the number of deliveries,
however few rows they have.  Writes use dynamic partition overwrite, so a run
replaces exactly the partitions it carries and leaves all others in place; a
replay of the same input rewrites the same partitions with the same rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lablake.session import path_exists

DELIVERY_KEY = ("id_entidade", "delivery")
GROUP = "delivery_group"
GROUPS = 64


def delivery_group(id_entidade: Column | str = "id_entidade", delivery: Column | str = "delivery") -> Column:
    """The group, from 0 to GROUPS - 1, in whose partitions a delivery's rows lie."""
    return F.pmod(F.xxhash64(id_entidade, delivery), F.lit(GROUPS)).cast("int")


def write_partitioned(df: DataFrame, path: str, partition_cols: Sequence[str], small: bool = False) -> None:
    """Replace the partitions present in df; keep the others.

    Rows are clustered by the partition columns so each task writes few
    files per partition.  The rebalance hint lets adaptive execution split a
    partition that is much larger than the rest (one with a dominant
    provider's delivery) over several tasks, and merge small ones.

    Merging goes by bytes, so one task would create the files of thousands of
    partitions with a few rows each, one after the other.  With `small`,
    partitions are dealt to a fixed number of tasks instead.
    """
    tasks = 3 * df.sparkSession.sparkContext.defaultParallelism
    clustered = df.repartition(tasks, *partition_cols) if small else df.hint("rebalance", *partition_cols)
    (
        clustered.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_cols)
        .parquet(path)
    )


def read_zone(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a partitioned zone table with its declared schema (partition values stay text).

    A zone nothing was written to yet reads as an empty table.
    """
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def stored_groups(spark: SparkSession, *paths: str) -> DataFrame:
    """(delivery_group) of all partitions of zone tables."""
    column = T.StructType([T.StructField(GROUP, T.IntegerType())])
    tables = [read_zone(spark, path, column) for path in paths]
    return reduce(DataFrame.union, tables).distinct()


def write_table(df: DataFrame, path: str) -> None:
    """Rebuild a whole table."""
    df.write.mode("overwrite").parquet(path)


def write_split(df: DataFrame, targets: dict[str, tuple]) -> None:
    """Write several filtered subsets of one frame, computing it once.

    targets: name -> (condition Column, writer function taking a DataFrame).
    The frame is persisted (spilling to disk as needed) for the duration.
    """
    df = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        for cond, writer in targets.values():
            writer(df.where(cond))
    finally:
        df.unpersist()


def read_delivery(spark: SparkSession, path: str, schema: T.StructType, id_entidade: str, delivery: str) -> DataFrame:
    """One delivery of a zone table; only the partitions of its group are read."""
    grouped = T.StructType([*schema.fields, T.StructField(GROUP, T.IntegerType())])
    return read_zone(spark, path, grouped).where(
        (F.col(GROUP) == delivery_group(F.lit(id_entidade), F.lit(delivery)))
        & (F.col("id_entidade") == id_entidade) & (F.col("delivery") == delivery)).drop(GROUP)
