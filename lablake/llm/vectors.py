"""What the searches over vectors share: distinct vectors, blocks of them, and ranked results.

Equal vectors are searched once.  Each keeps its smallest ids, one more than
the results asked for, since no larger one can rank; so a vector that fills a
third of the table costs as much as any other.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lablake.session import shared_root

TILE_VECTORS = 8192
GROUP_QUERIES = 512


def finite(vector: Column) -> Column:
    """Whether a vector has components and none of them is null, infinite or not a number."""
    return (F.size(vector) > 0) & F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))


def distinct_vectors(rows: DataFrame, k: int) -> DataFrame:
    """(key, vector, ids) for each distinct `vector` of (id, vector) rows, stored in the checkpoint folder.

    `ids` has the k + 1 smallest, in order.  Vectors of another length than most
    are left out, as no product with the others exists.
    """
    shared_root(rows.sparkSession)
    within = Window.partitionBy("vector").orderBy("id")
    distinct = rows.withColumn("_rank", F.dense_rank().over(within)).where(F.col("_rank") <= k + 1) \
        .groupBy("vector").agg(F.sort_array(F.collect_set("id")).alias("ids")) \
        .withColumn("key", F.monotonically_increasing_id()).checkpoint()
    length = distinct.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return distinct.where(F.size("vector") == (length["n"] if length else 0))


def packed(rows: DataFrame, *by: str) -> DataFrame:
    """(key, vector) rows gathered into one row per block; the caller bounds the blocks."""
    return rows.groupBy(*by).agg(F.sort_array(F.collect_list(F.struct("key", "vector"))).alias("rows"))


def numbered(rows: DataFrame, name: str, size: int) -> tuple[DataFrame, int]:
    """Deal rows by key into blocks of about `size`; also the number of blocks."""
    blocks = max(1, math.ceil(rows.count() / size))
    return rows.withColumn(name, F.pmod(F.xxhash64("key"), F.lit(blocks)).cast("int")), blocks


def met(tiles: DataFrame, n_tiles: int, groups: DataFrame, n_groups: int, *on: str) -> DataFrame:
    """Every tile of candidates beside every group of queries, as (rows, queries) with their numbers.

    The blocks meet in a shuffle: Spark estimates a side without its copies, so
    it would broadcast one that is many times larger than it looks.
    """
    copies = lambda frame, name, n: frame.withColumn(name, F.explode(F.sequence(F.lit(0), F.lit(n - 1))))
    return copies(tiles, "group", n_groups).hint("merge").join(
        copies(groups.withColumnRenamed("rows", "queries"), "tile", n_tiles), ["tile", "group", *on])


def matrix(block: pa.Scalar) -> tuple[np.ndarray, np.ndarray]:
    """Keys and vectors of a packed block."""
    keys, vectors = block.values.flatten()[:2]
    return keys.to_numpy(), vectors.flatten().to_numpy().reshape(len(keys), -1)


def ranked(found: DataFrame, distinct: DataFrame, rows: DataFrame, k: int) -> DataFrame:
    """(query_id, rank, vec_id, score): the k best for every row of `rows`, itself left out, ties to smaller ids.

    `found` has (query, key, score) with the k + 1 best distinct vectors, at
    least, for each distinct query vector.
    """
    best = Window.partitionBy("query").orderBy(F.desc("score"), F.col("ids")[0])
    near = found.join(distinct.select("key", "ids"), "key") \
        .withColumn("_rank", F.row_number().over(best)).where(F.col("_rank") <= k + 1)
    pairs = F.transform("ids", lambda i: F.struct((-F.col("score")).alias("order"), i.alias("vec_id"), F.col("score").alias("score")))
    lists = near.groupBy("query").agg(F.slice(F.sort_array(F.flatten(F.collect_list(pairs))), 1, k + 1).alias("near"))
    asked = rows.select(F.col("id").alias("query_id"), "vector").distinct() \
        .join(distinct.select("vector", F.col("key").alias("query")), "vector").select("query_id", "query")
    others = F.slice(F.filter("near", lambda n: n["vec_id"] != F.col("query_id")), 1, k)
    return asked.join(lists, "query").select("query_id", F.posexplode(others).alias("rank", "found")) \
        .select("query_id", (F.col("rank") + 1).alias("rank"), "found.vec_id", "found.score")
