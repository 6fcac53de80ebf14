"""Exact search for the largest inner products by a three-phase uniform threshold.

Vectors are split by columns into parts, and each part scores all candidates
on its own columns.  First, every part lists its best local scores for each
query; the exact totals of those candidates give a cutoff that the k-th best
total can't be below.  Second, the cutoff is sent to all parts, and each
collects the candidates whose local score reaches its equal share: a total at
the cutoff needs at least one such part.  Third, the scores still missing are
looked up, and totals are exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lablake.llm import vectors as V

PARTS = 2


def _chosen(beside: DataFrame, k: int) -> DataFrame:
    """Per tile, group and part the pairs worth resolving, numbered query * candidates + candidate.

    With a column `cutoffs` they are those that reach their share of it, without it the k best.
    """
    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                (keys, rows), (asked, queries) = (V.matrix(batch.column(c)[i]) for c in ("rows", "queries"))
                scores = queries.astype("f8") @ rows.astype("f8").T
                if "cutoffs" in batch.schema.names:
                    cutoff = {c["query"]: c["cutoff"] for c in batch.column("cutoffs")[i].as_py()}
                    least = np.array([cutoff[q] for q in asked.tolist()]) / PARTS
                else:
                    least = np.partition(scores, -min(k, len(keys)), axis=1)[:, -min(k, len(keys))]
                pairs = np.flatnonzero(scores >= least[:, None])
                yield pa.record_batch([batch.column("tile")[i:i + 1], batch.column("group")[i:i + 1],
                                       pa.array([pairs], pa.list_(pa.int64()))], names=["tile", "group", "pairs"])

    return beside.mapInArrow(choose, "tile int, group int, pairs array<long>")


def _totals(beside: DataFrame, chosen: DataFrame) -> DataFrame:
    """(query, key, score) with the exact totals of the chosen pairs."""
    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                (keys, rows), (asked, queries) = (V.matrix(batch.column(c)[i]) for c in ("rows", "queries"))
                q, r = np.divmod(batch.column("pairs")[i].values.to_numpy(), len(keys))
                for at in range(0, len(q), 1 << 16):
                    a, b = q[at:at + (1 << 16)], r[at:at + (1 << 16)]
                    yield pa.record_batch({"query": asked[a], "key": keys[b],
                                           "score": np.einsum("ij,ij->i", queries[a].astype("i8"), rows[b].astype("i8"))})

    # A list holds at most all pairs of one tile and one group.
    pairs = chosen.groupBy("tile", "group").agg(F.array_distinct(F.flatten(F.collect_list("pairs"))).alias("pairs"))
    return beside.join(pairs, ["tile", "group"]).select("rows", "queries", "pairs") \
        .mapInArrow(look_up, "query long, key long, score long").groupBy("query", "key").agg(F.sum("score").alias("score"))


def largest_products(rows: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """The k largest inner products with other rows for every query: query_id, rank, vec_id, score.

    Both frames have (id, vector) with whole numbers as components; `queries`
    are rows of `rows` too.  Vectors that are null, empty or hold a null take no
    part.  Ties go to smaller ids; a repeated row counts once; fewer candidates
    than k are all returned.
    """
    usable = lambda frame: frame.select("id", F.col("vector").cast("array<long>").alias("vector")).where(V.finite(F.col("vector")))
    rows, queries = usable(rows), usable(queries)
    distinct = V.distinct_vectors(rows, k)
    asked = distinct.join(queries.select("vector").distinct(), "vector", "left_semi").select("key", "vector")
    tiles, n_tiles = V.numbered(distinct.select("key", "vector"), "tile", V.TILE_VECTORS)
    groups, n_groups = V.numbered(asked, "group", V.GROUP_QUERIES)
    first = distinct.select(F.size("vector")).first()
    width = -(-(first[0] if first else PARTS) // PARTS)

    def parts(frame: DataFrame) -> DataFrame:
        return frame.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1)))) \
            .withColumn("vector", F.slice("vector", F.col("part") * width + 1, F.lit(width)))

    tiles = V.packed(parts(tiles), "tile", "part")
    groups = V.packed(parts(groups), "group", "part")
    beside = V.met(tiles, n_tiles, groups, n_groups, "part")

    best = Window.partitionBy("query").orderBy(F.desc("score"))
    cutoffs = _totals(beside, _chosen(beside, k + 1)).withColumn("n", F.row_number().over(best)) \
        .where(F.col("n") <= k + 1).groupBy("query").agg(F.min("score").alias("cutoff"))
    by_group = V.numbered(cutoffs.withColumnRenamed("query", "key"), "group", V.GROUP_QUERIES)[0] \
        .groupBy("group").agg(F.collect_list(F.struct(F.col("key").alias("query"), "cutoff")).alias("cutoffs"))
    found = _totals(beside, _chosen(beside.join(by_group, "group"), k + 1))
    return V.ranked(found, distinct, queries, k)
