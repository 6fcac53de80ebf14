"""Approximate search for the largest inner products by an adaptive scan of dimensions.

Vectors are divided into lists by their nearest of a few centroids.  A query
scans its nearest lists in a rotated space, one block of columns after the
other.  After each block a hypothesis test compares the distance so far with
what the query's k-th neighbour would have there, and candidates that are very
unlikely to come closer are abandoned.  The rest get exact scores.

Centroids and first thresholds are fitted on a bounded sample; all vectors are
indexed and scanned.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lablake.llm import vectors as V

SAMPLE_VECTORS = 16_000
LISTS = 64
# A first threshold lets this many times the wanted neighbours pass, so that
# the few that the test abandons by mistake don't leave a query short.
SPARE = 1.3
# Share of the lists that a query scans.  Vectors without clusters need many.
PROBED = 0.8
# Columns per block, and the deviations by which a partial distance must exceed
# its expected share of the threshold.
BLOCK_COLUMNS = 16
DEVIATIONS = 2.4


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.maximum((a * a).sum(1)[:, None] + (b * b).sum(1) - 2 * a @ b.T, 0)


def fit_centroids(sample: np.ndarray, lists: int, rounds: int = 12) -> np.ndarray:
    """k-means, started from a fixed choice of the sample's rows."""
    centroids = sample[np.random.default_rng(0).permutation(len(sample))[:lists]].copy()
    for _ in range(rounds):
        nearest = _distances(sample, centroids).argmin(1)
        sums = np.zeros_like(centroids)
        np.add.at(sums, nearest, sample)
        counts = np.bincount(nearest, minlength=len(centroids))
        centroids[counts > 0] = sums[counts > 0] / counts[counts > 0, None]
    return centroids


class Space:
    """Vectors as points whose distance falls as the inner product with a query grows, randomly rotated.

    One more column lifts all candidates to the same norm; queries have 0 there.
    """

    def __init__(self, sample: np.ndarray, norm: float, k: int):
        width = sample.shape[1] + 1
        self.norm = norm
        self.rotation = np.linalg.qr(np.random.default_rng(1).normal(size=(width, width)))[0]
        self.k, self.enough = k, math.ceil(SPARE * k) + 2
        self.sample = self.candidates(sample)
        self.centroids = fit_centroids(self.sample, max(1, min(LISTS, len(sample) // k)))
        self.lists = _distances(self.sample, self.centroids).argmin(1)
        columns = np.append(np.arange(BLOCK_COLUMNS, width, BLOCK_COLUMNS), width)
        self.blocks = [(slice(a, b), (b / width) * (1 + DEVIATIONS / math.sqrt(b)) ** 2 if b < width else 1.0)
                       for a, b in zip(np.append(0, columns[:-1]), columns, strict=True)]

    def candidates(self, vectors: np.ndarray) -> np.ndarray:
        rest = np.sqrt(np.maximum(self.norm ** 2 - (vectors * vectors).sum(1), 0))
        return np.column_stack([vectors, rest]) @ self.rotation

    def queries(self, vectors: np.ndarray) -> np.ndarray:
        return np.column_stack([vectors, np.zeros(len(vectors))]) @ self.rotation

    def probed(self, queries: np.ndarray) -> np.ndarray:
        """Which lists each query scans."""
        order = _distances(queries, self.centroids).argsort(1, kind="stable").argsort(1)
        return order < PROBED * len(self.centroids)

    def thresholds(self, queries: np.ndarray) -> np.ndarray:
        """Squared distances within which the probed part of the sample alone has enough candidates."""
        if len(self.sample) < self.enough:
            return np.full(len(queries), np.inf)
        near = []
        for i in range(0, len(queries), 64):
            apart = _distances(queries[i:i + 64], self.sample)
            apart[~self.probed(queries[i:i + 64])[:, self.lists]] = np.inf
            near.append(np.partition(apart, self.enough - 1, axis=1)[:, self.enough - 1])
        return np.concatenate(near) * (1 + 1e-9) + 1e-9 * self.norm ** 2

    def scan(self, query: np.ndarray, columns: list[np.ndarray], threshold: float) -> np.ndarray:
        """Numbers of the candidates, given as blocks of columns, that aren't abandoned."""
        alive, distance = np.arange(columns[0].shape[1]), 0.0
        for rows, (part, share) in zip(columns, self.blocks, strict=True):
            apart = rows[:, alive] - query[part, None]
            distance = distance + np.einsum("ij,ij->j", apart, apart)
            near = distance <= share * threshold
            alive, distance = alive[near], distance[near]
            if not len(alive):
                break
        return alive


def nearest(rows: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """About the k largest inner products with other rows for every query: query_id, rank, vec_id, score.

    Both frames have (id, vector); `queries` are rows of `rows` too.  Scores are
    exact, in double precision.  Vectors that are null or zero or hold a null or
    non-finite component take no part.  Ties go to smaller ids; a repeated row
    counts once; fewer candidates than k are all returned if the scanned lists
    hold them.
    """
    usable = lambda frame: frame.select("id", F.col("vector").cast("array<double>").alias("vector")) \
        .where(V.finite(F.col("vector")) & F.exists("vector", lambda x: x != 0))
    rows, queries = usable(rows), usable(queries)
    distinct = V.distinct_vectors(rows, k)
    square = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
    norm = distinct.agg(F.max(square)).first()[0]
    if norm is None:
        return queries.select(F.col("id").alias("query_id"), F.lit(0).alias("rank"), F.col("id").alias("vec_id"),
                              F.lit(0.0).alias("score")).limit(0)
    # A bounded sample, the same one each time.
    sample = distinct.select("vector").orderBy(F.xxhash64("key")).limit(SAMPLE_VECTORS).toPandas()["vector"]
    space = Space(np.stack(sample), math.sqrt(norm), k + 1)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = batch.column("vector").flatten().to_numpy().reshape(batch.num_rows, -1)
            lists = _distances(space.candidates(vectors), space.centroids).argmin(1) if len(vectors) else []
            yield batch.append_column("list", pa.array(lists, pa.int32()))

    indexed = distinct.select("key", "vector").mapInArrow(assign, "key long, vector array<double>, list int").checkpoint()
    # A long list is scanned in several tiles.
    chunks = {r["list"]: math.ceil(r["count"] / V.TILE_VECTORS) for r in indexed.groupBy("list").count().collect()}
    first, n_tiles = {}, 0
    for number, count in sorted(chunks.items()):
        first[number], n_tiles = n_tiles, n_tiles + count
    at = lambda table: F.element_at(F.create_map(*(F.lit(x) for pair in table.items() for x in pair)), F.col("list"))
    tiles = V.packed(indexed.withColumn("tile", (at(first) + F.pmod(F.xxhash64("key"), at(chunks))).cast("int")), "tile", "list")
    asked = distinct.join(queries.select("vector").distinct(), "vector", "left_semi").select("key", "vector")
    groups, n_groups = V.numbered(asked, "group", V.GROUP_QUERIES)

    def prepare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            limits = [space.thresholds(space.queries(V.matrix(block)[1])) for block in batch.column("rows")]
            yield batch.append_column("thresholds", pa.array(limits, pa.list_(pa.float64())))

    packed = V.packed(groups, "group")
    packed = packed.mapInArrow(prepare, "group int, rows array<struct<key: long, vector: array<double>>>, thresholds array<double>")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                (keys, vectors), (names, asked) = (V.matrix(batch.column(c)[i]) for c in ("rows", "queries"))
                limits = batch.column("thresholds")[i].values.to_numpy()
                points, rotated = space.candidates(vectors), space.queries(asked)
                columns = [np.ascontiguousarray(points[:, part].T) for part, _ in space.blocks]
                probing = space.probed(rotated)[:, batch.column("list")[i].as_py()]
                found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
                for q in np.flatnonzero(probing):
                    near = space.scan(rotated[q], columns, limits[q])
                    scores = (vectors[near] * asked[q]).sum(1)
                    if len(near) > space.k:
                        # All that tie with the last one stay.
                        kept = scores >= np.partition(scores, -space.k)[-space.k]
                        near, scores = near[kept], scores[kept]
                    found.append((np.full(len(near), names[q]), keys[near], scores))
                query, key, score = map(np.concatenate, zip(*found, strict=True))
                yield pa.record_batch({"query": query, "key": key, "score": score})

    found = V.met(tiles, n_tiles, packed, n_groups).select("list", "rows", "queries", "thresholds") \
        .mapInArrow(search, "query long, key long, score double")
    return V.ranked(found, distinct, queries, k)
