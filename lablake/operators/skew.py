"""Equi-joins that stay balanced when one key holds a large share of the rows.

A provider's placeholder patient id can carry a tenth or more of all exam
rows.  A plain sort-merge join sends all of them to one task, and adaptive
execution cannot split the non-preserved side of an outer join.  Here the key
counts of the big side are pre-aggregated (map-side partial aggregation, so a
hot key costs one row per task), keys above `min_share` of all rows are
marked heavy, and heavy rows of the big side are spread over several salt
buckets by a hash of the whole row.  The matching rows of the small side are
replicated once per bucket.  A key that repeats on both sides can also be
heavy by its pairs: an empty patient id with few rows on either side may still
yield most of the result.  The heavy-key table holds at most 2/min_share
rows, so broadcasting it is bounded whatever the data size.  The salt is a
deterministic hash, so a task recomputed after an executor loss produces the
same rows.

Outer joins are built from the salted inner join plus anti joins against the
distinct keys of the other side, which are pre-aggregated and so never skewed.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_ROWS = "__lablake_key_rows"
_BUCKETS = "__lablake_buckets"
_SALT = "__lablake_salt"
BIG = "__big"
SMALL = "__small"


def default_min_share(spark) -> float:
    """min(0.001, 1 / spark.sql.shuffle.partitions): one key may fill about one shuffle partition."""
    try:
        partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    except (TypeError, ValueError):
        partitions = 200
    return min(0.001, 1.0 / max(1, partitions))


def heavy_keys(df: DataFrame, keys: Sequence[str], min_share: float | None = None,
               max_buckets: int | None = None, other: DataFrame | None = None,
               other_keys: Sequence[str] | None = None) -> DataFrame | None:
    """Keys holding at least `min_share` of df's rows, with a salt bucket count each.

    With `other`, the side that df is joined to, keys that yield at least
    `min_share` of all pairs count as well.  Aggregates the key columns once
    (partial aggregation map-side) and keeps the per-key counts while it reads
    the totals and the largest share from them.  When no key reaches the share,
    returns None: no task can then receive more than `min_share` of the rows
    through one key, and a plain join is safe.  Otherwise the heavy keys, at
    most 1/min_share by rows and as many by pairs, are collected and returned as
    a small local table.
    buckets = ceil(share / min_share), capped at max_buckets (default
    1/min_share) and at the key's rows, so each bucket holds about min_share.
    min_share defaults to default_min_share.  Which keys are salted never
    changes a join's result, only its balance.
    """
    spark = df.sparkSession
    if min_share is None:
        min_share = default_min_share(spark)
    if max_buckets is None:
        max_buckets = int(math.ceil(1.0 / min_share))
    side = lambda d, names, mine: d.select(*[F.col(f"`{n}`").alias(k) for n, k in zip(names, keys)], F.lit(mine).alias("_mine"))
    rows = side(df, keys, 1)
    if other is not None:
        rows = rows.union(side(other, other_keys or keys, 0))
    mine, pairs = F.col(_ROWS), F.col("_pairs")
    counts = rows.groupBy(*keys).agg(F.sum("_mine").alias(_ROWS), F.sum(1 - F.col("_mine")).alias("_others")) \
        .where(mine > 0).withColumn("_pairs", mine.cast("double") * F.col("_others")).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        stats = counts.agg(F.sum(_ROWS).alias("total"), F.max(_ROWS).alias("top"),
                           F.sum("_pairs").alias("pairs"), F.max("_pairs").alias("top_pairs")).first()
        if stats is None or stats["top"] is None:
            return None
        threshold, most_pairs = float(min_share) * stats["total"], float(min_share) * stats["pairs"]
        if stats["top"] < threshold and (not most_pairs or stats["top_pairs"] < most_pairs):
            return None
        # Keys at or above min_share of either total: at most 1/min_share of them for each.
        size = mine / F.lit(threshold)
        if most_pairs:
            size = F.greatest(size, pairs / F.lit(most_pairs))
        found = counts.withColumn("_size", size).where(F.col("_size") >= 1).collect()
    finally:
        counts.unpersist()
    key_fields = [f for f in df.schema.fields if f.name in keys]
    schema = T.StructType([T.StructField(k, next(f.dataType for f in key_fields if f.name == k), True) for k in keys]
                          + [T.StructField(_BUCKETS, T.IntegerType(), False)])
    data = [tuple(r[k] for k in keys) + (int(min(max_buckets, r[_ROWS], math.ceil(r["_size"]))),) for r in found]
    return spark.createDataFrame(data, schema)


def _tag(df: DataFrame, heavy: DataFrame, df_keys: Sequence[str], heavy_keys_: Sequence[str]) -> DataFrame:
    h = heavy.select(*[F.col(k).alias(f"__h{i}") for i, k in enumerate(heavy_keys_)], _BUCKETS)
    cond = None
    for i, k in enumerate(df_keys):
        term = df[k].eqNullSafe(h[f"__h{i}"])
        cond = term if cond is None else cond & term
    # At most 1/min_share rows by construction, so a broadcast is safe.
    tagged = df.join(F.broadcast(h), cond, "left")
    return tagged.select(*[df[c] for c in df.columns], F.coalesce(F.col(_BUCKETS), F.lit(1)).alias(_BUCKETS))


def salted_pairs(big: DataFrame, small: DataFrame, big_keys: Sequence[str], small_keys: Sequence[str],
                 heavy: DataFrame | None) -> DataFrame:
    """Inner equi-join (null-safe); with `heavy`, those keys of `big` are salted.

    The result keeps every column of both sides, addressable as
    F.col('__big.<name>') and F.col('__small.<name>').  Row multiplicity is
    exactly that of the plain join.
    """
    if heavy is None:
        b, s = big.alias(BIG), small.alias(SMALL)
        cond = None
        for kb, ks in zip(big_keys, small_keys):
            term = F.col(f"{BIG}.`{kb}`").eqNullSafe(F.col(f"{SMALL}.`{ks}`"))
            cond = term if cond is None else cond & term
        return b.join(s, cond, "inner")
    row_hash = F.xxhash64(*[F.col(f"`{c}`") for c in big.columns])
    b = _tag(big, heavy, big_keys, big_keys).withColumn(_SALT, F.pmod(row_hash, F.col(_BUCKETS).cast("long")))
    s = _tag(small, heavy, small_keys, big_keys).withColumn(
        _SALT, F.explode(F.sequence(F.lit(0).cast("long"), (F.col(_BUCKETS) - 1).cast("long"))))
    b = b.alias(BIG)
    s = s.alias(SMALL)
    cond = F.col(f"{BIG}.{_SALT}") == F.col(f"{SMALL}.{_SALT}")
    for kb, ks in zip(big_keys, small_keys):
        cond = cond & F.col(f"{BIG}.`{kb}`").eqNullSafe(F.col(f"{SMALL}.`{ks}`"))
    return b.join(s, cond, "inner")


def unmatched(df: DataFrame, other: DataFrame, df_keys: Sequence[str], other_keys: Sequence[str]) -> DataFrame:
    """Rows of df whose key has no null-safe match in other.

    other's keys are made distinct first (partial aggregation map-side), so a
    hot key on the other side never concentrates in one task.
    """
    ok = other.select(*[F.col(f"`{k}`").alias(f"__k{i}") for i, k in enumerate(other_keys)]).distinct()
    cond = None
    for i, k in enumerate(df_keys):
        term = df[k].eqNullSafe(ok[f"__k{i}"])
        cond = term if cond is None else cond & term
    return df.join(ok, cond, "left_anti")
