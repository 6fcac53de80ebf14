"""Approximate summaries and reproducible sampling.

All aggregates here are mergeable sketches or counts (HyperLogLog++,
Greenwald-Khanna quantile summaries, partial counts), combined map-side, so a
dominant provider or exam never gathers its rows in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lablake.functions import normalize_text, numeric_value


def approx_distinct_patients(raw_exams: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct patient ids per provider ('' is an id)."""
    return raw_exams.groupBy("id_entidade").agg(
        F.approx_count_distinct("id_paciente", rsd).cast("double").alias("approx_patients"))


def approx_result_quantiles(hot_exams: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """p50, p90, p99 of numeric results per exam and analyte; rank error about n / accuracy."""
    v = hot_exams.select("de_exame", "de_analito", numeric_value("de_resultado").alias("v")).where(
        F.col("v").isNotNull())
    q = v.groupBy("de_exame", "de_analito").agg(
        F.count(F.lit(1)).alias("numeric_rows"),
        F.percentile_approx("v", [0.5, 0.9, 0.99], accuracy).alias("q"))
    return q.select("de_exame", "de_analito", "numeric_rows", F.col("q")[0].alias("p50"),
                    F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))


def top_exam_names(hot_exams: DataFrame, k: int = 20) -> DataFrame:
    """The k most frequent normalised exam names with their counts.

    Counts are exact (partial aggregation keeps the shuffle to one row per
    name and task); the top k are taken with a distributed take-ordered.
    """
    counts = hot_exams.groupBy(normalize_text("de_exame").alias("exam_name")).agg(
        F.count(F.lit(1)).cast("double").alias("est_rows"))
    return counts.orderBy(F.col("est_rows").desc(), F.col("exam_name")).limit(k)


def bernoulli_sample(rows: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Keep each row with probability `fraction`, decided by a seeded hash of the row.

    No shuffle and no dependence on partitioning or order, so the same seed
    and input give the same sample.  Identical copies of a row share the
    decision.
    """
    h = F.xxhash64(F.lit(int(seed)), *[F.col(c) for c in rows.columns])
    u = F.pmod(h, F.lit(1 << 53)).cast("double") / F.lit(float(1 << 53))
    return rows.where(u < F.lit(float(fraction)))
