"""Approximate summaries and reproducible sampling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lablake.operators import curation, estimates
from lablake.operators.service import service_rows
from lablake.plans.params import AS_OF_YEAR
from lablake.sources.tables import read_table

SAMPLE_FRACTION = 0.01
SAMPLE_SEED = 20210612


def approx_distinct_patients(spark: SparkSession, folder: str) -> DataFrame:
    """HyperLogLog estimate of distinct patient ids per provider in the raw exams."""
    return estimates.approx_distinct_patients(read_table(spark, folder, "raw_exams"))


def approx_result_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate p50, p90 and p99 of numeric accepted results per exam and analyte."""
    return estimates.approx_result_quantiles(curation.hot_exams(read_table(spark, folder, "raw_exams")))


def approx_top_exam_names(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 most frequent normalised exam names among accepted exams."""
    return estimates.top_exam_names(curation.hot_exams(read_table(spark, folder, "raw_exams")))


def sample_service_rows(spark: SparkSession, folder: str, fraction: float = SAMPLE_FRACTION,
                        seed: int = SAMPLE_SEED) -> DataFrame:
    """A reproducible 1% Bernoulli sample of service rows (each provider sampled at the same rate)."""
    p = curation.hot_patients(read_table(spark, folder, "raw_patients"))
    e = curation.hot_exams(read_table(spark, folder, "raw_exams"))
    return estimates.bernoulli_sample(service_rows(p, e, AS_OF_YEAR), fraction, seed)
