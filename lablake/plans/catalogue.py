"""Exam names, analytes and units of all providers in one catalogue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lablake.operators.catalogue import harmonized
from lablake.sources.tables import read_table


def harmonize_exam_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Each provider's exam names and units with their catalogue code, unit and factor."""
    return harmonized(read_table(spark, folder, "raw_exams"))
