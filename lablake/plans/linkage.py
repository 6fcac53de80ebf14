"""Record linkage of accepted patients across providers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lablake.operators import curation, linkage
from lablake.session import shared_root
from lablake.sources.tables import read_table


def link_patient_records(spark: SparkSession, folder: str) -> DataFrame:
    """Clusters of accepted patients linked by shared demographics, across providers."""
    shared_root(spark)
    return linkage.link_patients(curation.hot_patients(read_table(spark, folder, "raw_patients")))
