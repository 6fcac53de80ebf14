"""Reading the lake's tables from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from lablake import schemas

# Declared schemas of the tables that feed the jobs.  Reading with a schema
# avoids inference and keeps types stable across folders.
TABLE_SCHEMAS: dict[str, T.StructType] = {
    "raw_patients": schemas.RAW_PATIENTS,
    "raw_exams": schemas.RAW_EXAMS,
    "deliveries": schemas.LANDING_OBJECT,
    "arrivals": schemas.ARRIVAL_EVENT,
    "member_lines": schemas.MEMBER_LINE,
    "result_labels": T.StructType([
        T.StructField("label_id", T.LongType(), True),
        T.StructField("de_exame", T.StringType(), True),
        T.StructField("de_analito", T.StringType(), True),
        T.StructField("de_resultado", T.StringType(), True),
        T.StructField("label", T.StringType(), True),
    ]),
}


def table_path(folder: str, name: str) -> str:
    """Path of table `name` in `folder`."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table `name` from `folder` (a `<name>.parquet` file or directory)."""
    reader = spark.read
    schema = TABLE_SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(folder, name))
