"""CSV and JSON-lines exports that keep every value exactly."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def write_csv(df: DataFrame, path: str) -> None:
    """Comma-separated text with a header in every file.

    Values are written verbatim (no trimming); a field is quoted only when it
    holds a comma, a quote, CR or LF, with inner quotes doubled.  NULL and ''
    are both an empty field.
    """
    (df.write.mode("overwrite")
     .option("header", True).option("sep", ",").option("quote", '"').option("escape", '"')
     .option("quoteAll", False).option("escapeQuotes", True)
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .option("nullValue", "").option("emptyValue", "").option("encoding", "UTF-8")
     .option("lineSep", "\n")
     .csv(path))


def read_csv_text(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Read an export back with every field as text ('' for empty fields)."""
    schema = T.StructType([T.StructField(c, T.StringType(), True) for c in columns])
    df = (spark.read.schema(schema).option("header", True).option("quote", '"').option("escape", '"')
          .option("multiLine", True).option("nullValue", None).option("emptyValue", "")
          .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
          .option("mode", "FAILFAST").csv(path))
    return df.fillna("")


def write_json_lines(df: DataFrame, path: str, compression: str = "none") -> None:
    """One JSON object per row; NULL written as null, never omitted; non-ASCII kept.

    Every row repeats all column names, so `compression` (such as gzip) saves most of the space.
    """
    df.write.mode("overwrite").option("ignoreNullFields", False).option("encoding", "UTF-8") \
        .option("compression", compression).json(path)


def read_json_lines(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a JSON-lines export back with a schema."""
    return spark.read.schema(schema).option("mode", "FAILFAST").json(path)
