"""Loose (already unzipped) member files as numbered lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lablake.functions import base_name, member_delivery, member_entity, member_object


def read_loose_files(spark: SparkSession, path: str) -> DataFrame:
    """Lines of loose member files as (path, line_no, line).

    Whole-file reads keep blank lines, invalid bytes (as U+FFFD) and exact
    line numbers; each file is one task, as a member inside an archive is.
    """
    files = spark.read.format("binaryFile").load(path).where(F.col("length") > 0).select("path", "content")
    text = F.make_valid_utf8(F.col("content").cast("string"))
    lines = F.split(F.regexp_replace(text, r"\n\z", ""), "\n", -1)
    exploded = files.select("path", F.posexplode(lines).alias("line_no", "line"))
    return exploded.select("path", F.col("line_no").cast("long"),
                           F.regexp_replace("line", r"\r\z", "").alias("line"))


def with_member_fields(lines: DataFrame) -> DataFrame:
    """Add member, id_entidade, delivery and object from each line's file name."""
    b = base_name("path")
    return lines.select("*", b.alias("member"), member_entity(b).alias("id_entidade"),
                        member_delivery(b).alias("delivery"), member_object(b).alias("object"))
