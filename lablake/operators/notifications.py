"""Landing notifications: reconciliation with landing objects and delivery latency."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lablake.functions import relative_name, utc_day


def reconcile_landing_events(landing: DataFrame, arrivals: DataFrame, lake_root: str) -> DataFrame:
    """Objects never announced, announcements without an object, and size mismatches.

    Both sides are reduced to one row per name before the full outer join.
    """
    objects = (landing.select(relative_name("path", lake_root).alias("rel_name"), "length")
               .groupBy("rel_name").agg(F.max("length").alias("length")))
    events = arrivals.groupBy(F.col("name").alias("rel_name")).agg(
        F.count(F.lit(1)).alias("events"), F.countDistinct("generation").alias("generations"),
        F.max(F.struct("generation", "metageneration", "size")).alias("last"))
    joined = objects.withColumn("__in", F.lit(True)).join(events, "rel_name", "full")
    return joined.select(
        "rel_name", F.coalesce("__in", F.lit(False)).alias("in_landing"),
        F.coalesce("events", F.lit(0)).cast("long").alias("events"),
        F.coalesce("generations", F.lit(0)).cast("long").alias("generations"),
        (F.col("last.size") == F.col("length")).alias("size_matches"),
    )


def notification_latency(arrivals: DataFrame) -> DataFrame:
    """Per UTC day of object creation: events, objects, exact repeats and the longest delay."""
    copies = arrivals.groupBy(*arrivals.columns).agg(F.count(F.lit(1)).alias("n"))
    delay = F.floor((F.unix_micros("published") - F.unix_micros("time_created")) / F.lit(1_000_000))
    per_row = copies.select(utc_day("time_created").alias("day"), "bucket", "name", "generation", "n",
                            delay.alias("delay"))
    out = per_row.groupBy("day").agg(
        F.sum("n").cast("long").alias("events"), F.countDistinct("bucket", "name", "generation").alias("objects"),
        F.count(F.lit(1)).alias("distinct_rows"), F.max("delay").cast("long").alias("max_delay_seconds"))
    return out.select("day", "events", "objects", (F.col("events") - F.col("distinct_rows")).alias("repeats"),
                      "max_delay_seconds")
