"""Rebuilding a lake from its landing history, as if each day's archives had been loaded on that day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lablake.functions import delivery_number, is_admitted, relative_name, utc_day
from lablake.plans import ingest as I
from lablake.plans.deliveries import landing_history
from lablake.plans.lake import curate_lake, serve_lake
from lablake.plans.params import AS_OF_YEAR, LAKE_ROOT
from lablake.session import path_exists, work_dir
from lablake.sinks.zones import write_partitioned

RUN_SCHEMA = "objects bigint, run_date date"


def _runs_dir(lake_dir: str) -> str:
    return f"{lake_dir}/ledger/runs"


def completed_runs(spark: SparkSession, lake_dir: str) -> DataFrame:
    """(objects, run_date) of the days that are loaded and curated."""
    if not path_exists(spark, _runs_dir(lake_dir)):
        return spark.createDataFrame([], RUN_SCHEMA)
    return spark.read.schema(RUN_SCHEMA).parquet(_runs_dir(lake_dir))


def backfill_by_day(landing: DataFrame, lake_dir: str, as_of_year: int = AS_OF_YEAR, lake_root: str = LAKE_ROOT,
                    days_at_once: int | None = None) -> DataFrame:
    """Load landing objects under the UTC date on which each was written; returns the figures of each day's run.

    What a day's run leaves depends only on the order in which archives were
    written.  So many days are loaded in one pass: each archive's rows get the
    date of its own day, and archives that a later one of the pass replaces are
    never stored.  A pass curates only changed deliveries and then records its
    days as complete.  With `days_at_once` a long history is cut into passes of
    so many days, which bounds what a failed one has to repeat.  Completed days
    are skipped, so a second backfill changes nothing.
    """
    spark = landing.sparkSession
    landing = landing.where(is_admitted(relative_name("path", lake_root)))
    day = utc_day("modification_time")
    # One row per calendar day, whatever the number of objects.
    days = landing.groupBy(day.alias("run_date")).agg(F.count(F.lit(1)).alias("objects"))
    pending = [r.run_date for r in days.join(completed_runs(spark, lake_dir), ["run_date", "objects"], "left_anti")
               .orderBy("run_date").collect()]
    step = days_at_once or len(pending) or 1
    for at in range(0, len(pending), step):
        now = pending[at:at + step]
        I.ingest_archives(landing.where(day.isin(now)), lake_dir, day, lake_root)
        curate_lake(spark, lake_dir, "ingested")
        write_partitioned(days.where(F.col("run_date").isin(now)), _runs_dir(lake_dir), ("run_date",))
    serve_lake(spark, lake_dir, as_of_year, "ingested")
    return run_figures(spark, lake_dir)


def run_figures(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Per day with admitted archives: how many came, were refused or replaced others, and the rows held after it.

    An archive's rows count from its own day until the day of the next complete
    archive of its delivery, so running sums over the days give what was held.
    """
    archives = I.read_loads(spark, lake_dir).where(F.col("status") != "not_admitted").withColumn("run_date", utc_day("modification_time"))
    complete = archives.where(F.col("status") != "refused")
    order = Window.partitionBy("id_entidade", delivery_number("delivery_patients")).orderBy("modification_time", "path")
    held = ["patient_rows", "hot_patients", "exam_rows", "hot_exams"]
    spans = complete.withColumn("until", F.lead("run_date").over(order)) \
        .where(F.col("until").isNull() | (F.col("until") > F.col("run_date")))
    came = spans.select("run_date", F.lit(0).alias("replaced"), *held)
    went = spans.where(F.col("until").isNotNull()).select(F.col("until"), F.lit(1), *[-F.col(c) for c in held])
    changes = came.union(went).groupBy("run_date").agg(*[F.sum(c).alias(c) for c in ("replaced", *held)])
    new = archives.groupBy("run_date").agg(F.count(F.lit(1)).alias("new_archives"),
                                           F.count(F.when(F.col("status") == "refused", 1)).alias("refused"))
    # A row per day: the running sums see no more than the calendar has.
    so_far = Window.orderBy("run_date").rowsBetween(Window.unboundedPreceding, 0)
    none = F.lit(0).cast("long")
    return new.join(changes, "run_date", "left").select(
        "run_date", "new_archives", "refused", F.coalesce("replaced", none).alias("replaced"),
        *[F.coalesce(F.sum(c).over(so_far), none).alias(c) for c in held])


def backfill_lake_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild a fresh lake from the landing tables and return the figures of each daily run."""
    return backfill_by_day(landing_history(spark, folder), work_dir(spark, "backfill"))
