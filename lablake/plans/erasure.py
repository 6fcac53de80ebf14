"""Erasing patients from a lake on request."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lablake.operators import curation
from lablake.plans import curate as C
from lablake.plans import ingest as I
from lablake.plans.lake import serve_lake
from lablake.plans.params import AS_OF_YEAR
from lablake.session import path_exists, shared_root
from lablake.sinks.zones import GROUP, read_zone, write_partitioned

STORED = {kind: I.stored_schema(kind) for kind in ("patients", "exams")}
# What one load holds of one delivery.
PART = ["id_entidade", "delivery", *I.LOAD_KEY]


def erase_patients(requests: DataFrame, lake_dir: str, as_of_year: int = AS_OF_YEAR) -> DataFrame:
    """Remove the requested (id_entidade, id_paciente) from every table of a lake; returns what each delivery lost.

    The requests are stored first, and every later load leaves these patients
    out.  Only partitions that hold one of them are written anew, those of
    superseded archives and quarantined lines included.  A run that stopped is
    finished by the next one, since it looks for all patients ever requested.
    Raises RuntimeError if a requested patient is left at the end.
    """
    spark = requests.sparkSession
    shared_root(spark)
    zones = I.zone_paths(lake_dir)
    requests = requests.select(*I.PATIENT_KEY).where(F.col("id_paciente").isNotNull()).distinct()
    known = I.erased_patients(spark, lake_dir)
    new = requests if known is None else requests.join(known, I.PATIENT_KEY, "left_anti")
    new.write.mode("append").parquet(zones["erased"])
    asked = I.erased_patients(spark, lake_dir).withColumn("asked", F.lit(True))

    current = {kind: I.raw_loads(spark, lake_dir, kind).select(*PART).distinct() for kind in STORED}
    lost = {}
    for kind, schema in STORED.items():
        rows = read_zone(spark, zones[f"raw_{kind}"], schema).where(~F.col("line_no").eqNullSafe(I.EMPTIED))
        flagged = (curation.curate_patients if kind == "patients" else curation.curate_exams)(rows)
        # Counted per patient first, so that a patient with a large share of all rows is one row in the join.
        counts = flagged.groupBy(*I.PATIENT_KEY, "delivery", *I.LOAD_KEY, GROUP).agg(
            F.count(F.lit(1)).alias("rows"), F.count(F.when(F.col("accepted"), 1)).alias("hot"))
        gone = lambda c: F.sum(F.when(F.col("asked"), F.col(c)).otherwise(0))
        lost[kind] = counts.join(asked, I.PATIENT_KEY, "left").groupBy(*PART, GROUP).agg(
            gone("rows").alias("removed"), (F.sum("rows") - gone("rows")).alias("kept"), gone("hot").alias("removed_hot")) \
            .where(F.col("removed") > 0)
        # Kept before its input is rewritten.
        lost[kind] = lost[kind].join(current[kind].withColumn("current", F.lit(True)), PART, "left").checkpoint()
    for kind, schema in STORED.items():
        kept = I.without_erased(read_zone(spark, zones[f"raw_{kind}"], schema), lake_dir)
        _rewrite(kept, lost[kind], zones[f"raw_{kind}"], kind == "patients")
    _erase_quarantined(asked, lake_dir)
    for kind in STORED:
        changed = lost[kind].where("current").select(GROUP).distinct()
        if path_exists(spark, zones[f"curated_{kind}"]):
            raw = I.raw_loads(spark, lake_dir, kind).join(F.broadcast(changed), GROUP, "left_semi")
            C.curate_zone(raw, kind, zones[f"curated_{kind}"], changed)
    if path_exists(spark, zones["curated_patients"]) and path_exists(spark, zones["curated_exams"]):
        serve_lake(spark, lake_dir, as_of_year)
    for kind, schema in STORED.items():
        if not read_zone(spark, zones[f"raw_{kind}"], schema).join(asked, I.PATIENT_KEY, "left_semi").isEmpty():
            raise RuntimeError(f"raw {kind} still hold patients who asked to be erased")
    report = [rows.where("current").select(F.lit(kind).alias("source"), "id_entidade", "delivery", "removed", "kept", "removed_hot")
              for kind, rows in lost.items()]
    return report[0].union(report[1]).groupBy("source", "id_entidade", "delivery").agg(
        *[F.sum(c).alias(c) for c in ("removed", "kept", "removed_hot")])


def _rewrite(kept: DataFrame, lost: DataFrame, path: str, small: bool) -> None:
    """Write the partitions named in `lost` with the rows that are kept.

    Each gets a row that stands for it, so that one that is left empty is replaced too.
    """
    partition = list(I.LOAD_PARTITIONS)
    changed = lost.select(*partition).distinct()
    kept = kept.where(~F.col("line_no").eqNullSafe(I.EMPTIED)).join(F.broadcast(changed), partition, "left_semi")
    marks = changed.withColumn("line_no", F.lit(I.EMPTIED).cast("long"))
    write_partitioned(kept.unionByName(marks, allowMissingColumns=True), path, partition, small)


def _erase_quarantined(asked: DataFrame, lake_dir: str) -> None:
    """Take lines whose first field is an erased patient's id out of quarantine."""
    spark, path = asked.sparkSession, I.zone_paths(lake_dir)["quarantine"]
    if not path_exists(spark, path):
        return
    lines = I.with_patient(spark.read.schema(f"{I.QUARANTINE_SCHEMA}, load string, batch string, {GROUP} int").parquet(path)
                           .where(F.col("line_no") != I.EMPTIED))
    changed = lines.join(asked, I.PATIENT_KEY, "left_semi").select(*I.LOAD_PARTITIONS).distinct().checkpoint()
    _rewrite(I.without_erased(lines, lake_dir).drop("id_paciente"), changed, path, small=True)
