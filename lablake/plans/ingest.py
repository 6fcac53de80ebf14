"""Ingest: landing archives and loose member files -> raw zone, quarantine and ledger.

Lake layout below a lake folder:
  raw/patients, raw/exams    partitioned by (batch, delivery_group)
  quarantine/lines           malformed lines, partitioned alike
  ledger/deliveries          one row per version of a landing object and batch
  ledger/loose               one row per loose file and batch

A load is one version of a landing object: its path and the time it was
written.  An object written again under its old path is therefore a new load,
which competes with all earlier ones of the same delivery.

Data is written before the ledger, so a failed run leaves no ledger row and
can simply be rerun.  The ledger names the batch that stored each load, and
readers take a load's rows from that batch only.  Partitions are replaced with
dynamic overwrite, so a replay of the same input rewrites the same partitions
with the same rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lablake import schemas
from lablake.functions import delivery_number
from lablake.operators import curation
from lablake.operators import lines as L
from lablake.plans.params import LAKE_ROOT, LOAD_DATE
from lablake.sinks.zones import GROUP, delivery_group, read_zone, write_partitioned
from lablake.functions import is_admitted, relative_name
from lablake.sources.archives import archive_records, expand_chosen_lines, lines_of, summaries_of
from lablake.sources.landing import assess_archives
from lablake.sources.loose import with_member_fields
from lablake.sources.tables import read_table
from lablake.session import path_exists, work_dir

LEDGER_COLUMNS = ["path", "status", "id_entidade", "delivery_patients", "delivery_exams",
                  "patient_rows", "exam_rows", "malformed_rows"]
COUNT_COLUMNS = ["patient_rows", "exam_rows", "malformed_rows", "hot_patients", "hot_exams"]
VERSION = ["path", "modification_time"]
LEDGER_SCHEMA = ("path string, status string, id_entidade string, delivery_patients string, delivery_exams string, "
                 "patient_rows bigint, exam_rows bigint, malformed_rows bigint, hot_patients bigint, hot_exams bigint, "
                 "modification_time timestamp, load_date date")
QUARANTINE_COLUMNS = ["path", "member", "line_no", "line", "reason", "id_entidade", "delivery"]
QUARANTINE_SCHEMA = ("path string, member string, line_no bigint, line binary, reason string, id_entidade string, "
                     "delivery string")
# A batch stores its loads together; rows that came from no source object are one load and one batch.
LOAD_KEY = ["load", "batch"]
LOAD_PARTITIONS = ("batch", GROUP)
SEED = "seed"
# Line number of the row that stands for a partition from which all rows were taken.
EMPTIED = -1
RAW_PATIENT_COLUMNS = schemas.RAW_PATIENTS.fieldNames() + ["path", "line_no"]
RAW_EXAM_COLUMNS = schemas.RAW_EXAMS.fieldNames() + ["path", "line_no"]


def zone_paths(lake_dir: str) -> dict[str, str]:
    """Folders of the lake's zones below lake_dir."""
    return {
        "raw_patients": f"{lake_dir}/raw/patients",
        "raw_exams": f"{lake_dir}/raw/exams",
        "quarantine": f"{lake_dir}/quarantine/lines",
        "ledger": f"{lake_dir}/ledger/deliveries",
        "loose_ledger": f"{lake_dir}/ledger/loose",
        "curated_patients": f"{lake_dir}/curated/patients",
        "curated_exams": f"{lake_dir}/curated/exams",
        "processed": f"{lake_dir}/ledger/processed",
        "stages": f"{lake_dir}/ledger/stages",
        "erased": f"{lake_dir}/ledger/erased",
    }


def load_id(path: str = "path", modification_time: str | None = "modification_time") -> Column:
    """Names one version of a source object: its path and, for landing objects, when it was written."""
    parts = [F.col(path)]
    if modification_time:
        parts.append(F.unix_micros(modification_time).cast("string"))
    return F.md5(F.concat_ws("|", *parts).cast("binary"))


def archive_status(landing: DataFrame, lake_root: str, prior_ledger: DataFrame | None = None,
                   inspected: DataFrame | None = None) -> DataFrame:
    """Status of each landing object: not_admitted, refused, superseded or ingested.

    Among complete archives with the same provider and delivery number the
    one with the latest modification time (then greatest path) is ingested;
    the others are superseded.  Archives already ingested in earlier runs
    (prior_ledger) compete too; when one of them loses, a `superseded` row
    for it is returned as well, with `prior` true.  That may be an older
    version of the same path.  One window pass sorts one row per archive;
    incomplete archives form windows of their own.
    """
    cols = ["path", "modification_time", "id_entidade", "delivery_patients", "delivery_exams"]
    cand = assess_archives(landing, lake_root, inspected).select(
        *cols, "admitted", "complete", F.lit(False).alias("prior"))
    if prior_ledger is not None:
        cand = cand.unionByName(prior_ledger.where(F.col("status") == "ingested").select(
            *cols, F.lit(True).alias("admitted"), F.lit(True).alias("complete"), F.lit(True).alias("prior")))
    complete = F.col("complete")
    w = Window.partitionBy(
        F.when(complete, F.col("id_entidade")).otherwise(F.col("path")),
        F.when(complete, delivery_number("delivery_patients")),
    ).orderBy(F.col("modification_time").desc(), F.col("path").desc())
    status = (F.when(~F.col("admitted"), "not_admitted").when(~complete, "refused")
              .when(F.row_number().over(w) == 1, "ingested").otherwise("superseded"))
    ranked = cand.select(
        "path", "modification_time", status.alias("status"),
        *[F.when(complete, F.col(c)).alias(c) for c in ("id_entidade", "delivery_patients", "delivery_exams")],
        "prior",
    )
    return ranked.where(~F.col("prior") | (F.col("status") == "superseded"))


def admitted_only(landing: DataFrame, lake_root: str) -> DataFrame:
    """Landing objects admitted by name: a filter on the path, so refused names are never read."""
    return landing.where(is_admitted(relative_name("path", lake_root)))


def classified_archive_lines(landing: DataFrame, status: DataFrame, lake_root: str,
                             lines: DataFrame | None = None) -> DataFrame:
    """Data lines of the chosen members of loadable archives, decoded and classified.

    `lines` (path, member, role, line_no, line) may be given when the
    admitted archives were already expanded.
    """
    if lines is None:
        lines = expand_chosen_lines(admitted_only(landing, lake_root))
    lines = lines.where(F.col("line_no") > 0)
    loadable = status.where(F.col("status").isin("ingested", "superseded")).select(
        *VERSION, load_id().alias("load"), "status", "id_entidade", "delivery_patients", "delivery_exams")
    joined = lines.join(loadable, "path")
    text = L.decode_utf8(F.col("line"))
    obj = F.when(F.col("role") == "patients", "pacientes").otherwise("exames")
    return joined.select(
        *VERSION, "load", "member", "line_no", F.col("line").alias("line_bytes"), text.alias("line"), obj.alias("object"),
        "status", "id_entidade",
        F.when(F.col("role") == "patients", F.col("delivery_patients")).otherwise(F.col("delivery_exams"))
        .alias("delivery"),
    ).withColumn("reason", L.malformed_reason(F.col("line"), F.col("object")))


def raw_rows(classified: DataFrame, load_date: dt.date | Column) -> tuple[DataFrame, DataFrame]:
    """Well-formed lines bound into raw patient and raw exam rows, with the load that each belongs to."""
    good = classified.where(F.col("reason").isNull()).withColumn("data_carga", F.lit(load_date))
    patients = L.bind_patients(good.where(F.col("object") == "pacientes")).select(*RAW_PATIENT_COLUMNS, "load")
    exams = L.bind_exams(good.where(F.col("object") == "exames")).select(*RAW_EXAM_COLUMNS, "load")
    return patients, exams


def quarantine_rows(classified: DataFrame) -> DataFrame:
    """Malformed lines with their bytes, reason, provider and delivery."""
    return classified.where(F.col("reason").isNotNull()).select(
        "path", "member", "line_no", F.col("line_bytes").alias("line"), "reason", "id_entidade", "delivery", "load")


def load_counts(classified: DataFrame) -> DataFrame:
    """Per load: stored, accepted and malformed lines.

    Malformed lines are bound like the others, so that each line is read once.
    """
    patients = curation.curate_patients(L.bind_patients(classified.where(F.col("object") == "pacientes")))
    exams = curation.curate_exams(L.bind_exams(classified.where(F.col("object") == "exames")))
    lines = patients.select("load", "object", "reason", "accepted").union(exams.select("load", "object", "reason", "accepted"))
    stored = F.col("reason").isNull()
    counted = {"malformed_rows": ~stored}
    for obj, rows, hot in (("pacientes", "patient_rows", "hot_patients"), ("exames", "exam_rows", "hot_exams")):
        counted |= {rows: stored & (F.col("object") == obj), hot: stored & (F.col("object") == obj) & F.col("accepted")}
    return lines.groupBy("load").agg(*[F.count(F.when(counted[c], 1)).alias(c) for c in COUNT_COLUMNS])


def _batch_key(identity: DataFrame, *cols: str) -> str:
    """An order-independent hash of a batch's input identity.

    The same input gives the same key, so rewriting the partitions of a
    replay leaves the raw zone and the ledger unchanged.
    """
    h = F.xxhash64(*[F.col(c) for c in cols])
    return identity.agg(F.concat(F.lit("b"), F.hex(F.xxhash64(F.bit_xor(h), F.count(F.lit(1)))))).first()[0]


def write_loads(rows: DataFrame, path: str, batch: str, small: bool = False) -> None:
    """Write the rows of a batch's loads, grouped by delivery; other batches' rows stay as they are.

    `small` suits tables with few rows for each load: patients and malformed lines.
    """
    write_partitioned(rows.withColumn("batch", F.lit(batch)).withColumn(GROUP, delivery_group()), path, LOAD_PARTITIONS, small)


def ingest_archives(landing: DataFrame, lake_dir: str, load_date: dt.date | Column = LOAD_DATE,
                    lake_root: str = LAKE_ROOT, epoch: int | None = None) -> DataFrame:
    """Ingest landing objects into lake_dir; returns the lake's ledger (latest row per object).

    Archives that the ledger has with the same modification time are skipped,
    so a replay changes nothing, whatever its load date.  The rest compete with
    those ingested earlier, so an older resend never replaces a newer delivery;
    an object written again under its old path competes with its own older
    version too.  The ledger, written last, decides which loads read_raw
    returns.

    `load_date` is one date or an expression over `modification_time`.  With
    `epoch` (a micro-batch id) the batch is named e<epoch>;
    otherwise the batch is keyed by a hash of its input, so a replay rewrites
    the same partition with the same rows.
    """
    spark = landing.sparkSession
    zones = zone_paths(lake_dir)
    prior = None
    if path_exists(spark, zones["ledger"]):
        prior = read_loads(spark, lake_dir).drop("batch")
        landing = landing.join(prior.select(*VERSION), VERSION, "left_anti")
    # One read of the admitted archives' bytes feeds both the status and the lines.
    records = archive_records(admitted_only(landing, lake_root)).persist(StorageLevel.MEMORY_AND_DISK)
    status = archive_status(landing, lake_root, prior, summaries_of(records)).persist(StorageLevel.MEMORY_AND_DISK)
    new_status = status.where(~F.col("prior"))
    classified = classified_archive_lines(landing, new_status, lake_root, lines_of(records))
    try:
        batch = _batch_key(new_status, *VERSION) if epoch is None else f"e{epoch:012d}"
        ingested = classified.where(F.col("status") == "ingested")
        patients, exams = raw_rows(ingested, load_date)
        write_loads(without_erased(patients, lake_dir), zones["raw_patients"], batch, small=True)
        write_loads(without_erased(exams, lake_dir), zones["raw_exams"], batch)
        write_loads(_without_erased_lines(quarantine_rows(ingested), lake_dir), zones["quarantine"], batch, small=True)
        loaded = F.col("status").isin("ingested", "superseded")
        ledger = new_status.withColumn("load", load_id()).join(load_counts(classified), "load", "left").select(
            "path", "status", "id_entidade", "delivery_patients", "delivery_exams",
            *[F.when(loaded, F.coalesce(F.col(c), F.lit(0))).cast("long").alias(c) for c in COUNT_COLUMNS],
            "modification_time", F.lit(load_date).alias("load_date"),
        )
        if prior is not None:
            demoted = status.where(F.col("prior")).select(*VERSION, "status").join(prior.drop("status"), VERSION)
            ledger = ledger.unionByName(demoted)
        ledger = ledger.withColumn("batch", F.lit(batch)).withColumn("epoch", F.lit(-1 if epoch is None else epoch).cast("long"))
        write_partitioned(ledger, zones["ledger"], partition_cols=("batch",))
    finally:
        status.unpersist()
        records.unpersist()
    return read_ledger(spark, lake_dir)


def _ledger_rows(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Every row that ingest wrote, with its batch."""
    path, schema = zone_paths(lake_dir)["ledger"], LEDGER_SCHEMA + ", epoch bigint, batch string"
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def read_loads(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Current ledger row per version of a landing object, with the batch that wrote it.

    A version's status only moves from ingested to superseded (a newer archive
    of the same delivery arrived), so superseded rows rank first, then the
    latest micro-batch, then the batch key.
    """
    rows = _ledger_rows(spark, lake_dir)
    fields = [c for c in rows.columns if c not in (*VERSION, "epoch", "batch")]
    rank = F.when(F.col("status") == "superseded", 2).when(F.col("status") == "ingested", 1).otherwise(0)
    best = rows.groupBy(*VERSION).agg(F.max(F.struct(rank.alias("rank"), "epoch", "batch", *fields)).alias("b"))
    return best.select(*VERSION, *[F.col(f"b.{c}").alias(c) for c in (*fields, "batch")])


def read_ledger(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Ledger row of the newest version of each landing object."""
    loads = read_loads(spark, lake_dir)
    fields = [c for c in loads.columns if c not in (*VERSION, "batch")]
    newest = loads.groupBy("path").agg(F.max(F.struct("modification_time", *fields)).alias("n"))
    return newest.select("path", *[F.col(f"n.{c}").alias(c) for c in (*fields, "modification_time")])


# Stages that follow ingest -------------------------------------------------

STAGE_SCHEMA = "rows bigint, stage string, batch string"


def pending_batches(spark: SparkSession, lake_dir: str, stage: str) -> DataFrame:
    """Ledger rows of the ingest batches that `stage` has not completed yet."""
    rows, path = _ledger_rows(spark, lake_dir), zone_paths(lake_dir)["stages"]
    if not path_exists(spark, path):
        return rows
    done = spark.read.schema(STAGE_SCHEMA).parquet(path).where(F.col("stage") == stage).select("batch")
    return rows.join(done, "batch", "left_anti")


def complete_batches(batches: DataFrame, lake_dir: str, stage: str) -> None:
    """Record that `stage` is complete for the ingest batches of these ledger rows."""
    done = batches.groupBy("batch").agg(F.count(F.lit(1)).alias("rows")).withColumn("stage", F.lit(stage))
    write_partitioned(done, zone_paths(lake_dir)["stages"], ("stage", "batch"))


# Patients who asked to be forgotten ------------------------------------------

PATIENT_KEY = ["id_entidade", "id_paciente"]


def erased_patients(spark: SparkSession, lake_dir: str) -> DataFrame | None:
    """(id_entidade, id_paciente) of all erasure requests, or None if there never was one."""
    path = zone_paths(lake_dir)["erased"]
    return spark.read.schema("id_entidade string, id_paciente string").parquet(path) if path_exists(spark, path) else None


def without_erased(rows: DataFrame, lake_dir: str) -> DataFrame:
    """Rows whose patient has not asked to be forgotten."""
    erased = erased_patients(rows.sparkSession, lake_dir)
    return rows if erased is None else rows.join(erased, PATIENT_KEY, "left_anti")


def ingest_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the landing table into a fresh lake and return its ledger."""
    ledger = ingest_archives(read_table(spark, folder, "deliveries"), work_dir(spark, "lake"))
    return ledger.select(*LEDGER_COLUMNS)


def with_patient(lines: DataFrame) -> DataFrame:
    """Quarantined lines with the id_paciente that their first field gives."""
    return lines.withColumn("id_paciente", F.get(L.fields_of(L.decode_utf8("line")), 0))


def _without_erased_lines(lines: DataFrame, lake_dir: str) -> DataFrame:
    return without_erased(with_patient(lines), lake_dir).drop("id_paciente")


# Loose member files -------------------------------------------------------

LOOSE_LEDGER_COLUMNS = ["path", "member", "status", "id_entidade", "delivery", "object", "data_rows",
                        "malformed_rows"]
LOOSE_LEDGER_SCHEMA = ("path string, member string, status string, id_entidade string, delivery string, "
                       "object string, data_rows bigint, malformed_rows bigint")


def ingest_loose(member_lines: DataFrame, lake_dir: str, load_date: dt.date = LOAD_DATE) -> DataFrame:
    """Load loose member files (path, line_no, line) into the raw zone; returns ledger rows."""
    zones = zone_paths(lake_dir)
    lines = with_member_fields(member_lines)
    data = lines.where((F.col("line_no") > 0) & F.col("id_entidade").isNotNull())
    classified = L.classify(data).withColumn("line_bytes", F.encode("line", "UTF-8")) \
        .withColumn("load", load_id(modification_time=None)) \
        .persist(StorageLevel.MEMORY_AND_DISK)
    try:
        files = lines.groupBy("path", "member", "id_entidade", "delivery", "object").agg(
            F.count(F.when(F.col("line_no") > 0, 1)).alias("data_lines"))
        batch = _batch_key(files, "path", "data_lines")
        patients, exams = raw_rows(classified, load_date)
        write_loads(without_erased(patients, lake_dir), zones["raw_patients"], batch, small=True)
        write_loads(without_erased(exams, lake_dir), zones["raw_exams"], batch)
        write_loads(_without_erased_lines(quarantine_rows(classified), lake_dir), zones["quarantine"], batch, small=True)
        counts = classified.groupBy("path").agg(F.count(F.when(F.col("reason").isNotNull(), 1)).alias("bad"))
        ingested = F.col("id_entidade").isNotNull()
        ledger = files.join(counts, "path", "left").select(
            "path", "member", F.when(ingested, "ingested").otherwise("refused").alias("status"),
            "id_entidade", "delivery", "object",
            F.when(ingested, F.col("data_lines") - F.coalesce("bad", F.lit(0))).cast("long").alias("data_rows"),
            F.when(ingested, F.coalesce("bad", F.lit(0))).cast("long").alias("malformed_rows"),
        )
        write_partitioned(ledger.withColumn("batch", F.lit(batch)), zones["loose_ledger"], partition_cols=("batch",))
    finally:
        classified.unpersist()
    return read_loose_ledger(member_lines.sparkSession, lake_dir)


def read_loose_ledger(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Current ledger row per loose file: the one that was written last."""
    return _loose_loads(spark, lake_dir).drop("batch")


def _loose_loads(spark: SparkSession, lake_dir: str) -> DataFrame:
    """The loose ledger's current rows with the batch that wrote each."""
    path = zone_paths(lake_dir)["loose_ledger"]
    if not path_exists(spark, path):
        return spark.createDataFrame([], LOOSE_LEDGER_SCHEMA + ", batch string")
    rows = spark.read.schema(LOOSE_LEDGER_SCHEMA + ", batch string").parquet(path) \
        .withColumn("written", F.col("_metadata.file_modification_time"))
    fields = LOOSE_LEDGER_COLUMNS[1:]
    last = rows.groupBy("path").agg(F.max(F.struct("written", "batch", *fields)).alias("last"))
    return last.select("path", *[F.col(f"last.{c}").alias(c) for c in (*fields, "batch")])


def ingest_loose_members(spark: SparkSession, folder: str) -> DataFrame:
    """Load the loose member lines into a fresh lake and return one ledger row per file."""
    return ingest_loose(read_table(spark, folder, "member_lines"), work_dir(spark, "lake"))


# Merging ingested deliveries into an existing raw zone ---------------------

def seed_raw_zone(raw_patients: DataFrame, raw_exams: DataFrame, lake_dir: str) -> None:
    """Store existing raw tables as the lake's raw zone."""
    zones = zone_paths(lake_dir)
    for rows, columns, name in ((raw_patients, RAW_PATIENT_COLUMNS, "raw_patients"), (raw_exams, RAW_EXAM_COLUMNS, "raw_exams")):
        rows = rows.withColumn("path", F.lit(None).cast("string")).withColumn("line_no", F.lit(None).cast("long"))
        write_loads(rows.select(*columns, F.lit(SEED).alias("load")), zones[name], SEED, small=name == "raw_patients")


def _current_loads(spark: SparkSession, lake_dir: str) -> tuple[DataFrame, DataFrame]:
    """What the ledgers hold as current: loads with their batches, and the deliveries with rows as (object, id_entidade, delivery)."""
    archives = read_loads(spark, lake_dir).where(F.col("status") == "ingested")
    parts = [archives.where(F.col(rows) > 0).select(F.lit(name).alias("object"), "id_entidade", F.col(label).alias("delivery"))
             for name, rows, label in (("pacientes", "patient_rows", "delivery_patients"),
                                       ("exames", "exam_rows", "delivery_exams"))]
    loose = _loose_loads(spark, lake_dir).where((F.col("status") == "ingested") & (F.col("data_rows") > 0))
    loads = archives.select(load_id().alias("load"), "batch").union(loose.select(load_id(modification_time=None), "batch"))
    return loads, parts[0].union(parts[1]).union(loose.select("object", "id_entidade", "delivery")).distinct()


def stored_schema(kind: str) -> T.StructType:
    """Raw rows of `kind` ('patients' or 'exams') as they are stored, partition columns included."""
    schema = schemas.RAW_PATIENTS if kind == "patients" else schemas.RAW_EXAMS
    place = [("path", T.StringType()), ("line_no", T.LongType()), ("load", T.StringType()), ("batch", T.StringType()), (GROUP, T.IntegerType())]
    return T.StructType([*schema.fields, *[T.StructField(*field) for field in place]])


def raw_loads(spark: SparkSession, lake_dir: str, kind: str) -> DataFrame:
    """Current raw rows of `kind` ('patients' or 'exams') with all stored columns, load and batch among them.

    Rows that were seeded without a source stay until a current load has rows
    of the same provider and delivery.
    """
    stored = stored_schema(kind)
    rows = read_zone(spark, zone_paths(lake_dir)[f"raw_{kind}"], stored).where(~F.col("line_no").eqNullSafe(EMPTIED))
    loads, loaded = _current_loads(spark, lake_dir)
    replaced = loaded.where(F.col("object") == ("pacientes" if kind == "patients" else "exames")).drop("object")
    seeded = rows.where(F.col("batch") == SEED).join(replaced, ["id_entidade", "delivery"], "left_anti")
    return rows.where(F.col("batch") != SEED).join(loads, LOAD_KEY, "left_semi").select(*stored.fieldNames()) \
        .unionByName(seeded.select(*stored.fieldNames()))


def read_raw(spark: SparkSession, lake_dir: str) -> tuple[DataFrame, DataFrame]:
    """(raw patients, raw exams) of a lake: the rows of current archives and loose files, and those seeded."""
    return (raw_loads(spark, lake_dir, "patients").select(*schemas.RAW_PATIENTS.fieldNames()),
            raw_loads(spark, lake_dir, "exams").select(*schemas.RAW_EXAMS.fieldNames()))


def upsert_raw_exams(spark: SparkSession, folder: str) -> DataFrame:
    """The raw exam zone after merging the landing table's deliveries into the existing raw tables."""
    lake = work_dir(spark, "lake")
    seed_raw_zone(read_table(spark, folder, "raw_patients"), read_table(spark, folder, "raw_exams"), lake)
    ingest_archives(read_table(spark, folder, "deliveries"), lake)
    return read_raw(spark, lake)[1]


# Quarantine summary ---------------------------------------------------------

def quarantine_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Malformed lines per provider, delivery, source and reason, over archives and loose files.

    Archive lines count for the archives ingest stores (not superseded
    ones); loose lines for files with a provider.  Providers use it to see
    what could not be parsed, next to what was parsed and rejected.
    """
    landing = read_table(spark, folder, "deliveries")
    # One pass over the admitted archives' bytes gives both their status and their lines; the
    # records stay cached for as long as the returned frame is used.
    records = archive_records(admitted_only(landing, LAKE_ROOT)).persist(StorageLevel.MEMORY_AND_DISK)
    status = archive_status(landing, LAKE_ROOT, None, summaries_of(records)).where(~F.col("prior"))
    archive = (classified_archive_lines(landing, status, LAKE_ROOT, lines_of(records))
               .where(F.col("status") == "ingested")
               .select("id_entidade", "delivery", F.lit("archive").alias("source"), "reason"))
    loose = L.classify(with_member_fields(read_table(spark, folder, "member_lines"))
                       .where((F.col("line_no") > 0) & F.col("id_entidade").isNotNull())).select(
        "id_entidade", "delivery", F.lit("loose").alias("source"), "reason")
    bad = archive.unionByName(loose).where(F.col("reason").isNotNull())
    return bad.groupBy("id_entidade", "delivery", "source", "reason").agg(F.count(F.lit(1)).alias("lines"))


def read_quarantine(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Quarantined lines of the archives and loose files that are current in the ledgers.

    Lines left from a superseded archive stay on disk but are not current, so
    this view leaves them out.
    """
    zones = zone_paths(lake_dir)
    if not path_exists(spark, zones["quarantine"]):
        return spark.createDataFrame([], QUARANTINE_SCHEMA)
    lines = spark.read.schema(QUARANTINE_SCHEMA + ", load string, batch string").parquet(zones["quarantine"]) \
        .where(F.col("line_no") != EMPTIED)
    current = read_loads(spark, lake_dir).where(F.col("status") == "ingested").select(load_id().alias("load"), "batch")
    loose = _loose_loads(spark, lake_dir).where((F.col("status") == "ingested") & (F.col("malformed_rows") > 0))
    return lines.join(current.union(loose.select(load_id(modification_time=None), "batch")), LOAD_KEY, "left_semi").select(*QUARANTINE_COLUMNS)
