"""Landing archives, notifications and member lines: admission, manifest, names, parsing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lablake.functions import is_admitted, relative_name
from lablake.operators import lines as L
from lablake.operators import notifications
from lablake.plans.params import LAKE_ROOT, LOAD_DATE
from lablake.sources import archives
from lablake.sources.landing import admission, assess_archives, member_names
from lablake.sources.loose import with_member_fields
from lablake.sources.tables import read_table


def admit_landing_files(spark: SparkSession, folder: str) -> DataFrame:
    """Each landing object with its name below the lake root and whether it is admitted."""
    return admission(read_table(spark, folder, "deliveries"), LAKE_ROOT)


ADMIT_LANDING_FILES_SQL = """
SELECT path, rel_name,
  starts_with(lower(rel_name), '/input/') AND contains(lower(rel_name), '.zip')
  AND regexp_matches(lower(rel_name),
    'janeiro|fevereiro|marco|abril|maio|junho|julho|agosto|setembro|outubro|novembro|dezembro')
FROM (SELECT path, CASE WHEN starts_with(path, 'file:/lake') THEN substr(path, 11) ELSE path END AS rel_name
      FROM deliveries)
"""


def zip_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Members of every readable landing archive with role and choice."""
    return archives.manifest(read_table(spark, folder, "deliveries"))


def member_name_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Provider, delivery label and object of archive members and loose member files."""
    return member_names(archives.manifest(read_table(spark, folder, "deliveries")),
                        read_table(spark, folder, "member_lines"))


def delivery_completeness(spark: SparkSession, folder: str) -> DataFrame:
    """Each admitted archive's checks and the first reason it is refused."""
    a = assess_archives(read_table(spark, folder, "deliveries"), LAKE_ROOT)
    return a.where("admitted").select("path", "readable", "has_patients", "has_exams", "has_entity",
                                      "complete", "reason")


def zip_expand_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Byte lines of the chosen members of admitted archives."""
    landing = read_table(spark, folder, "deliveries")
    # A filter on the path, not a join: archive bytes never enter a shuffle.
    admitted = landing.where(is_admitted(relative_name("path", LAKE_ROOT)))
    return archives.expand_chosen_lines(admitted).select("path", "member", "line_no", "line")


def _loose_data_lines(spark: SparkSession, folder: str) -> DataFrame:
    lines = with_member_fields(read_table(spark, folder, "member_lines"))
    return lines.where((F.col("line_no") > 0) & F.col("object").isin("pacientes", "exames"))


def malformed_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Data lines of loose member files that cannot be parsed, with the reason."""
    classified = L.classify(_loose_data_lines(spark, folder))
    return classified.where(F.col("reason").isNotNull()).select("path", "line_no", "line", "reason")


def _well_formed(spark, folder, obj):
    classified = L.classify(_loose_data_lines(spark, folder).where(F.col("object") == obj))
    return classified.where(F.col("reason").isNull() & F.col("id_entidade").isNotNull())


def parse_patient_lines(spark: SparkSession, folder: str, load_date=LOAD_DATE) -> DataFrame:
    """Well-formed patient lines of loose files bound into raw patient rows."""
    bound = L.bind_patients(_well_formed(spark, folder, "pacientes")).withColumn("data_carga", F.lit(load_date))
    return bound.select("path", "line_no", "id_paciente", "ic_sexo", "aa_nascimento", "cd_pais", "cd_uf",
                        "cd_municipio", "cd_cepreduzido", "data_carga", "id_entidade", "delivery")


def parse_exam_lines(spark: SparkSession, folder: str, load_date=LOAD_DATE) -> DataFrame:
    """Well-formed exam lines of loose files bound into raw exam rows with a collection date."""
    bound = L.bind_exams(_well_formed(spark, folder, "exames")).withColumn("data_carga", F.lit(load_date))
    return bound.select("path", "line_no", "id_paciente", "dt_coleta", "de_origem", "de_exame", "de_analito",
                        "de_resultado", "cd_unidade", "de_valor_referencia", "data_carga", "id_entidade", "delivery")


def parse_collection_date(spark: SparkSession, folder: str) -> DataFrame:
    """The collection date text of each exam line, its date and whether it is valid."""
    exam_lines = _loose_data_lines(spark, folder).where(F.col("object") == "exames")
    return L.collection_dates(exam_lines).select("path", "line_no", "dt_text", "dt_coleta", "valid")


# Reference SQL (DuckDB) for the loose-file queries.
_LOOSE_CTE = """
WITH f AS (
  SELECT path, line_no, line, regexp_extract(path, '[^/]*$') AS b FROM member_lines
),
n AS (
  SELECT *, CASE WHEN contains(b, '_') THEN lower(regexp_extract(b, '^[^_]*_([^_.]*)', 1)) END AS object FROM f
),
m AS (
  SELECT *, CASE WHEN object IN ('pacientes', 'exames') THEN split_part(b, '_', 1) END AS id_entidade,
            CASE WHEN object IN ('pacientes', 'exames') THEN regexp_extract(b, '^[^_]*_([^.]*)', 1) END AS delivery,
            string_split(line, '|') AS fl
  FROM n WHERE line_no > 0
),
c AS (
  SELECT *,
    CASE WHEN object NOT IN ('pacientes', 'exames') OR object IS NULL THEN NULL
         WHEN contains(line, '�') THEN 'bad_encoding'
         WHEN len(fl) < CASE WHEN object = 'pacientes' THEN 7 ELSE 8 END THEN 'short'
         WHEN object = 'exames' AND fl[2] <> ''
              AND NOT (regexp_full_match(fl[2], '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
                       AND try_strptime(fl[2], '%d/%m/%Y') IS NOT NULL) THEN 'bad_date'
    END AS reason
  FROM m
)"""

MALFORMED_LINES_SQL = _LOOSE_CTE + """
SELECT path, line_no, line, reason FROM c WHERE reason IS NOT NULL"""


def _parse_sql(load_date) -> tuple[str, str]:
    lit = f"DATE '{load_date.isoformat()}'"
    patients = _LOOSE_CTE + f"""
SELECT path, line_no, fl[1], fl[2], fl[3], fl[7], fl[4], fl[5], fl[6], {lit}, id_entidade, delivery
FROM c WHERE object = 'pacientes' AND reason IS NULL AND id_entidade IS NOT NULL"""
    exams = _LOOSE_CTE + f"""
SELECT path, line_no, fl[1], CASE WHEN fl[2] = '' THEN NULL ELSE try_strptime(fl[2], '%d/%m/%Y')::DATE END,
       fl[3], fl[4], fl[5], fl[6], fl[7], fl[8], {lit}, id_entidade, delivery
FROM c WHERE object = 'exames' AND reason IS NULL AND id_entidade IS NOT NULL"""
    return patients, exams


PARSE_PATIENT_LINES_SQL, PARSE_EXAM_LINES_SQL = _parse_sql(LOAD_DATE)

PARSE_COLLECTION_DATE_SQL = _LOOSE_CTE + """
SELECT path, line_no, fl[2],
       CASE WHEN regexp_full_match(fl[2], '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(fl[2], '%d/%m/%Y')::DATE END,
       fl[2] = '' OR (regexp_full_match(fl[2], '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
                      AND try_strptime(fl[2], '%d/%m/%Y') IS NOT NULL)
FROM c WHERE object = 'exames' AND len(fl) >= 2"""

INGEST_LOOSE_MEMBERS_SQL = _LOOSE_CTE.replace("FROM n WHERE line_no > 0", "FROM n") + """
SELECT path, b, CASE WHEN id_entidade IS NULL THEN 'refused' ELSE 'ingested' END, id_entidade, delivery, object,
       CASE WHEN id_entidade IS NOT NULL
            THEN count(*) FILTER (WHERE line_no > 0 AND reason IS NULL) END::BIGINT,
       CASE WHEN id_entidade IS NOT NULL
            THEN count(*) FILTER (WHERE line_no > 0 AND reason IS NOT NULL) END::BIGINT
FROM c GROUP BY path, b, id_entidade, delivery, object"""


def reconcile_landing_events(spark: SparkSession, folder: str) -> DataFrame:
    """Landing objects against their notifications: unannounced objects, orphan events, size mismatches."""
    return notifications.reconcile_landing_events(
        read_table(spark, folder, "deliveries").select("path", "length"), read_table(spark, folder, "arrivals"),
        LAKE_ROOT)


RECONCILE_LANDING_EVENTS_SQL = """
WITH o AS (SELECT DISTINCT CASE WHEN starts_with(path, 'file:/lake') THEN substr(path, 11) ELSE path END AS rel_name,
                  length FROM deliveries),
e AS (SELECT name AS rel_name, count(*) AS events, count(DISTINCT generation) AS generations,
             arg_max(size, (generation, metageneration)) AS last_size FROM arrivals GROUP BY 1)
SELECT coalesce(o.rel_name, e.rel_name), o.rel_name IS NOT NULL, coalesce(events, 0)::BIGINT,
       coalesce(generations, 0)::BIGINT, e.last_size = o.length
FROM o FULL JOIN e ON o.rel_name = e.rel_name
"""


def notification_latency(spark: SparkSession, folder: str) -> DataFrame:
    """Per UTC day of object creation: events, objects, repeats and the longest notification delay."""
    return notifications.notification_latency(read_table(spark, folder, "arrivals"))


NOTIFICATION_LATENCY_SQL = """
SELECT (time_created AT TIME ZONE 'UTC')::DATE AS day, count(*)::BIGINT,
       count(DISTINCT (bucket, name, generation))::BIGINT,
       (count(*) - count(DISTINCT (event_id, bucket, name, generation, metageneration, size, content_type,
                                   time_created, updated, published, self_link)))::BIGINT,
       max(floor((epoch_us(published) - epoch_us(time_created)) / 1000000.0))::BIGINT
FROM arrivals GROUP BY 1
"""
