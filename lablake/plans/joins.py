"""Keyed merges of the lake's tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from lablake.operators.keyed_merge import keyed_merge
from lablake.sources.tables import read_table

PATIENT_KEYS = ["id_entidade", "id_paciente"]


def _patients_with_exams(spark: SparkSession, folder: str, join_type: str) -> DataFrame:
    patients = read_table(spark, folder, "raw_patients")
    exams = read_table(spark, folder, "raw_exams")
    return keyed_merge(patients, exams, join_type, {"patients": PATIENT_KEYS, "exams": PATIENT_KEYS},
                       left_name="patients", right_name="exams")


def join_left(spark: SparkSession, folder: str) -> DataFrame:
    """Every raw patient with each of its raw exams; exam values win collisions."""
    return _patients_with_exams(spark, folder, "left")


def join_right(spark: SparkSession, folder: str) -> DataFrame:
    """Every raw exam with each of its patients; patient values win collisions."""
    return _patients_with_exams(spark, folder, "right")


def join_inner(spark: SparkSession, folder: str) -> DataFrame:
    """Matching patient and exam pairs; exam values win collisions."""
    return _patients_with_exams(spark, folder, "inner")


def join_outer(spark: SparkSession, folder: str) -> DataFrame:
    """Matching pairs plus unmatched patients and exams; exam values win collisions."""
    return _patients_with_exams(spark, folder, "outer")


def _landing_listing(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "deliveries").select("path", "modification_time", "length")


def join_renamed_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Notifications matched to landing objects by byte size (size = length)."""
    arrivals = read_table(spark, folder, "arrivals")
    return keyed_merge(arrivals, _landing_listing(spark, folder), "inner",
                       {"arrivals": ["size"], "deliveries": ["length"]},
                       left_name="arrivals", right_name="deliveries")


def join_empty_keys_cross(spark: SparkSession, folder: str) -> DataFrame:
    """A merge with two empty key lists: every notification with every landing object."""
    arrivals = read_table(spark, folder, "arrivals")
    return keyed_merge(arrivals, _landing_listing(spark, folder), "inner",
                       {"arrivals": [], "deliveries": []}, left_name="arrivals", right_name="deliveries")


# Invalid calls and the error each must raise.
ARGUMENT_CASES = [
    ("keys_not_a_dict", "inner", ["id_entidade"], "TypeError"),
    ("keys_empty", "inner", {}, "ValueError"),
    ("side_missing", "inner", {"patients": PATIENT_KEYS}, "ValueError"),
    ("side_misnamed", "inner", {"patients": PATIENT_KEYS, "exam": PATIENT_KEYS}, "ValueError"),
    ("extra_side", "inner", {"patients": PATIENT_KEYS, "exams": PATIENT_KEYS, "x": []}, "ValueError"),
    ("unequal_key_lists", "inner", {"patients": PATIENT_KEYS, "exams": ["id_paciente"]}, "ValueError"),
    ("unknown_join_type", "cross", {"patients": PATIENT_KEYS, "exams": PATIENT_KEYS}, "ValueError"),
    ("valid_call", "left", {"patients": PATIENT_KEYS, "exams": PATIENT_KEYS}, None),
]


def join_argument_checks(spark: SparkSession, folder: str) -> DataFrame:
    """Each merge-call case with the error it raised; the valid call also counts its rows."""
    patients = read_table(spark, folder, "raw_patients")
    exams = read_table(spark, folder, "raw_exams")
    rows = []
    for case, join_type, keys, expected in ARGUMENT_CASES:
        raised, message, n = None, None, None
        try:
            merged = keyed_merge(patients, exams, join_type, keys, left_name="patients", right_name="exams")
            n = merged.count()
        except (TypeError, ValueError) as exc:
            raised, message = type(exc).__name__, str(exc)
        rows.append((case, join_type, expected, raised, raised == expected, message, n))
    schema = T.StructType([
        T.StructField("case", T.StringType()), T.StructField("join_type", T.StringType()),
        T.StructField("expected_error", T.StringType()), T.StructField("raised_error", T.StringType()),
        T.StructField("as_expected", T.BooleanType()), T.StructField("message", T.StringType()),
        T.StructField("merged_rows", T.LongType()),
    ])
    return spark.createDataFrame(rows, schema)


# Reference SQL (DuckDB) for the patient/exam merges.  Collisions (data_carga,
# delivery, and the keys) take the winning side's value when it has a row.
def _merge_sql(how: str, right_wins: bool) -> str:
    win, lose = ("e", "p") if right_wins else ("p", "e")

    def pick(c):
        return f"CASE WHEN {win}.__m IS NOT NULL THEN {win}.{c} ELSE {lose}.{c} END AS {c}"
    return f"""
SELECT {pick('id_paciente')}, p.ic_sexo, p.aa_nascimento, p.cd_pais, p.cd_uf, p.cd_municipio, p.cd_cepreduzido,
       {pick('data_carga')}, {pick('id_entidade')}, {pick('delivery')},
       e.dt_coleta, e.de_origem, e.de_exame, e.de_analito, e.de_resultado, e.cd_unidade, e.de_valor_referencia
FROM (SELECT *, true AS __m FROM raw_patients) p
{how} JOIN (SELECT *, true AS __m FROM raw_exams) e
  ON p.id_entidade IS NOT DISTINCT FROM e.id_entidade AND p.id_paciente IS NOT DISTINCT FROM e.id_paciente"""


JOIN_LEFT_SQL = _merge_sql("LEFT", True)
JOIN_RIGHT_SQL = _merge_sql("RIGHT", False)
JOIN_INNER_SQL = _merge_sql("INNER", True)
JOIN_OUTER_SQL = _merge_sql("FULL", True)

_LANDING_PAIR_COLS = ("a.event_id, a.bucket, a.name, a.generation, a.metageneration, a.size, a.content_type, "
                      "a.time_created, a.updated, a.published, a.self_link, d.path, d.modification_time, d.length")
JOIN_RENAMED_KEYS_SQL = f"SELECT {_LANDING_PAIR_COLS} FROM arrivals a JOIN deliveries d ON a.size IS NOT DISTINCT FROM d.length"
JOIN_EMPTY_KEYS_CROSS_SQL = f"SELECT {_LANDING_PAIR_COLS} FROM arrivals a CROSS JOIN deliveries d"
