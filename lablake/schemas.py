"""Declared schemas of the zones.  Columns bind by name and are cast on write."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

S = T.StringType()
D = T.DateType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# Positional fields of an input line, in file order.
PATIENT_LINE_FIELDS = (
    "id_paciente", "ic_sexo", "aa_nascimento", "cd_uf", "cd_municipio", "cd_cepreduzido", "cd_pais",
)
EXAM_LINE_FIELDS = (
    "id_paciente", "dt_coleta", "de_origem", "de_exame", "de_analito", "de_resultado",
    "cd_unidade", "de_valor_referencia",
)

RAW_PATIENTS = _struct(
    ("id_paciente", S), ("ic_sexo", S), ("aa_nascimento", S), ("cd_pais", S), ("cd_uf", S),
    ("cd_municipio", S), ("cd_cepreduzido", S), ("data_carga", D), ("id_entidade", S), ("delivery", S),
)

RAW_EXAMS = _struct(
    ("id_paciente", S), ("dt_coleta", D), ("de_origem", S), ("de_exame", S), ("de_analito", S),
    ("de_resultado", S), ("cd_unidade", S), ("de_valor_referencia", S), ("data_carga", D),
    ("id_entidade", S), ("delivery", S),
)

PATIENT_ATTRIBUTES = ("ic_sexo", "aa_nascimento", "cd_pais", "cd_uf", "cd_municipio", "cd_cepreduzido")
EXAM_VALUES = (
    "id_paciente", "dt_coleta", "de_origem", "de_exame", "de_analito", "de_resultado",
    "cd_unidade", "de_valor_referencia",
)

SERVICE = _struct(
    ("id_paciente", S), ("ic_sexo", S), ("cd_pais", S), ("cd_uf", S), ("cd_municipio", S),
    ("cd_cepreduzido", S), ("vl_idade", S), ("id_entidade", S), ("dt_coleta", S), ("de_origem", S),
    ("de_exame", S), ("de_analito", S), ("de_resultado", S), ("cd_unidade", S),
    ("de_valor_referencia", S),
)

SERVICE_WITH_OUTPUT = T.StructType([T.StructField("output", S, True)] + list(SERVICE.fields))

LANDING_OBJECT = T.StructType([
    T.StructField("path", S, True),
    T.StructField("modification_time", T.TimestampType(), True),
    T.StructField("length", T.LongType(), True),
    T.StructField("content", T.BinaryType(), True),
])

ARRIVAL_EVENT = T.StructType([
    T.StructField("event_id", S, True), T.StructField("bucket", S, True), T.StructField("name", S, True),
    T.StructField("generation", T.LongType(), True), T.StructField("metageneration", T.LongType(), True),
    T.StructField("size", T.LongType(), True), T.StructField("content_type", S, True),
    T.StructField("time_created", T.TimestampType(), True), T.StructField("updated", T.TimestampType(), True),
    T.StructField("published", T.TimestampType(), True), T.StructField("self_link", S, True),
])

MEMBER_LINE = _struct(("path", S), ("line_no", T.LongType()), ("line", S))


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the schema's columns by name, in its order, cast to its types."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
