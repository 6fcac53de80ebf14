"""Publishing patients and exams for research without telling who they are."""

from __future__ import annotations

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lablake.operators import curation
from lablake.operators.release import HIDING_ORDER, shown_attributes
from lablake.operators.reports import ATTRIBUTES, latest_patient_snapshot
from lablake.operators.service import EXAM_SIDE, PATIENT_KEY
from lablake.operators.skew import heavy_keys, salted_pairs, unmatched
from lablake.plans.reports import LATEST_PATIENT_SNAPSHOT_SQL
from lablake.plans.sql_common import CURATED_CTE
from lablake.session import work_dir
from lablake.sources.tables import read_table

LEAST_PEOPLE = 5


class Release(NamedTuple):
    """Released rows, and how many people are in them and were withheld."""

    rows: DataFrame
    released: int
    withheld: int


def research_release(raw_patients: DataFrame, raw_exams: DataFrame, k: int = LEAST_PEOPLE) -> Release:
    """Accepted patients with their accepted exams, where at least `k` people share every combination of attributes.

    A person is the current record of a patient id.  Those who stand out even
    with all details hidden are withheld.  patient_no is drawn at random for each
    release and stored before it is used, so that it is the same on all rows of
    a person, also when a task is repeated, and tells nothing about the id.  The
    stored table links numbers with ids: keep the session's shared folder private.
    Raises RuntimeError if a combination that is to be released has too few people.
    """
    spark = raw_patients.sparkSession
    people = curation.hot_patients(latest_patient_snapshot(raw_patients)).select(*PATIENT_KEY, F.struct(*ATTRIBUTES).alias("own"))
    groups = shown_attributes(people.select("own.*"), k)
    withheld = groups.where(F.col("size") < k).agg(F.coalesce(F.sum("people"), F.lit(0))).first()[0]

    path = work_dir(spark, "release-people")
    people.join(groups.where(F.col("size") >= k).select("own", "shown"), "own") \
        .select(*PATIENT_KEY, F.expr("uuid()").alias("patient_no"), "shown.*").write.parquet(path)
    people = spark.read.parquet(path)
    sizes = people.groupBy(*ATTRIBUTES).agg(F.count(F.lit(1)).alias("people"))
    least, released = sizes.agg(F.min("people"), F.coalesce(F.sum("people"), F.lit(0))).first()
    if least is not None and least < k:
        raise RuntimeError(f"a combination of attributes is shared by {least} people only")

    exams = curation.hot_exams(raw_exams).select(*PATIENT_KEY, *EXAM_SIDE)
    pairs = salted_pairs(exams, people, PATIENT_KEY, PATIENT_KEY, heavy_keys(exams, PATIENT_KEY))
    columns = ("patient_no", *ATTRIBUTES)
    rows = pairs.select(*[F.col(f"__small.{c}") for c in columns], *[F.col(f"__big.{c}") for c in EXAM_SIDE]) \
        .unionByName(unmatched(people, exams, PATIENT_KEY, PATIENT_KEY).select(*columns), allowMissingColumns=True)
    return Release(rows, released, withheld)


def publish_research_release(spark: SparkSession, folder: str) -> DataFrame:
    """The rows to release; how many people are in them and how many are withheld goes to the log."""
    release = research_release(read_table(spark, folder, "raw_patients"), read_table(spark, folder, "raw_exams"))
    logging.getLogger(__name__).info("%d people released, %d withheld", release.released, release.withheld)
    return release.rows


def _hiding_rounds() -> str:
    """One common table for each column to hide; each reads the one before."""
    names, rounds, before = ", ".join(ATTRIBUTES), [], "people"
    for column in HIDING_ORDER:
        rounds.append(f"""without_{column} AS (
  SELECT * REPLACE (CASE WHEN count(*) OVER (PARTITION BY {names}) < {LEAST_PEOPLE} THEN 'HIDDEN' ELSE {column} END AS {column})
  FROM {before})""")
        before = f"without_{column}"
    return ",\n".join(rounds)


# All columns but patient_no, which is random.
RELEASED_ROWS_SQL = CURATED_CTE + f""",
people AS (
  SELECT id_entidade, id_paciente, ic_sexo, aa_nascimento, cd_pais, cd_uf,
         CASE WHEN cd_municipio = 'MMMM' THEN 'HIDDEN' ELSE cd_municipio END AS cd_municipio,
         CASE WHEN cd_cepreduzido = 'CCCC' THEN 'HIDDEN' ELSE cd_cepreduzido END AS cd_cepreduzido
  FROM ({LATEST_PATIENT_SNAPSHOT_SQL})
  WHERE id_paciente <> '' AND aa_nascimento IS DISTINCT FROM '' AND cd_municipio <> '' AND cd_pais <> ''
),
{_hiding_rounds()},
released AS (
  SELECT * FROM without_cd_uf QUALIFY count(*) OVER (PARTITION BY {", ".join(ATTRIBUTES)}) >= {LEAST_PEOPLE}
)
SELECT {", ".join(f"r.{c}" for c in ATTRIBUTES)}, {", ".join(f"e.{c}" for c in EXAM_SIDE)}
FROM released r LEFT JOIN hot_exams e ON e.id_entidade = r.id_entidade AND e.id_paciente = r.id_paciente
"""
