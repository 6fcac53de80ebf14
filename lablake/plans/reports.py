"""Reports over the lake: delivery quality, rejections, volumes, lags and results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lablake.operators import curation, reports
from lablake.plans.params import AS_OF_YEAR
from lablake.plans.sql_common import CURATED_CTE, norm
from lablake.sources.tables import read_table


def _raw(spark, folder):
    return read_table(spark, folder, "raw_patients"), read_table(spark, folder, "raw_exams")


def _hot(spark, folder):
    p, e = _raw(spark, folder)
    return curation.hot_patients(p), curation.hot_exams(e)


def quality_report_by_delivery(spark: SparkSession, folder: str) -> DataFrame:
    """Raw and accepted row counts of patients and exams per provider and delivery number."""
    p, e = _raw(spark, folder)
    return reports.quality_report_by_delivery(curation.curate_patients(p), curation.curate_exams(e))


QUALITY_REPORT_BY_DELIVERY_SQL = CURATED_CTE + """
SELECT id_entidade, delivery_no, sum(p)::BIGINT, sum(ph)::BIGINT, sum(e)::BIGINT, sum(eh)::BIGINT,
       min(data_carga), max(data_carga)
FROM (
  SELECT id_entidade, regexp_extract(delivery, '[^_]*$') AS delivery_no, 1 AS p,
         CASE WHEN len(reject_reasons) = 0 THEN 1 ELSE 0 END AS ph, 0 AS e, 0 AS eh, data_carga
  FROM curated_patients
  UNION ALL
  SELECT id_entidade, regexp_extract(delivery, '[^_]*$'), 0, 0, 1,
         CASE WHEN len(reject_reasons) = 0 THEN 1 ELSE 0 END, data_carga
  FROM curated_exams
) GROUP BY 1, 2
"""


def reject_reason_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected rows per provider, source table and reason."""
    p, e = _raw(spark, folder)
    return reports.reject_reason_counts(curation.curate_patients(p), curation.curate_exams(e))


REJECT_REASON_COUNTS_SQL = CURATED_CTE + """
SELECT id_entidade, source, reason, count(*)::BIGINT
FROM (SELECT id_entidade, 'patients' AS source, unnest(reject_reasons) AS reason FROM curated_patients
      UNION ALL
      SELECT id_entidade, 'exams', unnest(reject_reasons) FROM curated_exams)
GROUP BY 1, 2, 3
"""


def exams_per_patient(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted exams per provider and patient."""
    return reports.exams_per_patient(*_hot(spark, folder))


EXAMS_PER_PATIENT_SQL = CURATED_CTE + """
SELECT e.id_entidade, e.id_paciente, count(*)::BIGINT, count(DISTINCT e.de_exame)::BIGINT,
       min(e.dt_coleta), max(e.dt_coleta),
       bool_or(hp.id_paciente IS NOT NULL) AS has_patient
FROM hot_exams e
LEFT JOIN (SELECT DISTINCT id_entidade, id_paciente FROM hot_patients) hp
  ON e.id_entidade = hp.id_entidade AND e.id_paciente = hp.id_paciente
GROUP BY 1, 2
"""


def positivity_by_state_week(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly PCR positivity per state over the service pairs."""
    return reports.positivity_by_state_week(*_hot(spark, folder))


POSITIVITY_BY_STATE_WEEK_SQL = CURATED_CTE + """,
t AS (
  SELECT p.cd_uf, date_trunc('week', e.dt_coleta)::DATE AS week_start,
         CASE WHEN starts_with(e.de_resultado, 'detectado') THEN 1
              WHEN starts_with(e.de_resultado, 'não detectado') OR starts_with(e.de_resultado, 'nao detectado')
              THEN 0 END AS pos
  FROM hot_patients p JOIN hot_exams e ON p.id_entidade = e.id_entidade AND p.id_paciente = e.id_paciente
  WHERE e.dt_coleta IS NOT NULL AND contains(lower(e.de_exame), 'pcr')
)
SELECT cd_uf, week_start, count(*)::BIGINT AS tested, sum(pos)::BIGINT AS positive, sum(pos) / count(*)
FROM t WHERE pos IS NOT NULL GROUP BY 1, 2
"""


def duplicate_exam_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Raw exam records sent more than once, with copies and deliveries."""
    return reports.duplicate_exam_rows(read_table(spark, folder, "raw_exams"))


DUPLICATE_EXAM_ROWS_SQL = """
SELECT id_entidade, id_paciente, dt_coleta, de_origem, de_exame, de_analito, de_resultado, cd_unidade,
       de_valor_referencia, count(*)::BIGINT, count(DISTINCT delivery)::BIGINT
FROM raw_exams GROUP BY ALL HAVING count(*) >= 2
"""


def late_exam_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    """Late and future-dated accepted exams per delivery."""
    return reports.late_exam_arrivals(curation.hot_exams(read_table(spark, folder, "raw_exams")))


LATE_EXAM_ARRIVALS_SQL = CURATED_CTE + """
SELECT id_entidade, delivery, count(*)::BIGINT,
       count(*) FILTER (WHERE data_carga - dt_coleta > 30)::BIGINT,
       count(*) FILTER (WHERE data_carga - dt_coleta < 0)::BIGINT,
       max(data_carga - dt_coleta)::INTEGER
FROM hot_exams WHERE dt_coleta IS NOT NULL GROUP BY 1, 2
"""


def load_lag_by_provider(spark: SparkSession, folder: str) -> DataFrame:
    """Distribution of collection-to-load lags per provider."""
    return reports.load_lag_by_provider(curation.hot_exams(read_table(spark, folder, "raw_exams")))


LOAD_LAG_BY_PROVIDER_SQL = CURATED_CTE + """,
l AS (SELECT id_entidade, (data_carga - dt_coleta)::INTEGER AS lag,
             row_number() OVER (PARTITION BY id_entidade ORDER BY data_carga - dt_coleta) AS rn,
             count(*) OVER (PARTITION BY id_entidade) AS n
      FROM hot_exams WHERE dt_coleta IS NOT NULL)
SELECT id_entidade, max(n)::BIGINT, min(lag),
       min(lag) FILTER (WHERE rn = ceil(0.5 * n)), min(lag) FILTER (WHERE rn = ceil(0.9 * n)), max(lag)
FROM l GROUP BY 1
"""


def patient_attribute_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Patients whose raw records disagree, with the changed attributes."""
    return reports.patient_attribute_conflicts(read_table(spark, folder, "raw_patients"))


def _changed_sql(cols):
    parts = ", ".join(
        f"CASE WHEN count(DISTINCT {c}) + max(CASE WHEN {c} IS NULL THEN 1 ELSE 0 END) > 1 THEN '{c}' END"
        for c in cols)
    return f"list_filter([{parts}], lambda x: x IS NOT NULL)"


PATIENT_ATTRIBUTE_CONFLICTS_SQL = f"""
SELECT id_entidade, id_paciente,
       count(DISTINCT (ic_sexo, aa_nascimento, cd_pais, cd_uf, cd_municipio, cd_cepreduzido))::BIGINT AS versions,
       count(DISTINCT delivery)::BIGINT,
       {_changed_sql(reports.ATTRIBUTES)}
FROM raw_patients GROUP BY 1, 2
HAVING count(DISTINCT (ic_sexo, aa_nascimento, cd_pais, cd_uf, cd_municipio, cd_cepreduzido)) >= 2
"""


def orphan_exams(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted exams without an accepted patient, per provider."""
    return reports.orphan_exams(*_hot(spark, folder))


ORPHAN_EXAMS_SQL = CURATED_CTE + """
SELECT e.id_entidade, count(*)::BIGINT, count(DISTINCT e.id_paciente)::BIGINT
FROM hot_exams e
WHERE NOT EXISTS (SELECT 1 FROM hot_patients p WHERE p.id_entidade = e.id_entidade AND p.id_paciente = e.id_paciente)
GROUP BY 1
"""


def patients_without_exams(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted patients without any accepted exam."""
    return reports.patients_without_exams(*_hot(spark, folder))


PATIENTS_WITHOUT_EXAMS_SQL = CURATED_CTE + """
SELECT p.id_entidade, p.id_paciente, count(*)::BIGINT
FROM hot_patients p
WHERE NOT EXISTS (SELECT 1 FROM hot_exams e WHERE p.id_entidade = e.id_entidade AND p.id_paciente = e.id_paciente)
GROUP BY 1, 2
"""


def latest_patient_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Current record of each patient from its most recent delivery."""
    return reports.latest_patient_snapshot(read_table(spark, folder, "raw_patients"))


LATEST_PATIENT_SNAPSHOT_SQL = """
SELECT id_entidade, id_paciente, ic_sexo, aa_nascimento, cd_pais, cd_uf, cd_municipio, cd_cepreduzido,
       data_carga, delivery, versions
FROM (
  SELECT *, count(*) OVER (PARTITION BY id_entidade, id_paciente)::BIGINT AS versions,
         row_number() OVER (PARTITION BY id_entidade, id_paciente ORDER BY data_carga DESC,
           TRY_CAST(regexp_extract(delivery, '[^_]*$') AS BIGINT) DESC NULLS LAST,
           ic_sexo DESC NULLS LAST, aa_nascimento DESC NULLS LAST, cd_pais DESC NULLS LAST, cd_uf DESC NULLS LAST,
           cd_municipio DESC NULLS LAST, cd_cepreduzido DESC NULLS LAST, delivery DESC NULLS LAST) AS rn
  FROM raw_patients
) WHERE rn = 1
"""


def analyte_numeric_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Numeric result profile per exam, analyte and unit."""
    return reports.analyte_numeric_profile(curation.hot_exams(read_table(spark, folder, "raw_exams")))


NUMERIC_VALUE_SQL = ("CASE WHEN regexp_full_match(de_resultado, '[0-9]+([.,][0-9]+)?') "
                     "THEN CAST(replace(de_resultado, ',', '.') AS DOUBLE) END")

ANALYTE_NUMERIC_PROFILE_SQL = CURATED_CTE + f"""
SELECT de_exame, de_analito, cd_unidade, count(*)::BIGINT, count(v)::BIGINT, min(v), max(v), avg(v)
FROM (SELECT *, {NUMERIC_VALUE_SQL} AS v FROM hot_exams) GROUP BY 1, 2, 3
"""


def out_of_range_results(spark: SparkSession, folder: str) -> DataFrame:
    """Numeric results checked against simple reference ranges."""
    return reports.out_of_range_results(curation.hot_exams(read_table(spark, folder, "raw_exams")))


_RANGE = r"([0-9]+(?:[.,][0-9]+)?) a ([0-9]+(?:[.,][0-9]+)?)"
OUT_OF_RANGE_RESULTS_SQL = CURATED_CTE + f""",
c AS (
  SELECT id_entidade, de_exame, de_analito, {NUMERIC_VALUE_SQL} AS v, {norm('de_valor_referencia')} AS r
  FROM hot_exams
),
d AS (
  SELECT *, CAST(replace(regexp_extract(r, '^{_RANGE}$', 1), ',', '.') AS DOUBLE) AS lo,
            CAST(replace(regexp_extract(r, '^{_RANGE}$', 2), ',', '.') AS DOUBLE) AS hi
  FROM c WHERE v IS NOT NULL AND regexp_full_match(r, '{_RANGE}')
)
SELECT id_entidade, de_exame, de_analito, count(*)::BIGINT,
       count(*) FILTER (WHERE v < lo)::BIGINT, count(*) FILTER (WHERE v > hi)::BIGINT
FROM d GROUP BY 1, 2, 3
"""


def daily_exam_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted exams and distinct patients per provider and collection day."""
    return reports.daily_exam_volume(curation.hot_exams(read_table(spark, folder, "raw_exams")))


DAILY_EXAM_VOLUME_SQL = CURATED_CTE + """
SELECT id_entidade, dt_coleta, count(*)::BIGINT, count(DISTINCT id_paciente)::BIGINT FROM hot_exams GROUP BY 1, 2
"""


def latest_result_per_analyte(spark: SparkSession, folder: str) -> DataFrame:
    """Each patient's latest accepted result per exam and analyte."""
    return reports.latest_result_per_analyte(curation.hot_exams(read_table(spark, folder, "raw_exams")))


LATEST_RESULT_PER_ANALYTE_SQL = CURATED_CTE + """
SELECT id_entidade, id_paciente, de_exame, de_analito, dt_coleta, de_resultado, cd_unidade, de_valor_referencia,
       de_origem, data_carga, results
FROM (
  SELECT *, count(*) OVER w::BIGINT AS results,
         row_number() OVER (PARTITION BY id_entidade, id_paciente, de_exame, de_analito
           ORDER BY dt_coleta DESC, data_carga DESC NULLS LAST, de_resultado DESC NULLS LAST,
                    cd_unidade DESC NULLS LAST, de_valor_referencia DESC NULLS LAST, de_origem DESC NULLS LAST) AS rn
  FROM hot_exams WHERE dt_coleta IS NOT NULL
  WINDOW w AS (PARTITION BY id_entidade, id_paciente, de_exame, de_analito)
) WHERE rn = 1
"""


def age_profile_by_state(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct accepted patients per state, sex and age band."""
    return reports.age_profile_by_state(curation.hot_patients(read_table(spark, folder, "raw_patients")), AS_OF_YEAR)


AGE_PROFILE_BY_STATE_SQL = CURATED_CTE + f""",
a AS (
  SELECT cd_uf, ic_sexo, id_entidade, id_paciente,
         CASE WHEN regexp_full_match(aa_nascimento, '[0-9]+') AND TRY_CAST(aa_nascimento AS INTEGER) IS NOT NULL
              AND {AS_OF_YEAR} - TRY_CAST(aa_nascimento AS INTEGER) BETWEEN 0 AND 120
              THEN (floor(({AS_OF_YEAR} - TRY_CAST(aa_nascimento AS INTEGER)) / 10) * 10)::INTEGER END AS age_band
  FROM hot_patients
)
SELECT cd_uf, ic_sexo, age_band, count(DISTINCT (id_entidade, id_paciente))::BIGINT FROM a GROUP BY 1, 2, 3
"""


def pcr_episodes(spark: SparkSession, folder: str) -> DataFrame:
    """Episodes of positive PCR results per patient."""
    return reports.pcr_episodes(curation.hot_exams(read_table(spark, folder, "raw_exams")))


PCR_EPISODES_SQL = CURATED_CTE + """,
pos AS (
  SELECT id_entidade, id_paciente, dt_coleta, count(*) AS n FROM hot_exams
  WHERE dt_coleta IS NOT NULL AND contains(lower(de_exame), 'pcr') AND starts_with(de_resultado, 'detectado')
  GROUP BY 1, 2, 3
),
g AS (
  SELECT *, CASE WHEN lag(dt_coleta) OVER w IS NULL OR dt_coleta - lag(dt_coleta) OVER w > 14 THEN 1 ELSE 0 END AS s
  FROM pos WINDOW w AS (PARTITION BY id_entidade, id_paciente ORDER BY dt_coleta)
),
e AS (
  SELECT *, sum(s) OVER (PARTITION BY id_entidade, id_paciente ORDER BY dt_coleta
                         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS episode_no FROM g
)
SELECT id_entidade, id_paciente, min(dt_coleta), max(dt_coleta), episode_no::INTEGER, sum(n)::BIGINT
FROM e GROUP BY id_entidade, id_paciente, episode_no
"""
