"""Patient versions, daily figures and research tables, with reference SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lablake.operators import cohorts, curation
from lablake.plans.params import AS_OF_YEAR
from lablake.plans.reports import LATEST_PATIENT_SNAPSHOT_SQL, NUMERIC_VALUE_SQL
from lablake.plans.sql_common import CURATED_CTE, age_sql, norm
from lablake.sources.tables import read_table


def _hot_exams(spark: SparkSession, folder: str) -> DataFrame:
    return curation.hot_exams(read_table(spark, folder, "raw_exams"))


def patient_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every version of each patient's attributes and the load dates between which it held."""
    return cohorts.patient_history(read_table(spark, folder, "raw_patients"))


PATIENT_HISTORY_SQL = """
WITH days AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY id_entidade, id_paciente, data_carga ORDER BY
             TRY_CAST(regexp_extract(delivery, '[^_]*$') AS BIGINT) DESC NULLS LAST,
             ic_sexo DESC NULLS LAST, aa_nascimento DESC NULLS LAST, cd_pais DESC NULLS LAST, cd_uf DESC NULLS LAST,
             cd_municipio DESC NULLS LAST, cd_cepreduzido DESC NULLS LAST) AS rn
    FROM raw_patients) WHERE rn = 1
),
numbered AS (
  SELECT *, row_number() OVER (PARTITION BY id_entidade, id_paciente ORDER BY data_carga) -
            row_number() OVER (PARTITION BY id_entidade, id_paciente, ic_sexo, aa_nascimento, cd_pais, cd_uf,
                               cd_municipio, cd_cepreduzido ORDER BY data_carga) AS run
  FROM days
),
versions AS (
  SELECT id_entidade, id_paciente, min(data_carga) AS valid_from, ic_sexo, aa_nascimento, cd_pais, cd_uf, cd_municipio,
         cd_cepreduzido
  FROM numbered GROUP BY id_entidade, id_paciente, run, ic_sexo, aa_nascimento, cd_pais, cd_uf, cd_municipio, cd_cepreduzido
)
SELECT id_entidade, id_paciente, row_number() OVER w, valid_from, lead(valid_from) OVER w, ic_sexo, aa_nascimento, cd_pais,
       cd_uf, cd_municipio, cd_cepreduzido
FROM versions WINDOW w AS (PARTITION BY id_entidade, id_paciente ORDER BY valid_from)
"""


def covid_dashboard(spark: SparkSession, folder: str) -> DataFrame:
    """Daily tested, positive and new cases, per state and for all states."""
    return cohorts.covid_dashboard(read_table(spark, folder, "raw_patients"), _hot_exams(spark, folder))


_PCR_TESTS = CURATED_CTE + f""",
snapshot AS ({LATEST_PATIENT_SNAPSHOT_SQL}),
tests AS (
  SELECT id_entidade, id_paciente, dt_coleta, data_carga, starts_with(de_resultado, 'detectado') AS positive FROM hot_exams
  WHERE dt_coleta IS NOT NULL AND contains(lower(de_exame), 'pcr') AND (starts_with(de_resultado, 'detectado')
        OR starts_with(de_resultado, 'não detectado') OR starts_with(de_resultado, 'nao detectado'))
)"""

COVID_DASHBOARD_SQL = _PCR_TESTS + """,
placed AS (
  SELECT t.*, s.cd_uf, concat(t.id_entidade, '|', t.id_paciente) AS person FROM tests t
  LEFT JOIN snapshot s ON s.id_entidade = t.id_entidade AND s.id_paciente = t.id_paciente
),
levelled AS (SELECT 'state' AS level, * FROM placed UNION ALL SELECT 'all', * REPLACE (NULL AS cd_uf) FROM placed),
first AS (SELECT level, cd_uf, person, min(dt_coleta) AS day FROM levelled WHERE positive GROUP BY ALL),
days AS (
  SELECT level, cd_uf, dt_coleta AS day, count(DISTINCT person) AS tested,
         count(DISTINCT person) FILTER (WHERE positive) AS positive
  FROM levelled GROUP BY ALL
)
SELECT d.*, count(f.person) FILTER (WHERE f.day = d.day), count(f.person),
       count(f.person) FILTER (WHERE f.day > d.day - 7) / 7
FROM days d LEFT JOIN first f ON f.level = d.level AND f.cd_uf IS NOT DISTINCT FROM d.cd_uf AND f.day <= d.day
GROUP BY d.level, d.cd_uf, d.day, d.tested, d.positive
"""


def severity_cohort(spark: SparkSession, folder: str) -> DataFrame:
    """Everyone with a positive PCR, with care and first lab values after it."""
    return cohorts.severity_cohort(read_table(spark, folder, "raw_patients"), _hot_exams(spark, folder), AS_OF_YEAR)


def _first_value_sql(analyte: str, unit: str) -> str:
    return (f"(SELECT max(v) FROM after a WHERE a.id_entidade = i.id_entidade AND a.id_paciente = i.id_paciente AND a.days <= 14 "
            f"AND lower(a.de_analito) = '{analyte}' AND a.cd_unidade = '{unit}' AND v IS NOT NULL AND a.dt_coleta = ("
            f"SELECT min(b.dt_coleta) FROM after b WHERE b.id_entidade = i.id_entidade AND b.id_paciente = i.id_paciente "
            f"AND b.days <= 14 AND lower(b.de_analito) = '{analyte}' AND b.cd_unidade = '{unit}' AND b.v IS NOT NULL))")


_AFTER_POSITIVE = _PCR_TESTS + f""",
i AS (SELECT id_entidade, id_paciente, min(dt_coleta) AS index_date FROM tests WHERE positive GROUP BY 1, 2),
after AS (
  SELECT e.*, {NUMERIC_VALUE_SQL} AS v, i.index_date, e.dt_coleta - i.index_date AS days FROM hot_exams e
  JOIN i ON i.id_entidade = e.id_entidade AND i.id_paciente = e.id_paciente WHERE e.dt_coleta >= i.index_date
)"""

SEVERITY_COHORT_SQL = _AFTER_POSITIVE + f""",
care AS (
  SELECT id_entidade, id_paciente, bool_or({norm('de_origem')} IN ('hosp', 'uti')) AS hospital,
         bool_or({norm('de_origem')} = 'uti') AS icu
  FROM after WHERE days <= 30 GROUP BY 1, 2
)
SELECT i.id_entidade, i.id_paciente, i.index_date, s.ic_sexo, s.cd_uf, {age_sql('s.aa_nascimento', AS_OF_YEAR)},
       c.hospital, c.icu, {_first_value_sql('creatinina', 'mg/dL')}, {_first_value_sql('ferritina', 'ng/mL')},
       {_first_value_sql('dímero d', 'ng/mL')}
FROM i JOIN care c ON c.id_entidade = i.id_entidade AND c.id_paciente = i.id_paciente
LEFT JOIN snapshot s ON s.id_entidade = i.id_entidade AND s.id_paciente = i.id_paciente
"""


def antibody_response_curve(spark: SparkSession, folder: str) -> DataFrame:
    """How soon people develop IgG antibodies after a positive PCR."""
    return cohorts.antibody_response_curve(_hot_exams(spark, folder))


ANTIBODY_RESPONSE_CURVE_SQL = _AFTER_POSITIVE + f""",
limits AS (
  SELECT *, TRY_CAST(replace(regexp_extract({norm('de_valor_referencia')}, 'inferior a ([0-9]+([.,][0-9]+)?)$', 1), ',', '.')
                     AS DOUBLE) AS upper_limit
  FROM after WHERE contains(lower(de_exame), 'igg')
),
igg AS (
  SELECT id_entidade, id_paciente, days, CASE WHEN starts_with(de_resultado, 'reagente') THEN true
         WHEN starts_with(de_resultado, 'não reagente') OR starts_with(de_resultado, 'nao reagente') THEN false
         ELSE v >= upper_limit END AS reactive
  FROM limits
),
people AS (
  SELECT coalesce(min(days) FILTER (WHERE reactive), max(days)) AS day, bool_or(reactive) AS reactive
  FROM igg WHERE reactive IS NOT NULL GROUP BY id_entidade, id_paciente
),
ends AS (SELECT day, count(*) FILTER (WHERE reactive) AS reactive, count(*) FILTER (WHERE NOT reactive) AS censored
         FROM people GROUP BY 1),
risk AS (SELECT *, sum(reactive + censored) OVER (ORDER BY day DESC)::BIGINT AS at_risk FROM ends)
SELECT day, at_risk, reactive, censored, product(1 - reactive / at_risk) OVER (ORDER BY day) FROM risk
"""


def nowcast_weekly_cases(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly cases reported so far, and how many to expect in the end."""
    return cohorts.nowcast_weekly_cases(read_table(spark, folder, "raw_exams"), _hot_exams(spark, folder))


NOWCAST_WEEKLY_CASES_SQL = _PCR_TESTS + """,
ranked AS (
  SELECT date_trunc('week', dt_coleta)::DATE AS week, date_trunc('week', data_carga)::DATE AS known,
         row_number() OVER (PARTITION BY id_entidade, id_paciente ORDER BY dt_coleta, data_carga) AS rn
  FROM tests WHERE positive AND dt_coleta <= data_carga
),
cases AS (SELECT week, known FROM ranked WHERE rn = 1),
span AS (SELECT min(week) AS f, (SELECT date_trunc('week', max(data_carga))::DATE FROM raw_exams) AS w FROM cases),
weeks AS (SELECT week, count(*) AS reported FROM cases GROUP BY 1),
steps AS (SELECT unnest(range((w - f) // 7)) AS j FROM span),
growth AS (
  SELECT j, CASE WHEN count(*) FILTER (WHERE known - week <= 7 * j) = 0 THEN 1
            ELSE count(*) FILTER (WHERE known - week <= 7 * (j + 1)) / count(*) FILTER (WHERE known - week <= 7 * j) END AS g
  FROM steps, cases, span WHERE w - week >= 7 * (j + 1) GROUP BY j
)
SELECT week, reported, reported * coalesce((SELECT product(g) FROM growth WHERE j >= (w - week) // 7), 1) FROM weeks, span
"""
