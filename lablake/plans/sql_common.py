"""Reference SQL (DuckDB dialect) shared by the queries' reference statements.

These statements state independently what each query returns, over the lake
tables registered as views under their own names.  Tests run them in DuckDB
and compare with the Spark result.
"""

# Unicode White_Space plus U+001C..U+001F, as in lablake.functions.text.
WS_CLASS = (r"[\x{0009}-\x{000D}\x{001C}-\x{001F}\x{0020}\x{0085}\x{00A0}\x{1680}"
            r"\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]")


def norm(col: str) -> str:
    """SQL for the normalised form of a text column."""
    return f"trim(regexp_replace(lower({col}), '{WS_CLASS}+', ' ', 'g'))"


def present(col: str) -> str:
    """SQL for 'not NULL and not empty'."""
    return f"coalesce({col} <> '', false)"


CURATED_PATIENTS_CTE = f"""
rp AS (
  SELECT id_paciente, ic_sexo, aa_nascimento, cd_pais, cd_uf,
         CASE WHEN cd_municipio = 'MMMM' THEN 'HIDDEN' ELSE cd_municipio END AS cd_municipio,
         CASE WHEN cd_cepreduzido = 'CCCC' THEN 'HIDDEN' ELSE cd_cepreduzido END AS cd_cepreduzido,
         data_carga, id_entidade, delivery
  FROM raw_patients
),
curated_patients AS (
  SELECT *,
    list_filter([CASE WHEN NOT {present('id_paciente')} THEN 'id_paciente' END,
                 CASE WHEN aa_nascimento IS NOT DISTINCT FROM '' THEN 'aa_nascimento' END,
                 CASE WHEN NOT {present('cd_municipio')} THEN 'cd_municipio' END,
                 CASE WHEN NOT {present('cd_pais')} THEN 'cd_pais' END], lambda x: x IS NOT NULL) AS reject_reasons
  FROM rp
),
hot_patients AS (
  SELECT * EXCLUDE (reject_reasons) FROM curated_patients WHERE len(reject_reasons) = 0
)"""

CURATED_EXAMS_CTE = f"""
re AS (
  SELECT id_paciente, dt_coleta, de_origem, de_exame, de_analito, {norm('de_resultado')} AS de_resultado,
         cd_unidade, de_valor_referencia, data_carga, id_entidade, delivery
  FROM raw_exams
),
curated_exams AS (
  SELECT *,
    list_filter([CASE WHEN NOT {present('id_paciente')} THEN 'id_paciente' END,
                 CASE WHEN NOT {present('de_origem')} THEN 'de_origem' END,
                 CASE WHEN NOT {present('de_exame')} THEN 'de_exame' END,
                 CASE WHEN NOT {present('de_resultado')} THEN 'de_resultado' END], lambda x: x IS NOT NULL)
      AS reject_reasons
  FROM re
),
hot_exams AS (
  SELECT * EXCLUDE (reject_reasons) FROM curated_exams WHERE len(reject_reasons) = 0
)"""

CURATED_CTE = "WITH " + CURATED_PATIENTS_CTE.strip() + ",\n" + CURATED_EXAMS_CTE.strip()


def age_sql(col: str, as_of_year: int) -> str:
    """SQL for the derived age of a birth-year text column."""
    return (f"coalesce(CASE WHEN regexp_full_match({col}, '[0-9]+') "
            f"THEN CAST({as_of_year} - TRY_CAST({col} AS INTEGER) AS VARCHAR) END, {col})")


def service_cte(as_of_year: int) -> str:
    """SQL WITH clause ending in the `service` rows for a given as-of year."""
    return CURATED_CTE + f""",
service AS (
  SELECT CASE WHEN p.cd_uf IS NOT DISTINCT FROM 'SP' THEN 'sp' ELSE 'other' END AS output,
         p.id_paciente, p.ic_sexo, p.cd_pais, p.cd_uf, p.cd_municipio, p.cd_cepreduzido,
         {age_sql('p.aa_nascimento', as_of_year)} AS vl_idade, p.id_entidade,
         strftime(e.dt_coleta, '%Y-%m-%d') AS dt_coleta, e.de_origem, e.de_exame, e.de_analito,
         e.de_resultado, e.cd_unidade, e.de_valor_referencia
  FROM hot_patients p LEFT JOIN hot_exams e
    ON p.id_entidade IS NOT DISTINCT FROM e.id_entidade AND p.id_paciente IS NOT DISTINCT FROM e.id_paciente
)"""
