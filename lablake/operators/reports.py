"""Reports over the curated zone.

Every report aggregates with algebraic functions (count, sum, min, max and
max over a struct), which Spark combines map-side before the shuffle, so a
provider or patient holding a large share of rows costs one partial row per
task.  Where a report needs a join, both sides are reduced to one row per
key first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lablake.functions import (
    age_band, days_between, delivery_number, derive_age, normalize_text,
    numeric_value, reference_range, week_start,
)
from lablake.operators.skew import unmatched

PATIENT_KEY = ["id_entidade", "id_paciente"]


def _ones(cond) -> F.Column:
    return F.sum(F.when(cond, F.lit(1)).otherwise(F.lit(0))).cast("long")


def quality_report_by_delivery(curated_patients: DataFrame, curated_exams: DataFrame) -> DataFrame:
    """Raw, accepted and rejected counts per provider and delivery number, one shuffle."""
    def side(df, is_patients):
        return df.select(
            "id_entidade", delivery_number("delivery").alias("delivery_no"),
            F.lit(1 if is_patients else 0).alias("p"), F.col("accepted").cast("int").alias("ph") if is_patients
            else F.lit(0).alias("ph"),
            F.lit(0 if is_patients else 1).alias("e"), F.lit(0).alias("eh") if is_patients
            else F.col("accepted").cast("int").alias("eh"),
            "data_carga",
        )
    both = side(curated_patients, True).unionByName(side(curated_exams, False))
    return both.groupBy("id_entidade", "delivery_no").agg(
        F.sum("p").cast("long").alias("patient_rows"), F.sum("ph").cast("long").alias("patients_hot"),
        F.sum("e").cast("long").alias("exam_rows"), F.sum("eh").cast("long").alias("exams_hot"),
        F.min("data_carga").alias("first_load"), F.max("data_carga").alias("last_load"),
    )


def reject_reason_counts(curated_patients: DataFrame, curated_exams: DataFrame) -> DataFrame:
    """Rejected rows per provider, source table and reason; a row counts once per reason."""
    def side(df, source):
        return df.where(~F.col("accepted")).select(
            "id_entidade", F.lit(source).alias("source"), F.explode("reject_reasons").alias("reason"))
    return (side(curated_patients, "patients").unionByName(side(curated_exams, "exams"))
            .groupBy("id_entidade", "source", "reason").agg(F.count(F.lit(1)).alias("rows")))


def exams_per_patient(hot_patients: DataFrame, hot_exams: DataFrame) -> DataFrame:
    """Accepted exams per patient: rows, distinct exam names, date range, and whether the patient is accepted."""
    per_patient = hot_exams.groupBy(*PATIENT_KEY).agg(
        F.count(F.lit(1)).alias("exam_rows"),
        F.countDistinct("de_exame").alias("distinct_exams"),
        F.min("dt_coleta").alias("first_collected"),
        F.max("dt_coleta").alias("last_collected"),
    )
    patients = hot_patients.select(*PATIENT_KEY).distinct().withColumn("has_patient", F.lit(True))
    joined = per_patient.join(patients, PATIENT_KEY, "left")
    return joined.select(*PATIENT_KEY, "exam_rows", "distinct_exams", "first_collected", "last_collected",
                         F.coalesce("has_patient", F.lit(False)).alias("has_patient"))


def pcr_outcomes(hot_exams: DataFrame) -> DataFrame:
    """Hot PCR exams with a collection date, tagged positive (1) or negative (0)."""
    res = F.col("de_resultado")
    positive = res.startswith("detectado")
    negative = res.startswith("não detectado") | res.startswith("nao detectado")
    return (hot_exams
            .where(F.col("dt_coleta").isNotNull() & F.lower("de_exame").contains("pcr") & (positive | negative))
            .withColumn("positive", positive))


def positivity_by_state_week(hot_patients: DataFrame, hot_exams: DataFrame) -> DataFrame:
    """Weekly PCR positivity per state over the service pairs.

    Exams are first reduced to (patient, week) counts; every patient row of
    that key then contributes those counts to its state, which equals
    counting the patient x exam pairs without materialising them.
    """
    weekly = (pcr_outcomes(hot_exams)
              .groupBy(*PATIENT_KEY, week_start("dt_coleta").alias("week_start"))
              .agg(_ones(F.col("positive")).alias("pos"), _ones(~F.col("positive")).alias("neg")))
    states = hot_patients.select(*PATIENT_KEY, "cd_uf")
    joined = states.join(weekly, PATIENT_KEY, "inner")
    out = joined.groupBy("cd_uf", "week_start").agg(
        F.sum("pos").cast("long").alias("positive"), F.sum("neg").cast("long").alias("negative"))
    return out.select("cd_uf", "week_start", (F.col("positive") + F.col("negative")).alias("tested"), "positive",
                      (F.col("positive") / (F.col("positive") + F.col("negative"))).alias("positivity"))


EXAM_COPY_KEY = ["id_entidade", "id_paciente", "dt_coleta", "de_origem", "de_exame", "de_analito",
                 "de_resultado", "cd_unidade", "de_valor_referencia"]


def duplicate_exam_rows(raw_exams: DataFrame) -> DataFrame:
    """Groups of raw exam rows equal in provider and all exam values (NULL equal to NULL).

    One shuffle: the row count and the set of deliveries are both combined
    map-side; a group's delivery set is bounded by its provider's number of
    deliveries, whatever the number of copies.
    """
    return (raw_exams.groupBy(*EXAM_COPY_KEY)
            .agg(F.count(F.lit(1)).alias("copies"), F.size(F.collect_set("delivery")).cast("long").alias("deliveries"))
            .where(F.col("copies") >= 2))


def _dated_lags(hot_exams: DataFrame) -> DataFrame:
    return (hot_exams.where(F.col("dt_coleta").isNotNull())
            .withColumn("lag", days_between("data_carga", "dt_coleta")))


def late_exam_arrivals(hot_exams: DataFrame, late_days: int = 30) -> DataFrame:
    """Per delivery: dated accepted exams, those loaded over `late_days` after collection,
    future-dated ones and the largest lag."""
    return _dated_lags(hot_exams).groupBy("id_entidade", "delivery").agg(
        F.count(F.lit(1)).alias("dated_rows"), _ones(F.col("lag") > late_days).alias("late_rows"),
        _ones(F.col("lag") < 0).alias("future_rows"), F.max("lag").cast("int").alias("max_lag_days"))


def load_lag_by_provider(hot_exams: DataFrame) -> DataFrame:
    """Exact nearest-rank lag percentiles per provider from a lag histogram.

    Lags are whole days, so the histogram has at most a few thousand rows per
    provider whatever the row count; the running sum over it finds the value
    at rank ceil(q n) without sorting the rows themselves.
    """
    hist = _dated_lags(hot_exams).groupBy("id_entidade", "lag").agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy("id_entidade").orderBy("lag").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    total = Window.partitionBy("id_entidade")
    ranked = hist.withColumn("cum", F.sum("n").over(w)).withColumn("tot", F.sum("n").over(total))

    def pick(q):
        rank = F.ceil(F.col("tot") * F.lit(q))
        return F.min(F.when(F.col("cum") >= rank, F.col("lag"))).cast("int")
    return ranked.groupBy("id_entidade").agg(
        F.max("tot").cast("long").alias("dated_rows"), F.min("lag").cast("int").alias("min_lag"),
        pick(0.5).alias("p50_lag"), pick(0.9).alias("p90_lag"), F.max("lag").cast("int").alias("max_lag"))


ATTRIBUTES = ["ic_sexo", "aa_nascimento", "cd_pais", "cd_uf", "cd_municipio", "cd_cepreduzido"]


def patient_attribute_conflicts(raw_patients: DataFrame) -> DataFrame:
    """Patients with more than one distinct attribute tuple across their raw rows.

    Versions are counted from one row per (patient, attribute tuple); an
    attribute changed when it takes more than one value among them, NULL
    counting as a value.  Deliveries are a distinct count per patient.  Both
    are aggregates, so no patient's rows are gathered in one place.
    """
    versions = raw_patients.groupBy(*PATIENT_KEY, *ATTRIBUTES).agg(F.count(F.lit(1)).alias("n"))
    aggs = [F.count(F.lit(1)).alias("versions")]
    for a in ATTRIBUTES:
        some_null = F.count(a) < F.count(F.lit(1))
        aggs.append(F.coalesce((F.min(a) != F.max(a)) | some_null & F.min(a).isNotNull(), F.lit(False)).alias(f"__n_{a}"))
    per = versions.groupBy(*PATIENT_KEY).agg(*aggs).where(F.col("versions") >= 2)
    deliveries = raw_patients.groupBy(*[F.col(k).alias(f"__d_{k}") for k in PATIENT_KEY]).agg(
        F.countDistinct("delivery").alias("deliveries"))
    cond = F.col("id_entidade").eqNullSafe(F.col("__d_id_entidade")) & F.col("id_paciente").eqNullSafe(
        F.col("__d_id_paciente"))
    changed = F.array_compact(F.array(*[F.when(F.col(f"__n_{a}"), F.lit(a)) for a in ATTRIBUTES]))
    return per.join(deliveries, cond).select(*PATIENT_KEY, "versions", "deliveries", changed.alias("changed"))


def orphan_exams(hot_patients: DataFrame, hot_exams: DataFrame) -> DataFrame:
    """Per provider: accepted exams whose patient is not accepted, as rows and distinct patients."""
    per_patient = hot_exams.groupBy(*PATIENT_KEY).agg(F.count(F.lit(1)).alias("n"))
    orphans = unmatched(per_patient, hot_patients, PATIENT_KEY, PATIENT_KEY)
    return orphans.groupBy("id_entidade").agg(F.sum("n").cast("long").alias("orphan_rows"),
                                              F.count(F.lit(1)).alias("orphan_patients"))


def patients_without_exams(hot_patients: DataFrame, hot_exams: DataFrame) -> DataFrame:
    """Accepted patients with no accepted exam, with their row counts."""
    per_patient = hot_patients.groupBy(*PATIENT_KEY).agg(F.count(F.lit(1)).alias("patient_rows"))
    return unmatched(per_patient, hot_exams, PATIENT_KEY, PATIENT_KEY)


def latest_patient_snapshot(raw_patients: DataFrame) -> DataFrame:
    """Per patient, the row of the latest load, then delivery number, then greatest values.

    max over a struct is a partial aggregate, so no group is ever gathered.
    Struct comparison puts NULL fields lowest.
    """
    order = F.struct(
        F.col("data_carga").alias("o1"), delivery_number("delivery").try_cast("long").alias("o2"),
        *[F.col(a).alias(f"o_{a}") for a in ATTRIBUTES], F.col("delivery").alias("o_delivery"),
    )
    best = raw_patients.groupBy(*PATIENT_KEY).agg(F.max(order).alias("best"), F.count(F.lit(1)).alias("versions"))
    return best.select(*PATIENT_KEY, *[F.col(f"best.o_{a}").alias(a) for a in ATTRIBUTES],
                       F.col("best.o1").alias("data_carga"), F.col("best.o_delivery").alias("delivery"), "versions")


def analyte_numeric_profile(hot_exams: DataFrame) -> DataFrame:
    """Per exam, analyte and unit: rows, plain-number rows and their min, max and mean."""
    v = numeric_value("de_resultado")
    return hot_exams.select("de_exame", "de_analito", "cd_unidade", v.alias("v")).groupBy(
        "de_exame", "de_analito", "cd_unidade").agg(
        F.count(F.lit(1)).alias("rows"), F.count("v").alias("numeric_rows"),
        F.min("v").alias("min_value"), F.max("v").alias("max_value"), F.avg("v").alias("mean_value"))


def out_of_range_results(hot_exams: DataFrame) -> DataFrame:
    """Per provider, exam and analyte: numeric results with a LOW a HIGH range, and how many fall below or above."""
    checked = hot_exams.select(
        "id_entidade", "de_exame", "de_analito", numeric_value("de_resultado").alias("v"),
        reference_range(normalize_text("de_valor_referencia")).alias("rng"),
    ).where(F.col("v").isNotNull() & F.col("rng").isNotNull())
    return checked.groupBy("id_entidade", "de_exame", "de_analito").agg(
        F.count(F.lit(1)).alias("checked"), _ones(F.col("v") < F.col("rng.low")).alias("below"),
        _ones(F.col("v") > F.col("rng.high")).alias("above"))


def daily_exam_volume(hot_exams: DataFrame) -> DataFrame:
    """Accepted exam rows and distinct patients per provider and collection day."""
    return hot_exams.groupBy("id_entidade", "dt_coleta").agg(
        F.count(F.lit(1)).alias("exam_rows"), F.countDistinct("id_paciente").alias("patients"))


def latest_result_per_analyte(hot_exams: DataFrame) -> DataFrame:
    """Most recent accepted result per patient, exam and analyte, with the group's row count."""
    key = ["id_entidade", "id_paciente", "de_exame", "de_analito"]
    order = F.struct("dt_coleta", "data_carga", "de_resultado", "cd_unidade", "de_valor_referencia", "de_origem")
    best = (hot_exams.where(F.col("dt_coleta").isNotNull()).groupBy(*key)
            .agg(F.max(order).alias("b"), F.count(F.lit(1)).alias("results")))
    return best.select(*key, "b.dt_coleta", "b.de_resultado", "b.cd_unidade", "b.de_valor_referencia",
                       "b.de_origem", "b.data_carga", "results")


def age_profile_by_state(hot_patients: DataFrame, as_of_year: int) -> DataFrame:
    """Distinct accepted patients per state, sex and ten-year age band (NULL band when the age is not derivable)."""
    banded = hot_patients.select(
        "cd_uf", "ic_sexo", age_band(derive_age("aa_nascimento", as_of_year)).alias("age_band"), *PATIENT_KEY)
    return (banded.distinct().groupBy("cd_uf", "ic_sexo", "age_band")
            .agg(F.count(F.lit(1)).alias("patients")))


def pcr_episodes(hot_exams: DataFrame, gap_days: int = 14) -> DataFrame:
    """Episodes of positive PCR results per patient, split by gaps over gap_days.

    Rows are first reduced to one per (patient, date), so the window sorts
    at most one row per day per patient, however many rows a patient has.
    """
    pos = pcr_outcomes(hot_exams).where(F.col("positive"))
    days = pos.groupBy(*PATIENT_KEY, "dt_coleta").agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy(*PATIENT_KEY).orderBy("dt_coleta")
    gap = days_between(F.col("dt_coleta"), F.lag("dt_coleta").over(w))
    starts = days.withColumn("new", F.when(gap.isNull() | (gap > gap_days), 1).otherwise(0))
    numbered = starts.withColumn("episode_no", F.sum("new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy(*PATIENT_KEY, "episode_no").agg(
        F.min("dt_coleta").alias("episode_start"), F.max("dt_coleta").alias("episode_end"),
        F.sum("n").cast("long").alias("positive_rows"),
    ).select(*PATIENT_KEY, "episode_start", "episode_end", F.col("episode_no").cast("int"), "positive_rows")

