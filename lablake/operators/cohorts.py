"""People followed over time: versions of their records, new cases and what came after a positive PCR.

Rows are first reduced to one per person and day, with aggregates that combine
map-side.  A person then has at most one row per calendar day, however many
exams a placeholder id holds, so windows over a person stay small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lablake.functions import days_between, delivery_number, derive_age, normalize_text, numeric_value, week_start
from lablake.functions.text import PLAIN_NUMBER
from lablake.operators.reports import ATTRIBUTES, PATIENT_KEY, latest_patient_snapshot, pcr_outcomes


def patient_history(raw_patients: DataFrame) -> DataFrame:
    """Versions of each patient's attributes with the load dates from which and until which they held.

    Of several records of one load date the latest snapshot's choice counts.
    Equal records in a row, NULL equal to NULL, are one version; the current
    version has no end.
    """
    choice = F.struct(delivery_number("delivery").try_cast("long").alias("number"), *ATTRIBUTES, "delivery")
    days = raw_patients.groupBy(*PATIENT_KEY, "data_carga").agg(F.max(choice).alias("r")) \
        .select(*PATIENT_KEY, "data_carga", F.struct(*[F.col(f"r.{a}").alias(a) for a in ATTRIBUTES]).alias("r"))
    by_date = Window.partitionBy(*PATIENT_KEY).orderBy("data_carga")
    starts = days.withColumn("before", F.lag("r").over(by_date)) \
        .where(F.col("before").isNull() | ~F.col("r").eqNullSafe(F.col("before")))
    return starts.select(
        *PATIENT_KEY, F.row_number().over(by_date).cast("long").alias("version_no"), F.col("data_carga").alias("valid_from"),
        F.lead("data_carga").over(by_date).alias("valid_to"), *[F.col(f"r.{a}").alias(a) for a in ATTRIBUTES])


def _tested_days(hot_exams: DataFrame) -> DataFrame:
    """(person, day, positive, first): days with a PCR test, and the person's first positive one."""
    days = pcr_outcomes(hot_exams).groupBy(*PATIENT_KEY, "dt_coleta").agg(F.max("positive").alias("positive"))
    person = Window.partitionBy(*PATIENT_KEY)
    return days.withColumn("first", F.min(F.when(F.col("positive"), F.col("dt_coleta"))).over(person))


def covid_dashboard(raw_patients: DataFrame, hot_exams: DataFrame) -> DataFrame:
    """Per day with a test, for each state and for all: people tested, people positive and new cases.

    new_cases_7d is the daily mean over the day and the six calendar days
    before it; days without a test count with none.
    """
    states = latest_patient_snapshot(raw_patients).select(*PATIENT_KEY, "cd_uf")
    count = lambda condition: F.count(F.when(condition, 1))
    by_state = _tested_days(hot_exams).join(states, PATIENT_KEY, "left").groupBy("cd_uf", F.col("dt_coleta").alias("day")).agg(
        F.count(F.lit(1)).alias("tested"), count(F.col("positive")).alias("positive"),
        count(F.col("dt_coleta") == F.col("first")).alias("new_cases"))
    # Everyone has one state, so the figures of all states add up.
    everyone = by_state.groupBy("day").agg(*[F.sum(c).alias(c) for c in ("tested", "positive", "new_cases")])
    rows = by_state.withColumn("level", F.lit("state")) \
        .unionByName(everyone.withColumn("level", F.lit("all")).withColumn("cd_uf", F.lit(None).cast("string")))
    group = Window.partitionBy("level", "cd_uf")
    week = group.orderBy(F.unix_date("day")).rangeBetween(-6, 0)
    return rows.select(
        "level", "cd_uf", "day", "tested", "positive", "new_cases",
        F.sum("new_cases").over(group.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)).alias("total_cases"),
        (F.sum("new_cases").over(week) / 7).alias("new_cases_7d"))


# Analytes of the severity table: column, name in lower case and the unit that its values must have.
SEVERITY_VALUES = (("creatinina", "creatinina", "mg/dL"), ("ferritina", "ferritina", "ng/mL"), ("dimero_d", "dímero d", "ng/mL"))


def _days_after_positive(hot_exams: DataFrame, facts: dict[str, Column]) -> DataFrame:
    """One row per person and day from their first positive PCR on: index_date, after (days since) and `facts`."""
    result, exam = F.col("de_resultado"), F.lower("de_exame")
    positive = exam.contains("pcr") & result.startswith("detectado")
    days = hot_exams.where(F.col("dt_coleta").isNotNull()).groupBy(*PATIENT_KEY, "dt_coleta").agg(
        F.max(F.coalesce(positive, F.lit(False))).alias("positive"), *[F.max(c).alias(name) for name, c in facts.items()])
    first = F.min(F.when(F.col("positive"), F.col("dt_coleta"))).over(Window.partitionBy(*PATIENT_KEY))
    return days.withColumn("index_date", first).where(F.col("dt_coleta") >= F.col("index_date")) \
        .withColumn("after", days_between("dt_coleta", "index_date"))


def severity_cohort(raw_patients: DataFrame, hot_exams: DataFrame, as_of_year: int, care_days: int = 30,
                    value_days: int = 14) -> DataFrame:
    """Everyone with a positive PCR: demographics, hospital or intensive care, and first lab values after it.

    Care counts up to `care_days` after the first positive test, values up to
    `value_days`, both ends included.  Of several values of the earliest day
    the highest is taken.
    """
    origin, value = normalize_text("de_origem"), numeric_value("de_resultado")
    facts = {"in_icu": origin == "uti", "in_hospital": origin.isin("hosp", "uti")}
    for name, analyte, unit in SEVERITY_VALUES:
        facts[name] = F.when((F.lower("de_analito") == analyte) & (F.col("cd_unidade") == unit), value)
    days = _days_after_positive(hot_exams, facts)
    within = lambda fact: F.coalesce(F.max(F.when(F.col("after") <= care_days, F.col(fact))), F.lit(False))
    earliest = lambda name: F.min(F.when((F.col("after") <= value_days) & F.col(name).isNotNull(), F.struct("after", name)))[name]
    people = days.groupBy(*PATIENT_KEY, "index_date").agg(
        within("in_hospital").alias("hospital"), within("in_icu").alias("icu"),
        *[earliest(name).alias(name) for name, _, _ in SEVERITY_VALUES])
    known = latest_patient_snapshot(raw_patients).select(
        *PATIENT_KEY, "ic_sexo", "cd_uf", derive_age("aa_nascimento", as_of_year).alias("vl_idade"))
    return people.join(known, PATIENT_KEY, "left").select(
        *PATIENT_KEY, "index_date", "ic_sexo", "cd_uf", "vl_idade", "hospital", "icu", *[name for name, _, _ in SEVERITY_VALUES])


def antibody_response_curve(hot_exams: DataFrame) -> DataFrame:
    """Share of people without IgG antibodies by days since their first positive PCR (Kaplan-Meier estimate).

    People who are not reactive at their last test leave the risk set after it.
    A number counts as reactive unless it is below the upper limit of its
    reference text.
    """
    result = F.col("de_resultado")
    limit_text = F.regexp_extract(normalize_text("de_valor_referencia"), r"inferior a ([0-9]+([.,][0-9]+)?)\z", 1)
    limit = F.when(limit_text.rlike(PLAIN_NUMBER), F.regexp_replace(limit_text, ",", ".").try_cast("double"))
    reactive = (F.when(result.startswith("reagente"), True)
                .when(result.startswith("não reagente") | result.startswith("nao reagente"), False)
                .otherwise(numeric_value("de_resultado") >= limit))
    days = _days_after_positive(hot_exams, {"reactive": F.when(F.lower("de_exame").contains("igg"), reactive)})
    people = days.where(F.col("reactive").isNotNull()).groupBy(*PATIENT_KEY).agg(
        F.min(F.when(F.col("reactive"), F.col("after"))).alias("reacted"), F.max("after").alias("last"))
    ends = people.groupBy(F.coalesce("reacted", "last").alias("day")).agg(
        F.count("reacted").alias("reactive"), F.count(F.when(F.col("reacted").isNull(), 1)).alias("censored"))
    # One row per day count: these windows see a few hundred rows.
    later = Window.orderBy(F.col("day").desc()).rowsBetween(Window.unboundedPreceding, 0)
    at_risk = ends.withColumn("at_risk", F.sum(F.col("reactive") + F.col("censored")).over(later))
    until = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return at_risk.select("day", "at_risk", "reactive", "censored",
                          F.product(1 - F.col("reactive") / F.col("at_risk")).over(until).alias("share_negative"))


def nowcast_weekly_cases(raw_exams: DataFrame, hot_exams: DataFrame) -> DataFrame:
    """Cases per week of the first positive PCR, and how many to expect once all are reported (chain ladder).

    A case is known from the week in which its first positive test was loaded.
    The growth from one week of delay to the next, over all weeks old enough to
    show it, extends the counts of recent weeks.
    """
    tests = pcr_outcomes(hot_exams).where(F.col("positive") & (F.col("dt_coleta") <= F.col("data_carga")))
    cases = tests.groupBy(*PATIENT_KEY).agg(F.min(F.struct("dt_coleta", "data_carga")).alias("first"))
    week = week_start("first.dt_coleta")
    cells = cases.groupBy(week.alias("week_start"), (days_between(week_start("first.data_carga"), week) / 7).cast("int").alias("delay")) \
        .agg(F.count(F.lit(1)).alias("n"))
    # From here on there is a row per week and delay at most.
    newest = raw_exams.agg(week_start(F.max("data_carga"))).scalar()
    cells = cells.withColumn("age", (days_between(newest, "week_start") / 7).cast("int"))
    delays = F.when(F.col("age") > F.greatest(F.col("delay") - 1, F.lit(0)),
                    F.sequence(F.greatest(F.col("delay") - 1, F.lit(0)), F.col("age") - 1))
    growth = cells.withColumn("j", F.explode(delays)).groupBy("j").agg(
        F.sum("n").alias("next"), F.coalesce(F.sum(F.when(F.col("delay") <= F.col("j"), F.col("n"))), F.lit(0)).alias("now"))
    weeks = cells.groupBy("week_start", "age").agg(F.sum("n").alias("reported"))
    # A week of some age grows by all later steps.
    steps = weeks.select("age", "week_start", "reported").join(growth, F.col("j") >= F.col("age"), "left")
    factor = F.coalesce(F.product(F.when(F.col("now") > 0, F.col("next") / F.col("now")).otherwise(1.0)), F.lit(1.0))
    return steps.groupBy("week_start", "reported").agg(factor.alias("factor")) \
        .select("week_start", "reported", (F.col("reported") * F.col("factor")).alias("expected"))
