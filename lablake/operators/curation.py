"""Quality rules: recode, normalise and split raw rows into accepted and rejected.

A rule is a (reason, passes) pair.  A row is accepted when every rule passes;
otherwise reject_reasons lists the failing reasons in rule order.  The rules
never evaluate to NULL, so accepted and rejected are exact complements.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lablake.functions import normalize_text, present

Rule = tuple[str, Column]

PLACEHOLDERS = {"cd_municipio": "MMMM", "cd_cepreduzido": "CCCC"}
HIDDEN = "HIDDEN"


def recode_placeholders(df: DataFrame, placeholders: dict[str, str] | None = None) -> DataFrame:
    """Replace whole-value, case-sensitive placeholders by HIDDEN, per column."""
    placeholders = PLACEHOLDERS if placeholders is None else placeholders
    cols = []
    for name in df.columns:
        if name in placeholders:
            c = F.col(name)
            cols.append(F.when(c == F.lit(placeholders[name]), F.lit(HIDDEN)).otherwise(c).alias(name))
        else:
            cols.append(F.col(name))
    return df.select(*cols)


def normalize_results(df: DataFrame, column: str = "de_resultado") -> DataFrame:
    """Normalise a free-text result column in place."""
    return df.withColumn(column, normalize_text(column))


def patient_rules() -> list[Rule]:
    """Accepted patients carry an id, a birth year that is not '' (NULL passes), a city and a country."""
    return [
        ("id_paciente", present("id_paciente")),
        ("aa_nascimento", ~F.col("aa_nascimento").eqNullSafe(F.lit(""))),
        ("cd_municipio", present("cd_municipio")),
        ("cd_pais", present("cd_pais")),
    ]


def exam_rules() -> list[Rule]:
    """Accepted exams carry a patient id, origin, exam name and a non-empty normalised result."""
    return [
        ("id_paciente", present("id_paciente")),
        ("de_origem", present("de_origem")),
        ("de_exame", present("de_exame")),
        ("de_resultado", present("de_resultado")),
    ]


def all_pass(rules: Sequence[Rule]) -> Column:
    """AND of every rule's predicate."""
    cond = F.lit(True)
    for _, passes in rules:
        cond = cond & passes
    return cond


def reject_reasons(rules: Sequence[Rule]) -> Column:
    """array<string> of the failing rules' reasons, in rule order."""
    return F.array_compact(F.array(*[F.when(~passes, F.lit(reason)) for reason, passes in rules]))


def flag(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add accepted and reject_reasons columns."""
    return df.withColumn("accepted", all_pass(rules)).withColumn("reject_reasons", reject_reasons(rules))


def curate_patients(raw: DataFrame) -> DataFrame:
    """Raw patients, recoded, with accepted and reject_reasons."""
    return flag(recode_placeholders(raw), patient_rules())


def curate_exams(raw: DataFrame) -> DataFrame:
    """Raw exams, result normalised, with accepted and reject_reasons."""
    return flag(normalize_results(raw), exam_rules())


def hot_patients(raw: DataFrame) -> DataFrame:
    """Accepted patients, without the flag columns."""
    return recode_placeholders(raw).where(all_pass(patient_rules()))


def rejected_patients(raw: DataFrame) -> DataFrame:
    """Rejected patients with reject_reasons (exact complement of hot_patients)."""
    rules = patient_rules()
    return recode_placeholders(raw).where(~all_pass(rules)).withColumn("reject_reasons", reject_reasons(rules))


def hot_exams(raw: DataFrame) -> DataFrame:
    """Accepted exams, result normalised, without the flag columns."""
    return normalize_results(raw).where(all_pass(exam_rules()))


def rejected_exams(raw: DataFrame) -> DataFrame:
    """Rejected exams with reject_reasons (exact complement of hot_exams)."""
    rules = exam_rules()
    return normalize_results(raw).where(~all_pass(rules)).withColumn("reject_reasons", reject_reasons(rules))


def rejected_exams_literal(raw: DataFrame) -> DataFrame:
    """The narrower reject rule: some of id, origin or exam name missing, but a result present.

    Rows without a result reach neither this table nor the accepted one.
    """
    rules = exam_rules()
    identity_ok = all_pass(rules[:3])
    has_result = rules[3][1]
    return normalize_results(raw).where(~identity_ok & has_result)
