"""Pipe-delimited member lines: quarantine rules and positional binding.

Fields are the line split at every '|', with no quoting or trimming; empty
fields stay ''.  A line is malformed, first reason that applies, when it
carries U+FFFD (bad_encoding), has fewer fields than its object needs (short)
or, for exams, has a second field that is neither '' nor a d/m/yyyy date
(bad_date).  Extra fields are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lablake.functions import parse_dmy_date
from lablake.schemas import EXAM_LINE_FIELDS, PATIENT_LINE_FIELDS

REPLACEMENT_CHAR = "�"
FIELD_COUNTS = {"pacientes": len(PATIENT_LINE_FIELDS), "exames": len(EXAM_LINE_FIELDS)}


def decode_utf8(binary_line) -> Column:
    """Text of a byte line; invalid UTF-8 sequences become U+FFFD."""
    return F.make_valid_utf8(F.col(binary_line).cast("string") if isinstance(binary_line, str)
                             else binary_line.cast("string"))


def fields_of(line: Column) -> Column:
    """The line split at every '|', keeping empty and trailing fields."""
    return F.split(line, r"\|", -1)


def malformed_reason(line: Column, obj: Column) -> Column:
    """NULL for a well-formed line of object 'pacientes' or 'exames'."""
    fields = fields_of(line)
    needed = F.when(obj == "pacientes", F.lit(FIELD_COUNTS["pacientes"])).when(
        obj == "exames", F.lit(FIELD_COUNTS["exames"]))
    date_text = F.get(fields, 1)
    bad_date = (obj == "exames") & (date_text != "") & parse_dmy_date(date_text).isNull()
    return (F.when(line.contains(REPLACEMENT_CHAR), F.lit("bad_encoding"))
            .when(F.size(fields) < needed, F.lit("short"))
            .when(bad_date, F.lit("bad_date")))


def classify(lines: DataFrame, line_col: str = "line", object_col: str = "object") -> DataFrame:
    """Add `reason` (NULL when the line parses) to data lines."""
    return lines.withColumn("reason", malformed_reason(F.col(line_col), F.col(object_col)))


def bind_patients(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Positional patient fields; adds the seven columns by name."""
    fields = fields_of(F.col(line_col))
    return lines.select("*", *[F.get(fields, i).alias(name) for i, name in enumerate(PATIENT_LINE_FIELDS)])


def bind_exams(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Positional exam fields, with dt_coleta parsed as a date (NULL when '')."""
    fields = fields_of(F.col(line_col))
    cols = []
    for i, name in enumerate(EXAM_LINE_FIELDS):
        v = F.get(fields, i)
        cols.append((parse_dmy_date(v) if name == "dt_coleta" else v).alias(name))
    return lines.select("*", *cols)


def collection_dates(exam_lines: DataFrame, line_col: str = "line") -> DataFrame:
    """dt_text, dt_coleta and valid for exam lines with at least two fields."""
    fields = fields_of(F.col(line_col))
    dt_text = F.get(fields, 1)
    parsed = parse_dmy_date(dt_text)
    return (exam_lines.where(F.size(fields) >= 2)
            .select("*", dt_text.alias("dt_text"), parsed.alias("dt_coleta"),
                    ((dt_text == "") | parsed.isNotNull()).alias("valid")))
