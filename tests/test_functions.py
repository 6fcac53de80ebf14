"""Column functions: normalisation, dates, ages, numbers, admission and names."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from lablake import functions as LF


def _eval(spark, values, expr, typ="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {typ}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_normalize_text(spark):
    # Tab, no-break space, em space, U+001F and newline are all white space.
    values = ["  NÃO   Detectado ", "não detectado", "detectado\t", " ", "", None, "A\u001fB\nC"]
    assert _eval(spark, values, LF.normalize_text) == [
        "não detectado", "não detectado", "detectado", "", "", None, "a b c"]


def test_normalize_is_idempotent(spark):
    values = ["  X  Y\t", "Ää  Ö", "　a b"]
    once = _eval(spark, values, LF.normalize_text)
    assert _eval(spark, once, LF.normalize_text) == once


def test_present(spark):
    assert _eval(spark, ["a", " ", "", None], LF.present) == [True, True, False, False]


def test_parse_dmy_date(spark):
    values = ["3/8/2020", "03/08/2020", "31/02/2020", "2020-08-03", "03/08/20", " 3/8/2020", "", "29/02/2020"]
    assert _eval(spark, values, LF.parse_dmy_date) == [
        dt.date(2020, 8, 3), dt.date(2020, 8, 3), None, None, None, None, None, dt.date(2020, 2, 29)]


def test_numbers_and_ranges(spark):
    values = ["98,5", "98.5", "5", "<0,5", "-1,2", "1.234,5", "5 mg", ""]
    assert _eval(spark, values, LF.numeric_value) == [98.5, 98.5, 5.0, None, None, None, None, None]
    ranges = ["70 a 99", "0,6 a 1,3", "70 a 99 mg/dl", "a 99"]
    got = [None if r is None else (r.low, r.high) for r in _eval(spark, ranges, LF.reference_range)]
    assert got == [(70.0, 99.0), (0.6, 1.3), None, None]


@pytest.mark.parametrize("name,admitted", [
    ("/input/LABAAgosto.zip", True),
    ("/INPUT/labaAGOSTO.ZIP", True),
    ("/input/maio.zip.bak", True),
    ("/input/LABAMarço.zip", False),
    ("/input/LABA.zip", False),
    ("/processed/LABAAgosto.zip", False),
])
def test_admission(spark, name, admitted):
    assert _eval(spark, [name], LF.is_admitted) == [admitted]


def test_month_in_lake_root_does_not_admit(spark):
    root = "file:/data/agosto/lake"
    df = spark.createDataFrame([(root + "/input/LABA.zip",)], "p string")
    assert df.select(LF.is_admitted(LF.relative_name("p", root))).first()[0] is False


@pytest.mark.parametrize("member,entity,delivery,obj", [
    ("LABA_Pacientes_1.csv", "LABA", "Pacientes_1", "pacientes"),
    ("LABA_Exames_2.v1.csv", "LABA", "Exames_2", "exames"),
    ("LABA_Pacientes.csv", "LABA", "Pacientes", "pacientes"),
    ("Pacientes.csv", None, None, None),
    ("Pacientes_9.csv", None, None, "9"),
    ("X_Exames_2.v1.csv", "X", "Exames_2", "exames"),
])
def test_member_names(spark, member, entity, delivery, obj):
    df = spark.createDataFrame([(member,)], "m string")
    row = df.select(LF.member_entity("m"), LF.member_delivery("m"), LF.member_object("m")).first()
    assert tuple(row) == (entity, delivery, obj)


def test_week_start_and_utc_day(spark):
    dates = [dt.date(2020, 8, 3), dt.date(2020, 8, 9), dt.date(2020, 8, 10)]
    assert _eval(spark, dates, LF.week_start, "date") == [dt.date(2020, 8, 3)] * 2 + [dt.date(2020, 8, 10)]


def test_archived_path(spark):
    df = spark.createDataFrame([("file:/lake/input/A_Maio.ZIP.bak",), ("file:/lake/input/B.zip",)], "p string")
    got = [r[0] for r in df.select(LF.archived_path("p", F.lit("T"), "file:/lake/processed")).collect()]
    assert got == ["file:/lake/processed/A_Maio_T.ZIP.bak", "file:/lake/processed/B_T.zip"]


def test_object_name_fields(spark):
    df = spark.createDataFrame([("file:/lake/input/LABAAgosto.zip",), ("file:/lake/processed/x.zip.bak",)], "p string")
    got = [tuple(r[0]) for r in df.select(LF.object_name_fields("p", "file:/lake")).collect()]
    assert got == [("lake", "/input/LABAAgosto.zip", "input/LABAAgosto.zip", "LABAAgosto"),
                   ("lake", "/processed/x.zip.bak", "processed/x.zip.bak", "/processed/x.bak")]
