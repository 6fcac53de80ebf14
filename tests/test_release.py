"""Research releases: details are hidden until enough people share them."""

import datetime as dt
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from lablake.operators.release import shown_attributes
from lablake.operators.reports import ATTRIBUTES
from lablake.plans.release import RELEASED_ROWS_SQL, publish_research_release, research_release
from tests.helpers import assert_same_rows, duckdb_rows, rows_of

SCHEMA = ", ".join(f"{c} string" for c in ATTRIBUTES)


def test_details_are_hidden_in_turn_until_two_people_share_them(spark):
    people = [
        ("F", "1980", "BR", "SP", "A", "01000"), ("F", "1980", "BR", "SP", "A", "01000"),  # alike from the start
        ("F", "1980", "BR", "SP", "B", "02000"), ("F", "1980", "BR", "SP", "B", "03000"),  # without postcode
        ("M", "1970", "BR", "RJ", "C", "04000"), ("M", "1970", "BR", "RJ", "D", "05000"),  # without city
        ("M", None, "BR", "MG", "E", "06000"), ("M", None, "BR", "MG", "E", "07000"),      # NULL equals NULL
        ("I", "1950", "BR", "AC", "F", "08000"),                                           # alone to the end
    ]
    shown = {tuple(r.own): (tuple(r.shown), r["size"]) for r in shown_attributes(spark.createDataFrame(people, SCHEMA), 2).collect()}
    assert shown[people[0]] == (people[0], 2)
    assert shown[people[2]] == shown[people[3]] == (("F", "1980", "BR", "SP", "B", "HIDDEN"), 2)
    assert shown[people[4]] == shown[people[5]] == (("M", "1970", "BR", "RJ", "HIDDEN", "HIDDEN"), 2)
    assert shown[people[6]] == shown[people[7]] == (("M", None, "BR", "MG", "E", "HIDDEN"), 2)
    assert shown[people[8]] == (("I", "HIDDEN", "BR", "HIDDEN", "HIDDEN", "HIDDEN"), 1)


def test_people_keep_one_number_and_their_repeated_exams(spark):
    day = dt.date(2021, 1, 1)
    patient = lambda i, sex="F": (i, sex, "1980", "BR", "SP", "A", "01000", day, "LAB", "Pacientes_1")
    exam = lambda i, result: (i, day, "LAB", "PCR", "a", "", result, "", day, "LAB", "Exames_1")
    columns = {"patients": "id_paciente, ic_sexo, aa_nascimento, cd_pais, cd_uf, cd_municipio, cd_cepreduzido, data_carga, id_entidade, delivery",
               "exams": "id_paciente, dt_coleta, de_origem, de_exame, de_analito, cd_unidade, de_resultado, de_valor_referencia, data_carga, id_entidade, delivery"}
    frame = lambda kind, rows: spark.createDataFrame(rows, columns[kind].split(", "))
    patients = frame("patients", [patient("p"), patient("p"), patient("q"), patient("alone", "M")])
    exams = frame("exams", [exam("p", "1"), exam("p", "1"), exam("p", ""), exam("alone", "2"), exam("unknown", "3")])
    release = research_release(patients, exams, 2)
    numbers = defaultdict(list)
    for r in release.rows.collect():
        numbers[r.patient_no].append(r.de_resultado)
    assert sorted(numbers.values(), key=len) == [[None], ["1", "1"]] and (release.released, release.withheld) == (2, 1)

    none = research_release(patients.limit(0), exams, 2)
    assert none.rows.isEmpty() and (none.released, none.withheld) == (0, 0)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_release_matches_reference_sql(spark, data_root, folder):
    released = publish_research_release(spark, f"{data_root}/{folder}")
    assert_same_rows(rows_of(released.drop("patient_no")), duckdb_rows(f"{data_root}/{folder}", RELEASED_ROWS_SQL))
    groups = released.groupBy(*ATTRIBUTES).agg(F.countDistinct("patient_no").alias("people"))
    assert groups.where("people < 5").isEmpty()
