"""Matching providers' exam names and units with the catalogue."""

from pyspark.sql import functions as F

from lablake.operators.catalogue import harmonized, matched_names
from lablake.plans.catalogue import harmonize_exam_catalog

# Made up for the test: names as laboratories might type them, and what they mean.
LABELLED = [
    ("PCR PARA SARS-COV-2", "Resultado", "sars_cov_2_pcr"), ("Pesquisa de coronavírus por PCR", "", "sars_cov_2_pcr"),
    ("RT-PCR COVID-19", None, "sars_cov_2_pcr"), ("Corona vírus PCR (COVID19)", "SARS-CoV2", "sars_cov_2_pcr"),
    ("Teste rápido", "Antigeno COVID-19", "sars_cov_2_antigen"), ("Anticorpos IgG anti-SARS-CoV-2", "Índice IgG", "sars_cov_2_igg"),
    ("SOROLOGIA IGM SARS-COV-2", "IgM", "sars_cov_2_igm"), ("Sorologia IgA SARS-CoV-2", "IgA", None),
    ("GLICOSE JEJUM", "Glicose", "glucose"), ("Glicoze", "", "glucose"), ("CREATININA SÉRICA", "creatinia", "creatinine"),
    ("Feritina", "Resultado", "ferritin"), ("D-DÍMERO", "", "d_dimer"), ("Dimeros D", "Dímero", "d_dimer"),
    ("PROTEINA C REATIVA", "PCR ultrassensível", "c_reactive_protein"), ("Proteína C-Reactiva", "", "c_reactive_protein"),
    ("Proteína C", "Atividade", None), ("Hemograma completo", "Hemoglobina", "haemoglobin"), ("HEMOGRAMA", "Hematocrito", "haematocrit"),
    ("HEMOGRAMA", "Leucócitos totais", "leukocytes"), ("HEMOGRAMA", "Linfócitos", "lymphocytes"), ("HEMOGRAMA", "PLAQUETAS", "platelets"),
    ("HEMOGRAMA", "", None), ("TSH", "Hormônio tireoestimulante", None), ("", "", None), (None, None, None), ("Ureia", "Ureia", None),
]


def test_precision_and_recall_on_labelled_names(spark):
    names = spark.createDataFrame([r[:2] for r in LABELLED], "de_exame string, de_analito string")
    found = {(r.de_exame, r.de_analito): r.code for r in matched_names(names.union(names)).collect()}
    wrong = [(exam, analyte, found.get((exam, analyte))) for exam, analyte, code in LABELLED if found.get((exam, analyte)) != code]
    right = sum(code is not None and found.get((exam, analyte)) == code for exam, analyte, code in LABELLED)
    assert right >= 0.95 * len(found), wrong
    assert right >= 0.9 * sum(code is not None for *_, code in LABELLED), wrong


def test_results_are_converted_to_the_unit_of_the_catalogue(spark):
    rows = [("A", "Proteína C-reativa", "", "mg/dL", "1,5"), ("A", "Proteína C-reativa", "", "mg/dL", " 2.5"), ("A", "Proteína C-reativa", "", "mg/dL", "<5"),
            ("B", "PROTEINA C REATIVA", None, "mg/L", "20"), ("B", "DIMERO D", "", "µg/mL  FEU", "0.5"), ("B", "HEMOGRAMA", "Leucócitos", "%", "7"),
            ("B", "TSH", "", None, None)]
    exams = spark.createDataFrame(rows, "id_entidade string, de_exame string, de_analito string, cd_unidade string, de_resultado string")
    got = {(r.id_entidade, r.de_exame): tuple(r)[4:] for r in harmonized(exams).collect()}
    assert got == {
        ("A", "Proteína C-reativa"): ("c_reactive_protein", 1.0, "mg/l", 10.0, 3, 2, 20.0),
        ("B", "PROTEINA C REATIVA"): ("c_reactive_protein", 1.0, "mg/l", 1.0, 1, 1, 20.0),
        ("B", "DIMERO D"): ("d_dimer", 1.0, "ng/ml", 1000.0, 1, 1, 500.0),
        ("B", "HEMOGRAMA"): ("leukocytes", 1.0, None, None, 1, 1, None),
        ("B", "TSH"): (None, None, None, None, 1, 0, None),
    }
    assert harmonized(exams.limit(0)).isEmpty()


def test_every_exam_is_counted_and_named_ones_are_found(spark, sf001):
    catalogue = harmonize_exam_catalog(spark, sf001).cache()
    assert catalogue.agg(F.sum("rows")).first()[0] == spark.read.parquet(f"{sf001}/raw_exams.parquet").count()
    named = catalogue.where("de_exame <> '' AND de_analito <> ''")
    assert [r.de_analito for r in named.where("code IS NULL").select("de_analito").distinct().collect()] == []
