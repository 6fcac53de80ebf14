"""Whole-pipeline invariants over the sample tables."""

import pytest
from pyspark.sql import functions as F

from lablake.operators import curation
from lablake.operators import lines as L
from lablake.sources.loose import with_member_fields
from lablake.sources.tables import read_table

FOLDERS = ["sf0.01", "odd"]


@pytest.mark.parametrize("name", FOLDERS)
def test_hot_and_rejected_partition_raw(spark, data_root, name):
    folder = f"{data_root}/{name}"
    for kind, flag in (("raw_patients", curation.curate_patients), ("raw_exams", curation.curate_exams)):
        raw = read_table(spark, folder, kind)
        flagged = flag(raw)
        counts = flagged.agg(F.count(F.lit(1)), F.sum(F.col("accepted").cast("int")),
                             F.sum((~F.col("accepted") & (F.size("reject_reasons") > 0)).cast("int"))).first()
        assert counts[0] == raw.count() and counts[1] + counts[2] == counts[0]


@pytest.mark.parametrize("name", FOLDERS)
def test_lines_are_parsed_or_quarantined(spark, data_root, name):
    lines = with_member_fields(read_table(spark, f"{data_root}/{name}", "member_lines"))
    data = lines.where((F.col("line_no") > 0) & F.col("object").isin("pacientes", "exames"))
    classified = L.classify(data)
    bad = classified.where(F.col("reason").isNotNull()).count()
    good_p = L.bind_patients(classified.where(F.col("reason").isNull() & (F.col("object") == "pacientes"))).count()
    good_e = L.bind_exams(classified.where(F.col("reason").isNull() & (F.col("object") == "exames"))).count()
    assert bad + good_p + good_e == data.count()


PATIENT_LINES = """
SELECT concat_ws('|',
  CASE WHEN c_custkey % 97 = 0 THEN '' ELSE 'P' || CAST(c_custkey AS STRING) END,
  CASE WHEN c_custkey % 2 = 0 THEN 'F' ELSE 'M' END,
  CASE WHEN c_custkey % 53 = 0 THEN '' WHEN c_custkey % 19 = 0 THEN 'AAAA'
       ELSE CAST(1930 + c_custkey % 85 AS STRING) END,
  CASE WHEN c_custkey % 41 = 0 THEN '' WHEN c_nationkey < 12 THEN 'SP' WHEN c_nationkey < 19 THEN 'RJ' ELSE 'MG' END,
  CASE WHEN c_custkey % 59 = 0 THEN '' WHEN c_custkey % 7 = 0 THEN 'MMMM' ELSE 'CIDADE ' || CAST(c_nationkey AS STRING) END,
  CASE WHEN c_custkey % 5 = 0 THEN 'CCCC' ELSE lpad(CAST(c_custkey % 1000 AS STRING), 5, '0') END,
  CASE WHEN c_custkey % 61 = 0 THEN '' ELSE 'BR' END) AS line
FROM customer"""

EXAM_LINES = """
SELECT concat_ws('|',
  CASE WHEN o_orderkey % 101 = 0 THEN '' WHEN o_orderkey % 103 = 0 THEN 'X' || CAST(o_custkey AS STRING)
       ELSE 'P' || CAST(o_custkey AS STRING) END,
  CASE WHEN o_orderkey % 43 = 0 THEN ''
       ELSE CAST(day(o_orderdate) AS STRING) || '/' || lpad(CAST(month(o_orderdate) AS STRING), 2, '0')
            || '/' || CAST(year(o_orderdate) AS STRING) END,
  CASE WHEN o_orderkey % 47 = 0 THEN '' WHEN o_orderstatus = 'F' THEN 'LAB' ELSE 'HOSP' END,
  CASE WHEN o_orderkey % 67 = 0 THEN '' ELSE o_orderpriority END,
  'ANALITO ' || CAST(o_orderkey % 9 AS STRING),
  CASE WHEN o_orderkey % 29 = 0 THEN '' WHEN o_orderkey % 31 = 0 THEN '   '
       WHEN o_orderkey % 3 = 0 THEN '  NÃO   Detectado ' WHEN o_orderkey % 3 = 1 THEN 'DETECTADO'
       ELSE CAST(o_orderkey % 200 AS STRING) || ',5' END,
  CASE WHEN o_orderkey % 3 = 2 THEN 'mg/dL' ELSE '' END,
  CASE WHEN o_orderkey % 3 = 2 THEN '70 a 99' ELSE 'Não detectado' END) AS line
FROM orders WHERE o_custkey % 11 <> 0"""


def test_quarantine_summary_agrees_with_ledgers(spark, sf001):
    from lablake.plans import ingest
    summary = ingest.quarantine_summary(spark, sf001)
    ledger = ingest.ingest_deliveries(spark, sf001).where(F.col("status") == "ingested")
    loose = ingest.ingest_loose_members(spark, sf001).where(F.col("status") == "ingested")
    by_source = {r.source: r.lines for r in summary.groupBy("source").agg(F.sum("lines").alias("lines")).collect()}
    assert by_source["archive"] == ledger.agg(F.sum("malformed_rows")).first()[0]
    assert by_source["loose"] == loose.agg(F.sum("malformed_rows")).first()[0]
