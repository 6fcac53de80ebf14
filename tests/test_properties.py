"""Queries without SQL: brute-force versions, exact round trips and error bounds."""

import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from lablake import schemas
from lablake.operators import classify, curation, estimates, linkage
from lablake.plans import classify as C
from lablake.plans import estimates as E
from lablake.sinks import exports
from lablake.sources.tables import read_table
from tests.helpers import rows_of


def test_csv_and_json_round_trip_tricky_values(spark, tmp_path):
    # Made-up values with separators, quotes, line breaks, padding, accents and NULLs.
    rows = [("sp", "a,b", ' "q" ', "x\ny", "r\r\nz", "", None, "  pad  ", "ção", "\\", "é,\"", None, "", "t", "u", "v")]
    df = spark.createDataFrame(rows, schemas.SERVICE_WITH_OUTPUT)
    exports.write_csv(df, str(tmp_path / "csv"))
    back = exports.read_csv_text(spark, str(tmp_path / "csv"), df.columns)
    assert [tuple(r) for r in back.collect()] == [tuple("" if v is None else v for v in rows[0])]
    exports.write_json_lines(df, str(tmp_path / "json"))
    text = "".join(p.read_text("utf-8") for p in (tmp_path / "json").glob("*.json"))
    assert '"cd_cepreduzido":null' in text and '"de_exame":null' in text and "ção" in text
    assert [tuple(r) for r in exports.read_json_lines(spark, str(tmp_path / "json"), df.schema).collect()] == rows


def test_json_export_is_compressed(spark, tmp_path):
    rows = [("sp", *[None] * 15)] * 200
    df = spark.createDataFrame(rows, schemas.SERVICE_WITH_OUTPUT).coalesce(1)
    exports.write_json_lines(df, str(tmp_path / "json"), "gzip")
    [part] = (tmp_path / "json").glob("*.json.gz")
    assert part.stat().st_size < 200 * 16
    assert [tuple(r) for r in exports.read_json_lines(spark, str(tmp_path / "json"), df.schema).collect()] == rows


def _union_find_clusters(pairs_by_sig, nodes):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    for members in pairs_by_sig.values():
        members = sorted(members)
        for m in members[1:]:
            a, b = find(members[0]), find(m)
            if a != b:
                parent[max(a, b)] = min(a, b)
    comps = defaultdict(list)
    for n in nodes:
        comps[find(n)].append(n)
    return {n: (min(c), len(c)) for c in comps.values() for n in c}


@pytest.mark.parametrize("folder_name", ["sf0.1", "odd"])
def test_linkage_matches_union_find(spark, data_root, folder_name):
    hot = curation.hot_patients(read_table(spark, f"{data_root}/{folder_name}", "raw_patients"))
    got = {(r.id_entidade, r.id_paciente): (r.cluster_id, r.cluster_size) for r in linkage.link_patients(hot).collect()}
    rows = hot.collect()
    nodes = {f"{r.id_entidade}|{r.id_paciente}" for r in rows}
    by_sig = defaultdict(set)
    for r in rows:
        ok = (r.ic_sexo in ("F", "M") and r.aa_nascimento is not None and len(r.aa_nascimento) == 4
              and r.aa_nascimento.isascii() and r.aa_nascimento.isdigit()
              and r.cd_municipio not in (None, "", "HIDDEN") and r.cd_cepreduzido not in (None, "", "HIDDEN"))
        if ok:
            by_sig[(r.ic_sexo, r.aa_nascimento, r.cd_municipio, r.cd_cepreduzido)].add(f"{r.id_entidade}|{r.id_paciente}")
    want = _union_find_clusters(by_sig, nodes)
    assert {f"{k[0]}|{k[1]}": v for k, v in got.items()} == want


def test_linkage_chain_needs_several_rounds(spark):
    # A chain a-b-c-d linked pairwise through different made-up signatures.
    rows = [("E", n, "F", "1980", city, "01000", "BR", "SP", None, None) for n, city in
            [("a", "C1"), ("b", "C1"), ("b", "C2"), ("c", "C2"), ("c", "C3"), ("d", "C3"), ("e", "C9")]]
    df = spark.createDataFrame(rows, "id_entidade string, id_paciente string, ic_sexo string, aa_nascimento string, "
                                     "cd_municipio string, cd_cepreduzido string, cd_pais string, cd_uf string, "
                                     "data_carga date, delivery string")
    got = {r.id_paciente: (r.cluster_id, r.cluster_size) for r in linkage.link_patients(df).collect()}
    assert got == {"a": ("E|a", 4), "b": ("E|a", 4), "c": ("E|a", 4), "d": ("E|a", 4), "e": ("E|e", 1)}


def test_approx_distinct_within_five_percent(spark, data_root):
    raw = read_table(spark, f"{data_root}/sf0.1", "raw_exams")
    exact = {r[0]: r[1] for r in raw.groupBy("id_entidade").agg(F.countDistinct("id_paciente")).collect()}
    for r in estimates.approx_distinct_patients(raw).collect():
        assert abs(r.approx_patients - exact[r.id_entidade]) <= 0.05 * exact[r.id_entidade]


def test_quantiles_within_rank_tolerance(spark, data_root):
    hot = curation.hot_exams(read_table(spark, f"{data_root}/sf0.01", "raw_exams"))
    got = {(r.de_exame, r.de_analito): r for r in estimates.approx_result_quantiles(hot).collect()}
    from lablake.functions import numeric_value
    values = defaultdict(list)
    for r in hot.select("de_exame", "de_analito", numeric_value("de_resultado").alias("v")).collect():
        if r.v is not None:
            values[(r.de_exame, r.de_analito)].append(r.v)
    assert set(got) == set(values)
    for key, vs in values.items():
        vs.sort()
        n = len(vs)
        assert got[key].numeric_rows == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            target = math.ceil(q * n)
            v = got[key][col]
            ranks = [i + 1 for i, x in enumerate(vs) if x == v]
            assert ranks and min(abs(rk - target) for rk in ranks) <= 0.01 * n + 1e-9


def test_top_exam_names_are_exact_counts(spark, sf001):
    hot = curation.hot_exams(read_table(spark, sf001, "raw_exams"))
    got = estimates.top_exam_names(hot).collect()
    from lablake.functions import normalize_text
    exact = Counter(r[0] for r in hot.select(normalize_text("de_exame")).collect())
    assert len(got) == min(20, len(exact))
    kth = sorted(exact.values(), reverse=True)[len(got) - 1]
    for r in got:
        assert r.est_rows == exact[r.exam_name] and exact[r.exam_name] >= kth


@pytest.mark.parametrize("folder_name", ["sf0.01", "sf0.1"])
def test_classifier_held_out_accuracy(spark, data_root, folder_name):
    assert C.held_out_accuracy(spark, f"{data_root}/{folder_name}") >= 0.95


def test_classifier_ignores_case_and_spacing_and_reloads(spark, sf001, tmp_path):
    labels = read_table(spark, sf001, "result_labels")
    model = classify.fit(labels)
    # Made-up variants of the same results in different case and spacing.
    texts = spark.createDataFrame([("NÃO   DETECTADO",), ("não detectado",), ("  Detectado\t",), ("detectado",),
                                   ("12,5",), (" 12,5 ",), ("",), ("   ",)], "de_resultado string")
    got = [r.predicted_label for r in classify.predict(model, texts).collect()]
    assert got[0] == got[1] == "not_detected" and got[2] == got[3] == "detected"
    assert got[4] == got[5] == "numeric" and got[6] == got[7]
    model.write().overwrite().save(str(tmp_path / "m"))
    from pyspark.ml import PipelineModel
    again = [r.predicted_label for r in classify.predict(PipelineModel.load(str(tmp_path / "m")), texts).collect()]
    assert again == got


def test_classifier_labels_every_distinct_result(spark, sf001):
    out = C.classify_result_text(spark, sf001)
    raw = read_table(spark, sf001, "raw_exams").select("de_exame", "de_analito", "de_resultado").distinct()
    assert out.count() == raw.count()
    assert {r.label for r in out.select("label").distinct().collect()} <= set(classify.LABELS)


def test_linkage_long_chain(spark):
    # A made-up chain of 40 records, each sharing a city with the next.
    rows = []
    for i in range(40):
        name = f"n{i:02d}"
        rows.append(("E", name, "F", "1980", f"C{i}", "01000", "BR", "SP", None, None))
        rows.append(("E", name, "F", "1980", f"C{i + 1}", "01000", "BR", "SP", None, None))
    df = spark.createDataFrame(rows, "id_entidade string, id_paciente string, ic_sexo string, aa_nascimento string, "
                                     "cd_municipio string, cd_cepreduzido string, cd_pais string, cd_uf string, "
                                     "data_carga date, delivery string")
    got = {(r.cluster_id, r.cluster_size) for r in linkage.link_patients(df).collect()}
    assert got == {("E|n00", 40)}


def test_csv_header_in_every_file(spark, tmp_path):
    df = spark.range(40).selectExpr("CAST(id AS STRING) AS a", "'x' AS b").repartition(4)
    exports.write_csv(df, str(tmp_path / "csv"))
    parts = list((tmp_path / "csv").glob("part-*"))
    assert len(parts) >= 2
    assert all(p.read_text("utf-8").splitlines()[0] == "a,b" for p in parts)


def test_upsert_replaces_whole_deliveries_only(spark, sf001):
    from lablake.plans import ingest
    from lablake.session import work_dir
    lake = work_dir(spark, "upsert-check")
    ingest.ingest_archives(read_table(spark, sf001, "deliveries"), lake)
    new = ingest.read_raw(spark, lake)[1]
    existing = read_table(spark, sf001, "raw_exams")
    new_keys = new.select("id_entidade", "delivery").distinct()
    kept = existing.join(new_keys, ["id_entidade", "delivery"], "left_anti")
    want = rows_of(kept.unionByName(new).select(*schemas.RAW_EXAMS.fieldNames()))
    assert rows_of(ingest.upsert_raw_exams(spark, sf001)) == want
    # Merging the same batch again gives the same rows.
    assert rows_of(ingest.upsert_raw_exams(spark, sf001)) == want
