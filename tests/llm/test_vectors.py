"""Vector searches against brute force on made-up vectors with odd rows."""

import numpy as np

from lablake.llm import exact_topk, vector_search, vectors as V

SCHEMA = "id long, vector array<double>, label int"


def rows_of(spark, whole: bool):
    vectors = np.random.default_rng(5).normal(size=(400, 8)) * 20
    vectors = np.floor(vectors) if whole else vectors
    # Copies of one vector make up a third of the table.
    vectors[:130] = vectors[0]
    odd = [(900, None, 1), (901, [1.0, None] + [0.0] * 6, 1), (3, vectors[3].tolist(), 1)]
    return vectors, spark.createDataFrame([(i, v.tolist(), 0) for i, v in enumerate(vectors)] + odd, SCHEMA)


def best(vectors, query, k):
    scores = vectors @ vectors[query]
    order = np.lexsort((np.arange(len(vectors)), -scores.round(9)))
    return [int(i) for i in order if i != query][:k]


def test_exact_search_equals_brute_force(spark):
    vectors, rows = rows_of(spark, whole=True)
    got = {}
    for r in exact_topk.largest_products(rows, rows.where("id % 50 = 0"), 5).orderBy("rank").collect():
        got.setdefault(r.query_id, []).append(r.vec_id)
    assert got == {q: best(vectors, q, 5) for q in [*range(0, 400, 50)]}


def test_approximate_search_finds_most(spark):
    vectors, rows = rows_of(spark, whole=False)
    got = {}
    for r in vector_search.nearest(rows, rows.where("id % 20 = 0"), 10).collect():
        got.setdefault(r.query_id, set()).add(r.vec_id)
    hits = [len(got[q] & set(best(vectors, q, 10))) for q in range(0, 400, 20)]
    assert sum(hits) >= 0.9 * 10 * len(hits)


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert exact_topk.largest_products(none, none, 5).count() == 0 and vector_search.nearest(none, none, 5).count() == 0


def test_copied_blocks_are_never_broadcast(spark):
    blocks = lambda name: spark.createDataFrame([(i, [i]) for i in range(4)], f"{name} int, rows array<long>")
    pairs = V.met(blocks("tile"), 4, blocks("group"), 4)
    assert "Broadcast" not in pairs._jdf.queryExecution().executedPlan().toString()
    assert sorted((r.tile, r.group, r.rows[0], r.queries[0]) for r in pairs.collect()) == \
        [(t, g, t, g) for t in range(4) for g in range(4)]
