"""Removal of repeated strings against a direct search."""

import random
from collections import Counter

import pytest

from lablake.llm import repeated_strings as strings


def direct(texts, length):
    """What is left of each text, by looking at every string."""
    texts = [(t or "").encode() for t in texts]
    counts = Counter(t[i:i + length] for t in texts for i in range(len(t) - length + 1))
    for t in texts:
        gone = {j for i in range(len(t) - length + 1) if counts[t[i:i + length]] > 1 for j in range(i, i + length)}
        yield bytes(b for i, b in enumerate(t) if i not in gone), len(gone)


@pytest.mark.parametrize("part_bytes", [1 << 20, 3000])
def test_removal_equals_a_direct_search(spark, part_bytes):
    rng = random.Random(part_bytes)
    some = lambda n, letters="abcdé ": "".join(rng.choices(letters, k=n))
    # Made-up texts: shared passages in other surroundings, edited copies, periodic and very long texts.
    passages = [some(n) for n in (25, 30, 45, 90)]
    texts = [some(rng.randint(0, 60)) + rng.choice(passages) + some(rng.randint(0, 60)) for _ in range(80)]
    base = some(300)
    texts += [base[:i] + "#" + base[i + 1:] for i in rng.sample(range(300), 25)]
    texts += ["ab" * 60, "a" * 100, some(20), None, "", "", texts[0], texts[0], some(20_000, "abcdefgh"), passages[3] * 2]
    rows = [(i, t, "x", 1) for i, t in enumerate(texts)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, digest string, kept int").repartition(6)
    found = strings.without_repeated_strings(documents, 30, part_bytes).orderBy("doc_id").collect()
    assert [(bytes(r.kept), sum(s.length for s in r.removed)) for r in found] == list(direct(texts, 30))
    assert found[0].digest == "x" and [r.text for r in found] == texts
    for r in found:
        edges = [(s.start, s.start + s.length) for s in r.removed]
        assert all(a[1] < b[0] for a, b in zip(edges, edges[1:]))


def test_empty_table(spark):
    assert strings.without_repeated_strings(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_texts_are_moved_once(spark, monkeypatch):
    joined, join = [], strings.join_counted
    monkeypatch.setattr(strings, "join_counted", lambda rows, *others: joined.append(rows.schema) or join(rows, *others))
    documents = spark.createDataFrame([(0, "a" * 50), (1, None)], "doc_id long, text string")
    assert [bytes(r.kept) for r in strings.without_repeated_strings(documents, 30).orderBy("doc_id").collect()] == [b"", b""]
    assert all(schema.simpleString().count("text:") <= 1 for schema in joined)


def test_merge_of_runs_is_sorted():
    rng = random.Random(1)
    runs = [sorted(bytes(rng.choices(b"ab", k=rng.randint(1, 9))) for _ in range(rng.randint(0, 30))) for _ in range(7)]
    coded = [iter([(strings.first_difference(a, b, 0), strings.Suffix(b, b"", None, None)) for a, b in zip([b"", *run], run)]) for run in runs]
    found = list(strings.merged(coded))
    assert [s.after for _, s in found] == sorted(s for run in runs for s in run)
    assert [n for n, _ in found][1:] == [strings.first_difference(a.after, b.after, 0) for (_, a), (_, b) in zip(found, found[1:])]
