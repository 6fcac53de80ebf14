"""Phrase counts and scores against a direct count."""

import random
import re
from collections import Counter

import numpy as np

from lablake.llm import phrases


def direct(rows, least, top):
    """The same collocations, counted phrase by phrase."""
    counts, totals, found = Counter(), Counter(), {}
    for lang, text in rows:
        lang = lang or "und"
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0a-\x0d]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for i in range(len(words)):
                for j in range(i + 1, min(i + 5, len(words)) + 1):
                    counts[lang, tuple(words[i:j])] += 1
    candidates = {key: a for key, a in counts.items() if len(key[1]) > 1 and a >= least}
    for (lang, phrase), a in candidates.items():
        if any(g == lang and len(p) > len(phrase) and b >= a and any(p[i:i + len(phrase)] == phrase for i in range(len(p)))
               for (g, p), b in candidates.items()):
            continue
        cuts = []
        for k in range(1, len(phrase)):
            left, right = counts[lang, phrase[:k]], counts[lang, phrase[k:]]
            cuts.append((1000 * a * totals[lang] // (left * right), k, left, right))
        score, _, left, right = min(cuts)
        found.setdefault(lang, []).append((-score, -a, " ".join(phrase).encode(), left, right))
    return {(lang, n, p.decode(), -a, left, right, totals[lang], -score)
            for lang, rows in found.items() for n, (score, a, p, left, right) in enumerate(sorted(rows)[:top], 1)}


def test_collocations_equal_a_direct_count(spark):
    rng = random.Random(2)
    words = ["the", "The", "a", "é", "b'", "\x0b", "x y", "日本", "of", "of the"]
    # Made-up texts with punctuation, tabs, repeated rows, nulls and one very long text.
    text = lambda n: "".join(rng.choice(words) + rng.choice([" ", " ", " ", "\t ", ". ", ",", "\n"]) for _ in range(n))
    rows = [(rng.choice(["pt", "en", None]), text(rng.randint(0, 40))) for _ in range(120)]
    rows += [rows[0]] * 5 + [("pt", None), ("en", ""), (None, "..."), ("xx", "one"), ("en", text(5000))]
    documents = spark.createDataFrame([(*r, 1, "x") for r in rows], "lang string, text string, score long, phrase string").repartition(5)
    for least, top in ((3, 1000), (12, 7)):
        found = phrases.collocations(documents, least, top=top).collect()
        assert len(found) > 10 and {tuple(r) for r in found} == direct(rows, least, top)
    assert phrases.collocations(documents.limit(0)).count() == 0


def test_equal_parts_are_counts():
    rows = np.array([[0] * 6, [1, 1, 1, 1, 2, 2], [3, 3, 3, 3, 3, 3], [4, 4, 4, 5, 4, 4], [6, 6, 7, 6, -1, -1], [-1] * 6])
    counts = np.array([2, 3, 1, 9, 1, 1])
    found = {(tuple(rows[:depth + 1, column]), n) for column, depth, n in phrases.frequent(rows, counts, 5)}
    assert found == {((0, 1, 3, 4), 6), ((0, 1, 3, 4, 6), 5), ((0, 1, 3, 5), 9), ((0, 1, 3, 5, 6), 9)}
