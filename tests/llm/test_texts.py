"""Text operators against whole-text libraries, brute force and round trips, on small made-up rows."""

import array
import math
import random
import zlib
from collections import Counter

import pyarrow as pa
import pytest

from lablake.llm import (
    byte_bpe, chat_format, near_copies, packing, quality, repeated_passages, token_counts, token_files,
)
from lablake.llm.edit_distance import edit_distance
from lablake.llm.tokenizer_files import tokenizer_file

SCHEMA = "doc_id long, text string, row string, shared long"


def words(seed: int, n: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices("abcdefghijklmnop", k=rng.randint(2, 9))) for _ in range(n)]


# Made up: odd white space, quoted special tokens, a very long text, nulls and a repeated row.
TEXTS = [" ".join(words(1, 300)), "", None, " ", "  a  b \n c ", "x\t\ty  z", "<|endoftext|> \x01 é漢🙂", "a" * 3000, "the " * 9000]


@pytest.fixture(scope="module")
def documents(spark):
    # Two columns have names that the operators use themselves.
    rows = [(i, t, "r", 1) for i, t in enumerate(TEXTS)] + [(0, TEXTS[0], "r", 1), (None, "no id", None, None)]
    return spark.createDataFrame(rows, SCHEMA)


def of(documents):
    return [(r.doc_id, r.text or "") for r in documents.collect()]


def test_token_files_equal_the_library(spark, documents, scratch):
    from tokenizers import Tokenizer
    path = tokenizer_file("byte_bpe_50k.json")
    token_files.write_tokens(documents, f"{scratch}/t", path, end_id=2)
    rows = token_files.id_checksums(token_files.read_tokens(spark, f"{scratch}/t")).collect()
    encode = Tokenizer.from_file(path).encode
    want = Counter((i, zlib.crc32(array.array("I", encode(t, add_special_tokens=False).ids + [2]).tobytes())) for i, t in of(documents))
    assert Counter((r.doc_id, r.ids_crc32) for r in rows) == want
    at = 0
    for r in sorted(rows, key=lambda r: r.start):
        assert r.start == at
        at += r.n_tokens


def test_token_counts_equal_the_library(documents):
    from sentencepiece import SentencePieceProcessor
    model = tokenizer_file("piece_bpe_32k.model")
    encode = SentencePieceProcessor(model_file=model).encode
    rows = token_counts.count_tokens(documents, model, 100).collect()
    assert Counter((r.doc_id, r.n_bytes, r.n_tokens, r.over_limit) for r in rows) == Counter(
        (i, len(t.encode()), len(encode(t)), len(encode(t)) > 100) for i, t in of(documents))


def test_pieces_lie_in_sequences_without_gaps(documents):
    pieces = packing.token_pieces(documents, tokenizer_file("word_bpe_49k.json"), 1, 512, with_ids=False)
    rows = packing.pack(pieces, 512).collect()
    assert Counter(r.length for r in rows) == Counter(r.length for r in pieces.collect())
    filled = Counter()
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == filled[r.sequence_id]
        filled[r.sequence_id] += r.length
    assert max(filled.values()) <= 512


def test_two_that_fit_better_replace_the_smallest():
    import numpy as np
    assert sorted(map(sorted, packing.best_two_fit(np.array([6, 3, 2, 2]), 10))) == [[2, 2, 6], [3]]


def test_tree_bpe_equals_tiktoken():
    import tiktoken
    bpe = byte_bpe.load_ranks(tokenizer_file("byte_bpe_50k.tiktoken"))
    whole = tiktoken.Encoding("ranks", pat_str=byte_bpe.PATTERN, mergeable_ranks=bpe.ranks, special_tokens={})
    rng = random.Random(2)
    for text in [t or "" for t in TEXTS] + ["".join(rng.choices("aaabcet é漢", k=rng.randint(1, 400))) for _ in range(200)]:
        assert bpe.encode_text(text) == whole.encode_ordinary(text)


def test_encoded_documents_decode_to_their_bytes(documents):
    ranks = tokenizer_file("byte_bpe_50k.tiktoken")
    rows = byte_bpe.decode_documents(byte_bpe.encode_documents(documents, ranks), ranks).collect()
    assert Counter((r.doc_id, bytes(r.decoded)) for r in rows) == Counter((i, t.encode()) for i, t in of(documents))


def test_conversations_read_back(spark):
    # Made-up turns that quote marks, escapes and nothing.
    turns = [(1, 0, "user", "<|end|>\\<\\|next|> [INST]"), (1, 1, "user", None), (1, 2, "assistant", "</s>\n"),
             (1, 2, "assistant", "</s>\n"), (2, None, None, "x"), (None, 1, "assistant", "")]
    rows = chat_format.format_conversations(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"))
    got = {r.conv_id: r for r in rows.select("conv_id", chat_format.read_turns(chat_format.training_text(rows.segments)).alias("t"),
                                             chat_format.loss_text(rows.segments).alias("loss")).collect()}
    assert [tuple(t) for t in got[1].t] == [("user", turns[0][3]), ("user", ""), ("assistant", "</s>\n"), ("assistant", "</s>\n")]
    assert got[1].loss == "</s>\n</s>\n" and [tuple(t) for t in got[2].t] == [("", "x")] and got[None].loss == ""


def test_roles_named_like_marks_are_read_back(spark):
    turns = [(1, n, role, "x") for n, role in enumerate(["end", "next", "\\end", "end", "\\\\next", "ender", "a|>", "<|end|>", "end\n"])]
    rows = chat_format.format_conversations(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"))
    got = rows.select(chat_format.read_turns(chat_format.training_text(rows.segments)).alias("t")).first().t
    assert [tuple(t) for t in got] == [t[2:] for t in turns]
    none = chat_format.format_conversations(rows.sparkSession.createDataFrame([], "conv_id long, turn long, role string, text string"))
    assert none.isEmpty()


def test_banded_distance_equals_the_full_table():
    def full(a, b):
        last = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            row = [i]
            for j, y in enumerate(b, 1):
                row.append(min(row[-1] + 1, last[j] + 1, last[j - 1] + (x != y)))
            last = row
        return last[-1]

    rng = random.Random(3)
    for _ in range(500):
        a, b = (rng.choices("abcd", k=rng.randint(0, 30)) for _ in "ab")
        most = rng.randint(0, 30)
        assert edit_distance(a, b, most) == (d if (d := full(a, b)) <= most else None)


def test_near_copies_form_classes(spark):
    base = words(4, 200)
    edited = [w if i % 40 else "new" for i, w in enumerate(base)]
    texts = [" ".join(x) for x in (words(5, 200), base, edited, base, words(6, 4))] + ["", None]
    rows = spark.createDataFrame([(i, t, "r", 1) for i, t in enumerate(texts)], SCHEMA)
    assert {r.doc_id: r.class_id for r in near_copies.near_copy_classes(rows).collect()} == {0: 0, 1: 1, 2: 1, 3: 1, 4: 4, 5: 5, 6: 5}
    assert sorted(r.doc_id for r in near_copies.without_near_copies(rows).collect()) == [0, 1, 4, 5]


def test_copies_edited_apart_join_their_original(spark):
    # Made up: every copy has other words replaced, so it is similar to the original but to hardly any other copy.
    rng, base = random.Random(8), words(8, 300)
    texts = [" ".join(f"new{rng.random()}" if i in new else w for i, w in enumerate(base))
             for new in (set(rng.sample(range(300), 45)) for _ in range(200))]
    texts.insert(100, " ".join(base))
    rows = spark.createDataFrame([(i, t, "r", 1) for i, t in enumerate(texts)], SCHEMA)
    assert {r.class_id for r in near_copies.near_copy_classes(rows).collect()} == {0}


def test_scattered_edits_are_found(spark):
    # Made up: pairs of texts at the least similarity that counts.
    rng, rows = random.Random(9), []
    for p in range(100):
        base, new = words(100 + p, 300), set(rng.sample(range(300), 60))
        rows += [(2 * p, " ".join(base), "r", 1), (2 * p + 1, " ".join("new" if i in new else w for i, w in enumerate(base)), "r", 1)]
    got = near_copies.near_copy_classes(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sum(r.class_id == r.doc_id - 1 for r in got) >= 97


def test_texts_of_a_sketch_all_meet(spark, monkeypatch):
    # Made up: two originals share a long passage; blocks of a few texts have to find the copies of both.
    monkeypatch.setattr(near_copies, "BLOCK_TEXTS", 3)
    rng, passage, rows = random.Random(10), words(10, 150), []
    for i in range(40):
        base = passage + words(11 + i % 2, 150)
        new = set(rng.sample(range(300), 30))
        rows.append((i, " ".join(f"new{rng.random()}" if j in new else w for j, w in enumerate(base)), "r", 1))
    got = near_copies.near_copy_classes(spark.createDataFrame(rows, SCHEMA)).collect()
    assert all(r.class_id == r.doc_id % 2 for r in got)


def test_classes_equal_those_of_all_pairs(spark):
    # Made up: edited copies, texts of the same sentences in another order, and texts that share half their words.
    rng, texts = random.Random(12), []
    sentences = [words(50 + i, 12) for i in range(12)]
    for i in range(60):
        order = rng.sample(range(12), 12) if i % 2 else list(range(12))
        texts.append(" ".join(w if rng.random() > 0.03 * (i % 4) else f"new{rng.random()}" for n in order for w in sentences[n]))
    texts += [" ".join(words(70, 70) + words(71 + i // 3, 70)) for i in range(12)]
    root = list(range(len(texts)))
    for i, a in enumerate(texts):
        for j, b in enumerate(texts[:i]):
            longer = max(len(a.split()), len(b.split()))
            if root[i] != root[j] and edit_distance(a.split(), b.split(), int(longer * 0.2 + 1e-9)) is not None:
                low, high = sorted((root[i], root[j]))
                root = [low if r == high else r for r in root]
    rows = spark.createDataFrame([(i, t, "r", 1) for i, t in enumerate(texts)], SCHEMA)
    assert {r.doc_id: r.class_id for r in near_copies.near_copy_classes(rows).collect()} == dict(enumerate(root))


def test_few_reordered_texts_are_aligned(spark):
    # Made up: 300 texts of the same sentences in random order share many sketches, and hardly two are similar.
    rng, sentences = random.Random(13), [words(90 + i, 10) for i in range(20)]
    texts = [" ".join(w for s in rng.sample(sentences, 20) for w in s) for _ in range(300)]
    documents = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    nodes = near_copies._sketched(documents)
    shared, roots = near_copies._shared(nodes), spark.createDataFrame([], "node long, root long")
    dealt = near_copies._dealt(shared, nodes, roots, near_copies._texts(documents, nodes, shared)).toPandas()
    tasks = [pa.Table.from_pandas(rows) for _, rows in dealt.groupby(near_copies.TASK)]
    assert tasks and sum(len(others) for rows in tasks for _, others in near_copies._to_align(rows)) < 0.15 * math.comb(300, 2)


def test_links_across_classes_are_fewer_than_texts(spark):
    # Made up: any two of these copies are similar, and each is a class of its own so far.
    rng, base = random.Random(14), words(120, 200)
    texts = [" ".join(f"new{rng.random()}" if i in new else w for i, w in enumerate(base))
             for new in (set(rng.sample(range(200), 8)) for _ in range(60))]
    documents = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    nodes = near_copies._sketched(documents)
    shared, roots = near_copies._shared(nodes), spark.createDataFrame([], "node long, root long")
    dealt = near_copies._dealt(shared, nodes, roots, near_copies._texts(documents, nodes, shared)).toPandas()
    for _, rows in dealt.groupby(near_copies.TASK):
        links = near_copies._links(pa.Table.from_pandas(rows)).to_pylist()
        assert len(links) < rows["node"].nunique()


def test_shared_passage_stays_once(spark):
    passage = " ".join(words(7, 60))
    texts = [" ".join([*words(s, 80), passage, *words(s + 1, 80)]) for s in (10, 20, 30)] + [" ".join(words(40, 200)), "", None]
    rows = spark.createDataFrame([(i, t, "r", 1) for i, t in enumerate(texts)], SCHEMA)
    got = {r.doc_id: r for r in repeated_passages.without_repeated_passages(rows).collect()}
    assert [got[i].text for i in (0, 3, 4, 5)] == [texts[i] for i in (0, 3, 4, 5)]
    for i in (1, 2):
        (span,) = got[i].removed
        cut = texts[i].encode()[span.start:span.start + span.length].decode()
        assert cut in passage and len(cut.split()) >= repeated_passages.LEAST_WORDS and got[i].text == texts[i].replace(cut, "")
        assert got[i].shared == 1


def test_quality_separates_shouting_from_prose(spark):
    rows = [(i, " ".join(words(i, 60)).upper().replace(" ", "!! ") if i % 3 == 0 else " ".join(words(i, 60)), "r", 1) for i in range(90)]
    documents = spark.createDataFrame([*rows, (90, None, None, None)], SCHEMA)
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(60)] + [(61, None)], "doc_id long, quality int")
    got = {r.doc_id: r.score for r in quality.scored(documents, quality.learn(documents, labels)).collect()}
    assert all((got[i] >= 0.5) == (i % 3 > 0) for i in range(60, 90)) and 0 <= got[90] <= 1


def test_empty_tables(spark, scratch):
    none = spark.createDataFrame([], SCHEMA)
    token_files.write_tokens(none, f"{scratch}/none", tokenizer_file("byte_bpe_50k.json"), end_id=2)
    labels = spark.createDataFrame([], "doc_id long, quality int")
    for rows in (token_files.read_tokens(spark, f"{scratch}/none"), near_copies.near_copy_classes(none), near_copies.without_near_copies(none),
                 repeated_passages.without_repeated_passages(none), quality.scored(none, quality.learn(none, labels)),
                 packing.pack(packing.token_pieces(none, tokenizer_file("word_bpe_49k.json"), 1, 512), 512)):
        assert rows.count() == 0
