"""Near copies of documents by Order MinHash, verified by alignment.

Exact copies are gathered first.  Each distinct text is then sketched several
times: under a random order of its three-word runs, told apart by occurrence,
the two smallest are kept in the order in which the text has them.  Texts that
share a sketch share content in the same order, as texts a few edits apart do.
An alignment within a band decides whether their words are similar enough, and
what is linked forms a class.

Comparisons go in rounds, and each unites what it finds similar, so that few are
left for the next.  First every text meets one other, the text that shares most
sketches with it among those that share most with all; where copies were edited
apart, that is their original.  Then the texts that are still apart from the
others of this kind meet those.  Last, any two texts of a sketch that are not in
one class yet are compared, unless their words and the halves in which these stand
rule out enough similarity.  The task that holds them aligns them and returns only
the links that join classes, so its result never grows with the number of pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lablake.llm.components import components, join_counted
from lablake.llm.edit_distance import edit_distance
from lablake.llm.text_bytes import BLOCK_BYTES, TextBytes, mixed
from lablake.llm.words import blocks, text_column
from lablake.session import shared_root, work_dir

# Of pairs at the least similarity that counts, 98 % or more share one of so many sketches.
WORDS = 3
SKETCHES = 60
# One minus the edit distance in words, divided by the longer text's words.
SIMILARITY = 0.8
# Pairs whose texts one task aligns at a time.
SALT_PAIRS = 2000
# Words are counted by hash in so many bins.
BINS = 256
# Texts of a sketch that meet another such number of them in one task.
BLOCK_TEXTS = 1000
TASK = ["sketch", "block", "asking"]
DEALT = ["sketch", "node", "root", "major", "asks", "block", "asking"]
# Size of the table in which the words of two texts are matched.
WORD_PLACES = 1 << 20


def _labelled(hashes: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """Hashes that also tell the first, second and later occurrences within an owner apart."""
    own = mixed(hashes + owner.astype(np.uint64))
    repeated = np.flatnonzero(pd.Series(own).duplicated(keep=False).to_numpy())
    occurrence = np.zeros(len(hashes), np.uint64)
    occurrence[repeated] = pd.Series(own[repeated]).groupby(own[repeated]).cumcount().to_numpy().astype(np.uint64)
    return mixed(hashes + occurrence * np.uint64(0x9E3779B97F4A7C15))


def _runs(text: TextBytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of each text's runs of WORDS words, the same with occurrence, and how many each text has.

    A text with fewer words has one run of them all.
    """
    starts, ends, words = text.words()
    word = np.append(text.hashes(starts, ends), np.zeros(WORDS, np.uint64))
    at = np.arange(len(starts))
    left = np.repeat(np.cumsum(words), words) - at
    run = np.zeros(len(starts), np.uint64)
    for i in range(WORDS):
        run = run * np.uint64(0x100000001B3) + np.where(left > i, word[i:len(word) - WORDS + i], np.uint64(0))
    counts = np.where(words > 0, np.maximum(1, words - WORDS + 1), 0)
    kept = (left >= WORDS) | (left == np.repeat(words, words))
    run, owner = mixed(run[kept]), np.repeat(np.arange(len(words)), counts)
    return run, _labelled(run, owner), counts


def sketches(texts: pa.LargeStringArray, number: int = SKETCHES) -> tuple[np.ndarray, np.ndarray]:
    """A row of `number` sketches for each text that has words, and the numbers of these texts."""
    run, labelled, counts = _runs(TextBytes(texts))
    filled = np.flatnonzero(counts)
    starts = (np.cumsum(counts) - counts)[filled]
    out = np.zeros((len(filled), number), np.int64)
    if not len(filled):
        return out, filled
    random, top = np.random.default_rng(7), np.uint64(2 ** 64 - 1)
    for i in range(number):
        flip, factor = random.integers(0, 2 ** 63, 2).astype(np.uint64)
        order = (labelled ^ flip) * (factor | np.uint64(1))
        places = []
        for _ in range(2):
            hits = np.flatnonzero(order == np.repeat(np.minimum.reduceat(order, starts), counts[filled]))
            places.append(hits[np.searchsorted(hits, starts)])
            order[places[-1]] = top
        first, second = np.minimum(*places), np.maximum(*places)
        out[:, i] = mixed(run[first] * np.uint64(31) + run[second] + np.uint64(i)).view(np.int64)
    return out, filled


def word_bins(text: TextBytes) -> tuple[np.ndarray, np.ndarray]:
    """How many words each text has, and a row of counts of them by hash, up to 255 each.

    The first BINS count all its words, the next those of its first half, the last those of its second half.
    """
    starts, ends, words = text.words()
    hashes, owner = text.hashes(starts, ends), np.repeat(np.arange(len(words)), words)
    at = np.arange(len(starts)) - np.repeat(np.cumsum(words) - words, words)
    second = at >= words[owner] // 2
    count = lambda places, bins: np.minimum(np.bincount(owner * bins + places, minlength=len(words) * bins), 255).astype(np.uint8).reshape(-1, bins)
    places = (hashes % np.uint64(BINS)).astype(np.int64)
    return words, np.concatenate([count(places, BINS), count(places + second * BINS, 2 * BINS)], axis=1)


def _sketched(documents: DataFrame) -> DataFrame:
    """(digest, first, copies, words, bins, sketches) per distinct text, stored with a number `node`."""
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, "text", BLOCK_BYTES):
            texts = text_column(block, "text")
            found, filled = sketches(texts)
            rows = np.full(len(texts), len(filled))
            rows[filled] = np.arange(len(filled))
            ends = np.append(np.arange(len(filled) + 1), len(filled)) * SKETCHES
            lists = pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(found.ravel()))
            words, bins = word_bins(TextBytes(texts))
            yield pa.record_batch([block.column("digest"), block.column("doc_id"), pa.array(words.astype(np.int64)),
                                   pa.array([row.tobytes() for row in bins], pa.binary()), lists.take(pa.array(rows))],
                                  names=["digest", "doc_id", "words", "bins", "sketches"])

    rows = documents.select(digest_of(F.col("text")).alias("digest"), "doc_id", "text") \
        .mapInArrow(sketch, "digest binary, doc_id long, words long, bins binary, sketches array<long>")
    return rows.groupBy("digest").agg(F.min("doc_id").alias("first"), F.count("*").alias("copies"), F.max("words").alias("words"),
                                      F.max("bins").alias("bins"), F.max("sketches").alias("sketches")) \
        .withColumn("node", F.monotonically_increasing_id()).checkpoint()


def digest_of(text):
    """What stands for a text while copies are gathered; null counts as empty."""
    return F.unhex(F.md5(F.coalesce(text, F.lit(""))))


def _shared(nodes: DataFrame) -> DataFrame:
    """(sketch, node, words, partner) for the sketches of several texts; the partner shares most sketches with others."""
    members = nodes.select("node", F.explode("sketches").alias("sketch"))
    counts = members.groupBy("sketch").agg(F.count("*").alias("n")).where(F.col("n") > 1).checkpoint()
    members = join_counted(members, counts, "sketch", "n").checkpoint()
    weights = members.groupBy("node").agg(F.sum("n").alias("weight")).join(nodes.select("node", "words"), "node")
    members = members.select("sketch", "node").join(weights, "node")
    partners = members.groupBy("sketch").agg(F.max(F.struct("weight", "node", "words")).alias("partner"), F.count("*").alias("n")).checkpoint()
    return join_counted(members.select("sketch", "node", "words"), partners, "sketch", "n") \
        .where(F.col("node") != F.col("partner.node")).select("sketch", "node", "words", "partner").checkpoint()


def _with_partners(shared: DataFrame) -> DataFrame:
    """(a, b, first): each text beside the partners of its sketches, if their lengths allow enough similarity.

    `first` marks one partner of each text, that with which it shares most sketches.
    """
    shorter, longer = F.least("words", "partner.words"), F.greatest("words", "partner.words")
    pairs = shared.where(shorter >= longer * SIMILARITY) \
        .groupBy(F.col("node").alias("a"), F.col("partner.node").alias("b")).agg(F.count("*").alias("common"))
    # A text has no more partners than sketches.
    order = Window.partitionBy("a").orderBy(F.col("common").desc(), "b")
    return pairs.select("a", "b", (F.row_number().over(order) == 1).alias("first")).checkpoint()


def _apart(pairs: DataFrame, roots: DataFrame) -> DataFrame:
    """The pairs whose texts are not in one class."""
    root = lambda side: roots.select(F.col("node").alias(side), F.col("root").alias(f"root_{side}"))
    return pairs.join(root("a"), "a", "left").join(root("b"), "b", "left") \
        .where(F.coalesce("root_a", "a") != F.coalesce("root_b", "b")).select("a", "b")


def _most_edits(longer):
    """The largest edit distance at which texts, the longer of which has so many words, are similar enough."""
    return np.floor(longer * (1 - SIMILARITY) + 1e-9).astype(np.int64)


def _asked(texts: pa.Table) -> Iterator[tuple[int, np.ndarray]]:
    """Each text marked `asks` with the others of other classes that can be similar by their counted words.

    Each edit changes one word of either text at most, so there are at least half
    as many edits as words by which the texts differ.  An edit also moves the
    middle by half a word at most, so the halves differ by three words for each
    edit and two for each word that one text is longer, plus two for rounding.
    """
    node, root, words, asks, major = (texts[c].to_numpy() for c in ("node", "root", "words", "asks", "major"))
    bins = np.frombuffer(b"".join(texts["bins"].to_pylist()), np.uint8).reshape(-1, 3 * BINS).astype(np.int16)
    for i in np.flatnonzero(asks):
        # Two texts that both ask meet twice.
        others = np.flatnonzero(~asks & (root != root[i]) & ((root == major) | (node > node[i])))
        apart = np.abs(words[others] - words[i])
        most = _most_edits(np.maximum(words[others], words[i]))
        others, apart, most = (x[apart <= most] for x in (others, apart, most))
        differ = np.abs(bins[others] - bins[i])
        others = others[(differ[:, :BINS].sum(1) + apart <= 2 * most) & (differ[:, BINS:].sum(1) <= 3 * most + 2 * apart + 2)]
        if len(others):
            yield i, others


def _possible(texts: pa.Table) -> pa.Table:
    """The texts that can be similar to one of another class."""
    possible = np.zeros(len(texts), bool)
    for i, others in _asked(texts):
        possible[i] = possible[others] = True
    return texts.select(DEALT).filter(pa.array(possible))


def _word_places(texts: pa.Table) -> list[np.ndarray]:
    """For each text the places of its words, told apart by occurrence, in a table of WORD_PLACES."""
    found = []
    for block in blocks(iter(texts.select(["text"]).to_batches()), "text", BLOCK_BYTES):
        text = TextBytes(text_column(block, "text"))
        starts, ends, words = text.words()
        labelled = _labelled(text.hashes(starts, ends), np.repeat(np.arange(len(words)), words))
        found += np.split((labelled % np.uint64(WORD_PLACES)).astype(np.int32), np.cumsum(words)[:-1])
    return found


def _to_align(texts: pa.Table) -> Iterator[tuple[int, np.ndarray]]:
    """Each text that asks with those that only an alignment can tell from similar ones.

    Two texts meet in the first of their common sketches.
    """
    sketch, words = texts["sketch"][0].as_py(), texts["words"].to_numpy()
    sketches_of = texts["sketches"].combine_chunks().flatten().to_numpy().reshape(len(texts), -1)
    places, own = _word_places(texts), np.zeros(WORD_PLACES, bool)
    for i, others in _asked(texts):
        others = others[sketches_of[i][(sketches_of[others] == sketches_of[i]).argmax(1)] == sketch]
        own[places[i]] = True
        common = np.array([np.count_nonzero(own[places[other]]) for other in others], np.int64)
        own[places[i]] = False
        # Each word of the longer text without a counterpart costs an edit; words that share a place only raise what is common.
        longer = np.maximum(words[others], words[i])
        yield i, others[longer - common <= _most_edits(longer)]


def _links(texts: pa.Table) -> pa.Table:
    """(a, b): links that join all classes of which these texts show that they belong together.

    Texts that are in one class by then are not aligned, so there are fewer links than texts.
    """
    node, root, text = (texts[c].to_pylist() for c in ("node", "root", "text"))
    above: dict = {}
    found = []

    def top(of: int) -> int:
        while of in above:
            of = above[of]
        return of

    for i, others in _to_align(texts):
        for other in others.tolist():
            a, b = top(root[i]), top(root[other])
            if a != b and _are_similar(text[i], text[other]):
                above[a] = b
                found.append({"a": node[i], "b": node[other]})
    return pa.Table.from_pylist(found, pa.schema([("a", pa.int64()), ("b", pa.int64())]))


def _dealt(shared: DataFrame, nodes: DataFrame, roots: DataFrame, texts: DataFrame) -> DataFrame:
    """The texts that share a sketch with possibly similar ones of other classes, with the task in which they meet."""
    rows = shared.select("sketch", "node").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    # The texts outside a sketch's largest class ask all others, so a large class is passed once, not compared with itself.
    several = rows.groupBy("sketch", "root").agg(F.count("*").alias("n")).groupBy("sketch") \
        .agg(F.max(F.struct("n", "root")).alias("most"), F.sum("n").alias("n")) \
        .select("sketch", "n", F.col("most.root").alias("major"), (F.col("n") - F.col("most.n")).alias("outside")) \
        .where(F.col("outside") > 0).checkpoint()
    dealt = join_counted(rows, several, "sketch", "n")
    number = lambda c: F.ceil(F.col(c) / BLOCK_TEXTS).cast("int")
    block = lambda c: F.pmod(F.xxhash64("node"), number(c)).cast("int")
    every = lambda c: F.explode(F.sequence(F.lit(0), number(c) - 1))
    columns = ["sketch", "node", "root", "major"]
    others = dealt.select(*columns, F.lit(False).alias("asks"), block("n").alias("block"), every("outside").alias("asking"))
    asking = dealt.where(F.col("root") != F.col("major")).select(*columns, F.lit(True), every("n"), block("outside"))
    # Few texts are possibly similar to others, so only those are moved whole.
    possible = others.union(asking).join(nodes.select("node", "words", "bins"), "node").groupBy(*TASK) \
        .applyInArrow(_possible, "sketch long, node long, root long, major long, asks boolean, block int, asking int").checkpoint()
    return possible.join(nodes.select("node", "words", "bins", "sketches").join(texts, "node"), "node")


def _across_classes(shared: DataFrame, nodes: DataFrame, roots: DataFrame, texts: DataFrame) -> DataFrame:
    """(a, b): similar texts that share a sketch but no class yet, as many as it takes to join their classes."""
    return _dealt(shared, nodes, roots, texts).groupBy(*TASK).applyInArrow(_links, "a long, b long")


def _are_similar(a: str, b: str) -> bool:
    a, b = a.split(), b.split()
    return edit_distance(a, b, int(_most_edits(max(len(a), len(b))))) is not None


def _similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        kept = [_are_similar(a.as_py(), b.as_py()) for a, b in zip(batch.column("text_a"), batch.column("text_b"), strict=True)]
        yield batch.select(["a", "b"]).filter(pa.array(kept, pa.bool_()))


def _texts(documents: DataFrame, nodes: DataFrame, shared: DataFrame) -> DataFrame:
    """(node, text) of the texts that share a sketch."""
    wanted = shared.select("node").union(shared.select("partner.node")).distinct()
    # Copies are dropped before the shuffle, and only the wanted texts go on.
    texts = documents.select(digest_of(F.col("text")).alias("digest"), "text").groupBy("digest").agg(F.first("text").alias("text"))
    return nodes.join(wanted, "node").select("digest", "node").join(texts, "digest").select("node", "text").checkpoint()


def _aligned(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs whose alignment shows enough similarity."""
    # A text of many pairs is copied to as many tasks as they fill.
    salts = max(1, math.ceil(pairs.count() / SALT_PAIRS))
    pairs = pairs.withColumn("salt", F.pmod(F.xxhash64("a"), F.lit(salts)))
    text = lambda side: texts.select(F.col("node").alias(side), F.col("text").alias(f"text_{side}"))
    others = pairs.select("b", "salt").distinct().join(text("b"), "b")
    return pairs.join(text("a"), "a").join(others, ["b", "salt"]).select("a", "b", "text_a", "text_b") \
        .mapInArrow(_similar, "a long, b long")


def _stored(rows: DataFrame) -> DataFrame:
    """`rows` written and read back, with their real size.

    A checkpoint keeps the estimated size, which joins multiply: after the
    rounds of two searches for components the number itself takes long to compute.
    """
    path = work_dir(rows.sparkSession, "links")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _roots(documents: DataFrame, nodes: DataFrame) -> DataFrame:
    """(node, root) for the texts that have near copies; those of a class have the same root."""
    shared = _shared(nodes)
    texts, pairs = _texts(documents, nodes, shared), _with_partners(shared)
    roots = _stored(components(_stored(_aligned(pairs.where("first"), texts))))
    for later in (lambda: _aligned(_apart(pairs.where(~F.col("first")), roots).checkpoint(), texts),
                  lambda: _across_classes(shared, nodes, roots, texts)):
        links = _stored(later())
        if not links.isEmpty():
            roots = _stored(components(roots.select(F.col("node").alias("a"), F.col("root").alias("b")).union(links)))
    return roots


def _classes(documents: DataFrame) -> DataFrame:
    """Per distinct text: digest, first, copies, class_id and whether it is the one of its class to keep."""
    shared_root(documents.sparkSession)
    nodes = _sketched(documents)
    roots = _roots(documents, nodes)
    texts = nodes.join(roots, "node", "left").select("digest", "first", "copies", F.coalesce("root", "node").alias("root"))
    kept = texts.groupBy("root").agg(F.min(F.struct("first", "digest")).alias("kept"), F.count("*").alias("texts")).checkpoint()
    return join_counted(texts, kept, "root", "texts").select("digest", "first", "copies", F.col("kept.first").alias("class_id"),
                                           (F.col("kept.digest") == F.col("digest")).alias("kept")).checkpoint()


def near_copy_classes(documents: DataFrame) -> DataFrame:
    """doc_id and class_id, the smallest doc_id among a document's exact and near copies, for every row.

    `documents` has doc_id and text.  A document without copies is a class of
    its own.  Null texts count as empty, and all empty texts are copies.  Rows
    with a null doc_id take part; a class of such rows alone has a null class_id.
    """
    rows = documents.select("doc_id", digest_of(F.col("text")).alias("digest"))
    return join_counted(rows, _classes(documents).select("digest", "copies", "class_id"), "digest", "copies") \
        .select("doc_id", "class_id")


def without_near_copies(documents: DataFrame) -> DataFrame:
    """One row of each class, that with the smallest doc_id, with all columns of `documents`."""
    whole = F.struct("doc_id", *(c for c in documents.columns if c != "doc_id"))
    kept = _classes(documents).where("kept").select("digest")
    return documents.groupBy(digest_of(F.col("text")).alias("digest")).agg(F.min(whole).alias("row")) \
        .join(kept, "digest").select(*(F.col("row")[c].alias(c) for c in documents.columns))
