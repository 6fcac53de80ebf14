"""Phrases whose words occur together more often than by chance.

Suffixes of word sequences are counted by multikey quicksort.  They are first
routed by their three leading words, so that all that start alike meet.  A task
then splits its suffixes by one word after another into less, equal and greater
ones; the size of an equal part is the count of the phrase that its suffixes
start with.  Parts too small to hold a frequent phrase are abandoned at once.

Phrases of one and two words would gather in few tasks.  They are counted per
block of text instead and follow the same route as suffixes that start with empty
words: ("", "", word) and ("", word, word).

A first pass tells which words and pairs may be frequent, by counts per hash
value in a table of fixed size.  Suffixes end where no frequent phrase goes on.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lablake.llm.text_bytes import TextBytes, mixed
from lablake.llm.words import blocks, text_column
from lablake.session import shared_root

LEAST_COUNT = 100
MOST_WORDS = 5
TOP = 2000
# Bytes of text whose suffixes are put together before they are routed.
BLOCK_BYTES = 8 << 20
# Routes for each shuffle partition; more of them even out the partitions.
ROUTES = 3
LEADING = 3
# Hash values by which rare words and pairs are recognised: a table of a megabyte.
BUCKETS = 1 << 23
# What follows the last word of a suffix.
END = -1

_PIECE_ENDS = np.isin(np.arange(256), [*b".,;:!?", *range(10, 14)])
_OUTSIDE = _PIECE_ENDS | np.isin(np.arange(256), [9, 32])


def _words_of(text: TextBytes) -> tuple[pa.DictionaryArray, np.ndarray, np.ndarray]:
    """All words of a block, lower-cased, how many words of its piece each has from itself on, and its text's number."""
    data = np.where((text.data >= 65) & (text.data <= 90), text.data + np.uint8(32), text.data)
    inside = np.append(~_OUTSIDE[data], False)
    opens = np.append(False, _PIECE_ENDS[data][:-1]) if len(data) else np.zeros(0, bool)
    bounds = text.offsets[:-1][np.diff(text.offsets) > 0]
    before = np.append(False, inside[:-1])
    before[bounds] = False
    starts = np.flatnonzero(inside & ~before)
    follows = np.append(inside[1:], False)
    follows[bounds[1:] - 1] = False
    ends = np.flatnonzero(inside & ~follows) + 1
    opens[bounds] = True
    piece = np.cumsum(opens)[starts]
    last = np.searchsorted(piece, piece, side="right")
    offsets = np.append(0, np.cumsum(ends - starts))
    words = pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(offsets), pa.py_buffer(data[inside[:-1]]))
    return words.dictionary_encode(), last - np.arange(len(starts)), np.searchsorted(text.offsets, starts, side="right") - 1


def _counted(rows: np.ndarray, weights: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """The distinct columns of `rows`, sorted, and how often each occurs."""
    order = np.lexsort(rows[::-1])
    rows = rows[:, order]
    first = np.flatnonzero(np.append(True, (rows[:, 1:] != rows[:, :-1]).any(0))[:rows.shape[1]])
    if not len(first):
        return rows, np.zeros(0, np.int64)
    weights = np.ones(len(order), np.int64) if weights is None else weights[order]
    return rows[:, first], np.add.reduceat(weights, first)


class Numbered(NamedTuple):
    """A block's words: strings and their hashes, and for each word the numbers of its language and its own string.

    `left` is how many words of its piece it has from itself on.
    """

    strings: pa.Array
    hashes: np.ndarray
    lang: np.ndarray
    word: np.ndarray
    left: np.ndarray


def numbered(langs: pa.Array, texts: pa.LargeStringArray) -> Numbered:
    """The words of a block of texts; the last string is empty."""
    words, left, owner = _words_of(TextBytes(texts))
    langs = langs.cast(pa.large_string()).dictionary_encode()
    strings = pa.concat_arrays([words.dictionary, langs.dictionary, pa.array([""], pa.large_string())])
    text = TextBytes(strings)
    # END has a hash too.
    hashes = np.append(text.hashes(text.offsets[:-1], text.offsets[1:]), np.uint64(0))
    return Numbered(strings, hashes, (langs.indices.to_numpy() + len(words.dictionary))[owner].astype(np.int32),
                    words.indices.to_numpy().astype(np.int32), left)


def _mixed_words(hashes: np.ndarray, lang: np.ndarray, *words: np.ndarray) -> np.ndarray:
    """A hash of a language and some words, the same in every block."""
    goal = hashes[lang]
    for word in words:
        goal = mixed(goal * np.uint64(31) + hashes[word])
    return goal


def _buckets(words: Numbered) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The bucket of each word, the words that have a next one, and the bucket of each such pair."""
    first = np.flatnonzero(words.left > 1)
    bucket = lambda goal: (goal % np.uint64(BUCKETS)).astype(np.int64)
    return (bucket(_mixed_words(words.hashes, words.lang, words.word)), first,
            bucket(_mixed_words(words.hashes, words.lang[first], words.word[first], words.word[first + 1])))


def suffixes(words: Numbered, most_words: int, likely: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(suffixes, counts): each column has the language and words of a suffix as numbers of strings.

    Suffixes end before a pair of words whose bucket is not `likely` to hold a frequent one.
    """
    single, first, pair = _buckets(words)
    n, empty = len(words.left), len(words.strings) - 1
    goes_on = np.zeros(n + 1, bool)
    goes_on[first] = likely[pair]
    stops = np.flatnonzero(~goes_on)
    reach = stops[np.searchsorted(stops, np.arange(n))] - np.arange(n) + 1
    code = np.append(words.word, np.full(most_words, END, np.int32))

    def counted(starts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
        taken = (np.where(reach[starts] > k, code[starts + k], END) for k in range(length))
        return _counted(np.stack([words.lang[starts], *taken]).astype(np.int32))

    parts = [counted(np.flatnonzero(reach >= LEADING), most_words)]
    # Shorter phrases are counted here; those of no words give the number of all words.
    for length, starts in ((0, np.arange(n)), (1, np.flatnonzero(likely[single])), (2, np.flatnonzero(reach >= 2))):
        phrases, counts = counted(starts, length)
        rows = np.full((most_words + 1, len(counts)), END, np.int32)
        rows[0], rows[1:LEADING + 1 - length], rows[LEADING + 1 - length:LEADING + 1] = phrases[0], empty, phrases[1:]
        parts.append((rows, counts))
    return np.concatenate([rows for rows, _ in parts], axis=1), np.concatenate([counts for _, counts in parts])


def frequent(rows: np.ndarray, counts: np.ndarray, least: int) -> list[tuple[int, int, int]]:
    """(column, depth, count): the suffix starts of LEADING words or more that occur `least` times, by multikey quicksort."""
    found, parts = [], [(np.arange(rows.shape[1]), 0)]
    while parts:
        part, depth = parts.pop()
        if counts[part].sum() < least:
            continue
        keys = rows[depth, part]
        pivot = keys[len(keys) // 2]
        less, greater = keys < pivot, keys > pivot
        parts += [(part[less], depth), (part[greater], depth)]
        if pivot == END:
            continue
        equal = part[~(less | greater)]
        count = int(counts[equal].sum())
        if count >= least and depth >= LEADING:
            found.append((int(equal[0]), depth, count))
        if depth + 1 < len(rows):
            parts.append((equal, depth + 1))
    return found


def likely_buckets(documents: DataFrame, least: int) -> np.ndarray:
    """For each of BUCKETS hash values, whether words or pairs with it may occur `least` times together, as packed bits.

    The table has this size however large the input.  Counts are rounded up, so a
    frequent word or pair is never missed; where many rare ones share a bucket,
    they are merely counted exactly later.
    """
    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(BUCKETS, np.int64)
        for block in blocks(batches, "text", BLOCK_BYTES):
            single, _, pair = _buckets(numbered(block.column("lang"), text_column(block, "text")))
            counts += np.bincount(single, minlength=BUCKETS)
            counts += np.bincount(pair, minlength=BUCKETS)
        shares = np.minimum(-(-counts * 255 // least), 255).astype(np.uint8).reshape(-1, 1 << 16)
        for segment, share in enumerate(shares):
            if share.any():
                yield pa.record_batch([pa.array([segment]), pa.array([share.tobytes()])], names=["segment", "shares"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for row in batch.to_pylist():
                totals[row["segment"]] = totals.get(row["segment"], 0) + np.frombuffer(row["shares"], np.uint8).astype(np.int64)
        for segment, total in totals.items():
            yield pa.record_batch([pa.array([segment]), pa.array([np.packbits(total >= 255).tobytes()])], names=["segment", "bits"])

    likely = np.zeros((BUCKETS >> 16, 1 << 13), np.uint8)
    rows = documents.mapInArrow(tally, "segment long, shares binary").repartition("segment").mapInArrow(add, "segment long, bits binary")
    for row in rows.collect():
        likely[row.segment] = np.frombuffer(row.bits, np.uint8)
    return likely.ravel()


def _packed(values: np.ndarray) -> bytes:
    """Unsigned values in as few bytes each as the largest needs."""
    return values.astype(np.min_scalar_type(values.max())).tobytes() if values.size else b""


def _unpacked(data: bytes, size: int) -> np.ndarray:
    return np.frombuffer(data, f"u{len(data) // size}").astype(np.int64) if size else np.zeros(0, np.int64)


def phrase_counts(documents: DataFrame, least: int = LEAST_COUNT, most_words: int = MOST_WORDS) -> DataFrame:
    """(lang, phrase, words, count) of phrases that occur `least` times; the one without words counts them all."""
    partitions = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    routes = np.uint64(partitions * ROUTES)
    rows = documents.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    likely = likely_buckets(rows, least)

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        in_bucket = np.unpackbits(likely).astype(bool)
        for block in blocks(batches, "text", BLOCK_BYTES):
            words = numbered(block.column("lang"), text_column(block, "text"))
            rows, counts = suffixes(words, most_words, in_bucket)
            strings = words.strings
            goal = (_mixed_words(words.hashes, *rows[:LEADING + 1]) % routes).astype(np.int32)
            order = np.argsort(goal, kind="stable")
            bounds = np.append(np.flatnonzero(np.diff(goal[order], prepend=-1)), len(order))
            # Each slice numbers its own strings from 1 on; 0 is END, which stands last here.
            within, number = np.zeros(len(strings) + 1, bool), np.zeros(len(strings) + 1, np.int64)
            for start, end in zip(bounds, bounds[1:], strict=False):
                own = order[start:end]
                codes = rows[:, own]
                within[codes] = True
                within[END] = False
                used = np.flatnonzero(within)
                number[used], within[used] = np.arange(1, len(used) + 1), False
                text = TextBytes(strings.take(pa.array(used)))
                yield pa.record_batch([pa.array([x]) for x in (
                    int(goal[own[0]]), len(used), text.data.tobytes(), _packed(np.diff(text.offsets)), len(own),
                    _packed(number[codes]), _packed(counts[own]))], names=["route", "strings", "text", "lengths", "size", "suffixes", "counts"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, rows, counts, known = [], [], [], 0
        for batch in batches:
            for row in batch.to_pylist():
                ends = np.append(0, np.cumsum(_unpacked(row["lengths"], row["strings"])))
                words.append(pa.LargeStringArray.from_buffers(row["strings"], pa.py_buffer(ends), pa.py_buffer(row["text"])))
                codes = _unpacked(row["suffixes"], row["size"] * (most_words + 1)).reshape(most_words + 1, -1)
                rows.append(np.where(codes == 0, END, codes + (known - 1)).astype(np.int32))
                counts.append(_unpacked(row["counts"], row["size"]))
                known += row["strings"]
        if not words:
            return
        coded = pa.concat_arrays(words).dictionary_encode()
        codes, strings = np.append(coded.indices.to_numpy(), END).astype(np.int32), coded.dictionary.to_pylist()
        table, sizes = codes[np.concatenate(rows, axis=1)], np.concatenate(counts)
        del words, rows, counts
        found = []
        for column, depth, size in frequent(table, sizes, least):
            phrase = [strings[i] for i in table[1:depth + 1, column] if strings[i]]
            found.append((strings[table[0, column]], " ".join(phrase), len(phrase), size))
        columns = zip(*found, strict=True) if found else [[]] * 4
        yield pa.record_batch([pa.array(list(c), t) for c, t in zip(columns, (pa.string(), pa.string(), pa.int64(), pa.int64()), strict=True)],
                              names=["lang", "phrase", "words", "count"])

    return rows.mapInArrow(route, "route long, strings long, text binary, lengths binary, size long, suffixes binary, counts binary") \
        .repartition(partitions, "route").mapInArrow(count, "lang string, phrase string, words long, count long")


def collocations(documents: DataFrame, least: int = LEAST_COUNT, most_words: int = MOST_WORDS, top: int = TOP) -> DataFrame:
    """The `top` phrases of each language by how much more often they occur than their halves would by chance.

    `documents` has lang and text; other columns are ignored.  A null lang
    counts as und, a null text as empty.  A-Z are lower-cased.  Phrases don't
    reach across .,;:!? or line breaks.  Of all ways to cut a phrase in two, with
    l and r occurrences of the halves, the one with the lowest score
    floor(1000 * a * n / (l * r)) counts, of several the earliest.  Phrases that
    only occur inside a longer one are left out.  Returns lang, rank, phrase, its
    count a, l, r, the number n of all words of the language, and score, ordered
    by score, a and phrase.  A table without words gives no rows.
    """
    shared_root(documents.sparkSession)
    counts = phrase_counts(documents, least, most_words).checkpoint()
    totals = counts.where(F.col("words") == 0).select("lang", F.col("count").alias("n"))
    phrases = counts.where(F.col("words") > 0).select("lang", "phrase", "words", F.col("count").alias("a"))
    whole = phrases.where(F.col("words") > 1)
    half = lambda name, n: phrases.select("lang", F.col("phrase").alias(name), F.col("a").alias(n))
    cut = whole.withColumn("k", F.explode(F.sequence(F.lit(1).cast("long"), F.col("words") - 1)))
    cut = cut.withColumn("first", F.expr("substring_index(phrase, ' ', int(k))")) \
        .withColumn("rest", F.expr("substring_index(phrase, ' ', int(k - words))"))
    # Products of counts pass 64 bits.
    exact = lambda c: F.col(c).cast("decimal(19,0)")
    scored = cut.join(half("first", "l"), ["lang", "first"]).join(half("rest", "r"), ["lang", "rest"]).join(totals, "lang") \
        .withColumn("above", F.lit(1000).cast("decimal(4,0)") * exact("a") * exact("n")).withColumn("below", exact("l") * exact("r")) \
        .withColumn("score", F.expr("above div below"))
    lowest = scored.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    # A phrase's count is at most that of its parts, so it is enough to look one word further.
    longer = whole.where(F.col("words") > 2).withColumn("phrase", F.explode(F.array(
        F.expr("substring_index(phrase, ' ', int(words) - 1)"), F.expr("substring_index(phrase, ' ', 1 - int(words))"))))
    kept = lowest.join(longer.select("lang", "phrase", "a"), ["lang", "phrase", "a"], "left_anti") \
        .select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
    order = [F.col("score").desc(), F.col("a").desc(), "phrase"]
    # Only the best of each share of a language's phrases meet in one task.
    share = F.pmod(F.xxhash64("phrase"), F.lit(64))
    best = kept.withColumn("rank", F.row_number().over(Window.partitionBy("lang", share).orderBy(*order))).where(F.col("rank") <= top)
    ranked = best.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long"))
    return ranked.where(F.col("rank") <= top).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
