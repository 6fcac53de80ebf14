"""Removing every byte of strings that occur more than once, by sorting suffixes.

A string of LENGTH bytes is repeated if it also starts anywhere else.  Sorting
the suffix at every byte would move LENGTH bytes for each, so strings are sorted
by their anchors: the place in a string's first half where a hash of eight bytes
is least.  Equal strings have equal anchors, and strings that start next to each
other mostly share one.  Such a stretch of strings is moved once, as the bytes
after its anchor and those before it.

1. Hashes of the bytes that all strings of an anchor contain are counted.
   Anchors with a hash of their own have no repeated strings.
2. Each task sorts the suffixes at its remaining anchors.  These runs are cut at
   common splitters and exchanged front-coded: each suffix names how many bytes
   it shares with the one before it, followed by the rest.
3. A loser tree merges the runs of a part.  It knows how many bytes each suffix
   shares with the last one taken, and compares only what follows.
4. Suffixes that share enough bytes are neighbours then.  Among them, equal
   strings are found.  Neighbours of a splitter may have equals in other parts, so
   their strings are also counted across parts.
"""

from __future__ import annotations

import math
from bisect import bisect_right
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lablake.llm.components import join_counted
from lablake.llm.near_copies import digest_of
from lablake.llm.text_bytes import BLOCK_BYTES, TextBytes, mixed
from lablake.llm.words import blocks, text_column
from lablake.session import shared_root

LENGTH = 400
# About so many bytes of suffixes are merged in one task.
PART_BYTES = 8 << 20
# Splitters are taken from the suffixes of so many texts at most, and there are no more parts than this.
SPLITTER_TEXTS = 2000
MOST_PARTS = 10_000

_SPANS = T.ArrayType(T.StructType([T.StructField("start", T.LongType()), T.StructField("length", T.LongType())]))
_FOUND = "digest binary, start long, end long, string long"
_SLICE = ("part int, shared array<int>, rest array<binary>, before array<binary>, digest array<binary>, start array<long>, "
          "done array<struct<digest:binary,start:long,end:long>>")


class Anchors(NamedTuple):
    """Anchors of a block of texts, and the first and last start of the strings that each stands for."""

    at: np.ndarray
    first: np.ndarray
    last: np.ndarray
    owner: np.ndarray


def anchors(text: TextBytes, length: int) -> Anchors:
    """The anchors of all strings of `length` bytes within the texts."""
    size = len(text.data)
    sizes = np.maximum(np.diff(text.offsets) - length + 1, 0)
    starts = np.repeat(text.offsets[:-1] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
    if not len(starts):
        return Anchors(*(np.zeros(0, np.int64),) * 4)
    padded = np.append(text.data, np.zeros(8, np.uint8))
    eight = np.ndarray(size, np.uint64, padded, strides=(1,)).copy()
    # The place in the low bits makes the first of equal values the least.
    bits = np.uint64(size.bit_length())
    least = mixed(eight) >> bits << bits | np.arange(size, dtype=np.uint64)
    reach, width = 1, length // 2
    while reach < width:
        step = min(reach, width - reach)
        least[:-step] = np.minimum(least[:-step], least[step:])
        reach += step
    at = (least[starts] & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    owner = np.repeat(np.arange(len(sizes)), sizes)
    new = np.flatnonzero(np.append(True, (at[1:] != at[:-1]) | (owner[1:] != owner[:-1])))
    return Anchors(at[new], starts[new], starts[np.append(new[1:], len(starts)) - 1], owner[new])


def common_hashes(text: TextBytes, found: Anchors, length: int) -> np.ndarray:
    """Hashes of the bytes after each anchor that all strings with this anchor contain."""
    return text.hashes(found.at, found.at + length - length // 2).view(np.int64)


def first_difference(a: bytes, b: bytes, start: int) -> int:
    """Where two strings that agree up to `start` first differ, or the shorter one's length."""
    n = min(len(a), len(b))
    differ = int.from_bytes(a[start:n], "big") ^ int.from_bytes(b[start:n], "big")
    return n - (differ.bit_length() + 7) // 8


class Suffix(NamedTuple):
    """The bytes from an anchor on and those before it; digest and start are null if its strings are known to be repeated."""

    after: bytes
    before: bytes
    digest: bytes | None
    start: int | None


def merged(runs: list[Iterator[tuple[int, Suffix]]]) -> Iterator[tuple[int, Suffix]]:
    """Merge sorted runs of (bytes shared with the one before in the run, suffix) into one, by a loser tree."""
    leaves = 1 << max(0, len(runs) - 1).bit_length()
    heads: list = [next(run, None) for run in runs] + [None] * (leaves - len(runs))
    # shared[i]: bytes that the head of run i has in common with the last suffix it lost to, or that was taken.
    shared, losers = [0] * leaves, [0] * leaves

    def play(a: int, b: int) -> tuple[int, int]:
        """(winner, loser) of two runs whose heads were compared with the same suffix before."""
        if heads[a] is None or heads[b] is None:
            return (b, a) if heads[a] is None else (a, b)
        if shared[a] != shared[b]:
            return (a, b) if shared[a] > shared[b] else (b, a)
        x, y = heads[a][1].after, heads[b][1].after
        at = first_difference(x, y, shared[a])
        if at == len(x) or at < len(y) and x[at] < y[at]:
            shared[b] = at
            return a, b
        shared[a] = at
        return b, a

    def first_round(node: int) -> int:
        if node >= leaves:
            return node - leaves
        winner, losers[node] = play(first_round(2 * node), first_round(2 * node + 1))
        return winner

    top = first_round(1)
    while heads[top] is not None:
        yield shared[top], heads[top][1]
        heads[top] = next(runs[top], None)
        if heads[top] is not None:
            shared[top] = heads[top][0]
        node = (top + leaves) // 2
        while node:
            top, losers[node] = play(top, losers[node])
            node //= 2


def _sliced(batches: Iterator[pa.RecordBatch], length: int, splitters: list[bytes]) -> Iterator[pa.RecordBatch]:
    """Each block's sorted run of suffixes, front-coded and cut at the splitters."""
    for block in blocks(batches, "text", BLOCK_BYTES):
        text = TextBytes(text_column(block, "text"))
        found, data = anchors(text, length), text.data.tobytes()
        lists = block.column("hashes")
        salt = lambda owners: mixed(owners.astype(np.uint64)).view(np.int64)
        wanted = lists.flatten().to_numpy() ^ salt(np.repeat(np.arange(len(lists)), lists.value_lengths().fill_null(0).to_numpy()))
        taken = np.flatnonzero(np.isin(common_hashes(text, found, length) ^ salt(found.owner), wanted))
        digests, places = block.column("digest").to_pylist(), {}
        for at, first, last, owner in zip(*(column[taken].tolist() for column in found), strict=True):
            places.setdefault((data[at:last + length], data[first:at]), []).append((digests[owner], first - int(text.offsets[owner])))
        slices, done = {}, {}
        previous, part = b"", None
        for (after, before), where in sorted(places.items()):
            if part != (part := bisect_right(splitters, after)):
                previous = b""
            same = first_difference(previous, after, 0)
            previous = after
            if len(where) > 1:
                # Copies within a block show each other to be repeated; one of them goes on for the rest to find.
                for digest, start in set(where):
                    done.setdefault(part, []).append({"digest": digest, "start": start, "end": start + len(before) + len(after)})
                where = [(None, None)]
            slices.setdefault(part, []).append((same, after[same:], before, *where[0]))
        for part, rows in slices.items():
            columns = [pa.array([list(c)], t) for c, t in zip(zip(*rows, strict=True), (
                pa.list_(pa.int32()), *[pa.list_(pa.binary())] * 3, pa.list_(pa.int64())), strict=True)]
            spans = pa.array([done.get(part, [])], pa.list_(pa.struct([("digest", pa.binary()), ("start", pa.int64()), ("end", pa.int64())])))
            yield pa.record_batch([pa.array([part], pa.int32()), *columns, spans],
                                  names=["part", "shared", "rest", "before", "digest", "start", "done"])


def _decoded(row: dict) -> Iterator[tuple[int, Suffix]]:
    after = b""
    for same, rest, *others in zip(*(row[c] for c in ("shared", "rest", "before", "digest", "start")), strict=True):
        after = after[:same] + rest
        yield same, Suffix(after, *others)


def _spans(group: list[Suffix], near_splitter: bool, length: int) -> Iterator[tuple]:
    """(digest, start, end, None) of repeated strings among neighbours; (digest, start, end, hash) of those to count across parts."""
    ends = np.cumsum([0, *(len(s.before) + len(s.after) for s in group)])
    text = TextBytes(pa.LargeStringArray.from_buffers(len(group), pa.py_buffer(ends), pa.py_buffer(b"".join(s.before + s.after for s in group))))
    sizes = np.diff(ends) - length + 1
    owner = np.repeat(np.arange(len(group)), sizes)
    offset = np.arange(len(owner)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    at = ends[owner] + offset
    hashes = text.hashes(at, at + length).view(np.int64)
    _, one, inverse, counts = np.unique(hashes, return_index=True, return_inverse=True, return_counts=True)
    known = np.array([s.digest is None for s in group])
    hit = (counts[inverse] > 1) & ~known[owner]
    edges = np.flatnonzero(np.append(True, (hit[1:] != hit[:-1]) | (owner[1:] != owner[:-1])))
    for first, last in zip(edges.tolist(), np.append(edges[1:], len(hit)).tolist(), strict=True):
        if hit[first]:
            suffix = group[owner[first]]
            start = suffix.start + int(offset[first])
            yield suffix.digest, start, start + last - first - 1 + length, None
    if near_splitter:
        single = (counts[inverse] == 1) & ~known[owner]
        for i in np.flatnonzero(single).tolist():
            start = group[owner[i]].start + int(offset[i])
            yield group[owner[i]].digest, start, start + length, int(hashes[i])
        for i in one[~single[one]].tolist():
            yield None, None, None, int(hashes[i])


def _merged_part(slices: pa.Table, length: int, splitters: list[bytes]) -> pa.Table:
    rows, common = slices.to_pylist(), length - length // 2
    part, found = rows[0]["part"], [(d["digest"], d["start"], d["end"], None) for row in rows for d in row["done"]]
    edges = {s[:common] for s in splitters[max(0, part - 1):part + 1]}

    def close(group: list[Suffix]) -> None:
        near = group[0].after[:common] in edges
        if len(group) > 1 or near:
            found.extend(_spans(group, near, length))

    group: list[Suffix] = []
    for same, suffix in merged([_decoded(row) for row in rows]):
        if group and same < common:
            close(group)
            group = []
        group.append(suffix)
    if group:
        close(group)
    columns = zip(*found, strict=True) if found else [[]] * 4
    types = (pa.binary(), pa.int64(), pa.int64(), pa.int64())
    return pa.table([pa.array(list(c), t) for c, t in zip(columns, types, strict=True)], names=["digest", "start", "end", "string"])


def _without(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    for block in blocks(batches, "text", BLOCK_BYTES):
        texts, kept, removed = text_column(block, "text").cast(pa.large_binary()).to_pylist(), [], []
        for text, spans in zip(texts, block.column("spans").to_pylist(), strict=True):
            runs: list[list[int]] = []
            for span in sorted(spans or [], key=lambda s: s["start"]):
                if runs and span["start"] <= runs[-1][1]:
                    runs[-1][1] = max(runs[-1][1], span["end"])
                else:
                    runs.append([span["start"], span["end"]])
            edges = [0, *(edge for run in runs for edge in run), len(text)]
            kept.append(b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True)))
            removed.append([{"start": a, "length": b - a} for a, b in runs])
        yield pa.record_batch([block.column("row"), pa.array(kept, pa.binary()),
                               pa.array(removed, pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64())])))],
                              names=["row", "kept", "removed"])


def repeated_spans(documents: DataFrame, length: int = LENGTH, part_bytes: int = PART_BYTES) -> DataFrame:
    """(digest, start, end) of stretches of repeated strings, in bytes of the text that `digest_of` names; they may overlap."""
    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, "text", BLOCK_BYTES):
            text = TextBytes(text_column(block, "text"))
            found = anchors(text, length)
            yield pa.record_batch([pa.array(common_hashes(text, found, length)), block.column("digest").take(pa.array(found.owner))],
                                  names=["hash", "digest"])

    texts = documents.select(digest_of(F.col("text")).alias("digest"), "text")
    hashes = texts.mapInArrow(hashed, "hash long, digest binary").checkpoint()
    repeated = hashes.groupBy("hash").agg(F.count("*").alias("n")).where(F.col("n") > 1).checkpoint()
    shared = join_counted(hashes, repeated, "hash", "n").groupBy("digest").agg(F.collect_set("hash").alias("hashes"))
    wanted = texts.groupBy("digest").agg(F.count("*").alias("n")).join(shared, "digest").checkpoint()
    count, suffixes = wanted.agg(F.count("*"), F.coalesce(F.sum(F.size("hashes") * F.col("n")), F.lit(0))).first()

    parts = min(MOST_PARTS, max(1, math.ceil(suffixes * 1.25 * length / part_bytes)))
    splitters: list[bytes] = []
    if parts > 1:
        some = wanted.sample(min(1.0, SPLITTER_TEXTS / 2 / count), seed=1).limit(SPLITTER_TEXTS)
        runs = texts.join(F.broadcast(some), "digest").dropDuplicates(["digest"]).select("digest", "text", "hashes") \
            .mapInArrow(lambda batches: _heads(_sliced(batches, length, [])), "suffix binary")
        # Of long texts' suffixes only as many as needed come to the driver.
        heads = sorted(bytes(r.suffix) for r in runs.orderBy(F.xxhash64("suffix")).limit(20 * MOST_PARTS).toLocalIterator())
        splitters = sorted({heads[len(heads) * i // parts] for i in range(1, parts)}) if heads else []
    slices = join_counted(texts, wanted, "digest", "n").select("digest", "text", "hashes") \
        .mapInArrow(lambda batches: _sliced(batches, length, splitters), _SLICE)
    found = slices.groupBy("part").applyInArrow(lambda table: _merged_part(table, length, splitters), _FOUND).checkpoint()
    across = found.where(F.col("string").isNotNull())
    again = across.groupBy("string").agg(F.count("*").alias("n")).where(F.col("n") > 1).select("string")
    spans = found.where(F.col("string").isNull()).drop("string").union(across.join(again, "string").drop("string"))
    return spans.where(F.col("digest").isNotNull())


def _heads(slices: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices:
        for row in batch.to_pylist():
            yield pa.record_batch([pa.array([suffix.after for _, suffix in _decoded(row)], pa.binary())], names=["suffix"])


def without_repeated_strings(documents: DataFrame, length: int = LENGTH, part_bytes: int = PART_BYTES) -> DataFrame:
    """`documents` with the bytes that are left after removing all strings of `length` bytes that also start elsewhere.

    Every byte of such a string goes, at each place where it stands, in the same
    document too; overlapping occurrences count.  Strings are judged on the
    whole input.  All rows stay, with all columns; `kept` (binary, since a cut
    may fall within a character) and `removed` (start and length in bytes of each
    unbroken stretch taken out) are added, or replaced.  Null texts count as
    empty.  Repeated rows are repeated texts.  `length` is 20 or more.
    """
    shared_root(documents.sparkSession)
    spans = repeated_spans(documents, length, part_bytes).groupBy("digest").agg(F.collect_set(F.struct("start", "end")).alias("spans"))
    digest = digest_of(F.col("text")).alias("digest")
    table = documents.groupBy(digest).agg(F.count("*").alias("n")).join(spans, "digest", "left").checkpoint()
    others = [c for c in documents.columns if c not in ("kept", "removed")]
    # The text travels once, within its row.
    rows = join_counted(documents.select(digest, F.struct(*others).alias("row")), table, "digest", "n") \
        .select("row", F.col("row.text").alias("text"), "spans")
    schema = T.StructType([rows.schema["row"], T.StructField("kept", T.BinaryType()), T.StructField("removed", _SPANS)])
    return rows.mapInArrow(lambda batches: _without(batches, length), schema) \
        .select(*(F.col("row")[c].alias(c) for c in others), "kept", "removed")
