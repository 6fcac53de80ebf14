"""Removing passages that documents share, by content-defined chunks.

A gear rolling hash runs over the bytes, and a chunk ends where it is lowest
among its neighbours.  So an insertion moves no boundary beyond the chunks it
touches, and a passage is cut alike wherever it stands.  Chunks are told apart by digest.  A chunk stays in
the document with the smallest id that has it.  Elsewhere it is removed if it
belongs to an unbroken run of such chunks that is long enough to be a passage.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lablake.llm.components import join_counted
from lablake.llm.text_bytes import BLOCK_BYTES, TextBytes, mixed
from lablake.llm.words import blocks, text_column
from lablake.session import shared_root

# The rolling hash covers 8 bytes; it is lowest among NEIGHBOURS on either side.
# Chunks then have about twice as many bytes.
NEIGHBOURS = 16
# Chunks cover at least so many of the first 51 words that two texts share: the
# first and the last chunk reach beyond the passage.
LEAST_WORDS = 28

# A 16-bit value for each byte; repeatable, otherwise arbitrary.
_GEAR = np.random.default_rng(11).integers(0, 1 << 16, 256).astype(np.uint16)
_REMOVED = T.ArrayType(T.StructType([T.StructField("start", T.LongType()), T.StructField("length", T.LongType())]))


def _least_before(values: np.ndarray) -> np.ndarray:
    """For each value the least of the NEIGHBOURS before it."""
    least, reach = values.copy(), 1
    while reach < NEIGHBOURS:
        least[reach:] = np.minimum(least[reach:], least[:-reach])
        reach *= 2
    return np.append(np.uint16(65535), least[:-1])


def chunks(text: TextBytes) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Starts, ends and digests of the chunks of all texts, and the number of each one's text."""
    sizes = np.diff(text.offsets)
    if not len(text.data):
        return (np.zeros(0, np.int64),) * 4
    gear = _GEAR[text.data]
    # Each byte's value is shifted once for every byte since; doubling the reach adds up 8 of them.
    for reach in (1, 2, 4):
        gear[reach:] += gear[:-reach] << np.uint16(reach)
    lowest = (gear < _least_before(gear)) & (gear <= _least_before(gear[::-1])[::-1])
    ends = np.flatnonzero(lowest) + 1
    # Near the edges of a text the neighbours belong to others.
    owner = np.searchsorted(text.offsets, ends, side="left") - 1
    inside = (ends - text.offsets[owner] >= NEIGHBOURS + 8) & (text.offsets[owner + 1] - ends >= NEIGHBOURS)
    ends = np.union1d(ends[inside], text.offsets[1:][sizes > 0])
    starts = np.append(0, ends[:-1])
    return starts, ends, text.hashes(starts, ends).view(np.int64), np.searchsorted(text.offsets, ends, side="left") - 1


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Digests of the chunks beside their document."""
    for block in blocks(batches, "text", BLOCK_BYTES):
        _, _, digests, owner = chunks(TextBytes(text_column(block, "text")))
        yield pa.record_batch([pa.array(digests), block.column("place").take(pa.array(owner))], names=["digest", "place"])


def passages(text: TextBytes, shared: pa.ListArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts, ends and texts of the runs of `shared` chunks that have LEAST_WORDS whole words."""
    starts, ends, digests, owner = chunks(text)
    lists = np.repeat(np.arange(len(shared)), shared.value_lengths().fill_null(0).to_numpy())
    salt = lambda owners: mixed(owners.astype(np.uint64)).view(np.int64)
    hit = np.isin(digests ^ salt(owner), shared.flatten().to_numpy() ^ salt(lists))
    # Runs end with their text.
    change = np.flatnonzero(np.append(True, (hit[1:] != hit[:-1]) | (owner[1:] != owner[:-1]))[:len(hit)])
    last = np.append(change[1:], len(hit)) - 1
    change, last = change[hit[change]], last[hit[change]]
    word_starts, word_ends, _ = text.words()
    first_word = np.searchsorted(word_starts, starts[change])
    after = np.searchsorted(word_ends, ends[last], side="right")
    long = after - first_word >= LEAST_WORDS
    return word_starts[first_word[long]], word_ends[after[long] - 1], owner[change[long]]


def _without_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in blocks(batches, "text", BLOCK_BYTES):
        text = TextBytes(text_column(block, "text"))
        starts, ends, owner = passages(text, block.column("shared"))
        depth = np.zeros(len(text.data) + 1, np.int8)
        depth[starts] += 1
        depth[ends] -= 1
        kept = np.cumsum(depth[:-1], dtype=np.int8) == 0
        offsets = np.append(0, np.cumsum(kept))[text.offsets]
        texts = pa.LargeStringArray.from_buffers(len(offsets) - 1, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(text.data[kept]))
        texts = pc.if_else(block.column("text").is_null(), pa.scalar(None, pa.large_string()), texts)
        spans = pa.StructArray.from_arrays([pa.array(starts - text.offsets[owner]), pa.array(ends - starts)], ["start", "length"])
        counts = np.searchsorted(owner, np.arange(len(texts) + 1)).astype(np.int32)
        yield pa.record_batch([block.column("row"), texts.cast(pa.string()), pa.ListArray.from_arrays(pa.array(counts), spans)],
                              names=["row", "text", "removed"])


def without_repeated_passages(documents: DataFrame) -> DataFrame:
    """`documents` with passages taken out of `text` that a document with a smaller doc_id has too.

    All rows stay, with all columns; a column `removed` is added, or replaced,
    with the (start, length) of each passage taken out, in bytes of the original
    text.  Passages that only one document repeats stay, and so does a word or
    phrase that repeats every 16 bytes or less, as it has no boundaries to compare.  Rows that share a
    doc_id count as one document, and so do those without one, as the last.
    Null texts stay null.
    """
    shared_root(documents.sparkSession)
    place = F.coalesce(F.col("doc_id").cast("long"), F.lit((1 << 63) - 1))
    found = documents.select(place.alias("place"), "text").mapInArrow(_digests, "digest long, place long")
    repeated = found.groupBy("digest").agg(F.min("place").alias("first"), F.max("place").alias("last"), F.count("*").alias("n")) \
        .where(F.col("first") < F.col("last")).select("digest", "first", "n").checkpoint()
    shared = join_counted(found, repeated, "digest", "n").where(F.col("place") > F.col("first")) \
        .groupBy("place").agg(F.collect_set("digest").alias("shared"))
    others = [c for c in documents.columns if c not in ("text", "removed")]
    rows = documents.select(place.alias("place"), "text", F.struct(*others).alias("row")).join(shared, "place", "left") \
        .select("row", "text", "shared")
    schema = T.StructType([rows.schema["row"], rows.schema["text"], T.StructField("removed", _REMOVED)])
    cut = rows.mapInArrow(_without_passages, schema)
    return cut.select(*(F.col("text") if c == "text" else F.col("row")[c].alias(c) for c in documents.columns if c != "removed"), "removed")
