"""Packing tokenised documents into as few training sequences as possible.

Documents longer than a sequence are cut into full pieces and a rest; nothing
else is cut.  Pieces are dealt by hash into shards of many thousands, each of
which one task packs by best-two-fit from lengths alone.  A shard leaves at
most one poorly filled sequence.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lablake.llm.tokenizer_files import WordEncoder
from lablake.llm.words import blocks, text_column

SHARD_PIECES = 100_000


def token_pieces(documents: DataFrame, tokenizer: str, end_id: int, capacity: int, with_ids: bool = True,
                 id_column: str = "doc_id", text_column_name: str = "text") -> DataFrame:
    """Every document's ids and `end_id`, cut into pieces of at most `capacity` ids.

    Columns doc_id, piece, start, length, ids_crc32 (over little-endian unsigned
    32-bit ids) and, with `with_ids`, tokens.  A null or empty text is one piece
    that holds `end_id` alone.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordEncoder(tokenizer)
        for block in blocks(batches, "text"):
            ids, counts = encoder.encode(text_column(block, "text"))
            ids = np.insert(ids, np.cumsum(counts), end_id).astype("<u4")
            counts = counts + 1
            pieces = -(-counts // capacity)
            row = np.repeat(np.arange(len(counts)), pieces)
            number = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            start = number * capacity
            length = np.minimum(capacity, counts[row] - start)
            ends = np.append(0, np.cumsum(length))
            data = memoryview(np.ascontiguousarray(ids)).cast("B")
            out = {"doc_id": block.column("doc_id").take(pa.array(row)), "piece": pa.array(number.astype(np.int32)),
                   "start": pa.array(start), "length": pa.array(length),
                   "ids_crc32": pa.array([zlib.crc32(data[4 * a:4 * b]) for a, b in zip(ends[:-1], ends[1:], strict=True)],
                                         pa.int64())}
            if with_ids:
                out["tokens"] = pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(ids.astype(np.int32)))
            yield pa.record_batch(out)

    rows = documents.select(F.col(id_column).alias("doc_id"), F.col(text_column_name).alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(cut, f"doc_id {kind}, piece int, start long, length long, ids_crc32 long"
                           + ", tokens array<int>" * with_ids)


class _Lengths:
    """The lengths still unpacked: a set as bits of two integers, read from either end, and counts."""

    def __init__(self, counts: np.ndarray, capacity: int):
        self.count, self.capacity, self.bits, self.mirror = counts.tolist(), capacity, 0, 0
        for length in np.flatnonzero(counts).tolist():
            self.bits |= 1 << length
            self.mirror |= 1 << (capacity - length)

    def take(self, length: int) -> int:
        self.count[length] -= 1
        if not self.count[length]:
            self.bits ^= 1 << length
            self.mirror ^= 1 << (self.capacity - length)
        return length

    def put(self, length: int) -> None:
        if not self.count[length]:
            self.bits |= 1 << length
            self.mirror |= 1 << (self.capacity - length)
        self.count[length] += 1

    def largest(self, room: int) -> int:
        """The largest length of at most `room`; 0 if there is none."""
        return max(0, (self.bits & ((2 << room) - 1)).bit_length() - 1)

    def pair(self, room: int, least: int) -> tuple[int, int] | None:
        """Two lengths whose sum is largest, over `least` and at most `room`."""
        for total in range(room, least, -1):
            both = self.bits & (self.mirror >> (self.capacity - total))
            if not total % 2 and both >> (total // 2) & 1 and self.count[total // 2] < 2:
                both ^= 1 << (total // 2)
            if both:
                a = both.bit_length() - 1
                return a, total - a
        return None


def best_two_fit(lengths: np.ndarray, capacity: int) -> list[list[int]]:
    """Sequences as lists of lengths, each of at most `capacity` in sum.

    A sequence is filled with the largest length that fits, again and again.
    If room is left, its smallest length is replaced by the two unpacked ones
    that fill the room it leaves most tightly, if they do so better.
    """
    left, packed = _Lengths(np.bincount(lengths, minlength=capacity + 1), capacity), []
    while left.bits:
        chosen, room = [], capacity
        while room and (length := left.largest(room)):
            chosen.append(left.take(length))
            room -= length
        if room and left.bits and (found := left.pair(room + chosen[-1], chosen[-1])):
            left.put(chosen.pop())
            chosen += [left.take(length) for length in found]
        packed.append(chosen)
    return packed


def pack(pieces: DataFrame, capacity: int, shard_pieces: int = SHARD_PIECES) -> DataFrame:
    """`pieces` with sequence_id and offset: places without gaps in sequences of at most `capacity` ids.

    `pieces` has a `length` from 1 to `capacity` in each row; other columns are
    kept, but for those that hold ids the caller does better to join them after.
    It is read twice, once to count it, so pass a stored table.  An empty table
    gives an empty result.
    """
    shards = max(1, math.ceil(pieces.count() / shard_pieces))

    def place(key: tuple[pa.Scalar], shard: pa.Table) -> pa.Table:
        lengths = shard["length"].to_numpy()
        packed = best_two_fit(lengths, capacity)
        sizes = np.array([len(p) for p in packed])
        flat = np.array([length for p in packed for length in p])
        before = np.cumsum(flat) - flat
        offset = before - np.repeat(before[np.cumsum(sizes) - sizes], sizes)
        sequence = np.repeat(np.arange(len(packed)), sizes) * shards + key[0].as_py()
        # The places of one length go to the pieces of that length, in order.
        row, slot = np.argsort(lengths, kind="stable"), np.argsort(flat, kind="stable")
        return shard.take(pa.array(row)).drop_columns("_shard") \
            .append_column("sequence_id", pa.array(sequence[slot])).append_column("offset", pa.array(offset[slot]))

    schema = T.StructType([*pieces.schema.fields, T.StructField("sequence_id", T.LongType()),
                           T.StructField("offset", T.LongType())])
    shard = F.pmod(F.xxhash64(*(c for c in pieces.columns if c != "tokens")), F.lit(shards)).cast("int")
    return pieces.withColumn("_shard", shard).groupBy("_shard").applyInArrow(place, schema)
