"""Byte-level BPE by tree reduction, from a file of ranks.

A pre-token is halved until its parts are short enough to merge directly.
Encodings of neighbours are then joined: the tokens around their boundary are
encoded again in a growing window until both of its edges are stable.  A token
sequence is the encoding of its bytes exactly if every two neighbours are the
encoding of theirs, so a stable edge proves that nothing outside can change.
Joining is associative, which makes encodings a monoid: a very long pre-token
costs little more than its length.  Decoding concatenates.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lablake.llm.words import IRREGULAR_SPACES, blocks, encode_texts, ids_of, text_column

# How texts are split into pre-tokens; no token reaches across two of them.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Longest run of bytes that is merged directly.
LEAF_BYTES = 24


class ByteBpe:
    """Encodes and decodes with the ranks {token bytes: id}, which hold every single byte."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = PATTERN):
        import regex

        self.ranks, self.split = ranks, regex.compile(pattern).findall
        self.bytes_of = {i: token for token, i in ranks.items()}
        self.stable = lru_cache(maxsize=1 << 16)(lambda a, b: self.leaf(self.bytes_of[a] + self.bytes_of[b]) == [a, b])

    def leaf(self, data: bytes) -> list[int]:
        """Merge the two neighbours of lowest rank, the first of equals, until none has a rank."""
        ranks = self.ranks
        if data in ranks:
            return [ranks[data]]
        parts = [data[i:i + 1] for i in range(len(data))]
        pairs = [ranks.get(data[i:i + 2], 1 << 60) for i in range(len(data) - 1)]
        while pairs and (lowest := min(pairs)) < 1 << 60:
            i = pairs.index(lowest)
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
            del pairs[i]
            if i:
                pairs[i - 1] = ranks.get(parts[i - 1] + parts[i], 1 << 60)
            if i < len(pairs):
                pairs[i] = ranks.get(parts[i] + parts[i + 1], 1 << 60)
        return [ranks[p] for p in parts]

    def join(self, left: list[int], right: list[int]) -> list[int]:
        """The encoding of the bytes of two encodings, one after the other."""
        if not left or not right or self.stable(left[-1], right[0]):
            return left + right
        a, b = 1, 1  # tokens of either side inside the window
        while True:
            window = self.leaf(b"".join(map(self.bytes_of.__getitem__, left[-a:] + right[:b])))
            before = a == len(left) or self.stable(left[-a - 1], window[0])
            after = b == len(right) or self.stable(window[-1], right[b])
            if before and after:
                return left[:-a] + window + right[b:]
            a, b = min(len(left), a + (not before) * a), min(len(right), b + (not after) * b)

    def encode(self, data: bytes) -> list[int]:
        """Ids of one pre-token."""
        if len(data) <= LEAF_BYTES or data in self.ranks:
            return self.leaf(data)
        # Cutting at powers of two keeps runs of one character in step on both sides.
        half = 1 << (len(data) - 1).bit_length() - 1
        return self.join(self.encode(data[:half]), self.encode(data[half:]))

    def encode_text(self, text: str) -> list[int]:
        return [i for piece in self.split(text) for i in self.encode(piece.encode())]


@lru_cache(maxsize=2)
def load_ranks(path: str) -> ByteBpe:
    """The encoder of a file with one base64 token and its id per line."""
    with open(path, "rb") as lines:
        return ByteBpe({base64.b64decode(token): int(i) for token, i in map(bytes.split, lines)})


def encode_documents(documents: DataFrame, ranks_file: str,
                     id_column: str = "doc_id", text_column_name: str = "text") -> DataFrame:
    """doc_id and `tokens`, the ids of each text without special tokens; a null text counts as empty.

    One row for each row of `documents`, repeated and null ids included.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = load_ranks(ranks_file)
        lists = lambda texts: ids_of([bpe.encode_text(t) for t in texts])
        for block in blocks(batches, "text"):
            ids, counts = encode_texts(text_column(block, "text"), lists, lists, True, IRREGULAR_SPACES)
            ends = np.append(0, np.cumsum(counts)).astype(np.int32)
            yield pa.record_batch({"doc_id": block.column("doc_id"),
                                   "tokens": pa.ListArray.from_arrays(pa.array(ends), pa.array(ids, pa.int32()))})

    rows = documents.select(F.col(id_column).alias("doc_id"), F.col(text_column_name).alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(encode, f"doc_id {kind}, tokens array<int>")


def joined_bytes(ids: np.ndarray, counts: np.ndarray, table: pa.LargeBinaryArray) -> Iterator[memoryview]:
    """For each list of ids, the entries of `table` that they name, one after another."""
    taken = table.take(pa.array(ids))
    offsets = np.frombuffer(taken.buffers()[1], np.int64)[taken.offset:taken.offset + len(ids) + 1]
    data = memoryview(taken.buffers()[2] or b"")
    ends = offsets[np.append(0, np.cumsum(counts))]
    return (data[a:b] for a, b in zip(ends[:-1], ends[1:], strict=True))


def _table(bpe: ByteBpe, entry) -> pa.LargeBinaryArray:
    return pa.array([entry(i) if i in bpe.bytes_of else b"" for i in range(max(bpe.bytes_of) + 1)], pa.large_binary())


def decode_documents(encoded: DataFrame, ranks_file: str) -> DataFrame:
    """doc_id and `decoded`, the bytes that each row's `tokens` stand for."""
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = _table(bpe := load_ranks(ranks_file), bpe.bytes_of.get)
        for batch in batches:
            lists = batch.column("tokens")
            parts = joined_bytes(lists.flatten().to_numpy(), lists.value_lengths().to_numpy(), table)
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "decoded": pa.array(map(bytes, parts), pa.binary())})

    kind = encoded.schema["doc_id"].dataType.simpleString()
    return encoded.select("doc_id", "tokens").mapInArrow(decode, f"doc_id {kind}, decoded binary")


def round_trip_digests(encoded: DataFrame, ranks_file: str) -> DataFrame:
    """doc_id, n_tokens, and SHA-256 of the ids as decimal text and of the bytes they decode to."""
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = load_ranks(ranks_file)
        decimal, token = _table(bpe, lambda i: b"%d " % i), _table(bpe, bpe.bytes_of.get)
        sha = lambda data: hashlib.sha256(data).hexdigest()
        for batch in batches:
            lists = batch.column("tokens")
            ids, counts = lists.flatten().to_numpy(), lists.value_lengths().to_numpy().astype(np.int64)
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "n_tokens": pa.array(counts),
                                   "ids_sha256": pa.array([sha(x[:-1]) for x in joined_bytes(ids, counts, decimal)]),
                                   "decoded_sha256": pa.array(map(sha, joined_bytes(ids, counts, token)), pa.string())})

    kind = encoded.schema["doc_id"].dataType.simpleString()
    return encoded.select("doc_id", "tokens").mapInArrow(
        digest, f"doc_id {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string")
