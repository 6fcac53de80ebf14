"""Quality of documents by votes of the labelled documents nearest to them.

A text's terms are hashed pairs of neighbouring words' shapes (case, digits,
symbols, repetition) and hashed words.  Terms are weighted by how few labelled
texts have them and reduced to latent dimensions by a singular value
decomposition.  Every document is compared with all labelled vectors, and the
nearest vote with their similarity as weight.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lablake.llm.text_bytes import BLOCK_BYTES, TextBytes, mixed
from lablake.llm.words import blocks, text_column

# At most so many labelled documents are learnt from; their vectors are sent to all tasks.
LABELLED = 6000
SHAPES, WORDS, LATENT = 512, 512, 48
NEIGHBOURS = 15

# Bits of a word's shape; letters beyond ASCII have none.
_SHAPE = np.zeros(256, np.uint8)
for _bit, _bytes in enumerate((b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789",
                               b".,;:'\"()-", b"!?", b"#$%&*+/<=>@[\\]^_`{|}~")):
    _SHAPE[list(_bytes)] = 1 << _bit
_REPEATED, _DOUBLED = 64, 128


def term_counts(texts: pa.LargeStringArray) -> np.ndarray:
    """How often each text has each of SHAPES + WORDS terms."""
    text = TextBytes(texts)
    starts, ends, counts = text.words()
    out = np.zeros((len(texts), SHAPES + WORDS), np.float32)
    if not len(starts):
        return out
    owner = np.repeat(np.arange(len(texts)), counts)
    word = text.hashes(starts, ends)
    shape = _SHAPE[text.data]
    symbols = shape >= 8
    # The same symbol twice in a row.
    shape[1:] |= ((text.data[1:] == text.data[:-1]) & symbols[1:]) * np.uint8(_DOUBLED)
    shape = np.bitwise_or.reduceat(shape, starts)
    follows = np.append(False, owner[1:] == owner[:-1])
    shape |= (follows & (word == np.append(word[:1], word[:-1]))) * np.uint8(_REPEATED)
    before = np.where(follows, np.append(shape[:1], shape[:-1]), 0).astype(np.uint64)
    pair = mixed(before * np.uint64(256) + shape + np.uint64(1)) % np.uint64(SHAPES)
    width = SHAPES + WORDS
    for terms in (pair, word % np.uint64(WORDS) + np.uint64(SHAPES)):
        out += np.bincount(owner * width + terms.astype(np.int64), minlength=out.size).reshape(out.shape).astype(np.float32)
    return out


class Voters:
    """Labelled vectors and the way to make a text's vector comparable with them."""

    def __init__(self, counts: np.ndarray, labels: np.ndarray):
        self.labels = labels.astype(np.float32)
        # Without labels nothing speaks against a text.
        self.share = float(labels.mean()) if len(labels) else 1.0
        self.weights = np.log((1 + len(counts)) / (1 + (counts > 0).sum(0))).astype(np.float32) + 1
        terms = self.weighted(counts)
        self.latent = np.linalg.eigh(terms.T @ terms)[1][:, -LATENT:].astype(np.float32)
        self.vectors = self.unit(terms @ self.latent)

    @staticmethod
    def unit(rows: np.ndarray) -> np.ndarray:
        return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-12)

    def weighted(self, counts: np.ndarray) -> np.ndarray:
        return self.unit(np.sqrt(counts) * self.weights)

    def scores(self, counts: np.ndarray) -> np.ndarray:
        """For each row the share of label 1 among its nearest, weighted by similarity."""
        out = np.full(len(counts), self.share)
        near = min(NEIGHBOURS, len(self.labels))
        filled = np.flatnonzero(counts.any(1))
        if not near or not len(filled):
            return out
        vectors = self.unit(self.weighted(counts[filled]) @ self.latent)
        for i in range(0, len(filled), 256):
            similar = vectors[i:i + 256] @ self.vectors.T
            best = np.argpartition(-similar, near - 1, axis=1)[:, :near]
            weight = np.maximum(np.take_along_axis(similar, best, 1), 1e-6).astype(np.float64)
            out[filled[i:i + 256]] = (weight * self.labels[best]).sum(1) / weight.sum(1)
        return np.clip(out, 0, 1)


def learn(documents: DataFrame, labels: DataFrame) -> Voters:
    """Voters from `documents` (doc_id, text) and `labels` (doc_id, quality 0 or 1).

    Labels without a document, an id or a value are ignored; a document labelled
    both ways counts as 0.  Of more than LABELLED, a fixed choice by hash is taken.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, "text", BLOCK_BYTES):
            counts = term_counts(text_column(block, "text"))
            ends = np.arange(len(counts) + 1, dtype=np.int32) * counts.shape[1]
            yield pa.record_batch([block.column("doc_id"), block.column("quality"), pa.ListArray.from_arrays(pa.array(ends), pa.array(counts.ravel()))],
                                  names=["doc_id", "quality", "counts"])

    chosen = labels.where(F.col("doc_id").isNotNull() & F.col("quality").isNotNull()) \
        .groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(F.min("quality").cast("int").alias("quality")) \
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(LABELLED)
    found = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").join(F.broadcast(chosen), "doc_id") \
        .mapInArrow(count, "doc_id long, quality int, counts array<float>").toArrow().sort_by("doc_id")
    counts = found["counts"].combine_chunks().flatten().to_numpy().reshape(found.num_rows, SHAPES + WORDS)
    return Voters(counts, found["quality"].to_numpy())


def scored(documents: DataFrame, voters: Voters) -> DataFrame:
    """`documents` with a column `score` from 0 to 1, higher where label 1 is likelier.

    All rows and columns stay; a column of that name is replaced.  A null text
    counts as empty, and empty texts get the share of label 1.
    """
    shared = documents.sparkSession.sparkContext.broadcast(voters)
    others = [c for c in documents.columns if c != "score"]
    rows = documents.select(F.struct(*others).alias("row"), F.col("text"))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, "text", BLOCK_BYTES):
            yield pa.record_batch([block.column("row"), pa.array(shared.value.scores(term_counts(text_column(block, "text"))))],
                                  names=["row", "score"])

    schema = T.StructType([rows.schema["row"], T.StructField("score", T.DoubleType())])
    return rows.mapInArrow(score, schema).select(*(F.col("row")[c].alias(c) for c in others), "score")
