"""Token counts of documents without their token ids.

Pieces are counted once for each distinct pre-token of a block of documents;
the counts are then joined to the documents' pre-tokens by number and summed.
Blocks stay inside the task that reads them, so nothing is shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lablake.llm.words import Units, blocks, text_column

# Runs of spaces, spaces at either end and the character that stands for a
# space can join with their neighbours: such texts are counted whole.
JOINING_SPACES = "  |^ | $|▁"


@lru_cache(maxsize=2)
def _load(model: str):
    from sentencepiece import SentencePieceProcessor

    processor = SentencePieceProcessor(model_file=model)
    pieces = (processor.id_to_piece(i) for i in range(processor.get_piece_size()))
    if any("▁" in piece.lstrip("▁") for piece in pieces):
        raise ValueError("pieces of this model reach across spaces")
    return processor


def _lengths(processor, texts: list[str]) -> np.ndarray:
    return np.fromiter(map(len, processor.encode(texts, num_threads=1)), np.int64, len(texts))


def piece_counts(texts: pa.LargeStringArray, model: str) -> np.ndarray:
    """How many pieces the sentencepiece model gives for each text."""
    processor = _load(model)
    whole = pc.match_substring_regex(texts, JOINING_SPACES).to_numpy(zero_copy_only=False)
    counts = np.zeros(len(texts), np.int64)
    if whole.any():
        counts[whole] = _lengths(processor, texts.filter(pa.array(whole)).to_pylist())
    if not whole.all():
        units = Units(texts.filter(pa.array(~whole)), lead=False)
        counts[~whole] = units.per_text(_lengths(processor, units.distinct))
    return counts


def count_tokens(documents: DataFrame, model: str, limit: int,
                 id_column: str = "doc_id", text_column_name: str = "text") -> DataFrame:
    """Per document its UTF-8 bytes, its tokens, and whether they exceed `limit`.

    One row for each row of `documents`, repeated and null ids included; a null
    text counts as empty and has no tokens.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, "text"):
            texts = text_column(block, "text")
            yield pa.record_batch({"doc_id": block.column("doc_id"),
                                   "n_bytes": pc.binary_length(texts).cast(pa.int64()),
                                   "n_tokens": pa.array(piece_counts(texts, model))})

    rows = documents.select(F.col(id_column).alias("doc_id"), F.col(text_column_name).alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(count, f"doc_id {kind}, n_bytes long, n_tokens long") \
        .withColumn("over_limit", F.col("n_tokens") > limit)
