"""Encoding texts by their distinct words.

Byte-pair encoders never merge across a space that stands between two words,
so a block of texts can be cut at its spaces, each distinct unit encoded once,
and every text assembled from its units' ids.  Texts with runs of white space
in which a cut could change a token are encoded whole.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Texts held at once while encoding; memory per task stays a small multiple of it.
BLOCK_BYTES = 16 << 20

_SPACE = r"[\s\x0b\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
# A space between white space and white space, or at the end after white space.
IRREGULAR_SPACES = f"{_SPACE} ({_SPACE}|$)"


def text_column(batch: pa.RecordBatch, name: str) -> pa.LargeStringArray:
    """A column as text with nulls read as the empty text."""
    return pc.fill_null(batch.column(name).cast(pa.large_string()), "")


def blocks(batches: Iterator[pa.RecordBatch], text: str, most: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in order, in slices of at most about `most` bytes of text (one row at least)."""
    for batch in batches:
        if not batch.num_rows:
            continue
        size = np.cumsum(pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False))
        start = 0
        while start < batch.num_rows:
            before = size[start - 1] if start else 0
            end = max(start + 1, int(np.searchsorted(size, before + most, side="right")))
            yield batch.slice(start, end - start)
            start = end
    # Workers are used again by other stages.
    pa.default_memory_pool().release_unused()


class Units:
    """The units of a block of texts: `distinct` strings and, text by text, their numbers.

    With `lead` every unit but a text's first keeps the space before it.
    """

    def __init__(self, texts: pa.LargeStringArray, lead: bool):
        parts = pc.split_pattern(texts, " ")
        self.offsets = parts.offsets.to_numpy().astype(np.int64)
        self.offsets = self.offsets - self.offsets[0]
        coded = parts.flatten().dictionary_encode()
        self.codes = coded.indices.to_numpy()
        self.distinct = coded.dictionary.to_pylist()
        if lead:
            first = self.offsets[:-1]
            heads, self_codes = np.unique(self.codes[first], return_inverse=True)
            self.codes = self.codes.copy()
            self.codes[first] = len(self.distinct) + self_codes
            self.distinct = [" " + w for w in self.distinct] + [self.distinct[i] for i in heads]

    def per_text(self, values: np.ndarray) -> np.ndarray:
        """For each text, the sum of its units' values."""
        if len(self.offsets) == 1:
            return np.zeros(0, np.int64)
        return np.add.reduceat(values[self.codes].astype(np.int64), self.offsets[:-1])


def ids_of(lists: list[list[int]]) -> pa.ListArray:
    """Id lists as one Arrow array."""
    ends = np.cumsum([0, *map(len, lists)]).astype(np.int32)
    flat = np.fromiter((i for ids in lists for i in ids), np.int32, int(ends[-1]))
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(flat))


def encode_texts(texts: pa.LargeStringArray, encode_units: Callable[[list[str]], pa.ListArray],
                 encode_whole: Callable[[list[str]], pa.ListArray], lead: bool,
                 irregular: str | None) -> tuple[np.ndarray, np.ndarray]:
    """The ids of all texts, one after another, and how many each text has.

    `irregular` is the pattern of texts that have to be encoded whole.
    """
    n = len(texts)
    odd = np.zeros(n, bool)
    if irregular:
        odd = pc.match_substring_regex(texts, irregular).to_numpy(zero_copy_only=False)
    if odd.any():
        # The order of texts is restored by taking lists from both parts.
        plain, whole = np.flatnonzero(~odd), np.flatnonzero(odd)
        ids, counts = encode_texts(texts.take(pa.array(plain)), encode_units, encode_whole, lead, None)
        ends = np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)
        lists = pa.concat_arrays([pa.ListArray.from_arrays(pa.array(ends), pa.array(ids, pa.int32())),
                                  encode_whole(texts.take(pa.array(whole)).to_pylist())])
        place = np.empty(n, np.int64)
        place[plain], place[whole] = np.arange(len(plain)), len(plain) + np.arange(len(whole))
        lists = lists.take(pa.array(place))
        return lists.flatten().to_numpy(), pc.list_value_length(lists).to_numpy().astype(np.int64)
    if n == 0:
        return np.zeros(0, np.int32), np.zeros(0, np.int64)
    units = Units(texts, lead)
    coded = encode_units(units.distinct)
    counts = units.per_text(pc.list_value_length(coded).to_numpy())
    # Large lists: a block can hold more ids than one list array of 32-bit offsets should.
    return coded.take(pa.array(units.codes)).flatten().to_numpy(), counts
