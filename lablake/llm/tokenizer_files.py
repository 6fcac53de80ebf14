"""Encoders over tokenizer files, loaded once per Python worker."""

from __future__ import annotations

import os
from functools import lru_cache

import numpy as np
import pyarrow as pa

from lablake.llm.words import IRREGULAR_SPACES, encode_texts, ids_of

# Distinct units encoded in one call of the tokenizer.
JOINED = 100


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in `folder`, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


@lru_cache(maxsize=4)
def _load(path: str):
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    return Tokenizer.from_file(path)


class _Encoder:
    """Ids of texts as the tokenizers library gives them for one file, without added special tokens."""

    lead = False
    irregular: str | None = None

    def __init__(self, path: str):
        self.tokenizer = _load(path)

    def whole(self, texts: list[str]) -> pa.ListArray:
        return ids_of([e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)])

    def encode(self, texts: pa.LargeStringArray) -> tuple[np.ndarray, np.ndarray]:
        return encode_texts(texts, self.units, self.whole, self.lead, self.irregular)

    def joined(self, units: list[str], mark: str, alone: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
        """The ids of units not marked `alone`, JOINED of them per call with `mark` between."""
        rest = [u for u, a in zip(units, alone, strict=True) if not a]
        texts = [mark.join(rest[i:i + JOINED]) for i in range(0, len(rest), JOINED)]
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(e.ids, np.int32) for e in found], np.flatnonzero(~alone)

    def assemble(self, units: list[str], alone: np.ndarray, place: np.ndarray, ids: np.ndarray,
                 counts: np.ndarray) -> pa.ListArray:
        """One list per unit, from those encoded together and those encoded alone."""
        single = np.flatnonzero(alone)
        ends = np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)
        lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(ids, pa.int32()))
        if not len(single):
            return lists
        order = np.empty(len(units), np.int64)
        order[place], order[single] = np.arange(len(place)), len(place) + np.arange(len(single))
        return pa.concat_arrays([lists, self.whole([units[i] for i in single])]).take(pa.array(order))


class ByteLevelEncoder(_Encoder):
    """Byte-level BPE whose words keep the space before them."""

    lead = True
    irregular = IRREGULAR_SPACES

    def __init__(self, path: str):
        super().__init__(path)
        vocabulary = self.tokenizer.get_vocab()
        self.opens = np.zeros(max(vocabulary.values()) + 1, bool)
        # The byte-level alphabet writes a space as U+0120.
        self.opens[[i for token, i in vocabulary.items() if token.startswith("Ġ")]] = True

    def units(self, units: list[str]) -> pa.ListArray:
        # Joined units are told apart by the space that opens each of them.
        alone = np.fromiter((len(u) < 2 or u[0] != " " or u[1].isspace() or u[-1].isspace() for u in units),
                            bool, len(units))
        found, place = self.joined(units, "", alone)
        ids = np.concatenate([np.zeros(0, np.int32), *found])
        starts = np.flatnonzero(self.opens[ids])
        if len(starts) != len(place):
            raise ValueError("this tokenizer doesn't open each word with its space")
        return self.assemble(units, alone, place, ids, np.diff(np.append(starts, len(ids))))


class WordEncoder(_Encoder):
    """BPE with word ends, for which white space only separates words."""

    MARK = "\x01"

    def __init__(self, path: str):
        super().__init__(path)
        ids = self.tokenizer.encode(self.MARK, add_special_tokens=False).ids
        if len(ids) != 1:
            raise ValueError("this tokenizer has no single id for the mark between words")
        self.mark = ids[0]

    def units(self, units: list[str]) -> pa.ListArray:
        alone = np.fromiter((self.MARK in u for u in units), bool, len(units))
        found, place = self.joined(units, f" {self.MARK} ", alone)
        # Close each call's last unit too, so that every unit ends with the mark.
        ids = np.concatenate([np.zeros(0, np.int32), *(x for f in found for x in (f, [self.mark]))]).astype(np.int32)
        ends = np.flatnonzero(ids == self.mark)
        counts = np.diff(np.append(-1, ends)) - 1
        return self.assemble(units, alone, place, ids[ids != self.mark], counts)
