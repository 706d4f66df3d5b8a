"""Arrow-side word handling shared by the text operators.

A batch of texts is cut into words once; every distinct word is then looked at once in
Python, and results reach the texts again through vectorised lookups. Null texts count as
empty ones everywhere.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from unicodedata import category

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

ASCII_SPACE = re.compile(r"[\x20\x09-\x0D]+")
SLICE_BYTES = 16 << 20


def text_slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Consecutive slices of about ``limit`` bytes, so that memory does not follow the batch
    size. A text longer than the limit makes a slice of its own."""
    texts = pc.fill_null(texts, "")
    ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64))
    start = 0
    while start < len(texts):
        done = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, done + limit, side="right")))
        yield texts.slice(start, stop - start)
        start = stop


class Words:
    """The words of a slice of texts: ``distinct`` words, the ``codes`` that point into them
    in text order, and per text the ``offsets`` of its words (one more than texts)."""

    def __init__(self, texts: pa.Array):
        lists = pc.ascii_split_whitespace(texts)
        encoded = lists.flatten().dictionary_encode()
        self.distinct = encoded.dictionary.to_numpy(zero_copy_only=False).tolist()
        codes = encoded.indices.to_numpy(zero_copy_only=False)
        offsets = lists.offsets.to_numpy().astype(np.int64)
        offsets = offsets - offsets[0]
        if "" in self.distinct:  # texts that begin or end with white space
            real = codes != self.distinct.index("")
            offsets = np.concatenate([[0], np.cumsum(real)])[offsets]
            codes = codes[real]
        self.codes, self.offsets = codes, offsets

    def cores(self) -> Words:
        """The same texts as the cores of their words; words without one are left out."""
        self.distinct = [core(w) for w in self.distinct]
        full = np.array([bool(w) for w in self.distinct], bool)
        if not full.all():
            real = full[self.codes]
            self.offsets = np.append(0, np.cumsum(real))[self.offsets]
            self.codes = self.codes[real]
        return self

    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def text_ids(self) -> np.ndarray:
        """For each word the index of its text."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.counts())


def joined_ids(words: Words, ids: list[bytes]) -> pa.ListArray:
    """Per text the concatenated ids of its words, given those of each distinct word as the
    bytes of 32-bit numbers, which take a fraction of the memory of Python's."""
    size = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
    flat = np.frombuffer(b"".join(ids), np.int32)
    lists = pa.ListArray.from_arrays(
        pa.array(np.append(0, np.cumsum(size)).astype(np.int32)), pa.array(flat))
    ends = np.cumsum(sums(size[words.codes], words.offsets))
    return pa.ListArray.from_arrays(pa.array(np.append(0, ends).astype(np.int32)),
                                    lists.take(pa.array(words.codes)).flatten())


def core(word: str) -> str:
    """A word in lower case without anything but letters, marks and digits."""
    word = word.lower()
    if not word.isalnum():
        word = "".join(c for c in word if c.isalnum() or category(c)[0] == "M")
    return word


def plain(text: str) -> str:
    """A text as its words' cores, joined by single blanks."""
    return " ".join(filter(None, map(core, ASCII_SPACE.split(text))))


def sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sums of ``values`` (first axis) between consecutive offsets; empty ranges give zero."""
    out = np.zeros((len(offsets) - 1, *values.shape[1:]), values.dtype)
    full = np.diff(offsets) > 0
    if full.any():
        out[full] = np.add.reduceat(values, offsets[:-1][full], axis=0)
    return out
