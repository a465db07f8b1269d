"""Helpers for the operators that work on Arrow batches of text inside tasks."""

import sys
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_ROW_OVERHEAD_BYTES = 64


def iter_chunks(texts: pa.Array, size: int) -> Iterator[slice]:
    """Runs of whole texts of about `size` bytes, so that working arrays stay small however large the batch is."""
    ends = np.cumsum(
        pc.binary_length(texts).to_numpy().astype(np.int64) + _ROW_OVERHEAD_BYTES
    )
    for start, stop in pairwise([*run_starts(ends // size).tolist(), len(texts)]):
        yield slice(start, stop)


def run_starts(values: np.ndarray) -> np.ndarray:
    """The position at which each run of equal values begins."""
    begins = np.ones(len(values), bool)
    begins[1:] = values[1:] != values[:-1]
    return np.flatnonzero(begins)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each of some consecutive runs begins, followed by where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


@cache
def unicode_categories() -> np.ndarray:
    """The general category of every code point, such as b"Lu"."""
    return np.fromiter(
        map(unicodedata.category, map(chr, range(sys.maxunicode + 1))), "S2"
    )


@dataclass(frozen=True)
class Parts:
    """The non-empty words or lines of some texts. Text i has `vocabulary[codes[offsets[i]:offsets[i + 1]]]`."""

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, lists: pa.ListArray) -> "Parts":
        encoded = lists.flatten().dictionary_encode()
        codes = encoded.indices.to_numpy()
        empty = np.flatnonzero(codes == pc.index(encoded.dictionary, "").as_py())
        offsets = lengths_to_offsets(pc.list_value_length(lists).to_numpy())
        return cls(
            encoded.dictionary,
            np.delete(codes, empty),
            offsets - np.searchsorted(empty, offsets),
        )

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def rows(self) -> np.ndarray:
        """For each part, the position of its text."""
        return np.repeat(np.arange(len(self.counts)), self.counts)


def split_words(texts: pa.Array) -> Parts:
    """The runs of characters between ASCII white space: the space, and tab to carriage return."""
    return Parts.of(pc.ascii_split_whitespace(texts))
