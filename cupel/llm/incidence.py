"""Task-local sparse incidence matrices of texts by word n-grams."""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from cupel.llm.batches import lengths_to_offsets, split_words

_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
# Approximate number of dense multiplications that cost as much as counting one pair in the sparse product.
_DENSE_ADVANTAGE = 1024
_PANEL_CELLS = 2**21


@dataclass(frozen=True)
class Incidence:
    """A sparse binary matrix. `columns` holds the nonzero column indices in row order; row i has `sizes[i]` of them."""

    columns: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of_lists(cls, lists: pa.ListArray) -> "Incidence":
        return cls(lists.flatten().to_numpy(), pc.list_value_length(lists).to_numpy())

    @classmethod
    def of_ngrams(cls, texts: pa.Array, n: int) -> "Incidence":
        """Hash each text's distinct word n-grams to 64 bits. Texts under `n` words yield one, or none if blank."""
        words = split_words(pc.ascii_lower(texts))
        vocabulary = words.vocabulary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        word_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
        )

        # Zero-pad each text so that a short one still forms a full n-gram.
        padded = np.insert(word_hashes[words.codes], np.repeat(words.offsets[1:], n), 0)
        window_hashes = np.zeros(max(len(padded) - n + 1, 0), np.uint64)
        for position in range(n):
            window_hashes += padded[position : position + len(window_hashes)]
            window_hashes *= _GOLDEN_RATIO
            window_hashes ^= window_hashes >> np.uint64(29)

        counts = np.maximum(words.counts - n + 1, np.minimum(words.counts, 1))
        offsets = lengths_to_offsets(counts)
        ngrams = window_hashes[
            _concat_ranges(words.offsets[:-1] + n * np.arange(len(counts)), counts)
        ].view(np.int64)
        for start, stop in pairwise(offsets.tolist()):
            ngrams[start:stop].sort()
        duplicates = np.flatnonzero(ngrams[1:] == ngrams[:-1]) + 1
        duplicates = duplicates[
            offsets[np.searchsorted(offsets, duplicates)] != duplicates
        ]
        return cls(
            np.delete(ngrams, duplicates),
            counts - np.diff(np.searchsorted(duplicates, offsets)),
        )

    @property
    def rows(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.sizes)), self.sizes)

    def paired_overlaps(self, other: "Incidence") -> np.ndarray:
        """Count the columns that each row shares with the corresponding row of `other`."""
        pairs = zip(
            *(
                np.split(side.columns, lengths_to_offsets(side.sizes)[1:-1])
                for side in (self, other)
            ),
            strict=True
        )
        return np.array(
            [len(np.intersect1d(*pair, assume_unique=True)) for pair in pairs]
        )

    def overlaps(self, other: "Incidence") -> np.ndarray:
        """Multiply this matrix by the transpose of `other` to count the columns shared by each pair of rows.

        Sparse columns are counted by enumerating their row pairs. Dense columns are multiplied in panels.
        """
        height, width = len(self.sizes), len(other.sizes)
        unique_cols, inverse = np.unique(
            np.concatenate([self.columns, other.columns]), return_inverse=True
        )
        left_cols = inverse[: len(self.columns)]
        right_cols = inverse[len(self.columns) :]
        left_rows, right_rows = self.rows, other.rows
        right_nnz = np.bincount(right_cols, minlength=len(unique_cols))
        is_dense = (
            np.bincount(left_cols, minlength=len(unique_cols))
            * right_nnz
            * _DENSE_ADVANTAGE
            > height * width
        )

        fanout = np.where(is_dense, 0, right_nnz)[left_cols]
        matches = right_rows[np.argsort(right_cols)][
            _concat_ranges(lengths_to_offsets(right_nnz)[left_cols], fanout)
        ]
        flat_indices = np.repeat(left_rows * width, fanout) + matches
        overlap_counts = np.bincount(flat_indices, minlength=height * width).reshape(
            height, width
        )

        dense_indices = np.where(is_dense, np.cumsum(is_dense) - 1, -1)
        dense_count = int(is_dense.sum())
        panel_width = max(1, min(dense_count, _PANEL_CELLS // max(height, width, 1)))
        for start in range(0, dense_count, panel_width):
            left = _build_dense_panel(
                left_rows, dense_indices[left_cols] - start, (height, panel_width)
            )
            right = _build_dense_panel(
                right_rows, dense_indices[right_cols] - start, (width, panel_width)
            )
            overlap_counts += (left @ right.T).astype(np.int64)
        return overlap_counts


def _concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by `starts` and `lengths`."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def _build_dense_panel(
    rows: np.ndarray, columns: np.ndarray, shape: tuple[int, int]
) -> np.ndarray:
    in_bounds = (columns >= 0) & (columns < shape[1])
    panel = np.zeros(shape, np.float32)
    panel[rows[in_bounds], columns[in_bounds]] = 1
    return panel
