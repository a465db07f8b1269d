"""Encode texts as token ids using a pretrained vocabulary in the JSON format of the `tokenizers` library."""

import os
import re
import struct
from dataclasses import dataclass, field
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from cupel.llm.batches import lengths_to_offsets, split_words

ID_TYPE = np.dtype("<u4")

_MAX_CACHE_BYTES = 96 * 2**20
_ENTRY_OVERHEAD_BYTES = 150

# Plain words (eligible for the fast path) consist of these letters and an optional trailing punctuation mark.
_LETTERS = [letter for letter in map(chr, range(0x100)) if letter.isalpha()]
_PUNCTUATION = ".,"


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer definition and the EOS token id appended to each document.

    Set `drops_white_space` for a tokenizer that splits on whitespace and emits no tokens for it. Each distinct word is
    then encoded once and cached, which produces the same ids many times faster.
    """

    definition: str = field(repr=False)
    end_id: int
    drops_white_space: bool = False

    @classmethod
    def from_file(
        cls, path: str | os.PathLike, end_id: int, drops_white_space: bool = False
    ) -> "Vocabulary":
        """Read the definition on the driver; executors do not need a copy of the file."""
        return cls(Path(path).read_text(encoding="utf-8"), end_id, drops_white_space)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids, with `end_id` after each text, and the offsets of the text boundaries."""
        encoder = _get_encoder(self.definition)
        ids, offsets = (
            encoder.by_word(texts) if self.drops_white_space else encoder.by_text(texts)
        )
        return np.insert(ids, offsets[1:], self.end_id), offsets + np.arange(
            len(offsets)
        )


class _Encoder:
    """A tokenizer with a bounded cache of encoded words, reused for the lifetime of a Python worker."""

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._model = self._tokenizer.model
        self._known: dict[str, bytes] = {}
        self._known_bytes = 0
        self._spellings = self._letter_spellings()
        letters = "".join(map(chr, self._spellings))
        self._plain_word = re.compile(
            f"([{letters}]+)([{_PUNCTUATION}]?)" if letters else "(?!)"
        )
        self._marks = {mark: self._ids(mark) for mark in ["", *_PUNCTUATION]}

    def by_text(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        encoded = [self._ids(text.as_py()) for text in texts]
        return (
            np.frombuffer(b"".join(encoded), ID_TYPE),
            lengths_to_offsets(list(map(len, encoded))) // ID_TYPE.itemsize,
        )

    def by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if self._known_bytes > _MAX_CACHE_BYTES:
            self._known, self._known_bytes = {}, 0
        words = split_words(texts)
        distinct_words = words.vocabulary.to_numpy(zero_copy_only=False)
        encoded = [
            self._known.get(word) or self._learn(word) for word in distinct_words
        ]
        _, offsets_buffer, data_buffer = (
            pa.array(encoded, pa.large_binary()).take(words.codes).buffers()
        )
        offsets = (
            np.frombuffer(offsets_buffer, np.int64)[words.offsets] // ID_TYPE.itemsize
        )
        return np.frombuffer(data_buffer, ID_TYPE, offsets[-1]), offsets

    def _learn(self, word: str) -> bytes:
        """Encode and cache a word. Plain words skip normalization and pre-tokenization, which cost twice as much."""
        if match := self._plain_word.fullmatch(word):
            tokens = self._model.tokenize(match[1].translate(self._spellings))
            ids = _pack_ids([token.id for token in tokens]) + self._marks[match[2]]
        else:
            ids = self._ids(word)
        self._known[word] = ids
        self._known_bytes += len(word) + len(ids) + _ENTRY_OVERHEAD_BYTES
        return ids

    def _ids(self, text: str) -> bytes:
        return _pack_ids(self._tokenizer.encode(text, add_special_tokens=False).ids)

    def _letter_spellings(self) -> dict[int, str]:
        """Map letters to normalized forms, if the tokenizer groups them with other letters but not punctuation."""
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        added = self._tokenizer.get_added_tokens_decoder().values()
        if (
            normalizer is None
            or pre_tokenizer is None
            or any(set(token.content) <= {*_LETTERS, *_PUNCTUATION} for token in added)
        ):
            return {}

        def pre_tokenize(text: str) -> list[str]:
            return [
                piece
                for piece, _ in pre_tokenizer.pre_tokenize_str(
                    normalizer.normalize_str(text)
                )
            ]

        normalized_forms = {
            letter: "".join(pre_tokenize(letter)) for letter in _LETTERS
        }
        return {
            ord(letter): form
            for letter, form in normalized_forms.items()
            if all(
                pre_tokenize(f"{letter}a{letter}{mark}") == [f"{form}a{form}", mark]
                for mark in _PUNCTUATION
            )
        }


def _pack_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


@lru_cache(maxsize=1)
def _get_encoder(definition: str) -> _Encoder:
    return _Encoder(definition)
