"""Word tokenization for Spark columns and Arrow arrays.

All separators are ASCII, so splitting UTF-8 bytes is equivalent to splitting code points.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, regexp_extract_all

from outlay.llm.arrays import lengths_to_offsets

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# Matches a word and its trailing whitespace. The first match also includes leading whitespace.
SPACED_WORD_PATTERN = rf"\G[\x20\x09-\x0D]*+{WORD_PATTERN}[\x20\x09-\x0D]*"

WHITE_SPACE = string.whitespace.encode()
NOT_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())


def extract_words(text: Column) -> Column:
    """Split `text` into words on ASCII whitespace. Null input returns an empty array."""
    return regexp_extract_all(coalesce(text, lit("")), lit(WORD_PATTERN), 0)


@dataclass(frozen=True)
class Words:
    """A batch of tokenized texts. The words of text `i` are `values[offsets[i]:offsets[i + 1]]`."""

    values: pa.Array
    offsets: np.ndarray
    _edges: np.ndarray
    _text_starts: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def byte_span(
        self, text_index: int, start_word: int, end_word: int
    ) -> tuple[int, int]:
        """Return the byte range of words `[start_word, end_word)` within text `text_index`."""
        offset = self.offsets[text_index]
        text_start = self._text_starts[text_index]
        start = self._edges[offset + start_word, 0]
        stop = self._edges[offset + end_word - 1, 1]
        return int(start - text_start), int(stop - text_start)


def split_lowercase_words(texts: pa.Array, separators: bytes) -> Words:
    """Split binary `texts` into words on `separators`, lowercasing ASCII letters."""
    return _translate_and_split(
        texts, bytes.maketrans(separators, b" " * len(separators)).lower()
    )


def split_words(texts: pa.Array, separators: bytes) -> Words:
    """Split binary `texts` into words on `separators`."""
    return _translate_and_split(
        texts, bytes.maketrans(separators, b" " * len(separators))
    )


def _translate_and_split(texts: pa.Array, translation_table: bytes) -> Words:
    joined = b" ".join([b"", *texts.to_pylist(), b""]).translate(translation_table)
    is_word_byte = np.frombuffer(joined, np.uint8) != ord(" ")
    spans = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1]).reshape(-1, 2)
    buffers = map(
        pa.py_buffer,
        (lengths_to_offsets(spans[:, 1] - spans[:, 0]), joined.translate(None, b" ")),
    )
    values = pa.Array.from_buffers(pa.large_binary(), len(spans), [None, *buffers])
    text_starts = lengths_to_offsets(pc.binary_length(texts).to_numpy() + 1)
    return Words(values, np.searchsorted(spans[:, 0], text_starts), spans, text_starts)
