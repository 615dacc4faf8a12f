"""Applying a `tokenizers` file to many texts, with each distinct word encoded only once."""

from __future__ import annotations

import os
import string
from array import array
from collections.abc import Sequence
from functools import cached_property
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from outlay.llm.arrays import row_sums
from outlay.llm.words import WHITE_SPACE, split_words

# What a worker spends on remembering the ids of words, and what one entry costs beyond its content.
MEMO_BYTES = 72 * 1024**2
_CACHE_ENTRY_BYTES = 130
# New words go to the tokenizer this many at a time, with a rare word between them as a fence.
_WORDS_PER_CALL = 256
_WORD_SEPARATOR = b" \x01 "


class Encoder:
    """A tokenizer, applied without special tokens, truncation or padding.

    With `by_word`, texts are cut at ASCII white space, and between a letter and a mark of
    punctuation if the tokenizer cuts there too; each distinct part is encoded once. That is several
    times faster and gives the same ids, for tokenizers that drop white space and never look across
    it.
    """

    def __init__(self, path: str, by_word: bool = False):
        self._definition = Path(path).read_text(encoding="utf-8")
        self._by_word = by_word
        self._memo: dict[bytes, bytes] = {}
        self._memo_room = MEMO_BYTES
        probe = b" The cat's\n\n12 toys ,\tgone. "
        if by_word and b"".join(map(self._ids, probe.split())) != self._ids(probe):
            raise ValueError(
                f"{path} encodes white space, so it cannot be applied word by word."
            )

    def __getstate__(self) -> dict:
        return {
            name: value for name, value in vars(self).items() if name != "_tokenizer"
        }

    @property
    def largest_id(self) -> int:
        return max(self._tokenizer.get_vocab().values())

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of binary `texts`, one text after another, and the number of ids of each."""
        if self._by_word:
            words, offsets = self._words(texts)
            found = words.dictionary_encode()
            distinct = self._recall(found.dictionary.to_numpy(zero_copy_only=False))
            parts = distinct.take(found.indices)
        else:
            parts = pa.array(map(self._ids, texts.to_pylist()), pa.large_binary())
            offsets = np.arange(len(texts) + 1)
        lengths = row_sums(pc.binary_length(parts).to_numpy(), offsets) // 4
        return np.frombuffer(parts.buffers()[2], np.uint32, lengths.sum()), lengths

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # A task has one core; the library would start a thread for every core of the machine.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _byte_classes(self) -> bytes:
        """1 for a letter, 2 for a mark that the tokenizer parts from a letter before it, else 0."""
        added = "".join(map(str, self._tokenizer.get_added_tokens_decoder().values()))
        classes = bytearray(256)
        splitter = self._tokenizer.pre_tokenizer
        for letter in string.ascii_letters:
            classes[ord(letter)] = 1
        for mark in set(string.punctuation) - set(added):
            if splitter and len(splitter.pre_tokenize_str(f"a{mark}")) == 2:
                classes[ord(mark)] = 2
        return bytes(classes)

    def _words(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """The parts that can be encoded on their own, and each text's offset among them."""
        words = split_words(texts, WHITE_SPACE)
        _, word_offsets, content = words.values.buffers()
        starts = np.frombuffer(word_offsets, np.int64)
        classes = np.frombuffer(
            content.to_pybytes().translate(self._byte_classes), np.uint8
        )
        is_cut = np.zeros(len(classes) + 1, bool)
        is_cut[1:-1] = (classes[:-1] == 1) & (classes[1:] == 2)
        is_cut[starts] = True
        cuts = np.flatnonzero(is_cut)
        buffers = [None, pa.py_buffer(cuts), content]
        parts = pa.Array.from_buffers(pa.large_binary(), len(cuts) - 1, buffers)
        return parts, np.searchsorted(cuts, starts[words.offsets])

    def _recall(self, words: np.ndarray) -> pa.Array:
        known = pa.array(list(map(self._memo.get, words)), pa.large_binary())
        missing = words[known.is_null().to_numpy(zero_copy_only=False)].tolist()
        encoded = []
        for start in range(0, len(missing), _WORDS_PER_CALL):
            encoded += self._ids_of_each(missing[start : start + _WORDS_PER_CALL])
        if self._memo_room > 0:
            self._memo.update(zip(missing, encoded))
            self._memo_room -= _CACHE_ENTRY_BYTES * len(missing) + sum(
                map(len, missing + encoded)
            )
        return pc.replace_with_mask(
            known, known.is_null(), pa.array(encoded, pa.large_binary())
        )

    def _ids_of_each(self, words: Sequence[bytes]) -> list[bytes]:
        """One call for all, unless a word holds the fence's id; then one call for each."""
        joined = self._ids(_WORD_SEPARATOR.join(words))
        fence = np.frombuffer(self._ids(_WORD_SEPARATOR), np.uint32)
        fences = 4 * np.flatnonzero(np.frombuffer(joined, np.uint32) == fence.sum())
        if len(fence) != 1 or len(fences) != len(words) - 1:
            return list(map(self._ids, words))
        return [
            joined[a + 4 : b] for a, b in pairwise([-4, *fences.tolist(), len(joined)])
        ]

    def _ids(self, text: bytes) -> bytes:
        """A text's ids as 32-bit integers."""
        decoded = text.decode(errors="replace")
        (result,) = self._tokenizer.encode_batch_fast(
            [decoded], add_special_tokens=False
        )
        return array("I", result.ids).tobytes()
