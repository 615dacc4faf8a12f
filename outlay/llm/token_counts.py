"""Token counting for SentencePiece BPE models, using vectorised merges in rank order.

Texts are split into pre-tokens at boundaries that no piece can span. The distinct pre-tokens of a
batch form one ragged array of symbols, and each step merges the lowest-ranked pair of every
pre-token at once. The remaining symbols are the tokens.
"""

from __future__ import annotations

import heapq
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, octet_length
from sentencepiece import SentencePieceProcessor

from outlay.llm.arrays import lengths_to_offsets, row_sums
from outlay.llm.workers import as_bytes, map_texts, ship_library

# SentencePiece's whitespace marker.
SPACE_MARK = "▁"
# One merge per step is quadratic in pre-token length. Longer sequences fall back to a heap, which
# applies the same merges in the same order.
LONGEST_IN_STEP = 128

_NO_MERGE = 2**30


def count_tokens(docs: DataFrame, model_path: str, limit: int = 4096) -> DataFrame:
    """Return `doc_id`, `n_bytes`, `n_tokens` and `over_limit` per row of `docs` (`doc_id`, `text`).

    Counts match the model's output without BOS/EOS tokens. Special token strings are treated as
    plain text. Null and empty texts count as 0, and long texts are not truncated. Duplicate rows
    and rows with a null id are preserved. Other columns are ignored. Does not shuffle.
    """
    ship_library(docs.sparkSession)
    # The broadcast size is bounded by the vocabulary size.
    counter = docs.sparkSession.sparkContext.broadcast(PieceCounter(model_path))
    counts = map_texts(
        lambda texts: {"n": counter.value.count(texts)}, "n long", col("text")
    )
    return docs.select(
        "doc_id",
        coalesce(octet_length("text"), lit(0)).cast("long").alias("n_bytes"),
        counts["n"].alias("n_tokens"),
    ).withColumn("over_limit", col("n_tokens") > limit)


class PieceCounter:
    """Counts tokens using the merge table of a BPE model with byte fallback.

    A symbol is a piece id. An out-of-vocabulary character never merges and produces one token per
    byte; its symbol is the vocabulary size plus its UTF-8 length.
    """

    def __init__(self, model_path: str):
        self._model = model = SentencePieceProcessor(
            model_proto=Path(model_path).read_bytes()
        )
        self._size = model.get_piece_size()
        self._stride = self._size + 5
        pieces = {
            model.id_to_piece(piece): piece
            for piece in range(self._size)
            if not (
                model.is_byte(piece)
                or model.is_control(piece)
                or model.is_unknown(piece)
            )
        }
        characters = {
            ord(text): piece for text, piece in pieces.items() if len(text) == 1
        }
        merges = {
            pieces[text[:split]] * self._stride + pieces[text[split:]]: piece
            for text, piece in pieces.items()
            for split in range(1, len(text))
            if text[:split] in pieces and text[split:] in pieces
        }
        scores = np.array([model.get_score(piece) for piece in merges.values()])
        self._characters = pd.Index(list(characters))
        self._character_symbols = np.array(list(characters.values()))
        self._pairs = pd.Index(list(merges))
        self._pair_numbers = {key: idx for idx, key in enumerate(merges)}
        symbols = self._symbols("".join(pieces))
        has_next = np.ones(len(symbols), bool)
        has_next[lengths_to_offsets(list(map(len, pieces)))[1:] - 1] = False
        self._neighbours = pd.Index(
            (symbols * self._stride + np.roll(symbols, -1))[has_next]
        ).unique()
        self._merged = np.array(list(merges.values()))
        # A missing pair has index -1, which selects the trailing `_NO_MERGE` sentinel.
        self._ranks = np.append(np.unique(-scores, return_inverse=True)[1], _NO_MERGE)

        probe = [
            text.replace(SPACE_MARK, " ") + "s\U0010fffd" for text in list(pieces)[::16]
        ]
        counts_match = self.count(as_bytes(pa.array(probe))).tolist() == [
            *map(len, model.encode(probe))
        ]
        if not counts_match or any(
            SPACE_MARK in text.lstrip(SPACE_MARK) for text in pieces
        ):
            raise ValueError(
                f"{model_path} is no BPE model split at spaces, with byte fallback."
            )

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the token count of each text in a binary array."""
        pre_tokens, offsets = self._pre_tokens(texts)
        encoded = pre_tokens.dictionary_encode()
        symbols = self._symbols("".join(encoded.dictionary.to_pylist()))
        starts = lengths_to_offsets(pc.utf8_length(encoded.dictionary).to_numpy())
        # Split further between characters that are not adjacent in any piece, as they cannot merge.
        is_split = np.ones(len(symbols) + 1, bool)
        is_split[1:-1] = (
            self._neighbours.get_indexer(symbols[:-1] * self._stride + symbols[1:]) < 0
        )
        is_split[starts] = True
        splits = np.flatnonzero(is_split)
        counts = row_sums(
            self._count_sequences(symbols, splits), np.searchsorted(splits, starts)
        )
        return row_sums(counts[encoded.indices.to_numpy()], offsets)

    def _count_sequences(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        lengths = np.diff(offsets)
        is_short = lengths <= LONGEST_IN_STEP
        counts = row_sums(np.maximum(symbols - self._size - 1, 0), offsets)
        counts[is_short] += self._merge_in_step(
            symbols[np.repeat(is_short, lengths)], lengths[is_short]
        )
        for idx in np.flatnonzero(~is_short):
            counts[idx] += self._merge_from_heap(
                symbols[offsets[idx] : offsets[idx + 1]]
            )
        return counts

    def _pre_tokens(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Normalise and split before each run of spaces; return pre-tokens and per-text offsets."""
        normalised = [self._model.normalize(text) for text in texts.to_pylist()]
        joined = b"".join(normalised)
        text_starts = lengths_to_offsets(list(map(len, normalised)))
        data, (lead, middle, last) = (
            np.frombuffer(joined, np.uint8),
            SPACE_MARK.encode(),
        )
        spaces = np.flatnonzero(
            (data[:-2] == lead) & (data[1:-1] == middle) & (data[2:] == last)
        )
        is_split = np.zeros(len(joined) + 1, bool)
        is_split[spaces[np.diff(spaces, prepend=-1 - 3) != 3]] = is_split[
            text_starts
        ] = True
        splits = np.flatnonzero(is_split)
        buffers = [None, pa.py_buffer(splits), pa.py_buffer(joined)]
        pre_tokens = pa.Array.from_buffers(pa.large_string(), len(splits) - 1, buffers)
        return pre_tokens, np.searchsorted(splits, text_starts)

    def _symbols(self, text: str) -> np.ndarray:
        code_points = np.frombuffer(text.encode("utf-32-le"), "<u4").astype(np.int64)
        indices = self._characters.get_indexer(code_points)
        utf8_length = 1 + np.searchsorted([0x80, 0x800, 0x10000], code_points, "right")
        return np.where(
            indices >= 0, self._character_symbols[indices], self._size + utf8_length
        )

    def _pair(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self._pairs.get_indexer(left * self._stride + right)

    def _merge_in_step(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Apply BPE merges to all sequences at once and return their final symbol counts.

        `pairs[i]` is the merge table index for symbols i and i + 1.
        """
        counts = lengths.copy()
        active = np.arange(len(lengths))
        pairs = self._pair(symbols, np.roll(symbols, -1))
        while len(active):
            offsets = lengths_to_offsets(lengths)
            pairs[offsets[1:] - 1] = -1
            # Break rank ties by leftmost position.
            priorities = self._ranks[pairs] << 32 | np.arange(len(pairs))
            best = np.minimum.reduceat(priorities, offsets[:-1])
            can_merge = best >> 32 != _NO_MERGE
            pos = best[can_merge] & 0xFFFFFFFF

            symbols[pos] = self._merged[pairs[pos]]
            keep_mask = np.repeat(can_merge, lengths)
            keep_mask[pos + 1] = False
            symbols = symbols[keep_mask]
            pairs = pairs[keep_mask]
            active = active[can_merge]
            lengths = lengths[can_merge] - 1
            counts[active] = lengths

            pos += lengths_to_offsets(lengths)[:-1] - offsets[:-1][can_merge]
            pairs[pos - 1] = self._pair(symbols[pos - 1], symbols[pos])
            pairs[pos] = self._pair(symbols[pos], symbols.take(pos + 1, mode="clip"))
        return counts

    def _merge_from_heap(self, sequence: np.ndarray) -> int:
        """Apply BPE merges to one sequence and return its final symbol count.

        Symbols are stored in a linked list, and candidate merges in a (rank, position) min-heap.
        """
        n_symbols = end = len(sequence)
        init_pairs = np.append(self._pair(sequence[:-1], sequence[1:]), -1)
        heap = np.sort(
            (self._ranks[init_pairs] << 32 | np.arange(end))[init_pairs >= 0]
        ).tolist()
        symbols, pairs, ranks = map(
            memoryview, (sequence.copy(), init_pairs, self._ranks)
        )
        prev_pos = memoryview(np.arange(-1, end))
        next_pos = memoryview(np.arange(1, end + 1))
        while heap:
            rank, pos = divmod(heapq.heappop(heap), 2**32)
            if ranks[pairs[pos]] != rank:
                continue
            removed = next_pos[pos]
            symbols[pos], pairs[pos], pairs[removed] = self._merged[pairs[pos]], -1, -1
            next_pos[pos], prev_pos[next_pos[removed]] = next_pos[removed], pos
            n_symbols -= 1
            for left in (prev_pos[pos], pos):
                if left >= 0 and next_pos[left] < end:
                    key = symbols[left] * self._stride + symbols[next_pos[left]]
                    pairs[left] = pair = self._pair_numbers.get(key, -1)
                    if pair >= 0:
                        heapq.heappush(heap, ranks[pair] << 32 | left)
        return n_symbols
