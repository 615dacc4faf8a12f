"""Bit-packed file format for token ids, using the minimum bit width for the vocabulary.

    block | block | ... | index | index length (8 bytes, little-endian) | MAGIC

A block holds up to `BLOCK_IDS` ids, least significant bit first, padded to a multiple of 64 ids.
Each group of 64 ids fills exactly `bits` 64-bit words. The index stores the bit width, each block's
token and byte offsets, and each document's id and token offset.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from outlay.llm.arrays import dump_arrays, load_arrays, lengths_to_offsets

MAGIC = b"OUTLTOK1"
BLOCK_IDS = 2**17
_GROUP_SIZE = 64
_WORD_DTYPE = np.dtype("<u8")


def pack(ids: np.ndarray, bits: int) -> bytes:
    """Pack `ids` into `bits` bits each, vectorised across groups."""
    if len(ids) and int(ids.max()) >> bits:
        raise ValueError(f"Token id {ids.max()} does not fit in {bits} bits.")
    lanes = (
        np.pad(ids, (0, -len(ids) % _GROUP_SIZE))
        .reshape(-1, _GROUP_SIZE)
        .T.astype(_WORD_DTYPE, order="C")
    )
    words = np.zeros((bits, lanes.shape[1]), _WORD_DTYPE)
    for position, lane in enumerate(lanes):
        word_index, shift = divmod(position * bits, 64)
        words[word_index] |= lane << shift
        if shift + bits > 64:
            words[word_index + 1] |= lane >> (64 - shift)
    return words.T.tobytes()


def unpack(packed: bytes, bits: int) -> np.ndarray:
    """Unpack complete groups of token ids from `packed`, including padding."""
    words = np.frombuffer(packed, _WORD_DTYPE).reshape(-1, bits).T.copy()
    lanes = np.empty((_GROUP_SIZE, words.shape[1]), np.uint32)
    for position in range(_GROUP_SIZE):
        word_index, shift = divmod(position * bits, 64)
        lane = words[word_index] >> shift
        if shift + bits > 64:
            lane |= words[word_index + 1] << (64 - shift)
        lanes[position] = lane & (2**bits - 1)
    return lanes.T.ravel()


class PackedWriter:
    """Streams documents into one file; only the index stays in memory."""

    def __init__(self, stream: pa.NativeFile, bits: int):
        self._stream, self._bits = stream, bits
        self._block_ids: list[int] = []
        self._block_bytes: list[int] = []
        self._doc_ids: list[int | None] = []
        self._lengths: list[int] = []

    def append(self, doc_ids: pa.Array, lengths: np.ndarray, ids: np.ndarray) -> None:
        self._doc_ids += doc_ids.to_pylist()
        self._lengths += lengths.tolist()
        for start in range(0, len(ids), BLOCK_IDS):
            block = ids[start : start + BLOCK_IDS]
            self._block_ids.append(len(block))
            self._block_bytes.append(self._stream.write(pack(block, self._bits)))

    def finish(self) -> tuple[int, int]:
        """Write the index and return the document and token counts."""
        index = dump_arrays(
            bits=np.array([self._bits]),
            block_starts=lengths_to_offsets(self._block_ids),
            block_offsets=lengths_to_offsets(self._block_bytes),
            doc_ids=pa.array(self._doc_ids, pa.int64()),
            doc_starts=lengths_to_offsets(self._lengths),
        )
        self._stream.write(index)
        self._stream.write(index.size.to_bytes(8, "little") + MAGIC)
        return len(self._doc_ids), sum(self._block_ids)


class PackedReader:
    """Random-access file reader. Document `i` has id `doc_ids[i]` and starts at `doc_starts[i]`."""

    def __init__(self, file: pa.NativeFile):
        index_end = file.size() - 8 - len(MAGIC)
        if index_end < 0 or file.read_at(len(MAGIC), index_end + 8) != MAGIC:
            raise ValueError("Not a complete file of packed token ids.")
        index_size = int.from_bytes(file.read_at(8, index_end), "little")
        index = load_arrays(
            pa.py_buffer(file.read_at(index_size, index_end - index_size))
        )
        self._file = file
        self._block_starts = index["block_starts"].to_numpy()
        self._block_offsets = index["block_offsets"].to_numpy()
        self.bits = index["bits"][0].as_py()
        self.doc_ids = index["doc_ids"]
        self.doc_starts = index["doc_starts"].to_numpy()

    def ids(self, start: int, stop: int) -> np.ndarray:
        """Return the token ids at positions `[start, stop)`, reading only the groups needed."""
        if not 0 <= start <= stop <= self._block_starts[-1]:
            raise IndexError(f"The file has no ids {start} to {stop}.")
        chunks = [np.empty(0, np.uint32)]
        while start < stop:
            block = np.searchsorted(self._block_starts, start, "right") - 1
            count = min(stop, self._block_starts[block + 1]) - start
            first_group, skip = divmod(start - self._block_starts[block], _GROUP_SIZE)
            num_groups = -(-(skip + count) // _GROUP_SIZE)
            group_bytes = 8 * self.bits
            offset = self._block_offsets[block] + first_group * group_bytes
            packed = self._file.read_at(num_groups * group_bytes, offset)
            chunks.append(unpack(packed, self.bits)[skip : skip + count])
            start += count
        return np.concatenate(chunks)

    def document(self, doc_index: int) -> np.ndarray:
        return self.ids(self.doc_starts[doc_index], self.doc_starts[doc_index + 1])
