"""Streaming reader and writer for WARC 1.1 records (ISO 28500), one gzip member per record."""

from __future__ import annotations

import base64
import hashlib
import zlib
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from typing import BinaryIO

CHUNK_BYTES = 32 * 1024
MAX_HEADER_BYTES = 16 * 1024**2

_BLANK_LINE = b"\r\n\r\n"
_GZIP_WBITS = 16 + zlib.MAX_WBITS


class CorruptArchiveError(ValueError):
    """Raised when a record is truncated, is malformed or fails digest verification."""


@dataclass(frozen=True)
class Record:
    """A verified record whose gzip member starts at `offset`. Field names are lowercase."""

    offset: int
    fields: dict[str, str]
    http_fields: dict[str, str]
    payload: bytes


def digest_label(content: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def parse_digest(label: str) -> tuple[str, bytes]:
    """Parse a Base32 or hex digest label into its algorithm name and digest bytes."""
    name, _, value = label.partition(":")
    algorithm = name.lower().replace("-", "")
    value = value.rstrip("=")
    if len(value) == 2 * hashlib.new(algorithm).digest_size:
        return algorithm, bytes.fromhex(value)
    return algorithm, base64.b32decode(value + "=" * (-len(value) % 8), casefold=True)


def gzip_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a record as a single gzip member, omitting fields whose value is None."""
    all_fields = {
        **fields,
        "WARC-Block-Digest": digest_label(block),
        "Content-Length": len(block),
    }
    lines = [
        f"{name}: {value}" for name, value in all_fields.items() if value is not None
    ]
    header = "\r\n".join(["WARC/1.1", *lines]).encode()
    compressor = zlib.compressobj(wbits=_GZIP_WBITS)
    return (
        compressor.compress(header + _BLANK_LINE + block + _BLANK_LINE)
        + compressor.flush()
    )


def read_records(stream: BinaryIO, chunk_bytes: int = CHUNK_BYTES) -> Iterator[Record]:
    """Yield records from `stream` in order, holding only one record and one chunk in memory."""
    reader = _GzipMemberReader(stream, chunk_bytes)
    while (offset := reader.begin()) is not None:
        try:
            yield _parse_record(reader, offset)
        except (ValueError, zlib.error) as error:
            raise CorruptArchiveError(f"record at byte {offset}: {error}") from error


def _parse_record(reader: _GzipMemberReader, offset: int) -> Record:
    header = reader.header()
    fields = _parse_header_fields(header)
    if (
        not header.startswith(b"WARC/1.")
        or not fields.get("content-length", "").isdigit()
    ):
        raise ValueError("no WARC version or Content-Length")
    payload = block = reader.take(int(fields["content-length"]))
    if reader.take(len(_BLANK_LINE)) != _BLANK_LINE or not reader.is_spent():
        raise ValueError("the gzip member does not end where Content-Length says")

    http_header = b""
    if fields.get("content-type", "").startswith("application/http"):
        http_header, _, payload = block.partition(_BLANK_LINE)
    _verify_digest(fields.get("warc-block-digest"), block)
    # Revisit and truncated records do not contain the full payload that their digest describes.
    if fields.get("warc-type") != "revisit" and "warc-truncated" not in fields:
        _verify_digest(fields.get("warc-payload-digest"), payload)
    return Record(offset, fields, _parse_header_fields(http_header), payload)


def _parse_header_fields(header: bytes) -> dict[str, str]:
    unfolded = (
        header.decode(errors="replace").replace("\r\n ", " ").replace("\r\n\t", " ")
    )
    pairs = (line.partition(":") for line in unfolded.split("\r\n")[1:] if line)
    return {name.lower(): value.strip() for name, _, value in pairs}


def _verify_digest(label: str | None, content: bytes) -> None:
    if label is not None:
        algorithm, expected = parse_digest(label)
        if hashlib.new(algorithm, content).digest() != expected:
            raise ValueError(f"the content does not have the digest {label}")


class _GzipMemberReader:
    """Decompresses consecutive gzip members on demand, one chunk at a time."""

    def __init__(self, stream: BinaryIO, chunk_bytes: int):
        self._stream = stream
        self._chunk_bytes = chunk_bytes
        self._compressed, self._bytes_read = b"", 0
        self._plain = bytearray()
        self._inflater = zlib.decompressobj(_GZIP_WBITS)

    def begin(self) -> int | None:
        """Start the next member and return its offset, or None at the end of the stream."""
        self._inflater = zlib.decompressobj(_GZIP_WBITS)
        return self._bytes_read - len(self._compressed) if self._refill() else None

    def header(self) -> bytes:
        search_start = 0
        while (end := self._plain.find(_BLANK_LINE, search_start)) < 0:
            search_start = max(len(self._plain) - len(_BLANK_LINE), 0)
            if search_start > MAX_HEADER_BYTES or not self._inflate():
                raise ValueError("the header does not end")
        return self.take(end + len(_BLANK_LINE))

    def take(self, size: int) -> bytes:
        while len(self._plain) < size:
            if not self._inflate():
                raise ValueError("the record is shorter than its Content-Length")
        data = bytes(self._plain[:size])
        del self._plain[:size]
        return data

    def is_spent(self) -> bool:
        while not self._plain:
            if not self._inflate():
                return True
        return False

    def _refill(self) -> bool:
        if not self._compressed:
            self._compressed = self._stream.read(self._chunk_bytes)
            self._bytes_read += len(self._compressed)
        return bool(self._compressed)

    def _inflate(self) -> bool:
        """Decompress up to one more chunk. Return False if the member has already ended."""
        if self._inflater.eof:
            return False
        had_input = self._refill()
        decompressed = self._inflater.decompress(self._compressed, self._chunk_bytes)
        if not (had_input or decompressed or self._inflater.eof):
            raise ValueError("the file ends inside a gzip member")
        self._plain += decompressed
        at_eof = self._inflater.eof
        self._compressed = (
            self._inflater.unused_data if at_eof else self._inflater.unconsumed_tail
        )
        return True
