from __future__ import annotations

import random
import shutil
import string
import zlib
from itertools import accumulate, chain

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from outlay.llm import bit_packing, jobs
from outlay.llm.bit_packing import PackedReader, PackedWriter, pack, unpack
from outlay.llm.encoder import Encoder
from outlay.llm.token_files import read_token_files, write_token_files
from tests.llm.corpus import EDGE_CASE_ROWS, binary, documents, generate_text
from tests.support import settings

TEXTS = [text or "" for _, text, _ in EDGE_CASE_ROWS]
TEXTS += ["a<|endoftext|>b <|startoftext|> it's 1,234\x85x"]


@pytest.fixture(scope="module")
def path(spark):
    return jobs.resolve_tokenizer_path(spark, jobs.ENCODING_TOKENIZER)


def encode_with_reference_tokenizer(path: str, texts) -> list[list[int]]:
    encodings = Tokenizer.from_file(path).encode_batch(
        list(texts), add_special_tokens=False
    )
    return [encoding.ids for encoding in encodings]


@pytest.mark.parametrize("bits", [1, 7, 15, 16, 17, 31, 32])
def test_bit_packing_matches_little_endian_integer(bits):
    ids = np.random.default_rng(bits).integers(0, 2**bits, 200, np.uint32)
    packed_int = sum(int(value) << bits * i for i, value in enumerate(ids))
    assert pack(ids, bits) == packed_int.to_bytes(4 * 8 * bits, "little")
    assert unpack(pack(ids, bits), bits)[:200].tolist() == ids.tolist()


def test_rejects_id_exceeding_bit_width():
    with pytest.raises(ValueError, match="does not fit"):
        pack(np.array([8], np.uint32), 3)


def test_reads_ranges_across_block_boundaries(monkeypatch):
    monkeypatch.setattr(bit_packing, "BLOCK_IDS", 150)
    ids = np.arange(1000, dtype=np.uint32)
    sink = pa.BufferOutputStream()
    writer = PackedWriter(sink, 10)
    writer.append(pa.array([7, None]), np.array([333, 0]), ids[:333])
    writer.append(pa.array([9]), np.array([667]), ids[333:])
    assert writer.finish() == (3, 1000)
    content = sink.getvalue()
    reader = PackedReader(pa.BufferReader(content))
    for start, stop in np.sort(np.random.default_rng(0).integers(0, 1001, (200, 2))):
        assert reader.ids(start, stop).tolist() == list(range(start, stop))
    assert reader.doc_ids.to_pylist() == [7, None, 9] and len(reader.document(2)) == 667
    with pytest.raises(ValueError, match="Not a complete file"):
        PackedReader(pa.BufferReader(content[:-1]))


@pytest.mark.parametrize(
    "by_word, memo_bytes", [(False, 0), (True, 500), (True, 2**30)]
)
def test_encoding_matches_reference_tokenizer(monkeypatch, path, by_word, memo_bytes):
    monkeypatch.setattr("outlay.llm.encoder.MEMO_BYTES", memo_bytes)
    encoder = Encoder(path, by_word)
    for texts in (TEXTS[3:7], TEXTS, [""], []):
        ids, lengths = encoder.encode(binary(["skipped", *texts])[1:])
        actual = [tokens.tolist() for tokens in np.split(ids, np.cumsum(lengths))[:-1]]
        assert actual == encode_with_reference_tokenizer(path, texts)


def test_per_word_encoding_matches_reference_on_punctuation_and_accents(path):
    rng = random.Random(0)
    fragments = [
        *"aasSJé1  \n\x01\u0301\u030c\u0338\u2003",
        *string.punctuation,
        "'ll",
        "<|endoftext|>",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 12))) for _ in range(4000)]
    for batch in (texts, [text for text in texts if "\x01" not in text]):
        ids, lengths = Encoder(path, by_word=True).encode(binary(batch))
        expected = encode_with_reference_tokenizer(path, batch)
        assert (ids.tolist(), lengths.tolist()) == (
            [*chain(*expected)],
            [*map(len, expected)],
        )


def test_per_word_encoding_rejects_whitespace_preserving_tokenizer(spark):
    with pytest.raises(ValueError, match="white space"):
        Encoder(jobs.resolve_tokenizer_path(spark, "byte_bpe_50k.json"), by_word=True)


def test_token_files_contain_all_rows_in_doc_id_order(spark, path, tmp_path):
    rows = [
        *EDGE_CASE_ROWS,
        *((doc_id, generate_text(doc_id, 30)) for doc_id in range(100)),
    ]
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        manifest_df = write_token_files(
            documents(spark, rows), str(tmp_path), Encoder(path, True), 2
        )
    assert manifest_df.count() > 1
    # Simulate a failed task leaving an orphan file that is not in the manifest.
    shutil.copy(
        tmp_path / manifest_df.first().file, tmp_path / "tokens-000000-lost.bin"
    )

    stored_rows = read_token_files(spark, str(tmp_path)).orderBy("start").collect()
    encoded = encode_with_reference_tokenizer(path, (row[1] or "" for row in rows))
    expected = [(row[0], [*ids, 2]) for row, ids in zip(rows, encoded)]
    actual = [
        (row.doc_id, np.frombuffer(row.ids, "<u4").tolist()) for row in stored_rows
    ]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)
    assert actual == sorted(actual, key=lambda row: (row[0] is None, row[0]))
    assert [row.start for row in stored_rows] == [
        0,
        *accumulate(row.n_tokens for row in stored_rows[:-1]),
    ]
    with pytest.raises(FileExistsError):
        write_token_files(documents(spark, rows), str(tmp_path), Encoder(path), 2)


def test_empty_input(spark):
    assert jobs.export_tokens(documents(spark, [])).collect() == []


def test_job_reports_token_offsets_counts_and_checksums(spark, path, sample_dir):
    docs = jobs.read_table(spark, sample_dir, "documents").orderBy("doc_id").collect()
    encoded = [
        np.array([*ids, 2], "<u4")
        for ids in encode_with_reference_tokenizer(path, (doc.text for doc in docs))
    ]
    starts = accumulate(map(len, encoded), initial=0)
    assert sorted(jobs.packed_tokens(spark, sample_dir).collect()) == [
        (doc.doc_id, start, len(ids), zlib.crc32(ids))
        for doc, start, ids in zip(docs, starts, encoded)
    ]
