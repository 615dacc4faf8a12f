"""Test WARC reading and writing. All pages and corrupt archives are synthetic."""

from __future__ import annotations

import gzip
import hashlib
import io

import pytest

from outlay.llm import jobs
from outlay.llm.__main__ import main
from outlay.llm.warc import find_archives, read_archives, write_archives
from outlay.llm.warc_records import (
    CorruptArchiveError,
    digest_label,
    gzip_record,
    read_records,
)
from tests.llm.corpus import generate_text, run_reference_sql, with_conflicting_columns
from tests.support import assert_matches, assert_same_rows, make_df, settings

PAGE_SCHEMA = "page_id long, url string, html string"
BLOCKS = [
    b"",
    b"WARC/1.1\r\n\r\n\x1f\x8b",
    generate_text(0, 3000).encode(),
    b"0" * 200_000,
]
GZIP_MEMBERS = [gzip_record({"WARC-Type": "resource"}, block) for block in BLOCKS]


def make_modified_record(old: bytes, new: bytes) -> bytes:
    fields = {
        "Content-Type": "application/http",
        "WARC-Payload-Digest": digest_label(b"body"),
    }
    raw_record = gzip.decompress(gzip_record(fields, b"HTTP/1.1 200 OK\r\n\r\nbody"))
    assert old in raw_record
    return gzip.compress(raw_record.replace(old, new))


@pytest.mark.parametrize("chunk_bytes", [1, 7, 4096, 2**20])
def test_reads_same_records_regardless_of_chunk_size(chunk_bytes):
    records = list(read_records(io.BytesIO(b"".join(GZIP_MEMBERS)), chunk_bytes))
    assert [record.payload for record in records] == BLOCKS
    assert [record.offset for record in records] == [
        len(b"".join(GZIP_MEMBERS[:n])) for n in range(4)
    ]


@pytest.mark.parametrize(
    "content, complaint",
    [
        (GZIP_MEMBERS[2][:-3], "ends inside"),
        (GZIP_MEMBERS[2][:-8] + bytes(8), "incorrect data check"),
        (b"not gzip", "header check"),
        (make_modified_record(b"200 OK", b"200 NO"), "digest"),
        (
            make_modified_record(
                digest_label(b"body").encode(), digest_label(b"").encode()
            ),
            "digest",
        ),
        (make_modified_record(b"Length: 23", b"Length: 22"), "does not end where"),
        (make_modified_record(b"Length: 23", b"Length: 99"), "shorter"),
        (make_modified_record(b"WARC/1.1", b"HTTP/1.1"), "version"),
        (gzip.compress(b"WARC/1.1\r\nContent-Length: 0"), "header does not end"),
    ],
    ids=range(9),
)
def test_corruption_error_includes_byte_offset(content, complaint):
    with pytest.raises(
        CorruptArchiveError, match=f"byte {len(GZIP_MEMBERS[0])}: .*{complaint}"
    ):
        list(read_records(io.BytesIO(GZIP_MEMBERS[0] + content)))


def test_reads_folded_headers_and_hex_digests_from_other_writers():
    digest = hashlib.sha256(b"abc").hexdigest()
    header = f"WARC/1.0\r\nnote: a\r\n b\r\nWARC-Block-Digest: SHA-256:{digest}\r\ncontent-length: 3"
    (record,) = read_records(
        io.BytesIO(gzip.compress(f"{header}\r\n\r\nabc\r\n\r\n".encode()))
    )
    assert (record.fields["note"], record.payload) == ("a b", b"abc")


@pytest.mark.parametrize("broadcast_bytes", ["-1", "10m"])
def test_revisit_records_and_edge_case_pages(spark, tmp_path, broadcast_bytes):
    threshold_html = "é" * 500
    short_html = "x" * 999
    long_html = generate_text(1, 300_000)
    cases = [
        ((1, "http://example.com/a b\r\nWARC-Type: é", threshold_html), 3),
        ((3, "http://example.com/", threshold_html), None),
        ((3, "http://example.com/", threshold_html), None),
        ((None, None, threshold_html), 3),
        ((4, "", short_html), None),
        ((5, None, short_html), None),
        ((6, None, None), None),
        ((7, None, ""), None),
        ((-9, None, long_html), -8),
        ((-8, None, long_html), None),
        ((10, None, "\r\n\r\nWARC/1.1\r\n\r\n"), None),
    ]
    pages_df = with_conflicting_columns(
        make_df(spark, [page for page, _ in cases], PAGE_SCHEMA)
    )
    output_dir = str(tmp_path / "año 1")
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_bytes}):
        records = read_archives(
            write_archives(pages_df.repartition(2), output_dir)
        ).collect()

    expected = []
    for (page_id, _, html), original_id in cases:
        payload = (html or "").encode()
        stored_fields = (
            ("response", None, payload)
            if original_id is None
            else ("revisit", original_id, b"")
        )
        expected.append(
            (page_id, len(payload), hashlib.sha1(payload).hexdigest(), *stored_fields)
        )
    assert_same_rows(
        [(*record[:5], bytes(record.payload)) for record in records], expected
    )
    urls = {record.page_id: record.url for record in records}
    assert urls[1] == "http://example.com/a%20b%0D%0AWARC-Type:%20%C3%A9"
    assert urls[4] == urls[5] == "about:blank"
    discovered_records = read_archives(find_archives(spark, output_dir)).collect()
    assert_same_rows(
        (record[:7] for record in discovered_records),
        (record[:7] for record in records),
    )


def test_record_ids_are_unique_and_revisits_reference_original_response(
    spark, tmp_path
):
    rows = [
        (None, None, ""),
        (1, None, "small"),
        (2, None, "x" * 1000),
        (None, None, "x" * 1000),
    ]
    pages_df = make_df(spark, [*rows, *rows, (3, None, "x" * 1000)], PAGE_SCHEMA)
    write_archives(pages_df.repartition(3), str(tmp_path))
    archive_bytes = b"".join(file.read_bytes() for file in tmp_path.glob("*.warc.gz"))
    headers = [record.fields for record in read_records(io.BytesIO(archive_bytes))]
    headers_by_id = {fields["warc-record-id"]: fields for fields in headers}
    assert len(headers_by_id) == len(headers) == 9
    referenced_headers = [
        headers_by_id[fields["warc-refers-to"]]
        for fields in headers
        if "warc-refers-to" in fields
    ]
    assert [
        (fields["warc-type"], fields["page-id"]) for fields in referenced_headers
    ] == [("response", "3")] * 4


def test_empty_input(spark, tmp_path):
    assert (
        read_archives(
            write_archives(make_df(spark, [], PAGE_SCHEMA), str(tmp_path))
        ).collect()
        == []
    )


def test_cli_matches_reference_sql_and_retains_archives(spark, sample_dir, tmp_path):
    with settings(spark, {jobs.OUTPUT_DIR_KEY: ""}):
        main(["archived_pages", "--data", sample_dir, "--output", str(tmp_path)])
    records_df = spark.read.parquet(f"{tmp_path}/archived_pages")
    assert_matches(records_df, run_reference_sql("archived_pages", sample_dir))
    assert list(tmp_path.glob("warc/*.warc.gz"))
