"""Tests for CSV files and uploads. The malformed files are synthetic."""

import gzip
import random
from collections import Counter
from datetime import datetime

import pyarrow.parquet as pq
import pytest

from outlay.plans import jobs
from outlay.plans.uploads import load_uploads
from outlay.plans.warehouse import Warehouse
from outlay.sources.schemas import CSV_COLUMNS
from tests.support import assert_same_rows, make_df, collect_sorted_rows, write_sources

BOM = "\N{ZERO WIDTH NO-BREAK SPACE}"
UPLOADED_AT = datetime(2026, 3, 1)
TEXTS = [None, "", " ", " a ", "a,b", '"', '""', 'a"b', "\\", '\\"', "#a"]
TEXTS += ["a\nb", "a\r\nb", "\r", "\n", "ñ\t"]


def scan(content: str) -> list[list] | None:
    """Parse CSV records character by character; return None if the quoting is malformed."""
    content = content.removeprefix(BOM)
    records, position = [], 0

    def newline_length() -> int:
        return next(
            (len(end) for end in ("\n", "\r\n") if content.startswith(end, position)), 0
        )

    def at_field_end() -> bool:
        return (
            position == len(content) or content[position] == "," or newline_length() > 0
        )

    while position < len(content):
        record = []
        while record or not newline_length():
            value = ""
            quoted = content.startswith('"', position)
            while quoted and content.startswith('"', position):
                quote_end = content.find('"', position + 1)
                if quote_end < 0:
                    return None
                value, position = value + content[position:quote_end], quote_end + 1
            while not at_field_end():
                if quoted:
                    return None
                value, position = value + content[position], position + 1
            record.append(value[1:] if quoted else value or None)
            if not content.startswith(",", position):
                records.append(record)
                break
            position += 1
        position += newline_length()
    return records


def expected_uploads(data_dir: str) -> tuple[list, list]:
    report, invoices = [], []
    for file in pq.read_table(f"{data_dir}/archivos_csv.parquet").to_pylist():
        name, table, status, records = file["archivo"], file["tabla"], "SKIPPED", []
        if file["contenido"] is not None and table in CSV_COLUMNS:
            rows = scan(file["contenido"])
            is_valid = rows is not None and all(
                len(r) == len(CSV_COLUMNS[table]) for r in rows[1:]
            )
            status, records = ("LOADED", rows[1:]) if is_valid else ("REJECTED", [])
        report.append((name, table, status, len(records)))
        if table == "facturas":
            invoices += [
                (name, number, *record) for number, record in enumerate(records, 1)
            ]
    return report, invoices


@pytest.fixture(scope="module")
def random_uploads_dir(tmp_path_factory):
    rng = random.Random(5)
    valid_fields = ["", "a", " ", '""', '"a,b"', '"x\r\ny"', '"\n\n"', '"a""b"', '""""']
    valid_fields += ['a"b', ' "a"', "\\", "a\rb"]

    def make_record():
        malformed_fields = ['"a', '"a"b', '"a" ', '"""']
        fields = rng.choices(
            valid_fields * 20 + malformed_fields, k=rng.choice([6] * 20 + [5, 7])
        )
        return ",".join(fields) + rng.choice(["\n", "\r\n", "\n\n", "\r\n\r\n"])

    files = [
        ("facturas", None),
        (None, "a\n"),
        ("Facturas", "a\n"),
        ("facturas", ""),
        ("tc", BOM),
    ]
    for _ in range(400):
        content = rng.choice(["", BOM, "\n"])
        content += "".join(make_record() for _ in range(rng.randrange(5)))
        files.append(("facturas", rng.choice([content, content.rstrip("\r\n")])))
    for _ in range(3000):
        files.append(("tc", "".join(rng.choices('a,,""\n\n\r', k=rng.randrange(12)))))
    rows = [
        (f"{i}.csv", table, UPLOADED_AT, text) for i, (table, text) in enumerate(files)
    ]
    return write_sources(tmp_path_factory.mktemp("uploads"), {"archivos_csv": rows})


@pytest.mark.parametrize(
    "tables", ["sample_dir", "large_sample_dir", "random_uploads_dir", "empty_dir"]
)
def test_uploads_match_reference_parser(request, spark, tables):
    data_dir = request.getfixturevalue(tables)
    report, invoices = expected_uploads(data_dir)
    assert_same_rows(jobs.csv_upload_report(spark, data_dir).collect(), report)
    assert_same_rows(jobs.csv_upload_invoices(spark, data_dir).collect(), invoices)


def test_uploads_load_into_target_tables_and_report_failure_reasons(spark, tmp_path):
    long_field = '""x\n' * 50_000
    files = {
        "rates": ("tc", "h\n" + "1,2\n" * 50_000, None),
        "long": ("savings_proy", f'h\n"{long_field}",,,,', None),
        "short": ("tc", "h\n1,2\n3\n", "record 2 has 1 fields, not 2"),
        "open": (
            "tc",
            'h\n1,"2\n',
            "record 1 has an unclosed quote or text after a closing quote",
        ),
        "other": ("remitos", "h\n", "unknown target table"),
        "void": ("tc", None, "no content"),
    }
    uploads = [
        (name, table, UPLOADED_AT, content)
        for name, (table, content, _) in files.items()
    ]
    warehouse = Warehouse(spark, str(tmp_path))
    report = load_uploads(warehouse, make_df(spark, uploads, "archivos_csv"))
    assert dict(report.select("archivo", "reason").collect()) == {
        n: f[2] for n, f in files.items()
    }
    assert Counter(row.archivo for row in warehouse["uploaded_tc"].collect()) == {
        "rates": 50_000
    }
    assert warehouse["uploaded_savings_proy"].first().rubros == '"x\n' * 50_000
    assert collect_sorted_rows(warehouse["uploaded_facturas"]) == []
