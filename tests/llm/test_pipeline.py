from __future__ import annotations

from collections import Counter

import pytest

import corpus_pipeline
from outlay.sources.scratch import materialize
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text
from tests.support import make_df

BENCHMARK_TEXT = generate_text(5000, 30)
CLEAN_ROWS = [
    (n, generate_text(n, 100), "rare" if n < 5 else "common") for n in range(40)
]
# Synthetic low-quality documents, duplicates and a document containing a benchmark item.
LOW_QUALITY_ROWS = [
    (100 + n, generate_text(100 + n, 100).replace(" ", " | "), "common")
    for n in range(9)
]
DUPLICATE_ROWS = [
    (200, CLEAN_ROWS[0][1], "common"),
    (201, CLEAN_ROWS[1][1].replace("a", "A"), "rare"),
]
CONTAMINATED_ROWS = [(300, f"{generate_text(300, 70)} {BENCHMARK_TEXT}", "rare")]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("corpus")
    labels = [
        (row[0], int(row in CLEAN_ROWS))
        for row in (*CLEAN_ROWS[:20], *LOW_QUALITY_ROWS[:6])
    ]
    tables = {
        "documents": documents(
            spark, [*CLEAN_ROWS, *LOW_QUALITY_ROWS, *DUPLICATE_ROWS, *CONTAMINATED_ROWS]
        ),
        "labels": make_df(spark, labels, "doc_id long, quality int"),
        "benchmark": make_df(spark, [(1, BENCHMARK_TEXT)], "item_id long, text string"),
    }
    for name, df in tables.items():
        df.write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


def test_stage_outputs_and_end_to_end_run(spark, folder):
    docs_df, id_counts = spark.read.parquet(f"{folder}/documents.parquet"), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        input_df, docs_df = docs_df, materialize(stage(spark, docs_df, folder))
        assert docs_df.dtypes == input_df.dtypes
        id_counts.append(Counter(row.doc_id for row in docs_df.collect()))
    expected_by_stage = [
        CLEAN_ROWS + DUPLICATE_ROWS + CONTAMINATED_ROWS,
        CLEAN_ROWS + CONTAMINATED_ROWS,
        CLEAN_ROWS,
    ]
    assert id_counts[:3] == [
        Counter(row[0] for row in rows) for rows in expected_by_stage
    ]
    assert [id_counts[3][doc_id] for doc_id in range(5)] == [3] * 5 and id_counts[
        3
    ].total() == 40

    index = corpus_pipeline.run(spark, folder).orderBy("start").collect()
    assert [row.doc_id for row in index] == sorted(id_counts[3].elements())


# Expected IDs per stage for the edge case rows. Excludes 906, as mixing samples it at random.
EDGE_CASE_RESULTS = {
    "quality_rules": [905, 905, None, -5],
    "simhash_near_dedup": [900, 903, 904, 905, None, -5],
    "benchmark_decontamination": [900, 901, 902, 903, 904, 905, 905, None, None, -5],
    "source_mixing": [*[903, 904, 905, 905, None] * 3, -5],
    "token_output": [900, 901, 902, 903, 904, 905, 905, None, None, -5],
}


@pytest.mark.parametrize("name", EDGE_CASE_RESULTS)
def test_stage_handles_edge_cases_and_empty_input(spark, folder, name):
    stage = dict(corpus_pipeline.STAGES)[name]
    ids = [
        row.doc_id
        for row in stage(spark, documents(spark, EDGE_CASE_ROWS), folder).collect()
    ]
    assert Counter(doc_id for doc_id in ids if doc_id != 906) == Counter(
        EDGE_CASE_RESULTS[name]
    )
    assert stage(spark, documents(spark, []), folder).collect() == []
