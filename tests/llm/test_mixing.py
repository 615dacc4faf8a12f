from __future__ import annotations

import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import lit

from outlay.llm.jobs import read_table
from outlay.llm.mixing import plan_mix
from outlay.llm.rows import identity, take_rows
from outlay.sources.scratch import materialize
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    split_on_whitespace,
)
from tests.support import (
    assert_same_rows,
    get_executed_plan,
    collect_sorted_rows,
    settings,
)

ROWS = [
    (doc_id, generate_text(doc_id, 5 + doc_id % 40), source)
    for doc_id, source in enumerate(
        ["hot"] * 200 + ["Z"] * 60 + ["é"] * 3 + [None] * 40
    )
]


def compute_expected_targets(sizes: dict, weights: dict, budget: float) -> dict:
    capped = {}
    while True:
        uncapped = [source for source in sizes if source not in capped]
        scale = (budget - sum(capped.values())) / (
            sum(weights[source] for source in uncapped) or 1
        )
        newly_capped = {
            s: 3 * sizes[s] for s in uncapped if scale * weights[s] > 3 * sizes[s]
        }
        if not newly_capped:
            return capped | {source: scale * weights[source] for source in uncapped}
        capped |= newly_capped


@pytest.fixture(scope="module")
def mix(spark):
    return plan_mix(documents(spark, ROWS), (1, 2, 3), block_words=16)


def assert_usage_matches(usage, rows):
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len(split_on_whitespace(text))
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: 1 + i % 3 for i, source in enumerate(sorted_sources)}
    targets = compute_expected_targets(sizes, weights, sum(sizes.values()))
    sampled_words = Counter()
    for row in usage:
        sampled_words[row.source] += row.taken
        assert 0 <= row.taken <= 3 * row.size
        assert row.source_size == sizes[row.source]
        assert row.target == pytest.approx(targets[row.source])
    assert all(
        abs(sampled_words[source] - target) <= 0.5 for source, target in targets.items()
    )
    expected = Counter(
        (doc_id, len(split_on_whitespace(text))) for doc_id, text, _ in rows
    )
    assert Counter((row.doc_id, row.size) for row in usage) == expected


def test_sources_meet_their_capped_targets(mix):
    usage = mix.usage().collect()
    assert_usage_matches(usage, ROWS)
    assert all(row.taken == 3 * row.size for row in usage if row.source == "é")


def test_blocks_have_fixed_size_and_interleave_sources_proportionally(mix):
    blocks = defaultdict(list)
    for chunk in mix.pieces.orderBy("slot", "place").collect():
        assert chunk.place == sum(previous.n_words for previous in blocks[chunk.slot])
        blocks[chunk.slot].append(chunk)
    assert all(len({chunk.source for chunk in block}) == 1 for block in blocks.values())
    assert (
        sum(sum(chunk.n_words for chunk in block) != 16 for block in blocks.values())
        <= 4
    )
    schedule = [block[0].source for block in blocks.values()]
    totals = Counter(schedule)
    running_counts = Counter()
    for count, source in enumerate(schedule, 1):
        running_counts[source] += 1
        assert all(
            abs(running_counts[s] - count * totals[s] / len(schedule)) < 4
            for s in totals
        )


def test_mix_depends_on_seed_but_not_row_order_or_partitioning(spark, mix):
    reordered_mix = plan_mix(
        documents(spark, ROWS[::-1]).repartition(5), (1, 2, 3), block_words=16
    )
    reseeded_mix = plan_mix(documents(spark, ROWS), (1, 2, 3), block_words=16, seed=1)
    assert (
        collect_sorted_rows(reordered_mix.usage())
        == collect_sorted_rows(mix.usage())
        != collect_sorted_rows(reseeded_mix.usage())
    )


def test_whole_document_copies_match_rounded_usage(spark, mix):
    docs_df = documents(spark, ROWS)
    mixed_df = mix.whole_documents(docs_df)
    copies = Counter(
        {row.doc_id: int(row.taken / row.size + 0.5) for row in mix.usage().collect()}
    )
    assert mixed_df.dtypes == docs_df.dtypes
    assert_same_rows(
        (row[:3] for row in mixed_df.collect()), (ROWS[n] for n in copies.elements())
    )
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop", get_executed_plan(mix.usage())
    )


def test_chunk_text_matches_scheduled_word_range(spark, mix):
    chunks_df = mix.texts(documents(spark, ROWS))
    assert collect_sorted_rows(chunks_df.drop("text")) == collect_sorted_rows(
        mix.pieces.select(chunks_df.columns[:-1])
    )
    for chunk in chunks_df.collect():
        words = split_on_whitespace(ROWS[chunk.doc_id][1])[chunk.first_word :]
        assert split_on_whitespace(chunk.text) == words[: chunk.n_words]
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop", get_executed_plan(chunks_df)
    )


@pytest.mark.parametrize(
    "rows", [[*EDGE_CASE_ROWS, (1, "\n a\t\tb \r\nc  d ")], []], ids=["odd", "none"]
)
def test_single_epoch_chunks_reconstruct_original_texts(spark, rows):
    docs_df = documents(spark, (row[:2] for row in rows))
    doc_chunks = []
    for chunk in (
        plan_mix(docs_df, [1], block_words=3)
        .texts(docs_df)
        .orderBy("slot", "place")
        .collect()
    ):
        if chunk.first_word == 0:
            doc_chunks.append((chunk.doc_id, []))
        doc_chunks[-1][1].append(chunk.text)
    assert_same_rows(
        ((doc_id, "".join(texts)) for doc_id, texts in doc_chunks),
        (row[:2] for row in rows if split_on_whitespace(row[1])),
    )


def test_texts_are_shuffled_once(spark, sample_dir):
    docs_df = read_table(spark, sample_dir, "documents")
    selection_df = materialize(
        docs_df.select(identity(["text"]).alias("identity"), lit(2).alias("copies"))
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert (
            get_executed_plan(take_rows(docs_df, selection_df, ["text"])).count(
                "Exchange"
            )
            == 2
        )


def test_named_weights_exclude_unlisted_sources(spark):
    mix = plan_mix(documents(spark, ROWS), {"hot": 3, None: 1, "absent": 9}, share=0.5)
    total = sum(len(split_on_whitespace(text)) for _, text, _ in ROWS)
    targets = dict(mix.sources.select("source", "target").collect())
    assert targets == pytest.approx(
        {"hot": total * 3 / 8, None: total / 8, "Z": 0, "é": 0}
    )


@pytest.mark.parametrize(
    "rows", [EDGE_CASE_ROWS, EDGE_CASE_ROWS[:3], []], ids=["odd", "no words", "no rows"]
)
def test_edge_case_rows(spark, rows):
    assert_usage_matches(
        plan_mix(documents(spark, rows), (1, 2, 3)).usage().collect(), rows
    )


def test_rejects_negative_weights(spark):
    with pytest.raises(ValueError):
        plan_mix(documents(spark, []), (1, -1))
