"""Test that jobs are idempotent when tasks fail after writing files and are retried."""

from __future__ import annotations

import pytest
from pyspark import TaskContext
from pyspark.sql import GroupedData

from outlay.llm import jobs
from tests.support import assert_same_rows


def inject_first_attempt_failures(spark, monkeypatch, marker_dir) -> None:
    """Fail each Python task's first attempt after its work, writing a marker to `marker_dir`."""
    dataframe_cls = type(spark.range(0))
    map_in_arrow = dataframe_cls.mapInArrow
    apply_in_arrow = GroupedData.applyInArrow

    def fail_first_attempt():
        context = TaskContext.get()
        if context.attemptNumber() == 0:
            (marker_dir / str(context.taskAttemptId())).touch()
            raise ConnectionAbortedError("This loss is made up for the test.")

    def patched_map_in_arrow(df, function, schema):
        def wrapper(batches):
            yield from function(batches)
            fail_first_attempt()

        return map_in_arrow(df, wrapper, schema)

    def patched_apply_in_arrow(grouped_data, function, schema):
        def wrapper(key, rows):
            result = function(key, rows)
            fail_first_attempt()
            return result

        return apply_in_arrow(grouped_data, wrapper, schema)

    monkeypatch.setattr(dataframe_cls, "mapInArrow", patched_map_in_arrow)
    monkeypatch.setattr(GroupedData, "applyInArrow", patched_apply_in_arrow)


@pytest.mark.parametrize(
    "job",
    [
        jobs.packed_tokens,
        jobs.archived_pages,
        jobs.language_model_scores,
        jobs.simhash_groups,
    ],
)
def test_task_retries_do_not_change_results(
    spark, sample_dir, monkeypatch, tmp_path, job
):
    expected = job(spark, sample_dir).collect()
    inject_first_attempt_failures(spark, monkeypatch, tmp_path)
    assert_same_rows(job(spark, sample_dir).collect(), expected)
    assert any(tmp_path.iterdir())
