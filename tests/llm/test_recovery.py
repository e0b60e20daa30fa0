"""Test that results are unchanged when a task fails after doing its work, as on executor loss."""

import pytest
from pyspark import TaskContext

from demandlake.llm import queries
from tests.helpers import assert_same_rows


def fail_first_task_attempts(spark, monkeypatch, marker_dir):
    """Make each stage's first task fail once, after returning its rows and writing its files."""
    dataframe_cls = type(spark.range(0))
    map_in_arrow = dataframe_cls.mapInArrow

    def flaky_map_in_arrow(df, func, schema):
        def run_then_fail_once(batches):
            yield from func(batches)
            task_context = TaskContext.get()
            if task_context.partitionId() == task_context.attemptNumber() == 0:
                (marker_dir / str(task_context.stageId())).touch()
                raise ConnectionError("Made-up loss of an executor")

        return map_in_arrow(df, run_then_fail_once, schema)

    monkeypatch.setattr(dataframe_cls, "mapInArrow", flaky_map_in_arrow)


@pytest.mark.parametrize(
    "query",
    [
        queries.archived_pages,
        queries.stored_tokens,
        queries.packed_pieces,
        queries.near_duplicate_texts,
        queries.repeated_passages,
    ],
)
def test_task_retries_do_not_drop_or_duplicate_rows(
    spark, sample_dir, monkeypatch, tmp_path, query
):
    expected = query(spark, sample_dir).collect()
    fail_first_task_attempts(spark, monkeypatch, tmp_path)
    assert_same_rows(query(spark, sample_dir), expected)
    assert any(tmp_path.iterdir())
