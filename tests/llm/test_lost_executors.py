"""Tests that the deduplication jobs return the same rows when shuffle output is lost mid-run."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest

from starmart.llm import queries, statements
from tests.support import assert_tables_equal, run_sql, settings
from tests.test_executor_loss import run_with_shuffle_output_loss


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.exact_duplicate_groups, statements.EXACT_DUPLICATE_GROUPS),
        (queries.repeated_passage_removal, statements.REPEATED_PASSAGE_REMOVAL),
    ],
    ids=["exact copies", "passages"],
)
def test_results_are_unchanged_by_shuffle_output_loss(
    spark, sample_dir, as_if_large, query, statement
):
    expected = run_sql(
        sample_dir,
        statement,
        documents=pq.read_table(f"{sample_dir}/documents.parquet"),
    )
    shuffle_conf = {
        "spark.sql.shuffle.partitions": "24",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    # A fast run may finish before it hits a fetch failure, so repeat until a stage is retried.
    for _ in range(5):
        with settings(spark, shuffle_conf):
            result, retried_stages = run_with_shuffle_output_loss(
                spark, lambda: query(spark, sample_dir).toArrow(), 20
            )
        assert_tables_equal(result, expected)
        if retried_stages:
            return
    pytest.fail("No stage ever had to run again")
