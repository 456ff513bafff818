"""Tests that job results are unchanged after shuffle output is lost, simulating executor failure."""

from __future__ import annotations

import time
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
import pytest

from starmart.catalog import discover_queries, load_reference_sql
from tests.support import assert_tables_equal, run_sql, settings


def run_with_shuffle_output_loss(
    spark, job: Callable[[], pa.Table], target_retries: int
) -> tuple[pa.Table, int]:
    """Run a job, unregistering all map output at each stage start until ``target_retries`` stages have been retried."""
    status_tracker = spark.sparkContext.statusTracker()
    map_output_tracker = spark._jsc.sc().env().mapOutputTracker()
    started_stages, retried_stages = set(), set()
    with ThreadPoolExecutor() as pool:
        future = pool.submit(job)
        while not future.done() and len(retried_stages) < target_retries:
            active_stages = set(status_tracker.getActiveStageIds())
            retried_stages |= {
                info.stageId
                for info in map(status_tracker.getStageInfo, active_stages)
                if info and info.currentAttemptId
            }
            if active_stages and max(active_stages) > max(started_stages, default=-1):
                map_output_tracker.removeOutputsOnExecutor(
                    spark.conf.get("spark.executor.id")
                )
            started_stages |= active_stages
            time.sleep(0.005)
        return future.result(), len(retried_stages)


@pytest.mark.parametrize(
    "name",
    [
        "gold_dim_review",
        "surrogate_keys_repeatable",
        "star_state_category",
        "stream_order_status",
    ],
)
def test_results_are_unchanged_after_shuffle_output_loss(spark, awkward_dir, name):
    shuffle_conf = {
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    query = discover_queries()[name]
    expected = run_sql(awkward_dir, load_reference_sql(name))
    # A fast run may finish before any stage is retried, so repeat until recovery is exercised.
    for _ in range(5):
        with settings(spark, shuffle_conf):
            result, retried_stage_count = run_with_shuffle_output_loss(
                spark, lambda: query(spark, awkward_dir).toArrow(), 12
            )
        assert_tables_equal(result, expected)
        if retried_stage_count:
            return
    pytest.fail("No stage ever had to run again")
