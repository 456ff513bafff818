"""Intermediate tables for long-running jobs. They truncate lineage, survive executor loss and are cleaned up early."""

from __future__ import annotations

import math
from collections.abc import Callable
from contextvars import copy_context
from functools import wraps

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from starmart.runtime import materialize, scratch_scope, tracked_scratch
from starmart.sources.files import ScratchFolder

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` to shared storage and clean up the upstream shuffle files, which are no longer needed."""
    conf = rows.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF, "false")
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return materialize(rows)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def materialize_with_total(
    rows: DataFrame, amount: Column | None = None
) -> tuple[DataFrame, int]:
    """Return ``stored(rows)`` and the sum of ``amount`` (the row count by default), computed in a single pass."""
    observation = Observation()
    materialized = stored(
        rows.observe(
            observation, F.sum(F.lit(1) if amount is None else amount).alias("total")
        )
    )
    return materialized, observation.get["total"] or 0


def storing_only_result(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate ``job`` to materialize its result and then delete its intermediate tables."""

    @wraps(job)
    def wrapper(*args, **kwargs) -> DataFrame:
        outer_scope = copy_context()
        with scratch_scope():
            return outer_scope.run(stored, job(*args, **kwargs))

    return wrapper


class IterationState:
    """State of an iterative job. Materializes each step and then deletes the previous step's tables."""

    def __init__(self):
        self._latest: list[ScratchFolder] = []

    def next(
        self, step: Callable[[], DataFrame], amount: Column | None = None
    ) -> tuple[DataFrame, float]:
        """Run ``step`` and apply ``materialize_with_total`` to its result."""
        with tracked_scratch() as folders:
            result = materialize_with_total(step(), amount)
        for folder in self._latest:
            folder.remove()
        self._latest = folders
        return result


def compute_partition_count(amount: int, target_size: int) -> int:
    """Return the number of partitions (at least one) needed to hold ``amount`` at an average of ``target_size``."""
    return max(1, math.ceil(amount / target_size))
