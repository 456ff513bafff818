"""Cluster runtime utilities: shared scratch space, size estimates and concurrent actions."""

from __future__ import annotations

import atexit
import logging
import re
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import cache, reduce
from pathlib import Path
from threading import Lock
from typing import TypeVar
from zipfile import ZipFile

from pyspark import SparkContext, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from starmart.sources.files import ScratchFolder

log = logging.getLogger(__name__)

T = TypeVar("T")

_scratch_in_scope: ContextVar[list[ScratchFolder]] = ContextVar("scratch_in_scope")
_ship_package_lock = Lock()


def shared_folder(spark: SparkSession) -> str:
    """This application's part of the folder that every executor reaches, as named by ``spark.checkpoint.dir``.

    Only a session on a single machine may leave the setting out; it gets a folder that lasts as long as the process.
    """
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if not checkpoint_dir and not re.fullmatch(r"local(\[.*\])?", context.master):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach."
        )
    return f"{(checkpoint_dir or _get_process_temp_dir().as_uri()).rstrip('/')}/starmart-{context.applicationId}"


@cache
def _get_process_temp_dir() -> Path:
    temp_dir = tempfile.TemporaryDirectory(
        prefix="starmart-", ignore_cleanup_errors=True
    )
    atexit.register(temp_dir.cleanup)
    return Path(temp_dir.name)


def ship_package(spark: SparkSession) -> None:
    """Distribute this package to the executors' Python workers, unless it was already supplied via ``--py-files``."""
    with _ship_package_lock:
        _ship_package_once(spark.sparkContext)


@cache
def _ship_package_once(context: SparkContext) -> None:
    package_dir = Path(__file__).resolve().parent
    if package_dir.is_dir():
        archive_path = (
            _get_process_temp_dir() / f"{package_dir.name}-{uuid.uuid4().hex}.zip"
        )
        with ZipFile(archive_path, "x") as archive:
            for module in package_dir.rglob("*.py"):
                archive.writestr(
                    str(module.relative_to(package_dir.parent)), module.read_bytes()
                )
        context.addPyFile(str(archive_path))


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{shared_folder(spark)}/{label}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to the shared directory and read them back, so the result survives executor loss.

    The copy is stored as Parquet, giving downstream steps column pruning and size statistics. It is kept
    until the enclosing ``scratch_scope`` exits or, if there is none, until the application ends.
    """
    spark = rows.sparkSession
    scratch = ScratchFolder(spark, shared_folder(spark))
    _scratch_in_scope.get([]).append(scratch)
    rows.write.parquet(scratch.path, mode="append")
    return spark.read.schema(rows.schema).parquet(scratch.path)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete data materialized within the block on exit, so it does not accumulate in long-running applications."""
    folders: list[ScratchFolder] = []
    token = _scratch_in_scope.set(folders)
    try:
        yield
    finally:
        _scratch_in_scope.reset(token)
        for folder in folders:
            folder.remove()


@contextmanager
def tracked_scratch() -> Iterator[list[ScratchFolder]]:
    """Track the block's scratch folders, so an iterative job can delete them before the enclosing scope exits."""
    folders: list[ScratchFolder] = []
    token = _scratch_in_scope.set(folders)
    try:
        yield folders
    finally:
        _scratch_in_scope.reset(token)
        _scratch_in_scope.get([]).extend(folders)


def estimate_input_bytes(rows: DataFrame) -> int:
    """Estimate the total input size of ``rows`` without running a job. Unknown sizes are treated as very large."""
    leaf_nodes = rows._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(leaf_nodes.apply(i).stats().sizeInBytes()) for i in range(leaf_nodes.size())
    )


def is_small(rows: DataFrame, fraction: float = 1.0) -> bool:
    """Return whether the total input size of ``rows`` is at most ``fraction`` of the broadcast threshold."""
    broadcast_threshold = (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimate_input_bytes(rows) <= fraction * broadcast_threshold


def materialize_if_large(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` for reuse if the input is large. Small inputs are cheaper to recompute than to write."""
    return rows if is_small(rows) else materialize(rows)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions."""
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently, so straggler tasks do not leave the cluster idle."""
    thread_targets = [inheritable_thread_target(spark)(action) for action in actions]
    with ThreadPoolExecutor(max_workers=max(len(thread_targets), 1)) as pool:
        futures = [pool.submit(copy_context().run, action) for action in thread_targets]
        return [future.result() for future in futures]


def run_with_retries(step_name: str, action: Callable[[], T], retries: int = 1) -> T:
    """Run ``action``, retrying up to ``retries`` times on failure. The action must be idempotent."""
    for _ in range(retries):
        try:
            return action()
        except Exception:
            log.exception("%s failed; trying it again", step_name)
    return action()


def union_all(dfs: Iterable[DataFrame], fill_missing: bool = False) -> DataFrame:
    """Union one or more DataFrames by column name. With ``fill_missing``, missing columns are filled with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=fill_missing),
        dfs,
    )
