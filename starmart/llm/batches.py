"""Arrow and NumPy helpers for the work that tasks do on batches of rows."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.runtime import ship_package

SLICE_BYTES = 1 << 20


def compute_text_slices(
    texts: pa.Array, size: int = SLICE_BYTES, most_rows: int = 4096
) -> list[slice]:
    """Consecutive slices of whole ``texts``: each has at most ``size`` bytes beyond its first text."""
    weights = np.maximum(
        pc.binary_length(texts).fill_null(0).to_numpy(), size // most_rows
    )
    cuts = np.flatnonzero(np.diff((np.cumsum(weights, dtype=np.int64) - 1) // size)) + 1
    return [
        slice(start, stop) for start, stop in pairwise([0, *cuts.tolist(), len(texts)])
    ]


def make_text_udf(
    work: Callable[..., pa.Array], schema: str, size: int = SLICE_BYTES
) -> Callable[..., Column]:
    """A column function that runs ``work`` on bounded slices of its arguments, the first of which is a text."""
    ship_package(SparkSession.active())

    @F.arrow_udf(schema)
    def on_slices(*columns: pa.Array) -> pa.Array:
        parts = compute_text_slices(columns[0], size)
        return pa.concat_arrays(
            [work(*(column[part] for column in columns)) for part in parts]
        )

    return on_slices


def map_text_batches(
    docs: DataFrame,
    work: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str,
    size: int = SLICE_BYTES,
) -> DataFrame:
    """The rows that ``work`` makes of bounded slices of ``docs``, which has a column ``text``."""
    ship_package(docs.sparkSession)

    def on_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in compute_text_slices(batch["text"], size):
                yield work(batch[part])

    return docs.mapInArrow(on_slices, schema)


def struct_array(**fields) -> pa.StructArray:
    """An array of structs from equally long arrays."""
    return pa.record_batch(fields).to_struct_array()


def list_array(values, sizes: np.ndarray) -> pa.ListArray:
    """An array of lists that take ``sizes`` of the ``values`` in turn."""
    return pa.ListArray.from_arrays(
        pa.array(sizes_to_offsets(sizes), pa.int32()), values
    )


def flatten(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """All values of an array of lists, and the size of each list. A null list is empty."""
    sizes = pc.list_value_length(lists).fill_null(0).to_numpy().astype(np.int64)
    return pc.list_flatten(lists).to_numpy(zero_copy_only=False), sizes


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Where consecutive groups of these sizes start, followed by where the last one ends."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def sizes_to_group_indices(sizes: np.ndarray) -> np.ndarray:
    """For each element of consecutive groups of these sizes, the number of its group."""
    return np.repeat(np.arange(len(sizes)), sizes)


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """The numbers from each start on, as many as its size, one range after the other."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def find_runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The start and the size of each run of neighbouring rows that are equal in all ``columns``."""
    is_start = np.zeros(len(columns[0]), bool)
    is_start[:1] = True
    for column in columns:
        is_start[1:] |= column[1:] != column[:-1]
    starts = np.flatnonzero(is_start)
    return starts, np.diff(starts, append=len(is_start))
