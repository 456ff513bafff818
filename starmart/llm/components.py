"""Connected components of the document link graph."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.scratch import compute_partition_count, stored, storing_only_result
from starmart.operators.components import build_group_edges, with_connected_component
from starmart.operators.windows import with_group_aggregates
from starmart.runtime import ship_package

LINKS_PER_TASK = 1 << 20


@storing_only_result
def least_linked_ids(
    links: DataFrame, expected: int, links_per_task: int = LINKS_PER_TASK
) -> DataFrame:
    """Label each ``doc_id`` in the edge list (``a``, ``b``) with ``component_id``, the minimum ID in its component.

    The ``expected`` edge count determines the number of partitions. Each task contracts one bounded partition
    into local components, so only the much smaller graph of their roots has to be merged across tasks.
    """
    ship_package(links.sparkSession)
    num_partitions = compute_partition_count(expected, links_per_task)
    partitioned_links = links.select(
        "a", "b", F.pmod(F.xxhash64("b"), num_partitions).alias("part")
    )
    local_components = partitioned_links.groupBy("part").applyInArrow(
        _find_local_components, "doc_id long, component_id long"
    )
    if num_partitions == 1:
        return local_components
    local_components = stored(local_components.toDF("doc_id", "centre"))
    min_roots = local_components.groupBy("doc_id").agg(F.min("centre").alias("centre"))
    global_components = stored(
        with_connected_component(
            stored(min_roots),
            "centre",
            build_group_edges(local_components, ["doc_id"], "centre"),
        )
    )
    return with_group_aggregates(
        global_components, ["component"], component_id="min(centre)"
    ).select("doc_id", "component_id")


def _find_local_components(links: pa.Table) -> pa.Table:
    doc_ids, endpoints = np.unique(
        [links["a"].to_numpy(), links["b"].to_numpy()], return_inverse=True
    )
    parents = np.arange(len(doc_ids))
    while endpoints.size:
        np.minimum.at(parents, endpoints.max(axis=0), endpoints.min(axis=0))
        while (parents != parents[parents]).any():
            parents = parents[parents]
        endpoints = parents[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    return pa.table({"doc_id": doc_ids, "component_id": doc_ids[parents]})
