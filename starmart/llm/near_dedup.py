"""Near-duplicate clustering: banded min-max hashing finds candidates, which are verified on full shingle sets.

Candidate pairs are never materialized. Overlapping LSH buckets are grouped into cells, each text is shuffled to
its cell once, and each task returns only the edges that span the cell's connected components. A cell too large for
one task is processed in two passes. First, its blocks are clustered independently under two overlapping hash
partitionings, which merges a large group of near duplicates in linear time. Then only documents outside the cell's
main component are compared with every block, and only if they share enough shingles with the cell to have a match.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.batches import (
    flatten,
    map_text_batches,
    sizes_to_group_indices,
    make_text_udf,
)
from starmart.llm.components import least_linked_ids
from starmart.llm.corpus import prepare_texts
from starmart.llm.minhash import MinMaxHash
from starmart.llm.scratch import stored, materialize_with_total, storing_only_result
from starmart.operators.joins import lookup_join
from starmart.operators.windows import with_group_aggregates

SHINGLES_PER_BLOCK = 1 << 18

# Fixed overhead added to each document's shingle count; it bounds the number of short documents in a block.
_DOCUMENT_WEIGHT = 128


@storing_only_result
def near_duplicates(
    docs: DataFrame,
    hashing: MinMaxHash = MinMaxHash(),
    shingles_per_block: int = SHINGLES_PER_BLOCK,
) -> DataFrame:
    """Cluster near-duplicate documents into connected components and mark the smallest ID in each as kept.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for every document. Full texts are used,
    after ASCII lower-casing. A text shorter than a shingle counts as one shingle; a text that is null or has no
    words matches nothing. Rows with a null ID are dropped, rows are deduplicated by ID
    (``deduplicate_by_key``), other columns are ignored, and empty input gives an empty result.
    """
    texts = prepare_texts(docs)
    sketch_udf = make_text_udf(
        hashing.sketch, "n_shingles long, digest binary, buckets array<long>"
    )
    sketches = stored(
        texts.select("doc_id", sketch_udf("text").alias("sketch")).select(
            "doc_id", "sketch.*"
        )
    )
    # Identical shingle sets have identical buckets, so the document with the smallest ID represents them all.
    sketch_aggs = (F.first(name).alias(name) for name in ("n_shingles", "buckets"))
    distinct_sketches = stored(
        sketches.where("n_shingles > 0")
        .groupBy("digest")
        .agg(F.min("doc_id").alias("doc_id"), *sketch_aggs)
    )
    members, num_members = materialize_with_total(
        _assign_cells(distinct_sketches)
        .join(distinct_sketches.drop("digest"), "doc_id")
        .join(texts, "doc_id")
    )
    components = _find_components(members, num_members, hashing, shingles_per_block)

    digest_components = distinct_sketches.join(components, "doc_id", "left").selectExpr(
        "digest", "doc_id AS first_id", "component_id"
    )
    component_id = F.coalesce("component_id", "first_id", "doc_id")
    return lookup_join(sketches, digest_components, ["digest"]).select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        (component_id == F.col("doc_id")).alias("kept"),
    )


def _assign_cells(sketches: DataFrame) -> DataFrame:
    """Return (``doc_id``, ``cell``) rows such that any two documents that share a bucket also share a cell.

    A bucket's leader is its smallest document ID. Its cell is the smallest ID that shares a bucket with the leader.
    """
    doc_buckets = sketches.select("doc_id", F.explode("buckets").alias("bucket"))
    with_bucket_stats = with_group_aggregates(
        doc_buckets, ["bucket"], leader="min(doc_id)", size="count(*)"
    )
    doc_leaders = stored(
        with_bucket_stats.where("size > 1").select("doc_id", "leader").distinct()
    )
    cells = doc_leaders.groupBy("doc_id").agg(F.min("leader")).toDF("leader", "cell")
    return (
        lookup_join(doc_leaders, cells, ["leader"], "inner")
        .select("doc_id", "cell")
        .distinct()
    )


def _find_components(
    members: DataFrame, count: int, hashing: MinMaxHash, block_size: int
) -> DataFrame:
    block_counts = members.groupBy("cell").agg(
        F.ceil(F.sum(_document_weight()) / block_size).alias("blocks")
    )
    block_counts, num_large_cells = materialize_with_total(
        block_counts, F.expr("int(blocks > 1)")
    )
    with_block_counts = lookup_join(members, block_counts, ["cell"], "inner")
    # The cell's representative likely matches all other members, so replicate it to every block of the first partitioning.
    assigned_blocks = F.when(
        F.col("blocks") > 1, F.array(_block("blocks", 0), -1 - _block("blocks", 1))
    )
    representative_blocks = F.when(
        F.col("doc_id") == F.col("cell"), F.sequence(F.lit(0), F.col("blocks") - 1)
    )
    tiles = with_block_counts.withColumn(
        "tile",
        F.explode(
            F.coalesce(representative_blocks, assigned_blocks, F.array(F.lit(0)))
        ),
    )
    components = least_linked_ids(
        _find_component_edges(
            tiles.withColumn("component_id", F.col("doc_id")), hashing
        ),
        count,
    )
    if not num_large_cells:
        return components
    candidates = _prune_candidates(with_block_counts.where("blocks > 1"), hashing).join(
        components, "doc_id", "left"
    )
    candidates = stored(
        candidates.withColumn("component_id", F.coalesce("component_id", "doc_id"))
    )
    max_cell_edges = F.expr("strays * (main_blocks + stray_blocks)")
    layouts, max_edges = materialize_with_total(
        _plan_block_layouts(candidates, block_size), max_cell_edges
    )
    if not max_edges:
        return components
    known_edges = components.select(
        F.col("component_id").alias("a"), F.col("doc_id").alias("b")
    )
    return least_linked_ids(
        known_edges.union(
            _find_component_edges(_stray_tiles(candidates, layouts), hashing)
        ),
        count + max_edges,
    )


def _prune_candidates(members: DataFrame, hashing: MinMaxHash) -> DataFrame:
    """Keep members that share enough shingles with the rest of their cell to reach the similarity threshold.

    This filters out, in linear time, documents that collide only because of a common passage.
    """

    def count_docs_per_shingle(batch: pa.RecordBatch) -> pa.RecordBatch:
        shingle_sets = hashing.shingle_sets(batch["text"])
        rows = pa.table(
            batch.select(["cell", "doc_id"]).take(
                sizes_to_group_indices([len(shingles) for shingles in shingle_sets])
            )
        )
        rows = rows.append_column(
            "shingle", [np.concatenate(shingle_sets).view(np.int64)]
        )
        grouped = rows.group_by(["cell", "shingle"], use_threads=False)
        counts = grouped.aggregate([("doc_id", "min"), ("doc_id", "count")])
        return pa.record_batch(
            {name: counts[name].combine_chunks() for name in counts.column_names}
        )

    schema = "cell long, shingle long, doc_id_min long, doc_id_count long"
    shingles = map_text_batches(
        members.select("cell", "doc_id", "text"), count_docs_per_shingle, schema
    ).groupBy("cell", "shingle")
    doc_frequencies = shingles.agg(
        F.min("doc_id_min").alias("doc_id"), F.sum("doc_id_count").alias("holders")
    )
    unique_counts = (
        doc_frequencies.where("holders = 1")
        .groupBy("cell", "doc_id")
        .agg(F.count("*").alias("own"))
    )
    shared_count = F.col("n_shingles") - F.coalesce("own", F.lit(0))
    return members.join(unique_counts, ["cell", "doc_id"], "left").where(
        100 * shared_count >= hashing.percent * F.col("n_shingles")
    )


def _plan_block_layouts(candidates: DataFrame, block_size: int) -> DataFrame:
    """Return each multi-component cell's largest component by weight, the number of others, and block counts for both."""
    weights = candidates.groupBy("cell", "component_id").agg(
        F.sum(_document_weight()).alias("weight")
    )
    layouts = weights.groupBy("cell").agg(
        F.max(F.struct("weight", "component_id"))["component_id"].alias("main"),
        (F.count("*") - 1).alias("strays"),
        F.ceil(F.max("weight") / block_size).alias("main_blocks"),
        F.ceil((F.sum("weight") - F.max("weight")) / block_size).alias("stray_blocks"),
    )
    return layouts.where("strays > 0")


def _stray_tiles(candidates: DataFrame, layouts: DataFrame) -> DataFrame:
    """Build tiles that pair each block outside the main component with every other block in its cell."""
    # Main component blocks are numbered from -1 down, and all other blocks from 0 up.
    is_main = F.col("component_id") == F.col("main")
    block_id = F.when(is_main, -1 - _block("main_blocks", 0)).otherwise(
        _block("stray_blocks", 0)
    )
    partner_blocks = F.sequence(
        F.when(is_main, 0).otherwise(-F.col("main_blocks")), F.col("stray_blocks") - 1
    )
    replicated = lookup_join(candidates, layouts, ["cell"], "inner").withColumn(
        "partner", F.explode(partner_blocks)
    )
    return replicated.withColumn(
        "tile", F.struct(F.least(block_id, "partner"), F.greatest(block_id, "partner"))
    )


def _find_component_edges(tiles: DataFrame, hashing: MinMaxHash) -> DataFrame:
    """Return edges (``a``, ``b``) between components connected by near duplicates within a tile."""

    def verify_candidates(tile: pa.Table) -> pa.Table:
        old_ids = tile["component_id"].to_numpy()
        buckets = flatten(tile["buckets"])[0].reshape(tile.num_rows, -1)
        new_ids = hashing.join_components(
            tile["text"].combine_chunks(), buckets, old_ids
        )
        return pa.table(
            {"a": new_ids[new_ids != old_ids], "b": old_ids[new_ids != old_ids]}
        )

    projected = tiles.select("cell", "tile", "component_id", "buckets", "text")
    return projected.groupBy("cell", "tile").applyInArrow(
        verify_candidates, "a long, b long"
    )


def _document_weight() -> Column:
    return F.col("n_shingles") + _DOCUMENT_WEIGHT


def _block(count: str, seed: int) -> Column:
    return F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.col(count))
