"""Line-level fuzzy deduplication using only DataFrame functions.

Two lines within edit distance d become equal after deleting at most d characters from each (Bocek, Hunt and
Stiller, 2007). All deletion variants are hashed into join keys, matches are verified by edit distance, and the
earliest line is kept. Two lossless filters run first: exact duplicates are reduced to their first occurrence, and
lines that share no segment with another line are skipped, since they cannot have a near duplicate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.llm.corpus import prepare_texts
from starmart.llm.scratch import stored, storing_only_result
from starmart.operators.joins import lookup_join
from starmart.runtime import get_shuffle_partitions

_CHUNK_CHARS = 32
_POSITION_COLUMNS = ["doc_id", "number"]


def remove_repeated_lines(docs: DataFrame, max_edits: int = 1) -> DataFrame:
    """Remove each line that is within ``max_edits`` character edits of an earlier one.

    Lines are split on line feeds and ordered by document ID, then line number. Removed lines still count as earlier
    matches, and blank lines are always kept. A line of n characters has about n ** ``max_edits`` variants.
    Returns ``doc_id``, the remaining ``text``, ``n_lines`` and ``n_removed``; a null or empty text gives an empty
    string with no lines. Rows with a null ID are dropped, rows are deduplicated by ID (``deduplicate_by_key``),
    other columns are ignored, and empty input gives an empty result.
    """
    texts = prepare_texts(docs)
    doc_lines = texts.join(
        _get_retained_line_numbers(texts, max_edits), "doc_id", "left"
    ).withColumn("lines", _split_lines())
    blank_line_numbers = F.array_compact(
        F.transform(
            "lines", lambda line, line_number: F.when(_is_blank(line), line_number)
        )
    )
    doc_lines = doc_lines.withColumn(
        "kept",
        F.sort_array(F.concat(F.coalesce("kept", F.array()), blank_line_numbers)),
    )
    return doc_lines.select(
        "doc_id",
        F.array_join(
            F.transform("kept", lambda line_number: F.get("lines", line_number)), "\n"
        ).alias("text"),
        F.when(F.col("text") == "", 0)
        .otherwise(F.size("lines"))
        .cast("bigint")
        .alias("n_lines"),
        (F.size("lines") - F.size("kept")).cast("bigint").alias("n_removed"),
    )


def generate_deletion_variants(lines: DataFrame, max_edits: int) -> DataFrame:
    """Return a ``key`` and deletion positions (``gaps``) for each ``line`` variant with up to ``max_edits`` deletions.

    A key is the XOR of the hashes of a variant's indexed chunks. The last deletion leaves earlier chunks unchanged
    and shifts later ones by one character, so each key costs one chunk hash regardless of line length.
    """
    base_variants = level = lines.select(
        *_POSITION_COLUMNS,
        "line",
        F.array().cast("array<int>").alias("gaps"),
        F.lit(0).alias("last"),
    )
    for _ in range(max_edits - 1):
        deletions = level.where("last < length(line)").withColumn(
            "at", F.expr("explode(sequence(last, length(line) - 1))")
        )
        shortened_line = F.expr("concat(left(line, at), substr(line, at + 2))")
        level = deletions.select(
            *_POSITION_COLUMNS,
            shortened_line,
            _append_gap(F.col("at"), max_edits),
            "at",
        ).toDF(*base_variants.columns)
        base_variants = base_variants.union(level)

    chunk_pairs = F.arrays_zip(
        _split_chunks(F.col("line")).alias("plain"),
        _split_chunks(F.expr("substr(line, 2)")).alias("shifted"),
    )
    chunks = base_variants.select(
        *_POSITION_COLUMNS,
        "gaps",
        "last",
        F.posexplode(chunk_pairs).alias("index", "pair"),
    )
    chunks = chunks.withColumns(
        {"plain": F.col("pair.plain"), "shifted": F.coalesce("pair.shifted", F.lit(""))}
    )
    variant_window = Window.partitionBy(*_POSITION_COLUMNS, "gaps")

    def xor_preceding_hashes(column_name: str, order: Column) -> Column:
        preceding_window = variant_window.orderBy(order).rowsBetween(
            Window.unboundedPreceding, -1
        )
        return F.coalesce(
            F.bit_xor(_chunk_hash(F.col(column_name))).over(preceding_window), F.lit(0)
        )

    chunks = chunks.withColumn(
        "rest",
        xor_preceding_hashes("plain", F.asc("index")).bitwiseXOR(
            xor_preceding_hashes("shifted", F.desc("index"))
        ),
    )
    deletions = chunks.drop("pair").withColumn(
        "offset", F.expr("explode(sequence(0, length(plain) - 1))")
    )
    position = F.col("index") * _CHUNK_CHARS + F.col("offset")
    key = F.col("rest").bitwiseXOR(
        _chunk_hash(F.expr("concat(left(plain, offset), substr(shifted, offset + 1))"))
    )
    deletion_keys = deletions.where(position >= F.col("last")).select(
        *_POSITION_COLUMNS, _append_gap(position, max_edits), key
    )
    original_keys = (
        chunks.where("size(gaps) = 0")
        .groupBy(*_POSITION_COLUMNS, "gaps")
        .agg(F.bit_xor(_chunk_hash(F.col("plain"))))
    )
    return original_keys.union(deletion_keys).toDF(*_POSITION_COLUMNS, "gaps", "key")


def _split_lines() -> Column:
    return F.split("text", "\n")


def _is_blank(line: Column) -> Column:
    return ~line.rlike(r"\S")


@storing_only_result
def _get_retained_line_numbers(texts: DataFrame, max_edits: int) -> DataFrame:
    """Return each document's line numbers, excluding blank lines and near duplicates of earlier lines."""
    retained_lines = _get_first_occurrences(texts, max_edits)
    if max_edits:
        retained_lines = retained_lines.join(
            _find_near_duplicate_lines(
                _find_candidate_lines(texts, retained_lines), max_edits
            ),
            _POSITION_COLUMNS,
            "left_anti",
        )
    return retained_lines.groupBy("doc_id").agg(F.collect_list("number").alias("kept"))


def _get_first_occurrences(texts: DataFrame, max_edits: int) -> DataFrame:
    """Return the position and ``segments`` of each line's first occurrence, deduplicating on a 128-bit hash."""
    lines = texts.select(
        "doc_id", F.posexplode(_split_lines()).alias("number", "line")
    ).where(~_is_blank(F.col("line")))
    occurrence = F.struct(
        *_POSITION_COLUMNS, _segment_keys(max_edits).alias("segments")
    )
    hashed = lines.withColumn("length", F.length("line")).select(
        F.xxhash64("line").alias("low"),
        F.xxhash64("length", "line").alias("high"),
        occurrence.alias("copy"),
    )
    return stored(
        hashed.groupBy("low", "high")
        .agg(F.min("copy").alias("first"))
        .select("first.*")
    )


def _segment_keys(max_edits: int) -> Column:
    """Build segment hashes such that any two lines within ``max_edits`` share at least one (Li et al., 2011).

    The shorter line is split into ``max_edits + 1`` segments. At least one appears unchanged in the other line,
    with its shift bounded by the number of segments before and after it.
    """
    keys = []
    for length_diff in range(max_edits + 1):
        shorter_length = F.greatest(F.col("length") - length_diff, F.lit(0))
        for index in range(max_edits + 1):
            start, end = (
                (shorter_length * boundary / (max_edits + 1)).cast("int")
                for boundary in (index, index + 1)
            )
            segments_after = max_edits - index
            for shift in range(
                max(-index, length_diff - segments_after),
                min(index, length_diff + segments_after) + 1,
            ):
                keys.append(
                    F.xxhash64(
                        shorter_length,
                        F.lit(index),
                        F.substr("line", start + shift + 1, end - start),
                    )
                )
    return F.array_distinct(F.array(*keys))


def _find_candidate_lines(texts: DataFrame, first_occurrences: DataFrame) -> DataFrame:
    """Return the position and text of lines that share a segment with another line."""
    segments = first_occurrences.select(
        *_POSITION_COLUMNS, F.explode("segments").alias("segment")
    )
    shared_segments = stored(
        segments.groupBy("segment").count().where("count > 1").drop("count")
    )
    candidate_positions = lookup_join(segments, shared_segments, ["segment"], "inner")
    line_numbers = candidate_positions.groupBy("doc_id").agg(
        F.collect_set("number").alias("numbers")
    )
    doc_lines = texts.join(stored(line_numbers), "doc_id").select(
        "doc_id", _split_lines().alias("lines"), "numbers"
    )
    return stored(
        doc_lines.withColumn("number", F.explode("numbers")).select(
            *_POSITION_COLUMNS, F.expr("lines[number] AS line")
        )
    )


def _find_near_duplicate_lines(candidates: DataFrame, max_edits: int) -> DataFrame:
    """Return the positions of candidate lines within ``max_edits`` of an earlier one.

    An edit is a deletion in one line or at the same position in both, so ``gaps`` determines which lines sharing a
    key match. Lines with equal gaps match the same lines, so the earliest represents them all, avoiding an
    all-pairs comparison.
    """
    repartitioned = candidates.repartition(
        4 * get_shuffle_partitions(candidates.sparkSession), *_POSITION_COLUMNS
    )
    # Lines are distinct, so the row count per key is bounded by the variant length and alphabet size.
    variants = generate_deletion_variants(repartitioned, max_edits).withColumn(
        "place", F.struct(*_POSITION_COLUMNS)
    )
    key_window = Window.partitionBy("key")
    line_id = F.xxhash64(*_POSITION_COLUMNS)
    is_shared = F.min(line_id).over(key_window) < F.max(line_id).over(key_window)
    variants = stored(
        variants.withColumn("shared", is_shared)
        .where("shared")
        .select("key", "gaps", "place")
    )

    earliest = variants.groupBy("key", F.col("gaps").alias("earlier_gaps")).agg(
        F.min("place").alias("earlier")
    )
    matches = variants.join(earliest, "key").where(
        F.size(F.array_union("gaps", "earlier_gaps")) <= max_edits
    )
    pairs = matches.where("earlier < place").select("place", "earlier").distinct()
    lines = candidates.select(F.struct(*_POSITION_COLUMNS).alias("place"), "line")
    line_pairs = pairs.join(lines, "place").join(
        lines.toDF("earlier", "earlier_line"), "earlier"
    )
    return line_pairs.where(
        F.levenshtein("line", "earlier_line", max_edits) >= 0
    ).select("place.*")


def _split_chunks(line: Column) -> Column:
    return F.regexp_extract_all(line, F.lit(f"(?s).{{1,{_CHUNK_CHARS}}}"), 0)


def _chunk_hash(chunk: Column) -> Column:
    """Hash a chunk together with its ``index``. An empty chunk hashes to 0."""
    return F.xxhash64("index", chunk).bitwiseXOR(F.xxhash64("index", F.lit("")))


def _append_gap(position: Column, max_edits: int) -> Column:
    """Append a deletion at ``position`` in the variant to ``gaps``. Deletions at one position get distinct values."""
    next_gap = F.coalesce(F.try_element_at("gaps", F.lit(-1)) + 1, F.lit(0))
    return F.array_append("gaps", F.greatest(position * max_edits, next_gap))
