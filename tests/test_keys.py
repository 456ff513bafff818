"""Tests for surrogate key generation and key constraints."""

from __future__ import annotations

import pytest

from starmart.operators.constraints import (
    ConstraintViolation,
    check_unique,
    enforce_constraints,
)
from starmart.operators.keys import (
    get_next_surrogate_key,
    sorted_surrogate_keys,
    surrogate_keys,
    assign_surrogate_keys_where_unique,
)
from starmart.tables import TableSpec
from tests.support import assert_rows_equal, columns, settings, to_sorted_tuples

IDS = [
    "",
    " ",
    "a",
    "A",
    "a ",
    "é",
    "e\u0301",
    "\uffff",
    "😀",
    *(f"id{i}" for i in range(500)),
]

PARENT_SPEC = TableSpec(
    "parent", {"parent_sk": "bigint", "name": "string"}, "name", "parent_sk"
)
CHILD_SPEC = TableSpec(
    "child",
    {"child_sk": "bigint", "id": "string", "parent_sk": "bigint"},
    "id",
    "child_sk",
    (PARENT_SPEC,),
)


@pytest.mark.parametrize("number", [surrogate_keys, sorted_surrogate_keys])
def test_keys_are_contiguous_and_independent_of_partitioning(spark, number):
    results = []
    for num_partitions in (1, 7):
        shuffle_conf = {
            "spark.sql.shuffle.partitions": str(num_partitions),
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
        with settings(spark, shuffle_conf):
            df = columns(spark, zip(IDS), id="string").repartition(num_partitions)
            results.append(
                dict(to_sorted_tuples(number(df, ["id"], "key", start=2**40)))
            )
    assert results[0] == results[1]
    assert sorted(results[0].values()) == list(range(2**40, 2**40 + len(IDS)))


def test_sorted_keys_follow_binary_sort_order(spark):
    keyed_df = sorted_surrogate_keys(
        columns(spark, zip(IDS), id="string"), ["id"], "key"
    )
    assert_rows_equal(
        keyed_df,
        [
            (natural_key, rank)
            for rank, natural_key in enumerate(sorted(IDS, key=str.encode), start=1)
        ],
    )


def test_duplicate_ids_get_null_keys_without_sequence_gaps(spark):
    duplicate_ids, unique_ids = IDS[:100], IDS[100:]
    keyed_df = assign_surrogate_keys_where_unique(
        columns(spark, zip(IDS + duplicate_ids), id="string"), "id", "key"
    )
    expected = to_sorted_tuples(
        surrogate_keys(columns(spark, zip(unique_ids), id="string"), ["id"], "key")
    )
    assert_rows_equal(
        keyed_df, expected + [(natural_key, None) for natural_key in duplicate_ids * 2]
    )


def test_next_key_follows_max_key_across_tables(spark):
    empty_df = columns(spark, [], key="bigint")
    populated_df = columns(spark, [(4,), (9,)], key="bigint")
    assert (
        get_next_surrogate_key("key", empty_df),
        get_next_surrogate_key("key", empty_df, populated_df),
    ) == (1, 10)


def test_nulls_violate_primary_key_but_not_unique_constraint(spark):
    df = columns(spark, zip(["a", "a", "A", None, None]), id="string")
    assert to_sorted_tuples(check_unique(df, ["id"])) == [("id", "unique", "a", 2)]
    assert_rows_equal(
        check_unique(df, ["id"], primary=True),
        [("id", "unique", "a", 2), ("id", "not_null", None, 2)],
    )


@pytest.mark.parametrize(
    "parents, children, violation",
    [
        ([(1, "a"), (2, "b")], [(1, "x", 2), (2, "y", 2)], None),
        ([(1, "a"), (3, "b")], [(1, "x", 1), (2, "y", 3)], None),
        ([], [], None),
        (
            [(1, "a"), (3, "b")],
            [(1, "x", 2)],
            ("child", "parent_sk", "foreign_key", "2", 1),
        ),
        (
            [(1, "a"), (2, "b")],
            [(1, "x", 3), (2, "y", 3)],
            ("child", "parent_sk", "foreign_key", "3", 2),
        ),
        ([(1, "a")], [(1, "x", 0)], ("child", "parent_sk", "foreign_key", "0", 1)),
        ([], [(1, "x", 1)], ("child", "parent_sk", "foreign_key", "1", 1)),
        ([(1, "a")], [(1, "x", None)], ("child", "parent_sk", "not_null", None, 1)),
        ([(1, "a")], [(1, None, 1)], ("child", "id", "not_null", None, 1)),
        ([(1, "a"), (1, "b")], [], ("parent", "parent_sk", "unique", "1", 2)),
        ([(1, "a"), (2, "a")], [], ("parent", "name", "unique", "a", 2)),
    ],
)
def test_enforce_constraints_reports_violation_details(
    spark, parents, children, violation
):
    tables = {
        PARENT_SPEC: columns(spark, parents, **PARENT_SPEC.columns),
        CHILD_SPEC: columns(spark, children, **CHILD_SPEC.columns),
    }
    if violation is None:
        enforce_constraints(tables)
        return
    with pytest.raises(
        ConstraintViolation,
        match=f"{violation[0]}.{violation[1]} breaks {violation[2]}",
    ) as exc_info:
        enforce_constraints(tables)
    assert to_sorted_tuples(exc_info.value.violations) == [violation]
