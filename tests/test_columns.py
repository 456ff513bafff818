"""Tests for column-level type casting and cleaning."""

from __future__ import annotations

import math
from datetime import UTC, date, datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal
from zoneinfo import ZoneInfo

import pytest
from hypothesis import given
from hypothesis import settings as search_settings
from hypothesis import strategies as st

from starmart.functions.times import timestamp_ntz_literal
from starmart.operators.columns import (
    cast_numerics,
    apply_column_defaults,
    drop_nan_scores,
    exclude_status,
    fill_missing_text,
    localize_timestamps,
    parse_dates,
    parse_timestamps,
    to_decimal,
)
from starmart.quality import queries as quality
from starmart.tables import (
    BRONZE_ORDERS,
    CUSTOMER_STAGING,
    FIXED_RUN_TIME,
    NOT_PROVIDED,
    INGESTION_TIMESTAMP,
    TIMESTAMP_TYPE,
)
from tests import sequential_client as client
from tests.support import (
    assert_rows_equal,
    at,
    columns,
    read_export_table,
    settings,
    to_sorted_tuples,
)

# Synthetic inputs, some deliberately malformed, mapped to their expected timestamps.
TIMESTAMP_CASES = {
    "2018-07-01 10:20:30": at("2018-07-01 10:20:30"),
    "  2018-07-01T10:20:30 ": at("2018-07-01 10:20:30"),
    "2018-07-01": at("2018-07-01 00:00:00"),
    "2018-07-01 10:20:30.1234569999": at("2018-07-01 10:20:30.123456"),
    "2018-07-01T01:00:00Z": at("2018-06-30 22:00:00"),
    "2018-07-01 01:00:00.5+05:30": at("2018-06-30 16:30:00.5"),
    "2018-07-01 01:00:00-00:30": at("2018-06-30 22:30:00"),
    "2017-10-15 00:30:00": at("2017-10-15 01:30:00"),
    "2017-10-15": at("2017-10-15 01:00:00"),
    "2018-02-17 23:30:00": at("2018-02-17 23:30:00"),
    **dict.fromkeys(
        [
            "",
            "nan",
            "2018",
            "2018-7-1",
            "01/07/2018",
            "2018-02-30 00:00:00",
            "0000-01-01",
            None,
        ]
    ),
    **dict.fromkeys(
        [
            "2018-07-01 24:00:00",
            "2018-07-01 10:20",
            "2018-07-01Z",
            "\t2018-07-01",
            "2018-07-01\n",
        ]
    ),
}


def apply_operator(spark, operator, values, data_type: str) -> list:
    """Apply an operator to the ``value`` column and return the results in input order."""
    result_df = operator(
        columns(spark, enumerate(values), place="int", value=data_type)
    )
    return [row.value for row in result_df.orderBy("place").collect()]


@pytest.mark.parametrize(
    "zone, ansi",
    [("UTC", "true"), ("America/Sao_Paulo", "false"), ("Asia/Tehran", "true")],
)
def test_parses_timestamps_to_shop_local_time_regardless_of_session_config(
    spark, zone, ansi
):
    with settings(
        spark, {"spark.sql.session.timeZone": zone, "spark.sql.ansi.enabled": ansi}
    ):
        assert apply_operator(
            spark, lambda df: parse_timestamps(df, ["value"]), TIMESTAMP_CASES, "string"
        ) == list(TIMESTAMP_CASES.values())


@pytest.mark.parametrize(
    "zone, year",
    [
        ("America/Sao_Paulo", 2018),
        ("Europe/Berlin", 2105),
        ("Pacific/Apia", 2011),
        ("America/Toronto", 1919),
        ("UTC", 2018),
    ],
)
def test_only_nonexistent_local_times_shift_forward(spark, zone, year):
    tz = ZoneInfo(zone)
    timestamps = [
        datetime(year, 1, 1, 0, 15) + timedelta(minutes=30 * step)
        for step in range(365 * 48)
    ]
    expected = [
        ts.replace(tzinfo=tz).astimezone(UTC).astimezone(tz).replace(tzinfo=None)
        for ts in timestamps
    ]
    assert (
        apply_operator(
            spark,
            lambda df: parse_timestamps(df, ["value"], zone),
            map(str, timestamps),
            "string",
        )
        == expected
    )


def test_parses_dates_without_timezone_conversion(spark):
    date_strings = [
        "2018-07-01T01:00:00Z",
        " 2018-07-01",
        "2018-07-01 25:00:00",
        "2018-02-30",
    ]
    expected = [date(2018, 7, 1), date(2018, 7, 1), None, None]
    assert (
        apply_operator(
            spark, lambda df: parse_dates(df, ["value"]), date_strings, "string"
        )
        == expected
    )


def test_dst_gaps_shift_forward_and_overlaps_use_earlier_instant(spark):
    local_times = [at("2017-10-15 00:30"), at("2018-02-17 23:30"), None]
    utc_times = apply_operator(
        spark,
        lambda df: localize_timestamps(df, {"value": "value"}),
        local_times,
        TIMESTAMP_TYPE,
    )
    assert utc_times == [at("2017-10-15 03:30"), at("2018-02-18 01:30"), None]


def test_int_cast_truncates_and_returns_null_for_overflow_or_nan(spark):
    counts = [2.7, -2.7, 2147483647.9, -2147483648.9, 2147483648.0, math.nan, math.inf]
    actual = apply_operator(
        spark, lambda df: cast_numerics(df, {"value": "int"}), counts, "double"
    )
    assert actual == [2, -2, 2147483647, -2147483648, None, None, None]


def test_to_decimal_returns_null_for_unrepresentable_amounts(spark):
    amounts = [math.nan, -math.inf, 1e16, None]
    assert (
        apply_operator(spark, lambda df: to_decimal(df, ["value"]), amounts, "double")
        == [None] * 4
    )


@search_settings(max_examples=5, deadline=None, derandomize=True, database=None)
@given(st.lists(st.decimals(-(10**10), 10**10, places=3), min_size=100))
def test_to_decimal_rounds_half_up_from_shortest_representation(spark, amounts):
    amounts = [Decimal("1.005"), Decimal("-2.675"), *amounts]
    actual = apply_operator(
        spark, lambda df: to_decimal(df, ["value"]), map(float, amounts), "double"
    )
    assert actual == [
        amount.quantize(Decimal("0.01"), ROUND_HALF_UP) for amount in amounts
    ]


def test_fills_only_null_blank_and_nan_strings(spark):
    missing_values = [None, "", "   ", " NaN ", "nAN"]
    valid_values = ["\t", " ", " ok ", "banana", "nan\n"]
    actual = apply_operator(
        spark,
        lambda df: fill_missing_text(df, ["value"]),
        missing_values + valid_values,
        "string",
    )
    assert actual == [NOT_PROVIDED] * len(missing_values) + valid_values


def test_status_filter_drops_exact_matches_and_nulls(spark):
    retained_statuses = ["Unavailable", "unavailable ", ""]
    assert (
        apply_operator(
            spark,
            lambda df: exclude_status(df, "value"),
            ["unavailable", None, *retained_statuses],
            "string",
        )
        == retained_statuses
    )


def test_score_filter_drops_only_null_and_nan(spark):
    assert apply_operator(
        spark,
        lambda df: drop_nan_scores(df, "value"),
        [None, math.nan, 0.0, 10.0],
        "double",
    ) == [0, 10]


def test_defaults_fill_missing_columns_but_not_nulls(spark):
    defaults = {INGESTION_TIMESTAMP: timestamp_ntz_literal(FIXED_RUN_TIME)}
    missing_column_df = columns(spark, [("c1",)], customer_id="string")
    null_value_df = columns(
        spark, [(None, "c1")], ingestion_timestamp=TIMESTAMP_TYPE, customer_id="string"
    )
    assert to_sorted_tuples(
        apply_column_defaults(missing_column_df, CUSTOMER_STAGING, defaults)
    ) == [("c1", None, None, None, FIXED_RUN_TIME)]
    assert to_sorted_tuples(
        apply_column_defaults(null_value_df, CUSTOMER_STAGING, defaults)
    ) == [("c1", None, None, None, None)]
    with pytest.raises(ValueError, match="no column colour"):
        apply_column_defaults(
            columns(spark, [("red",)], colour="string"), CUSTOMER_STAGING
        )


def test_utc_conversion_matches_python_zoneinfo(spark, data_dir):
    def to_utc(ts: datetime | None) -> datetime | None:
        return ts and ts.replace(tzinfo=client.ZONE).astimezone(UTC).replace(
            tzinfo=None
        )

    expected = []
    for row in read_export_table(data_dir, BRONZE_ORDERS).to_pylist():
        purchased_utc = to_utc(row["order_purchase_timestamp"])
        delivered_utc = to_utc(row["order_delivered_customer_date"])
        elapsed_seconds = (
            int((delivered_utc - purchased_utc).total_seconds())
            if purchased_utc and delivered_utc
            else None
        )
        expected.append(
            (
                row["order_id"],
                row["order_purchase_timestamp"],
                purchased_utc,
                delivered_utc,
                elapsed_seconds,
            )
        )
    assert_rows_equal(quality.localize_timestamps(spark, data_dir), expected)
