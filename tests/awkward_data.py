"""Generators for synthetic test datasets with skew, dirty data and edge cases."""

from __future__ import annotations

import math
import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

from starmart.sources.exports import EXPORT_NAMES
from starmart.tables import (
    API_RESPONSES,
    BRONZE_ORDERS,
    CUSTOMER_STAGING,
    DIM_CUSTOMER,
    DIM_PRODUCT,
    DECIMAL_TYPE,
    FACT_ORDERS,
    GOLD_TABLES,
    NOT_PROVIDED,
    SILVER_CUSTOMERS,
    INGESTION_TIMESTAMP,
    TIMESTAMP_TYPE,
    TableSpec,
)
from tests.sequential_client import distinct
from tests.support import add_file, read_export_table

_HOT_KEY_FRACTION = 1 / 3
_NULL_FRACTION = 0.01
_DUPLICATE_FRACTION = 0.05
_NUM_FILES = 3

# Strings that differ only in case, whitespace or Unicode normalization, and two that sort differently in UTF-8 and UTF-16.
_EDGE_CASE_STRINGS = [
    "",
    " ",
    "nan",
    " NaN ",
    "\t",
    "a",
    "A",
    "a ",
    "é",
    "é",
    "￿",
    "😀",
    "it's",
    NOT_PROVIDED,
]
_EDGE_CASE_TIMESTAMPS = [
    datetime(*start) + timedelta(days=days, microseconds=offset)
    for start in ((2016, 12, 31), (2017, 10, 15), (2017, 12, 25), (2018, 2, 17, 23, 30))
    for days in (0, 7)
    for offset in (-1, 0, 1)
]
_EDGE_CASES_BY_TYPE = {
    "string": _EDGE_CASE_STRINGS,
    "int": [0, 1, -1, 2**31 - 1, -(2**31)],
    "double": [
        0.0,
        -0.0,
        1.0,
        1.004,
        1.005,
        -2.675,
        5.0,
        9e15,
        1e16,
        math.inf,
        -math.inf,
        math.nan,
    ],
    DECIMAL_TYPE: [
        Decimal(text)
        for text in ("0", "1", "1", "2", "4.5", "5", "-3.33", "9999999999999999.99")
    ],
    "date": [date(2017, 10, 15), date(2018, 1, 1)],
    TIMESTAMP_TYPE: _EDGE_CASE_TIMESTAMPS,
}
_STATUSES = [
    "delivered",
    "delivered",
    "canceled",
    "unavailable",
    "Unavailable",
    "unavailable ",
    "",
]
_IDS = [*_EDGE_CASE_STRINGS, *(f"id{i}" for i in range(300))]
_KEYS = [-5, 0, 2**40, *range(1, 600, 2)]


def write_skewed_dirty_copy(source_dir: str, target_dir: Path) -> None:
    """Copy each table to several files in random order, injecting hot keys, duplicates and nulls where allowed."""
    rng = random.Random(7)
    tables = {
        spec: read_export_table(source_dir, spec).to_pylist() for spec in EXPORT_NAMES
    }
    # Responses with the same key must stay identical, so deduplicate now and add duplicates after injecting nulls.
    tables[API_RESPONSES] = distinct(tables[API_RESPONSES])
    customer, product, order = (
        dict(tables[spec][0]) for spec in (DIM_CUSTOMER, DIM_PRODUCT, FACT_ORDERS)
    )
    hot_values = {
        BRONZE_ORDERS: [
            {name: customer[name] for name in SILVER_CUSTOMERS.columns},
            {"product_id": product["product_id"]},
            {"order_id": order["order_id"], "product_id": product["product_id"]},
        ],
        CUSTOMER_STAGING: [{"customer_id": customer["customer_id"]}],
        FACT_ORDERS: [{key: order[key]} for key in FACT_ORDERS.foreign_keys],
    }
    for spec, rows in tables.items():
        required_columns = (
            (*spec.keys, *spec.foreign_keys)
            if spec in GOLD_TABLES
            else (INGESTION_TIMESTAMP,)
        )
        nullable_columns = (
            ["status", "body"]
            if spec is API_RESPONSES
            else [c for c in spec.columns if c not in required_columns]
        )
        for row in rows:
            row.update(
                {
                    name: None
                    for name in nullable_columns
                    if rng.random() < _NULL_FRACTION
                }
            )
            for values in hot_values.get(spec, ()):
                if rng.random() < _HOT_KEY_FRACTION:
                    row.update(values)
        if spec not in GOLD_TABLES:
            rows += rng.choices(rows, k=int(len(rows) * _DUPLICATE_FRACTION))
        rng.shuffle(rows)
        for file_index in range(_NUM_FILES):
            add_file(target_dir, spec, rows[file_index::_NUM_FILES])


def write_edge_case_tables(target_dir: Path, seed: int = 1) -> None:
    """Write small tables sampled from a few edge-case values, so ties, conflicts and boundary cases are frequent."""
    rng = random.Random(seed)
    for spec in EXPORT_NAMES:
        num_rows = (
            0
            if spec is API_RESPONSES
            else 30 if spec in (DIM_CUSTOMER, DIM_PRODUCT) else 300
        )
        add_file(
            target_dir,
            spec,
            [
                _make_edge_case_row(spec, row_index, rng)
                for row_index in range(num_rows)
            ],
        )


def _make_edge_case_row(spec: TableSpec, row_index: int, rng: random.Random) -> dict:
    def sample_skewed(values: list):
        return values[int(len(values) * rng.random() ** 3)]

    row = {}
    for name, data_type in spec.columns.items():
        if name.endswith("_sk"):
            row[name] = (
                _KEYS[row_index] if name == spec.surrogate_key else sample_skewed(_KEYS)
            )
        elif name == spec.natural_key:
            row[name] = _IDS[row_index] if row_index % 3 else f"only here {row_index}"
        elif rng.random() > 0.1 or (
            name == INGESTION_TIMESTAMP and spec not in GOLD_TABLES
        ):
            values = (
                _STATUSES if name == "order_status" else _EDGE_CASES_BY_TYPE[data_type]
            )
            row[name] = (
                sample_skewed(_IDS) if name.endswith("_id") else rng.choice(values)
            )
    return row
