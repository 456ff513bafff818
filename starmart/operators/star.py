"""Star schema queries by column name, with dimension joins resolved automatically."""

from __future__ import annotations

import re
from collections.abc import Callable, Mapping, Sequence
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators.columns import with_purchase_calendar
from starmart.operators.days import build_date_dimension
from starmart.operators.joins import lookup_join_all
from starmart.sources.exports import export_path, get_published_store, read_table
from starmart.sources.store import Store
from starmart.tables import (
    DIM_CUSTOMER,
    DIM_DATE,
    DIM_PRODUCT,
    DIM_REVIEW,
    DIMENSIONS,
    FACT_ORDERS,
    PURCHASE_MONTH,
    DECIMAL_TOTAL_TYPE,
    TableSpec,
)

# Store name for the bucketed copy of the star schema, and its salt column for splitting a hot review's orders.
BUCKETED = "bucketed"
REVIEW_PIECE = "review_piece"

# Measures supported by ``query_star_schema``: name -> (input column, aggregate SQL).
MEASURES = {
    "order_count": ("order_sk", "count(*)"),
    "customers": ("customer_sk", "count(DISTINCT customer_sk)"),
    "revenue": ("price", f"CAST(coalesce(sum(price), 0) AS {DECIMAL_TOTAL_TYPE})"),
    "freight": (
        "freight_value",
        f"CAST(coalesce(sum(freight_value), 0) AS {DECIMAL_TOTAL_TYPE})",
    ),
    "mean_price": ("price", "try_divide(CAST(sum(price) AS double), count(price))"),
    "scored_orders": ("review_score", "count(review_score)"),
    "mean_score": (
        "review_score",
        "try_divide(CAST(sum(review_score) AS double), count(review_score))",
    ),
}


class StarSchema:
    """The orders fact table and its customer, product, review and date dimensions. Tables are loaded lazily."""

    def __init__(
        self, table_loader: Callable[[TableSpec], DataFrame], has_dates: bool = False
    ):
        self._stored = cache(table_loader)
        self._has_dates = has_dates

    @classmethod
    def of(cls, tables: Mapping[TableSpec, DataFrame]) -> StarSchema:
        """Create a star schema from the given DataFrames."""
        return cls(lambda spec: tables[spec])

    @classmethod
    def open(cls, spark: SparkSession, data_dir: str) -> StarSchema:
        """Open the star schema in ``data_dir``, trying published gold, then a bucketed copy, then exported tables."""
        if store := get_published_store(spark, data_dir, "gold") or get_published_store(
            spark, data_dir, BUCKETED
        ):
            return cls.from_store(store)
        return cls(lambda spec: read_table(spark, export_path(data_dir, spec), spec))

    @classmethod
    def from_store(cls, gold: Store) -> StarSchema:
        """Open a snapshot of the currently published star schema, unaffected by later releases."""
        tables = gold.release().tables
        return cls(
            lambda spec: tables[spec.name].read(gold.spark),
            has_dates=DIM_DATE.name in tables,
        )

    def table(self, spec: TableSpec) -> DataFrame:
        """Return a table with its declared columns. The date dimension is derived from the fact if not stored."""
        if spec is DIM_DATE and not self._has_dates:
            return build_date_dimension(self.orders)
        df = self._stored(spec)
        if spec is DIM_REVIEW and REVIEW_PIECE in df.columns:
            df = df.where(f"{REVIEW_PIECE} = 0")
        return df if df.columns == list(spec.columns) else df.select(*spec.columns)

    @property
    def dated_orders(self) -> DataFrame:
        """Orders with ``date_sk`` and ``purchase_month``. A published fact supports partition pruning by month."""
        df = self._stored(FACT_ORDERS)
        return df if PURCHASE_MONTH in df.columns else with_purchase_calendar(df)

    @property
    def orders(self) -> DataFrame:
        return self.table(FACT_ORDERS)

    @property
    def customers(self) -> DataFrame:
        return self.table(DIM_CUSTOMER)

    @property
    def products(self) -> DataFrame:
        return self.table(DIM_PRODUCT)

    @property
    def reviews(self) -> DataFrame:
        return self.table(DIM_REVIEW)

    @property
    def purchases(self) -> DataFrame:
        """Orders with a non-null purchase timestamp, plus a derived ``purchase_date`` column."""
        purchases_df = self.orders.where("order_purchase_timestamp IS NOT NULL")
        return purchases_df.selectExpr(
            "*", "to_date(order_purchase_timestamp) AS purchase_date"
        )

    def members(self, spec: TableSpec, *attributes: str) -> DataFrame:
        """Return a dimension's keys and the given attributes, deduplicated for joins on the natural key.

        If an export has duplicate natural keys, the row with the lowest surrogate key is kept to prevent join fan-out.
        """
        key = spec.surrogate_key
        aggregates = [
            F.expr(f"min_by({name}, {key}) AS {name}") for name in (key, *attributes)
        ]
        return self.table(spec).groupBy(spec.natural_key).agg(*aggregates)

    def attach(self, df: DataFrame, *columns: str) -> DataFrame:
        """Join dimension columns onto a DataFrame that has surrogate keys, such as orders.

        Only dimensions that provide a requested column are joined. Unmatched keys yield nulls.
        """
        if REVIEW_PIECE in df.columns and (
            reviews_df := self._owners(df, columns).get(DIM_REVIEW.surrogate_key)
        ):
            salted_reviews_df = self._stored(DIM_REVIEW).select(
                *reviews_df.columns, REVIEW_PIECE
            )
            df = df.join(
                salted_reviews_df, [DIM_REVIEW.surrogate_key, REVIEW_PIECE], "left"
            )
        unique_key = (
            FACT_ORDERS.surrogate_key
            if FACT_ORDERS.surrogate_key in df.columns
            else None
        )
        return lookup_join_all(df, self._owners(df, columns), unique_key)

    def attach_to_totals(self, totals_df: DataFrame, *columns: str) -> DataFrame:
        """Join dimension columns onto totals aggregated by member and period.

        Unlike ``attach``, this needs no skew handling, because the number of periods bounds the rows per key.
        """
        for join_key, dimension_df in self._owners(totals_df, columns).items():
            totals_df = totals_df.join(dimension_df, join_key, "left")
        return totals_df

    def _owners(self, df: DataFrame, columns: Sequence[str]) -> dict[str, DataFrame]:
        """Map surrogate key names to dimension projections that provide the ``columns`` missing from ``df``."""
        missing_columns = [
            column for column in dict.fromkeys(columns) if column not in df.columns
        ]
        if unknown_columns := [
            column for column in missing_columns if not _is_dimension_column(column)
        ]:
            raise ValueError(f"The star has no column {', '.join(unknown_columns)}")
        return {
            spec.surrogate_key: self.table(spec).selectExpr(
                spec.surrogate_key, *dimension_columns
            )
            for spec in (*reversed(DIMENSIONS), DIM_DATE)
            if (
                dimension_columns := [
                    column for column in missing_columns if column in spec.columns
                ]
            )
        }


def query_star_schema(
    star: StarSchema,
    group_by: Sequence[str],
    measures: Sequence[str],
    where: str | None = None,
) -> DataFrame:
    """Aggregate the named ``MEASURES`` by ``group_by`` over the orders matching the SQL predicate ``where``.

    Grouping and filtering can use any fact or dimension column. A filter on ``year_month`` prunes partitions.
    """
    filter_columns = [
        token
        for token in re.findall(r"\w+", (where or "").lower())
        if _is_dimension_column(token)
    ]
    orders_df = star.dated_orders.withColumn("year_month", F.col(PURCHASE_MONTH))
    orders_df = star.attach(
        orders_df, *group_by, *filter_columns, *(MEASURES[name][0] for name in measures)
    ).where(where or "true")
    return orders_df.groupBy(*group_by).agg(
        *(F.expr(f"{MEASURES[name][1]} AS {name}") for name in measures)
    )


def _is_dimension_column(name: str) -> bool:
    return any(name in spec.columns for spec in (*DIMENSIONS, DIM_DATE))
