"""Warehouse table definitions: schemas, keys and relationships."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import datetime

TIMESTAMP_TYPE = "timestamp_ntz"
DECIMAL_TYPE = "decimal(18,2)"
DECIMAL_TOTAL_TYPE = "decimal(28,2)"

# Business conventions: the shop's time zone, the order status excluded from silver, and the
# placeholder for a missing review title or message.
SHOP_TIMEZONE = "America/Sao_Paulo"
UNAVAILABLE = "unavailable"
NOT_PROVIDED = "Não informado"

INGESTION_TIMESTAMP = "ingestion_timestamp"
PURCHASE_TIMESTAMP = "order_purchase_timestamp"
PURCHASE_MONTH = "purchase_month"

# Load timestamp for the named queries, fixed so that results are comparable across runs.
FIXED_RUN_TIME = datetime(2025, 1, 1)


@dataclass(frozen=True, eq=False)
class TableSpec:
    """A table's columns (an ordered mapping of name to Spark SQL type) and keys.

    Each table in ``parents`` is referenced by a foreign key named after that parent's surrogate key.
    """

    name: str
    columns: Mapping[str, str]
    natural_key: str | None = None
    surrogate_key: str | None = None
    parents: tuple[TableSpec, ...] = ()

    @property
    def schema(self) -> str:
        return ", ".join(
            f"`{name}` {data_type}" for name, data_type in self.columns.items()
        )

    @property
    def keys(self) -> list[str]:
        return [key for key in (self.surrogate_key, self.natural_key) if key]

    @property
    def foreign_keys(self) -> list[str]:
        return [parent.surrogate_key for parent in self.parents]

    @property
    def attributes(self) -> list[str]:
        """All columns except the keys, foreign keys and ingestion timestamp."""
        return [
            name
            for name in self.columns
            if name not in (*self.keys, *self.foreign_keys, INGESTION_TIMESTAMP)
        ]

    def of_type(self, data_type: str) -> list[str]:
        return [
            name
            for name, column_type in self.columns.items()
            if column_type == data_type
        ]


ORDER_TIMESTAMP_COLUMNS = (
    "order_purchase_timestamp",
    "order_approved_at",
    "order_delivered_carrier_date",
    "order_delivered_customer_date",
    "order_estimated_delivery_date",
)

API_RESPONSES = TableSpec(
    "api_pages",
    {
        "pull_id": "bigint",
        "page": "int",
        "attempt": "int",
        "fetched_at": TIMESTAMP_TYPE,
        "status": "int",
        "body": "string",
    },
)

# Order record schema, with field names, order and types matching the API.
ORDER_RECORDS = TableSpec(
    "order_records",
    {
        "order_id": "string",
        "customer_id": "string",
        "product_id": "string",
        "review_score": "double",
        "product_category_name": "string",
        "order_status": "string",
        "customer_city": "string",
        "customer_state": "string",
        **dict.fromkeys(ORDER_TIMESTAMP_COLUMNS, "string"),
        "price": "double",
        "freight_value": "double",
        "review_comment_title": "string",
        "review_comment_message": "string",
        "review_creation_date": "string",
        "review_answer_timestamp": "string",
        "product_photos_qty": "double",
        "product_weight_g": "double",
        "product_length_cm": "double",
        "product_height_cm": "double",
        "product_width_cm": "double",
        "customer_zip_code_prefix": "int",
    },
)

# Target types for the fields that are cast during bronze ingestion.
BRONZE_CONVERSIONS = {
    **dict.fromkeys(ORDER_TIMESTAMP_COLUMNS, TIMESTAMP_TYPE),
    "review_creation_date": "date",
    "review_answer_timestamp": TIMESTAMP_TYPE,
    "product_photos_qty": "int",
}

BRONZE_ORDERS = TableSpec(
    "orders",
    {
        **ORDER_RECORDS.columns,
        **BRONZE_CONVERSIONS,
        INGESTION_TIMESTAMP: TIMESTAMP_TYPE,
    },
)

SILVER_CUSTOMERS = TableSpec(
    "customers",
    {
        "customer_id": "string",
        "customer_city": "string",
        "customer_state": "string",
        "customer_zip_code_prefix": "int",
    },
    natural_key="customer_id",
)
SILVER_PRODUCTS = TableSpec(
    "products",
    {
        "product_id": "string",
        "product_category_name": "string",
        "photos_qty": "int",
        "weight_g": "double",
        "length_cm": "double",
        "height_cm": "double",
        "width_cm": "double",
    },
    natural_key="product_id",
)
SILVER_REVIEWS = TableSpec(
    "reviews",
    {
        "order_id": "string",
        "review_score": "double",
        "review_comment_title": "string",
        "review_comment_message": "string",
        "review_creation_date": "date",
        "review_answer_timestamp": TIMESTAMP_TYPE,
    },
    natural_key="order_id",
)
SILVER_ORDERS = TableSpec(
    "orders",
    {
        "order_id": "string",
        "customer_id": "string",
        "product_id": "string",
        "order_status": "string",
        **dict.fromkeys(ORDER_TIMESTAMP_COLUMNS, TIMESTAMP_TYPE),
        "price": "double",
        "freight_value": "double",
        INGESTION_TIMESTAMP: TIMESTAMP_TYPE,
    },
    natural_key="order_id",
)

CUSTOMER_STAGING = TableSpec(
    "customer_staging",
    {**SILVER_CUSTOMERS.columns, INGESTION_TIMESTAMP: TIMESTAMP_TYPE},
)


def _build_dimension_spec(
    name: str, silver_spec: TableSpec, surrogate_key: str, natural_key: str
) -> TableSpec:
    """Derive a gold dimension spec from a silver one, with keys, an ingestion timestamp and decimals for doubles."""
    type_overrides = dict.fromkeys(silver_spec.of_type("double"), DECIMAL_TYPE)
    attributes = {
        column: type_overrides.get(column, silver_spec.columns[column])
        for column in silver_spec.attributes
    }
    columns = {
        surrogate_key: "bigint",
        natural_key: "string",
        **attributes,
        INGESTION_TIMESTAMP: TIMESTAMP_TYPE,
    }
    return TableSpec(name, columns, natural_key, surrogate_key)


DIM_CUSTOMER = _build_dimension_spec(
    "dim_customer", SILVER_CUSTOMERS, "customer_sk", "customer_id"
)
DIM_PRODUCT = _build_dimension_spec(
    "dim_product", SILVER_PRODUCTS, "product_sk", "product_id"
)
DIM_REVIEW = _build_dimension_spec(
    "dim_review", SILVER_REVIEWS, "review_sk", "order_id_nk"
)
DIMENSIONS = (DIM_CUSTOMER, DIM_PRODUCT, DIM_REVIEW)

FACT_ORDERS = TableSpec(
    "fact_orders",
    {
        "order_sk": "bigint",
        "order_id": "string",
        "customer_sk": "bigint",
        "product_sk": "bigint",
        "review_sk": "bigint",
        "order_status": "string",
        **dict.fromkeys(ORDER_TIMESTAMP_COLUMNS, TIMESTAMP_TYPE),
        "price": DECIMAL_TYPE,
        "freight_value": DECIMAL_TYPE,
        INGESTION_TIMESTAMP: TIMESTAMP_TYPE,
    },
    natural_key="order_id",
    surrogate_key="order_sk",
    parents=DIMENSIONS,
)

DIM_DATE = TableSpec(
    "dim_date",
    {
        "date_sk": "bigint",
        "date": "date",
        "year": "int",
        "year_month": "string",
        "day": "int",
        "week": "int",
    },
    natural_key="date",
    surrogate_key="date_sk",
)

# Storage schema of the fact table: adds the purchase date key and the purchase month partition column.
DATED_FACT = TableSpec(
    FACT_ORDERS.name,
    {**FACT_ORDERS.columns, "date_sk": "bigint", PURCHASE_MONTH: "string"},
)

SILVER_TABLES = (SILVER_CUSTOMERS, SILVER_PRODUCTS, SILVER_REVIEWS, SILVER_ORDERS)
GOLD_TABLES = (*DIMENSIONS, FACT_ORDERS)
LAYERS = {"bronze": (BRONZE_ORDERS,), "silver": SILVER_TABLES, "gold": GOLD_TABLES}

# Maps each gold table to its silver source table. Orders reference a dimension row by the
# natural key of that source table.
SILVER_SOURCE = dict(zip(GOLD_TABLES, SILVER_TABLES))
