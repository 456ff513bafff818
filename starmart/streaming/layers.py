"""Streaming ingestion into the bronze and silver tables. Batch jobs can read them at any time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starmart.operators.columns import exclude_status
from starmart.operators.pages import RESPONSE_KEY, successful_responses
from starmart.operators.records import RECORD_ORIGIN, page_unnest, schema_bind
from starmart.plans.bronze import REJECTED_RECORDS, type_records, write_bound_records
from starmart.plans.silver import select_entity_columns
from starmart.runtime import union_all
from starmart.sources.store import Store, WrittenTables
from starmart.streaming.distinct import deduplicate_stream
from starmart.streaming.sinks import append_to_tables, publish_batches
from starmart.tables import (
    API_RESPONSES,
    BRONZE_ORDERS,
    ORDER_RECORDS,
    SILVER_ORDERS,
    SILVER_TABLES,
    INGESTION_TIMESTAMP,
    TableSpec,
)

STREAMED_ORDERS = TableSpec(
    BRONZE_ORDERS.name,
    {
        **{name: REJECTED_RECORDS.columns[name] for name in RECORD_ORIGIN},
        **BRONZE_ORDERS.columns,
    },
)
SEEN_RESPONSES = TableSpec(
    "seen_responses", {name: API_RESPONSES.columns[name] for name in RESPONSE_KEY}
)


def ingest_responses(
    responses: DataFrame, bronze: Store, every: str | None = None
) -> StreamingQuery:
    """Append the records of each successful response exactly once, with their lineage and fetch timestamp.

    Records that do not match the schema and bodies without a record array are quarantined. Responses are
    deduplicated against a table of previously seen keys, about a thousandth the size of the responses.
    """
    bronze.ensure_tables([STREAMED_ORDERS, REJECTED_RECORDS, SEEN_RESPONSES])

    def write_batch(batch_df: DataFrame) -> WrittenTables:
        batch_keys = batch_df.selectExpr(*RESPONSE_KEY)
        min_pull_id, max_pull_id = batch_keys.selectExpr(
            "min(pull_id)", "max(pull_id)"
        ).first()
        seen_keys = bronze.read(SEEN_RESPONSES.name).where(
            F.col("pull_id").between(min_pull_id, max_pull_id)
        )
        new_keys_table = bronze.write(
            SEEN_RESPONSES.name, batch_keys.distinct().exceptAll(seen_keys)
        )

        new_responses = successful_responses(batch_df).join(
            new_keys_table.read(bronze.spark), RESPONSE_KEY, "left_semi"
        )
        records = schema_bind(
            page_unnest(new_responses, ORDER_RECORDS, "fetched_at"), ORDER_RECORDS
        )
        typed_df = type_records(records).withColumnRenamed(
            "fetched_at", INGESTION_TIMESTAMP
        )
        return append_to_tables(
            bronze,
            write_bound_records(typed_df, STREAMED_ORDERS, bronze)
            | {SEEN_RESPONSES.name: new_keys_table},
        )

    return publish_batches(
        responses.where("status = 200"), bronze, "ingest", write_batch, every
    )


def stream_to_silver(
    bronze: DataFrame, silver: Store, every: str | None = None
) -> StreamingQuery:
    """Incrementally load the four silver tables into a dedicated store.

    The tables are published atomically, so an order is never visible before its customer or product.
    """
    silver.ensure_tables(SILVER_TABLES)
    tagged_streams = {
        spec: select_entity_columns(exclude_status(bronze), spec).selectExpr(
            "*", f"'{spec.name}' AS table_name"
        )
        for spec in SILVER_TABLES
    }
    orders = tagged_streams.pop(SILVER_ORDERS)
    new_entities = deduplicate_stream(
        union_all(tagged_streams.values(), fill_missing=True)
    )
    schemas = {spec.name: spec.schema for spec in SILVER_TABLES}

    def write_batch(batch_df: DataFrame) -> WrittenTables:
        return append_to_tables(
            silver,
            silver.write_mixed("arrivals", batch_df, F.col("table_name"), schemas),
        )

    return publish_batches(
        union_all([new_entities, orders], fill_missing=True),
        silver,
        "follow",
        write_batch,
        every,
    )
