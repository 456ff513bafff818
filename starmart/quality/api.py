"""Data quality audits for API responses."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions import json_text
from starmart.functions.text import sql_text
from starmart.operators.joins import lookup_join
from starmart.operators.pages import (
    RESPONSE_KEY,
    broken_pulls,
    inspect_pages,
    last_attempts,
    page_cutoff,
    pull_outcomes,
    successful_responses,
)
from starmart.operators.records import (
    RECORD_ORIGIN,
    marked_elements,
    page_unnest,
    schema_bind,
)
from starmart.operators.windows import SplitWindow
from starmart.runtime import materialize, materialize_if_large
from starmart.tables import ORDER_RECORDS


def audit_pulls(responses_df: DataFrame) -> DataFrame:
    """Summarize each pull: totals reported by page 1, accepted pages and rows, failed requests and stop reason."""
    # Inspect and drop bodies during the scan, so only a few metrics per response are shuffled.
    attempts_df = materialize(
        inspect_pages(responses_df).drop("body").dropDuplicates(RESPONSE_KEY)
    )
    pages_df = materialize_if_large(last_attempts(attempts_df))
    outcomes_df = materialize_if_large(pull_outcomes(pages_df))

    accepted_df = page_cutoff(pages_df, outcomes_df, on_error="stop").selectExpr(
        "pull_id", "record_count", "0 AS failed"
    )
    failed_df = attempts_df.where("fault = 'http'").selectExpr(
        "pull_id", "0 AS record_count", "1 AS failed"
    )
    totals_df = (
        accepted_df.unionByName(failed_df)
        .groupBy("pull_id")
        .sum("record_count", "failed")
    )
    return outcomes_df.join(
        totals_df.toDF("pull_id", "records", "failures"), "pull_id", "left"
    ).selectExpr(
        "pull_id",
        "announced_rows",
        "expected_pages",
        "accepted_pages",
        "coalesce(records, 0) AS accepted_rows",
        "coalesce(failures, 0) AS failed_attempts",
        "stop_reason",
    )


def build_retry_plan(responses_df: DataFrame) -> DataFrame:
    """Return the page ranges to retry for each incomplete pull, skipping pages that are already valid.

    Without a valid page 1, a pull's page count is unknown, so only that page is retried.
    """
    pages_df = materialize(last_attempts(inspect_pages(responses_df).drop("body")))
    incomplete_df = materialize_if_large(
        broken_pulls(pull_outcomes(pages_df)).selectExpr(
            "pull_id", "coalesce(expected_pages, 1) AS length"
        )
    )
    valid_df = lookup_join(
        pages_df.where("fault IS NULL").selectExpr("pull_id", "page"),
        incomplete_df,
        ["pull_id"],
        "inner",
    )
    # Add a sentinel page 0 to each pull so that every gap is preceded by a valid page.
    padded_df = valid_df.where("page BETWEEN 1 AND length").unionByName(
        incomplete_df.selectExpr("*", "0 AS page")
    )
    gaps_df = (
        SplitWindow.over(materialize_if_large(padded_df), ["pull_id"], ["page"])
        .with_next("next_page", "page")
        .result()
    )
    ranges_df = gaps_df.selectExpr(
        "pull_id",
        "page + 1L AS first_page",
        "coalesce(next_page - 1, length) AS last_page",
    )
    return ranges_df.where("first_page <= last_page")


def find_rejected_records(responses_df: DataFrame) -> DataFrame:
    """Return records from successful responses that fail schema validation, with their origin and raw JSON."""
    # Deduplicate last so that only the few rejected records are shuffled.
    records_df = schema_bind(
        page_unnest(responses_df.where("status = 200"), ORDER_RECORDS), ORDER_RECORDS
    )
    rejected_df = records_df.where(
        "position IS NOT NULL AND size(offending_fields) > 0"
    )
    return rejected_df.selectExpr(
        *RECORD_ORIGIN, "offending_fields", "record_json"
    ).dropDuplicates(RECORD_ORIGIN)


def detect_schema_drift(responses_df: DataFrame) -> DataFrame:
    """Report how many records contain each declared or observed field, and when it was first and last seen."""
    elements_df = successful_responses(responses_df).selectExpr(
        "fetched_at", f"explode({marked_elements()}) AS record"
    )
    records_df = elements_df.where(json_text.is_object("record"))
    # Append a null field name to every record to get the total record count in the same pass.
    names_df = records_df.selectExpr(
        "explode(array_append(array_distinct(json_object_keys(record)), NULL)) AS field",
        "*",
    )
    stats_df = materialize(
        names_df.groupBy("field").agg(
            F.expr("count(*) AS present"),
            F.expr("min(fetched_at) AS first_seen"),
            F.expr("max(fetched_at) AS last_seen"),
        )
    )
    record_count = (
        stats_df.where("field IS NULL").selectExpr("coalesce(sum(present), 0)").scalar()
    )
    declared_df = responses_df.sparkSession.sql(
        f"SELECT explode(array({', '.join(map(sql_text, ORDER_RECORDS.columns))})) AS field, true AS declared"
    )
    fields_df = (
        stats_df.where("field IS NOT NULL")
        .join(declared_df, "field", "full")
        .fillna({"declared": False, "present": 0})
    )
    absent_count = (record_count - F.col("present")).alias("absent")
    return fields_df.select(
        "field", "declared", "present", absent_count, "first_seen", "last_seen"
    )
