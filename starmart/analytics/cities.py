"""Canonicalization of city names in the customer dimension."""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.operators.components import build_group_edges, with_connected_component
from starmart.operators.windows import with_group_aggregates
from starmart.runtime import materialize, materialize_if_large


def build_city_spelling_map(customers: DataFrame) -> DataFrame:
    """Map each city spelling to its most frequent variant within the same state.

    Spellings match if their Levenshtein distance is at most 1, ignoring accents, case and leading or
    trailing spaces. Matches are grouped transitively.
    """
    spelling_counts = (
        customers.where("customer_city IS NOT NULL")
        .groupBy("customer_state", "customer_city")
        .count()
    )
    city_key = F.struct(
        "customer_state", _normalize_text("customer_city").alias("plain")
    )
    spellings = materialize(
        spelling_counts.withColumnRenamed("count", "customers").withColumn(
            "name", city_key
        )
    )

    edges = build_group_edges(
        _generate_wildcard_patterns(spellings), ["pattern"], "name"
    )
    clusters = with_group_aggregates(
        materialize_if_large(with_connected_component(spellings, "name", edges)),
        ["component"],
        canonical_city="min_by(customer_city, struct(-customers, customer_city))",
        group_customers="sum(customers)",
    )
    return clusters.select(
        "customer_state",
        "customer_city",
        "canonical_city",
        "customers",
        "group_customers",
    )


def _generate_wildcard_patterns(spellings: DataFrame) -> DataFrame:
    """Generate hashed patterns for each name by substituting or inserting a wildcard at every position.

    Two names in a state share a pattern if and only if they are within one edit, which avoids pairwise comparison.
    """
    positions = spellings.selectExpr(
        "name", "explode(sequence(0, length(name.plain))) AS kept"
    )
    pattern_parts = "array(name.customer_state, left(name.plain, kept), substr(name.plain, kept + replaced + 1))"
    wildcards = positions.selectExpr("*", "explode(array(0, 1)) AS replaced")
    return wildcards.selectExpr(
        "name", f"unhex(sha2(to_json({pattern_parts}), 256)) AS pattern"
    )


def _normalize_text(column: str) -> Column:
    """Strip accents, lowercase and trim spaces. Uses a UDF because Spark has no built-in Unicode decomposition."""

    def normalize(text):
        decomposed = unicodedata.normalize("NFD", text)
        return (
            "".join(char for char in decomposed if unicodedata.category(char)[0] != "M")
            .lower()
            .strip(" ")
        )

    return F.pandas_udf(
        lambda texts: texts.map(normalize, na_action="ignore"), "string"
    )(column)
