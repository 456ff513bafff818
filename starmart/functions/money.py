"""Decimal expressions for monetary amounts. They return null instead of raising, regardless of ANSI mode."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from starmart.tables import DECIMAL_TYPE, DECIMAL_TOTAL_TYPE


def exact(column: str, decimal_type: str = DECIMAL_TYPE) -> Column:
    """Cast a double to decimal, rounding its shortest representation half up. NaN, infinity and overflow become null."""
    return F.expr(f"try_cast({column} AS {decimal_type})")


def sum_amounts(amount: str | Column) -> Column:
    """Sum the non-null amounts, returning zero if there are none."""
    return cast_to_total(F.sum(amount))


def cast_to_total(amount: str | Column) -> Column:
    """Cast an amount to the decimal type used for all reported totals, treating null as zero."""
    return F.coalesce(amount, F.lit(0)).cast(DECIMAL_TOTAL_TYPE)
