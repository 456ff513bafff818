"""Expressions for wall-clock timestamps, all independent of the session time zone."""

from __future__ import annotations

from datetime import datetime, timedelta
from functools import cache
from itertools import pairwise
from zoneinfo import ZoneInfo

from pyspark.sql import Column
from pyspark.sql import functions as F

from starmart.functions.text import sql_text

# An ISO date with an optional time, which may include fractional seconds and a UTC offset. Spark's
# casts are far more lenient ("2018", "2018-7-1", "12:30"), so the format is validated first.
_HOUR_MINUTE = r"(?:[01]\d|2[0-3]):[0-5]\d"
_ISO_TIME = rf"\A(?!0000)\d{{4}}-\d\d-\d\d(?:[ T]{_HOUR_MINUTE}:[0-5]\d(?:\.\d+)?(?:Z|[+-]{_HOUR_MINUTE})?)?\z"

# Years to scan for UTC offset transitions; no time zone has an earlier transition.
_DST_RULE_YEARS = range(1840, 2100)


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Return ``timestamp`` as a TIMESTAMP_NTZ literal, dropping any time zone without converting."""
    return F.expr(
        f"TIMESTAMP_NTZ '{timestamp.replace(tzinfo=None).isoformat(sep=' ')}'"
    )


def parse_timestamp(column: str, zone: str) -> Column:
    """Parse trimmed ISO strings as wall-clock timestamps in ``zone``, returning null for invalid input.

    Values with an offset are converted, and times in a DST gap are shifted past it. Spark resolves
    the time zone for every value it converts, so conversion is skipped for the many that cannot change.
    """
    zone_literal = sql_text(zone)
    outside_dst_gap = f"{column} < '{_DST_RULE_YEARS.stop}' AND substr({column}, 1, 10) NOT IN ({_get_dst_gap_dates(zone)})"
    return F.expr(f"""
        CASE
          WHEN {column} NOT RLIKE r'{_ISO_TIME}' THEN NULL
          WHEN length({column}) <= 19 AND {outside_dst_gap} THEN try_cast({column} AS timestamp_ntz)
          WHEN length({column}) > 19 AND substr({column}, -6, 1) IN ('+', '-') THEN convert_timezone(
            'UTC', {zone_literal},
            try_cast(substr({column}, 1, length({column}) - 6) AS timestamp_ntz)
              - try_cast(substr({column}, -6) AS INTERVAL HOUR TO MINUTE))
          ELSE convert_timezone(IF(endswith({column}, 'Z'), 'UTC', {zone_literal}), {zone_literal}, try_cast({column} AS timestamp_ntz))
        END""")


def parse_date(column: str) -> Column:
    """Parse the date part of trimmed ISO strings, discarding any time or offset. Invalid input becomes null."""
    return F.expr(
        f"IF({column} RLIKE r'{_ISO_TIME}', try_cast(left({column}, 10) AS date), NULL)"
    )


def to_utc(column: str, zone: str) -> Column:
    """Convert a wall-clock timestamp in ``zone`` to UTC. Ambiguous times resolve to the earlier instant."""
    return F.expr(f"convert_timezone({sql_text(zone)}, 'UTC', {column})")


def year_month(column: str) -> Column:
    """Format a date or timestamp as ``yyyy-MM``."""
    return F.expr(f"substring_index(CAST(to_date({column}) AS string), '-', 2)")


def date_key(column: str) -> Column:
    """Convert a date or timestamp to its integer ``yyyyMMdd`` date dimension key."""
    return F.expr(f"year({column}) * 10000L + month({column}) * 100 + day({column})")


def seconds_between(start: str, end: str) -> Column:
    """Return the wall-clock seconds from ``start`` to ``end``, truncated toward zero."""
    return F.expr(f"CAST({end} - {start} AS bigint)")


def exact_seconds_between(start: str, end: str) -> Column:
    """Return the wall-clock seconds from ``start`` to ``end`` as a decimal with microsecond precision."""
    return F.expr(f"CAST({end} - {start} AS decimal(18,6))")


def mean_hours(seconds: Column) -> Column:
    """Average ``exact_seconds_between`` values in hours. The sum is exact, so the result is independent of row order."""
    return F.try_divide(F.sum(seconds).cast("double"), F.count(seconds) * 3600)


@cache
def _get_dst_gap_dates(zone: str) -> str:
    """Return a SQL list of the zone's DST gap dates and the day before each, since a gap may span midnight."""
    start = datetime(_DST_RULE_YEARS.start, 1, 1)
    end = datetime(_DST_RULE_YEARS.stop, 1, 1)
    midnights = (start + timedelta(days=i) for i in range((end - start).days + 1))
    utc_offset = ZoneInfo(zone).utcoffset
    gap_dates = [
        day.date()
        for day, next_day in pairwise(midnights)
        if utc_offset(day) < utc_offset(next_day)
    ]
    return (
        ", ".join(f"'{day - timedelta(days=1)}', '{day}'" for day in gap_dates) or "''"
    )
