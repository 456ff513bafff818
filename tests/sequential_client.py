"""Sequential pure-Python reference implementation of the API jobs, used to validate the Spark results."""

from __future__ import annotations

import json
import math
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from datetime import UTC, datetime
from zoneinfo import ZoneInfo

from starmart.tables import (
    BRONZE_ORDERS,
    ORDER_RECORDS,
    SHOP_TIMEZONE,
    INGESTION_TIMESTAMP,
    TIMESTAMP_TYPE,
)

ZONE = ZoneInfo(SHOP_TIMEZONE)
_TIMESTAMP_PATTERN = re.compile(
    r"\d{4}-\d\d-\d\d([ T]\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:[0-5]\d)?)?", re.ASCII
)


@dataclass
class PullResult:
    """The result of paginating through one pull, from page 1 until it completes or a page fails."""

    pages: list[dict] = field(default_factory=list)
    announced_rows: int | None = None
    expected_pages: int | None = None
    stop_reason: str = "complete"


class FloatWithText(float):
    """A float that preserves its original JSON literal in ``text``."""

    def __init__(self, text: str):
        self.text = text


def distinct(responses: Iterable[dict]) -> list[dict]:
    return list(
        {
            (row["pull_id"], row["page"], row["attempt"]): row for row in responses
        }.values()
    )


def parse_envelope(response: dict) -> dict | None:
    try:
        payload = json.loads(
            response["body"] or "",
            parse_float=FloatWithText,
            parse_constant=_parse_nan_constant,
        )
    except ValueError:
        return None
    return payload if isinstance(payload, dict) else None


def extract_records(response: dict) -> list:
    records = (
        (parse_envelope(response) or {}).get("dados")
        if response["status"] == 200
        else None
    )
    return records if isinstance(records, list) else []


def get_failure_reason(response: dict | None) -> str | None:
    if response is None:
        return "missing"
    if response["status"] != 200:
        return "http"
    if parse_envelope(response) is None:
        return "malformed"
    return None if extract_records(response) else "empty"


def get_final_responses(responses: Iterable[dict]) -> dict[int, dict[int, dict]]:
    """Return the response to the latest attempt, keyed by pull ID and then by page."""
    final_responses = defaultdict(dict)
    for response in sorted(responses, key=lambda row: row["attempt"]):
        final_responses[response["pull_id"]][response["page"]] = response
    return final_responses


def replay_pulls(responses: Iterable[dict]) -> dict[int, PullResult]:
    return {
        pull_id: _replay_pull(pages)
        for pull_id, pages in get_final_responses(responses).items()
    }


def get_accepted_pages(responses: Iterable[dict]) -> list[dict]:
    return [
        response
        for result in replay_pulls(responses).values()
        for response in result.pages
    ]


def _replay_pull(pages: dict[int, dict]) -> PullResult:
    if reason := get_failure_reason(pages.get(1)):
        return PullResult(stop_reason=reason)
    total_rows = parse_envelope(pages[1]).get("total_linhas", 0)
    page_size = parse_envelope(pages[1]).get("linhas_por_pagina", 1)
    reported_rows = (
        math.ceil(total_rows)
        if _is_number(total_rows) and math.isfinite(total_rows)
        else 0
    )
    has_page_count = (
        _is_number(total_rows)
        and _is_number(page_size)
        and page_size != 0
        and math.isfinite(total_rows / page_size)
    )
    result = PullResult(
        [],
        reported_rows,
        max(math.ceil(total_rows / page_size), 1) if has_page_count else 1,
    )
    for page_number in range(1, result.expected_pages + 1):
        if reason := get_failure_reason(pages.get(page_number)):
            result.stop_reason = reason
            break
        result.pages.append(pages[page_number])
    return result


def iter_records_with_origin(
    responses: Iterable[dict],
) -> Iterator[tuple[tuple, dict, object]]:
    """Yield ``(origin, response, record)`` for each record, where origin is ``(pull_id, page, attempt, position)``."""
    for response in responses:
        for position, record in enumerate(extract_records(response)):
            yield (
                response["pull_id"],
                response["page"],
                response["attempt"],
                position,
            ), response, record


def find_invalid_fields(record) -> list[str]:
    if not isinstance(record, dict):
        return ["*"]
    validators = {
        "string": lambda value: True,
        "double": _is_number,
        "int": lambda value: type(value) is int and -(2**31) <= value < 2**31,
    }
    non_null_fields = {
        name: dtype
        for name, dtype in ORDER_RECORDS.columns.items()
        if record.get(name) is not None
    }
    return [
        name
        for name, dtype in non_null_fields.items()
        if not validators[dtype](record[name])
    ]


def coerce_to_schema(record: dict) -> dict:
    converters = {"string": _to_text, "double": float, "int": int}
    return {
        name: None if record.get(name) is None else converters[dtype](record[name])
        for name, dtype in ORDER_RECORDS.columns.items()
    }


def to_bronze_row(record: dict, ingested_at: datetime) -> dict:
    row = {**record, INGESTION_TIMESTAMP: ingested_at}
    for name in set(BRONZE_ORDERS.of_type(TIMESTAMP_TYPE)) - {INGESTION_TIMESTAMP}:
        row[name] = parse_local_timestamp(record[name])
    review_created_at = _parse_iso_timestamp(record["review_creation_date"])
    row["review_creation_date"] = review_created_at and review_created_at.date()
    photo_count = record["product_photos_qty"]
    row["product_photos_qty"] = (
        int(photo_count)
        if photo_count is not None and -(2**31) - 1 < photo_count < 2**31
        else None
    )
    return row


def parse_local_timestamp(text: str | None) -> datetime | None:
    timestamp = _parse_iso_timestamp(text)
    if timestamp is None:
        return None
    return (
        timestamp.replace(tzinfo=timestamp.tzinfo or ZONE)
        .astimezone(UTC)
        .astimezone(ZONE)
        .replace(tzinfo=None)
    )


def _parse_iso_timestamp(text: str | None) -> datetime | None:
    text = (text or "").strip(" ")
    try:
        return (
            datetime.fromisoformat(text) if _TIMESTAMP_PATTERN.fullmatch(text) else None
        )
    except ValueError:
        return None


def _to_text(value) -> str:
    if isinstance(value, str):
        return value
    return "nan" if value != value else _to_json(value)


def _to_json(value) -> str:
    if isinstance(value, dict):
        return (
            "{"
            + ",".join(
                f"{_to_json(key)}:{_to_json(item)}" for key, item in value.items()
            )
            + "}"
        )
    if isinstance(value, list):
        return f"[{','.join(map(_to_json, value))}]"
    return (
        value.text
        if isinstance(value, FloatWithText)
        else json.dumps(value, ensure_ascii=False)
    )


def _parse_nan_constant(word: str) -> float:
    if word != "NaN":
        raise ValueError(word)
    return math.nan


def _is_number(value) -> bool:
    return type(value) is int or isinstance(value, float)
