"""Tests for the API response jobs, using a sequential client as the reference implementation."""

from __future__ import annotations

import json
from collections import defaultdict
from datetime import timedelta

import pytest

from starmart.plans.queries import api_page_scan
from starmart.quality.queries import api_pull_audit, api_retry_plan, api_schema_drift
from starmart.streaming.queries import stream_bronze_ingest
from starmart.tables import API_RESPONSES, ORDER_RECORDS
from tests import sequential_client as client
from tests.support import add_file, assert_rows_equal, at, read_export_table

# Synthetic JSON that is deliberately malformed or ambiguous.
EDGE_CASE_RECORDS = [
    "{}",
    "null",
    "5",
    "true",
    "NaN",
    '""',
    "[]",
    '[{"order_id": "in an array"}]',
    r'"{\"order_id\": \"in a string\"}"',
    '{"price": 5, "freight_value": 1e2, "review_score": NaN, "product_weight_g": -0.0}',
    '{"price": "5"}',
    '{"price": "NaN"}',
    '{"price": "Infinity", "freight_value": "-INF"}',
    '{"price": "", "review_score": true, "product_weight_g": [1], "product_width_cm": {"a": 1, "a": 2}}',
    '{"price": "x", "price": 2}',
    '{"price": 2, "price": "x"}',
    '{"Price": "x", "ORDER_ID": "a", "extra": {"price": "x", "order_id": "b"}}',
    '{"customer_zip_code_prefix": 2147483647}',
    '{"customer_zip_code_prefix": 2147483648}',
    '{"customer_zip_code_prefix": 1310.0}',
    '{"customer_zip_code_prefix": 1e3}',
    '{"customer_zip_code_prefix": "01310"}',
    '{"review_comment_title": NaN, "review_comment_message": "NaN"}',
    r'{"review_comment_title": "\"NaN\"", "review_comment_message": "a \"price\": NaN, b\\"}',
    '{"review_comment_title": "~", "review_comment_message": "~~ \\u00e3 \\ud83d\\ude00 \\n"}',
    '{"order_id": 12, "customer_id": true, "product_id": 1.5, "customer_city": {"a": ["~b", null]}}',
    '{"order_id" \n : \t "spaced", "order_purchase_timestamp": "2017-10-15T00:30:00", "product_photos_qty": 2.7}',
    r'{"price": "\u004eaN"}',
    '{"customer_city": {"a": NaN, "#": "#1", "b": [1.50, -2E3]}, "order_id": "#2"}',
    '{"customer_city": 12345678901234567890.5}',
    r'{"customer_cit\u0079": 1.10}',
    json.dumps(
        {"review_comment_message": 'long "quoted" \\ text ' * 20_000, "price": "x"}
    ),
]
MALFORMED_RESPONSE_BODIES = [
    None,
    "",
    "null",
    "5",
    "<html>down</html>",
    '[{"dados": [{}]}]',
    '{"dados": [{}, {"order_id": "cut',
    '{"dados": [{}]} trailing',
    '{"dados": [{}]}}',
    '{"dados": [{}]}]',
    '{"dados": [{}]}, {"dados": [{}]}',
    '{"dados": [{}]}, "more": 1',
    "{'dados': [{}]}",
    "{}",
    '{"dados": []}',
    '{"dados": null}',
    '{"dados": "[{}]"}',
    '{"dados": {"order_id": "a"}}',
    '{"Dados": [{}]}',
    ' \n{"dados": [], "dados": [{}]}\n ',
    '{"total_linhas": "2", "dados": [{}]}',
    '{"total_linhas": 2, "dados": [{}]}',
    '{"total_linhas": 2.0, "dados": [{}]}',
    '{"total_linhas": NaN, "dados": [{}]}',
    '{"total_linhas": 1e999, "dados": [{}]}',
    '{"total_linhas": -4, "linhas_por_pagina": 1, "dados": [{}]}',
    '{"total_linhas": 3, "linhas_por_pagina": 2, "dados": [{}]}',
    '{"total_linhas": 2, "linhas_por_pagina": 0, "dados": [{}]}',
    '{"total_linhas": 2, "linhas_por_pagina": "1", "dados": [{}]}',
    '{"total_linhas": 2, "linhas_por_pagina": NaN, "dados": [{}]}',
    '{"total_linhas": 2, "linhas_por_pagina": null, "dados": [{"price": NaN}]}',
    '{"total_linhas": 1.5, "dados": [{"linhas_por_pagina": null}]}',
    '{"dados": [{"price": +INF}]}',
    '{"dados": [{"price": -Infinity}]}',
    '{"dados": [{"order_id": "INFO", "price": 01}]}',
    '{"dados": [{"order_id": "INFO", 1: 2}]}',
    '{"total_linhas": 4000000000000, "linhas_por_pagina": 1, "dados": [{}]}',
]


def page(*records: str, total: int = 1) -> str:
    return f'{{"total_linhas": {total}, "linhas_por_pagina": 1, "dados": [{", ".join(records)}]}}'


@pytest.fixture(scope="module")
def odd_json_dir(tmp_path_factory) -> str:
    valid_body = page('{"order_id": "good"}', total=3)
    pulls = [
        *([(1, 1, 200, page(record))] for record in EDGE_CASE_RECORDS),
        [(1, 1, 200, page(*EDGE_CASE_RECORDS))],
        *(
            [(1, 1, 200, body), (2, 1, 200, valid_body)]
            for body in MALFORMED_RESPONSE_BODIES
        ),
        *(
            [(1, 1, 200, valid_body), (2, 1, 200, body), (3, 1, 200, valid_body)]
            for body in MALFORMED_RESPONSE_BODIES
        ),
        [(2, 1, 200, valid_body), (3, 1, 200, valid_body)],
        [(-1, 1, 200, valid_body), (0, 1, 200, valid_body)],
        [
            (0, 1, 500, ""),
            (1, 1, 200, valid_body),
            (3, 1, 200, valid_body),
            (2**31 - 1, 1, 200, valid_body),
        ],
        [
            (1, 1, None, None),
            (1, 2, 200, valid_body),
            (1, 2, 200, valid_body),
            (2, 1, 200, valid_body),
            (2, 2, 500, valid_body),
        ],
        [(page_number, 1, 200, valid_body) for page_number in range(1, 6)],
    ]
    base_time = at("2019-01-01")
    rows = [
        dict(
            zip(
                API_RESPONSES.columns,
                (
                    pull_id,
                    page_number,
                    attempt,
                    base_time + timedelta(hours=pull_id),
                    status,
                    body,
                ),
            )
        )
        for pull_id, responses in enumerate(pulls)
        for page_number, attempt, status, body in responses
    ]
    input_dir = tmp_path_factory.mktemp("odd_json")
    add_file(input_dir, API_RESPONSES, rows)
    return str(input_dir)


@pytest.fixture(params=["sample_dir", "awkward_dir", "odd_json_dir"])
def api_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def responses(api_dir) -> list[dict]:
    return client.distinct(read_export_table(api_dir, API_RESPONSES).to_pylist())


def test_page_scan_returns_pages_before_pagination_stops(spark, api_dir, responses):
    expected = [
        (
            row["pull_id"],
            row["page"],
            row["attempt"],
            len(client.extract_records(row)),
            row["body"],
        )
        for row in client.get_accepted_pages(responses)
    ]
    assert_rows_equal(api_page_scan(spark, api_dir), expected)


def test_pull_audit_reports_counts_and_stop_reason(spark, api_dir, responses):
    expected = [
        (
            pull_id,
            pull_result.announced_rows,
            pull_result.expected_pages,
            len(pull_result.pages),
            sum(len(client.extract_records(row)) for row in pull_result.pages),
            sum(
                row["pull_id"] == pull_id and row["status"] != 200 for row in responses
            ),
            pull_result.stop_reason,
        )
        for pull_id, pull_result in client.replay_pulls(responses).items()
    ]
    assert_rows_equal(api_pull_audit(spark, api_dir), expected)


def test_retry_plan_lists_missing_page_ranges_for_incomplete_pulls(
    spark, api_dir, responses
):
    expected = []
    for pull_id, pull_result in client.replay_pulls(responses).items():
        if pull_result.stop_reason not in ("complete", "empty"):
            page_count = pull_result.expected_pages or 1
            final_responses = client.get_final_responses(responses)[pull_id]
            valid_pages = sorted(
                page_number
                for page_number, row in final_responses.items()
                if 1 <= page_number <= page_count and not client.get_failure_reason(row)
            )
            gaps = zip([0, *valid_pages], [*valid_pages, page_count + 1])
            expected += [
                (pull_id, prev_page + 1, next_page - 1)
                for prev_page, next_page in gaps
                if next_page > prev_page + 1
            ]
    assert_rows_equal(api_retry_plan(spark, api_dir), expected)


def test_schema_drift_counts_declared_and_observed_fields(spark, api_dir, responses):
    object_records = [
        (row, record)
        for _, row, record in client.iter_records_with_origin(responses)
        if isinstance(record, dict)
    ]
    fetch_times_by_field = defaultdict(
        list, {name: [] for name in ORDER_RECORDS.columns}
    )
    for row, record in object_records:
        for name in record:
            fetch_times_by_field[name].append(row["fetched_at"])
    expected = [
        (
            name,
            name in ORDER_RECORDS.columns,
            len(fetch_times),
            len(object_records) - len(fetch_times),
            min(fetch_times, default=None),
            max(fetch_times, default=None),
        )
        for name, fetch_times in fetch_times_by_field.items()
    ]
    assert_rows_equal(api_schema_drift(spark, api_dir), expected)


def test_stream_appends_each_response_once(spark, api_dir, responses):
    expected = [
        (
            *origin,
            *client.to_bronze_row(
                client.coerce_to_schema(record), row["fetched_at"]
            ).values(),
        )
        for origin, row, record in client.iter_records_with_origin(responses)
        if not client.find_invalid_fields(record)
    ]
    assert_rows_equal(stream_bronze_ingest(spark, api_dir), expected)
