"""Test the live API source with stubbed HTTP requests."""

from __future__ import annotations

import io
import itertools
import json
import logging
import urllib.error
import urllib.parse
import uuid
from dataclasses import dataclass, replace
from email.message import Message
from pathlib import Path

import pytest

from starmart.cli import main
from starmart.quality.queries import api_pull_audit
from starmart.sources import paged_api
from starmart.sources.paged_api import HttpApi, http_get, scan_pulls
from tests.support import columns, to_sorted_tuples

# Dummy URL and token for these tests.
API_URL = "https://shop.invalid/orders"
TOKEN = "made up/token"


@dataclass(frozen=True)
class FakeShopApi:
    """Fake API that serves one record per page and logs each request as a file in ``journal``."""

    journal: Path
    pages: int
    broken_page: int | None = None

    def __call__(self, url: str, timeout: float) -> tuple[int, str]:
        query = dict(urllib.parse.parse_qsl(urllib.parse.urlsplit(url).query))
        page = int(query["page"])
        (self.journal / f"{page}-{uuid.uuid4().hex}").touch()
        if query["token"] != TOKEN or page == self.broken_page:
            return 503, f"cannot serve {url}"
        return 200, json.dumps(
            {"total_linhas": self.pages, "dados": [{"order_id": str(page)}]}
        )

    def requested(self) -> list[int]:
        return sorted(int(file.name.split("-")[0]) for file in self.journal.iterdir())


def scan(spark, fake_api: FakeShopApi, first_wave: int):
    api = HttpApi(API_URL, TOKEN, pause=0, connections=3, get=fake_api)
    return scan_pulls(api, columns(spark, [(1,)], pull_id="bigint"), first_wave)


def attempts(api: HttpApi) -> list[tuple]:
    return [
        (attempt, status, body)
        for attempt, _, status, body in api.request(2, itertools.repeat(None))
    ]


def test_each_page_is_requested_once_across_multiple_actions(spark, tmp_path):
    fake_api = FakeShopApi(tmp_path, pages=40)
    scan_result = scan(spark, fake_api, first_wave=2)
    assert sorted(row.page for row in scan_result.accepted().collect()) == list(
        range(1, 41)
    )
    assert scan_result.responses().count() == 40
    assert fake_api.requested() == list(range(1, 41))


def test_live_pull_is_persisted_for_audit_without_logging_token(
    spark, tmp_path_factory, monkeypatch, caplog
):
    fake_api = FakeShopApi(tmp_path_factory.mktemp("requests"), pages=4)
    warehouse_dir = str(tmp_path_factory.mktemp("warehouse"))
    monkeypatch.setattr(
        paged_api,
        "scan_pulls",
        lambda api, pulls: scan_pulls(replace(api, get=fake_api), pulls),
    )
    monkeypatch.setenv("STARMART_API_TOKEN", TOKEN)
    with caplog.at_level(logging.INFO, "starmart"):
        assert (
            main(
                [
                    "bronze",
                    "--warehouse",
                    warehouse_dir,
                    "--api",
                    API_URL,
                    "--pause",
                    "0",
                ]
            )
            == 0
        )
    assert "Bronze holds 4 rows" in caplog.text and TOKEN not in caplog.text
    assert to_sorted_tuples(
        api_pull_audit(spark, warehouse_dir).select("accepted_rows", "stop_reason")
    ) == [(4, "complete")]


def test_retries_transient_errors_but_not_permanent_errors():
    responses = iter([TimeoutError(), (429, "slow down"), (200, "{}"), (404, "gone")])

    def fake_get(url, timeout):
        assert timeout == 5
        if isinstance(response := next(responses), Exception):
            raise response
        return response

    api = HttpApi(API_URL, TOKEN, timeout=5, attempts=5, get=fake_get)
    assert attempts(api) == [(1, None, None), (2, 429, "slow down"), (3, 200, "{}")]
    assert attempts(api) == [(1, 404, "gone")]


def test_token_is_redacted_from_error_responses_and_repr(tmp_path):
    api = HttpApi(
        API_URL, TOKEN, attempts=1, get=FakeShopApi(tmp_path, pages=5, broken_page=2)
    )
    assert attempts(api) == [(1, 503, f"cannot serve {API_URL}?token=***&page=2")]
    assert TOKEN not in repr(api)


def test_rate_limit_is_one_request_per_second_across_connections(monkeypatch):
    class FakeClock:
        now = 0.0

        def monotonic(self):
            return self.now

        def sleep(self, seconds):
            self.now += seconds

    request_times = []
    for connection in range(3):
        monkeypatch.setattr(paged_api, "time", clock := FakeClock())
        request_times += [
            clock.now
            for _ in itertools.islice(
                HttpApi(API_URL, TOKEN, connections=3).turns(connection), 4
            )
        ]
    assert sorted(request_times) == list(range(1, 13))


def test_http_get_returns_status_and_body_on_http_error(monkeypatch):
    def raise_http_error(url, timeout):
        raise urllib.error.HTTPError(
            url, 503, "down", Message(), io.BytesIO("não".encode())
        )

    monkeypatch.setattr(paged_api.urllib.request, "urlopen", raise_http_error)
    assert http_get(API_URL, 1) == (503, "não")
