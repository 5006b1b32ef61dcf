"""Selections and per-group outcomes on a few made-up requests, with results written by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from weblens import schema
from weblens.operators import archive, parsing, traffic

AT = dt.datetime(2024, 3, 1, 12, 0)
NEXT = dt.datetime(2024, 3, 2, 0, 0)


@pytest.fixture(scope="module")
def logs(spark):
    rows = [  # host, time, method, status, size, duration
        ("a", AT, "GET", 200, 10, 5), ("a", AT, "GET", 200, 10, 5), ("A", AT, "get", 204, 0, None), ("a", AT, "POST", 304, 0, 1),
        ("b", NEXT, "GET", 399, 1, None), ("b", NEXT, "GET", 400, 2, 7), ("b", NEXT, "GET", 404, 3, None), ("c", NEXT, "GET", 999, 4, None),
    ]
    return spark.createDataFrame(
        [(h, "-", "-", t, m, "/", "", s, n, t.replace(tzinfo=dt.timezone.utc), d, t.date()) for h, t, m, s, n, d in rows], schema.ARCHIVE)


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_selections_by_status(logs):
    assert sorted(r.response_code for r in parsing.non_ok_requests(logs).collect()) == [204, 304, 399, 400, 404, 999]
    assert [(r.host, r.content_size) for r in parsing.not_found_requests(logs).collect()] == [("b", 3)]


def test_narrow_archive_form_keeps_every_row(logs):
    narrow = parsing.archive_projection(logs)
    assert narrow.columns == ["datetime", "http_method", "status_code", "content_size"]
    assert _rows(narrow) == sorted([
        (AT, "GET", 200, 10), (AT, "GET", 200, 10), (AT, "get", 204, 0), (AT, "POST", 304, 0),
        (NEXT, "GET", 399, 1), (NEXT, "GET", 400, 2), (NEXT, "GET", 404, 3), (NEXT, "GET", 999, 4),
    ])


def test_outcomes_fail_from_status_400(logs):
    assert _rows(traffic.outcomes_by_host(logs)) == [("A", 1, 0), ("a", 3, 0), ("b", 1, 2), ("c", 0, 1)]
    assert _rows(traffic.outcomes_by_method(logs)) == [("GET", 3, 3), ("POST", 1, 0), ("get", 1, 0)]
    assert _rows(traffic.method_counts(logs)) == [("GET", 6), ("POST", 1), ("get", 1)]
    assert _rows(traffic.daily_requests_and_errors(logs)) == [(AT.date(), 4, 0), (NEXT.date(), 4, 3)]


def test_archive_counts_per_date(logs):
    assert {r.log_date: (r.requests, r.hosts, r.not_found, r.timed) for r in archive.archive_date_counts(logs).collect()} == {
        AT.date(): (4, 2, 0, 3), NEXT.date(): (4, 2, 1, 1)}
