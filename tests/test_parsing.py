"""Parser, decoder and lenient extractor on hand-written lines with known answers."""

from __future__ import annotations

import datetime as dt
import json
import time

import pytest
from pyspark.sql import functions as F

from weblens.functions.messages import json_string_bytes
from weblens.operators import parsing

BASE = '192.0.2.1 - - [05/Mar/2024:23:30:00 -0400] "GET /a HTTP/1.1" 200 512'


def _parse(spark, lines):
    df = spark.createDataFrame([(v,) for v in lines], "value string")
    return {r.raw: r for r in parsing.parse_logs(df).collect()}


# (line, reject reason or None, expected fields of a valid line)
CASES = [
    (BASE, None, dict(date_time=dt.datetime(2024, 3, 5, 23, 30), event_time=dt.datetime(2024, 3, 6, 3, 30),
                      content_size=512, protocol="HTTP/1.1", endpoint="/a", duration_ms=None)),
    (BASE.replace("-0400", "+0700"), None, dict(date_time=dt.datetime(2024, 3, 5, 23, 30),
                                                event_time=dt.datetime(2024, 3, 5, 16, 30))),
    (BASE.replace("-0400", "+9900"), None, dict(event_time=None)),
    (BASE.replace("-0400", "+1800"), None, dict(event_time=dt.datetime(2024, 3, 5, 5, 30))),
    (BASE.replace(" -0400", ""), "format", {}),
    (BASE.replace(" 512", " -"), None, dict(content_size=0)),
    (BASE.replace(" 512", " 3000000000"), None, dict(content_size=3000000000)),
    (BASE.replace(" 512", " -5"), None, dict(content_size=-5)),
    (BASE.replace(" 512", " abc"), "size", {}),
    (BASE.replace(" 512", " 99999999999999999999"), "size", {}),
    (BASE.replace(" 512", " 1_0"), "size", {}),
    (BASE.replace(" 512", " 1.5"), "size", {}),
    (BASE + " 87", None, dict(duration_ms=87)),
    (BASE + " 87\r", None, dict(duration_ms=87)),
    (BASE + ' "-" "agent/1.0"', None, dict(duration_ms=None)),
    (BASE + " 1234567890123456789", None, dict(duration_ms=None)),
    (BASE.replace('"GET /a HTTP/1.1"', '"GET /a"'), None, dict(protocol="", endpoint="/a")),
    (BASE.replace('"GET /a HTTP/1.1"', '"GET /a HTTP/1.1 "'), None, dict(protocol="HTTP/1.1")),
    (BASE.replace('"GET /a HTTP/1.1"', '"GET /a?x=1 HTTP/1.1"'), None, dict(endpoint="/a?x=1")),
    (BASE.replace('"GET /a HTTP/1.1"', '"GET /a b"'), None, dict(endpoint="/a", protocol="b")),
    (BASE.replace('"GET /a HTTP/1.1"', '"GET /a b HTTP/1.1"'), "format", {}),
    (BASE.replace('"GET /a HTTP/1.1"', '"-"'), "format", {}),
    (BASE.replace('"GET /a HTTP/1.1"', '"get /a HTTP/1.1"'), None, dict(method="get")),
    (BASE.replace(" 200 ", " 999 "), None, dict(response_code=999)),
    (BASE.replace(" 200 ", " 20 "), "format", {}),
    (BASE.replace("Mar", "mar"), "timestamp", {}),
    (BASE.replace("05/Mar", "30/Feb"), "timestamp", {}),
    (BASE.replace("05/Mar", "5/Mar"), "timestamp", {}),
    (BASE.replace("23:30:00", "24:30:00"), "timestamp", {}),
    (BASE.replace("23:30:00", "23:30:60"), "timestamp", {}),
    (" " + BASE, "format", {}),
    ("", "format", {}),
    ("junk", "format", {}),
    # A no-break space inside the host token is Unicode whitespace.
    (BASE.replace("192.0.2.1", "192.0.2 1"), "format", {}),
    # Non-ASCII letters in the endpoint are kept as written.
    (BASE.replace("/a", "/wiki/Straße"), None, dict(endpoint="/wiki/Straße")),
]


@pytest.mark.parametrize("line,reason,fields", CASES, ids=[repr(c[0][-40:]) for c in CASES])
def test_parse_case(spark, line, reason, fields):
    row = _parse(spark, [line])[line]
    assert row.reject_reason == reason
    assert row.is_valid == (reason is None)
    if reason is None:
        for name, value in fields.items():
            assert getattr(row, name) == value, name
    else:
        assert row.host is None and row.date_time is None and row.content_size is None


def test_json_quoted_line_is_valid_after_decoding(spark):
    quoted = spark.createDataFrame([(BASE,)], "value string").select(json_string_bytes(F.col("value")).alias("value"))
    text = quoted.select(F.col("value").cast("string").alias("value"))
    assert parsing.parse_logs(text).first().reject_reason == "format"
    messages = quoted.select(
        F.lit("t").alias("topic"), F.lit(0).alias("partition"), F.lit(1).cast("bigint").alias("offset"), "value"
    )
    decoded = parsing.decode_messages(messages)
    assert parsing.parse_logs(decoded, "line").first().is_valid


def test_decode_messages(spark):
    rows = [
        (b'"a \\"b\\" c\\n"', 'a "b" c'),  # JSON string with a line break inside the quotes
        (b'"plain"', "plain"),
        (b"raw line\r\n", "raw line"),  # a raw line keeps everything but one line break
        (b"raw line\n\n", "raw line\n"),
        (b"123", "123"),  # JSON, but not a string: kept as text
        (b'"unterminated', '"unterminated'),
        (b"\xff\xfebroken", None),  # not UTF-8
        (None, None),  # tombstone
        ("café".encode(), "café"),
    ]
    df = spark.createDataFrame(
        [("t", 0, i, v) for i, (v, _) in enumerate(rows)], "topic string, partition int, offset bigint, value binary"
    )
    got = {r.offset: r.line for r in parsing.decode_messages(df).collect()}
    assert [got[i] for i in range(len(rows))] == [want for _, want in rows]


def test_extract_fields_are_found_independently(spark):
    lines = [
        BASE + " 87",
        '10.0.0.1 - - [05/Mar/2024:23:30:00 +0100] "PATCH /docs/user guide.pdf HTTP/1.1" 404 -',
        "c0-157.dyn.example.com - - [09/Mar/2024:1",
        " lead - - x",
    ]
    df = spark.createDataFrame([(v,) for v in lines], "value string")
    rows = parsing.extract_fields(df).collect()
    assert rows[0].host == "192.0.2.1" and rows[0].endpoint == "/a" and rows[0].response_code == 200
    assert rows[0].content_size == 87  # the trailing digits are the duration here
    assert rows[0].date == "05/Mar/2024" and rows[0].time == "23"
    assert rows[1].endpoint == "/docs/user guide.pdf" and rows[1].content_size is None
    assert rows[1].date_time == "05/Mar/2024:23:30:00 +0100"
    assert rows[2].date_time == "" and rows[2].date == "" and rows[2].time == "" and rows[2].response_code is None
    assert rows[3].host == ""


def test_nothing_is_dropped_and_repeats_are_kept(spark):
    lines = [BASE, BASE, "", "junk", None]
    df = spark.createDataFrame([(v,) for v in lines], "value string")
    parsed = parsing.parse_logs(df)
    assert parsed.count() == 5
    counts = parsing.parse_counts(parsed).first()
    assert (counts.total_lines, counts.parsed_lines, counts.rejected_lines) == (5, 2, 3)
    assert parsing.valid_logs(parsed).count() == 2
    assert parsing.rejected_logs(parsed).count() == 3


def test_parse_cases_hold_without_ansi_mode(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.ansi.enabled", "false")
    lines = [line for line, _, _ in CASES]
    rows = {r.raw: r for r in parsing.parse_logs(session.createDataFrame([(v,) for v in lines], "value string")).collect()}
    for line, reason, fields in CASES:
        assert rows[line].reject_reason == reason, line
        for name, value in fields.items():
            assert getattr(rows[line], name) == value, (line, name)


def test_extract_fields_split_at_ascii_whitespace_and_disregard_one_line_break(spark):
    lines = [
        BASE.replace("192.0.2.1", "192.0.2\u00a01"),  # no-break space inside the host
        BASE + " 87\r",  # one final line break
        BASE + " 87",
        BASE + " 87\n\n",  # two of them
    ]
    rows = parsing.extract_fields(spark.createDataFrame([(v,) for v in lines], "value string")).collect()
    assert rows[0].host == "192.0.2\u00a01"
    assert rows[1].content_size == 87 and rows[1].response_code == 200
    assert rows[2].content_size == 87
    assert rows[3].content_size is None


def test_decode_handles_json_escapes_like_a_json_parser(spark):
    # Made-up message bodies for the test, each a JSON string with escapes.
    bodies = [r'"café \/path\n"', r'"smile 😀"', r'"tab\tand\\backslash"', r'"quote \" inside\r\n"']
    df = spark.createDataFrame([("t", 0, i, b.encode()) for i, b in enumerate(bodies)],
                               "topic string, partition int, offset bigint, value binary")
    got = {r.offset: r.line for r in parsing.decode_messages(df).collect()}
    for i, body in enumerate(bodies):
        want = json.loads(body)
        want = want[:-2] if want.endswith("\r\n") else want[:-1] if want.endswith("\n") else want
        assert got[i] == want


def test_raw_envelope_keeps_quoted_text(spark):
    df = spark.createDataFrame([("t", 0, 0, b'"quoted"\n')], "topic string, partition int, offset bigint, value binary")
    assert parsing.decode_messages(df, envelope="raw").first().line == '"quoted"'
    assert parsing.decode_messages(df).first().line == "quoted"


def test_long_truncated_lines_take_no_longer_than_whole_ones(spark):
    # Made-up lines: the request of 200,000 characters has no closing quote.
    line = 'h - - [01/Mar/2024:10:00:00 +0000] "GET /' + 'x"a' * 66_000
    df = spark.createDataFrame([(line,), (line.replace('"a', "aa"),)], "value string").coalesce(1)
    parsing.parse_logs(df).collect()
    start = time.perf_counter()
    assert [r.reject_reason for r in parsing.parse_logs(df).collect()] == ["format", "format"]
    assert time.perf_counter() - start < 5
