"""Visits, resent messages and error rates on a topic that goes on, and the audience and rates of hosts; all lines are made up."""

from __future__ import annotations

import datetime as dt
import random
import tempfile
from collections import Counter, defaultdict

import pytest

from tests.support import data_dir
from tests.test_streaming import DRAIN, Topic
from weblens import schema
from weblens.operators import audience, offsets, rates, traffic, visits
from weblens.plans import archive_queries
from weblens.sources.archive import read_archive
from weblens.streaming import live

DAY = dt.datetime(2024, 1, 1)


def _line(minute: int, host: str = "h", status: int = 200) -> str:
    return f'{host} - - [{DAY + dt.timedelta(minutes=minute):%d/%b/%Y:%H:%M:%S} +0000] "GET /a HTTP/1.1" {status} 10'


@pytest.fixture
def root():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_a_late_request_joins_visits(spark, root):
    topic = Topic(spark, root)

    def visits_after(*lines: str) -> list[tuple]:
        topic.send(list(lines))
        for _ in range(2):  # the second start finds nothing new
            live.host_visits_stream(topic.stream(), f"{root}/slots", f"{root}/cp", trigger=DRAIN).awaitTermination()
        minute = lambda t: (t - DAY).total_seconds() / 60
        rows = live.current_host_visits(spark, f"{root}/slots").collect()
        return sorted((r.host, minute(r.visit_start), minute(r.visit_end), r.requests, r.errors) for r in rows)

    assert visits_after(_line(0), _line(50), _line(3, "other"), "junk") == [("h", 0, 0, 1, 0), ("h", 50, 50, 1, 0), ("other", 3, 3, 1, 0)]
    assert visits_after(_line(5000, "far")) == [("far", 5000, 5000, 1, 0), ("h", 0, 0, 1, 0), ("h", 50, 50, 1, 0), ("other", 3, 3, 1, 0)]
    assert visits_after(_line(25, status=500), _line(80))[1] == ("h", 0, 80, 4, 1)


@pytest.mark.parametrize("remember", [None, "7 days"])
def test_a_resent_message_is_archived_once(spark, root, remember):
    topic = Topic(spark, root)
    for lines in ([_line(1), _line(2), _line(1), "junk"], [_line(2), _line(3)], [_line(1)]):
        topic.send(lines)
        live.archive_once_stream(
            topic.stream(), f"{root}/archive", f"{root}/cp", f"{root}/rejects", remember=remember, trigger=DRAIN).awaitTermination()
    assert sorted(r.event_time.minute for r in read_archive(spark, f"{root}/archive").collect()) == [1, 2, 3]
    assert [r.raw for r in spark.read.parquet(f"{root}/rejects").collect()] == ["junk"]


def test_a_peak_of_errors_stands_out(spark, root):
    before = spark.createDataFrame([(DAY + dt.timedelta(hours=i % 48), 500 if i % 10 == 0 else 200) for i in range(960)], "date_time timestamp_ntz, response_code int")
    usual = traffic.error_rates_by_hour(before)
    topic = Topic(spark, root)
    for minutes in ([0, 10, 60], [20, 70]):
        topic.send([_line(m, status=503 if m >= 60 else 200) for m in minutes])
        live.error_rates_stream(topic.stream(), usual, f"{root}/rates", f"{root}/cp", trigger=DRAIN).awaitTermination()
    found = {r.hour: (r.requests, r.errors, r.error_rate > 3 * (r.usual_rate or 0.05)) for r in spark.read.parquet(f"{root}/rates").collect()}
    assert found == {0: (3, 0, False), 1: (2, 2, True)}


def test_busy_endpoints_among_very_many(spark, root):
    rng = random.Random(9)
    topic, counts, share = Topic(spark, root), defaultdict(Counter), 0.05
    for _ in range(3):
        sent = [(rng.choice(["/a", "/b", "/c", *[f"/{rng.random()}"] * 7]), rng.choice([200, 200, 304, 404])) for _ in range(1500)]
        topic.send([_line(0, status=status).replace("/a HTTP", f"{endpoint} HTTP") for endpoint, status in sent])
        for endpoint, status in sent:
            for kind in ("all", *["not_ok"] * (status != 200), *["not_found"] * (status == 404)):
                counts[kind][endpoint] += 1
        live.busiest_endpoints_stream(topic.stream(), f"{root}/busiest", f"{root}/cp", share, trigger=DRAIN).awaitTermination()
    found = {(r.kind, r.endpoint): (r.requests, r.total) for r in spark.read.parquet(f"{root}/busiest").collect()}
    for kind, own in counts.items():
        total = own.total()
        assert {e for e, n in own.items() if n >= share * total} <= {e for k, e in found if k == kind}
        for (k, endpoint), (requests, all_of_kind) in found.items():
            assert k != kind or (all_of_kind == total and own[endpoint] <= requests <= own[endpoint] + share / 2 * total)
    assert len(found) == 9


def test_distinct_hosts_of_any_dates(spark):
    logs = archive_queries.archived_requests(spark, data_dir("odd"))
    hosts = defaultdict(set)
    for r in logs.select("log_date", "host").distinct().collect():
        hosts[r.log_date].add(r.host)
    within = lambda first, last: len(set().union(*(h for d, h in hosts.items() if first <= d <= last)))
    found = archive_queries.trailing_unique_hosts(spark, data_dir("odd")).collect()
    assert {r.log_date for r in found} == set(hosts)
    for r in found:
        for days, estimate in ((7, r.hosts_7_days), (30, r.hosts_30_days)):
            exact = within(r.log_date - dt.timedelta(days=days - 1), r.log_date)
            assert estimate >= 1 and abs(estimate - exact) <= 0.05 * exact
    sketches, first, last = audience.host_sketches(logs), min(hosts), sorted(hosts)[len(hosts) // 2]
    estimate = audience.hosts_between(sketches, str(first), str(last)).first().hosts
    assert abs(estimate - within(first, last)) <= 0.05 * within(first, last)
    assert audience.hosts_between(sketches, "1999-01-01", "1999-12-31").first().hosts == 0


def _requests(spark, count: int):
    rng = random.Random(count)
    rows = [(rng.choice("aab"), DAY + dt.timedelta(seconds=rng.choice([rng.randint(0, 9000), 3590 + rng.randint(0, 20)])), rng.choice("xyz")) for _ in range(count)]
    return rows, spark.createDataFrame([*rows, ("c", None, "x")], "host string, event_time timestamp, endpoint string")


def test_peaks_across_hours(spark):
    rows, logs = _requests(spark, 400)
    found = {r.host: (r.requests, r.peak_requests, r.peak_start) for r in rates.peak_host_rates(logs).collect()}
    for host in "ab":
        times = sorted(t for h, t, _ in rows if h == host)
        peak, start = max(((sum(t <= o < t + dt.timedelta(seconds=60) for o in times), t) for t in times), key=lambda p: (p[0], -p[1].timestamp()))
        assert found.pop(host) == (len(times), peak, start)
    assert not found


def test_transitions_across_slots(spark):
    rows, logs = _requests(spark, 60)
    expected, hosts = Counter(), defaultdict(set)
    for host in "ab":
        own = sorted({(t, e) for h, t, e in rows if h == host})
        for (t, a), (u, b) in zip(own, own[1:]):
            if u - t <= dt.timedelta(minutes=10):
                expected[a, b] += 1
                hosts[a, b].add(host)
    found = {(r.from_endpoint, r.to_endpoint): (r.transitions, r.hosts) for r in visits.page_transitions(logs, pause_minutes=10).collect()}
    assert found == {pair: (n, len(hosts[pair])) for pair, n in expected.items()}


def test_transitions_of_odd_rows(spark):
    rows = [("a", 0, "/x", 1), ("a", 0, "/x", 1), ("a", 0, "/x", 2), ("a", 1, None, 1), ("a", 2, "/y", 1), ("b", 59, "/y", 1), ("b", 61, "/x", 1), ("b", None, "/x", 1)]
    rows += [(None, 50, "/x", 1), (None, 55, "/y", 1), (None, 65, "/x", 1)]  # without a host, a new hour begins a new visit
    rows = [(host, None if minute is None else DAY + dt.timedelta(minutes=minute), *rest) for host, minute, *rest in rows]
    logs = spark.createDataFrame(rows, "host string, event_time timestamp, endpoint string, content_size int")
    found = {tuple(r) for r in visits.page_transitions(logs).collect()}
    assert found == {("/x", "/x", 1, 1), ("/x", None, 1, 1), (None, "/y", 1, 1), ("/x", "/y", 1, 1), ("/y", "/x", 1, 1)}
    assert not visits.page_transitions(logs.limit(0)).collect()


def test_missing_offsets_across_blocks(spark):
    present = [0, 1, 2, 3, 4, 5, 9, 10, 11, 30, 30]
    rows = [(None, None, "t", 0, o, DAY, 0) for o in present] + [(None, b"x", "t", 1, 7, DAY, 0)]
    found = offsets.offset_ranges(spark.createDataFrame(rows, schema.MESSAGE), block=3).collect()
    assert sorted(tuple(r)[1:] for r in found if r.partition == 0) == [(0, 0, 5, 6, None), (0, 9, 11, 3, 3), (0, 30, 30, 1, 18)]
    assert [tuple(r) for r in found if r.partition == 1] == [("t", 1, 7, 7, 1, None)]
