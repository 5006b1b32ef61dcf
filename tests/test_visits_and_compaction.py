"""Visits, percentiles and archive compaction on small made-up requests with known answers."""

from __future__ import annotations

import datetime as dt
import tempfile

from weblens import schema
from weblens.operators import traffic, visits
from weblens.sources import archive

START = dt.datetime(2024, 3, 1, 23, 40, tzinfo=dt.timezone.utc)


def _requests(spark, rows):
    """Archive rows from (host, seconds after START or None, endpoint, status, duration)."""
    out = []
    for host, after, endpoint, status, duration in rows:
        at = None if after is None else START + dt.timedelta(seconds=after)
        clock = (at or START).replace(tzinfo=None)
        out.append((host, "-", "-", clock, "GET", endpoint, "", status, 0, at, duration, clock.date()))
    return spark.createDataFrame(out, schema.ARCHIVE)


def test_a_visit_ends_after_more_than_thirty_minutes_without_a_request(spark):
    rows = [
        ("a", 0, "/z", 200, None), ("a", 0, "/b", 404, None), ("a", 1800, "/c", 200, None),  # exactly 30 minutes, past midnight
        ("a", 3600, "/c", 500, None), ("a", 5400.000001, "/d", 200, None),  # a microsecond too late
        ("a", None, "/never", 200, None), ("b", 100, "/z", 200, None), ("b", 100, "/z", 200, None),
    ]
    got = {(r.host, (r.visit_start - START.replace(tzinfo=None)).total_seconds()): tuple(r)[2:] for r in visits.host_visits(_requests(spark, rows)).collect()}
    clock = START.replace(tzinfo=None)
    late = dt.timedelta(seconds=5400, microseconds=1)
    assert got == {
        ("a", 0): (clock + dt.timedelta(hours=1), 4, 3, 2, "/b", "/c"),
        ("a", late.total_seconds()): (clock + late, 1, 1, 0, "/d", "/d"),
        ("b", 100): (clock + dt.timedelta(seconds=100), 2, 1, 0, "/z", "/z"),
    }
    assert visits.host_visits(_requests(spark, [])).count() == 0


def test_latency_percentiles_are_times_that_occur(spark):
    rows = [("a", 0, "/x", 200, n) for n in range(1, 21)] + [("a", 0, "/one", 404, 7), ("a", 0, "/untimed", 200, None)]
    got = {r.endpoint: tuple(r)[1:] for r in traffic.endpoint_latency(_requests(spark, rows)).collect()}
    assert got == {"/x": (20, 10, 19, 20, 20), "/one": (1, 7, 7, 7, 7)}


def test_compaction_leaves_fewer_files_and_the_same_rows(spark):
    path = f"{tempfile.mkdtemp(prefix='run-', dir='/tmp')}/archive"
    rows = _requests(spark, [("a", 600 * n, "/" * (n % 3), 200, None) for n in range(40)] * 2)
    archive.append_archive(rows.repartition(6), path)
    archive.write_archive_batch(rows.limit(3), path, "stream-0")
    before = archive.read_archive(spark, path).collect()
    assert min(r.files for r in archive.archive_files(spark, path).collect()) > 1
    assert len(archive.compact_archive(spark, path)) == 2
    assert [r.files for r in archive.archive_files(spark, path).collect()] == [1, 1]
    assert sorted(map(str, archive.read_archive(spark, path).collect())) == sorted(map(str, before))
    assert archive.compact_archive(spark, path) == []
