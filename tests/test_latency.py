"""Percentiles from merged sketches against exact ranks."""

from __future__ import annotations

import random
from bisect import bisect_left, bisect_right

from tests.support import data_dir
from weblens.operators import latency
from weblens.plans import archive_queries


def _assert_close(found, times: list[int]) -> None:
    """Each percentile's rank lies within 1 % of the one wanted."""
    times = sorted(times)
    assert found.timed_requests == len(times)
    for name, part in latency.PERCENTS.items():
        low, high = bisect_left(times, found[name]) / len(times), bisect_right(times, found[name]) / len(times)
        assert low - 0.01 <= part <= high + 0.01, (name, low, high)


def test_many_runs_of_unlike_times(spark):
    rng = random.Random(3)
    rows = [(run, 500 if rng.random() < 0.2 else 200, int(rng.lognormvariate(run, 1)) if rng.random() < 0.9 else None) for run in range(8) for _ in range(5000)]
    sketches = latency.duration_sketches(spark.createDataFrame(rows, "run int, response_code int, duration_ms bigint"), "run")
    found = {r.failed: r for r in latency.merged_durations(sketches, "failed").collect()}
    for failed in (False, True):
        _assert_close(found[failed], [ms for _, status, ms in rows if ms is not None and (status >= 400) == failed])
    some = latency.merged_durations(sketches.where("run IN (2, 3)")).first()
    _assert_close(some, [ms for run, _, ms in rows if ms is not None and run in (2, 3)])


def test_archive(spark):
    logs = archive_queries.archived_requests(spark, data_dir("odd")).where("duration_ms IS NOT NULL").select("response_code", "duration_ms").collect()
    found = archive_queries.stored_duration_percentiles(spark, data_dir("odd")).collect()
    assert len(found) == 2
    for r in found:
        _assert_close(r, [x.duration_ms for x in logs if (x.response_code >= 400) == r.failed])
