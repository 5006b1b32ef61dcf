"""Running totals of stored runs against merging all of them, on made-up runs."""

from __future__ import annotations

import datetime as dt
import random
import tempfile
from collections import Counter

from weblens import schema
from weblens.operators import report
from weblens.plans import running_report
from weblens.plans.run_queries import ENDPOINTS, HOST_DAYS, PARSE_TOTALS, STATUS_HOURS

SCHEMAS = {
    PARSE_TOTALS: "run_key string, computed_at timestamp, total_lines bigint, parsed_lines bigint, rejected_lines bigint",
    STATUS_HOURS: schema.RUN_STATUS_HOURS, HOST_DAYS: schema.RUN_HOST_DAYS, ENDPOINTS: schema.RUN_ENDPOINTS}


def _version(key: str, at: int, seed: int) -> dict[str, list[tuple]]:
    """One version of a run, each of its tables with other random rows; some tables may lack the run."""
    rng, when = random.Random(seed), dt.datetime(2024, 3, 1) + dt.timedelta(hours=at)
    day = lambda: dt.date(2024, rng.choice([2, 3]), rng.randint(1, 4))
    size = rng.randint(0, 9)
    return {
        PARSE_TOTALS: [(key, when, 9, 7, 2)],
        STATUS_HOURS: [(key, when, day(), hour, 404 if hour % 2 else 200, rng.randint(1, 5), 2**62, size, 50 + size) for hour in range(rng.randint(0, 4))],
        HOST_DAYS: [(key, when, dt.date(2024, 3, d), f"h{rng.randint(0, 5)}{d}", rng.randint(1, 9), rng.randint(0, 1)) for d in range(1, 4)],
        ENDPOINTS: [(key, when, f"/{e}", 3, rng.randint(0, 3), rng.randint(0, 1)) for e in rng.sample("abcdef", 3)]}


def _tables(spark, versions: list[dict]) -> dict:
    return {name: spark.createDataFrame([row for v in versions for row in v[name]], kind) for name, kind in SCHEMAS.items()}


def _rows(df) -> Counter:
    return Counter((r.metric, r.item, r.long_value, r.double_value) for r in df.collect())


def _merged(tables: dict) -> Counter:
    return _rows(report.merge_runs(tables[HOST_DAYS], tables[STATUS_HOURS], tables[ENDPOINTS], "all", tables[PARSE_TOTALS]))


def test_totals_equal_a_full_merge_after_reruns_in_any_order(spark):
    store = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/totals"
    a1, a2, a3, b1, b2, c1 = (_version(key, at, seed) for seed, (key, at) in enumerate([("a", 1), ("a", 2), ("a", 3), ("b", 1), ("b", 5), ("c", 1)]))
    seen = []
    for arrived in ([a2, b1], [a1, c1], [a3, b2]):  # a1 comes after the version that replaces it
        seen += arrived
        tables = _tables(spark, seen)
        assert running_report.refresh_totals(tables, store) > 0
        assert _rows(running_report.running_report(spark, store)) == _merged(tables)
    assert running_report.refresh_totals(tables, store) == 0
    # Runs that didn't change are not read again: without their rows the totals still hold them.
    b3 = _version("b", 9, 77)
    running_report.refresh_totals(_tables(spark, [b2, b3]), store)
    assert _rows(running_report.running_report(spark, store)) == _merged(_tables(spark, [*seen, b3]))


def test_without_runs_counts_are_zero(spark):
    store = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/totals"
    running_report.refresh_totals(_tables(spark, []), store)
    rows = _rows(running_report.running_report(spark, store))
    assert len(rows) == 8 and {r[2] for r in rows} == {0, None}
