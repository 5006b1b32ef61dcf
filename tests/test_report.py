"""The stored report of a folder of log files, metric by metric, against hand-written values."""

from __future__ import annotations

import gzip
import os
import tempfile

from weblens.plans import batch_jobs

# Made-up lines: two days, three hosts, one host with eleven requests, and two lines that don't parse.
LINES = [f'busy - - [02/Mar/2024:10:00:{i:02d} +0000] "GET /a HTTP/1.1" 200 10' for i in range(11)] + [
    'h1 - - [02/Mar/2024:11:00:00 +0000] "GET /gone HTTP/1.1" 404 -',
    'h1 - - [03/Mar/2024:11:30:00 +0000] "GET /gone HTTP/1.1" 404 5',
    'h2 - - [03/Mar/2024:12:00:00 +0000] "GET /lost HTTP/1.1" 404 5',
    'h2 - - [03/Mar/2024:12:00:01 +0000] "GET /a HTTP/1.1" 500 60',
    "junk", "",
]


def _report(spark, plain: list[str], packed: list[str]) -> dict:
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    os.mkdir(f"{root}/logs")
    with open(f"{root}/logs/a.log", "w") as file:
        file.writelines(f"{line}\n" for line in plain)
    with gzip.open(f"{root}/logs/b.log.gz", "wt") as file:
        file.writelines(f"{line}\n" for line in packed)
    lines = batch_jobs.read_daily_log_files(spark, f"{root}/logs")
    rows = batch_jobs.run_daily_report(spark, lines, "daily/x", f"{root}/store").collect()
    found = {}
    for r in rows:
        assert r.long_value is None or r.double_value is None
        found.setdefault(r.metric, {})[r.item] = r.double_value if r.long_value is None else r.long_value
    return found


def test_all_nineteen_metrics(spark):
    assert _report(spark, LINES[:5], LINES[5:]) == {
        "num_requests": {None: 17},
        "num_successful_requests": {None: 15},
        "num_failed_requests": {None: 2},
        "content_sizes_avg": {None: 12.0},
        "content_size_min": {None: 0},
        "content_size_max": {None: 60},
        "unique_host_count": {None: 3},
        "bad_records": {None: 3},
        "http_codes": {"200": 11, "404": 3, "500": 1},
        "host_more_than_10": {"busy": 11},
        "endpoints": {"/a": 12, "/gone": 2, "/lost": 1},
        "top_ten_rrr_URLs": {"/gone": 2, "/a": 1, "/lost": 1},
        "daily_hosts_list": {"2": 2, "3": 2},
        "avg_daily_req_per_host_list": {"2": 6.0, "3": 1.5},
        "bad_endpoints_top_20": {"/gone": 2, "/lost": 1},
        "err_hosts_top_25": {"h1": 2, "h2": 1},
        "err_by_date": {"2": 1, "3": 2},
        "err_hour_list": {"11": 2, "12": 1},
        "bad_unique_endpoints_pick_40": {"/gone": None, "/lost": None},
    }


def test_files_without_a_valid_line(spark):
    scalars = {"num_requests": 1, "num_successful_requests": 0, "num_failed_requests": 1, "content_sizes_avg": None,
               "content_size_min": None, "content_size_max": None, "unique_host_count": 0, "bad_records": 0}
    assert _report(spark, ["junk"], []) == {name: {None: value} for name, value in scalars.items()}
    assert _report(spark, [], []) == {name: {None: value and 0} for name, value in scalars.items()}
