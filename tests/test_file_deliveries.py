"""Log files that are delivered again under their old name; all lines are made up for the tests."""

from __future__ import annotations

import os
import tempfile

import pytest

from weblens.plans import file_deliveries
from weblens.sources.logs import read_log_files


def _line(day: int, endpoint: str) -> str:
    return f'h - - [{day:02d}/Mar/2024:10:00:00 +0000] "GET {endpoint} HTTP/1.1" 200 5'


def _deliver(root: str, name: str, at: int, *lines: str) -> None:
    with open(f"{root}/logs/{name}", "w") as file:
        file.writelines(f"{line}\n" for line in lines)
    os.utime(f"{root}/logs/{name}", (at, at))


@pytest.fixture
def root():
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    os.mkdir(f"{folder}/logs")
    return folder


def _rows(spark, root: str) -> list[tuple]:
    rows = file_deliveries.read_file_archive(spark, f"{root}/store").collect()
    return sorted((r.file_name, r.log_date.day, r.endpoint) for r in rows)


def test_a_corrected_file_replaces_only_itself(spark, root):
    take = lambda: file_deliveries.take_deliveries(read_log_files(spark, f"{root}/logs"), f"{root}/store")
    _deliver(root, "a+b é 5%.log", 1000, _line(1, "/a"), _line(2, "/a"), _line(2, "/a"), "junk")
    _deliver(root, "other.log", 1000, _line(2, "/b"), _line(3, "/b"))
    assert take() == 2 and take() == 0
    _deliver(root, "a+b é 5%.log", 2000, _line(3, "/new"))  # the clock was wrong: no row is left on the old dates
    assert take() == 1 and take() == 0
    assert _rows(spark, root) == [("a+b é 5%.log", 3, "/new"), ("other.log", 2, "/b"), ("other.log", 3, "/b")]
    _deliver(root, "a+b é 5%.log", 1500, _line(1, "/older"))  # an old copy that turns up late
    assert take() == 0
    _deliver(root, "other.log", 3000)  # delivered empty
    assert take() == 1
    assert _rows(spark, root) == [("a+b é 5%.log", 3, "/new")]
    rejected = spark.read.parquet(f"{root}/store/rejected").collect()
    assert [(r.file_name, r.raw, r.reject_reason) for r in rejected] == [("a+b é 5%.log", "junk", "format")]


def test_a_run_that_broke_off_is_made_up_for(spark, root, monkeypatch):
    lines = lambda: read_log_files(spark, f"{root}/logs")
    _deliver(root, "a.log", 1000, _line(1, "/a"))
    _deliver(root, "b.log", 1000, _line(1, "/b"))
    file_deliveries.take_deliveries(lines(), f"{root}/store")
    _deliver(root, "a.log", 2000, _line(5, "/half"))

    def fail(*_):
        raise RuntimeError("lost")

    with monkeypatch.context() as patch:
        patch.setattr(file_deliveries, "_clear_old_dates", fail)
        with pytest.raises(RuntimeError, match="lost"):
            file_deliveries.take_deliveries(lines(), f"{root}/store")
    _deliver(root, "a.log", 3000, _line(6, "/whole"))
    assert file_deliveries.take_deliveries(lines(), f"{root}/store") == 1
    assert _rows(spark, root) == [("a.log", 6, "/whole"), ("b.log", 1, "/b")]


def test_files_taken_together_share_the_folders_of_their_dates(spark, root):
    for n in range(12):
        _deliver(root, f"{n}.log", 1000, _line(1, f"/{n}"), _line(2, f"/{n}"))
    assert file_deliveries.take_deliveries(read_log_files(spark, f"{root}/logs"), f"{root}/store") == 12
    folders = lambda: [path for path, _, files in os.walk(f"{root}/store/archive/") if any(f.endswith(".parquet") for f in files)]
    assert len(folders()) == 2
    want = sorted((f"{n}.log", day, f"/{n}") for n in range(12) for day in (1, 2))
    assert _rows(spark, root) == want
    lost = spark.read.parquet(f"{root}/store/archive/log_date=2024-03-01")  # as a run that broke off would leave it
    lost.drop("batch").write.parquet(f"{root}/store/archive/log_date=2024-03-01/batch=lost")
    assert _rows(spark, root) == want
    for n in (3, 4):
        _deliver(root, f"{n}.log", 2000, _line(2, "/corrected"))
    assert file_deliveries.take_deliveries(read_log_files(spark, f"{root}/logs"), f"{root}/store") == 2
    kept = [row for row in want if row[0] not in ("3.log", "4.log")]
    assert _rows(spark, root) == sorted([*kept, ("3.log", 2, "/corrected"), ("4.log", 2, "/corrected")])
