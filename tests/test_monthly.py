"""The stored log keeps every row as often as it came, whatever compaction does and wherever it stops."""

import os

import pytest

from habitlens.sources.tables import Tables
from habitlens.streaming import jobs, monthly
from habitlens.streaming.monthly import MonthlyLog
from tests.conftest import data_dir

AS_OF = "2026-05-20 12:00:00"


@pytest.fixture(scope="module")
def logs(spark):
    return Tables(spark, data_dir("odd")).activity_logs.cache()


def same(a, b):
    return a.count() == b.count() and a.exceptAll(b).count() == 0


def filled(spark, logs, root, batches=6):
    log = MonthlyLog(spark, root)
    for n, part in enumerate(logs.randomSplit([1.0] * batches, seed=4)):
        log.append(part, n)
    return log


def test_closed_months_get_one_file_and_keep_every_row(spark, logs, tmp_path):
    log = filled(spark, logs, str(tmp_path / "log"))
    reader = log.read()
    assert min(r.files for r in log.files().collect()) >= 6
    log.compact(AS_OF)
    files = {str(r.month)[:7]: r.files for r in log.files().collect()}
    assert {n for m, n in files.items() if m < "2026-05"} == {1} and files["2026-05"] >= 6
    assert same(log.read(), logs) and same(reader, logs)
    late = logs.where("created_at < '2025-12-01'").limit(50)
    log.append(late, 6)
    assert same(log.read(), logs.unionAll(late))
    for _ in range(2):
        log.compact("2026-07-01 00:00:00")
        assert same(log.read(), logs.unionAll(late)) and {r.files for r in log.files().collect()} == {1}
    # All batches are merged by now, and the second compaction removed them.
    assert not [n for n in os.listdir(tmp_path / "log") if n.startswith("batch-")]
    log.append(late, 6)
    assert same(log.read(), logs.unionAll(late))


def test_large_months_get_files_of_even_size(spark, logs, tmp_path, monkeypatch):
    log = filled(spark, logs, str(tmp_path / "log"), 2)
    before = {r.month: r.bytes for r in log.files().collect()}
    monkeypatch.setattr(monthly, "FILE_BYTES", max(before.values()) // 9)
    log.compact("2026-07-01 00:00:00")
    assert all(r.files >= before[r.month] / monthly.FILE_BYTES for r in log.files().collect()) and same(log.read(), logs)


def test_a_compaction_that_stops_halfway_is_ignored(spark, logs, tmp_path):
    root = str(tmp_path / "log")
    filled(spark, logs, root, 3)
    os.makedirs(f"{root}/merged-000000002-halfway/month=2025-10")
    os.makedirs(f"{root}/batch-000000003-halfway/month=2025-10")
    again = MonthlyLog(spark, root)
    assert same(again.read(), logs)
    again.compact(AS_OF)
    assert same(again.read(), logs)
    assert len([n for n in os.listdir(root) if n.startswith("batch-")]) == 4  # another run's folders stay


def test_a_stream_fills_the_log(spark, logs, tmp_path):
    logs.repartition(3).write.parquet(str(tmp_path / "in" / "activity_logs.parquet"))
    log = MonthlyLog(spark, str(tmp_path / "log"))
    jobs.append_stream(jobs.stream_table(spark, str(tmp_path / "in"), "activity_logs", 1), log, str(tmp_path / "ck")).awaitTermination()
    assert same(log.read(), logs) and len(log._batches()) == 3


def test_an_empty_log(spark, logs, tmp_path):
    log = MonthlyLog(spark, str(tmp_path / "log"))
    log.compact(AS_OF)
    assert log.read().count() == log.files().count() == 0
    log.append(logs.limit(0), 0)
    log.compact(AS_OF)
    assert log.read().columns == logs.columns and log.read().count() == 0
