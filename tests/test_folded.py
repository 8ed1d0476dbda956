"""Stored tables that grow batch by batch: any split, any order, crashes and restarts."""

import datetime as dt
import os
import random

import pytest
from pyspark.sql import functions as F

from habitlens.operators import retention_curves, streaks
from habitlens.plans import streams
from habitlens.sources.tables import Tables
from habitlens.streaming import jobs
from habitlens.streaming.folded import FoldedTable
from tests.conftest import data_dir
from tests.helpers import spark_rows

DAY = dt.date(2026, 5, 1)


def totals(spark, root, fan_in=4):
    return FoldedTable(spark, root, "k int, n long", lambda df: df.groupBy("k").agg(F.sum("n").alias("n")), fan_in)


def test_many_additions_leave_few_parts(spark, tmp_path):
    root = str(tmp_path / "t")
    table = totals(spark, root)
    for v in range(70):
        table.add(spark.createDataFrame([(v % 3, 1)], "k int, n long").coalesce(1), v)
        assert len(table.parts()) <= 4 * 3
    assert sorted(map(tuple, table.read().collect())) == [(0, 24), (1, 23), (2, 23)]
    # Replaced parts go, but for the last ones, which a reader may still hold.
    assert len(os.listdir(root)) < 70 / 2


def test_a_crash_while_merging_loses_and_repeats_nothing(spark, tmp_path, monkeypatch):
    root = str(tmp_path / "t")
    row = spark.createDataFrame([(1, 1)], "k int, n long")
    table = totals(spark, root)
    for v in range(3):
        table.add(row, v)
    write, calls = FoldedTable._write, []

    def fail_second(self, rows, first, last):
        calls.append(first)
        if len(calls) == 2:
            os.makedirs(f"{root}/part-{first:09d}-{last:09d}-halfway")  # what an unfinished write leaves
            raise OSError("lost")
        write(self, rows, first, last)

    monkeypatch.setattr(FoldedTable, "_write", fail_second)
    with pytest.raises(OSError):
        table.add(row, 3)
    monkeypatch.undo()
    after = totals(spark, root)  # a new run, as after a restart
    assert [tuple(r) for r in after.read().collect()] == [(1, 4)]
    after.add(row, 3)
    assert [tuple(r) for r in after.read().collect()] == [(1, 4)] and len(after.parts()) == 1


def test_late_days_join_runs_in_any_order(spark, tmp_path):
    draw = random.Random(5)
    visits = [(u, DAY + dt.timedelta(days=draw.randrange(25))) for u in range(12) for _ in range(14)] + [(1, None)]
    want = {}
    for u in {u for u, d in visits if d and d <= DAY + dt.timedelta(days=20)}:
        days = sorted({(d - DAY).days for v, d in visits if v == u and d} - set(range(21, 30)))
        runs = [[days[0]]]
        for d in days[1:]:
            runs[-1].append(d) if d == runs[-1][-1] + 1 else runs.append([d])
        want[u] = (max([len(r) for r in runs if r[-1] >= 19], default=0), max(map(len, runs)), DAY + dt.timedelta(days=days[-1]))
    for attempt in range(2):
        draw.shuffle(visits)
        table = FoldedTable(spark, str(tmp_path / str(attempt)), streaks.RUNS_SCHEMA, streaks.merge_runs, 2)
        for v in range(5):
            table.add(streaks.day_runs(spark.createDataFrame(visits[v::5], "user_id long, activity_date date")), v)
        found = streaks.current_streaks(table.read(), DAY + dt.timedelta(days=20)).collect()
        assert {r.user_id: tuple(r)[1:] for r in found} == want


def land(frame, location, parts):
    """One more file each for a table that a stream reads."""
    for part in frame.randomSplit([1.0] * parts, seed=2):
        part.coalesce(1).write.mode("append").parquet(f"{location}/activity_logs.parquet")


def test_streaks_and_curves_resume_after_a_restart(spark, tmp_path):
    source = data_dir("odd")
    t = Tables(spark, source)
    first, second = t.activity_logs.randomSplit([0.6, 0.4], seed=1)
    location = str(tmp_path / "in")
    t.users.write.parquet(f"{location}/users.parquet")
    jobs_of = {"streaks": streams.stream_streaks, "curves": streams.approx_retention_curves}
    for rows in (first, second):
        land(rows, location, 3)
        got = {name: job(spark, location, out=str(tmp_path / name), checkpoint=str(tmp_path / f"{name}-ck"), max_files_per_trigger=1) for name, job in jobs_of.items()}
    for name, job in jobs_of.items():
        assert spark_rows(got[name]) == spark_rows(job(spark, source))


def test_estimated_curves_stay_near_exact_counts(spark):
    t = Tables(spark, data_dir("sf0.1"))
    days = t.activity_logs.where("status IN ('on_time', 'late')").select("user_id", "activity_date").distinct()
    exact = (days.join(t.users, F.col("user_id") == F.col("id")).select(F.trunc("created_at", "week").alias("w"), F.expr("datediff(activity_date, to_date(created_at))").alias("d"))
             .groupBy("w", "d").agg(F.count("*").alias("exact")))
    curves = retention_curves.retention_curves(retention_curves.summarise(t.activity_logs, t.users), t.users, "2026-06-09 12:00:00")
    both = curves.join(exact, (F.col("w") == F.col("cohort_week")) & (F.col("d") == F.col("n")), "left")
    worst, cells = both.agg(F.max(F.abs(F.col("retained") - F.coalesce("exact", F.lit(0))) / F.col("size")), F.count("*")).first()
    assert cells > 4000 and worst <= 0.02


def test_a_backlog_is_taken_in_bounded_batches(spark, tmp_path):
    location = str(tmp_path / "in")
    land(Tables(spark, data_dir("odd")).activity_logs, location, 4)
    seen = []
    for name, limit in (("small", {"max_bytes_per_trigger": 1}), ("default", {})):
        stream = jobs.stream_table(spark, location, "activity_logs", **limit)
        query = jobs.ingest_logs(stream, str(tmp_path / name), str(tmp_path / f"{name}-ck"))
        query.awaitTermination()
        seen.append((len(os.listdir(tmp_path / f"{name}-ck" / "commits")), spark_rows(jobs.read_ingested(spark, str(tmp_path / name)).select("log_id"))))
    assert seen[0][0] > seen[1][0] and seen[0][1] == seen[1][1]


def test_old_versions_of_a_daily_table_are_removed(spark, tmp_path):
    location, out = str(tmp_path / "in"), str(tmp_path / "out")
    logs = Tables(spark, data_dir("sf0.001")).activity_logs.limit(300)
    land(logs, location, 9)
    jobs.upsert_daily_stream(jobs.stream_table(spark, location, "activity_logs", 1), out, str(tmp_path / "ck")).awaitTermination()
    assert len(jobs.committed_versions(spark, f"{out}/daily")) == jobs.KEPT_VERSIONS + 1
    assert jobs.read_daily(spark, out).agg(F.sum("checkins")).first()[0] == 300
