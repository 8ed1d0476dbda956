"""Hand-computed cases of the lifecycle reports and the calendars of many series."""

import datetime as dt

from habitlens.operators import lifecycle, reports, streaks
from habitlens.plans import feeds, product
from habitlens.session import tasks_for
from habitlens.sources.tables import Tables
from tests.conftest import data_dir
from tests.helpers import spark_rows

MONDAY = dt.date(2026, 5, 4)


def day(n):
    return MONDAY + dt.timedelta(days=n)


def test_weeks_explain_each_change(spark):
    visits = [(1, 0), (1, 6), (1, 7), (2, 0), (2, 21), (3, 7), (3, 40)]
    logs = spark.createDataFrame([(u, day(n)) for u, n in visits], "user_id long, activity_date date")
    got = {r.week: tuple(r)[1:] for r in lifecycle.growth_accounting(logs, "2026-06-01 09:00:00").collect()}
    # active, new, retained, returned, churned
    assert got == {day(0): (2, 2, 0, 0, 0), day(7): (2, 1, 1, 0, 1), day(14): (0, 0, 0, 0, 2), day(21): (1, 0, 0, 1, 0)}
    assert lifecycle.growth_accounting(logs.limit(0), "2026-06-01").count() == 0


def test_percentiles_are_lags_that_occur(spark):
    at = lambda n: dt.datetime(2026, 5, 4, 12, tzinfo=dt.timezone.utc) + dt.timedelta(days=n)
    users = spark.createDataFrame([(i, at(0)) for i in range(12)], "id long, created_at timestamp")
    paid = [(i, "active", at(i)) for i in range(10)] + [(3, "active", at(50)), (10, "free", at(1)), (11, "active", None), (99, "active", at(1))]
    periods = spark.createDataFrame(paid, "user_id long, status string, started_at timestamp")
    assert spark_rows(lifecycle.conversion_lag(users, periods)) == [(dt.date(2026, 5, 1), 12, 10, 4, 8)]


def test_series_keep_their_own_scale_and_empty_days(spark):
    daily = spark.createDataFrame([("a", day(0), 2), ("a", day(400), 8), ("b", day(1), 1), ("c", None, 0)], "series string, day date, n int")
    got = {(r.series, r.day): (r.week, r.weekday, r.n, r.intensity) for r in reports.series_calendars(daily, day(-2), day(1)).collect()}
    assert len(got) == 12
    assert got["a", day(0)] == (1, 1, 2, 0.25) and got["b", day(1)] == (1, 2, 1, 1.0) and got["c", day(-2)] == (0, 6, 0, 0.0)


def test_a_series_is_the_same_alone_and_with_others(spark):
    location = data_dir("sf0.01")
    got = feeds.series_calendars(spark, location)
    alone = feeds.reach_calendar(spark, location)
    assert spark_rows(got.where("series = 'reachout'").select(*alone.columns)) == spark_rows(alone)
    assert got.groupBy("series").count().select("count").distinct().count() == 1


def test_clean_and_set_aside_rows_hold_every_check_in_once(spark, tmp_path):
    location, out = data_dir("odd"), str(tmp_path / "log")
    clean = product.clean_activity_log(spark, location, out)
    logs = Tables(spark, location).activity_logs
    stored = spark.read.parquet(out)
    assert stored.count() == stored.select("log_id").distinct().count() == logs.select("log_id").distinct().count()
    assert clean.columns == logs.columns and clean.count() == stored.where("known = 'true'").count()


def test_check_ins_are_dealt_to_tasks_by_their_number(spark, monkeypatch):
    assert tasks_for(spark.range(95), size=10) == 10 and tasks_for(spark.range(0)) == 8
    for module in (lifecycle, streaks):
        monkeypatch.setattr(module, "tasks_for", lambda rows: tasks_for(rows, 40))
    logs = spark.range(1000).selectExpr("id % 500 AS log_id", "id % 70 AS user_id", "date_add(DATE '2026-01-01', int(id % 9)) AS activity_date")
    users = spark.range(50).select("id")
    clean = lifecycle.split_known_users(logs, users, users)
    assert clean.rdd.getNumPartitions() == 25 and clean.count() == 500
    runs = streaks.dealt_day_runs(logs)
    assert runs.rdd.getNumPartitions() == 25 and runs.count() == 630
