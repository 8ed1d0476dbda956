"""Hand-computed cases that pin the metric definitions.

The users, identities and check-ins below are made up for these tests. All dates
are in 2026 and ``as_of`` is 2026-06-09 12:00 UTC; sign-ups happen at 09:00 and
check-ins are written at 10:00 on their activity date unless noted.
"""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from habitlens.functions.expressions import pct, ratio
from habitlens.operators import feeds as FD
from habitlens.operators import product as P
from habitlens.sources import tables as T
from habitlens.sources.feeds import read_sheet_rows

AS_OF = "2026-06-09 12:00:00"


def ts(month, day, hour=10, minute=0):
    return dt.datetime(2026, month, day, hour, minute, tzinfo=dt.timezone.utc)


def d(month, day):
    return dt.date(2026, month, day)


@pytest.fixture(scope="module")
def case(spark):
    users = spark.createDataFrame([
        (1, ts(5, 4, 9), "en"), (2, ts(5, 5, 9), "en"), (3, ts(5, 6, 9), "en"),
        (4, ts(5, 31, 9), "en"), (5, ts(6, 8, 9), "en")], T.USERS)
    auth = spark.createDataFrame([
        (1, '{"provider": "google"}', ts(5, 4, 9), None),
        (2, '{"provider":"apple"}', ts(5, 5, 9), None),
        (3, None, ts(5, 6, 9), None),
        (4, '{"x": 1, "provider": "email"}', ts(5, 31, 9), None)], T.AUTH_USERS)
    rows = [(1, d(5, 6), "on_time"), (1, d(5, 13), "late"), (1, d(6, 4), "on_time"),
            (2, d(5, 6), "missed"), (2, d(5, 15), "on_time"),
            (4, d(6, 7), "late"), (4, d(6, 8), "on_time"), (9, d(6, 8), "on_time")]
    logs = [(i, u, a, "fajr", s, ts(a.month, a.day)) for i, (u, a, s) in enumerate(rows)]
    logs.append((100, 5, d(6, 11), "fajr", "on_time", ts(6, 9, 8)))
    logs = spark.createDataFrame(logs, T.ACTIVITY_LOGS)
    subs = spark.createDataFrame([(1, 1, "free", None, ts(5, 4)), (2, 2, "active", "p", ts(5, 5)),
                                  (3, 4, None, None, ts(5, 6))], T.SUBSCRIPTIONS)
    return users, auth, logs, subs


def test_kpi_totals(case):
    users, auth, logs, subs = case
    r = P.kpi_totals(users, auth, logs, subs, AS_OF).first()
    assert (r.app_opens, r.accounts, r.ever_active, r.checkins24, r.mau30, r.paying) == (5, 3, 5, 1, 5, 1)


def test_kpi_ratios_count_orphans(case):
    users, auth, logs, subs = case
    r = P.kpi_ratios(P.kpi_totals(users, auth, logs, subs, AS_OF)).first()
    assert r.activation_pct == 100.0 and r.leaked == 0


def test_activation_by_provider(case):
    _, auth, logs, _ = case
    got = {r.provider: (r.n, r.pct) for r in P.activation_by_provider(auth, logs).collect()}
    assert got == {"anonymous": (1, 0.0), "apple": (1, 100.0), "email": (1, 100.0), "google": (1, 100.0)}


def test_cohort_activation(case):
    users, _, logs, _ = case
    got = {r.label: r.pct for r in P.cohort_activation(users, logs).collect()}
    assert got == {"May": 75.0, "Jun": 100.0}


def test_cohort_retention(case):
    users, _, logs, _ = case
    got = {r.cohort_week: (r.size, r.d1, r.d7, r.d30)
           for r in P.cohort_retention(users, logs, AS_OF).collect()}
    assert got == {d(5, 4): (3, 33.3, 33.3, 33.3), d(5, 25): (1, 0.0, 100.0, None)}


def test_stickiness(case):
    _, _, logs, _ = case
    r = P.stickiness(logs, AS_OF).first()
    assert (r.anchor, r.dau, r.mau, r.dau_mau) == (d(6, 8), 2, 4, 0.5)


def test_stickiness_series_latest_equals_stickiness(case):
    _, _, logs, _ = case
    s = P.stickiness_series(logs, AS_OF).orderBy(F.col("week_end").desc()).first()
    assert (s.week_end, s.dau, s.mau, s.dau_mau) == (d(6, 8), 2, 4, 0.5)


def test_history_matches_series_at_anchors(case):
    _, _, logs, _ = case
    series = {r.week_end: tuple(r)[1:] for r in P.stickiness_series(logs, AS_OF).collect()}
    hist = {r.day: tuple(r)[1:] for r in P.stickiness_history(logs, "2026-04-01", "2026-06-08").collect()}
    for day, vals in series.items():
        assert hist[day] == vals


def test_rounding_is_exact_half_up(spark):
    r = spark.range(1).select(pct(F.lit(1), F.lit(16), 1).alias("a"), ratio(F.lit(201), F.lit(200), 2).alias("b"),
                              ratio(F.lit(1), F.lit(0), 1).alias("c"),
                              ratio(F.lit(-1), F.lit(8), 2).alias("e")).first()
    assert (r.a, r.b, r.c, r.e) == (6.3, 1.01, None, -0.13)


def test_streak_buckets_and_tails(spark):
    values = [0, 1, 2, 3, 6, 7, 13, 14, 29, 30, 59, 60, None]
    streaks = spark.createDataFrame([(i, v, v, None) for i, v in enumerate(values)], T.STREAKS)
    assert [r.users for r in P.streak_histogram(streaks).orderBy("ord").collect()] == [1, 2, 2, 2, 2, 2, 1]
    s = P.streak_summary(streaks).first()
    assert (s.total_users, s.ge7, s.pct_ge7, s.ge30, s.pct_ge30, s.max_longest) == (13, 7, 53.8, 3, 23.1, 60)


def test_empty_streaks_give_zero_counts_and_null_shares(spark):
    s = P.streak_summary(spark.createDataFrame([], T.STREAKS)).first()
    assert (s.total_users, s.ge7, s.pct_ge7, s.max_longest) == (0, 0, None, None)


def test_rating_summary(spark):
    ratings = spark.createDataFrame([("ios", 5), ("ios", 5), ("ios", 4), ("ios", None), ("ios", 0)],
                                    "store string, rating int")
    got = {r.store: (r.reviews, r.rating) for r in FD.rating_summary(ratings).collect()}
    assert got == {"ios": (3, 4.67), "play": (0, None)}


def test_merge_daily_max(spark):
    a = spark.createDataFrame([("a", 1), ("b", 5)], "day string, n bigint")
    b = spark.createDataFrame([("a", 2), ("c", 4)], "day string, n bigint")
    merged = FD.merge_daily_max(a, b)
    assert sorted(map(tuple, merged.collect())) == [("a", 2), ("b", 5), ("c", 4)]
    assert sorted(map(tuple, FD.merge_daily_max(merged, a).collect())) == sorted(map(tuple, merged.collect()))
    assert sorted(map(tuple, FD.merge_daily_max(b, a).collect())) == sorted(map(tuple, merged.collect()))


def test_sheet_rows_counting(spark):
    # Made-up sheet rows: short rows, capitalised types, blank and missing timestamps.
    rows = spark.createDataFrame([
        (1, ["2026-03-04T10:22:00Z"] + [""] * 6 + ["edit"]),
        (2, ["2026-03-04 10:22"] + [""] * 6 + ["System"]),
        (3, ["2026-03-04T11:00:00Z", "x"]),
        (4, ["2026-03-04T12:00:00Z"] + [""] * 6 + ["system"]),
        (5, [""] + [""] * 6 + ["edit"]),
        (6, [])], "row_id long, cells array<string>")
    got = FD.activity_log_daily(read_sheet_rows(rows)).collect()
    assert [tuple(r) for r in got] == [("2026-03-04", 3)]


def test_series_peak_per_group_takes_earliest_tie(spark):
    daily = spark.createDataFrame([
        ("a", d(5, 1), 3, 10), ("a", d(5, 2), 5, None), ("a", d(5, 3), 5, 9),
        ("b", d(5, 1), None, 1), ("b", d(5, 2), 2, 1)], "app string, day date, dau long, checkins long")
    got = {(r.app, r.series): (r.day, r.value) for r in P.series_peak(daily, by=["app"]).collect()}
    assert got == {("a", "dau"): (d(5, 2), 5), ("a", "checkins"): (d(5, 1), 10),
                   ("b", "dau"): (d(5, 2), 2), ("b", "checkins"): (d(5, 1), 1)}


def test_series_peak_of_empty_series_is_null(spark):
    empty = spark.createDataFrame([], "day date, dau long, checkins long")
    rows = {r.series: (r.day, r.value) for r in P.series_peak(empty).collect()}
    assert rows == {"dau": (None, None), "checkins": (None, None)}


def test_shares_within_groups(spark):
    rows = spark.createDataFrame([("x", "a", 1), ("x", "b", 3), ("y", "a", 2)], "g string, k string, n long")
    got = {(r.g, r.k): r.pct for r in P.shares_within(rows, by=["g"]).collect()}
    assert got == {("x", "a"): 25.0, ("x", "b"): 75.0, ("y", "a"): 100.0}
