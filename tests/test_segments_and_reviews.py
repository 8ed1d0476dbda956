"""Hand-computed cases for segments, plans, onboarding steps, reviews, unusual days and churn."""

import datetime as dt

from pyspark.sql import functions as F

from habitlens.operators import anomalies, churn, lifecycle, reviews, segments
from habitlens.plans import product
from habitlens.sources.tables import PLAY_REVIEW_PAGES, Tables
from tests.conftest import data_dir
from tests.helpers import spark_rows

NOON = dt.datetime(2026, 5, 4, 12, tzinfo=dt.timezone.utc)


def at(hours):
    return NOON + dt.timedelta(hours=hours)


def test_segments_add_up_to_the_totals(spark):
    for scale in ("sf0.01", "odd"):
        counts = ["app_opens", "accounts", "ever_active", "checkins24", "mau30", "paying"]
        split = product.segment_kpis(spark, data_dir(scale))
        assert split.agg(*[F.sum(c) for c in counts]).first() == product.kpi_totals(spark, data_dir(scale)).select(counts).first()
        assert split.where("platform IS NULL OR app_version IS NULL OR platform = '' OR platform != lower(trim(platform))").count() == 0


def test_ids_without_a_device_are_unknown(spark):
    users = spark.createDataFrame([(1, at(0)), (2, at(0)), (3, at(0))], "id long, created_at timestamp")
    auth = spark.createDataFrame([(1, '{"provider": "google"}'), (9, "{}")], "id long, raw_app_meta_data string")
    logs = spark.createDataFrame([(1, at(0)), (1, at(1)), (8, at(-2000))], "user_id long, created_at timestamp")
    subs = spark.createDataFrame([(2, "active"), (2, "active"), (3, None)], "user_id long, status string")
    devices = spark.createDataFrame([(1, " iOS", "2.9", at(0)), (2, "ios ", "2.9", at(0)), (3, "", None, at(0))], "user_id long, platform string, app_version string, last_seen_at timestamp")
    assert spark_rows(segments.segment_kpis(users, auth, logs, subs, devices, at(2))) == [
        ("ios", "2.9", 2, 1, 1, 2, 1, 2, 50.0, 1, 100.0), ("unknown", "unknown", 1, 0, 1, 0, 0, 0, 100.0, 0, 0.0)]


def test_a_check_in_takes_the_plan_of_its_moment(spark):
    periods = spark.createDataFrame([(1, 1, "trialing", at(0), at(5)), (2, 1, "active", at(3), None), (3, 1, "expired", None, None), (4, 2, None, at(0), None)],
                                    "period_id long, user_id long, status string, started_at timestamp, ended_at timestamp")
    rows = [(1, -1), (1, 0), (1, 2), (1, 3), (1, 4), (1, 9), (2, 1), (7, 1)]
    logs = spark.createDataFrame([(n, u, at(h), "late") for n, (u, h) in enumerate(rows)], "log_id long, user_id long, created_at timestamp, status string")
    got = {r.plan: (r.checkins, r.users, r.on_time_pct, r.late_pct) for r in lifecycle.checkins_by_plan(logs, periods).collect()}
    assert got == {"trialing": (2, 1, 0.0, 100.0), "active": (3, 1, 0.0, 100.0), None: (3, 3, 0.0, 100.0)}


def test_each_step_counts_only_after_the_one_before(spark):
    users = spark.createDataFrame([(i, at(0)) for i in range(4)], "id long, created_at timestamp")
    auth = spark.createDataFrame([(0, '{"provider": "apple"}', at(1)), (1, '{"provider": "apple"}', at(-1)), (2, "{}", at(1)), (3, '{"provider": "x"}', at(2))],
                                 "id long, raw_app_meta_data string, created_at timestamp")
    visits = [(0, 0.5), (0, 1.5)] + [(0, 24 * k) for k in range(1, 8)] + [(1, 5), (3, 1), (3, 30)]
    logs = spark.createDataFrame([(u, at(h)) for u, h in visits], "user_id long, created_at timestamp")
    periods = spark.createDataFrame([(0, "active", at(2)), (0, "active", at(150)), (0, "free", at(145))], "user_id long, status string, started_at timestamp")
    got = {r.step: (r.users, r.pct, r.median_hours) for r in lifecycle.onboarding_funnel(users, auth, logs, periods).collect()}
    # User 0: account at 1 h, check-in at 1.5 h, seventh day at 144 h, payment at 150 h. User 3: account at 2 h, check-in at 30 h.
    assert got == {"opened": (4, 100.0, None), "account": (2, 50.0, 1), "checkin": (2, 50.0, 1), "habit": (1, 25.0, 143), "paid": (1, 25.0, 6)}


def pages(spark, rows):
    review = lambda key, stars, text, seconds, reply: (key, "someone", [((stars, text, (seconds,), None), (reply,) if reply else None)])  # made up for the test
    return spark.createDataFrame([(page, 1, at(hours), [review(*r) for r in found]) for page, hours, found in rows], PLAY_REVIEW_PAGES)


def test_the_latest_copy_of_a_review_counts_once(spark):
    first, later = ("a", 2, "bad", 86_400, None), ("a", 5, "good now", 86_400 * 40, "thanks")
    landed = pages(spark, [(1, 0, [first, ("b", 0, None, None, None), (None, 1, "", 5, None)]), (2, 3, [later]), (3, 1, [first])])
    empty = Tables(spark, data_dir("odd")).ios_review_pages.limit(0)
    want = [("play", dt.date(1970, 2, 1), 1, 1, 5.0, 1), ("play", None, 1, 0, None, 0)]
    assert sorted(spark_rows(reviews.rating_trend(empty, landed)), key=repr) == sorted(want, key=repr)
    assert spark_rows(reviews.rating_trend(empty, landed.unionAll(landed))) == spark_rows(reviews.rating_trend(empty, landed))
    assert spark_rows(reviews.reply_queue(landed)) == [(1, "b", None, None, None)]


def test_a_spike_is_unusual_and_a_quiet_weekend_is_not(spark):
    day = lambda n: dt.date(2026, 1, 5) + dt.timedelta(days=n)
    values = [(100 if n % 7 < 5 else 20) + n % 3 for n in range(100)]
    values[90] = 500
    daily = spark.createDataFrame([("s", day(n), v * 10_000) for n, v in enumerate(values)], "series string, day date, value long")
    rows = {r.day: r for r in anomalies.unusual_values(daily).collect()}
    assert [d for d, r in rows.items() if r.unusual] == [day(90)]
    assert rows[day(20)].usual is None and rows[day(28)].usual == sorted(values[n] for n in (0, 7, 14, 21))[1] / 2 + sorted(values[n] for n in (0, 7, 14, 21))[2] / 2
    before = anomalies.unusual_values(daily.where(F.col("day") <= day(90)))
    assert spark_rows(before) == spark_rows(anomalies.unusual_values(daily).where(F.col("day") <= day(90)))


def ranked(rows, score):
    """The share of pairs of one who left and one who stayed where the leaver scores higher."""
    left, stayed = ([score(r) for r in rows if r.gone == flag] for flag in (True, False))
    return sum((a > b) + (a == b) / 2 for a in left for b in stayed) / len(left) / len(stayed)


def test_risk_ranks_held_out_weeks_better_than_the_last_visit(spark):
    logs = Tables(spark, data_dir("sf0.01")).activity_logs
    for as_of in ("2026-03-03 12:00:00", "2026-06-02 12:00:00"):
        day = as_of[:10]
        after = logs.where(f"activity_date > date'{day}' AND activity_date <= date_add(date'{day}', 7)").select(F.col("user_id").alias("u")).distinct()
        rows = churn.churn_risk(logs, as_of).join(after, F.col("user_id") == F.col("u"), "left").withColumn("gone", F.col("u").isNull()).collect()
        assert len(rows) >= 400 and ranked(rows, lambda r: r.risk) >= ranked(rows, lambda r: r.days_since) - 0.02
        assert abs(sum(r.risk for r in rows) - sum(r.gone for r in rows)) < 0.1 * len(rows)


def test_risk_ignores_what_is_written_later(spark):
    logs = Tables(spark, data_dir("odd")).activity_logs
    as_of = "2026-05-01 12:00:00"
    known = logs.where(f"created_at <= timestamp'{as_of}'")
    close = lambda frame: [(r.user_id, r.days_since, round(r.risk, 6)) for r in frame.orderBy("user_id").collect()]
    assert close(churn.churn_risk(logs, as_of)) == close(churn.churn_risk(known, as_of))
    assert churn.churn_risk(logs.limit(0), as_of).count() == 0
