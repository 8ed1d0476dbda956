"""Properties that hold between jobs, and checks on the physical plans."""

import pytest
from pyspark.sql import functions as F

from habitlens.operators import feeds as FD
from habitlens.operators import product as P
from habitlens.plans import dashboard, feeds, product, snapshot
from habitlens.sources.tables import SchemaMismatch, Tables, read_activity_logs
from tests.conftest import data_dir

AS_OF = "2026-06-09 12:00:00"


@pytest.fixture(scope="module")
def t(spark):
    return Tables(spark, data_dir("sf0.01"))


def test_approx_daily_activity_within_five_percent(t):
    exact = {r.day: (r.dau, r.checkins) for r in
             t.activity_logs.groupBy(P.utc_day("created_at").alias("day"))
             .agg(F.count_distinct("user_id").alias("dau"), F.count(F.lit(1)).alias("checkins")).collect()}
    approx = {r.day: (r.dau, r.checkins) for r in P.approx_daily_activity(t.activity_logs).collect()}
    assert set(exact) == set(approx)
    for day, (dau, checkins) in approx.items():
        assert checkins == exact[day][1]
        assert dau >= 1 and abs(dau - exact[day][0]) <= 0.05 * exact[day][0]


def test_approx_stickiness_within_bounds(t):
    exact = {r.day: r for r in P.stickiness_history(t.activity_logs, "2025-10-01", "2026-06-08").collect()}
    approx = {r.day: r for r in P.approx_stickiness_history(t.activity_logs, "2025-10-01", "2026-06-08").collect()}
    assert set(exact) == set(approx)
    for day, a in approx.items():
        e = exact[day]
        assert abs(a.dau - e.dau) <= 0.05 * e.dau and abs(a.mau - e.mau) <= 0.05 * e.mau
        assert (a.mau == 0) == (e.mau == 0)
        if e.dau_mau:
            assert abs(a.dau_mau - e.dau_mau) <= 0.11 * e.dau_mau


def test_dau_never_exceeds_mau(t):
    rows = P.stickiness_history(t.activity_logs, "2025-10-01", "2026-06-08").collect()
    assert all(r.dau <= r.mau for r in rows)


def test_all_cohorts_end_with_the_ten_latest(t):
    tail = (P.cohort_retention(t.users, t.activity_logs, AS_OF, weeks=None)
            .orderBy(F.col("cohort_week").desc()).limit(10).collect())
    latest = P.cohort_retention(t.users, t.activity_logs, AS_OF).collect()
    assert sorted(map(tuple, tail)) == sorted(map(tuple, latest))


def test_histogram_sums_to_rated_reviews(t):
    ratings = FD.store_ratings(t.ios_review_pages, t.play_review_pages)
    hist = {r.store: r.n for r in FD.rating_histogram(ratings).groupBy("store").agg(F.sum("n").alias("n")).collect()}
    summary = {r.store: r.reviews for r in FD.rating_summary(ratings).collect()}
    assert hist == summary


def test_repartitioning_changes_nothing(t):
    logs = t.activity_logs
    a = P.daily_activity(logs, AS_OF).collect()
    b = P.daily_activity(logs.repartition(7, "log_id"), AS_OF).collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))


def test_time_filters_reach_the_scan(spark):
    plan = product.daily_activity(spark, data_dir("sf0.01"))._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(created_at), GreaterThanOrEqual(created_at" in plan
    assert "ReadSchema: struct<user_id:bigint,created_at:timestamp>" in plan


@pytest.mark.parametrize("job", [product.kpi_totals, product.cohort_retention, product.stickiness_history,
                                 product.kpi_history, feeds.kpi_cards, feeds.recent_reviews,
                                 dashboard.dashboard_report, snapshot.merge_daily_max])
def test_no_python_in_plans(spark, job):
    plan = job(spark, data_dir("sf0.01"))._jdf.queryExecution().executedPlan().toString()
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas",
                 "PythonUDF"):
        assert node not in plan


def test_partitioned_log_is_pruned_by_activity_date(spark, tmp_path):
    logs = Tables(spark, data_dir("sf0.001")).activity_logs
    logs.write.partitionBy("activity_date").parquet(str(tmp_path / "activity_logs.parquet"))
    stored = Tables(spark, str(tmp_path)).activity_logs
    assert stored.columns == logs.columns
    df = P.stickiness(stored, AS_OF)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(activity_date" in plan
    assert tuple(df.first()) == tuple(P.stickiness(logs, AS_OF).first())


def test_catalog_tables_read_like_folders(spark):
    location = data_dir("sf0.001")
    for name in ("users", "auth_users", "activity_logs", "subscriptions"):
        spark.read.parquet(f"{location}/{name}.parquet").createOrReplaceTempView(name)
    a = product.kpi_totals(spark, "catalog:").first()
    b = product.kpi_totals(spark, location).first()
    assert tuple(a) == tuple(b)


def test_refresh_reads_a_catalog_snapshot(spark):
    location = data_dir("sf0.001")
    spark.read.parquet(f"{location}/snapshot_sections.parquet").createOrReplaceTempView("snapshot_sections")
    prev = snapshot.previous_snapshot(spark, "catalog:")
    assert prev.count() == spark.read.parquet(f"{location}/snapshot_sections.parquet").count()
    spark.catalog.dropTempView("snapshot_sections")
    assert snapshot.previous_snapshot(spark, "catalog:").count() == 0


def test_reader_fails_on_missing_or_retyped_columns(spark, tmp_path):
    logs = Tables(spark, data_dir("sf0.001")).activity_logs
    retyped = tmp_path / "retyped"
    logs.withColumn("user_id", F.col("user_id").cast("string")).write.parquet(str(retyped / "activity_logs.parquet"))
    missing = tmp_path / "missing"
    logs.drop("status").write.parquet(str(missing / "activity_logs.parquet"))
    extra = tmp_path / "extra"
    logs.withColumn("note", F.lit("x")).write.parquet(str(extra / "activity_logs.parquet"))
    for bad in (retyped, missing):
        with pytest.raises(SchemaMismatch):
            read_activity_logs(spark, str(bad))
    assert read_activity_logs(spark, str(extra)).columns == logs.columns
