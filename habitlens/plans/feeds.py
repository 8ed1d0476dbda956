"""Feed and report jobs: read landed pages at ``location`` and run one operator."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from habitlens.operators import feeds as FD
from habitlens.operators import product as P
from habitlens.operators import reports as R
from habitlens.operators import reviews
from habitlens.sources import feeds as S
from habitlens.sources.tables import Tables

AS_OF = "2026-06-09 12:00:00"


def read_commits(spark: SparkSession, location: str) -> DataFrame:
    return S.read_commits(Tables(spark, location).commit_pages)


def read_ios_reviews(spark: SparkSession, location: str, max_pages: int = 8) -> DataFrame:
    return S.read_ios_reviews(Tables(spark, location).ios_review_pages, max_pages)


def read_play_reviews(spark: SparkSession, location: str, max_rows: int = 100) -> DataFrame:
    return S.read_play_reviews(Tables(spark, location).play_review_pages, max_rows)


def read_sheet_rows(spark: SparkSession, location: str) -> DataFrame:
    return S.read_sheet_rows(Tables(spark, location).sheet_rows)


def read_vitals(spark: SparkSession, location: str) -> DataFrame:
    return S.read_vitals(Tables(spark, location).vitals_rows)


def commits_daily(spark: SparkSession, location: str) -> DataFrame:
    return FD.commits_daily(read_commits(spark, location))


def commits_per_repo(spark: SparkSession, location: str, repos=FD.REPOS) -> DataFrame:
    return FD.commits_per_repo(read_commits(spark, location), repos)


def commit_totals(spark: SparkSession, location: str) -> DataFrame:
    return FD.commit_totals(read_commits(spark, location))


def _ratings(spark: SparkSession, location: str) -> DataFrame:
    t = Tables(spark, location)
    return FD.store_ratings(t.ios_review_pages, t.play_review_pages)


def rating_histogram(spark: SparkSession, location: str) -> DataFrame:
    return FD.rating_histogram(_ratings(spark, location))


def rating_summary(spark: SparkSession, location: str) -> DataFrame:
    return FD.rating_summary(_ratings(spark, location)).select("store", "reviews", "rating")


def stores_section(spark: SparkSession, location: str) -> DataFrame:
    t = Tables(spark, location)
    return R.stores_section(_ratings(spark, location), R.carry_forward(t.snapshot_sections))


def recent_reviews(spark: SparkSession, location: str, k: int = 6, chars: int = 120,
                   publish_author: bool = False) -> DataFrame:
    t = Tables(spark, location)
    return FD.recent_reviews(t.ios_review_pages, t.play_review_pages, k, chars, publish_author)


def review_feed(spark: SparkSession, location: str) -> DataFrame:
    return R.review_feed(recent_reviews(spark, location))


def activity_log_daily(spark: SparkSession, location: str) -> DataFrame:
    return FD.activity_log_daily(read_sheet_rows(spark, location))


def vitals_series(spark: SparkSession, location: str, as_of=AS_OF) -> DataFrame:
    return FD.vitals_series(read_vitals(spark, location), as_of)


def vitals_percent(spark: SparkSession, location: str, as_of=AS_OF) -> DataFrame:
    return FD.vitals_percent(vitals_series(spark, location, as_of))


def calendar_cells(spark: SparkSession, location: str) -> DataFrame:
    return R.calendar_cells(commits_daily(spark, location))


def reach_calendar(spark: SparkSession, location: str) -> DataFrame:
    t = Tables(spark, location)
    merged = FD.merge_daily_max(S.read_day_counts(t.snapshot_sections),
                                FD.activity_log_daily(S.read_sheet_rows(t.sheet_rows)))
    return R.calendar_cells(merged)


def series_calendars(spark: SparkSession, location: str) -> DataFrame:
    """Commits per repository, check-ins per category and reach-out edits, one calendar each."""
    t = Tables(spark, location)
    series = lambda kind, name: F.concat(F.lit(f"{kind}/"), F.col(name)).alias("series")
    date = F.try_to_date(F.col("day"), "yyyy-MM-dd").alias("day")
    commits = (S.read_commits(t.commit_pages).groupBy("repo", F.substring("author_date", 1, 10).alias("day"))
               .agg(F.count("author_date").alias("n")).select(series("commits", "repo"), date, "n"))
    repos = t.commit_pages.select("repo").distinct().select(series("commits", "repo"), F.lit(None).cast("date").alias("day"), F.lit(0).alias("n"))
    checkins = t.activity_logs.groupBy("category", "activity_date").agg(F.count(F.lit(1)).alias("n")).select(
        series("checkins", "category"), F.col("activity_date").alias("day"), "n")
    reach = FD.merge_daily_max(S.read_day_counts(t.snapshot_sections), FD.activity_log_daily(S.read_sheet_rows(t.sheet_rows)))
    named = spark.range(1).select(F.lit("reachout").alias("series"), F.lit(None).cast("date").alias("day"), F.lit(0).alias("n"))
    return R.series_calendars(commits.unionAll(repos).unionAll(checkins).unionAll(named).unionAll(reach.select(F.lit("reachout").alias("series"), date, "n")))


def stacked_series(spark: SparkSession, location: str, as_of=AS_OF) -> DataFrame:
    t = Tables(spark, location)
    return R.stacked_series(P.signups_by_provider(t.users, t.auth_users, as_of))


def kpi_cards(spark: SparkSession, location: str, as_of=AS_OF) -> DataFrame:
    t = Tables(spark, location)
    return R.kpi_cards(t.users, t.activity_logs, t.subscriptions, t.ios_review_pages,
                       t.snapshot_sections, as_of)



def rating_trend(spark: SparkSession, location: str) -> DataFrame:
    t = Tables(spark, location)
    return reviews.rating_trend(t.ios_review_pages, t.play_review_pages)


def review_reply_queue(spark: SparkSession, location: str) -> DataFrame:
    return reviews.reply_queue(Tables(spark, location).play_review_pages)
