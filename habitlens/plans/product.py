"""Product-metric jobs: read the stored tables at ``location`` and run one operator.

Every job takes ``(spark, location)`` plus keyword parameters with the defaults
the dashboard uses, and returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from habitlens.operators import anomalies, churn, segments, streaks
from habitlens.operators import lifecycle as L
from habitlens.operators import product as P
from habitlens.session import run_dir
from habitlens.sources import parsed
from habitlens.sources.tables import ACTIVITY_LOGS, Tables, read_activity_logs as _read_logs

# The reporting instant of the stored export; pass your own ``as_of`` for a live run.
AS_OF = "2026-06-09 12:00:00"


def read_activity_logs(spark: SparkSession, location: str) -> DataFrame:
    return _read_logs(spark, location)


def read_identities(spark: SparkSession, location: str) -> DataFrame:
    return parsed.read_identities(Tables(spark, location).auth_users)


def read_locations(spark: SparkSession, location: str) -> DataFrame:
    return parsed.read_locations(Tables(spark, location).location_cache)


def kpi_totals(spark: SparkSession, location: str, as_of=AS_OF) -> DataFrame:
    t = Tables(spark, location)
    return P.kpi_totals(t.users, t.auth_users, t.activity_logs, t.subscriptions, as_of)


def kpi_ratios(spark: SparkSession, location: str, as_of=AS_OF) -> DataFrame:
    return P.kpi_ratios(kpi_totals(spark, location, as_of))


def kpis_section(spark: SparkSession, location: str, as_of=AS_OF) -> DataFrame:
    t = Tables(spark, location)
    return P.kpis_section(t.users, t.auth_users, t.activity_logs, t.subscriptions,
                          t.snapshot_sections, as_of)


def leak_split(spark: SparkSession, location: str) -> DataFrame:
    t = Tables(spark, location)
    return P.leak_split(t.users, t.activity_logs)


def activation_by_provider(spark: SparkSession, location: str) -> DataFrame:
    t = Tables(spark, location)
    return P.activation_by_provider(t.auth_users, t.activity_logs)


def provider_panel(spark: SparkSession, location: str) -> DataFrame:
    return P.provider_panel(activation_by_provider(spark, location))


def daily_activity(spark: SparkSession, location: str, as_of=AS_OF, days: int = 90) -> DataFrame:
    return P.daily_activity(Tables(spark, location).activity_logs, as_of, days)


def dau_latest(spark: SparkSession, location: str, as_of=AS_OF) -> DataFrame:
    t = Tables(spark, location)
    return P.dau_latest(P.daily_activity(t.activity_logs, as_of), t.snapshot_sections)


def series_peak(spark: SparkSession, location: str, as_of=AS_OF) -> DataFrame:
    return P.series_peak(daily_activity(spark, location, as_of))


def signups_by_provider(spark: SparkSession, location: str, as_of=AS_OF,
                        days: int = 140) -> DataFrame:
    t = Tables(spark, location)
    return P.signups_by_provider(t.users, t.auth_users, as_of, days)


def outcome_counts(spark: SparkSession, location: str, as_of=AS_OF, days: int = 30) -> DataFrame:
    return P.outcome_counts(Tables(spark, location).activity_logs, as_of, days)


def share_of_total(spark: SparkSession, location: str, as_of=AS_OF, days: int = 30) -> DataFrame:
    return P.share_of_total(Tables(spark, location).activity_logs, as_of, days)


def cohort_activation(spark: SparkSession, location: str, since="2026-02-01") -> DataFrame:
    t = Tables(spark, location)
    return P.cohort_activation(t.users, t.activity_logs, since)


def cohort_retention(spark: SparkSession, location: str, as_of=AS_OF, weeks: int = 10) -> DataFrame:
    t = Tables(spark, location)
    return P.cohort_retention(t.users, t.activity_logs, as_of, weeks)


def retention_all_cohorts(spark: SparkSession, location: str, as_of=AS_OF) -> DataFrame:
    t = Tables(spark, location)
    return P.cohort_retention(t.users, t.activity_logs, as_of, weeks=None)


def top_countries(spark: SparkSession, location: str, k: int = 15) -> DataFrame:
    return P.top_countries(Tables(spark, location).location_cache, k)


def streak_histogram(spark: SparkSession, location: str) -> DataFrame:
    return P.streak_histogram(Tables(spark, location).streaks)


def streak_summary(spark: SparkSession, location: str) -> DataFrame:
    return P.streak_summary(Tables(spark, location).streaks)


def category_quality(spark: SparkSession, location: str, as_of=AS_OF, days: int = 30) -> DataFrame:
    return P.category_quality(Tables(spark, location).activity_logs, as_of, days)


def stickiness(spark: SparkSession, location: str, as_of=AS_OF, window: int = 30) -> DataFrame:
    return P.stickiness(Tables(spark, location).activity_logs, as_of, window)


def stickiness_series(spark: SparkSession, location: str, as_of=AS_OF) -> DataFrame:
    return P.stickiness_series(Tables(spark, location).activity_logs, as_of)


def stickiness_history(spark: SparkSession, location: str, start="2025-10-01",
                       end="2026-06-08", window: int = 30) -> DataFrame:
    return P.stickiness_history(Tables(spark, location).activity_logs, start, end, window)


def approx_stickiness_history(spark: SparkSession, location: str, start="2025-10-01",
                              end="2026-06-08", window: int = 30) -> DataFrame:
    return P.approx_stickiness_history(Tables(spark, location).activity_logs, start, end, window)


def approx_daily_activity(spark: SparkSession, location: str) -> DataFrame:
    return P.approx_daily_activity(Tables(spark, location).activity_logs)


def kpi_history(spark: SparkSession, location: str, start="2025-10-01",
                end="2026-06-09") -> DataFrame:
    t = Tables(spark, location)
    return P.kpi_history(t.users, t.auth_users, t.activity_logs, start, end)


def weekly_active_users(spark: SparkSession, location: str, start="2025-09-01",
                        end="2026-06-07") -> DataFrame:
    return P.weekly_active_users(Tables(spark, location).activity_logs, start, end)


def subscription_conversion(spark: SparkSession, location: str, since="2026-02-01") -> DataFrame:
    t = Tables(spark, location)
    return P.subscription_conversion(t.users, t.subscriptions, since)


def growth_accounting(spark: SparkSession, location: str, as_of=AS_OF) -> DataFrame:
    return L.growth_accounting(Tables(spark, location).activity_logs, as_of)


def category_retention(spark: SparkSession, location: str, as_of=AS_OF) -> DataFrame:
    t = Tables(spark, location)
    return L.category_retention(t.users, t.activity_logs, as_of)


def conversion_lag(spark: SparkSession, location: str) -> DataFrame:
    t = Tables(spark, location)
    return L.conversion_lag(t.users, t.subscription_periods)


def streak_vs_activity(spark: SparkSession, location: str) -> DataFrame:
    t = Tables(spark, location)
    return L.streak_vs_activity(t.streaks, t.activity_logs)


def clean_activity_log(spark: SparkSession, location: str, out: str | None = None) -> DataFrame:
    """Store every check-in once: under ``known=true`` in ``out``, or ``known=false`` if its user is unknown.

    ``out`` must be a new folder. Returns the clean table, the part with known users.
    """
    t = Tables(spark, location)
    out = out or run_dir(spark, "clean_activity_log")
    L.split_known_users(t.activity_logs, t.users, t.auth_users).write.partitionBy("known").parquet(out)
    stored = spark.read.schema(f"{', '.join(f'{f.name} {f.dataType.simpleString()}' for f in ACTIVITY_LOGS)}, known boolean").parquet(out)
    return stored.where("known").drop("known")


def segment_kpis(spark: SparkSession, location: str, as_of=AS_OF) -> DataFrame:
    t = Tables(spark, location)
    return segments.segment_kpis(t.users, t.auth_users, t.activity_logs, t.subscriptions, t.user_devices, as_of)


def churn_risk(spark: SparkSession, location: str, as_of="2026-06-02 12:00:00") -> DataFrame:
    """Risk scores a week before the export ends, so that the week after can be compared."""
    return churn.churn_risk(Tables(spark, location).activity_logs, as_of)


def checkins_by_plan(spark: SparkSession, location: str) -> DataFrame:
    t = Tables(spark, location)
    return L.checkins_by_plan(t.activity_logs, t.subscription_periods)


def onboarding_funnel(spark: SparkSession, location: str) -> DataFrame:
    t = Tables(spark, location)
    return L.onboarding_funnel(t.users, t.auth_users, t.activity_logs, t.subscription_periods)


def unusual_days(spark: SparkSession, location: str, as_of=AS_OF) -> DataFrame:
    t = Tables(spark, location)
    return anomalies.unusual_days(t.activity_logs, t.users, t.vitals_rows, as_of)


def streak_grace(spark: SparkSession, location: str, as_of=AS_OF) -> DataFrame:
    return streaks.streak_grace(Tables(spark, location).activity_logs, as_of)


def streak_reminders(spark: SparkSession, location: str, as_of=AS_OF) -> DataFrame:
    t = Tables(spark, location)
    return streaks.streak_reminders(t.users, t.activity_logs, t.user_devices, as_of)
