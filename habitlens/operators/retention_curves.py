"""Approximate retention of weekly sign-up cohorts for every day after sign-up.

The users of a cohort who are back on a day are kept as a HyperLogLog sketch of a few
kilobytes. Sketches of later deliveries merge into it, and repeated rows change nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from habitlens.functions.expressions import monday_of, pct, utc_day, utc_today, week_monday
from habitlens.operators.product import COMPLETED_STATUSES

SKETCH_SCHEMA = "cohort_week date, n int, seen binary"
# 2**14 registers: a standard error of 0.8 % of the users counted.
_PRECISION = 14


def summarise(logs: DataFrame, users: DataFrame) -> DataFrame:
    """A sketch per cohort week and days since sign-up of the users in ``logs``."""
    days = logs.where(F.col("status").isin(COMPLETED_STATUSES)).select("user_id", "activity_date").distinct()
    joined = days.join(users.select("id", utc_day("created_at").alias("signup")), F.col("id") == F.col("user_id"))
    n = F.datediff("activity_date", "signup")
    return joined.where(n >= 0).groupBy(monday_of("signup").alias("cohort_week"), n.alias("n")).agg(F.hll_sketch_agg("user_id", _PRECISION).alias("seen"))


def merge(sketches: DataFrame) -> DataFrame:
    return sketches.groupBy("cohort_week", "n").agg(F.hll_union_agg("seen").alias("seen"))


def retention_curves(sketches: DataFrame, users: DataFrame, as_of) -> DataFrame:
    """Size, returning users and their share for each complete cohort week and each day it has reached."""
    today = utc_today(as_of)
    cohorts = (users.select(monday_of(utc_day("created_at")).alias("cohort_week")).where(F.col("cohort_week") < F.lit(week_monday(today)))
               .groupBy("cohort_week").agg(F.count(F.lit(1)).alias("size")))
    last = F.datediff(F.lit(today), F.date_add("cohort_week", 6)) - 1
    cells = cohorts.where(last >= 0).withColumn("n", F.explode(F.sequence(F.lit(0), last)))
    counts = sketches.select("cohort_week", "n", F.hll_sketch_estimate("seen").alias("retained"))
    found = cells.join(counts, ["cohort_week", "n"], "left").withColumn("retained", F.least("size", F.coalesce("retained", F.lit(0))))
    return found.select("cohort_week", "n", "size", "retained", pct("retained", "size", 1).alias("pct"))
