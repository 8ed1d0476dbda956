"""Streaks of consecutive check-in days, kept as runs: a user with a first and a last day.

Runs merge in any order, so a late check-in that fills a gap joins the runs on both sides.
A user has at most as many runs as the calendar has days, however many rows they write.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from habitlens.functions.expressions import pct, ts_lit, utc_today
from habitlens.session import tasks_for

RUNS_SCHEMA = "user_id long, first_day date, last_day date"


def day_runs(logs: DataFrame) -> DataFrame:
    """Each user's check-in days as runs of one day, once each; rows without a day are left out."""
    days = logs.where("activity_date IS NOT NULL").select("user_id", "activity_date").distinct()
    return days.select("user_id", F.col("activity_date").alias("first_day"), F.col("activity_date").alias("last_day"))


def dealt_day_runs(logs: DataFrame) -> DataFrame:
    """``day_runs`` of a long log: no task holds more than an even part of it, and each user's runs lie together.

    Repeats go first, dealt by user and day, so a very busy account stays small.
    """
    tasks = tasks_for(logs)
    return day_runs(logs.select("user_id", "activity_date").repartition(tasks, "user_id", "activity_date")).repartition(tasks, "user_id")


def merge_runs(runs: DataFrame, missing: int = 0) -> DataFrame:
    """Join a user's runs that overlap, touch or leave at most ``missing`` days between them."""
    order = Window.partitionBy("user_id").orderBy("first_day", "last_day")
    reached = F.max("last_day").over(order.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.coalesce(F.datediff("first_day", reached) > missing + 1, F.lit(True))
    marked = runs.withColumn("opens", opens.cast("int"))
    return (marked.withColumn("run", F.sum("opens").over(order.rowsBetween(Window.unboundedPreceding, 0))).groupBy("user_id", "run")
            .agg(F.min("first_day").alias("first_day"), F.max("last_day").alias("last_day")).select("user_id", "first_day", "last_day"))


def current_streaks(runs: DataFrame, as_of) -> DataFrame:
    """Every user's current and longest streak on the day of ``as_of``, from merged runs.

    Days planned ahead don't count yet. A streak is current if it reaches today or yesterday.
    """
    today = F.lit(utc_today(as_of))
    past = runs.where(F.col("first_day") <= today).withColumn("last_day", F.least("last_day", today))
    length = F.datediff("last_day", "first_day") + 1
    current = F.max(F.when(F.col("last_day") >= F.date_sub(today, 1), length))
    return past.groupBy("user_id").agg(F.coalesce(current, F.lit(0)).cast("int").alias("current_streak"),
                                       F.max(length).cast("int").alias("longest_streak"), F.max("last_day").alias("last_day"))


def streak_grace(logs: DataFrame, as_of, most: int = 3) -> DataFrame:
    """Users with long streaks if up to 0, 1, … ``most`` missed days in a row were forgiven.

    Missed days don't add to a streak's length. All graces are counted over one table of
    runs, which is far smaller than the log.
    """
    today = F.lit(utc_today(as_of))
    runs = merge_runs(dealt_day_runs(logs.where(F.col("activity_date") <= today)))
    order = Window.partitionBy("user_id").orderBy("first_day")
    gap = F.datediff("first_day", F.lag("last_day").over(order)) - 1
    runs = runs.select("user_id", "last_day", (F.datediff("last_day", "first_day") + 1).alias("days"), gap.alias("gap"))
    each = runs.withColumn("grace", F.explode(F.sequence(F.lit(0), F.lit(most))))
    own = Window.partitionBy("user_id", "grace").orderBy("last_day")
    chained = each.withColumn("chain", F.sum(F.when(F.col("gap") <= F.col("grace"), 0).otherwise(1)).over(own))
    streaks = chained.groupBy("user_id", "grace", "chain").agg(F.sum("days").alias("days"), F.max("last_day").alias("last_day"))
    current = F.when(F.datediff(today, "last_day") <= F.col("grace") + 1, F.col("days"))
    users = streaks.groupBy("user_id", "grace").agg(F.max(current).alias("current"), F.max("days").alias("longest"))
    counts = users.groupBy("grace").agg(F.count(F.lit(1)).alias("users"), F.count_if(F.col("current") >= 7).alias("ge7"),
                                        F.count_if(F.col("current") >= 30).alias("ge30"), F.max("longest").cast("int").alias("longest"))
    spine = logs.sparkSession.range(most + 1).select(F.col("id").cast("int").alias("grace"))
    filled = spine.join(counts, "grace", "left").fillna(0, ["users", "ge7", "ge30"])
    return filled.select("grace", "users", "ge7", pct("ge7", "users", 1).alias("pct_ge7"), "ge30", pct("ge30", "users", 1).alias("pct_ge30"), "longest")


def streak_reminders(users: DataFrame, logs: DataFrame, devices: DataFrame, as_of) -> DataFrame:
    """Users whose streak reached yesterday and ends tonight, with their usual hour and platform.

    The usual hour is the one with check-ins on the most days; ties go to the earlier hour.
    """
    today = utc_today(as_of)
    yesterday = today - _dt.timedelta(days=1)
    known = logs.where(F.col("created_at") <= ts_lit(as_of))
    runs = merge_runs(dealt_day_runs(known)).where((F.col("first_day") <= F.lit(yesterday)) & (F.col("last_day") == F.lit(yesterday)))
    hours = F.floor(F.unix_micros("created_at") / 3_600_000_000).cast("long")
    # One row per user and hour of the calendar first, so a busy account stays small.
    active = known.select("user_id", hours.alias("hour")).distinct()
    usual = (active.groupBy("user_id", F.pmod("hour", F.lit(24)).cast("int").alias("hour")).agg(F.count(F.lit(1)).alias("days"))
             .groupBy("user_id").agg(F.max_by("hour", F.struct("days", -F.col("hour"))).alias("usual_hour")))
    platform = devices.groupBy("user_id").agg(F.max_by("platform", F.struct("last_seen_at", "platform")).alias("platform"))
    due = runs.join(users.select(F.col("id").alias("user_id")).distinct(), "user_id").join(usual, "user_id").join(platform, "user_id", "left")
    return due.select("user_id", (F.datediff("last_day", "first_day") + 1).cast("int").alias("streak"), "usual_hour",
                      F.nullif(F.lower(F.trim("platform")), F.lit("")).alias("platform"))
