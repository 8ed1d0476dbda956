"""How users come, stay, pay and leave: per-user histories summed up by week or month.

The check-in log is first reduced to one row per user and day or week, so a very busy
account brings no more rows to a shuffle than the calendar allows.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from habitlens.functions.expressions import MICROS_PER_HOUR, monday_of, pct, provider_of, utc_day, utc_today, week_monday
from habitlens.operators import product as P
from habitlens.session import tasks_for


def growth_accounting(logs: DataFrame, as_of) -> DataFrame:
    """Each complete week's active users, split into new, retained and returned, and those who left.

    A user who is active in one week and not in the next counts as churned in the next.
    Weeks without check-ins are included.
    """
    last = week_monday(utc_today(as_of)) - _dt.timedelta(days=7)
    weeks = (logs.where(F.col("activity_date") <= F.lit(last + _dt.timedelta(days=6)))
             .select("user_id", monday_of("activity_date").alias("week")).distinct())
    own = Window.partitionBy("user_id").orderBy("week")
    before, after = F.lag("week").over(own), F.lead("week").over(own)
    stays = weeks.select("week", before.alias("before"), F.coalesce(after == F.date_add("week", 7), F.lit(False)).alias("stays"))
    new, retained = F.col("before").isNull(), F.coalesce(F.col("before") == F.date_sub("week", 7), F.lit(False))
    here = stays.groupBy("week").agg(
        F.count(F.lit(1)).alias("active"), F.count_if(new).alias("new_users"), F.count_if(retained).alias("retained"),
        F.count_if(~new & ~retained).alias("returned"), F.count_if(~F.col("stays")).alias("leaving"))
    # One row per week from here on.
    spine = here.agg(F.min("week").alias("first")).select(F.explode(F.expr(f"sequence(first, date'{last}', interval 7 days)")).alias("week"))
    left = here.select(F.date_add("week", 7).alias("week"), F.col("leaving").alias("churned"))
    return spine.join(here, "week", "left").join(left, "week", "left").select(
        "week", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("active", "new_users", "retained", "returned", "churned")])


def category_retention(users: DataFrame, logs: DataFrame, as_of) -> DataFrame:
    """Retention of every weekly sign-up cohort, split by the category of each user's first check-in.

    Users without check-ins form the group with a NULL category. A window is reported once
    the whole cohort is old enough for it, so for all of its categories at once.
    """
    first = logs.groupBy(F.col("user_id").alias("pid")).agg(F.min_by("category", F.struct("created_at", "log_id")).alias("category"))
    each = P.user_retention(users, logs, as_of, weeks=None)
    groups = (each.join(first, F.col("user_id") == F.col("pid"), "left").groupBy(monday_of("signup").alias("cohort_week"), "category")
              .agg(F.count(F.lit(1)).alias("size"), F.max("signup").alias("latest"),
                   *[F.count_if(F.col(name)).alias(f"{name}_n") for name in P.RETENTION_WINDOWS]))
    latest = F.max("latest").over(Window.partitionBy("cohort_week"))
    return P.retention_shares(groups.withColumn("latest", latest), as_of, ["cohort_week", "category"])


def conversion_lag(users: DataFrame, periods: DataFrame) -> DataFrame:
    """Days from sign-up to the first paid subscription: median and 90th percentile per sign-up month.

    A percentile is the smallest lag that this share of the paying users doesn't exceed.
    Lags are negative for subscriptions older than the sign-up.
    """
    paid = (periods.where(F.col("status").isNotNull() & (F.col("status") != "free") & F.col("started_at").isNotNull())
            .groupBy(F.col("user_id").alias("pid")).agg(F.min("started_at").alias("paid_at")))
    lags = (users.select("id", utc_day("created_at").alias("signup")).join(paid, F.col("id") == F.col("pid"), "left")
            .groupBy(F.trunc("signup", "month").alias("month"), F.datediff(utc_day("paid_at"), F.col("signup")).alias("lag"))
            .agg(F.count(F.lit(1)).alias("n")))
    payers = F.when(F.col("lag").isNotNull(), F.col("n")).otherwise(0)
    month = Window.partitionBy("month")
    upto = lags.withColumn("all", F.sum(payers).over(month)).withColumn("upto", F.sum(payers).over(month.orderBy("lag")))
    reach = lambda tenths: F.min(F.when(F.col("upto") * 10 >= F.col("all") * tenths, F.col("lag")))
    return upto.groupBy("month").agg(F.sum("n").alias("users"), F.max("all").cast("long").alias("payers"),
                                     reach(5).alias("median_days"), reach(9).alias("p90_days"))


def streak_vs_activity(streaks: DataFrame, logs: DataFrame) -> DataFrame:
    """Recount each stored streak from the check-ins known when it was stored, and flag wrong rows.

    A streak is current if its last day is the day of the update or the day before.
    """
    days = logs.groupBy(F.col("user_id").alias("pid"), F.col("activity_date").alias("day")).agg(F.min("created_at").alias("known_at"))
    today = utc_day("updated_at")
    row = ["user_id", "current_streak", "longest_streak", "updated_at"]
    seen = streaks.select(*row).join(days, (F.col("pid") == F.col("user_id")) & (F.col("known_at") <= F.col("updated_at")) & (F.col("day") <= today), "left")
    # Consecutive days have the same distance to their rank.
    rank = F.dense_rank().over(Window.partitionBy("user_id").orderBy("day"))
    runs = seen.withColumn("run", F.date_sub("day", rank)).groupBy(*row, "run").agg(F.count_distinct("day").alias("n"), F.max("day").alias("last"))
    current = F.max(F.when(F.col("last") >= F.date_sub(today, 1), F.col("n")))
    found = runs.groupBy(*row).agg(F.sum("n").alias("active_days"), F.coalesce(current, F.lit(0)).cast("int").alias("actual_current"),
                                   F.max("n").cast("int").alias("actual_longest"))
    right = F.col("current_streak").eqNullSafe(F.col("actual_current")) & F.col("longest_streak").eqNullSafe(F.col("actual_longest"))
    return found.select("user_id", "current_streak", "longest_streak", "active_days", "actual_current", "actual_longest", (~right).alias("wrong"))


def split_known_users(logs: DataFrame, users: DataFrame, auth: DataFrame) -> DataFrame:
    """Every check-in once, with ``known``: whether its user has an account or an identity.

    Only the ids are kept in memory for the join. Check-ins are then dealt by log_id, so no
    task sorts more than its even part of them.
    """
    ids = users.select(F.col("id").alias("pid")).unionAll(auth.select(F.col("id").alias("pid"))).distinct()
    marked = logs.join(ids.hint("shuffle_hash"), F.col("user_id") == F.col("pid"), "left").withColumn("known", F.col("pid").isNotNull()).drop("pid")
    return marked.repartition(tasks_for(logs), "log_id").dropDuplicates(["log_id"])


_SPREAD = 16


def checkins_by_plan(logs: DataFrame, periods: DataFrame) -> DataFrame:
    """Check-ins per month and plan, by the subscription period that was valid when each was written.

    Of several valid periods the one that started last counts, then the one with the greater
    period_id. Check-ins outside all periods have a NULL plan. A user's few periods are
    copied so that the check-ins of a very busy account are dealt to several tasks.
    """
    held = periods.where("started_at IS NOT NULL").groupBy("user_id").agg(
        F.sort_array(F.collect_list(F.struct("started_at", "period_id", "ended_at", "status")), asc=False).alias("held"))
    held = held.withColumn("deal", F.explode(F.sequence(F.lit(0), F.lit(_SPREAD - 1))))
    rows = logs.select("user_id", "created_at", "status", F.pmod(F.xxhash64("log_id"), F.lit(_SPREAD)).cast("int").alias("deal"))
    valid = F.filter("held", lambda p: (p["started_at"] <= F.col("created_at")) & (p["ended_at"].isNull() | (p["ended_at"] > F.col("created_at"))))
    planned = rows.join(held, ["user_id", "deal"], "left").select(
        "user_id", "status", F.trunc(utc_day("created_at"), "month").alias("month"), F.get(valid, F.lit(0))["status"].alias("plan"))
    kinds = ("on_time", "late", "missed")
    each = planned.groupBy("month", "plan", "user_id").agg(F.count(F.lit(1)).alias("n"), *[F.count_if(F.col("status") == k).alias(k) for k in kinds])
    months = each.groupBy("month", "plan").agg(F.sum("n").alias("checkins"), F.count(F.lit(1)).alias("users"), *[F.sum(k).alias(k) for k in kinds])
    return months.select("month", "plan", "checkins", "users", *[pct(k, "checkins", 1).alias(f"{k}_pct") for k in kinds])


def onboarding_funnel(users: DataFrame, auth: DataFrame, logs: DataFrame, periods: DataFrame, habit_days: int = 7) -> DataFrame:
    """How many of each month's new users reach each step, and the median hours from the step before.

    The steps are opened, account, checkin, habit (the first check-in on the seventh day with
    any) and paid. Each takes its earliest time not before the previous step's. Check-ins are
    first reduced to one per user and day; only on the day of the account itself does the
    exact time matter, and there each user and day is a join key of its own.
    """
    opened = users.select("id", F.col("created_at").alias("opened"))
    signed = auth.where(provider_of("raw_app_meta_data").isNotNull()).select(F.col("id").alias("aid"), F.col("created_at").alias("at"))
    account = (opened.join(signed, (F.col("id") == F.col("aid")) & (F.col("at") >= F.col("opened")))
               .groupBy("id").agg(F.min("at").alias("account")).withColumn("day", utc_day("account")))
    times = logs.select(F.col("user_id").alias("id"), utc_day("created_at").alias("day"), "created_at")
    same = times.join(account, ["id", "day"]).where("created_at >= account").groupBy("id").agg(F.min("created_at").alias("at"))
    later = (times.groupBy("id", "day").agg(F.min("created_at").alias("at")).join(account.select("id", F.col("day").alias("since")), "id")
             .where("day > since").select("id", "at"))
    days = same.unionAll(later).groupBy("id").agg(F.sort_array(F.collect_list("at")).alias("days"))
    active = days.select("id", F.get("days", F.lit(0)).alias("checkin"), F.get("days", F.lit(habit_days - 1)).alias("habit"))
    bills = periods.where("status IS NOT NULL AND status != 'free'").select(F.col("user_id").alias("pid"), "started_at")
    paid = (active.join(bills, (F.col("id") == F.col("pid")) & (F.col("started_at") >= F.col("habit")))
            .groupBy("id").agg(F.min("started_at").alias("paid")))
    reached = opened.join(account.drop("day"), "id", "left").join(active, "id", "left").join(paid, "id", "left")
    steps = ["opened", "account", "checkin", "habit", "paid"]
    hours = lambda a, b: F.ceil((F.unix_micros(b) - F.unix_micros(a)) / MICROS_PER_HOUR)
    rows = reached.select(F.trunc(utc_day("opened"), "month").alias("month"), F.inline(F.array(*[
        F.struct(F.lit(step).alias("step"), F.col(step).isNotNull().alias("here"), (hours(before, step) if before else F.lit(None).cast("long")).alias("hours"))
        for before, step in zip([None, *steps], steps)])))
    counts = rows.groupBy("month", "step").agg(F.count(F.lit(1)).alias("all"), F.count_if("here").alias("users"),
                                               F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY hours)").cast("long").alias("median_hours"))
    return counts.select("month", "step", "users", pct("users", "all", 1).alias("pct"), "median_hours")
