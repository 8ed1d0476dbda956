"""Product metrics over users, identities, check-in logs and subscriptions.

Every operator takes DataFrames and an explicit ``as_of`` instant and never reads
the clock. Time bounds are literals compared with bare columns, so they reach the
Parquet scan as pushed filters. Distinct counts over the log are done by grouping
on ``user_id`` first: the partial (map-side) aggregate collapses a hot account to
one row per task before the shuffle, and no plan needs an ``Expand`` for several
distinct aggregates.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from habitlens.functions.expressions import (
    MICROS_PER_DAY, day_start, monday_of, pct, provider_of, ratio, to_date,
    to_instant, ts_lit, utc_day, utc_today, week_monday)
from habitlens.operators import coverage as C
from habitlens.sources.parsed import read_locations

CATEGORY_ORDER = ["fajr", "dhuhr", "asr", "maghrib", "isha"]
# Display labels of the check-in statuses, as the dashboard shows them.
STATUS_LABELS = {"on_time": "On time", "late": "Late", "missed": "Missed",
                 "menstruation": "Menstruation"}
# The activation panel: provider value, display label, in display order.
PANEL = [("anonymous", "Anonymous"), ("google", "Google"), ("apple", "Apple")]
COMPLETED_STATUSES = ["on_time", "late"]
# Retention windows: days after sign-up, inclusive bounds, and the age a cohort's
# latest sign-up must reach before the window is reported.
RETENTION_WINDOWS = {"d1": (1, 2, None), "d7": (7, 9, 9), "d30": (28, 31, 31)}
# Current-streak buckets: label and inclusive bounds (None = open).
STREAK_BUCKETS = [("0", 0, 0), ("1-2", 1, 2), ("3-6", 3, 6), ("7-13", 7, 13),
                  ("14-29", 14, 29), ("30-59", 30, 59), ("60+", 60, None)]


def _since(as_of, **delta) -> Column:
    return ts_lit(to_instant(as_of) - _dt.timedelta(**delta))


def _one_row(spark, **cols: Column) -> DataFrame:
    return spark.range(1).select(*[c.alias(n) for n, c in cols.items()])


# --------------------------------------------------------------------------- KPIs

def user_activity(logs: DataFrame, as_of) -> DataFrame:
    """Per user: check-ins of the last 24 hours and the latest ``created_at``.

    One shuffle on ``user_id`` with map-side partial aggregation. The refresh job
    writes it once and hands it to every section that needs the set of active
    users, so the whole log is scanned for them only once.
    """
    return (logs.groupBy("user_id")
            .agg(F.count_if(F.col("created_at") >= _since(as_of, hours=24)).alias("c24"),
                 F.max("created_at").alias("last")))


def log_user_totals(logs: DataFrame, as_of, per_user: DataFrame | None = None) -> DataFrame:
    """One pass over the log: ever-active users, 24-hour check-ins, 30-day actives."""
    per_user = user_activity(logs, as_of) if per_user is None else per_user
    return per_user.agg(F.count(F.lit(1)).alias("ever_active"),
                        F.coalesce(F.sum("c24"), F.lit(0)).cast("long").alias("checkins24"),
                        F.count_if(F.col("last") >= _since(as_of, days=30)).alias("mau30"))


def kpi_totals(users: DataFrame, auth: DataFrame, logs: DataFrame, subs: DataFrame,
               as_of, per_user: DataFrame | None = None) -> DataFrame:
    """Headline counts at ``as_of``; each table is counted whole and on its own.

    The log aggregate is the driving one-row frame; the other tables enter as
    uncorrelated scalar subqueries, so each table is scanned exactly once.
    """
    return log_user_totals(logs, as_of, per_user).select(
        users.agg(F.count(F.lit(1))).scalar().alias("app_opens"),
        auth.agg(F.count_if(provider_of("raw_app_meta_data").isNotNull())).scalar().alias("accounts"),
        "ever_active", "checkins24", "mau30",
        subs.agg(F.count_if(F.col("status").isNotNull()
                            & (F.col("status") != F.lit("free")))).scalar().alias("paying"))


def kpi_ratios(totals: DataFrame) -> DataFrame:
    """Activation share, never-active users and the 30-day active shares."""
    return totals.select(
        pct("ever_active", "app_opens", 1).alias("activation_pct"),
        (F.col("app_opens") - F.col("ever_active")).cast("long").alias("leaked"),
        pct("mau30", "ever_active", 1).alias("active30_pct"),
        pct("mau30", "app_opens", 1).alias("mau_share_pct"))


def leak_split(users: DataFrame, logs: DataFrame) -> DataFrame:
    """App opens split into users ever active and never active, with shares."""
    spark = users.sparkSession
    base = _one_row(spark,
                    app_opens=users.agg(F.count(F.lit(1))).scalar(),
                    ever_active=logs.agg(F.count_distinct("user_id")).scalar())
    rows = base.select(F.inline(F.array(
        F.struct(F.lit("active").alias("label"), F.col("ever_active").alias("n"),
                 F.col("app_opens").alias("total")),
        F.struct(F.lit("leaked").alias("label"),
                 (F.col("app_opens") - F.col("ever_active")).alias("n"),
                 F.col("app_opens").alias("total")))))
    return rows.select("label", F.col("n").cast("long").alias("n"), pct("n", "total", 2).alias("pct"))


# --------------------------------------------------------------------------- daily series

def daily_activity(logs: DataFrame, as_of, days: int = 90) -> DataFrame:
    """Distinct users and check-ins per UTC ``created_at`` day, today excluded."""
    rows = logs.where((F.col("created_at") >= _since(as_of, days=days))
                      & (F.col("created_at") < ts_lit(day_start(as_of))))
    per_user = (rows.groupBy(utc_day("created_at").alias("day"), "user_id")
                .agg(F.count(F.lit(1)).alias("c")))
    return per_user.groupBy("day").agg(F.count(F.lit(1)).alias("dau"),
                                       F.sum("c").cast("long").alias("checkins"))


def previous_kpi(snapshot: DataFrame, field: str, cast: str) -> DataFrame:
    """One-row frame with a field of the previous ``kpis`` payload (NULL if absent)."""
    spark = snapshot.sparkSession
    prev = (snapshot.where(F.col("section") == F.lit("kpis"))
            .agg(F.max(F.get_json_object("payload", f"$.{field}")).alias("v")))
    return _one_row(spark, v=prev.scalar().try_cast(cast))


def dau_latest(daily: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Latest day's distinct users, else the previous snapshot's ``dauLatest``."""
    fallback = previous_kpi(snapshot, "dauLatest", "bigint")
    latest = daily.agg(F.max("day").alias("day"), F.max_by("dau", "day").alias("dau"))
    return latest.select("day", F.coalesce(F.col("dau"), fallback.scalar()).cast("long")
                         .alias("dau_latest"))


def signups_by_provider(users: DataFrame, auth: DataFrame, as_of, days: int = 140) -> DataFrame:
    """Daily sign-ups split by identity provider (users without identity are left out)."""
    u = users.where((F.col("created_at") >= _since(as_of, days=days))
                    & (F.col("created_at") < ts_lit(day_start(as_of))))
    a = auth.select(F.col("id"), provider_of("raw_app_meta_data").alias("provider"))
    j = u.select("id", "created_at").join(a, "id", "inner")
    p = F.col("provider")
    return (j.groupBy(utc_day("created_at").alias("day"))
            .agg(F.count_if(p.isNull()).alias("anon"),
                 F.count_if(p == F.lit("google")).alias("google"),
                 F.count_if(p == F.lit("apple")).alias("apple")))


def status_counts(logs: DataFrame, as_of, days: int = 30) -> DataFrame:
    rows = logs.where(F.col("created_at") >= _since(as_of, days=days))
    return rows.groupBy("status").agg(F.count(F.lit(1)).alias("n"))


def outcome_counts(logs: DataFrame, as_of, days: int = 30,
                   labels: dict[str, str] | None = None) -> DataFrame:
    """Check-ins of the last ``days`` by status with display labels, largest first."""
    labels = STATUS_LABELS if labels is None else labels
    lookup = F.create_map(*[F.lit(x) for kv in labels.items() for x in kv])
    counts = status_counts(logs, as_of, days)
    w = Window.orderBy(F.col("n").desc(), F.col("status").asc())
    return counts.select("status",
                         F.coalesce(F.try_element_at(lookup, F.col("status")), F.col("status"))
                         .alias("label"),
                         "n", F.row_number().over(w).alias("rank"))


def shares_within(df: DataFrame, col: str = "n", by=(), places: int = 2) -> DataFrame:
    """Each row's share of ``col`` within its ``by`` group, to ``places`` decimals.

    Meant for aggregated rows (one per slice), so a group's rows fit in one task.
    """
    total = F.sum(col).over(Window.partitionBy(*by)) if by else F.sum(col).over(Window.partitionBy())
    return df.withColumn("pct", pct(F.col(col), total, places))


def share_of_total(logs: DataFrame, as_of, days: int = 30) -> DataFrame:
    """Each status's share of the last ``days`` of check-ins, to two places."""
    return shares_within(status_counts(logs, as_of, days)).select("status", "n", "pct")


def series_peak(daily: DataFrame, columns=("dau", "checkins"), by=()) -> DataFrame:
    """Maximum of each series column and the earliest day reaching it, per ``by`` group.

    One aggregation serves every column: ``min_by`` ordered by ``(-value, day)``
    picks the earliest day of the maximum, and NULL values are left out.
    """
    aggs = []
    for c in columns:
        order = F.when(F.col(c).isNotNull(), F.struct((-F.col(c)).alias("neg"), F.col("day")))
        aggs += [F.max(c).alias(f"{c}__value"), F.min_by("day", order).alias(f"{c}__day")]
    g = daily.groupBy(*by).agg(*aggs)
    return g.select(*by, F.inline(F.array(*[
        F.struct(F.lit(c).alias("series"), F.col(f"{c}__day").alias("day"),
                 F.col(f"{c}__value").cast("long").alias("value")) for c in columns])))


# --------------------------------------------------------------------------- activation

def _active_ids(logs: DataFrame, per_user: DataFrame | None = None) -> DataFrame:
    if per_user is not None:
        return per_user.select(F.col("user_id").alias("aid"))
    return logs.select(F.col("user_id").alias("aid")).distinct()


def activation_by_provider(auth: DataFrame, logs: DataFrame,
                           per_user: DataFrame | None = None) -> DataFrame:
    """Share of identities with any check-in, per provider (missing = ``anonymous``)."""
    ids = auth.select("id", F.coalesce(provider_of("raw_app_meta_data"), F.lit("anonymous"))
                      .alias("provider"))
    j = ids.join(_active_ids(logs, per_user), ids["id"] == F.col("aid"), "left")
    g = j.groupBy("provider").agg(F.count(F.lit(1)).alias("n"), F.count("aid").alias("active"))
    return g.select("provider", "n", "active", pct("active", "n", 1).alias("pct"))


def provider_panel(activation: DataFrame, panel=PANEL) -> DataFrame:
    """The fixed three-row activation panel, zero-filled, other providers dropped."""
    spark = activation.sparkSession
    dim = spark.createDataFrame([(i + 1, p, lbl) for i, (p, lbl) in enumerate(panel)],
                                "ord int, provider string, label string")
    j = F.broadcast(dim).join(activation, "provider", "left")
    return j.select("ord", "label", F.coalesce("pct", F.lit(0.0)).alias("pct"),
                    F.coalesce("n", F.lit(0)).cast("long").alias("n"))


def cohort_activation(users: DataFrame, logs: DataFrame, since="2026-02-01",
                      per_user: DataFrame | None = None) -> DataFrame:
    """Share of each sign-up month (from ``since``) whose users have any check-in."""
    u = users.where(F.col("created_at") >= ts_lit(since)).select("id", "created_at")
    j = u.join(_active_ids(logs, per_user), u["id"] == F.col("aid"), "left")
    g = (j.groupBy(F.trunc(utc_day("created_at"), "month").alias("month"))
         .agg(F.count(F.lit(1)).alias("users"), F.count("aid").alias("active")))
    return g.select("month", F.date_format("month", "MMM").alias("label"), "users", "active",
                    pct("active", "users", 1).alias("pct"))


def subscription_conversion(users: DataFrame, subs: DataFrame, since="2026-02-01") -> DataFrame:
    """Share of each sign-up month (from ``since``) holding a subscription that is not free.

    Paying users are reduced to distinct ids before the join, so a user with many
    subscriptions counts once.
    """
    paying = (subs.where(F.col("status").isNotNull() & (F.col("status") != F.lit("free")))
              .select(F.col("user_id").alias("pid")).distinct())
    u = users.where(F.col("created_at") >= ts_lit(since)).select("id", "created_at")
    j = u.join(paying, u["id"] == F.col("pid"), "left")
    g = (j.groupBy(F.trunc(utc_day("created_at"), "month").alias("month"))
         .agg(F.count(F.lit(1)).alias("users"), F.count("pid").alias("paying")))
    return g.select("month", "users", "paying", pct("paying", "users", 1).alias("pct"))


# --------------------------------------------------------------------------- retention

def user_retention(users: DataFrame, logs: DataFrame, as_of, weeks: int | None = 10,
                   windows=None, statuses=None) -> DataFrame:
    """Each user of the weekly cohorts with the sign-up day and whether each window was reached.

    Logs are filtered and reduced to distinct (user, date) pairs before the join, so a
    heavy account contributes at most one row per date.
    """
    windows = RETENTION_WINDOWS if windows is None else windows
    statuses = COMPLETED_STATUSES if statuses is None else statuses
    today = utc_today(as_of)
    this_monday = week_monday(today)
    cond = F.col("created_at") < ts_lit(this_monday)
    lo_date = None
    if weeks is not None:
        start = this_monday - _dt.timedelta(weeks=weeks)
        cond = cond & (F.col("created_at") >= ts_lit(start))
        lo_date = start + _dt.timedelta(days=min(lo for lo, _, _ in windows.values()))
    cohorts = (users.where(cond)
               .select(F.col("id").alias("user_id"), utc_day("created_at").alias("signup")))
    lcond = F.col("status").isin(*statuses) & (F.col("activity_date") <= F.lit(today))
    if lo_date is not None:
        lcond = lcond & (F.col("activity_date") >= F.lit(lo_date))
    pairs = (logs.where(lcond).select(F.col("user_id").alias("pid"), "activity_date").distinct())
    # Only dates inside some window can matter, so the range goes into the join
    # condition: users keep their row (left join) and the aggregate sees at most
    # one row per user and day of the windows.
    first = min(lo for lo, _, _ in windows.values())
    last = max(hi for _, hi, _ in windows.values())
    j = cohorts.join(pairs, (F.col("pid") == F.col("user_id"))
                     & F.col("activity_date").between(F.date_add("signup", first),
                                                      F.date_add("signup", last)), "left")
    off = F.datediff(F.col("activity_date"), F.col("signup"))
    return (j.groupBy("user_id", "signup")
            .agg(*[F.bool_or(off.between(lo, hi)).alias(name)
                   for name, (lo, hi, _) in windows.items()]))


def retention_shares(groups: DataFrame, as_of, keys: list[str], windows=None) -> DataFrame:
    """Retained users of each group in percent, NULL until ``latest`` (sign-up) is old enough."""
    age = F.datediff(F.lit(utc_today(as_of)), F.col("latest"))
    out = [*map(F.col, keys), F.col("size")]
    for name, (_, _, gate) in (RETENTION_WINDOWS if windows is None else windows).items():
        v = pct(F.col(f"{name}_n"), F.col("size"), 1)
        out.append((v if gate is None else F.when(age >= gate, v)).alias(name))
    return groups.select(*out)


def cohort_retention(users: DataFrame, logs: DataFrame, as_of, weeks: int | None = 10,
                     windows=None, statuses=None) -> DataFrame:
    """D1/D7/D30 retention of weekly sign-up cohorts.

    ``weeks`` complete Monday weeks before the week of ``as_of`` (all earlier weeks
    when ``None``). A cohort's D7 and D30 stay NULL until its latest sign-up is old
    enough.
    """
    windows = RETENTION_WINDOWS if windows is None else windows
    g = (user_retention(users, logs, as_of, weeks, windows, statuses)
         .groupBy(monday_of("signup").alias("cohort_week"))
         .agg(F.count(F.lit(1)).alias("size"), F.max("signup").alias("latest"),
              *[F.count_if(F.col(name)).alias(f"{name}_n") for name in windows]))
    return retention_shares(g, as_of, ["cohort_week"], windows)


# --------------------------------------------------------------------------- distributions

def top_countries(location_cache: DataFrame, k: int = 15) -> DataFrame:
    """Top ``k`` (country, code) groups among rows carrying a country, with shares."""
    valid = read_locations(location_cache).where("valid")
    g = valid.groupBy("country", "country_code").agg(F.count(F.lit(1)).alias("cnt"))
    total = valid.agg(F.count(F.lit(1)))
    order = [F.col("cnt").desc(), F.col("country").asc(), F.col("country_code").asc_nulls_first()]
    top = g.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"),
                      "country", "country_code", "cnt",
                      pct(F.col("cnt"), total.scalar(), 2).alias("pct"))


def _bucket(c: Column, lo, hi) -> Column:
    return (c >= lo) if hi is None else c.between(lo, hi)


def streak_histogram(streaks: DataFrame, buckets=STREAK_BUCKETS) -> DataFrame:
    """Users per current-streak bucket; empty buckets give 0."""
    c = F.col("current_streak")
    wide = streaks.agg(*[F.count_if(_bucket(c, lo, hi)).alias(f"b{i}")
                         for i, (_, lo, hi) in enumerate(buckets)])
    return wide.select(F.inline(F.array(*[
        F.struct(F.lit(i + 1).alias("ord"), F.lit(lbl).alias("label"),
                 F.col(f"b{i}").cast("long").alias("users"))
        for i, (lbl, _, _) in enumerate(buckets)])))


def streak_summary(streaks: DataFrame, thresholds=(7, 30)) -> DataFrame:
    """Tail counts and shares for each threshold, plus the longest streak."""
    c = F.col("current_streak")
    a, b = thresholds
    agg = streaks.agg(F.count(F.lit(1)).alias("total_users"),
                      F.count_if(c >= a).alias("ge_a"), F.count_if(c >= b).alias("ge_b"),
                      F.max("longest_streak").alias("max_longest"))
    return agg.select("total_users",
                      F.col("ge_a").alias(f"ge{a}"), pct("ge_a", "total_users", 1).alias(f"pct_ge{a}"),
                      F.col("ge_b").alias(f"ge{b}"), pct("ge_b", "total_users", 1).alias(f"pct_ge{b}"),
                      F.col("max_longest").cast("int").alias("max_longest"))


def category_quality(logs: DataFrame, as_of, days: int = 30, order=CATEGORY_ORDER) -> DataFrame:
    """Status mix per category over the ``days + 1`` activity dates ending today."""
    today = utc_today(as_of)
    rows = logs.where(F.col("activity_date").between(F.lit(today - _dt.timedelta(days=days)),
                                                     F.lit(today)))
    s = F.col("status")
    g = rows.groupBy("category").agg(F.count(F.lit(1)).alias("total"),
                                     F.count_if(s == "on_time").alias("on_time"),
                                     F.count_if(s == "late").alias("late"),
                                     F.count_if(s == "missed").alias("missed"))
    pos = F.array_position(F.array(*[F.lit(x) for x in order]), F.col("category")).cast("int")
    known = pos > 0
    w = Window.partitionBy(known).orderBy("category")
    ord_ = F.when(known, pos).otherwise(F.lit(len(order)) + F.row_number().over(w))
    return g.select(ord_.cast("int").alias("ord"), "category", "total",
                    pct("on_time", "total", 1).alias("on_time_pct"),
                    pct("late", "total", 1).alias("late_pct"),
                    pct("missed", "total", 1).alias("missed_pct"))


# --------------------------------------------------------------------------- stickiness

def stickiness(logs: DataFrame, as_of, window: int = 30) -> DataFrame:
    """Yesterday's distinct users over those of the ``window`` days ending yesterday."""
    anchor = utc_today(as_of) - _dt.timedelta(days=1)
    rows = logs.where(F.col("activity_date").between(
        F.lit(anchor - _dt.timedelta(days=window - 1)), F.lit(anchor)))
    per_user = rows.groupBy("user_id").agg(F.max("activity_date").alias("last"))
    agg = per_user.agg(F.count_if(F.col("last") == F.lit(anchor)).alias("dau"),
                       F.count(F.lit(1)).alias("mau"))
    return agg.select(F.lit(anchor).alias("anchor"), "dau", "mau",
                      ratio("dau", "mau", 3).alias("dau_mau"))


def stickiness_series(logs: DataFrame, as_of, points: int = 8, step: int = 7,
                      window: int = 30) -> DataFrame:
    """Stickiness at yesterday and ``points - 1`` earlier anchors ``step`` days apart.

    The log is reduced to one row per user and date first. Each of those is mapped
    arithmetically to the (at most ``ceil(window/step)``) anchors whose trailing window
    holds its date, so the log is scanned once and no join against the anchors is needed.
    """
    spark = logs.sparkSession
    end = utc_today(as_of) - _dt.timedelta(days=1)
    first = end - _dt.timedelta(days=step * (points - 1) + window - 1)
    rows = logs.where(F.col("activity_date").between(F.lit(first), F.lit(end)))
    back = F.datediff(F.lit(end), F.col("activity_date"))
    k_lo = F.greatest(F.lit(0), F.ceil((back - F.lit(window - 1)) / F.lit(step)).cast("int"))
    k_hi = F.least(F.lit(points - 1), F.floor(back / F.lit(step)).cast("int"))
    hits = (rows.select("user_id", "activity_date").distinct()
            .select("user_id", "activity_date", k_lo.alias("k_lo"), k_hi.alias("k_hi"))
            .where(F.col("k_lo") <= F.col("k_hi"))
            .select("user_id", "activity_date",
                    F.explode(F.sequence("k_lo", "k_hi")).alias("k")))
    anchor = F.date_sub(F.lit(end), F.col("k") * F.lit(step))
    per_user = (hits.groupBy("k", "user_id")
                .agg(F.max(F.col("activity_date") == anchor).alias("on_anchor")))
    agg = per_user.groupBy("k").agg(F.count_if("on_anchor").alias("dau"),
                                    F.count(F.lit(1)).alias("mau"))
    spine = spark.range(points, numPartitions=1).select(F.col("id").cast("int").alias("k"))
    j = F.broadcast(spine).join(agg, "k", "left")
    return j.select(F.date_sub(F.lit(end), F.col("k") * F.lit(step)).alias("week_end"),
                    F.coalesce("dau", F.lit(0)).cast("long").alias("dau"),
                    F.coalesce("mau", F.lit(0)).cast("long").alias("mau")).select(
        "week_end", "dau", "mau", ratio("dau", "mau", 3).alias("dau_mau"))


def stickiness_history(logs: DataFrame, start, end, window: int = 30) -> DataFrame:
    """Exact stickiness for every date of ``[start, end]``, each on its own window.

    One pass: distinct (user, date) pairs, one window per user that finds the
    merged runs of 30-day coverage, and per-anchor sums of run boundaries (MAU,
    cumulative) and of the pairs themselves (DAU).
    """
    d0, d1 = to_date(start), to_date(end)
    n = (d1 - d0).days + 1
    rows = logs.where(F.col("activity_date").between(
        F.lit(d0 - _dt.timedelta(days=window - 1)), F.lit(d1)))
    pairs = (rows.select("user_id", F.datediff("activity_date", F.lit(d0)).alias("lo")).distinct()
             .withColumn("hi", F.col("lo") + F.lit(window - 1)))
    runs = C.with_runs(pairs, "user_id", "lo", "hi")
    measures = ["mau", "dau"]
    events = F.concat(C.coverage_events("mau", measures),
                      F.array(C.event(F.col("lo"), measures, dau=F.lit(1))))
    counts = C.sum_events(runs, events, measures, ["mau"], n)
    return counts.select(F.date_add(F.lit(d0), F.col("idx")).alias("day"), "dau", "mau",
                         ratio("dau", "mau", 3).alias("dau_mau"))


def weekly_active_users(logs: DataFrame, start, end) -> DataFrame:
    """Distinct users and check-ins per Monday week of ``activity_date``.

    Every week whose Monday lies from the week of ``start`` to the week of ``end``
    is returned, weeks without logs as zeros. Grouping by (week, user) first keeps a
    heavy account to one row per task and week before the shuffle.
    """
    spark = logs.sparkSession
    w0, w1 = week_monday(to_date(start)), week_monday(to_date(end))
    rows = logs.where(F.col("activity_date").between(F.lit(w0), F.lit(w1 + _dt.timedelta(days=6))))
    per_user = (rows.groupBy(monday_of("activity_date").alias("week"), "user_id")
                .agg(F.count(F.lit(1)).alias("c")))
    g = per_user.groupBy("week").agg(F.count(F.lit(1)).alias("wau"),
                                     F.sum("c").cast("long").alias("checkins"))
    spine = spark.range(1).select(F.explode(F.sequence(F.lit(w0), F.lit(w1), F.expr("INTERVAL 7 DAYS")))
                                  .alias("week"))
    return (F.broadcast(spine).join(g, "week", "left")
            .select("week", F.coalesce("wau", F.lit(0)).cast("long").alias("wau"),
                    F.coalesce("checkins", F.lit(0)).cast("long").alias("checkins")))


# --------------------------------------------------------------------------- approximate

def approx_daily_activity(logs: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Daily check-ins (exact) and HyperLogLog++ distinct users per ``created_at`` day."""
    g = logs.groupBy(utc_day("created_at").alias("day")).agg(
        F.approx_count_distinct("user_id", rsd).alias("dau"),
        F.count(F.lit(1)).alias("checkins"))
    return g.select("day", F.greatest(F.col("dau"), F.lit(1)).cast("long").alias("dau"),
                    "checkins")


def approx_stickiness_history(logs: DataFrame, start, end, window: int = 30,
                              lg_k: int = 14) -> DataFrame:
    """Stickiness for every date of a range from per-day HLL sketches.

    The log is reduced to one sketch per activity date (map-side partial
    aggregation, so no per-user shuffle); each anchor's MAU is the union of the
    ``window`` daily sketches before it. Only days x window sketches move.
    """
    spark = logs.sparkSession
    d0, d1 = to_date(start), to_date(end)
    n = (d1 - d0).days + 1
    rows = logs.where(F.col("activity_date").between(
        F.lit(d0 - _dt.timedelta(days=window - 1)), F.lit(d1)))
    daily = (rows.groupBy(F.datediff("activity_date", F.lit(d0)).alias("x"))
             .agg(F.hll_sketch_agg("user_id", lg_k).alias("sk")))
    served = daily.select("sk", "x", F.explode(F.sequence(
        F.greatest(F.col("x"), F.lit(0)),
        F.least(F.col("x") + F.lit(window - 1), F.lit(n - 1)))).alias("idx"))
    mau = served.groupBy("idx").agg(F.hll_sketch_estimate(F.hll_union_agg("sk", True)).alias("mau"))
    dau = daily.where(F.col("x") >= 0).select(F.col("x").alias("idx"),
                                               F.hll_sketch_estimate("sk").alias("dau"))
    spine = spark.range(n, numPartitions=1).select(F.col("id").cast("int").alias("idx"))
    j = spine.join(mau, "idx", "left").join(dau, "idx", "left")
    return j.select(F.date_add(F.lit(d0), F.col("idx")).alias("day"),
                    F.coalesce("dau", F.lit(0)).cast("long").alias("dau"),
                    F.coalesce("mau", F.lit(0)).cast("long").alias("mau")).select(
        "day", "dau", "mau", ratio("dau", "mau", 3).alias("dau_mau"))


# --------------------------------------------------------------------------- backfill

def kpi_history(users: DataFrame, auth: DataFrame, logs: DataFrame, start, end,
                hour: int = 12) -> DataFrame:
    """Headline counts as of ``hour``:00 UTC on every date of ``[start, end]``.

    Each row is placed on the first anchor at or after it (an integer index
    ``k``). The log is scanned once: rows are reduced to ``(user, k, on_anchor,
    rows)``, then one window per user yields first activity (ever active), the
    merged 30-day coverage runs (MAU) and the 24-hour row counts, all summed per
    anchor. Sign-ups and identities are running sums of their own first anchors.
    """
    spark = users.sparkSession
    d0, d1 = to_date(start), to_date(end)
    n = (d1 - d0).days + 1
    t0 = _dt.datetime(d0.year, d0.month, d0.day, hour, tzinfo=_dt.timezone.utc)
    t0_micros = int((t0 - _dt.datetime(1970, 1, 1, tzinfo=_dt.timezone.utc)).total_seconds()) * 1_000_000
    t_last = t0 + _dt.timedelta(days=n - 1)

    def first_anchor(c: str) -> Column:
        diff = F.unix_micros(F.col(c)) - F.lit(t0_micros)
        q = F.floor(diff / F.lit(MICROS_PER_DAY))
        exact = diff == q * F.lit(MICROS_PER_DAY)
        return F.when(exact, q).otherwise(q + 1).cast("int")

    def on_anchor(c: str) -> Column:
        return ((F.unix_micros(F.col(c)) - F.lit(t0_micros)) % F.lit(MICROS_PER_DAY)) == 0

    bound = F.col("created_at") <= ts_lit(t_last)
    zero = F.lit(0)

    def cumulative(df: DataFrame, name: str) -> DataFrame:
        ev = F.array(C.event(F.greatest(first_anchor("created_at"), zero), [name], **{name: F.lit(1)}))
        return C.sum_events(df, ev, [name], [name], n)

    app_opens = cumulative(users.where(bound), "app_opens")
    accounts = cumulative(auth.where(bound & provider_of("raw_app_meta_data").isNotNull()), "accounts")
    per_user = (logs.where(bound)
                .groupBy("user_id", first_anchor("created_at").alias("lo"),
                         on_anchor("created_at").alias("exact"))
                .agg(F.count(F.lit(1)).alias("c"))
                .withColumn("hi", F.col("lo") + F.when(F.col("exact"), 30).otherwise(29)))
    runs = C.with_runs(per_user, "user_id", "lo", "hi")
    first_row = F.row_number().over(Window.partitionBy("user_id").orderBy("lo", "hi")) == 1
    measures = ["ever_active", "mau30", "checkins24"]
    events = F.concat(
        C.coverage_events("mau30", measures),
        F.array(F.when(F.col("first"), C.event(F.greatest(F.col("lo"), zero), measures, ever_active=F.lit(1))),
                C.event(F.col("lo"), measures, checkins24=F.col("c")),
                F.when(F.col("exact"), C.event(F.col("lo") + 1, measures, checkins24=F.col("c")))))
    activity = C.sum_events(runs.withColumn("first", first_row), events, measures,
                            ["ever_active", "mau30"], n)
    out = app_opens.join(accounts, "idx").join(activity, "idx")
    return out.select(F.date_add(F.lit(d0), F.col("idx")).alias("day"), "app_opens", "accounts",
                      "ever_active", "checkins24", "mau30")


# --------------------------------------------------------------------------- sections

def kpis_section(users: DataFrame, auth: DataFrame, logs: DataFrame, subs: DataFrame,
                 snapshot: DataFrame, as_of, per_user: DataFrame | None = None,
                 daily: DataFrame | None = None) -> DataFrame:
    """Every field of the ``kpis`` section in one row (rating/reviews carried).

    ``per_user`` (:func:`user_activity`) and ``daily`` (:func:`daily_activity`) may
    be passed in when already computed for the same ``as_of``.
    """
    t = kpi_totals(users, auth, logs, subs, as_of, per_user)
    latest = dau_latest(daily_activity(logs, as_of) if daily is None else daily, snapshot)
    rating = previous_kpi(snapshot, "rating", "double")
    reviews = previous_kpi(snapshot, "reviews", "bigint")
    return t.select(
        "app_opens", "accounts", pct("ever_active", "app_opens", 1).alias("activation_pct"),
        "mau30", "checkins24", rating.scalar().alias("rating"), reviews.scalar().alias("reviews"),
        "paying", latest.select("dau_latest").scalar().alias("dau_latest"), "ever_active",
        (F.col("app_opens") - F.col("ever_active")).cast("long").alias("leaked"),
        pct("mau30", "ever_active", 1).alias("active30"))


def json_number(snapshot: DataFrame, section: str, path: str) -> Column:
    """Scalar subquery: a field of one section's payload."""
    return (snapshot.where(F.col("section") == F.lit(section))
                   .agg(F.max(F.get_json_object("payload", path)))).scalar()

