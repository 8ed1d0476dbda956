"""Report tables the dashboard draws: cards, stacked series, calendars, review feed.

These were chart-side calculations; here each is a table operator so any BI tool
can draw it. Date spines come from ``sequence`` over a fixed range (their size is
set by the range, not by the data) and are joined by broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from habitlens.functions.expressions import ratio, sunday_on_or_before, to_date
from habitlens.operators import feeds as FD
from habitlens.operators import product as P
from habitlens.sources import feeds as S

# Default Android all-time figures, used until a snapshot carries real ones.
PLAY_RATING_ALL_TIME = 4.82
PLAY_REVIEWS_ALL_TIME = 94261
# Calendar range of the commit and reach-out heat maps.
CALENDAR_START, CALENDAR_END = "2025-06-15", "2026-06-09"


def kpi_cards(users: DataFrame, logs: DataFrame, subs: DataFrame, ios_pages: DataFrame,
              snapshot: DataFrame, as_of, max_pages: int = 8) -> DataFrame:
    """The seven headline cards as ``(ord, metric, value)`` rows."""
    daily = P.daily_activity(logs, as_of)
    lt = P.log_user_totals(logs, as_of)
    series = daily.agg(F.struct(F.max_by("dau", "day").alias("dau"), F.count(F.lit(1)).alias("days")).alias("s")).scalar()
    ios = (S.read_ios_reviews(ios_pages, max_pages).where(F.col("rating").between(1, 5))
           .agg(ratio(F.sum("rating"), F.count(F.lit(1)), 2).alias("rating")))
    prev_dau = P.previous_kpi(snapshot, "dauLatest", "bigint")
    prev_rating = P.previous_kpi(snapshot, "rating", "double")
    wide = lt.select(
        users.agg(F.count(F.lit(1))).scalar().alias("app_opens"),
        "ever_active", "mau30",
        F.coalesce(series.getField("dau"), prev_dau.scalar()).alias("dau_latest"),
        F.coalesce(ios.scalar(), prev_rating.scalar()).alias("ios_rating"),
        (subs.agg(F.count_if(F.col("status").isNotNull()
                                      & (F.col("status") != F.lit("free"))))).scalar().alias("paying"),
        series.getField("days").alias("days_tracked"))
    cards = [("app_opens", F.col("app_opens")),
             ("activation_pct", P.pct("ever_active", "app_opens", 1)),
             ("mau30", F.col("mau30")), ("dau_latest", F.col("dau_latest")),
             ("ios_rating", F.col("ios_rating")), ("paying", F.col("paying")),
             ("days_tracked", F.col("days_tracked"))]
    return wide.select(F.inline(F.array(*[
        F.struct(F.lit(i + 1).alias("ord"), F.lit(name).alias("metric"),
                 c.cast("double").alias("value"))
        for i, (name, c) in enumerate(cards)])))


def stacked_series(wide: DataFrame, cols=("anon", "google", "apple"), key: str = "day") -> DataFrame:
    """Long form of a wide daily series with a running total across columns per day."""
    long = wide.select(key, F.inline(F.array(*[
        F.struct(F.lit(i + 1).alias("ord"), F.lit(c).alias("series"),
                 F.col(c).cast("long").alias("value"))
        for i, c in enumerate(cols)])))
    w = Window.partitionBy(key).orderBy("ord").rowsBetween(Window.unboundedPreceding, 0)
    return long.select(key, "ord", "series", "value",
                       F.sum("value").over(w).cast("long").alias("stacked"))


def calendar_cells(daily: DataFrame, start=CALENDAR_START, end=CALENDAR_END) -> DataFrame:
    """Daily counts on a Sunday-first calendar, scaled by the all-time maximum.

    ``daily`` holds ``(day, n)`` with ``day`` as date or ``yyyy-MM-dd`` text; text
    that is not a valid date is ignored. The maximum covers every day, inside the
    range or not, and is taken before clipping.
    """
    spark = daily.sparkSession
    d0, d1 = to_date(start), to_date(end)
    day_col = F.col("day")
    if dict(daily.dtypes)["day"] == "string":
        day_col = F.try_to_date(F.col("day"), "yyyy-MM-dd")
    counts = (daily.select(day_col.alias("day"), F.col("n").cast("long").alias("n"))
              .where(F.col("day").isNotNull())
              .groupBy("day").agg(F.sum("n").alias("n")))
    top = counts.agg(F.max("n"))
    spine = spark.range(1).select(F.explode(F.sequence(F.lit(d0), F.lit(d1))).alias("day"))
    first_sunday = sunday_on_or_before(F.lit(d0))
    j = F.broadcast(spine).join(counts.where(F.col("day").between(F.lit(d0), F.lit(d1))),
                                "day", "left")
    n = F.coalesce(F.col("n"), F.lit(0)).cast("long")
    mx = top.scalar()
    return j.select("day",
                    F.floor(F.datediff(sunday_on_or_before(F.col("day")), first_sunday) / 7)
                    .cast("int").alias("week"),
                    (F.dayofweek("day") - 1).cast("int").alias("weekday"),
                    n.alias("n"),
                    F.when(mx > 0, n / mx).otherwise(F.lit(0.0)).cast("double").alias("intensity"))


def series_calendars(daily: DataFrame, start=CALENDAR_START, end=CALENDAR_END) -> DataFrame:
    """Many daily series on the calendar of :func:`calendar_cells`, each scaled by its own maximum.

    ``daily`` holds ``(series, day, n)`` with ``day`` as a date. A row with a NULL day only
    names its series, so that one without counts gets its empty days too.
    """
    d0, d1 = to_date(start), to_date(end)
    counts = daily.groupBy("series", "day").agg(F.sum("n").alias("n"))
    top = counts.groupBy("series").agg(F.max(F.when(F.col("day").isNotNull(), F.col("n"))).alias("top"))
    cells = top.select("series", "top", F.explode(F.sequence(F.lit(d0), F.lit(d1))).alias("day")).join(counts, ["series", "day"], "left")
    week = F.datediff(sunday_on_or_before(F.col("day")), sunday_on_or_before(F.lit(d0))) / 7
    n = F.coalesce("n", F.lit(0)).cast("long")
    return cells.select("series", "day", week.cast("int").alias("week"), (F.dayofweek("day") - 1).cast("int").alias("weekday"), n.alias("n"),
                        F.when(F.col("top") > 0, n / F.col("top")).otherwise(F.lit(0.0)).alias("intensity"))


def review_feed(recent: DataFrame, publish_author: bool = False) -> DataFrame:
    """Both stores' recent reviews in one display schema with a subtitle."""
    def blank(c: Column) -> Column:
        return c.isNull() | (c == F.lit(""))

    store = F.col("store")
    device, author = F.col("device"), F.col("author")
    play_sub = F.when(~blank(device), device)
    if publish_author:
        play_sub = play_sub.when(~blank(author), author)
    play_sub = play_sub.otherwise(F.lit(""))
    subtitle = F.when(store == "ios", F.coalesce(F.col("territory"), F.lit(""))).otherwise(play_sub)
    title = F.when(store == "ios", F.coalesce(F.col("title"), F.lit(""))).otherwise(F.lit(""))
    return recent.select("store", "rank", "rating", subtitle.alias("subtitle"),
                         title.alias("title"), "body")


def carry_forward(snapshot: DataFrame, play_rating=PLAY_RATING_ALL_TIME,
                  play_reviews=PLAY_REVIEWS_ALL_TIME) -> DataFrame:
    """The fields no run recomputes, from the previous snapshot or defaults; one row."""
    spark = snapshot.sparkSession

    def field(section: str, path: str) -> Column:
        return P.json_number(snapshot, section, path)

    def nonzero(c: Column, cast: str, default) -> Column:
        v = c.try_cast(cast)
        return F.when(v.isNotNull() & (v != 0), v).otherwise(F.lit(default).cast(cast))

    return spark.range(1).select(
        field("kpis", "$.rating").try_cast("double").alias("kpi_rating"),
        field("kpis", "$.reviews").try_cast("bigint").alias("kpi_reviews"),
        nonzero(field("stores", "$.play.ratingAllTime"), "double", play_rating)
        .alias("play_rating_all_time"),
        nonzero(field("stores", "$.play.reviewsAllTime"), "bigint", play_reviews)
        .alias("play_reviews_all_time"))


def stores_section(ratings: DataFrame, carried: DataFrame) -> DataFrame:
    """Per store: rated reviews, mean, star counts and the carried Android all-time figures."""
    summary = FD.rating_summary(ratings)
    c = carried.select("play_rating_all_time", "play_reviews_all_time")
    play = F.col("store") == "play"
    return summary.select(
        "store", "reviews", "rating", "d1", "d2", "d3", "d4", "d5",
        F.when(play, c.select("play_rating_all_time").scalar()).cast("double").alias("rating_all_time"),
        F.when(play, c.select("play_reviews_all_time").scalar()).cast("bigint").alias("reviews_all_time"))
