"""Roll-ups of the landed feeds: commits, store reviews, staff activity, vitals.

Inputs are the flattened rows of :mod:`habitlens.sources.feeds`. Every
aggregation is a ``groupBy`` with map-side partial aggregation; fixed dimensions
(star ratings, configured repositories, stores) are tiny literal tables joined by
broadcast so empty cells come out as zeros.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from habitlens.functions.expressions import ratio, round_decimal, utc_today
from habitlens.sources import feeds as S

# Repositories whose commits the dashboard charts, in display order.
REPOS = ["tallyhouse/habit-mobile", "tallyhouse/habit-backend", "northloop/habit-website",
         "tallyhouse/habit-dashboard"]
STORES = ["ios", "play"]
# Change types of the staff activity sheet that are not edits.
EXCLUDED_CHANGES = ("system", "error")


def _day_prefix(c: Column) -> Column:
    return F.substring(c, 1, 10)


# --------------------------------------------------------------------------- commits

def commits_daily(commits: DataFrame) -> DataFrame:
    """Commits per first ten characters of the author date text (no zone change)."""
    return (commits.where(F.col("author_date").isNotNull())
            .groupBy(_day_prefix(F.col("author_date")).alias("day"))
            .agg(F.count(F.lit(1)).alias("n")))


def commits_per_repo(commits: DataFrame, repos=REPOS) -> DataFrame:
    """Commits per configured repository, zeros included, owner prefix removed."""
    spark = commits.sparkSession
    dim = spark.createDataFrame([(i + 1, r) for i, r in enumerate(repos)], "ord int, repo string")
    counts = commits.groupBy("repo").agg(F.count(F.lit(1)).alias("n"))
    j = F.broadcast(dim).join(counts, "repo", "left")
    name = F.substring(F.col("repo"), F.instr(F.col("repo"), "/") + 1, 1 << 30)
    return j.select("ord", name.alias("name"), F.coalesce("n", F.lit(0)).cast("long").alias("n"))


def commit_totals(commits: DataFrame) -> DataFrame:
    """Total commits and distinct author days."""
    return commits.agg(F.count(F.lit(1)).alias("total"),
                       F.count_distinct(_day_prefix(F.col("author_date"))).alias("active_days"))


# --------------------------------------------------------------------------- reviews

def store_ratings(ios_pages: DataFrame, play_pages: DataFrame, max_pages: int = 8,
                  max_rows: int = 100) -> DataFrame:
    """Every landed review's (store, rating), repeats across runs included."""
    ios = S.read_ios_reviews(ios_pages, max_pages).select(F.lit("ios").alias("store"), "rating")
    play = S.read_play_reviews(play_pages, max_rows).select(F.lit("play").alias("store"), "rating")
    return ios.unionByName(play)


def _rated(ratings: DataFrame) -> DataFrame:
    return ratings.where(F.col("rating").between(1, 5))


def rating_histogram(ratings: DataFrame, stores=STORES) -> DataFrame:
    """Reviews per store and star (1 to 5), zero-filled; unrated reviews skipped."""
    spark = ratings.sparkSession
    dim = spark.createDataFrame([(s, k) for s in stores for k in range(1, 6)],
                                "store string, stars int")
    counts = (_rated(ratings).groupBy("store", F.col("rating").alias("stars"))
              .agg(F.count(F.lit(1)).alias("n")))
    j = F.broadcast(dim).join(counts, ["store", "stars"], "left")
    return j.select("store", "stars", F.coalesce("n", F.lit(0)).cast("long").alias("n"))


def rating_summary(ratings: DataFrame, stores=STORES) -> DataFrame:
    """Rated reviews per store, their mean to two places, and the star distribution."""
    spark = ratings.sparkSession
    dim = spark.createDataFrame([(s,) for s in stores], "store string")
    r = F.col("rating")
    g = (_rated(ratings).groupBy("store")
         .agg(F.count(F.lit(1)).alias("reviews"), F.sum(r).alias("total"),
              *[F.count_if(r == k).alias(f"d{k}") for k in range(1, 6)]))
    j = F.broadcast(dim).join(g, "store", "left")
    return j.select("store", F.coalesce("reviews", F.lit(0)).cast("long").alias("reviews"),
                    ratio(F.col("total"), F.col("reviews"), 2).alias("rating"),
                    *[F.coalesce(f"d{k}", F.lit(0)).cast("long").alias(f"d{k}") for k in range(1, 6)])


def _latest_run(pages: DataFrame) -> DataFrame:
    """The run with the greatest fetch time (ties to the greater run id), one row."""
    return pages.agg(F.max_by("run_id", F.struct("fetched_at", "run_id")).alias("run_id"))


def _cut(c: Column, chars: int) -> Column:
    return F.coalesce(F.substring(c, 1, chars), F.lit(""))


def recent_ios(ios_pages: DataFrame, k: int = 6, chars: int = 120) -> DataFrame:
    """The first ``k`` iOS reviews of the latest run, in feed order."""
    return (ios_pages.join(F.broadcast(_latest_run(ios_pages)), "run_id", "left_semi")
            .select("page_no", F.posexplode("data").alias("p", "r"))
            .orderBy("page_no", "p").limit(k)
            .select(F.lit("ios").alias("store"), "page_no", "p",
                    F.col("r.attributes.rating").alias("rating"),
                    F.col("r.attributes.title").alias("title"),
                    _cut(F.col("r.attributes.body"), chars).alias("body"),
                    F.col("r.attributes.territory").alias("territory"),
                    F.lit(None).cast("string").alias("device"),
                    F.lit(None).cast("string").alias("author")))


def recent_play(play_pages: DataFrame, k: int = 6, chars: int = 120,
                publish_author: bool = False) -> DataFrame:
    """The first ``k`` Android reviews of the latest run (first comment only)."""
    first = F.get(F.col("r.comments"), 0).getField("userComment")
    author = F.col("r.authorName") if publish_author else F.lit(None).cast("string")
    return (play_pages.join(F.broadcast(_latest_run(play_pages)), "run_id", "left_semi")
            .select(F.lit(1).alias("page_no"), F.posexplode("reviews").alias("p", "r"))
            .orderBy("page_no", "p").limit(k)
            .select(F.lit("play").alias("store"), "page_no", "p",
                    first.getField("starRating").alias("rating"),
                    F.lit(None).cast("string").alias("title"),
                    _cut(first.getField("text"), chars).alias("body"),
                    F.lit(None).cast("string").alias("territory"),
                    first.getField("deviceMetadata").getField("productName").alias("device"),
                    author.alias("author")))


def ranked(recent: DataFrame) -> DataFrame:
    """Number the selected reviews 1..k per store in feed order."""
    w = Window.partitionBy("store").orderBy("page_no", "p")
    return recent.select("store", F.row_number().over(w).alias("rank"), "rating", "title", "body",
                         "territory", "device", "author")


def recent_reviews(ios_pages: DataFrame, play_pages: DataFrame, k: int = 6, chars: int = 120,
                   publish_author: bool = False) -> DataFrame:
    """The first ``k`` reviews of each store's latest run, bodies cut to ``chars``.

    The latest run is found with one aggregate and joined back by broadcast (one
    row), and the first ``k`` rows come from a distributed top-k, so only ``k``
    rows per store ever meet in one task.
    """
    return ranked(recent_ios(ios_pages, k, chars)
                  .unionByName(recent_play(play_pages, k, chars, publish_author)))


# --------------------------------------------------------------------------- staff activity

def activity_log_daily(sheet: DataFrame, exclude=EXCLUDED_CHANGES) -> DataFrame:
    """Sheet edits per day: rows with a timestamp whose change type is not excluded.

    A row without column H counts, as does ``System`` with a capital.
    """
    ts, ct = F.col("ts"), F.col("change_type")
    counted = sheet.where(ts.isNotNull() & (ts != F.lit(""))
                          & (ct.isNull() | ~ct.isin(*exclude)))
    return counted.groupBy(_day_prefix(ts).alias("day")).agg(F.count(F.lit(1)).alias("n"))


def merge_daily_max(history: DataFrame, fresh: DataFrame) -> DataFrame:
    """Every day of either side with the larger count; idempotent and commutative."""
    return (history.select("day", "n").unionByName(fresh.select("day", "n"))
            .groupBy("day").agg(F.max("n").cast("long").alias("n")))


# --------------------------------------------------------------------------- vitals

def vitals_series(vitals: DataFrame, as_of, lag: int = 2, span: int = 27) -> DataFrame:
    """Daily crash and ANR rates to four places from ``today - lag - span`` to ``today - lag``."""
    today = utc_today(as_of)
    end = today - _dt.timedelta(days=lag)
    start = end - _dt.timedelta(days=span)
    rows = vitals.where(F.col("metric").isNotNull() & F.col("day").between(F.lit(start), F.lit(end)))
    return rows.select("metric", "day", round_decimal(F.col("value_text"), 4).cast("double").alias("rate"))


def vitals_percent(series: DataFrame) -> DataFrame:
    """Crash and ANR rates as percentages to three places, on the crash series' days."""
    rate = F.round(F.col("rate").cast("decimal(38,18)") * F.lit(100), 3).cast("double")
    crash = series.where(F.col("metric") == "crashRate").select("day", rate.alias("crash_pct"))
    anr = series.where(F.col("metric") == "anrRate").select("day", rate.alias("anr_pct"))
    return crash.join(anr, "day", "left").select("day", "crash_pct", "anr_pct")
