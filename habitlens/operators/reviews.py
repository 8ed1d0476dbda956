"""Store reviews across all landed pages, each counted once in its latest version.

Pages overlap, and a review can be edited or answered between two runs. The copy that was
fetched last wins, then the one on the greater page_id, then the later one on the page.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from habitlens.functions.expressions import ratio


def _latest(pages: DataFrame, items: str, key: str, columns: dict[str, Column]) -> DataFrame:
    """The winning copy of each element of ``items``; elements without ``key`` are ignored."""
    rows = pages.select("fetched_at", "page_id", F.posexplode(items).alias("place", "r")).where(F.col("r")[key].isNotNull())
    slim = rows.select(F.col("r")[key].alias("review_id"), F.struct("fetched_at", "page_id", "place").alias("version"),
                       F.struct(*[c.alias(n) for n, c in columns.items()]).alias("copy"))
    return slim.groupBy("review_id").agg(F.max_by("copy", "version").alias("copy")).select("review_id", "copy.*")


def latest_ios_reviews(pages: DataFrame) -> DataFrame:
    """review_id, rating and the date text of every App Store review."""
    own = F.col("r.attributes")
    return _latest(pages, "data", "id", {"rating": own["rating"], "written": own["createdDate"]})


def latest_play_reviews(pages: DataFrame) -> DataFrame:
    """review_id, rating, text, written (Unix seconds) and replied of every Play review."""
    first = F.get("r.comments", F.lit(0))["userComment"]
    replied = F.coalesce(F.exists("r.comments", lambda c: c["developerComment"]["text"].isNotNull()), F.lit(False))
    return _latest(pages, "reviews", "reviewId", {"rating": first["starRating"], "text": first["text"],
                                                  "written": first["lastModified"]["seconds"], "replied": replied})


def rating_trend(ios_pages: DataFrame, play_pages: DataFrame) -> DataFrame:
    """Reviews, mean rating and replies per store and month. Reviews without a date have a NULL month."""
    ios = latest_ios_reviews(ios_pages).select(F.lit("ios").alias("store"), F.try_to_date(F.substring("written", 1, 10), "yyyy-MM-dd").alias("day"),
                                               "rating", F.lit(None).cast("boolean").alias("replied"))
    day = F.date_from_unix_date(F.floor(F.col("written") / 86_400).try_cast("int"))
    play = latest_play_reviews(play_pages).select(F.lit("play").alias("store"), day.alias("day"), "rating", "replied")
    rated = F.col("rating").between(1, 5)
    months = ios.unionAll(play).groupBy("store", F.trunc("day", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("reviews"), F.count_if(rated).alias("rated"), F.coalesce(F.sum(F.when(rated, F.col("rating"))), F.lit(0)).alias("stars"),
        F.sum(F.col("replied").cast("long")).alias("replied"))
    return months.select("store", "month", "reviews", "rated", ratio("stars", "rated", 2).alias("rating"), "replied")


def reply_queue(play_pages: DataFrame) -> DataFrame:
    """Unanswered Play reviews, lowest rating first, then latest, then by id; place counts from 1.

    Places are counted within each rating and day, after the number of reviews in all groups
    before, so no task sorts the whole queue.
    """
    open_ones = latest_play_reviews(play_pages).where("NOT replied").select(
        "review_id", F.when(F.col("rating").between(1, 5), F.col("rating")).alias("rating"), "text", "written")
    open_ones = open_ones.withColumn("day", F.floor(F.col("written") / 86_400))
    order = [F.asc_nulls_last("rating"), F.desc_nulls_last("day")]
    sizes = open_ones.groupBy("rating", "day").agg(F.count(F.lit(1)).alias("n"))
    before = sizes.withColumn("before", F.sum("n").over(Window.orderBy(*order)) - F.col("n")).select(F.col("rating").alias("r"), F.col("day").alias("d"), "before")
    own = F.row_number().over(Window.partitionBy("rating", "day").orderBy(F.desc_nulls_last("written"), "review_id"))
    placed = open_ones.withColumn("own", own).join(before, F.col("rating").eqNullSafe(F.col("r")) & F.col("day").eqNullSafe(F.col("d")))
    return placed.select((F.col("before") + F.col("own")).cast("long").alias("place"), "review_id", "rating", "text", "written")
