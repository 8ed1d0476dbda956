"""Flatten landed feed pages (commits, store reviews, sheet rows, vitals).

The HTTP fetching happens elsewhere; each fetched page is landed as one row with
its nested JSON kept as typed structs and arrays. These readers explode the
pages with ``posexplode`` so positions survive as feed order, and pick fields
with safe accessors (``get`` returns NULL past the end of an array).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

IOS_PAGE_SIZE = 200


def read_commits(commit_pages: DataFrame) -> DataFrame:
    """One row per landed commit: page, 1-based position, repository, sha, date text."""
    return (commit_pages
            .select("page_id", "repo", F.posexplode("commits").alias("p", "c"))
            .select("page_id", (F.col("p") + 1).cast("int").alias("pos"), "repo",
                    F.col("c.sha").alias("sha"),
                    F.col("c.commit.author.date").alias("author_date")))


def read_ios_reviews(ios_review_pages: DataFrame, max_pages: int = 8) -> DataFrame:
    """iOS reviews of the first ``max_pages`` pages of every run, in feed order.

    ``seq`` numbers reviews across pages so ascending ``seq`` is newest first.
    """
    return (ios_review_pages
            .where(F.col("page_no") <= max_pages)
            .select("run_id", "page_no", "fetched_at", F.posexplode("data").alias("p", "r"))
            .select("run_id",
                    ((F.col("page_no") - 1) * IOS_PAGE_SIZE + F.col("p") + 1).cast("int").alias("seq"),
                    F.col("r.id").alias("review_id"),
                    F.col("r.attributes.rating").alias("rating"),
                    F.col("r.attributes.title").alias("title"),
                    F.col("r.attributes.body").alias("body"),
                    F.col("r.attributes.territory").alias("territory")))


def read_play_reviews(play_review_pages: DataFrame, max_rows: int = 100) -> DataFrame:
    """Android reviews, the first ``max_rows`` of each page, from the first comment only."""
    first = F.get(F.col("r.comments"), 0).getField("userComment")
    return (play_review_pages
            .select("run_id", F.posexplode("reviews").alias("p", "r"))
            .where(F.col("p") < max_rows)
            .select("run_id", (F.col("p") + 1).cast("int").alias("seq"),
                    F.col("r.reviewId").alias("review_id"),
                    first.getField("starRating").alias("rating"),
                    first.getField("text").alias("text"),
                    first.getField("deviceMetadata").getField("productName").alias("device"),
                    F.col("r.authorName").alias("author")))


def read_sheet_rows(sheet_rows: DataFrame) -> DataFrame:
    """Column A (timestamp text) and column H (change type) of each ragged sheet row."""
    return sheet_rows.select("row_id", F.get("cells", 0).alias("ts"),
                             F.get("cells", 7).alias("change_type"))


# Main rate metric of each stability metric set.
VITALS_METRICS = {"crashRateMetricSet": "crashRate", "anrRateMetricSet": "anrRate"}


def read_vitals(vitals_rows: DataFrame, metrics: dict[str, str] | None = None) -> DataFrame:
    """Day, metric set and the value text of the set's main rate metric.

    The value comes from ``decimalValue.value`` when ``decimalValue`` is present,
    else from ``value``; it stays text (``NaN`` stays ``NaN``).
    """
    metrics = VITALS_METRICS if metrics is None else metrics
    name = F.lit(None).cast("string")
    for ms, metric in reversed(list(metrics.items())):
        name = F.when(F.col("metric_set") == F.lit(ms), F.lit(metric)).otherwise(name)
    st = F.col("start_time")
    day = F.try_to_date(F.concat_ws("-", F.lpad(st.year.cast("string"), 4, "0"),
                                    F.lpad(st.month.cast("string"), 2, "0"),
                                    F.lpad(st.day.cast("string"), 2, "0")), "yyyy-MM-dd")
    with_name = vitals_rows.select("row_id", "metric_set", day.alias("day"), name.alias("metric"),
                                   "metrics")
    m = F.get(F.filter("metrics", lambda x: x.metric == F.col("metric")), 0)
    value = F.when(m.getField("decimalValue").isNotNull(),
                   m.getField("decimalValue").getField("value")).otherwise(m.getField("value"))
    return with_name.select("row_id", "metric_set", "day", "metric", value.alias("value_text"))


def read_day_counts(snapshot: DataFrame, section: str = "reachoutHistory") -> DataFrame:
    """The ``byDay`` object of one snapshot section as ``(day, n)`` rows."""
    by_day = F.from_json("payload", "struct<byDay: map<string, string>>").getField("byDay")
    return (snapshot.where(F.col("section") == F.lit(section))
            .select(F.explode(by_day).alias("day", "v"))
            .select("day", F.col("v").try_cast("decimal(38,6)").cast("long").alias("n")))
