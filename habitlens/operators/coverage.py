"""Exact rolling distinct counts by interval sweeping.

A rolling distinct count ("users active in the 30 days ending on day d", for every
d) cannot be summed from daily counts, and expanding every user-day into the 30
anchors it serves multiplies the data by the window length. Instead:

1. each key's covered anchors are intervals ``[lo, hi]`` of anchor indices;
2. one window over each key, ordered by ``lo``, finds where merged runs of
   overlapping intervals start and end (a key's rows are bounded by the number
   of calendar days after the first de-duplication, so even a key holding a third
   of all log rows stays small);
3. every run start emits ``+1`` and every run end ``-1``; a running sum over the
   anchor index gives the exact distinct count for every anchor.

Callers can add their own per-row events (daily points, row counts) to the same
pass, so the log is scanned and shuffled once for all of them. The only data that
meets in one task is the per-anchor sums, whose size is the number of anchors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def index_spine(spark: SparkSession, n: int, name: str = "idx") -> DataFrame:
    """Indices 0..n-1; its size is set by the caller's range, not by the data."""
    return spark.range(0, n, numPartitions=1).select(F.col("id").cast("int").alias(name))


def event(idx: Column, measures: list[str], **values: Column) -> Column:
    """One event struct: an anchor index and the amount it adds to each measure."""
    return F.struct(idx.cast("int").alias("idx"),
                    *[values.get(m, F.lit(0)).cast("long").alias(m) for m in measures])


def with_runs(rows: DataFrame, key: str, lo: str, hi: str) -> DataFrame:
    """Add ``run_start`` and ``run_end`` (NULL when the row is not a boundary).

    ``run_start`` is the row's ``lo`` when it opens a merged run of its key;
    ``run_end`` is the index just after the run when the row closes it.
    """
    order = Window.partitionBy(key).orderBy(lo, hi)
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    upto = order.rowsBetween(Window.unboundedPreceding, 0)
    reach_prev = F.max(hi).over(before)
    reach = F.max(hi).over(upto)
    nxt = F.lead(lo).over(order)
    starts = reach_prev.isNull() | (F.col(lo) > reach_prev + 1)
    ends = nxt.isNull() | (nxt > reach + 1)
    return (rows.withColumn("run_start", F.when(starts, F.col(lo)))
            .withColumn("run_end", F.when(ends, reach + 1)))


def coverage_events(measure: str, measures: list[str]) -> Column:
    """Run boundary events of :func:`with_runs` rows, clamped to ``[0, n)``.

    A run starting before the range counts from index 0; events at or past ``n``
    are dropped by :func:`sum_events`.
    """
    zero = F.lit(0)
    return F.array(
        F.when(F.col("run_start").isNotNull(),
               event(F.greatest(F.col("run_start"), zero), measures, **{measure: F.lit(1)})),
        F.when(F.col("run_end").isNotNull(),
               event(F.greatest(F.col("run_end"), zero), measures, **{measure: F.lit(-1)})))


def sum_events(rows: DataFrame, events: Column, measures: list[str], cumulative: list[str],
               n: int) -> DataFrame:
    """Explode per-row event arrays and total them per anchor index in ``[0, n)``.

    Measures in ``cumulative`` are running sums over the index (counts of open
    runs); the others are per-index totals. Missing indices give 0.
    """
    spark = rows.sparkSession
    exploded = (rows.select(F.explode(F.filter(events, lambda e: e.isNotNull())).alias("e"))
                .select("e.*")
                .where(F.col("idx").between(0, n - 1)))
    totals = exploded.groupBy("idx").agg(*[F.sum(m).alias(m) for m in measures])
    order = Window.orderBy("idx").rowsBetween(Window.unboundedPreceding, 0)
    j = index_spine(spark, n).join(F.broadcast(totals), "idx", "left")
    out = [F.col("idx")]
    for m in measures:
        v = F.coalesce(F.col(m), F.lit(0))
        out.append((F.sum(v).over(order) if m in cumulative else v).cast("long").alias(m))
    return j.select(*out)


def covered_counts(intervals: DataFrame, key: str, lo: str, hi: str, n: int) -> DataFrame:
    """Distinct keys covering each anchor index in ``[0, n)`` as ``(idx, n)``."""
    iv = intervals.groupBy(key, lo).agg(F.max(hi).alias(hi))
    runs = with_runs(iv, key, lo, hi)
    return sum_events(runs, coverage_events("n", ["n"]), ["n"], ["n"], n)
