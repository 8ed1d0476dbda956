"""Structured Streaming jobs that keep stored tables current.

* :func:`ingest_logs` appends the check-in stream to a stored log table through
  the file sink, whose commit log makes every row land exactly once across stops
  and restarts.
* :func:`daily_activity_stream` keeps per-day distinct users and check-ins, and
  emits each UTC day once the watermark (latest ``created_at`` minus the allowed
  lateness) has passed its end. Distinct counts are not allowed on streams, so it
  aggregates twice: per (day window, user), then per day window.
* :func:`activity_merge_stream` overlays live per-day sheet edit counts on the
  stored reach-out history, keeping the larger count per day.
* :func:`upsert_daily_stream` maintains a per-day table incrementally: each
  micro-batch stores its partial aggregate partitioned by day and recomputes only
  the days it touched.

Tables written from ``foreachBatch`` are versioned by batch id (``v=<id>``) and
each version is derived from the previous one, so replaying a batch after a
failure rewrites the same version with the same content.
"""

from __future__ import annotations

import posixpath
from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from habitlens.functions.expressions import utc_day
from habitlens.operators import feeds as FD
from habitlens.sources import feeds as S
from habitlens.sources.tables import SCHEMAS, check_part_files, check_schema, table_path
from habitlens.streaming.folded import FoldedTable, OwnFolders
from habitlens.streaming.monthly import MonthlyLog

DAILY_SCHEMA = "day date, dau bigint, checkins bigint"
DAY_COUNTS_SCHEMA = "day string, n bigint"


# --------------------------------------------------------------------------- file helpers

def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def is_dir(spark: SparkSession, path: str) -> bool:
    p, fs = _fs(spark, path)
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def committed_versions(spark: SparkSession, root: str) -> list[int]:
    """Batch ids of the complete versions (``v=<id>`` with a ``_SUCCESS`` marker)."""
    p, fs = _fs(spark, root)
    if not fs.exists(p):
        return []
    out = []
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        if st.isDirectory() and name.startswith("v="):
            marker = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")
            if fs.exists(marker):
                out.append(int(name[2:]))
    return sorted(out)


def latest_version(spark: SparkSession, root: str, schema: str, before: int | None = None) -> DataFrame:
    """The newest complete version (older than ``before`` if given), or an empty table."""
    vs = [v for v in committed_versions(spark, root) if before is None or v < before]
    if not vs:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{root}/v={vs[-1]}")


# Complete versions that stay beside the newest one, for readers that still use them.
KEPT_VERSIONS = 4


def replace_version(own: OwnFolders, root: str, version: int) -> None:
    """Note that ``version`` is written and takes the place of the one before."""
    own.wrote(f"{root}/v={version}")
    own.replace([f"{root}/v={version - 1}"])


# --------------------------------------------------------------------------- sources

# How much of a backlog one micro-batch takes unless a job sets its own limit.
BATCH_BYTES = 32 << 30


def stream_table(spark: SparkSession, location: str, name: str,
                 max_files_per_trigger: int | None = None, max_bytes_per_trigger: int = BATCH_BYTES) -> DataFrame:
    """A stored table read as a stream with its fixed schema, a bounded part of it at a time.

    The stored schema is checked first (a footer read), so a table with missing
    columns or other types fails before the stream starts or writes anything.
    New files landing in the table's folder are picked up by later triggers.
    """
    schema = SCHEMAS[name]
    path = table_path(location, name)
    stored = spark.read.parquet(path)
    check_schema(stored.schema, schema, name)
    check_part_files(stored, schema, name)
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    else:
        reader = reader.option("maxBytesPerTrigger", str(max_bytes_per_trigger))
    if is_dir(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", posixpath.basename(path)).parquet(posixpath.dirname(path))


# --------------------------------------------------------------------------- ingest

def ingest_logs(stream: DataFrame, out: str, checkpoint: str, once: bool = True) -> StreamingQuery:
    """Append every streamed log row, unchanged, to the Parquet table at ``out``."""
    w = (stream.writeStream.format("parquet").outputMode("append")
         .option("path", out).option("checkpointLocation", checkpoint))
    w = w.trigger(availableNow=True) if once else w.trigger(processingTime="1 minute")
    return w.start()


def append_stream(stream: DataFrame, log: MonthlyLog, checkpoint: str, once: bool = True) -> StreamingQuery:
    """Append every streamed row to ``log``, whose finished months can be compacted at any time."""
    w = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(log.append)
    w = w.trigger(availableNow=True) if once else w.trigger(processingTime="1 minute")
    return w.start()


def read_ingested(spark: SparkSession, out: str) -> DataFrame:
    """The stored log table written by :func:`ingest_logs` (committed files only)."""
    return spark.read.schema(SCHEMAS["activity_logs"]).parquet(out)


# --------------------------------------------------------------------------- daily activity

def daily_activity_stream(stream: DataFrame, lateness: str = "2 days") -> DataFrame:
    """Per-day distinct users and check-ins, emitted once each day has closed."""
    per_user = (stream.withWatermark("created_at", lateness)
                .groupBy(F.window("created_at", "1 day").alias("w"), "user_id")
                .agg(F.count(F.lit(1)).alias("c")))
    per_day = per_user.groupBy("w").agg(F.count(F.lit(1)).alias("dau"),
                                        F.sum("c").cast("long").alias("checkins"))
    return per_day.select(utc_day(F.col("w.start")).alias("day"), "dau", "checkins")


def write_daily(daily: DataFrame, out: str, checkpoint: str, once: bool = True) -> StreamingQuery:
    w = (daily.writeStream.format("parquet").outputMode("append")
         .option("path", out).option("checkpointLocation", checkpoint))
    w = w.trigger(availableNow=True) if once else w.trigger(processingTime="1 minute")
    return w.start()


# --------------------------------------------------------------------------- sheet overlay

def counted_days(sheet_stream: DataFrame) -> DataFrame:
    """Running count of counted sheet rows per day text (cumulative streaming state)."""
    rows = S.read_sheet_rows(sheet_stream)
    return FD.activity_log_daily(rows)


def overlay_batch(batch: DataFrame, batch_id: int, out: str) -> None:
    """Write version ``v=<batch id>``: the stored history merged by maximum with the
    batch's cumulative day counts. Replaying a batch rewrites the same version."""
    spark = batch.sparkSession
    stored = spark.read.schema(DAY_COUNTS_SCHEMA).parquet(f"{out}/history")
    merged = FD.merge_daily_max(stored, batch.select("day", F.col("n").cast("long")))
    merged.write.mode("overwrite").parquet(f"{out}/v={batch_id}")


def activity_merge_stream(sheet_stream: DataFrame, history: DataFrame, out: str,
                          checkpoint: str, once: bool = True) -> StreamingQuery:
    """Keep ``out`` equal to the day-wise maximum of ``history`` and the live counts.

    The streaming aggregate holds cumulative counts per day (one row per calendar
    day); every micro-batch writes the complete merged table as version
    ``v=<batch id>`` (:func:`overlay_batch`), so a replayed batch reproduces the
    same version.
    """
    hist = history.select("day", F.col("n").cast("long").alias("n"))
    hist.write.mode("overwrite").parquet(f"{out}/history")
    own = OwnFolders(history.sparkSession, KEPT_VERSIONS)

    def write(df: DataFrame, bid: int) -> None:
        overlay_batch(df, bid, out)
        replace_version(own, out, bid)

    w = (counted_days(sheet_stream).writeStream.outputMode("complete")
         .option("checkpointLocation", checkpoint).foreachBatch(write))
    w = w.trigger(availableNow=True) if once else w.trigger(processingTime="1 minute")
    return w.start()


def read_merged(spark: SparkSession, out: str) -> DataFrame:
    """The current merged day counts (history alone before the first batch)."""
    vs = committed_versions(spark, out)
    if vs:
        return spark.read.schema(DAY_COUNTS_SCHEMA).parquet(f"{out}/v={vs[-1]}")
    return spark.read.schema(DAY_COUNTS_SCHEMA).parquet(f"{out}/history")


# --------------------------------------------------------------------------- incremental upsert

def upsert_batch(batch: DataFrame, batch_id: int, out: str) -> None:
    """Fold one batch of log rows into the stored per-day table at ``out``.

    1. The batch's partial aggregate ``(day, user_id, c)`` is stored under
       ``parts/month=<yyyy-MM>/batch=<id>``, sorted by day; dynamic partition
       overwrite replaces only this batch's folders, so a replay is harmless.
    2. The days it touches - a short list, bounded by the calendar - are
       recomputed from the stored partials of their months only (those folders
       are read directly, and the day filter skips row groups), so the cost does
       not grow with the number of past batches or months.
    3. Version ``daily/v=<id>`` = the previous version without those days, plus
       the recomputed rows.
    """
    spark = batch.sparkSession
    part = (batch.groupBy(utc_day("created_at").alias("day"), "user_id")
            .agg(F.count(F.lit(1)).alias("c"))
            .withColumn("month", F.date_format("day", "yyyy-MM"))
            .withColumn("batch", F.lit(batch_id))
            .persist(StorageLevel.MEMORY_AND_DISK))
    try:
        days = sorted(r["day"] for r in part.select("day").distinct().collect())
        (part.hint("rebalance", "month").write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("month", "batch")
         .parquet(f"{out}/parts"))
    finally:
        part.unpersist()
    previous = latest_version(spark, f"{out}/daily", DAILY_SCHEMA, before=batch_id)
    if days:
        months = sorted({d.strftime("%Y-%m") for d in days})
        parts = (spark.read.option("basePath", f"{out}/parts")
                 .parquet(*[f"{out}/parts/month={m}" for m in months])
                 .where(F.col("day").isin(days)))
        fresh = (parts.groupBy("day", "user_id").agg(F.sum("c").alias("c"))
                 .groupBy("day").agg(F.count(F.lit(1)).alias("dau"),
                                     F.sum("c").cast("long").alias("checkins")))
        kept = previous.where(~F.col("day").isin(days))
        current = kept.unionByName(fresh.select("day", "dau", "checkins"))
    else:
        current = previous
    current.write.mode("overwrite").parquet(f"{out}/daily/v={batch_id}")


def upsert_daily_stream(stream: DataFrame, out: str, checkpoint: str,
                        once: bool = True) -> StreamingQuery:
    own = OwnFolders(stream.sparkSession, KEPT_VERSIONS)

    def write(df: DataFrame, bid: int) -> None:
        upsert_batch(df, bid, out)
        replace_version(own, f"{out}/daily", bid)

    w = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write)
    w = w.trigger(availableNow=True) if once else w.trigger(processingTime="1 minute")
    return w.start()


def read_daily(spark: SparkSession, out: str) -> DataFrame:
    return latest_version(spark, f"{out}/daily", DAILY_SCHEMA)


# --------------------------------------------------------------------------- folded tables

def folded_stream(stream: DataFrame, table: FoldedTable, summarise: Callable[[DataFrame], DataFrame],
                  checkpoint: str, once: bool = True) -> StreamingQuery:
    """Add each micro-batch's summary to ``table``. The batch id is the version, so a replay adds nothing."""
    w = (stream.writeStream.option("checkpointLocation", checkpoint)
         .foreachBatch(lambda df, bid: table.add(summarise(df), bid)))
    w = w.trigger(availableNow=True) if once else w.trigger(processingTime="1 minute")
    return w.start()
