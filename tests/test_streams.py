"""Streaming jobs: exactly-once ingestion, closed-day emission, incremental upserts.

Each test lands the log as several files in a fresh source folder, so the
streams see several micro-batches, and restarts a query from its checkpoint.
"""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from habitlens.functions.expressions import utc_day
from habitlens.operators import feeds as FD
from habitlens.sources import feeds as S
from habitlens.sources.tables import Tables
from habitlens.streaming import jobs as J
from tests.conftest import data_dir


def land(spark, df, root, name, parts, time_order=None):
    """Write ``df`` as ``parts`` files of ``{root}/{name}.parquet``, one file per call.

    Rows are spread by hash, or by ranges of ``time_order`` so later files hold
    later rows.
    """
    target = os.path.join(root, f"{name}.parquet")
    if time_order:
        ordered = df.withColumn("_part", F.ntile(parts).over(Window.orderBy(time_order)) - 1)
    else:
        ordered = df.withColumn("_part", F.abs(F.hash(*df.columns)) % parts)
    for i in range(parts):
        (ordered.where(F.col("_part") == i).drop("_part").coalesce(1)
         .write.mode("append").parquet(target))
    return target


@pytest.fixture(scope="module")
def logs(spark):
    return Tables(spark, data_dir("sf0.001")).activity_logs.cache()


def fresh():
    return tempfile.mkdtemp(prefix="habitlens-stream-")


def test_ingest_exactly_once_across_restarts(spark, logs):
    src, work = fresh(), fresh()
    first, second = logs.randomSplit([0.5, 0.5], seed=7)
    land(spark, first, src, "activity_logs", 2)
    J.ingest_logs(J.stream_table(spark, src, "activity_logs", 1), f"{work}/out", f"{work}/ck").awaitTermination()
    # A restart with nothing new adds nothing.
    J.ingest_logs(J.stream_table(spark, src, "activity_logs", 1), f"{work}/out", f"{work}/ck").awaitTermination()
    land(spark, second, src, "activity_logs", 2)
    J.ingest_logs(J.stream_table(spark, src, "activity_logs", 1), f"{work}/out", f"{work}/ck").awaitTermination()
    stored = J.read_ingested(spark, f"{work}/out")
    assert stored.count() == logs.count()
    assert stored.exceptAll(logs).count() == 0 and logs.exceptAll(stored).count() == 0


def test_stream_rejects_wrong_schema(spark, logs):
    src = fresh()
    land(spark, logs.withColumn("user_id", F.col("user_id").cast("string")), src, "activity_logs", 1)
    with pytest.raises(ValueError):
        J.stream_table(spark, src, "activity_logs")


def test_daily_stream_matches_batch_on_closed_days(spark, logs):
    src, work = fresh(), fresh()
    land(spark, logs, src, "activity_logs", 3, time_order="created_at")
    q = J.write_daily(J.daily_activity_stream(J.stream_table(spark, src, "activity_logs", 1)),
                      f"{work}/out", f"{work}/ck")
    q.awaitTermination()
    streamed = spark.read.schema(J.DAILY_SCHEMA).parquet(f"{work}/out")
    batch = (logs.groupBy(utc_day("created_at").alias("day"))
             .agg(F.count_distinct("user_id").alias("dau"), F.count(F.lit(1)).alias("checkins")))
    got = {r.day: (r.dau, r.checkins) for r in streamed.collect()}
    want = {r.day: (r.dau, r.checkins) for r in batch.collect()}
    assert got, "no day was closed"
    assert len(got) == len({r.day for r in streamed.select("day").collect()}), "a day was emitted twice"
    # Files arrive in time order, so no row reaches a closed day: every emitted day
    # equals the batch count, and every day closed by the last watermark is emitted.
    assert got == {day: want[day] for day in got}
    watermark = logs.agg(F.max("created_at")).first()[0] - dt.timedelta(days=2)
    closed = {day for day in want
              if dt.datetime.combine(day + dt.timedelta(days=1), dt.time(), watermark.tzinfo) <= watermark}
    assert set(got) == closed


def test_upsert_equals_full_recount_and_replay_is_harmless(spark, logs):
    src, work = fresh(), fresh()
    land(spark, logs, src, "activity_logs", 4)
    J.upsert_daily_stream(J.stream_table(spark, src, "activity_logs", 1), f"{work}/out",
                          f"{work}/ck").awaitTermination()
    full = (logs.groupBy(utc_day("created_at").alias("day"))
            .agg(F.count_distinct("user_id").alias("dau"), F.count(F.lit(1)).alias("checkins")))
    stored = J.read_daily(spark, f"{work}/out")
    assert sorted(map(tuple, stored.collect())) == sorted(map(tuple, full.collect()))
    assert len(J.committed_versions(spark, f"{work}/out/daily")) == 4
    # Applying the last batch again rewrites the same version with the same rows.
    last = J.committed_versions(spark, f"{work}/out/daily")[-1]
    batch = spark.read.parquet(f"{work}/out/parts").where(F.col("batch") == last)
    before = sorted(map(tuple, J.read_daily(spark, f"{work}/out").collect()))
    replay = (batch.select(F.col("user_id"), F.explode(F.array_repeat(F.lit(0), F.col("c").cast("int"))),
                           F.timestamp_seconds(F.unix_date("day").cast("long") * 86400).alias("created_at")))
    J.upsert_batch(replay.select("user_id", "created_at"), last, f"{work}/out")
    assert sorted(map(tuple, J.read_daily(spark, f"{work}/out").collect())) == before


def test_activity_merge_stream_matches_batch_merge(spark):
    location = data_dir("sf0.001")
    t = Tables(spark, location)
    src, work = fresh(), fresh()
    first, second = t.sheet_rows.randomSplit([0.5, 0.5], seed=3)
    land(spark, first, src, "sheet_rows", 2)
    history = S.read_day_counts(t.snapshot_sections)
    J.activity_merge_stream(J.stream_table(spark, src, "sheet_rows", 1), history, f"{work}/out",
                            f"{work}/ck").awaitTermination()
    land(spark, second, src, "sheet_rows", 2)
    J.activity_merge_stream(J.stream_table(spark, src, "sheet_rows", 1), history, f"{work}/out",
                            f"{work}/ck").awaitTermination()
    want = FD.merge_daily_max(history, FD.activity_log_daily(S.read_sheet_rows(t.sheet_rows)))
    assert sorted(map(tuple, J.read_merged(spark, f"{work}/out").collect())) == \
        sorted(map(tuple, want.collect()))
    # Replaying the last batch (its cumulative counts) rewrites the same result.
    last = J.committed_versions(spark, f"{work}/out")[-1]
    counts = FD.activity_log_daily(S.read_sheet_rows(t.sheet_rows))
    J.overlay_batch(counts, last, f"{work}/out")
    assert sorted(map(tuple, J.read_merged(spark, f"{work}/out").collect())) == \
        sorted(map(tuple, want.collect()))


def test_daily_stream_restart_matches_one_run(spark, logs):
    ordered = logs.withColumn("_p", F.ntile(3).over(Window.orderBy("created_at")))
    parts = [ordered.where(F.col("_p") == i).drop("_p") for i in (1, 2, 3)]
    one_src, one_work = fresh(), fresh()
    for p in parts:
        land(spark, p, one_src, "activity_logs", 1)
    J.write_daily(J.daily_activity_stream(J.stream_table(spark, one_src, "activity_logs", 1)),
                  f"{one_work}/out", f"{one_work}/ck").awaitTermination()
    src, work = fresh(), fresh()
    for p in parts:
        land(spark, p, src, "activity_logs", 1)
        J.write_daily(J.daily_activity_stream(J.stream_table(spark, src, "activity_logs", 1)),
                      f"{work}/out", f"{work}/ck").awaitTermination()
    once = sorted(map(tuple, spark.read.schema(J.DAILY_SCHEMA).parquet(f"{one_work}/out").collect()))
    restarted = sorted(map(tuple, spark.read.schema(J.DAILY_SCHEMA).parquet(f"{work}/out").collect()))
    assert restarted == once and len({r[0] for r in restarted}) == len(restarted)
