"""Streaming jobs over the stored tables at ``location``.

Each job runs its stream until the input is consumed (``availableNow``), keeps its
checkpoint and output in a new folder under the shared folder of the session
(``spark.checkpoint.dir``), and returns the stored result. Pass ``out`` and
``checkpoint`` to resume an earlier run instead: the checkpoint makes a restart
continue where the last run stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from habitlens.operators import retention_curves as RC
from habitlens.operators import streaks as ST
from habitlens.plans.product import AS_OF
from habitlens.session import run_dir
from habitlens.sources import feeds as S
from habitlens.sources.tables import Tables
from habitlens.streaming import jobs as J
from habitlens.streaming.folded import FoldedTable


def _dirs(spark: SparkSession, name: str, out: str | None, checkpoint: str | None):
    if out and checkpoint:
        return out, checkpoint
    base = run_dir(spark, name)
    return out or f"{base}/out", checkpoint or f"{base}/checkpoint"


def ingest_activity_log_stream(spark: SparkSession, location: str, out: str | None = None,
                               checkpoint: str | None = None,
                               max_files_per_trigger: int | None = None) -> DataFrame:
    """Append the check-in log stream to a stored table, exactly once per row.

    ``max_files_per_trigger`` bounds each micro-batch, so a large backlog is taken
    in many committed steps instead of one long batch.
    """
    out, checkpoint = _dirs(spark, "ingest_activity_log_stream", out, checkpoint)
    stream = J.stream_table(spark, location, "activity_logs", max_files_per_trigger)
    J.ingest_logs(stream, out, checkpoint).awaitTermination()
    return J.read_ingested(spark, out)


def stream_daily_activity(spark: SparkSession, location: str, lateness: str = "2 days",
                          out: str | None = None, checkpoint: str | None = None,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Closed days' distinct users and check-ins, kept current from the log stream."""
    out, checkpoint = _dirs(spark, "stream_daily_activity", out, checkpoint)
    stream = J.stream_table(spark, location, "activity_logs", max_files_per_trigger)
    daily = J.daily_activity_stream(stream, lateness)
    J.write_daily(daily, out, checkpoint).awaitTermination()
    return spark.read.schema(J.DAILY_SCHEMA).parquet(out)


def stream_activity_merge(spark: SparkSession, location: str, out: str | None = None,
                          checkpoint: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Live sheet edit counts overlaid on the stored reach-out history by maximum."""
    out, checkpoint = _dirs(spark, "stream_activity_merge", out, checkpoint)
    history = S.read_day_counts(Tables(spark, location).snapshot_sections)
    J.activity_merge_stream(J.stream_table(spark, location, "sheet_rows", max_files_per_trigger), history, out,
                            checkpoint).awaitTermination()
    return J.read_merged(spark, out)


def upsert_daily_activity(spark: SparkSession, location: str, out: str | None = None,
                          checkpoint: str | None = None,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """A per-day activity table maintained by upserting only the days each batch touches."""
    out, checkpoint = _dirs(spark, "upsert_daily_activity", out, checkpoint)
    stream = J.stream_table(spark, location, "activity_logs", max_files_per_trigger)
    J.upsert_daily_stream(stream, out, checkpoint).awaitTermination()
    return J.read_daily(spark, out)


def stream_streaks(spark: SparkSession, location: str, as_of=AS_OF, out: str | None = None,
                   checkpoint: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Every user's current and longest streak, from runs of days that each batch of the log adds to.

    Rows count however late they arrive, and ``as_of`` may change between two calls: the
    stored runs don't depend on it.
    """
    out, checkpoint = _dirs(spark, "stream_streaks", out, checkpoint)
    runs = FoldedTable(spark, out, ST.RUNS_SCHEMA, ST.merge_runs)
    stream = J.stream_table(spark, location, "activity_logs", max_files_per_trigger)
    J.folded_stream(stream, runs, ST.day_runs, checkpoint).awaitTermination()
    return ST.current_streaks(runs.read(), as_of)


def approx_retention_curves(spark: SparkSession, location: str, as_of=AS_OF, out: str | None = None,
                            checkpoint: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Estimated retention of each weekly cohort for every day, from stored sketches.

    Each batch of the log adds its own sketches, so new days never reread old rows.
    """
    out, checkpoint = _dirs(spark, "approx_retention_curves", out, checkpoint)
    users = Tables(spark, location).users
    sketches = FoldedTable(spark, out, RC.SKETCH_SCHEMA, RC.merge)
    stream = J.stream_table(spark, location, "activity_logs", max_files_per_trigger)
    J.folded_stream(stream, sketches, lambda logs: RC.summarise(logs, users), checkpoint).awaitTermination()
    return RC.retention_curves(sketches.read(), users, as_of)
