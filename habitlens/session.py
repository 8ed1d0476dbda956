"""Session helpers: a configured SparkSession and per-run working folders."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def get_session(app_name: str = "habitlens", master: str | None = None,
                shuffle_partitions: int | None = None) -> SparkSession:
    """Return a session tuned for the analytics jobs.

    Adaptive execution stays on so Spark coalesces small shuffles, splits skewed
    join partitions and switches joins to broadcast only when runtime sizes allow.
    The session time zone is pinned to UTC because every metric is defined on UTC
    days (the expressions themselves do not depend on it, but display does).
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.ui.enabled", "false"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


_LOCAL_BASE: str | None = None


def _conf(spark: SparkSession, key: str) -> str | None:
    try:
        value = spark.conf.get(key, None)
    except Exception:
        value = None
    return value or None


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be set (it is where streams keep their checkpoints and
    where jobs write their stored tables). In local mode an unset value falls back
    to a new folder under the system temp directory, which is only ever used by
    tests and local runs.
    """
    base = _conf(spark, "spark.checkpoint.dir")
    if not base:
        try:
            base = spark.sparkContext.getCheckpointDir()
        except Exception:
            base = None
    if base:
        return base.rstrip("/")
    master = _conf(spark, "spark.master") or ""
    if master.startswith("local"):
        global _LOCAL_BASE
        if _LOCAL_BASE is None:
            _LOCAL_BASE = tempfile.mkdtemp(prefix="habitlens-")
        return _LOCAL_BASE
    raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder "
                       "(for example on the cluster's distributed file system)")


def run_dir(spark: SparkSession, job: str) -> str:
    """A new, unique working folder for one run of ``job`` under the shared folder."""
    return f"{shared_dir(spark)}/habitlens/{job}-{uuid.uuid4().hex}"


def tasks_for(rows: DataFrame, size: int = 1_000_000) -> int:
    """How many tasks to deal ``rows`` to, so that what one sorts or keeps doesn't grow with the table."""
    return max(8, -(-rows.count() // size))
