"""The dashboard's headline figures split by the device people use."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from habitlens.functions.expressions import pct, provider_of, to_instant, ts_lit
from habitlens.operators import product as P

_COUNTS = ["app_opens", "accounts", "ever_active", "checkins24", "mau30", "paying"]


def segment_kpis(users: DataFrame, auth: DataFrame, logs: DataFrame, subs: DataFrame, devices: DataFrame, as_of) -> DataFrame:
    """Headline counts per platform and app version.

    Every id of the four tables belongs to one segment, so each count adds up to the total.
    Ids without a device, or with an empty platform or version, belong to ``unknown``. The
    log enters with one row per user.
    """
    month = ts_lit(to_instant(as_of) - _dt.timedelta(days=30))

    def rows(table: DataFrame, key: str, **counts) -> DataFrame:
        return table.select(F.col(key).alias("pid"), *[counts.get(c, F.lit(0)).cast("long").alias(c) for c in _COUNTS])

    paying = F.coalesce(F.col("status") != "free", F.lit(False)).cast("int")
    facts = [rows(users, "id", app_opens=F.lit(1)), rows(auth, "id", accounts=provider_of("raw_app_meta_data").isNotNull().cast("int")),
             rows(P.user_activity(logs, as_of), "user_id", ever_active=F.lit(1), checkins24=F.col("c24"), mau30=(F.col("last") >= month).cast("int")),
             rows(subs, "user_id", paying=paying)]
    known = lambda c: F.coalesce(F.nullif(c, F.lit("")), F.lit("unknown"))
    latest = devices.where("user_id IS NOT NULL").groupBy("user_id").agg(F.max_by(F.struct("platform", "app_version"), F.struct("last_seen_at", "platform", "app_version")).alias("own"))
    own = latest.select("user_id", known(F.lower(F.trim("own.platform"))).alias("platform"), known(F.col("own.app_version")).alias("app_version"))
    every = facts[0].unionAll(facts[1]).unionAll(facts[2]).unionAll(facts[3])
    totals = every.join(own, F.col("pid") == F.col("user_id"), "left").groupBy(*[F.coalesce(c, F.lit("unknown")).alias(c) for c in ("platform", "app_version")]) \
        .agg(*[F.sum(c).alias(c) for c in _COUNTS])
    return totals.select("platform", "app_version", *_COUNTS, pct("ever_active", "app_opens", 1).alias("activation_pct"),
                         (F.col("app_opens") - F.col("ever_active")).alias("leaked"), pct("mau30", "ever_active", 1).alias("active30_pct"))
