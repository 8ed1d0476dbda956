"""Days on which a daily series was far from usual for that weekday."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from habitlens.functions.expressions import round_decimal, utc_day, utc_today
from habitlens.operators import product as P
from habitlens.sources import feeds as S

_SCALE = 10_000


def unusual_values(daily: DataFrame, weeks: int = 12, least: int = 4, spreads: int = 5) -> DataFrame:
    """Compare each day of ``daily`` (series, day, value) with the same weekday in the weeks before.

    ``value`` is a whole number of ten-thousandths, so nothing here is rounded before it is
    compared. ``usual`` is the median of the earlier values and ``spread`` the median distance
    from it; both are NULL with fewer than ``least`` values. A day is unusual if it is more
    than ``spreads`` spreads and more than half of ``usual`` away. Later days never count, so
    a day's verdict doesn't change.
    """
    past = daily.select("series", F.col("value").alias("old"), F.explode(F.sequence(F.lit(1), F.lit(weeks))).alias("k"), "day") \
        .select("series", "old", F.expr("date_add(day, 7 * k)").alias("day"))
    history = past.groupBy("series", "day").agg(F.sort_array(F.collect_list("old")).alias("old")).where(F.size("old") >= least)
    twice_median: Column = F.expr("old[(size(old) - 1) div 2] + old[size(old) div 2]")
    seen = daily.join(history, ["series", "day"], "left").withColumn("m2", twice_median)
    seen = seen.withColumn("old", F.sort_array(F.transform("old", lambda v: F.abs(2 * v - F.col("m2"))))).withColumn("s4", twice_median)
    away = 2 * F.abs(2 * F.col("value") - F.col("m2"))
    return seen.select("series", "day", (F.col("value") / _SCALE).alias("value"), (F.col("m2") / (2 * _SCALE)).alias("usual"), (F.col("s4") / (4 * _SCALE)).alias("spread"),
                       F.coalesce((away > spreads * F.col("s4")) & (away > F.col("m2")), F.lit(False)).alias("unusual"))


def unusual_days(logs: DataFrame, users: DataFrame, vitals_rows: DataFrame, as_of) -> DataFrame:
    """Unusual days of check-ins, active users, sign-ups, and crash and freeze rates, today excluded."""
    today = F.lit(utc_today(as_of))
    counts = P.daily_activity(logs, as_of, days=36_500)
    signups = users.groupBy(utc_day("created_at").alias("day")).agg(F.count(F.lit(1)).alias("signups"))

    def filled(daily: DataFrame, *names: str) -> DataFrame:
        """Each column as a series, with 0 on days without rows after the first."""
        daily = daily.where(F.col("day") < today)
        spine = daily.agg(F.min("day").alias("first")).where("first IS NOT NULL").select(F.explode(F.sequence("first", F.date_sub(today, 1))).alias("day"))
        return spine.join(daily, "day", "left").select("day", F.inline(F.array(*[
            F.struct(F.lit(n).alias("series"), (F.coalesce(n, F.lit(0)) * _SCALE).cast("long").alias("value")) for n in names]))).select("series", "day", "value")

    rate = (round_decimal(F.col("value_text"), 4) * _SCALE).cast("long")
    rates = (S.read_vitals(vitals_rows).select(F.col("metric").alias("series"), "day", rate.alias("value")).where((F.col("day") < today) & F.col("value").isNotNull() & F.col("series").isNotNull())
             .groupBy("series", "day").agg(F.max("value").alias("value")))
    return unusual_values(filled(counts, "checkins", "dau").unionAll(filled(signups, "signups")).unionAll(rates))
