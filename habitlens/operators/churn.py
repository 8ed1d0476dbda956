"""How likely each active user is to stop checking in, learned from the weeks before.

The same table of features is cut off at several dates. For the earlier ones the week after
is known, so they teach the model; the latest one is scored.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from habitlens.functions.expressions import to_instant, ts_lit, utc_today

_WINDOW = 30
_RECENT = (3, 7, 14, 30)


def user_weeks(logs: DataFrame, as_of, weeks: int) -> DataFrame:
    """What was known of each user 0, 1, … ``weeks`` weeks before ``as_of``, and whether they then left.

    Returns a row per user and ``back`` (weeks) for users with a check-in day in the 30 days
    up to that date: days_since the latest one, active days in recent spans, ``planned`` (a
    day ahead already holds a check-in) and ``stayed`` (any in the 7 days after, written by
    ``as_of``). Features use only rows written by their own cut-off.
    """
    today = utc_today(as_of)
    first = today - _dt.timedelta(days=7 * weeks + _WINDOW)
    # One row per user and day, so a busy account weighs no more than others.
    days = (logs.where((F.col("created_at") <= ts_lit(as_of)) & (F.col("activity_date") > F.lit(first)))
            .groupBy("user_id", "activity_date").agg(F.min("created_at").alias("known_at")))
    each = days.withColumn("back", F.explode(F.sequence(F.lit(0), F.lit(weeks))))
    cutoffs = F.array(*[ts_lit(to_instant(as_of) - _dt.timedelta(days=7 * k)) for k in range(weeks + 1)])
    ago = F.datediff(F.expr(f"date_sub(date'{today}', 7 * back)"), "activity_date")
    each = each.withColumn("ago", ago).where(F.col("ago").between(-7, _WINDOW - 1))
    known = F.col("known_at") <= F.get(cutoffs, F.col("back"))
    past = known & (F.col("ago") >= 0)
    return each.groupBy("user_id", "back").agg(
        F.min(F.when(past, F.col("ago"))).alias("days_since"), *[F.count_if(past & (F.col("ago") < n)).alias(f"active{n}") for n in _RECENT],
        F.coalesce(F.bool_or(known & (F.col("ago") < 0)), F.lit(False)).alias("planned"),
        F.bool_or(F.col("ago") < 0).alias("stayed")).where("days_since IS NOT NULL")


def _features() -> Column:
    """Each number of days since the last check-in has a weight of its own; the rest adds to it."""
    since = [(F.col("days_since") == n).cast("double") for n in range(_WINDOW)]
    active = [F.col(f"active{n}") / n for n in _RECENT] + [(F.col(f"active{n}") == 0).cast("double") for n in _RECENT[:-1]]
    return array_to_vector(F.array(*since, *active, F.col("planned").cast("double")))


def churn_risk(logs: DataFrame, as_of, weeks: int = 4) -> DataFrame:
    """The probability, for each user active in the last 30 days, of no check-in day in the next 7.

    Rows written after ``as_of`` are never read. Users who already planned a day of that week
    can't leave, so their risk is 0. Without earlier weeks to learn from, or if all or none
    left in them, risk grows with the days since the last check-in.
    """
    rows = user_weeks(logs, as_of, weeks).withColumn("left", (~F.col("stayed")).cast("double"))
    past, now = rows.where("back > 0 AND NOT planned").select("left", _features().alias("features")), rows.where("back = 0")
    answers = past.agg(F.count_if(F.col("left") == 1), F.count_if(F.col("left") == 0)).first()
    if min(answers):
        model = LogisticRegression(labelCol="left", regParam=1e-4, maxIter=50).fit(past)
        scored = model.transform(now.withColumn("features", _features()))
        risk = vector_to_array("probability")[1]
    else:
        scored, risk = now, (F.col("days_since") + 1) / (_WINDOW + 1)
    return scored.select("user_id", F.col("days_since").cast("int").alias("days_since"), F.when(F.col("planned"), 0.0).otherwise(risk).alias("risk"))
