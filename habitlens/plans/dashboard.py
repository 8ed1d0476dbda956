"""The dashboard's report tables, derived from a published snapshot.

:func:`dashboard_report` opens the published snapshot (unsealing it when a key is
given), parses each section's document back into rows and runs the report
operators over them: KPI cards, the daily series and their peaks, outcome and
activation shares, stacked sign-ups, commit and reach-out calendars, vitals
percentages, the review feed and the display-only bar lists. Every report is
returned in one long table ``(report, ord, row)`` where ``row`` is the report row
as a JSON object, so one query feeds every panel.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from habitlens.operators import feeds as FD
from habitlens.operators import product as P
from habitlens.operators import reports as R
from habitlens.plans.snapshot import AS_OF, scheduled_refresh
from habitlens.session import run_dir
from habitlens.sources.snapshot import latest_run, open_run, open_snapshot
from habitlens.sources.tables import Tables, table_path

TUPLES = "array<array<string>>"


def _section(snapshot: DataFrame, name: str) -> DataFrame:
    return snapshot.where(F.col("section") == F.lit(name)).select("payload")


def _tuples(snapshot: DataFrame, name: str, path: str | None = None) -> DataFrame:
    """Rows of a positional-tuple list (``[[a, b, ...], ...]``) with their position."""
    doc = F.col("payload") if path is None else F.get_json_object("payload", path)
    return (_section(snapshot, name)
            .select(F.posexplode(F.from_json(doc, TUPLES)).alias("pos", "t")))


def _report(name: str, df: DataFrame, order: list[str]) -> DataFrame:
    w = Window.orderBy(*order)
    return df.select(F.lit(name).alias("report"), F.row_number().over(w).cast("int").alias("ord"),
                     F.to_json(F.struct(*df.columns), {"ignoreNullFields": "false"}).alias("row"))


def daily_series(snapshot: DataFrame) -> DataFrame:
    t = _tuples(snapshot, "dau")
    return t.select(F.try_to_date(F.get("t", 0), "yyyy-MM-dd").alias("day"),
                    F.get("t", 1).try_cast("bigint").alias("dau"),
                    F.get("t", 2).try_cast("bigint").alias("checkins"))


def signups_series(snapshot: DataFrame) -> DataFrame:
    t = _tuples(snapshot, "signups")
    return t.select(F.try_to_date(F.get("t", 0), "yyyy-MM-dd").alias("day"),
                    *[F.get("t", i + 1).try_cast("bigint").alias(c)
                      for i, c in enumerate(("anon", "google", "apple"))])


def label_values(snapshot: DataFrame, name: str, path: str | None = None) -> DataFrame:
    t = _tuples(snapshot, name, path)
    return t.select("pos", F.get("t", 0).alias("label"), F.get("t", 1).try_cast("double").alias("value"))


def day_counts(snapshot: DataFrame, name: str, path: str) -> DataFrame:
    m = F.from_json(F.get_json_object("payload", path), "map<string, string>")
    return (_section(snapshot, name).select(F.explode(m).alias("day", "v"))
            .select("day", F.col("v").try_cast("decimal(38,6)").cast("long").alias("n")))


def kpi_cards_from(snapshot: DataFrame) -> DataFrame:
    spark = snapshot.sparkSession

    def field(section: str, path: str) -> Column:
        return P.json_number(snapshot, section, path).try_cast("double")

    days = (_tuples(snapshot, "dau").agg(F.count(F.lit(1)))).scalar().cast("double")
    cards = [("app_opens", field("kpis", "$.appOpens")),
             ("activation_pct", field("kpis", "$.activationPct")),
             ("mau30", field("kpis", "$.mau30")),
             ("dau_latest", field("kpis", "$.dauLatest")),
             ("ios_rating", F.coalesce(field("stores", "$.ios.rating"), field("kpis", "$.rating"))),
             ("paying", field("kpis", "$.paying")),
             ("days_tracked", F.when(days > 0, days))]
    return spark.range(1).select(F.inline(F.array(*[
        F.struct(F.lit(i + 1).alias("ord"), F.lit(n).alias("metric"), c.alias("value"))
        for i, (n, c) in enumerate(cards)])))


def shares(rows: DataFrame) -> DataFrame:
    total = rows.agg(F.sum("value"))
    return rows.select("pos", "label", "value",
                       P.pct(F.col("value").cast("long"), total.scalar().cast("long"), 2).alias("pct"))


def vitals_from(snapshot: DataFrame) -> DataFrame:
    def series(key: str, metric: str) -> DataFrame:
        t = _tuples(snapshot, "vitals", f"$.{key}")
        return t.select(F.lit(metric).alias("metric"),
                        F.try_to_date(F.get("t", 0), "yyyy-MM-dd").alias("day"),
                        F.get("t", 1).try_cast("double").alias("rate"))
    return FD.vitals_percent(series("crash", "crashRate").unionByName(series("anr", "anrRate")))


def review_feed_from(snapshot: DataFrame) -> DataFrame:
    def recent(store: str) -> DataFrame:
        items = F.from_json(F.get_json_object("payload", f"$.{store}.recent"),
                            "array<struct<rating:int,title:string,body:string,text:string,"
                            "territory:string,device:string,author:string>>")
        r = _section(snapshot, "stores").select(F.posexplode(items).alias("p", "r"))
        return r.select(F.lit(store).alias("store"), F.lit(1).alias("page_no"), "p",
                        F.col("r.rating").alias("rating"), F.col("r.title").alias("title"),
                        F.coalesce(F.col("r.body"), F.col("r.text"), F.lit("")).alias("body"),
                        F.col("r.territory").alias("territory"), F.col("r.device").alias("device"),
                        F.col("r.author").alias("author"))
    return R.review_feed(FD.ranked(recent("ios").unionByName(recent("play"))))


def leak_from(snapshot: DataFrame) -> DataFrame:
    """Ever-active and never-active users from the ``kpis`` section, with shares."""
    k = _section(snapshot, "kpis")
    ever = F.coalesce(F.get_json_object("payload", "$.everActive"),
                      F.get_json_object("payload", "$.prayedEver")).try_cast("bigint")
    leaked = F.get_json_object("payload", "$.leaked").try_cast("bigint")
    rows = k.select(F.inline(F.array(
        F.struct(F.lit(0).alias("pos"), F.lit("active").alias("label"), ever.cast("double").alias("value")),
        F.struct(F.lit(1).alias("pos"), F.lit("leaked").alias("label"), leaked.cast("double").alias("value")))))
    return shares(rows)


def retention_from(snapshot: DataFrame) -> DataFrame:
    items = F.from_json("payload", "array<struct<cohortWeek:string,size:bigint,d1:double,d7:double,"
                        "d30:double>>")
    r = _section(snapshot, "retention").select(F.explode(items).alias("r"))
    return r.select(F.try_to_date(F.col("r.cohortWeek"), "yyyy-MM-dd").alias("cohort_week"),
                    "r.size", "r.d1", "r.d7", "r.d30")


def engagement_from(snapshot: DataFrame) -> DataFrame:
    t = _tuples(snapshot, "engagement", "$.byPrayer")
    return t.select("pos", F.get("t", 0).alias("category"),
                    F.get("t", 1).try_cast("bigint").alias("total"),
                    *[F.get("t", i + 2).try_cast("double").alias(c)
                      for i, c in enumerate(("on_time_pct", "late_pct", "missed_pct"))])


def streaks_from(snapshot: DataFrame) -> DataFrame:
    items = F.from_json(F.get_json_object("payload", "$.buckets"), "array<struct<label:string,users:bigint>>")
    return (_section(snapshot, "streaks").select(F.posexplode(items).alias("pos", "b"))
            .select("pos", "b.label", "b.users"))


def star_distribution_from(snapshot: DataFrame) -> DataFrame:
    parts = []
    for store, path in (("ios", "$.ios.dist"), ("play", "$.play.distLast7d")):
        m = F.from_json(F.get_json_object("payload", path), "map<string, string>")
        parts.append(_section(snapshot, "stores").select(F.explode(m).alias("stars", "n"))
                     .select(F.lit(store).alias("store"), F.col("stars").try_cast("int").alias("stars"),
                             F.col("n").try_cast("bigint").alias("n")))
    return parts[0].unionByName(parts[1])


def reports(snapshot: DataFrame) -> DataFrame:
    """Every dashboard table from one snapshot, as ``(report, ord, row)``."""
    daily = daily_series(snapshot)
    parts = [
        _report("kpi_cards", kpi_cards_from(snapshot), ["ord"]),
        _report("daily_activity", daily, ["day"]),
        _report("series_peak", P.series_peak(daily), ["series"]),
        _report("outcome_shares", shares(label_values(snapshot, "outcomes")), ["pos"]),
        _report("activation_by_type", label_values(snapshot, "activationByType"), ["pos"]),
        _report("cohort_activation", label_values(snapshot, "cohort"), ["pos"]),
        _report("signups_stacked", R.stacked_series(signups_series(snapshot)), ["day", "ord"]),
        _report("commit_calendar", R.calendar_cells(day_counts(snapshot, "github", "$.daily")), ["day"]),
        _report("reach_calendar", R.calendar_cells(day_counts(snapshot, "reachoutHistory", "$.byDay")),
                ["day"]),
        _report("vitals_percent", vitals_from(snapshot), ["day"]),
        _report("review_feed", review_feed_from(snapshot), ["store", "rank"]),
        _report("reviews", label_values(snapshot, "reviews"), ["pos"]),
        _report("funnel", label_values(snapshot, "funnel"), ["pos"]),
        _report("reachout", label_values(snapshot, "reachout"), ["pos"]),
        _report("top_countries", label_values(snapshot, "geo", "$.countries_pct"), ["pos"]),
        _report("stickiness_series", label_values(snapshot, "stickiness", "$.series"), ["pos"]),
        _report("leak_split", leak_from(snapshot), ["pos"]),
        _report("retention", retention_from(snapshot), ["cohort_week"]),
        _report("engagement", engagement_from(snapshot), ["pos"]),
        _report("streak_buckets", streaks_from(snapshot), ["pos"]),
        _report("star_distribution", star_distribution_from(snapshot), ["store", "stars"]),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _measures(report: str, rows: DataFrame, item: list[str], *values: str) -> DataFrame:
    """One row per value column: the report, its item columns joined by ``|``, the column's name and its value."""
    key = F.concat_ws("|", *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in item])
    return rows.select(F.lit(report).alias("report"), key.alias("item"), F.inline(F.array(*[
        F.struct(F.lit(v).alias("measure"), F.col(v).cast("double").alias("value")) for v in values])))


def cohort_months_from(snapshot: DataFrame) -> DataFrame:
    """Activation by sign-up month. The section names months alone, each the latest before the refresh."""
    made = F.to_date(_section(snapshot, "generatedAt").select(F.substring("payload", 2, 10)).scalar())
    this_year = F.try_to_date(F.concat_ws(" ", "label", F.year(made).cast("string")), "MMM yyyy")
    month = F.when(this_year > made, F.add_months(this_year, -12)).otherwise(this_year)
    return label_values(snapshot, "cohort").select(month.alias("month"), F.col("value").alias("pct"))


def stores_from(snapshot: DataFrame) -> DataFrame:
    """Rated reviews, their mean and their stars for each store, with the carried all-time figures."""
    stars = star_distribution_from(snapshot).groupBy("store").agg(
        F.sum("n").alias("reviews"), *[F.sum(F.when(F.col("stars") == k, F.col("n"))).alias(f"d{k}") for k in range(1, 6)])
    number = lambda path: P.json_number(snapshot, "stores", path).try_cast("double")
    play = F.col("store") == "play"
    return stars.select("*", F.when(play, number("$.play.ratingLast7d")).otherwise(number("$.ios.rating")).alias("rating"),
                        F.when(play, number("$.play.ratingAllTime")).alias("rating_all_time"), F.when(play, number("$.play.reviewsAllTime")).alias("reviews_all_time"))


def measures(snapshot: DataFrame) -> DataFrame:
    """Every number the dashboard draws from one snapshot, as ``(report, item, measure, value)``."""
    daily = daily_series(snapshot)
    ranked = lambda rows, *renamed: rows.withColumn("rank", F.col("pos") + 1).withColumnsRenamed(dict(renamed))
    weeks = _tuples(snapshot, "stickiness", "$.series").select(F.get("t", 0).alias("week_end"), F.get("t", 1).try_cast("double").alias("dau_mau"))
    countries = ranked(label_values(snapshot, "geo", "$.countries_pct"), ("label", "country"), ("value", "pct")).where("rank <= 12")
    parts = [
        _measures("kpi_cards", kpi_cards_from(snapshot), ["metric"], "value"),
        _measures("daily_activity", daily, ["day"], "dau", "checkins"),
        _measures("series_peak", P.series_peak(daily), ["series", "day"], "value"),
        _measures("stacked_series", R.stacked_series(signups_series(snapshot)), ["day", "series"], "value", "stacked"),
        _measures("cohort_activation", cohort_months_from(snapshot), ["month"], "pct"),
        _measures("provider_panel", label_values(snapshot, "activationByType").withColumnRenamed("value", "pct"), ["label"], "pct"),
        _measures("leak_split", leak_from(snapshot).withColumnRenamed("value", "n"), ["label"], "n", "pct"),
        _measures("outcome_counts", ranked(shares(label_values(snapshot, "outcomes")), ("value", "n")), ["rank", "label"], "n", "pct"),
        _measures("cohort_retention", retention_from(snapshot), ["cohort_week"], "d1", "d7", "d30"),
        _measures("stickiness_series", weeks, ["week_end"], "dau_mau"),
        _measures("top_countries", countries, ["rank", "country"], "pct"),
        _measures("category_quality", engagement_from(snapshot), ["category"], "on_time_pct"),
        _measures("streak_histogram", streaks_from(snapshot), ["label"], "users"),
        _measures("commits_per_repo", ranked(label_values(snapshot, "github", "$.perRepo"), ("value", "n")), ["rank", "label"], "n"),
        _measures("calendar_cells", R.calendar_cells(day_counts(snapshot, "github", "$.daily")), ["day"], "n", "intensity"),
        _measures("reach_calendar", R.calendar_cells(day_counts(snapshot, "reachoutHistory", "$.byDay")), ["day"], "n", "intensity"),
        _measures("stores_section", stores_from(snapshot), ["store"], "reviews", "rating", "d1", "d2", "d3", "d4", "d5", "rating_all_time", "reviews_all_time"),
        _measures("vitals_percent", vitals_from(snapshot), ["day"], "crash_pct", "anr_pct"),
        _measures("review_feed", review_feed_from(snapshot), ["store", "rank"], "rating"),
        *[_measures(name, label_values(snapshot, name).withColumnRenamed("value", "n"), ["label"], "n") for name in ("reviews", "funnel", "reachout")],
    ]
    return reduce(DataFrame.unionAll, parts)


def refreshed_measures(spark: SparkSession, location: str, as_of=AS_OF, key: bytes | None = None,
                       store: str | None = None) -> DataFrame:
    """Refresh every section at ``as_of``, then read all the dashboard's numbers from what that published."""
    store = store or run_dir(spark, "dashboard")
    scheduled_refresh(spark, location, as_of, key, store=store)
    return measures(open_run(spark, latest_run(spark, store), key))


def dashboard_report(spark: SparkSession, location: str, key: bytes | None = None,
                     store: str | None = None) -> DataFrame:
    """Open the published snapshot and build every dashboard table.

    It is the newest one in ``store``, if that holds any, else the one at ``location``.

    With a key the sealed snapshot (``snapshot_sealed``) is unsealed, failing on any
    row that does not authenticate; without one the plain ``snapshot_sections`` is read.
    """
    run = latest_run(spark, store) if store else None
    if run:
        snapshot = open_run(spark, run, key)
    elif key is not None:
        sealed = spark.read.parquet(table_path(location, "snapshot_sealed"))
        snapshot = open_snapshot(sealed.select("section", "iv", "ct"), key)
    else:
        snapshot = Tables(spark, location).snapshot_sections
    return reports(snapshot)
