"""Snapshot refresh and publishing jobs.

A refresh recomputes each dashboard section from its sources and merges the
results into the previous snapshot:

* every section is built and written on its own (``{run}/fresh/{section}``) inside
  its own error guard, so a missing or unreadable source only loses that section
  (the guard wraps the write, where Spark actually runs the plan);
* refreshed sections replace their previous rows whole; failed, skipped and
  unknown sections are carried unchanged; ``stores`` is replaced per store;
* the merged snapshot is written to a new folder, then the manifest of
  ``(section, refreshed_at, carried)`` is written last, so a reader that trusts
  the manifest never sees a half-written snapshot.

With a ``store`` folder each run is kept there and the next one starts from it, so
carried sections and the reach-out history live on from run to run. Without one every
run starts from the snapshot exported at ``location``.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from habitlens.functions.expressions import iso_instant, ts_lit
from habitlens.functions.jsontext import (
    document, embed, json_array_agg, json_array_text, json_literal, json_object_text, json_tuple_text,
    merge_objects)
from habitlens.operators import feeds as FD
from habitlens.operators import product as P
from habitlens.operators import reports as R
from habitlens.session import run_dir
from habitlens.sources import feeds as S
from habitlens.sources.snapshot import (
    empty_snapshot, latest_run, next_run, open_run, open_snapshot, read_snapshot, write_snapshot)
from habitlens.sources.snapshot import seal_rows as seal
from habitlens.sources.snapshot import unseal_rows as unseal
from habitlens.sources.tables import CATALOG, SCHEMAS, Tables, table_path

log = logging.getLogger(__name__)

AS_OF = "2026-06-09 12:00:00"
PRODUCT_SECTIONS = ["kpis", "signups", "dau", "outcomes", "activationByType", "cohort",
                    "retention", "geo", "streaks", "stickiness", "engagement"]
FEED_SECTIONS = ["github", "stores", "reachoutHistory", "vitals"]
# Tables each section reads; a section is refreshed only when all of them can be read.
SECTION_SOURCES = {
    "kpis": ["users", "auth_users", "activity_logs", "subscriptions"],
    "signups": ["users", "auth_users"],
    "dau": ["activity_logs"], "outcomes": ["activity_logs"],
    "stickiness": ["activity_logs"], "engagement": ["activity_logs"],
    "activationByType": ["auth_users", "activity_logs"],
    "cohort": ["users", "activity_logs"], "retention": ["users", "activity_logs"],
    "geo": ["location_cache"], "streaks": ["streaks"],
    "github": ["commit_pages"], "stores": ["ios_review_pages", "play_review_pages"],
    "reachoutHistory": ["sheet_rows"], "vitals": ["vitals_rows"],
}
REACHOUT_SOURCE = "sheet version history + live activity sheet"
FRESH_SCHEMA = T.StructType([T.StructField("section", T.StringType()),
                             T.StructField("payload", T.StringType())])


def _day(c: str) -> Column:
    return F.date_format(F.col(c), "yyyy-MM-dd")


def _shared(t: Tables, name: str = "user_activity") -> DataFrame | None:
    """A log summary written once for this run (see :func:`share_log_summaries`)."""
    return getattr(t, "shared", {}).get(name)


# Sections that read a shared log summary: the set of active users or the 90-day
# daily series. Each summary is written once per run.
USES_USER_ACTIVITY = {"kpis", "activationByType", "cohort"}
USES_DAILY = {"kpis", "dau"}


def share_log_summaries(t: Tables, as_of, work: str, sections) -> None:
    """Write shared log summaries once and attach them to ``t``.

    * ``user_activity`` - per-user 24-hour count and latest check-in;
    * ``daily`` - the 90-day daily series.

    If the log cannot be read a summary is skipped; each section then fails or
    succeeds on its own, as without it.
    """
    wanted = set(sections)
    t.shared = {}

    def write(name: str, users_of: set, build) -> None:
        if not users_of & wanted:
            return
        path = f"{work}/shared/{name}"
        try:
            build().write.mode("overwrite").parquet(path)
        except Exception as exc:
            log.warning("log summary %s not written: %s", name, str(exc).splitlines()[0][:200])
            return
        t.shared[name] = t.spark.read.parquet(path)

    with ThreadPoolExecutor(max_workers=2) as pool:
        jobs = [pool.submit(write, "daily", USES_DAILY, lambda: P.daily_activity(t.activity_logs, as_of)),
                pool.submit(write, "user_activity", USES_USER_ACTIVITY,
                            lambda: P.user_activity(t.activity_logs, as_of))]
        for j in jobs:
            j.result()


def _one(spark: SparkSession, payload: Column) -> DataFrame:
    return spark.range(1).select(payload.alias("payload"))


# --------------------------------------------------------------------------- product sections

def kpis_payload(t: Tables, prev: DataFrame, as_of) -> DataFrame:
    k = P.kpis_section(t.users, t.auth_users, t.activity_logs, t.subscriptions, prev, as_of,
                       _shared(t), _shared(t, "daily"))
    return k.select(document(
        appOpens=F.col("app_opens"), accounts=F.col("accounts"),
        activationPct=F.col("activation_pct"), mau30=F.col("mau30"),
        checkins24=F.col("checkins24"), rating=F.col("rating"), reviews=F.col("reviews"),
        paying=F.col("paying"), dauLatest=F.col("dau_latest"), everActive=F.col("ever_active"),
        leaked=F.col("leaked"), active30=F.col("active30")).alias("payload"))


def signups_payload(t: Tables, prev: DataFrame, as_of) -> DataFrame:
    s = P.signups_by_provider(t.users, t.auth_users, as_of)
    return _one(t.spark, json_array_text(s, ["day"], json_tuple_text(_day("day"), "anon", "google", "apple")))


def dau_payload(t: Tables, prev: DataFrame, as_of) -> DataFrame:
    d = _shared(t, "daily")
    d = P.daily_activity(t.activity_logs, as_of) if d is None else d
    return _one(t.spark, json_array_text(d, ["day"], json_tuple_text(_day("day"), "dau", "checkins")))


def outcomes_payload(t: Tables, prev: DataFrame, as_of) -> DataFrame:
    o = P.outcome_counts(t.activity_logs, as_of)
    return _one(t.spark, json_array_text(o, ["rank"], json_tuple_text("label", "n")))


def activation_payload(t: Tables, prev: DataFrame, as_of) -> DataFrame:
    a = P.provider_panel(P.activation_by_provider(t.auth_users, t.activity_logs, _shared(t)))
    return _one(t.spark, json_array_text(a, ["ord"], json_tuple_text("label", "pct", "n")))


def cohort_payload(t: Tables, prev: DataFrame, as_of) -> DataFrame:
    c = P.cohort_activation(t.users, t.activity_logs, per_user=_shared(t))
    return _one(t.spark, json_array_text(c, ["month"], json_tuple_text("label", "pct")))


def retention_payload(t: Tables, prev: DataFrame, as_of) -> DataFrame:
    r = P.cohort_retention(t.users, t.activity_logs, as_of)
    item = F.to_json(F.struct(_day("cohort_week").alias("cohortWeek"), "size", "d1", "d7", "d30"),
                     {"ignoreNullFields": "false"})
    return _one(t.spark, json_array_text(r, ["cohort_week"], item))


def geo_payload(t: Tables, prev: DataFrame, as_of) -> DataFrame:
    g = P.top_countries(t.location_cache)
    return _one(t.spark, document(
        countries=embed(json_array_text(g, ["rank"], json_tuple_text("country", "cnt"))),
        countries_pct=embed(json_array_text(g, ["rank"], json_tuple_text("country", "pct"))),
        languages=F.array().cast("array<string>")))


def streaks_payload(t: Tables, prev: DataFrame, as_of) -> DataFrame:
    h = P.streak_histogram(t.streaks)
    s = P.streak_summary(t.streaks)
    buckets = json_array_text(h, ["ord"], F.to_json(F.struct("label", "users")))
    return s.select(document(buckets=embed(buckets), total_users=F.col("total_users"),
                             streak_ge7=F.col("ge7"), streak_ge30=F.col("ge30"),
                             pct_ge7=F.col("pct_ge7"), pct_ge30=F.col("pct_ge30"),
                             max_longest_streak=F.col("max_longest")).alias("payload"))


def stickiness_payload(t: Tables, prev: DataFrame, as_of) -> DataFrame:
    """Yesterday's stickiness and the weekly series, from one pass over the log:
    the latest point of the series is yesterday's figure."""
    series = P.stickiness_series(t.activity_logs, as_of)
    agg = series.agg(F.max_by(F.struct("dau_mau", "dau", "mau"), "week_end").alias("top"),
                     json_array_agg(["week_end"], json_tuple_text(_day("week_end"), "dau_mau"))
                     .alias("pts"))
    return agg.select(document(dauMau=F.col("top.dau_mau"), dau=F.col("top.dau"),
                               mau=F.col("top.mau"), series=embed(F.col("pts"))).alias("payload"))


def engagement_payload(t: Tables, prev: DataFrame, as_of) -> DataFrame:
    q = P.category_quality(t.activity_logs, as_of)
    rows = json_array_text(q, ["ord"], json_tuple_text("category", "total", "on_time_pct",
                                                      "late_pct", "missed_pct"))
    return _one(t.spark, document(byPrayer=embed(rows)))


# --------------------------------------------------------------------------- feed sections

def _require_rows(df: DataFrame, name: str) -> DataFrame:
    if df.isEmpty():
        raise LookupError(f"{name} has no rows")
    return df


def github_payload(t: Tables, prev: DataFrame, as_of) -> DataFrame:
    commits = S.read_commits(_require_rows(t.commit_pages, "commit_pages"))
    daily = FD.commits_daily(commits)
    per_repo = FD.commits_per_repo(commits)
    totals = FD.commit_totals(commits)
    return totals.select(document(
        daily=embed(json_object_text(daily, "day", F.col("n").cast("string"))),
        perRepo=embed(json_array_text(per_repo, ["ord"], json_tuple_text("name", "n"))),
        total=F.col("total"), activeDays=F.col("active_days")).alias("payload"))


def _store_part(t: Tables, store: str, carried: DataFrame) -> Column | None:
    """JSON object of one store's part, or None when its pages are missing, empty or not offered."""
    if not t.offers(f"{store}_review_pages"):
        return None
    try:
        pages = t.ios_review_pages if store == "ios" else t.play_review_pages
        if pages.isEmpty():
            return None
    except Exception as exc:
        log.warning("store %s not refreshed: %s", store, str(exc).splitlines()[0][:200])
        return None
    if store == "ios":
        ratings = S.read_ios_reviews(pages)
        recent = FD.ranked(FD.recent_ios(pages))
        item = F.to_json(F.struct("rating", "title", "body", "territory"),
                         {"ignoreNullFields": "false"})
    else:
        ratings = S.read_play_reviews(pages)
        recent = FD.ranked(FD.recent_play(pages))
        item = F.to_json(F.struct("rating", F.col("body").alias("text"), "device", "author"),
                         {"ignoreNullFields": "false"})
    summary = FD.rating_summary(ratings.select(F.lit(store).alias("store"), "rating"), [store])
    recent_text = embed(json_array_text(recent, ["rank"], item))
    dist = F.to_json(F.struct(*[F.col(f"d{k}").alias(str(k)) for k in range(1, 6)]))
    s = summary.select("rating", "reviews", embed(dist).alias("dist"))
    if store == "ios":
        doc = s.select(document(rating=F.col("rating"), reviews=F.col("reviews"),
                                dist=F.col("dist"), recent=recent_text))
    else:
        doc = s.select(document(
            ratingAllTime=carried.select("play_rating_all_time").scalar(),
            reviewsAllTime=carried.select("play_reviews_all_time").scalar(),
            ratingLast7d=F.col("rating"), distLast7d=F.col("dist"), recent=recent_text))
    return doc.scalar()


def stores_payload(t: Tables, prev: DataFrame, as_of) -> DataFrame:
    carried = R.carry_forward(prev)
    parts = {s: _store_part(t, s, carried) for s in ("ios", "play")}
    parts = {k: v for k, v in parts.items() if v is not None}
    if not parts:
        raise LookupError("no store has review pages")
    return _one(t.spark, document(**{k: embed(v) for k, v in parts.items()}))


def reachout_payload(t: Tables, prev: DataFrame, as_of) -> DataFrame:
    sheet = S.read_sheet_rows(_require_rows(t.sheet_rows, "sheet_rows"))
    merged = FD.merge_daily_max(S.read_day_counts(prev), FD.activity_log_daily(sheet))
    fresh = document(byDay=embed(json_object_text(merged, "day", F.col("n").cast("string"))),
                     liveUpdatedAt=F.lit(iso_instant(as_of)), source=F.lit(REACHOUT_SOURCE))
    row = t.spark.range(1).select(F.lit("reachoutHistory").alias("section"), fresh.alias("fresh"))
    before = prev.select("section", F.col("payload").alias("before"))
    return (row.join(before, "section", "left")
            .select(merge_objects(F.col("before"), F.col("fresh")).alias("payload")))


def vitals_payload(t: Tables, prev: DataFrame, as_of) -> DataFrame:
    rows = S.read_vitals(_require_rows(t.vitals_rows, "vitals_rows"))
    series = FD.vitals_series(rows, as_of)

    def pts(metric: str) -> Column:
        return embed(json_array_text(series.where(F.col("metric") == metric), ["day"],
                                     json_tuple_text(_day("day"), "rate")))

    return _one(t.spark, document(crash=pts("crashRate"), anr=pts("anrRate"),
                                  pulledAt=F.lit(iso_instant(as_of))))


BUILDERS: dict[str, Callable[[Tables, DataFrame, object], DataFrame]] = {
    "kpis": kpis_payload, "signups": signups_payload, "dau": dau_payload,
    "outcomes": outcomes_payload, "activationByType": activation_payload,
    "cohort": cohort_payload, "retention": retention_payload, "geo": geo_payload,
    "streaks": streaks_payload, "stickiness": stickiness_payload,
    "engagement": engagement_payload, "github": github_payload, "stores": stores_payload,
    "reachoutHistory": reachout_payload, "vitals": vitals_payload,
}


# --------------------------------------------------------------------------- merging

def merge_snapshot(prev: DataFrame, fresh: DataFrame, refreshed, as_of) -> DataFrame:
    """Upsert refreshed sections into the previous snapshot.

    A section in ``refreshed`` with a fresh row takes that payload and
    ``refreshed_at = as_of``; every other previous row is kept unchanged. The
    ``stores`` payload is merged per store (a store missing from the fresh
    payload keeps its previous object) and gets ``pulledAt = as_of``. Applying
    the same merge twice gives the same result.
    """
    names = sorted(set(refreshed))
    ok = fresh.where(F.col("section").isin(*names)).select("section", "payload") if names else \
        fresh.limit(0).select("section", "payload")
    pulled = json_literal(F.lit(iso_instant(as_of)))
    before = prev.where(F.col("section") == "stores").select("section", F.col("payload").alias("before"))
    ok = ok.join(before, "section", "left")
    payload = F.when(F.col("section") == "stores",
                     merge_objects(F.col("before"), F.col("payload"), {"pulledAt": pulled})
                     ).otherwise(F.col("payload"))
    new = ok.select("section", ts_lit(as_of).alias("refreshed_at"), payload.alias("payload"))
    kept = prev.join(new.select("section"), "section", "left_anti")
    return kept.select("section", "refreshed_at", "payload").unionByName(new)


# --------------------------------------------------------------------------- refresh jobs

def _generated_at(spark: SparkSession, as_of) -> DataFrame:
    return spark.range(1).select(F.lit("generatedAt").alias("section"),
                                 json_literal(F.lit(iso_instant(as_of))).alias("payload"))


def refresh_sections(spark: SparkSession, t: Tables, prev: DataFrame, sections, as_of,
                     work: str, available=None, parallel: int = 8,
                     key: bytes | None = None) -> tuple[DataFrame, list[str]]:
    """Build and write each section under its own guard; return the fresh rows and
    the names that succeeded (``generatedAt`` always does).

    Sections are independent Spark jobs, so up to ``parallel`` of them are submitted
    at once from a thread pool; the cluster interleaves their stages instead of
    idling between many small jobs. With a key the fresh sections are stored
    sealed, so no payload is written in clear.
    """
    wanted = [n for n in sections
              if available is None or (any if n == "stores" else all)(s in available for s in SECTION_SOURCES[n])]
    t = Tables(spark, t.location, available)

    def build(name: str) -> str | None:
        try:
            rows = BUILDERS[name](t, prev, as_of).select(F.lit(name).alias("section"), "payload")
            if key is not None:
                rows = seal(rows, key, keep=("section",))
            rows.write.mode("overwrite").parquet(f"{work}/fresh/{name}")
            return name
        except Exception as exc:  # a failed source keeps its previous section
            log.warning("section %s not refreshed: %s", name, str(exc).splitlines()[0][:200])
            return None

    shared_by = USES_USER_ACTIVITY | USES_DAILY
    with ThreadPoolExecutor(max_workers=max(1, min(parallel, len(wanted) or 1))) as pool:
        # Sections that need no log summary start at once; the others are
        # submitted after the summaries are written.
        futures = [pool.submit(build, n) for n in wanted if n not in shared_by]
        share_log_summaries(t, as_of, work, wanted)
        futures += [pool.submit(build, n) for n in wanted if n in shared_by]
        done = [f.result() for f in futures]
    done = [n for n in done if n]
    fresh = _generated_at(spark, as_of)
    for name in done:
        stored = spark.read.parquet(f"{work}/fresh/{name}")
        if key is not None:
            stored = unseal(stored, key, FRESH_SCHEMA, keep=("section",))[0]
        fresh = fresh.unionByName(stored.select("section", "payload"))
    return fresh, done + ["generatedAt"]


def publish(spark: SparkSession, merged: DataFrame, refreshed, work: str,
            key: bytes | None = None) -> DataFrame:
    """Write the merged snapshot (sealed when keyed), then the manifest; return the manifest.

    Without a key the merged rows are also kept as ``snapshot_plain``; with a key
    no plain copy of any payload is written.
    """
    if key is None:
        merged.write.mode("overwrite").parquet(f"{work}/snapshot_plain")
        stored = spark.read.parquet(f"{work}/snapshot_plain")
    else:
        stored = merged
    write_snapshot(stored, f"{work}/snapshot", key)
    manifest = stored.select("section", "refreshed_at",
                             (~F.col("section").isin(*refreshed)).alias("carried"))
    manifest.write.mode("overwrite").parquet(f"{work}/manifest")
    return spark.read.parquet(f"{work}/manifest")


def previous_snapshot(spark: SparkSession, location: str, key: bytes | None = None,
                      store: str | None = None) -> DataFrame:
    """The snapshot that the newest run left in ``store``; without a store or a run in it,
    the one stored at ``location`` (sealed copy when keyed)."""
    run = latest_run(spark, store) if store else None
    if run:
        return open_run(spark, run, key)
    if location.startswith(CATALOG):
        if key is not None and spark.catalog.tableExists(_catalog_name(location, "snapshot_sealed")):
            sealed = spark.table(_catalog_name(location, "snapshot_sealed"))
            return open_snapshot(sealed.select("section", "iv", "ct"), key)
        if spark.catalog.tableExists(_catalog_name(location, "snapshot_sections")):
            return Tables(spark, location).snapshot_sections
        return empty_snapshot(spark)
    return read_snapshot(spark, table_path(location, "snapshot_sections"),
                         table_path(location, "snapshot_sealed"), key)


def _catalog_name(location: str, name: str) -> str:
    database = location[len(CATALOG):].strip(".")
    return f"{database}.{name}" if database else name


def _refresh(spark: SparkSession, location: str, job: str, sections, as_of, key: bytes | None,
             available, work: str | None, store: str | None) -> DataFrame:
    work = work or (next_run(spark, store) if store else run_dir(spark, job))
    prev = previous_snapshot(spark, location, key, store)
    if key is None:
        prev.write.mode("overwrite").parquet(f"{work}/previous")
        prev = spark.read.parquet(f"{work}/previous")
    else:
        prev = prev.persist(StorageLevel.MEMORY_ONLY)
    try:
        fresh, done = refresh_sections(spark, Tables(spark, location), prev, sections, as_of, work, available, key=key)
        return publish(spark, merge_snapshot(prev, fresh, done, as_of), done, work, key)
    finally:
        if key is not None:
            prev.unpersist()


def refresh_product_metrics(spark: SparkSession, location: str, as_of=AS_OF, work: str | None = None,
                            key: bytes | None = None, store: str | None = None) -> DataFrame:
    """Recompute the database-backed sections and merge them into the previous snapshot."""
    return _refresh(spark, location, "refresh_product_metrics", PRODUCT_SECTIONS, as_of, key, None, work, store)


def refresh_feed_sections(spark: SparkSession, location: str, as_of=AS_OF, work: str | None = None,
                          key: bytes | None = None, store: str | None = None) -> DataFrame:
    """Recompute the github, stores, reachoutHistory and vitals sections from landed pages."""
    return _refresh(spark, location, "refresh_feed_sections", FEED_SECTIONS, as_of, key, None, work, store)


def scheduled_refresh(spark: SparkSession, location: str, as_of=AS_OF, key: bytes | None = None,
                      available=None, work: str | None = None, store: str | None = None) -> DataFrame:
    """One whole refresh: previous snapshot, every section, merge, publish, manifest.

    ``work`` is the new folder the run writes: ``fresh/<section>``, the published
    ``snapshot`` (sealed with ``key``; without one also ``snapshot_plain``) and, last,
    ``manifest``. By default it is a new run in ``store``, or, without a store, a new
    folder under the shared folder.
    """
    return _refresh(spark, location, "scheduled_refresh", PRODUCT_SECTIONS + FEED_SECTIONS, as_of, key,
                    available, work, store)


# Refreshes on three days in a row, with the tables that were out of reach on each.
DAILY_RUNS = (("2026-06-09 12:00:00", ()), ("2026-06-10 12:00:00", ("commit_pages", "play_review_pages")),
              ("2026-06-11 12:00:00", ("activity_logs", "sheet_rows")))


def refresh_sequence(spark: SparkSession, location: str, runs=DAILY_RUNS, key: bytes | None = None,
                     store: str | None = None) -> DataFrame:
    """Refresh once for each ``(as_of, missing tables)``, every time from what the run before published.

    Returns every run's snapshot: run (from 1), section, refreshed_at, carried and payload.
    """
    store, found = store or run_dir(spark, "refresh_sequence"), []
    for number, (as_of, missing) in enumerate(runs, 1):
        manifest = scheduled_refresh(spark, location, as_of, key, available=set(SCHEMAS) - set(missing), store=store)
        published = open_run(spark, latest_run(spark, store), key)
        found.append(published.join(manifest.select("section", "carried"), "section").select(
            F.lit(number).alias("run"), "section", "refreshed_at", "carried", "payload"))
    return reduce(DataFrame.unionAll, found)


def publish_snapshot(spark: SparkSession, location: str, key: bytes | None = None,
                     work: str | None = None, store: str | None = None) -> DataFrame:
    """Publish the stored snapshot sections (sealed with ``key``, else plain JSON).

    In a ``store`` they replace the snapshot that readers see.
    """
    work = work or (next_run(spark, store) if store else run_dir(spark, "publish_snapshot"))
    write_snapshot(Tables(spark, location).snapshot_sections, f"{work}/snapshot", key)
    return spark.read.parquet(f"{work}/snapshot")


def seal_rows(spark: SparkSession, location: str, key: bytes,
              table: str = "streaks", keep=("user_id",)) -> DataFrame:
    """Seal every row of a stored table under ``key``, keeping ``keep`` in clear."""
    return seal(Tables(spark, location).get(table), key, keep=keep)


def read_previous_snapshot(spark: SparkSession, location: str, key: bytes | None = None,
                           store: str | None = None) -> DataFrame:
    return previous_snapshot(spark, location, key, store)


def merge_daily_max(spark: SparkSession, location: str) -> DataFrame:
    t = Tables(spark, location)
    return FD.merge_daily_max(S.read_day_counts(t.snapshot_sections),
                              FD.activity_log_daily(S.read_sheet_rows(t.sheet_rows)))


def read_day_counts(spark: SparkSession, location: str) -> DataFrame:
    return S.read_day_counts(Tables(spark, location).snapshot_sections)


def carry_forward(spark: SparkSession, location: str) -> DataFrame:
    return R.carry_forward(Tables(spark, location).snapshot_sections)
