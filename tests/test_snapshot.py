"""Sealing, publishing and the refresh jobs' handling of failed or missing sources.

The 32-byte keys below are made up for these tests.
"""

import json
import os
import tempfile

import pytest
from habitlens.plans import dashboard, snapshot
from habitlens.sources.tables import STREAKS, Tables
from tests.conftest import TABLES, data_dir

KEY = bytes(range(32))
OTHER_KEY = bytes(range(1, 33))


def location_with(tables):
    """A folder holding links to the named sf0.001 tables only."""
    root = tempfile.mkdtemp(prefix="habitlens-loc-")
    for t in tables:
        os.symlink(os.path.join(data_dir("sf0.001"), f"{t}.parquet"), os.path.join(root, f"{t}.parquet"))
    return root


def _manifest(df):
    return {r.section: r.carried for r in df.collect()}


def test_missing_sources_keep_previous_sections(spark):
    loc = location_with([t for t in TABLES if t not in ("location_cache", "vitals_rows", "play_review_pages")])
    prev = {r.section: r for r in Tables(spark, loc).snapshot_sections.collect()}
    work = tempfile.mkdtemp(prefix="habitlens-run-")
    got = _manifest(snapshot.scheduled_refresh(spark, loc, work=work))
    assert "geo" not in got and "vitals" not in got
    assert got["stores"] is False and got["kpis"] is False
    for name in ("reviews", "funnel", "legacyBanner"):
        assert got[name] is True
    # The published snapshot keeps the previous Android part of the stores section.
    stores_prev = json.loads(prev["stores"].payload)
    plain = spark.read.parquet(os.path.join(work, "snapshot_plain"))
    stores = json.loads(plain.where("section = 'stores'").first().payload)
    assert stores["play"] == stores_prev["play"]
    assert stores["ios"] != stores_prev["ios"]
    kpis = json.loads(plain.where("section = 'kpis'").first().payload)
    assert kpis["rating"] == json.loads(prev["kpis"].payload)["rating"]


def test_merge_is_idempotent(spark):
    prev = Tables(spark, data_dir("sf0.001")).snapshot_sections
    fresh = spark.createDataFrame([("kpis", '{"appOpens": 1}'), ("stores", '{"ios": {"rating": 5}}'),
                                   ("engagement", '{"byPrayer": []}')], "section string, payload string")
    once = snapshot.merge_snapshot(prev, fresh, ["kpis", "stores"], "2026-06-09 12:00:00")
    twice = snapshot.merge_snapshot(once, fresh, ["kpis", "stores"], "2026-06-09 12:00:00")
    a = sorted((r.section, str(r.refreshed_at), json.loads(r.payload)) for r in once.collect())
    b = sorted((r.section, str(r.refreshed_at), json.loads(r.payload)) for r in twice.collect())
    assert a == b
    sections = {r[0]: r[2] for r in a}
    assert "engagement" not in sections and sections["kpis"] == {"appOpens": 1}
    assert sections["stores"]["ios"] == {"rating": 5} and "play" in sections["stores"]
    assert sections["stores"]["pulledAt"] == "2026-06-09T12:00:00.000Z"


def test_shared_log_summaries_change_no_section(spark):
    loc = location_with(TABLES)
    prev = Tables(spark, loc).snapshot_sections
    plain = Tables(spark, loc)
    shared = Tables(spark, loc)
    snapshot.share_log_summaries(shared, snapshot.AS_OF, tempfile.mkdtemp(prefix="habitlens-sh-"),
                                 snapshot.PRODUCT_SECTIONS)
    assert set(shared.shared) == {"user_activity", "daily"}
    for name in snapshot.PRODUCT_SECTIONS:
        a = snapshot.BUILDERS[name](plain, prev, snapshot.AS_OF).first().payload
        b = snapshot.BUILDERS[name](shared, prev, snapshot.AS_OF).first().payload
        assert json.loads(a) == json.loads(b), name


def test_dashboard_tables_follow_the_snapshot(spark):
    loc = location_with(TABLES)
    work = tempfile.mkdtemp(prefix="habitlens-run-")
    snapshot.scheduled_refresh(spark, loc, work=work)
    snap = spark.read.parquet(os.path.join(work, "snapshot_plain"))
    rows = {}
    for r in dashboard.reports(snap).collect():
        rows.setdefault(r.report, []).append(json.loads(r.row))
    kpis = json.loads(snap.where("section = 'kpis'").first().payload)
    cards = {c["metric"]: c["value"] for c in rows["kpi_cards"]}
    assert cards["app_opens"] == kpis["appOpens"] and cards["dau_latest"] == kpis["dauLatest"]
    dau = json.loads(snap.where("section = 'dau'").first().payload)
    assert cards["days_tracked"] == len(dau)
    peak = {p["series"]: p["value"] for p in rows["series_peak"]}
    assert peak["dau"] == max(d[1] for d in dau) and peak["checkins"] == max(d[2] for d in dau)
    assert len(rows["signups_stacked"]) == 3 * len(json.loads(snap.where("section = 'signups'").first().payload))
    assert sum(p["value"] for p in rows["outcome_shares"]) == \
        sum(o[1] for o in json.loads(snap.where("section = 'outcomes'").first().payload))
    assert len(rows["commit_calendar"]) == 360 and len(rows["review_feed"]) == 12
