"""The dashboard's numbers against the reports they come from, and refreshes in a row."""

import json

import pytest

from habitlens.plans import dashboard, feeds, product, snapshot
from tests.conftest import data_dir
from tests.helpers import _norm

REPORTS = {
    "kpi_cards": (feeds.kpi_cards, ["metric"], ["value"]), "daily_activity": (product.daily_activity, ["day"], ["dau", "checkins"]),
    "series_peak": (product.series_peak, ["series", "day"], ["value"]), "stacked_series": (feeds.stacked_series, ["day", "series"], ["value", "stacked"]),
    "cohort_activation": (product.cohort_activation, ["month"], ["pct"]), "provider_panel": (product.provider_panel, ["label"], ["pct"]),
    "leak_split": (product.leak_split, ["label"], ["n", "pct"]), "cohort_retention": (product.cohort_retention, ["cohort_week"], ["d1", "d7", "d30"]),
    "stickiness_series": (product.stickiness_series, ["week_end"], ["dau_mau"]), "category_quality": (product.category_quality, ["category"], ["on_time_pct"]),
    "streak_histogram": (product.streak_histogram, ["label"], ["users"]), "commits_per_repo": (feeds.commits_per_repo, ["ord", "name"], ["n"]),
    "top_countries": (lambda s, d: product.top_countries(s, d).where("rank <= 12"), ["rank", "country"], ["pct"]),
    "calendar_cells": (feeds.calendar_cells, ["day"], ["n", "intensity"]), "reach_calendar": (feeds.reach_calendar, ["day"], ["n", "intensity"]),
    "stores_section": (feeds.stores_section, ["store"], ["reviews", "rating", "d1", "d2", "d3", "d4", "d5", "rating_all_time", "reviews_all_time"]),
    "vitals_percent": (feeds.vitals_percent, ["day"], ["crash_pct", "anr_pct"]), "review_feed": (feeds.review_feed, ["store", "rank"], ["rating"]),
    "outcome_counts": (lambda s, d: product.outcome_counts(s, d).drop("n").join(product.share_of_total(s, d), "status"), ["rank", "label"], ["n", "pct"]),
}


@pytest.fixture(scope="module")
def numbers(spark):
    found = {}
    for r in dashboard.refreshed_measures(spark, data_dir("sf0.01")).collect():
        assert found.setdefault(r.report, {}).setdefault((r.item, r.measure), _norm(r.value)) == _norm(r.value)
    return found


@pytest.mark.parametrize("name", sorted(REPORTS))
def test_published_numbers_equal_the_report(spark, numbers, name):
    job, item, values = REPORTS[name]
    want = {}
    for row in job(spark, data_dir("sf0.01")).collect():
        for v in values:
            want["|".join(str(row[c]) for c in item), v] = None if row[v] is None else _norm(float(row[v]))
    assert numbers[name] == want


def test_stored_sections_are_shown_too(numbers):
    assert set(numbers) == {*REPORTS, "reviews", "funnel", "reachout"}


def test_each_run_of_a_sequence_builds_on_the_last(spark):
    runs = {}
    for r in snapshot.refresh_sequence(spark, data_dir("sf0.001")).collect():
        runs.setdefault(r.run, {})[r.section] = r
    assert len(runs) == 3
    same = lambda n, section: runs[n][section][2:3] + runs[n][section][4:] == runs[n - 1][section][2:3] + runs[n - 1][section][4:]
    assert runs[2]["github"].carried and same(2, "github") and not runs[2]["dau"].carried
    assert all(runs[3][s].carried and same(3, s) for s in ("dau", "kpis", "reachoutHistory")) and not runs[3]["github"].carried
    stores = [json.loads(runs[n]["stores"].payload) for n in (1, 2)]
    assert not runs[2]["stores"].carried and stores[0]["play"] == stores[1]["play"]
    days = [json.loads(runs[n]["reachoutHistory"].payload)["byDay"] for n in (1, 2, 3)]
    assert all(float(b[d]) >= float(n) for a, b in zip(days, days[1:]) for d, n in a.items())
