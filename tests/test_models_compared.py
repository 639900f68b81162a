"""Recommendations for new kids, models side by side, and evaluation over time."""

import datetime as dt

import pytest

from support import data_dir
from tastemap.plans import jobs
from tastemap.plans.run import RecommenderRun

PROFILES = "id long, gender string, preferences string"
SIZE = '{"size_preferences": {"tops": %d}}'


def test_ranking_by_cells_is_exact_and_models_share_their_kids(spark):
    run = RecommenderRun(spark, data_dir("sf0.001"))
    report = {(r.model, r.metric): r for r in jobs.compare_models(spark, data_dir("sf0.001"), epochs=1).collect()}
    assert len(report) == 12 and len({r.n_users for r in report.values()}) == 1 and all(0 <= r.value <= 1 for r in report.values())
    train, test = ({(r.user_idx, r.item_idx) for r in cells.collect()} for cells in (run.train, run.test))
    items = sorted(range(run.counts()["items"]), key=lambda i: (-sum(c[1] == i for c in train), i))
    users = {u for u, _ in test}
    hits = [sum((u, i) in test for i in [i for i in items if (u, i) not in train][:20]) / 20 for u in users]
    assert report["most_kept", "test_precision_at_20"].value == pytest.approx(sum(hits) / len(hits))
    assert report["most_kept", "test_precision_at_20"].n_users == len(users)


def at(day):
    return dt.datetime.fromisoformat(day)


def test_backtest_beats_popularity_at_scale(spark):
    rows = jobs.backtest_over_time(spark, data_dir("sf0.01"), epochs=30, cutoffs=("2026-01-01",)).collect()
    assert rows[0].n_tested > 0 and rows[0].n_truth >= rows[0].n_tested
    assert rows[0].precision > rows[0].popular_precision
