"""Stored-run evaluation against the DuckDB reference SQL, plus a small hand-checked case."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from conftest import assert_same_rows, duck_rows

from tabsmith.operators import run_evaluation as ev
from tabsmith.operators.run_evaluation_sql import QUERY_SQL
from tabsmith.plans import run_reports


@pytest.mark.parametrize("name", sorted(QUERY_SQL))
def test_matches_reference_sql(spark, sf001, name):
    got = getattr(run_reports, name)(spark, sf001)
    cols, rows = duck_rows(sf001, QUERY_SQL[name])
    assert_same_rows(got, cols, rows)


@pytest.mark.parametrize("name", ["accuracy", "roc_auc", "regression_metrics", "confusion_matrix", "threshold_sweep"])
def test_matches_reference_sql_on_dirty_tables(spark, odd, name):
    got = getattr(run_reports, name)(spark, odd)
    cols, rows = duck_rows(odd, QUERY_SQL[name])
    assert_same_rows(got, cols, rows)


def _tiny_runs(spark):
    """A made-up binary run with a tied score: (0.9, 0), (0.9, 1), (0.6, 1), (0.4, 0), (0.2, 1)."""
    runs = spark.createDataFrame(
        [(1, "classification", "m", "t", ["0", "1"], ["1"], True, json.dumps({"threshold_metric": "accuracy"}), dt.datetime(2024, 1, 1))],
        "run_id long, task string, model_name string, target string, classes array<string>, interest_classes array<string>, "
        "has_probabilities boolean, settings string, started_at timestamp",
    )
    pts = [(0.9, "0"), (0.9, "1"), (0.6, "1"), (0.4, "0"), (0.2, "1")]
    scores = spark.createDataFrame(
        [(1, i, a, a, [1.0 - s, s], dt.datetime(2024, 1, 1)) for i, (s, a) in enumerate(pts)],
        "run_id long, record_id long, actual string, predicted string, probs array<double>, scored_at timestamp",
    )
    return runs, scores


def test_tied_scores_sweep_and_areas(spark):
    runs, scores = _tiny_runs(spark)
    sweep = {round(r["threshold"], 6): r for r in ev.threshold_sweep(scores, runs).collect()}
    assert (sweep[0.6]["tp"], sweep[0.6]["fp"]) == (2, 1)
    assert sweep[0.6]["precision"] == pytest.approx(2 / 3)
    assert sweep[0.2]["f1"] == pytest.approx(0.75, abs=1e-9)
    assert ev.roc_auc(scores, runs).first()["roc_auc"] == pytest.approx(0.4167, abs=1e-4)
    assert ev.pr_auc(scores, runs).first()["pr_auc"] == pytest.approx(0.6278, abs=1e-4)
    # accuracy ties between 0.2 and 0.6 go to the lower threshold
    assert ev.optimal_threshold(scores, runs).first()["threshold"] == pytest.approx(0.2)


def test_weighted_recall_equals_accuracy(spark, sf001):
    acc = {r["run_id"]: r["accuracy"] for r in run_reports.accuracy(spark, sf001).collect()}
    prf = {r["run_id"]: r["recall"] for r in run_reports.weighted_prf(spark, sf001).collect()}
    assert acc.keys() == prf.keys()
    for k in acc:
        assert prf[k] == pytest.approx(acc[k], abs=1e-12)


def test_weighted_metrics_small_case(spark):
    final = spark.createDataFrame(
        [(1, i, t, p) for i, (t, p) in enumerate(zip("aaabbc", "aabbaa"))], "run_id long, record_id long, truth string, pred string"
    )
    r = ev.weighted_prf(final).first()
    assert ev.accuracy(final).first()["accuracy"] == pytest.approx(0.5)
    assert (r["precision"], r["recall"], r["f1"]) == pytest.approx((0.4167, 0.5, 0.4524), abs=1e-4)
