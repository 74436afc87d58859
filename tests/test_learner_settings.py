"""Every learner setting changes the fit as it should, or is rejected; comparison on a caller's own table."""

from __future__ import annotations

import itertools

import numpy as np
import pytest
from pyspark.ml.functions import array_to_vector
from tabsmith.operators.learners import catalog
from tabsmith.operators.learners.booster import HistogramBooster
from tabsmith.operators.learners.closed_form import min_norm_solve, non_negative_solve
from tabsmith.operators.learners.kernel import NystromSVC, NystromSVR
from tabsmith.operators.learners.linear import LinearClassifier, losses
from tabsmith.operators.learners.neighbours import NearestNeighbours
from tabsmith.operators.learners.tree import LimitedTree, LimitedTreeModel


def _frame(spark, x, y):
    rows = [(i, [float(v) for v in a], float(b)) for i, (a, b) in enumerate(zip(x, y))]
    return spark.createDataFrame(rows, "app_id long, features_array array<double>, label double").repartition(3).cache()


@pytest.fixture(scope="module")
def noisy():
    """600 made-up rows of two classes that the first two of four features separate, with noise."""
    rng = np.random.default_rng(0)
    x = rng.normal(size=(600, 4))
    return x, (x[:, 0] - x[:, 1] + 0.5 * rng.normal(size=600) > 0).astype(float)


@pytest.mark.parametrize(("loss", "share"), [("hinge", 0.0), ("hinge", 1.0), ("modified_huber", 0.15), ("squared_error", 0.15)])
def test_linear_losses_reach_the_least_objective(spark, noisy, loss, share):
    x, y = noisy
    model = LinearClassifier(loss=loss, alpha=0.05, l1Share=share).fit(_frame(spark, x, y))
    beta = np.array(model.getOrDefault(model.coefficients))[0]

    def objective(b):
        penalty = share * np.abs(b[:-1]).sum() + (1 - share) / 2 * (b[:-1] ** 2).sum()
        return losses(loss, 2 * y - 1, x @ b[:-1] + b[-1], 1e-9, 0)[0].mean() + 0.05 * penalty

    best, step = np.zeros(5), 1.0  # a pattern search that needs no derivatives
    directions = np.random.default_rng(1).normal(size=(30, 5))
    while step > 1e-3:
        tries = [best + s * step * d for d in [*np.eye(5), *directions] for s in (1, -1)]
        found = min(tries, key=objective)
        best, step = (found, step) if objective(found) < objective(best) else (best, step / 2)
    assert objective(beta) <= objective(best) + 2e-3
    if share == 1.0:
        assert np.abs(beta[2:4]).max() < 0.02  # the L1 penalty removes the two features that tell nothing


def test_non_negative_least_squares_matches_all_active_sets():
    rng = np.random.default_rng(3)
    for _ in range(20):
        x, y = rng.normal(size=(50, 5)), rng.normal(size=50)
        a, b = x.T @ x / 50, x.T @ y / 50
        best = 0.0
        for size in range(1, 6):
            for free in map(list, itertools.combinations(range(5), size)):
                w = min_norm_solve(a[np.ix_(free, free)], b[free])
                if (w >= 0).all():
                    best = min(best, w @ a[np.ix_(free, free)] @ w / 2 - b[free] @ w)
        w = non_negative_solve(a, b)
        assert (w >= 0).all() and w @ a @ w / 2 - b @ w == pytest.approx(best, abs=1e-10)


def test_trees_split_only_nodes_of_enough_rows(spark, noisy):
    x, y = noisy
    frame = _frame(spark, x, y).withColumn("features", array_to_vector("features_array"))
    for limit in (2, 100, 601):
        model = LimitedTree(maxDepth=6, minSplit=limit).fit(frame)
        tree = {p: model.getOrDefault(getattr(model, p)) for p in ("feature", "threshold", "left", "right")}
        open_, splits = [(0, np.arange(600))], 0
        while open_:
            node, rows = open_.pop()
            if tree["feature"][node] >= 0:
                assert len(rows) >= limit
                splits += 1
                low = x[rows, tree["feature"][node]] <= tree["threshold"][node]
                open_ += [(tree["left"][node], rows[low]), (tree["right"][node], rows[~low])]
        assert (splits == 0) == (limit == 601)
        scored = model.transform(frame).collect()
        assert all(r["probs"][int(r["prediction"])] == max(r["probs"]) for r in scored)


def test_a_deep_tree_grows_its_branches_in_tasks(spark, tmp_path):
    rng = np.random.default_rng(5)
    x = rng.normal(size=(2000, 2))
    y = np.round(x[:, 0] + rng.normal(size=2000), 3)
    frame = _frame(spark, x, y).withColumn("features", array_to_vector("features_array"))
    model = LimitedTree(impurity="variance", rowsPerTask=100).fit(frame)
    assert len(model.getOrDefault("feature")) < 1000  # the top alone
    model.save(str(tmp_path / "tree"))
    for m in (model, LimitedTreeModel.load(str(tmp_path / "tree"))):
        scored = m.transform(frame).collect()
        assert len(scored) == 2000 and all(r["prediction"] == pytest.approx(r["label"], abs=1e-9) for r in scored)  # every row is learned
    short = LimitedTree(impurity="variance", rowsPerTask=100, maxDepth=9, minSplit=50).fit(frame).transform(frame)
    assert 20 < short.select("prediction").distinct().count() <= 512


def test_neighbours_by_distance_and_metric(spark, noisy):
    x, y = np.round(noisy[0][:200], 1), noisy[1][:200]
    for weights, metric in (("distance", "euclidean"), ("distance", "manhattan"), ("uniform", "manhattan")):
        model = NearestNeighbours(k=5, weights=weights, metric=metric).fit(_frame(spark, x[:150], y[:150]))
        got = {r["app_id"]: r["probs"][1] for r in model.transform(_frame(spark, x[100:], y[100:])).collect()}  # 50 rows are known
        for i, row in enumerate(x[100:]):
            d = np.abs(x[:150] - row).sum(1) if metric == "manhattan" else np.sqrt(((x[:150] - row) ** 2).sum(1))
            near = np.lexsort((np.arange(150), np.round(d, 9)))[:5]
            w = np.ones(5) if weights == "uniform" else (d[near] == 0) * 1.0 if (d[near] == 0).any() else 1 / d[near]
            if len(set(np.round(np.sort(d)[4:6], 9))) == 2:  # no tie for the last place
                assert got[i] == pytest.approx((w * y[near]).sum() / w.sum())


def test_kernels_separate_three_classes(spark, noisy):
    x = noisy[0]
    y = (np.hypot(x[:, 0], x[:, 1]) > 1).astype(float) + (np.hypot(x[:, 0], x[:, 1]) > 1.8)  # rings, which no line separates
    frame, right = _frame(spark, x[:, :2], y), {}
    for kernel in ("rbf", "linear"):
        scored = NystromSVC(kernel=kernel, C=10.0, numClasses=3, landmarks=100).fit(frame).transform(frame).collect()
        assert np.allclose([sum(r["probs"]) for r in scored], 1)
        right[kernel] = np.mean([r["prediction"] == r["label"] for r in scored])
    assert right["rbf"] > 0.9 > right["linear"]


def test_boosters_draw_rows_and_features(spark, noisy):
    frame = _frame(spark, *noisy)

    def trees(**share):
        model = HistogramBooster(numTrees=6, maxDepth=2, **share).fit(frame)
        assert model.transform(frame).where("prediction = label").count() > 450
        return model.getOrDefault(model.trees)

    whole, rows, columns = trees(), trees(rowShare=0.6), trees(columnShare=0.5)
    assert whole != rows and whole != columns and rows == trees(rowShare=0.6)
    assert all(len({f for f in t["feature"] if f >= 0}) <= 2 for (t,) in columns)


def test_unknown_settings_are_rejected():
    assert catalog.checked("svm_classifier", {"gamma": 0.1, "kernel": "poly"})["C"] == 1.0
    assert catalog.checked("decision_tree_classifier", {"max_depth": "none"})["max_depth"] == "none"
    for name, settings in [("svm", {}), ("knn_regressor", {"radius": 1}), ("svm_classifier", {"kernel": "cosine"}), ("logistic_regression", {"C": "much"}),
                           ("decision_tree_regressor", {"criterion": "absolute_error"})]:
        with pytest.raises(KeyError):
            catalog.checked(name, settings)


@pytest.mark.parametrize("learner", [NystromSVC, NystromSVR])
def test_kernel_learners_do_not_keep_mapped_rows(spark, monkeypatch, learner):
    x = np.random.default_rng(8).normal(size=(80, 2))
    frame = _frame(spark, x, (x[:, 0] > 0).astype(float))
    kept: list = []
    monkeypatch.setattr(type(frame), "persist", lambda rows, *level: kept.append(rows.columns) or rows)
    found = learner(landmarks=20).fit(frame).transform(frame).select("label", "prediction").toPandas()
    assert kept == []
    assert np.corrcoef(found["label"], found["prediction"])[0, 1] > 0.8
