"""Learners against brute-force NumPy versions on small made-up data, persistence round trips,
and a quality floor on the loan applications."""

from __future__ import annotations

import threading
import time
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from tabsmith.operators import modeling
from tabsmith.operators.learners.booster import HistogramBooster, _new_tree, _Rows
from tabsmith.operators.learners.closed_form import GaussianNaiveBayes, LeastSquaresRegressor
from tabsmith.operators.learners.neighbours import NearestNeighbours
from tabsmith.plans import models


def _frame(spark, x, y, key=None):
    key = np.arange(len(y)) if key is None else key
    rows = [(int(k), [float(v) for v in xi], float(yi)) for k, xi, yi in zip(key, x, y)]
    return spark.createDataFrame(rows, "app_id long, features_array array<double>, label double")


def test_least_squares_is_minimum_norm(spark):
    rng = np.random.default_rng(0)
    x = rng.normal(size=(300, 3))
    x = np.column_stack([x, x[:, 0] + x[:, 1]])  # an exactly collinear column
    y = x @ np.array([1.0, -2.0, 0.5, 0.0]) + 3.0 + rng.normal(scale=0.1, size=300)
    m = LeastSquaresRegressor().fit(_frame(spark, x, y))
    xc, yc = x - x.mean(axis=0), y - y.mean()
    w, *_ = np.linalg.lstsq(xc, yc, rcond=None)
    assert np.allclose(m.getOrDefault(m.coefficients), w, atol=1e-8)
    assert m.getOrDefault(m.intercept) == pytest.approx(y.mean() - x.mean(axis=0) @ w, abs=1e-8)


def test_gaussian_nb_matches_numpy(spark):
    rng = np.random.default_rng(1)
    x = np.vstack([rng.normal(0, 1, size=(100, 2)), rng.normal(1.5, 2, size=(60, 2))])
    y = np.array([0] * 100 + [1] * 60, dtype=float)
    out = GaussianNaiveBayes().fit(_frame(spark, x, y)).transform(_frame(spark, x, y)).orderBy("app_id")
    got = np.array([r["probs"][1] for r in out.collect()])
    eps = 1e-9 * x.var(axis=0).max()
    logp = []
    for c in (0, 1):
        xc = x[y == c]
        mu, var = xc.mean(axis=0), xc.var(axis=0) + eps
        logp.append(np.log(len(xc) / len(x)) - 0.5 * np.log(2 * np.pi * var).sum() - ((x - mu) ** 2 / (2 * var)).sum(axis=1))
    logp = np.array(logp).T
    p1 = np.exp(logp[:, 1] - np.logaddexp(logp[:, 0], logp[:, 1]))
    assert np.allclose(got, p1, atol=1e-9)


def test_nearest_neighbours_match_brute_force(spark):
    rng = np.random.default_rng(2)
    x = np.round(rng.normal(size=(400, 3)), 1)  # rounded so that distance ties occur
    y = (rng.random(400) < 0.4).astype(float)
    train = _frame(spark, x[:300], y[:300], np.arange(300))
    query = _frame(spark, x[300:], y[300:], np.arange(300, 400))
    out = NearestNeighbours(k=5).fit(train).transform(query)
    got = {r["app_id"]: r["probs"][1] for r in out.collect()}
    for i in range(300, 400):
        d = ((x[:300] - x[i]) ** 2).sum(axis=1)
        idx = np.lexsort((np.arange(300), d))[:5]
        assert got[i] == pytest.approx(y[:300][idx].mean())


def test_nearest_neighbours_are_found_across_blocks(spark, monkeypatch):
    from tabsmith.operators.learners import neighbours

    monkeypatch.setattr(neighbours, "BLOCK_ROWS", 30)
    merging = "spark.sql.adaptive.coalescePartitions.enabled"  # would put all blocks of a small table into one partition
    spark.conf.set(merging, "false")
    x = np.round(np.random.default_rng(3).normal(size=(400, 3)), 1)
    train, query = _frame(spark, x[:300], x[:300, 0], np.arange(300)), _frame(spark, x[300:], x[300:, 0], np.arange(300, 400))
    got: dict = {}
    for r in NearestNeighbours(k=5, mode="mean").fit(train).neighbours(query).orderBy("_qid", "_d2", "_key").collect():
        got.setdefault(r["_qid"], []).append(r["_key"])
    spark.conf.unset(merging)
    assert got == {i: np.lexsort((np.arange(300), ((x[:300] - x[i]) ** 2).sum(axis=1)))[:5].tolist() for i in range(300, 400)}


def test_booster_first_tree_is_the_best_split(spark):
    rng = np.random.default_rng(4)
    x = rng.normal(size=(500, 2))
    y = np.where(x[:, 0] > 0.3, 2.0, -1.0) + rng.normal(scale=0.01, size=500)
    m = HistogramBooster(objective="squared", growth="depthwise", numTrees=1, learningRate=1.0, maxDepth=1, regLambda=0.0, minChildHessian=0.0).fit(
        _frame(spark, x, y)
    )
    tree = m.getOrDefault(m.trees)[0][0]
    assert tree["feature"][0] == 0 and 0.2 < tree["threshold"][0] < 0.4
    pred = np.array([r["prediction"] for r in m.transform(_frame(spark, x, y)).orderBy("app_id").collect()])
    left = x[:, 0] <= tree["threshold"][0]
    assert np.allclose(pred[left], y[left].mean()) and np.allclose(pred[~left], y[~left].mean())


def test_leafwise_growth_respects_leaf_limit(spark):
    rng = np.random.default_rng(5)
    x = rng.normal(size=(800, 3))
    y = np.sin(2 * x[:, 0]) + x[:, 1] ** 2 + rng.normal(scale=0.05, size=800)
    m = HistogramBooster(objective="squared", growth="leafwise", numTrees=3, maxDepth=0, maxLeaves=7, regLambda=0.0, minChildRows=20, minChildHessian=1e-3).fit(
        _frame(spark, x, y)
    )
    for (tree,) in m.getOrDefault(m.trees):
        reachable, stack = 0, [0]
        while stack:
            nd = stack.pop()
            if tree["feature"][nd] < 0:
                reachable += 1
            else:
                stack += [tree["left"][nd], tree["right"][nd]]
        assert reachable == 7


def test_logistic_regression_on_applications(spark, sf001):
    pdf = models.logistic_regression(spark, sf001).toPandas()
    pos = pdf["actual"] == 1
    ranks = pdf["p1"].rank()
    auc = (ranks[pos].sum() - pos.sum() * (pos.sum() + 1) / 2) / (pos.sum() * (~pos).sum())
    assert auc >= 0.75
    assert pdf["p1"].between(0, 1).all()


def test_saved_pipeline_scores_the_same(spark, sf001, tmp_path):
    split = models.class_split(spark, sf001)
    train, test = split.filter(~F.col("is_test")), split.filter(F.col("is_test"))
    from tabsmith.plans.loans import CATEGORICAL, NUMERIC

    fitted = modeling.fit_model(train, "gaussian_nb", NUMERIC, CATEGORICAL, "defaulted")
    fitted.threshold = 0.4
    fitted.save(str(tmp_path / "m"))
    loaded = modeling.load_model(spark, str(tmp_path / "m"))
    assert loaded.labels == [0, 1] and loaded.threshold == 0.4
    a = {r["app_id"]: (r["p1"], r["decision"]) for r in fitted.decide(test).collect()}
    b = {r["app_id"]: (r["p1"], r["decision"]) for r in loaded.decide(test).collect()}
    assert a == b
    assert isinstance(loaded.pipeline, PipelineModel)


def test_multiclass_best_first_booster(spark):
    rng = np.random.default_rng(6)
    x = rng.normal(size=(900, 2))
    y = (x[:, 0] > 0).astype(float) + (x[:, 1] > 0.5).astype(float)  # three made-up classes
    m = HistogramBooster(objective="multiclass", numClasses=3, growth="leafwise", numTrees=5, maxDepth=0, maxLeaves=6, regLambda=0.0, minChildRows=20, minChildHessian=1e-3).fit(
        _frame(spark, x, y)
    )
    out = m.transform(_frame(spark, x, y)).collect()
    probs = np.array([r["probs"] for r in out])
    assert np.allclose(probs.sum(axis=1), 1.0, atol=1e-9)
    acc = np.mean([r["prediction"] == r["label"] for r in out])
    assert acc > 0.9


def test_nearest_neighbours_vote_over_three_classes_and_survive_saving(spark, tmp_path):
    rng = np.random.default_rng(6)
    y = np.repeat([0.0, 1.0, 2.0], 40)
    frame = _frame(spark, rng.normal(size=(120, 2)) + 8 * y[:, None], y)
    model = PipelineModel([NearestNeighbours(k=5, numClasses=3).fit(frame)])
    model.save(str(tmp_path / "model"))
    for m in (model, PipelineModel.load(str(tmp_path / "model"))):
        rows = m.transform(frame).collect()
        assert all(r["prediction"] == r["label"] and len(r["probs"]) == 3 for r in rows)


def test_booster_grows_the_same_trees_in_one_task_and_in_two(spark, monkeypatch):
    from tabsmith.operators.learners import booster

    rng = np.random.default_rng(8)
    x = np.column_stack([rng.normal(size=600), rng.integers(0, 2, 600), rng.integers(0, 5, 600)])
    frame = _frame(spark, x, (x[:, 0] + x[:, 1] > 0.5).astype(float))
    fitted = []
    for rows in (1000, 300):
        monkeypatch.setattr(booster, "ROWS_PER_TASK", rows)
        m = HistogramBooster(growth="leafwise", numTrees=2, maxLeaves=4, maxDepth=0, minChildHessian=1e-3).fit(frame)
        fitted.append(m.getOrDefault(m.trees))
    for (one,), (two,) in zip(*fitted):
        assert one["feature"] == two["feature"]
        assert np.allclose(one["threshold"], two["threshold"]) and np.allclose(one["value"], two["value"])


def test_booster_tasks_exchange_sums_without_waiting_a_second(tmp_path):
    from tabsmith.operators.learners.booster import _gather_sums

    meeting, told = threading.Barrier(2), {}

    class Task:  # stands in for one of two tasks that run at once
        def __init__(self, number):
            self.number = number

        def getTaskInfos(self):
            return [0, 1]

        def allGather(self, message):
            told[self.number] = message
            meeting.wait()
            return [told[0], told[1]]

    def run(number):
        gather = _gather_sums(Task(number), f"file:{tmp_path}/sums")
        return [gather(np.array([[i, number + 1.0]])).tolist() for i in range(100)]

    start = time.monotonic()
    with ThreadPoolExecutor(2) as tasks:
        assert list(tasks.map(run, [0, 1])) == [[[[2.0 * i, 3.0]] for i in range(100)]] * 2
    assert time.monotonic() - start < 50
    assert len(list((tmp_path / "sums").iterdir())) == 2  # each task removed its files that all had read


@pytest.mark.parametrize("weighted", [False, True])
def test_binned_rows_are_packed_and_their_sums_are_exact(weighted):
    rng = np.random.default_rng(3)
    sizes = [5, 2, 1, *[2] * 10, 300]
    x = np.stack([rng.integers(0, s, 900) for s in sizes], axis=1).astype(np.int16)
    y, w = rng.normal(size=900), rng.integers(1, 4, 900).astype(float) if weighted else np.ones(900)
    rows = _Rows(((x[i : i + 70], y[i : i + 70], w[i : i + 70]) for i in range(0, 900, 70)), sizes, lambda own: own)
    assert rows.x.shape == (900, 4)  # two features of many bins, and eleven of two in two columns
    rows.start("squared", 1)
    drawn = rng.random(900) < 0.5
    for kept in (None, drawn):
        rows.begin_round("squared", [_new_tree()], kept)
        (found,) = rows.histograms([(0, 0)])
        stats = np.stack([(rows.margins[:, 0] - y) * w, w, np.ones(900), w], axis=1) * (1 if kept is None else kept[:, None])
        expected = np.concatenate([[stats[x[:, f] == b].sum(axis=0) for b in range(size)] for f, size in enumerate(sizes)])
        assert np.allclose(found, expected)


def test_nearest_neighbours_skip_blocks_that_are_too_far(spark, monkeypatch):
    from tabsmith.operators.learners import neighbours

    monkeypatch.setattr(neighbours, "BLOCK_ROWS", 20)
    x = np.repeat(np.arange(40.0), 50)[:, None] * [100.0, 0.0]  # 40 places, 50 copies each
    model = NearestNeighbours(k=5, mode="mean").fit(_frame(spark, x, x[:, 0], np.arange(2000)[::-1].copy()))
    near = model.neighbours(_frame(spark, np.array([[701.0, 0.0]]), np.zeros(1), np.array([5000]))).orderBy("_key").collect()
    assert [r["_key"] for r in near] == list(range(1600, 1605))  # of equally near rows, those with the smallest keys
    _, blocks = model._blocks(spark)
    blocks.open()
    read, seen = blocks.read, set()
    blocks.read = lambda block: seen.add(int(block)) or read(block)
    search = neighbours._Search(np.array([[701.0, 0.0]]), 5, blocks, np.dtype(int))
    search.run()
    assert sorted(search.keys[0]) == list(range(1600, 1605)) and len(seen) <= neighbours.FIRST_BLOCKS < len(blocks.places)
