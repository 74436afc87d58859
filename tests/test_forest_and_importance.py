"""Forests, shared fits in a search, and permutation importance on planted signals."""

from __future__ import annotations

import pickle

import numpy as np
import pytest
from pyspark.sql import functions as F
from tabsmith.operators.learners.booster import bin_edges
from tabsmith.operators.learners.forest import RandomForest, RandomForestModel, grow_tree
from tabsmith.plans import comparison


@pytest.fixture(scope="module")
def planted(spark):
    """1,200 made-up rows: the label depends on ``a``, a little on ``kind``, and not on the rest."""
    rng = np.random.default_rng(0)
    a, b = rng.normal(size=1200), rng.normal(size=1200)
    kind = rng.choice(["x", "y", "z"], 1200)
    y = (a + 0.5 * (kind == "x") + rng.normal(scale=0.3, size=1200) > 0).astype(int)
    rows = [(i, float(a[i]), float(b[i]), 3.0, str(kind[i]), int(y[i]), i % 3) for i in range(1200)]
    return spark.createDataFrame(rows, "id long, a double, b double, same double, kind string, y int, fold int").repartition(3).cache()


def test_a_tree_separates_distinct_rows():
    x = np.arange(200, dtype=np.uint8)[:, None]
    y = (np.arange(200) % 2).astype(float)[:, None]
    tree = grow_tree(x, np.array([True]), y, np.ones(200), 1, 1, np.random.default_rng(1))
    leaves = tree["cut"] == 255
    assert set(tree["value"][leaves, 0]) == {0.0, 1.0}  # every leaf holds one class
    shallow = grow_tree(x, np.array([True]), y, np.ones(200), 1, 100, np.random.default_rng(1))
    assert len(shallow["left"]) <= 3


def test_forest_learns_and_its_first_trees_are_the_smaller_forest(spark, planted):
    data = planted.select(F.array("a", "b").alias("features_array"), F.col("y").cast("double").alias("label"))
    big, small = (RandomForest(numTrees=n, numClasses=2).fit(data) for n in (25, 5))
    p = [[r["probs"][1] for r in m.transform(data).orderBy("features_array").collect()] for m in (big.first_trees(5), small, big)]
    assert p[0] == pytest.approx(p[1]) and p[0] != pytest.approx(p[2])
    right = big.transform(data).where("prediction = label").count()
    assert right > 1100
    part = RandomForest(numTrees=20, numClasses=2, rowsPerTree=300).fit(data)  # trees that each see a quarter of the rows
    assert part.transform(data).where("prediction = label").count() > 1000


def test_a_forest_keeps_its_trees_in_shared_storage(spark, planted, tmp_path):
    data = planted.select(F.array("a", "b").alias("features_array"), F.col("a").alias("label"))
    small, big = (RandomForest(numTrees=n).fit(data) for n in (1, 25))
    size = [len(pickle.dumps([m.getOrDefault(p) for p in m.params if m.isDefined(p)])) for m in (small, big)]
    assert size[1] < size[0] + 100
    big.first_trees(15).save(str(tmp_path / "forest"))
    again = RandomForestModel.load(str(tmp_path / "forest"))
    got, expected = ([r["prediction"] for r in m.transform(data).orderBy("features_array").collect()] for m in (again, big.first_trees(15)))
    assert got == expected


@pytest.mark.parametrize("column", [[0, 1, 1, 0], [1, 1, 1], [0], [3, 3], [0, 3], [0, 1, 2, 2], [-1, 0, 1]])
def test_bin_bounds_are_the_distinct_values_but_the_largest(spark, column):
    base = spark.createDataFrame([([float(v), 7.5],) for v in column], "x array<double>")
    found = bin_edges(base, 2, 256)
    assert [e.tolist() for e in found] == [sorted(set(column))[:-1], []]


def test_a_stopped_comparison_goes_on_without_refitting(spark, sf001, tmp_path):
    names, out = ["linear_regression", "knn_regressor"], str(tmp_path / "run")
    comparison.write_regressor_comparison(spark, sf001, out, names, max_models=1, folds=2)
    first = spark.read.parquet(f"{out}/predictions/linear_regression").agg(F.max("scored_at")).first()
    board = comparison.write_regressor_comparison(spark, sf001, out, names, folds=2)
    assert spark.read.parquet(f"{out}/predictions/linear_regression").agg(F.max("scored_at")).first() == first
    whole = comparison.write_regressor_comparison(spark, sf001, str(tmp_path / "whole"), names, folds=2)
    columns = ["model", "mse", "rmse", "mae", "r2"]
    got, expected = ({r["model"]: r for r in b.select(columns).collect()} for b in (board, whole))
    assert set(got) == set(names)
    for name in names:
        assert list(got[name][1:]) == pytest.approx(list(expected[name][1:]))
