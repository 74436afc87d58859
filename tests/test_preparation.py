"""Preparation, sampling and profiling: reference SQL, invariants and small hand-checked cases."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tabsmith.operators import prepare, sampling
from tabsmith.plans import loans


def test_holdout_split_exact_size_and_stable(spark, sf001):
    a = loans.holdout_split(spark, sf001)
    n = a.count()
    assert a.filter("is_test").count() == math.ceil(0.2 * n)
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        b = loans.holdout_split(spark, sf001)
        same = sorted((r[0], r[1]) for r in a.collect()) == sorted((r[0], r[1]) for r in b.collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert same


def test_stratified_split_keeps_class_shares(spark, sf001):
    rows = loans.stratified_split(spark, sf001).groupBy("defaulted").agg(F.count("*").alias("n"), F.sum(F.col("is_test").cast("int")).alias("t")).collect()
    total = sum(r["n"] for r in rows)
    assert sum(r["t"] for r in rows) == math.ceil(0.2 * total)
    for r in rows:
        assert abs(r["t"] - 0.2 * r["n"]) <= 1


def test_stratified_kfold_balances_each_class(spark, sf001):
    counts = loans.stratified_kfold(spark, sf001).groupBy("risk_grade", "fold").count().collect()
    by_class: dict = {}
    for r in counts:
        by_class.setdefault(r["risk_grade"], []).append(r["count"])
    for sizes in by_class.values():
        assert len(sizes) == 5 and max(sizes) - min(sizes) <= 1


def test_kfold_sizes(spark, sf001):
    sizes = [r["count"] for r in loans.kfold(spark, sf001).groupBy("fold").count().collect()]
    assert len(sizes) == 5 and max(sizes) - min(sizes) <= 1


def test_working_table_folds_only_on_training_rows(spark, sf001):
    t = loans.working_table(spark, sf001)
    assert t.filter(F.col("is_test") & F.col("fold").isNotNull()).count() == 0
    assert t.filter(~F.col("is_test") & F.col("fold").isNull()).count() == 0
    counts = t.filter(~F.col("is_test")).groupBy("defaulted", "fold").count().collect()
    for label in (0, 1):
        sizes = [r["count"] for r in counts if r["defaulted"] == label]
        assert max(sizes) - min(sizes) <= 1


def test_undersample_keeps_minority_whole(spark, sf001):
    out = loans.undersample(spark, sf001)
    counts = {r["defaulted"]: r["count"] for r in out.groupBy("defaulted").count().collect()}
    labelled = loans.applications(spark, sf001).filter("defaulted IS NOT NULL")
    minority = min(r["count"] for r in labelled.groupBy("defaulted").count().collect())
    assert set(counts.values()) == {minority}


def test_distinct_values_are_counted_without_copying_rows_for_each_column(spark):
    df = spark.range(40).select("id", (F.col("id") % 3).alias("k"), F.when(F.col("id") > 0, "a").alias("t"))
    counts = prepare._distinct_values(df, df.columns)
    assert sorted(map(tuple, counts.collect())) == [(0, 40, 40, 0, 39), (1, 40, 3, 0, 2), (2, 40, 1, None, None)]
    assert "Expand" not in counts._jdf.queryExecution().executedPlan().toString()


def test_detect_problem_type_rules(spark):
    # made-up columns covering each rule
    n = 20
    rows = [(i % 3, i % 3 + 1, 1.5 if i % 2 else 2.5, f"s{i % 2}", bool(i % 2), None) for i in range(n)]
    df = spark.createDataFrame(rows, "codes int, shifted int, two_values double, text string, flag boolean, empty double")
    got = {r["column"]: r["problem_type"] for r in prepare.detect_problem_type(df).collect()}
    assert got == {
        "codes": "classification",
        "shifted": "regression",
        "two_values": "classification",
        "text": "classification",
        "flag": "classification",
        "empty": "unsupported",
    }
    df19 = spark.createDataFrame([(float(i % 2),) for i in range(19)], "x double")
    assert prepare.detect_problem_type(df19).first()["problem_type"] == "regression"
    wide = spark.createDataFrame([(i + 1,) for i in range(100)], "x int")
    assert prepare.detect_problem_type(wide).first()["problem_type"] == "regression"


def test_vif_exact_collinearity_is_infinite(spark, sf001):
    values = {r["column"]: r["vif"] for r in loans.vif(spark, sf001).collect()}
    assert math.isinf(values["income"]) and math.isinf(values["income_monthly"])
    assert "form_version" not in values


def test_drop_correlated_columns_flags_monthly_income(spark, sf001):
    got = {r["column"]: r["dropped"] for r in loans.drop_correlated_columns(spark, sf001).collect()}
    assert got["income_monthly"] and not got["income"]


def test_target_normality_warns_on_skewed_rates(spark, sf001):
    r = loans.target_normality(spark, sf001).first()
    assert 0.9 < r["w"] < 1.0 and r["large_n"] and r["warn"]


def test_log_histogram_counts_all_values(spark, sf001):
    rows = loans.log_histogram(spark, sf001).collect()
    cols = {r["column"] for r in rows}
    assert "income" in cols
    total = sum(r["count"] for r in rows if r["column"] == "income")
    n = loans.applications(spark, sf001).filter("income IS NOT NULL AND NOT isnan(income) AND income > -1").count()
    assert total == n


def test_density_curve_integrates_to_one(spark, sf001):
    rows = [r for r in loans.density_curve(spark, sf001).collect() if r["column"] == "age"]
    rows.sort(key=lambda r: r["point"])
    xs = np.array([r["x"] for r in rows])
    ys = np.array([r["density"] for r in rows])
    assert len(rows) == 200
    assert np.trapezoid(ys, xs) == pytest.approx(1.0, abs=0.05)


def test_split_helpers_on_tiny_class(spark):
    # a class with a single row makes the split fall back to a plain one
    df = spark.createDataFrame([(i, "a" if i else "solo") for i in range(20)], "k long, y string")
    out = sampling.stratified_split(df, "y", ["k"], 42)
    assert out.filter("is_test").count() == 4
