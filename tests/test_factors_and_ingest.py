"""Factor analysis against direct NumPy computations, and the ingest of made-up files."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from tabsmith.operators import factors as fa
from tabsmith.plans import exploration
from tabsmith.sources import workbooks as wb


def _planted(spark, n=3000, seed=3):
    """Six made-up columns driven by two planted factors."""
    rng = np.random.default_rng(seed)
    f1, f2 = rng.normal(size=n), rng.normal(size=n)
    noise = rng.normal(size=(n, 6))
    cols = np.column_stack([f1, f1, f1, f2, f2, f2]) + 0.6 * noise
    rows = [tuple(float(v) for v in r) for r in cols]
    return spark.createDataFrame(rows, "v1 double, v2 double, v3 double, v4 double, v5 double, v6 double"), cols


def test_factor_statistics_match_numpy(spark):
    df, x = _planted(spark)
    names = [f"v{i}" for i in range(1, 7)]
    fi = fa.factor_inputs(df, names)
    r = np.corrcoef(x, rowvar=False)
    assert np.allclose(fi.corr, r, atol=1e-10)
    eig = fa.eigenvalues(fi.corr)
    assert eig.sum() == pytest.approx(6.0)
    assert fa.suggested_factors(fi.corr) == 2
    chi2, df_, p = fa.bartlett(fi)
    n = x.shape[0]
    assert chi2 == pytest.approx(-(n - 1 - (2 * 6 + 5) / 6) * np.log(np.linalg.det(r)), rel=1e-9)
    assert df_ == 15 and p < 1e-10
    per, overall = fa.kmo(fi)
    assert 0.6 < overall < 1.0 and len(per) == 6


def test_loadings_recover_planted_structure(spark):
    df, x = _planted(spark)
    names = [f"v{i}" for i in range(1, 7)]
    fi = fa.factor_inputs(df, names)
    load = fa.rotated_loadings(fi.corr, 2)
    strong = np.abs(load) > 0.5
    groups = {tuple(strong[i]) for i in range(3)}, {tuple(strong[i]) for i in range(3, 6)}
    assert len(groups[0]) == 1 and len(groups[1]) == 1 and groups[0] != groups[1]
    # the fitted model reproduces the off-diagonal correlations closely
    model = load @ load.T
    off = ~np.eye(6, dtype=bool)
    assert np.abs(model[off] - fi.corr[off]).max() < 0.05
    assert (load.sum(axis=0) > 0).all()


def test_scores_equal_regression_method(spark):
    df, x = _planted(spark)
    names = [f"v{i}" for i in range(1, 7)]
    fi = fa.factor_inputs(df, names)
    load = fa.rotated_loadings(fi.corr, 2)
    got = np.array([r["scores"] for r in fa.factor_scores(df, fi, load).collect()])
    z = (x - x.mean(axis=0)) / x.std(axis=0)
    want = z @ np.linalg.solve(np.corrcoef(x, rowvar=False), load)
    assert np.allclose(np.sort(got, axis=0), np.sort(want, axis=0), atol=1e-8)


def test_application_factor_gate_and_outputs(spark, sf001):
    verdict = exploration.factor_adequacy(spark, sf001).first()
    assert verdict["p"] == 8 and not verdict["singular"]
    variance = exploration.factor_variance(spark, sf001).collect()
    assert variance[-1]["cumulative_pct"] == pytest.approx(sum(r["pct_variance"] for r in variance))


def _upload(spark, rows):
    return spark.createDataFrame(
        rows,
        "path string, modified_at timestamp, length long, content binary, delimiter string, decimal_mark string, "
        "thousands_mark string, encoding string, has_header boolean",
    )


def test_workbook_cells_are_typed(spark):
    # made-up sheet: repeated and blank header names, a date cell, an error and a boolean
    cells = spark.createDataFrame(
        [
            ("b.xlsx", 0, 1, 1, "s", "id", None),
            ("b.xlsx", 0, 1, 2, "s", "id", None),
            ("b.xlsx", 0, 1, 3, "s", "", None),
            ("b.xlsx", 0, 2, 1, "n", "1", "General"),
            ("b.xlsx", 0, 2, 2, "n", "45000", "yyyy-mm-dd"),
            ("b.xlsx", 0, 2, 3, "b", "1", None),
            ("b.xlsx", 0, 3, 1, "n", "2.5", "General"),
            ("b.xlsx", 0, 3, 2, "e", "#DIV/0!", None),
            ("b.xlsx", 0, 3, 3, "b", "0", None),
        ],
        "book_path string, sheet_index int, row_num int, col_num int, cell_type string, value string, number_format string",
    )
    typed = {(r["row_num"], r["col_num"]): r for r in wb.typed_cells(cells).collect()}
    assert typed[(2, 2)]["col_name"] == "id_1" and typed[(2, 3)]["col_name"] == "col_2"
    assert typed[(2, 2)]["at"] == dt.datetime(2023, 3, 15)
    assert typed[(3, 3)]["flag"] is False and typed[(2, 3)]["flag"] is True
    report = {r["col_num"]: (r["col_type"], r["n_rows"], r["n_null"]) for r in wb.column_report(cells).collect()}
    assert report == {1: ("double", 2, 0), 2: ("timestamp", 2, 1), 3: ("boolean", 2, 0)}
