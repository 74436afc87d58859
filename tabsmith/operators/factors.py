"""Common-factor analysis of numeric predictors.

One distributed moments pass gives n, the means, the population standard deviations and the
correlation matrix R of the retained columns; everything else is p x p algebra on the driver.
Loadings are the minimum-residual (unweighted least squares) fit of R's off-diagonal, found by
iterated principal axes with uniquenesses kept within [0.005, 1], then rotated by
Kaiser-normalised varimax, signed to a positive column sum and ordered by explained variance.
Scores are the regression method, Z·R⁻¹·L, applied as k linear column expressions.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabsmith.functions.columns import complete_rows
from tabsmith.functions.moments import moments
from tabsmith.functions.stats import chi2_sf
from tabsmith.operators.prepare import correlated_column_flags

MIN_UNIQUENESS = 0.005
MAX_UNIQUENESS = 1.0


@dataclass
class FactorInputs:
    columns: list[str]
    n: int
    corr: np.ndarray
    mean: np.ndarray
    sd: np.ndarray


def factor_inputs(df: DataFrame, numeric: Sequence[str], threshold: float = 0.95) -> FactorInputs:
    """Rows complete in ``numeric``; columns less constant ones and less each whose abs(r) with an
    earlier non-constant column exceeds ``threshold``."""
    cols = list(numeric)
    m = moments(complete_rows(df, cols), cols)
    varying = [i for i in range(len(cols)) if m.cov[i, i] > 0]
    corr = m.correlation()[np.ix_(varying, varying)]
    flags = correlated_column_flags(corr, threshold)
    kept = [varying[j] for j, (_, dropped) in enumerate(flags) if not dropped]
    r = m.correlation()[np.ix_(kept, kept)]
    return FactorInputs([cols[i] for i in kept], m.n, r, m.mean[kept], m.std()[kept])


def is_singular(r: np.ndarray) -> bool:
    if r.size == 0:
        return True
    return bool(np.linalg.matrix_rank(r) < r.shape[0] or np.linalg.cond(r) > 1e12)


def bartlett(fi: FactorInputs) -> tuple[float, int, float]:
    """(chi2, df, p_value) of Bartlett's sphericity test."""
    p = len(fi.columns)
    sign, logdet = np.linalg.slogdet(fi.corr)
    if sign <= 0:
        return math.inf, p * (p - 1) // 2, 0.0
    chi2 = -(fi.n - 1 - (2 * p + 5) / 6.0) * logdet
    df = p * (p - 1) // 2
    return float(chi2), df, float(chi2_sf(chi2, df))


def kmo(fi: FactorInputs) -> tuple[np.ndarray, float]:
    """(per-column KMO, overall KMO) from R and the partial correlations of R⁻¹."""
    r = fi.corr
    q = np.linalg.inv(r)
    a = -q / np.sqrt(np.outer(np.diag(q), np.diag(q)))
    off = ~np.eye(r.shape[0], dtype=bool)
    r2 = np.where(off, r**2, 0.0)
    a2 = np.where(off, a**2, 0.0)
    per = r2.sum(axis=1) / (r2.sum(axis=1) + a2.sum(axis=1))
    overall = r2.sum() / (r2.sum() + a2.sum())
    return per, float(overall)


def kmo_band(v: float) -> str:
    if v >= 0.8:
        return "excellent"
    if v >= 0.7:
        return "fair"
    if v >= 0.6:
        return "mediocre"
    return "unacceptable"


def adequacy(fi: FactorInputs) -> dict:
    """The gate: not singular, Bartlett p < 0.05 and overall KMO ≥ 0.6; reason is the first failure."""
    p = len(fi.columns)
    if p < 3:
        return {"p": p, "singular": True, "bartlett_p": None, "kmo": None, "proceed": False, "reason": "too few columns"}
    if is_singular(fi.corr):
        return {"p": p, "singular": True, "bartlett_p": None, "kmo": None, "proceed": False, "reason": "singular"}
    _, _, bp = bartlett(fi)
    _, overall = kmo(fi)
    reason = None
    if not bp < 0.05:
        reason = "bartlett"
    elif not overall >= 0.6:
        reason = "kmo"
    return {"p": p, "singular": False, "bartlett_p": bp, "kmo": overall, "proceed": reason is None, "reason": reason}


def eigenvalues(r: np.ndarray) -> np.ndarray:
    return np.sort(np.linalg.eigvalsh(r))[::-1]


def suggested_factors(r: np.ndarray) -> int:
    return max(1, int((eigenvalues(r) > 1.0).sum()))


def minres_loadings(r: np.ndarray, k: int, max_iter: int = 20_000, tol: float = 1e-13) -> np.ndarray:
    """Unrotated least-squares loadings by iterated principal axes from squared multiple correlations."""
    p = r.shape[0]
    smc = 1.0 - 1.0 / np.diag(np.linalg.inv(r))
    h2 = np.clip(smc, 1.0 - MAX_UNIQUENESS, 1.0 - MIN_UNIQUENESS)
    for _ in range(max_iter):
        reduced = r.copy()
        reduced[np.diag_indices(p)] = h2
        vals, vecs = np.linalg.eigh(reduced)
        vals, vecs = vals[::-1][:k], vecs[:, ::-1][:, :k]
        load = vecs * np.sqrt(np.maximum(vals, 0.0))
        new = np.clip((load**2).sum(axis=1), 1.0 - MAX_UNIQUENESS, 1.0 - MIN_UNIQUENESS)
        if np.max(np.abs(new - h2)) < tol:
            h2 = new
            break
        h2 = new
    reduced = r.copy()
    reduced[np.diag_indices(p)] = h2
    vals, vecs = np.linalg.eigh(reduced)
    vals, vecs = vals[::-1][:k], vecs[:, ::-1][:, :k]
    return vecs * np.sqrt(np.maximum(vals, 0.0))


def varimax(load: np.ndarray, normalize: bool = True, max_iter: int = 1000, tol: float = 1e-12) -> np.ndarray:
    """Varimax rotation (Kaiser 1958), rows normalised to unit length during the rotation."""
    x = load.copy()
    p, k = x.shape
    if k < 2:
        return x
    norms = np.sqrt((x**2).sum(axis=1)) if normalize else np.ones(p)
    norms[norms == 0] = 1.0
    x = x / norms[:, None]
    rot = np.eye(k)
    d = 0.0
    for _ in range(max_iter):
        basis = x @ rot
        target = x.T @ (basis**3 - basis @ np.diag((basis**2).sum(axis=0)) / p)
        u, s, vt = np.linalg.svd(target)
        rot = u @ vt
        d_old, d = d, s.sum()
        if d_old != 0 and d / d_old < 1 + tol:
            break
    return (x @ rot) * norms[:, None]


def rotated_loadings(r: np.ndarray, k: int) -> np.ndarray:
    """MINRES loadings, varimax-rotated, signed to positive column sums, ordered by sum of squares."""
    load = varimax(minres_loadings(r, k))
    signs = np.sign(load.sum(axis=0))
    signs[signs == 0] = 1.0
    load = load * signs
    order = np.argsort(-(load**2).sum(axis=0), kind="stable")
    return load[:, order]


def factor_variance(load: np.ndarray) -> list[tuple[int, float, float, float]]:
    p = load.shape[0]
    ss = (load**2).sum(axis=0)
    pct = 100.0 * ss / p
    cum = np.cumsum(pct)
    return [(j + 1, float(ss[j]), float(pct[j]), float(cum[j])) for j in range(load.shape[1])]


def score_weights(fi: FactorInputs, load: np.ndarray) -> np.ndarray:
    """Regression-method score weights R⁻¹·L (p x k)."""
    return np.linalg.solve(fi.corr, load)


def score_columns(fi: FactorInputs, load: np.ndarray) -> list:
    """k column expressions Σ_i z_i·W_ij with z_i = (x_i − mean_i) / population sd_i."""
    w = score_weights(fi, load)
    exprs = []
    for j in range(w.shape[1]):
        e = F.lit(0.0)
        for i, c in enumerate(fi.columns):
            e = e + (F.col(c).cast("double") - F.lit(float(fi.mean[i]))) / F.lit(float(fi.sd[i])) * F.lit(float(w[i, j]))
        exprs.append(e)
    return exprs


def factor_scores(df: DataFrame, fi: FactorInputs, load: np.ndarray, out: str = "scores") -> DataFrame:
    """Adds ``out``: an array of k regression scores per row, computed on the JVM."""
    return df.withColumn(out, F.array(*score_columns(fi, load)))


@dataclass
class FactorFit:
    inputs: FactorInputs
    verdict: dict
    eigen: np.ndarray
    k: int
    loadings: np.ndarray | None


def fit_factors(df: DataFrame, numeric: Sequence[str], n_factors: int | None = None) -> FactorFit:
    """The whole fit: inputs, adequacy gate, eigenvalues and (if the gate passes) rotated loadings."""
    fi = factor_inputs(df, numeric)
    verdict = adequacy(fi)
    eig = eigenvalues(fi.corr) if fi.columns else np.array([])
    k = n_factors or (suggested_factors(fi.corr) if fi.columns else 0)
    load = rotated_loadings(fi.corr, k) if verdict["proceed"] else None
    return FactorFit(fi, verdict, eig, k, load)
