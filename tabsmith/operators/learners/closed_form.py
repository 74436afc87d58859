"""Learners with a closed-form fit from one distributed aggregate.

- ``GaussianNaiveBayes``: per-class counts, means and population variances in one grouped
  aggregate; variances are smoothed by ``varSmoothing`` times the largest feature variance.
  Prediction is a log-likelihood per class written as column expressions, then a softmax.
- ``LeastSquaresRegressor``: one centred cross-product pass over [features, label]; the
  coefficients are the minimum-norm least-squares solution (a full one-hot block is collinear
  with the intercept) or the best ones of at least zero, the intercept is ȳ − x̄·w.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark import keyword_only
from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabsmith.functions.moments import moments


def _n_features(df: DataFrame, col: str) -> int:
    return len(df.select(col).first()[0])


def _dot(col: str, coefs, intercept: float = 0.0) -> Column:
    e = F.lit(float(intercept))
    for j, w in enumerate(coefs):
        if w != 0.0:
            e = e + F.col(col)[j] * F.lit(float(w))
    return e


class _ArrayLearnerParams(Params):
    featuresCol = Param(Params._dummy(), "featuresCol", "feature array column", TypeConverters.toString)
    labelCol = Param(Params._dummy(), "labelCol", "label column", TypeConverters.toString)

    def __init__(self) -> None:
        super().__init__()
        self._setDefault(featuresCol="features_array", labelCol="label")


class GaussianNaiveBayes(Estimator, _ArrayLearnerParams, DefaultParamsReadable, DefaultParamsWritable):
    varSmoothing = Param(Params._dummy(), "varSmoothing", "share of the largest variance added", TypeConverters.toFloat)

    @keyword_only
    def __init__(self, *, featuresCol="features_array", labelCol="label", varSmoothing=1e-9) -> None:
        super().__init__()
        self._setDefault(varSmoothing=1e-9)
        self._set(**self._input_kwargs)

    def _fit(self, df: DataFrame) -> "GaussianNaiveBayesModel":
        fcol, ycol = self.getOrDefault(self.featuresCol), self.getOrDefault(self.labelCol)
        cells = df.select(F.col(ycol).cast("int").alias("y"), F.posexplode(fcol).alias("j", "x"))
        rows = cells.groupBy("y", "j").agg(F.count(F.lit(1)).alias("n"), F.avg("x").alias("mean"), F.var_pop("x").alias("var")).collect()  # a row for each class and feature
        classes = sorted({r["y"] for r in rows})
        d = 1 + max(r["j"] for r in rows)
        n, mean, var = np.zeros((len(classes), 1)), np.zeros((len(classes), d)), np.zeros((len(classes), d))
        for r in rows:
            i = classes.index(r["y"])
            n[i], mean[i, r["j"]], var[i, r["j"]] = r["n"], r["mean"], r["var"]
        share = n / n.sum()
        overall = (share * (var + (mean - (share * mean).sum(axis=0)) ** 2)).sum(axis=0)
        eps = self.getOrDefault(self.varSmoothing) * float(overall.max())
        model = GaussianNaiveBayesModel(featuresCol=fcol)
        model._set(classes=classes, logPriors=np.log(share[:, 0]).tolist(), means=mean.tolist(), variances=(var + eps).tolist())
        return model


class GaussianNaiveBayesModel(Model, DefaultParamsReadable, DefaultParamsWritable):
    featuresCol = Param(Params._dummy(), "featuresCol", "feature array column", TypeConverters.toString)
    classes = Param(Params._dummy(), "classes", "class codes", TypeConverters.toListInt)
    logPriors = Param(Params._dummy(), "logPriors", "log class priors", TypeConverters.toListFloat)
    means = Param(Params._dummy(), "means", "per-class means", TypeConverters.identity)
    variances = Param(Params._dummy(), "variances", "per-class smoothed variances", TypeConverters.identity)

    @keyword_only
    def __init__(self, *, featuresCol="features_array") -> None:
        super().__init__()
        self._setDefault(featuresCol="features_array", classes=[], logPriors=[], means=[], variances=[])
        self._set(**self._input_kwargs)

    def _transform(self, df: DataFrame) -> DataFrame:
        fcol = self.getOrDefault(self.featuresCol)
        classes = self.getOrDefault(self.classes)
        jll = []
        for c, lp, mu, var in zip(classes, self.getOrDefault(self.logPriors), self.getOrDefault(self.means), self.getOrDefault(self.variances)):
            const = lp - 0.5 * sum(math.log(2.0 * math.pi * v) for v in var)
            e = F.lit(const)
            for j, (m, v) in enumerate(zip(mu, var)):
                diff = F.col(fcol)[j] - F.lit(m)
                e = e - diff * diff / F.lit(2.0 * v)
            jll.append(e)
        out = df.withColumn("_jll", F.array(*jll))
        top = F.array_max("_jll")
        expd = F.transform("_jll", lambda v: F.exp(v - top))
        probs = F.transform(expd, lambda v: v / F.aggregate(expd, F.lit(0.0), lambda a, b: a + b))
        out = out.withColumn("probs", probs)
        pred = F.array_position("_jll", top) - 1
        code = F.element_at(F.array(*[F.lit(float(c)) for c in classes]), (pred + 1).cast("int"))
        return out.withColumn("prediction", code).drop("_jll")


class LeastSquaresRegressor(Estimator, _ArrayLearnerParams, DefaultParamsReadable, DefaultParamsWritable):
    fitIntercept = Param(Params._dummy(), "fitIntercept", "fit an intercept", TypeConverters.toBoolean)
    positive = Param(Params._dummy(), "positive", "keep coefficients at or above zero", TypeConverters.toBoolean)

    @keyword_only
    def __init__(self, *, featuresCol="features_array", labelCol="label", fitIntercept=True, positive=False) -> None:
        super().__init__()
        self._setDefault(fitIntercept=True, positive=False)
        self._set(**self._input_kwargs)

    def _fit(self, df: DataFrame) -> "LinearModel":
        fcol, ycol = self.getOrDefault(self.featuresCol), self.getOrDefault(self.labelCol)
        d = _n_features(df, fcol)
        cols = [f"_x{j}" for j in range(d)] + ["_y"]
        wide = df.select(*[F.col(fcol)[j].cast("double").alias(f"_x{j}") for j in range(d)], F.col(ycol).cast("double").alias("_y"))
        m = moments(wide, cols)
        solve = non_negative_solve if self.getOrDefault(self.positive) else min_norm_solve
        if self.getOrDefault(self.fitIntercept):
            cxx, cxy = m.cov[:d, :d], m.cov[:d, d]
            w = solve(cxx, cxy)
            b = float(m.mean[d] - m.mean[:d] @ w)
        else:
            g = m.raw_gram() / max(m.n, 1)
            w = solve(g[:d, :d], g[:d, d])
            b = 0.0
        model = LinearModel(featuresCol=fcol)
        model._set(coefficients=[float(v) for v in w], intercept=b)
        return model


def min_norm_solve(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Minimum-norm solution of the normal equations a·w = b (a = XᵀX / n, symmetric PSD).

    Directions whose eigenvalue is within the rounding noise of XᵀX, about eps·d of the largest, are
    dropped: collinear columns leave such eigenvalues instead of exact zeros.
    """
    vals, vecs = np.linalg.eigh(a)
    keep = vals > 8 * np.finfo(float).eps * a.shape[0] * vals.max(initial=0.0)
    inv = np.zeros_like(vals)
    inv[keep] = 1.0 / vals[keep]
    return vecs @ (inv * (vecs.T @ b))


def non_negative_solve(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The w ≥ 0 that minimises wᵀ·a·w / 2 − b·w, by the active-set method of Lawson and Hanson (1974)."""
    w, free = np.zeros(len(b)), np.zeros(len(b), bool)
    scale = np.sqrt(np.maximum(np.diag(a), 0))
    slack = 1e-10 * max(np.abs(b).max(initial=0.0), 1e-300)
    for _ in range(30 * len(b)):
        pull = np.where(free | (scale == 0), -np.inf, b - a @ w)
        j = int(np.argmax(pull))
        if pull[j] <= slack:
            break
        free[j] = True
        while free.any():
            best = np.zeros(len(b))
            best[free] = min_norm_solve(a[np.ix_(free, free)], b[free])
            below = free & (best <= 0)
            if not below.any():
                w = best
                break
            step = np.min(w[below] / np.maximum(w[below] - best[below], 1e-300))
            w = w + step * (best - w)
            free &= w > 1e-12 * max(w.max(), 1e-300)
            w[~free] = 0
    return w


class LinearModel(Model, DefaultParamsReadable, DefaultParamsWritable):
    featuresCol = Param(Params._dummy(), "featuresCol", "feature array column", TypeConverters.toString)
    coefficients = Param(Params._dummy(), "coefficients", "weights", TypeConverters.toListFloat)
    intercept = Param(Params._dummy(), "intercept", "intercept", TypeConverters.toFloat)

    @keyword_only
    def __init__(self, *, featuresCol="features_array") -> None:
        super().__init__()
        self._setDefault(featuresCol="features_array", coefficients=[], intercept=0.0)
        self._set(**self._input_kwargs)

    def _transform(self, df: DataFrame) -> DataFrame:
        e = _dot(self.getOrDefault(self.featuresCol), self.getOrDefault(self.coefficients), self.getOrDefault(self.intercept))
        return df.withColumn("prediction", e)
