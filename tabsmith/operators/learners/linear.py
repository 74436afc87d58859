"""Linear models for a choice of loss and penalty, fitted by proximal Newton steps.

Minimises Σ w·loss(y, x·β + b) / Σ w + alpha·(share·|β|₁ + (1 − share)/2·‖β‖²); the intercept b is
free. Every pass over the rows sums losses, gradients and curvatures in each task, and the small
penalised quadratic that they give is solved on the driver, so a fit takes some ten passes whatever
the number of rows. Losses with a kink are rounded over a width that shrinks as the fit goes on
(Chapelle, 2007). Several labels of the same rows, as in one-against-the-rest, share their passes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel, keyword_only
from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabsmith.session import ship_package

ROUNDING = (2.0, 0.3, 0.05)  # widths of the rounded kink, the last one is the answer's
STEPS = 0.5 ** np.arange(12)


def _rounded(excess: np.ndarray, width: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """max(0, excess) with a rounded kink, and its first two derivatives."""
    bend = (excess > 0) & (excess < width)
    value = np.where(bend, excess**2 / (2 * width), np.maximum(excess, 0) - (excess >= width) * width / 2)
    return value, np.clip(excess / width, 0, 1), bend / width


def losses(kind: str, y: np.ndarray, f: np.ndarray, width: float, epsilon: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Loss of the outputs ``f`` and its first two derivatives by ``f``; classifiers have labels −1 and 1."""
    if kind == "squared_error":
        return (f - y) ** 2 / 2, f - y, np.ones_like(f)
    if kind == "hinge":
        value, slope, bend = _rounded(1 - y * f, width)
        return value, -y * slope, bend
    if kind == "modified_huber":
        z = y * f
        short = np.maximum(1 - z, 0)
        return np.where(z < -1, -4 * z, short**2), np.where(z < -1, -4.0, -2 * short) * y, 2.0 * ((z >= -1) & (z < 1))
    if kind == "epsilon_insensitive":
        value, slope, bend = _rounded(np.abs(f - y) - epsilon, width)
        return value, np.sign(f - y) * slope, bend
    raise KeyError(f"no loss {kind!r}")


def _sums(rows: DataFrame, groups: int, points: np.ndarray, kind: str, width: float, epsilon: float, one_against_rest: bool,
          mapped: Callable[[np.ndarray], np.ndarray] | None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Summed losses at ``points`` (label, step, coefficient), and gradient and curvature at each label's first."""
    labels, steps, d = points.shape

    def own(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        loss, slope, bend = np.zeros((labels, steps)), np.zeros((labels, d)), np.zeros((labels, d, d))
        for batch in batches:
            if not batch.num_rows:
                continue
            x = batch.column("x").flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)
            x = np.column_stack((mapped(x) if mapped else x, np.ones(len(x))))
            y, w = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("y", "w"))
            for c in range(labels):
                target = np.where(y == c, 1.0, -1.0) if one_against_rest else y
                value, first, second = losses(kind, target[:, None], x @ points[c].T, width, epsilon)
                loss[c] += w @ value
                slope[c] += (w * first[:, 0]) @ x
                curved = second[:, 0] > 0
                bend[c] += (x[curved] * (w * second[:, 0])[curved, None]).T @ x[curved]
        yield _packed(np.concatenate((loss.ravel(), slope.ravel(), bend.ravel())))

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0.0
        for batch in batches:
            total = total + sum(np.frombuffer(v) for v in batch.column("sums").to_pylist())
        if isinstance(total, np.ndarray):
            yield _packed(total)

    parts = rows.mapInArrow(own, "sums binary").repartition(groups).mapInArrow(merge, "sums binary").collect()
    loss, slope, bend = np.split(sum(np.frombuffer(r["sums"]) for r in parts), np.cumsum([labels * steps, labels * d]))
    return loss.reshape(labels, steps), slope.reshape(labels, d), bend.reshape(labels, d, d)


def _packed(sums: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict({"sums": pa.array([sums.tobytes()], pa.binary())})


def _newton_target(beta: np.ndarray, slope: np.ndarray, bend: np.ndarray, l1: float, l2: float) -> np.ndarray:
    """Where the penalised quadratic around ``beta`` is least; the last coefficient has no penalty."""
    ridge = np.full(len(beta), l2)
    ridge[-1] = 0
    a = bend + np.diag(ridge + 1e-8 * max(np.trace(bend) / len(beta), 1e-4))
    b = a @ beta - slope - ridge * beta
    if l1 == 0:
        return np.linalg.solve(a, b)
    new = beta.copy()
    for _ in range(1000):
        before = new.copy()
        for j in range(len(new)):
            pull = b[j] - a[j] @ new + a[j, j] * new[j]
            new[j] = (pull if j == len(new) - 1 else np.sign(pull) * max(abs(pull) - l1, 0)) / a[j, j]
        if np.abs(new - before).max() <= 1e-10 * max(1, np.abs(new).max()):
            break
    return new


def fit_linear(rows: DataFrame, kind: str, alpha: float, l1_share: float = 0.0, classes: int = 0, epsilon: float = 0.0, tolerance: float = 1e-4, passes: int = 300,
               mapped: Callable[[np.ndarray], np.ndarray] | None = None, width: int = 0) -> np.ndarray:
    """Coefficients, the intercept last, from ``rows`` of x (array), y and w.

    ``classes`` of 2 fits class 1 against class 0, more fit each class against the rest, and 0 fits
    the values of y. Returns a row of coefficients for each of these fits. With ``mapped``, the model is
    linear in the ``width`` features that it makes of x; they are made anew in every pass and never stored.
    """
    ship_package(rows.sparkSession)
    if not mapped:  # mapping costs more than building the features again
        rows = rows.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        if classes == 2:
            rows = rows.withColumn("y", 2 * F.col("y") - 1)
        total = rows.withColumn("part", F.spark_partition_id()).agg(F.sum("w"), F.max(F.size("x")), F.max("part"), F.sum(F.col("w") * F.col("y"))).first()
        groups = int((total[2] + 1) ** 0.5)
        fits, d = classes if classes > 2 else 1, (width or total[1]) + 1
        l1, l2 = alpha * l1_share, alpha * (1 - l1_share)

        def penalty(points: np.ndarray) -> np.ndarray:
            return l1 * np.abs(points[..., :-1]).sum(-1) + l2 / 2 * (points[..., :-1] ** 2).sum(-1)

        def measure(points: np.ndarray, rounding: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
            loss, slope, bend = _sums(rows, groups, points, kind, rounding, epsilon, classes > 2, mapped)
            return loss / total[0] + penalty(points), slope / total[0], bend / total[0]

        beta = np.zeros((fits, d))
        if classes == 0:
            beta[:, -1] = total[3] / total[0]  # where all values lie within epsilon, the mean is the answer
        for rounding in ROUNDING if kind in ("hinge", "epsilon_insensitive") else ROUNDING[-1:]:
            value, slope, bend = measure(beta[:, None], rounding)
            for _ in range(passes):
                move = np.stack([_newton_target(b, s, h, l1, l2) for b, s, h in zip(beta, slope, bend)]) - beta
                expected = (slope * move).sum(1) + penalty(beta + move) - penalty(beta)
                if (-expected <= tolerance * np.maximum(1e-3, value[:, 0])).all():
                    break
                points = beta[:, None] + STEPS[None, :, None] * move[:, None]
                tried, slope, bend = measure(points, rounding)
                good = tried <= value[:, :1] + 1e-4 * STEPS * expected[:, None]
                step = np.where(good.any(1), good.argmax(1), -1)
                if (step < 0).all():
                    break
                beta = np.where((step >= 0)[:, None], points[np.arange(fits), step], beta)
                if (step == 0).all():
                    value = tried[:, :1]
                else:
                    value, slope, bend = measure(beta[:, None], rounding)
        return beta
    finally:
        rows.unpersist()


def outputs(column: str, beta: np.ndarray) -> Column:
    """The array of x·β + b of each row of ``beta``."""

    def one(b: np.ndarray) -> Column:
        weights = F.array(*[F.lit(float(v)) for v in b[:-1]])
        return F.aggregate(F.zip_with(column, weights, lambda x, v: x * v), F.lit(float(b[-1])), lambda total, v: total + v)

    return F.array(*[one(b) for b in np.asarray(beta)])


class LinearClassifier(Estimator, DefaultParamsReadable, DefaultParamsWritable):
    """Hinge, modified Huber or squared loss, with an L1, L2 or mixed penalty."""

    loss = Param(Params._dummy(), "loss", "hinge, modified_huber or squared_error", TypeConverters.toString)
    alpha = Param(Params._dummy(), "alpha", "strength of the penalty", TypeConverters.toFloat)
    l1Share = Param(Params._dummy(), "l1Share", "share of the L1 penalty", TypeConverters.toFloat)
    numClasses = Param(Params._dummy(), "numClasses", "classes", TypeConverters.toInt)
    featuresCol = Param(Params._dummy(), "featuresCol", "feature array column", TypeConverters.toString)
    labelCol = Param(Params._dummy(), "labelCol", "label code column", TypeConverters.toString)
    weightCol = Param(Params._dummy(), "weightCol", "optional weight column", TypeConverters.toString)

    @keyword_only
    def __init__(self, *, loss="hinge", alpha=1e-4, l1Share=0.0, numClasses=2, featuresCol="features_array", labelCol="label", weightCol="") -> None:
        super().__init__()
        self._setDefault(loss="hinge", alpha=1e-4, l1Share=0.0, numClasses=2, featuresCol="features_array", labelCol="label", weightCol="")
        self._set(**self._input_kwargs)

    def _fit(self, df: DataFrame) -> "LinearClassifierModel":
        g = self.getOrDefault
        weight = F.col(g(self.weightCol)).cast("double") if g(self.weightCol) else F.lit(1.0)
        rows = df.select(F.col(g(self.featuresCol)).alias("x"), F.col(g(self.labelCol)).cast("double").alias("y"), weight.alias("w"))
        beta = fit_linear(rows, g(self.loss), g(self.alpha), g(self.l1Share), max(2, g(self.numClasses)))
        return LinearClassifierModel()._set(loss=g(self.loss), featuresCol=g(self.featuresCol), coefficients=beta.tolist())


class LinearClassifierModel(Model, DefaultParamsReadable, DefaultParamsWritable):
    """Predicts the class of the largest output. Only modified Huber outputs are probabilities; ``probs`` is null otherwise."""

    loss = Param(Params._dummy(), "loss", "loss of the fit", TypeConverters.toString)
    featuresCol = Param(Params._dummy(), "featuresCol", "feature array column", TypeConverters.toString)
    coefficients = Param(Params._dummy(), "coefficients", "coefficients of each fit, the intercept last", TypeConverters.identity)

    def _transform(self, df: DataFrame) -> DataFrame:
        beta = np.asarray(self.getOrDefault(self.coefficients))
        beta = np.concatenate((-beta, beta)) if len(beta) == 1 else beta
        out = df.withColumn("_outputs", outputs(self.getOrDefault(self.featuresCol), beta))
        probs = F.lit(None).cast("array<double>")
        if self.getOrDefault(self.loss) == "modified_huber":
            shares = F.transform("_outputs", lambda f: (F.least(F.greatest(f, F.lit(-1.0)), F.lit(1.0)) + 1) / 2)
            total = F.aggregate(shares, F.lit(0.0), lambda a, b: a + b)
            probs = F.transform(shares, lambda p: F.when(total > 0, p / total).otherwise(1.0 / len(beta)))
        top = F.array_position("_outputs", F.array_max("_outputs")) - 1
        return out.withColumn("prediction", top.cast("double")).withColumn("probs", probs).drop("_outputs")
