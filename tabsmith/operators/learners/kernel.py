"""Kernel support vector learners through a Nyström feature map (Williams and Seeger, 2001).

A bounded set of landmark training rows (the first ``landmarks`` rows in seeded-hash order) gives
the map φ(x) = k(x, L)·U·Λ^(−1/2) from the eigendecomposition of the landmark kernel matrix, so
the kernel machine becomes a linear one on φ, trained on all rows until it converges:

- ``NystromSVC``: hinge loss with L2 penalty 1/(C·Σw), each class against the rest if there are more
  than two, then Platt probabilities from a one-feature logistic fit to the training margins.
- ``NystromSVR``: ε-insensitive loss, C·Σ max(0, |y − f| − ε) + ½‖w‖².

Kernels: linear x·z, rbf exp(−γ‖x − z‖²), poly (γ·x·z)³ and sigmoid tanh(γ·x·z). γ is a number, 1/features
(auto) or 1/(features · variance of all training feature values) (scale).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import keyword_only
from pyspark.ml import Estimator, Model
from pyspark.ml.classification import LinearSVC, LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabsmith.functions.hashing import seeded_hash
from tabsmith.operators.learners.linear import fit_linear, outputs
from tabsmith.session import ship_package


def feature_variance(df: DataFrame, col: str) -> tuple[int, float]:
    """(number of features, population variance of all feature values of all rows)."""
    s = df.agg(
        F.sum(F.aggregate(col, F.lit(0.0), lambda a, x: a + x)).alias("s"),
        F.sum(F.aggregate(col, F.lit(0.0), lambda a, x: a + x * x)).alias("s2"),
        F.sum(F.size(col)).alias("m"),
        F.max(F.size(col)).alias("d"),
    ).first()
    mean = s["s"] / s["m"]
    return int(s["d"]), float(s["s2"] / s["m"] - mean * mean)


def kernel_matrix(kind: str, gamma: float, x: np.ndarray, land: np.ndarray) -> np.ndarray:
    inner = x @ land.T
    if kind == "linear":
        return inner
    if kind == "poly":
        return (gamma * inner) ** 3
    if kind == "sigmoid":
        return np.tanh(gamma * inner)
    d2 = (x * x).sum(axis=1)[:, None] + (land * land).sum(axis=1)[None, :] - 2.0 * inner
    return np.exp(-gamma * np.maximum(d2, 0.0))


def _landmark_map(df: DataFrame, col: str, key: str, kind: str, gamma: float, n_landmarks: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    rows = df.select(col, seeded_hash(f"{seed}|landmark", key).alias("_h"), key).orderBy("_h", key).limit(n_landmarks).collect()
    land = np.array([r[col] for r in rows], dtype=float)
    vals, vecs = np.linalg.eigh(kernel_matrix(kind, gamma, land, land))
    keep = vals > 1e-10 * vals.max()
    return land, vecs[:, keep] / np.sqrt(vals[keep])


def _nystrom(col: str, land: np.ndarray, proj: np.ndarray, kind: str, gamma: float):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            x = np.stack(b[col].to_numpy()).astype(float) if len(b) else np.zeros((0, land.shape[1]))
            out = b.drop(columns=[col]).copy()
            out["_phi"] = list(kernel_matrix(kind, gamma, x, land) @ proj)
            yield out

    return run


def nystrom_features(df: DataFrame, col: str, land: np.ndarray, proj: np.ndarray, kind: str, gamma: float) -> DataFrame:
    keep = [f for f in df.schema.fields if not isinstance(f.dataType, T.UserDefinedType) and f.name != col]
    schema = T.StructType(keep + [T.StructField("_phi", T.ArrayType(T.DoubleType()))])
    return df.select(*[f.name for f in keep], col).mapInPandas(_nystrom(col, land, proj, kind, gamma), schema)


class _KernelParams(Params):
    featuresCol = Param(Params._dummy(), "featuresCol", "feature array column", TypeConverters.toString)
    labelCol = Param(Params._dummy(), "labelCol", "label column", TypeConverters.toString)
    weightCol = Param(Params._dummy(), "weightCol", "optional weight column", TypeConverters.toString)
    keyCol = Param(Params._dummy(), "keyCol", "row key for choosing landmarks", TypeConverters.toString)
    C = Param(Params._dummy(), "C", "inverse regularisation", TypeConverters.toFloat)
    epsilon = Param(Params._dummy(), "epsilon", "tube half-width (regression)", TypeConverters.toFloat)
    kernel = Param(Params._dummy(), "kernel", "linear, rbf, poly or sigmoid", TypeConverters.toString)
    gamma = Param(Params._dummy(), "gamma", "scale, auto or a number", TypeConverters.toString)
    numClasses = Param(Params._dummy(), "numClasses", "classes (classification)", TypeConverters.toInt)
    landmarks = Param(Params._dummy(), "landmarks", "landmark rows", TypeConverters.toInt)
    seed = Param(Params._dummy(), "seed", "seed", TypeConverters.toInt)

    def __init__(self) -> None:
        super().__init__()
        self._setDefault(
            featuresCol="features_array", labelCol="label", weightCol="", keyCol="app_id", C=1.0, epsilon=0.1, kernel="rbf", gamma="scale",
            numClasses=2, landmarks=300, seed=42,
        )

    def _prepared(self, df: DataFrame) -> tuple["NystromModel", DataFrame, float]:
        """The model without its weights, the rows (x, y, w) before they are mapped and the sum of w."""
        ship_package(df.sparkSession)
        g = self.getOrDefault
        col, kind, gamma = g(self.featuresCol), g(self.kernel), g(self.gamma)
        if gamma in ("scale", "auto"):
            d, var = feature_variance(df, col)
            width = 1.0 / (d * (var if gamma == "scale" and var > 0 else 1.0))
        else:
            width = float(gamma)
        land, proj = _landmark_map(df, col, g(self.keyCol), kind, width, g(self.landmarks), g(self.seed))
        weight = F.col(g(self.weightCol)) if g(self.weightCol) else F.lit(1.0)
        rows = df.select(F.col(col).alias("x"), F.col(g(self.labelCol)).cast("double").alias("y"), weight.cast("double").alias("w"))
        model = NystromModel()._set(featuresCol=col, kernel=kind, width=width, landmarkRows=land.tolist(), projection=proj.tolist())
        return model, rows, float(rows.agg(F.sum("w")).first()[0])


class NystromSVC(Estimator, _KernelParams):
    @keyword_only
    def __init__(self, **kwargs) -> None:
        super().__init__()
        self._set(**self._input_kwargs)

    def _fit(self, df: DataFrame) -> "NystromModel":
        classes = max(2, self.getOrDefault(self.numClasses))
        model, rows, total = self._prepared(df)
        # Mapped rows are several times as wide as their features. They are not kept, as the solver keeps its own copy.
        rows = nystrom_features(rows, "x", *model.mapping())
        beta, platt = [], []
        for own in range(classes) if classes > 2 else [1]:
            one = rows.withColumn("label", (F.col("y") == own).cast("double"))
            machine = LinearSVC(
                featuresCol="v", labelCol="label", weightCol="w", regParam=1.0 / (self.getOrDefault(self.C) * total), maxIter=100, standardization=False, tol=1e-6
            ).fit(one.select("label", "w", array_to_vector("_phi").alias("v")))
            beta.append([*machine.coefficients.toArray().tolist(), float(machine.intercept)])
            margins = one.select("label", array_to_vector(outputs("_phi", beta[-1:])).alias("m"))
            sure = LogisticRegression(featuresCol="m", labelCol="label", regParam=0.0, maxIter=100).fit(margins)
            platt.append([float(sure.coefficients[0]), float(sure.intercept)])
        return model._set(coefficients=beta, platt=platt)


class NystromSVR(Estimator, _KernelParams):
    @keyword_only
    def __init__(self, **kwargs) -> None:
        super().__init__()
        self._set(**self._input_kwargs)

    def _fit(self, df: DataFrame) -> "NystromModel":
        g = self.getOrDefault
        model, rows, total = self._prepared(df)
        land, proj, kind, gamma = model.mapping()
        beta = fit_linear(
            rows, "epsilon_insensitive", 1.0 / (g(self.C) * total), epsilon=g(self.epsilon), mapped=lambda x: kernel_matrix(kind, gamma, x, land) @ proj, width=proj.shape[1]
        )
        return model._set(coefficients=beta.tolist())


class NystromModel(Model, DefaultParamsReadable, DefaultParamsWritable):
    """Predicts a value, or, with Platt coefficients, the class of the largest margin and its probabilities."""

    featuresCol = Param(Params._dummy(), "featuresCol", "feature array column", TypeConverters.toString)
    kernel = Param(Params._dummy(), "kernel", "linear, rbf, poly or sigmoid", TypeConverters.toString)
    width = Param(Params._dummy(), "width", "γ of the kernel", TypeConverters.toFloat)
    landmarkRows = Param(Params._dummy(), "landmarkRows", "landmarks", TypeConverters.identity)
    projection = Param(Params._dummy(), "projection", "U·Λ^(−1/2)", TypeConverters.identity)
    coefficients = Param(Params._dummy(), "coefficients", "weights on φ of each fit, the intercept last", TypeConverters.identity)
    platt = Param(Params._dummy(), "platt", "Platt slope and intercept of each fit (classification)", TypeConverters.identity)

    def __init__(self) -> None:
        super().__init__()
        self._setDefault(platt=[])

    def mapping(self) -> tuple[np.ndarray, np.ndarray, str, float]:
        """What ``nystrom_features`` needs: landmarks, projection, kernel and γ."""
        g = self.getOrDefault
        return np.asarray(g(self.landmarkRows)), np.asarray(g(self.projection)), g(self.kernel), g(self.width)

    def _transform(self, df: DataFrame) -> DataFrame:
        ship_package(df.sparkSession)
        g = self.getOrDefault
        col, platt = g(self.featuresCol), g(self.platt)
        phi = nystrom_features(df.withColumn("_keep_x", F.col(col)), col, *self.mapping()).withColumnRenamed("_keep_x", col)
        out = phi.withColumn("_margins", outputs("_phi", g(self.coefficients))).drop("_phi")
        if not platt:
            return out.withColumn("prediction", F.col("_margins")[0]).drop("_margins")
        sure = [1 / (1 + F.exp(-(F.col("_margins")[i] * F.lit(a) + F.lit(b)))) for i, (a, b) in enumerate(platt)]
        if len(platt) == 1:
            return out.withColumn("probs", F.array(1 - sure[0], sure[0])).withColumn("prediction", (F.col("_margins")[0] > 0).cast("double")).drop("_margins")
        shares = F.array(*[p / sum(sure) for p in sure])
        top = F.array_position("_margins", F.array_max("_margins")) - 1
        return out.withColumn("probs", shares).withColumn("prediction", top.cast("double")).drop("_margins")
