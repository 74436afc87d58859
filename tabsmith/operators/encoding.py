"""Predictor preprocessing as a pyspark.ml stage, plus label codes.

``TablePreprocessor`` fits, on training rows only, the mean and population standard deviation of
each numeric predictor (a standard deviation of 0 scales by 1) and the sorted distinct values of
each categorical predictor. Its model turns a row into one feature array: the (optionally
standardised) numerics in order, then one indicator per category, the first category dropped for
classifiers; an unseen category gives all zeros. The transform is plain column expressions, so it
stays inside whole-stage code generation, and the model saves and loads with its pipeline.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import keyword_only
from pyspark.ml import Estimator, Model
from pyspark.ml.functions import array_to_vector
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabsmith.operators.sampling import _sort_key

# A categorical predictor with more distinct training values than this is rejected rather than
# expanded into that many indicator columns.
MAX_LEVELS = 10_000


class _PreprocessorParams(Params):
    numericCols = Param(Params._dummy(), "numericCols", "numeric predictors, in order", TypeConverters.toListString)
    categoricalCols = Param(Params._dummy(), "categoricalCols", "categorical predictors, in order", TypeConverters.toListString)
    scaleNumeric = Param(Params._dummy(), "scaleNumeric", "standardise numerics", TypeConverters.toBoolean)
    dropFirst = Param(Params._dummy(), "dropFirst", "drop each categorical's first level", TypeConverters.toBoolean)
    outputCol = Param(Params._dummy(), "outputCol", "feature array column", TypeConverters.toString)
    vectorCol = Param(Params._dummy(), "vectorCol", "feature vector column", TypeConverters.toString)

    def __init__(self) -> None:
        super().__init__()
        self._setDefault(
            numericCols=[], categoricalCols=[], scaleNumeric=True, dropFirst=True, outputCol="features_array", vectorCol="features"
        )


class TablePreprocessor(Estimator, _PreprocessorParams, DefaultParamsReadable, DefaultParamsWritable):
    @keyword_only
    def __init__(
        self,
        *,
        numericCols: Sequence[str] | None = None,
        categoricalCols: Sequence[str] | None = None,
        scaleNumeric: bool = True,
        dropFirst: bool = True,
        outputCol: str = "features_array",
        vectorCol: str = "features",
    ) -> None:
        super().__init__()
        kwargs = {k: v for k, v in self._input_kwargs.items() if v is not None}
        self._set(**kwargs)

    def _fit(self, df: DataFrame) -> "TablePreprocessorModel":
        num = self.getOrDefault(self.numericCols)
        cat = self.getOrDefault(self.categoricalCols)
        scale = self.getOrDefault(self.scaleNumeric)
        means, scales = [0.0] * len(num), [1.0] * len(num)
        if num and scale:
            s = df.agg(
                *[F.avg(F.col(c).cast("double")).alias(f"m{i}") for i, c in enumerate(num)],
                *[F.stddev_pop(F.col(c).cast("double")).alias(f"s{i}") for i, c in enumerate(num)],
            ).first()
            means = [float(s[f"m{i}"]) for i in range(len(num))]
            scales = [float(s[f"s{i}"]) if s[f"s{i}"] else 1.0 for i in range(len(num))]
        levels = category_levels(df, cat)
        model = TablePreprocessorModel(
            numericCols=num,
            categoricalCols=cat,
            scaleNumeric=scale,
            dropFirst=self.getOrDefault(self.dropFirst),
            outputCol=self.getOrDefault(self.outputCol),
            vectorCol=self.getOrDefault(self.vectorCol),
            means=means,
            scales=scales,
            levels=levels,
        )
        return model


def category_levels(df: DataFrame, cols: Sequence[str], max_levels: int = MAX_LEVELS) -> list[list[str]]:
    """Sorted distinct non-null values (as text, code-point order) of each column, in one job."""
    if not cols:
        return []
    pairs = F.array(*[F.struct(F.lit(i).alias("c"), F.col(c).cast("string").alias("v")) for i, c in enumerate(cols)])
    rows = df.select(F.explode(pairs).alias("p")).select("p.c", "p.v").filter(F.col("v").isNotNull()).distinct().collect()
    out: list[list[str]] = [[] for _ in cols]
    for r in rows:
        out[r["c"]].append(r["v"])
    for i, vals in enumerate(out):
        if len(vals) > max_levels:
            raise ValueError(f"categorical column {cols[i]!r} has {len(vals)} levels, more than {max_levels}")
        vals.sort()
    return out


class TablePreprocessorModel(Model, _PreprocessorParams, DefaultParamsReadable, DefaultParamsWritable):
    means = Param(Params._dummy(), "means", "numeric means", TypeConverters.toListFloat)
    scales = Param(Params._dummy(), "scales", "numeric scales", TypeConverters.toListFloat)
    levels = Param(Params._dummy(), "levels", "sorted levels per categorical", TypeConverters.identity)

    @keyword_only
    def __init__(
        self,
        *,
        numericCols=None,
        categoricalCols=None,
        scaleNumeric=True,
        dropFirst=True,
        outputCol="features_array",
        vectorCol="features",
        means=None,
        scales=None,
        levels=None,
    ) -> None:
        super().__init__()
        self._setDefault(means=[], scales=[], levels=[])
        kwargs = {k: v for k, v in self._input_kwargs.items() if v is not None}
        self._set(**kwargs)

    def feature_names(self) -> list[str]:
        names = list(self.getOrDefault(self.numericCols))
        drop = 1 if self.getOrDefault(self.dropFirst) else 0
        for c, vals in zip(self.getOrDefault(self.categoricalCols), self.getOrDefault(self.levels)):
            names += [f"{c}={v}" for v in vals[drop:]]
        return names

    def feature_exprs(self) -> list:
        num = self.getOrDefault(self.numericCols)
        means, scales = self.getOrDefault(self.means), self.getOrDefault(self.scales)
        scale = self.getOrDefault(self.scaleNumeric)
        parts = []
        for i, c in enumerate(num):
            x = F.col(c).cast("double")
            parts.append((x - F.lit(means[i])) / F.lit(scales[i]) if scale else x)
        drop = 1 if self.getOrDefault(self.dropFirst) else 0
        for c, vals in zip(self.getOrDefault(self.categoricalCols), self.getOrDefault(self.levels)):
            text = F.col(c).cast("string")
            for v in vals[drop:]:
                parts.append(F.when(text == F.lit(v), F.lit(1.0)).otherwise(F.lit(0.0)))
        return parts

    def _transform(self, df: DataFrame) -> DataFrame:
        arr = F.array(*self.feature_exprs()) if self.feature_exprs() else F.array().cast("array<double>")
        out_col = self.getOrDefault(self.outputCol)
        return df.withColumn(out_col, arr).withColumn(self.getOrDefault(self.vectorCol), array_to_vector(F.col(out_col)))


def standardization_table(model: TablePreprocessorModel, sds: list[float] | None = None) -> list[tuple]:
    num = model.getOrDefault(model.numericCols)
    means, scales = model.getOrDefault(model.means), model.getOrDefault(model.scales)
    return [(c, means[i], sds[i] if sds else scales[i], scales[i]) for i, c in enumerate(num)]


def fit_standardization(df: DataFrame, numeric_cols: Sequence[str]) -> DataFrame:
    """(column, mean, sd, scale): population sd, scale = sd or 1 when sd is 0."""
    s = df.agg(
        *[F.avg(F.col(c).cast("double")).alias(f"m{i}") for i, c in enumerate(numeric_cols)],
        *[F.stddev_pop(F.col(c).cast("double")).alias(f"s{i}") for i, c in enumerate(numeric_cols)],
    ).first()
    rows = []
    for i, c in enumerate(numeric_cols):
        sd = float(s[f"s{i}"])
        rows.append((c, float(s[f"m{i}"]), sd, sd if sd != 0 else 1.0))
    return df.sparkSession.createDataFrame(rows, "column string, mean double, sd double, scale double")


def fit_one_hot(df: DataFrame, categorical_cols: Sequence[str]) -> DataFrame:
    """(column, category, position, cls_slot, reg_slot): sorted levels; the first level has no
    classifier slot (dropped), every level keeps its regressor slot."""
    levels = category_levels(df, categorical_cols)
    rows = []
    for c, vals in zip(categorical_cols, levels):
        for pos, v in enumerate(vals):
            rows.append((c, v, pos, pos - 1 if pos > 0 else None, pos))
    return df.sparkSession.createDataFrame(rows, "column string, category string, position int, cls_slot int, reg_slot int")


def label_codes(df: DataFrame, target: str) -> list:
    """Distinct non-null target values sorted in the target's own type (so 10 sorts after 2)."""
    vals = [r[0] for r in df.select(target).filter(F.col(target).isNotNull()).distinct().collect()]
    return sorted(vals, key=_sort_key)


def encode_labels(df: DataFrame, targets: Sequence[str]) -> DataFrame:
    """(target, label, code): each target's classes in sorted order, coded 0..k-1."""
    rows = []
    for t in targets:
        for code, v in enumerate(label_codes(df, t)):
            rows.append((t, _label_text(v), code))
    return df.sparkSession.createDataFrame(rows, "target string, label string, code int")


def _label_text(v) -> str:
    if isinstance(v, bool):
        return "true" if v else "false"
    return str(v)
