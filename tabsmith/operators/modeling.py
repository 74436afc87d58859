"""Fit a named learner with its preprocessing and imbalance treatment, score rows, save and load.

A fitted model is a ``PipelineModel`` (preprocessing, learner, probability column) plus the
sorted class labels and a decision threshold. Training rows are persisted for the duration of the
fit, since iterative learners read them many times.
"""

from __future__ import annotations

import json
from dataclasses import dataclass, field, replace

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabsmith.operators import sampling
from tabsmith.operators.encoding import TablePreprocessor, _label_text, label_codes
from tabsmith.operators.learners import catalog


def code_of(col: str, labels: list) -> Column:
    """0-based code of a label within the sorted labels (null when unseen)."""
    pos = F.array_position(F.array(*[F.lit(v) for v in labels]), F.col(col))
    return F.when(pos > 0, (pos - 1).cast("double"))


def label_of(code: Column, labels: list) -> Column:
    return F.element_at(F.array(*[F.lit(v) for v in labels]), (code + 1).cast("int"))


@dataclass
class FittedModel:
    name: str
    task: str
    target: str
    numeric: list[str]
    categorical: list[str]
    pipeline: PipelineModel
    labels: list = field(default_factory=list)
    threshold: float | None = None
    params: dict = field(default_factory=dict)
    action: str = "none"

    def score(self, df: DataFrame) -> DataFrame:
        """Adds ``predicted`` (a label, or the value for regressors) and, for classifiers,
        ``probs`` (in label order) and ``p1`` (probability of the second label)."""
        out = self.pipeline.transform(df)
        if self.task == "regression":
            return out.withColumn("predicted", F.col("prediction"))
        out = out.withColumn("predicted", label_of(F.col("prediction"), self.labels))
        return out.withColumn("p1", F.col("probs")[1] if len(self.labels) == 2 else F.lit(None).cast("double"))

    def decide(self, df: DataFrame) -> DataFrame:
        """Scores plus ``decision``: the second label when p1 ≥ threshold (binary), else the prediction."""
        scored = self.score(df)
        if self.task == "classification" and len(self.labels) == 2 and self.threshold is not None:
            lo, hi = self.labels
            return scored.withColumn("decision", F.when(F.col("p1") >= F.lit(self.threshold), F.lit(hi)).otherwise(F.lit(lo)))
        return scored.withColumn("decision", F.col("predicted"))

    def first_trees(self, n: int) -> FittedModel:
        """The same forest with its first ``n`` trees only."""
        *before, forest = self.pipeline.stages
        return replace(self, pipeline=PipelineModel([*before, forest.first_trees(n)]), params={**self.params, "n_estimators": n})

    def save(self, path: str) -> None:
        self.pipeline.write().overwrite().save(f"{path}/pipeline")
        meta = {
            "name": self.name,
            "task": self.task,
            "target": self.target,
            "numeric": self.numeric,
            "categorical": self.categorical,
            "labels": self.labels,
            "threshold": self.threshold,
            "params": {k: str(v) for k, v in self.params.items()},
            "action": self.action,
        }
        spark = SparkSession.builder.getOrCreate()
        spark.createDataFrame([(json.dumps(meta),)], "meta string").coalesce(1).write.mode("overwrite").text(f"{path}/meta")


def load_model(spark: SparkSession, path: str) -> FittedModel:
    meta = json.loads(spark.read.text(f"{path}/meta").first()[0])
    pipeline = PipelineModel.load(f"{path}/pipeline")
    return FittedModel(
        meta["name"], meta["task"], meta["target"], meta["numeric"], meta["categorical"], pipeline, meta["labels"], meta["threshold"],
        meta["params"], meta["action"],
    )


def fit_model(
    train: DataFrame,
    name: str,
    numeric: list[str],
    categorical: list[str],
    target: str,
    key: str = "app_id",
    params: dict | None = None,
    rebalance: str = "auto",
    seed: int = 42,
    labels: list | None = None,
    imbalance_cutoff: float = 0.30,
) -> FittedModel:
    """Fit learner ``name`` on ``train``; ``rebalance='auto'`` applies the per-learner policy when
    the smallest class is under ``imbalance_cutoff`` of the rows."""
    spec = catalog.spec(name)
    settings = catalog.checked(name, params)
    ctx = catalog.Context(key=key)
    data = train
    action = "none"
    if spec.task == "classification":
        labels = labels if labels is not None else label_codes(train, target)
        data = data.withColumn("label", code_of(target, labels)).filter(F.col("label").isNotNull())
        counts = {int(r["label"]): int(r["count"]) for r in data.groupBy("label").count().collect()}
        n, k = sum(counts.values()), len(counts)
        ctx.n_classes = len(labels)
        imbalanced = k >= 2 and min(counts.values()) / n < imbalance_cutoff
        action = sampling.rebalance_action(name, len(labels), imbalanced) if rebalance == "auto" else rebalance
        if action == "class_weight":
            weights = {c: n / (k * m) for c, m in counts.items()}
            data = data.withColumn("w", F.element_at(F.create_map(*[x for c, w in weights.items() for x in (F.lit(float(c)), F.lit(w))]), F.col("label")))
            ctx.weight_col, ctx.weight_sum = "w", float(n)
        elif action == "positive_weight":
            pw = counts.get(0, 0) / counts[1] if counts.get(1) else 1.0
            data = data.withColumn("w", F.when(F.col("label") == 1.0, F.lit(pw)).otherwise(F.lit(1.0)))
            ctx.weight_col, ctx.weight_sum = "w", counts.get(0, 0) + pw * counts.get(1, 0)
        elif action == "undersample":
            data = sampling.undersample(data, "label", [key], seed)
            ctx.weight_sum = float(min(counts.values()) * k)
        else:
            ctx.weight_sum = float(n)
    else:
        labels = []
        data = data.withColumn("label", F.col(target).cast("double"))
        ctx.weight_sum = 1.0
    pre = TablePreprocessor(numericCols=numeric, categoricalCols=categorical, scaleNumeric=spec.scale, dropFirst=spec.task == "classification")
    data = data.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        pipeline = Pipeline(stages=[pre] + spec.build(settings, ctx)).fit(data)
    finally:
        data.unpersist()
    return FittedModel(name, spec.task, target, list(numeric), list(categorical), pipeline, [_native(v) for v in labels], None, settings, action)


def _native(v):
    return v.item() if hasattr(v, "item") else v


def label_texts(labels: list) -> list[str]:
    return [_label_text(v) for v in labels]
