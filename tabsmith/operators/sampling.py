"""Seeded splits, cross-validation folds, class weights, undersampling and the imbalance policy.

Rows are ordered by a seeded hash of their key columns (with the key as tie-break), and every
split or fold is a cut on the position in that order, so results depend only on the seed and
the data, never on partitioning. Per-class quotas are computed on the driver from class counts,
which are bounded by the number of classes.
"""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction
from math import ceil

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabsmith.functions.hashing import HASH_SPAN, seeded_hash
from tabsmith.functions.ordering import ordered_running

SPLIT_SALT = "split"
FOLD_SALT = "fold"
SAMPLE_SALT = "sample"


def _buckets(n: int) -> int:
    """Buckets for the distributed rank: about 100k rows each, at least 64."""
    return int(min(max(n // 100_000, 64), 1 << 20))


def test_size(n: int, fraction: float) -> int:
    """ceil(fraction * n), computed exactly (0.2 * 15 is 3, not 3.0000000000000004)."""
    return ceil(Fraction(str(fraction)) * n)


def largest_remainder(counts: dict, fraction: float) -> dict:
    """Per-class test counts: each within 1 of fraction * n_c, summing to ceil(fraction * n)."""
    total = test_size(sum(counts.values()), fraction)
    frac = Fraction(str(fraction))
    exact = {c: frac * n for c, n in counts.items()}
    quota = {c: int(v) for c, v in exact.items()}
    left = total - sum(quota.values())
    order = sorted(counts, key=lambda c: (-(exact[c] - quota[c]), _sort_key(c)))
    for c in order[:left]:
        quota[c] += 1
    return quota


def _sort_key(v):
    return (0, v) if isinstance(v, (int, float, bool)) else (1, str(v))


def class_counts(df: DataFrame, label: str) -> dict:
    """Rows per class (null labels left out), sorted in the label's own type."""
    rows = df.filter(F.col(label).isNotNull()).groupBy(label).count().collect()
    return dict(sorted(((r[label], int(r["count"])) for r in rows), key=lambda kv: _sort_key(kv[0])))


def _ranked(df: DataFrame, by: Sequence[str], key_cols: Sequence[str], seed: int, salt: str, n: int) -> DataFrame:
    h = seeded_hash(f"{seed}|{salt}", *key_cols)
    return ordered_running(
        df.withColumn("_h", h), list(by), "_h", tiebreak=list(key_cols), position="_rank", n_buckets=_buckets(n), bounds=(0, HASH_SPAN)
    )


def _lookup(df: DataFrame, label: str, values: dict, name: str) -> DataFrame:
    """Attach a per-class constant from a small driver-side dict (bounded by the class count)."""
    table = df.sparkSession.createDataFrame(
        [(k, int(v)) for k, v in values.items()], f"{label} {df.schema[label].dataType.simpleString()}, {name} long"
    )
    return df.join(F.broadcast(table), label)


def holdout_split(
    df: DataFrame, key_cols: Sequence[str], seed: int = 42, test_fraction: float = 0.2, out: str = "is_test"
) -> DataFrame:
    """Adds ``out``: exactly ceil(test_fraction * n) rows are test rows, chosen by the seeded order."""
    n = df.count()
    m = test_size(n, test_fraction)
    ranked = _ranked(df, [], key_cols, seed, SPLIT_SALT, n)
    return ranked.withColumn(out, F.col("_rank") <= F.lit(m)).drop("_h", "_rank")


def stratified_split(
    df: DataFrame, label: str, key_cols: Sequence[str], seed: int = 42, test_fraction: float = 0.2, out: str = "is_test"
) -> DataFrame:
    """Adds ``out`` keeping class shares (largest remainder); a plain split if a class has < 2 rows."""
    counts = class_counts(df, label)
    if not counts or min(counts.values()) < 2:
        return holdout_split(df, key_cols, seed, test_fraction, out)
    quota = largest_remainder(counts, test_fraction)
    ranked = _ranked(df, [label], key_cols, seed, SPLIT_SALT, sum(counts.values()))
    return _lookup(ranked, label, quota, "_quota").withColumn(out, F.col("_rank") <= F.col("_quota")).drop("_h", "_rank", "_quota")


def kfold(df: DataFrame, key_cols: Sequence[str], k: int = 5, seed: int = 42, out: str = "fold") -> DataFrame:
    """Adds ``out`` in 0..k-1; fold sizes differ by at most one."""
    n = df.count()
    ranked = _ranked(df, [], key_cols, seed, FOLD_SALT, n)
    return ranked.withColumn(out, ((F.col("_rank") - 1) % k).cast("int")).drop("_h", "_rank")


def _offsets(counts: dict) -> dict:
    acc, off = 0, {}
    for c, n in counts.items():
        off[c] = acc
        acc += n
    return off


def stratified_kfold(df: DataFrame, label: str, key_cols: Sequence[str], k: int = 5, seed: int = 42, out: str = "fold") -> DataFrame:
    """Adds ``out`` in 0..k-1; per class, fold counts differ by at most one, and so do fold sizes."""
    counts = class_counts(df, label)
    ranked = _ranked(df, [label], key_cols, seed, FOLD_SALT, sum(counts.values()))
    with_off = _lookup(ranked, label, _offsets(counts), "_off")
    return with_off.withColumn(out, ((F.col("_off") + F.col("_rank") - 1) % k).cast("int")).drop("_h", "_rank", "_off")


def split_with_folds(
    df: DataFrame,
    label: str | None,
    key_cols: Sequence[str],
    k: int = 5,
    seed: int = 42,
    test_fraction: float = 0.2,
) -> DataFrame:
    """One pass that adds is_test and, for training rows, fold 0..k-1 (null on test rows).

    With a label the split keeps class shares and each class's training rows spread over the
    folds within one; without one both are plain. The fold order continues the split order, so
    adding folds never moves a row between train and test.
    """
    if label is None:
        n = df.count()
        m = test_size(n, test_fraction)
        ranked = _ranked(df, [], key_cols, seed, SPLIT_SALT, n)
        return (
            ranked.withColumn("is_test", F.col("_rank") <= F.lit(m))
            .withColumn("fold", F.when(~F.col("is_test"), ((F.col("_rank") - m - 1) % k).cast("int")))
            .drop("_h", "_rank")
        )
    counts = class_counts(df, label)
    if not counts or min(counts.values()) < 2:
        return split_with_folds(df, None, key_cols, k, seed, test_fraction)
    quota = largest_remainder(counts, test_fraction)
    train_counts = {c: counts[c] - quota[c] for c in counts}
    ranked = _ranked(df, [label], key_cols, seed, SPLIT_SALT, sum(counts.values()))
    ranked = _lookup(ranked, label, quota, "_quota")
    ranked = _lookup(ranked, label, _offsets(train_counts), "_off")
    is_test = F.col("_rank") <= F.col("_quota")
    fold = F.when(~is_test, ((F.col("_off") + F.col("_rank") - F.col("_quota") - 1) % k).cast("int"))
    return ranked.withColumn("is_test", is_test).withColumn("fold", fold).drop("_h", "_rank", "_quota", "_off")


def balanced_class_weights(df: DataFrame, label: str) -> DataFrame:
    """(class, count, weight) with weight n / (k * n_class) over rows with a label."""
    counts = df.filter(F.col(label).isNotNull()).groupBy(F.col(label).cast("string").alias("class")).agg(
        F.count(F.lit(1)).alias("count")
    )
    everything = Window.partitionBy()  # over the per-class table, one row per class
    n, k = F.sum("count").over(everything), F.count(F.lit(1)).over(everything)
    return counts.select("class", F.col("count").cast("long").alias("count"), (n / (k * F.col("count"))).alias("weight"))


def positive_class_weight(df: DataFrame, label: str) -> DataFrame:
    """One row: negatives (label 0), positives (label 1) and weight = negatives / positives."""
    y = F.col(label)
    s = df.filter(y.isNotNull()).agg(
        F.count_if(y == 0).alias("negatives"), F.count_if(y == 1).alias("positives")
    )
    weight = F.when((F.col("negatives") > 0) & (F.col("positives") > 0), F.col("negatives") / F.col("positives"))
    return s.select(
        F.col("negatives").cast("long").alias("negatives"), F.col("positives").cast("long").alias("positives"), weight.alias("weight")
    )


def undersample(df: DataFrame, label: str, key_cols: Sequence[str], seed: int = 42) -> DataFrame:
    """Exactly m rows of each class, m being the smallest class count; the minority is kept whole."""
    counts = class_counts(df, label)
    m = min(counts.values())
    labelled = df.filter(F.col(label).isNotNull())
    ranked = _ranked(labelled, [label], key_cols, seed, SAMPLE_SALT, sum(counts.values()))
    return ranked.filter(F.col("_rank") <= F.lit(m)).drop("_h", "_rank")


def training_class_counts(counts: dict, test_fraction: float = 0.2) -> dict:
    """Training rows per class after the stratified split, straight from the class counts."""
    if not counts or min(counts.values()) < 2:
        return None
    quota = largest_remainder(counts, test_fraction)
    return {c: counts[c] - quota[c] for c in counts}


def imbalance_summary(counts: dict, train_counts: dict | None, cutoff: float = 0.30) -> tuple[int, float, bool]:
    """(n_classes, min_share, imbalanced) of the training rows."""
    tc = train_counts if train_counts is not None else counts
    tc = {c: n for c, n in tc.items() if n > 0}
    total = sum(tc.values())
    share = min(tc.values()) / total if total else float("nan")
    return len(tc), share, len(tc) >= 2 and share < cutoff


def detect_imbalance(
    df: DataFrame, targets: Sequence[str], key_cols: Sequence[str], seed: int = 42, test_fraction: float = 0.2, cutoff: float = 0.30
) -> DataFrame:
    """Per target: classes among training rows, the smallest training share and the flag.

    Training counts follow from the class counts and the stratified quotas. When the split
    falls back to a plain one (a class with fewer than 2 rows), the training rows are counted
    from that split.
    """
    rows = []
    for t in targets:
        labelled = df.filter(F.col(t).isNotNull())
        counts = class_counts(labelled, t)
        train = training_class_counts(counts, test_fraction)
        if train is None:
            split = holdout_split(labelled, key_cols, seed, test_fraction)
            train = class_counts(split.filter(~F.col("is_test")), t)
        k, share, flag = imbalance_summary(counts, train, cutoff)
        rows.append((t, k, share, flag))
    return df.sparkSession.createDataFrame(rows, "target string, n_classes int, min_share double, imbalanced boolean")


# Imbalance treatment by classifier when a target is imbalanced. Multiclass leaf-wise boosting
# uses class weights, binary depth-wise and leaf-wise boosting weight the positive class, and
# multiclass depth-wise boosting has no treatment.
CLASS_WEIGHT_MODELS = (
    "sgd_classifier",
    "logistic_regression",
    "decision_tree_classifier",
    "random_forest_classifier",
    "svm_classifier",
)
UNDERSAMPLE_MODELS = ("gradient_boosting_classifier", "knn_classifier", "gaussian_nb")
CLASSIFIERS = (
    "sgd_classifier",
    "logistic_regression",
    "decision_tree_classifier",
    "random_forest_classifier",
    "gradient_boosting_classifier",
    "depthwise_boosting_classifier",
    "svm_classifier",
    "knn_classifier",
    "gaussian_nb",
    "leafwise_boosting_classifier",
)


def rebalance_action(model: str, n_classes: int, imbalanced: bool) -> str:
    if not imbalanced:
        return "none"
    if model in CLASS_WEIGHT_MODELS:
        return "class_weight"
    if model in UNDERSAMPLE_MODELS:
        return "undersample"
    binary = n_classes == 2
    if model == "depthwise_boosting_classifier":
        return "positive_weight" if binary else "none"
    if model == "leafwise_boosting_classifier":
        return "positive_weight" if binary else "class_weight"
    return "none"


def rebalance(imbalance: DataFrame, models: Sequence[str] = CLASSIFIERS) -> DataFrame:
    """(model, target, imbalanced, action) from a detect_imbalance table (one row per target)."""
    rows = []
    for r in imbalance.collect():
        for m in models:
            rows.append((m, r["target"], bool(r["imbalanced"]), rebalance_action(m, int(r["n_classes"]), bool(r["imbalanced"]))))
    return imbalance.sparkSession.createDataFrame(rows, "model string, target string, imbalanced boolean, action string")
