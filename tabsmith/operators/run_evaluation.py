"""Evaluation of stored model runs: held-out class scores and value predictions.

Inputs are a run catalog (one row per run: task, model, target, classes, interest classes,
whether probabilities exist and JSON settings), per-record class scores and per-record value
predictions. Repeated rows of one (run, record) are retries and count once.

Binary evaluation uses the interest classes: truth is "actual is an interest class", and the
score is the summed probability of the interest classes. Every curve comes from one threshold
sweep: a grouped count per (run, distinct score) followed by running sums in descending score
order, computed in buckets so that no run is handled by a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabsmith.functions.joins import broadcast_if_few, broadcast_if_small
from tabsmith.functions.ordering import neighbour, ordered_running
from tabsmith.session import materialize

RUN_KEY = ["run_id", "record_id"]
THRESHOLD_METRICS = ("accuracy", "f1", "precision", "recall")


# ---------------------------------------------------------------------------------------------
# Runs and scores
# ---------------------------------------------------------------------------------------------


def classification_runs(model_runs: DataFrame) -> DataFrame:
    """Classification runs with flags: has_interest, is_binary and the threshold metric."""
    has_interest = F.coalesce(F.size("interest_classes") > 0, F.lit(False))
    return model_runs.filter(F.col("task") == "classification").select(
        "run_id",
        "model_name",
        "target",
        "started_at",
        "classes",
        "interest_classes",
        "has_probabilities",
        has_interest.alias("has_interest"),
        (has_interest & F.col("has_probabilities")).alias("is_binary"),
        F.get_json_object("settings", "$.threshold_metric").alias("threshold_metric"),
    )


def regression_runs(model_runs: DataFrame) -> DataFrame:
    return model_runs.filter(F.col("task") == "regression").select("run_id", "model_name", "target", "started_at")


def interest_score(classes: Column, probs: Column, interest: Column) -> Column:
    """Sum of the probabilities at the positions of interest classes; null if any of them is missing."""
    picked = F.zip_with(classes, probs, lambda c, p: F.when(F.array_contains(interest, c), p).otherwise(F.lit(0.0)))
    return F.aggregate(picked, F.lit(0.0), lambda acc, x: acc + x)


def binarize_interest_classes(class_scores: DataFrame, model_runs: DataFrame, keep_repeats: bool = True) -> DataFrame:
    """(run_id, record_id, y, score) for runs with interest classes; repeats kept unless asked."""
    runs = broadcast_if_small(classification_runs(model_runs).filter("has_interest"))
    rows = class_scores if keep_repeats else class_scores.dropDuplicates(RUN_KEY)
    joined = rows.join(runs, "run_id")
    return joined.select(
        "run_id",
        "record_id",
        F.array_contains("interest_classes", F.col("actual")).cast("int").alias("y"),
        interest_score(F.col("classes"), F.col("probs"), F.col("interest_classes")).alias("score"),
    )


def binary_scores(class_scores: DataFrame, model_runs: DataFrame) -> DataFrame:
    """Distinct records of binary runs (interest classes and probabilities) with y and score.

    A record whose probabilities are missing has no score and takes no part in the sweep.
    """
    runs = broadcast_if_small(classification_runs(model_runs).filter("is_binary").select("run_id"))
    scored = binarize_interest_classes(class_scores.join(runs, "run_id", "left_semi"), model_runs, keep_repeats=False)
    return scored.filter(F.col("score").isNotNull())


# ---------------------------------------------------------------------------------------------
# Threshold sweep and the curves derived from it
# ---------------------------------------------------------------------------------------------


def _ratio(num: Column, den: Column) -> Column:
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


def sweep_counts(scores: DataFrame) -> DataFrame:
    """Per run and distinct score t (descending position 1..m): tp, fp, tn, fn of predicting score >= t.

    Also carries positives, negatives and rows of the run.
    """
    per_score = materialize(
        scores.groupBy("run_id", "score").agg(F.sum("y").alias("pos"), (F.count(F.lit(1)) - F.sum("y")).alias("neg"))
    )
    totals = per_score.groupBy("run_id").agg(F.sum("pos").alias("positives"), F.sum(F.col("pos") + F.col("neg")).alias("rows"))
    # scores are probability sums, so buckets follow [0, 1] directly
    ordered = ordered_running(per_score, ["run_id"], "score", descending=True, sums=["pos", "neg"], bounds=(0.0, 1.0))
    counts = ordered.join(totals, "run_id").select(
        "run_id",
        "position",
        F.col("score").alias("threshold"),
        F.col("cum_pos").cast("long").alias("tp"),
        F.col("cum_neg").cast("long").alias("fp"),
        (F.col("rows") - F.col("positives") - F.col("cum_neg")).cast("long").alias("tn"),
        (F.col("positives") - F.col("cum_pos")).cast("long").alias("fn"),
        F.col("positives").cast("long").alias("positives"),
        (F.col("rows") - F.col("positives")).cast("long").alias("negatives"),
        F.col("rows").cast("long").alias("rows"),
    )
    return materialize(counts)


def with_sweep_metrics(counts: DataFrame) -> DataFrame:
    tp, fp, tn, fn = (F.col(c) for c in ("tp", "fp", "tn", "fn"))
    precision = _ratio(tp, tp + fp)
    recall = _ratio(tp, tp + fn)
    return (
        counts.withColumn("precision", precision)
        .withColumn("recall", recall)
        .withColumn("accuracy", _ratio(tp + tn, F.col("rows")))
        .withColumn("f1", F.lit(2.0) * F.col("precision") * F.col("recall") / (F.col("precision") + F.col("recall") + F.lit(1e-10)))
    )


def threshold_sweep(class_scores: DataFrame, model_runs: DataFrame) -> DataFrame:
    """Precision, recall, accuracy and F1 of each binary run at every distinct score."""
    swept = with_sweep_metrics(sweep_counts(binary_scores(class_scores, model_runs)))
    return swept.select("run_id", "threshold", "tp", "fp", "tn", "fn", "precision", "recall", "accuracy", "f1")


def _metric_value(metric: Column) -> Column:
    return (
        F.when(metric == "f1", F.col("f1"))
        .when(metric == "precision", F.col("precision"))
        .when(metric == "recall", F.col("recall"))
        .otherwise(F.col("accuracy"))
    )


def optimal_threshold(class_scores: DataFrame, model_runs: DataFrame, counts: DataFrame | None = None) -> DataFrame:
    """Per classification run: the distinct score maximising its threshold metric, ties to the lowest.

    Runs with interest classes but no probabilities get 0.5; runs without interest classes get null.
    ``counts`` are the runs' sweep counts, if they are at hand already.
    """
    runs = classification_runs(model_runs)
    swept = with_sweep_metrics(counts if counts is not None else sweep_counts(binary_scores(class_scores, model_runs)))
    metric_of = broadcast_if_small(runs.select("run_id", "threshold_metric"))
    best = (
        swept.join(metric_of, "run_id")
        .withColumn("value", _metric_value(F.col("threshold_metric")))
        .groupBy("run_id")
        .agg(F.max(F.struct(F.col("value"), (-F.col("threshold")).alias("neg_t"))).alias("best"))
        .select("run_id", (-F.col("best.neg_t")).alias("best_threshold"), F.col("best.value").alias("best_value"))
    )
    out = runs.join(best, "run_id", "left")
    threshold = (
        F.when(F.col("is_binary"), F.col("best_threshold"))
        .when(F.col("has_interest"), F.lit(0.5))
        .otherwise(F.lit(None).cast("double"))
    )
    value = F.when(F.col("is_binary"), F.col("best_value")).otherwise(F.lit(None).cast("double"))
    return out.select("run_id", F.col("threshold_metric").alias("metric"), threshold.alias("threshold"), value.alias("value"))


def final_predictions(class_scores: DataFrame, model_runs: DataFrame, counts: DataFrame | None = None) -> DataFrame:
    """(run_id, record_id, truth, pred) per classification run and distinct record.

    Binary runs predict '1' when the interest score reaches the run's optimal threshold; runs
    with interest classes but no probabilities (and records of binary runs whose probabilities
    are missing) binarise the predicted label; other runs keep actual and predicted as they are.
    ``counts`` are the runs' sweep counts, if they are at hand already.
    """
    runs = classification_runs(model_runs)
    thresholds = broadcast_if_few(optimal_threshold(class_scores, model_runs, counts).select("run_id", "threshold"))
    rows = class_scores.dropDuplicates(RUN_KEY).join(broadcast_if_small(runs), "run_id").join(thresholds, "run_id", "left")
    interest = F.col("interest_classes")
    truth = F.when(
        F.col("has_interest"), F.when(F.array_contains(interest, F.col("actual")), F.lit("1")).otherwise(F.lit("0"))
    ).otherwise(F.col("actual"))
    score = interest_score(F.col("classes"), F.col("probs"), interest)
    # a record of a binary run without probabilities falls back to its predicted label
    pred = (
        F.when(F.col("is_binary") & score.isNotNull(), F.when(score >= F.col("threshold"), F.lit("1")).otherwise(F.lit("0")))
        .when(F.col("has_interest"), F.when(F.array_contains(interest, F.col("predicted")), F.lit("1")).otherwise(F.lit("0")))
        .otherwise(F.col("predicted"))
    )
    return rows.select("run_id", "record_id", truth.alias("truth"), pred.alias("pred"))


def accuracy(final: DataFrame) -> DataFrame:
    return final.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("n"), F.avg((F.col("truth") == F.col("pred")).cast("double")).alias("accuracy")
    )


def confusion_matrix(final: DataFrame) -> DataFrame:
    """Counts for every ordered (truth, pred) pair of the labels a run shows, zero cells included.

    The label grid per run is bounded by its number of classes.
    """
    counts = final.groupBy("run_id", "truth", "pred").agg(F.count(F.lit(1)).alias("count"))
    labels = (
        counts.select("run_id", F.col("truth").alias("label"))
        .union(counts.select("run_id", F.col("pred").alias("label")))
        .distinct()
    )
    grid = labels.select("run_id", F.col("label").alias("truth")).join(
        labels.select("run_id", F.col("label").alias("pred")), "run_id"
    )
    return grid.join(counts, ["run_id", "truth", "pred"], "left").select(
        "run_id", "truth", "pred", F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count")
    )


def weighted_prf(final: DataFrame) -> DataFrame:
    """Support-weighted precision, recall and F1 over the labels each run shows (0/0 is 0)."""
    counts = final.groupBy("run_id", "truth", "pred").agg(F.count(F.lit(1)).alias("count"))
    n_true = counts.groupBy("run_id", F.col("truth").alias("label")).agg(F.sum("count").alias("n_true"))
    n_pred = counts.groupBy("run_id", F.col("pred").alias("label")).agg(F.sum("count").alias("n_pred"))
    hits = counts.filter(F.col("truth") == F.col("pred")).select("run_id", F.col("truth").alias("label"), F.col("count").alias("tp"))
    per_label = (
        n_true.join(n_pred, ["run_id", "label"], "full")
        .join(hits, ["run_id", "label"], "left")
        .fillna(0, subset=["n_true", "n_pred", "tp"])
        .withColumn("p", _ratio(F.col("tp"), F.col("n_pred")))
        .withColumn("r", _ratio(F.col("tp"), F.col("n_true")))
        .withColumn("f", _ratio(F.lit(2.0) * F.col("p") * F.col("r"), F.col("p") + F.col("r")))
    )
    w = F.col("n_true").cast("double")
    return per_label.groupBy("run_id").agg(
        (F.sum(w * F.col("p")) / F.sum(w)).alias("precision"),
        (F.sum(w * F.col("r")) / F.sum(w)).alias("recall"),
        (F.sum(w * F.col("f")) / F.sum(w)).alias("f1"),
    )


def _rates(counts: DataFrame) -> DataFrame:
    return counts.withColumn("fpr", F.try_divide(F.col("fp").cast("double"), F.col("negatives").cast("double"))).withColumn(
        "tpr", F.try_divide(F.col("tp").cast("double"), F.col("positives").cast("double"))
    )


def roc_points(counts: DataFrame) -> DataFrame:
    """All ROC points: the start (position 0, null threshold) and one per distinct score."""
    pts = _rates(counts).select("run_id", "position", "threshold", "fpr", "tpr", "positives", "negatives")
    start = (
        counts.select("run_id", "positives", "negatives")
        .distinct()
        .select(
            "run_id",
            F.lit(0).cast("long").alias("position"),
            F.lit(None).cast("double").alias("threshold"),
            F.when(F.col("negatives") > 0, F.lit(0.0)).alias("fpr"),
            F.when(F.col("positives") > 0, F.lit(0.0)).alias("tpr"),
            "positives",
            "negatives",
        )
    )
    return pts.unionByName(start)


def roc_auc_from_points(points: DataFrame) -> DataFrame:
    paired = neighbour(points, ["run_id"], "position", ["fpr", "tpr"], -1, "_prev").filter(F.col("position") > 0)
    area = (F.col("fpr") - F.col("fpr_prev")) * (F.col("tpr") + F.col("tpr_prev")) / F.lit(2.0)
    return paired.groupBy("run_id").agg(F.sum(area).alias("roc_auc"))


def roc_auc(class_scores: DataFrame, model_runs: DataFrame) -> DataFrame:
    """Trapezoid area under the ROC points of each binary run; null for other classification runs."""
    aucs = roc_auc_from_points(roc_points(sweep_counts(binary_scores(class_scores, model_runs))))
    return classification_runs(model_runs).select("run_id").join(aucs, "run_id", "left")


def roc_curve(class_scores: DataFrame, model_runs: DataFrame) -> DataFrame:
    """ROC points with interior points dropped when both fp and tp are midway between neighbours."""
    return reduced_roc(sweep_counts(binary_scores(class_scores, model_runs)))


def reduced_roc(counts: DataFrame) -> DataFrame:
    last = counts.groupBy("run_id").agg(F.max("position").alias("last"))
    pts = neighbour(counts, ["run_id"], "position", ["fp", "tp"], -1, "_prev")
    pts = neighbour(pts, ["run_id"], "position", ["fp", "tp"], 1, "_next").join(last, "run_id")
    midway = (F.lit(2) * F.col("fp") == F.col("fp_prev") + F.col("fp_next")) & (
        F.lit(2) * F.col("tp") == F.col("tp_prev") + F.col("tp_next")
    )
    keep = (F.col("position") == 1) | (F.col("position") == F.col("last")) | ~F.coalesce(midway, F.lit(False))
    kept = pts.filter(keep).select("run_id", "threshold", "fp", "tp", "positives", "negatives")
    renumbered = ordered_running(kept, ["run_id"], "threshold", descending=True, position="step")
    body = _rates(renumbered).select("run_id", "step", "threshold", "fpr", "tpr")
    start = roc_points(counts).filter(F.col("position") == 0).select(
        "run_id", F.col("position").alias("step"), "threshold", "fpr", "tpr"
    )
    return body.unionByName(start).withColumn("step", F.col("step").cast("int"))


def pr_points(counts: DataFrame) -> DataFrame:
    """(position, threshold, recall, precision) per distinct score plus the end point at position 0."""
    recall = F.when(F.col("positives") == 0, F.lit(1.0)).otherwise(F.col("tp") / F.col("positives"))
    body = counts.select(
        "run_id",
        "position",
        "threshold",
        recall.alias("recall"),
        (F.col("tp") / (F.col("tp") + F.col("fp"))).alias("precision"),
        (F.col("positives") / F.col("rows")).alias("baseline"),
    )
    end = body.select("run_id", "baseline").distinct().select(
        "run_id",
        F.lit(0).cast("long").alias("position"),
        F.lit(None).cast("double").alias("threshold"),
        F.lit(0.0).alias("recall"),
        F.lit(1.0).alias("precision"),
        "baseline",
    )
    return body.unionByName(end)


def pr_curve(class_scores: DataFrame, model_runs: DataFrame) -> DataFrame:
    pts = pr_points(sweep_counts(binary_scores(class_scores, model_runs)))
    return pts.select("run_id", "threshold", "recall", "precision", "baseline")


def pr_auc_from_points(points: DataFrame) -> DataFrame:
    """Trapezoid area along increasing thresholds and then the end point (absolute value)."""
    paired = neighbour(points, ["run_id"], "position", ["recall", "precision"], 1, "_next").filter(
        F.col("recall_next").isNotNull()
    )
    area = (F.col("recall") - F.col("recall_next")) * (F.col("precision") + F.col("precision_next")) / F.lit(2.0)
    return paired.groupBy("run_id").agg(F.abs(F.sum(area)).alias("pr_auc"))


def pr_auc(class_scores: DataFrame, model_runs: DataFrame) -> DataFrame:
    aucs = pr_auc_from_points(pr_points(sweep_counts(binary_scores(class_scores, model_runs))))
    return classification_runs(model_runs).select("run_id").join(aucs, "run_id", "left")


def roc_comparison(class_scores: DataFrame, model_runs: DataFrame) -> DataFrame:
    """Every binary run's ROC points (none dropped) with its AUC and interest/complement classes."""
    return named_roc(roc_points(sweep_counts(binary_scores(class_scores, model_runs))), model_runs)


def named_roc(points: DataFrame, model_runs: DataFrame) -> DataFrame:
    runs = classification_runs(model_runs).filter("is_binary")
    interest = F.col("interest_classes")
    names = runs.select(
        "run_id",
        "model_name",
        F.array_join(F.filter("classes", lambda c: F.array_contains(interest, c)), ", ").alias("interest"),
        F.array_join(F.filter("classes", lambda c: ~F.array_contains(interest, c)), ", ").alias("complement"),
    )
    aucs = broadcast_if_few(roc_auc_from_points(points))
    return (
        points.join(aucs, "run_id")
        .join(broadcast_if_small(names), "run_id")
        .select(
            "run_id",
            "model_name",
            "interest",
            "complement",
            F.col("roc_auc").alias("auc"),
            F.col("position").cast("int").alias("step"),
            "fpr",
            "tpr",
        )
    )


# ---------------------------------------------------------------------------------------------
# Regression runs
# ---------------------------------------------------------------------------------------------


def regression_pairs(value_preds: DataFrame, model_runs: DataFrame) -> DataFrame:
    """Distinct (run, record) value predictions of regression runs, with a predicted-missing flag."""
    runs = broadcast_if_small(regression_runs(model_runs))
    pred = F.col("predicted")
    return (
        value_preds.dropDuplicates(RUN_KEY)
        .join(runs, "run_id")
        .select(
            "run_id",
            "model_name",
            "record_id",
            "actual",
            F.when(F.isnan(pred), F.lit(None)).otherwise(pred).alias("predicted"),
        )
    )


def regression_metrics(value_preds: DataFrame, model_runs: DataFrame) -> DataFrame:
    """n, n_missing, MSE, RMSE, MAE and R² per regression run over rows with a prediction."""
    pairs = regression_pairs(value_preds, model_runs)
    err = F.col("actual") - F.col("predicted")
    n = F.count("predicted")
    sums = (
        pairs.groupBy("run_id", "model_name")
        .agg(
            n.alias("n"),
            F.count_if(F.col("predicted").isNull()).alias("n_missing"),
            F.sum(err * err).alias("sse"),
            F.sum(F.abs(err)).alias("sae"),
            (n * F.var_pop(F.when(F.col("predicted").isNotNull(), F.col("actual")))).alias("sst"),
        )
        .filter("n > 0")
    )
    r2 = F.when(F.col("sst") == 0, F.when(F.col("sse") == 0, F.lit(1.0)).otherwise(F.lit(0.0))).otherwise(
        F.lit(1.0) - F.col("sse") / F.col("sst")
    )
    return sums.select(
        "run_id",
        "model_name",
        F.col("n").cast("long").alias("n"),
        F.col("n_missing").cast("long").alias("n_missing"),
        (F.col("sse") / F.col("n")).alias("mse"),
        F.sqrt(F.col("sse") / F.col("n")).alias("rmse"),
        (F.col("sae") / F.col("n")).alias("mae"),
        r2.alias("r2"),
    )


def _long_metrics(metrics: DataFrame, names: list[str]) -> DataFrame:
    return metrics.unpivot(["run_id", "model_name"], names, "metric", "value")


def metric_extremes(value_preds: DataFrame, model_runs: DataFrame) -> DataFrame:
    """Each run's mse, rmse, mae and r2 with flags for the largest and smallest value over runs."""
    return extremes(regression_metrics(value_preds, model_runs))


def extremes(metrics: DataFrame) -> DataFrame:
    long = _long_metrics(metrics, ["mse", "rmse", "mae", "r2"])
    per_metric = Window.partitionBy("metric")
    return long.select(
        "run_id",
        "model_name",
        "metric",
        "value",
        (F.col("value") == F.max("value").over(per_metric)).alias("is_max"),
        (F.col("value") == F.min("value").over(per_metric)).alias("is_min"),
    )


def error_comparison(value_preds: DataFrame, model_runs: DataFrame) -> DataFrame:
    """RMSE and MAE per run in long form; position orders runs by ascending RMSE, ties by run id."""
    return errors_by_run(regression_metrics(value_preds, model_runs))


def errors_by_run(metrics: DataFrame) -> DataFrame:
    ranked = metrics.withColumn("position", F.row_number().over(Window.orderBy("rmse", "run_id")))
    long = ranked.unpivot(["run_id", "model_name", "position"], ["rmse", "mae"], "metric", "value")
    return long.select("run_id", "model_name", "metric", "value", F.col("position").cast("int").alias("position"))


def actual_vs_predicted(value_preds: DataFrame, model_runs: DataFrame, bins: int = 50) -> DataFrame:
    """Counts on a bins x bins grid of [lo, hi] per run, lo/hi over both actual and predicted."""
    scored = regression_pairs(value_preds, model_runs).filter(F.col("predicted").isNotNull())
    bounds = scored.groupBy("run_id").agg(
        F.least(F.min("actual"), F.min("predicted")).alias("lo"),
        F.greatest(F.max("actual"), F.max("predicted")).alias("hi"),
    )

    def cell(v: Column) -> Column:
        raw = F.floor((v - F.col("lo")) / (F.col("hi") - F.col("lo")) * F.lit(bins)).cast("int") + F.lit(1)
        return F.when(F.col("hi") == F.col("lo"), F.lit(1)).otherwise(F.least(raw, F.lit(bins)))

    return (
        scored.join(broadcast_if_few(bounds), "run_id")
        .groupBy("run_id", cell(F.col("actual")).alias("ax"), cell(F.col("predicted")).alias("py"), "lo", "hi")
        .agg(F.count(F.lit(1)).alias("count"))
        .select("run_id", "ax", "py", "count", "lo", "hi")
    )


# ---------------------------------------------------------------------------------------------
# Leaderboards
# ---------------------------------------------------------------------------------------------


def run_scores(class_scores: DataFrame, value_preds: DataFrame, model_runs: DataFrame) -> DataFrame:
    """(run_id, metric, value): holdout accuracy of classification runs and R² of regression runs."""
    return headline_scores(accuracy(final_predictions(class_scores, model_runs)), regression_metrics(value_preds, model_runs))


def headline_scores(accuracies: DataFrame, metrics: DataFrame) -> DataFrame:
    acc = accuracies.select("run_id", F.lit("accuracy").alias("metric"), F.col("accuracy").alias("value"))
    return acc.unionByName(metrics.select("run_id", F.lit("r2").alias("metric"), F.col("r2").alias("value")))


def leaderboard(class_scores: DataFrame, value_preds: DataFrame, model_runs: DataFrame) -> DataFrame:
    """Runs ranked within (task, target): rank 1 is the highest value, ties to the earlier start."""
    return rank_runs(run_scores(class_scores, value_preds, model_runs), model_runs)


def rank_runs(scores: DataFrame, model_runs: DataFrame) -> DataFrame:
    scored = scores.join(
        model_runs.select("run_id", "model_name", "task", "target", "started_at"), "run_id"
    )
    order = Window.partitionBy("task", "target").orderBy(F.col("value").desc(), F.col("started_at").asc(), F.col("run_id").asc())
    return scored.select(
        "run_id", "model_name", "task", "target", "metric", "value", F.row_number().over(order).cast("int").alias("rank")
    )


def best_model(class_scores: DataFrame, value_preds: DataFrame, model_runs: DataFrame) -> DataFrame:
    board = leaderboard(class_scores, value_preds, model_runs)
    return board.filter(F.col("rank") == 1).select("task", "target", "run_id", "model_name", "value")
