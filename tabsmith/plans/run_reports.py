"""Reports over stored model runs, read from a folder holding model_runs, class_scores and value_preds.

Each function takes (spark, folder) and returns a DataFrame; ``evaluate_model_runs`` writes
every report as a table.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabsmith.operators import run_evaluation as ev
from tabsmith.operators.monitoring import segment_accuracy
from tabsmith.session import scratch_path
from tabsmith.sources.tables import read_table


def _inputs(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    return (
        read_table(spark, folder, "model_runs"),
        read_table(spark, folder, "class_scores"),
        read_table(spark, folder, "value_preds"),
    )


def leaderboard(spark: SparkSession, folder: str) -> DataFrame:
    runs, scores, preds = _inputs(spark, folder)
    return ev.leaderboard(scores, preds, runs)


def best_model(spark: SparkSession, folder: str) -> DataFrame:
    runs, scores, preds = _inputs(spark, folder)
    return ev.best_model(scores, preds, runs)


def metric_extremes(spark: SparkSession, folder: str) -> DataFrame:
    runs, _, preds = _inputs(spark, folder)
    return ev.metric_extremes(preds, runs)


def error_comparison(spark: SparkSession, folder: str) -> DataFrame:
    runs, _, preds = _inputs(spark, folder)
    return ev.error_comparison(preds, runs)


def regression_metrics(spark: SparkSession, folder: str) -> DataFrame:
    runs, _, preds = _inputs(spark, folder)
    return ev.regression_metrics(preds, runs)


def actual_vs_predicted(spark: SparkSession, folder: str) -> DataFrame:
    runs, _, preds = _inputs(spark, folder)
    return ev.actual_vs_predicted(preds, runs)


def roc_comparison(spark: SparkSession, folder: str) -> DataFrame:
    runs, scores, _ = _inputs(spark, folder)
    return ev.roc_comparison(scores, runs)


def threshold_sweep(spark: SparkSession, folder: str) -> DataFrame:
    runs, scores, _ = _inputs(spark, folder)
    return ev.threshold_sweep(scores, runs)


def optimal_threshold(spark: SparkSession, folder: str) -> DataFrame:
    runs, scores, _ = _inputs(spark, folder)
    return ev.optimal_threshold(scores, runs)


def apply_threshold(spark: SparkSession, folder: str) -> DataFrame:
    runs, scores, _ = _inputs(spark, folder)
    return ev.final_predictions(scores, runs)


def accuracy(spark: SparkSession, folder: str) -> DataFrame:
    runs, scores, _ = _inputs(spark, folder)
    return ev.accuracy(ev.final_predictions(scores, runs))


def weighted_prf(spark: SparkSession, folder: str) -> DataFrame:
    runs, scores, _ = _inputs(spark, folder)
    return ev.weighted_prf(ev.final_predictions(scores, runs))


def confusion_matrix(spark: SparkSession, folder: str) -> DataFrame:
    runs, scores, _ = _inputs(spark, folder)
    return ev.confusion_matrix(ev.final_predictions(scores, runs))


def roc_curve(spark: SparkSession, folder: str) -> DataFrame:
    runs, scores, _ = _inputs(spark, folder)
    return ev.roc_curve(scores, runs)


def roc_auc(spark: SparkSession, folder: str) -> DataFrame:
    runs, scores, _ = _inputs(spark, folder)
    return ev.roc_auc(scores, runs)


def pr_curve(spark: SparkSession, folder: str) -> DataFrame:
    runs, scores, _ = _inputs(spark, folder)
    return ev.pr_curve(scores, runs)


def pr_auc(spark: SparkSession, folder: str) -> DataFrame:
    runs, scores, _ = _inputs(spark, folder)
    return ev.pr_auc(scores, runs)


def binarize_interest_classes(spark: SparkSession, folder: str) -> DataFrame:
    runs, scores, _ = _inputs(spark, folder)
    return ev.binarize_interest_classes(scores, runs, keep_repeats=True)


def write_run_evaluation(spark: SparkSession, folder: str, out: str) -> DataFrame:
    """Compute and write every metric, curve, confusion matrix and leaderboard of the stored runs.

    ``out`` is a new folder. The sweep counts, final predictions and regression metrics are written
    first and every later table is made from them, so the raw scores are read twice in all.
    Returns each written table's name, path and number of rows.
    """
    runs, scores, preds = _inputs(spark, folder)
    written = []

    def write(name: str, table: DataFrame) -> DataFrame:
        table.write.parquet(f"{out}/{name}")
        written.append(name)
        return spark.read.parquet(f"{out}/{name}")

    counts = write("sweep_counts", ev.sweep_counts(ev.binary_scores(scores, runs)))
    final = write("predictions", ev.final_predictions(scores, runs, counts))
    metrics = write("regression_metrics", ev.regression_metrics(preds, runs))
    roc, pr = ev.roc_points(counts), ev.pr_points(counts)
    parts = [
        ev.weighted_prf(final),
        ev.optimal_threshold(scores, runs, counts).select("run_id", "threshold"),
        ev.roc_auc_from_points(roc),
        ev.pr_auc_from_points(pr),
    ]
    per_run = ev.accuracy(final).select("run_id", "accuracy")
    for part in parts:
        per_run = per_run.join(part, "run_id", "left")
    per_run = write("class_metrics", per_run.select("run_id", "threshold", "accuracy", "precision", "recall", "f1", "roc_auc", "pr_auc"))
    write("confusion_matrix", ev.confusion_matrix(final))
    write("threshold_sweep", ev.with_sweep_metrics(counts).select("run_id", "threshold", "precision", "recall", "accuracy", "f1"))
    write("roc_curve", ev.reduced_roc(counts))
    write("roc_comparison", ev.named_roc(roc, runs))
    write("pr_curve", pr.drop("position"))
    write("actual_vs_predicted", ev.actual_vs_predicted(preds, runs))
    write("metric_extremes", ev.extremes(metrics))
    write("error_comparison", ev.errors_by_run(metrics))
    board = write("leaderboard", ev.rank_runs(ev.headline_scores(per_run, metrics), runs))
    write("best_model", board.where("rank = 1").select("task", "target", "run_id", "model_name", "value"))
    rows = [(name, f"{out}/{name}", spark.read.parquet(f"{out}/{name}").count()) for name in written]
    return spark.createDataFrame(rows, "table string, path string, rows bigint")


def evaluate_model_runs(spark: SparkSession, folder: str) -> DataFrame:
    """The whole evaluation job, written under a fresh folder of the checkpoint root."""
    return write_run_evaluation(spark, folder, scratch_path(spark, "run-evaluation"))


#: The tables of the evaluation job that describe single runs.
RUN_TABLES = ["predictions", "class_metrics", "confusion_matrix", "threshold_sweep", "roc_curve", "pr_curve", "regression_metrics", "leaderboard"]


def evaluation_rows_by_run(spark: SparkSession, folder: str) -> DataFrame:
    """Run the whole evaluation job and count each run's rows in the tables it wrote."""
    out = scratch_path(spark, "run-evaluation")
    write_run_evaluation(spark, folder, out)
    parts = [spark.read.parquet(f"{out}/{t}").groupBy("run_id").agg(F.count(F.lit(1)).alias("n_rows")).select(F.lit(t).alias("table_name"), "run_id", "n_rows") for t in RUN_TABLES]
    return reduce(DataFrame.unionByName, parts)


def segment_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Each run's label accuracy by channel, region and branch of the applications it was tried on."""
    people = read_table(spark, folder, "applications")
    return segment_accuracy(read_table(spark, folder, "class_scores"), people, "app_id", ["channel", "region"], ["branch_id"])
