"""Model comparison, tuning and persistence jobs on the loan applications.

A comparison writes its working split once (with a stable row id and label codes), tunes all models
on the shared training rows, their fits side by side, and writes each model's held-out predictions
when it finishes. A rerun over the same folder skips models whose predictions are already
written, so an interrupted job resumes without refitting them. The predictions are stored in the
same shape as earlier runs (a run catalog plus per-record scores), so the leaderboard, curves and
confusion matrices come from the same evaluation code as stored runs.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabsmith.operators import modeling, profile, sampling, tuning
from tabsmith.operators import run_evaluation as ev
from tabsmith.operators.encoding import _label_text, label_codes
from tabsmith.operators.learners import catalog
from tabsmith.operators.learners.catalog import CLASSIFIERS, REGRESSORS
from tabsmith.functions.columns import complete_rows
from tabsmith.plans.loans import BINARY_TARGET, CATEGORICAL, KEY, NUMERIC, PREDICTORS, SEED, VALUE_TARGET, applications, working_rows
from tabsmith.session import path_exists, scratch_path

CLASSIFIER_ORDER = list(CLASSIFIERS)
REGRESSOR_ORDER = list(REGRESSORS)
# Concurrent fits; most learners leave cores idle between their small stages.
SEARCH_PARALLELISM = 8


def _write_split(spark: SparkSession, folder: str, out: str, target: str, stratified: bool) -> DataFrame:
    path = f"{out}/split"
    if not path_exists(spark, f"{path}/_SUCCESS"):
        rows = working_rows(spark, folder, target)
        split = sampling.split_with_folds(rows, target if stratified else None, KEY, 5, SEED)
        split.withColumn("row_id", F.monotonically_increasing_id()).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def _catalog(spark: SparkSession, names: list[str], task: str, target: str, labels: list | None, interest: list[str] | None, metric: str | None):
    base = datetime(2000, 1, 1, tzinfo=timezone.utc)
    rows = []
    for i, name in enumerate(names):
        settings = json.dumps({"cv_folds": 5, "search": "grid", "threshold_metric": metric})
        rows.append((i, task, name, target, labels, interest, task == "classification", settings, base + timedelta(seconds=i)))
    return spark.createDataFrame(
        rows,
        "run_id long, task string, model_name string, target string, classes array<string>, interest_classes array<string>, "
        "has_probabilities boolean, settings string, started_at timestamp",
    )


def _fit_models(train: DataFrame, names: list[str], out: str, grids: dict[str, list[dict]], target: str, folds: int, write: Callable[[str, modeling.FittedModel], None]) -> None:
    """Tune every model that has no predictions yet, refit its best candidate and ``write`` its results.

    The fits of all models start in order and share the cluster. Fold scores are written before a
    model's predictions, which mark it as finished.
    """
    spark = train.sparkSession

    def finish(name: str, search: tuning.Search) -> None:
        _, scores, fitted = search.result()
        rows = [(name, c, tuning.params_map(search.candidates[c]), f, s, reason) for c, f, s, reason in scores]
        schema = "model string, candidate int, params map<string,string>, fold int, score double, failure string"
        spark.createDataFrame(rows, schema).write.mode("overwrite").parquet(f"{out}/fold_scores/{name}")
        fitted.save(f"{out}/models/{name}")
        write(name, fitted)

    with ThreadPoolExecutor(SEARCH_PARALLELISM) as fits, ThreadPoolExecutor(SEARCH_PARALLELISM) as finished:
        running = []
        for name in names:
            if path_exists(spark, f"{out}/predictions/{name}/_SUCCESS"):
                continue
            learner = catalog.spec(name)
            score = tuning.accuracy_score if learner.task == "classification" else tuning.neg_mse_score
            search = tuning.Search(fits, train, name, grids.get(name) or [learner.defaults], NUMERIC, CATEGORICAL, target, KEY[0], folds, score)
            running.append(finished.submit(finish, name, search))
        for done in running:
            done.result()


def _settings(spark: SparkSession, out: str, name: str) -> dict[str, str]:
    """The settings that a finished model was saved with."""
    return json.loads(spark.read.text(f"{out}/models/{name}/meta").first()[0])["params"]


def write_classifier_comparison(
    spark: SparkSession,
    folder: str,
    out: str,
    names: list[str] | None = None,
    target: str = BINARY_TARGET,
    interest: list[str] | None = None,
    threshold_metric: str = "accuracy",
    max_models: int | None = None,
    grids: dict[str, list[dict]] | None = None,
    folds: int = 5,
) -> DataFrame:
    """Split, rebalance per model, tune, pick thresholds and rank all classifiers on one holdout.

    ``grids`` lists the settings to try for each
    (default: its usual settings alone), judged on ``folds`` folds. ``max_models`` stops after so many.
    """
    names = names or CLASSIFIER_ORDER
    split = _write_split(spark, folder, out, target, stratified=True)
    train, test = split.filter(~F.col("is_test")), split.filter(F.col("is_test"))
    labels = label_codes(train, target)
    texts = [_label_text(v) for v in labels]
    interest = interest or [texts[-1]]

    def write(name: str, fitted: modeling.FittedModel) -> None:
        scored = fitted.score(test).select(
            F.lit(names.index(name)).cast("long").alias("run_id"),
            F.col("row_id").alias("record_id"),
            F.col(target).cast("string").alias("actual"),
            F.col("predicted").cast("string").alias("predicted"),
            "probs",
            F.current_timestamp().alias("scored_at"),
        )
        scored.write.mode("overwrite").parquet(f"{out}/predictions/{name}")

    _fit_models(train, names[:max_models], out, grids or {}, target, folds, write)
    done = [n for n in names if path_exists(spark, f"{out}/predictions/{n}/_SUCCESS")]
    runs = _catalog(spark, names, "classification", target, texts, interest, threshold_metric)
    scores = spark.read.parquet(*[f"{out}/predictions/{n}" for n in done])
    final = ev.final_predictions(scores, runs)
    thresholds = ev.optimal_threshold(scores, runs).select("run_id", "threshold")
    board = (
        runs.select("run_id", F.col("model_name").alias("model"))
        .join(ev.accuracy(final), "run_id")
        .join(ev.weighted_prf(final), "run_id")
        .join(ev.roc_auc(scores, runs), "run_id", "left")
        .join(ev.pr_auc(scores, runs), "run_id", "left")
        .join(thresholds, "run_id", "left")
    )
    params = spark.createDataFrame(
        [(i, _settings(spark, out, n)) for i, n in enumerate(names) if n in done], "run_id long, best_params map<string,string>"
    )
    board = board.join(params, "run_id").orderBy(F.col("accuracy").desc(), "run_id")
    board = board.select("model", "accuracy", "precision", "recall", "f1", "roc_auc", "pr_auc", "threshold", "best_params")
    board.write.mode("overwrite").parquet(f"{out}/leaderboard")
    ev.confusion_matrix(final).join(runs.select("run_id", F.col("model_name").alias("model")), "run_id").write.mode("overwrite").partitionBy(
        "model"
    ).parquet(f"{out}/confusion_matrix")
    counts = ev.sweep_counts(ev.binary_scores(scores, runs))
    named = runs.select("run_id", F.col("model_name").alias("model"))
    ev.roc_points(counts).join(named, "run_id").write.mode("overwrite").partitionBy("model").parquet(f"{out}/roc_curve")
    ev.pr_points(counts).join(named, "run_id").write.mode("overwrite").partitionBy("model").parquet(f"{out}/pr_curve")
    board = spark.read.parquet(f"{out}/leaderboard")
    best = board.orderBy(F.col("accuracy").desc()).first()
    if best is not None and path_exists(spark, f"{out}/models/{best['model']}/pipeline"):
        chosen = modeling.load_model(spark, f"{out}/models/{best['model']}")
        chosen.threshold = best["threshold"]
        chosen.save(f"{out}/best_model")
    return board


def write_regressor_comparison(
    spark: SparkSession,
    folder: str,
    out: str,
    names: list[str] | None = None,
    target: str = VALUE_TARGET,
    max_models: int | None = None,
    grids: dict[str, list[dict]] | None = None,
    folds: int = 5,
) -> DataFrame:
    """Split, test target normality, tune and rank all regressors on one holdout.

    Models are fitted as in ``write_classifier_comparison``.
    """
    names = names or REGRESSOR_ORDER
    split = _write_split(spark, folder, out, target, stratified=False)
    train, test = split.filter(~F.col("is_test")), split.filter(F.col("is_test"))
    if not path_exists(spark, f"{out}/normality/_SUCCESS"):
        n, w, p = profile.shapiro_wilk(train, target)
        spark.createDataFrame(
            [(target, n, w, p, bool(p < 0.05), n > 5000)], "target string, n bigint, w double, p_value double, warn boolean, large_n boolean"
        ).write.mode("overwrite").parquet(f"{out}/normality")

    def write(name: str, fitted: modeling.FittedModel) -> None:
        scored = fitted.score(test).select(
            F.lit(names.index(name)).cast("long").alias("run_id"),
            F.col("row_id").alias("record_id"),
            F.col(target).cast("double").alias("actual"),
            F.col("predicted").cast("double").alias("predicted"),
            F.current_timestamp().alias("scored_at"),
        )
        scored.write.mode("overwrite").parquet(f"{out}/predictions/{name}")

    _fit_models(train, names[:max_models], out, grids or {}, target, folds, write)
    done = [n for n in names if path_exists(spark, f"{out}/predictions/{n}/_SUCCESS")]
    runs = _catalog(spark, names, "regression", target, None, None, None)
    preds = spark.read.parquet(*[f"{out}/predictions/{n}" for n in done])
    metrics = ev.regression_metrics(preds, runs)
    params = spark.createDataFrame(
        [(i, _settings(spark, out, n)) for i, n in enumerate(names) if n in done], "run_id long, best_params map<string,string>"
    )
    board = metrics.join(params, "run_id").orderBy(F.col("r2").desc(), "run_id").select(
        F.col("model_name").alias("model"), "mse", "rmse", "mae", "r2", "best_params"
    )
    board.write.mode("overwrite").parquet(f"{out}/leaderboard")
    preds.join(runs.select("run_id", F.col("model_name").alias("model")), "run_id").write.mode("overwrite").partitionBy("model").parquet(
        f"{out}/actual_vs_predicted"
    )
    board = spark.read.parquet(f"{out}/leaderboard")
    best = board.orderBy(F.col("r2").desc()).first()
    if best is not None and path_exists(spark, f"{out}/models/{best['model']}/pipeline"):
        modeling.load_model(spark, f"{out}/models/{best['model']}").save(f"{out}/best_model")
    return board


def compare_classifiers(spark: SparkSession, folder: str) -> DataFrame:
    return write_classifier_comparison(spark, folder, scratch_path(spark, "compare-classifiers"))


def compare_regressors(spark: SparkSession, folder: str) -> DataFrame:
    return write_regressor_comparison(spark, folder, scratch_path(spark, "compare-regressors"))


def write_report_tables(spark: SparkSession, folder: str) -> DataFrame:
    """A classification comparison's tables, partitioned by model; returns what was written."""
    out = scratch_path(spark, "report-tables")
    write_classifier_comparison(spark, folder, out)
    tables = ["split", "leaderboard", "predictions", "confusion_matrix", "roc_curve", "pr_curve"]
    rows = []
    for t in tables:
        path = f"{out}/{t}" if t != "predictions" else f"{out}/predictions/*"
        rows.append((t, f"{out}/{t}", spark.read.parquet(path).count()))
    return spark.createDataFrame(rows, "table string, path string, rows bigint")


def resume_model_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Stop a regression comparison after three models, restart it on the same folder, and return
    the final leaderboard; the fit log shows every model fitted exactly once."""
    out = scratch_path(spark, "resumable-comparison")
    write_regressor_comparison(spark, folder, out, max_models=3)
    board = write_regressor_comparison(spark, folder, out)
    return board.select("model", "mse", "rmse", "mae", "r2")


# ---------------------------------------------------------------------------------------------
# Tuning
# ---------------------------------------------------------------------------------------------

LOGISTIC_GRID = {"C": [0.01, 0.1, 1.0, 10.0, 100.0], "penalty": ["l2"]}
FOREST_GRID = {"n_estimators": [50, 100, 200, 300], "max_features": ["sqrt", "log2", "all"], "min_samples_leaf": [1, 2, 4, 8]}


def write_grid_search(spark: SparkSession, folder: str, out: str) -> DataFrame:
    split = _write_split(spark, folder, out, BINARY_TARGET, stratified=True)
    train = split.filter(~F.col("is_test"))
    candidates = tuning.grid(LOGISTIC_GRID)
    ranked, scores, _ = tuning.search(
        train, "logistic_regression", candidates, NUMERIC, CATEGORICAL, BINARY_TARGET, KEY[0], 5, tuning.accuracy_score
    )
    spark.createDataFrame(scores, "candidate int, fold int, score double, failure string").write.mode("overwrite").parquet(
        f"{out}/fold_scores"
    )
    rows = [(r["candidate"], tuning.params_map(candidates[r["candidate"]]), r["mean"], r["std"], r["rank"], r["rank"] == 1) for r in ranked]
    return spark.createDataFrame(rows, "candidate int, params map<string,string>, mean_score double, std_score double, rank int, refit boolean")


def grid_search(spark: SparkSession, folder: str) -> DataFrame:
    return write_grid_search(spark, folder, scratch_path(spark, "grid-search"))


def write_random_search(spark: SparkSession, folder: str, out: str, n_iter: int = 20) -> DataFrame:
    split = _write_split(spark, folder, out, VALUE_TARGET, stratified=False)
    train = split.filter(~F.col("is_test"))
    candidates = tuning.draw(tuning.grid(FOREST_GRID), n_iter, SEED)
    ranked, scores, _ = tuning.search(
        train, "random_forest_regressor", candidates, NUMERIC, CATEGORICAL, VALUE_TARGET, KEY[0], 5, tuning.neg_mse_score, SEARCH_PARALLELISM
    )
    spark.createDataFrame(scores, "draw int, fold int, score double, failure string").write.mode("overwrite").parquet(
        f"{out}/fold_scores"
    )
    rows = [(r["candidate"], tuning.params_map(candidates[r["candidate"]]), r["mean"], r["rank"], r["rank"] == 1) for r in ranked]
    return spark.createDataFrame(rows, "draw int, params map<string,string>, mean_score double, rank int, refit boolean")


def random_search(spark: SparkSession, folder: str) -> DataFrame:
    return write_random_search(spark, folder, scratch_path(spark, "random-search"))


# ---------------------------------------------------------------------------------------------
# Saved models
# ---------------------------------------------------------------------------------------------


def _best_accuracy_threshold(fitted: modeling.FittedModel, test: DataFrame, target: str) -> float:
    scored = fitted.score(test).select(F.lit(0).cast("long").alias("run_id"), F.col(target).cast("int").alias("y"), F.col("p1").alias("score"))
    swept = ev.with_sweep_metrics(ev.sweep_counts(scored))
    best = swept.agg(F.max(F.struct("accuracy", (-F.col("threshold")).alias("neg_t"))).alias("b")).first()["b"]
    return float(-best["neg_t"])


def save_and_reload_model(spark: SparkSession, folder: str) -> DataFrame:
    """Fit a 300-tree forest, save it with preprocessing, labels and threshold, reload it and score
    the test rows with both."""
    out = scratch_path(spark, "saved-model")
    split = _write_split(spark, folder, out, BINARY_TARGET, stratified=True)
    train, test = split.filter(~F.col("is_test")), split.filter(F.col("is_test"))
    fitted = modeling.fit_model(train, "random_forest_classifier", NUMERIC, CATEGORICAL, BINARY_TARGET, KEY[0])
    fitted.threshold = _best_accuracy_threshold(fitted, test, BINARY_TARGET)
    fitted.save(f"{out}/model")
    before = fitted.decide(test).select("row_id", "app_id", F.col("p1").alias("p1_before"), F.col("decision").cast("int").alias("pred_before"))
    before.write.mode("overwrite").parquet(f"{out}/before")
    reloaded = modeling.load_model(spark.newSession(), f"{out}/model")
    after = reloaded.decide(test).select("row_id", F.col("p1").alias("p1_after"), F.col("decision").cast("int").alias("pred_after"))
    return spark.read.parquet(f"{out}/before").join(after, "row_id").select("app_id", "p1_before", "p1_after", "pred_before", "pred_after")


def score_with_saved_model(spark: SparkSession, folder: str) -> DataFrame:
    """Batch-score every application complete in the predictors with a saved classifier."""
    out = scratch_path(spark, "scoring-model")
    split = _write_split(spark, folder, out, BINARY_TARGET, stratified=True)
    train, test = split.filter(~F.col("is_test")), split.filter(F.col("is_test"))
    fitted = modeling.fit_model(train, "logistic_regression", NUMERIC, CATEGORICAL, BINARY_TARGET, KEY[0])
    fitted.threshold = _best_accuracy_threshold(fitted, test, BINARY_TARGET)
    fitted.save(f"{out}/model")
    model = modeling.load_model(spark.newSession(), f"{out}/model")
    complete = complete_rows(applications(spark, folder), PREDICTORS)
    return model.decide(complete).select("app_id", "p1", F.col("decision").cast("int").alias("predicted"))
