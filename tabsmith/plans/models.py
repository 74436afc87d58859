"""Single-model jobs on the loan applications: fit on a seeded 80/20 split, score the test rows.

Classifiers predict ``defaulted`` (stratified split, per-learner imbalance treatment);
regressors predict ``rate_offered`` (plain split). Each returns one row per test row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabsmith.operators import modeling, sampling
from tabsmith.operators.importance import permutation_importance
from tabsmith.plans.loans import BINARY_TARGET, CATEGORICAL, KEY, MULTI_TARGET, NUMERIC, SEED, VALUE_TARGET, working_rows
from tabsmith.session import materialize


def class_split(spark: SparkSession, folder: str, target: str = BINARY_TARGET) -> DataFrame:
    return sampling.stratified_split(working_rows(spark, folder, target), target, KEY, SEED)


def value_split(spark: SparkSession, folder: str) -> DataFrame:
    return sampling.holdout_split(working_rows(spark, folder, VALUE_TARGET), KEY, SEED)


def classifier_predictions(spark: SparkSession, folder: str, name: str, params: dict | None = None) -> DataFrame:
    split = class_split(spark, folder)
    fitted = modeling.fit_model(split.filter(~F.col("is_test")), name, NUMERIC, CATEGORICAL, BINARY_TARGET, KEY[0], params)
    scored = fitted.score(split.filter(F.col("is_test")))
    return scored.select(
        "app_id", F.col(BINARY_TARGET).alias("actual"), F.col("predicted").cast("int").alias("predicted"), F.col("p1").cast("double").alias("p1")
    )


def regressor_predictions(spark: SparkSession, folder: str, name: str, params: dict | None = None) -> DataFrame:
    split = value_split(spark, folder)
    fitted = modeling.fit_model(split.filter(~F.col("is_test")), name, NUMERIC, CATEGORICAL, VALUE_TARGET, KEY[0], params)
    scored = fitted.score(split.filter(F.col("is_test")))
    return scored.select("app_id", F.col(VALUE_TARGET).alias("actual"), F.col("predicted").cast("double").alias("predicted"))


def sgd_classifier(spark: SparkSession, folder: str) -> DataFrame:
    return classifier_predictions(spark, folder, "sgd_classifier")


def logistic_regression(spark: SparkSession, folder: str) -> DataFrame:
    return classifier_predictions(spark, folder, "logistic_regression")


def decision_tree_classifier(spark: SparkSession, folder: str) -> DataFrame:
    return classifier_predictions(spark, folder, "decision_tree_classifier")


def random_forest_classifier(spark: SparkSession, folder: str) -> DataFrame:
    return classifier_predictions(spark, folder, "random_forest_classifier")


def gradient_boosting_classifier(spark: SparkSession, folder: str) -> DataFrame:
    return classifier_predictions(spark, folder, "gradient_boosting_classifier")


def depthwise_boosting_classifier(spark: SparkSession, folder: str) -> DataFrame:
    return classifier_predictions(spark, folder, "depthwise_boosting_classifier")


def svm_classifier(spark: SparkSession, folder: str) -> DataFrame:
    return classifier_predictions(spark, folder, "svm_classifier")


def knn_classifier(spark: SparkSession, folder: str) -> DataFrame:
    return classifier_predictions(spark, folder, "knn_classifier")


def gaussian_nb(spark: SparkSession, folder: str) -> DataFrame:
    return classifier_predictions(spark, folder, "gaussian_nb")


def leafwise_boosting_classifier(spark: SparkSession, folder: str) -> DataFrame:
    return classifier_predictions(spark, folder, "leafwise_boosting_classifier")


def linear_regression(spark: SparkSession, folder: str) -> DataFrame:
    return regressor_predictions(spark, folder, "linear_regression")


def decision_tree_regressor(spark: SparkSession, folder: str) -> DataFrame:
    return regressor_predictions(spark, folder, "decision_tree_regressor")


def random_forest_regressor(spark: SparkSession, folder: str) -> DataFrame:
    return regressor_predictions(spark, folder, "random_forest_regressor")


def gradient_boosting_regressor(spark: SparkSession, folder: str) -> DataFrame:
    return regressor_predictions(spark, folder, "gradient_boosting_regressor")


def depthwise_boosting_regressor(spark: SparkSession, folder: str) -> DataFrame:
    return regressor_predictions(spark, folder, "depthwise_boosting_regressor")


def svm_regressor(spark: SparkSession, folder: str) -> DataFrame:
    return regressor_predictions(spark, folder, "svm_regressor")


def knn_regressor(spark: SparkSession, folder: str) -> DataFrame:
    return regressor_predictions(spark, folder, "knn_regressor")


def leafwise_boosting_regressor(spark: SparkSession, folder: str) -> DataFrame:
    return regressor_predictions(spark, folder, "leafwise_boosting_regressor")


def predict_proba(spark: SparkSession, folder: str) -> DataFrame:
    """Five-class probabilities of risk grade from a best-leaf-first booster with class weights."""
    split = class_split(spark, folder, MULTI_TARGET)
    fitted = modeling.fit_model(
        split.filter(~F.col("is_test")), "leafwise_boosting_classifier", NUMERIC, CATEGORICAL, MULTI_TARGET, KEY[0], rebalance="class_weight"
    )
    scored = fitted.score(split.filter(F.col("is_test")))
    return scored.select("app_id", F.col(MULTI_TARGET).alias("actual"), "probs", F.col("predicted").cast("string").alias("predicted"))


def feature_importance(spark: SparkSession, folder: str) -> DataFrame:
    """How much each predictor contributes to a forest's ranking of held-out applications by default risk."""
    split = materialize(class_split(spark, folder).withColumn("row_id", F.monotonically_increasing_id()))
    fitted = modeling.fit_model(split.where("NOT is_test"), "random_forest_classifier", NUMERIC, CATEGORICAL, BINARY_TARGET, KEY[0])
    return permutation_importance(fitted, split.where("is_test"), [*NUMERIC, *CATEGORICAL], "row_id")
