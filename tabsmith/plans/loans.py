"""The loan-application modelling table: its predictors, targets and the preparation queries.

Each query function takes (spark, folder) where the folder holds ``applications.parquet``.
Rows with the same ``app_id`` are exact copies (a file loaded twice); they are kept and counted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabsmith.functions.columns import complete_rows
from tabsmith.operators import encoding, monitoring, prepare, profile, sampling
from tabsmith.session import scratch_path
from tabsmith.sources.tables import read_table

NUMERIC = [
    "age",
    "income",
    "income_monthly",
    "loan_amount",
    "term_months",
    "monthly_payment",
    "debt_ratio",
    "credit_score",
    "n_accounts",
    "form_version",
]
CATEGORICAL = ["channel", "region", "employment", "purpose", "has_cosigner"]
PREDICTORS = NUMERIC + CATEGORICAL
KEY = ["app_id"]
SEED = 42
CLASS_TARGETS = ["defaulted", "risk_grade"]
BINARY_TARGET = "defaulted"
MULTI_TARGET = "risk_grade"
VALUE_TARGET = "rate_offered"


def applications(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "applications")


def working_rows(spark: SparkSession, folder: str, target: str, predictors: list[str] = PREDICTORS) -> DataFrame:
    """app_id, predictors and target on rows complete in all of them (NaN counts as missing)."""
    return prepare.drop_incomplete_rows(applications(spark, folder), predictors + [target], keep=KEY)


def column_roles(spark: SparkSession, folder: str) -> DataFrame:
    return prepare.column_roles(applications(spark, folder))


def detect_problem_type(spark: SparkSession, folder: str) -> DataFrame:
    df = applications(spark, folder)
    return prepare.detect_problem_type(df, [c for c in df.columns if c != "notes"])


def missing_report(spark: SparkSession, folder: str) -> DataFrame:
    return prepare.missing_report(applications(spark, folder), PREDICTORS + [BINARY_TARGET])


def drop_incomplete_rows(spark: SparkSession, folder: str) -> DataFrame:
    return working_rows(spark, folder, VALUE_TARGET)


def drop_constant_columns(spark: SparkSession, folder: str) -> DataFrame:
    return prepare.drop_constant_columns(applications(spark, folder), NUMERIC)


def numeric_without_constants(spark: SparkSession, folder: str) -> list[str]:
    flags = drop_constant_columns(spark, folder).collect()
    keep = {r["column"] for r in flags if r["keep"]}
    return [c for c in NUMERIC if c in keep]


def drop_correlated_columns(spark: SparkSession, folder: str) -> DataFrame:
    df = applications(spark, folder)
    cols = numeric_without_constants(spark, folder)
    return prepare.drop_correlated_columns(df, cols)


def standardize(spark: SparkSession, folder: str) -> DataFrame:
    return encoding.fit_standardization(working_rows(spark, folder, BINARY_TARGET), NUMERIC)


def one_hot(spark: SparkSession, folder: str) -> DataFrame:
    return encoding.fit_one_hot(working_rows(spark, folder, BINARY_TARGET), CATEGORICAL)


def encode_labels(spark: SparkSession, folder: str) -> DataFrame:
    return encoding.encode_labels(applications(spark, folder), CLASS_TARGETS)


def fit_preprocessing(spark: SparkSession, folder: str) -> DataFrame:
    rows = working_rows(spark, folder, BINARY_TARGET)
    model = encoding.TablePreprocessor(numericCols=NUMERIC, categoricalCols=CATEGORICAL, scaleNumeric=True, dropFirst=True).fit(rows)
    return model.transform(rows).select("app_id", BINARY_TARGET, F.col("features_array").alias("features"))


def holdout_split(spark: SparkSession, folder: str) -> DataFrame:
    rows = working_rows(spark, folder, VALUE_TARGET)
    return sampling.holdout_split(rows, KEY, SEED).select("app_id", "is_test")


def stratified_split(spark: SparkSession, folder: str) -> DataFrame:
    rows = working_rows(spark, folder, BINARY_TARGET)
    return sampling.stratified_split(rows, BINARY_TARGET, KEY, SEED).select("app_id", BINARY_TARGET, "is_test")


def kfold(spark: SparkSession, folder: str) -> DataFrame:
    rows = working_rows(spark, folder, VALUE_TARGET)
    return sampling.kfold(rows, KEY, 5, SEED).select("app_id", "fold")


def stratified_kfold(spark: SparkSession, folder: str) -> DataFrame:
    rows = working_rows(spark, folder, MULTI_TARGET)
    return sampling.stratified_kfold(rows, MULTI_TARGET, KEY, 5, SEED).select("app_id", MULTI_TARGET, "fold")


def _labelled(spark: SparkSession, folder: str, target: str) -> DataFrame:
    return applications(spark, folder).filter(F.col(target).isNotNull())


def balanced_class_weights(spark: SparkSession, folder: str) -> DataFrame:
    return sampling.balanced_class_weights(_labelled(spark, folder, MULTI_TARGET), MULTI_TARGET)


def positive_class_weight(spark: SparkSession, folder: str) -> DataFrame:
    return sampling.positive_class_weight(_labelled(spark, folder, BINARY_TARGET), BINARY_TARGET)


def undersample(spark: SparkSession, folder: str) -> DataFrame:
    rows = _labelled(spark, folder, BINARY_TARGET)
    return sampling.undersample(rows, BINARY_TARGET, KEY, SEED).select("app_id", BINARY_TARGET)


def detect_imbalance(spark: SparkSession, folder: str) -> DataFrame:
    return sampling.detect_imbalance(applications(spark, folder), CLASS_TARGETS, KEY, SEED)


def rebalance(spark: SparkSession, folder: str) -> DataFrame:
    return sampling.rebalance(detect_imbalance(spark, folder))


def class_distribution(spark: SparkSession, folder: str) -> DataFrame:
    from tabsmith.operators.profile import class_distribution as dist

    return dist(applications(spark, folder), CLASS_TARGETS)


WORKING_COLUMNS = ["app_id"] + PREDICTORS + [BINARY_TARGET, "is_test", "fold"]


def working_table(spark: SparkSession, folder: str, target: str = BINARY_TARGET, k: int = 5) -> DataFrame:
    """Complete rows with a stratified 80/20 holdout (is_test) and training folds (fold)."""
    rows = working_rows(spark, folder, target)
    return sampling.split_with_folds(rows, target, KEY, k, SEED)


def write_working_table(spark: SparkSession, folder: str, out: str, target: str = BINARY_TARGET, k: int = 5) -> DataFrame:
    """Write the working table and a row-count record (rows before, after and removed).

    Every model of one comparison reads this one table, so all of them share the split.
    """
    before = applications(spark, folder).count()
    table = working_table(spark, folder, target, k).select("app_id", *PREDICTORS, target, "is_test", "fold")
    table.write.mode("overwrite").parquet(f"{out}/working_table")
    stored = spark.read.parquet(f"{out}/working_table")
    after = stored.count()
    spark.createDataFrame([(before, after, before - after)], "rows_before long, rows_after long, rows_removed long").write.mode(
        "overwrite"
    ).parquet(f"{out}/row_counts")
    return stored


def prepare_working_table(spark: SparkSession, folder: str) -> DataFrame:
    return write_working_table(spark, folder, scratch_path(spark, "working-table"))


# ---------------------------------------------------------------------------------------------
# Exploration of the predictors
# ---------------------------------------------------------------------------------------------


def histogram(spark: SparkSession, folder: str) -> DataFrame:
    return profile.histogram(applications(spark, folder), NUMERIC)


def log_histogram(spark: SparkSession, folder: str) -> DataFrame:
    return profile.log_histogram(applications(spark, folder), NUMERIC)


def density_curve(spark: SparkSession, folder: str) -> DataFrame:
    return profile.density_curve(applications(spark, folder), NUMERIC)


def top_categories(spark: SparkSession, folder: str) -> DataFrame:
    return profile.top_categories(applications(spark, folder), CATEGORICAL)


def correlation_matrix(spark: SparkSession, folder: str) -> DataFrame:
    return profile.correlation_matrix(applications(spark, folder), NUMERIC)


def vif(spark: SparkSession, folder: str) -> DataFrame:
    return profile.vif(applications(spark, folder), NUMERIC)


def vif_flags(spark: SparkSession, folder: str) -> DataFrame:
    return profile.vif_flags(applications(spark, folder), NUMERIC, CATEGORICAL)


def target_normality(spark: SparkSession, folder: str) -> DataFrame:
    """Shapiro–Wilk on the training rows of the regression target; a warning only."""
    rows = applications(spark, folder).filter(F.col(VALUE_TARGET).isNotNull() & ~F.isnan(VALUE_TARGET))
    train = sampling.holdout_split(rows.select("app_id", VALUE_TARGET), KEY, SEED).filter(~F.col("is_test"))
    n, w, p = profile.shapiro_wilk(train, VALUE_TARGET)
    return spark.createDataFrame(
        [(VALUE_TARGET, n, w, p, bool(p < 0.05), n > 5000)],
        "target string, n bigint, w double, p_value double, warn boolean, large_n boolean",
    )


def summary_statistics(spark: SparkSession, folder: str) -> DataFrame:
    return profile.summary_statistics(applications(spark, folder), NUMERIC, CATEGORICAL)


def predictor_drift(spark: SparkSession, folder: str) -> DataFrame:
    """How far each predictor's values have moved in every month's load since the load before."""
    rows = applications(spark, folder).dropDuplicates(KEY)
    month = F.trunc(monitoring.utc_date(rows, "loaded_at"), "month")
    return monitoring.load_drift(rows.withColumn("month", month), "month", NUMERIC, CATEGORICAL)
