"""Factor analysis and the whole exploration job over the loan applications."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabsmith.functions.columns import complete_rows
from tabsmith.operators import factors as fa
from tabsmith.operators import profile
from tabsmith.plans.loans import CATEGORICAL, KEY, NUMERIC, VALUE_TARGET, applications, working_rows
from tabsmith.session import scratch_path


def _numeric_rows(spark: SparkSession, folder: str) -> DataFrame:
    return complete_rows(applications(spark, folder), NUMERIC)


def _inputs(spark: SparkSession, folder: str) -> tuple[DataFrame, fa.FactorInputs]:
    rows = _numeric_rows(spark, folder)
    return rows, fa.factor_inputs(rows, NUMERIC)


def bartlett_sphericity(spark: SparkSession, folder: str) -> DataFrame:
    _, fi = _inputs(spark, folder)
    chi2, df, p = fa.bartlett(fi)
    return spark.createDataFrame(
        [(fi.n, len(fi.columns), chi2, df, p, bool(p < 0.05))], "n bigint, p int, chi2 double, df int, p_value double, passes boolean"
    )


def kmo(spark: SparkSession, folder: str) -> DataFrame:
    _, fi = _inputs(spark, folder)
    per, overall = fa.kmo(fi)
    rows = [(c, float(v), None) for c, v in zip(fi.columns, per)] + [("overall", overall, fa.kmo_band(overall))]
    return spark.createDataFrame(rows, "column string, kmo double, band string")


def factor_adequacy(spark: SparkSession, folder: str) -> DataFrame:
    _, fi = _inputs(spark, folder)
    v = fa.adequacy(fi)
    return spark.createDataFrame(
        [(v["p"], v["singular"], v["bartlett_p"], v["kmo"], v["proceed"], v["reason"])],
        "p int, singular boolean, bartlett_p double, kmo double, proceed boolean, reason string",
    )


def scree(spark: SparkSession, folder: str) -> DataFrame:
    _, fi = _inputs(spark, folder)
    eig = fa.eigenvalues(fi.corr)
    k = int((eig > 1.0).sum())
    rows = [(i + 1, float(e), bool(e > 1.0), k) for i, e in enumerate(eig)]
    return spark.createDataFrame(rows, "position int, eigenvalue double, above_one boolean, suggested int")


def _loading_rows(fi: fa.FactorInputs, load) -> list[tuple]:
    return [
        (c, j + 1, float(load[i, j]), bool(abs(load[i, j]) > 0.5)) for i, c in enumerate(fi.columns) for j in range(load.shape[1])
    ]


LOADING_SCHEMA = "column string, factor int, loading double, strong boolean"


def factor_loadings(spark: SparkSession, folder: str) -> DataFrame:
    _, fi = _inputs(spark, folder)
    load = fa.rotated_loadings(fi.corr, fa.suggested_factors(fi.corr))
    return spark.createDataFrame(_loading_rows(fi, load), LOADING_SCHEMA)


def factor_variance(spark: SparkSession, folder: str) -> DataFrame:
    _, fi = _inputs(spark, folder)
    load = fa.rotated_loadings(fi.corr, fa.suggested_factors(fi.corr))
    return spark.createDataFrame(fa.factor_variance(load), "factor int, ss_loadings double, pct_variance double, cumulative_pct double")


def factor_scores(spark: SparkSession, folder: str) -> DataFrame:
    rows, fi = _inputs(spark, folder)
    load = fa.rotated_loadings(fi.corr, fa.suggested_factors(fi.corr))
    return fa.factor_scores(rows, fi, load).select("app_id", "scores")


def replace_with_factors(spark: SparkSession, folder: str) -> DataFrame:
    """Regression design table: factor scores in place of the numeric predictors."""
    rows = working_rows(spark, folder, VALUE_TARGET)
    fi = fa.factor_inputs(rows, NUMERIC)
    load = fa.rotated_loadings(fi.corr, fa.suggested_factors(fi.corr))
    return fa.factor_scores(rows, fi, load, out="factors").select("app_id", "factors", *CATEGORICAL, VALUE_TARGET)


def write_factor_analysis(spark: SparkSession, folder: str, out: str) -> DataFrame:
    """Prune, test adequacy, fit rotated factors and write verdict, eigenvalues, loadings,
    explained variance and per-row scores keyed by app_id. Returns the loadings (none if the
    gate fails)."""
    rows = _numeric_rows(spark, folder)
    fit = fa.fit_factors(rows, NUMERIC)
    v = fit.verdict
    spark.createDataFrame(
        [(json.dumps(fit.inputs.columns), v["p"], v["singular"], v["bartlett_p"], v["kmo"], v["proceed"], v["reason"])],
        "columns string, p int, singular boolean, bartlett_p double, kmo double, proceed boolean, reason string",
    ).write.mode("overwrite").parquet(f"{out}/adequacy")
    eig_rows = [(i + 1, float(e), bool(e > 1.0)) for i, e in enumerate(fit.eigen)]
    spark.createDataFrame(eig_rows, "position int, eigenvalue double, above_one boolean").write.mode("overwrite").parquet(
        f"{out}/eigenvalues"
    )
    if fit.loadings is None:
        return spark.createDataFrame([], LOADING_SCHEMA)
    loadings = spark.createDataFrame(_loading_rows(fit.inputs, fit.loadings), LOADING_SCHEMA)
    loadings.write.mode("overwrite").parquet(f"{out}/loadings")
    spark.createDataFrame(fa.factor_variance(fit.loadings), "factor int, ss_loadings double, pct_variance double, cumulative_pct double").write.mode(
        "overwrite"
    ).parquet(f"{out}/variance")
    fa.factor_scores(rows, fit.inputs, fit.loadings).select(*KEY, "scores").write.mode("overwrite").parquet(f"{out}/scores")
    return spark.read.parquet(f"{out}/loadings")


def factor_analysis(spark: SparkSession, folder: str) -> DataFrame:
    return write_factor_analysis(spark, folder, scratch_path(spark, "factor-analysis"))


def write_profile(spark: SparkSession, folder: str, out: str) -> DataFrame:
    """Histograms, category counts, correlations, VIF and factor analysis written as tables.

    Returns one row per written table with its row count.
    """
    df = applications(spark, folder)
    tables = {
        "histogram": profile.histogram(df, NUMERIC),
        "log_histogram": profile.log_histogram(df, NUMERIC),
        "density_curve": profile.density_curve(df, NUMERIC),
        "top_categories": profile.top_categories(df, CATEGORICAL),
        "correlation_matrix": profile.correlation_matrix(df, NUMERIC),
        "vif": profile.vif(df, NUMERIC),
        "vif_flags": profile.vif_flags(df, NUMERIC, CATEGORICAL),
    }
    counts = []
    for name, t in tables.items():
        t.write.mode("overwrite").parquet(f"{out}/{name}")
        counts.append((name, spark.read.parquet(f"{out}/{name}").count()))
    loadings = write_factor_analysis(spark, folder, f"{out}/factors")
    counts.append(("factor_loadings", loadings.count()))
    return spark.createDataFrame(counts, "table string, rows bigint").withColumn("folder", F.lit(out))


def profile_table(spark: SparkSession, folder: str) -> DataFrame:
    return write_profile(spark, folder, scratch_path(spark, "profile"))
