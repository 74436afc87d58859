"""Column roles, problem type, missing values and predictor pruning."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabsmith.functions.columns import (
    FRACTIONAL_TYPES,
    INTEGRAL_TYPES,
    TEMPORAL_TYPES,
    clean_value,
    complete_rows,
    missing,
)
from tabsmith.functions.moments import moments


def _spark(df: DataFrame) -> SparkSession:
    return df.sparkSession


def column_roles(df: DataFrame) -> DataFrame:
    """(column, data_type, role): numeric for integer and floating types, categorical for text,
    booleans and timestamps (used as their text), unsupported for nested types."""
    rows = []
    for f in df.schema.fields:
        dt = f.dataType
        if isinstance(dt, INTEGRAL_TYPES + FRACTIONAL_TYPES):
            role = "numeric"
        elif isinstance(dt, (T.StringType, T.BooleanType) + TEMPORAL_TYPES):
            role = "categorical"
        else:
            role = "unsupported"
        rows.append((f.name, dt.simpleString(), role))
    return _spark(df).createDataFrame(rows, "column string, data_type string, role string")


def _distinct_values(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """(i, n, n_distinct, lo, hi) of the i-th column: all rows, distinct values and the range of whole numbers.

    Every column is grouped by itself, so that no task holds whole rows for each of their values.
    """

    def one(i: int, c: str) -> DataFrame:
        whole = isinstance(df.schema[c].dataType, INTEGRAL_TYPES)
        values = df.select(clean_value(df, c).alias("v")).groupBy("v").agg(F.count(F.lit(1)).alias("n"))
        ends = [(f("v") if whole else F.lit(None)).cast("long").alias(name) for f, name in ((F.min, "lo"), (F.max, "hi"))]
        return values.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.count("v").alias("n_distinct"), *ends).select(F.lit(i).alias("i"), "*")

    return reduce(DataFrame.unionAll, [one(i, c) for i, c in enumerate(cols)])


def detect_problem_type(
    df: DataFrame, columns: Sequence[str] | None = None, max_classes: int = 20, max_unique_fraction: float = 0.1
) -> DataFrame:
    """(column, problem_type, n_distinct, n_rows) for each candidate target column.

    Rules, in order: no non-null value → unsupported; text or boolean → classification;
    temporal → unsupported; integers within {0, 1} or exactly 0..k-1 → classification; numeric
    with at most ``max_classes`` distinct values that are at most ``max_unique_fraction`` of the
    rows → classification; otherwise regression.
    """
    cols = list(columns) if columns is not None else df.columns
    stats = {r["i"]: r for r in _distinct_values(df, cols).collect()} if cols else {}
    n_rows = stats[0]["n"] if cols else 0
    out = []
    for i, c in enumerate(cols):
        dt = df.schema[c].dataType
        nd = stats[i]["n_distinct"]
        if nd == 0:
            kind = "unsupported"
        elif isinstance(dt, (T.StringType, T.BooleanType)):
            kind = "classification"
        elif isinstance(dt, TEMPORAL_TYPES):
            kind = "unsupported"
        elif isinstance(dt, INTEGRAL_TYPES + FRACTIONAL_TYPES):
            kind = "regression"
            if isinstance(dt, INTEGRAL_TYPES):
                lo, hi = stats[i]["lo"], stats[i]["hi"]
                if (lo >= 0 and hi <= 1) or (lo == 0 and hi == nd - 1):
                    kind = "classification"
            if kind == "regression" and nd <= max_classes and nd / n_rows <= max_unique_fraction:
                kind = "classification"
        else:
            kind = "unsupported"
        out.append((c, kind, nd, n_rows))
    return _spark(df).createDataFrame(out, "column string, problem_type string, n_distinct bigint, n_rows bigint")


def missing_report(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Per chosen column its missing count, plus rows before, after and removed by dropping
    incomplete rows, from one aggregate."""
    any_missing = F.lit(False)
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, c in enumerate(columns):
        aggs.append(F.count_if(missing(df, c)).alias(f"m{i}"))
        any_missing = any_missing | missing(df, c)
    aggs.append(F.count_if(any_missing).alias("_incomplete"))
    s = df.agg(*aggs).first()
    before, incomplete = int(s["_rows"]), int(s["_incomplete"])
    rows = [(c, int(s[f"m{i}"]), before, before - incomplete, incomplete) for i, c in enumerate(columns)]
    return _spark(df).createDataFrame(
        rows, "column string, n_null bigint, rows_before bigint, rows_after bigint, rows_removed bigint"
    )


def drop_incomplete_rows(df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """Rows complete in ``columns`` (NaN counts as missing), projected to ``keep`` + ``columns``."""
    return complete_rows(df, list(columns)).select(*keep, *columns)


def drop_constant_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """(column, n_distinct, keep) on the rows complete in all ``columns``; keep when it varies."""
    rows = complete_rows(df, list(columns))
    s = rows.agg(*[F.count_distinct(c).alias(f"d{i}") for i, c in enumerate(columns)]).first()
    out = [(c, int(s[f"d{i}"]), int(s[f"d{i}"]) > 1) for i, c in enumerate(columns)]
    return _spark(df).createDataFrame(out, "column string, n_distinct bigint, keep boolean")


def correlated_column_flags(corr: np.ndarray, threshold: float = 0.95) -> list[tuple[float | None, bool]]:
    """For each column j: (largest abs(r) with an earlier column, dropped?). Dropped when any earlier
    column, dropped or not, has abs(r) above ``threshold``."""
    out = []
    for j in range(corr.shape[0]):
        prior = [abs(corr[i, j]) for i in range(j) if np.isfinite(corr[i, j])]
        mx = max(prior) if prior else None
        out.append((None if mx is None else float(mx), bool(mx is not None and mx > threshold)))
    return out


def drop_correlated_columns(df: DataFrame, columns: Sequence[str], threshold: float = 0.95) -> DataFrame:
    """(column, position, max_abs_r, dropped) on rows complete in ``columns``, in the given order."""
    m = moments(complete_rows(df, list(columns)), list(columns))
    flags = correlated_column_flags(m.correlation(), threshold)
    out = [(c, i + 1, mx, dropped) for i, (c, (mx, dropped)) in enumerate(zip(columns, flags))]
    return _spark(df).createDataFrame(out, "column string, position int, max_abs_r double, dropped boolean")
