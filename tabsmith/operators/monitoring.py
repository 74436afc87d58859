"""Checks before a saved model is used again: accuracy by segment and drift between loads."""

from __future__ import annotations

import unicodedata
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabsmith.functions.columns import clean_value, field_type
from tabsmith.functions.joins import broadcast_if_few
from tabsmith.functions.ordering import ordered_running
from tabsmith.session import materialize, ship_package

MISSING = "(missing)"


def segment_accuracy(class_scores: DataFrame, records: DataFrame, key: str, spelled: Sequence[str], plain: Sequence[str] = ()) -> DataFrame:
    """Label accuracy of each run by segments of the records it was tried on.

    A segment is a record's value in one of the columns. Values of ``spelled`` columns fall together
    if they differ only in surrounding white space, case or composed letters; ``plain`` ones are
    taken as they are. Null and empty values and scores without a record are ``(missing)``.
    Repeated rows of a run and record, or of a record, count once.
    """

    def same_spelling(values: pd.Series) -> pd.Series:
        return values.map(lambda v: unicodedata.normalize("NFC", v.strip().lower()), na_action="ignore")

    ship_package(class_scores.sparkSession)
    tried = class_scores.dropDuplicates(["run_id", "record_id"]).select("run_id", F.col("record_id").alias(key), (F.col("predicted") == F.col("actual")).cast("long").alias("hit"))
    known = records.dropDuplicates([key]).select(key, *[F.col(c).cast("string").alias(c) for c in (*spelled, *plain)])
    cells = F.array(*[F.struct(F.lit(c).alias("dimension"), F.lit(c in spelled).alias("spelled"), F.col(c).alias("segment")) for c in (*spelled, *plain)])
    counts = tried.join(known, key, "left").select("run_id", "hit", F.explode(cells).alias("cell")).groupBy("run_id", "cell").agg(F.count(F.lit(1)).alias("n"), F.sum("hit").alias("hits"))
    # Few rows are left by now, so the spelling is settled here and not record by record.
    tidy = F.pandas_udf(same_spelling, "string")(F.col("cell.segment"))
    named = counts.select("run_id", "cell.dimension", F.when(F.col("cell.spelled"), tidy).otherwise(F.col("cell.segment")).alias("segment"), "n", "hits")
    segments = named.groupBy("run_id", "dimension", F.coalesce(F.nullif("segment", F.lit("")), F.lit(MISSING)).alias("segment")).agg(F.sum("n").alias("n"), F.sum("hits").alias("hits"))
    whole = Window.partitionBy("run_id", "dimension")
    return segments.select("run_id", "dimension", "segment", "n", (F.col("hits") / F.col("n")).alias("accuracy"), (F.sum("hits").over(whole) / F.sum("n").over(whole)).alias("run_accuracy"))


def utc_date(df: DataFrame, column: str) -> Column:
    """The UTC date of a timestamp, whatever the session's time zone."""
    if isinstance(field_type(df, column), T.TimestampNTZType):
        return F.to_date(column)
    return F.date_from_unix_date(F.floor(F.unix_seconds(column) / 86400).cast("int"))


def load_drift(rows: DataFrame, load: str, numeric: Sequence[str], categorical: Sequence[str]) -> DataFrame:
    """Compare every load's columns with the latest earlier load.

    Returns for each load but the first and each column ``n`` (rows), ``null_share``,
    ``earlier_null_share`` and ``distance`` from 0 (same distribution) to 1 (nothing in common): for
    numbers the largest gap between the two cumulative distributions, for categories half the
    sum of the differences between shares. It is null if either load has no value. NaN is null.
    """

    def counted(columns: Sequence[str], kind: str) -> DataFrame:
        cells = F.array(*[F.struct(F.lit(c).alias("column"), clean_value(rows, c).cast(kind).alias("value")) for c in columns])
        return materialize(rows.select(load, F.explode(cells).alias("cell")).groupBy(load, "cell.column", "cell.value").agg(F.count(F.lit(1)).alias("n")))

    numbers, texts = counted(numeric, "double"), counted(categorical, "string")
    loads = numbers.select(load).distinct()
    pairs = broadcast_if_few(loads.select(F.col(load).alias("earlier"), F.lead(load).over(Window.orderBy(load)).alias("later")).where("later is not null"))
    known = F.when(F.col("value").isNotNull(), F.col("n")).otherwise(0).alias("known")
    sizes = numbers.select(load, "column", "n", known).unionByName(texts.select(load, "column", "n", known))
    sizes = materialize(sizes.groupBy(load, "column").agg(F.sum("n").alias("n"), F.sum("known").alias("known")))
    before = sizes.join(pairs, F.col(load) == F.col("earlier")).select(F.col("later").alias(load), "column", F.col("n").alias("n_before"), F.col("known").alias("known_before"))
    compared = broadcast_if_few(sizes.join(before, [load, "column"]))

    def side_by_side(counts: DataFrame) -> DataFrame:
        values = counts.where("value is not null")
        now = values.select(load, "column", "value", F.col("n").alias("now"), F.lit(0).cast("long").alias("before"))
        then = values.join(pairs, F.col(load) == F.col("earlier")).select(F.col("later").alias(load), "column", "value", F.lit(0).cast("long").alias("now"), F.col("n").alias("before"))
        return now.unionByName(then).groupBy(load, "column", "value").agg(F.sum("now").alias("now"), F.sum("before").alias("before"))

    def gap(now: str, before: str) -> Column:
        return F.abs(F.try_divide(F.col(now), F.col("known")) - F.try_divide(F.col(before), F.col("known_before")))

    running = ordered_running(side_by_side(numbers), [load, "column"], "value", sums=["now", "before"])
    largest = running.join(compared, [load, "column"]).groupBy(load, "column").agg(F.max(gap("cum_now", "cum_before")).alias("distance"))
    moved = side_by_side(texts).join(compared, [load, "column"]).groupBy(load, "column").agg((F.sum(gap("now", "before")) / 2).alias("distance"))
    return compared.join(largest.unionByName(moved), [load, "column"], "left").select(
        load, "column", "n", ((F.col("n") - F.col("known")) / F.col("n")).alias("null_share"), ((F.col("n_before") - F.col("known_before")) / F.col("n_before")).alias("earlier_null_share"), "distance"
    )
