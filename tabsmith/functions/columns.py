"""Missing-value and type helpers: NaN counts as missing everywhere in this library."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

INTEGRAL_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
FRACTIONAL_TYPES = (T.FloatType, T.DoubleType, T.DecimalType)
TEMPORAL_TYPES = (T.DateType, T.TimestampType, T.TimestampNTZType)


def field_type(df: DataFrame, name: str) -> T.DataType:
    return df.schema[name].dataType


def is_numeric_type(dt: T.DataType) -> bool:
    return isinstance(dt, INTEGRAL_TYPES + FRACTIONAL_TYPES)


def missing(df: DataFrame, name: str) -> Column:
    """True where the value is null, or NaN for floating columns."""
    c = F.col(name)
    if isinstance(field_type(df, name), (T.FloatType, T.DoubleType)):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def present(df: DataFrame, name: str) -> Column:
    return ~missing(df, name)


def clean_value(df: DataFrame, name: str) -> Column:
    """The column with NaN turned into null."""
    c = F.col(name)
    if isinstance(field_type(df, name), (T.FloatType, T.DoubleType)):
        return F.when(F.isnan(c), F.lit(None)).otherwise(c)
    return c


def complete_rows(df: DataFrame, names: list[str]) -> DataFrame:
    """Rows with no missing value in any of ``names``; the filter reaches the scan as IsNotNull."""
    cond = F.lit(True)
    for n in names:
        cond = cond & present(df, n)
    return df.filter(cond)


def as_text(df: DataFrame, name: str) -> Column:
    """Category text of a value: booleans as 'true'/'false', everything else cast to string."""
    return F.col(name).cast("string")
