"""Positions and running sums within groups, without putting a whole group in one task.

A window partitioned only by a run or a class would send all of that group's rows to one task.
Instead the ordering value is cut into equal-width buckets per group, each bucket is totalled
(a small table: groups x buckets), the totals are turned into offsets, and the window runs
within (group, bucket). Positions and sums equal those of one window over the whole group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_GROUP = "_grp"


def ordered_running(
    df: DataFrame,
    by: Sequence[str],
    order: str,
    *,
    descending: bool = False,
    tiebreak: Sequence[str] = (),
    sums: Sequence[str] = (),
    position: str = "position",
    prefix: str = "cum_",
    n_buckets: int = 1024,
    bounds: tuple[float, float] | None = None,
) -> DataFrame:
    """Add ``position`` (1-based) and ``<prefix><col>`` running sums within each ``by`` group.

    Rows are ordered by ``order`` (numeric, non-null), then by ``tiebreak``. Running sums include
    the current row. When the value range is known (``bounds``, e.g. a hash range or
    probabilities), buckets come straight from the value; otherwise from each group's min and max.
    Values outside the bounds fall in the edge buckets, which keeps the order.
    """
    by = list(by)
    data = df
    if not by:
        data = data.withColumn(_GROUP, F.lit(0))
        by = [_GROUP]
    o = F.col(order)
    if bounds is None:
        stats = data.groupBy(*by).agg(F.min(o).alias("_lo"), F.max(o).alias("_hi"))
        data = data.join(stats, by)
        lo, hi = F.col("_lo"), F.col("_hi")
    else:
        lo, hi = F.lit(float(bounds[0])), F.lit(float(bounds[1]))
    span = hi - lo
    raw = F.floor((o - lo) / span * F.lit(n_buckets)).cast("int")
    bucket = F.when(span <= 0, F.lit(0)).otherwise(F.least(F.greatest(raw, F.lit(0)), F.lit(n_buckets - 1)))
    if descending:
        bucket = F.lit(n_buckets - 1) - bucket
    staged = data.withColumn("_bucket", bucket)
    if bounds is None:
        staged = staged.drop("_lo", "_hi")

    totals = staged.groupBy(*by, "_bucket").agg(
        F.count(F.lit(1)).alias("_n"), *[F.sum(c).alias(f"_s_{c}") for c in sums]
    )
    before = Window.partitionBy(*by).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *by,
        "_bucket",
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off_n"),
        *[F.coalesce(F.sum(f"_s_{c}").over(before), F.lit(0)).alias(f"_off_{c}") for c in sums],
    )
    staged = staged.join(offsets, by + ["_bucket"])
    sort_cols: list[Column] = [o.desc() if descending else o.asc()] + [F.col(t).asc() for t in tiebreak]
    inside = Window.partitionBy(*by, "_bucket").orderBy(*sort_cols)
    inside_rows = inside.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    out = staged.withColumn(position, (F.col("_off_n") + F.row_number().over(inside)).cast("long"))
    for c in sums:
        out = out.withColumn(f"{prefix}{c}", F.col(f"_off_{c}") + F.sum(c).over(inside_rows))
    drop = ["_bucket", "_off_n"] + [f"_off_{c}" for c in sums]
    if by == [_GROUP]:
        drop.append(_GROUP)
    return out.drop(*drop)


def neighbour(df: DataFrame, by: Sequence[str], position: str, cols: Sequence[str], step: int, suffix: str) -> DataFrame:
    """Attach ``cols`` of the row at ``position + step`` in the same group, by an equi-join.

    The join is on (group, position), which spreads evenly over partitions, unlike lag/lead over
    a window per group.
    """
    other = df.select(
        *by,
        (F.col(position) - F.lit(step)).alias(position),
        *[F.col(c).alias(f"{c}{suffix}") for c in cols],
    )
    return df.join(other, list(by) + [position], "left")
