"""A reproducible shuffle into equal shards: a Feistel permutation of global row numbers.

Row numbers come from the order of a key. The permutation sends each number to a place of its own,
so nothing needs sorting by a random value, and shard and slot of a row are arithmetic on its
number. ``rows_at`` goes the other way, from a place to the row number that it holds.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabsmith.llm.common import stored

ROUNDS = 6
_PART_BITS = 33  # monotonically_increasing_id() keeps the partition above the row's place in it


def number_rows(df: DataFrame, order_by: Sequence[str | Column], name: str = "row_number") -> DataFrame:
    """Add ``name``, the 0-based place of each row in the order of ``order_by``, nulls first.

    Rows are dealt by ranges of the order, counted in each range, and the counts become offsets, so
    no task sees more than its range. Rows equal in ``order_by`` are told apart by their place in
    the input, so that they too spread over several ranges.
    """
    keys = [F.col(k) if isinstance(k, str) else k for k in order_by]
    names = [f"_order_{i}" for i in range(len(keys) + 1)]
    keyed = df.withColumns(dict(zip(names, [*keys, F.monotonically_increasing_id()])))
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    placed = keyed.repartitionByRange(parts, *names).sortWithinPartitions(*names).drop(*names).withColumn("_place", F.monotonically_increasing_id())
    placed = stored(placed, "numbered").withColumn("_part", F.shiftright("_place", _PART_BITS))
    counts = placed.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"))
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)  # one row for each range
    offsets = counts.select("_part", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_before"))
    numbered = placed.join(F.broadcast(offsets), "_part")
    return numbered.withColumn(name, F.col("_before") + F.col("_place").bitwiseAND((1 << _PART_BITS) - 1)).drop("_part", "_place", "_before")


def _sides(n: int) -> tuple[int, int]:
    """Sides of the smallest near-square grid with at least ``n`` fields; fewer than a side are left over."""
    a = max(1, math.isqrt(max(n - 1, 0)) + 1)
    return a, max(1, -(-n // a))


def _pass(number: Column, n: int, seed: int, back: bool) -> Column:
    """``number`` after one pass through the network, over all fields of the grid.

    Each round adds a hash of one coordinate to the other and swaps them.
    """
    a, b = _sides(n)

    def mixed(pair: Column, i: Column) -> Column:
        left, right = pair["left"], pair["right"]
        side = F.when(i % 2 == 0, F.lit(a).cast("long")).otherwise(F.lit(b).cast("long"))
        key = F.pmod(F.xxhash64(F.lit(seed), i, left if back else right), side)
        if back:
            return F.struct(F.pmod(right - key, side).alias("left"), left.alias("right"))
        return F.struct(right.alias("left"), F.pmod(left + key, side).alias("right"))

    rounds = F.array(*map(F.lit, reversed(range(ROUNDS)) if back else range(ROUNDS)))
    start = F.struct(F.call_function("div", number, F.lit(b)).alias("left"), (number % F.lit(b)).cast("long").alias("right"))
    return F.aggregate(rounds, start, mixed, lambda pair: pair["left"] * F.lit(b) + pair["right"])


def _walk_steps(spark: SparkSession, n: int, seed: int, back: bool) -> int:
    """The most passes that any number below ``n`` needs to come back below ``n``.

    Only the fields from ``n`` up, fewer than the square root of ``n``, prolong a walk. They are
    followed until no more of them come back; what is left then goes round among itself, where no
    walk from below ``n`` gets to.
    """
    a, b = _sides(n)
    steps, at, left = 1, F.col("id"), a * b - n
    while left:
        passed = _pass(at, n, seed, back)
        at = F.aggregate(F.array(passed), F.lit(None).cast("long"), lambda _, x: F.when(x >= n, x))
        before, left = left, spark.range(n, a * b).agg(F.count(at)).first()[0]
        if left == before:
            break
        steps += 1
    return steps


def permuted(spark: SparkSession, number: Column, n: int, seed: int, back: bool = False) -> Column:
    """The place of each number from 0 to ``n`` - 1 in a seeded permutation, or ``back`` from place to number.

    The network permutes a grid with a few more fields than ``n``; a number that lands on one of
    these goes through again until it is below ``n``. Null stays null.
    """
    steps = F.array(*map(F.lit, range(_walk_steps(spark, n, seed, back))))
    return F.aggregate(steps, number.cast("long"), lambda x, i: F.when((i > 0) & (x < n), x).otherwise(_pass(x, n, seed, back)))


def shuffle_into_shards(df: DataFrame, order_by: Sequence[str | Column], shards: int, seed: int = 17) -> DataFrame:
    """Deal all rows to ``shards`` shards whose sizes differ by one row at most.

    Adds ``row_number`` (place in the order of ``order_by``), ``shard`` (from 0) and ``slot`` (place
    in the shard, from 0 without gaps); columns of these names in ``df`` are replaced. The same rows
    and seed give the same result on any cluster. Rows equal in ``order_by`` share their places in
    any order, so name enough columns to tell different rows apart. Nulls are ordinary values. An empty table stays empty.
    """
    numbered = number_rows(df.drop("row_number", "shard", "slot"), order_by)
    n = max(1, numbered.count())
    placed = numbered.withColumn("_at", permuted(df.sparkSession, F.col("row_number"), n, seed))
    return placed.withColumns({"shard": (F.col("_at") % shards).cast("int"), "slot": F.expr(f"_at div {shards}L")}).drop("_at")


def rows_at(places: DataFrame, n: int, shards: int, seed: int = 17) -> DataFrame:
    """Add ``row_number``, the number of the row that lies at each ``shard`` and ``slot``, of ``n`` rows in all.

    A place beyond the end of a shard, or a null one, gets null.
    """
    at = F.col("slot") * shards + F.col("shard")
    inside = (F.col("slot") >= 0) & F.col("shard").between(0, shards - 1) & (at < n)
    return places.withColumn("row_number", permuted(places.sparkSession, F.when(inside, at), max(1, n), seed, back=True))
