"""Join helpers: broadcast a side only after its size has been checked."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabsmith.session import materialize

# Catalogs of runs, label codes and class statistics stay far below this; a larger side is
# joined with a shuffle instead of being broadcast.
BROADCAST_BYTES = 32 * 1024 * 1024
BROADCAST_ROWS = 100_000


def estimated_bytes(df: DataFrame) -> int:
    """The optimizer's size estimate of ``df`` (from file sizes and plan statistics), no job run."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def broadcast_if_small(df: DataFrame, limit: int = BROADCAST_BYTES) -> DataFrame:
    """``F.broadcast(df)`` when its estimated size is at most ``limit`` bytes, else ``df``."""
    return F.broadcast(df) if estimated_bytes(df) <= limit else df


def broadcast_if_few(df: DataFrame, most_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Compute ``df`` once and broadcast it if it has at most ``most_rows`` rows.

    For tables with a row for each run, class or load: they are small, but the optimizer takes them
    to be as large as the tables they were aggregated from and would shuffle the other side instead.
    """
    df = materialize(df)
    return F.broadcast(df) if df.count() <= most_rows else df
