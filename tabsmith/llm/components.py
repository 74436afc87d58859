"""Connected components of a distributed edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabsmith.llm.common import stored


def connected_components(edges: DataFrame, a: str, b: str) -> DataFrame:
    """``node`` and its ``component``, the smallest node it is connected to, for all nodes that have an edge.

    Alternates two steps until nothing changes: link every larger neighbour of a node to the
    node's smallest neighbour, then link all smaller neighbours of a node to the smallest of them.
    The number of rounds grows with the logarithm of the number of nodes, so long chains are no
    problem. Each round is written to shared storage. Null ends and self-links are ignored.
    """
    links = stored(
        edges.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where(F.col(a).isNotNull() & F.col(b).isNotNull() & F.expr("u != v")).distinct(),
        "links",
    )
    mark = _signature(links)
    while mark[0]:
        both = links.union(links.select("v", "u"))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
        large = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        large = stored(large, "links")
        first = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(first, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        links = stored(small.union(first).distinct(), "links")
        before, mark = mark, _signature(links)
        if mark == before:
            break
    return links.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
        links.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    )


def _signature(links: DataFrame) -> tuple[int, int | None]:
    return tuple(links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v"))).first())
