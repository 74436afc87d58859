"""Seeded row hash used for every split, fold and sample.

The first 15 hex digits of md5('<seed>|<key>') as a BIGINT. It depends only on the seed and the
key values, never on partitioning, so reruns give the same rows on any cluster size.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def seeded_hash(seed: int | str, *keys: str | Column) -> Column:
    parts = [F.lit(str(seed))] + [F.coalesce(F.col(k).cast("string") if isinstance(k, str) else k.cast("string"), F.lit("")) for k in keys]
    digest = F.md5(F.concat_ws("|", *parts))
    return F.conv(F.substring(digest, 1, 15), 16, 10).cast("bigint")


# Largest value seeded_hash can return (15 hex digits).
HASH_SPAN = 16**15
