"""One distributed pass for n, means and the centred cross-products of numeric columns.

Shared by VIF, factor analysis, standardisation and least squares. Narrow tables use Spark's
numerically stable ``covar_pop`` aggregates; wide ones sum centred products per partition with
NumPy (Arrow batches) around means from a first aggregate. The raw Gram matrix is recovered from
the centred one, never the other way round.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WIDE_COLUMNS = 24


@dataclass
class Moments:
    columns: list[str]
    n: int
    mean: np.ndarray
    cov: np.ndarray  # population covariance (divisor n)

    def std(self) -> np.ndarray:
        return np.sqrt(np.clip(np.diag(self.cov), 0.0, None))

    def correlation(self) -> np.ndarray:
        """Pearson correlations; NaN where a column is constant."""
        sd = self.std()
        with np.errstate(divide="ignore", invalid="ignore"):
            r = self.cov / np.outer(sd, sd)
        r[~np.isfinite(r)] = np.nan
        for i in range(len(sd)):
            if sd[i] > 0:
                r[i, i] = 1.0
        return r

    def raw_gram(self) -> np.ndarray:
        """Uncentred XᵀX."""
        return self.n * (self.cov + np.outer(self.mean, self.mean))


def moments(df: DataFrame, columns: Sequence[str]) -> Moments:
    cols = list(columns)
    p = len(cols)
    if p <= WIDE_COLUMNS:
        aggs = [F.count(F.lit(1)).alias("n")] + [F.avg(F.col(c).cast("double")).alias(f"m{i}") for i, c in enumerate(cols)]
        for i in range(p):
            for j in range(i, p):
                aggs.append(F.covar_pop(F.col(cols[i]).cast("double"), F.col(cols[j]).cast("double")).alias(f"c{i}_{j}"))
        s = df.agg(*aggs).first()
        n = int(s["n"])
        mean = np.array([s[f"m{i}"] if s[f"m{i}"] is not None else np.nan for i in range(p)], dtype=float)
        cov = np.zeros((p, p))
        for i in range(p):
            for j in range(i, p):
                v = s[f"c{i}_{j}"]
                cov[i, j] = cov[j, i] = np.nan if v is None else v
        return Moments(cols, n, mean, cov)
    return _wide_moments(df, cols)


def _wide_moments(df: DataFrame, cols: list[str]) -> Moments:
    from tabsmith.session import ship_package

    ship_package(df.sparkSession)
    p = len(cols)
    first = df.agg(F.count(F.lit(1)).alias("n"), *[F.avg(F.col(c).cast("double")).alias(f"m{i}") for i, c in enumerate(cols)]).first()
    n = int(first["n"])
    mu = np.array([first[f"m{i}"] for i in range(p)], dtype=float)

    def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        acc = np.zeros((p, p))
        shift = np.zeros(p)
        for b in batches:
            x = b[cols].to_numpy(dtype=float) - mu
            acc += x.T @ x
            shift += x.sum(axis=0)
        idx = np.arange(p * p, dtype=np.int64)
        yield pd.DataFrame({"cell": idx, "value": acc.ravel()})
        yield pd.DataFrame({"cell": np.arange(p, dtype=np.int64) + p * p, "value": shift})

    sums = (
        df.select(*[F.col(c).cast("double").alias(c) for c in cols])
        .mapInPandas(partial, "cell long, value double")
        .groupBy("cell")
        .agg(F.sum("value").alias("value"))
        .collect()
    )
    flat = np.zeros(p * p + p)
    for r in sums:
        flat[r["cell"]] = r["value"]
    cross = flat[: p * p].reshape(p, p)
    d = flat[p * p :] / max(n, 1)
    cov = cross / max(n, 1) - np.outer(d, d)
    return Moments(cols, n, mu + d, cov)
