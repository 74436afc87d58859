"""Exact top-k search by inner product over vectors sorted by length."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabsmith.llm.common import in_tasks, stored

BLOCK = 4096
#: Leading dimensions, after rotation, whose partial sums are worked out first.
HEAD = 16
#: Most bytes of queries that a task holds while the blocks pass by.
QUERY_BYTES = 32 << 20


def _usable(vectors: DataFrame, id_column: str, vector_column: str, scale: float) -> DataFrame:
    """``id``, ``v`` (doubles ``floor(scale * x)``) and ``length`` of every vector that takes part."""
    v = F.transform(F.col(vector_column), lambda x: F.floor(x.cast("double") * scale).cast("double"))
    fit = F.col(id_column).isNotNull() & F.forall(vector_column, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.where(F.col(vector_column).isNotNull() & fit).select(F.col(id_column).cast("long").alias("id"), v.alias("v"))
    rows = rows.groupBy("id").agg(F.min("v").alias("v"))
    return rows.withColumn("length", F.sqrt(F.aggregate("v", F.lit(0.0), lambda s, x: s + x * x)))


def _rotation(rows: DataFrame, width: int) -> np.ndarray:
    """Right singular vectors of all vectors, strongest first, from the sums of products gathered in Spark."""

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for batch in batches:
            m = _matrix(batch.column(0), width)
            total += m.T @ m
        i, j = np.divmod(np.arange(width * width), width)
        yield pa.RecordBatch.from_arrays([pa.array(i), pa.array(j), pa.array(total.ravel())], ["i", "j", "x"])

    gram = np.zeros((width, width))
    for r in in_tasks(rows.select("v"), products, "i long, j long, x double").groupBy("i", "j").agg(F.sum("x").alias("x")).collect():
        gram[r["i"], r["j"]] = r["x"]
    return np.linalg.eigh(gram)[1][:, ::-1]


def _matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Vectors as rows; shorter ones are filled up with zeros."""
    lengths = np.diff(vectors.offsets.to_numpy())
    out = np.zeros((len(vectors), width))
    out[np.repeat(np.arange(len(lengths)), lengths), np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)] = vectors.flatten().to_numpy()
    return out


def _blocks(rows: DataFrame, width: int, size: int) -> DataFrame:
    """Rows of similar length packed into blocks of ``size`` at most, with the greatest length in each."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, batch.num_rows, size):
                part = batch.slice(i, size)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([part.column("length")[0].as_py()]), pa.array([part.column("id").to_numpy().tobytes()], pa.binary()), pa.array([_matrix(part.column("v"), width).tobytes()], pa.binary())],
                    ["longest", "ids", "vectors"],
                )

    ordered = rows.repartitionByRange(F.desc("length"), "id").sortWithinPartitions(F.desc("length"), "id").select("id", "v", "length")
    return stored(in_tasks(ordered, pack, "longest double, ids binary, vectors binary"), "blocks")


class _Side:
    """One block with what the bounds need: rotated leading parts and the lengths of the rest."""

    def __init__(self, ids: bytes, vectors: bytes, rotation: np.ndarray):
        self.ids = np.frombuffer(ids, np.int64)
        self.vectors = np.frombuffer(vectors, np.float64).reshape(len(self.ids), -1)
        turned = self.vectors @ rotation
        self.head = turned[:, :HEAD]
        self.rest = np.sqrt((turned[:, HEAD:] ** 2).sum(1))


def best_matches(queries: _Side, others: _Side, least: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query positions, ids and scores of each query's ``k`` best among ``others`` that reach ``least``.

    A score is at most the partial sum over the leading dimensions plus the product of the lengths
    of the rest (Cauchy-Schwarz). Only vectors that can reach a query's least score are multiplied out.
    """
    bound = queries.head @ others.head.T + np.outer(queries.rest, others.rest)
    slack = 1e-9 * np.abs(bound) + 1e-6
    possible = bound + slack >= least[:, None]
    column = np.flatnonzero(possible.any(0))
    scores = queries.vectors @ others.vectors[column].T
    possible = possible[:, column] & (scores >= least[:, None]) & (queries.ids[:, None] != others.ids[column])
    at, ids, found = [], [], []
    for q in np.flatnonzero(possible.any(1)):
        own = np.flatnonzero(possible[q])
        if len(own) > k:
            own = own[scores[q, own] >= np.partition(scores[q, own], -k)[-k]]
        own = own[np.lexsort((others.ids[column[own]], -scores[q, own]))][:k]
        at.append(np.full(len(own), q))
        ids.append(others.ids[column[own]])
        found.append(scores[q, own])
    return tuple(np.concatenate([np.zeros(0, np.int64), *x]) for x in (at, ids, found))


class _Best:
    """The best matches so far of one block of queries, and the score that each query's next match must reach."""

    def __init__(self, queries: _Side, least: np.ndarray, k: int):
        self.queries, self.least, self.k = queries, least.copy(), k
        self.ids = np.full((len(least), k), np.iinfo(np.int64).max)
        self.scores = np.full((len(least), k), -np.inf)

    def meet(self, others: _Side) -> None:
        at, ids, scores = best_matches(self.queries, others, self.least, self.k)
        asked, first, count = np.unique(at.astype(np.int64), return_index=True, return_counts=True)
        place = np.repeat(np.arange(len(asked)), count), np.arange(len(at)) - np.repeat(first, count)
        both_ids = np.hstack((self.ids[asked], np.full((len(asked), self.k), np.iinfo(np.int64).max)))
        both_scores = np.hstack((self.scores[asked], np.full((len(asked), self.k), -np.inf)))
        both_ids[:, self.k :][place], both_scores[:, self.k :][place] = ids, scores
        order = np.lexsort((both_ids, -both_scores), axis=1)[:, : self.k]
        self.ids[asked], self.scores[asked] = np.take_along_axis(both_ids, order, 1), np.take_along_axis(both_scores, order, 1)
        self.least = np.maximum(self.least, self.scores[:, -1])

    def rows(self) -> pa.RecordBatch:
        query, place = np.nonzero(self.scores > -np.inf)
        found = self.ids[query, place], self.scores[query, place].astype(np.int64)
        return pa.RecordBatch.from_arrays([pa.array(self.queries.ids[query]), *map(pa.array, found)], ["query_id", "other", "score"])


def top_k(vectors: DataFrame, is_query: Callable[[Column], Column], k: int = 20, id_column: str = "vec_id", vector_column: str = "embedding", scale: float = 64.0, block: int = BLOCK) -> DataFrame:
    """For every query its ``k`` highest inner products with all other vectors, exactly.

    ``is_query`` tells from the id column which rows are queries. Components become whole numbers
    ``floor(scale * x)`` first, so scores are exact while they stay under 2**53. Returns
    ``query_id``, ``rank`` from 1, the other vector's id and ``score``. Ties go to the smaller id, and
    a query has fewer rows only if there are fewer vectors. Vectors that are null or hold a null or
    non-finite component take no part, nor do null ids. Shorter vectors count as filled up with
    zeros. Rows that repeat an id count once, with the smallest vector.

    Vectors are packed into blocks by descending length. The longest block gives each query a
    score to beat. A block of queries then meets only the blocks that are long enough to hold a
    better one. Each task takes its blocks one by one past a bounded share of the queries and returns
    the best matches among them, so neither blocks nor queries are ever gathered in one place.
    """
    rows = stored(_usable(vectors, id_column, vector_column, scale), "vectors")
    width = rows.agg(F.max(F.size("v"))).first()[0] or 1
    rotation = _rotation(rows, width)
    blocks = _blocks(rows, width, block)
    queries = _blocks(rows.where(is_query(F.col("id"))), width, block // 2)
    n_blocks, greatest = blocks.agg(F.count("*"), F.max("longest")).first()
    longest = blocks.where(F.col("longest") == greatest).select("ids", "vectors").first()

    def aim(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            first = _Side(*longest, rotation)
            for ids, packed in zip(*(batch.column(c).to_pylist() for c in ("ids", "vectors"))):
                own = _Side(ids, packed, rotation)
                least = np.full(len(own.ids), -np.inf)
                at, _, scores = best_matches(own, first, least, k)
                full = np.bincount(at.astype(np.int64), minlength=len(least)) == k
                lowest = np.full(len(least), np.inf)
                np.minimum.at(lowest, at.astype(np.int64), scores)
                least[full] = lowest[full]
                size = np.sqrt((own.vectors**2).sum(1))
                need = np.where(least > 0, least / np.maximum(size, 1e-300), 0.0).min() * (1 - 1e-9)
                yield pa.RecordBatch.from_pydict({"asked": [ids], "questions": [packed], "least": [least.tobytes()], "need": [float(need)]})

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: dict[bytes, _Best] = {}
        held, others = None, None
        for batch in batches:
            for asked, questions, least, ids, packed in zip(*(batch.column(c) for c in ("asked", "questions", "least", "ids", "vectors"))):
                asked, ids = asked.as_py(), ids.as_py()
                if ids != held:
                    held, others = ids, _Side(ids, packed.as_py(), rotation)
                if asked not in best:
                    best[asked] = _Best(_Side(asked, questions.as_py(), rotation), np.frombuffer(least.as_py()), k)
                best[asked].meet(others)
        for found in best.values():
            yield found.rows()

    aimed = stored(in_tasks(queries.select("ids", "vectors"), aim, "asked binary, questions binary, least binary, need double"), "queries")
    shares = -(-aimed.count() * (block // 2) * width * 8 // QUERY_BYTES)
    dealt = blocks.repartition(max(1, min(n_blocks, vectors.sparkSession.sparkContext.defaultParallelism)))
    # Packed blocks are far larger in memory than their files suggest to Spark, which would broadcast them.
    pairs = dealt.hint("shuffle_replicate_nl").join(aimed.repartition(max(1, shares)), F.col("longest") >= F.col("need"))
    found = in_tasks(pairs.select("asked", "questions", "least", "ids", "vectors"), search, "query_id long, other long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "other")
    ranked = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", F.col("other").alias(id_column), "score")
