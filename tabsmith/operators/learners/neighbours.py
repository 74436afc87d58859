"""Exact k-nearest neighbours that skips what is too far away.

Training rows are sorted into cells: a tree halves a sample of them at the most spread feature until
its leaves are small (Bentley, 1975). Each cell is stored as blocks in shared storage, with the least and
largest value of every feature. Query rows are sorted by the same tree, so that a task holds rows that lie
close together. It first searches the blocks nearest to them, which bounds the distance of every row's k-th
neighbour, and then reads only blocks that may hold a nearer row. Distances are compared in single precision
with a margin for its rounding; what is left is settled on exact distances, ties by the training key.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import keyword_only
from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReader, DefaultParamsWriter, MLReadable, MLReader, MLWritable, MLWriter
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from tabsmith.functions.hashing import HASH_SPAN, seeded_hash
from tabsmith.operators.learners.booster import _route
from tabsmith.session import scratch_path, shared_folder, ship_package

# Training rows of a block, or more where that would give over MAX_BLOCKS.
BLOCK_ROWS = 512
MAX_BLOCKS = 16_384
# Training rows from which the cells are cut.
SAMPLE_ROWS = 65_536
# Query rows that a task searches together, and those that share a look at the blocks' bounds.
HELD_ROWS = 32_768
CHUNK_ROWS = 256
# Blocks that are searched before any is ruled out.
FIRST_BLOCKS = 8


def _matrix(rows: pa.RecordBatch) -> np.ndarray:
    return rows.column("_x").flatten().to_numpy(zero_copy_only=False).astype(float).reshape(rows.num_rows, -1)


def _cells(sample: np.ndarray, most: int) -> dict:
    """A tree whose leaves hold at most ``most`` rows of the sample, or equal ones."""
    tree: dict[str, list] = {"feature": [], "threshold": [], "left": [], "right": []}

    def grow(rows: np.ndarray) -> int:
        node = len(tree["feature"])
        for values in tree.values():
            values.append(-1)
        if len(rows) > most:
            feature = int(rows.var(axis=0).argmax())
            values = rows[:, feature]
            cut = np.median(values)
            if cut == values.max():
                cut = values[values < cut].max(initial=-np.inf)
            left = values <= cut
            if left.any():
                tree["feature"][node], tree["threshold"][node] = feature, cut
                tree["left"][node] = grow(rows[left])
                tree["right"][node] = grow(rows[~left])
        return node

    grow(sample)
    return tree


def _store_blocks(folder: str, most: int):
    """Writes a task's rows, which come sorted by cell, as blocks of one cell; returns where each is and its bounds."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        name, number, writer, waiting, cell = uuid.uuid4().hex, 0, None, [], None

        def stored() -> pa.RecordBatch:
            nonlocal number, waiting
            block = pa.Table.from_batches(waiting).combine_chunks().to_batches()[0]
            writer.write_batch(block)
            x = _matrix(block)
            number, waiting = number + 1, []
            return pa.RecordBatch.from_pydict({"file": [name], "number": pa.array([number - 1], pa.int32()), "low": [x.min(axis=0).tobytes()], "high": [x.max(axis=0).tobytes()]})

        for batch in batches:
            cells = batch.column("_cell").to_numpy()
            rows = batch.select(["_key", "_x", "_y"])
            if writer is None and len(cells):
                out = store.open_output_stream(f"{root}/{name}", compression=None)
                writer = pa.ipc.new_file(out, rows.schema, options=pa.ipc.IpcWriteOptions(compression="lz4"))
            starts = [0, *(np.flatnonzero(np.diff(cells)) + 1), len(cells)]
            for start, end in zip(starts, starts[1:]):
                if waiting and cells[start] != cell:
                    yield stored()
                while start < end:
                    cell = cells[start]
                    taken = min(end - start, most - sum(map(len, waiting)))
                    waiting.append(rows.slice(start, taken))
                    start += taken
                    if sum(map(len, waiting)) == most:
                        yield stored()
        if waiting:
            yield stored()
        if writer:
            writer.close()
            out.close()

    return run


class _Blocks:
    """The stored training rows, and how far away each block is at least."""

    def __init__(self, folder: str, places: list[tuple[str, int]], low: np.ndarray, high: np.ndarray, city: bool):
        self.folder, self.places, self.low, self.high, self.city = folder, places, low, high, city

    def open(self) -> None:
        store, root = FileSystem.from_uri(self.folder)
        opened = lru_cache(256)(lambda name: pa.ipc.open_file(store.open_input_file(f"{root}/{name}")))

        @lru_cache(32)
        def read(block: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, float]:
            name, number = self.places[block]
            rows = opened(name).get_batch(number)
            x = _matrix(rows)
            near = x - self.middle
            squares = (near * near).sum(axis=1)
            return x, np.column_stack((-2 * near, squares)).astype(np.float32), rows.column("_key").to_numpy(zero_copy_only=False), rows.column("_y").to_numpy(zero_copy_only=False), squares.max()

        self.middle = (self.low + self.high).mean(axis=0) / 2
        self.low, self.high = ((side - self.middle).astype(np.float32) for side in (self.low, self.high))
        self.read = read

    def apart(self, low: np.ndarray, high: np.ndarray, block: int | slice = slice(None)) -> np.ndarray:
        """The least distance, nearly, between boxes around ``middle`` (a row is one without extent) and blocks, squared unless Manhattan."""
        gap = np.maximum(np.maximum(self.low[block] - high, low - self.high[block]), 0)
        return gap.sum(axis=-1) if self.city else np.einsum("...i,...i", gap, gap)


class _Search:
    """The k nearest training rows so far of each query row: distances, keys and labels."""

    def __init__(self, x: np.ndarray, k: int, blocks: _Blocks, key_kind: np.dtype):
        self.x, self.k, self.blocks = x, k, blocks
        near = x - blocks.middle
        self.squares = (near * near).sum(axis=1)
        self.near = np.column_stack((near, np.ones(len(x)))).astype(np.float32)
        self.place = self.near[:, :-1]
        self.margin = 2.4e-7 * (x.shape[1] + 8) * (1 + self.squares + np.square(np.maximum(np.abs(blocks.low), np.abs(blocks.high)), dtype=float).sum(axis=1).max())
        self.far = np.full((len(x), k), np.inf)
        self.keys = np.zeros((len(x), k), key_kind)
        self.ys = np.zeros((len(x), k))

    def run(self) -> None:
        blocks, starts = self.blocks, range(0, len(self.x), CHUNK_ROWS)
        apart = np.empty((len(starts), len(blocks.places)))
        for chunk, start in enumerate(starts):
            x = self.place[start : start + CHUNK_ROWS]
            apart[chunk] = blocks.apart(x.min(axis=0), x.max(axis=0))
            middle = x.mean(axis=0)
            for block in np.argsort(blocks.apart(middle, middle), kind="stable")[:FIRST_BLOCKS]:
                self._meet(np.arange(start, start + len(x)), block)
                apart[chunk, block] = np.inf  # done
        middle = self.place.mean(axis=0)
        for block in np.argsort(blocks.apart(middle, middle), kind="stable"):
            bounds = np.maximum.reduceat(self.far[:, -1] + self.margin, starts)
            open_chunks = np.flatnonzero((apart[:, block] <= bounds) & (apart[:, block] < np.inf))
            if len(open_chunks):
                rows = (open_chunks[:, None] * CHUNK_ROWS + np.arange(CHUNK_ROWS)).ravel()
                rows = rows[rows < len(self.x)]
                place = self.place[rows]
                rows = rows[blocks.apart(place, place, block) <= self.far[rows, -1] + self.margin[rows]]
                for start in range(0, len(rows), 4 * CHUNK_ROWS):
                    self._meet(rows[start : start + 4 * CHUNK_ROWS], block)

    def _meet(self, rows: np.ndarray, block: int) -> None:
        xt, near, keys, ys, largest = self.blocks.read(block)
        bound = self.far[rows, -1]
        if self.blocks.city:
            rough = sum(np.abs(self.x[rows, j, None] - xt[None, :, j]) for j in range(xt.shape[1]))
            margin = 1e-9 * (1 + rough.max(axis=1))
        else:
            rough = self.near[rows] @ near.T
            margin = 2.4e-7 * (xt.shape[1] + 8) * (self.squares[rows] + largest)
            bound = bound - self.squares[rows]
        if np.isinf(bound).any() and len(xt) > self.k:
            bound = np.minimum(bound, np.partition(rough, self.k - 1, axis=1)[:, self.k - 1] + margin)
        query, found = np.nonzero(rough <= (bound + margin)[:, None])
        if not len(query):
            return
        gap = xt[found] - self.x[rows[query]]
        exact = np.abs(gap).sum(axis=1) if self.blocks.city else (gap**2).sum(axis=1)
        better = exact <= self.far[rows[query], -1]
        query, found, exact = rows[query[better]], found[better], exact[better]
        changed = np.unique(query)
        owner = np.concatenate((np.repeat(changed, self.k), query))
        far, key, y = (np.concatenate((old[changed].ravel(), new)) for old, new in ((self.far, exact), (self.keys, keys[found]), (self.ys, ys[found])))
        order = np.lexsort((key.astype(str) if key.dtype == object else key, far, owner))
        first = np.searchsorted(owner[order], changed)
        best = order[first[:, None] + np.arange(self.k)]
        self.far[changed], self.keys[changed], self.ys[changed] = far[best], key[best], y[best]


def _with_cells(rows: DataFrame, tree: dict, columns: str) -> DataFrame:
    """Adds the cell of each row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield batch.append_column("_cell", pa.array(_route(tree, _matrix(batch), use_bins=False)))

    return rows.mapInArrow(run, f"{columns}, _cell long")


class NearestNeighbours(Estimator):
    """Stores the training rows, to search the ``k`` nearest to a row.

    With ``weights`` of distance, a neighbour counts by the inverse of its distance, and rows at
    distance zero share the whole vote.
    """

    k = Param(Params._dummy(), "k", "neighbours", TypeConverters.toInt)
    featuresCol = Param(Params._dummy(), "featuresCol", "feature array column", TypeConverters.toString)
    labelCol = Param(Params._dummy(), "labelCol", "label column", TypeConverters.toString)
    keyCol = Param(Params._dummy(), "keyCol", "row key for tie-breaks", TypeConverters.toString)
    mode = Param(Params._dummy(), "mode", "vote (class share) or mean", TypeConverters.toString)

    numClasses = Param(Params._dummy(), "numClasses", "classes to vote for", TypeConverters.toInt)
    weights = Param(Params._dummy(), "weights", "uniform or distance", TypeConverters.toString)
    metric = Param(Params._dummy(), "metric", "euclidean or manhattan", TypeConverters.toString)

    @keyword_only
    def __init__(self, *, k=5, featuresCol="features_array", labelCol="label", keyCol="app_id", mode="vote", numClasses=2, weights="uniform", metric="euclidean") -> None:
        super().__init__()
        self._setDefault(
            k=5, featuresCol="features_array", labelCol="label", keyCol="app_id", mode="vote", numClasses=2, weights="uniform", metric="euclidean"
        )
        self._set(**self._input_kwargs)

    def _fit(self, df: DataFrame) -> "NearestNeighboursModel":
        g = self.getOrDefault
        train = df.select(F.col(g(self.keyCol)).alias("_key"), F.col(g(self.featuresCol)).alias("_x"), F.col(g(self.labelCol)).cast("double").alias("_y"))
        # written once, since the rows come from a table that is held only while the model is fitted
        path = scratch_path(df.sparkSession, "training-rows")
        train.write.parquet(path)
        train = df.sparkSession.read.parquet(path)
        return NearestNeighboursModel(train, g(self.k), g(self.featuresCol), g(self.keyCol), g(self.mode), g(self.numClasses), g(self.weights), g(self.metric))


class NearestNeighboursModel(Model, MLWritable, MLReadable):
    def __init__(self, train: DataFrame, k: int, features: str, key: str, mode: str, n_classes: int = 2, weights: str = "uniform", metric: str = "euclidean") -> None:
        super().__init__()
        self.train, self.k, self.features, self.key, self.mode, self.n_classes = train, k, features, key, mode, n_classes
        self.weights, self.metric = weights, metric

    def write(self) -> MLWriter:
        return _ModelWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return _ModelReader()

    def neighbours(self, df: DataFrame) -> DataFrame:
        """(query key, training key, label, d2) for the k nearest training rows of each query key.

        ``_d2`` is the squared Euclidean distance, or the plain Manhattan distance.
        """
        spark = df.sparkSession
        ship_package(spark)
        k = self.k
        # rows with the same key are copies, so each distinct key is searched once
        queries = df.select(F.col(self.key).alias("_qid"), F.col(self.features).alias("_x")).dropDuplicates(["_qid"])
        tree, blocks = self._blocks(spark)
        key_type, q_type = dict(self.train.dtypes)["_key"], dict(queries.dtypes)["_qid"]
        columns = f"_qid {q_type}, _key {key_type}, _y double, _d2 double"
        if not blocks.places:
            return spark.createDataFrame([], columns)
        n = df.count()
        parts = max(1, min(4 * spark.sparkContext.defaultParallelism, math.ceil(n / CHUNK_ROWS)), math.ceil(n / HELD_ROWS))
        sorted_queries = _with_cells(queries, tree, f"_qid {q_type}, _x array<double>").repartitionByRange(parts, "_cell", "_qid").sortWithinPartitions("_cell")

        def nearest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            blocks.open()
            held: list[pa.RecordBatch] = []

            def found() -> pa.RecordBatch:
                rows = pa.Table.from_batches(held).combine_chunks().to_batches()[0]
                search = _Search(_matrix(rows), k, blocks, blocks.read(0)[2].dtype)
                search.run()
                query, place = np.nonzero(search.far < np.inf)
                keys = pa.array(search.keys[query, place], key_arrow)
                held.clear()
                return pa.RecordBatch.from_arrays([rows.column("_qid").take(pa.array(query)), keys, pa.array(search.ys[query, place]), pa.array(search.far[query, place])], ["_qid", "_key", "_y", "_d2"])

            for batch in batches:
                if batch.num_rows:
                    held.append(batch)
                if sum(map(len, held)) >= HELD_ROWS:
                    yield found()
            if held:
                yield found()

        key_arrow = to_arrow_type(self.train.schema["_key"].dataType)
        return sorted_queries.mapInArrow(nearest, columns)

    def _blocks(self, spark: SparkSession) -> tuple[dict, _Blocks]:
        """Sorts the training rows into cells and stores them; the tree of the cells, and the blocks."""
        n = self.train.count()
        share = F.lit(int(min(1.0, SAMPLE_ROWS / max(n, 1)) * HASH_SPAN))
        sample = self.train.where(seeded_hash("knn-cells", "_key") <= share).select("_x").toArrow().combine_chunks().to_batches()
        x = _matrix(sample[0]) if sample else np.zeros((0, 1))
        most = max(BLOCK_ROWS, math.ceil(n / MAX_BLOCKS))
        tree = _cells(x, max(4, int(most * len(x) / max(n, 1))))
        folder = shared_folder(spark, "neighbours")
        parts = max(1, min(spark.sparkContext.defaultParallelism * 2, math.ceil(n / (16 * most))), math.ceil(n / 500_000))
        key_type = dict(self.train.dtypes)["_key"]
        cells = _with_cells(self.train, tree, f"_key {key_type}, _x array<double>, _y double").repartitionByRange(parts, "_cell", "_key").sortWithinPartitions("_cell")
        found = cells.mapInArrow(_store_blocks(folder, most), "file string, number int, low binary, high binary").collect()
        low, high = (np.array([np.frombuffer(r[side]) for r in found]) for side in ("low", "high"))
        return tree, _Blocks(folder, [(r["file"], r["number"]) for r in found], low, high, self.metric == "manhattan")

    def _transform(self, df: DataFrame) -> DataFrame:
        best = self.neighbours(df)
        apart = F.col("_d2") if self.metric == "manhattan" else F.sqrt("_d2")

        def mean(value: Column) -> Column:
            if self.weights == "uniform":
                return F.avg(value)
            inverse = F.when(apart > 0, 1 / apart)
            return F.coalesce(F.avg(F.when(apart == 0, value)), F.sum(value * inverse) / F.sum(inverse))

        if self.mode == "mean":
            agg = best.groupBy("_qid").agg(mean(F.col("_y")).alias("prediction"))
            scored = agg.select("_qid", "prediction")
        else:
            shares = [mean((F.col("_y") == float(c)).cast("double")) for c in range(self.n_classes)]
            agg = best.groupBy("_qid").agg(F.array(*shares).alias("probs"))
            # the largest share wins, ties go to the earlier class
            scored = agg.select("_qid", "probs", (F.array_position("probs", F.array_max("probs")) - 1).cast("double").alias("prediction"))
        return df.join(scored.withColumnRenamed("_qid", self.key), self.key)


class _ModelWriter(MLWriter):
    """Saves the settings as metadata and the training rows as a table."""

    def __init__(self, model: NearestNeighboursModel):
        super().__init__()
        self.model = model

    def saveImpl(self, path: str) -> None:
        m = self.model
        settings = {"k": m.k, "features": m.features, "key": m.key, "mode": m.mode, "n_classes": m.n_classes, "weights": m.weights, "metric": m.metric}
        DefaultParamsWriter.saveMetadata(m, path, self.sparkSession, extraMetadata={"settings": settings})
        m.train.write.parquet(f"{path}/rows")


class _ModelReader(MLReader):
    def load(self, path: str) -> NearestNeighboursModel:
        settings = DefaultParamsReader.loadMetadata(path, self.sparkSession)["settings"]
        return NearestNeighboursModel(self.sparkSession.read.parquet(f"{path}/rows"), **settings)
