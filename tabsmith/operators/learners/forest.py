"""Random forests whose trees are grown whole inside tasks.

Growing deep trees level by level over the cluster costs a job for each level and histograms of
thousands of tiny nodes. Here rows are binned at quantiles and dealt to groups of trees; each task
grows its group's trees to the end in NumPy, all nodes of a level at once. A tree's bootstrap is
drawn from all rows, or, where there are more than ``rowsPerTree``, from a random part of that size
that differs between groups (Breiman, 1999, "Pasting small votes"), so no task holds more. Trees
depend on the seed and their number alone: the first 50 of 300 trees are the forest of 50.

Grown trees are large, so tasks write them to shared storage and read them there to predict; a model
holds their folder alone, and saving it copies them.
"""

from __future__ import annotations

import io
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyarrow import dataset
from pyarrow.fs import FileSystem
from pyspark import TaskContext, keyword_only
from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsReader, DefaultParamsWritable, DefaultParamsWriter, MLReadable, MLReader, MLWritable, MLWriter
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabsmith.operators.learners.booster import bin_edges, binned
from tabsmith.session import full_address, scratch_path, ship_package

TREES_PER_TASK = 10
_LEAF = 255  # no bin lies above it


class _ForestParams(Params):
    numTrees = Param(Params._dummy(), "numTrees", "trees", TypeConverters.toInt)
    maxFeatures = Param(Params._dummy(), "maxFeatures", "features tried at a split: sqrt, log2 or all", TypeConverters.toString)
    minLeaf = Param(Params._dummy(), "minLeaf", "fewest drawn rows in a leaf", TypeConverters.toInt)
    rowsPerTree = Param(Params._dummy(), "rowsPerTree", "most rows that a tree's bootstrap is drawn from", TypeConverters.toInt)
    numClasses = Param(Params._dummy(), "numClasses", "classes, 0 for regression", TypeConverters.toInt)
    seed = Param(Params._dummy(), "seed", "seed of all draws", TypeConverters.toInt)
    featuresCol = Param(Params._dummy(), "featuresCol", "feature array column", TypeConverters.toString)
    labelCol = Param(Params._dummy(), "labelCol", "label column (codes for classifiers)", TypeConverters.toString)
    weightCol = Param(Params._dummy(), "weightCol", "optional weight column", TypeConverters.toString)

    def __init__(self) -> None:
        super().__init__()
        self._setDefault(numTrees=100, maxFeatures="sqrt", minLeaf=1, rowsPerTree=50_000, numClasses=0, seed=42, featuresCol="features_array", labelCol="label", weightCol="")


def _node_splits(x, many, rows, y, w, drawn, node, picks, min_leaf):
    """Best feature and bin of each node among its ``picks``, -1 where no split helps. Rows come sorted by node."""
    nodes, features = len(picks), x.shape[1]
    starts = np.flatnonzero(np.concatenate(([True], node[1:] != node[:-1])))
    stats = np.column_stack((w, drawn, *(w[:, None] * y).T))
    total = np.add.reduceat(stats, starts, axis=0)

    def gain(left, at):
        right = total[at] - left
        with np.errstate(divide="ignore", invalid="ignore"):
            score = (left[:, 2:] ** 2).sum(1) / left[:, 0] + (right[:, 2:] ** 2).sum(1) / right[:, 0] - (total[at, 2:] ** 2).sum(1) / total[at, 0]
        return np.where((left[:, 1] >= min_leaf) & (right[:, 1] >= min_leaf) & np.isfinite(score), score, -1.0)

    found = []  # node, feature, bin and gain of every possible split
    tried = picks[node]
    bins = x[rows[:, None], tried]
    wide = many[tried]
    row, which = np.nonzero((bins > 0) & ~wide)  # features of two bins need no order, only the sums of the upper bin
    if len(row):
        places, key = np.unique(node[row] * features + tried[row, which], return_inverse=True)
        high = np.stack([np.bincount(key, s[row], len(places)) for s in stats.T], axis=1)
        at = places // features
        found.append((at, places % features, np.zeros(len(at), np.int64), gain(total[at] - high, at)))
    row, which = np.nonzero(wide)
    if len(row):
        key = (node[row] * features + tried[row, which]) * 256 + bins[row, which]
        order = np.argsort(key)
        key, row = key[order], row[order]
        place = key >> 8
        run = np.cumsum(stats[row], axis=0)
        ends = np.flatnonzero((key[1:] != key[:-1]) & (place[1:] == place[:-1]))
        if len(ends):
            opens = np.flatnonzero(np.concatenate(([True], place[1:] != place[:-1])))
            before = np.concatenate((np.zeros((1, stats.shape[1])), run))[opens[np.searchsorted(opens, ends, "right") - 1]]
            at = place[ends] // features
            found.append((at, place[ends] % features, key[ends] & 255, gain(run[ends] - before, at)))
    feature, cut = np.full(nodes, -1), np.zeros(nodes, np.int64)
    if found:
        at, f, b, g = map(np.concatenate, zip(*found))
        order = np.argsort(g, kind="stable")
        order = order[g[order] > 1e-9]
        feature[at[order]], cut[at[order]] = f[order], b[order]  # of several splits of a node the last, best one stays
    return feature, cut


def grow_tree(x: np.ndarray, many: np.ndarray, y: np.ndarray, w: np.ndarray, try_features: int, min_leaf: int, rng: np.random.Generator | None, min_split: int = 2, max_depth: int = 1 << 30) -> dict[str, np.ndarray]:
    """One tree on a bootstrap of binned rows, or on all without ``rng``; ``many`` tells features of more than two bins."""
    n, features = x.shape
    drawn = np.bincount(rng.integers(0, n, n), minlength=n) if rng else np.ones(n, np.int64)
    rows = np.flatnonzero(drawn)
    node = np.zeros(len(rows), np.int64)
    ids, size, levels = np.zeros(1, np.int64), 1, []
    while len(ids):
        weight, counts = w[rows] * drawn[rows], drawn[rows]
        own = y[rows]
        total = np.bincount(node, weight, len(ids))
        value = np.stack([np.bincount(node, weight * own[:, k], len(ids)) / total for k in range(y.shape[1])], axis=1)
        level = {"feature": np.zeros(len(ids), np.int16), "cut": np.full(len(ids), _LEAF, np.uint8), "left": ids.astype(np.int32), "value": value}
        levels.append(level)
        spread = np.bincount(node, ((own - value[node]) ** 2).sum(1) * weight, len(ids))
        open_ = (np.bincount(node, counts, len(ids)) >= max(2 * min_leaf, min_split)) & (spread > 1e-9) & (len(levels) <= max_depth)
        keep = open_[node]
        rows, node, weight, counts, own = rows[keep], (np.cumsum(open_) - 1)[node[keep]], weight[keep], counts[keep], own[keep]
        opened = np.flatnonzero(open_)
        if not len(opened):
            break
        order = np.argsort(node, kind="stable")
        rows, node, weight, counts, own = rows[order], node[order], weight[order], counts[order], own[order]
        if try_features < features:
            picks = np.argpartition(rng.random((len(opened), features)), try_features, axis=1)[:, :try_features]
        else:
            picks = np.broadcast_to(np.arange(features), (len(opened), features))
        feature, cut = _node_splits(x, many, rows, own, weight, counts, node, picks, min_leaf)
        split = np.flatnonzero(feature >= 0)
        children = size + 2 * np.arange(len(split))
        level["feature"][opened[split]], level["cut"][opened[split]], level["left"][opened[split]] = feature[split], cut[split], children
        keep = feature[node] >= 0
        rows, node = rows[keep], node[keep]
        right = x[rows, feature[node]] > cut[node]
        node = 2 * np.searchsorted(split, node) + right
        ids = size + np.arange(2 * len(split))
        size += len(ids)
    return {c: np.concatenate([level[c] for level in levels]) for c in levels[0]}


def packed(arrays: dict[str, np.ndarray]) -> bytes:
    out = io.BytesIO()
    np.savez(out, **arrays)
    return zlib.compress(out.getvalue(), 1)


def unpacked(data: bytes) -> dict[str, np.ndarray]:
    return dict(np.load(io.BytesIO(zlib.decompress(data))))


class RandomForest(Estimator, _ForestParams, DefaultParamsReadable, DefaultParamsWritable):
    @keyword_only
    def __init__(self, **kwargs) -> None:
        super().__init__()
        self._set(**{k: v for k, v in self._input_kwargs.items() if v is not None})

    def _fit(self, df: DataFrame) -> "RandomForestModel":
        ship_package(df.sparkSession)
        p = {p.name: self.getOrDefault(p) for p in self.params if self.isDefined(p)}
        weight = F.col(p["weightCol"]).cast("double") if p["weightCol"] else F.lit(1.0)
        base = df.select(F.col(p["featuresCol"]).alias("x"), F.col(p["labelCol"]).cast("double").alias("y"), weight.alias("w"))
        features = len(base.select("x").first()["x"])
        edges = bin_edges(base, features, 255)
        many = np.array([len(e) > 1 for e in edges])
        groups = -(-p["numTrees"] // TREES_PER_TASK)
        share = min(1.0, p["rowsPerTree"] / max(1, base.count()))
        try_features = {"sqrt": int(features**0.5), "log2": int(np.log2(max(features, 2))), "all": features}[p["maxFeatures"]]

        def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for i, batch in enumerate(batches):
                x, y, w = binned(iter([batch]), edges)
                rows = np.concatenate((x, y[:, None].view(np.uint8).reshape(len(y), 8), w[:, None].view(np.uint8).reshape(len(w), 8)), axis=1)
                for g in range(groups):
                    rng = np.random.default_rng([p["seed"], g, TaskContext.get().partitionId(), i])
                    part = rows if share == 1 else rows[rng.random(len(rows)) < share]
                    yield pa.RecordBatch.from_pydict({"group": pa.array([g], pa.int32()), "rows": [part.tobytes()]})

        def grow(table: pa.Table) -> pa.Table:
            width = features + 16
            rows = np.frombuffer(b"".join(table["rows"].to_pylist()), np.dtype((np.void, width)))
            rows = np.sort(rows).view(np.uint8).reshape(-1, width)  # the same order however the rows were dealt
            x, y, w = np.ascontiguousarray(rows[:, :features]), rows[:, features:-8].copy().view(float)[:, 0], rows[:, -8:].copy().view(float)[:, 0]
            y = np.eye(p["numClasses"])[y.astype(int)] if p["numClasses"] > 2 else y[:, None]
            first = table["group"][0].as_py() * TREES_PER_TASK
            numbers = list(range(first, min(first + TREES_PER_TASK, p["numTrees"])))
            trees = (grow_tree(x, many, y, w, max(1, try_features), p["minLeaf"], np.random.default_rng([p["seed"], t])) for t in numbers)
            nodes = [packed(tree | {"value": tree["value"].astype(np.float32)}) for tree in trees]
            return pa.table({"tree": pa.array(numbers, pa.int32()), "nodes": pa.array(nodes, pa.binary())})

        dealt = base.mapInArrow(deal, "group int, rows binary")
        folder = scratch_path(df.sparkSession, "forest")
        dealt.repartition(groups, "group").groupBy("group").applyInArrow(grow, "tree int, nodes binary").write.parquet(folder)
        model = RandomForestModel(numTrees=p["numTrees"], numClasses=p["numClasses"], featuresCol=p["featuresCol"])
        return model._set(edges=[e.tolist() for e in edges], folder=folder)


class RandomForestModel(Model, _ForestParams, MLReadable, MLWritable):
    edges = Param(Params._dummy(), "edges", "bin bounds of each feature", TypeConverters.identity)
    folder = Param(Params._dummy(), "folder", "table of packed trees", TypeConverters.toString)

    @keyword_only
    def __init__(self, numTrees=100, numClasses=0, featuresCol="features_array") -> None:
        super().__init__()
        self._set(**self._input_kwargs)

    def write(self) -> MLWriter:
        return _ModelWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return _ModelReader()

    def first_trees(self, n: int) -> "RandomForestModel":
        """The forest of the first ``n`` trees, which is what fitting so many would have given."""
        return self.copy()._set(numTrees=n)

    def _transform(self, df: DataFrame) -> DataFrame:
        ship_package(df.sparkSession)
        column, classes, n_trees = (self.getOrDefault(p) for p in (self.featuresCol, self.numClasses, self.numTrees))
        edges = [np.asarray(e, dtype=float) for e in self.getOrDefault(self.edges)]
        folder = full_address(df.sparkSession, self.getOrDefault(self.folder))
        keep = [f for f in df.schema.fields if not isinstance(f.dataType, T.UserDefinedType)]
        schema = T.StructType(keep + [T.StructField("prediction", T.DoubleType()), T.StructField("probs", T.ArrayType(T.DoubleType()))])

        def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            forest = None
            for b in batches:
                forest = forest or _read_trees(folder, n_trees)
                out = b.copy()
                mean = _mean_value(forest, edges, np.stack(b[column].to_numpy())) if len(b) else np.zeros((0, max(1, classes)))
                if classes == 0:
                    out["prediction"], out["probs"] = mean[:, 0], None
                else:
                    probs = np.column_stack((1 - mean[:, 0], mean[:, 0])) if classes <= 2 else mean
                    out["prediction"], out["probs"] = probs.argmax(axis=1).astype(float) if len(b) else 0.0, list(probs)
                yield out

        return df.select(*[F.col(f"`{f.name}`") for f in keep]).mapInPandas(run, schema)


def _read_trees(folder: str, n_trees: int) -> list[dict[str, np.ndarray]]:
    store, root = FileSystem.from_uri(folder)
    found = dataset.dataset(root, filesystem=store, format="parquet").scanner(filter=dataset.field("tree") < n_trees, batch_size=TREES_PER_TASK, batch_readahead=1, fragment_readahead=1)
    trees = {number: unpacked(nodes) for batch in found.to_batches() for number, nodes in zip(batch["tree"].to_pylist(), batch["nodes"].to_pylist())}
    return [trees[number] for number in sorted(trees)]


def _mean_value(forest: list[dict[str, np.ndarray]], edges: list[np.ndarray], raw: np.ndarray) -> np.ndarray:
    """The mean over all trees of the value in the leaf that each row reaches."""
    x = np.stack([np.searchsorted(e, raw[:, i], side="left").astype(np.uint8) for i, e in enumerate(edges)], axis=1)
    total = np.zeros((len(x), forest[0]["value"].shape[1]))
    for tree in forest:
        node = np.zeros(len(x), np.int64)
        rows = np.arange(len(x))  # those that have not reached their leaf
        while len(rows):
            at = node[rows]
            cut = tree["cut"][at]
            rows, at, cut = (v[cut != _LEAF] for v in (rows, at, cut))
            node[rows] = tree["left"][at] + (x[rows, tree["feature"][at]] > cut)
        total += tree["value"][node]
    return total / len(forest)


class _ModelWriter(MLWriter):
    """Saves the settings as metadata and the trees as a table."""

    def __init__(self, model: RandomForestModel):
        super().__init__()
        self.model = model

    def saveImpl(self, path: str) -> None:
        DefaultParamsWriter.saveMetadata(self.model, path, self.sparkSession)
        self.sparkSession.read.parquet(self.model.getOrDefault("folder")).write.parquet(f"{path}/trees")


class _ModelReader(MLReader):
    def load(self, path: str) -> RandomForestModel:
        model = RandomForestModel()
        DefaultParamsReader.getAndSetParams(model, DefaultParamsReader.loadMetadata(path, self.sparkSession))
        return model._set(folder=f"{path}/trees")
