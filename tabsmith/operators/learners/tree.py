"""A single decision tree that splits only nodes of enough rows.

MLlib grows the tree. A node's split doesn't depend on those below it, so making leaves of all nodes
with fewer than ``minSplit`` rows gives the tree that such a limit would have grown.

A deep regression tree on many rows has nodes in proportion to them, and MLlib would read all rows again for every
few thousand nodes. There it grows the top alone, until the rows of a leaf fit in a task, which grows
everything below. These branches stay in shared storage, and rows are brought to their branch to predict.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyarrow import parquet
from pyarrow.fs import FileSelector, FileSystem
from pyspark import keyword_only
from pyspark.ml import Estimator, Model
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.regression import DecisionTreeRegressor
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsReader, DefaultParamsWritable, DefaultParamsWriter, MLReadable, MLReader, MLWritable, MLWriter
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabsmith.operators.learners.booster import _route
from tabsmith.operators.learners.forest import grow_tree, packed, unpacked
from tabsmith.session import full_address, scratch_path, ship_package

DEEPEST = 30  # MLlib grows no deeper trees; branches grown in tasks do where there is no limit
BINS = 128


class LimitedTree(Estimator, DefaultParamsReadable, DefaultParamsWritable):
    """Reads ``features`` (vector) to fit and ``features_array`` to predict."""

    maxDepth = Param(Params._dummy(), "maxDepth", "depth limit", TypeConverters.toInt)
    minSplit = Param(Params._dummy(), "minSplit", "fewest rows of a node that is split", TypeConverters.toInt)
    impurity = Param(Params._dummy(), "impurity", "gini, entropy or variance (regression)", TypeConverters.toString)
    weightCol = Param(Params._dummy(), "weightCol", "optional weight column", TypeConverters.toString)
    rowsPerTask = Param(Params._dummy(), "rowsPerTask", "rows whose branch one task grows", TypeConverters.toInt)

    @keyword_only
    def __init__(self, *, maxDepth=DEEPEST, minSplit=2, impurity="gini", weightCol="", rowsPerTask=100_000) -> None:
        super().__init__()
        self._setDefault(maxDepth=DEEPEST, minSplit=2, impurity="gini", weightCol="", rowsPerTask=100_000)
        self._set(**self._input_kwargs)

    def _fit(self, df: DataFrame) -> "LimitedTreeModel":
        g = self.getOrDefault
        learner = DecisionTreeRegressor if g(self.impurity) == "variance" else DecisionTreeClassifier
        weight = {"weightCol": g(self.weightCol)} if g(self.weightCol) else {}
        limit, most, rows = g(self.maxDepth), g(self.rowsPerTask), df.count()
        classes = g(self.impurity) != "variance"
        top = limit if rows <= most or classes else min(limit, math.ceil(math.log2(rows / most)) + 2)
        while True:
            grown = learner(maxDepth=top, impurity=g(self.impurity), maxBins=BINS, seed=42, **weight).fit(df)
            path = scratch_path(df.sparkSession, "tree")
            grown.save(path)
            nodes = df.sparkSession.read.parquet(f"{path}/data").orderBy("id").collect()
            depth = np.zeros(len(nodes), int)
            for i, n in enumerate(nodes):
                if n["leftChild"] >= 0:
                    depth[[n["leftChild"], n["rightChild"]]] = depth[i] + 1
            if top == limit or all(n["rawCount"] <= 2 * most for d, n in zip(depth, nodes) if d == top):
                break
            top = min(limit, top + 3)
        split = [n["leftChild"] >= 0 and n["rawCount"] >= g(self.minSplit) for n in nodes]
        cut_off = {i: limit - int(depth[i]) for i, n in enumerate(nodes) if n["leftChild"] < 0 and n["impurity"] != 0 and g(self.minSplit) <= n["rawCount"] <= 2 * most}
        model = LimitedTreeModel()._set(
            feature=[n["split"]["featureIndex"] if s else -1 for n, s in zip(nodes, split)],
            threshold=[float(n["split"]["leftCategoriesOrThreshold"][0]) if s else 0.0 for n, s in zip(nodes, split)],
            left=[n["leftChild"] for n in nodes],
            right=[n["rightChild"] for n in nodes],
            prediction=[float(n["prediction"]) for n in nodes],
            shares=[(np.array(n["impurityStats"]) / sum(n["impurityStats"])).tolist() for n in nodes] if classes else [],
        )
        return model._set(branches=self._grow_branches(df, model, cut_off)) if top < limit and cut_off else model

    def _grow_branches(self, df: DataFrame, model: "LimitedTreeModel", leaves: dict[int, int]) -> str:
        """Grows the tree on below ``leaves`` by so many levels, each in one task, and returns the folder of these branches."""
        g = self.getOrDefault
        tree, min_split, unlimited = model.nodes(), g(self.minSplit), g(self.maxDepth) >= DEEPEST
        weight = F.col(g(self.weightCol)).cast("double") if g(self.weightCol) else F.lit(1.0)

        def leaf_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for b in batches:
                x = b["x"].flatten().to_numpy(zero_copy_only=False).reshape(b.num_rows, -1)
                found = pa.array(_route(tree, x, use_bins=False), pa.int32())
                yield pa.RecordBatch.from_arrays([found, *b.columns], ["leaf", *b.schema.names]).filter(pa.array(np.isin(found, list(leaves))))

        def grow(table: pa.Table) -> pa.Table:
            x = table["x"].combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(len(table), -1)
            y, w = table["y"].to_numpy(), table["w"].to_numpy()
            edges = [np.unique(np.quantile(v, np.linspace(0, 1, 255), method="lower"))[:-1] for v in x.T]
            bins = np.stack([np.searchsorted(e, v, side="left").astype(np.uint8) for e, v in zip(edges, x.T)], axis=1)
            mean, scale = y.mean(), y.std() or 1.0
            below = 1 << 30 if unlimited else leaves[table["leaf"][0].as_py()]
            branch = grow_tree(bins, np.array([len(e) > 1 for e in edges]), (y[:, None] - mean) / scale, w, x.shape[1], 1, None, min_split, below)
            branch["value"] = branch["value"] * scale + mean
            inner = np.flatnonzero(branch["cut"] < 255)
            branch["threshold"] = np.zeros(len(branch["cut"]))
            branch["threshold"][inner] = [edges[f][c] for f, c in zip(branch["feature"][inner], branch["cut"][inner])]
            branch["feature"][branch["cut"] == 255] = -1
            branch["right"] = branch["left"] + 1
            return pa.table({"leaf": table["leaf"][:1], "nodes": pa.array([packed(branch)], pa.binary())})

        rows = df.select(F.col("features_array").alias("x"), F.col("label").cast("double").alias("y"), weight.alias("w"))
        folder = scratch_path(df.sparkSession, "branches")
        found = rows.mapInArrow(leaf_of, "leaf int, x array<double>, y double, w double").groupBy("leaf").applyInArrow(grow, "leaf int, nodes binary")
        found.write.partitionBy("leaf").parquet(folder)
        return folder


class LimitedTreeModel(Model, MLReadable, MLWritable):
    feature = Param(Params._dummy(), "feature", "feature that each node splits, -1 for leaves", TypeConverters.toListInt)
    threshold = Param(Params._dummy(), "threshold", "largest value that goes left", TypeConverters.toListFloat)
    left = Param(Params._dummy(), "left", "left child", TypeConverters.toListInt)
    right = Param(Params._dummy(), "right", "right child", TypeConverters.toListInt)
    prediction = Param(Params._dummy(), "prediction", "predicted value or class code", TypeConverters.toListFloat)
    shares = Param(Params._dummy(), "shares", "class shares of each node", TypeConverters.identity)

    branches = Param(Params._dummy(), "branches", "folder of the branches below leaves, by leaf", TypeConverters.toString)

    def write(self) -> MLWriter:
        return _ModelWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return _ModelReader()

    def nodes(self) -> dict[str, list]:
        return {p.name: self.getOrDefault(p) for p in self.params if self.isDefined(p)}

    def _transform(self, df: DataFrame) -> DataFrame:
        ship_package(df.sparkSession)
        tree = self.nodes()
        keep = [f for f in df.schema.fields if not isinstance(f.dataType, T.UserDefinedType)]
        schema = T.StructType(keep + [T.StructField("prediction", T.DoubleType()), T.StructField("probs", T.ArrayType(T.DoubleType()))])

        def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            value, shares = np.asarray(tree["prediction"]), tree["shares"]
            for b in batches:
                leaf = _route(tree, np.stack(b["features_array"].to_numpy()), use_bins=False) if len(b) else np.zeros(0, int)
                yield b.assign(prediction=value[leaf], probs=[shares[i] if shares else None for i in leaf], _leaf=leaf)

        leaf = T.StructField("_leaf", T.IntegerType())
        found = df.select(*[F.col(f"`{f.name}`") for f in keep]).mapInPandas(run, T.StructType([*schema, leaf]))
        if not tree.get("branches"):
            return found.drop("_leaf")
        address = full_address(df.sparkSession, tree["branches"])
        store, root = FileSystem.from_uri(address)
        leaves = {int(f.base_name.split("=")[1]) for f in store.get_file_info(FileSelector(root)) if f.base_name.startswith("leaf=")}

        def follow(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            held, branch = None, {}
            for b in batches:
                for leaf, part in b.groupby("_leaf"):
                    if leaf in leaves:
                        if leaf != held:
                            held, branch = leaf, _read_branch(address, leaf)
                        value = branch["value"][_route(branch, np.stack(part["features_array"].to_numpy()), use_bins=False)]
                        part = part.assign(prediction=value[:, 0])
                    yield part.drop(columns="_leaf")

        return found.repartition("_leaf").sortWithinPartitions("_leaf").mapInPandas(follow, schema)


def _read_branch(folder: str, leaf: int) -> dict[str, np.ndarray]:
    store, root = FileSystem.from_uri(folder)
    (file,) = (f.path for f in store.get_file_info(FileSelector(f"{root}/leaf={leaf}")) if f.path.endswith(".parquet"))
    with store.open_input_file(file) as f:
        return unpacked(parquet.ParquetFile(f).read()["nodes"][0].as_py())


class _ModelWriter(MLWriter):
    """Saves the top of the tree as metadata and its branches as a table."""

    def __init__(self, model: LimitedTreeModel):
        super().__init__()
        self.model = model

    def saveImpl(self, path: str) -> None:
        DefaultParamsWriter.saveMetadata(self.model, path, self.sparkSession)
        if self.model.isDefined("branches"):
            self.sparkSession.read.parquet(self.model.getOrDefault("branches")).repartition("leaf").write.partitionBy("leaf").parquet(f"{path}/branches")


class _ModelReader(MLReader):
    def load(self, path: str) -> LimitedTreeModel:
        model = LimitedTreeModel()
        DefaultParamsReader.getAndSetParams(model, DefaultParamsReader.loadMetadata(path, self.sparkSession))
        return model._set(branches=f"{path}/branches") if model.isDefined("branches") else model
