"""Distributed histogram gradient boosting (Chen and Guestrin, 2016; Ke et al., 2017).

Features are cut into bins at approximate quantiles. One Spark job in barrier mode then grows all
trees: each task keeps its binned rows in memory and sums (gradient, hessian, rows, weight) per
node, feature and bin with NumPy; the tasks exchange these sums as small files in shared storage,
and each picks the same splits from the totals. Rows never leave their task, and a node's sums are bounded by its bins. Of two
children only one is summed and exchanged; the other is the difference from the parent. If a task
is lost, Spark starts the job again.

Growth policies:
- ``depthwise``: every leaf of a level with a useful split is split, up to ``max_depth``.
- ``leafwise``: best leaf first up to ``max_leaves``. An exchange covers the children of the top-B
  leaves by gain (B = leaves still allowed), which are all that best-first order could split next,
  so the result equals the one-split-at-a-time order with fewer exchanges.
Split gain is G_L²/(H_L+λ) + G_R²/(H_R+λ) − G²/(H+λ); with ``split_on='weight'`` the hessian is
replaced by the sample weight (a least-squares fit of the gradients, as in first-order boosting).
Leaf values are Newton steps −G/(H+λ), scaled by the learning rate.
"""

from __future__ import annotations

import itertools
import pickle
import time
import uuid
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyarrow.fs import FileSystem, FileType
from pyspark import BarrierTaskContext, keyword_only
from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabsmith.session import shared_folder, ship_package

STATS = 4  # gradient, hessian, rows, weight
# Training rows that are worth one more task.
ROWS_PER_TASK = 50_000
# Rows that are summed at once, which bounds a task's working memory.
CHUNK_ROWS = 1 << 16
# Which bits are set in each value of a byte.
BITS = (np.arange(256) >> np.arange(8)[:, None] & 1).astype(float)


class _BoosterParams(Params):
    objective = Param(Params._dummy(), "objective", "binary, multiclass or squared", TypeConverters.toString)
    growth = Param(Params._dummy(), "growth", "depthwise or leafwise", TypeConverters.toString)
    splitOn = Param(Params._dummy(), "splitOn", "hessian or weight", TypeConverters.toString)
    numTrees = Param(Params._dummy(), "numTrees", "boosting rounds", TypeConverters.toInt)
    learningRate = Param(Params._dummy(), "learningRate", "shrinkage", TypeConverters.toFloat)
    maxDepth = Param(Params._dummy(), "maxDepth", "depth limit, 0 for none", TypeConverters.toInt)
    maxLeaves = Param(Params._dummy(), "maxLeaves", "leaf limit, 0 for none", TypeConverters.toInt)
    regLambda = Param(Params._dummy(), "regLambda", "L2 penalty on leaf values", TypeConverters.toFloat)
    minChildHessian = Param(Params._dummy(), "minChildHessian", "minimum hessian per child", TypeConverters.toFloat)
    minChildRows = Param(Params._dummy(), "minChildRows", "minimum rows per child", TypeConverters.toInt)
    rowShare = Param(Params._dummy(), "rowShare", "share of the rows drawn for each round", TypeConverters.toFloat)
    columnShare = Param(Params._dummy(), "columnShare", "share of the features drawn for each round", TypeConverters.toFloat)
    seed = Param(Params._dummy(), "seed", "seed of these draws", TypeConverters.toInt)
    maxBins = Param(Params._dummy(), "maxBins", "bins per feature", TypeConverters.toInt)
    numClasses = Param(Params._dummy(), "numClasses", "classes for multiclass", TypeConverters.toInt)
    featuresCol = Param(Params._dummy(), "featuresCol", "feature array column", TypeConverters.toString)
    labelCol = Param(Params._dummy(), "labelCol", "label column (codes for classifiers)", TypeConverters.toString)
    weightCol = Param(Params._dummy(), "weightCol", "optional weight column", TypeConverters.toString)

    def __init__(self) -> None:
        super().__init__()
        self._setDefault(
            objective="binary",
            growth="depthwise",
            splitOn="hessian",
            numTrees=100,
            learningRate=0.1,
            maxDepth=3,
            maxLeaves=0,
            regLambda=1.0,
            minChildHessian=1.0,
            minChildRows=1,
            rowShare=1.0,
            columnShare=1.0,
            seed=42,
            maxBins=256,
            numClasses=2,
            featuresCol="features_array",
            labelCol="label",
            weightCol="",
        )


# ---------------------------------------------------------------------------------------------
# Trees as flat arrays: feature, threshold (raw value, x <= t goes left), bin, left, right, value
# ---------------------------------------------------------------------------------------------


def _new_tree() -> dict:
    return {"feature": [-1], "bin": [-1], "threshold": [0.0], "left": [-1], "right": [-1], "value": [0.0], "depth": [0], "parent": [-1]}


def _route(tree: dict, bins: np.ndarray, use_bins: bool = True) -> np.ndarray:
    """Node index reached by each row (a leaf, or an unsplit node of a partial tree)."""
    node = np.zeros(bins.shape[0], dtype=np.int64)
    feat = np.asarray(tree["feature"])
    cut = np.asarray(tree["bin"] if use_bins else tree["threshold"])
    left = np.asarray(tree["left"])
    right = np.asarray(tree["right"])
    active = feat[node] >= 0
    while active.any():
        idx = np.nonzero(active)[0]
        nd = node[idx]
        f = feat[nd]
        go_left = bins[idx, f] <= cut[nd]
        node[idx] = np.where(go_left, left[nd], right[nd])
        active[idx] = feat[node[idx]] >= 0
    return node


def _tree_output(tree: dict, bins: np.ndarray, use_bins: bool = True) -> np.ndarray:
    return np.asarray(tree["value"])[_route(tree, bins, use_bins)]


def _scores(init: np.ndarray, trees: list[list[dict]], x: np.ndarray, use_bins: bool) -> np.ndarray:
    """Raw scores (n x K): init plus every finished round (one tree per class per round)."""
    out = np.tile(np.asarray(init, dtype=float), (x.shape[0], 1))
    for round_trees in trees:
        for c, t in enumerate(round_trees):
            out[:, c] += _tree_output(t, x, use_bins)
    return out


def _grad_hess(objective: str, raw: np.ndarray, y: np.ndarray, w: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    if objective == "squared":
        return ((raw[:, 0] - y) * w)[:, None], w[:, None]
    if objective == "binary":
        p = 1.0 / (1.0 + np.exp(-raw[:, 0]))
        return ((p - y) * w)[:, None], (np.maximum(p * (1.0 - p), 1e-16) * w)[:, None]
    z = raw - raw.max(axis=1, keepdims=True)
    e = np.exp(z)
    p = e / e.sum(axis=1, keepdims=True)
    onehot = np.zeros_like(p)
    onehot[np.arange(len(y)), y.astype(int)] = 1.0
    return (p - onehot) * w[:, None], np.maximum(p * (1.0 - p), 1e-16) * w[:, None]


class _Rows:
    """One task's binned rows, and the sums over all tasks of whatever is asked about them.

    Features of two bins, which most are, take one bit each: eight share a column of ``x``, whose sums
    for each of its 256 values give those of the eight.
    """

    def __init__(self, parts: Iterable[tuple[np.ndarray, np.ndarray, np.ndarray]], sizes: list[int], gather: Callable[[np.ndarray], np.ndarray]):
        self.gather = gather
        sizes = np.asarray(sizes)
        self.offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64)
        self.two = np.flatnonzero(sizes == 2)
        self.many = np.flatnonzero(sizes > 2)
        self.one = np.flatnonzero(sizes == 1)
        self.place = {f: (i, None) for i, f in enumerate(self.many)} | {f: (len(self.many) + i // 8, i % 8) for i, f in enumerate(self.two)}
        self.widths = [*sizes[self.many], *[256] * -(-len(self.two) // 8)]
        kind = np.uint8 if max(sizes) <= 256 else np.int16
        self.x, self.y, self.w = np.zeros((0, len(self.widths)), kind), np.zeros(0), np.zeros(0)
        filled = 0
        for x, y, w in parts:
            end = filled + len(y)
            if end > len(self.y):
                self._resize(max(end, len(self.y) * 5 // 4))
            self.x[filled:end, : len(self.many)] = x[:, self.many]
            self.x[filled:end, len(self.many) :] = np.packbits(x[:, self.two].astype(bool), axis=1, bitorder="little")
            self.y[filled:end], self.w[filled:end] = y, w
            filled = end
        self._resize(filled)
        self.weighted = bool((self.w != 1).any())
        if not self.weighted:
            self.w = np.broadcast_to(1.0, filled)

    def _resize(self, rows: int) -> None:
        for array in (self.x, self.y, self.w):  # in place, so that there is never a second copy
            array.resize((rows, *array.shape[1:]), refcheck=False)

    def start(self, objective: str, k: int) -> np.ndarray:
        """Initial scores: the mean, the log odds or the log shares of the classes."""
        if objective == "squared":
            total, weight = self.gather(np.array([(self.y * self.w).sum(), self.w.sum()]))
            init = np.array([total / weight if weight else 0.0])
        elif objective == "binary":
            pos, neg = self.gather(np.array([(self.y * self.w).sum(), ((1 - self.y) * self.w).sum()]))
            init = np.array([np.log(max(pos, 1e-12) / max(neg, 1e-12))])
        else:
            w = self.gather(np.bincount(self.y.astype(int), self.w, k)[:k]) + 1e-12
            init = np.log(w / w.sum())
        self.margins = np.tile(init, (len(self.y), 1))
        return init

    def begin_round(self, objective: str, trees: list[dict], drawn: np.ndarray | None = None) -> None:
        g, h = _grad_hess(objective, self.margins, self.y, self.w)
        # Sums that are the same are taken once; None stands for ones.
        rows = None if drawn is None else drawn.astype(float)
        weight = rows if not self.weighted else self.w if drawn is None else self.w * drawn
        self.stats = []
        for c in range(len(trees)):
            own = [v[:, c] if drawn is None else v[:, c] * drawn for v in ((g,) if objective == "squared" else (g, h))]
            self.stats.append([*own, *[weight] * (2 - len(own)), rows, weight])
        self.trees = trees
        self.members = [{0: np.arange(len(self.y), dtype=np.int32)} for _ in trees]
        self.totals: dict[tuple[int, int], np.ndarray] = {}

    def at(self, c: int, node: int) -> np.ndarray:
        """The task's rows in a node of class ``c``'s tree."""
        own = self.members[c]
        if node not in own:
            t = self.trees[c]
            parent = t["parent"][node]
            rows = self.at(c, parent)
            column, bit = self.place[t["feature"][parent]]
            values = self.x[rows, column]
            left = values <= t["bin"][parent] if bit is None else values & (1 << bit) == 0
            own[t["left"][parent]], own[t["right"][parent]] = rows[left], rows[~left]
        return own[node]

    def _sums(self, c: int, node: int) -> np.ndarray:
        rows = self.at(c, node)
        distinct = {id(s): s for s in self.stats[c]}
        sums = [np.zeros((width, len(distinct))) for width in self.widths]
        whole = np.zeros(len(distinct))
        for start in range(0, len(rows), CHUNK_ROWS):
            part = rows[start : start + CHUNK_ROWS]
            x = self.x[part]
            stats = [None if s is None else s[part] for s in distinct.values()]
            whole += [len(part) if s is None else s.sum() for s in stats]
            for column, found in enumerate(sums):
                bins = x[:, column].astype(np.intp)
                for i, s in enumerate(stats):
                    found[:, i] += np.bincount(bins, s, len(found))
        out = np.zeros((self.offsets[-1], len(distinct)))
        out[self.offsets[self.one]] = whole
        for f, found in zip(self.many, sums):
            out[self.offsets[f] : self.offsets[f + 1]] = found
        if len(self.two):
            high = np.concatenate([BITS @ found for found in sums[len(self.many) :]])[: len(self.two)]
            out[self.offsets[self.two]], out[self.offsets[self.two] + 1] = whole - high, high
        return out[:, [list(distinct).index(id(s)) for s in self.stats[c]]]

    def histograms(self, targets: list[tuple[int, int]]) -> list[np.ndarray]:
        """Sums over all tasks for each (class, node). Children come in pairs, left first."""
        asked = targets if targets[0][1] == 0 else targets[::2]
        for key, total in zip(asked, self.gather(np.stack([self._sums(*key) for key in asked]))):
            self.totals[key] = total
        for (c, left), (_, right) in zip(targets[::2], targets[1::2]) if asked is not targets else ():
            self.totals[c, right] = self.totals[c, self.trees[c]["parent"][left]] - self.totals[c, left]
        return [self.totals[key] for key in targets]

    def end_round(self) -> None:
        for c, t in enumerate(self.trees):
            reached = [0]
            while reached:
                node = reached.pop()
                if t["feature"][node] >= 0:
                    reached += [t["left"][node], t["right"][node]]
                else:
                    self.margins[self.at(c, node), c] += t["value"][node]


def _gather_sums(context: BarrierTaskContext, folder: str) -> Callable[[np.ndarray], np.ndarray]:
    """Adds up an array over all tasks of the job, in the same order everywhere.

    Arrays are swapped as files in the shared ``folder``, since Spark's own exchange between tasks
    waits a full second each time. Names are new for every attempt of the job. When an exchange is
    complete, all tasks have read the one before it, and each removes its own file of that one.
    """
    if len(context.getTaskInfos()) == 1:
        return lambda own: own
    store, root = FileSystem.from_uri(folder)
    store.create_dir(root, recursive=True)
    mine = uuid.uuid4().hex
    names = context.allGather(mine)
    numbers = itertools.count()

    def received(path: str, size: int) -> bytes:
        wait = 0.001
        while store.get_file_info(path).type == FileType.NotFound:
            time.sleep(wait)
            wait = min(2 * wait, 0.05)
        with store.open_input_file(path) as f:
            return pa.decompress(f.read(), size, "lz4", asbytes=True)

    def gather(own: np.ndarray) -> np.ndarray:
        number = next(numbers)
        with store.open_output_stream(f"{root}/{mine}-{number}.part", compression=None) as out:
            out.write(pa.compress(own.tobytes(), "lz4", asbytes=True))
        store.move(f"{root}/{mine}-{number}.part", f"{root}/{mine}-{number}")
        total = np.zeros(own.shape)
        for name in names:
            total += own if name == mine else np.frombuffer(received(f"{root}/{name}-{number}", own.nbytes)).reshape(own.shape)
        if number:
            store.delete_file(f"{root}/{mine}-{number - 1}")
        return total

    return gather


class HistogramBooster(Estimator, _BoosterParams, DefaultParamsReadable, DefaultParamsWritable):
    @keyword_only
    def __init__(self, **kwargs) -> None:
        super().__init__()
        self._set(**{k: v for k, v in self._input_kwargs.items() if v is not None})

    def _fit(self, df: DataFrame) -> "HistogramBoosterModel":
        ship_package(df.sparkSession)
        g = self.getOrDefault
        objective, fcol, ycol, wcol = g(self.objective), g(self.featuresCol), g(self.labelCol), g(self.weightCol)
        k = g(self.numClasses) if objective == "multiclass" else 1
        base = df.select(F.col(fcol).alias("x"), F.col(ycol).cast("double").alias("y"), (F.col(wcol).cast("double") if wcol else F.lit(1.0)).alias("w"))
        edges = bin_edges(base, len(base.select("x").first()["x"]), g(self.maxBins))
        sizes = [len(e) + 1 for e in edges]
        settings = {p.name: self.getOrDefault(p) for p in self.params if self.isDefined(p)}
        # All tasks of the job must run at once, so there are no more than the cluster has slots.
        parts = max(1, min(df.sparkSession.sparkContext.defaultParallelism, -(-base.count() // ROWS_PER_TASK)))
        folder = shared_folder(df.sparkSession, "boosting")

        def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            context = BarrierTaskContext.get()
            rows = _Rows((binned(iter([batch]), edges) for batch in batches), sizes, _gather_sums(context, folder))
            init = rows.start(objective, k)
            trees = [_grow_round(rows, settings, sizes, k, (number, context.partitionId())) for number in range(settings["numTrees"])]
            if context.partitionId() == 0:
                yield pa.RecordBatch.from_pydict({"fitted": pa.array([pickle.dumps((init, trees))], pa.binary())})

        fitted = base.repartition(parts).mapInArrow(train, "fitted binary", barrier=True).collect()
        init, trees = pickle.loads(fitted[0]["fitted"])
        for round_trees in trees:
            for tr in round_trees:
                _to_raw_thresholds(tr, edges)
        model = HistogramBoosterModel(
            objective=objective, numClasses=k if objective == "multiclass" else g(self.numClasses), featuresCol=fcol
        )
        model._set(init=[float(v) for v in init], trees=[[_strip(t) for t in r] for r in trees])
        return model


def _grow_round(rows: _Rows, settings: dict, sizes: list[int], k: int, place: tuple[int, int]) -> list[dict]:
    """One tree for each class, grown on the gradients at the current margins; ``place`` is (round, task)."""
    lam, lr = settings["regLambda"], settings["learningRate"]
    by_weight = settings["splitOn"] == "weight"
    max_depth = settings["maxDepth"] or 10**6
    max_leaves = settings["maxLeaves"] or 10**9
    partial = [_new_tree() for _ in range(k)]
    info: list[dict] = [{} for _ in range(k)]  # per class: node -> (totals, best split)
    drawn = np.random.default_rng([settings["seed"], 0, *place]).random(len(rows.y)) < settings["rowShare"] if settings["rowShare"] < 1 else None
    rows.begin_round(settings["objective"], partial, drawn)
    tried = np.ones(len(sizes), bool)
    if settings["columnShare"] < 1:
        left_out = len(sizes) - max(1, round(settings["columnShare"] * len(sizes)))
        tried[np.random.default_rng([settings["seed"], 1, place[0]]).permutation(len(sizes))[:left_out]] = False

    def run_pass(targets):
        for (c, nd), hist in zip(targets, rows.histograms(targets)):
            info[c][nd] = _best_split(hist, sizes, lam, by_weight, settings["minChildHessian"], settings["minChildRows"], tried)

    def split(c, nd):
        t = partial[c]
        best = info[c][nd]["best"]
        for _ in ("left", "right"):
            for key, value in (("feature", -1), ("bin", -1), ("threshold", 0.0), ("left", -1), ("right", -1), ("value", 0.0), ("depth", t["depth"][nd] + 1), ("parent", nd)):
                t[key].append(value)
        t["feature"][nd], t["bin"][nd] = best["feature"], best["bin"]
        t["left"][nd], t["right"][nd] = len(t["value"]) - 2, len(t["value"]) - 1
        parent = info[c][nd]
        info[c][t["left"][nd]] = {"G": best["GL"], "H": best["HL"], "best": None}
        info[c][t["right"][nd]] = {"G": parent["G"] - best["GL"], "H": parent["H"] - best["HL"], "best": None}
        return t["left"][nd], t["right"][nd]

    def can_split(c, nd):
        e = info[c].get(nd)
        return e is not None and e["best"] is not None and partial[c]["depth"][nd] < max_depth

    run_pass([(c, 0) for c in range(k)])
    if settings["growth"] == "depthwise":
        frontier = [(c, 0) for c in range(k)]
        while frontier:
            children = [(c, ch) for c, nd in frontier if can_split(c, nd) for ch in split(c, nd)]
            frontier = [(c, ch) for c, ch in children if partial[c]["depth"][ch] < max_depth]
            if frontier:
                run_pass(frontier)
    else:
        _grow_leafwise(list(range(k)), partial, info, run_pass, split, can_split, max_leaves)
    for c, t in enumerate(partial):
        _set_leaf_values(t, info[c], lam, lr)
    rows.end_round()
    return partial


def _grow_leafwise(classes, partial, info, run_pass, split, can_split, max_leaves):
    """Best-first growth of one tree per class; every pass serves all classes' trees."""
    leaves = {c: {0} for c in classes}
    pending: dict[int, dict[int, tuple[int, int]]] = {c: {} for c in classes}  # speculative splits
    active = set(classes)
    while active:
        targets = []
        for c in sorted(active):
            # commit best-first splits whose children are known; stop at the first unknown one
            progressed = False
            while len(leaves[c]) < max_leaves:
                cand = [nd for nd in leaves[c] if can_split(c, nd)]
                if not cand:
                    break
                top = max(cand, key=lambda nd: (info[c][nd]["best"]["gain"], -nd))
                if top not in pending[c]:
                    break
                leaves[c].discard(top)
                leaves[c].update(pending[c].pop(top))
                progressed = True
            cand = [nd for nd in leaves[c] if can_split(c, nd)]
            if len(leaves[c]) >= max_leaves or not cand:
                active.discard(c)
                continue
            budget = max_leaves - len(leaves[c])
            cand.sort(key=lambda nd: (-info[c][nd]["best"]["gain"], nd))
            expand = [nd for nd in cand[:budget] if nd not in pending[c]]
            if not expand and not progressed:
                active.discard(c)
                continue
            for nd in expand:
                kids = split(c, nd)
                pending[c][nd] = kids
                targets.extend((c, ch) for ch in kids)
        if targets:
            run_pass(targets)
    # undo speculative splits that best-first order never took
    for c in classes:
        t = partial[c]
        for nd in pending[c]:
            t["feature"][nd], t["bin"][nd], t["left"][nd], t["right"][nd] = -1, -1, -1, -1




def _best_split(hist: np.ndarray, sizes: list[int], lam: float, by_weight: bool, min_h: float, min_rows: int, tried: np.ndarray) -> dict:
    """Totals of a node and its best (feature, bin) split, among the features ``tried``, from its sums per bin of every feature."""
    offsets = np.concatenate([[0], np.cumsum(sizes)])
    tot = hist[: offsets[1]].sum(axis=0)
    G, H, N, W = tot
    denom = (W if by_weight else H) + lam
    parent = G * G / denom if denom > 0 else 0.0
    run = np.concatenate((np.zeros((1, STATS)), np.cumsum(hist, axis=0)))
    feature = np.repeat(np.arange(len(sizes)), sizes)
    last = np.zeros(len(hist), bool)
    last[offsets[1:] - 1] = True
    left = (run[1:] - run[offsets[feature]])[~last]  # left side when splitting after each bin but the last
    feature, place = feature[~last], (np.arange(len(hist)) - offsets[feature])[~last]
    gl, hl, nl, wl = left.T
    nl = np.round(nl)
    gr, hr, nr, wr = G - gl, H - hl, N - nl, W - wl
    sl = (wl if by_weight else hl) + lam
    sr = (wr if by_weight else hr) + lam
    with np.errstate(divide="ignore", invalid="ignore"):
        gain = gl * gl / sl + gr * gr / sr - parent
    ok = (nl >= min_rows) & (nr >= min_rows) & (hl >= min_h) & (hr >= min_h) & (sl > 0) & (sr > 0) & tried[feature]
    gain = np.where(ok & np.isfinite(gain), gain, -np.inf)
    best = None
    if gain.size and np.max(gain) > 1e-12:
        i = int(np.argmax(gain))
        best = {"feature": int(feature[i]), "bin": int(place[i]), "gain": float(gain[i]), "GL": float(gl[i]), "HL": float(hl[i])}
    return {"G": float(G), "H": float(H), "N": float(N), "W": float(W), "best": best}


def _set_leaf_values(tree: dict, info: dict, lam: float, lr: float) -> None:
    """Newton leaf values −lr·G/(H + λ) from each leaf's gradient and hessian totals."""
    for nd in range(len(tree["value"])):
        if tree["feature"][nd] >= 0 or nd not in info:
            continue
        gsum, hsum = info[nd]["G"], info[nd]["H"]
        tree["value"][nd] = -lr * gsum / (hsum + lam) if hsum + lam > 0 else 0.0


def bin_edges(base: DataFrame, n_feat: int, max_bins: int) -> list[np.ndarray]:
    """Cut values of each feature: distinct approximate quantiles below the largest value.

    Most features are indicators of a category, which need no quantiles.
    """
    x = [F.col("x")[i] for i in range(n_feat)]
    found = base.agg(F.array(*[F.min(v) for v in x]), F.array(*[F.max(v) for v in x]), F.array(*[F.max(~v.isin(0.0, 1.0)) for v in x])).first()
    edges = [np.array([0.0] if low < high else []) if not other else None for low, high, other in zip(*found)]
    wide = [i for i, e in enumerate(edges) if e is None]
    if wide:
        probs = [i / (max_bins - 1) for i in range(max_bins)]
        quantiles = base.agg(*[F.percentile_approx(x[i], probs, 4 * max_bins) for i in wide]).first()
        for i, q in zip(wide, quantiles):
            edges[i] = np.unique(np.asarray(q, dtype=float))[:-1]
    return edges


def binned(batches: Iterator[pa.RecordBatch], edges: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The task's rows as bin numbers, labels and weights."""
    kind = np.uint8 if max(map(len, edges)) < 256 else np.int16
    x, y, w = [np.zeros((0, len(edges)), kind)], [np.zeros(0)], [np.zeros(0)]
    for batch in batches:
        raw = batch.column("x").flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, len(edges))
        x.append(np.stack([np.searchsorted(e, raw[:, i], side="left").astype(kind) for i, e in enumerate(edges)], axis=1))
        y.append(batch.column("y").to_numpy(zero_copy_only=False))
        w.append(batch.column("w").to_numpy(zero_copy_only=False))
    return np.concatenate(x), np.concatenate(y), np.concatenate(w)


def _to_raw_thresholds(tree: dict, edges: list[np.ndarray]) -> None:
    for nd, (f, b) in enumerate(zip(tree["feature"], tree["bin"])):
        if f >= 0:
            e = edges[f]
            tree["threshold"][nd] = float(e[b]) if b < len(e) else float("inf")


def _strip(tree: dict) -> dict:
    return {k: list(tree[k]) for k in ("feature", "threshold", "left", "right", "value")}


class HistogramBoosterModel(Model, DefaultParamsReadable, DefaultParamsWritable):
    objective = Param(Params._dummy(), "objective", "loss", TypeConverters.toString)
    numClasses = Param(Params._dummy(), "numClasses", "classes", TypeConverters.toInt)
    featuresCol = Param(Params._dummy(), "featuresCol", "feature array column", TypeConverters.toString)
    init = Param(Params._dummy(), "init", "initial scores", TypeConverters.toListFloat)
    trees = Param(Params._dummy(), "trees", "trees per round and class", TypeConverters.identity)

    @keyword_only
    def __init__(self, objective="binary", numClasses=2, featuresCol="features_array") -> None:
        super().__init__()
        self._setDefault(objective="binary", numClasses=2, featuresCol="features_array", init=[0.0], trees=[])
        self._set(**{k: v for k, v in self._input_kwargs.items() if v is not None})

    def first_trees(self, n: int) -> "HistogramBoosterModel":
        """The model after ``n`` rounds, which is what fitting so many would have given."""
        return self.copy()._set(trees=self.getOrDefault(self.trees)[:n])

    def _transform(self, df: DataFrame) -> DataFrame:
        ship_package(df.sparkSession)
        objective = self.getOrDefault(self.objective)
        init = np.asarray(self.getOrDefault(self.init))
        trees = self.getOrDefault(self.trees)
        fcol = self.getOrDefault(self.featuresCol)
        k = len(init)
        keep = [f for f in df.schema.fields if not isinstance(f.dataType, T.UserDefinedType)]
        schema = T.StructType(keep + [T.StructField("prediction", T.DoubleType()), T.StructField("probs", T.ArrayType(T.DoubleType()))])
        names = [f.name for f in keep]

        def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for b in batches:
                x = np.stack(b[fcol].to_numpy()) if len(b) else np.zeros((0, 1))
                raw = _scores(init, trees, x, False) if len(b) else np.zeros((0, k))
                out = b.copy()
                if objective == "squared":
                    out["prediction"] = raw[:, 0]
                    out["probs"] = [None] * len(b)
                elif objective == "binary":
                    p1 = 1.0 / (1.0 + np.exp(-raw[:, 0]))
                    out["prediction"] = (p1 > 0.5).astype(float)
                    out["probs"] = [[1.0 - v, v] for v in p1]
                else:
                    z = raw - raw.max(axis=1, keepdims=True)
                    e = np.exp(z)
                    p = e / e.sum(axis=1, keepdims=True)
                    out["prediction"] = p.argmax(axis=1).astype(float)
                    out["probs"] = [row.tolist() for row in p]
                yield out

        return df.select(*names).mapInPandas(run, schema)
