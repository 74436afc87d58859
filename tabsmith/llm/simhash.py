"""Near-duplicate documents by SimHash fingerprints, linked by a self-join of binary tries."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabsmith.functions.joins import broadcast_if_small
from tabsmith.llm.common import in_tasks, stored, text_bytes, whole_groups
from tabsmith.llm.components import connected_components

BITS = 64
HASH_SEED = 42
#: Fingerprints that share a key are compared in one task; keys with more are split by further bits.
MOST_PER_KEY = 4_000
#: Node pairs with so few value pairs below them are compared value by value.
LEAF_PAIRS = 64


def fingerprint(text: bytes | None, shingle_words: int) -> int:
    """The SimHash of a text: a bit is set if it is set in over half of the shingles' hashes."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    runs = zip(*(words[i:] for i in range(shingle_words))) if len(words) > shingle_words else [words]
    n = max(1, len(words) - shingle_words + 1)
    hashes = np.fromiter((xxhash.xxh64_intdigest(s, HASH_SEED) for s in map(b" ".join, runs)), np.uint64, n)
    counts = np.zeros(BITS, np.int64)
    for i in range(0, n, 1 << 16):
        counts += np.unpackbits(hashes[i : i + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(counts * 2 > n, bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", shingle_words: int = 3) -> DataFrame:
    """``id`` and ``fp``, the 64-bit fingerprint as a long, of every row."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = np.fromiter((fingerprint(t.as_py(), shingle_words) for t in batch.column(1)), np.uint64, batch.num_rows)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(own.view(np.int64))], ["id", "fp"])

    return in_tasks(docs.select(F.col(id_column).cast("long").alias("id"), text_bytes(text_column)), work, "id long, fp long")


def _cover(fixed: int, parts: int) -> list[int]:
    """Masks that add to ``fixed`` one of ``parts`` blocks of the free bits.

    Two values that differ in fewer than ``parts`` bits agree in at least one block.
    """
    free = [i for i in range(BITS - 1, -1, -1) if not fixed >> i & 1]
    return [fixed | sum(1 << int(i) for i in block) for block in np.array_split(free, parts)]


def _signed(mask: int) -> int:
    return mask - (1 << BITS) if mask >> (BITS - 1) else mask


def _keyed(points: DataFrame, masks: list[int]) -> DataFrame:
    return points.withColumn("mask", F.explode(F.array(*[F.lit(_signed(m)).cast("long") for m in masks]))).withColumn("key", F.expr("fp & mask"))


def _with_bounded_keys(points: DataFrame, max_bits: int, most: int) -> DataFrame:
    """Give each fingerprint the keys under which it meets all others within ``max_bits`` bits.

    A key that too many fingerprints share is replaced by keys of more bits, which again leave no
    close pair apart. Fingerprints are distinct, so this ends after a few rounds.
    """
    parts = max_bits + 1
    level, done = _keyed(points, _cover(0, parts)), []
    while True:
        level = stored(level, "keys")
        crowded = stored(level.groupBy("mask", "key").count().where(F.col("count") > most).drop("count"), "crowded")
        masks = [int(r["mask"]) % (1 << BITS) for r in crowded.select("mask").distinct().collect()]
        masks = [m for m in masks if BITS - m.bit_count() > parts]
        if not masks:
            done.append(level)
            break
        crowded = broadcast_if_small(crowded.where(F.col("mask").isin([_signed(m) for m in masks])))
        done.append(level.join(crowded, ["mask", "key"], "left_anti"))
        hot = level.join(crowded, ["mask", "key"], "left_semi")
        finer = F.create_map(*[x for m in masks for x in (F.lit(_signed(m)).cast("long"), F.array(*[F.lit(_signed(c)).cast("long") for c in _cover(m, parts)]))])
        level = hot.select("id", "fp", F.explode(finer[F.col("mask")]).alias("mask")).withColumn("key", F.expr("fp & mask")).distinct()
    keyed = done[0]
    for other in done[1:]:
        keyed = keyed.unionByName(other)
    return keyed


class _Forest:
    """Components of the values of one piece, as the smallest position each is linked to."""

    def __init__(self, n: int):
        self.label = np.arange(n)
        self._count_changes()

    def _count_changes(self) -> None:
        self.changes = np.concatenate(([0], np.cumsum(self.label[1:] != self.label[:-1])))

    def link(self, a: np.ndarray, b: np.ndarray) -> None:
        changed = False
        while True:
            x, y = self.label[a], self.label[b]
            apart = x != y
            if not apart.any():
                break
            changed = True
            a, b, x, y = a[apart], b[apart], x[apart], y[apart]
            np.minimum.at(self.label, np.maximum(x, y), np.minimum(x, y))
            while True:
                up = self.label[self.label]
                if (up == self.label).all():
                    break
                self.label = up
        if changed:
            self._count_changes()

    def joined(self, lo: np.ndarray, hi: np.ndarray, lo2: np.ndarray, hi2: np.ndarray) -> np.ndarray:
        """Whether all values of both ranges are in one component already."""
        c = self.changes
        return (c[hi - 1] == c[lo]) & (c[hi2 - 1] == c[lo2]) & (self.label[lo] == self.label[lo2])


def trie_components(values: np.ndarray, groups: np.ndarray, max_bits: int, most_pairs: int = 1 << 15) -> np.ndarray:
    """For each value, the position of the first value of its component.

    ``values`` (unsigned 64-bit) are sorted and distinct within each group, and groups lie
    together. A group is a binary trie whose nodes are ranges of positions. The walk starts with
    every root paired with itself and goes down both nodes of a pair at once: children on equal
    bits keep the pair's count of differing bits, children on unequal bits add one, and a pair
    over ``max_bits`` is dropped. So is a pair whose values are all linked already, which keeps
    dense groups from costing all their pairs. Small nodes are leaves, whose values are compared
    directly. Deep pairs go first, at most ``most_pairs`` at a time, which bounds the memory.
    """
    n = len(values)
    forest = _Forest(n)
    if n < 2:
        return forest.label
    ones = np.zeros((BITS, n + 1), np.int32)
    for d in range(BITS):
        np.cumsum((values >> np.uint64(BITS - 1 - d)) & np.uint64(1), out=ones[d, 1:], dtype=np.int32)
    starts = np.flatnonzero(np.concatenate(([True], groups[1:] != groups[:-1])))
    ends = np.append(starts[1:], n)
    real = ends - starts > 1
    stack = [(0, np.stack([starts[real], ends[real], starts[real], ends[real], np.zeros(real.sum(), np.int64)]))]
    while stack:
        depth, pairs = stack.pop()
        if pairs.shape[1] > most_pairs:
            stack.append((depth, pairs[:, most_pairs:]))
            pairs = pairs[:, :most_pairs]
        pairs = pairs[:, ~forest.joined(*pairs[:4])]
        a, a_end, b, b_end, differ = pairs
        below = (a_end - a) * (b_end - b)
        leaves = below <= LEAF_PAIRS
        if leaves.any():
            each, width = below[leaves], (b_end - b)[leaves]
            nth = np.arange(each.sum()) - np.repeat(np.cumsum(each) - each, each)
            width = np.repeat(width, each)
            x, y = np.repeat(a[leaves], each) + nth // width, np.repeat(b[leaves], each) + nth % width
            near = np.bitwise_count(values[x] ^ values[y]) <= max_bits
            forest.link(x[near], y[near])
            a, a_end, b, b_end, differ = pairs[:, ~leaves]
        if not len(a):
            continue
        row = ones[depth]
        a_mid, b_mid = a_end - (row[a_end] - row[a]), b_end - (row[b_end] - row[b])
        same = a == b
        crossed = np.concatenate(
            [np.stack([a, a_mid, b_mid, b_end, differ + 1]), np.stack([a_mid, a_end, b, b_mid, differ + 1])[:, ~same]], axis=1
        )
        straight = np.concatenate([np.stack([a, a_mid, b, b_mid, differ]), np.stack([a_mid, a_end, b_mid, b_end, differ])], axis=1)
        for children in (crossed, straight):
            alive = (children[1] > children[0]) & (children[3] > children[2]) & (children[4] <= max_bits)
            alive &= (children[0] != children[2]) | (children[1] - children[0] > 1)
            if alive.any():
                stack.append((depth + 1, children[:, alive]))
    return forest.label


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", shingle_words: int = 3, max_bits: int = 3, most_per_key: int = MOST_PER_KEY) -> DataFrame:
    """Group documents whose fingerprints are linked by steps of at most ``max_bits`` differing bits.

    Returns for each row its id, ``fingerprint`` (16 hex digits) and ``component_id``, the smallest
    id it can reach. A null or empty text, or one of white space alone, has fingerprint zero and is
    linked like any other. Repeated rows each get a row; a null id is kept and never names a
    component unless all its members' ids are null. Other columns are ignored.

    Equal fingerprints collapse to one point first, so exact copies cost nothing more. Points meet
    under keys of shared bits, and only links that join components leave a task.
    """
    prints = stored(fingerprints(docs, id_column, text_column, shingle_words), "fingerprints")
    points = stored(prints.groupBy("fp").agg(F.min("id").alias("id")), "points")
    keyed = _with_bounded_keys(points.where("id is not null"), max_bits, most_per_key)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in whole_groups(batches, ["mask", "key"]):
            change = (np.diff(rows["mask"]) != 0) | (np.diff(rows["key"]) != 0)
            groups = np.concatenate(([0], np.cumsum(change)))
            values = rows["fp"].view(np.uint64)
            order = np.lexsort((values, groups))
            ids = rows["id"][order]
            first = trie_components(values[order], groups[order], max_bits)
            linked = first != np.arange(len(first))
            yield pa.RecordBatch.from_arrays([pa.array(ids[linked]), pa.array(ids[first[linked]])], ["a", "b"])

    dealt = keyed.select("mask", "key", "fp", "id").repartition("mask", "key").sortWithinPartitions("mask", "key")
    groups = connected_components(in_tasks(dealt, work, "a long, b long"), "a", "b")
    named = points.join(groups, points["id"] == groups["node"], "left").select("fp", F.coalesce("component", "id").alias("component_id"))
    return prints.join(named, "fp").select(
        F.col("id").alias(id_column), F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id"
    )
