"""Drawing documents whose words are distributed like those of a target text collection.

A document's weight is the mean log ratio of how common its words are in the target and in the
documents; a random part that depends on its id alone turns the highest scores into a weighted
sample. The ranks come from a distributed radix sort, in which equal keys can't crowd a task: each
pass counts one digit in blocks of equal size and moves every row straight to its place.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabsmith.llm.common import in_tasks, stored, text_bytes
from tabsmith.llm.decontaminate import words_of
from tabsmith.session import ship_package

BUCKETS = 10_000
DIGIT_BITS = 12
#: Rows that a task sorts at once in a pass of the radix sort.
MOST_BLOCK_ROWS = 1 << 20
_MOST_CACHED = 1_000_000
_PART_BITS = 33  # monotonically_increasing_id() keeps the partition above the row's place in it


class FeatureBuckets(dict):
    """The bucket of each run of words, by a checksum of its bytes."""

    def __init__(self, buckets: int, most_words: int):
        super().__init__()
        self.buckets, self.most_words = buckets, most_words

    def __missing__(self, feature: bytes) -> int:
        self[feature] = bucket = zlib.crc32(feature) % self.buckets
        return bucket

    def of(self, words: list[bytes]) -> np.ndarray:
        """The buckets of all runs of 1 to ``most_words`` consecutive words, repeats included."""
        if len(self) > _MOST_CACHED:
            self.clear()
        features = list(words)
        for n in range(2, self.most_words + 1):
            features += [b" ".join(words[i : i + n]) for i in range(len(words) - n + 1)]
        return np.fromiter(map(self.__getitem__, features), np.int64, len(features))


def feature_counts(texts: DataFrame, text_column: str, buckets: int, most_words: int) -> np.ndarray:
    """How many features of all texts fall in each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, total = FeatureBuckets(buckets, most_words), np.zeros(buckets, np.int64)
        for batch in batches:
            for text in batch.column(0):
                total += np.bincount(known.of(words_of(text.as_py())), minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"bucket": used, "n": total[used]})

    counts = np.zeros(buckets, np.int64)
    for row in in_tasks(texts.select(text_bytes(text_column)), count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        counts[row["bucket"]] = row["n"]
    return counts


def gains(own: np.ndarray, target: np.ndarray) -> np.ndarray:
    """For each bucket a thousand times the log ratio of its smoothed shares in target and documents, rounded down."""
    s, t, n = own.astype(float), target.astype(float), len(own)
    return np.floor(1000 * np.log((t + 1) * (s.sum() + n) / ((s + 1) * (t.sum() + n)))).astype(np.int64)


def _chance(ids: list, seed: int) -> np.ndarray:
    """A thousand times a standard Gumbel value for each id, rounded down."""
    digests = [hashlib.sha256(f"{seed}:{'' if i is None else i}".encode()).digest()[:4] for i in ids]
    h = np.frombuffer(b"".join(digests), ">u4").astype(float)
    return np.floor(-1000 * np.log(-np.log((h + 0.5) / 4294967296))).astype(np.int64)


def score_documents(docs: DataFrame, gain: np.ndarray, id_column: str = "doc_id", text_column: str = "text", most_words: int = 1, seed: int = 2024) -> DataFrame:
    """``id``, ``n_words``, ``n_features``, ``weight`` and ``score`` of every document."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = FeatureBuckets(len(gain), most_words)
        for batch in batches:
            n_words, n_features, weight = [], [], []
            for text in batch.column(1):
                words = words_of(text.as_py())
                found = known.of(words)
                n_words.append(len(words))
                n_features.append(len(found))
                weight.append(int(gain[found].sum()) // max(1, len(found)))
            weights = np.array(weight, np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(n_words, pa.int64()), pa.array(n_features, pa.int64()), pa.array(weights), pa.array(weights + _chance(batch.column(0).to_pylist(), seed))],
                ["id", "n_words", "n_features", "weight", "score"],
            )

    return in_tasks(docs.select(F.col(id_column).cast("long").alias("id"), text_bytes(text_column)), score, "id long, n_words long, n_features long, weight long, score long")


def _digit(keys: list[np.ndarray], widths: list[int], low: int) -> np.ndarray:
    """Bits ``low`` to ``low + DIGIT_BITS`` of the keys laid end to end, the last key lowest."""
    digit, at = np.zeros(len(keys[0]), np.uint64), 0
    for key, width in zip(reversed(keys), reversed(widths)):
        a, b = max(low, at), min(low + DIGIT_BITS, at + width)
        if a < b:
            digit |= ((key >> np.uint64(a - at)) & np.uint64((1 << (b - a)) - 1)) << np.uint64(a - low)
        at += width
    return digit.astype(np.int64)


def radix_places(rows: DataFrame, order_by: Sequence[str], descending: Sequence[bool]) -> DataFrame:
    """Add ``place``, the 0-based place of each row in the order of whole-number columns without nulls.

    The composite key is sorted digit by digit from its lowest bits. In each pass every block of rows
    counts its digits and notes each row's turn among equal ones; running totals over digits and
    blocks turn both into the row's next place. Passes are stable, so the last one yields the order.
    Rows equal in all columns of ``order_by`` take their places in any order.
    """
    ship_package(rows.sparkSession)
    names = rows.columns
    rows = stored(rows.withColumn("place", F.monotonically_increasing_id()), "unsorted")
    ends = rows.agg(F.count(F.lit(1)).alias("n"), *[F.min(c).alias(f"low_{c}") for c in order_by], *[F.max(c).alias(f"high_{c}") for c in order_by]).first()
    if not ends["n"]:
        return rows
    bounds = [(ends[f"low_{c}"], ends[f"high_{c}"]) for c in order_by]
    widths = [(high - low).bit_length() for low, high in bounds]
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    block_rows = max(1, min(MOST_BLOCK_ROWS, -(-ends["n"] // parts)))

    def counted(low: int):
        def count(block: pa.Table) -> pa.Table:
            block = block.take(np.argsort(block["place"].to_numpy()))
            keys = []
            for c, (least, most), down in zip(order_by, bounds, descending):
                own = block[c].to_numpy().view(np.uint64)
                keys.append(np.uint64(most % (1 << 64)) - own if down else own - np.uint64(least % (1 << 64)))
            digit = _digit(keys, widths, low)
            order = np.argsort(digit, kind="stable")
            starts = np.cumsum(np.bincount(digit)) - np.bincount(digit)
            turn = np.empty(len(digit), np.int64)
            turn[order] = np.arange(len(digit)) - starts[digit[order]]
            return block.select([*names, "block"]).append_column("digit", pa.array(digit)).append_column("turn", pa.array(turn))

        return count

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema if f.name != "place")
    blocked = rows.withColumn("block", F.shiftright("place", _PART_BITS))
    for low in range(0, sum(widths), DIGIT_BITS):
        turns = stored(blocked.groupBy("block").applyInArrow(counted(low), f"{fields}, block long, digit long, turn long"), "turns")
        sizes = turns.groupBy("digit", "block").agg(F.count(F.lit(1)).alias("n"))
        smaller = Window.orderBy("digit").rowsBetween(Window.unboundedPreceding, -1)  # one row for each value of a digit
        totals = sizes.groupBy("digit").agg(F.sum("n").alias("n")).select("digit", F.coalesce(F.sum("n").over(smaller), F.lit(0)).alias("smaller"))
        earlier = Window.partitionBy("digit").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
        offsets = sizes.withColumn("earlier", F.coalesce(F.sum("n").over(earlier), F.lit(0))).join(F.broadcast(totals), "digit")
        placed = turns.join(offsets, ["digit", "block"]).select(*[F.col(f"`{c}`") for c in names], (F.col("smaller") + F.col("earlier") + F.col("turn")).alias("place"))
        blocked = placed.withColumn("block", F.expr(f"place div {block_rows}L"))
    return blocked.drop("block")


def resample(
    docs: DataFrame, target: DataFrame, id_column: str = "doc_id", text_column: str = "text", target_text_column: str = "text",
    percent: int = 10, least_words: int = 20, most_words: int = 1, buckets: int = BUCKETS, seed: int = 2024,
) -> DataFrame:
    """Draw ``percent`` of the documents so that their words come to look like those of ``target``.

    Words are lower-cased (A-Z only) runs of letters, digits and characters beyond ASCII; features
    are runs of 1 to ``most_words`` words. Returns for each row its id, ``n_features``, ``weight``,
    ``score`` and ``rank``: 1, 2, ... for the drawn ones, highest score first, ties to the smaller
    id; null for the others. Only documents of ``least_words`` words take part.

    A null or empty text has no features, weight 0, and is not drawn unless ``least_words`` is 0.
    Repeated rows count each time; rows that share an id share its chance. Null ids share one
    chance as well and come before all others in ties. Empty tables are fine; with an
    empty target all words weigh by their rarity. Other columns are ignored.
    """
    own = feature_counts(docs, text_column, buckets, most_words)
    gain = gains(own, feature_counts(target, target_text_column, buckets, most_words))
    scored = stored(score_documents(docs, gain, id_column, text_column, most_words, seed), "scores")
    fit = scored.where(F.col("n_words") >= least_words)
    keyed = fit.select("id", "n_features", "weight", "score", F.coalesce("id", F.lit(-(1 << 63))).alias("tie"))
    drawn = percent * fit.count() // 100
    placed = radix_places(keyed, ["score", "tie", "n_features"], [True, False, False])
    ranked = placed.withColumn("rank", F.when(F.col("place") < drawn, F.col("place") + 1))
    columns = ["id", "n_features", "weight", "score", "rank"]
    others = scored.where(F.col("n_words") < least_words).withColumn("rank", F.lit(None).cast("long"))
    return ranked.select(columns).unionByName(others.select(columns)).withColumnRenamed("id", id_column)
