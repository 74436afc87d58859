"""Runs of words that repeat with a period, found on the diagonals of the text compared with itself.

A diagonal is a lag: word i against word i - lag. Where words match, the diagonal's match length
grows; where it ends long enough, it has found a run. Comparing single words would take the square
of the text's length when a word or line is repeated for pages. Here the unit grows with the
lag: a run with period q matches for at least q words, so it holds whole blocks of a quarter of its
lag, and only blocks that occur again at a lag in their range open a diagonal. That bounds the
work by n log n, whatever the text.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabsmith.llm.common import in_tasks, text_bytes

LEAST_WORDS = 12
#: Words of short texts that are searched together.
BATCH_WORDS = 1 << 18
_RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


class Blocks:
    """Names of all blocks of 1, 2, 4, ... consecutive words: two blocks of a size are equal if their names are."""

    def __init__(self, words: np.ndarray):
        self.names = [words]

    def __getitem__(self, level: int) -> np.ndarray:
        while len(self.names) <= level:
            half, size = self.names[-1].astype(np.int64), 1 << (len(self.names) - 1)
            pairs = half[:-size] * (half.max(initial=0) + 1) + half[size:]
            self.names.append(np.unique(pairs, return_inverse=True)[1].astype(np.int32))
        return self.names[level]

    def matched(self, at: np.ndarray, lags: np.ndarray, level: int, back: bool) -> np.ndarray:
        """How many words, fewer than a block of ``level``, match on from ``at`` (or before it) on each lag."""
        n = np.zeros(len(at), np.int64)
        for smaller in range(level - 1, -1, -1):
            names, size = self[smaller], 1 << smaller
            here = at - n - size if back else at + n
            inside = (here - lags >= 0) & (here < len(names))
            here = np.where(inside, here, lags)
            n += size * (inside & (names[np.minimum(here, len(names) - 1)] == names[here - lags]))
        return n


def _diagonals(blocks: Blocks, level: int, least_lag: int, most_lag: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Lag, first word and match length of every diagonal on which a whole block of this size matches."""
    names, size = blocks[level], 1 << level
    n = len(names)
    none = np.zeros(0, np.int64)
    if n <= least_lag:
        return none, none, none
    order = np.argsort(names, kind="stable")
    keys = names[order].astype(np.int64) * n + order  # by name, then place
    anchors = np.arange(0, n, size)
    base = names[anchors].astype(np.int64) * n
    low = np.searchsorted(keys, base + np.maximum(anchors - most_lag, 0))
    high = np.searchsorted(keys, base + anchors - least_lag, "right")
    found = np.where(anchors >= least_lag, np.maximum(high - low, 0), 0)  # earlier occurrences of each block
    if not found.any():
        return none, none, none
    anchor = np.repeat(anchors, found)
    lag = anchor - order[np.repeat(low - np.cumsum(found) + found, found) + np.arange(found.sum())]
    by_lag = np.lexsort((anchor, lag))
    anchor, lag = anchor[by_lag], lag[by_lag]
    # Blocks that follow each other on a lag add to its match length; a gap ends the diagonal.
    new = np.concatenate(([True], (lag[1:] != lag[:-1]) | (anchor[1:] != anchor[:-1] + size)))
    first, lag = anchor[new], lag[new]
    length = np.diff(np.append(np.flatnonzero(new), len(new))) * size
    before = blocks.matched(first, lag, level, back=True)
    after = blocks.matched(first + length, lag, level, back=False)
    return lag, first - before, length + before + after


def find_runs(words: np.ndarray, least_words: int = LEAST_WORDS) -> np.ndarray:
    """All runs of a word sequence, given as numbers, as rows ``start, length, period`` by start, then period.

    A run has a smallest period q, holds at least two periods and ``least_words`` words, and can't
    be extended by a neighbouring word.
    """
    blocks, found = Blocks(words.astype(np.int32)), []
    # A run of ten words matches for at least five on lags up to 7, which hold an aligned pair; longer lags match for a lag.
    level, least_lag, most_lag = (1 if least_words >= 10 else 0), 1, 7 if least_words >= 10 else 1
    while least_lag <= len(words) // 2:
        lag, first, length = _diagonals(blocks, level, least_lag, most_lag)
        enough = (length >= lag) & (length + lag >= least_words)
        found.append(np.stack((first - lag, length + lag, lag), axis=1)[enough])
        least_lag = most_lag + 1
        most_lag = 2 * least_lag - 1
        level = max(0, least_lag.bit_length() - 2)
        if not len(lag) and level and not _repeats(blocks[level]):
            break
    runs = np.concatenate([np.zeros((0, 3), np.int64), *found])
    # A multiple of the period matches over the same words; only the smallest counts.
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    same = np.concatenate(([False], (runs[1:, :2] == runs[:-1, :2]).all(axis=1))) if len(runs) else np.zeros(0, bool)
    runs = runs[~same]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _repeats(names: np.ndarray) -> bool:
    """Whether any block of this size occurs twice; if not, neither does any longer one."""
    return len(names) > 0 and int(names.max()) + 1 < len(names)


def kept_words(n_words: int, runs: np.ndarray) -> np.ndarray:
    """Which words stay when every run is cut to its first period."""
    edge = np.zeros(n_words + 1, np.int64)
    np.add.at(edge, runs[:, 0] + runs[:, 2], 1)
    np.add.at(edge, runs[:, 0] + runs[:, 1], -1)
    return np.cumsum(edge)[:-1] == 0


def _searched(texts: list[list[bytes]], least_words: int) -> Iterator[np.ndarray]:
    """The runs of each text. The texts lie end to end with a word of its own after each, which no run can hold."""
    numbers: dict[bytes, int] = {}
    for w in chain.from_iterable(texts):
        if w not in numbers:
            numbers[w] = len(numbers)
    ends = np.cumsum([len(t) + 1 for t in texts])
    words = np.empty(ends[-1] if len(ends) else 0, np.int32)
    at = 0
    for i, t in enumerate(texts):
        words[at : at + len(t)] = np.fromiter(map(numbers.__getitem__, t), np.int32, len(t))
        words[at + len(t)] = len(numbers) + i
        at += len(t) + 1
    runs = find_runs(words, least_words)
    cuts = np.searchsorted(runs[:, 0], ends)
    for start, a, b in zip(ends - [len(t) + 1 for t in texts], [0, *cuts], cuts):
        yield runs[a:b] - [start, 0, 0]


def periodic_runs(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", least_words: int = LEAST_WORDS) -> DataFrame:
    """Find stretches of words that repeat with a period, and the text with each cut to one period.

    Words are separated by ASCII white space and compared as they are. A run has a smallest period
    q (words q apart are the same), at least ``2 * q`` and ``least_words`` words, and no neighbour
    that continues it; runs may overlap. Returns for each row its id, ``n_words``, ``runs`` (an
    array of ``start``, ``length``, ``period`` in words, by start and period; empty if none) and
    ``collapsed_text``, the words that lie in no run after its first period, joined by single spaces.

    A null or empty text has no words and an empty ``collapsed_text``. Rows are judged one by one,
    so repeated rows and null ids come out as often as they come in. Other columns are ignored.
    """

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, texts = batch.column(0), batch.column(1)
            held: list[list[bytes]] = []
            size, done = 0, 0
            for i, text in enumerate(texts):
                held.append((text.as_py() or b"").split())
                size += len(held[-1])
                if size >= BATCH_WORDS or i == len(texts) - 1:
                    found = list(_searched(held, least_words))
                    kept = [b" ".join([t[k] for k in np.flatnonzero(kept_words(len(t), r))] if len(r) else t) for t, r in zip(held, found)]
                    flat = np.concatenate(found)
                    ends = np.concatenate(([0], np.cumsum(list(map(len, found))))).astype(np.int32)
                    runs = pa.ListArray.from_arrays(pa.array(ends), pa.StructArray.from_arrays([pa.array(flat[:, c]) for c in range(3)], ["start", "length", "period"]))
                    yield pa.RecordBatch.from_arrays([ids.slice(done, len(held)), pa.array(map(len, held), pa.int64()), runs.cast(_RUNS), pa.array(kept, pa.binary())], ["id", "n_words", "runs", "kept"])
                    done, size, held = i + 1, 0, []

    rows = docs.select(F.col(id_column).cast("long").alias("id"), text_bytes(text_column).alias("text"))
    found = in_tasks(rows, search, "id long, n_words long, runs array<struct<start:long,length:long,period:long>>, kept binary")
    return found.select(F.col("id").alias(id_column), "n_words", "runs", F.col("kept").cast("string").alias("collapsed_text"))


def run_digests(docs: DataFrame) -> DataFrame:
    """For each document the number of runs, the longest run, and digests of all runs and of the collapsed text."""
    found = periodic_runs(docs)

    def longer(best: Column, run: Column) -> Column:  # runs come by start and period, so the first of equal length stays
        return F.when(best.isNull() | (run["length"] > best["length"]), run).otherwise(best)

    best = F.aggregate("runs", F.lit(None).cast("struct<start:long,length:long,period:long>"), longer)
    line = F.array_join(F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))), "")
    rows = found.select("doc_id", F.size("runs").cast("long").alias("n_runs"), best.alias("best"), F.sha2(line, 256).alias("runs_sha256"), F.sha2("collapsed_text", 256).alias("collapsed_sha256"))
    exponent = F.expr("1000 * best.length div best.period").alias("exponent_milli")
    return rows.select("doc_id", "n_runs", "best.start", "best.length", "best.period", exponent, "runs_sha256", "collapsed_sha256")
