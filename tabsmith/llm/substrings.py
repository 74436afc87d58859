"""Removal of word sequences that repeat within or across documents.

A count-min sketch of all windows comes first: merged over the partitions, it never counts a
window too low, so only windows that it has seen twice need the exact grouping that follows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabsmith.llm.common import in_tasks, new_file, read_file, shared_folder, text_bytes, write_file

#: Cells of the sketch for each expected window, and the most cells it may have (two bits each).
CELLS_PER_WINDOW = 4
MOST_CELLS = 1 << 29
ROWS = 2
SLICES = 32
#: Windows that a task handles at once, and that meet in one group of the exact pass.
PIECE, GROUP = 1 << 17, 1 << 18
#: Words whose smallest hash within a window names the window's group, so that neighbours mostly share it.
ANCHOR_WORDS = 4
MOST_CACHED_WORDS = 200_000
_HASH = np.dtype([("lo", "<u8"), ("hi", "<u4")])
_FOUND = ["group", "doc", "tie", "starts", "hashes"]
_BASES = (0xD6E8FEB86659FD93, 0xA0761D6478BD642F)


class WindowHasher:
    """96-bit hashes of all windows of ``width`` consecutive words, from 128-bit hashes of the words.

    With ``anchors``, also the smallest hash of a few consecutive words in each window.
    """

    def __init__(self, width: int):
        self.width = width
        self.known: dict[bytes, int] = {}
        self.hashes = bytearray()
        self.powers = [np.ones(1, np.uint64), np.ones(1, np.uint64), np.ones(1, np.uint64), np.ones(1, np.uint64)]

    def _grow(self, n: int) -> None:
        if len(self.powers[0]) >= n:
            return
        factors = [f for b in _BASES for f in (b, pow(b, -1, 1 << 64))]
        self.powers = [np.cumprod(np.concatenate(([np.uint64(1)], np.full(2 * n, f, np.uint64)))) for f in factors]

    def __call__(self, words: list[bytes], anchors: bool = False) -> tuple[np.ndarray, ...]:
        n = len(words) - self.width + 1
        if n < 1:
            return np.zeros(0, np.uint64), np.zeros(0, np.uint32), np.zeros(0, np.uint64)
        if len(self.known) > MOST_CACHED_WORDS:
            self.known.clear()
            self.hashes.clear()
        known = self.known
        for w in words:
            if w not in known:
                known[w] = len(known)
                self.hashes += xxhash.xxh3_128_digest(w)
        table = np.frombuffer(self.hashes, np.uint64).reshape(-1, 2)
        own = table[np.fromiter(map(known.__getitem__, words), np.int64, len(words))]
        del table  # the byte array can't grow while an array looks into it
        self._grow(len(words) + 1)
        out = []
        for i in (0, 1):
            up, down = self.powers[2 * i], self.powers[2 * i + 1]
            sums = np.concatenate(([np.uint64(0)], np.cumsum(own[:, i] * up[: len(words)])))
            out.append((sums[self.width :] - sums[: -self.width]) * down[:n])
            if anchors and not i:
                size = min(ANCHOR_WORDS, self.width)
                least = (sums[size:] - sums[:-size]) * down[: len(words) - size + 1] * np.uint64(_BASES[1])
                least ^= least >> np.uint64(32)
                span, wanted = 1, self.width - size + 1
                while span < wanted:  # the smallest of twice as many neighbours each time
                    step = min(span, wanted - span)
                    least = np.minimum(least[:-step], least[step:])
                    span += step
        hashes = out[0] ^ (out[0] >> np.uint64(31)), (out[1] >> np.uint64(32)).astype(np.uint32)
        return (*hashes, least) if anchors else hashes


def _cells(hashes: np.ndarray, cells: int) -> Iterator[np.ndarray]:
    """The cell of each hash in every row of the sketch; rows lie one after another."""
    row = cells // ROWS
    for i in range(ROWS):
        mixed = hashes * np.uint64(_BASES[i] | 1)
        yield (mixed >> np.uint64(64 - (row.bit_length() - 1))) + np.uint64(i * row)


class Sketch:
    """A count-min sketch whose counts stop at two, as one bit plane for "seen" and one for "seen again"."""

    def __init__(self, cells: int):
        self.cells = cells
        self.once = np.zeros(cells // 8, np.uint8)
        self.again = np.zeros(cells // 8, np.uint8)

    def add(self, hashes: np.ndarray) -> None:
        for at in _cells(hashes, self.cells):
            at = np.sort(at)
            first = np.concatenate(([True], at[1:] != at[:-1]))
            twice = at[~first]
            at = at[first]
            self._set(self.again, np.concatenate((twice, at[self._get(self.once, at)])))
            self._set(self.once, at)

    def seen_twice(self, hashes: np.ndarray) -> np.ndarray:
        found = np.ones(len(hashes), bool)
        for at in _cells(hashes, self.cells):
            found &= self._get(self.again, at)
        return found

    @staticmethod
    def _get(plane: np.ndarray, at: np.ndarray) -> np.ndarray:
        return (plane[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8)) & 1 == 1

    @staticmethod
    def _set(plane: np.ndarray, at: np.ndarray) -> None:
        if len(at):
            at = np.sort(at)
            byte = at >> np.uint64(3)
            starts = np.flatnonzero(np.concatenate(([True], byte[1:] != byte[:-1])))
            plane[byte[starts]] |= np.bitwise_or.reduceat(np.uint8(1) << (at & np.uint64(7)).astype(np.uint8), starts)


def _pieces(batches: Iterator[pa.RecordBatch], hasher: WindowHasher) -> Iterator[dict[str, np.ndarray]]:
    """All windows of the documents, about ``PIECE`` at a time: hashes, anchor, document, tie and start."""
    held: list[tuple] = []
    n = 0

    def joined() -> dict[str, np.ndarray]:
        counts = [len(h[2]) for h in held]
        return {
            "doc": np.repeat(np.array([h[0] for h in held], np.int64), counts),
            "tie": np.repeat(np.array([h[1] for h in held], np.int64), counts),
            "start": np.concatenate([np.arange(c, dtype=np.int32) for c in counts]),
            "lo": np.concatenate([h[2] for h in held]),
            "hi": np.concatenate([h[3] for h in held]),
            "anchor": np.concatenate([h[4] for h in held]),
        }

    for batch in batches:
        for doc, tie, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2)):
            found = hasher((text.as_py() or b"").split(), anchors=True)
            if len(found[0]):
                held.append((doc, tie, *found))
                n += len(found[0])
            if n >= PIECE:
                yield joined()
                held, n = [], 0
    if held:
        yield joined()


def _build_sketch(rows: DataFrame, width: int, windows: int) -> tuple[list[str], int]:
    """Sketch every partition, merge the sketches slice by slice in Spark and store the slices."""
    cells = ROWS << max(13, (min(MOST_CELLS, CELLS_PER_WINDOW * windows) // ROWS).bit_length() - 1)
    part = cells // 8 // SLICES

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, hasher = Sketch(cells), WindowHasher(width)
        held, n = [], 0
        for text in (t for batch in batches for t in batch.column(2)):
            held.append(hasher((text.as_py() or b"").split())[0])
            n += len(held[-1])
            if n >= PIECE:
                own.add(np.concatenate(held))
                held, n = [], 0
        if held:
            own.add(np.concatenate(held))
        for i in range(SLICES):
            planes = np.concatenate((own.once[i * part : (i + 1) * part], own.again[i * part : (i + 1) * part]))
            yield pa.RecordBatch.from_pydict({"slice": pa.array([i], pa.int32()), "bits": [pa.compress(planes.tobytes(), "zstd", asbytes=True)]})

    folder = shared_folder(rows.sparkSession, "sketch")

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        once: dict[int, np.ndarray] = {}
        again: dict[int, np.ndarray] = {}
        for batch in batches:
            for i, bits in zip(batch.column(0).to_pylist(), batch.column(1)):
                planes = np.frombuffer(pa.decompress(bits.as_py(), 2 * part, "zstd", asbytes=True), np.uint8)
                seen = once.setdefault(i, np.zeros(part, np.uint8))
                again[i] = again.get(i, 0) | planes[part:] | (seen & planes[:part])
                seen |= planes[:part]
        for i, plane in again.items():
            name = new_file(folder, f"slice-{i}", ".bits")
            write_file(name, [plane.tobytes()])
            yield pa.RecordBatch.from_pydict({"slice": pa.array([i], pa.int32()), "file": [name]})

    # One sketch for each slot rather than for each input split keeps what is merged small.
    slots = rows.sparkSession.sparkContext.defaultParallelism
    files = in_tasks(in_tasks(rows.coalesce(slots), sketch, "slice int, bits binary").repartition("slice"), merge, "slice int, file string")
    return [r["file"] for r in sorted(files.collect())], cells


_LOADED: dict[str, Sketch] = {}


def _load_sketch(files: list[str], cells: int) -> Sketch:
    """The merged sketch, read once for each worker process."""
    if files[0] not in _LOADED:
        _LOADED.clear()
        sketch = Sketch(8)
        sketch.cells = cells
        sketch.again = np.concatenate([np.frombuffer(read_file(f), np.uint8) for f in files])
        _LOADED[files[0]] = sketch
    return _LOADED[files[0]]


def _later_than_first(rows: dict[str, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Masks of the rows: the first place of each window, and places after the first."""
    order = np.lexsort((rows["start"], rows["tie"], rows["doc"], rows["hi"], rows["lo"]))
    lo, hi, doc, tie, start = (rows[c][order] for c in ("lo", "hi", "doc", "tie", "start"))
    new = np.concatenate(([True], (lo[1:] != lo[:-1]) | (hi[1:] != hi[:-1])))
    head = np.flatnonzero(new)[np.cumsum(new) - 1]
    first, later = np.zeros(len(lo), bool), np.zeros(len(lo), bool)
    first[order] = new
    later[order] = (doc != doc[head]) | (tie != tie[head]) | (start != start[head])
    return first, later


def _joined(values: np.ndarray, cuts: np.ndarray) -> pa.Array:
    """The bytes of ``values``, one binary value from each cut to the next."""
    values = np.ascontiguousarray(values)
    offsets = (np.append(cuts, len(values)) * values.itemsize).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(cuts), [None, pa.py_buffer(offsets), pa.py_buffer(values)])


def _stretches(rows: dict[str, np.ndarray], groups: int) -> pa.RecordBatch:
    """Windows in order of document and start, one row for each stretch of neighbours in the same group."""
    doc, tie, start, group = rows["doc"], rows["tie"], rows["start"], (rows["anchor"] % np.uint64(groups)).astype(np.int64)
    new = (doc[1:] != doc[:-1]) | (tie[1:] != tie[:-1]) | (start[1:] != start[:-1] + 1) | (group[1:] != group[:-1])
    cuts = np.flatnonzero(np.concatenate(([True], new)))
    hashes = np.empty(len(doc), _HASH)
    hashes["lo"], hashes["hi"] = rows["lo"], rows["hi"]
    return pa.RecordBatch.from_arrays([pa.array(group[cuts]), pa.array(doc[cuts]), pa.array(tie[cuts]), _joined(start[cuts], np.arange(len(cuts))), _joined(hashes, cuts)], _FOUND)


def _windows(table: pa.Table) -> dict[str, np.ndarray]:
    """The single windows of stretches."""
    blobs = table["hashes"].to_pylist()
    counts = np.fromiter(map(len, blobs), np.int64, len(blobs)) // _HASH.itemsize
    hashes = np.frombuffer(b"".join(blobs), _HASH)
    first = np.frombuffer(b"".join(table["starts"].to_pylist()), np.int32)
    within = np.arange(len(hashes)) - np.repeat(np.cumsum(counts) - counts, counts)
    return {"lo": hashes["lo"], "hi": hashes["hi"], "start": (np.repeat(first, counts) + within).astype(np.int32)} | {c: np.repeat(table[c].to_numpy(), counts) for c in ("doc", "tie")}


def _marks(rows: dict[str, np.ndarray]) -> pa.RecordBatch:
    """One row for each document, with the starts of its repeated windows."""
    order = np.lexsort((rows["start"], rows["tie"], rows["doc"]))
    doc, tie, start = (rows[c][order] for c in ("doc", "tie", "start"))
    cuts = np.flatnonzero(np.concatenate(([True], (doc[1:] != doc[:-1]) | (tie[1:] != tie[:-1])))) if len(doc) else np.zeros(0, int)
    return pa.RecordBatch.from_arrays([pa.array(doc[cuts]), pa.array(tie[cuts]), _joined(start, cuts)], ["doc", "tie", "starts"])


def remove_repeats(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", window_words: int = 20) -> DataFrame:
    """Cut every word that lies in a window of words found earlier, keeping the first place of each.

    Words are separated by ASCII white space. A window of ``window_words`` words is repeated if
    the same words also start earlier: in a row with a smaller id, or earlier in the same row.
    Windows are judged on the texts as given. Returns for each row its id, ``n_words``,
    ``n_removed`` and ``kept_text``, the words left joined by single spaces.

    A null text has no words; a text shorter than a window keeps all of them. Null ids come before
    all others. Rows that share an id are ordered by a hash of their text, and exactly repeated rows
    count as one, so they are treated alike. Other columns are ignored.

    A task first settles the repeats it can see, so that the exact pass gets one row of a window
    from each task at most, however common the window is.
    """
    rows = docs.select(F.coalesce(F.col(id_column).cast("long"), F.lit(-(1 << 63))).alias("doc"), F.coalesce(F.xxhash64(text_column), F.lit(0)).alias("tie"), text_bytes(text_column).alias("text"))
    windows = int((rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0) / 6) + 1
    files, cells = _build_sketch(rows, window_words, windows)
    groups = -(-windows // GROUP)

    def candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sketch = _load_sketch(files, cells)
        for piece in _pieces(batches, WindowHasher(window_words)):
            found = sketch.seen_twice(piece["lo"])
            piece = {c: v[found] for c, v in piece.items()}
            if not found.any():
                continue
            first, later = _later_than_first(piece)
            yield _stretches({c: v[first] for c, v in piece.items()}, groups)
            local = _marks({c: v[later] for c, v in piece.items()})
            spread = (local.column(0).to_numpy().view(np.uint64) * np.uint64(_BASES[0]) >> np.uint64(32)) % np.uint64(groups)
            yield pa.RecordBatch.from_arrays([pa.array(spread.astype(np.int64)), *local.columns, pa.nulls(local.num_rows, pa.binary())], _FOUND)

    def settle(table: pa.Table) -> pa.Table:
        marked = table.filter(table["hashes"].is_null()).select(["doc", "tie", "starts"])
        windows = _windows(table.filter(table["hashes"].is_valid()))
        if not len(windows["lo"]):
            return marked
        _, later = _later_than_first(windows)
        return pa.concat_tables([marked, pa.Table.from_batches([_marks({c: v[later] for c, v in windows.items()})])])

    found = in_tasks(rows, candidates, "group long, doc long, tie long, starts binary, hashes binary")
    repeated = found.groupBy("group").applyInArrow(settle, "doc long, tie long, starts binary")
    marks = repeated.groupBy("doc", "tie").agg(F.collect_list("starts").alias("starts"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n_words, n_removed, kept = [], [], []
            for text, starts in zip(batch.column("text"), batch.column("starts")):
                words = (text.as_py() or b"").split()
                edge = np.zeros(len(words) + 1, np.int64)
                for s in starts.as_py() or []:
                    at = np.frombuffer(s, np.int32)
                    np.add.at(edge, at, 1)
                    np.add.at(edge, at + window_words, -1)
                keep = np.cumsum(edge)[:-1] == 0
                n_words.append(len(words))
                n_removed.append(len(words) - int(keep.sum()))
                kept.append(b" ".join([words[i] for i in np.flatnonzero(keep)] if n_removed[-1] else words))
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()), pa.array(kept, pa.binary())], ["id", "n_words", "n_removed", "kept"])

    own = docs.select(F.col(id_column).cast("long").alias("id"), text_bytes(text_column).alias("text")).withColumns({"doc": F.coalesce("id", F.lit(-(1 << 63))), "tie": F.coalesce(F.xxhash64(F.col("text").cast("string")), F.lit(0))})
    marked = own.join(marks, ["doc", "tie"], "left").select("id", "text", "starts")
    out = in_tasks(marked, cut, "id long, n_words long, n_removed long, kept binary")
    return out.select(F.col("id").alias(id_column), "n_words", "n_removed", F.col("kept").cast("string").alias("kept_text"))
