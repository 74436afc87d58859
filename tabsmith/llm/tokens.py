"""Token ids in raw binary shards, with a minimal perfect hash index for reading single documents.

A store is a folder of two kinds of files:

- ``ids-*.bin``: token ids of one shard's documents end to end, little-endian, 16 bits each if the
  vocabulary fits and 32 bits if not;
- ``index-*.mph``: for one bucket of document keys, a minimal perfect hash and an entry for each
  key: fingerprint, shard, place of its first id in the shard, number of ids.

Two tables, ``shards`` and ``buckets``, name the files.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabsmith.functions.joins import broadcast_if_small
from tabsmith.llm.common import file_system, in_tasks, new_file, read_file, shared_folder, stored, whole_groups, write_file

MOST_CACHED = 1_000_000
KEYS_PER_BUCKET = 1 << 17
#: Reads that lie within so many bytes of each other are done at once, up to so many bytes in all.
NEAR_BYTES, MOST_BYTES = 1 << 16, 1 << 24
ENTRY = np.dtype([("fingerprint", "<u4"), ("shard", "<u4"), ("offset", "<u8"), ("n", "<u4")])


class Encoder:
    """Encodes whole texts with a tokenizer file, remembering the ids of pieces between single spaces.

    Byte-level tokenizers never join characters across a space that stands between two others, so
    a text's ids are those of its pieces, each with the space before it. A text with other white
    space beside a space is encoded as a whole.
    """

    def __init__(self, tokenizer_file: str, end_id: int):
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.dtype = np.dtype("<u2" if max(self.tokenizer.get_vocab_size(), end_id + 1) <= 1 << 16 else "<u4")
        self.end_id = end_id
        words = sorted(self.tokenizer.get_vocab(with_added_tokens=True).items(), key=lambda kv: kv[1])
        self.opens = np.zeros(words[-1][1] + 1, bool)
        self.opens[[i for w, i in words if w.startswith("\u0120")]] = True  # how byte-level vocabularies write a space
        self._forget()

    def _forget(self) -> None:
        self.openings: dict[str, int] = {}  # pieces that begin a text
        self.known: dict[str, int] = {}  # pieces that follow a space
        self.ids = np.array([self.end_id], self.dtype)
        self.starts, self.lengths = np.zeros(1, np.int64), np.ones(1, np.int64)

    def __call__(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids end to end, each text closed by the end id, and the number of ids of each text."""
        if len(self.known) + len(self.openings) > MOST_CACHED:
            self._forget()
        new: list[str] = []
        docs = [self._numbers(text, new) for text in texts]
        self._learn(new)
        order = np.fromiter(chain.from_iterable(docs), np.int64, sum(map(len, docs)))
        lengths = self.lengths[order]
        total = np.cumsum(lengths)
        at = np.repeat(self.starts[order] - total + lengths, lengths) + np.arange(total[-1] if len(total) else 0)
        last = np.cumsum(list(map(len, docs))) - 1
        return self.ids[at], np.diff(total[last], prepend=0) if docs else np.zeros(0, np.int64)

    def _numbers(self, text: str, new: list[str]) -> list[int]:
        """The numbers of a text's pieces and, as 0, of its end. Unknown pieces are added to ``new``."""
        pieces = text.split(" ")
        found = list(map(self.known.get, pieces))
        found[0] = self.openings.get(pieces[0])
        if None in found:  # only unknown pieces need a look at their white space
            unknown = [i for i, number in enumerate(found) if number is None]
            if any(not pieces[i] or pieces[i][0].isspace() or pieces[i][-1].isspace() for i in unknown):
                new += [text] if text else []
                return [len(self.starts) + len(new) - 1, 0] if text else [0]
            for i in unknown:
                table = self.known if i else self.openings
                if pieces[i] not in table:
                    table[pieces[i]] = len(self.starts) + len(new)
                    new.append(" " + pieces[i] if i else pieces[i])
                found[i] = table[pieces[i]]
        found.append(0)
        return found

    def _learn(self, new: list[str]) -> None:
        """Encode new pieces. Those that begin with their only space are encoded in long strings and told apart by it."""
        if not new:
            return
        alone = np.array([p[0] != " " or p.count(" ") > 1 for p in new])
        spaced = [p for p, a in zip(new, alone) if not a]
        texts = [p for p, a in zip(new, alone) if a] + ["".join(spaced[i : i + 256]) for i in range(0, len(spaced), 256)]
        ids = [np.array(e.ids, self.dtype) for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        n = int(alone.sum())
        lengths = np.zeros(len(new), np.int64)
        lengths[alone] = list(map(len, ids[:n]))
        flat = np.concatenate([np.zeros(0, self.dtype), *ids[n:]])
        lengths[~alone] = np.diff(np.append(np.flatnonzero(self.opens[flat]), len(flat)))
        starts = np.zeros(len(new), np.int64)
        order = np.concatenate((np.flatnonzero(alone), np.flatnonzero(~alone)))
        starts[order] = np.cumsum(lengths[order]) - lengths[order] + len(self.ids)
        self.starts, self.lengths = np.concatenate((self.starts, starts)), np.concatenate((self.lengths, lengths))
        self.ids = np.concatenate((self.ids, *ids[:n], flat))


def _mixed(keys: np.ndarray, level: int) -> np.ndarray:
    x = (keys ^ np.uint64((level + 1) * 0x9E3779B97F4A7C15 % (1 << 64))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(32))


class PerfectHash:
    """Maps n distinct 64-bit keys to 0 ... n-1 without gaps.

    Every level is a bit array of twice the keys left. Keys that fall on a bit alone stay there;
    the others go on to the next level. A key's number is the rank of its bit. About three keys in
    five stay at each level, so a look-up takes two steps on average.
    """

    def __init__(self, levels: list[np.ndarray]):
        self.levels = levels
        self.ranks, before = [], 0
        for bits in levels:
            counts = np.bitwise_count(bits).astype(np.int64)
            self.ranks.append(before + np.cumsum(counts) - counts)
            before += int(counts.sum())

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        levels: list[np.ndarray] = []
        while len(keys):
            if len(levels) == 64:
                raise ValueError("document keys are not distinct")
            size = -(-2 * len(keys) // 64) * 64
            at = _mixed(keys, len(levels)) % np.uint64(size)
            alone = np.bincount(at.astype(np.int64), minlength=size) == 1
            levels.append(np.packbits(alone, bitorder="little").view("<u8"))
            keys = keys[~alone[at.astype(np.int64)]]
        return cls(levels)

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        """The number of each key; a key that was not built in gets any number, or -1."""
        out = np.full(len(keys), -1, np.int64)
        left = np.arange(len(keys))
        for level, (bits, ranks) in enumerate(zip(self.levels, self.ranks)):
            at = _mixed(keys[left], level) % np.uint64(64 * len(bits))
            word, bit = bits[at >> np.uint64(6)], at & np.uint64(63)
            here = (word >> bit) & np.uint64(1) == 1
            below = word[here] & ((np.uint64(1) << bit[here]) - np.uint64(1))
            out[left[here]] = ranks[at[here] >> np.uint64(6)] + np.bitwise_count(below)
            left = left[~here]
        return out

    def to_bytes(self) -> bytes:
        return np.array([len(self.levels), *map(len, self.levels)], "<u4").tobytes() + b"".join(b.tobytes() for b in self.levels)

    @classmethod
    def from_bytes(cls, data: bytes) -> tuple[PerfectHash, int]:
        """The hash and the number of bytes it took."""
        n = int(np.frombuffer(data, "<u4", 1)[0])
        sizes, at, levels = np.frombuffer(data, "<u4", n, 4), 4 + 4 * n, []
        for size in sizes.tolist():
            levels.append(np.frombuffer(data, "<u8", size, at))
            at += 8 * size
        return cls(levels), at


def _fingerprints(keys: np.ndarray) -> np.ndarray:
    return (_mixed(keys, 64) >> np.uint64(16)).astype(np.uint32)


class TokenStore(NamedTuple):
    """``shards``: shard, file, start (ids in all shards before it). ``buckets``: bucket, index_file."""

    shards: DataFrame
    buckets: DataFrame
    n_buckets: int
    id_bytes: int


def _key(id_column: str, copy: str):
    return F.xxhash64(F.col(id_column), F.col(copy))


def write_tokens(docs: DataFrame, tokenizer_file: str, id_column: str = "doc_id", text_column: str = "text", end_id: int = 2) -> TokenStore:
    """Encode every whole text, in ascending order of its id, and write the ids and their index.

    Each document ends with ``end_id``, which is all that a null or empty text gives. Rows with null
    ids come first. Rows that share an id are all written, ordered by text, and told apart by
    ``copy``, counted from 0. The tokenizer file must be at the same path on every machine. An
    empty table gives a store without shards.
    """
    spark = docs.sparkSession
    id_bytes = Encoder(tokenizer_file, end_id).dtype.itemsize
    folder = shared_folder(spark, "tokens")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, shard, rows = Encoder(tokenizer_file, end_id), TaskContext.get().partitionId(), []
        name = new_file(folder, f"ids-{shard:06d}", ".bin")

        def pieces() -> Iterator[bytes]:
            for batch in batches:
                for i in range(0, batch.num_rows, 2048):
                    part = batch.slice(i, 2048)
                    ids, counts = encoder([t or "" for t in part.column(1).to_pylist()])
                    rows.append((part.column(0), counts))
                    yield ids.tobytes()

        write_file(name, pieces())
        if not rows:
            return
        ids, counts = pa.concat_arrays([r[0] for r in rows]), np.concatenate([r[1] for r in rows])
        own = np.where(np.array(ids.is_null()), -(1 << 63), ids.fill_null(0).to_numpy(zero_copy_only=False))
        first = np.flatnonzero(np.concatenate(([True], own[1:] != own[:-1])))
        copy = np.arange(len(own)) - np.repeat(first, np.diff(np.append(first, len(own))))
        n = len(own)
        yield pa.RecordBatch.from_arrays(
            [ids, pa.array(copy), pa.array(np.full(n, shard)), pa.array(np.cumsum(counts) - counts), pa.array(counts), pa.array([name] * n)],
            ["id", "copy", "shard", "offset", "n", "file"],
        )

    ordered = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text")).repartitionByRange("id").sortWithinPartitions("id", "text")
    places = stored(in_tasks(ordered, write, "id long, copy long, shard long, offset long, n long, file string"), "places")
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    sums = places.groupBy("shard", "file").agg(F.sum("n").alias("total"))
    shards = stored(sums.select("shard", "file", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("start")), "shards")

    n_buckets = max(1, -(-places.count() // KEYS_PER_BUCKET))

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in whole_groups(batches, ["bucket"], 1):
            for bucket in np.unique(rows["bucket"]):
                own = {c: v[rows["bucket"] == bucket] for c, v in rows.items()}
                keys = own["key"].view(np.uint64)
                perfect = PerfectHash.build(keys)
                entries, at = np.zeros(len(keys), ENTRY), perfect(keys)
                entries["fingerprint"][at] = _fingerprints(keys)
                for c in ("shard", "offset", "n"):
                    entries[c][at] = own[c]
                name = new_file(folder, f"index-{bucket:06d}", ".mph")
                write_file(name, [perfect.to_bytes(), entries.tobytes()])
                yield pa.RecordBatch.from_pydict({"bucket": pa.array([bucket], pa.int64()), "index_file": [name]})

    keyed = places.select(_key("id", "copy").alias("key"), "shard", "offset", "n").withColumn("bucket", F.pmod("key", F.lit(n_buckets)))
    buckets = in_tasks(keyed.repartition("bucket").sortWithinPartitions("bucket"), index, "bucket long, index_file string")
    return TokenStore(shards, stored(buckets, "buckets"), n_buckets, id_bytes)


def _read_runs(file: str, offsets: np.ndarray, sizes: np.ndarray) -> Iterator[bytes]:
    """The bytes at ascending offsets; what lies close together is read at once."""
    store, path = file_system(file)
    with store.open_input_file(path) as f:
        i = 0
        while i < len(offsets):
            j, end = i + 1, offsets[i] + sizes[i]
            while j < len(offsets) and offsets[j] - end <= NEAR_BYTES and offsets[j] + sizes[j] - offsets[i] <= MOST_BYTES:
                end = max(end, offsets[j] + sizes[j])
                j += 1
            data = f.read_at(int(end - offsets[i]), int(offsets[i]))
            for k in range(i, j):
                yield data[offsets[k] - offsets[i] : offsets[k] - offsets[i] + sizes[k]]
            i = j


def numbered_copies(docs: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """The id of every row and its ``copy``, from 0, among the rows that share it: keys to all that was written."""
    return docs.select(id_column).withColumn("copy", F.row_number().over(Window.partitionBy(id_column).orderBy(id_column)) - 1)


def read_tokens(store: TokenStore, keys: DataFrame, id_column: str = "doc_id", copy_column: str | None = None, digest: bool = False) -> DataFrame:
    """Look documents up by id and read their ids from the shards.

    Returns the id, ``copy``, ``start`` (ids of all documents before it), ``n_tokens`` and ``ids`` as an
    array, or with ``digest`` their ``ids_crc32`` as 32-bit integers instead. Without a
    ``copy_column`` the first row of each id is meant. A key that was never written is left out,
    but for one in four billion that agrees with a stored fingerprint by chance.
    """
    copy = F.col(copy_column).cast("long") if copy_column else F.lit(0).cast("long")
    wanted = keys.select(F.col(id_column).cast("long").alias("id"), copy.alias("copy")).withColumn("key", _key("id", "copy")).withColumn("bucket", F.pmod("key", F.lit(store.n_buckets)))
    located = wanted.join(broadcast_if_small(store.buckets), "bucket").repartition("bucket", F.pmod("key", F.lit(8))).sortWithinPartitions("bucket")

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        loaded = None
        for batch in batches:
            files = batch.column("index_file").to_numpy(zero_copy_only=False)
            for file in dict.fromkeys(files):
                if not loaded or loaded[0] != file:
                    data = read_file(file)
                    perfect, size = PerfectHash.from_bytes(data)
                    loaded = file, perfect, np.frombuffer(data, ENTRY, offset=size)
                _, perfect, entries = loaded
                rows = batch.filter(pa.array(files == file))
                own = rows.column("key").to_numpy().view(np.uint64)
                at = perfect(own)
                found = (at >= 0) & (entries["fingerprint"][at] == _fingerprints(own))
                rows, at = rows.filter(pa.array(found)), at[found]
                yield pa.RecordBatch.from_arrays(
                    [rows.column("id"), rows.column("copy"), *(pa.array(entries[c][at].astype(np.int64)) for c in ("shard", "offset", "n"))],
                    ["id", "copy", "shard", "offset", "n"],
                )

    places = in_tasks(located, look_up, "id long, copy long, shard long, offset long, n long")
    runs = places.join(broadcast_if_small(store.shards), "shard").repartitionByRange("shard", "offset").sortWithinPartitions("shard", "offset")
    width, dtype = store.id_bytes, f"<u{store.id_bytes}"

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            files = batch.column("file").to_numpy(zero_copy_only=False)
            for file in dict.fromkeys(files):
                rows = batch.filter(pa.array(files == file))
                offset, n = (rows.column(c).to_numpy() for c in ("offset", "n"))
                ids = (np.frombuffer(data, dtype).astype("<u4") for data in _read_runs(file, offset * width, n * width))
                last = pa.array([zlib.crc32(i) for i in ids], pa.int64()) if digest else pa.array([i.astype(np.int32) for i in ids], pa.list_(pa.int32()))
                start = pa.array(rows.column("start").to_numpy() + offset)
                yield pa.RecordBatch.from_arrays([rows.column("id"), rows.column("copy"), start, rows.column("n"), last], ["id", "copy", "start", "n_tokens", "ids"])

    out = in_tasks(runs, read, f"id long, copy long, start long, n_tokens long, ids {'long' if digest else 'array<int>'}")
    return out.withColumnRenamed("id", id_column).withColumnRenamed("ids", "ids_crc32" if digest else "ids")
