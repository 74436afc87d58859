"""Finding benchmark texts inside training documents with suffix arrays."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, StringType, StructType

from tabsmith.llm.common import in_tasks, stored, text_bytes

#: Letters, digits and everything beyond ASCII make words; A-Z become lower case.
_TABLE = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32 for c in range(256))
#: Words of documents that share one suffix array, and bytes of benchmark text looked up in one pass.
SHARD_WORDS = 2_000_000
BLOCK_BYTES = 8 << 20


def words_of(text: bytes | None) -> list[bytes]:
    return (text or b"").translate(_TABLE).split()


class Queries(NamedTuple):
    """Benchmark items as word numbers (from 1), laid end to end with a zero after each item."""

    items: list
    vocabulary: dict[bytes, int]
    words: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    item_of: np.ndarray
    pairs: np.ndarray
    shortest: int


def prepare(items: list, texts: list[bytes | None], window_words: int) -> Queries:
    """Number the words and list every window: ``window_words`` words, or a shorter item as a whole."""
    vocabulary: dict[bytes, int] = {}
    words, starts, lengths, item_of, at = [], [], [], [], 0
    for k, text in enumerate(texts):
        own = [vocabulary.setdefault(w, len(vocabulary) + 1) for w in words_of(text)]
        n = min(window_words, len(own))
        for i in range(len(own) - n + 1 if own else 0):
            starts.append(at + i)
            lengths.append(n)
            item_of.append(k)
        words += [*own, 0]
        at += len(own) + 1
    flat = np.array([*words, *[0] * window_words], np.int64)
    codes = flat[:-1] << 32 | flat[1:]
    lengths = np.array(lengths, np.int64)
    shortest = int(lengths[lengths > 1].min()) if (lengths > 1).any() else window_words
    return Queries(items, vocabulary, flat, np.array(starts, np.int64), lengths, np.array(item_of, np.int64), np.unique(codes[(flat[:-1] > 0) & (flat[1:] > 0)]), shortest)


def suffix_array(words: np.ndarray, depth: int) -> np.ndarray:
    """Positions of the non-zero words, in the order of the next ``depth`` words at least; zeros end a sequence."""
    rank = np.unique(words, return_inverse=True)[1] if len(words) else words
    places = np.flatnonzero(words)
    step = 1
    while len(places):
        ahead = np.where(places + step < len(words), rank[np.minimum(places + step, len(words) - 1)], 0)
        order = np.lexsort((ahead, rank[places]))
        places, ahead = places[order], ahead[order]
        own = rank[places]
        new = np.concatenate(([1], ((own[1:] != own[:-1]) | (ahead[1:] != ahead[:-1])).astype(np.int64)))
        rank = np.zeros(len(words), np.int64)
        rank[places] = np.cumsum(new)
        step *= 2
        if new.all() or step >= depth:
            break
    return places


def _matches(words: np.ndarray, suffixes: np.ndarray, queries: Queries) -> tuple[np.ndarray, np.ndarray]:
    """For every window, the range of suffixes that begin with it, by binary search."""
    padded = np.concatenate((words, np.zeros(int(queries.lengths.max(initial=0)) + 1, np.int64)))

    def search(after: bool) -> np.ndarray:
        lo, hi = np.zeros(len(queries.starts), np.int64), np.full(len(queries.starts), len(suffixes))
        while (lo < hi).any():
            mid = (lo + hi) // 2
            place = suffixes[np.minimum(mid, len(suffixes) - 1)]
            sign = np.zeros(len(lo), np.int64)
            for i in range(int(queries.lengths.max())):
                here = (sign == 0) & (i < queries.lengths)
                sign[here] = np.sign(padded[place[here] + i] - queries.words[queries.starts[here] + i])
            below = (sign < 0) | (after & (sign == 0))
            open_ = lo < hi
            lo, hi = np.where(open_ & below, mid + 1, lo), np.where(open_ & ~below, mid, hi)
        return lo

    if not len(suffixes) or not len(queries.starts):
        return np.zeros(len(queries.starts), np.int64), np.zeros(len(queries.starts), np.int64)
    return search(False), search(True)


def _candidates(words: np.ndarray, queries: Queries) -> np.ndarray:
    """``words`` with zeros wherever no window can lie.

    A window is a chain of word pairs that all occur in the benchmark, so only chains long enough
    for the shortest window stay, and words that are an item by themselves.
    """
    code = words[:-1] << 32 | words[1:]
    at = np.minimum(np.searchsorted(queries.pairs, code), max(0, len(queries.pairs) - 1))
    good = np.concatenate(([False], queries.pairs[at] == code, [False])) if len(queries.pairs) else np.zeros(len(words) + 1, bool)
    edges = np.flatnonzero(good[1:] != good[:-1])
    begin, end = edges[::2], edges[1::2]
    long = end - begin >= queries.shortest - 1
    change = np.zeros(len(words) + 1, np.int64)
    np.add.at(change, begin[long], 1)
    np.add.at(change, end[long] + 1, -1)
    alone = queries.words[queries.starts[queries.lengths == 1]]
    return np.where((np.cumsum(change)[:-1] > 0) | np.isin(words, alone), words, 0)


def _longest(place: np.ndarray, start: np.ndarray, length: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Join found windows that follow each other in both texts: the first window of each longest match, and its words."""
    offset = place - start
    order = np.lexsort((place, offset))
    place, offset = place[order], offset[order]
    first = np.flatnonzero(np.concatenate(([True], (np.diff(place) != 1) | (np.diff(offset) != 0))))
    last = np.append(first[1:], len(place)) - 1
    return order[first], place[last] + length[order[last]] - place[first]


def search_shard(docs: list[list[bytes]], queries: Queries) -> tuple[np.ndarray, list[list[tuple[int, int, int]]]]:
    """Which words lie in found windows (with one more place after each document), and each document's
    longest matches as first word, number of words and item."""
    counts = np.array([len(d) for d in docs], np.int64)
    base = np.concatenate(([0], np.cumsum(counts + 1)))
    number = queries.vocabulary.get
    words = np.fromiter((number(w, 0) for d in docs for w in (*d, b"")), np.int64, int(base[-1]))
    kept = _candidates(words, queries) if len(words) else words
    used = np.flatnonzero(kept)
    # Close the gaps: one zero stands for any run of words that cannot match.
    shown = np.union1d(used, used + 1)
    compact = np.append(kept, 0)[shown]
    suffixes = suffix_array(compact, int(queries.lengths.max(initial=1)))
    lo, hi = _matches(compact, suffixes, queries)
    found = hi - lo
    nth = np.arange(found.sum()) - np.repeat(np.cumsum(found) - found, found)
    place = shown[suffixes[np.repeat(lo, found) + nth]] if found.any() else np.zeros(0, np.int64)
    window = np.repeat(np.arange(len(found)), found)
    length = queries.lengths[window]
    change = np.zeros(len(words) + 1, np.int64)
    np.add.at(change, place, 1)
    np.add.at(change, place + length, -1)
    spans: list[list[tuple[int, int, int]]] = [[] for _ in docs]
    if len(place):
        at, size = _longest(place, queries.starts[window], length)
        doc = np.searchsorted(base, place[at], "right") - 1
        for d, *span in zip(doc.tolist(), (place[at] - base[doc]).tolist(), size.tolist(), queries.item_of[window[at]].tolist()):
            spans[d].append(tuple(span))
    return np.cumsum(change)[:-1] > 0, spans


def _blocks(benchmark: DataFrame, item_column: str, text_column: str) -> Iterator[tuple[list, list[bytes]]]:
    """The benchmark in blocks of bounded size."""
    items, texts, size = [], [], 0
    for row in benchmark.select(F.col(item_column).alias("i"), text_bytes(text_column).alias("t")).toLocalIterator():
        items.append(row["i"])
        texts.append(bytes(row["t"] or b""))
        size += len(texts[-1])
        if size >= BLOCK_BYTES:
            yield items, texts
            items, texts, size = [], [], 0
    if items:
        yield items, texts


def find_contamination(docs: DataFrame, benchmark: DataFrame, text_column: str = "text", item_column: str = "item_id", benchmark_text_column: str = "text", window_words: int = 10) -> DataFrame:
    """Mark the documents that quote benchmark items word for word.

    A window is ``window_words`` consecutive words of an item; a shorter item is one window. Adds
    ``n_words``, ``n_hit`` (words inside any found window), ``items`` (ids of the items found,
    distinct, as strings in sorted order) and ``spans`` (each longest verbatim match of a window or more:
    its first word, counted from 0, its number of words and the item) to every row; columns of these
    names are replaced, all others and repeated rows are kept. A null or wordless text has no words and no hits; items
    without words are never found, and an empty benchmark finds nothing. Null item ids are named
    ``null``.

    Each task builds suffix arrays over shards of its documents and looks up every suffix of the
    benchmark in them by binary search. The benchmark is sent to the tasks in blocks of about
    ``BLOCK_BYTES``, one pass over the documents for each.
    """
    names = docs.drop(*_FOUND, "_covered").columns
    marked = docs.select(*[F.col(f"`{c}`") for c in names])
    for k, (items, texts) in enumerate(_blocks(benchmark, item_column, benchmark_text_column)):
        marked = _mark(stored(marked, "marked") if k else marked, names, text_column, prepare(items, texts, window_words))
    if marked.columns == names:
        marked = _mark(marked, names, text_column, prepare([], [], window_words))
    return marked.drop("_covered")


_FOUND = ["n_words", "n_hit", "items", "spans"]
_SPANS = ArrayType(StructType().add("start", "long").add("length", "long").add("item", "string"))


def _mark(docs: DataFrame, names: list[str], text_column: str, queries: Queries) -> DataFrame:
    """Look up one block of the benchmark and add what it finds to what earlier blocks have found."""
    schema = docs.drop(*_FOUND, "_covered").schema
    again = "_covered" in docs.columns
    shared = docs.sparkSession.sparkContext.broadcast(queries)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, at = batch.column(text_column), 0
            while at < batch.num_rows:
                shard, size, begin = [], 0, at
                while at < batch.num_rows and size < SHARD_WORDS:
                    shard.append(words_of((texts[at].as_py() or "").encode("utf-8", "surrogatepass")))
                    size += len(shard[-1])
                    at += 1
                yield found_in(batch.slice(begin, at - begin), shard)

    def found_in(rows: pa.RecordBatch, shard: list[list[bytes]]) -> pa.RecordBatch:
        queries = shared.value
        flags, matches = search_shard(shard, queries)
        ids = ["null" if i is None else str(i) for i in queries.items]
        spans = [[{"start": start, "length": length, "item": ids[k]} for start, length, k in own] for own in matches]
        covered = np.split(flags, np.cumsum([len(w) + 1 for w in shard])[:-1])
        if again:
            spans = [a + b for a, b in zip(spans, rows.column("spans").to_pylist())]
            covered = [a | np.unpackbits(np.frombuffer(b, np.uint8), count=len(a)).view(bool) for a, b in zip(covered, rows.column("_covered").to_pylist())]
        more = {
            "n_words": pa.array([len(w) for w in shard], pa.int64()),
            "n_hit": pa.array([int(c.sum()) for c in covered], pa.int64()),
            "items": pa.array([sorted({span["item"] for span in own}) for own in spans], pa.list_(pa.string())),
            "spans": pa.array([sorted(own, key=lambda span: (span["start"], -span["length"], span["item"])) for own in spans], to_arrow_type(_SPANS)),
            "_covered": pa.array([np.packbits(c).tobytes() for c in covered], pa.binary()),
        }
        return pa.RecordBatch.from_arrays([*(rows.column(c) for c in names), *more.values()], [*names, *more])

    return in_tasks(docs, work, schema.add("n_words", "long").add("n_hit", "long").add("items", ArrayType(StringType())).add("spans", _SPANS).add("_covered", "binary"))
