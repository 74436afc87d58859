"""Language identification by rank-order profiles of character n-grams."""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabsmith.llm.common import in_tasks

UNDETERMINED = "und"


class Profiles(NamedTuple):
    """Each language's most frequent n-grams (sorted codes) and their ranks, from 0."""

    languages: list[str]
    grams: list[np.ndarray]
    ranks: list[np.ndarray]
    length: int


@cache
def _letters() -> np.ndarray:
    return np.fromiter(map(str.isalpha, map(chr, range(0x110000))), bool, 0x110000)


def ngram_counts(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Codes and counts of a whole text's 1- to 3-grams of lower-cased letters.

    A run of other characters counts as one word edge, which n-grams may start or end with.
    """
    points = np.frombuffer((text or "").lower().encode("utf-32-le", "surrogatepass"), np.uint32)
    points = np.where(_letters()[points], points, 0).astype(np.uint64)
    points = np.concatenate(([0], points, [0])).astype(np.uint64)
    points = points[np.concatenate(([True], (points[1:] != 0) | (points[:-1] != 0)))]
    a, b = points[:-1], points[1:]
    pairs = (a << np.uint64(21)) | b
    triples = ((pairs[:-1] << np.uint64(21)) | b[1:])[b[:-1] != 0]
    grams = np.sort(np.concatenate((points[points != 0], pairs, triples)))
    if not (points != 0).any():
        return grams[:0], np.zeros(0, np.int64)
    starts = np.flatnonzero(np.concatenate(([True], grams[1:] != grams[:-1])))
    return grams[starts], np.diff(np.append(starts, len(grams)))


def _most_frequent(grams: np.ndarray, counts: np.ndarray, length: int) -> np.ndarray:
    """The ``length`` most frequent n-grams in order; ties go to the smaller code."""
    if len(grams) > length:
        least = np.partition(counts, -length)[-length]
        grams, counts = grams[counts >= least], counts[counts >= least]
    return grams[np.argsort(-counts, kind="stable")][:length]


def learn_profiles(docs: DataFrame, text_column: str = "text", language_column: str = "lang", key: Column | None = None, length: int = 400, documents_per_language: int = 2000) -> Profiles:
    """Build one profile for each language found in ``docs``.

    Fits on a bounded sample of about ``documents_per_language`` whole documents of each language,
    chosen by a hash of ``key`` (default: the text), so the same rows are taken each time. Rows
    without text or language teach nothing. The n-grams are counted in Spark.
    """
    known = docs.where(F.col(text_column).isNotNull() & F.col(language_column).isNotNull()).select(
        F.col(language_column).alias("lang"), F.col(text_column).alias("text"), F.pmod(F.xxhash64(key if key is not None else F.col(text_column)), F.lit(1 << 30)).alias("draw")
    )
    sizes = {r["lang"]: r["count"] for r in known.groupBy("lang").count().collect()}
    if not sizes:
        return Profiles([], [], [], length)
    share = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, float(min(1.0, documents_per_language / n) * (1 << 30)))])
    sample = known.where(F.col("draw") < share[F.col("lang")])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang in set(batch.column("lang").to_pylist()):
                texts = batch.filter(pa.compute.equal(batch.column("lang"), lang)).column("text").to_pylist()
                each = [ngram_counts(t) for t in texts]
                grams, at = np.unique(np.concatenate([g for g, _ in each]), return_inverse=True)
                counts = np.bincount(at, np.concatenate([n for _, n in each]), len(grams)).astype(np.int64)
                yield pa.RecordBatch.from_pydict({"lang": pa.array([lang] * len(grams), pa.string()), "gram": grams.view(np.int64), "n": counts})

    totals = in_tasks(sample.select("lang", "text"), count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    top = totals.groupBy("lang").agg(F.slice(F.sort_array(F.collect_list(F.struct((-F.col("n")).alias("n"), "gram"))), 1, length).alias("top"))
    languages, grams, ranks = [], [], []
    for row in sorted(top.collect()):
        own = np.array([x["gram"] for x in row["top"]], np.int64).view(np.uint64)
        order = np.argsort(own)
        languages.append(row["lang"])
        grams.append(own[order])
        ranks.append(order)
    return Profiles(languages, grams, ranks, length)


def closest(text: str | None, profiles: Profiles) -> tuple[str, float]:
    """The language whose profile is nearest by out-of-place distance, and how near it is (0 to 1)."""
    grams, counts = ngram_counts(text)
    if not len(grams) or not profiles.languages:
        return UNDETERMINED, 0.0
    own = _most_frequent(grams, counts, profiles.length)
    place = np.arange(len(own))
    distances = []
    for known, ranks in zip(profiles.grams, profiles.ranks):
        at = np.minimum(np.searchsorted(known, own), len(known) - 1)
        distances.append(np.where(known[at] == own, np.abs(ranks[at] - place), profiles.length).sum())
    best = int(np.argmin(distances))
    return profiles.languages[best], 1.0 - float(distances[best]) / (profiles.length * len(own))


def identify_language(docs: DataFrame, profiles: Profiles, text_column: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score`` to every row, judged by its whole text.

    The score is 1 for n-grams in exactly the profile's order and 0 for none in common. A null
    text, or one without a letter, is ``und`` with score 0, as is every text if no language was
    learned. Equal distances go to the language first in the alphabet. Columns of these names are
    replaced; all others are kept, as are repeated rows.
    """
    schema = docs.drop("lang_pred", "score").schema
    names = list(schema.names)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [closest(t.as_py(), profiles) for t in batch.column(text_column)]
            more = [pa.array([x[0] for x in found], pa.string()), pa.array([x[1] for x in found], pa.float64())]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in names), *more], [*names, "lang_pred", "score"])

    out = docs.select(*[F.col(f"`{c}`") for c in names])
    return in_tasks(out, work, schema.add("lang_pred", "string").add("score", "double"))
