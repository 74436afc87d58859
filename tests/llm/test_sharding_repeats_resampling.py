"""Sharding, periodic runs and importance resampling against brute force. All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tabsmith.llm.repeats import find_runs, periodic_runs, run_digests
from tabsmith.llm.resampling import radix_places, resample
from tabsmith.llm.sharding import number_rows, permuted, rows_at, shuffle_into_shards


@pytest.mark.parametrize("n", [1, 2, 7, 10, 1000])
def test_permutation_is_one_to_one_and_reversible(spark, n):
    places = spark.range(n).select("id", permuted(spark, F.col("id"), n, 5).alias("place"))
    back = places.select("id", "place", permuted(spark, F.col("place"), n, 5, back=True).alias("back")).collect()
    assert sorted(r["place"] for r in back) == list(range(n))
    assert all(r["back"] == r["id"] for r in back)
    if n == 1000:
        moved = [r["place"] - r["id"] for r in back]
        assert len(set(moved)) > 500  # no shift or other simple pattern


def test_shards_are_equal_and_do_not_depend_on_partitions(spark):
    rows = [(i // 2, f"text {i}", "clash") for i in range(503)] + [(None, "no id", None)] * 7
    df = spark.createDataFrame(rows, "doc_id long, text string, shard string")
    a = shuffle_into_shards(df, ["doc_id", "text"], 9).collect()
    b = shuffle_into_shards(df.repartition(5, "text"), ["doc_id", "text"], 9).collect()
    assert sorted(map(str, a)) == sorted(map(str, b))
    sizes = Counter(r["shard"] for r in a)
    assert len(a) == len(rows) and max(sizes.values()) - min(sizes.values()) <= 1
    for shard, n in sizes.items():
        assert sorted(r["slot"] for r in a if r["shard"] == shard) == list(range(n))
    places = spark.createDataFrame([(r["shard"], r["slot"], r["row_number"]) for r in a] + [(0, 10**6, None), (None, 1, None)], "shard int, slot long, expected long")
    assert rows_at(places, len(rows), 9).where("NOT row_number <=> expected").count() == 0


def test_sharding_an_empty_table(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert shuffle_into_shards(empty, ["doc_id"], 4).collect() == []


def test_row_numbers_follow_the_order(spark):
    df = spark.createDataFrame([(x,) for x in [5, 3, None, 3, 9, 3]], "k long")
    got = [r["k"] for r in sorted(number_rows(df, ["k"]).collect(), key=lambda r: r["row_number"])]
    assert got == [None, 3, 3, 3, 5, 9]


def all_runs(words: list, least: int = 12) -> list[tuple[int, int, int]]:
    """Every period compared with the whole sequence."""
    found: dict[tuple[int, int], int] = {}
    for q in range(1, len(words) // 2 + 1):
        i = q
        while i < len(words):
            j = i
            while j < len(words) and words[j] == words[j - q]:
                j += 1
            if j - i + q >= max(least, 2 * q) and j > i:
                found.setdefault((i - q, j - i + q), q)
            i = max(j, i + 1)
    return sorted(((s, n, q) for (s, n), q in found.items()), key=lambda r: (r[0], r[2]))


def test_runs_match_brute_force():
    rng = random.Random(3)
    for _ in range(1500):
        n, letters, least = rng.randint(0, 90), rng.choice([1, 2, 3, 30]), rng.choice([2, 5, 12, 12, 40])
        words = [rng.randrange(letters) for _ in range(n)]
        if n > 3 and rng.random() < 0.6:
            a = rng.randrange(n)
            p = rng.randint(1, max(1, (n - a) // 2))
            words = [words[i] if i < a else words[a + (i - a) % p] for i in range(n)] + words[: rng.randint(0, n)]
        assert [tuple(r) for r in find_runs(np.array(words, np.int64), least).tolist()] == all_runs(words, least)


def test_a_very_long_repeated_text_is_one_run():
    assert find_runs(np.arange(300_000) % 7).tolist() == [[0, 300_000, 7]]


def test_periodic_runs_of_odd_rows(spark):
    line = "buy now \t cheap "
    texts = [None, "", " \n ", line * 9, "a b c", "über " * 12, line * 9 + "x " * 30, "  " * 20]
    df = spark.createDataFrame([(i, t, "clash", 0) for i, t in enumerate(texts)] + [(None, "z " * 12, None, None)], "doc_id long, text string, runs string, n_words int")
    got = {r["doc_id"]: r for r in periodic_runs(df).collect()}
    for i, text in [*enumerate(texts), (None, "z " * 12)]:
        words = (text or "").encode().split()
        runs = all_runs(words)
        dropped = {k for s, n, q in runs for k in range(s + q, s + n)}
        assert [tuple(r) for r in got[i]["runs"]] == runs and got[i]["n_words"] == len(words)
        assert got[i]["collapsed_text"] == b" ".join(w for k, w in enumerate(words) if k not in dropped).decode()
    digest = {r["doc_id"]: r for r in run_digests(df).collect()}
    runs = all_runs(texts[6].split())
    best = min(runs, key=lambda r: (-r[1], r[0], r[2]))
    assert (digest[6]["start"], digest[6]["length"], digest[6]["period"], digest[6]["exponent_milli"]) == (*best, 1000 * best[1] // best[2])
    assert digest[6]["runs_sha256"] == hashlib.sha256("".join(f"{s},{n},{q}\n" for s, n, q in runs).encode()).hexdigest()
    assert digest[0]["n_runs"] == 0 and digest[0]["start"] is None and digest[0]["collapsed_sha256"] == hashlib.sha256(b"").hexdigest()
    assert periodic_runs(df.limit(0)).count() == 0


def test_radix_places_sort_any_whole_numbers(spark):
    rng = random.Random(4)
    rows = [(rng.choice([-(1 << 63), -5, 0, 7, (1 << 63) - 1]), rng.randrange(-3, 3), i) for i in range(400)]
    got = radix_places(spark.createDataFrame(rows, "a long, b long, i long"), ["a", "b", "i"], [True, False, False]).collect()
    in_order = [(r["a"], r["b"], r["i"]) for r in sorted(got, key=lambda r: r["place"])]
    assert in_order == sorted(rows, key=lambda r: (-r[0], r[1], r[2]))
    assert sorted(r["place"] for r in got) == list(range(400))


def test_resampling_matches_brute_force(spark):
    rng = random.Random(5)
    vocabulary = [f"w{i}" for i in range(60)] + ["Ärger", "X-ray", "it's"]
    texts = [" ".join(rng.choices(vocabulary, k=rng.randint(0, 60))) for _ in range(300)] + [None, "", "?!"]
    target = [" ".join(rng.choices(vocabulary[:10], k=30)) for _ in range(20)] + [None]
    docs = spark.createDataFrame([*enumerate(texts), (7, texts[7])], "doc_id long, text string")
    got = resample(docs, spark.createDataFrame([(t,) for t in target], "text string")).collect()

    def words(text):
        clean = "".join(c.lower() if "A" <= c <= "Z" else c if c.isdigit() or "a" <= c <= "z" or ord(c) > 127 else " " for c in text or "")
        return clean.split(" ") if not clean.strip(" ") == "" else []

    def buckets(text):
        return [zlib.crc32(w.encode()) % 10_000 for w in words(text) if w]

    own, wanted = Counter(b for t in [*texts, texts[7]] for b in buckets(t)), Counter(b for t in target for b in buckets(t))
    s, t = sum(own.values()), sum(wanted.values())
    rows = []
    for i, text in [*enumerate(texts), (7, texts[7])]:
        found = buckets(text)
        gain = [math.floor(1000 * math.log((wanted[b] + 1) * (s + 10_000) / ((own[b] + 1) * (t + 10_000)))) for b in found]
        weight = sum(gain) // len(gain) if gain else 0
        h = int(hashlib.sha256(f"2024:{i}".encode()).hexdigest()[:8], 16)
        rows.append((i, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))))
    fit = sorted((r for r in rows if r[1] >= 20), key=lambda r: (-r[3], r[0]))
    drawn = fit[: len(fit) // 10]
    assert sorted((r["doc_id"], r["n_features"], r["weight"], r["score"]) for r in got) == sorted(rows)
    assert [(r["doc_id"], r["score"]) for r in sorted((r for r in got if r["rank"]), key=lambda r: r["rank"])] == [(r[0], r[3]) for r in drawn]
    assert resample(docs.limit(0), docs).count() == 0
