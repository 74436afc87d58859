"""Corpus operators against brute force and exact round trips, on small made-up rows with odd ones among them."""

from __future__ import annotations

import hashlib
import os
import random
import zlib

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from tabsmith.llm import corpus_queries, decontaminate, language, mixing, nearest, quotes, simhash, substrings, tokens, toxicity, warc
from tabsmith.llm.components import connected_components

DOCS = "doc_id long, text string, source string, fp string, score string, n_words string"


def _made_up_rows(n: int = 60) -> list[tuple]:
    """Random words, with near copies, shared passages, nulls, empty and long texts, and columns named like results."""
    rng = random.Random(5)
    word = lambda: "".join(rng.choices("abcdefghij", k=rng.randint(2, 6)))
    passage = " ".join(word() for _ in range(30))
    texts = [" ".join(word() for _ in range(rng.randint(1, 120))) for _ in range(n)]
    texts[3] = texts[2] + " end"
    texts[4] = texts[2]
    for i in (5, 9, 12):
        texts[i] += f"\n{passage}\t" + texts[i - 1]
    texts[7], texts[8], texts[10], texts[11] = None, "", " \n\t ", "É ß x  two  spaces \n" * 3
    texts[13] = " ".join(word() for _ in range(30_000))
    return [(i * 3, t, None if i % 7 == 0 else f"s{i % 4}", "x", "y", "z") for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def rows():
    return _made_up_rows()


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, DOCS).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCS)


def _components(ids: list[int], linked) -> dict[int, int]:
    label = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a in ids:
            for b in ids:
                if linked(a, b) and label[a] != label[b]:
                    label[a] = label[b] = min(label[a], label[b])
                    changed = True
    return label


def test_fingerprints_and_groups_match_brute_force(docs, rows, empty):
    prints = {}
    for i, text, *_ in rows:
        words = [w for w in (text or "").encode().lower().split()]
        grams = [b" ".join(words[k : k + 3]) for k in range(max(1, len(words) - 2))] if words else []
        counts = [sum(xxhash.xxh64_intdigest(g, 42) >> b & 1 for g in grams) for b in range(64)]
        prints[i] = sum(1 << b for b in range(64) if counts[b] * 2 > len(grams))
    want = _components(list(prints), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 3)
    got = simhash.near_duplicates(docs, most_per_key=5).collect()
    assert {r["doc_id"]: (r["fingerprint"], r["component_id"]) for r in got} == {i: (f"{prints[i]:016x}", want[i]) for i in prints}
    assert simhash.near_duplicates(empty).count() == 0


def test_trie_walk_finds_all_components_of_a_dense_group():
    rng = np.random.default_rng(2)
    flips = np.uint64(1) << rng.integers(0, 64, (4, 500)).astype(np.uint64)
    values = np.unique(np.uint64(12345678901234567) ^ np.bitwise_xor.reduce(flips * rng.integers(0, 2, (4, 500)).astype(np.uint64)))
    near = np.bitwise_count(values[:, None] ^ values[None, :]) <= 3
    label = np.arange(len(values))
    for _ in range(len(values)):
        label = np.array([label[n].min() for n in near])
    assert (simhash.trie_components(values, np.zeros(len(values)), 3, most_pairs=50) == label).all()


def test_components_of_a_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101), (5, 5), (None, 3)], "a long, b long")
    got = dict(connected_components(edges, "a", "b").collect())
    assert got == {i: 0 for i in range(41)} | {100: 100, 101: 100}


def test_repeats_match_brute_force(docs, rows, empty):
    seen, want = set(), {}
    for i, text, *_ in sorted(rows):
        words = (text or "").encode().split()
        gone = np.zeros(len(words), bool)
        for a in range(len(words) - 19):
            window = tuple(words[a : a + 20])
            gone[a : a + 20] |= window in seen
            seen.add(window)
        want[i] = (len(words), int(gone.sum()), b" ".join(w for w, g in zip(words, gone) if not g).decode())
    assert {r[0]: tuple(r)[1:] for r in substrings.remove_repeats(docs).collect()} == want
    assert sum(w[1] for w in want.values()) > 100
    assert substrings.remove_repeats(empty).count() == 0


def _longest_matches(text: list[bytes], item: list[bytes], least: int) -> set[tuple[int, int]]:
    """First word and length of every stretch of ``text`` that is in ``item`` and can't be made longer there."""
    places: dict[bytes, list[int]] = {}
    for j, word in enumerate(item):
        places.setdefault(word, []).append(j)
    found = set()
    for i, word in enumerate(text):
        for j in places.get(word, []):
            if i and j and text[i - 1] == item[j - 1]:
                continue
            n = 0
            while i + n < len(text) and j + n < len(item) and text[i + n] == item[j + n]:
                n += 1
            if n >= least:
                found.add((i, n))
    return found


def test_contamination_matches_brute_force_in_one_block_and_in_many(spark, docs, rows, empty, monkeypatch):
    words = decontaminate.words_of
    inside = rows[20][1].split()
    items = [(1, " ".join(rows[2][1].split()[:12])), (2, None), (3, "  "), (4, inside[0]), (5, rows[9][1][40:200].upper()), (6, "not there at all")]
    windows: dict[tuple, set] = {}
    for i, text in items:
        own = words((text or "").encode())
        n = min(10, len(own))
        for a in range(len(own) - n + 1 if own else 0):
            windows.setdefault(tuple(own[a : a + n]), set()).add(str(i))
    want = {}
    for i, text, *_ in rows:
        own, hit, found = words((text or "").encode()), set(), set()
        for n in {len(w) for w in windows}:
            for a in range(len(own) - n + 1):
                if items_found := windows.get(tuple(own[a : a + n])):
                    hit |= set(range(a, a + n))
                    found |= items_found
        spans = {(a, n, str(k)) for k, t in items if (w := words((t or "").encode())) for a, n in _longest_matches(own, w, min(10, len(w)))}
        want[i] = (len(own), len(hit), sorted(found), sorted(spans))
    assert max(n for *_, spans in want.values() for _, n, _ in spans) > 12
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    for size in (1 << 20, 50):
        monkeypatch.setattr(decontaminate, "BLOCK_BYTES", size)
        got = decontaminate.find_contamination(docs, benchmark)
        assert {r["doc_id"]: (r["n_words"], r["n_hit"], r["items"], sorted(map(tuple, r["spans"]))) for r in got.collect()} == want
    assert decontaminate.find_contamination(empty, benchmark).count() == 0
    assert decontaminate.find_contamination(docs, benchmark.limit(0)).where("n_hit > 0").count() == 0


def test_mix_reaches_every_target(docs, rows, empty):
    got = mixing.taken_words(docs, block_words=16).collect()
    again = mixing.taken_words(docs.repartition(5), block_words=16).collect()
    assert sorted(map(tuple, got)) == sorted(map(tuple, again))
    source = {i: s for i, _, s, *_ in rows}
    taken: dict = {}
    for r in got:
        assert r["taken"] <= 3 * r["size"]
        have = taken.setdefault(source[r["id"]], [0, r["target"], 0])
        have[0] += r["taken"]
        have[2] += r["size"]
    assert all(abs(t - want) < 1 for t, want, _ in taken.values())
    assert abs(sum(want for _, want, _ in taken.values()) - sum(n for *_, n in taken.values())) < 1e-6
    mixed = mixing.mixed_documents(docs, block_words=16).select("doc_id", "text", "source", F.regexp_count("text", F.lit(mixing.WORD)).alias("n")).collect()
    texts = {i: t for i, t, *_ in rows}
    assert all(r["text"] == texts[r["doc_id"]] for r in mixed)
    for s, (t, *_) in taken.items():
        sizes = [r["n"] for r in mixed if r["source"] == s]
        assert abs(sum(sizes) - t) <= max(r["size"] for r in got if source[r["id"]] == s) / 2
    assert mixing.taken_words(empty).count() == 0 == mixing.mixed_documents(empty).count()


def test_every_stretch_of_the_mix_has_its_share_of_each_source(spark):
    # columns named like those that the mix works with
    rows = [(i, f"w{i} " * 20, "abc"[i % 3], i, i, i) for i in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, copy long, epoch long, row_key long")
    mixed = mixing.mixed_documents(docs, block_words=20)
    assert mixed.columns == docs.columns
    got = [(r["source"], r["copy"] == r["epoch"] == r["row_key"] == r["doc_id"]) for r in mixed.collect()]
    assert all(same for _, same in got) and len(got) == 600
    for upto in (40, 150, 300, 450, 600):
        for source, weight in zip("abc", (5, 2, 1)):
            assert abs(sum(s == source for s, _ in got[:upto]) - upto * weight / 8) <= 4


def test_targets_stop_at_three_times_the_source():
    assert mixing.targets([("b", 100), ("a", 10), (None, 100)]) == [("a", 10, 30.0), ("b", 100, 120.0), (None, 100, 60.0)]


def test_token_files_round_trip(spark, docs, rows, empty):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    plain = Tokenizer.from_file(path)
    store = tokens.write_tokens(docs, path)
    want, start = {}, 0
    for i, text, *_ in sorted(rows):
        ids = [*plain.encode(text or "", add_special_tokens=False).ids, 2]
        want[i] = (start, len(ids), ids)
        start += len(ids)
    assert {r["doc_id"]: (r["start"], r["n_tokens"], r["ids"]) for r in tokens.read_tokens(store, docs).collect()} == want
    sums = tokens.read_tokens(store, docs, digest=True).collect()
    assert all(r["ids_crc32"] == zlib.crc32(np.array(want[r["doc_id"]][2], "<u4").tobytes()) for r in sums)
    assert tokens.read_tokens(store, spark.range(1_000_001, 1_000_050).withColumnRenamed("id", "doc_id")).count() == 0
    assert tokens.read_tokens(tokens.write_tokens(empty, path), docs).count() == 0


def test_perfect_hash_has_no_gaps():
    keys = np.random.default_rng(1).integers(0, 1 << 63, 5000).astype(np.uint64)
    built, _ = tokens.PerfectHash.from_bytes(tokens.PerfectHash.build(keys).to_bytes())
    assert sorted(built(keys)) == list(range(5000))


def test_archives_round_trip_from_any_split(spark):
    big = "<p>" + "".join(random.Random(3).choices("abcdef", k=5000))
    pages = [(1, "http://a", big), (2, None, big), (3, "x\ny", "short"), (4, "b", "short"), (5, "c", None), (6, "d", big + "é")]
    archives = warc.write_warc(spark.createDataFrame(pages, "page_id long, url string, html string"))
    for split in (97, 1 << 20):
        got = {r["page_id"]: r for r in warc.read_warc(archives, split).collect()}
        assert len(got) == 6
        for i, _, html in pages:
            payload = (html or "").encode()
            assert (got[i]["payload_bytes"], got[i]["payload_digest"]) == (len(payload), hashlib.sha1(payload).hexdigest())
            assert got[i]["payload"] == (None if i == 1 else payload)
            assert (got[i]["record_type"], got[i]["refers_to"]) == (("revisit", 2) if i == 1 else ("response", None))
    assert warc.read_warc(archives.limit(0)).count() == 0
    used = warc.read_warc(archives, 97).select(F.spark_partition_id().alias("p")).distinct().count()
    assert used > 1  # the splits are shared out, small as their list is


def test_top_k_matches_brute_force(spark):
    rng = np.random.default_rng(4)
    vectors = [(i, rng.normal(0, 1 + i % 5, 12).round(3).tolist()) for i in range(300)]
    vectors += [(i, vectors[7][1]) for i in range(300, 330)] + [(400, None), (401, [1.0, None]), (402, [float("nan")]), (420, [float("inf")])]
    whole = {i: np.floor(64 * np.array(v)) for i, v in vectors[:330]}
    got: dict = {}
    for r in nearest.top_k(spark.createDataFrame(vectors, "vec_id long, embedding array<double>"), lambda i: i % 20 == 0, k=5, block=32).orderBy("query_id", "rank").collect():
        got.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
    assert got == {q: sorted(((i, int(v @ whole[q])) for i, v in whole.items() if i != q), key=lambda x: (-x[1], x[0]))[:5] for q in range(0, 330, 20)}
    assert nearest.top_k(spark.createDataFrame([], "vec_id long, embedding array<double>"), lambda i: i % 20 == 0).count() == 0


def test_top_k_broadcasts_no_vectors(spark):
    vectors = spark.range(200).select(F.col("id").alias("vec_id"), F.array(F.sin("id"), F.cos("id")).alias("embedding"))
    found = nearest.top_k(vectors, lambda i: i % 20 == 0, k=3, block=16)
    assert len(found.collect()) == 30
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()


def test_quotations_build_conversations(spark):
    # A made-up mail thread.
    mails = [(1, "Lunch today?\nAt noon."), (2, "> Lunch  today?\n> at NOON.\nYes!"), (3, "> > Lunch today?\n> > At noon.\n> Yes!\nGood."), (4, "> At noon.\nToo early."), (5, None), (6, "> never said\nHm."), (7, "Yes!"), (8, "> Yes!\nWhat?")]
    got = quotes.link_quotations(spark.createDataFrame(mails, "message_id long, text string")).collect()
    assert {r["message_id"]: (r["parent_id"], r["conversation_id"], r["depth"], r["position"], r["text"]) for r in got} == {
        1: (None, 1, 0, 1, "Lunch today?\nAt noon."), 2: (1, 1, 1, 2, "Yes!"), 3: (2, 1, 2, 3, "Good."), 4: (1, 1, 1, 4, "Too early."),
        5: (None, 5, 0, 1, ""), 6: (None, 6, 0, 1, "Hm."), 7: (None, 7, 0, 1, "Yes!"), 8: (7, 7, 1, 2, "What?"),
    }


def test_trimmed_quotes_and_quotes_of_missing_messages_find_their_source(spark):
    # Made-up mails; the message between 1 and 5 is missing.
    first = "Hi all,\nthe pump is loud.\nIt began on Monday.\nCan someone look?\n\nThe key is\nat the desk.\n\nAnna"
    mails = [
        (1, first),
        (2, "> the pump is loud.\n> It began on Monday.\nI will look."),
        (3, "> The key is at\n> the desk.\nThanks."),
        (4, "Hi all,\nlunch is at noon."),
        (5, "> > It began on Monday.\n> > Can someone look?\n> Hi all,\n> this answer was never stored here.\nFine."),
        (6, "> Hi all,\n> nor was this long one.\nWell."),
        (7, "> > the pump is loud.\n> I will\n> look.\nGood."),
        (8, "> the pump is loud.\n> [...]\n> Can someone look?\nDone."),
    ]
    got = quotes.link_quotations(spark.createDataFrame(mails, "message_id long, text string")).collect()
    assert {r["message_id"]: r["parent_id"] for r in got} == {1: None, 2: 1, 3: 1, 4: None, 5: 1, 6: None, 7: 2, 8: 1}


def test_documents_stay_when_no_language_is_known(spark):
    docs = spark.createDataFrame([(1, "plain words", None), (2, "12 é", None), (3, "12 !?", None), (4, "", None), (5, None, None)], "doc_id long, text string, lang string")
    assert sorted(map(tuple, corpus_pipeline.keep_known_languages(spark, docs, "").collect())) == [(1, "plain words", None), (2, "12 é", None)]


def test_pipeline_stages_keep_columns_named_like_results(spark, tmp_path, rows):
    names = ["lang_pred", "score", "_key", "n_words", "n_hit", "items", "spans", "copy", "epoch", "row_key", "_others"]
    table = [(i, t, None, s, len(t or ""), *[f"{name} {i}" for name in names]) for i, t, s, *_ in rows]
    docs = spark.createDataFrame(table, "doc_id long, text string, lang string, source string, n_chars long, " + ", ".join(f"{n} string" for n in names))
    passage = " ".join(rows[20][1].split()[:15])
    spark.createDataFrame([("q", passage)], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    original = {r["doc_id"]: r for r in docs.collect()}
    for lang in (None, "xx"):
        kept = docs.withColumn("lang", F.lit(lang).cast("string"))
        for name, stage in corpus_pipeline.STAGES[:-1]:
            kept = corpus_pipeline.stored(stage(spark, kept, str(tmp_path)), name.replace(" ", "-"))
            assert kept.columns == docs.columns
            got = kept.collect()
            assert got and all(r[c] == original[r["doc_id"]][c] for r in got for c in docs.columns if c != "lang")
        assert 60 not in {r["doc_id"] for r in got}
    tokens = corpus_pipeline.write_token_files(spark, kept, str(tmp_path))
    assert tokens.count() == len(got)


def test_texts_that_share_an_id_are_all_kept_and_read_back(spark, tmp_path):
    texts = ["a first text about pumps and pipes", "quite another one on birds in spring", "a third that nobody else wrote"]
    rows = [(7, texts[0]), (7, texts[1]), (7, texts[1]), (8, texts[1]), (9, texts[2]), (None, texts[2])]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.keep_one_of_near_duplicates(spark, docs, "").collect()
    assert sorted(map(tuple, kept), key=str) == sorted([(7, texts[0]), (7, texts[1]), (9, texts[2]), (None, texts[2])], key=str)

    docs.where("doc_id is not null").write.parquet(f"{tmp_path}/documents.parquet")
    read = corpus_queries.token_files(spark, str(tmp_path)).collect()
    assert len({r["start"] for r in read}) == 5 and len({r["ids_crc32"] for r in read}) == 3


def test_languages_and_toxicity_on_held_out_rows(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text", "lang")
    learn, held = docs.where("doc_id % 4 != 2"), docs.where("doc_id % 4 = 2")
    found = language.identify_language(held, language.learn_profiles(learn, key=F.col("doc_id"), documents_per_language=200))
    known = found.where("lang is not null and lang_pred != 'und'")
    assert known.where("lang = lang_pred").count() > 0.97 * known.count()
    odd = spark.createDataFrame([(None,), ("",), ("12 !?",)], "text string")
    assert {tuple(r)[1:] for r in language.identify_language(odd, language.learn_profiles(learn.limit(0))).collect()} == {("und", 0.0)}

    labelled = docs.join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id")
    model = toxicity.learn_toxicity(labelled.where("doc_id % 3 != 1"), key=F.col("doc_id"))
    # These tables hold enough toxic examples to learn from in English alone.
    scored = toxicity.score_toxicity(labelled.where("doc_id % 3 = 1 and lang = 'en'"), model).groupBy("toxic").agg(F.avg("predicted"), F.min("score"), F.max("score")).collect()
    caught = {r[0]: r[1] for r in scored}
    assert caught[1] > 0.8 and caught[0] < 0.02
    assert all(0 <= r[2] and r[3] <= 1 for r in scored)
    assert toxicity.score_toxicity(odd, model).count() == 3
