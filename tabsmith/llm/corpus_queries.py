"""Whole-table jobs over a folder of corpus tables, each with its production settings."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabsmith.llm.decontaminate import find_contamination
from tabsmith.llm.language import identify_language, learn_profiles
from tabsmith.llm.mixing import taken_words
from tabsmith.llm.nearest import top_k
from tabsmith.llm.resampling import resample
from tabsmith.llm.sharding import shuffle_into_shards
from tabsmith.llm.simhash import near_duplicates
from tabsmith.llm.substrings import remove_repeats
from tabsmith.llm.tokens import numbered_copies, read_tokens, write_tokens
from tabsmith.llm.toxicity import learn_toxicity, score_toxicity
from tabsmith.llm.warc import read_warc, write_warc
from tabsmith.sources.tables import read_table

SHINGLE_WORDS, MAX_BITS = 3, 3
END_OF_DOCUMENT = 2


def _in_fold(folds: int, fold: int) -> Column:
    """Whether a document belongs to the held-out fold, by a checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == fold


def tokenizer_file() -> str:
    """The byte-level tokenizer in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's SimHash fingerprint and the smallest id among its near duplicates."""
    return near_duplicates(read_table(spark, folder, "documents"), shingle_words=SHINGLE_WORDS, max_bits=MAX_BITS)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's toxicity, learned from the labelled documents outside a held-out third."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text").withColumn("held_out", _in_fold(3, 1))
    labels = read_table(spark, folder, "labels").select("doc_id", "toxic")
    model = learn_toxicity(docs.where("not held_out").join(labels, "doc_id"), key=F.col("doc_id"))
    return score_toxicity(docs, model).select("doc_id", "held_out", "score", "predicted")


def token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token ids, then read every one back by its id and copy."""
    docs = read_table(spark, folder, "documents")
    store = write_tokens(docs, tokenizer_file(), end_id=END_OF_DOCUMENT)
    return read_tokens(store, numbered_copies(docs), copy_column="copy", digest=True).select("doc_id", "start", "n_tokens", "ids_crc32")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document repeats earlier text, and a digest of what is kept."""
    kept = remove_repeats(read_table(spark, folder, "documents"), window_words=20)
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's language, learned from the documents outside a held-out quarter."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "lang").withColumn("held_out", _in_fold(4, 2))
    profiles = learn_profiles(docs.where("not held_out"), key=F.col("doc_id"))
    return identify_language(docs.drop("lang"), profiles).select("doc_id", "held_out", "lang_pred", "score")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document go into the mix of sources, and its source's target."""
    return taken_words(read_table(spark, folder, "documents")).withColumnRenamed("id", "doc_id")


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents hold ten or more consecutive words of a benchmark item, and how many words."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    found = find_contamination(docs, read_table(spark, folder, "benchmark"), window_words=10)
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated")
    )


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages as WARC archives, then read the records back by byte ranges."""
    records = read_warc(write_warc(read_table(spark, folder, "pages")))
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 highest inner products of every twentieth vector with all others."""
    return top_k(read_table(spark, folder, "embeddings"), lambda vec_id: vec_id % 20 == 0, k=20)


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Deal all documents to 40 shards of equal row counts, in shuffled order."""
    text = F.coalesce("text", F.lit("")).cast("binary")
    docs = read_table(spark, folder, "documents").select("doc_id", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    dealt = shuffle_into_shards(docs, order_by=["doc_id", "size", "text_crc32"], shards=40)
    return dealt.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def resampled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Draw the tenth of the documents that reads most like the benchmark texts, with a random part."""
    return resample(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"), percent=10, least_words=20)
