"""From raw documents to token files: language, near duplicates, benchmark texts, mix, tokens.

Each stage takes ``(spark, docs, folder)`` and returns a DataFrame; all but the last return the columns
of ``docs``. ``run`` writes each stage's result to shared storage, where the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabsmith.llm.common import stored
from tabsmith.llm.corpus_queries import END_OF_DOCUMENT, MAX_BITS, SHINGLE_WORDS, tokenizer_file
from tabsmith.llm.decontaminate import find_contamination
from tabsmith.llm.language import UNDETERMINED, identify_language, learn_profiles
from tabsmith.llm.mixing import mixed_documents
from tabsmith.llm.simhash import near_duplicates
from tabsmith.llm.tokens import numbered_copies, read_tokens, write_tokens
from tabsmith.sources.tables import read_table


def _packed(docs: DataFrame, *used: str) -> DataFrame:
    """The columns that a stage uses, and all others as one, so that no column of an operator replaces them."""
    others = [F.col(f"`{c}`") for c in docs.columns if c not in used]
    return docs.select(*used, F.struct(*(others or [F.lit(True)])).alias("_others"))


def _unpacked(found: DataFrame, docs: DataFrame, *used: str) -> DataFrame:
    return found.select(*[F.col(c) if c in used else F.col("_others")[c].alias(c) for c in docs.columns])


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without a letter to tell a language by, and fill in missing languages.

    With no language to learn from, those that have a letter stay without one.
    """
    profiles = learn_profiles(docs, key=F.col("doc_id"))
    if not profiles.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = identify_language(_packed(docs, "text", "lang"), profiles)
    known = found.where(F.col("lang_pred") != UNDETERMINED).withColumn("lang", F.coalesce("lang", "lang_pred"))
    return _unpacked(known, docs, "text", "lang")


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group; rows without an id can't be chosen and stay.

    Different texts may share an id, so documents are told apart by id and text.
    """
    named = _packed(docs.where("doc_id is not null"), "doc_id", "text").withColumn("_key", F.xxhash64("doc_id", "text"))
    groups = near_duplicates(named, id_column="_key", shingle_words=SHINGLE_WORDS, max_bits=MAX_BITS)
    first = groups.join(named.select("_key", "doc_id").dropDuplicates(["_key"]), "_key").groupBy("component_id").agg(F.min(F.struct("doc_id", "_key")).alias("first")).select("first._key")
    kept = named.join(first, "_key", "left_semi").dropDuplicates(["_key"])
    return _unpacked(kept, docs, "doc_id", "text").union(docs.where("doc_id is null"))


def drop_benchmark_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that quote a benchmark item for ten words or more."""
    found = find_contamination(_packed(docs, "text"), read_table(spark, folder, "benchmark"), window_words=10)
    return _unpacked(found.where("n_hit = 0"), docs, "text")


def mix_by_source(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or drop whole documents until each source has its share, in the order of the mix."""
    return mixed_documents(docs)


def write_token_files(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Write token files and return what is read back of each document; a repeated one counts its copies."""
    store = write_tokens(docs, tokenizer_file(), end_id=END_OF_DOCUMENT)
    return read_tokens(store, numbered_copies(docs), copy_column="copy", digest=True)


STAGES = [
    ("language", keep_known_languages),
    ("near duplicates", keep_one_of_near_duplicates),
    ("benchmark texts", drop_benchmark_texts),
    ("source mix", mix_by_source),
    ("token files", write_token_files),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
