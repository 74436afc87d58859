"""Conversations from messages that quote each other."""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabsmith.functions.ordering import ordered_running
from tabsmith.llm.common import in_tasks, stored

_MARKS = re.compile(r"^(?:[ \t]*>)+")
_PARAGRAPH_END = re.compile(r"\n\s*\n")
_RUN = 4096
_PIECE = {"hash": pa.int64(), "level": pa.int32(), "passage": pa.int32(), "words": pa.int32(), "of_words": pa.int32()}


def split_levels(text: str | None) -> list[tuple[int, str]]:
    """Passages of consecutive lines at one quote level, with the level: 0 is the author's own text."""
    passages: list[tuple[int, list[str]]] = []
    for line in (text or "").splitlines():
        marks = _MARKS.match(line)
        level = marks.group().count(">") if marks else 0
        line = line[marks.end() :].removeprefix(" ") if marks else line
        if not passages or passages[-1][0] != level:
            passages.append((level, []))
        passages[-1][1].append(line)
    return [(level, "\n".join(lines)) for level, lines in passages]


def passage_hash(text: str) -> int | None:
    """Equal for passages that differ in case and white space alone; None if nothing else is there."""
    words = " ".join(text.casefold().split())
    return xxhash.xxh3_64_intdigest(words.encode("utf-8", "surrogatepass")) - (1 << 63) if words else None


def pieces(text: str) -> dict[int, int]:
    """Hashes of a passage, its paragraphs and its lines, with the number of words in each."""
    parts = {text, *_PARAGRAPH_END.split(text), *text.split("\n")}
    return {h: len(t.split()) for t in parts if (h := passage_hash(t)) is not None}


def _parsed(messages: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """``id``, ``own`` (text without quotes), ``offers`` (hashes that quote it) and ``quotes`` (pieces of all it quotes)."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own, offers, quotes, ends = [], [], [], [0]
            for text in batch.column(1).to_pylist():
                levels = split_levels(text)
                parts = [t.strip("\n") for level, t in levels if level == 0 and t.strip()]
                own.append("\n".join(parts))
                offers.append(sorted({h for t in (own[-1], *parts) for h in pieces(t)}))
                for passage, (level, t) in enumerate(levels):
                    if level:
                        quotes += [(h, level, passage, words, len(t.split())) for h, words in pieces(t).items()]
                ends.append(len(quotes))
            columns = zip(*quotes) if quotes else [()] * len(_PIECE)
            flat = pa.StructArray.from_arrays([pa.array(c, t) for c, t in zip(columns, _PIECE.values())], list(_PIECE))
            quoted = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), flat)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(own, pa.string()), pa.array(offers, pa.list_(pa.int64())), quoted], ["id", "own", "offers", "quotes"])

    piece = "struct<hash:long,level:int,passage:int,words:int,of_words:int>"
    return in_tasks(messages.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text")), work, f"id long, own string, offers array<long>, quotes array<{piece}>")


def _latest_before(quotes: DataFrame, offers: DataFrame) -> DataFrame:
    """For each quoted ``piece`` of ``id`` the latest message before it that offers its ``hash``, as ``parent``.

    Ids are cut into runs. Within a run a window looks back; the last offer of earlier runs comes
    from a small table. So neither a passage that thousands quote nor its copies form pairs.
    """
    run = (F.col("id") / _RUN).cast("long").alias("run")
    both = offers.select("hash", "id", run, F.col("id").alias("offer")).unionByName(quotes.select("hash", "id", run, "piece"), allowMissingColumns=True)
    ends = both.groupBy("hash", "run").agg(F.max("offer").alias("last"))
    earlier = Window.partitionBy("hash").orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    ends = ends.select("hash", "run", F.max("last").over(earlier).alias("carried"))
    inside = Window.partitionBy("hash", "run").orderBy("id").rangeBetween(Window.unboundedPreceding, -1)
    seen = both.withColumn("inside", F.max("offer").over(inside)).where("offer is null").join(ends, ["hash", "run"])
    return seen.select("id", "piece", F.coalesce("inside", "carried").alias("parent")).where("parent is not null")


def _answered(found: DataFrame) -> DataFrame:
    """``id`` and the ``parent`` it answers, of all messages in which pieces of its quotes were found."""
    sources = found.groupBy("id", "piece.level", "piece.passage", "parent").agg(
        F.sum("piece.words").alias("words"), F.max("piece.of_words").alias("of_words"), F.max(F.col("piece.words") == F.col("piece.of_words")).alias("whole")
    )
    best = F.max(F.struct(-F.col("level"), "whole", F.when(F.col("whole"), 0).otherwise(F.col("words")), "parent"))
    return sources.where("2 * words >= of_words").groupBy("id").agg(best.alias("best")).select("id", "best.parent")


def link_quotations(messages: DataFrame, id_column: str = "message_id", text_column: str = "text") -> DataFrame:
    """Link each message to the one it quotes and lay the messages out as conversations without quotes.

    Ids must grow with time. Lines that begin with ``>`` are quotes, more marks are older quotes. A
    message answers the latest earlier message whose own text, part between quotes, paragraph or line
    equals a passage of its outermost quote level, apart from case and white space. A trimmed passage
    is looked up by its paragraphs and lines: its source is the message in which most of them were
    found, if they make up half its words, so that a shared greeting links nothing. If no source of
    the outermost level is known, the next level counts. Returns for each row its id, ``parent_id`` (null if it quotes nothing known),
    ``conversation_id`` (the first message of the chain), ``depth`` (0 for the first), ``position``
    (from 1, in order of time) and ``text``, its own words.

    A null or empty text is a message without words. Null ids and repeated ids are left out, the
    latter but for the row with the smallest text. Other columns are ignored.
    """
    unique = messages.where(F.col(id_column).isNotNull()).groupBy(id_column).agg(F.min(text_column).alias(text_column))
    parsed = stored(_parsed(unique, id_column, text_column), "messages")
    quotes = parsed.select("id", F.explode("quotes").alias("piece")).select("id", "piece", "piece.hash")
    offers = parsed.select("id", F.explode("offers").alias("hash")).join(quotes.select("hash").distinct(), "hash", "left_semi")
    parents = _answered(_latest_before(quotes, offers))
    depth = F.when(F.col("parent").isNull(), 0).otherwise(1).cast("long")
    links = stored(parsed.select("id").join(parents, "id", "left").select("id", "parent", F.coalesce("parent", "id").alias("top"), depth.alias("depth"), F.col("parent").isNotNull().alias("open")), "parents")
    while links.where("open").take(1):  # each round doubles how far up a message has looked; those at the top rest
        above = links.where("depth > 0").select(F.col("id").alias("top"), F.col("top").alias("next"), F.col("depth").alias("more"))
        further = links.where("open").join(above, "top", "left").select("id", "parent", F.coalesce("next", "top").alias("top"), (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth"), F.col("next").isNotNull().alias("open"))
        links = stored(further.unionByName(links.where("not open")), "parents")
    placed = ordered_running(links, ["top"], "id")
    return placed.join(parsed.select("id", "own"), "id").select(
        F.col("id").alias(id_column), F.col("parent").alias("parent_id"), F.col("top").alias("conversation_id"), "depth", "position", F.col("own").alias("text")
    )
