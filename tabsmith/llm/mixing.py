"""Mixing sources to target weights by a low-discrepancy schedule of equal-sized blocks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabsmith.functions.joins import broadcast_if_small
from tabsmith.functions.ordering import ordered_running
from tabsmith.llm.common import WORD, stored

GOLDEN = 0.6180339887498949
BLOCK_WORDS = 512
MOST_EPOCHS = 3
_RUN = 4096


def targets(sizes: Sequence[tuple[str | None, int]], weights: Sequence[float] = (5, 2, 1), most_epochs: float = MOST_EPOCHS) -> list[tuple[str | None, int, float]]:
    """``(source, size, target)`` of each source.

    Sources in code-point order, null last, take the weights in turn and share the total size. A
    target stops at ``most_epochs`` times its source's size, and the excess is shared again by weight.
    """
    order = sorted(sizes, key=lambda s: (s[0] is None, s[0] or ""))
    weight = {s: weights[i % len(weights)] for i, (s, _) in enumerate(order)}
    rest, open_, target = float(sum(n for _, n in order)), dict(order), {}
    while open_:
        share = rest / sum(weight[s] for s in open_)
        full = {s: n for s, n in open_.items() if share * weight[s] >= most_epochs * n}
        if not full:
            target |= {s: share * weight[s] for s in open_}
            break
        for s, n in full.items():
            target[s] = float(most_epochs * n)
            rest -= target[s]
            del open_[s]
    return [(s, n, target[s]) for s, n in order]


def _schedule(plan: DataFrame, slots: int) -> DataFrame:
    """``slot``, ``source_no`` and ``block``: which block of which source comes when.

    The points ``slot * golden ratio mod 1`` fall evenly over the sources' shares of the unit
    interval at every stretch of the schedule. Each source's slots are numbered in order. A source
    that got a slot or two more than it has blocks hands them to sources that got too few.
    """
    spark = plan.sparkSession
    points = spark.range(slots).select(F.col("id").alias("slot"), F.expr(f"(id + 0.5D) * {GOLDEN}D % 1").alias("at"), (F.col("id") / _RUN).cast("long").alias("run"))
    bounds = [r["upto"] for r in plan.orderBy("source_no").collect()]
    drawn = points.select("slot", "run", F.least(F.size(F.filter(F.array(*map(F.lit, bounds)), lambda b: b <= F.col("at"))), F.lit(len(bounds) - 1)).alias("source_no"))
    counts = drawn.groupBy("source_no", "run").count()
    before = Window.partitionBy("source_no").orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("source_no", "run", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("before"))
    inside = Window.partitionBy("source_no", "run").orderBy("slot")
    ranked = drawn.join(offsets, ["source_no", "run"]).select("slot", "source_no", (F.col("before") + F.row_number().over(inside) - 1).alias("block"))
    ranked = stored(ranked.join(F.broadcast(plan.select("source_no", "blocks")), "source_no"), "slots")

    got = ranked.groupBy("source_no").count()
    short = plan.join(got, "source_no", "left").select("source_no", F.explode(F.expr("CASE WHEN coalesce(count, 0L) < blocks THEN sequence(coalesce(count, 0L), blocks - 1) END")).alias("block"))
    everyone = Window.orderBy("source_no", "block")
    spare = ranked.where("block >= blocks").select("slot", F.row_number().over(Window.orderBy("slot")).alias("nth"))
    moved = spare.join(short.withColumn("nth", F.row_number().over(everyone)), "nth").select("slot", "source_no", "block")
    return ranked.where("block < blocks").select("slot", "source_no", "block").unionByName(moved)


def mix_sources(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", source_column: str = "source", weights: Sequence[float] = (5, 2, 1), most_epochs: int = MOST_EPOCHS, block_words: int = BLOCK_WORDS, seed: int = 11) -> tuple[DataFrame, DataFrame]:
    """Plan a mix in which each source has its target share of words at every stretch.

    The documents of a source are shuffled by a seeded hash, laid end to end and cut into blocks of
    ``block_words`` words; where the target exceeds the source, they are laid out again, up to
    ``most_epochs`` times. The n-th block goes to the source's n-th slot of the schedule. Returns

    - ``sizes``: every row of ``docs`` as ``row_key``, id, ``size`` (words), ``source_size`` and ``target``;
    - ``pieces``: ``slot``, ``row_key``, ``epoch``, ``first`` (0-based word) and ``words``, the parts in use.

    The last block of a source ends at its target, rounded down. A null or wordless text has size 0
    and no piece. Null is a source of its own. ``row_key`` is a hash of id, source and text; rows
    equal in all three are told apart by ``copy``. Results depend only on the rows and the seed.
    """
    key = F.xxhash64(F.lit(seed), id_column, source_column, text_column)
    rows = docs.select(F.col(id_column).alias("id"), F.col(source_column).cast("string").alias("source"), F.coalesce(F.regexp_count(text_column, F.lit(WORD)), F.lit(0)).cast("long").alias("size"), key.alias("row_key"))
    rows = stored(rows, "sizes")
    copies = Window.partitionBy("row_key").orderBy("id")
    rows = rows.withColumn("copy", F.row_number().over(copies) - 1)
    sizes = [(r["source"], r["n"]) for r in rows.groupBy("source").agg(F.sum("size").alias("n")).collect()]
    plan, upto, total = [], 0.0, 0.0
    wanted = targets(sizes, weights, most_epochs)
    total = sum(int(t) for *_, t in wanted) or 1
    for i, (source, n, target) in enumerate(wanted):
        upto += int(target) / total
        plan.append((i, source, n, target, int(target), -(-int(target) // block_words), upto))
    spark = docs.sparkSession
    plan = spark.createDataFrame(plan, "source_no int, source string, source_size long, target double, words long, blocks long, upto double")
    small = broadcast_if_small(plan.select("source_no", "source", "source_size", "target", F.col("words").alias("wanted")))
    sized = stored(rows.join(small, rows["source"].eqNullSafe(small["source"])).drop("source"), "sized")

    placed = ordered_running(sized.where("size > 0"), ["source_no"], "row_key", tiebreak=["copy"], sums=["size"], bounds=(-(2.0**63), 2.0**63))
    laid = placed.withColumn("epoch", F.explode(F.sequence(F.lit(0), F.lit(most_epochs - 1)))).withColumn("from", F.expr("epoch * source_size + cum_size - size")).withColumn("to", F.expr("least(from + size, wanted)")).where("from < to")
    cut = laid.withColumn("block", F.explode(F.expr(f"sequence(from div {block_words}, (to - 1) div {block_words})")))
    parts = cut.select(
        "source_no", "block", "row_key", "copy", "epoch",
        F.expr(f"greatest(from, block * {block_words}) - from").alias("first"),
        F.expr(f"least(to, (block + 1) * {block_words}) - greatest(from, block * {block_words})").alias("words"),
    )
    slots = sum(r["blocks"] for r in plan.select("blocks").collect())
    pieces = parts.join(_schedule(plan, slots), ["source_no", "block"]).select("slot", "row_key", "copy", "epoch", "first", "words")
    return sized.select("row_key", "copy", "id", "size", "source_size", "target"), pieces


def taken_words(docs: DataFrame, **options) -> DataFrame:
    """Every row's id, ``size``, ``source_size``, ``target``, ``taken``, the words of it in the mix, repeats
    counted, and ``first_slot``, where the schedule places it first (null: nowhere)."""
    sizes, pieces = mix_sources(docs, **options)
    taken = pieces.groupBy("row_key", "copy").agg(F.sum("words").alias("taken"), F.min("slot").alias("first_slot"))
    return sizes.join(taken, ["row_key", "copy"], "left").select("id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken"), "first_slot")


def mixed_documents(docs: DataFrame, text_column: str = "text", id_column: str = "doc_id", source_column: str = "source", seed: int = 11, **options) -> DataFrame:
    """The mix as rows of ``docs`` in the order of the schedule: a text comes once for each time that it is used.

    Texts stay whole. One of which the mix needs only a part the last time is taken if that part is half
    of it or more, which leaves its source nearest to the target. Rows that are not used are left out. All
    columns are kept, whatever their names.
    """
    _, pieces = mix_sources(docs, id_column=id_column, text_column=text_column, source_column=source_column, seed=seed, **options)
    uses = pieces.groupBy("row_key", "copy", "epoch").agg(F.sum("words").alias("used"), F.min("slot").alias("slot"))
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")
    keyed = docs.select(row, F.xxhash64(F.lit(seed), id_column, source_column, text_column).alias("row_key"))
    keyed = keyed.withColumn("copy", F.row_number().over(Window.partitionBy("row_key").orderBy(F.col("row")[id_column])) - 1)
    taken = keyed.join(uses, ["row_key", "copy"]).where(F.regexp_count(F.col("row")[text_column], F.lit(WORD)) <= 2 * F.col("used"))
    return taken.orderBy("slot", "row_key", "copy").select("row.*")
