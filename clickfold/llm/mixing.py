"""Mix sources to target weights by an evenly spread schedule of equal blocks.

The documents of a source are shuffled, laid end to end and cut into blocks
of equal numbers of words. The mix is a sequence of slots. Slot i of n stands
at the point i * a mod n, with a near n divided by the golden ratio: these
points visit every number below n once and are spread evenly over any
stretch of the sequence. A point falls into the share of one source, so
each source gets exactly its number of slots, and the k-th slot of a source
takes its k-th block, starting over when the blocks are used up.

Everything here is DataFrame operations. Running sums are taken over a few
thousand groups first and inside each group afterwards, so no task orders a
whole source.
"""

from __future__ import annotations

import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickfold.sources.storage import save_scratch

WORD = r"[^\x20\x09-\x0D]+"
BLOCK_WORDS = 256
#: Groups into which a source's documents or slots are cut for running sums.
GROUPS = 4096
#: Tables of sources up to this many rows are sent to every worker.
BROADCAST_SOURCES = 100_000


class Mix(NamedTuple):
    """``documents``: one row each with its place among its source's words. ``sources``: sizes and targets.

    ``schedule``: ``slot, source_no, epoch, block``, the order in which a trainer reads blocks.
    """

    documents: DataFrame
    sources: DataFrame
    schedule: DataFrame


def number_of_words(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint")


def row_key() -> Column:
    """Tells documents apart that share a ``doc_id``."""
    return F.xxhash64("doc_id", "source", "text")


def source_targets(sources: DataFrame, share: float, repeats: float) -> DataFrame:
    """Add ``target``: the source's part by ``weight`` of ``share`` times all words, at most ``repeats`` times its size.

    What a full source cannot take is shared by weight among the others.
    Ordered by how soon they fill, a source is full if it cannot take its
    part of what all sources before it have left.
    """
    everything, later = Window.partitionBy(), Window.orderBy("fills", "source_no")
    most = F.col("source_size") * repeats
    left = F.sum("source_size").over(everything) * share - (F.sum("most").over(later) - F.col("most"))
    weights = F.sum("weight").over(everything) - (F.sum("weight").over(later) - F.col("weight"))
    level = sources.withColumn("most", most).withColumn("fills", most / F.col("weight")).withColumn("level", left / weights)
    open_level = F.min(F.when(F.col("fills") > F.col("level"), F.struct("fills", "source_no", "level"))).over(everything)["level"]
    return level.withColumn("target", F.least("most", F.col("weight") * F.coalesce(open_level, F.lit(float("inf"))))).drop("most", "fills", "level")


def _running(rows: DataFrame, keys: list[str], group: str, order: list[str], amount: Column, name: str) -> DataFrame:
    """Add ``name``: the sum of ``amount`` over the rows before this one with the same ``keys``, by ``group`` and then ``order``."""
    rows = rows.withColumn("_amount", amount)
    sums = rows.groupBy(*keys, group).agg(F.sum("_amount").alias("_sum"))
    before_group = F.sum("_sum").over(Window.partitionBy(*keys).orderBy(group)) - F.col("_sum")
    before_row = F.sum("_amount").over(Window.partitionBy(*keys, group).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0))
    inside = rows.withColumn("_inside", before_row - F.col("_amount"))
    joined = inside.join(sums.select(*keys, group, before_group.alias("_before")), [*keys, group])
    return joined.withColumn(name, F.col("_before") + F.col("_inside")).drop("_amount", "_inside", "_before")


def _stride(slots: int) -> int:
    """The number nearest below ``slots`` over the golden ratio that shares no factor with it."""
    stride = max(1, round(slots * (math.sqrt(5) - 1) / 2))
    while math.gcd(stride, slots) != 1:
        stride -= 1
    return stride


def _schedule(sources: DataFrame, slots: int, count: int) -> DataFrame:
    spark = sources.sparkSession
    through = F.sum("slots").over(Window.orderBy("source_no"))
    shares = sources.filter("slots > 0").select("source_no", "blocks", (through - F.col("slots")).alias("low"), through.alias("high"))
    # Shares are looked up by interval: both sides carry the number of an equal stretch of all points.
    stretch = -(-slots // max(GROUPS, count))
    shares = shares.withColumn("stretch", F.explode(F.sequence(F.expr(f"low div {stretch}"), F.expr(f"(high - 1) div {stretch}"))))
    # Decimals, as the product can exceed 64 bits.
    point = ((F.col("id").cast("decimal(19,0)") * F.lit(_stride(slots)).cast("decimal(19,0)")) % F.lit(slots).cast("decimal(19,0)")).cast("bigint")
    points = spark.range(slots).select(F.col("id").alias("slot"), point.alias("point")).withColumn("stretch", F.expr(f"point div {stretch}"))
    shares = F.broadcast(shares) if count <= BROADCAST_SOURCES else shares
    taken = points.join(shares, "stretch").filter("point >= low and point < high").select("slot", "source_no", "blocks")
    taken = taken.withColumn("part", F.expr(f"slot div {-(-slots // GROUPS)}"))
    ranked = _running(taken, ["source_no"], "part", ["slot"], F.lit(1).cast("bigint"), "rank")
    return ranked.select("slot", "source_no", F.expr("rank div blocks").alias("epoch"), F.expr("rank % blocks").alias("block"))


def mix_sources(documents: DataFrame, weights: tuple[float, ...], share: float = 1.5, repeats: int = 2, block_words: int = BLOCK_WORDS) -> Mix:
    """Plan a mix of ``share`` times the words of ``documents``.

    Sources in order of their names, null last, have the ``weights`` in turn.
    None is repeated more than ``repeats`` times. Null and empty texts have
    size 0 and are in no block. Rows that share a ``doc_id`` are mixed as
    separate documents. Other columns are ignored.
    """
    sized = documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("source").cast("string").alias("source"), row_key().alias("row_key"), number_of_words(F.col("text")).alias("size"))
    sized, _ = save_scratch(sized, "sizes")
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size")).withColumn("source_no", F.row_number().over(by_name))
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.pmod(F.col("source_no") - 1, F.lit(len(weights))) + 1).cast("int")).cast("double")
    targets = source_targets(sources.withColumn("weight", weight), share, repeats)
    blocks = F.ceil(F.col("source_size") / block_words)
    slots = F.when(blocks > 0, F.round(F.col("target") / F.col("source_size") * blocks)).otherwise(0).cast("bigint")
    sources, _ = save_scratch(targets.withColumn("blocks", blocks).withColumn("slots", slots), "sources")
    count, total = sources.agg(F.count(F.lit(1)), F.coalesce(F.sum("slots"), F.lit(0))).first()

    few = F.broadcast(sources) if count <= BROADCAST_SOURCES else sources
    named = sized.join(few.withColumnRenamed("source", "name"), F.col("source").eqNullSafe(F.col("name"))).drop("name")
    shuffled = named.withColumn("draw", F.xxhash64("doc_id", "size")).withColumn("part", F.pmod("draw", F.lit(GROUPS)))
    placed = _running(shuffled, ["source_no"], "part", ["draw", "doc_id", "size"], F.col("size"), "begin").drop("draw", "part")
    return Mix(placed, sources, _schedule(sources, total, count) if total else _schedule(sources, 1, 1).limit(0))


def words_taken(mix: Mix) -> DataFrame:
    """``doc_id, size, source_size, target, taken`` per document: the words that the mix takes from it, repeats counted."""
    uses = mix.schedule.groupBy("source_no", "block").agg(F.count(F.lit(1)).alias("uses"))
    # Block k of b covers the source's words from k * size div b. Decimals, as the products can exceed 64 bits.
    wide = lambda column: f"cast({column} as decimal(19,0))"
    first = F.expr(f"({wide('begin + 1')} * {wide('blocks')} - 1) div source_size")
    last = F.expr(f"({wide('begin + size')} * {wide('blocks')} - 1) div source_size")
    cut = mix.documents.filter("size > 0").withColumn("block", F.explode(F.sequence(first, last)))
    low = F.expr(f"({wide('block')} * {wide('source_size')}) div blocks")
    high = F.expr(f"({wide('block + 1')} * {wide('source_size')}) div blocks")
    overlap = F.greatest(F.least(high, F.col("begin") + F.col("size")) - F.greatest(low, F.col("begin")), F.lit(0))
    used = cut.withColumn("overlap", overlap).join(uses, ["source_no", "block"], "left")
    columns = ["doc_id", "size", "source_size", "target"]
    taken = used.groupBy("source_no", "begin", *columns).agg(F.sum(F.col("overlap") * F.coalesce("uses", F.lit(0))).alias("taken"))
    nothing = mix.documents.filter("size = 0").select(*columns, F.lit(0).cast("bigint").alias("taken"))
    return taken.select(*columns, "taken").unionByName(nothing)


def mixed_documents(documents: DataFrame, mix: Mix) -> DataFrame:
    """``documents`` as the mix uses them: left out, once or repeated, with all their columns.

    Whole documents are taken as often as the block that holds their middle
    word. Rows equal in id, source and text are used equally often, and
    documents without words once.
    """
    uses = mix.schedule.groupBy("source_no", "block").agg(F.count(F.lit(1)).alias("uses"))
    middle = F.expr("((cast(begin + size div 2 + 1 as decimal(19,0)) * cast(blocks as decimal(19,0))) - 1) div source_size")
    placed = mix.documents.filter("size > 0").withColumn("block", middle).join(uses, ["source_no", "block"])
    wordless = mix.documents.filter("size = 0").select("doc_id", "row_key", F.lit(1).cast("bigint").alias("uses"))
    copies = placed.select("doc_id", "row_key", "uses").unionByName(wordless).groupBy(F.col("doc_id").alias("_id"), F.col("row_key").alias("_key")).agg(F.max("uses").alias("_uses"))
    # The row travels as one value, so that no name of its columns can clash.
    rows = documents.select(F.struct("*").alias("row"), F.col("doc_id").alias("doc_id"), row_key().alias("row_key"))
    used = rows.join(copies, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("row_key") == F.col("_key")))
    return used.select("row", F.explode(F.sequence(F.lit(1), F.col("_uses")))).select("row.*")
