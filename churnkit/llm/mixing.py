"""Mixing sources to target weights along a low-discrepancy schedule.

Each source's documents are shuffled into one line of words and cut into blocks
of equal length.  The mix is a sequence of slots; slot ``i`` takes the
van der Corput point of ``i`` (its bits reversed), which falls into the part of
the unit interval that belongs to one source, in proportion to its slots.  So
every stretch of the mix has each source near its share.  A source that is due
more words than it has is read again from its first block.
"""

from __future__ import annotations

from math import ceil, log2

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from churnkit.llm.storage import read_table, stored

WEIGHTS = (3, 1, 2)
#: Words of the mix as a share of all words, and the most a source may be repeated.
SHARE, REPEATS = 1.5, 2.0
BLOCK = 4096
#: Documents of a source that are put in line by one task.
LINE = 20_000


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = SHARE, repeats: float = REPEATS) -> DataFrame:
    """``sizes (source, source_size)`` with each source's ``target`` in words.

    Sources, by code point with NULL last, take ``weights`` in turn.  They share
    ``share`` times all words by weight; a target stops at ``repeats`` times its
    source's size, and the others share the excess by weight.  One row per
    source passes through a single task.
    """
    sized = sizes.withColumn("place", F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1).withColumn(
        "weight", F.element_at(F.array(*(F.lit(float(w)) for w in weights)), (F.col("place") % len(weights) + 1).cast("int")))
    everything = Window.partitionBy(F.lit(0))
    limit = repeats * F.col("source_size")
    order = Window.orderBy(limit / F.col("weight"), "place")
    # Sources that reach their limit first come first; the water level is the highest that any prefix of them leaves.
    full = F.coalesce(F.sum(limit).over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    rest = F.sum("weight").over(order.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    return (sized.withColumn("level", (share * F.sum("source_size").over(everything) - full) / rest)
            .withColumn("target", F.least(limit, F.col("weight") * F.max("level").over(everything)))
            .select("source", "place", "source_size", "target"))


def mix_schedule(targets: DataFrame, block: int = BLOCK) -> DataFrame:
    """``slot, place, block, words``: which block of which source each slot of the mix takes, and how many of its words."""
    due = F.round("target").cast("long")
    passes = F.when(F.col("source_size") > 0, F.floor(due / F.col("source_size"))).otherwise(0)
    counted = (targets.withColumn("blocks", F.ceil(F.col("source_size") / block)).withColumn("passes", passes)
               .withColumn("rest", due - F.col("passes") * F.col("source_size"))
               .withColumn("slots", F.col("passes") * F.col("blocks") + F.ceil(F.col("rest") / block))
               .withColumn("first", F.sum("slots").over(Window.orderBy("place")) - F.col("slots")))
    total = counted.agg(F.coalesce(F.sum("slots"), F.lit(0))).first()[0]
    bits = max(1, ceil(log2(max(total, 2))))
    step = 1 << 16
    many = F.explode(F.sequence(F.lit(0).cast("long"), F.floor((F.col("slots") - 1) / step)))
    slots = (counted.where("slots > 0").withColumn("part", many).repartition("place", "part")
             .withColumn("rank", F.explode(F.sequence(F.col("part") * step, F.least(F.col("part") * step + step, F.col("slots")) - 1))))
    # A source's points, in order of value, are neighbours; reversing the bits of a point gives its slot.
    slot = F.conv(F.reverse(F.lpad(F.bin(F.col("first") + F.col("rank")), bits, "0")), 2, 10).cast("long")
    number = F.col("rank") % F.col("blocks")
    last = (F.floor(F.col("rank") / F.col("blocks")) == F.col("passes"))
    words = F.when(last, F.least(F.lit(block), F.col("rest") - number * block)).otherwise(block)
    return slots.select(slot.alias("slot"), "place", number.alias("block"), words.alias("words"))


def _in_line(sized: DataFrame) -> DataFrame:
    """``begin``: where each document starts in its source's shuffled line, without a window over a whole source."""
    bits = ceil(log2(max(2, sized.count() / LINE)))
    keyed = sized.withColumn("part", F.shiftrightunsigned("key", 64 - bits))
    parts = keyed.groupBy("place", "part").agg(F.sum("size").alias("n"))
    parts = parts.select("place", "part", (F.sum("n").over(Window.partitionBy("place").orderBy("part")) - F.col("n")).alias("before"))
    inside = F.sum("size").over(Window.partitionBy("place", "part").orderBy("key", "id", "size", "row").rowsBetween(Window.unboundedPreceding, 0))
    return keyed.withColumn("inside", inside - F.col("size")).join(parts, ["place", "part"]).withColumn("begin", F.col("before") + F.col("inside"))


def mix_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                  weights: tuple[float, ...] = WEIGHTS, share: float = SHARE, repeats: float = REPEATS, block: int = BLOCK) -> DataFrame:
    """Per document ``size``, its source's ``source_size`` and ``target``, ``taken``, ``copies`` and ``slot``.

    ``taken`` is the number of its words in the mix, repeats counted; over a
    source it adds up to the target.  A block's edge may cut a document, so
    ``copies`` counts how often the mix takes its first word: whole documents
    repeated so often give the mix without cuts.  ``slot`` is the first slot
    that takes it.  Texts without words, NULL ones too, are never taken.  Each
    row counts as a document, also if its id is NULL or repeats.  The order
    depends on ids, and on texts where they are NULL, so reruns agree.
    """
    return _mixed_rows(docs, F.monotonically_increasing_id(), id_col, text_col, source_col, weights, share, repeats, block).select(
        id_col, "size", "source_size", "target", "taken", F.size("slots").cast("long").alias("copies"), "slot")


def _mixed_rows(docs: DataFrame, row: Column, id_col: str, text_col: str, source_col: str, weights: tuple[float, ...] = WEIGHTS,
                share: float = SHARE, repeats: float = REPEATS, block: int = BLOCK) -> DataFrame:
    """``mix_documents`` with ``row``, which tells the rows of ``docs`` apart, and for each copy of a row its place: ``slots`` and ``key``."""
    key = F.when(F.col(id_col).isNull(), F.xxhash64(F.lit("mix"), text_col)).otherwise(F.xxhash64(F.lit("mix"), id_col))
    sized = stored(docs.select(row.alias("row"), key.alias("key"), F.col(id_col).alias("id"), F.col(source_col).cast("string").alias("source"), F.coalesce(
        F.regexp_count(F.col(text_col), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long").alias("size")), "sizes")
    targets = stored(source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights, share, repeats), "targets")
    placed = sized.join(targets.withColumnRenamed("source", "own"), F.col("source").eqNullSafe(F.col("own"))).drop("own")

    first, end = F.floor(F.col("begin") / block), F.col("begin") + F.col("size")
    pieces = (_in_line(placed.select("row", "key", "id", "place", "size")).where("size > 0")
              .select("row", "place", "begin", end.alias("end"), F.explode(F.sequence(first, F.floor((end - 1) / block))).alias("block")))
    start = F.greatest(F.col("begin") - F.col("block") * block, F.lit(0))
    stop = F.least(F.col("end") - F.col("block") * block, F.lit(block))
    heads = (F.col("begin") >= F.col("block") * block) & (F.col("words") > start)
    taken = (pieces.join(mix_schedule(targets, block), ["place", "block"])
             .select("row", "slot", F.greatest(F.least(stop, "words") - start, F.lit(0)).alias("n"), heads.alias("head"))
             .groupBy("row").agg(F.sum("n").alias("taken"), F.sort_array(F.collect_list(F.when(F.col("head"), F.col("slot")))).alias("slots"), F.min(F.when(F.col("n") > 0, F.col("slot"))).alias("slot")))
    return placed.join(taken, "row", "left").select("row", "key", F.col("id").alias(id_col), "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken"),
                                                   F.coalesce("slots", F.array().cast("array<long>")).alias("slots"), "slot")


def mix(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """The mix as whole documents: each row of ``docs`` as often as the mix takes it, with all its columns.

    Rows are in the order of the schedule, so a written table holds the mix in
    that order, from its first file to its last.
    """
    rows = stored(docs.select(F.struct("*").alias("doc"), F.monotonically_increasing_id().alias("row")), "numbered")
    fields = rows.select("row", F.col(f"doc.{id_col}").alias("id"), F.col(f"doc.{text_col}").alias("text"), F.col(f"doc.{source_col}").alias("source"))
    copies = _mixed_rows(fields, F.col("row"), "id", "text", "source").select("row", "key", F.explode("slots").alias("slot"))
    return rows.join(copies.hint("shuffle_hash"), "row").repartitionByRange("slot", "key").sortWithinPartitions("slot", "key").select("doc.*")


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words the mix takes of every document, with its source's size and target."""
    return mix_documents(read_table(spark, tables_dir, "documents"))
