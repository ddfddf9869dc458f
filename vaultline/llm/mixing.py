"""Mixing the sources of a corpus to target weights by weighted fair queueing.

Every source is a queue of its documents in shuffled order.  A document's virtual finish time is
the number of words its source has served up to its end, divided by the source's target.  A global
sort by finish time interleaves the queues so that every stretch of the mix has the target
proportions.  As the targets add up to the budget, the budget runs out at virtual time 1, and what
finishes later is cut off.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from .tables import WORD, kept


def word_count(text: Column) -> Column:
    """Number of words of a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = (5, 2, 1), most: int = 3) -> DataFrame:
    """Add ``target`` to one row per source with ``source`` and ``source_size``.

    Sources in code-point order, null last, take the ``weights`` in turn and share the sum of all
    sizes.  A target stops at ``most`` times its source's size; the excess is shared again by weight
    among the others, until no target is above its limit.
    """
    order = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (order % len(weights) + 1).cast("int"))
    limited = sizes.withColumn("weight", weight.cast("double")).withColumn("limit", F.col("source_size") * float(most))
    # Filled in the order of limit per weight, a source stops at its limit if the level of what is
    # left, spread over it and all later sources, lies above that limit.
    rising = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    total = F.sum("source_size").over(everything).cast("double")
    stopped = F.coalesce(F.sum("limit").over(rising.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    still = F.sum("weight").over(rising.rowsBetween(0, Window.unboundedFollowing))
    full = limited.withColumn("total", total).withColumn(
        "full", F.col("limit") / F.col("weight") < (total - stopped) / still)
    level = (F.col("total") - F.coalesce(F.sum(F.when(F.col("full"), F.col("limit"))).over(everything), F.lit(0.0))) / (
        F.sum(F.when(~F.col("full"), F.col("weight"))).over(everything))
    return full.select("source", "source_size",
                       F.when(F.col("full"), F.col("limit")).otherwise(level * F.col("weight")).alias("target"))


def queued(documents: DataFrame, size: str | None = None, weights: tuple[int, ...] = (5, 2, 1), most: int = 3,
           seed: int = 1) -> DataFrame:
    """Add to every document ``size``, ``source_size``, ``target`` and ``copies``.

    ``copies`` lists the document's turns in the mix as (``finish``, ``taken``): virtual finish time
    and words served by virtual time 1.  A source whose target exceeds its size goes round again, at
    most ``most`` times.  Only the document being served when the budget runs out is taken in part.
    ``size`` names a column of word counts; without it the words of ``text`` are counted.  Documents
    without words, or of a source without any, have no turns.  Null sources form one source.
    Columns of the added names are replaced.
    """
    words = F.col(size).cast("long") if size else word_count(F.col("text"))
    keys = [c for c in ("doc_id", "source") if c in documents.columns]
    buckets = max(64, documents.count() // 100_000)
    rows = documents.select(
        F.struct("*").alias("row"), words.alias("size"), F.coalesce("source", F.lit("")).alias("name"),
        F.col("source").isNull().alias("unnamed"), F.xxhash64(F.lit(seed), *keys).alias("turn"),
    ).withColumn("bucket", F.pmod("turn", F.lit(buckets)))
    queue = ["name", "unnamed", "bucket"]
    sums = kept(rows.groupBy(*queue).agg(F.sum("size").alias("words")), "queues")
    sources = sums.groupBy("name", "unnamed").agg(F.sum("words").alias("source_size")).withColumn(
        "source", F.when(~F.col("unnamed"), F.col("name")))
    targets = kept(source_targets(sources, weights, most), "targets").select(
        F.coalesce("source", F.lit("")).alias("name"), F.col("source").isNull().alias("unnamed"), "source_size", "target")
    earlier = Window.partitionBy("name", "unnamed").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = sums.select(*queue, F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("start")).join(
        targets, ["name", "unnamed"])
    inside = Window.partitionBy(*queue).orderBy("turn", F.xxhash64("row")).rowsBetween(Window.unboundedPreceding, 0)
    begin = F.col("start") + F.col("upto") - F.col("size")
    turns = F.transform(F.array(*map(F.lit, range(most))), lambda lap: F.struct(
        ((lap * F.col("source_size") + begin + F.col("size")) / F.nullif("target", F.lit(0.0))).alias("finish"),
        F.least("size", F.greatest(
            F.lit(0), F.round("target").cast("long") - lap * F.col("source_size") - begin)).cast("long").alias("taken")))
    return (
        rows.withColumn("upto", F.sum("size").over(inside)).join(starts, queue)
        .select(*[F.col(f"row.`{c}`") for c in documents.columns
                  if c.lower() not in ("size", "source_size", "target", "copies")],
                "size", "source_size", "target", F.filter(turns, lambda c: c["taken"] > 0).alias("copies"))
    )


def mixed(documents: DataFrame, **options) -> DataFrame:
    """The mix itself: documents in global order of their finish times, repeated where their source is.

    Documents stay whole: the one on which a source's budget ends is in if half of it was served.
    """
    copies = queued(documents, **options)
    turn = copies.select(*[f"`{c}`" for c in documents.columns if c != "copies"], F.col("size").alias("__size"),
                         F.explode("copies").alias("__turn"))
    return (
        turn.where(F.col("__turn.taken") * 2 >= F.col("__size"))
        .orderBy("__turn.finish", F.xxhash64("doc_id")).drop("__size", "__turn")
    )
