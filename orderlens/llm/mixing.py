"""Mixing sources to target weights, by weighted fair queueing.

Every document of a source joins its source's queue in a shuffled order that a seed fixes.
Its virtual finish time is the number of words queued up to its end, divided by the
source's target.  Documents of all sources sorted by that time form the mix, in which each
source advances at the pace of its target; it ends at time 1, when the total budget is
used up.  Sources that owe more than they have go through their queue a second time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Weights by place of the source in the order of names, repeating.
WEIGHTS = [3, 1, 2]
# Words the mix should have, as a share of all words.
BUDGET = 1.5
# Times a source may be used.
MOST_PASSES = 2
# Parts of a source's queue that are summed on their own.  A part of a source with 100
# billion documents has some 25 million rows, which a task can sort with spilling.
QUEUE_PARTS = 4096


def count_words(text: Column) -> Column:
    """Words between ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]++")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame) -> DataFrame:
    """``target`` of every source, from ``source`` and ``source_size``.

    Shares follow the weights; no source gets more than ``MOST_PASSES`` times its size, and
    what it cannot use goes to the others by weight.  With sources in the order in which
    they reach that cap, the common level is the largest one at which its own source and
    all later ones still stay below their caps.
    """
    everything = Window.partitionBy()
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weighted = (
        sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, WEIGHTS)), (F.row_number().over(by_name) - 1) % len(WEIGHTS) + 1))
        .withColumn("cap", F.col("source_size") * float(MOST_PASSES))
        .withColumn("full_at", F.col("cap") / F.col("weight"))
    )
    earlier = Window.orderBy("full_at", F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    level = (F.sum("source_size").over(everything) * BUDGET - F.coalesce(F.sum("cap").over(earlier), F.lit(0.0))) / (
        F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(earlier), F.lit(0))
    )
    return (
        weighted.withColumn("level", level)
        .withColumn("level", F.max(F.when(F.col("level") <= F.col("full_at"), F.col("level"))).over(everything))
        .select("source", "source_size", F.least("cap", F.col("weight") * F.col("level")).alias("target"))
    )


def mix_sources(docs: DataFrame, size: str, seed: int = 0) -> DataFrame:
    """Add ``source_size``, ``target``, ``taken`` and ``finish_time`` to every document.

    ``docs`` has ``doc_id``, ``source`` and a column of sizes in words.  ``taken`` is what
    the mix uses of the document, repeats counted; the one document at which a source
    reaches its target is taken in part, so sources meet their targets to the word.  Null
    sources form a source of their own, last in the order.  Documents without words, and
    all documents of an empty corpus, take nothing.  Equal rows are interchangeable.

    A source may hold most of the corpus: its queue is summed in parts, and the parts' totals
    give each part its starting point.
    """
    place = F.xxhash64(F.lit(seed), F.coalesce(F.col("doc_id"), F.lit(-1)))
    queued = docs.withColumn("_place", place).withColumn("_part", F.pmod("_place", F.lit(QUEUE_PARTS)))
    parts = queued.groupBy("source", "_part").agg(F.sum(size).alias("_words"))
    targets = source_targets(parts.groupBy("source").agg(F.sum("_words").alias("source_size")))
    ahead = Window.partitionBy("source").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        parts.withColumn("_ahead", F.coalesce(F.sum("_words").over(ahead), F.lit(0)))
        .alias("p")
        .join(targets.alias("t"), F.col("p.source").eqNullSafe(F.col("t.source")))
        .select(F.col("p.source").alias("_source"), F.col("p._part").alias("_queue"), "_ahead", "source_size", "target")
    )
    within = Window.partitionBy("source", "_part").orderBy("_place", "doc_id", size).rowsBetween(Window.unboundedPreceding, 0)
    placed = (
        queued.withColumn("_through", F.sum(size).over(within))
        .join(starts, F.col("source").eqNullSafe(F.col("_source")) & (F.col("_part") == F.col("_queue")))
        .withColumn("_end", F.col("_ahead") + F.col("_through"))
    )
    owed = F.floor("target")
    start = F.col("_end") - F.col(size)
    passes = [F.greatest(F.least(owed - F.col("source_size") * n - start, F.col(size)), F.lit(0)) for n in range(MOST_PASSES)]
    return (
        placed.withColumn("taken", sum(passes[1:], passes[0]).cast("long"))
        .withColumn("finish_time", F.when(F.col("target") > 0, F.col("_end") / F.col("target")))
        .drop("_place", "_part", "_through", "_source", "_queue", "_ahead", "_end")
    )
