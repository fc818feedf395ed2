"""Ranks of all rows by a distributed radix sort.

Keys are sorted digit by digit, the least significant first.  One pass counts the rows of
each digit in each block of rows; running sums of the counts tell where each digit of each
block begins, and a row goes there, behind the rows before it with the same digit.  A pass
keeps the order of equal digits, so after the last one all keys are in order.  No task sees
more than a block, however many rows share a key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlens.sources.sinks import materialize

DIGIT_BITS = 16
BLOCK = 1_000_000


def _digits(rows: DataFrame, keys: list[str]) -> list[Column]:
    """Digits of all keys, the least significant first, without those that all rows share."""
    ends = rows.agg(*[F.min(key).alias(f"low{i}") for i, key in enumerate(keys)], *[F.max(key).alias(f"high{i}") for i, key in enumerate(keys)]).first()
    digits = []
    for i, key in reversed(list(enumerate(keys))):
        low, high = ends[f"low{i}"] or 0, ends[f"high{i}"] or 0
        # Differences that need all 64 bits do not fit a long; turning the sign bit orders those.
        wide = high - low >= 1 << 63
        place = F.col(key).bitwiseXOR(F.lit(-(1 << 63))) if wide else F.col(key) - F.lit(low)
        bits = 64 if wide else (high - low).bit_length()
        passes = -(-bits // DIGIT_BITS)
        width = -(-bits // passes) if passes else 0
        digits += [F.shiftrightunsigned(place, width * n).bitwiseAND(F.lit((1 << width) - 1)) for n in range(passes)]
    return digits


def radix_positions(spark: SparkSession, rows: DataFrame, keys: list[str]) -> DataFrame:
    """``rows`` with their ``position``, from 0 on, in ascending order of the long columns ``keys``.

    Keys must not be null.  Rows with equal keys have different positions.
    """
    rows = materialize(spark, rows.withColumn("position", F.monotonically_increasing_id()), "unsorted")
    for digit in _digits(rows, keys) or [F.lit(0)]:
        placed = rows.withColumns({"_digit": digit, "_block": F.floor(F.col("position") / BLOCK)})
        counts = placed.groupBy("_digit", "_block").agg(F.count(F.lit(1)).alias("n"))
        before = Window.rowsBetween(Window.unboundedPreceding, -1)
        digits = counts.groupBy("_digit").agg(F.sum("n").alias("n"))  # at most 2 ** DIGIT_BITS rows
        digits = digits.select("_digit", F.coalesce(F.sum("n").over(before.orderBy("_digit")), F.lit(0)).alias("start"))
        earlier = F.coalesce(F.sum("n").over(before.partitionBy("_digit").orderBy("_block")), F.lit(0))
        starts = counts.select("_digit", "_block", earlier.alias("earlier")).join(digits, "_digit")
        own = F.row_number().over(Window.partitionBy("_digit", "_block").orderBy("position")) - 1
        moved = placed.withColumn("_own", own).join(starts, ["_digit", "_block"])
        rows = moved.withColumn("position", F.col("start") + F.col("earlier") + F.col("_own")).select(rows.columns)
        rows = materialize(spark, rows, "sorted_by_digit")
    return rows
