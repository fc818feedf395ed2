"""Hard negatives for contrastive training, by exact integer scores.

Components are scaled to whole numbers, so scores are exact and do not depend on the order
of additions.  Anchors and candidates are cut into tiles, whose scores come from Strassen's
recursive multiplication.  Each tile names its best rows; best rows of tiles merge into those
of the table.  The positives of each anchor are found first, and then the negatives that score
within a window below each positive.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlens.llm.vectors import is_finite
from orderlens.sources.sinks import materialize

# Rows of a tile.  Every candidate is sent to each block of anchors, so large blocks save copies.
ANCHORS, CANDIDATES = 4096, 4096
# Anchors of a tile whose scores are in memory at once.
SCORED = 512
# Matrices with a side up to this are multiplied directly.
DIRECT = 32
# Stands for no score.
NONE = np.iinfo(np.int64).min


def multiply_directly(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``a @ b`` of int64 matrices, in floating point if all sums are whole numbers that it holds.

    NumPy has fast products of floating-point matrices only.
    """
    largest = [max(float(m.max(initial=0)), -float(m.min(initial=0))) for m in (a, b)]
    if largest[0] * largest[1] * a.shape[1] < 2**53:
        return (a.astype(np.float64) @ b.astype(np.float64)).astype(np.int64)
    return a @ b


def multiply(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``a @ b`` of int64 matrices by Strassen's seven products.

    Odd sides get a zero row or column.  Sums wrap at 64 bits, which cancels out: the result
    is exact wherever it fits 64 bits itself.
    """
    if min(*a.shape, b.shape[1]) <= DIRECT:
        return multiply_directly(a, b)
    rows, columns = a.shape[0], b.shape[1]
    a = np.pad(a, [(0, side % 2) for side in a.shape])
    b = np.pad(b, [(0, side % 2) for side in b.shape])
    (m, k), n = (side // 2 for side in a.shape), b.shape[1] // 2
    a11, a12, a21, a22 = a[:m, :k], a[:m, k:], a[m:, :k], a[m:, k:]
    b11, b12, b21, b22 = b[:k, :n], b[:k, n:], b[k:, :n], b[k:, n:]
    p1 = multiply(a11 + a22, b11 + b22)
    p2 = multiply(a21 + a22, b11)
    p3 = multiply(a11, b12 - b22)
    p4 = multiply(a22, b21 - b11)
    p5 = multiply(a11 + a12, b22)
    p6 = multiply(a21 - a11, b11 + b12)
    p7 = multiply(a12 - a22, b21 + b22)
    return np.block([[p1 + p4 - p5 + p7, p3 + p5], [p2 + p4, p1 - p2 + p3 + p6]])[:rows, :columns]


def best_of_rows(scores: np.ndarray, allowed: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and column of the ``k`` highest allowed scores of each row; ties go to the first column.

    The best column of all rows is taken ``k`` times, which for few is much cheaper than to order rows.
    """
    held, every = np.where(allowed, scores, NONE), np.arange(len(scores))
    rows, columns = [every[:0]], [every[:0]]
    for _ in range(k):
        best = held.argmax(axis=1)
        has = held[every, best] > NONE
        if not has.any():
            break
        rows.append(every[has])
        columns.append(best[has])
        held[every, best] = NONE
    return np.concatenate(rows), np.concatenate(columns)


def _matrix(vectors: pd.Series, width: int) -> np.ndarray:
    """Vectors as rows, with zeros behind those that are shorter than ``width``."""
    rows = np.zeros((len(vectors), width), np.int64)
    for row, vector in zip(rows, vectors):
        row[: len(vector)] = vector
    return rows


def _score_tiles(
    rows: DataFrame, anchors: DataFrame, sizes: tuple[int, int], find: Callable[[pd.DataFrame, pd.DataFrame, np.ndarray], pd.DataFrame], schema: str
) -> DataFrame:
    """``find(anchors, rows, scores)`` of every tile of ``sizes`` blocks of anchors and rows, for some anchors at a time."""

    def blocks(table: DataFrame, own: int, other: int, names: list[str]) -> DataFrame:
        place = F.pmod(F.xxhash64("vec_id"), F.lit(own)).cast("int")
        return table.select("*", place.alias(names[0]), F.explode(F.sequence(F.lit(0), F.lit(other - 1))).alias(names[1]))

    def score(asked: pd.DataFrame, tile: pd.DataFrame) -> pd.DataFrame:
        if asked.empty or tile.empty:
            return pd.DataFrame(columns=[column.split()[0] for column in schema.split(", ")])
        tile = tile.sort_values("vec_id")  # ties go to the smaller id
        width = max(asked["vector"].str.len().max(), tile["vector"].str.len().max())
        candidates = _matrix(tile["vector"], width).T
        parts = (asked.iloc[at : at + SCORED] for at in range(0, len(asked), SCORED))
        return pd.concat([find(part, tile, multiply(_matrix(part["vector"], width), candidates)) for part in parts])

    keys = ["anchor_block", "row_block"]
    asked = blocks(anchors, *sizes, keys).groupBy(keys)
    return asked.cogroup(blocks(rows, *reversed(sizes), keys[::-1]).groupBy(keys)).applyInPandas(score, schema)


def hard_negatives(
    spark: SparkSession,
    vectors: DataFrame,
    is_anchor: str,
    scale: int = 256,
    positives: int = 5,
    negatives: int = 3,
    window: tuple[int, int] = (50, 95),
) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    ``vectors`` has ``vec_id, embedding, label``; anchors are the rows for which the SQL
    condition ``is_anchor`` on ``vec_id`` holds.  Scores are inner products of components times
    ``scale``, rounded down.  An anchor's positives are the ``positives`` best other rows with
    its label.  For each, the best ``negatives`` rows with another label are returned whose
    score is between ``window`` hundredths of the positive's.  Ties go to the smaller id.

    Rows without id, label or vector, or with a component that is null or not finite, take no
    part; of rows that repeat a ``vec_id`` one does.  Shorter vectors count as filled up with
    zeros.  Scores must fit 64 bits.
    """
    able = F.col("vec_id").isNotNull() & F.col("label").isNotNull() & is_finite(F.col("embedding"))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("long"))
    rows = (
        vectors.where(able)
        .groupBy(F.col("vec_id").cast("long").alias("vec_id"))
        .agg(F.min(F.struct(F.col("label").cast("long").alias("label"), whole.alias("vector"))).alias("row"))
        .select("vec_id", "row.label", "row.vector")
    )
    rows = materialize(spark, rows, "scaled_vectors")
    anchors = rows.where(is_anchor)
    sizes = 1 + anchors.count() // ANCHORS, 1 + rows.count() // CANDIDATES

    def find_positives(asked: pd.DataFrame, tile: pd.DataFrame, scores: np.ndarray) -> pd.DataFrame:
        ids, own = tile["vec_id"].to_numpy(), asked["vec_id"].to_numpy()
        alike = (asked["label"].to_numpy()[:, None] == tile["label"].to_numpy()) & (own[:, None] != ids)
        i, j = best_of_rows(scores, alike, positives)
        return pd.DataFrame({"anchor_id": own[i], "positive_id": ids[j], "positive_score": scores[i, j]})

    def best(table: DataFrame, keys: list[str], kind: str, k: int) -> DataFrame:
        order = Window.partitionBy(*keys).orderBy(F.desc(f"{kind}_score"), f"{kind}_id")
        return table.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)

    found = _score_tiles(rows, anchors, sizes, find_positives, "anchor_id long, positive_id long, positive_score long")
    chosen = best(found, ["anchor_id"], "positive", positives).groupBy("anchor_id").agg(
        F.collect_list("positive_id").alias("positive_ids"), F.collect_list("positive_score").alias("positive_scores")
    )
    paired = materialize(spark, anchors.join(chosen.withColumnRenamed("anchor_id", "vec_id"), "vec_id"), "anchors")
    low, high = window

    def find_negatives(asked: pd.DataFrame, tile: pd.DataFrame, scores: np.ndarray) -> pd.DataFrame:
        ids, own = tile["vec_id"].to_numpy(), asked["vec_id"].to_numpy()
        unlike = asked["label"].to_numpy()[:, None] != tile["label"].to_numpy()
        parts = []
        for place in range(asked["positive_ids"].str.len().max()):
            has = np.flatnonzero(asked["positive_ids"].str.len() > place)
            positive_ids, bar = (np.array([each[place] for each in asked[name].iloc[has]]) for name in ("positive_ids", "positive_scores"))
            least, most = -(-low * bar // 100), high * bar // 100
            own_scores = scores[has]
            inside = unlike[has] & (own_scores >= least[:, None]) & (own_scores <= most[:, None])
            i, j = best_of_rows(own_scores, inside, negatives)
            parts.append(
                pd.DataFrame(
                    {"anchor_id": own[has[i]], "positive_id": positive_ids[i], "positive_score": bar[i], "negative_id": ids[j], "negative_score": own_scores[i, j]}
                )
            )
        return pd.concat(parts)

    found = _score_tiles(
        rows, paired, sizes, find_negatives, "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long"
    )
    return best(found, ["anchor_id", "positive_id"], "negative", negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"
    )
