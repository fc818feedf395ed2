"""Approximate nearest neighbours with a forest of random-projection trees.

Each tree halves the vectors again and again along random directions.  A query walks all
trees at once through one priority queue, which always opens the branch whose splits the
query missed by least, whatever tree it is in.  The vectors of the leaves it reaches are
ranked by their exact cosine.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlens.llm.vectors import directions, is_comparable
from orderlens.sources.sinks import materialize

TREES = 8
LEAF = 64
# Vectors in one forest.  More vectors make more forests, and a query is sent to each.
SHARD = 12_000
# Share of a forest's vectors that a query looks at; with 64 independent components,
# neighbours are hardly closer than others, and a high recall needs this many.
LOOKED_AT = 0.8


class Forest:
    def __init__(self, points: np.ndarray):
        self.points = points
        self._random = np.random.default_rng(29)
        self._trees = [self._grow(np.arange(len(points))) for _ in range(TREES)]

    def _grow(self, members: np.ndarray) -> tuple:
        """A leaf is (None, members); a split (direction, place, lower side, upper side)."""
        if len(members) <= LEAF:
            return None, members
        line = self._random.standard_normal(self.points.shape[1])
        places = self.points[members] @ line
        half = len(members) // 2
        order = np.argpartition(places, half)
        return line, places[order[half]], self._grow(members[order[:half]]), self._grow(members[order[half:]])

    def candidates(self, query: np.ndarray) -> np.ndarray:
        """Whether each vector is in one of the leaves reached."""
        wanted, seen = LOOKED_AT * len(self.points), np.zeros(len(self.points), bool)
        queue = [(0.0, number, tree) for number, tree in enumerate(self._trees)]
        number, n_seen = len(queue), 0
        while queue and n_seen < wanted:
            missed, _, node = heapq.heappop(queue)
            while node[0] is not None:
                line, place, lower, upper = node
                gap = float(query @ line - place)
                near, far = (upper, lower) if gap >= 0 else (lower, upper)
                heapq.heappush(queue, (max(missed, abs(gap)), number, far))
                node, number = near, number + 1
            n_seen += len(node[1]) - int(seen[node[1]].sum())
            seen[node[1]] = True
        return seen


def nearest_vectors(spark: SparkSession, vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """``query_id, rank, vec_id, score``: for each query its ``k`` nearest vectors by cosine.

    Both tables have ``vec_id`` and ``embedding``; a query never finds rows with its own
    ``vec_id``.  Ties go to the smaller id.  Vectors that cannot be compared, and rows
    without id, take no part; a query with fewer candidates gets all of them.

    Equal vectors are indexed once, with their ``k + 1`` smallest ids, which is all that an
    answer can hold of them.  Distinct vectors are spread over forests by hash; a task builds
    its forest and then streams the queries past it.
    """
    usable = is_comparable(F.col("embedding")) & F.col("vec_id").isNotNull()
    same = Window.partitionBy("embedding").orderBy("vec_id")
    indexed = materialize(
        spark,
        vectors.where(usable)
        .select(F.col("vec_id").cast("long").alias("vec_id"), "embedding")
        .distinct()
        .withColumn("place", F.row_number().over(same))
        .where(F.col("place") <= k + 1)
        .groupBy("embedding")
        .agg(F.array_sort(F.collect_list("vec_id")).alias("ids")),
        "indexed_vectors",
    )
    shards = max(1, -(-indexed.count() // SHARD))
    shard = F.pmod(F.xxhash64("embedding"), F.lit(shards)).cast("int")
    parts = indexed.select(shard.alias("shard"), F.lit(-1).cast("long").alias("query_id"), "ids", "embedding")
    asked = queries.where(usable).select(
        F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"),
        F.col("vec_id").cast("long").alias("query_id"),
        F.array().cast("array<long>").alias("ids"),
        "embedding",
    ).distinct()

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        parts, forest, ids, shard = [], None, None, None
        for batch in batches:
            for number, group in batch.groupby("shard", sort=True):
                if number != shard:
                    shard, parts, forest = number, [], None
                index = group["ids"].str.len() > 0
                if index.any():
                    parts.append(group[index])
                group = group[~index]
                if group.empty or not parts:
                    continue
                if forest is None:
                    whole = pd.concat(parts)
                    forest, ids = Forest(directions(whole["embedding"])), whole["ids"].to_list()
                held = []
                for query_id, query in zip(group["query_id"], directions(group["embedding"])):
                    reached = np.flatnonzero(forest.candidates(query))
                    scores = forest.points[reached] @ query
                    bound = np.partition(scores, -k - 1)[-k - 1] if len(scores) > k + 1 else -2.0
                    best = np.flatnonzero(scores >= bound - 1e-12)
                    found = sorted((-scores[i], vec_id) for i in best for vec_id in ids[reached[i]] if vec_id != query_id)
                    held += [(query_id, int(vec_id), float(-score)) for score, vec_id in found[:k]]
                yield pd.DataFrame(held, columns=["query_id", "vec_id", "score"])

    by_shard = parts.unionByName(asked).repartition(shards, "shard").sortWithinPartitions("shard", F.size("ids") == 0)
    found = by_shard.mapInPandas(search, "query_id long, vec_id long, score double")
    ranked = found.withColumn("rank", F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")))
    return ranked.where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
