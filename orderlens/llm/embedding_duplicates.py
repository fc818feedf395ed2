"""Near-duplicate embeddings by collision counting on one-dimensional projections.

Two vectors that point almost the same way lie close together on most lines through space.
All vectors of a block are sorted along many random lines; around each one's own place a
window collects those that collide with it there.  Pairs that collide on enough lines are
verified by their cosine.  The window and the count follow from the wanted recall.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm.components import connected_components
from orderlens.llm.vectors import directions, is_comparable
from orderlens.sources.sinks import materialize

LINES = 16
# Half a window, in standard deviations of the gap of a pair exactly at the threshold.
WINDOW = 2.0
# Most linked pairs that may collide on too few lines.
MISSED = 1e-4
# Vectors that are compared in one task, on either side.
BLOCK = 4096


def least_collisions(lines: int = LINES, window: float = WINDOW, missed: float = MISSED) -> int:
    """The largest count that a pair at the threshold misses with probability ``missed`` at most."""
    hit = math.erf(window / math.sqrt(2))
    below, count = 0.0, 0
    while below + (p := math.comb(lines, count) * hit**count * (1 - hit) ** (lines - count)) <= missed:
        below, count = below + p, count + 1
    return count


def _linked(own: np.ndarray, other: np.ndarray, least_cosine: float) -> np.ndarray:
    """Which rows of ``other`` are linked with each row of ``own``, as a matrix of booleans."""
    lines = np.random.default_rng(23).standard_normal((own.shape[1], LINES))
    half = WINDOW * math.sqrt(2 - 2 * least_cosine)
    counts = np.zeros((len(own), len(other)), np.uint8)
    for centre, places in zip((own @ lines).T, (other @ lines).T):
        order = np.argsort(places)
        places = places[order]
        for row, low, high in zip(counts, np.searchsorted(places, centre - half), np.searchsorted(places, centre + half, "right")):
            row[order[low:high]] += 1
    passed = counts >= least_collisions()
    for at in range(0, len(own), 256):
        part = passed[at : at + 256]
        i, j = np.nonzero(part)
        if len(i) * 8 > part.size:  # so many that one matrix product is cheaper than single ones
            part &= own[at : at + 256] @ other.T >= least_cosine
        else:
            part[i, j] = np.einsum("ij,ij->i", own[at + i], other[j]) >= least_cosine
    return passed


def _spanning_links(linked: np.ndarray) -> list[tuple[int, int]]:
    """Few of the links (row, column) that keep connected what all of them connect."""
    group, links = np.arange(sum(linked.shape)), []
    for i in np.flatnonzero(linked.any(axis=1)):
        columns = np.flatnonzero(linked[i])
        groups, first = np.unique(group[len(linked) + columns], return_index=True)
        new = groups != group[i]
        if new.any():
            links += [(i, columns[k]) for k in first[new]]
            group[np.isin(group, groups[new])] = group[i]
    return links


def near_duplicate_vectors(spark: SparkSession, vectors: DataFrame, least_cosine: float = 0.93) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` of every row of ``vectors``.

    Vectors are linked if they have the same non-null ``label`` and a cosine of at least
    ``least_cosine``; vectors that cannot be compared, and rows without ``vec_id``, are
    linked with nothing.  Rows with equal label and vector are compared with others once,
    as one vector that counts for all of them.

    A label may hold most vectors: it is cut into blocks, and every pair of blocks is a group
    of its own, which returns counts and a spanning set of links instead of all pairs.  That
    work still grows with the square of the distinct vectors of a label.
    """
    rows = vectors.select("vec_id", "embedding", "label").withColumn("vec_id", F.col("vec_id").cast("long"))
    able = F.col("label").isNotNull() & F.col("vec_id").isNotNull() & is_comparable(F.col("embedding"))
    rows = rows.withColumn("embedding", F.when(able, F.col("embedding")))
    distinct = materialize(
        spark,
        rows.where("embedding IS NOT NULL")
        .groupBy("label", "embedding")
        .agg(F.min("vec_id").alias("id"), F.count(F.lit(1)).alias("copies")),
        "distinct_vectors",
    )
    blocks = distinct.groupBy("label").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("blocks"))
    placed = (
        distinct.join(blocks, "label")
        .withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")})
        .select("id", "copies", "embedding", "label", "block", "low", "high")
    )

    def compare(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("id", ignore_index=True)
        ids, copies, units = group["id"].to_numpy(), group["copies"].to_numpy(), directions(group["embedding"])
        if key[1] == key[2]:
            linked = _linked(units, units, least_cosine)
            linked |= linked.T
            np.fill_diagonal(linked, False)
            own = other = np.arange(len(ids))
            found = pd.DataFrame({"a": ids, "n_links": linked @ copies})
        else:
            low = (group["block"] == key[1]).to_numpy()
            own, other = np.flatnonzero(low), np.flatnonzero(~low)
            linked = _linked(units[own], units[other], least_cosine)
            found = pd.DataFrame(
                {"a": np.concatenate([ids[own], ids[other]]), "n_links": np.concatenate([linked @ copies[other], linked.T @ copies[own]])}
            )
        links = [(ids[own[i]], ids[other[j]]) for i, j in _spanning_links(linked)]
        return pd.concat([found[found["n_links"] > 0].assign(b=pd.NA), pd.DataFrame(links, columns=["a", "b"]).assign(n_links=0)])[["a", "b", "n_links"]]

    found = materialize(spark, placed.groupBy("label", "low", "high").applyInPandas(compare, "a long, b long, n_links long"), "vector_links")
    groups = connected_components(spark, found.where("b IS NOT NULL"))
    counts = found.groupBy("a").agg(F.sum("n_links").alias("others"))
    known = (
        distinct.join(counts, F.col("id") == F.col("a"), "left")
        .join(groups, F.col("id") == F.col("node"), "left")
        .select("label", "embedding", (F.col("copies") - 1 + F.coalesce("others", F.lit(0))).alias("n_links"), F.coalesce("component", "id").alias("component"))
    )
    component = F.coalesce("component", "vec_id")
    return rows.join(known, ["label", "embedding"], "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component.alias("component_id"),
        F.coalesce(component == F.col("vec_id"), F.lit(True)).alias("kept"),
    )
