"""Near-duplicate documents by circulant MinHash.

Documents are sets of word shingles.  Two permutations of a fixed universe make the whole
signature: the first scatters a document's shingles, the second is shifted by one place for
each further coordinate, and the smallest value under each shift is kept.  Bands of equal
coordinates propose pairs, the whole signature weeds out those that are clearly apart, and
the rest are confirmed on the full sets.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlens.llm.components import connected_components
from orderlens.llm.shingles import Shingler, overlap
from orderlens.sources.sinks import materialize

SHINGLE_WORDS = 5
UNIVERSE = 1 << 20
# A pair at a similarity of 0.85 shares a band with probability 1 - (1 - 0.85^8)^32 = 0.99996;
# lower similarities need more bands, of which the coordinates allow 64.
BANDS, ROWS = 32, 8
# More coordinates than these bands use, so that agreement tells similarity to about 0.016.
COORDINATES = 512
# Pairs whose agreement is this many standard deviations below the threshold are not looked
# at further; of linked pairs exactly at the threshold, one in a hundred thousand falls below.
MARGIN = 4.5
# Members of a bucket that are compared in one group.
BLOCK = 1024
# Close pairs that a task holds before it keeps only the closest of each part.
HELD_PAIRS = 1_000_000
# Ids that may be sent to every task, about 64 MB; more are joined by a shuffle.
FEW_IDS = 4_000_000


class CirculantMinHash:
    """Signatures of ``COORDINATES`` bytes, the low byte of each minimum."""

    def __init__(self):
        random = np.random.default_rng(17)
        self._scatter = random.permutation(UNIVERSE).astype(np.uint32)
        ring = random.permutation(UNIVERSE).astype(np.uint32)
        ring = np.concatenate([ring, ring[: COORDINATES - 1]])
        self._shifts = np.lib.stride_tricks.sliding_window_view(ring, COORDINATES)

    def __call__(self, shingles: np.ndarray) -> bytes:
        places = self._scatter[shingles & np.uint64(UNIVERSE - 1)]
        least = np.full(COORDINATES, UNIVERSE, np.uint32)
        for at in range(0, len(places), 2048):
            np.minimum(least, self._shifts[places[at : at + 2048]].min(axis=0), out=least)
        return least.astype(np.uint8).tobytes()


def signatures(docs: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, digest, signature`` of every row; the last two are null without words.

    ``digest`` is equal for equal shingle sets only.
    """

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingler, minhash = Shingler(SHINGLE_WORDS), CirculantMinHash()
        for batch in batches:
            sizes, digests, marks = [], [], []
            for text in batch.column(1):
                shingles = shingler(text.as_py())
                sizes.append(len(shingles))
                digests.append(hashlib.blake2b(shingles.tobytes(), digest_size=16).digest() if len(shingles) else None)
                marks.append(minhash(shingles) if len(shingles) else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()), pa.array(marks, pa.binary())],
                names=["doc_id", "n_shingles", "digest", "signature"],
            )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        sign, "doc_id long, n_shingles long, digest binary, signature binary"
    )


GROUP = ["band", "key", "low", "high"]
PAIR = ["a", "b", "agreed", "part_a", "part_b"]


class _NearestPairs:
    """Of the pairs a task finds, the ``limit`` closest of each part."""

    def __init__(self, limit: int):
        self._limit = limit
        self._pairs, self._left_out = [], []

    def add(self, pairs: np.ndarray) -> None:
        """``pairs`` has rows as in ``PAIR``."""
        self._pairs.append(pairs)
        if sum(map(len, self._pairs)) > HELD_PAIRS:
            self._prune()

    def is_full(self) -> bool:
        return sum(map(len, self._pairs)) > HELD_PAIRS // 2

    def take(self) -> pd.DataFrame:
        """What is held, with the ids of pairs left out each paired with itself; empties it."""
        self._prune()
        alone = np.unique(np.concatenate(self._left_out))
        rows = np.concatenate([self._pairs[0], np.column_stack([alone] * len(PAIR))])
        self._pairs, self._left_out = [], []
        return pd.DataFrame(rows, columns=PAIR)

    def _prune(self) -> None:
        """Keep pairs that are among the closest of either of their parts."""
        pairs = np.concatenate([np.empty((0, len(PAIR)), np.int64), *self._pairs])
        order = np.lexsort((pairs[:, 1], pairs[:, 0], -pairs[:, 2]))
        ends = pd.DataFrame({"part": pairs[order, 3:].ravel(), "pair": np.repeat(order, 2)})
        kept = np.zeros(len(pairs), bool)
        kept[ends["pair"][ends.groupby("part").cumcount() < self._limit]] = True
        self._pairs = [pairs[kept]]
        self._left_out = [np.unique(np.concatenate([*self._left_out, pairs[~kept, :2].ravel()]))]


def _compare(rows: pd.DataFrame, least: float, bands: int, take: Callable[..., None]) -> None:
    """Hand ``take(part, x, y, agreed)`` the places of pairs of close signatures and different parts within each group of sorted rows.

    Every row is compared with the ones after it, all rows at once for each distance.  Of
    two blocks only rows of different ones are compared, and a pair is found by the first
    band it shares.
    """
    marks = np.frombuffer(b"".join(rows["signature"]), np.uint8).reshape(-1, COORDINATES)
    part, block, band, one = (rows[c].to_numpy(copy=True) for c in ("part", "block", "band", "one_block"))
    last = rows.groupby(GROUP, sort=False)["doc_id"].transform("size").to_numpy()
    last = last - rows.groupby(GROUP, sort=False).cumcount().to_numpy()
    for distance in range(1, last.max(initial=1)):
        i = np.flatnonzero(last > distance)
        i = i[(part[i] != part[i + distance]) & (one[i] | (block[i] != block[i + distance]))]
        for at in range(0, len(i), 4096):
            x = i[at : at + 4096]
            same = marks[x] == marks[x + distance]
            agreed = same.sum(axis=1)
            near = agreed >= least * COORDINATES
            x, agreed, same = x[near], agreed[near], same[near, : bands * ROWS]
            first = same.reshape(-1, bands, ROWS).all(axis=2).argmax(axis=1) == band[x]
            if first.any():
                take(part, x[first], x[first] + distance, agreed[first])


def _whole_groups(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The rows of sorted batches, cut where a group ends."""
    held = None
    for batch in batches:
        rows = batch if held is None else pd.concat([held, batch], ignore_index=True)
        ending = (rows[GROUP] == rows[GROUP].iloc[-1]).all(axis=1)  # its group may go on in the next batch
        held = rows[ending].reset_index(drop=True)
        yield rows[~ending].reset_index(drop=True)
    if held is not None:
        yield held


def bucket_members(signed: DataFrame, bands: int) -> DataFrame:
    """``doc_id, part, band, key``: every row of ``signed`` in its bucket of each band."""
    cut = F.transform(
        F.sequence(F.lit(0), F.lit(bands - 1)), lambda b: F.struct(b.alias("band"), F.substring("signature", b * ROWS + 1, F.lit(ROWS)).alias("key"))
    )
    return signed.select("doc_id", "part", F.inline(cut))


def leader_pairs(signed: DataFrame, bands: int = BANDS) -> DataFrame:
    """Each member of a large bucket with a leader of it, as pairs ``a < b``.

    In a large group of near copies these links join many members, at a cost that grows with
    the group and not with its square.  Leaders are chosen by an aggregate, and large buckets
    are few, so no bucket is gathered in one task.  A member of several takes one leader.
    """
    members, bucket = bucket_members(signed, bands), ["band", "key"]
    first = F.min(F.struct(F.xxhash64("doc_id").alias("place"), "doc_id")).alias("leader")
    large = members.groupBy(bucket).agg(F.count(F.lit(1)).alias("members"), first).where(F.col("members") > BLOCK)
    led = members.join(large.select(*bucket, "leader"), bucket).groupBy("doc_id").agg(F.min("leader")["doc_id"].alias("leader"))
    return led.select(F.least("doc_id", "leader").alias("a"), F.greatest("doc_id", "leader").alias("b")).where("a < b")


def place_in_buckets(signed: DataFrame, bands: int = BANDS) -> DataFrame:
    """The members of buckets with several parts, sorted by the ``GROUP`` they are compared in.

    Buckets of any size are covered whole.  A large one is cut into blocks of about ``BLOCK``
    members, and a pair of blocks is a task's group of its own, so no group outgrows memory.
    Where most of a large bucket is one part, that part's blocks meet only those of the rest.
    ``signed`` has ``doc_id``, ``signature`` and ``part``, and columns that are passed on.
    """
    members, bucket = bucket_members(signed, bands), ["band", "key"]
    parted = (
        members.groupBy(bucket)
        .agg(
            F.count(F.lit(1)).alias("members"),
            F.min_by("part", F.xxhash64("doc_id")).alias("main"),
            (F.min("part") < F.max("part")).alias("parted"),
        )
        .where("parted")
    )
    large = parted.where(F.col("members") > BLOCK).select(*bucket, "main")
    rest = members.join(large, bucket).where("part <> main").groupBy(bucket).agg(F.count(F.lit(1)).alias("rest"))

    def blocks(count: Column) -> Column:
        return F.ceil(count / BLOCK).cast("int")

    own, place = F.col("part") == F.col("main"), F.xxhash64("doc_id", F.lit(1))
    main_blocks, all_blocks = F.col("main_blocks"), F.col("main_blocks") + F.col("rest_blocks")
    shared = (
        members.join(parted.join(rest, bucket, "left"), bucket)
        .withColumns({"main_blocks": blocks(F.col("members") - F.col("rest")), "rest_blocks": blocks(F.col("rest"))})
        .withColumn("block", F.when(own, F.pmod(place, "main_blocks")).otherwise(main_blocks + F.pmod(place, "rest_blocks")).cast("int"))
        .withColumn("others", F.sequence(F.when(own, main_blocks).otherwise(F.lit(0)), all_blocks - 1))
        .select("doc_id", *bucket, F.coalesce("block", F.lit(0)).alias("block"), F.explode(F.coalesce("others", F.array(F.lit(0)))).alias("other"))
        .select("doc_id", *bucket, "block", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
    )
    return (
        shared.join(signed, "doc_id")
        .withColumn("one_block", F.col("low") == F.col("high"))
        .repartition(*GROUP)
        .sortWithinPartitions(*GROUP, "doc_id")
    )


def least_agreement(threshold: float) -> float:
    return threshold - MARGIN * (threshold * (1 - threshold) / COORDINATES) ** 0.5


def candidate_pairs(signed: DataFrame, threshold: float, limit: int = 1, bands: int = BANDS) -> DataFrame:
    """Pairs ``a < b`` of ids that share a band and whose signatures are close.

    ``signed`` has ``doc_id``, ``signature`` and ``part``; ids of one part are not paired.  Each
    part keeps its ``limit`` closest pairs with others, first in every task and then of all; the
    ids of pairs that this leaves out are returned as rows ``a = b``.
    """
    least = least_agreement(threshold)

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        nearest = _NearestPairs(limit)
        for rows in _whole_groups(batches):
            ids = rows["doc_id"].to_numpy()

            def take(part: np.ndarray, x: np.ndarray, y: np.ndarray, agreed: np.ndarray, ids: np.ndarray = ids) -> None:
                nearest.add(np.column_stack([np.minimum(ids[x], ids[y]), np.maximum(ids[x], ids[y]), agreed, part[x], part[y]]))

            _compare(rows, least, bands, take)
            if nearest.is_full():
                yield nearest.take()
        yield nearest.take()

    placed = place_in_buckets(signed.select("doc_id", "signature", "part"), bands)
    found = materialize(signed.sparkSession, placed.mapInPandas(compare, ", ".join(f"{name} long" for name in PAIR)), "close_pairs")
    pairs = found.where("a < b")
    closest = Window.partitionBy("part").orderBy(F.desc("agreed"), "a", "b")
    chosen = (
        pairs.select("a", "b", "agreed", F.explode(F.array("part_a", "part_b")).alias("part"))
        .withColumn("place", F.row_number().over(closest))
        .where(F.col("place") <= limit)
        .select("a", "b")
        .distinct()
    )
    left_out = pairs.join(chosen, ["a", "b"], "left_anti").unionByName(found.where("a = b"))
    ids = left_out.select(F.explode(F.array("a", "b")).alias("a")).distinct()
    return chosen.unionByName(ids.withColumn("b", F.col("a")))


def remaining_links(signed: DataFrame, percent: int, bands: int = BANDS) -> DataFrame:
    """Links ``a, b`` that join all parts of ``signed`` which any linked pair joins.

    ``signed`` also has the full ``shingles``.  Pairs are confirmed where they are found, so
    only links are stored, and in each group at most one for each part that it joins.
    """
    least = least_agreement(percent / 100)

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in _whole_groups(batches):
            ids, sets, links = rows["doc_id"].to_numpy(), rows["shingles"].to_numpy(), []

            def take(part: np.ndarray, xs: np.ndarray, ys: np.ndarray, agreed: np.ndarray, ids=ids, sets=sets, links=links) -> None:
                for x, y in zip(xs, ys):
                    if part[x] != part[y] and is_linked(sets[x], sets[y], percent):
                        links.append((ids[x], ids[y]))
                        part[part == part[y]] = part[x]

            _compare(rows, least, bands, take)
            yield pd.DataFrame(links, columns=["a", "b"], dtype="int64")

    return place_in_buckets(signed, bands).mapInPandas(compare, "a long, b long")


def is_linked(x: bytes, y: bytes, percent: int) -> bool:
    """Whether two full shingle sets have ``100 * shared >= percent * union``."""
    x, y = np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)
    if 100 * min(len(x), len(y)) < percent * max(len(x), len(y)):
        return False
    shared = overlap(x, y)
    return 100 * shared >= percent * (len(x) + len(y) - shared)


def shingle_sets(spark: SparkSession, docs: DataFrame, ids: DataFrame) -> DataFrame:
    """``doc_id, shingles``: the full sets of the documents in ``ids``."""
    involved = materialize(spark, ids, "candidates")
    if involved.count() <= FEW_IDS:
        involved = F.broadcast(involved)

    def shingle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingler = Shingler(SHINGLE_WORDS)
        for batch in batches:
            sets = [shingler(text.as_py()).tobytes() for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sets, pa.binary())], names=["doc_id", "shingles"])

    texts = docs.select(F.col("doc_id").cast("long"), "text").join(involved, "doc_id", "left_semi").select("doc_id", "text")
    return materialize(spark, texts.mapInArrow(shingle, "doc_id long, shingles binary"), "shingle_sets")


def confirm_pairs(spark: SparkSession, docs: DataFrame, pairs: DataFrame, percent: int) -> DataFrame:
    """The pairs whose full shingle sets are linked."""
    sets = shingle_sets(spark, docs, pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct())

    @F.pandas_udf("boolean")
    def linked(a: pd.Series, b: pd.Series) -> pd.Series:
        return pd.Series([is_linked(x, y, percent) for x, y in zip(a, b)], dtype=bool)

    return (
        pairs.join(sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("x")), "a")
        .join(sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("y")), "b")
        .where(linked("x", "y"))
        .select("a", "b")
    )


def near_duplicates(spark: SparkSession, docs: DataFrame, percent: int = 85, bands: int = BANDS) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` of every row of ``docs``.

    ``component_id`` is the smallest ``doc_id`` reachable over pairs with a similarity of at
    least ``percent`` hundredths; the document with that id is kept.  Documents with equal
    sets are linked through the smallest of them and compared with others once.  Texts that
    are null or without words, and rows without ``doc_id``, are linked with nothing.  Rows
    that are repeated come back repeated.
    """
    signed = materialize(spark, signatures(docs), "signatures")
    classes = (
        signed.where("digest IS NOT NULL AND doc_id IS NOT NULL")
        .groupBy("digest")
        .agg(F.min("doc_id").alias("first_id"), F.first("signature").alias("signature"))
    )
    distinct = materialize(spark, classes, "distinct_sets")
    marks = distinct.select(F.col("first_id").alias("doc_id"), "signature")

    def confirmed(pairs: DataFrame) -> DataFrame:
        return materialize(spark, confirm_pairs(spark, docs, pairs, percent), "links")

    def parted(groups: DataFrame) -> DataFrame:
        return marks.join(groups, F.col("doc_id") == F.col("node"), "left").select("doc_id", "signature", F.coalesce("component", "doc_id").alias("part"))

    # Links to leaders join many members of a large group of near copies, and links to the
    # closest others most of the rest.  Only ids with further close pairs between different
    # parts are then compared on their full sets.
    leaders = materialize(spark, leader_pairs(marks.withColumn("part", F.lit(0)), bands), "leader_pairs")
    links = leaders if leaders.isEmpty() else confirmed(leaders)
    found = materialize(spark, candidate_pairs(parted(connected_components(spark, links)), percent / 100, 1, bands), "pairs")
    links = links.unionByName(confirmed(found.where("a < b")))
    groups = connected_components(spark, links)
    more = found.where("a = b").select(F.col("a").alias("doc_id"))
    if not more.isEmpty():
        left = parted(groups).join(shingle_sets(spark, docs, more), "doc_id").dropDuplicates(["doc_id"])
        links = links.unionByName(materialize(spark, remaining_links(materialize(spark, left, "left_apart"), percent, bands), "links"))
        groups = connected_components(spark, links)
    linked = distinct.join(groups, F.col("first_id") == F.col("node"), "left").select(
        "digest", F.coalesce("component", "first_id").alias("component")
    )
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id"))
    return (
        signed.select("doc_id", "n_shingles", "digest")
        .join(linked, "digest", "left")
        .select("doc_id", "n_shingles", component.alias("component_id"), F.coalesce(component == F.col("doc_id"), F.lit(True)).alias("kept"))
    )
