"""Lines that many documents repeat, kept in an index that documents can also leave.

Exact tables hold which document has which line and in how many documents a line stands.
Before them stand cuckoo filters, one for each shard of the lines, with the lines that are
repeated.  They let nearly all other lines go at once, so only lines that are probably
repeated are looked up in the exact table.  A filter forgets a line again when documents
leave, so whatever one batch of documents changed can be undone.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm.cuckoo import CuckooFilter
from orderlens.sources.sinks import materialize

# Shorter lines, in code points without white space around them, may repeat freely.
MIN_LENGTH = 20
# Documents from which on a line counts as repeated.
MIN_DOCUMENTS = 3
# Most repeated lines in one filter, and lines that one task asks of it; both on average.
SHARD_KEYS, TASK_LINES = 200_000, 250_000


class LineIndex(NamedTuple):
    """Stored tables; every change makes new ones and leaves these as they are.

    ``holdings`` has a row ``doc_id, key`` for each line of a document, ``counts`` has ``key,
    documents, last_doc``, and ``filters`` has ``shard, blocks, cells``, where ``blocks`` is the
    number of tasks among which the lines of a shard are spread.
    """

    holdings: DataFrame
    counts: DataFrame
    filters: DataFrame
    shards: int


def line_key(line: bytes) -> bytes | None:
    """A digest equal for lines that differ only in A-Z case and outer white space; none if short."""
    line = line.strip()
    if len(line) < MIN_LENGTH or (len(line) < 4 * MIN_LENGTH and not line.isascii() and len(line.decode("utf-8", "replace")) < MIN_LENGTH):
        return None
    return xxhash.xxh3_128_digest(line)


def line_keys(docs: DataFrame) -> DataFrame:
    """``doc_id, key`` for each different long line of each row; rows without id have none."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, keys = [], []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                own = set(map(line_key, (text.as_py() or b"").lower().split(b"\n"))) - {None}
                ids += [doc_id] * len(own)
                keys += own
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(keys, pa.binary())], names=["doc_id", "key"])

    texts = docs.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))
    return texts.mapInArrow(cut, "doc_id long, key binary")


def _hashes(keys: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(keys), np.uint64)[::2]


def _shard(shards: int) -> Column:
    return F.pmod(F.xxhash64("key"), F.lit(shards)).cast("int").alias("shard")


def _count(holdings: DataFrame) -> DataFrame:
    return holdings.groupBy("key").agg(F.countDistinct("doc_id").alias("documents"), F.max("doc_id").alias("last_doc"))


def _shards_for(holdings: DataFrame, counts: DataFrame) -> int:
    return 1 + max(counts.where(F.col("documents") >= MIN_DOCUMENTS).count() // SHARD_KEYS, holdings.count() // TASK_LINES)


def _with_filters(spark: SparkSession, holdings: DataFrame, counts: DataFrame) -> LineIndex:
    repeated, shards = counts.where(F.col("documents") >= MIN_DOCUMENTS), _shards_for(holdings, counts)

    def build(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        cuckoo = CuckooFilter.sized_for(len(group))
        cuckoo.insert(_hashes(group["key"]))
        blocks = 1 + int(group["documents"].sum()) // TASK_LINES
        return pd.DataFrame({"shard": [key[0]], "blocks": [blocks], "cells": [cuckoo.to_bytes()]})

    filters = repeated.select(_shard(shards), "key", "documents").groupBy("shard").applyInPandas(build, "shard int, blocks int, cells binary")
    return LineIndex(holdings, counts, materialize(spark, filters, "line_filters"), shards)


def index_lines(spark: SparkSession, docs: DataFrame) -> LineIndex:
    """An index of all lines of ``docs``; rows that repeat a ``doc_id`` are one document."""
    holdings = materialize(spark, line_keys(docs), "line_holdings")
    return _with_filters(spark, holdings, materialize(spark, _count(holdings), "line_counts"))


def add_documents(spark: SparkSession, index: LineIndex, docs: DataFrame) -> LineIndex:
    """The index with ``docs`` as well; documents that it has already stay as they are."""
    known = index.holdings.select("doc_id").distinct()
    added = materialize(spark, line_keys(docs).join(known, "doc_id", "left_anti"), "added_lines")
    return _revised(spark, index, index.holdings.unionByName(added), added)


def remove_documents(spark: SparkSession, index: LineIndex, doc_ids: DataFrame) -> LineIndex:
    """The index as it would be without the documents in the column ``doc_id``."""
    gone = doc_ids.select(F.col("doc_id").cast("long"))
    removed = materialize(spark, index.holdings.join(gone, "doc_id", "left_semi"), "removed_lines")
    return _revised(spark, index, index.holdings.join(gone, "doc_id", "left_anti"), removed)


def _revised(spark: SparkSession, index: LineIndex, holdings: DataFrame, changed: DataFrame) -> LineIndex:
    """Count the changed lines anew and tell the filters which of them are repeated now, or no longer."""
    holdings = materialize(spark, holdings, "line_holdings")
    touched = materialize(spark, changed.select("key").distinct(), "touched_lines")
    fresh = materialize(spark, _count(holdings.join(touched, "key", "left_semi")), "recounted_lines")
    counts = materialize(spark, index.counts.join(touched, "key", "left_anti").unionByName(fresh), "line_counts")
    if _shards_for(holdings, counts) > 2 * index.shards:
        return _with_filters(spark, holdings, counts)

    def repeated(table: DataFrame, name: str) -> DataFrame:
        return table.where(F.col("documents") >= MIN_DOCUMENTS).select("key", F.lit(True).alias(name))

    turned = (
        touched.join(repeated(index.counts, "before"), "key", "left")
        .join(repeated(fresh, "after"), "key", "left")
        .select("key", _shard(index.shards), F.coalesce("before", F.lit(False)).alias("before"), F.coalesce("after", F.lit(False)).alias("after"))
        .where("before <> after")
    )

    def update(key: tuple, lines: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        cuckoo = CuckooFilter.from_bytes(held["cells"][0]) if len(held) else CuckooFilter.sized_for(SHARD_KEYS)
        cuckoo.remove(_hashes(lines["key"][lines["before"]]))
        cuckoo.insert(_hashes(lines["key"][lines["after"]]))
        return pd.DataFrame({"shard": [key[0]], "blocks": [held["blocks"][0] if len(held) else 1], "cells": [cuckoo.to_bytes()]})

    filters = turned.groupBy("shard").cogroup(index.filters.groupBy("shard")).applyInPandas(update, "shard int, blocks int, cells binary")
    return LineIndex(holdings, counts, materialize(spark, filters, "line_filters"), index.shards)


def repeated_lines(index: LineIndex, lines: DataFrame) -> DataFrame:
    """Of ``doc_id, key``, the lines that the index has in enough documents and in a later one too.

    The lines of a shard, and with them those of a line that most documents have, are spread
    over tasks by document; each task gets the shard's filter first and its lines after it.
    """
    blocks = index.filters.select("shard", "blocks")
    spread = F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int").alias("block")
    asked = lines.select(_shard(index.shards), "doc_id", "key").join(blocks, "shard").select("shard", spread, "doc_id", "key", F.lit(None).cast("binary").alias("cells"))
    every_block = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block")
    filters = index.filters.select("shard", every_block, F.lit(None).cast("long").alias("doc_id"), F.lit(None).cast("binary").alias("key"), "cells")

    def ask(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        cuckoo = None
        for batch in batches:
            starts = np.flatnonzero(batch["cells"].notna())
            for start, end in zip([0, *starts], [*starts, len(batch)]):
                if start in starts and end > start:
                    cuckoo, start = CuckooFilter.from_bytes(batch["cells"][start]), start + 1
                if end > start:
                    part = batch.iloc[start:end]
                    yield part.loc[cuckoo.contains(_hashes(part["key"])), ["block", "doc_id", "key"]]

    order = ["shard", "block"]
    likely = asked.unionByName(filters).repartition(*order).sortWithinPartitions(*order, F.col("cells").isNull()).mapInPandas(ask, "block int, doc_id long, key binary")
    exact = index.counts.where(F.col("documents") >= MIN_DOCUMENTS).select("key", "last_doc", _shard(index.shards)).join(blocks, "shard")
    return likely.join(exact.select("key", "last_doc", every_block), ["key", "block"]).where("doc_id < last_doc").select("doc_id", "key")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, index: LineIndex | None = None) -> DataFrame:
    """``doc_id, text, n_lines, n_dropped`` of every row, without lines that later documents repeat.

    A line goes if it has at least ``MIN_LENGTH`` code points and stands in ``MIN_DOCUMENTS``
    documents of the index, unless this is the one with the largest ``doc_id``, which keeps
    all its copies.  Without an ``index``, one is made of ``docs``.  Lines end at ``\\n``; a text
    that is null or empty has one empty line.  Rows without ``doc_id`` keep everything, and
    columns other than ``doc_id`` and ``text`` are left out.
    """
    lines = None if index is None else line_keys(docs)
    index = index or index_lines(spark, docs)
    repeated = repeated_lines(index, index.holdings if lines is None else lines)
    repeated = repeated.groupBy("doc_id").agg(F.collect_set("key").alias("keys"))

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, n_lines, n_dropped = [], [], []
            for text, keys in zip(batch.column(1), batch.column(2)):
                text, gone = text.as_py() or b"", frozenset(keys.as_py() or ())
                whole = text.split(b"\n")
                kept = whole
                if gone:
                    kept = [line for line, key in zip(whole, map(line_key, text.lower().split(b"\n"))) if key not in gone]
                texts.append(b"\n".join(kept))
                n_lines.append(len(whole))
                n_dropped.append(len(whole) - len(kept))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(texts, pa.binary()), pa.array(n_lines, pa.int64()), pa.array(n_dropped, pa.int64())],
                names=["doc_id", "text", "n_lines", "n_dropped"],
            )

    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))
    cleaned = texts.join(repeated, "doc_id", "left").mapInArrow(clean, "doc_id long, text binary, n_lines long, n_dropped long")
    return cleaned.withColumn("text", F.col("text").cast("string"))
