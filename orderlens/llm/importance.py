"""Draw documents that resemble a target text collection.

Words are hashed into buckets.  How much more often the target uses a bucket than the
documents do is its gain, and a document's weight is the mean gain of its words.  Documents
are drawn without replacement, in proportion to the exponential of their weights: each gets
its weight plus a random Gumbel number as a score, and the highest scores are drawn.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm.radix import radix_positions
from orderlens.sources.sinks import materialize

# At most 65,536.
BUCKETS = 10_000
# Words whose buckets a worker remembers.
REMEMBERED_WORDS = 1_000_000

# Digits, letters and all bytes outside ASCII make words; A-Z become a-z, the rest ends a word.
_WORD_BYTES = bytes(b if chr(b).isalnum() or b > 127 else 32 for b in bytes(range(256)).lower())


class _Buckets(dict):
    def __missing__(self, feature: bytes) -> int:
        self[feature] = bucket = zlib.crc32(feature) % BUCKETS
        return bucket


def bucketed(docs: DataFrame, longest_run: int = 1) -> DataFrame:
    """``doc_id, n_words, buckets``: the bucket of each run of up to ``longest_run`` words, as 16-bit numbers."""

    def bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _Buckets()
        for batch in batches:
            counts, rows = [], []
            for text in batch.column(1):
                if len(known) > REMEMBERED_WORDS:
                    known.clear()
                words = (text.as_py() or b"").translate(_WORD_BYTES).split()
                found = [np.fromiter(map(known.__getitem__, words), np.uint16, len(words))]
                for length in range(2, longest_run + 1):
                    runs = [b" ".join(words[i : i + length]) for i in range(len(words) - length + 1)]
                    found.append(np.fromiter(map(known.__getitem__, runs), np.uint16, len(runs)))
                counts.append(len(words))
                rows.append(np.concatenate(found).tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts, pa.int64()), pa.array(rows, pa.binary())], names=["doc_id", "n_words", "buckets"]
            )

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary")).mapInArrow(bucket, "doc_id long, n_words long, buckets binary")


def bucket_counts(rows: DataFrame) -> np.ndarray:
    """How often each bucket occurs in all ``rows``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for buckets in batch.column(0):
                total += np.bincount(np.frombuffer(buckets.as_py(), np.uint16), minlength=BUCKETS)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(BUCKETS)), pa.array(total)], names=["bucket", "n"])

    counts = np.zeros(BUCKETS, np.int64)
    for bucket, n in rows.select("buckets").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n")).collect():
        counts[bucket] = n
    return counts


def gains(documents: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of the smoothed shares of each bucket in target and documents."""
    all_documents, all_target = float(documents.sum() + BUCKETS), float(target.sum() + BUCKETS)
    return np.array([math.floor(1000 * math.log((t + 1) * all_documents / ((s + 1) * all_target))) for s, t in zip(documents.tolist(), target.tolist())])


def resample(
    spark: SparkSession, docs: DataFrame, target: DataFrame, percent: int = 10, least_words: int = 20, longest_run: int = 1, seed: int = 2024
) -> DataFrame:
    """``doc_id, n_features, weight, score, rank`` of every row of ``docs``.

    ``docs`` has ``doc_id`` and ``text``, ``target`` has ``text``.  Of the rows with an id and at
    least ``least_words`` words, ``percent`` hundredths are drawn, rounded down; ``rank`` is 1 for
    the highest score and null for rows not drawn.  Ties go to the smaller id.  Texts that are
    null or without words have no features and weight 0.  The score is null without an id.
    Rows that are repeated are drawn each for itself.
    """
    rows = materialize(spark, bucketed(docs, longest_run), "word_buckets")
    wanted = bucketed(target.select(F.lit(0).alias("doc_id"), "text"), longest_run)
    gain = gains(bucket_counts(rows), bucket_counts(wanted))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.frombuffer(buckets.as_py(), np.uint16) for buckets in batch.column(2)]
            weights = [int(gain[each].sum()) // len(each) if len(each) else 0 for each in found]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(list(map(len, found)), pa.int64()), pa.array(weights, pa.int64())],
                names=["doc_id", "n_words", "n_features", "weight"],
            )

    weighted = rows.mapInArrow(weigh, "doc_id long, n_words long, n_features long, weight long")
    drawn = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("doc_id").cast("string")), 256), 1, 8), 16, 10).cast("long")
    noise = F.floor(F.log(-F.log((drawn + 0.5) / 4294967296.0)) * -1000)
    scored = materialize(spark, weighted.withColumn("score", F.col("weight") + noise), "importance_scores")
    takes_part = (F.col("n_words") >= least_words) & F.col("doc_id").isNotNull()
    ordered = radix_positions(spark, scored.where(takes_part).withColumn("_falling", F.bitwise_not("score")), ["_falling", "doc_id"])
    size = ordered.count() * percent // 100
    ranked = ordered.withColumn("rank", F.when(F.col("position") < size, F.col("position") + 1))
    columns = ["doc_id", "n_features", "weight", "score", "rank"]
    return ranked.select(columns).unionByName(scored.where(~takes_part).withColumn("rank", F.lit(None).cast("long")).select(columns))
