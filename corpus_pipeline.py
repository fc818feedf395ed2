"""A training corpus from raw documents, in five stages.

Low-quality documents go, one document of each group of near-duplicates stays, personal
data is masked, sources are mixed to their target weights, and what is left is packed into
sequences.  Each stage is stored before the next one reads it.

Stages take any documents with the columns below and pass on just these; further columns,
whatever their names, are left out.  Empty tables stay empty.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm import minhash, mixing, packing, personal_data, quality
from orderlens.llm.queries import read, tokenizer_definition
from orderlens.sources.sinks import materialize

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]
# Documents that share this many hundredths of their shingles are near-duplicates.  Of pairs
# just at it, 64 bands miss one in a hundred thousand.
NEAR_PERCENT, NEAR_BANDS = 80, 64


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that the quality classifier accepts."""
    model = quality.fit(docs, read(spark, sf_dir, "labels"))
    return docs.select(COLUMNS).where(quality.quality_score(model, F.col("text")) >= quality.THRESHOLD)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each near-duplicate group.

    Rows that repeat a ``doc_id`` are one document; rows without one are told apart by text.
    """
    groups = minhash.near_duplicates(spark, docs, NEAR_PERCENT, NEAR_BANDS)
    dropped = groups.where(~F.col("kept")).select("doc_id").distinct()
    unnamed = F.when(F.col("doc_id").isNull(), F.sha2("text", 256))
    kept = docs.select(COLUMNS).join(dropped, "doc_id", "left_anti")
    return kept.withColumn("_text", unnamed).dropDuplicates(["doc_id", "_text"]).select(COLUMNS)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data by its kind."""
    masked = personal_data.redact(docs.select(COLUMNS), personal_data.fit(docs))
    return masked.withColumn("n_chars", F.length("text").cast("long")).select(COLUMNS)


def mix_to_targets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources meet their target weights.

    The document at which a source reaches its target is used whole or not at all.
    """
    mixed = mixing.mix_sources(docs.select(COLUMNS).withColumn("_size", mixing.count_words(F.col("text"))), "_size")
    copies = F.round(F.col("taken") / F.col("_size")).cast("int")
    return mixed.where((F.col("_size") > 0) & (copies > 0)).withColumn("_copy", F.explode(F.sequence(F.lit(1), copies))).select(COLUMNS)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all tokens into sequences of a fixed length."""
    return packing.pack_documents(spark, docs, tokenizer_definition())


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality", drop_low_quality),
    ("near_duplicates", drop_near_duplicates),
    ("personal_data", mask_personal_data),
    ("mixing", mix_to_targets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(spark, stage(spark, docs, sf_dir), name)
    return docs
