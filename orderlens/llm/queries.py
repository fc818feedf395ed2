"""Corpus jobs over the standard tables, with production settings.

Each function takes a session and the folder of the tables and returns the whole result.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm import (
    embedding_duplicates,
    importance,
    line_index,
    main_text,
    minhash,
    mixing,
    nearest_vectors,
    packing,
    personal_data,
    quality,
    secrets,
    url_filter,
)
from orderlens.sources.sinks import materialize
from orderlens.sources.tables import table_path

TOKENIZER = "word_bpe_49k.json"


def tokenizer_definition(folder: str | None = None) -> str:
    """The standard tokenizer's JSON text, from ``folder`` or the folder in TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER), encoding="utf-8") as file:
        return file.read()


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page, with its length in code points."""
    text = main_text.main_text(F.col("html"), main_text.train())
    return read(spark, tables_dir, "pages").select("page_id", "url", text.alias("text")).withColumn("n_chars", F.length("text").cast("long"))


def duplicate_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of all embeddings with equal labels."""
    return embedding_duplicates.near_duplicate_vectors(spark, read(spark, tables_dir, "embeddings"))


def duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents."""
    return minhash.near_duplicates(spark, read(spark, tables_dir, "documents"))


def vector_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one."""
    vectors = read(spark, tables_dir, "embeddings")
    return nearest_vectors.nearest_vectors(spark, vectors, vectors.where(F.col("vec_id") % 50 == 0))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document."""
    return quality.score_documents(read(spark, tables_dir, "documents"), read(spark, tables_dir, "labels"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens, with a checksum of each piece's ids."""
    packed = packing.pack_documents(spark, read(spark, tables_dir, "documents"), tokenizer_definition())
    return packed.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document."""
    docs = read(spark, tables_dir, "documents")
    return personal_data.span_report(docs, personal_data.fit(docs))


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credentials in every document."""
    return secrets.secret_report(spark, read(spark, tables_dir, "documents"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents mixed to the standard source weights, in the order of the mix."""
    sized = read(spark, tables_dir, "documents").select("doc_id", "source", mixing.count_words(F.col("text")).alias("size"))
    mixed = mixing.mix_sources(materialize(spark, sized, "document_sizes"), "size")
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "source", "finish_time").orderBy("finish_time", "doc_id")


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page's address, blocked or allowed."""
    pages = read(spark, tables_dir, "pages").select("page_id", "url")
    return url_filter.judge_urls(spark, pages, url_filter.STANDARD_RULES).select("page_id", "host", "path", "rule", "verdict")


def documents_without_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines and dropped lines of every document, with a checksum of what stays."""
    cleaned = line_index.drop_repeated_lines(spark, read(spark, tables_dir, "documents"))
    return cleaned.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def documents_like_benchmark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A tenth of the documents, drawn by their likeness to the benchmark texts; all are scored."""
    return importance.resample(spark, read(spark, tables_dir, "documents"), read(spark, tables_dir, "benchmark"))
