"""Continuous ingest of the order-event message log with quarantine and resume."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.operators.eventlog import parse_messages
from orderlens.sources.tables import SCHEMAS
from orderlens.streaming.common import run_available


def ingest_batch(messages: DataFrame) -> DataFrame:
    """One row per message: typed fields, or quarantined with a reason."""
    parsed = parse_messages(messages)
    return parsed.select(
        "partition",
        "offset",
        "event_id",
        "aggregate_id",
        "version",
        "event_type",
        F.col("quarantine").isNotNull().alias("quarantined"),
        F.col("quarantine").alias("reason"),
    )


def stream_ingest(
    spark: SparkSession,
    source_dir: str,
    output_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int | None = None,
) -> None:
    """Consume landed message files under a fixed schema until caught up.

    Progress is committed to ``checkpoint_dir`` only after a batch is written, and a
    restart with the same folders resumes after the last committed batch.
    """
    reader = spark.readStream.schema(SCHEMAS["event_messages"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    run_available(reader.parquet(source_dir), output_dir, checkpoint_dir, ingest_batch)


def ingested(spark: SparkSession, output_dir: str) -> DataFrame:
    """Everything the stream has written so far, one row per message."""
    return spark.read.parquet(output_dir).drop("batch_id")
