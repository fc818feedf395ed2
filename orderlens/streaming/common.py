"""Shared plumbing: idempotent per-batch writes and reading the latest row per key."""

from __future__ import annotations

import os
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def batch_writer(output_dir: str, transform: Callable[[DataFrame], DataFrame] | None = None):
    """A ``foreachBatch`` function writing each micro-batch to ``batch_id=N``.

    A batch replayed after a failure overwrites its own folder, so the output holds
    every batch exactly once; the checkpoint records the batch only after this returns.
    """

    def write(df: DataFrame, batch_id: int) -> None:
        out = transform(df) if transform is not None else df
        out.write.mode("overwrite").parquet(os.path.join(output_dir, f"batch_id={batch_id}"))

    return write


def run_available(
    stream: DataFrame,
    output_dir: str,
    checkpoint_dir: str,
    transform: Callable[[DataFrame], DataFrame] | None = None,
    output_mode: str = "append",
) -> None:
    """Process everything available now, then stop; a rerun resumes from the checkpoint."""
    query = (
        stream.writeStream.foreachBatch(batch_writer(output_dir, transform))
        .outputMode(output_mode)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def latest_by_batch(spark: SparkSession, output_dir: str, keys: Sequence[str]) -> DataFrame:
    """The row of the latest batch per key from an update-mode output folder."""
    rows = spark.read.parquet(output_dir)
    cols = [c for c in rows.columns if c not in keys and c != "batch_id"]
    return rows.groupBy(*keys).agg(F.max_by(F.struct(*cols), "batch_id").alias("_r")).select(*keys, "_r.*")
