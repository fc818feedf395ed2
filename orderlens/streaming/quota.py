"""The per-service tumbling quota report kept current over the request log stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.sources.tables import SCHEMAS
from orderlens.streaming.common import latest_by_batch, run_available


def stream_quota_report(
    spark: SparkSession,
    source_dir: str,
    output_dir: str,
    checkpoint_dir: str,
    lateness_minutes: int = 10,
) -> None:
    """Count each request once per service and minute, leaving out rows received more
    than the allowed lateness after their timestamp.

    The lateness rule is applied per row, so the result does not depend on how the
    log is cut into batches.  The watermark trails the newest timestamp by the same
    lateness, which bounds the dedupe and window state; rows that pass the lateness
    rule are never behind it when the log arrives in received order.
    """
    late = F.make_dt_interval(F.lit(0), F.lit(0), F.lit(lateness_minutes))
    rows = (
        spark.readStream.schema(SCHEMAS["request_log"])
        .parquet(source_dir)
        .filter(F.col("received_at") - F.col("ts") <= late)
        .withWatermark("ts", f"{lateness_minutes} minutes")
        .dropDuplicates(["request_id", "ts"])
    )
    counts = rows.groupBy("service", F.window("ts", "1 minute").alias("w")).agg(F.count(F.lit(1)).alias("requests"))
    out = counts.select("service", F.col("w.start").alias("window_start"), "requests")
    run_available(out, output_dir, checkpoint_dir, output_mode="update")


def quota_report(spark: SparkSession, output_dir: str, limit: int = 100) -> DataFrame:
    latest = latest_by_batch(spark, output_dir, ["service", "window_start"])
    return latest.select(
        "service", "window_start", "requests", F.greatest(F.col("requests") - limit, F.lit(0)).cast("bigint").alias("excess")
    )
