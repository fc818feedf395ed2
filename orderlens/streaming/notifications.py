"""Order notifications: tell customers once that an order was confirmed, shipped or cancelled.

The stream keeps, per order, its latest create event and which kinds of notification are due.
Both are minima and maxima, so copies, batch cuts and the order of arrival do not change them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.operators.eventlog import parse_messages, typed_events
from orderlens.operators.quality import customers_by_uid
from orderlens.sources.sinks import materialize, write_aside
from orderlens.sources.tables import SCHEMAS
from orderlens.streaming.common import latest_by_batch, run_available

KINDS = ["Confirmed", "Shipped", "Cancelled"]


def stream_due_notifications(spark: SparkSession, source_dir: str, output_dir: str, checkpoint_dir: str) -> None:
    """Follow landed event messages and write, per batch, the orders on which something changed."""
    messages = spark.readStream.schema(SCHEMAS["event_messages"]).parquet(source_dir)
    kind = F.col("event_type")
    created = F.when(kind == "OrderCreatedEvent", F.struct((-F.col("version")).alias("_latest"), "event_id", "customer_id"))
    orders = typed_events(parse_messages(messages)).groupBy("aggregate_id").agg(
        F.min(created).alias("created"), *[F.max(kind == f"Order{name}Event").alias(name) for name in KINDS]
    )
    run_available(orders, output_dir, checkpoint_dir, output_mode="update")


def notifications(spark: SparkSession, output_dir: str, shoppers: DataFrame) -> DataFrame:
    """One row per order and kind with its recipient; those without one are also written aside with a reason."""
    orders = latest_by_batch(spark, output_dir, ["aggregate_id"])
    due = orders.select(
        "aggregate_id",
        F.col("created").isNotNull().alias("_created"),
        F.lower("created.customer_id").alias("uid"),
        F.explode(F.array_compact(F.array(*[F.when(F.col(name), name) for name in KINDS]))).alias("kind"),
    )
    reason = (
        F.when(~F.col("_created"), "no create event").when(F.col("customer_id").isNull(), "unknown customer").when(F.col("clean_email").isNull(), "no valid email")
    )
    addressed = due.join(customers_by_uid(shoppers), "uid", "left").select(
        "aggregate_id", "kind", "customer_id", F.col("clean_email").alias("recipient"), reason.alias("reason")
    )
    addressed = materialize(spark, addressed, "notifications")
    write_aside(spark, addressed.where("reason IS NOT NULL"), "undeliverable_notifications")
    return addressed.drop("reason")
