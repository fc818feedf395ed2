"""The orders of the retail, event-sourced and sales systems in one table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.operators.quality import customers_by_uid

COLUMNS = ["source", "order_id", "customer_id", "ordered_at", "status", "currency", "total", "lines"]


def common_status(status: Column) -> Column:
    """The retail name of a status that other systems name differently."""
    return F.when(status == "Draft", "Pending").when(status == "Confirmed", "Processing").otherwise(status)


def unified_orders(
    orders: DataFrame, lines: DataFrame, views: DataFrame, sales_orders: DataFrame, commands: DataFrame, shoppers: DataFrame
) -> DataFrame:
    """One row per order of each system, with one set of statuses and one customer key.

    ``views`` is the order read model and ``sales_orders`` the outcome of ``commands`` under the
    sales rules; sales orders that were never created are left out.  Retail orders name their
    customer by id, the others by uid.  The customer is null if ``shoppers`` lacks it.
    """
    products = lines.select("order_id", "product_id").distinct().groupBy("order_id").agg(F.count(F.lit(1)).alias("lines"))
    known = shoppers.select("customer_id", F.lit(True).alias("_known"))
    retail = (
        orders.select("order_id", "customer_id", "order_date", "status", "currency", "total")
        .join(products, "order_id", "left")
        .join(known, "customer_id", "left")
        .select(
            F.lit("retail").alias("source"),
            F.col("order_id").cast("string").alias("order_id"),
            F.when(F.col("_known"), F.col("customer_id")).alias("customer_id"),
            F.col("order_date").alias("ordered_at"),
            common_status(F.col("status")).alias("status"),
            "currency",
            "total",
            F.coalesce("lines", F.lit(0)).cast("int").alias("lines"),
        )
    )
    from_events = views.select(
        F.lit("events").alias("source"),
        F.col("id").alias("order_id"),
        F.lower("customer_id").alias("uid"),
        F.col("created_at").alias("ordered_at"),
        common_status(F.col("status")).alias("status"),
        F.lit(None).cast("string").alias("currency"),
        "total",
        F.size("items").alias("lines"),
    )
    created = commands.where(F.col("command") == "Create").groupBy("order_id").agg(F.min_by(F.struct("ts", "customer_id"), "seq").alias("c"))
    sales = sales_orders.join(created, "order_id").select(
        F.lit("sales").alias("source"),
        "order_id",
        F.lower("c.customer_id").alias("uid"),
        F.col("c.ts").alias("ordered_at"),
        common_status(F.col("status")).alias("status"),
        F.lit("USD").alias("currency"),
        "total",
        "lines",
    )
    named = from_events.unionByName(sales).join(customers_by_uid(shoppers), "uid", "left")
    return retail.unionByName(named.select(*COLUMNS))
