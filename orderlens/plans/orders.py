"""Order jobs over the shop tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.operators import orders as ops
from orderlens.sources.sinks import write_aside
from orderlens.sources.tables import Tables


def customer_order_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.customer_order_stats(Tables(spark, tables_dir).shop_orders)


def merge_order_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.merge_order_lines(Tables(spark, tables_dir).order_lines)


def order_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return ops.order_totals(t.shop_orders, t.order_lines)


def reconcile_order_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return ops.reconcile_order_totals(t.shop_orders, t.order_lines)


def total_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.total_revenue(
        Tables(spark, tables_dir).shop_orders,
        start="2025-04-01 00:00:00",
        end="2025-09-30 23:59:59.999999",
    )


def high_value_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.high_value_orders(Tables(spark, tables_dir).shop_orders)


def orders_in_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.orders_in_period(
        Tables(spark, tables_dir).shop_orders,
        "2025-06-01 00:00:00",
        "2025-06-30 23:59:59.999999",
    )


def orders_by_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return ops.orders_by_status(t.shop_orders, t.shoppers, t.order_lines, status="Shipped")


def pending_payment_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return ops.pending_payment_orders(t.shop_orders, t.shoppers)


def orders_by_customer(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return ops.orders_by_customer(t.shop_orders, t.order_lines)


def order_summaries(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return ops.order_summaries(t.shop_orders, t.shoppers, t.order_lines)


def order_details(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return ops.order_details(t.shop_orders, t.shoppers, t.addresses, t.order_lines, t.products)


def recent_orders_per_customer(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.recent_orders_per_customer(Tables(spark, tables_dir).shop_orders, k=10)


def check_fulfilment(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return ops.check_fulfilment(t.order_lines, t.products, t.shop_orders)


def segment_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Standard segments: pending, high value (1000 USD), the busiest customer's high-value
    orders, orders of the last 30 days before 2026-01-01, and pending but not high value."""
    heads = Tables(spark, tables_dir).shop_orders
    busiest = (
        heads.groupBy("customer_id")
        .agg(F.count(F.lit(1)).alias("n"))
        .orderBy(F.col("n").desc(), F.col("customer_id"))
        .limit(1)
        .select("customer_id", F.lit(True).alias("_chosen"))
    )
    tagged = heads.join(F.broadcast(busiest), "customer_id", "left")
    as_of = F.lit("2026-01-01 00:00:00").cast("timestamp")
    pending = F.coalesce(F.col("status").isin("Pending", "Processing"), F.lit(False))
    high = F.coalesce(
        (F.col("currency") == "USD") & (F.col("total") >= F.lit("1000.00").cast("decimal(18,2)")),
        F.lit(False),
    )
    segments = {
        "pending": pending,
        "high_value": high,
        "customer_high_value": high & F.coalesce(F.col("_chosen"), F.lit(False)),
        "recent": (F.col("order_date") >= as_of - F.expr("INTERVAL 30 DAYS"))
        & (F.col("order_date") <= as_of),
        "pending_not_high": pending & ~high,
    }
    return ops.segment_orders(tagged, segments)


def sales_order_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return ops.sales_order_documents(t.shop_orders, t.order_lines, t.addresses)


def flatten_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Line table of the order documents; the header table is written aside."""
    headers, lines = ops.flatten_orders(sales_order_documents(spark, tables_dir))
    write_aside(spark, headers, "order_headers")
    return lines


def daily_revenue_by_currency(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.daily_revenue_by_currency(Tables(spark, tables_dir).shop_orders)


def product_sales_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return ops.product_sales_ranking(t.order_lines, t.shop_orders, t.products, t.categories)


def refund_rate_by_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return ops.refund_rate_by_product(t.order_lines, t.shop_orders, t.products)
