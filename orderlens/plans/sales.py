"""Sales analysis over the shop tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderlens.operators import lifecycle, recommend, sales, unified
from orderlens.plans.eventlog import project_order_views
from orderlens.sources.sinks import materialize
from orderlens.sources.tables import Tables


def sales_facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fact table is written, and read back as the result."""
    t = Tables(spark, tables_dir)
    return materialize(spark, sales.sales_facts(t.shop_orders, t.order_lines, t.products, t.addresses), "sales_facts")


def monthly_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return sales.monthly_report(t.shop_orders, t.order_lines)


def customer_cohorts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales.customer_cohorts(Tables(spark, tables_dir).shop_orders)


def products_bought_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return sales.products_bought_together(t.shop_orders, t.order_lines)


def customer_value_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales.customer_value_scores(Tables(spark, tables_dir).shop_orders)


def restock_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return sales.restock_plan(t.products, t.shop_orders, t.order_lines)


def recommend_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten suggestions per customer, learned from the orders before October 2025."""
    t = Tables(spark, tables_dir)
    return recommend.recommend_products(t.shop_orders, t.order_lines, t.products, until="2025-10-01 00:00:00")


def unified_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The orders of all three systems are written as one table and returned."""
    t = Tables(spark, tables_dir)
    folded = materialize(spark, lifecycle.fold_commands(t.order_commands, lifecycle.SalesRules), "sales_lifecycle")
    sales_orders, views = lifecycle.order_rows(folded, with_payment=False), project_order_views(spark, tables_dir)
    return materialize(spark, unified.unified_orders(t.shop_orders, t.order_lines, views, sales_orders, t.order_commands, t.shoppers), "unified_orders")
