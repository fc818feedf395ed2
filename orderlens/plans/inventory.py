"""Inventory jobs over the shop tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderlens.operators import inventory
from orderlens.sources.tables import Tables


def stock_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return inventory.stock_ledger(t.products, t.order_lines, t.shop_orders)


def stock_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return inventory.stock_alerts(stock_ledger(spark, tables_dir))


def price_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return inventory.price_changes(t.order_lines, t.products)
