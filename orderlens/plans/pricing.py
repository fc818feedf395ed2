"""Pricing jobs over the shop tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderlens.operators import pricing
from orderlens.sources.tables import Tables


def tax_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return pricing.tax_by_country(t.shop_orders, t.order_lines, t.addresses)


def apply_coupons(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return pricing.apply_coupons(t.shop_orders, t.order_lines, t.coupons)


def price_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return pricing.price_orders(
        t.shop_orders, t.order_lines, t.shoppers, t.addresses, t.coupons
    )


def free_shipping(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return pricing.free_shipping(t.shop_orders, t.order_lines, t.shoppers, threshold="100.00")


def sum_money(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pricing.sum_money(Tables(spark, tables_dir).shop_orders)


def create_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pricing.create_orders(Tables(spark, tables_dir).order_commands)
