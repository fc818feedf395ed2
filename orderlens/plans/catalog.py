"""Catalogue and customer jobs over the shop tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.operators import catalog, customers, maintenance
from orderlens.sources.sinks import write_aside
from orderlens.sources.tables import Tables


def active_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    return catalog.active_categories(Tables(spark, tables_dir).categories)


def active_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return catalog.active_products(t.products, t.categories)


def low_stock_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return catalog.low_stock_products(t.products, t.categories, threshold=10)


def search_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return catalog.search_products(t.products, t.categories, term="Bottle")


def product_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return catalog.product_catalog(t.products, t.categories)


def category_product_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return catalog.category_product_counts(t.categories, t.products, active_only=True)


def categories_with_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return catalog.categories_with_products(t.categories, t.products)


def paginate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Page 3 of 25 active products, most expensive first."""
    products = Tables(spark, tables_dir).products
    return catalog.paginate(
        products,
        page=3,
        size=25,
        order=[F.col("price").desc(), F.col("product_id")],
        where=F.col("is_active"),
        columns=["product_id", "price"],
    )


def active_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customers.active_customers(Tables(spark, tables_dir).shoppers)


def vip_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customers.vip_customers(Tables(spark, tables_dir).shoppers)


def customer_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customers.customer_profiles(Tables(spark, tables_dir).shoppers, as_of="2026-01-01")


def customers_with_addresses(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return customers.customers_with_addresses(t.shoppers, t.addresses)


def default_addresses(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return customers.default_addresses(t.shoppers, t.addresses)


def customers_with_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return customers.customers_with_orders(t.shoppers, t.shop_orders, t.order_lines)


def customer_360(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return customers.customer_360(t.shoppers, t.addresses, t.shop_orders, t.order_lines, as_of="2026-01-01")


def merge_duplicate_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The next snapshots of customers, orders and addresses are written aside."""
    t = Tables(spark, tables_dir)
    report, snapshots = maintenance.merge_duplicate_customers(t.shoppers, t.shop_orders, t.addresses)
    for name, rows in snapshots.items():
        write_aside(spark, rows, f"{name}_after_merge")
    return report
