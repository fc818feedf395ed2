"""Catalogue jobs: categories, products, search, lookups and paging.

The category table is small, but no join here is hinted: Catalyst broadcasts it when
its measured size is under ``spark.sql.autoBroadcastJoinThreshold`` and falls back to a
shuffle join otherwise, so a grown category table cannot exhaust executor memory.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _category_names(categories: DataFrame) -> DataFrame:
    return categories.select("category_id", F.col("name").alias("category_name"))


def active_categories(categories: DataFrame) -> DataFrame:
    """Active categories ordered by name (binary), then id."""
    return (
        categories.filter(F.col("is_active"))
        .select("category_id", "name", "description")
        .orderBy("name", "category_id")
    )


def active_products(products: DataFrame, categories: DataFrame, category_id=None) -> DataFrame:
    """Active products with their category name, optionally within one category.

    The category's own active flag is ignored; products of a missing category drop out.
    """
    cond = F.col("is_active")
    if category_id is not None:
        cond = cond & (F.col("category_id") == F.lit(category_id))
    return (
        products.filter(cond)
        .join(_category_names(categories), "category_id")
        .select("product_id", "name", "sku", "price", "category_id", "category_name")
        .orderBy("name", "product_id")
    )


def low_stock_products(products: DataFrame, categories: DataFrame, threshold: int = 10) -> DataFrame:
    """Active products with stock at or below the threshold, lowest stock first."""
    return (
        products.filter(F.col("is_active") & (F.col("stock") <= threshold))
        .join(_category_names(categories), "category_id")
        .select("product_id", "name", "stock", "category_name")
        .orderBy("stock", "product_id")
    )


def search_products(products: DataFrame, categories: DataFrame, term: str) -> DataFrame:
    """Active products whose name, description or SKU contains ``term`` literally.

    ``contains`` is a plain substring test, so characters such as ``.`` or ``*`` in the
    term have no special meaning.  Null fields do not match.
    """
    t = F.lit(term)
    hit = (
        F.coalesce(F.col("name").contains(t), F.lit(False))
        | F.coalesce(F.col("description").contains(t), F.lit(False))
        | F.coalesce(F.col("sku").contains(t), F.lit(False))
    )
    return (
        products.filter(F.col("is_active") & hit)
        .join(_category_names(categories), "category_id")
        .select("product_id", "name", "sku", "category_name")
        .orderBy("name", "product_id")
    )


def product_catalog(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Every product with an in-stock flag and its category (null when missing)."""
    return products.join(_category_names(categories), "category_id", "left").select(
        "product_id",
        "uid",
        "name",
        "price",
        "stock",
        (F.col("stock") > 0).alias("is_in_stock"),
        "category_id",
        "category_name",
    )


def category_product_counts(
    categories: DataFrame, products: DataFrame, active_only: bool = True
) -> DataFrame:
    """Products per category, zero included; products of missing categories are not counted."""
    p = products.filter(F.col("is_active")) if active_only else products
    counts = p.groupBy("category_id").agg(F.count(F.lit(1)).alias("products"))
    return categories.join(counts, "category_id", "left").select(
        "category_id", "name", F.coalesce(F.col("products"), F.lit(0)).alias("products")
    )


def categories_with_products(categories: DataFrame, products: DataFrame) -> DataFrame:
    """Each category with its active products nested, sorted by product id."""
    nested = (
        products.filter(F.col("is_active"))
        .groupBy("category_id")
        .agg(F.array_sort(F.collect_list(F.struct("product_id", "name", "price"))).alias("products"))
    )
    empty = F.array().cast("array<struct<product_id:bigint,name:string,price:decimal(18,2)>>")
    return categories.join(nested, "category_id", "left").select(
        "category_id", "name", F.coalesce(F.col("products"), empty).alias("products")
    )


def lookup_by_sku(keys: DataFrame, products: DataFrame, categories: DataFrame) -> DataFrame:
    """Resolve a column ``sku`` of lookup keys against products, with category.

    Matching is exact; a SKU held by two products gives two rows and a miss one row of
    nulls.
    """
    prods = products.select("sku", "product_id", "name", "category_id").join(
        _category_names(categories), "category_id", "left"
    )
    return keys.select("sku").join(prods, "sku", "left").select(
        "sku", "product_id", "name", "category_name"
    )


def paginate(
    df: DataFrame,
    page: int,
    size: int,
    order: Sequence[Column],
    where: Column | None = None,
    columns: Sequence[str] = (),
) -> DataFrame:
    """A 1-based page of ``df`` under ``order`` with the total count and page metadata.

    ``orderBy().offset().limit()`` plans as a top-k per task, so only ``page * size``
    rows per task reach the final merge.  The one-row count is joined by broadcast.
    """
    rows = df.filter(where) if where is not None else df
    first = (page - 1) * size
    paged = rows.orderBy(*order).offset(first).limit(size)
    w = Window.orderBy(*order)
    paged = paged.withColumn("position", (F.row_number().over(w) + F.lit(first)).cast("int"))
    total = rows.agg(F.count(F.lit(1)).alias("total_count")).select(
        F.lit(1).alias("_k"),
        "total_count",
        F.ceil(F.col("total_count") / F.lit(size)).cast("int").alias("total_pages"),
    )
    out = paged.withColumn("_k", F.lit(1)).join(F.broadcast(total), "_k")
    return out.select(
        "position",
        *columns,
        "total_count",
        "total_pages",
        F.lit(page > 1).alias("has_previous"),
        (F.lit(page) < F.col("total_pages")).alias("has_next"),
    ).orderBy("position")


# SQL restatements of the listing jobs, used to cross-check them on a second engine.
ACTIVE_CATEGORIES_SQL = """
SELECT category_id, name, description FROM categories WHERE is_active
"""

ACTIVE_PRODUCTS_SQL = """
SELECT p.product_id, p.name, p.sku, p.price, p.category_id, c.name AS category_name
FROM products p JOIN categories c ON c.category_id = p.category_id
WHERE p.is_active
"""

LOW_STOCK_PRODUCTS_SQL = """
SELECT p.product_id, p.name, p.stock, c.name AS category_name
FROM products p JOIN categories c ON c.category_id = p.category_id
WHERE p.is_active AND p.stock <= 10
"""

SEARCH_PRODUCTS_SQL = """
SELECT p.product_id, p.name, p.sku, c.name AS category_name
FROM products p JOIN categories c ON c.category_id = p.category_id
WHERE p.is_active AND (coalesce(contains(p.name, 'Bottle'), false)
   OR coalesce(contains(p.description, 'Bottle'), false) OR coalesce(contains(p.sku, 'Bottle'), false))
"""

PRODUCT_CATALOG_SQL = """
SELECT p.product_id, p.uid, p.name, p.price, p.stock, p.stock > 0 AS is_in_stock, p.category_id,
       c.name AS category_name
FROM products p LEFT JOIN categories c ON c.category_id = p.category_id
"""

CATEGORY_PRODUCT_COUNTS_SQL = """
SELECT c.category_id, c.name, count(p.product_id) AS products
FROM categories c LEFT JOIN products p ON p.category_id = c.category_id AND p.is_active
GROUP BY c.category_id, c.name
"""

CATEGORIES_WITH_PRODUCTS_SQL = """
SELECT c.category_id, c.name,
       coalesce(list({'product_id': p.product_id, 'name': p.name, 'price': p.price} ORDER BY p.product_id)
                  FILTER (WHERE p.product_id IS NOT NULL), []) AS products
FROM categories c LEFT JOIN products p ON p.category_id = c.category_id AND p.is_active
GROUP BY c.category_id, c.name
"""

PAGINATE_SQL = """
WITH p AS (SELECT product_id, price, row_number() OVER (ORDER BY price DESC, product_id) AS position
           FROM products WHERE is_active),
n AS (SELECT count(*) AS total_count FROM p)
SELECT CAST(position AS INTEGER) AS position, product_id, price, total_count,
       CAST(ceil(total_count / 25) AS INTEGER) AS total_pages, true AS has_previous,
       3 < CAST(ceil(total_count / 25) AS INTEGER) AS has_next
FROM p, n WHERE position BETWEEN 51 AND 75
"""
