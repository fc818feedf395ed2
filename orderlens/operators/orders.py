"""Retail order jobs: line merging, totals, revenue and order listings.

Orders and their lines are joined on ``order_id``.  Line aggregates are computed per
order before the join, so each side shuffles once on the same key and the join reuses
that partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.functions.columns import full_name, round_money

# Bands per doubling of revenue in which products are ranked.
REVENUE_BANDS = 8
TAX_RATE = "0.15"  # retail and sales tax: 15% of the subtotal before discount


def distinct_lines(
    lines: DataFrame, columns: Sequence[str] | None = None, by: Sequence[str] | None = ("order_id",)
) -> DataFrame:
    """Drop repeated copies of a line; copies share line_id and every other column.

    Only ``columns`` (with order_id and line_id) are read.  The lines are spread once by
    ``by`` (the order id): the distinct and every later per-order step -- merging
    repeated adds, subtotals, the join with the order header -- then run on that one
    partitioning instead of shuffling again for each.  ``by=None`` leaves the
    partitioning to the next step (a job keyed by product, say).
    """
    if columns is not None:
        lines = lines.select(*dict.fromkeys(["order_id", "line_id", *columns]))
    if by:
        lines = lines.repartition(*by)
    return lines.distinct()


def merge_order_lines(lines: DataFrame, names: bool = True) -> DataFrame:
    """Collapse repeated adds of a product within an order.

    Quantities add up; name and price come from the earliest line by added_at, then
    line_id.  Grouped on the lines' order partitioning, so a best-selling product is
    spread over all orders and never gathers in one task.  ``names=False`` leaves the
    product name out, so jobs that only need money never read it from storage.
    """
    picked = ["product_name", "unit_price", "line_id"] if names else ["unit_price", "line_id"]
    first = F.min_by(F.struct(*picked), F.struct("added_at", "line_id"))
    kept = distinct_lines(
        lines, ["product_id", "unit_price", "quantity", "added_at", *(["product_name"] if names else [])]
    )
    merged = kept.groupBy("order_id", "product_id").agg(
        F.sum(F.col("quantity").cast("bigint")).alias("quantity"), first.alias("_first")
    )
    return merged.select(
        "order_id",
        "product_id",
        *([F.col("_first.product_name").alias("product_name")] if names else []),
        F.col("_first.unit_price").alias("unit_price"),
        "quantity",
        F.col("_first.line_id").alias("first_line_id"),
    )


def line_subtotals(lines: DataFrame) -> DataFrame:
    """Per order: unrounded subtotal of merged lines and the number of merged lines."""
    merged = merge_order_lines(lines, names=False)
    return merged.groupBy("order_id").agg(
        F.sum(F.col("unit_price") * F.col("quantity")).alias("subtotal_raw"),
        F.count(F.lit(1)).cast("int").alias("lines"),
    )


def order_totals(
    orders: DataFrame, lines: DataFrame, tax_rate: str = TAX_RATE, stored: Sequence[str] = ()
) -> DataFrame:
    """Recompute subtotal, tax and total per order from merged lines and stored discount.

    Tax is taken on the subtotal before discount; each figure is rounded half-up once.
    The order's own columns named in ``stored`` follow as ``stored_<name>``.
    """
    sums = line_subtotals(lines)
    heads = orders.select(
        "order_id", "discount", *[F.col(name).alias(f"stored_{name}") for name in stored]
    )
    joined = heads.join(sums, "order_id", "left")
    sub = F.coalesce(F.col("subtotal_raw"), F.lit(0).cast("decimal(38,2)"))
    disc = F.coalesce(F.col("discount"), F.lit(0).cast("decimal(18,2)"))
    tax = sub * F.lit(tax_rate).cast("decimal(3,2)")
    return joined.select(
        "order_id",
        round_money(sub).alias("subtotal"),
        round_money(tax).alias("tax"),
        disc.alias("discount"),
        round_money(sub + tax - disc).alias("total"),
        F.coalesce(F.col("lines"), F.lit(0)).alias("lines"),
        *[f"stored_{name}" for name in stored],
    )


def reconcile_order_totals(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Orders whose stored money columns disagree with the recomputed ones."""
    money = ["subtotal", "tax", "total"]
    j = order_totals(orders, lines, stored=money).filter(F.col("order_id").isNotNull())
    checks = [
        *[F.when(~F.col(f"stored_{name}").eqNullSafe(F.col(name)), F.lit(name)) for name in money],
        F.when(F.col("discount") > F.col("subtotal"), F.lit("discount")),
    ]
    out = j.select(
        "order_id",
        "stored_total",
        F.col("total").alias("computed_total"),
        F.array_compact(F.array(*checks)).alias("mismatch"),
    )
    return out.filter(F.size("mismatch") > 0)


def customer_order_stats(orders: DataFrame) -> DataFrame:
    """Per customer: order count, revenue, average order value and last order date.

    Every row counts and currency is ignored, as in the shop's statistics view.
    """
    return orders.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("order_count"),
        F.sum("total").alias("total_revenue"),
        round_money(F.avg("total")).alias("average_order_value"),
        F.max("order_date").alias("last_order_date"),
    )


def _bounded(col: Column, start, end) -> Column:
    cond = F.lit(True)
    if start is not None:
        cond = cond & (col >= F.lit(start).cast("timestamp"))
    if end is not None:
        cond = cond & (col <= F.lit(end).cast("timestamp"))
    return cond


def total_revenue(orders: DataFrame, start=None, end=None) -> DataFrame:
    """Revenue of Shipped or Delivered orders with order_date in [start, end]."""
    kept = orders.filter(F.col("status").isin("Shipped", "Delivered") & _bounded(F.col("order_date"), start, end))
    return kept.agg(
        F.coalesce(F.sum("total"), F.lit(0)).cast("decimal(38,2)").alias("revenue"),
        F.count(F.lit(1)).alias("orders"),
    )


def high_value_orders(orders: DataFrame, minimum: str = "1000.00", currency: str = "USD") -> DataFrame:
    """Orders with total >= minimum in the given currency; other currencies never match."""
    return orders.filter(
        (F.col("currency") == currency) & (F.col("total") >= F.lit(minimum).cast("decimal(18,2)"))
    ).select("order_id", "customer_id", "total", "currency")


def orders_in_period(orders: DataFrame, start, end) -> DataFrame:
    """Orders with order_date in the closed period [start, end], newest first."""
    return (
        orders.filter(_bounded(F.col("order_date"), start, end))
        .select("order_id", "customer_id", "order_date", "status", "total")
        .orderBy(F.col("order_date").desc(), F.col("order_id"))
    )


def _line_counts(lines: DataFrame) -> DataFrame:
    return distinct_lines(lines, []).groupBy("order_id").agg(F.count(F.lit(1)).alias("lines"))


def orders_by_status(
    orders: DataFrame, shoppers: DataFrame, lines: DataFrame, status: str = "Shipped"
) -> DataFrame:
    """Orders in one status with customer name and number of lines, newest first."""
    picked = orders.filter(F.col("status") == status)
    cust = shoppers.select(
        "customer_id", full_name(F.col("first_name"), F.col("last_name")).alias("customer_name")
    )
    out = picked.join(cust, "customer_id").join(_line_counts(lines), "order_id", "left")
    return out.select(
        "order_id",
        "order_date",
        "customer_id",
        "customer_name",
        F.coalesce(F.col("lines"), F.lit(0)).alias("lines"),
        "total",
    ).orderBy(F.col("order_date").desc(), F.col("order_id"))


def pending_payment_orders(orders: DataFrame, shoppers: DataFrame) -> DataFrame:
    """Orders whose payment is still Pending, cancelled ones included, oldest first."""
    picked = orders.filter(F.col("payment_status") == "Pending")
    cust = shoppers.select("customer_id", F.col("email").alias("customer_email"))
    return (
        picked.join(cust, "customer_id")
        .select("order_id", "order_date", "status", "customer_id", "customer_email", "total")
        .orderBy("order_date", "order_id")
    )


def _nested_lines(lines: DataFrame, fields: list) -> DataFrame:
    """Per order: distinct lines as an array of structs sorted by line_id."""
    return distinct_lines(lines, fields).groupBy("order_id").agg(
        F.array_sort(F.collect_list(F.struct(*fields))).alias("items")
    )


def orders_by_customer(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Every order row with its lines nested, by customer then newest first."""
    items = _nested_lines(lines, ["line_id", "product_id", "quantity", "unit_price"])
    empty = F.array().cast(
        "array<struct<line_id:bigint,product_id:bigint,quantity:int,unit_price:decimal(18,2)>>"
    )
    return (
        orders.select("customer_id", "order_id", "order_date", "status", "total")
        .join(items, "order_id", "left")
        .select(
            "customer_id", "order_id", "order_date", "status", "total",
            F.coalesce(F.col("items"), empty).alias("items"),
        )
        .orderBy(F.col("customer_id"), F.col("order_date").desc(), F.col("order_id"))
    )


def order_summaries(orders: DataFrame, shoppers: DataFrame, lines: DataFrame) -> DataFrame:
    """Order headers with customer uid and name and the number of distinct lines."""
    heads = orders.select("order_id", "order_number", "status", "customer_id", "total")
    cust = shoppers.select(
        "customer_id",
        F.col("uid").alias("customer_uid"),
        full_name(F.col("first_name"), F.col("last_name")).alias("customer_name"),
    )
    counts = distinct_lines(lines, []).groupBy("order_id").agg(F.count(F.lit(1)).alias("item_count"))
    return (
        heads.join(cust, "customer_id", "left")
        .join(counts, "order_id", "left")
        .select(
            "order_id", "order_number", "status", "customer_uid", "customer_name", "total",
            F.coalesce(F.col("item_count"), F.lit(0)).alias("item_count"),
        )
    )


def order_details(
    orders: DataFrame,
    shoppers: DataFrame,
    addresses: DataFrame,
    lines: DataFrame,
    products: DataFrame,
) -> DataFrame:
    """Each order with customer, optional shipping address and priced items."""
    dl = distinct_lines(lines, ["product_id", "quantity", "unit_price"]).join(
        products.select("product_id", "sku"), "product_id", "left"
    )
    items = dl.groupBy("order_id").agg(
        F.array_sort(
            F.collect_list(
                F.struct(
                    "line_id", "product_id", "sku", "quantity", "unit_price",
                    round_money(F.col("unit_price") * F.col("quantity")).alias("line_total"),
                )
            )
        ).alias("items")
    )
    cust = shoppers.select(
        "customer_id", full_name(F.col("first_name"), F.col("last_name")).alias("customer_name")
    )
    addr = addresses.select(
        F.col("address_id").alias("shipping_address_id"), "street", "city", "country"
    )
    empty = F.array().cast(
        "array<struct<line_id:bigint,product_id:bigint,sku:string,quantity:int,"
        "unit_price:decimal(18,2),line_total:decimal(18,2)>>"
    )
    return (
        orders.join(cust, "customer_id")
        .join(addr, "shipping_address_id", "left")
        .join(items, "order_id", "left")
        .select(
            "order_id", "customer_name", "street", "city", "country",
            F.coalesce(F.col("items"), empty).alias("items"),
        )
    )


def recent_orders_per_customer(orders: DataFrame, k: int = 10) -> DataFrame:
    """The k newest orders of every customer.

    ``row_number() <= k`` over a per-customer window is planned with a group limit
    (WindowGroupLimit), so each task keeps only k rows per customer before the shuffle.
    """
    from pyspark.sql import Window

    w = Window.partitionBy("customer_id").orderBy(
        F.col("order_date").desc(), F.col("order_id").desc()
    )
    ranked = orders.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
    return ranked.select(
        "customer_id", F.col("rank").cast("int").alias("rank"), "order_id", "order_date", "status"
    )


def check_fulfilment(lines: DataFrame, products: DataFrame, orders: DataFrame) -> DataFrame:
    """Whether current stock covers each merged line of Pending orders, and whole orders."""
    pending = orders.filter(F.col("status") == "Pending").select("order_id").distinct()
    merged = merge_order_lines(lines, names=False).join(pending, "order_id", "left_semi")
    judged = merged.join(products.select("product_id", "stock"), "product_id", "left").select(
        "order_id",
        "product_id",
        "quantity",
        "stock",
        F.coalesce(F.col("stock") >= F.col("quantity"), F.lit(False)).alias("can_fulfil"),
    )
    # The order flag is a pre-aggregated (map-side combined) bool_and joined back, not a
    # window: a window would hold a very large order in one task, the join can be split.
    per_order = judged.groupBy("order_id").agg(F.bool_and("can_fulfil").alias("order_can_fulfil"))
    return judged.join(per_order, "order_id")


def segment_orders(
    orders: DataFrame,
    segments: dict[str, Column],
) -> DataFrame:
    """Tag every order row with named boolean predicates in one pass.

    Each predicate is made two-valued: a null result counts as false.
    """
    flags = [F.coalesce(p, F.lit(False)).alias(name) for name, p in segments.items()]
    return orders.select("order_id", *flags)


def sales_order_documents(orders: DataFrame, lines: DataFrame, addresses: DataFrame) -> DataFrame:
    """Nested order documents: money as (amount, currency), the shipping address and
    the merged items with line totals, sorted by first line."""
    merged = merge_order_lines(lines)
    items = merged.groupBy("order_id").agg(
        F.array_sort(
            F.collect_list(
                F.struct(
                    "first_line_id", "product_id", "product_name", "quantity", "unit_price",
                    (F.col("unit_price") * F.col("quantity")).alias("line_total"),
                )
            )
        ).alias("_items")
    )
    addr = addresses.select(
        F.col("address_id").alias("shipping_address_id"),
        F.struct("street", "city", "state", "zip_code", "country").alias("shipping_address"),
    )
    item_type = (
        "array<struct<product_id:bigint,product_name:string,quantity:bigint,"
        "unit_price:decimal(18,2),line_total:decimal(38,2)>>"
    )
    arr = F.transform(
        "_items",
        lambda i: F.struct(*[i[f].alias(f) for f in ["product_id", "product_name", "quantity", "unit_price", "line_total"]]),
    )
    return (
        orders.join(addr, "shipping_address_id", "left")
        .join(items, "order_id", "left")
        .select(
            "order_id",
            "status",
            F.struct(F.col("total").alias("amount"), F.col("currency").alias("currency")).alias("total"),
            "shipping_address",
            F.coalesce(arr, F.array().cast(item_type)).alias("items"),
        )
    )


def flatten_orders(documents: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split nested order documents into a header table and a line table.

    Lines keep their 0-based position, so nesting them again by position restores
    the documents.
    """
    headers = documents.select(
        "order_id",
        "status",
        F.col("total.amount").alias("total"),
        F.col("total.currency").alias("currency"),
        "shipping_address.*",
    )
    lines = documents.select(
        "order_id", F.col("total.currency").alias("currency"), F.posexplode("items").alias("position", "i")
    ).select(
        "order_id",
        F.col("position").cast("int").alias("position"),
        F.col("i.product_id").alias("product_id"),
        F.col("i.quantity").alias("quantity"),
        F.col("i.unit_price").alias("unit_price"),
        "currency",
    )
    return headers, lines



def refund_rate_by_product(lines: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    """Per product: units sold in orders that went out (Shipped, Delivered or later
    Refunded), units that came back through Refunded orders, and their ratio.

    Lines are merged per order first; the per-product sums are partial aggregates, so a
    best seller is combined inside every task before the shuffle.  The rate is null for
    a product with no units out.
    """
    out = orders.filter(F.col("status").isin("Shipped", "Delivered", "Refunded"))
    merged = merge_order_lines(lines, names=False).join(out.select("order_id", "status"), "order_id")
    refunded = F.col("status") == "Refunded"
    per_product = merged.groupBy("product_id").agg(
        F.sum("quantity").alias("sold_units"),
        F.sum(F.when(refunded, F.col("quantity")).otherwise(F.lit(0))).alias("refunded_units"),
    )
    return per_product.join(products.select("product_id", "name"), "product_id", "left").select(
        "product_id",
        "name",
        "sold_units",
        "refunded_units",
        F.when(F.col("sold_units") != 0, F.col("refunded_units") / F.col("sold_units")).alias("refund_rate"),
    )

# SQL restatements of the jobs above over tables named as in the shop schema; used to
# cross-check the DataFrame plans on a second engine.
CUSTOMER_ORDER_STATS_SQL = """
SELECT customer_id,
       count(*) AS order_count,
       sum(total) AS total_revenue,
       CAST(sign(CAST(sum(total * 100) AS BIGINT))
            * ((2 * abs(CAST(sum(total * 100) AS BIGINT)) + count(*)) // (2 * count(*))) / 100
            AS DECIMAL(18,2)) AS average_order_value,
       max(order_date) AS last_order_date
FROM shop_orders
GROUP BY customer_id
"""

HIGH_VALUE_ORDERS_SQL = """
SELECT order_id, customer_id, total, currency
FROM shop_orders
WHERE currency = 'USD' AND total >= 1000.00
"""

ORDERS_IN_PERIOD_SQL = """
SELECT order_id, customer_id, order_date, status, total
FROM shop_orders
WHERE order_date BETWEEN TIMESTAMPTZ '2025-06-01 00:00:00+00' AND TIMESTAMPTZ '2025-06-30 23:59:59.999999+00'
"""

PENDING_PAYMENT_ORDERS_SQL = """
SELECT o.order_id, o.order_date, o.status, o.customer_id, s.email AS customer_email, o.total
FROM shop_orders o JOIN shoppers s ON s.customer_id = o.customer_id
WHERE o.payment_status = 'Pending'
"""

ORDERS_BY_STATUS_SQL = """
SELECT o.order_id, o.order_date, o.customer_id, s.first_name || ' ' || s.last_name AS customer_name,
       coalesce(l.n, 0) AS lines, o.total
FROM shop_orders o
JOIN shoppers s ON s.customer_id = o.customer_id
LEFT JOIN (SELECT order_id, count(DISTINCT line_id) AS n FROM order_lines GROUP BY order_id) l
  ON l.order_id = o.order_id
WHERE o.status = 'Shipped'
"""

MERGE_ORDER_LINES_SQL = """
WITH d AS (SELECT DISTINCT * FROM order_lines),
r AS (SELECT *, row_number() OVER (PARTITION BY order_id, product_id ORDER BY added_at, line_id) AS rn FROM d)
SELECT order_id, product_id,
       max(CASE WHEN rn = 1 THEN product_name END) AS product_name,
       max(CASE WHEN rn = 1 THEN unit_price END) AS unit_price,
       sum(quantity) AS quantity,
       max(CASE WHEN rn = 1 THEN line_id END) AS first_line_id
FROM r GROUP BY order_id, product_id
"""

ORDER_TOTALS_SQL = """
WITH d AS (SELECT DISTINCT * FROM order_lines),
r AS (SELECT *, row_number() OVER (PARTITION BY order_id, product_id ORDER BY added_at, line_id) AS rn FROM d),
m AS (SELECT order_id, product_id, max(CASE WHEN rn = 1 THEN unit_price END) AS price, sum(quantity) AS qty
      FROM r GROUP BY order_id, product_id),
s AS (SELECT order_id, sum(price * qty) AS sub, count(*) AS lines FROM m GROUP BY order_id),
o AS (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC NULLS LAST, total DESC) AS rn
      FROM shop_orders)
SELECT o.order_id,
       CAST(round(coalesce(s.sub, 0), 2) AS DECIMAL(18,2)) AS subtotal,
       CAST(round(coalesce(s.sub, 0) * 0.15, 2) AS DECIMAL(18,2)) AS tax,
       coalesce(o.discount, 0) AS discount,
       CAST(round(coalesce(s.sub, 0) * 1.15 - coalesce(o.discount, 0), 2) AS DECIMAL(18,2)) AS total,
       CAST(coalesce(s.lines, 0) AS INTEGER) AS lines
FROM o LEFT JOIN s ON s.order_id = o.order_id
WHERE o.rn = 1
"""

TOTAL_REVENUE_SQL = """
SELECT CAST(coalesce(sum(total), 0) AS DECIMAL(38,2)) AS revenue, count(*) AS orders
FROM (SELECT order_id, total,
             row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC NULLS LAST, total DESC) AS rn
      FROM shop_orders
      WHERE status IN ('Shipped', 'Delivered')
        AND order_date BETWEEN TIMESTAMPTZ '2025-04-01 00:00:00+00' AND TIMESTAMPTZ '2025-09-30 23:59:59.999999+00')
WHERE rn = 1
"""

RECENT_ORDERS_PER_CUSTOMER_SQL = """
WITH o AS (SELECT order_id, arg_max(customer_id, order_date) AS customer_id,
                  arg_max(status, order_date) AS status, max(order_date) AS order_date
           FROM shop_orders GROUP BY order_id),
r AS (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY order_date DESC, order_id DESC) AS rank FROM o)
SELECT customer_id, CAST(rank AS INTEGER) AS rank, order_id, order_date, status FROM r WHERE rank <= 10
"""


def daily_revenue_by_currency(orders: DataFrame, statuses=("Shipped", "Delivered")) -> DataFrame:
    """Revenue and order count per UTC day and currency, never mixing currencies."""
    kept = orders.filter(F.col("status").isin(*statuses))
    return kept.groupBy(F.to_date("order_date").alias("day"), "currency").agg(
        F.sum("total").alias("revenue"), F.count(F.lit(1)).alias("orders")
    )


def product_sales_ranking(
    lines: DataFrame, orders: DataFrame, products: DataFrame, categories: DataFrame
) -> DataFrame:
    """Units and revenue per product over merged lines of orders that were neither
    cancelled nor refunded, ranked by revenue within each category (1 = best).

    Products are ranked within bands of similar revenue, and a band's ranks start after the
    products of the bands above it, so a large category is not ranked in one task.
    """
    from pyspark.sql import Window

    live = orders.filter(~F.col("status").isin("Cancelled", "Refunded")).select("order_id")
    merged = merge_order_lines(lines, names=False).join(live, "order_id", "left_semi")
    sold = merged.groupBy("product_id").agg(
        F.sum("quantity").alias("units"), F.sum(F.col("unit_price") * F.col("quantity")).alias("revenue")
    )
    named = sold.join(products.select("product_id", "name", "category_id"), "product_id", "left").join(
        categories.select("category_id", F.col("name").alias("category_name")), "category_id", "left"
    )
    band = F.floor(F.log2(F.greatest(F.col("revenue"), F.lit(1)).cast("double")) * REVENUE_BANDS).alias("band")
    named = named.select("*", band)
    above = Window.partitionBy("category_id").orderBy(F.desc("band")).rowsBetween(Window.unboundedPreceding, -1)
    bands = named.groupBy("category_id", "band").agg(F.count(F.lit(1)).alias("n")).select(
        F.col("category_id").alias("_category"), F.col("band").alias("_band"), F.coalesce(F.sum("n").over(above), F.lit(0)).alias("_above")
    )
    w = Window.partitionBy("category_id", "band").orderBy(F.col("revenue").desc(), F.col("product_id"))
    ranked = named.withColumn("_within", F.rank().over(w))
    return ranked.join(bands, F.col("category_id").eqNullSafe(F.col("_category")) & (F.col("band") == F.col("_band"))).select(
        "category_id", "category_name", "product_id", "name", "units",
        F.col("revenue").cast("decimal(38,2)").alias("revenue"),
        (F.col("_above") + F.col("_within")).cast("int").alias("rank"),
    )


DAILY_REVENUE_BY_CURRENCY_SQL = """
WITH r AS (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC NULLS LAST, total DESC) AS rn
           FROM shop_orders WHERE status IN ('Shipped', 'Delivered'))
SELECT CAST(order_date AT TIME ZONE 'UTC' AS DATE) AS day, currency, sum(total) AS revenue, count(*) AS orders
FROM r WHERE rn = 1 GROUP BY 1, 2
"""

PRODUCT_SALES_RANKING_SQL = """
WITH o AS (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC NULLS LAST, total DESC) AS rn
           FROM shop_orders),
live AS (SELECT order_id FROM o WHERE rn = 1 AND status NOT IN ('Cancelled', 'Refunded')),
d AS (SELECT DISTINCT * FROM order_lines),
r AS (SELECT *, row_number() OVER (PARTITION BY order_id, product_id ORDER BY added_at, line_id) AS k FROM d),
m AS (SELECT order_id, product_id, max(CASE WHEN k = 1 THEN unit_price END) AS price, sum(quantity) AS qty
      FROM r WHERE order_id IN (SELECT order_id FROM live) GROUP BY order_id, product_id),
s AS (SELECT product_id, sum(qty) AS units, sum(price * qty) AS revenue FROM m GROUP BY product_id)
SELECT p.category_id, c.name AS category_name, s.product_id, p.name, s.units,
       CAST(s.revenue AS DECIMAL(38,2)) AS revenue,
       CAST(rank() OVER (PARTITION BY p.category_id ORDER BY s.revenue DESC, s.product_id) AS INTEGER) AS rank
FROM s LEFT JOIN products p ON p.product_id = s.product_id
LEFT JOIN categories c ON c.category_id = p.category_id
"""

RECONCILE_ORDER_TOTALS_SQL = """
WITH d AS (SELECT DISTINCT * FROM order_lines),
r AS (SELECT *, row_number() OVER (PARTITION BY order_id, product_id ORDER BY added_at, line_id) AS k FROM d),
m AS (SELECT order_id, product_id, max(CASE WHEN k = 1 THEN unit_price END) AS price, sum(quantity) AS qty
      FROM r GROUP BY order_id, product_id),
s AS (SELECT order_id, sum(price * qty) AS sub FROM m GROUP BY order_id),
o AS (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC NULLS LAST, total DESC) AS rn
      FROM shop_orders),
c AS (SELECT o.order_id, o.subtotal AS s_sub, o.tax AS s_tax, o.total AS s_total, coalesce(o.discount, 0) AS disc,
             CAST(round(coalesce(s.sub, 0), 2) AS DECIMAL(18,2)) AS sub,
             CAST(round(coalesce(s.sub, 0) * 0.15, 2) AS DECIMAL(18,2)) AS tax,
             CAST(round(coalesce(s.sub, 0) * 1.15 - coalesce(o.discount, 0), 2) AS DECIMAL(18,2)) AS total
      FROM o LEFT JOIN s ON s.order_id = o.order_id WHERE o.rn = 1),
x AS (SELECT order_id, s_total, total,
             list_filter([CASE WHEN s_sub IS DISTINCT FROM sub THEN 'subtotal' END,
                          CASE WHEN s_tax IS DISTINCT FROM tax THEN 'tax' END,
                          CASE WHEN s_total IS DISTINCT FROM total THEN 'total' END,
                          CASE WHEN disc > sub THEN 'discount' END], lambda v: v IS NOT NULL) AS mismatch
      FROM c)
SELECT order_id, s_total AS stored_total, total AS computed_total, mismatch FROM x WHERE len(mismatch) > 0
"""

ORDER_SUMMARIES_SQL = """
WITH o AS (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC NULLS LAST, total DESC) AS rn
           FROM shop_orders),
n AS (SELECT order_id, count(DISTINCT line_id) AS item_count FROM order_lines GROUP BY order_id)
SELECT o.order_id, o.order_number, o.status, s.uid AS customer_uid, s.first_name || ' ' || s.last_name AS customer_name,
       o.total, coalesce(n.item_count, 0) AS item_count
FROM o
LEFT JOIN shoppers s ON s.customer_id = o.customer_id
LEFT JOIN n ON n.order_id = o.order_id
WHERE o.rn = 1
"""

CHECK_FULFILMENT_SQL = """
WITH d AS (SELECT DISTINCT * FROM order_lines
           WHERE order_id IN (SELECT order_id FROM shop_orders WHERE status = 'Pending')),
m AS (SELECT order_id, product_id, CAST(sum(quantity) AS BIGINT) AS quantity FROM d GROUP BY order_id, product_id),
j AS (SELECT m.order_id, m.product_id, m.quantity, p.stock, coalesce(p.stock >= m.quantity, false) AS can_fulfil
      FROM m LEFT JOIN products p ON p.product_id = m.product_id)
SELECT *, bool_and(can_fulfil) OVER (PARTITION BY order_id) AS order_can_fulfil FROM j
"""

SEGMENT_ORDERS_SQL = """
WITH o AS (SELECT * FROM (
             SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC NULLS LAST, total DESC) AS rn
             FROM shop_orders) WHERE rn = 1),
b AS (SELECT customer_id FROM o GROUP BY customer_id ORDER BY count(*) DESC, customer_id LIMIT 1),
f AS (SELECT order_id, customer_id,
             coalesce(status IN ('Pending', 'Processing'), false) AS pending,
             coalesce(currency = 'USD' AND total >= 1000.00, false) AS high_value,
             coalesce(order_date >= TIMESTAMPTZ '2025-12-02 00:00:00+00'
                      AND order_date <= TIMESTAMPTZ '2026-01-01 00:00:00+00', false) AS recent
      FROM o)
SELECT order_id, pending, high_value, high_value AND customer_id IN (SELECT customer_id FROM b) AS customer_high_value,
       recent, pending AND NOT high_value AS pending_not_high
FROM f
"""

REFUND_RATE_BY_PRODUCT_SQL = """
WITH o AS (SELECT * FROM (
             SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC NULLS LAST, total DESC) AS rn
             FROM shop_orders) WHERE rn = 1 AND status IN ('Shipped', 'Delivered', 'Refunded')),
d AS (SELECT DISTINCT * FROM order_lines),
m AS (SELECT order_id, product_id, sum(quantity) AS qty FROM d GROUP BY order_id, product_id),
s AS (SELECT m.product_id, sum(m.qty) AS sold_units,
             sum(CASE WHEN o.status = 'Refunded' THEN m.qty ELSE 0 END) AS refunded_units
      FROM m JOIN o ON o.order_id = m.order_id GROUP BY m.product_id)
SELECT s.product_id, p.name, s.sold_units, s.refunded_units,
       CASE WHEN s.sold_units <> 0 THEN s.refunded_units / s.sold_units END AS refund_rate
FROM s LEFT JOIN products p ON p.product_id = s.product_id
"""

ORDERS_BY_CUSTOMER_SQL = """
WITH d AS (SELECT DISTINCT line_id, order_id, product_id, quantity, unit_price FROM order_lines),
i AS (SELECT order_id,
             list({'line_id': line_id, 'product_id': product_id, 'quantity': quantity, 'unit_price': unit_price}
                  ORDER BY line_id) AS items
      FROM d GROUP BY order_id)
SELECT o.customer_id, o.order_id, o.order_date, o.status, o.total, coalesce(i.items, []) AS items
FROM shop_orders o LEFT JOIN i ON i.order_id = o.order_id
"""

ORDER_DETAILS_SQL = """
WITH d AS (SELECT DISTINCT * FROM order_lines),
i AS (SELECT d.order_id,
             list({'line_id': d.line_id, 'product_id': d.product_id, 'sku': p.sku, 'quantity': d.quantity,
                   'unit_price': d.unit_price,
                   'line_total': CAST(round(d.unit_price * d.quantity, 2) AS DECIMAL(18,2))}
                  ORDER BY d.line_id) AS items
      FROM d LEFT JOIN products p ON p.product_id = d.product_id GROUP BY d.order_id)
SELECT o.order_id, s.first_name || ' ' || s.last_name AS customer_name, a.street, a.city, a.country,
       coalesce(i.items, []) AS items
FROM shop_orders o
JOIN shoppers s ON s.customer_id = o.customer_id
LEFT JOIN addresses a ON a.address_id = o.shipping_address_id
LEFT JOIN i ON i.order_id = o.order_id
"""

# Nested order documents, shared by the two restatements below.
_SALES_DOCUMENTS_SQL = """
WITH o AS (SELECT * FROM (
             SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC NULLS LAST, total DESC) AS rn
             FROM shop_orders) WHERE rn = 1),
d AS (SELECT DISTINCT * FROM order_lines),
r AS (SELECT *, row_number() OVER (PARTITION BY order_id, product_id ORDER BY added_at, line_id) AS k FROM d),
m AS (SELECT order_id, product_id, max(CASE WHEN k = 1 THEN product_name END) AS product_name,
             max(CASE WHEN k = 1 THEN unit_price END) AS unit_price, CAST(sum(quantity) AS BIGINT) AS quantity,
             max(CASE WHEN k = 1 THEN line_id END) AS first_line
      FROM r GROUP BY order_id, product_id),
i AS (SELECT order_id,
             list({'product_id': product_id, 'product_name': product_name, 'quantity': quantity,
                   'unit_price': unit_price, 'line_total': CAST(unit_price * quantity AS DECIMAL(38,2))}
                  ORDER BY first_line) AS items
      FROM m GROUP BY order_id),
docs AS (SELECT o.order_id, o.status, {'amount': o.total, 'currency': o.currency} AS total,
                CASE WHEN a.address_id IS NOT NULL THEN {'street': a.street, 'city': a.city, 'state': a.state,
                                                         'zip_code': a.zip_code, 'country': a.country} END
                  AS shipping_address,
                coalesce(i.items, []) AS items
         FROM o LEFT JOIN addresses a ON a.address_id = o.shipping_address_id LEFT JOIN i ON i.order_id = o.order_id)
"""

SALES_ORDER_DOCUMENTS_SQL = _SALES_DOCUMENTS_SQL + "SELECT * FROM docs"

FLATTEN_ORDERS_SQL = _SALES_DOCUMENTS_SQL + """
SELECT order_id, CAST(pos - 1 AS INTEGER) AS position, item.product_id, item.quantity, item.unit_price, currency
FROM (SELECT order_id, total.currency AS currency, unnest(items) AS item, generate_subscripts(items, 1) AS pos
      FROM docs)
"""
