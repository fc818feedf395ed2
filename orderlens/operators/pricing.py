"""Pricing jobs: discounts, coupons, tier pricing, country tax and money checks.

Money stays decimal end to end.  Intermediate products keep full precision and each
reported figure is rounded half-up to cents once, at the end.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.functions.columns import round_money, utrim
from orderlens.operators.orders import TAX_RATE, line_subtotals

# Sales tax by upper-cased shipping country; any other country, or none, is untaxed.
COUNTRY_TAX_RATES = {"US": "0.08", "USA": "0.08", "UK": "0.20", "GB": "0.20", "EU": "0.21", "MX": "0.16"}

# Discount by customer tier; other tiers get none.
TIER_DISCOUNTS = {"Vip": "0.10", "Premium": "0.05"}

CURRENCIES = ["USD", "EUR", "GBP", "JPY", "MXN"]


def _order_subtotals(orders: DataFrame, lines: DataFrame, columns: list[str]) -> DataFrame:
    """Orders (with the header ``columns``) and the unrounded merged-line
    subtotal, 0 without lines."""
    sums = line_subtotals(lines)
    return orders.select(*dict.fromkeys(["order_id", "total", *columns])).join(sums, "order_id", "left").withColumn(
        "subtotal_raw", F.coalesce(F.col("subtotal_raw"), F.lit(0).cast("decimal(38,2)"))
    ).withColumn("lines", F.coalesce(F.col("lines"), F.lit(0)))


def _shipping_country(orders: DataFrame, addresses: DataFrame) -> DataFrame:
    addr = addresses.select(
        F.col("address_id").alias("shipping_address_id"),
        F.upper(utrim(F.col("country"))).alias("country"),
    )
    return orders.join(addr, "shipping_address_id", "left")


def _rate_of(key: Column, rates: dict[str, str], kind: str) -> Column:
    """The rate listed for ``key``, or 0.  A handful of rates is part of the expression, so
    orders need no join, and no shuffle on a few values."""
    rate = F.lit(0).cast(kind)
    for name, value in rates.items():
        rate = F.when(key == name, F.lit(value).cast(kind)).otherwise(rate)
    return rate


def tax_by_country(orders: DataFrame, lines: DataFrame, addresses: DataFrame, rates: dict[str, str] = COUNTRY_TAX_RATES) -> DataFrame:
    """Tax each order's merged-line subtotal at its shipping country's rate."""
    base = _shipping_country(_order_subtotals(orders, lines, ["shipping_address_id"]), addresses)
    rate = _rate_of(F.col("country"), rates, "decimal(5,4)")
    return base.select(
        "order_id",
        "country",
        rate.alias("rate"),
        round_money(F.col("subtotal_raw")).alias("base"),
        round_money(F.col("subtotal_raw") * rate).alias("tax"),
    )


def pick_coupons(coupons: DataFrame) -> DataFrame:
    """One coupon per exact code: the one valid from earliest."""
    return coupons.groupBy("code").agg(
        F.min_by(
            F.struct("percentage", "valid_from", "valid_to", "minimum_amount", "minimum_currency"),
            F.struct("valid_from", "valid_to", "percentage"),
        ).alias("c")
    ).select("code", "c.*")


def _coupon_outcome(amount: Column, order_date: Column, currency: Column) -> Column:
    in_period = (order_date >= F.col("valid_from")) & (order_date <= F.col("valid_to"))
    meets_min = F.col("minimum_amount").isNull() | (
        (amount > F.col("minimum_amount")) & (F.col("minimum_currency") == currency)
    )
    return (
        F.when(F.col("percentage").isNull(), F.lit("unknown"))
        .when(~F.coalesce(in_period, F.lit(False)), F.lit("expired"))
        .when(~F.coalesce(meets_min, F.lit(False)), F.lit("below_minimum"))
        .otherwise(F.lit("applied"))
    )


def apply_coupons(orders: DataFrame, lines: DataFrame, coupons: DataFrame) -> DataFrame:
    """Decide for each order with a coupon code whether it applies and what it takes off."""
    with_code = orders.filter(F.col("coupon_code").isNotNull())
    base = _order_subtotals(with_code, lines, ["coupon_code", "order_date", "currency"])
    joined = base.join(pick_coupons(coupons), base["coupon_code"] == F.col("code"), "left")
    amount = F.col("subtotal_raw")
    outcome = _coupon_outcome(amount, F.col("order_date"), F.col("currency"))
    return joined.select(
        "order_id",
        "coupon_code",
        outcome.alias("outcome"),
        round_money(amount).alias("amount"),
        F.when(outcome == "applied", round_money(amount * F.col("percentage")))
        .otherwise(F.lit(0).cast("decimal(18,2)"))
        .alias("discount"),
    )


def price_orders(
    orders: DataFrame,
    lines: DataFrame,
    shoppers: DataFrame,
    addresses: DataFrame,
    coupons: DataFrame,
    rates: dict[str, str] = COUNTRY_TAX_RATES,
) -> DataFrame:
    """Price each order: tier discount, then coupon, then country tax; round once.

    An expired or unknown coupon is skipped.  A coupon whose minimum is not met by the
    amount after the tier discount makes the row an error with no total.

    The subtotal is narrowed to the tables' own money type: then all twelve decimals of the
    full product fit into a decimal, and nothing is rounded before the end.
    """
    base = _order_subtotals(
        orders, lines, ["customer_id", "shipping_address_id", "coupon_code", "order_date", "currency"]
    )
    base = base.join(shoppers.select("customer_id", "tier"), "customer_id", "left")
    base = _shipping_country(base, addresses)
    base = base.join(pick_coupons(coupons), base["coupon_code"] == F.col("code"), "left")
    after_tier = F.col("subtotal_raw").cast("decimal(18,2)") * (F.lit(1) - _rate_of(F.col("tier"), TIER_DISCOUNTS, "decimal(3,2)"))
    outcome = _coupon_outcome(after_tier, F.col("order_date"), F.col("currency"))
    has_coupon = F.col("coupon_code").isNotNull()
    error = F.when(has_coupon & (outcome == "below_minimum"), F.lit("below_minimum"))
    after_coupon = F.when(
        has_coupon & (outcome == "applied"), after_tier * (F.lit(1) - F.col("percentage"))
    ).otherwise(after_tier)
    rate = _rate_of(F.col("country"), rates, "decimal(5,4)")
    return base.select(
        "order_id",
        F.col("tier"),
        round_money(after_tier).alias("after_tier"),
        F.when(error.isNull(), round_money(after_coupon)).alias("after_coupon"),
        F.when(error.isNull(), round_money(after_coupon * rate)).alias("tax"),
        F.when(error.isNull(), round_money(after_coupon * (F.lit(1) + rate))).alias("total"),
        error.alias("error"),
    )


def free_shipping(
    orders: DataFrame, lines: DataFrame, shoppers: DataFrame, threshold: str = "100.00"
) -> DataFrame:
    """Free shipping for Vip customers, undiscounted subtotals at the threshold, or 5+ lines."""
    base = _order_subtotals(orders, lines, ["customer_id"]).join(
        shoppers.select("customer_id", "tier"), "customer_id", "left"
    )
    tier = F.coalesce(F.col("tier"), F.lit("Regular"))
    sub = round_money(F.col("subtotal_raw"))
    return base.select(
        "order_id",
        tier.alias("tier"),
        sub.alias("subtotal"),
        F.col("lines").cast("int").alias("lines"),
        ((tier == "Vip") | (sub >= F.lit(threshold).cast("decimal(18,2)")) | (F.col("lines") >= 5)).alias(
            "free_shipping"
        ),
    )


def sum_money(orders: DataFrame) -> DataFrame:
    """Currency-safe total per customer; mixed currencies or a negative amount give an error.

    Currency agreement is tested with min and max, which aggregate map-side.
    """
    valued = orders.filter(F.col("total").isNotNull())
    g = valued.groupBy("customer_id").agg(
        F.min("currency").alias("lo"),
        F.max("currency").alias("hi"),
        F.min("total").alias("least"),
        F.sum("total").alias("s"),
        F.count(F.lit(1)).alias("orders"),
    )
    error = F.when(~F.col("lo").eqNullSafe(F.col("hi")), F.lit("mixed_currency")).when(
        F.col("least") < 0, F.lit("negative_amount")
    )
    return g.select(
        "customer_id",
        F.when(error.isNull(), F.col("lo")).alias("currency"),
        F.when(error.isNull(), F.col("s").cast("decimal(18,2)")).alias("total"),
        "orders",
        error.alias("error"),
    )


def adjust_amounts(orders: DataFrame, adjustments: DataFrame) -> DataFrame:
    """Apply money adjustments to order totals and report old against new.

    ``adjustments``: order_id, op ('subtract', 'multiply' or 'discount'), amount,
    currency, factor, percentage.  Errors leave new_total null.
    """
    base = orders.select("order_id", F.col("total").alias("old_total"), "currency")
    a = adjustments.withColumnRenamed("currency", "adj_currency")
    j = base.join(a, "order_id", "left")
    op = F.col("op")
    old = F.col("old_total")
    raw = (
        F.when(op == "subtract", old - F.col("amount"))
        .when(op == "multiply", old * F.col("factor"))
        .when(op == "discount", old * (F.lit(1) - F.col("percentage")))
    )
    error = (
        F.when((op == "subtract") & ~F.col("adj_currency").eqNullSafe(F.col("currency")), F.lit("currency_mismatch"))
        .when((op == "multiply") & (F.col("factor") < 0), F.lit("negative_factor"))
        .when(
            (op == "discount") & ((F.col("percentage") < 0) | (F.col("percentage") > 1)),
            F.lit("percentage_out_of_range"),
        )
        .when(raw < 0, F.lit("negative_result"))
    )
    new = F.when(error.isNull(), round_money(raw))
    return j.select(
        "order_id",
        "old_total",
        new.alias("new_total"),
        "currency",
        error.alias("error"),
        F.coalesce(new == old, F.lit(False)).alias("equal_after"),
        F.concat(F.format_number(new, 2), F.lit(" "), F.col("currency")).alias("label"),
    )


def apply_order_discounts(orders: DataFrame, lines: DataFrame, requests: DataFrame) -> DataFrame:
    """Apply absolute discount requests under the retail rule: the last valid one wins.

    ``requests``: order_id, amount, seq.  Valid when 0 <= amount <= subtotal.
    """
    base = _order_subtotals(orders, lines, []).select("order_id", "subtotal_raw")
    judged = requests.join(base, "order_id").withColumn(
        "valid",
        F.coalesce((F.col("amount") >= 0) & (F.col("amount") <= F.col("subtotal_raw")), F.lit(False)),
    )
    chosen = judged.groupBy("order_id").agg(
        F.max_by(F.when(F.col("valid"), F.col("amount")), F.when(F.col("valid"), F.col("seq"))).alias(
            "disc"
        ),
        F.count_if(~F.col("valid")).cast("int").alias("rejected_requests"),
    )
    out = base.join(chosen, "order_id", "left")
    sub = F.col("subtotal_raw")
    disc = F.coalesce(F.col("disc"), F.lit(0).cast("decimal(18,2)"))
    tax = sub * F.lit(TAX_RATE).cast("decimal(3,2)")
    return out.select(
        "order_id",
        round_money(sub).alias("subtotal"),
        round_money(disc).alias("discount"),
        round_money(sub + tax - disc).alias("total"),
        F.coalesce(F.col("rejected_requests"), F.lit(0)).alias("rejected_requests"),
    )


def create_orders(commands: DataFrame, hex_digits: int = 6) -> DataFrame:
    """Turn Create commands into Draft orders with zero USD totals and an order number.

    The number is ``ORD-yyyyMMddHHmmss-`` plus hex digits of a hash of the order id,
    so a retried task or a rerun produces the same number.
    """
    creates = commands.filter(F.col("command") == "Create").dropDuplicates(["order_id", "seq"])
    first = creates.groupBy("order_id").agg(
        F.min_by(F.struct("customer_id", "ts"), "seq").alias("c")
    ).select("order_id", "c.customer_id", F.col("c.ts").alias("created_at"))
    numbered = first.withColumn(
        "order_number",
        F.concat(
            F.lit("ORD-"),
            F.date_format("created_at", "yyyyMMddHHmmss"),
            F.lit("-"),
            F.upper(F.substring(F.md5(F.col("order_id")), 1, hex_digits)),
        ),
    )
    dupes = numbered.groupBy("order_number").agg((F.count(F.lit(1)) > 1).alias("collision"))
    return numbered.join(dupes, "order_number").select(
        "order_id",
        "customer_id",
        "order_number",
        F.lit("Draft").alias("status"),
        F.lit(0).cast("decimal(18,2)").alias("total"),
        F.lit("USD").alias("currency"),
        "created_at",
        "collision",
    )


# SQL restatements of the pricing jobs, used to cross-check them on a second engine.
SUM_MONEY_SQL = """
WITH r AS (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC NULLS LAST, total DESC) AS rn
           FROM shop_orders),
o AS (SELECT customer_id, total, currency FROM r WHERE rn = 1),
g AS (SELECT customer_id, min(currency) AS lo, max(currency) AS hi, min(total) AS least,
             sum(total) AS s, count(*) AS orders
      FROM o WHERE total IS NOT NULL GROUP BY customer_id)
SELECT customer_id,
       CASE WHEN lo = hi AND least >= 0 THEN lo END AS currency,
       CASE WHEN lo = hi AND least >= 0 THEN CAST(s AS DECIMAL(18,2)) END AS total,
       orders,
       CASE WHEN lo <> hi THEN 'mixed_currency' WHEN least < 0 THEN 'negative_amount' END AS error
FROM g
"""

# Merged-line subtotal per order (repeated adds collapse; first price wins), the base of
# every pricing restatement below.
_MERGED_SUBTOTALS_SQL = """
d AS (SELECT DISTINCT * FROM order_lines),
r AS (SELECT *, row_number() OVER (PARTITION BY order_id, product_id ORDER BY added_at, line_id) AS k FROM d),
m AS (SELECT order_id, product_id, max(CASE WHEN k = 1 THEN unit_price END) AS price, sum(quantity) AS qty
      FROM r GROUP BY order_id, product_id),
s AS (SELECT order_id, sum(price * qty) AS sub, count(*) AS n FROM m GROUP BY order_id),
rates(country, rate) AS (VALUES ('US', 0.08), ('USA', 0.08), ('UK', 0.20), ('GB', 0.20), ('EU', 0.21), ('MX', 0.16)),
a AS (SELECT address_id, upper(trim(country)) AS country FROM addresses),
c AS (SELECT * EXCLUDE (k) FROM (
        SELECT *, row_number() OVER (PARTITION BY code ORDER BY valid_from, valid_to, percentage) AS k FROM coupons)
      WHERE k = 1)
"""

TAX_BY_COUNTRY_SQL = "WITH" + _MERGED_SUBTOTALS_SQL + """
SELECT o.order_id, a.country, CAST(coalesce(t.rate, 0) AS DECIMAL(5,4)) AS rate,
       CAST(round(coalesce(s.sub, 0), 2) AS DECIMAL(18,2)) AS base,
       CAST(round(coalesce(s.sub, 0) * coalesce(t.rate, 0), 2) AS DECIMAL(18,2)) AS tax
FROM shop_orders o
LEFT JOIN s ON s.order_id = o.order_id
LEFT JOIN a ON a.address_id = o.shipping_address_id
LEFT JOIN rates t ON t.country = a.country
"""

APPLY_COUPONS_SQL = "WITH" + _MERGED_SUBTOTALS_SQL + """,
j AS (SELECT o.order_id, o.coupon_code, o.order_date, o.currency, coalesce(s.sub, 0) AS amount,
             c.code, c.percentage, c.valid_from, c.valid_to, c.minimum_amount, c.minimum_currency
      FROM shop_orders o
      LEFT JOIN s ON s.order_id = o.order_id
      LEFT JOIN c ON c.code = o.coupon_code
      WHERE o.coupon_code IS NOT NULL),
v AS (SELECT *,
             CASE WHEN code IS NULL THEN 'unknown'
                  WHEN order_date < valid_from OR order_date > valid_to THEN 'expired'
                  WHEN minimum_amount IS NOT NULL
                       AND (amount <= minimum_amount OR minimum_currency IS DISTINCT FROM currency)
                    THEN 'below_minimum'
                  ELSE 'applied' END AS outcome
      FROM j)
SELECT order_id, coupon_code, outcome, CAST(round(amount, 2) AS DECIMAL(18,2)) AS amount,
       CAST(CASE WHEN outcome = 'applied' THEN round(amount * percentage, 2) ELSE 0 END AS DECIMAL(18,2)) AS discount
FROM v
"""

PRICE_ORDERS_SQL = "WITH" + _MERGED_SUBTOTALS_SQL + """,
j AS (SELECT o.order_id, o.coupon_code, o.order_date, o.currency, sh.tier,
             coalesce(s.sub, 0) * (1 - CASE sh.tier WHEN 'Vip' THEN 0.10 WHEN 'Premium' THEN 0.05 ELSE 0 END)
               AS after_tier,
             coalesce(t.rate, 0) AS rate,
             c.code, c.percentage, c.valid_from, c.valid_to, c.minimum_amount, c.minimum_currency
      FROM shop_orders o
      LEFT JOIN s ON s.order_id = o.order_id
      LEFT JOIN shoppers sh ON sh.customer_id = o.customer_id
      LEFT JOIN a ON a.address_id = o.shipping_address_id
      LEFT JOIN rates t ON t.country = a.country
      LEFT JOIN c ON c.code = o.coupon_code),
v AS (SELECT *,
             CASE WHEN coupon_code IS NULL OR code IS NULL THEN 'none'
                  WHEN order_date < valid_from OR order_date > valid_to THEN 'none'
                  WHEN minimum_amount IS NOT NULL
                       AND (after_tier <= minimum_amount OR minimum_currency IS DISTINCT FROM currency)
                    THEN 'below_minimum'
                  ELSE 'applied' END AS outcome
      FROM j),
p AS (SELECT *, CASE WHEN outcome = 'applied' THEN after_tier * (1 - percentage) ELSE after_tier END AS after_coupon
      FROM v)
SELECT order_id, tier,
       CAST(round(after_tier, 2) AS DECIMAL(18,2)) AS after_tier,
       CASE WHEN outcome <> 'below_minimum' THEN CAST(round(after_coupon, 2) AS DECIMAL(18,2)) END AS after_coupon,
       CASE WHEN outcome <> 'below_minimum' THEN CAST(round(after_coupon * rate, 2) AS DECIMAL(18,2)) END AS tax,
       CASE WHEN outcome <> 'below_minimum'
            THEN CAST(round(after_coupon + after_coupon * rate, 2) AS DECIMAL(18,2)) END AS total,
       CASE WHEN outcome = 'below_minimum' THEN 'below_minimum' END AS error
FROM p
"""

FREE_SHIPPING_SQL = "WITH" + _MERGED_SUBTOTALS_SQL + """
SELECT o.order_id, coalesce(sh.tier, 'Regular') AS tier,
       CAST(round(coalesce(s.sub, 0), 2) AS DECIMAL(18,2)) AS subtotal,
       CAST(coalesce(s.n, 0) AS INTEGER) AS lines,
       coalesce(sh.tier, 'Regular') = 'Vip' OR round(coalesce(s.sub, 0), 2) >= 100.00 OR coalesce(s.n, 0) >= 5
         AS free_shipping
FROM shop_orders o
LEFT JOIN s ON s.order_id = o.order_id
LEFT JOIN shoppers sh ON sh.customer_id = o.customer_id
"""

CREATE_ORDERS_SQL = """
WITH c AS (SELECT * FROM (
             SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY seq) AS k
             FROM order_commands WHERE command = 'Create') WHERE k = 1),
n AS (SELECT order_id, customer_id, ts AS created_at,
             'ORD-' || strftime(ts, '%Y%m%d%H%M%S') || '-' || upper(substr(md5(order_id), 1, 6)) AS order_number
      FROM c)
SELECT order_id, customer_id, order_number, 'Draft' AS status, CAST(0 AS DECIMAL(18,2)) AS total, 'USD' AS currency,
       created_at, count(*) OVER (PARTITION BY order_number) > 1 AS collision
FROM n
"""
