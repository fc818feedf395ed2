"""Sales analysis: the fact table, monthly report, customer cohorts and product affinity.

Rows are added up per customer and month, or per order, before anything is compared across
them, so one customer, product or currency with a large share of all orders is combined in
every task and leaves only its few sums to be shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.columns import cents, from_cents, round_money, scaled, utrim
from orderlens.operators.orders import distinct_lines, merge_order_lines
from orderlens.sources.sinks import materialize

SOLD = ["Shipped", "Delivered"]
TAX_PERCENT = 15
# Products of one basket that are paired in one task with all others of it.
BASKET_BLOCK = 1000


def month_of(time: Column) -> Column:
    """First day of the UTC month."""
    return F.to_date(F.date_trunc("month", time))


def sales_facts(orders: DataFrame, lines: DataFrame, products: DataFrame, addresses: DataFrame) -> DataFrame:
    """One row per order and product, with its share of the order's discount and tax.

    An amount is shared out by gross value: a line gets what is due up to and including it,
    in product order, less what was due before it.  Each figure is rounded to cents, and the
    lines of an order still add up to its discount and tax exactly.  If no line has a positive
    gross value, the last one takes everything.

    The lines are spread once by order; merging them, the join with the order and the
    running sums use that.
    """
    gross = merge_order_lines(lines, names=False).select(
        "order_id", "product_id", "quantity", round_money(F.col("unit_price") * F.col("quantity")).alias("gross")
    )
    heads = orders.select("order_id", "customer_id", "order_date", "status", "currency", "shipping_address_id", cents(F.col("discount")).alias("_discount"))
    whole = Window.partitionBy("order_id")
    so_far = whole.orderBy("product_id").rowsBetween(Window.unboundedPreceding, 0)
    weight = cents(F.greatest(F.col("gross"), F.lit(0)))
    weighed = gross.join(heads, "order_id").select(
        "*",
        weight.alias("_own"),
        F.sum(weight).over(so_far).alias("_running"),
        F.sum(weight).over(whole).alias("_all"),
        scaled(F.sum(cents(F.col("gross"))).over(whole), F.lit(TAX_PERCENT), F.lit(100)).alias("_tax"),
        F.lead(F.lit(1)).over(whole.orderBy("product_id")).isNull().alias("_last"),
    )

    def share(amount: str) -> Column:
        due = scaled(F.col(amount), F.col("_running"), F.col("_all")) - scaled(F.col(amount), F.col("_running") - F.col("_own"), F.col("_all"))
        return from_cents(F.when(F.col("_all") > 0, due).when(F.col("_last"), F.col(amount)).otherwise(F.lit(0)))

    places = addresses.select(F.col("address_id").alias("shipping_address_id"), F.upper(utrim(F.col("country"))).alias("country"))
    return (
        weighed.withColumns({"discount": share("_discount"), "tax": share("_tax")})
        .join(products.select("product_id", "category_id"), "product_id", "left")
        .join(places, "shipping_address_id", "left")
        .select(
            "order_id", "product_id", "customer_id", "category_id", "country", "order_date", "status", "currency",
            "quantity", "gross", "discount", "tax", (F.col("gross") - F.col("discount")).cast("decimal(18,2)").alias("net"),
        )
    )


def monthly_report(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Per month and currency: orders, revenue, lost orders, new and returning customers and
    the best-selling product.

    A customer is new in the month of their first order of all, in any currency.  Orders are
    first added up per customer, month and currency; a customer has few such rows, over which
    their first month is found.
    """
    sold, month = F.col("status").isin(SOLD), month_of(F.col("order_date")).alias("month")
    per_customer = orders.groupBy("customer_id", month, "currency").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_if(F.col("status") == "Cancelled").alias("cancelled"),
        F.count_if(F.col("status") == "Refunded").alias("refunded"),
        F.count_if(sold).alias("sales"),
        F.sum(F.when(sold, F.col("total"))).alias("revenue"),
    )
    first = F.min("month").over(Window.partitionBy("customer_id"))
    rows = per_customer.withColumn("_new", F.col("month") == first).groupBy("month", "currency").agg(
        *[F.sum(name).alias(name) for name in ("orders", "cancelled", "refunded", "sales")],
        F.coalesce(F.sum("revenue"), F.lit(0)).cast("decimal(38,2)").alias("revenue"),
        F.count_if("_new").alias("new_customers"),
        F.count_if(~F.col("_new")).alias("returning_customers"),
    )
    units = (
        distinct_lines(lines, ["product_id", "quantity"])
        .join(orders.where(sold).select("order_id", month, "currency"), "order_id")
        .groupBy("month", "currency", "product_id")
        .agg(F.sum("quantity").alias("units"))
    )
    best = units.groupBy("month", "currency").agg(F.max_by("product_id", F.struct("units", -F.col("product_id"))).alias("best_product_id"))
    return rows.join(best, ["month", "currency"], "left").select(
        "month", "currency", "orders", "cancelled", "refunded", "revenue",
        from_cents(scaled(cents(F.col("revenue")), F.lit(1), F.col("sales"))).alias("average_order_value"),
        "new_customers", "returning_customers", "best_product_id",
    )


def customer_cohorts(orders: DataFrame) -> DataFrame:
    """Retention: of the customers who first bought in a month, how many buy again later.

    Cancelled orders do not count.  Orders are first added up per customer and month.
    """
    active = orders.where(F.col("status") != "Cancelled").groupBy("customer_id", month_of(F.col("order_date")).alias("month"))
    first = F.min("month").over(Window.partitionBy("customer_id"))
    months = active.agg(F.count(F.lit(1)).alias("orders")).withColumn("cohort", first)
    since = F.months_between("month", "cohort").cast("int").alias("months_since")
    cells = months.groupBy("cohort", since).agg(F.count(F.lit(1)).alias("customers"), F.sum("orders").alias("orders"))
    size = F.max(F.when(F.col("months_since") == 0, F.col("customers"))).over(Window.partitionBy("cohort"))
    return cells.withColumn("cohort_size", size).select(
        "cohort", "months_since", "cohort_size", "customers", "orders", (F.col("customers") / F.col("cohort_size")).alias("retention")
    )


def products_bought_together(orders: DataFrame, lines: DataFrame, min_orders: int = 2) -> DataFrame:
    """Pairs of products that share at least ``min_orders`` baskets, with confidence and lift.

    A basket is the set of products of an order that is not cancelled.  Products in too few
    baskets to form such a pair go before pairs are made.  Pairs are counted in the task that
    makes them and then shuffled by both products, so those of a best seller are spread over
    all tasks; a very large basket is cut into blocks that are each paired with all of it.
    """
    live = orders.where(F.col("status") != "Cancelled").select("order_id")
    items = materialize(lines.sparkSession, lines.select("order_id", "product_id").join(live, "order_id", "left_semi").distinct(), "baskets")
    baskets = items.agg(F.count_distinct("order_id").alias("_baskets"))
    sellers = items.groupBy("product_id").agg(F.count(F.lit(1)).alias("orders")).where(F.col("orders") >= min_orders)
    kept = items.join(sellers.select("product_id"), "product_id", "left_semi")
    blocks = kept.groupBy("order_id").agg(F.count(F.lit(1)).alias("_size")).where("_size > 1")
    kept = kept.join(blocks.select("order_id", F.ceil(F.col("_size") / BASKET_BLOCK).cast("int").alias("_blocks")), "order_id")
    one = kept.select("order_id", F.col("product_id").alias("a"), F.pmod(F.xxhash64("product_id"), F.col("_blocks")).cast("int").alias("_block"))
    all_of_it = kept.select("order_id", F.col("product_id").alias("b"), F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1)).alias("_block"))
    together = (
        one.join(all_of_it, ["order_id", "_block"])
        .where("a < b")
        .groupBy("a", "b")
        .agg(F.count(F.lit(1)).alias("orders_together"))
        .where(F.col("orders_together") >= min_orders)
    )
    both_ways = F.inline(F.array(F.struct(F.col("a").alias("product_id"), F.col("b").alias("other_product_id")), F.struct(F.col("b").alias("product_id"), F.col("a").alias("other_product_id"))))
    own, other = F.col("_own"), F.col("_other")
    return (
        together.select("orders_together", both_ways)
        .join(sellers.select("product_id", F.col("orders").alias("_own")), "product_id")
        .join(sellers.select(F.col("product_id").alias("other_product_id"), F.col("orders").alias("_other")), "other_product_id")
        .crossJoin(F.broadcast(baskets))  # one row
        .select(
            "product_id", "other_product_id", "orders_together",
            (F.col("orders_together") / own).alias("confidence"),
            (F.col("orders_together") * F.col("_baskets") / (own.cast("double") * other)).alias("lift"),
        )
    )


def customer_value_scores(orders: DataFrame, as_of: str = "2026-01-01 00:00:00") -> DataFrame:
    """Score customers from 1 to 5, per currency, by how recently, how often and for how much they bought.

    A score tells what share of the currency's customers does strictly worse.  Customers are
    counted per value first, and running sums go over the different values, not over customers.
    """
    end = F.lit(as_of).cast("timestamp")
    sales = orders.where(F.col("status").isin(SOLD) & (F.col("order_date") < end))
    customers = sales.groupBy("customer_id", "currency").agg(
        F.floor((F.unix_micros(end) - F.unix_micros(F.max("order_date"))) / 86_400_000_000).cast("int").alias("days_since"),
        F.count(F.lit(1)).alias("orders"),
        F.sum("total").cast("decimal(38,2)").alias("revenue"),
    )

    def scores(value: str, worst_first: Column, name: str) -> DataFrame:
        counts = customers.groupBy("currency", value).agg(F.count(F.lit(1)).alias("n"))
        all_rows = Window.partitionBy("currency")
        worse = F.coalesce(F.sum("n").over(all_rows.orderBy(worst_first).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
        score = 1 + F.call_function("div", 5 * worse, F.sum("n").over(all_rows))
        return counts.select("currency", value, score.cast("int").alias(name))

    return (
        customers.join(scores("days_since", F.desc("days_since"), "recency_score"), ["currency", "days_since"])
        .join(scores("orders", F.asc("orders"), "frequency_score"), ["currency", "orders"])
        .join(scores("revenue", F.asc("revenue"), "revenue_score"), ["currency", "revenue"])
        .select("customer_id", "currency", "days_since", "orders", "revenue", "recency_score", "frequency_score", "revenue_score")
    )


def restock_plan(products: DataFrame, orders: DataFrame, lines: DataFrame, as_of: str = "2026-01-01 00:00:00", days: int = 28) -> DataFrame:
    """Active products that run out within ``days`` at the rate of sale of the ``days`` before ``as_of``.

    ``order_units`` brings the stock up to what the next period will take.  Refunded orders
    count, as they show demand; cancelled ones do not.
    """
    end = F.lit(as_of).cast("timestamp")
    recent = orders.where((F.col("status") != "Cancelled") & (F.col("order_date") >= end - F.expr(f"INTERVAL {days * 24} HOURS")) & (F.col("order_date") < end))
    sold = (
        distinct_lines(lines.where("quantity > 0"), ["product_id", "quantity"])
        .join(recent.select("order_id"), "order_id", "left_semi")
        .groupBy("product_id")
        .agg(F.sum("quantity").alias("units_sold"))
    )
    return products.where("is_active").join(sold, "product_id").where("units_sold > stock").select(
        "product_id", "sku", "name", "stock", "units_sold",
        (F.col("stock") * F.lit(float(days)) / F.col("units_sold")).alias("days_left"),
        (F.col("units_sold") - F.col("stock")).alias("order_units"),
    )


# Restatements for a second engine.  Cents are whole numbers there too, and halves are
# rounded away from zero by adding half the divisor before a whole division.
_FACT_LINES_SQL = """
WITH d AS (SELECT DISTINCT * FROM order_lines),
r AS (SELECT *, row_number() OVER (PARTITION BY order_id, product_id ORDER BY added_at, line_id) AS k FROM d),
m AS (SELECT order_id, product_id, max(CASE WHEN k = 1 THEN unit_price END) AS price, CAST(sum(quantity) AS BIGINT) AS quantity
      FROM r GROUP BY order_id, product_id),
"""

SALES_FACTS_SQL = _FACT_LINES_SQL + """
g AS (SELECT m.*, CAST(price * quantity * 100 AS HUGEINT) AS gross, o.customer_id, o.order_date, o.status, o.currency,
             o.shipping_address_id, CAST(o.discount * 100 AS HUGEINT) AS disc
      FROM m JOIN shop_orders o ON o.order_id = m.order_id),
w AS (SELECT *, greatest(gross, 0) AS own,
             CAST(sum(greatest(gross, 0)) OVER (PARTITION BY order_id ORDER BY product_id) AS HUGEINT) AS upto,
             CAST(sum(greatest(gross, 0)) OVER (PARTITION BY order_id) AS HUGEINT) AS whole,
             CAST(sum(gross) OVER (PARTITION BY order_id) AS HUGEINT) AS subtotal,
             product_id = max(product_id) OVER (PARTITION BY order_id) AS last
      FROM g),
t AS (SELECT *, CAST(sign(subtotal) AS HUGEINT) * ((abs(subtotal) * 15 * 2 + 100) // 200) AS tax FROM w),
s AS (SELECT *,
             CASE WHEN whole > 0 THEN CAST(sign(disc) AS HUGEINT) * ((2 * abs(disc) * upto + whole) // (2 * whole)
                                                                      - (2 * abs(disc) * (upto - own) + whole) // (2 * whole))
                  WHEN last THEN disc ELSE 0 END AS disc_share,
             CASE WHEN whole > 0 THEN CAST(sign(tax) AS HUGEINT) * ((2 * abs(tax) * upto + whole) // (2 * whole)
                                                                     - (2 * abs(tax) * (upto - own) + whole) // (2 * whole))
                  WHEN last THEN tax ELSE 0 END AS tax_share
      FROM t)
SELECT s.order_id, s.product_id, s.customer_id, p.category_id, upper(trim(a.country)) AS country, s.order_date, s.status,
       s.currency, s.quantity, CAST(s.gross AS DECIMAL(16,0)) * 0.01 AS gross, CAST(s.disc_share AS DECIMAL(16,0)) * 0.01 AS discount,
       CAST(s.tax_share AS DECIMAL(16,0)) * 0.01 AS tax, CAST(s.gross - s.disc_share AS DECIMAL(16,0)) * 0.01 AS net
FROM s LEFT JOIN products p ON p.product_id = s.product_id LEFT JOIN addresses a ON a.address_id = s.shipping_address_id
"""

MONTHLY_REPORT_SQL = """
WITH o AS (SELECT *, CAST(date_trunc('month', order_date AT TIME ZONE 'UTC') AS DATE) AS month,
                  status IN ('Shipped', 'Delivered') AS sold FROM shop_orders),
f AS (SELECT customer_id, min(month) AS first FROM o GROUP BY customer_id),
u AS (SELECT o.month, o.currency, l.product_id, sum(l.quantity) AS units
      FROM (SELECT DISTINCT line_id, order_id, product_id, quantity FROM order_lines) l JOIN o ON o.order_id = l.order_id
      WHERE o.sold GROUP BY ALL),
b AS (SELECT * FROM u QUALIFY row_number() OVER (PARTITION BY month, currency ORDER BY units DESC, product_id) = 1),
r AS (SELECT o.month, o.currency, count(*) AS orders, count(*) FILTER (WHERE status = 'Cancelled') AS cancelled,
             count(*) FILTER (WHERE status = 'Refunded') AS refunded, count(*) FILTER (WHERE sold) AS sales,
             coalesce(sum(total) FILTER (WHERE sold), 0) AS revenue,
             count(DISTINCT o.customer_id) FILTER (WHERE f.first = o.month) AS new_customers,
             count(DISTINCT o.customer_id) FILTER (WHERE f.first < o.month) AS returning_customers
      FROM o JOIN f ON f.customer_id = o.customer_id GROUP BY o.month, o.currency)
SELECT r.month, r.currency, orders, cancelled, refunded, CAST(revenue AS DECIMAL(38,2)) AS revenue,
       CASE WHEN sales > 0 THEN CAST(sign(revenue) * ((2 * CAST(abs(revenue) * 100 AS HUGEINT) + sales) // (2 * sales)) AS DECIMAL(16,0)) * 0.01
       END AS average_order_value,
       new_customers, returning_customers, b.product_id AS best_product_id
FROM r LEFT JOIN b ON b.month = r.month AND b.currency = r.currency
"""

CUSTOMER_COHORTS_SQL = """
WITH o AS (SELECT customer_id, CAST(date_trunc('month', order_date AT TIME ZONE 'UTC') AS DATE) AS month
           FROM shop_orders WHERE status <> 'Cancelled'),
f AS (SELECT customer_id, min(month) AS cohort FROM o GROUP BY customer_id),
n AS (SELECT cohort, count(*) AS cohort_size FROM f GROUP BY cohort)
SELECT f.cohort, CAST(date_diff('month', f.cohort, o.month) AS INTEGER) AS months_since, n.cohort_size,
       count(DISTINCT o.customer_id) AS customers, count(*) AS orders, count(DISTINCT o.customer_id) / n.cohort_size AS retention
FROM o JOIN f ON f.customer_id = o.customer_id JOIN n ON n.cohort = f.cohort GROUP BY f.cohort, o.month, n.cohort_size
"""

PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH i AS (SELECT DISTINCT l.order_id, l.product_id FROM order_lines l JOIN shop_orders o ON o.order_id = l.order_id
           WHERE o.status <> 'Cancelled'),
c AS (SELECT product_id, count(*) AS n FROM i GROUP BY product_id),
t AS (SELECT a.product_id, b.product_id AS other_product_id, count(*) AS orders_together
      FROM i a JOIN i b ON b.order_id = a.order_id AND b.product_id <> a.product_id GROUP BY ALL HAVING count(*) >= 2)
SELECT t.product_id, t.other_product_id, t.orders_together, t.orders_together / a.n AS confidence,
       t.orders_together * (SELECT count(DISTINCT order_id) FROM i) / (a.n * b.n) AS lift
FROM t JOIN c a ON a.product_id = t.product_id JOIN c b ON b.product_id = t.other_product_id
"""

CUSTOMER_VALUE_SCORES_SQL = """
WITH c AS (SELECT customer_id, currency,
                  CAST((epoch_us(TIMESTAMPTZ '2026-01-01 00:00:00+00') - epoch_us(max(order_date))) // 86400000000 AS INTEGER) AS days_since,
                  count(*) AS orders, CAST(sum(total) AS DECIMAL(38,2)) AS revenue
           FROM shop_orders
           WHERE status IN ('Shipped', 'Delivered') AND order_date < TIMESTAMPTZ '2026-01-01 00:00:00+00'
           GROUP BY customer_id, currency)
SELECT *, CAST(1 + 5 * (rank() OVER (PARTITION BY currency ORDER BY days_since DESC) - 1) // count(*) OVER (PARTITION BY currency) AS INTEGER),
       CAST(1 + 5 * (rank() OVER (PARTITION BY currency ORDER BY orders) - 1) // count(*) OVER (PARTITION BY currency) AS INTEGER),
       CAST(1 + 5 * (rank() OVER (PARTITION BY currency ORDER BY revenue) - 1) // count(*) OVER (PARTITION BY currency) AS INTEGER)
FROM c
"""

RESTOCK_PLAN_SQL = """
WITH l AS (SELECT DISTINCT line_id, order_id, product_id, quantity FROM order_lines WHERE quantity > 0),
s AS (SELECT l.product_id, CAST(sum(l.quantity) AS BIGINT) AS units_sold FROM l JOIN shop_orders o ON o.order_id = l.order_id
      WHERE o.status <> 'Cancelled' AND o.order_date >= TIMESTAMPTZ '2025-12-04 00:00:00+00' AND o.order_date < TIMESTAMPTZ '2026-01-01 00:00:00+00'
      GROUP BY l.product_id)
SELECT p.product_id, p.sku, p.name, p.stock, s.units_sold, p.stock * 28.0 / s.units_sold AS days_left, s.units_sold - p.stock AS order_units
FROM products p JOIN s ON s.product_id = p.product_id WHERE p.is_active AND s.units_sold > p.stock
"""
