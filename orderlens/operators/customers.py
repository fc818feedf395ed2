"""Customer jobs: listings, profiles, addresses and the nested customer views."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.functions.columns import age_in_years, full_name
from orderlens.operators.orders import distinct_lines, recent_orders_per_customer


def active_customers(shoppers: DataFrame) -> DataFrame:
    """Active customers by last name (binary, nulls last), then id."""
    return (
        shoppers.filter(F.col("is_active"))
        .select("customer_id", "first_name", "last_name", "email")
        .orderBy(F.col("last_name").asc_nulls_last(), "customer_id")
    )


def vip_customers(shoppers: DataFrame) -> DataFrame:
    """Customers flagged both VIP and active; the tier column plays no part."""
    return (
        shoppers.filter(F.col("is_vip") & F.col("is_active"))
        .select("customer_id", "first_name", "last_name", "email")
        .orderBy(F.col("last_name").asc_nulls_last(), "customer_id")
    )


def customer_profiles(shoppers: DataFrame, as_of: str = "2026-01-01") -> DataFrame:
    """Full name and age in whole years as of a date; no birth date gives age 0."""
    return shoppers.select(
        "customer_id",
        full_name(F.col("first_name"), F.col("last_name")).alias("full_name"),
        "email",
        age_in_years(F.col("birth_date"), F.lit(as_of).cast("date")).alias("age"),
        "is_active",
    )


def format_address(
    street: Column, city: Column, state: Column, zip_code: Column, country: Column, drop_empty_state: bool = False
) -> Column:
    """``street, city, state zip, country``; the state and its space drop out when null
    (or also when empty, with ``drop_empty_state``)."""
    present = state.isNotNull() & (state != "") if drop_empty_state else state.isNotNull()
    state_part = F.when(present, F.concat(state, F.lit(" "))).otherwise(F.lit(""))
    return F.concat(street, F.lit(", "), city, F.lit(", "), state_part, zip_code, F.lit(", "), country)


_ADDRESS_FIELDS = ["address_id", "street", "city", "state", "zip_code", "country", "is_default"]


def customers_with_addresses(shoppers: DataFrame, addresses: DataFrame) -> DataFrame:
    """Each customer's addresses, default first, then by address id."""
    nested = addresses.groupBy("customer_id").agg(
        F.array_sort(
            F.collect_list(F.struct((~F.col("is_default")).alias("_later"), *_ADDRESS_FIELDS))
        ).alias("_sorted")
    )
    arr = F.transform("_sorted", lambda a: F.struct(*[a[f].alias(f) for f in _ADDRESS_FIELDS]))
    empty = F.array().cast(
        "array<struct<address_id:bigint,street:string,city:string,state:string,"
        "zip_code:string,country:string,is_default:boolean>>"
    )
    return shoppers.select("customer_id").join(nested, "customer_id", "left").select(
        "customer_id", F.coalesce(arr, empty).alias("addresses")
    )


def default_addresses(shoppers: DataFrame, addresses: DataFrame) -> DataFrame:
    """The default address of every customer (lowest id if several), or nulls."""
    picked = (
        addresses.filter(F.col("is_default"))
        .groupBy("customer_id")
        .agg(F.min_by(F.struct("address_id", "street", "city", "country"), "address_id").alias("a"))
    )
    return shoppers.select("customer_id").join(picked, "customer_id", "left").select(
        "customer_id", "a.address_id", "a.street", "a.city", "a.country"
    )


def customers_with_orders(shoppers: DataFrame, orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Every customer with distinct orders (by id) and their distinct lines (by line id)."""
    items = distinct_lines(lines, ["product_id", "quantity", "unit_price"]).groupBy("order_id").agg(
        F.array_sort(
            F.collect_list(F.struct("line_id", "product_id", "quantity", "unit_price"))
        ).alias("_items")
    )
    item_type = "array<struct<product_id:bigint,quantity:int,unit_price:decimal(18,2)>>"
    per_order = orders.join(items, "order_id", "left").select(
        "customer_id",
        F.struct(
            "order_id",
            "status",
            "total",
            F.coalesce(
                F.transform(
                    "_items",
                    lambda i: F.struct(
                        i["product_id"].alias("product_id"),
                        i["quantity"].alias("quantity"),
                        i["unit_price"].alias("unit_price"),
                    ),
                ),
                F.array().cast(item_type),
            ).alias("items"),
        ).alias("o"),
    )
    nested = per_order.groupBy("customer_id").agg(F.array_sort(F.collect_list("o")).alias("orders"))
    empty = F.array().cast(
        f"array<struct<order_id:bigint,status:string,total:decimal(18,2),items:{item_type}>>"
    )
    return shoppers.select("customer_id").join(nested, "customer_id", "left").select(
        "customer_id", F.coalesce(F.col("orders"), empty).alias("orders")
    )


def customer_360(
    shoppers: DataFrame,
    addresses: DataFrame,
    orders: DataFrame,
    lines: DataFrame,
    as_of: str = "2026-01-01",
    k: int = 10,
) -> DataFrame:
    """Profile, formatted addresses (default first) and the k newest order summaries.

    Each part is aggregated to one row per customer before the joins.
    """
    profile = customer_profiles(shoppers, as_of).select("customer_id", "full_name", "age")
    addr = addresses.groupBy("customer_id").agg(
        F.array_sort(
            F.collect_list(
                F.struct(
                    (~F.col("is_default")).alias("_later"),
                    "address_id",
                    format_address(
                        F.col("street"), F.col("city"), F.col("state"), F.col("zip_code"), F.col("country")
                    ).alias("text"),
                )
            )
        ).alias("_a")
    )
    ranked = recent_orders_per_customer(orders, k)
    heads = orders.select("order_id", "total")
    counts = distinct_lines(lines, []).groupBy("order_id").agg(F.count(F.lit(1)).alias("item_count"))
    summaries = (
        ranked.join(heads, "order_id", "left")
        .join(counts, "order_id", "left")
        .groupBy("customer_id")
        .agg(
            F.array_sort(
                F.collect_list(
                    F.struct(
                        "rank",
                        "order_id",
                        "order_date",
                        "status",
                        "total",
                        F.coalesce(F.col("item_count"), F.lit(0)).alias("item_count"),
                    )
                )
            ).alias("_r")
        )
    )
    recent_type = (
        "array<struct<order_id:bigint,order_date:timestamp,status:string,"
        "total:decimal(18,2),item_count:bigint>>"
    )
    return (
        profile.join(addr, "customer_id", "left")
        .join(summaries, "customer_id", "left")
        .select(
            "customer_id",
            "full_name",
            "age",
            F.coalesce(F.transform("_a", lambda a: a["text"]), F.array().cast("array<string>")).alias(
                "addresses"
            ),
            F.coalesce(
                F.transform(
                    "_r",
                    lambda r: F.struct(
                        r["order_id"].alias("order_id"),
                        r["order_date"].alias("order_date"),
                        r["status"].alias("status"),
                        r["total"].alias("total"),
                        r["item_count"].alias("item_count"),
                    ),
                ),
                F.array().cast(recent_type),
            ).alias("recent_orders"),
        )
    )


# SQL restatements of the customer listings, used to cross-check them on a second engine.
ACTIVE_CUSTOMERS_SQL = """
SELECT customer_id, first_name, last_name, email FROM shoppers WHERE is_active
"""

VIP_CUSTOMERS_SQL = """
SELECT customer_id, first_name, last_name, email FROM shoppers WHERE is_vip AND is_active
"""

DEFAULT_ADDRESSES_SQL = """
SELECT s.customer_id, a.address_id, a.street, a.city, a.country
FROM shoppers s
LEFT JOIN (SELECT customer_id, min(address_id) AS address_id FROM addresses WHERE is_default GROUP BY customer_id) d
  ON d.customer_id = s.customer_id
LEFT JOIN addresses a ON a.address_id = d.address_id
"""

CUSTOMER_PROFILES_SQL = """
SELECT customer_id, first_name || ' ' || last_name AS full_name, email,
       CAST(CASE WHEN birth_date IS NULL THEN 0
                 ELSE year(DATE '2026-01-01') - year(birth_date)
                      - CASE WHEN (month(birth_date), day(birth_date)) > (1, 1) THEN 1 ELSE 0 END
            END AS INTEGER) AS age,
       is_active
FROM shoppers
"""

CUSTOMERS_WITH_ADDRESSES_SQL = """
SELECT s.customer_id,
       coalesce(list({'address_id': a.address_id, 'street': a.street, 'city': a.city, 'state': a.state,
                      'zip_code': a.zip_code, 'country': a.country, 'is_default': a.is_default}
                     ORDER BY NOT a.is_default, a.address_id) FILTER (WHERE a.address_id IS NOT NULL), [])
         AS addresses
FROM shoppers s LEFT JOIN addresses a ON a.customer_id = s.customer_id
GROUP BY s.customer_id
"""

CUSTOMERS_WITH_ORDERS_SQL = """
WITH d AS (SELECT DISTINCT line_id, order_id, product_id, quantity, unit_price FROM order_lines),
i AS (SELECT order_id,
             list({'product_id': product_id, 'quantity': quantity, 'unit_price': unit_price} ORDER BY line_id) AS items
      FROM d GROUP BY order_id),
o AS (SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC NULLS LAST, total DESC) AS rn
        FROM shop_orders) WHERE rn = 1),
n AS (SELECT o.customer_id,
             list({'order_id': o.order_id, 'status': o.status, 'total': o.total, 'items': coalesce(i.items, [])}
                  ORDER BY o.order_id) AS orders
      FROM o LEFT JOIN i ON i.order_id = o.order_id GROUP BY o.customer_id)
SELECT s.customer_id, coalesce(n.orders, []) AS orders FROM shoppers s LEFT JOIN n ON n.customer_id = s.customer_id
"""

CUSTOMER_360_SQL = """
WITH o AS (SELECT order_id, arg_max(customer_id, order_date) AS customer_id, arg_max(status, order_date) AS status,
                  max(order_date) AS order_date
           FROM shop_orders GROUP BY order_id),
r AS (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY order_date DESC, order_id DESC) AS rank FROM o),
h AS (SELECT order_id, total FROM (
        SELECT order_id, total,
               row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC NULLS LAST, total DESC) AS k
        FROM shop_orders) WHERE k = 1),
n AS (SELECT order_id, count(DISTINCT line_id) AS item_count FROM order_lines GROUP BY order_id),
ro AS (SELECT r.customer_id,
              list({'order_id': r.order_id, 'order_date': r.order_date, 'status': r.status, 'total': h.total,
                    'item_count': coalesce(n.item_count, 0)} ORDER BY r.rank) AS recent
       FROM r LEFT JOIN h ON h.order_id = r.order_id LEFT JOIN n ON n.order_id = r.order_id
       WHERE r.rank <= 10 GROUP BY r.customer_id),
ad AS (SELECT customer_id,
              list(street || ', ' || city || ', ' || CASE WHEN state IS NULL THEN '' ELSE state || ' ' END
                   || zip_code || ', ' || country ORDER BY NOT is_default, address_id) AS addresses
       FROM addresses GROUP BY customer_id)
SELECT s.customer_id, s.first_name || ' ' || s.last_name AS full_name,
       CAST(CASE WHEN s.birth_date IS NULL THEN 0
                 ELSE year(DATE '2026-01-01') - year(s.birth_date)
                      - CASE WHEN (month(s.birth_date), day(s.birth_date)) > (1, 1) THEN 1 ELSE 0 END
            END AS INTEGER) AS age,
       coalesce(ad.addresses, []) AS addresses, coalesce(ro.recent, []) AS recent_orders
FROM shoppers s LEFT JOIN ad ON ad.customer_id = s.customer_id LEFT JOIN ro ON ro.customer_id = s.customer_id
"""
