"""Table maintenance: appends with defaults, keyed updates, cascading deletes, bulk
onboarding and landed product feeds.

Parquet has no in-place update, so each job returns (and its caller writes) the next
snapshot of a table to a new location; readers switch to it when it is complete.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.functions.columns import clean_email
from orderlens.operators.quality import customer_rules, failed_rules, trim_sql


def append_with_defaults(rows: DataFrame, defaults: dict, load_time: str) -> DataFrame:
    """Fill declared defaults into null columns and stamp ``created_at`` with the load time."""
    filled = rows
    for col, value in defaults.items():
        filled = filled.withColumn(col, F.coalesce(F.col(col), F.lit(value)))
    return filled.withColumn("created_at", F.lit(load_time).cast("timestamp"))


def apply_entity_updates(
    table: DataFrame, changes: DataFrame, key: str, fields: Sequence[str], changed_at: str = "changed_at"
) -> DataFrame:
    """Replace rows by key from a change set; the latest change per key wins.

    A null field in the winning change keeps the old value.  Changed rows get
    ``updated_at`` = the change time and ``changed`` = true; other rows are untouched.
    Changes for keys that do not exist are dropped.
    """
    latest = changes.groupBy(key).agg(
        F.max_by(F.struct(*fields, changed_at), changed_at).alias("_c")
    )
    j = table.join(latest, key, "left")
    hit = F.col("_c").isNotNull()
    out = [F.col(c) for c in table.columns if c not in fields and c != "updated_at"]
    new_fields = [F.when(hit, F.coalesce(F.col(f"_c.{f}"), F.col(f))).otherwise(F.col(f)).alias(f) for f in fields]
    return j.select(
        *out,
        *new_fields,
        F.when(hit, F.col(f"_c.{changed_at}")).otherwise(F.col("updated_at")).alias("updated_at"),
        hit.alias("changed"),
    )


def delete_with_cascade(
    customers: DataFrame,
    addresses: DataFrame,
    orders: DataFrame,
    lines: DataFrame,
    customer_ids: DataFrame,
    order_ids: DataFrame,
) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Delete customers and orders by key with cascades; referenced customers are blocked.

    A customer any order refers to stays (blocked); an unblocked customer takes its
    addresses with it.  A deleted order takes its lines.  Returns the per-request
    outcomes and the next snapshots of the four tables.  Blocking and cascading are
    semi and anti joins on the keys.
    """
    cust_req = customer_ids.select(F.col("id").alias("customer_id")).distinct()
    referenced = orders.select("customer_id").distinct()
    blocked = cust_req.join(referenced, "customer_id", "left_semi")
    deletable = cust_req.join(referenced, "customer_id", "left_anti")
    addr_counts = addresses.groupBy("customer_id").agg(F.count(F.lit(1)).alias("n"))
    cust_out = (
        cust_req.join(blocked.withColumn("_b", F.lit(True)), "customer_id", "left")
        .join(addr_counts, "customer_id", "left")
        .select(
            F.lit("customer").alias("target"),
            F.col("customer_id").alias("id"),
            F.when(F.col("_b"), "blocked").otherwise("deleted").alias("outcome"),
            F.when(F.col("_b"), F.lit(0)).otherwise(F.coalesce(F.col("n"), F.lit(0))).cast("bigint").alias("children_removed"),
        )
    )
    ord_req = order_ids.select(F.col("id").alias("order_id")).distinct()
    line_counts = lines.dropDuplicates(["line_id"]).groupBy("order_id").agg(F.count(F.lit(1)).alias("n"))
    ord_out = ord_req.join(line_counts, "order_id", "left").select(
        F.lit("order").alias("target"),
        F.col("order_id").alias("id"),
        F.lit("deleted").alias("outcome"),
        F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("children_removed"),
    )
    snapshots = {
        "customers": customers.join(deletable, "customer_id", "left_anti"),
        "addresses": addresses.join(deletable, "customer_id", "left_anti"),
        "orders": orders.join(ord_req, "order_id", "left_anti"),
        "order_lines": lines.join(ord_req, "order_id", "left_anti"),
    }
    return cust_out.unionByName(ord_out), snapshots


def onboard_customers(existing: DataFrame, batch: DataFrame, as_of: str = "2026-01-01") -> DataFrame:
    """Bulk sign-ups: reject invalid rows, emails already present, and later repeats.

    Outcome precedence: invalid, email_exists, duplicate_in_batch, else inserted (and
    active).  An email repeats when an earlier valid batch row (created_at, id) has it.
    """
    mail = F.lower(F.regexp_replace(F.col("email"), r"(?U)^\s+|\s+$", ""))
    judged = batch.withColumn("_mail", mail).withColumn(
        "_invalid", F.size(failed_rules(customer_rules(as_of))) > 0
    )
    known = existing.select(mail.alias("_mail")).filter(F.col("_mail").isNotNull()).distinct().withColumn("_exists", F.lit(True))
    first = (
        judged.filter(~F.col("_invalid") & F.col("_mail").isNotNull())
        .groupBy("_mail")
        .agg(F.min(F.struct("created_at", "customer_id")).alias("_first"))
    )
    j = judged.join(known, "_mail", "left").join(first, "_mail", "left")
    me = F.struct("created_at", "customer_id")
    outcome = (
        F.when(F.col("_invalid"), "invalid")
        .when(F.coalesce(F.col("_exists"), F.lit(False)), "email_exists")
        .when(F.coalesce(F.col("_first") < me, F.lit(False)), "duplicate_in_batch")
        .otherwise("inserted")
    )
    return j.select("customer_id", outcome.alias("outcome"), F.when(outcome == "inserted", F.lit(True)).alias("is_active"))


def merge_duplicate_customers(customers: DataFrame, orders: DataFrame, addresses: DataFrame) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Keep one of the customers that share an email and hand it the others' orders and addresses.

    Emails are compared without case and outer white space; customers without a valid one
    have no duplicates.  The earliest created customer of a group survives, unchanged.
    Returns one row per customer and the next snapshots of the three tables.  The survivor
    is chosen by an aggregate, and only merged customers are looked up in orders and
    addresses, so nothing depends on how many share one email.
    """
    mail = clean_email(F.col("email"))
    groups = (
        customers.where(mail.isNotNull())
        .groupBy(mail.alias("_mail"))
        .agg(F.min(F.struct("created_at", "customer_id"))["customer_id"].alias("survivor_id"), F.count(F.lit(1)).alias("_holders"))
        .where("_holders > 1")
    )
    moves = (
        customers.select("customer_id", mail.alias("_mail")).join(groups, "_mail").where("customer_id <> survivor_id").select("customer_id", "survivor_id")
    )

    def moved(rows: DataFrame, name: str) -> DataFrame:
        return rows.join(moves.select("customer_id"), "customer_id", "left_semi").groupBy("customer_id").agg(F.count(F.lit(1)).alias(name))

    def handed_over(rows: DataFrame) -> DataFrame:
        owner = F.coalesce("survivor_id", "customer_id").alias("customer_id")
        return rows.join(moves, "customer_id", "left").select(*[owner if name == "customer_id" else name for name in rows.columns])

    report = (
        customers.select("customer_id")
        .join(moves, "customer_id", "left")
        .join(moved(orders, "orders_moved"), "customer_id", "left")
        .join(moved(addresses, "addresses_moved"), "customer_id", "left")
        .select(
            "customer_id",
            F.coalesce("survivor_id", "customer_id").alias("survivor_id"),
            F.col("survivor_id").isNotNull().alias("merged"),
            F.coalesce("orders_moved", F.lit(0)).alias("orders_moved"),
            F.coalesce("addresses_moved", F.lit(0)).alias("addresses_moved"),
        )
    )
    return report, {
        "customers": customers.join(moves, "customer_id", "left_anti"),
        "orders": handed_over(orders),
        "addresses": handed_over(addresses),
    }


MERGE_DUPLICATE_CUSTOMERS_SQL = f"""
WITH c AS (SELECT customer_id, created_at, lower({trim_sql('email')}) AS mail FROM shoppers),
v AS (SELECT * FROM c WHERE regexp_full_match(mail, '[^@\\s\\x{{0B}}]+@[^@\\s\\x{{0B}}]+\\.[^@\\s\\x{{0B}}]+')),
s AS (SELECT customer_id, first_value(customer_id) OVER (PARTITION BY mail ORDER BY created_at, customer_id) AS survivor_id FROM v)
SELECT c.customer_id, coalesce(s.survivor_id, c.customer_id) AS survivor_id, coalesce(s.survivor_id <> c.customer_id, false) AS merged,
       CASE WHEN s.survivor_id <> c.customer_id THEN (SELECT count(*) FROM shop_orders o WHERE o.customer_id = c.customer_id) ELSE 0 END AS orders_moved,
       CASE WHEN s.survivor_id <> c.customer_id THEN (SELECT count(*) FROM addresses a WHERE a.customer_id = c.customer_id) ELSE 0 END AS addresses_moved
FROM c LEFT JOIN s ON s.customer_id = c.customer_id
"""


FEED_SCHEMA = "array<struct<Id:string,Name:string,Price:decimal(18,2),Category:string>>"


def read_product_feeds(spark: SparkSession, path: str) -> DataFrame:
    """Load landed product feeds: each file one JSON array of {Id, Name, Price, Category}.

    Files are read whole (a feed is one document, not one record per line).  A file
    holding the JSON literal null is an empty feed.
    """
    docs = spark.read.option("wholetext", True).text(path)
    items = docs.select(F.explode(F.from_json(F.col("value"), FEED_SCHEMA)).alias("p"))
    return items.select(
        F.col("p.Id").alias("id"), F.col("p.Name").alias("name"), F.col("p.Price").alias("price"), F.col("p.Category").alias("category")
    )


def write_product_feeds(products: DataFrame, categories: DataFrame, path: str) -> None:
    """Write one feed file per category: a JSON array of its products, or null.

    Products whose category is missing or null get feeds too, under the key they carry.
    """
    named = products.join(
        categories.select("category_id", F.col("name").alias("_category")), "category_id", "left"
    )
    items = named.groupBy("category_id").agg(
        F.to_json(
            F.collect_list(
                F.struct(
                    F.col("uid").alias("Id"),
                    F.col("name").alias("Name"),
                    F.col("price").alias("Price"),
                    F.col("_category").alias("Category"),
                )
            )
        ).alias("_arr")
    )
    feed = categories.select("category_id").join(items, "category_id", "full").select(
        "category_id", F.coalesce(F.col("_arr"), F.lit("null")).alias("value")
    )
    feed.repartition("category_id").write.partitionBy("category_id").text(path)
