"""Product suggestions for every customer, from what all customers bought."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.operators.sales import products_bought_together
from orderlens.sources.sinks import materialize

# Related products that a purchase speaks for.
RELATED = 20
# Baskets without a pair that are added to those seen, so that rare products prove little.
PRIOR_BASKETS = 50
# Products with equally many buyers are numbered in this many parts.
TIE_PARTS = 64


def related_products(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """``product_id, other_product_id, affinity``: the closest ``RELATED`` others of each product.

    Affinity is the share of a product's baskets that hold the other one beyond what chance
    would put there.
    """
    pairs = products_bought_together(orders, lines).where("lift > 1")
    together = F.col("orders_together")
    affinity = together * (1 - 1 / F.col("lift")) / (together / F.col("confidence") + PRIOR_BASKETS)
    closest = Window.partitionBy("product_id").orderBy(F.desc("affinity"), "other_product_id")
    return (
        pairs.select("product_id", "other_product_id", affinity.alias("affinity"))
        .withColumn("_place", F.row_number().over(closest))
        .where(F.col("_place") <= RELATED)
        .drop("_place")
    )


def best_sellers(products: DataFrame, bought: DataFrame) -> DataFrame:
    """``product_id, buyers, place`` of every active product, ``place`` 1 having most buyers.

    Places are counted per number of buyers and part first, so products are never sorted in
    one task.
    """
    buyers = bought.groupBy("product_id").agg(F.count(F.lit(1)).alias("buyers"))
    active = products.where("is_active").select("product_id").join(buyers, "product_id", "left").select(
        "product_id", F.coalesce("buyers", F.lit(0)).alias("buyers"), F.pmod(F.xxhash64("product_id"), F.lit(TIE_PARTS)).alias("part")
    )
    before = F.sum("n").over(Window.orderBy(F.desc("buyers"), "part").rowsBetween(Window.unboundedPreceding, -1))
    parts = active.groupBy("buyers", "part").agg(F.count(F.lit(1)).alias("n")).select("buyers", "part", F.coalesce(before, F.lit(0)).alias("before"))
    within = F.row_number().over(Window.partitionBy("buyers", "part").orderBy("product_id"))
    return active.withColumn("within", within).join(parts, ["buyers", "part"]).select("product_id", "buyers", (F.col("before") + F.col("within")).alias("place"))


def recommend_products(orders: DataFrame, lines: DataFrame, products: DataFrame, until: str, count: int = 10) -> DataFrame:
    """The ``count`` best active products that each customer has not bought before ``until``.

    A product scores by the share of customers who bought it, plus its mean affinity to what
    the customer bought.  Without affinity the order is that of the best sellers, so besides
    related products only a customer's first ``count`` best sellers not yet bought can win: they
    are among as many first places as the customer has purchases, and ``count`` more.
    """
    spark = orders.sparkSession
    past = orders.where((F.col("status") != "Cancelled") & (F.col("order_date") < F.lit(until).cast("timestamp")))
    bought = materialize(spark, lines.select("order_id", "product_id").join(past.select("order_id", "customer_id"), "order_id").select("customer_id", "product_id").distinct(), "purchases")
    sellers = materialize(spark, best_sellers(products, bought), "best_sellers")
    customers = bought.groupBy("customer_id").agg(F.count(F.lit(1)).alias("purchases"))
    popular = (
        customers.select("customer_id", F.explode(F.sequence(F.lit(1), F.col("purchases") + count)).alias("place"))
        .join(sellers.select("place", "product_id"), "place")
        .select("customer_id", "product_id", F.lit(0.0).alias("affinity"))
    )
    related = bought.join(related_products(past, lines), "product_id").select("customer_id", F.col("other_product_id").alias("product_id"), "affinity")
    everyone = customers.agg(F.count(F.lit(1)).alias("customers"))
    best = Window.partitionBy("customer_id").orderBy(F.desc("score"), "place")
    return (
        popular.unionByName(related)
        .groupBy("customer_id", "product_id")
        .agg(F.sum("affinity").alias("affinity"))
        .join(bought, ["customer_id", "product_id"], "left_anti")
        .join(sellers, "product_id")
        .join(customers, "customer_id")
        .crossJoin(F.broadcast(everyone))  # one row
        .withColumn("score", F.col("buyers") / F.col("customers") + F.col("affinity") / F.col("purchases"))
        .withColumn("rank", F.row_number().over(best))
        .where(F.col("rank") <= count)
        .select("customer_id", "rank", "product_id", "score")
    )
