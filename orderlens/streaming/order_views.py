"""The order read model kept current over the event stream with per-order state.

The state of an order is the set of its events, so copies take no room and the order of
arrival does not matter.  Its view applies them in consecutive version order; a version that
arrives early waits until the gap before it closes.  On a log without gaps the views therefore
equal the batch projection however the stream is cut into batches.
"""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.functions.columns import round_money
from orderlens.operators.eventlog import STATUS_OF, parse_messages, typed_events
from orderlens.sources.tables import SCHEMAS
from orderlens.streaming.common import latest_by_batch, run_available

# The lowest event id wins a repeated version, so these two come first.
EVENT_FIELDS = ["version", "event_id", "event_type", "product_id", "unit_price", "quantity", "total"]


def _with(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column through a one-element explode, so that it is computed once per row and not
    again for every array element that refers to it."""
    return df.select("*", F.explode(F.array(value)).alias(name))


def _items_total(items: Column) -> Column:
    """Quantities times the first price of their product, in one pass over the items by product."""
    by_product = F.array_sort(
        F.transform(items, lambda e: F.struct(e["product_id"], e["version"], e["unit_price"], e["quantity"]))
    )
    start = F.struct(
        F.lit(False).alias("any"),
        F.lit(None).cast("string").alias("product_id"),
        F.lit(None).cast("decimal(18,2)").alias("price"),
        F.lit(0).cast("decimal(38,2)").alias("total"),
    )

    def add(sofar: Column, item: Column) -> Column:
        same = sofar["any"] & sofar["product_id"].eqNullSafe(item["product_id"])
        price = F.when(same, sofar["price"]).otherwise(item["unit_price"])
        worth = F.coalesce(price * item["quantity"], F.lit(0))
        return F.struct(
            F.lit(True).alias("any"),
            item["product_id"].alias("product_id"),
            price.alias("price"),
            (sofar["total"] + worth).cast("decimal(38,2)").alias("total"),
        )

    return F.aggregate(by_product, start, add, lambda done: done["total"])


def views_of_events(orders: DataFrame) -> DataFrame:
    """The view of each order (``aggregate_id``) from the set of its ``events``.

    Orders without a create event have no view; they are only reported while a gap is open.
    """
    kind = "event_type"
    known = _with(orders, "_sorted", F.array_sort("events"))
    first = F.filter("_sorted", lambda e, i: ~F.get("_sorted", i - 1)["version"].eqNullSafe(e["version"]))
    known = _with(known, "_versions", first)
    known = _with(known, "_applied", F.filter("_versions", lambda e, i: e["version"] == i + 1))
    # Applied versions count from 1, so a version is also its place in the array.
    created = F.array_max(F.transform(F.filter("_applied", lambda e: e[kind] == "OrderCreatedEvent"), lambda e: e["version"]))
    known = _with(known, "_live", F.slice("_applied", created, F.size("_applied")))
    known = _with(known, "_items", F.filter("_live", lambda e: e[kind] == "ItemAddedEvent"))
    status = F.try_element_at(F.filter("_live", lambda e: e[kind] != "ItemAddedEvent"), F.lit(-1))[kind]
    priced = F.try_element_at(F.filter("_live", lambda e: e[kind].isin("ItemAddedEvent", "OrderConfirmedEvent")), F.lit(-1))
    total = F.when(priced[kind] == "OrderConfirmedEvent", priced["total"]).otherwise(_items_total(F.col("_items")))
    quantity = F.aggregate("_items", F.lit(0).cast("long"), lambda n, e: n + F.coalesce(e["quantity"], F.lit(0)))
    return known.select(
        F.col("aggregate_id").alias("id"),
        F.create_map(*map(F.lit, chain.from_iterable(STATUS_OF.items())))[status].alias("status"),
        round_money(total).alias("total"),
        quantity.cast("int").alias("item_count"),
        F.size("_applied").alias("applied_version"),
        (F.size("_applied") < F.size("_versions")).alias("open_gap"),
    ).where("status IS NOT NULL OR open_gap")


def stream_order_views(spark: SparkSession, source_dir: str, output_dir: str, checkpoint_dir: str) -> None:
    """Add landed event messages to per-order state and write changed views per batch."""
    messages = spark.readStream.schema(SCHEMAS["event_messages"]).parquet(source_dir)
    events = typed_events(parse_messages(messages)).where("version > 0")
    orders = events.groupBy("aggregate_id").agg(F.collect_set(F.struct(*EVENT_FIELDS)).alias("events"))
    run_available(views_of_events(orders), output_dir, checkpoint_dir, output_mode="update")


def current_views(spark: SparkSession, output_dir: str) -> DataFrame:
    """The latest written view of every order."""
    return latest_by_batch(spark, output_dir, ["id"])
