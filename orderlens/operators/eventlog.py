"""Event-log jobs: parse the landed order-event topic, deduplicate, replay and project.

The log is keyed by aggregate (order) id.  Every per-aggregate job groups or windows
on ``aggregate_id``; folds that only need "the last event of a kind" are written as
``max_by`` aggregates, which combine map-side, instead of replaying events one by one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.columns import round_money
from orderlens.functions.fold import FoldSpec, sorted_fold

# The event types of the order aggregate and their payload fields.
KNOWN_TYPES = [
    "OrderCreatedEvent",
    "ItemAddedEvent",
    "OrderConfirmedEvent",
    "OrderShippedEvent",
    "OrderCancelledEvent",
]

ENVELOPE_SCHEMA = (
    "EventId string, AggregateId string, Version int, OccurredAt string, EventType string, "
    "EventData string, Metadata string"
)
PAYLOAD_SCHEMA = (
    "CustomerId string, ProductId string, ProductName string, UnitPrice decimal(18,2), "
    "Quantity int, Total decimal(18,2), ShippedAt string, Reason string"
)
METADATA_SCHEMA = "ExpectedVersion int"

TYPED_COLUMNS = [
    "partition", "offset", "event_id", "aggregate_id", "version", "occurred_at", "event_type",
    "customer_id", "product_id", "product_name", "unit_price", "quantity", "total",
    "shipped_at", "reason",
]

STATUS_OF = {
    "OrderCreatedEvent": "Draft",
    "OrderConfirmedEvent": "Confirmed",
    "OrderShippedEvent": "Shipped",
    "OrderCancelledEvent": "Cancelled",
}


def parse_time(text: Column) -> Column:
    """ISO-8601 UTC text with up to seven fractional digits, truncated to microseconds."""
    return F.try_to_timestamp(F.regexp_replace(text, r"(\.[0-9]{6})[0-9]+", "$1"))


def parse_messages(messages: DataFrame) -> DataFrame:
    """Parse every message; ``quarantine`` names why a row is unusable, else null.

    Reasons: ``bad_envelope`` (not JSON, a field of the wrong type, or a required
    field missing), ``unknown_type`` and ``bad_payload`` (EventData missing or not a
    JSON object of the declared field types).  Each JSON document is parsed once;
    malformed text lands in a corrupt-record field instead of failing the task.  Filters on the raw columns
    are pushed to the scan before any parsing happens.
    """
    corrupt = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_bad"}
    env = F.from_json(F.col("value"), ENVELOPE_SCHEMA + ", _bad string", corrupt)
    # Each parsed struct is produced by a one-element explode: a filter on its fields
    # cannot be pushed below the generator, so the JSON is parsed once per row instead
    # of once more inside every later filter.
    parsed = messages.select(
        "partition", "offset", "key", F.col("timestamp").alias("broker_ts"), "value",
        F.explode(F.array(env)).alias("e"),
    )
    payload = F.from_json(F.col("e.EventData"), PAYLOAD_SCHEMA + ", _bad string", corrupt)
    meta = F.from_json(F.col("e.Metadata"), METADATA_SCHEMA)
    occurred = parse_time(F.col("e.OccurredAt"))
    env_ok = (
        F.col("e").isNotNull()
        & F.col("e._bad").isNull()
        & F.col("e.EventId").isNotNull()
        & F.col("e.AggregateId").isNotNull()
        & F.col("e.Version").isNotNull()
        & occurred.isNotNull()
    )
    parsed = parsed.select("*", F.explode(F.array(payload)).alias("p"))
    payload_ok = F.col("p").isNotNull() & F.col("p._bad").isNull()
    reason = (
        F.when(~F.coalesce(env_ok, F.lit(False)), F.lit("bad_envelope"))
        .when(~F.coalesce(F.col("e.EventType").isin(*KNOWN_TYPES), F.lit(False)), F.lit("unknown_type"))
        .when(~F.coalesce(payload_ok, F.lit(False)), F.lit("bad_payload"))
    )
    p = F.col("p")
    t = F.col("e.EventType")
    return parsed.select(
        "partition",
        "offset",
        "key",
        "broker_ts",
        "value",
        F.col("e.EventId").alias("event_id"),
        F.col("e.AggregateId").alias("aggregate_id"),
        F.col("e.Version").alias("version"),
        occurred.alias("occurred_at"),
        t.alias("event_type"),
        F.when(t == "OrderCreatedEvent", p["CustomerId"]).alias("customer_id"),
        F.when(t == "ItemAddedEvent", p["ProductId"]).alias("product_id"),
        F.when(t == "ItemAddedEvent", p["ProductName"]).alias("product_name"),
        F.when(t == "ItemAddedEvent", p["UnitPrice"]).alias("unit_price"),
        F.when(t == "ItemAddedEvent", p["Quantity"]).alias("quantity"),
        F.when(t == "OrderConfirmedEvent", p["Total"]).alias("total"),
        F.when(t == "OrderShippedEvent", parse_time(p["ShippedAt"])).alias("shipped_at"),
        F.when(t == "OrderCancelledEvent", p["Reason"]).alias("reason"),
        meta["ExpectedVersion"].alias("expected_version"),
        reason.alias("quarantine"),
    )


def typed_events(parsed: DataFrame) -> DataFrame:
    """Well-formed messages of known types, every copy kept."""
    return parsed.filter(F.col("quarantine").isNull()).drop("quarantine", "value", "key")


def quarantined(parsed: DataFrame) -> DataFrame:
    return parsed.filter(F.col("quarantine").isNotNull()).select(
        "partition", "offset", F.col("quarantine").alias("reason"), "value"
    )


def dedupe_events(typed: DataFrame) -> DataFrame:
    """One event per event_id: the copy seen first (broker time, partition, offset).

    ``copies`` counts the deliveries and ``first_seen`` is the kept copy's broker time.
    The result does not depend on the order of the log.
    """
    cols = [c for c in typed.columns if c != "event_id"]
    kept = typed.groupBy("event_id").agg(
        F.min_by(F.struct(*cols), F.struct("broker_ts", "partition", "offset")).alias("k"),
        F.count(F.lit(1)).alias("copies"),
    )
    return kept.select("event_id", "k.*", "copies").withColumn("first_seen", F.col("broker_ts"))


def one_per_version(events: DataFrame) -> DataFrame:
    """One event per (aggregate, version): the lowest event id wins a repeated version.

    Accepts the raw typed events with their copies as well as deduplicated ones: among
    copies of the winning id the first delivered is kept, exactly as ``dedupe_events``
    would, so the deduplication needs no shuffle of its own.
    """
    order = [c for c in ("event_id", "broker_ts", "partition", "offset") if c in events.columns]
    cols = [c for c in events.columns if c not in ("aggregate_id", "version")]
    return events.groupBy("aggregate_id", "version").agg(
        F.min_by(F.struct(*cols), F.struct(*order)).alias("k")
    ).select("aggregate_id", "version", "k.*")


def stream_heads(events: DataFrame) -> DataFrame:
    """Highest version, number of distinct events and latest event time per aggregate."""
    return events.groupBy("aggregate_id").agg(
        F.max("version").alias("head_version"),
        F.count_distinct("event_id").alias("events"),
        F.max("occurred_at").alias("last_event_at"),
    )


def event_history(events: DataFrame, from_version: int = 1) -> DataFrame:
    """Events with version >= from_version, by aggregate then version."""
    return (
        events.filter(F.col("version") >= from_version)
        .select("aggregate_id", "version", "event_id", "event_type", "occurred_at")
        .orderBy("aggregate_id", "version", "event_id")
    )


def events_in_range(events: DataFrame, start=None, end=None) -> DataFrame:
    """Events with start <= occurred_at <= end (either bound optional), in time order."""
    cond = F.lit(True)
    if start is not None:
        cond = cond & (F.col("occurred_at") >= F.lit(start).cast("timestamp"))
    if end is not None:
        cond = cond & (F.col("occurred_at") <= F.lit(end).cast("timestamp"))
    return (
        events.filter(cond)
        .select("event_id", "aggregate_id", "version", "event_type", "occurred_at")
        .orderBy("occurred_at", "aggregate_id", "version", "event_id")
    )


def event_stream_gaps(events: DataFrame, parsed: DataFrame) -> DataFrame:
    """Aggregates with missing versions, no create, repeated versions or unknown types."""
    unknown = (
        parsed.filter(F.col("quarantine") == "unknown_type")
        .select("aggregate_id", "version", "event_id", F.lit(True).alias("unknown"))
        .dropDuplicates(["event_id"])
    )
    known = events.select("aggregate_id", "version", "event_id", F.col("event_type"), F.lit(False).alias("unknown"))
    allv = known.unionByName(unknown, allowMissingColumns=True)
    per_version = allv.groupBy("aggregate_id", "version").agg(
        F.count_distinct("event_id").alias("ids"),
        F.max((F.col("event_type") == "OrderCreatedEvent")).alias("create"),
        F.count_distinct(F.when(F.col("unknown"), F.col("event_id"))).alias("unknown_ids"),
    )
    agg = per_version.groupBy("aggregate_id").agg(
        F.max("version").alias("head_version"),
        F.count_if(F.col("version") >= 1).alias("present"),
        F.coalesce(F.max("create"), F.lit(False)).alias("has_create"),
        F.count_if(F.col("ids") > 1).alias("repeated_versions"),
        F.sum("unknown_ids").alias("unknown_types"),
    )
    out = agg.select(
        "aggregate_id",
        "head_version",
        F.greatest(F.col("head_version") - F.col("present"), F.lit(0)).cast("bigint").alias("missing_versions"),
        "has_create",
        "repeated_versions",
        F.col("unknown_types").cast("bigint").alias("unknown_types"),
    )
    return out.filter(
        (F.col("missing_versions") > 0)
        | ~F.col("has_create")
        | (F.col("repeated_versions") > 0)
        | (F.col("unknown_types") > 0)
    )


STATUS_EVENTS = ["OrderConfirmedEvent", "OrderShippedEvent", "OrderCancelledEvent"]


def _status_name(event_type: Column) -> Column:
    return F.element_at(
        F.create_map(*[x for k, v in STATUS_OF.items() for x in (F.lit(k), F.lit(v))]), event_type
    )


def _when_type(types, value: Column) -> Column:
    t = F.col("event_type")
    cond = t.isin(*types) if isinstance(types, list) else (t == types)
    return F.when(cond, value)


def replay_orders(events: DataFrame) -> DataFrame:
    """Rebuild each order from its events in version order, applying no guards.

    Created sets the customer and zeroes the total but keeps items; ItemAdded merges
    by product and sets the total to the merged sum; the status events set the status.
    Each rule is "the last event of a kind wins", so the replay is a two-level
    aggregate: first per (order, product) for the item merge, carrying partial
    "latest" values, then per order.  Both levels combine map-side, and the log is
    read once.
    """
    ev = one_per_version(events)
    v = F.col("version")
    is_item = F.col("event_type") == "ItemAddedEvent"
    level1 = ev.groupBy("aggregate_id", is_item.alias("is_item"), F.when(is_item, F.col("product_id")).alias("pid")).agg(
        F.sum(F.when(is_item, F.col("quantity"))).alias("qty"),
        F.min_by(F.when(is_item, F.col("unit_price")), F.when(is_item, v)).alias("price"),
        F.max_by(F.col("customer_id"), _when_type("OrderCreatedEvent", v)).alias("cust"),
        F.max(_when_type("OrderCreatedEvent", v)).alias("create_v"),
        F.max_by(F.col("event_type"), _when_type(STATUS_EVENTS, v)).alias("status_ev"),
        F.max(_when_type(STATUS_EVENTS, v)).alias("status_v"),
        F.max(_when_type("ItemAddedEvent", v)).alias("add_v"),
        F.max(v).alias("max_v"),
    )
    level2 = level1.groupBy("aggregate_id").agg(
        F.max_by("cust", "create_v").alias("customer_id"),
        F.max_by("status_ev", "status_v").alias("status_ev"),
        F.max("create_v").alias("create_v"),
        F.max("add_v").alias("add_v"),
        F.max("max_v").alias("version"),
        F.count_if(F.col("is_item")).cast("int").alias("lines"),
        F.sum("qty").cast("bigint").alias("item_quantity"),
        F.sum(F.col("price") * F.col("qty")).alias("_sum"),
    )
    zeroed = F.col("create_v").isNotNull() & (F.col("add_v").isNull() | (F.col("create_v") > F.col("add_v")))
    total = F.when(zeroed | F.col("_sum").isNull(), F.lit(0)).otherwise(F.col("_sum"))
    return level2.select(
        "aggregate_id",
        "customer_id",
        F.coalesce(_status_name(F.col("status_ev")), F.lit("Draft")).alias("status"),
        "lines",
        F.coalesce(F.col("item_quantity"), F.lit(0).cast("bigint")).alias("item_quantity"),
        round_money(total).alias("total"),
        "version",
    )


def split_by_retention(events: DataFrame, as_of: str, retention_days: int = 365) -> DataFrame:
    """One event per (aggregate, version), with ``folded`` telling which ones a snapshot replaces.

    These are an order's events before its first one, in version order, that is still within
    retention.  An old event recorded after a recent one stays, so what is kept always
    follows the snapshot.
    """
    kept_from = F.lit(as_of).cast("timestamp") - F.make_dt_interval(F.lit(retention_days))
    events = one_per_version(events)
    recent = events.where(F.col("occurred_at") >= kept_from).groupBy("aggregate_id").agg(F.min("version").alias("_first_kept"))
    folded = F.coalesce(F.col("version") < F.col("_first_kept"), F.lit(True))
    return events.join(recent, "aggregate_id", "left").withColumn("folded", folded).drop("_first_kept")


def order_snapshots(split: DataFrame) -> DataFrame:
    """One row per order with folded events: its state after them, and how many there were.

    ``items``, ``created`` and ``last_status`` carry the versions that decide how later events
    continue the order; :func:`snapshot_events` turns them back into events.
    """
    kind, version = F.col("event_type"), F.col("version")
    counts = split.groupBy("aggregate_id").agg(
        F.count_if("folded").alias("folded"),
        F.count_if(~F.col("folded")).alias("kept"),
        F.max(F.when(F.col("folded") & (kind == "OrderCreatedEvent"), F.struct("version", "customer_id"))).alias("created"),
        F.max(F.when(F.col("folded") & kind.isin(STATUS_EVENTS), F.struct("version", "event_type"))).alias("last_status"),
    )
    folded = split.where("folded")
    items = (
        folded.where(kind == "ItemAddedEvent")
        .groupBy("aggregate_id", "product_id")
        .agg(
            F.max(version).alias("version"),
            F.min_by(F.struct("product_name", "unit_price"), version).alias("first"),
            F.sum("quantity").alias("quantity"),
        )
        .groupBy("aggregate_id")
        .agg(F.array_sort(F.collect_list(F.struct("version", "product_id", "first.product_name", "first.unit_price", "quantity"))).alias("items"))
    )
    return (
        replay_orders(folded)
        .withColumnRenamed("version", "snapshot_version")
        .join(counts, "aggregate_id")
        .join(items, "aggregate_id", "left")
        .select("aggregate_id", "snapshot_version", "folded", "kept", "customer_id", "status", "lines", "total", "items", "created", "last_status")
    )


def snapshot_events(snapshots: DataFrame) -> DataFrame:
    """Snapshots as the few events that lead to the same state.

    Replaying them with the kept events gives what the full log gives: an item stands at the
    version of its last addition, with its first price and whole quantity.
    """
    fields = {"version": "int", "event_type": "string", "event_id": "string", "customer_id": "string", "product_id": "string", "unit_price": "decimal(18,2)", "quantity": "bigint"}

    def event(version: Column, event_type: Column, **payload: Column) -> Column:
        given = {"version": version, "event_type": event_type, "event_id": F.lit("snapshot")} | payload
        return F.struct(*[given.get(name, F.lit(None)).cast(kind).alias(name) for name, kind in fields.items()])

    added = F.transform(
        F.coalesce("items", F.array()),
        lambda i: event(i["version"], F.lit("ItemAddedEvent"), product_id=i["product_id"], unit_price=i["unit_price"], quantity=i["quantity"]),
    )
    created = F.when(F.col("created").isNotNull(), event(F.col("created.version"), F.lit("OrderCreatedEvent"), customer_id=F.col("created.customer_id")))
    status = F.when(F.col("last_status").isNotNull(), event(F.col("last_status.version"), F.col("last_status.event_type")))
    return snapshots.select("aggregate_id", F.inline(F.concat(added, F.array_compact(F.array(created, status)))))


def order_cycle_times(events: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per month of creation: how many orders get confirmed, shipped and cancelled, and how fast.

    Hours run between the first events of each kind; orders that have both count, also when
    the later one is recorded first.  Percentiles are values of such orders, at most
    ``1 / accuracy`` of all ranks away from the exact one, from sketches that merge, so no
    month is sorted.  Takes events with or without their copies.
    """
    def first(event_type: str) -> Column:
        return F.min(F.when(F.col("event_type") == event_type, F.col("occurred_at")))

    orders = events.groupBy("aggregate_id").agg(
        first("OrderCreatedEvent").alias("created"),
        first("OrderConfirmedEvent").alias("confirmed"),
        first("OrderShippedEvent").alias("shipped"),
        first("OrderCancelledEvent").alias("cancelled"),
    ).where("created IS NOT NULL")
    hours = {name: (F.unix_micros(name) - F.unix_micros("created")) / 3_600_000_000 for name in ("confirmed", "shipped")}
    months = orders.groupBy(F.to_date(F.date_trunc("month", "created")).alias("month")).agg(
        *[F.count(name).alias(name) for name in ("created", "confirmed", "shipped", "cancelled")],
        *[F.percentile_approx(value, [0.5, 0.9], accuracy).alias(f"_{name}") for name, value in hours.items()],
    )
    return months.select(
        "month", "created", "confirmed", "shipped", "cancelled",
        *[F.get(f"_{name}", F.lit(i)).alias(f"{short}_{p}") for name, short in (("confirmed", "confirm"), ("shipped", "ship")) for i, p in enumerate(("p50", "p90"))],
    )


VIEW_ITEM_TYPE = (
    "array<struct<product_id:string,product_name:string,unit_price:decimal(18,2),"
    "quantity:int,total_price:decimal(18,2)>>"
)


def project_order_views(events: DataFrame) -> DataFrame:
    """The denormalised order read model under the projection rules.

    Only aggregates with a create; everything before the last create is ignored.
    Confirmed replaces the total with its payload's; whichever of ItemAdded and
    Confirmed came last decides the total.  Shipped takes its time from the payload.
    ``last_write`` is the broker time of the latest applied event.

    The log is read once and spread once by order: choosing one event per version, finding
    the last create and both aggregation levels (per product, then per order) use that.
    """
    ev = one_per_version(events.repartition("aggregate_id"))
    v = F.col("version")
    created = F.when(F.col("event_type") == "OrderCreatedEvent", F.struct("version", "customer_id", "occurred_at"))
    last_create = F.max(created).over(Window.partitionBy("aggregate_id"))
    live = ev.withColumn("c", last_create).filter(F.col("aggregate_id").isNotNull() & (v >= F.col("c.version")))
    is_item = F.col("event_type") == "ItemAddedEvent"
    level1 = live.groupBy("aggregate_id", is_item.alias("is_item"), F.when(is_item, F.col("product_id")).alias("pid")).agg(
        F.first("c").alias("c"),
        F.sum(F.when(is_item, F.col("quantity"))).alias("qty"),
        F.min_by(F.when(is_item, F.struct("product_name", "unit_price")), F.when(is_item, v)).alias("first"),
        F.min(F.when(is_item, v)).alias("first_v"),
        F.max_by(F.col("event_type"), _when_type(STATUS_EVENTS, v)).alias("status_ev"),
        F.max(_when_type(STATUS_EVENTS, v)).alias("status_v"),
        F.max_by(F.struct("occurred_at", "total"), _when_type("OrderConfirmedEvent", v)).alias("conf"),
        F.max(_when_type("OrderConfirmedEvent", v)).alias("conf_v"),
        F.max_by(F.col("shipped_at"), _when_type("OrderShippedEvent", v)).alias("ship"),
        F.max(_when_type("OrderShippedEvent", v)).alias("ship_v"),
        F.max(_when_type("ItemAddedEvent", v)).alias("add_v"),
        F.max("broker_ts").alias("last_write"),
    )
    line_total = F.col("first.unit_price") * F.col("qty")
    item = F.when(
        F.col("is_item"),
        F.struct(
            F.col("first_v").alias("_order"),
            F.col("pid").alias("product_id"),
            F.col("first.product_name").alias("product_name"),
            F.col("first.unit_price").alias("unit_price"),
            F.col("qty").cast("int").alias("quantity"),
            round_money(line_total).alias("total_price"),
        ),
    )
    level2 = level1.groupBy("aggregate_id").agg(
        F.first("c").alias("c"),
        F.max_by("status_ev", "status_v").alias("status_ev"),
        F.max_by("conf", "conf_v").alias("conf"),
        F.max("conf_v").alias("conf_v"),
        F.max_by("ship", "ship_v").alias("shipped_at"),
        F.max("add_v").alias("add_v"),
        F.max("last_write").alias("last_write"),
        F.array_sort(F.collect_list(item)).alias("_items"),
        F.sum(F.when(F.col("is_item"), line_total)).alias("_sum"),
        F.sum(F.when(F.col("is_item"), F.col("qty"))).alias("_qty"),
    )
    confirmed_last = F.col("conf_v").isNotNull() & (F.col("add_v").isNull() | (F.col("conf_v") > F.col("add_v")))
    total = (
        F.when(confirmed_last, F.col("conf.total"))
        .when(F.col("_sum").isNotNull(), F.col("_sum"))
        .otherwise(F.lit(0))
    )
    item_arr = F.transform(
        "_items",
        lambda i: F.struct(*[i[f].alias(f) for f in ["product_id", "product_name", "unit_price", "quantity", "total_price"]]),
    )
    return level2.select(
        F.col("aggregate_id").alias("id"),
        F.col("c.customer_id").alias("customer_id"),
        F.lit("").alias("customer_name"),
        F.lit("").alias("customer_email"),
        F.coalesce(_status_name(F.col("status_ev")), F.lit("Draft")).alias("status"),
        round_money(total).alias("total"),
        F.coalesce(F.col("_qty"), F.lit(0)).cast("int").alias("item_count"),
        F.col("c.occurred_at").alias("created_at"),
        F.col("conf.occurred_at").alias("confirmed_at"),
        "shipped_at",
        F.coalesce(item_arr, F.array().cast(VIEW_ITEM_TYPE)).alias("items"),
        "last_write",
    )


VIEW_COLUMNS = [
    "id", "customer_id", "customer_name", "customer_email", "status", "total", "item_count",
    "created_at", "confirmed_at", "shipped_at", "items",
]


def expire_order_views(views: DataFrame, as_of: str, retention_days: int = 30) -> DataFrame:
    """Keep views whose last write plus the retention period is after ``as_of``."""
    expires = F.col("last_write") + F.make_dt_interval(F.lit(retention_days))
    return views.filter(expires > F.lit(as_of).cast("timestamp")).select(
        "id", "status", "last_write", expires.alias("expires_at")
    )


def order_membership(views: DataFrame) -> DataFrame:
    """Order ids and counts per customer and per status; each view counted once each."""
    pairs = views.select(
        "id",
        F.explode(
            F.array(
                F.struct(F.lit("customer").alias("dimension"), F.col("customer_id").alias("value")),
                F.struct(F.lit("status").alias("dimension"), F.col("status").alias("value")),
            )
        ).alias("p"),
    ).select("id", "p.dimension", "p.value").filter(F.col("value").isNotNull())
    return pairs.groupBy("dimension", "value").agg(
        F.count(F.lit(1)).alias("orders"), F.sort_array(F.collect_list("id")).alias("order_ids")
    )


def newest_orders_page(views: DataFrame, skip: int = 0, take: int = 50) -> DataFrame:
    """Views newest first by creation time in whole seconds, then id; rows skip+1..skip+take."""
    secs = F.unix_seconds(F.col("created_at"))
    page = views.orderBy(secs.desc(), F.col("id").desc()).offset(skip).limit(take)
    w = Window.orderBy(F.unix_seconds(F.col("created_at")).desc(), F.col("id").desc())
    return page.select(
        (F.row_number().over(w) + F.lit(skip)).cast("int").alias("position"),
        "id", "created_at", "status", "total",
    ).orderBy("position")


def order_status_changes(events: DataFrame) -> DataFrame:
    """Status transitions per aggregate in version order, with the previous status."""
    ev = one_per_version(events)
    status = F.element_at(
        F.create_map(*[x for k, v in STATUS_OF.items() for x in (F.lit(k), F.lit(v))]), F.col("event_type")
    )
    st = ev.select("aggregate_id", "version", "occurred_at", status.alias("new_status")).filter(
        F.col("new_status").isNotNull()
    )
    w = Window.partitionBy("aggregate_id").orderBy("version")
    prev = st.withColumn("previous_status", F.lag("new_status").over(w))
    return prev.filter(~F.col("previous_status").eqNullSafe(F.col("new_status"))).select(
        "aggregate_id", "version", "previous_status", "new_status", F.col("occurred_at").alias("changed_at")
    )


def _iso(ts: Column) -> Column:
    return F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'")


def export_events(events: DataFrame) -> DataFrame:
    """Keyed messages: key = aggregate id, value = JSON envelope with the payload as a
    JSON string, headers event-type, aggregate-id and version as UTF-8 bytes."""
    t = F.col("event_type")
    envelope_fields = [
        F.col("event_id").alias("EventId"),
        F.col("aggregate_id").alias("AggregateId"),
        F.col("version").alias("Version"),
        _iso(F.col("occurred_at")).alias("OccurredAt"),
        t.alias("EventType"),
    ]
    payload = (
        F.when(t == "OrderCreatedEvent", F.to_json(F.struct(F.col("customer_id").alias("CustomerId"), *envelope_fields)))
        .when(
            t == "ItemAddedEvent",
            F.to_json(
                F.struct(
                    F.col("product_id").alias("ProductId"),
                    F.col("product_name").alias("ProductName"),
                    F.col("unit_price").alias("UnitPrice"),
                    F.col("quantity").alias("Quantity"),
                    *envelope_fields,
                )
            ),
        )
        .when(t == "OrderConfirmedEvent", F.to_json(F.struct(F.col("total").alias("Total"), *envelope_fields)))
        .when(t == "OrderShippedEvent", F.to_json(F.struct(_iso(F.col("shipped_at")).alias("ShippedAt"), *envelope_fields)))
        .when(t == "OrderCancelledEvent", F.to_json(F.struct(F.col("reason").alias("Reason"), *envelope_fields)))
    )
    meta = F.to_json(F.struct(F.col("expected_version").alias("ExpectedVersion")))
    value = F.to_json(F.struct(*envelope_fields, payload.alias("EventData"), meta.alias("Metadata")))
    header_keys = F.array(F.lit("event-type"), F.lit("aggregate-id"), F.lit("version"))
    headers = F.array(
        F.struct(F.lit("event-type").alias("key"), F.encode(t, "UTF-8").alias("value")),
        F.struct(F.lit("aggregate-id").alias("key"), F.encode(F.col("aggregate_id"), "UTF-8").alias("value")),
        F.struct(F.lit("version").alias("key"), F.encode(F.col("version").cast("string"), "UTF-8").alias("value")),
    )
    return events.select(
        F.col("aggregate_id").alias("key"),
        value.alias("value"),
        "event_id",
        "version",
        header_keys.alias("header_keys"),
        headers.alias("headers"),
    )


class _Appender(FoldSpec):
    def start(self, row):
        return {"head": 0}

    def step(self, state, row):
        ev = row["expected_version"]
        ok = ev is not None and ev == state["head"]
        if ok:
            state["head"] = row["max_version"]
        return [{
            "aggregate_id": row["aggregate_id"], "expected_version": ev, "events": row["events"],
            "accepted": ok, "head_after": state["head"],
        }]


def append_events_checked(events: DataFrame) -> DataFrame:
    """Admit each batch (aggregate, expected version) only if it expects the current head.

    Batches of an aggregate are offered in ascending expected version starting from an
    empty store; an accepted batch moves the head to its highest version.  Whether a
    batch is accepted depends on which earlier ones were, so batches are folded in order.
    """
    batches = events.groupBy("aggregate_id", "expected_version").agg(
        F.count(F.lit(1)).alias("events"), F.max("version").alias("max_version")
    )
    ordered = batches.withColumn("_missing", F.col("expected_version").isNull())
    return sorted_fold(
        ordered,
        ["aggregate_id"],
        ["_missing", "expected_version"],
        _Appender,
        "aggregate_id string, expected_version int, events bigint, accepted boolean, head_after int",
    )


def route_events(events: DataFrame, subscriptions: list[tuple[str, str]]) -> DataFrame:
    """One row per (subscriber, event) whose type the subscriber takes.

    ``subscriptions`` holds (subscriber, event_type), a few per handler.  They are part of
    the expression, so the log needs no shuffle on its handful of event types.
    """
    takers = F.array().cast("array<string>")
    for event_type in sorted({kind for _, kind in subscriptions}):
        names = sorted({name for name, kind in subscriptions if kind == event_type})
        takers = F.when(F.col("event_type") == event_type, F.array(*map(F.lit, names))).otherwise(takers)
    return events.withColumn("subscriber", F.explode(takers)).select(
        "subscriber", "event_id", "event_type", "aggregate_id", "version"
    )


def upsert_order_views(base: DataFrame, changes: DataFrame) -> DataFrame:
    """Merge a change set into stored views: the highest-seq change per id wins; a
    'delete' removes the id (a no-op if absent), a 'save' inserts or overwrites.

    ``base``: id, status, total, item_count, last_write.  ``changes``: the same plus
    op and seq.
    """
    latest = changes.groupBy("id").agg(
        F.max_by(F.struct("op", "status", "total", "item_count", "last_write"), "seq").alias("c")
    )
    j = base.join(latest, "id", "full_outer")
    keep = F.col("c").isNull() | (F.col("c.op") != "delete")
    take = F.col("c").isNotNull()
    return j.filter(keep).select(
        "id",
        F.when(take, F.col("c.status")).otherwise(F.col("status")).alias("status"),
        F.when(take, F.col("c.total")).otherwise(F.col("total")).alias("total"),
        F.when(take, F.col("c.item_count")).otherwise(F.col("item_count")).alias("item_count"),
        F.when(take, F.col("c.last_write")).otherwise(F.col("last_write")).alias("last_write"),
    )


# Typed events, one per event id (first delivery by broker time, partition, offset),
# restated in SQL to cross-check the event-log jobs on a second engine.
_UNIQUE_EVENTS_SQL = """
WITH j AS (SELECT partition, "offset", timestamp AS broker_ts, value FROM event_messages WHERE json_valid(value)),
e AS (SELECT partition, "offset", broker_ts,
             value->>'$.EventId' AS event_id, value->>'$.AggregateId' AS aggregate_id,
             TRY_CAST(value->>'$.Version' AS INTEGER) AS version,
             TRY_CAST(regexp_replace(value->>'$.OccurredAt', '(\\.[0-9]{6})[0-9]+', '\\1') AS TIMESTAMPTZ)
               AS occurred_at,
             value->>'$.EventType' AS event_type, value->>'$.EventData' AS payload,
             value->>'$.Metadata' AS metadata
      FROM j),
t AS (SELECT * FROM e
      WHERE event_id IS NOT NULL AND aggregate_id IS NOT NULL AND version IS NOT NULL AND occurred_at IS NOT NULL
        AND event_type IN ('OrderCreatedEvent', 'ItemAddedEvent', 'OrderConfirmedEvent', 'OrderShippedEvent',
                           'OrderCancelledEvent')
        AND json_valid(payload) AND json_type(payload) = 'OBJECT'),
u AS (SELECT *, count(*) OVER (PARTITION BY event_id) AS copies,
             row_number() OVER (PARTITION BY event_id ORDER BY broker_ts, partition, "offset") AS k
      FROM t)
"""

DEDUPE_EVENTS_SQL = _UNIQUE_EVENTS_SQL + """
SELECT event_id, aggregate_id, version, occurred_at, event_type, copies, broker_ts AS first_seen FROM u WHERE k = 1
"""

STREAM_HEADS_SQL = _UNIQUE_EVENTS_SQL + """
SELECT aggregate_id, max(version) AS head_version, count(*) AS events, max(occurred_at) AS last_event_at
FROM u WHERE k = 1 GROUP BY aggregate_id
"""

EVENT_HISTORY_SQL = _UNIQUE_EVENTS_SQL + """
SELECT aggregate_id, version, event_id, event_type, occurred_at FROM u WHERE k = 1 AND version >= 3
"""

EVENTS_IN_RANGE_SQL = _UNIQUE_EVENTS_SQL + """
SELECT event_id, aggregate_id, version, event_type, occurred_at FROM u
WHERE k = 1 AND occurred_at BETWEEN TIMESTAMPTZ '2025-03-01 00:00:00+00' AND TIMESTAMPTZ '2025-03-31 23:59:59.999999+00'
"""

ORDER_STATUS_CHANGES_SQL = _UNIQUE_EVENTS_SQL + """,
v AS (SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY aggregate_id, version ORDER BY event_id) AS kv FROM u WHERE k = 1)
      WHERE kv = 1),
s AS (SELECT aggregate_id, version, occurred_at,
             CASE event_type WHEN 'OrderCreatedEvent' THEN 'Draft' WHEN 'OrderConfirmedEvent' THEN 'Confirmed'
                             WHEN 'OrderShippedEvent' THEN 'Shipped' WHEN 'OrderCancelledEvent' THEN 'Cancelled' END
               AS status
      FROM v),
p AS (SELECT *, lag(status) OVER (PARTITION BY aggregate_id ORDER BY version) AS prev FROM s WHERE status IS NOT NULL)
SELECT aggregate_id, version, prev AS previous_status, status AS new_status, occurred_at AS changed_at
FROM p WHERE prev IS DISTINCT FROM status
"""

# Missing versions are counted by brute force here: every integer 1..head is listed and
# looked up, where the job counts distinct versions instead.
EVENT_STREAM_GAPS_SQL = _UNIQUE_EVENTS_SQL + """,
unk AS (SELECT DISTINCT event_id, aggregate_id, version FROM e
        WHERE event_id IS NOT NULL AND aggregate_id IS NOT NULL AND version IS NOT NULL AND occurred_at IS NOT NULL
          AND (event_type IS NULL OR event_type NOT IN ('OrderCreatedEvent', 'ItemAddedEvent', 'OrderConfirmedEvent',
                                                        'OrderShippedEvent', 'OrderCancelledEvent'))),
a AS (SELECT aggregate_id, version, event_id, event_type FROM u WHERE k = 1
      UNION ALL SELECT aggregate_id, version, event_id, NULL FROM unk),
heads AS (SELECT aggregate_id, max(version) AS head_version,
                 coalesce(bool_or(event_type = 'OrderCreatedEvent'), false) AS has_create
          FROM a GROUP BY aggregate_id),
wanted AS (SELECT aggregate_id, unnest(generate_series(1, head_version)) AS v FROM heads WHERE head_version >= 1),
missing AS (SELECT w.aggregate_id, count(*) AS n FROM wanted w
            WHERE NOT EXISTS (SELECT 1 FROM a WHERE a.aggregate_id = w.aggregate_id AND a.version = w.v)
            GROUP BY w.aggregate_id),
repeated AS (SELECT aggregate_id, count(*) AS n FROM (
               SELECT aggregate_id, version FROM a GROUP BY aggregate_id, version HAVING count(DISTINCT event_id) > 1)
             GROUP BY aggregate_id),
unknown AS (SELECT aggregate_id, count(DISTINCT event_id) AS n FROM unk GROUP BY aggregate_id),
r AS (SELECT h.aggregate_id, h.head_version, coalesce(m.n, 0) AS missing_versions, h.has_create,
             coalesce(p.n, 0) AS repeated_versions, coalesce(x.n, 0) AS unknown_types
      FROM heads h
      LEFT JOIN missing m ON m.aggregate_id = h.aggregate_id
      LEFT JOIN repeated p ON p.aggregate_id = h.aggregate_id
      LEFT JOIN unknown x ON x.aggregate_id = h.aggregate_id)
SELECT * FROM r WHERE missing_versions > 0 OR NOT has_create OR repeated_versions > 0 OR unknown_types > 0
"""

INGEST_EVENT_MESSAGES_SQL = _UNIQUE_EVENTS_SQL + """
SELECT partition, "offset", event_id, aggregate_id, version, occurred_at, event_type,
       CASE WHEN event_type = 'OrderCreatedEvent' THEN payload->>'$.CustomerId' END AS customer_id,
       CASE WHEN event_type = 'ItemAddedEvent' THEN payload->>'$.ProductId' END AS product_id,
       CASE WHEN event_type = 'ItemAddedEvent' THEN payload->>'$.ProductName' END AS product_name,
       CASE WHEN event_type = 'ItemAddedEvent' THEN CAST(payload->>'$.UnitPrice' AS DECIMAL(18,2)) END AS unit_price,
       CASE WHEN event_type = 'ItemAddedEvent' THEN CAST(payload->>'$.Quantity' AS INTEGER) END AS quantity,
       CASE WHEN event_type = 'OrderConfirmedEvent' THEN CAST(payload->>'$.Total' AS DECIMAL(18,2)) END AS total,
       CASE WHEN event_type = 'OrderShippedEvent'
            THEN TRY_CAST(regexp_replace(payload->>'$.ShippedAt', '(\\.[0-9]{6})[0-9]+', '\\1') AS TIMESTAMPTZ) END
         AS shipped_at,
       CASE WHEN event_type = 'OrderCancelledEvent' THEN payload->>'$.Reason' END AS reason
FROM t
"""

ROUTE_EVENTS_SQL = _UNIQUE_EVENTS_SQL + """,
subs(subscriber, event_type) AS (VALUES
  ('projection', 'OrderCreatedEvent'), ('projection', 'ItemAddedEvent'), ('projection', 'OrderConfirmedEvent'),
  ('projection', 'OrderShippedEvent'), ('projection', 'OrderCancelledEvent'),
  ('notifier', 'OrderShippedEvent'), ('notifier', 'OrderCancelledEvent'), ('billing', 'OrderConfirmedEvent'))
SELECT subs.subscriber, u.event_id, u.event_type, u.aggregate_id, u.version
FROM u JOIN subs ON subs.event_type = u.event_type WHERE u.k = 1
"""

# The order read model in SQL: one event per (aggregate, version), everything from the
# last create on, each field from the latest event that sets it.
_ORDER_VIEWS_SQL = _UNIQUE_EVENTS_SQL + """,
v AS (SELECT *, payload->>'$.CustomerId' AS customer_id, payload->>'$.ProductId' AS product_id,
             payload->>'$.ProductName' AS product_name, CAST(payload->>'$.UnitPrice' AS DECIMAL(18,2)) AS unit_price,
             CAST(payload->>'$.Quantity' AS INTEGER) AS quantity, CAST(payload->>'$.Total' AS DECIMAL(18,2)) AS total,
             TRY_CAST(regexp_replace(payload->>'$.ShippedAt', '(\\.[0-9]{6})[0-9]+', '\\1') AS TIMESTAMPTZ) AS shipped_at
      FROM (SELECT *, row_number() OVER (PARTITION BY aggregate_id, version ORDER BY event_id) AS kv
            FROM u WHERE k = 1) WHERE kv = 1),
lc AS (SELECT aggregate_id, max(version) AS cv FROM v WHERE event_type = 'OrderCreatedEvent' GROUP BY aggregate_id),
live AS (SELECT v.*, lc.cv FROM v JOIN lc ON lc.aggregate_id = v.aggregate_id WHERE v.version >= lc.cv),
latest AS (SELECT *, row_number() OVER (PARTITION BY aggregate_id, event_type ORDER BY version DESC) AS r FROM live),
firsts AS (SELECT *, row_number() OVER (PARTITION BY aggregate_id, product_id ORDER BY version) AS f
           FROM live WHERE event_type = 'ItemAddedEvent'),
it AS (SELECT f.aggregate_id, f.product_id, f.product_name, f.unit_price, f.version AS first_v, s.qty
       FROM firsts f JOIN (SELECT aggregate_id, product_id, sum(quantity) AS qty FROM live
                           WHERE event_type = 'ItemAddedEvent' GROUP BY aggregate_id, product_id) s
         ON s.aggregate_id = f.aggregate_id AND s.product_id IS NOT DISTINCT FROM f.product_id
       WHERE f.f = 1),
items AS (SELECT aggregate_id, sum(unit_price * qty) AS item_sum, sum(qty) AS item_count,
                 list({'product_id': product_id, 'product_name': product_name, 'unit_price': unit_price,
                       'quantity': CAST(qty AS INTEGER),
                       'total_price': CAST(round(unit_price * qty, 2) AS DECIMAL(18,2))} ORDER BY first_v) AS items
          FROM it GROUP BY aggregate_id),
status AS (SELECT aggregate_id, event_type FROM (
             SELECT *, row_number() OVER (PARTITION BY aggregate_id ORDER BY version DESC) AS s FROM live
             WHERE event_type IN ('OrderConfirmedEvent', 'OrderShippedEvent', 'OrderCancelledEvent')) WHERE s = 1),
views AS (
  SELECT c.aggregate_id AS id, c.customer_id, '' AS customer_name, '' AS customer_email,
         CASE st.event_type WHEN 'OrderConfirmedEvent' THEN 'Confirmed' WHEN 'OrderShippedEvent' THEN 'Shipped'
                            WHEN 'OrderCancelledEvent' THEN 'Cancelled' ELSE 'Draft' END AS status,
         CAST(round(CASE WHEN cf.version IS NOT NULL AND (ad.version IS NULL OR cf.version > ad.version)
                         THEN cf.total ELSE coalesce(i.item_sum, 0) END, 2) AS DECIMAL(18,2)) AS total,
         CAST(coalesce(i.item_count, 0) AS INTEGER) AS item_count, c.occurred_at AS created_at,
         cf.occurred_at AS confirmed_at, sh.shipped_at, coalesce(i.items, []) AS items
  FROM latest c
  LEFT JOIN latest cf ON cf.aggregate_id = c.aggregate_id AND cf.event_type = 'OrderConfirmedEvent' AND cf.r = 1
  LEFT JOIN latest ad ON ad.aggregate_id = c.aggregate_id AND ad.event_type = 'ItemAddedEvent' AND ad.r = 1
  LEFT JOIN latest sh ON sh.aggregate_id = c.aggregate_id AND sh.event_type = 'OrderShippedEvent' AND sh.r = 1
  LEFT JOIN status st ON st.aggregate_id = c.aggregate_id
  LEFT JOIN items i ON i.aggregate_id = c.aggregate_id
  WHERE c.event_type = 'OrderCreatedEvent' AND c.r = 1)
"""

PROJECT_ORDER_VIEWS_SQL = _ORDER_VIEWS_SQL + "SELECT * FROM views"

NEWEST_ORDERS_PAGE_SQL = _ORDER_VIEWS_SQL + """
SELECT CAST(position AS INTEGER) AS position, id, created_at, status, total FROM (
  SELECT *, row_number() OVER (ORDER BY date_trunc('second', created_at) DESC, id DESC) AS position FROM views)
WHERE position BETWEEN 101 AND 150
"""

EXPIRE_ORDER_VIEWS_SQL = _ORDER_VIEWS_SQL + """,
w AS (SELECT aggregate_id, max(broker_ts) AS last_write FROM e WHERE aggregate_id IS NOT NULL GROUP BY aggregate_id)
SELECT views.id, views.status, w.last_write, w.last_write + INTERVAL 30 DAY AS expires_at
FROM views JOIN w ON w.aggregate_id = views.id
WHERE w.last_write + INTERVAL 30 DAY > TIMESTAMPTZ '2026-01-01 00:00:00+00'
"""

ORDER_MEMBERSHIP_SQL = _ORDER_VIEWS_SQL + """
SELECT 'customer' AS dimension, customer_id AS value, count(*) AS orders, list(id ORDER BY id) AS order_ids
FROM views WHERE customer_id IS NOT NULL GROUP BY customer_id
UNION ALL
SELECT 'status', status, count(*), list(id ORDER BY id) FROM views GROUP BY status
"""


def _replay_sql(occurred_by: str | None = None, folded_before: str | None = None) -> str:
    """The unguarded replay in SQL as table ``replayed``, optionally over events that occurred
    by a time, or only over those before an order's first one from a time on."""
    fold = f"""WHERE NOT EXISTS (SELECT 1 FROM av n WHERE n.aggregate_id = av.aggregate_id AND n.version <= av.version
                                 AND n.occurred_at >= TIMESTAMPTZ '{folded_before}+00')""" if folded_before else ""
    cut = f"AND occurred_at <= TIMESTAMPTZ '{occurred_by}+00'" if occurred_by else ""
    return _UNIQUE_EVENTS_SQL + f""",
av AS (SELECT *, payload->>'$.CustomerId' AS customer_id, payload->>'$.ProductId' AS product_id,
              CAST(payload->>'$.UnitPrice' AS DECIMAL(18,2)) AS unit_price,
              CAST(payload->>'$.Quantity' AS INTEGER) AS quantity
       FROM (SELECT *, row_number() OVER (PARTITION BY aggregate_id, version ORDER BY event_id) AS kv
             FROM u WHERE k = 1 {cut}) WHERE kv = 1),
rv AS (SELECT * FROM av {fold}),
fi AS (SELECT *, row_number() OVER (PARTITION BY aggregate_id, product_id ORDER BY version) AS f
       FROM rv WHERE event_type = 'ItemAddedEvent'),
it AS (SELECT aggregate_id, product_id, max(CASE WHEN f = 1 THEN unit_price END) AS price, sum(quantity) AS qty
       FROM fi GROUP BY aggregate_id, product_id),
its AS (SELECT aggregate_id, count(*) AS lines, sum(qty) AS q, sum(price * qty) AS s FROM it GROUP BY aggregate_id),
lt AS (SELECT aggregate_id, event_type, customer_id, version,
              row_number() OVER (PARTITION BY aggregate_id, event_type ORDER BY version DESC) AS r FROM rv),
st AS (SELECT aggregate_id, event_type FROM (
         SELECT *, row_number() OVER (PARTITION BY aggregate_id ORDER BY version DESC) AS s FROM rv
         WHERE event_type IN ('OrderConfirmedEvent', 'OrderShippedEvent', 'OrderCancelledEvent')) WHERE s = 1),
ag AS (SELECT aggregate_id, max(version) AS version FROM rv GROUP BY aggregate_id),
replayed AS (
SELECT ag.aggregate_id, cr.customer_id,
       CASE st.event_type WHEN 'OrderConfirmedEvent' THEN 'Confirmed' WHEN 'OrderShippedEvent' THEN 'Shipped'
                          WHEN 'OrderCancelledEvent' THEN 'Cancelled' ELSE 'Draft' END AS status,
       CAST(coalesce(its.lines, 0) AS INTEGER) AS lines, CAST(coalesce(its.q, 0) AS BIGINT) AS item_quantity,
       CAST(round(CASE WHEN cr.version IS NOT NULL AND (ad.version IS NULL OR cr.version > ad.version) THEN 0
                       ELSE coalesce(its.s, 0) END, 2) AS DECIMAL(18,2)) AS total,
       ag.version
FROM ag
LEFT JOIN lt cr ON cr.aggregate_id = ag.aggregate_id AND cr.event_type = 'OrderCreatedEvent' AND cr.r = 1
LEFT JOIN lt ad ON ad.aggregate_id = ag.aggregate_id AND ad.event_type = 'ItemAddedEvent' AND ad.r = 1
LEFT JOIN st ON st.aggregate_id = ag.aggregate_id
LEFT JOIN its ON its.aggregate_id = ag.aggregate_id)
"""


REPLAY_ORDERS_SQL = _replay_sql() + "SELECT * FROM replayed"
REPLAY_ORDERS_AS_OF_SQL = _replay_sql("2025-07-01 00:00:00") + "SELECT * FROM replayed"

COMPACT_EVENT_LOG_SQL = _replay_sql(folded_before="2025-07-01 00:00:00") + """
SELECT r.aggregate_id, r.version AS snapshot_version, f.n AS folded, a.n - f.n AS kept, r.customer_id, r.status, r.lines, r.total
FROM replayed r
JOIN (SELECT aggregate_id, count(*) AS n FROM rv GROUP BY aggregate_id) f ON f.aggregate_id = r.aggregate_id
JOIN (SELECT aggregate_id, count(*) AS n FROM av GROUP BY aggregate_id) a ON a.aggregate_id = r.aggregate_id
"""

APPEND_EVENTS_CHECKED_SQL = "WITH RECURSIVE" + _UNIQUE_EVENTS_SQL.replace("WITH", "", 1) + """,
b AS (SELECT aggregate_id,
             CASE WHEN json_valid(metadata) AND json_type(metadata, '$.ExpectedVersion') IN ('BIGINT', 'UBIGINT')
                  THEN TRY_CAST(metadata->>'$.ExpectedVersion' AS INTEGER) END AS expected_version,
             version
      FROM u WHERE k = 1),
g AS (SELECT aggregate_id, expected_version, count(*) AS events, max(version) AS max_version
      FROM b GROUP BY aggregate_id, expected_version),
n AS (SELECT *, row_number() OVER (PARTITION BY aggregate_id ORDER BY expected_version IS NULL, expected_version) AS i
      FROM g),
walk(aggregate_id, i, expected_version, events, accepted, head) AS (
  SELECT aggregate_id, i, expected_version, events, coalesce(expected_version = 0, false),
         CASE WHEN expected_version = 0 THEN max_version ELSE 0 END
  FROM n WHERE i = 1
  UNION ALL
  SELECT n.aggregate_id, n.i, n.expected_version, n.events, coalesce(n.expected_version = w.head, false),
         CASE WHEN n.expected_version = w.head THEN n.max_version ELSE w.head END
  FROM walk w JOIN n ON n.aggregate_id = w.aggregate_id AND n.i = w.i + 1)
SELECT aggregate_id, expected_version, events, accepted, CAST(head AS INTEGER) AS head_after FROM walk
"""
