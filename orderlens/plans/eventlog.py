"""Event-log jobs over the landed order-event topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.operators import eventlog as ev
from orderlens.sources.sinks import materialize, write_aside
from orderlens.sources.tables import Tables

# Default subscribers and the event types each one takes.
DEFAULT_SUBSCRIPTIONS = [
    ("projection", "OrderCreatedEvent"),
    ("projection", "ItemAddedEvent"),
    ("projection", "OrderConfirmedEvent"),
    ("projection", "OrderShippedEvent"),
    ("projection", "OrderCancelledEvent"),
    ("notifier", "OrderShippedEvent"),
    ("notifier", "OrderCancelledEvent"),
    ("billing", "OrderConfirmedEvent"),
]


def parsed_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ev.parse_messages(Tables(spark, tables_dir).event_messages)


def unique_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed events, one per event id."""
    return ev.dedupe_events(ev.typed_events(parsed_messages(spark, tables_dir)))


def ingest_event_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed events are written as a table and bad messages quarantined with a reason."""
    parsed = materialize(spark, parsed_messages(spark, tables_dir), "parsed_event_messages")
    typed = ev.typed_events(parsed).select(*ev.TYPED_COLUMNS)
    write_aside(spark, typed, "typed_events")
    write_aside(spark, ev.quarantined(parsed), "quarantined_event_messages")
    return typed


def dedupe_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return unique_events(spark, tables_dir).select(
        "event_id", "aggregate_id", "version", "occurred_at", "event_type", "copies", "first_seen"
    )


def order_cycle_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ev.order_cycle_times(ev.typed_events(parsed_messages(spark, tables_dir)))


def export_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages are written partitioned by aggregate id, ascending version within one."""
    messages = ev.export_events(unique_events(spark, tables_dir))
    ordered = messages.repartition("key").sortWithinPartitions("key", "version")
    written = materialize(spark, ordered, "exported_event_messages")
    return written.select("key", "value", "event_id", "version", "header_keys")


def append_events_checked(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted batches are appended to an event table; conflicts are written apart."""
    events = unique_events(spark, tables_dir)
    outcome = materialize(spark, ev.append_events_checked(events), "append_outcomes")
    accepted = outcome.filter("accepted").select("aggregate_id", "expected_version")
    write_aside(spark, events.join(accepted, ["aggregate_id", "expected_version"], "left_semi"), "appended_events")
    write_aside(spark, outcome.filter(~F.col("accepted")), "append_conflicts")
    return outcome


def stream_heads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Heads straight from the typed copies: copies share their envelope, so the maxima
    are unchanged and the distinct count counts each event once, without a dedupe pass."""
    return ev.stream_heads(ev.typed_events(parsed_messages(spark, tables_dir)))


def event_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The version filter runs before deduplication (copies share their version), so
    only the requested part of the log is shuffled."""
    typed = ev.typed_events(parsed_messages(spark, tables_dir)).filter(F.col("version") >= 3)
    return ev.event_history(ev.dedupe_events(typed), from_version=3)


def events_in_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The time bounds are applied before deduplication, as copies share occurred_at."""
    start, end = "2025-03-01 00:00:00", "2025-03-31 23:59:59.999999"
    typed = ev.typed_events(parsed_messages(spark, tables_dir)).filter(
        F.col("occurred_at").between(F.lit(start).cast("timestamp"), F.lit(end).cast("timestamp"))
    )
    return ev.events_in_range(ev.dedupe_events(typed), start, end)


def event_stream_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    parsed = parsed_messages(spark, tables_dir)
    return ev.event_stream_gaps(ev.dedupe_events(ev.typed_events(parsed)), parsed)


def route_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each subscriber's deliveries are written by a separate job, so one failing
    output cannot remove or block the rows of the others.  Failures are raised together
    after every subscriber had its turn."""
    failures = []
    routed = materialize(spark, ev.route_events(unique_events(spark, tables_dir), DEFAULT_SUBSCRIPTIONS), "routed_events")
    for name in sorted({s for s, _ in DEFAULT_SUBSCRIPTIONS}):
        try:
            write_aside(spark, routed.filter(F.col("subscriber") == name), f"subscriber_{name}")
        except Exception as failure:
            failure.add_note(f"while delivering to {name}")
            failures.append(failure)
    if failures:
        raise ExceptionGroup("some subscribers did not get their events", failures)
    return routed


def typed_with_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed events with every delivered copy; per-version jobs pick one copy themselves."""
    return ev.typed_events(parsed_messages(spark, tables_dir))


def replay_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ev.replay_orders(typed_with_copies(spark, tables_dir))


def replay_orders_as_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    typed = typed_with_copies(spark, tables_dir)
    return ev.replay_orders(typed.filter(F.col("occurred_at") <= F.lit("2025-07-01 00:00:00").cast("timestamp")))


def compact_event_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events past a year's retention are archived and a snapshot per order takes their place;
    snapshots, the log of kept events and the archive are written as tables."""
    split = materialize(spark, ev.split_by_retention(typed_with_copies(spark, tables_dir), as_of="2026-07-01 00:00:00"), "events_by_retention")
    write_aside(spark, split.where("NOT folded").drop("folded"), "kept_events")
    write_aside(spark, split.where("folded").drop("folded"), "archived_events")
    snapshots = materialize(spark, ev.order_snapshots(split), "order_snapshots")
    return snapshots.drop("items", "created", "last_status")


def order_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read-model views with their last write (latest broker time of the aggregate)."""
    parsed = parsed_messages(spark, tables_dir)
    views = ev.project_order_views(ev.typed_events(parsed)).drop("last_write")
    writes = parsed.filter(F.col("aggregate_id").isNotNull()).groupBy(
        F.col("aggregate_id").alias("id")
    ).agg(F.max("broker_ts").alias("last_write"))
    return views.join(writes, "id", "left")


def project_order_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The read model is written as a table and returned."""
    views = ev.project_order_views(typed_with_copies(spark, tables_dir)).select(*ev.VIEW_COLUMNS)
    return materialize(spark, views, "order_views")


def expire_order_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ev.expire_order_views(order_views(spark, tables_dir), as_of="2026-01-01 00:00:00", retention_days=30)


def order_membership(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ev.order_membership(ev.project_order_views(typed_with_copies(spark, tables_dir)))


def newest_orders_page(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ev.newest_orders_page(ev.project_order_views(typed_with_copies(spark, tables_dir)), skip=100, take=50)


def order_status_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ev.order_status_changes(typed_with_copies(spark, tables_dir))
