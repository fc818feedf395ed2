"""Log compaction, notifications, the unified order table and product suggestions over whole tables."""

import collections
import datetime as dt
import os
import re

import pytest
from pyspark.sql import functions as F

from orderlens.functions.columns import EMAIL_PATTERN
from orderlens.operators import eventlog, recommend, unified
from orderlens.plans import eventlog as event_jobs
from orderlens.plans import lifecycle, sales
from orderlens.session import new_output_dir
from orderlens.sources.tables import Tables
from orderlens.streaming import notifications
from tests.helpers import make, spark_rows, ts


@pytest.mark.parametrize("as_of", ["2026-02-15 00:00:00", "2026-07-01 00:00:00", "2030-01-01 00:00:00"])
def test_snapshots_continue_to_the_full_replay(spark, sf001, as_of):
    events = event_jobs.typed_with_copies(spark, sf001)
    split = eventlog.split_by_retention(events, as_of)
    snapshots = eventlog.order_snapshots(split)
    kept = split.where("NOT folded")
    restored = eventlog.snapshot_events(snapshots).unionByName(kept.select("aggregate_id", "version", "event_type", "event_id", "customer_id", "product_id", "unit_price", "quantity"))
    assert spark_rows(eventlog.replay_orders(restored)) == spark_rows(eventlog.replay_orders(events))
    assert snapshots.agg(F.sum("folded")).first()[0] + kept.count() == events.select("aggregate_id", "version").distinct().count()


def test_an_old_event_after_a_recent_one_is_kept(spark):
    times = {1: "2025-01-01", 3: "2025-01-02", 4: "2025-12-01", 5: "2025-01-03"}
    rows = [("a", v, f"e{v}", "OrderCancelledEvent", ts(t)) for v, t in times.items()]
    events = spark.createDataFrame(rows, "aggregate_id string, version int, event_id string, event_type string, occurred_at timestamp")
    split = eventlog.split_by_retention(events, "2026-07-01 00:00:00")
    assert {r.version: r.folded for r in split.collect()} == {1: True, 3: True, 4: False, 5: False}


def test_notifications_do_not_depend_on_arrival(spark, sf001):
    t = Tables(spark, sf001)
    events = eventlog.typed_events(eventlog.parse_messages(t.event_messages)).select("aggregate_id", "version", "event_id", "event_type", "customer_id").collect()
    holders = {}
    for s in sorted(t.shoppers.collect(), key=lambda s: s.customer_id):
        email = (s.email or "").strip().lower()
        holders.setdefault(s.uid.lower(), (s.customer_id, email if re.search(EMAIL_PATTERN, email) else None))
    created, due = {}, set()
    for e in sorted(events, key=lambda e: (-e.version, e.event_id)):
        if e.event_type == "OrderCreatedEvent":
            created.setdefault(e.aggregate_id, (e.customer_id or "").lower())
        elif e.event_type != "ItemAddedEvent":
            due.add((e.aggregate_id, e.event_type[len("Order") : -len("Event")]))
    expected = sorted(((a, kind, *holders.get(created.get(a), (None, None))) for a, kind in due), key=repr)

    source, out, progress = (new_output_dir(spark, name) for name in ("messages", "due", "progress"))
    part = F.pmod(F.xxhash64("partition", "offset"), F.lit(3))
    for i in (2, 0, 1):  # the stream stops and restarts between the parts
        t.event_messages.where(part == i).write.mode("append").parquet(source)
        notifications.stream_due_notifications(spark, source, out, progress)
    assert spark_rows(notifications.notifications(spark, out, t.shoppers)) == expected


def test_every_order_of_the_three_systems_appears_once(spark, sf001):
    t = Tables(spark, sf001)
    rows = {(r.source, r.order_id): r for r in sales.unified_orders(spark, sf001).collect()}
    customers = {s.customer_id for s in t.shoppers.collect()}
    uids = {s.uid.lower(): s.customer_id for s in t.shoppers.orderBy(F.desc("customer_id")).collect()}
    names = {"Draft": "Pending", "Confirmed": "Processing"}
    products = collections.defaultdict(set)
    for line in t.order_lines.collect():
        products[line.order_id].add(line.product_id)
    expected = {}
    for o in t.shop_orders.collect():
        customer = o.customer_id if o.customer_id in customers else None
        expected["retail", str(o.order_id)] = (customer, o.order_date, o.status, o.currency, o.total, len(products[o.order_id]))
    for v in event_jobs.project_order_views(spark, sf001).collect():
        expected["events", v.id] = (uids.get((v.customer_id or "").lower()), v.created_at, names.get(v.status, v.status), None, v.total, len(v["items"]))
    creates = {}
    for c in sorted(t.order_commands.where("command = 'Create'").collect(), key=lambda c: c.seq):
        creates.setdefault(c.order_id, c)
    for o in lifecycle.sales_order_lifecycle(spark, sf001).collect():
        if o.order_id in creates:
            c = creates[o.order_id]
            expected["sales", o.order_id] = (uids.get((c.customer_id or "").lower()), c.ts, names.get(o.status, o.status), "USD", o.total, o.lines)
    assert {key: (r.customer_id, r.ordered_at, r.status, r.currency, r.total, r.lines) for key, r in rows.items()} == expected
    assert sales.unified_orders(spark, sf001).count() == len(expected) and sales.unified_orders(spark, sf001).columns == unified.COLUMNS


def test_suggestions_are_complete_and_as_good_as_best_sellers(spark, data_root):
    tables_dir, until = os.path.join(data_root, "sf0.1"), dt.datetime(2025, 10, 1)
    t = Tables(spark, tables_dir)
    found = collections.defaultdict(list)
    for r in sales.recommend_products(spark, tables_dir).orderBy("customer_id", "rank").collect():
        found[r.customer_id].append(r)
    before, after = collections.defaultdict(set), collections.defaultdict(set)
    for r in t.order_lines.join(t.shop_orders.where("status <> 'Cancelled'"), "order_id").select("customer_id", "product_id", "order_date").collect():
        (before if r.order_date < until else after)[r.customer_id].add(r.product_id)
    active = {p.product_id for p in t.products.where("is_active").collect()}
    buyers = collections.Counter(p for bought in before.values() for p in bought)
    ranked = sorted(active, key=lambda p: (-buyers[p], p))
    hits = baseline = 0
    assert {c for c, bought in before.items() if active - bought} == set(found)
    for customer, rows in found.items():
        suggested = {r.product_id for r in rows}
        assert [r.rank for r in rows] == list(range(1, min(10, len(active - before[customer])) + 1))
        assert len(suggested) == len(rows) and suggested <= active - before[customer]
        assert all(a.score >= b.score for a, b in zip(rows, rows[1:]))
        hits += len(suggested & after[customer])
        baseline += len(set([p for p in ranked if p not in before[customer]][:10]) & after[customer])
    assert hits >= 0.8 * baseline - 10


def test_a_customer_who_bought_nearly_everything_gets_the_rest(spark):
    products = make(spark, "products", [{"product_id": i, "is_active": i != 3} for i in range(1, 15)])
    orders = make(spark, "shop_orders", [{"order_id": i, "customer_id": i, "status": "Pending", "order_date": ts("2025-01-01")} for i in (1, 2)])
    lines = make(spark, "order_lines", [{"line_id": i, "order_id": 1, "product_id": i} for i in range(1, 13)] + [{"line_id": 20, "order_id": 2, "product_id": 99}])
    rows = recommend.recommend_products(orders, lines, products, "2025-10-01 00:00:00").collect()
    assert {r.product_id for r in rows if r.customer_id == 1} == {13, 14}
    assert len({r.product_id for r in rows if r.customer_id == 2} - {3, 99}) == 10
