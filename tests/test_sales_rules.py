"""Sales analysis, stock slices, incidents and customer merging on small hand-made rows."""

import collections
import datetime as dt
import itertools
import random

import pytest
from pyspark.sql import functions as F

from orderlens.operators import eventlog, inventory, maintenance, sales, traffic
from orderlens.sources.tables import Tables
from tests.helpers import D, make, spark_rows, ts


def order(order_id, customer_id=1, date="2025-03-10 12:00:00", status="Shipped", **more):
    return {"order_id": order_id, "customer_id": customer_id, "order_date": ts(date), "status": status, "currency": "USD", "discount": D("0")} | more


def line(line_id, order_id, product_id, quantity=1, price="1.00", at="2025-03-10 12:00:00"):
    return {"line_id": line_id, "order_id": order_id, "product_id": product_id, "quantity": quantity, "unit_price": D(price), "added_at": ts(at)}


def test_discount_and_tax_are_shared_out_to_the_cent(spark):
    orders = make(spark, "shop_orders", [order(1, discount=D("1.00"), shipping_address_id=5), order(2, discount=D("0.05")), order(3, discount=D("-0.01"))])
    lines = make(spark, "order_lines", [
        line(1, 1, 30), line(2, 1, 10), line(3, 1, 20), line(3, 1, 20),
        line(4, 2, 10, 0), line(5, 2, 20, -1), line(6, 3, 10), line(7, 3, 20), line(8, 9, 10),
    ])
    products = make(spark, "products", [{"product_id": 10, "category_id": 4}])
    addresses = make(spark, "addresses", [{"address_id": 5, "country": " us "}])
    rows = sales.sales_facts(orders, lines, products, addresses).orderBy("order_id", "product_id").collect()
    assert [(r.order_id, r.product_id, r.discount, r.tax) for r in rows] == [
        (1, 10, D("0.33"), D("0.15")), (1, 20, D("0.34"), D("0.15")), (1, 30, D("0.33"), D("0.15")),
        # No line has a positive value, so the last one takes the discount and the tax on -1.00.
        (2, 10, D("0.00"), D("0.00")), (2, 20, D("0.05"), D("-0.15")),
        # Half of -0.01 is rounded away from zero, which leaves nothing for the second line.
        (3, 10, D("-0.01"), D("0.15")), (3, 20, D("0.00"), D("0.15")),
    ]
    assert (rows[0].country, rows[0].category_id, rows[0].net, rows[3].country, rows[1].category_id) == ("US", 4, D("0.67"), None, None)


def test_facts_add_up_to_the_order(spark, sf001):
    t = Tables(spark, sf001)
    facts = sales.sales_facts(t.shop_orders, t.order_lines, t.products, t.addresses)
    sums = facts.groupBy("order_id").agg(*[F.sum(c).alias(c) for c in ("gross", "discount", "tax")]).join(t.shop_orders.select("order_id", F.col("discount").alias("given")), "order_id")
    wrong = sums.where((F.col("discount") != F.col("given")) | (F.col("tax") != F.round(F.col("gross") * F.lit(D("0.15")), 2)))
    assert sums.count() > 500 and wrong.count() == 0


def test_monthly_report_keeps_currencies_and_first_months_apart(spark):
    orders = make(spark, "shop_orders", [
        order(1, 1, "2025-01-31 23:59:59", "Cancelled", total=D("9")), order(2, 1, "2025-02-01 00:00:00", total=D("1.00")),
        order(3, 2, "2025-02-10 00:00:00", total=D("1.01"), currency="EUR"), order(4, 2, "2025-02-11 00:00:00", "Delivered", total=D("2.00")),
        order(5, 3, "2025-02-11 00:00:00", "Delivered", total=D("0.02")), order(6, 3, "2025-02-12 00:00:00", "Refunded", total=D("50")),
    ])
    lines = make(spark, "order_lines", [line(1, 2, 7, 2), line(1, 2, 7, 2), line(2, 4, 6, 2), line(3, 6, 5, 99)])
    rows = {(r.month.month, r.currency): tuple(r)[2:] for r in sales.monthly_report(orders, lines).collect()}
    assert rows == {
        (1, "USD"): (1, 1, 0, D("0.00"), None, 1, 0, None),
        (2, "USD"): (4, 0, 1, D("3.02"), D("1.01"), 2, 1, 6),
        (2, "EUR"): (1, 0, 0, D("1.01"), D("1.01"), 1, 0, None),
    }


def test_cohorts_start_whole(spark, sf001):
    orders = Tables(spark, sf001).shop_orders
    rows = sales.customer_cohorts(orders).collect()
    assert {r.retention for r in rows if r.months_since == 0} == {1.0}
    assert sum(r.orders for r in rows) == orders.where("status <> 'Cancelled'").count()


def test_large_baskets_and_best_sellers_are_paired_whole(spark, monkeypatch):
    monkeypatch.setattr(sales, "BASKET_BLOCK", 4)
    random.seed(3)
    baskets = {i: {1, *random.sample(range(2, 40), random.randrange(0, 5))} for i in range(60)} | {60: set(range(1, 30)), 61: set(range(10, 45)), 62: {5}}
    orders = make(spark, "shop_orders", [order(i, status="Cancelled" if i == 62 else "Pending") for i in [*baskets, 99]])
    items = [line(n, i, p) for n, (i, p) in enumerate((i, p) for i, each in baskets.items() for p in each)]
    del baskets[62]
    found = {(r.product_id, r.other_product_id): r for r in sales.products_bought_together(orders, make(spark, "order_lines", items + items[:50])).collect()}
    alone = collections.Counter(p for each in baskets.values() for p in each)
    together = collections.Counter(pair for each in baskets.values() for pair in itertools.permutations(each, 2))
    assert {pair: r.orders_together for pair, r in found.items()} == {pair: n for pair, n in together.items() if n >= 2}
    for (a, b), r in found.items():
        assert r.confidence == pytest.approx(r.orders_together / alone[a])
        assert r.lift == pytest.approx(r.confidence / (alone[b] / len(baskets))) and r.lift == found[b, a].lift


def test_busy_products_are_folded_in_slices(spark, sf001, monkeypatch):
    t = Tables(spark, sf001)
    whole = spark_rows(inventory.stock_ledger(t.products, t.order_lines, t.shop_orders))
    monkeypatch.setattr(inventory, "SLICE_MOVEMENTS", 12)
    for ranges in (2000, 3):
        monkeypatch.setattr(inventory, "RANGES", ranges)
        assert spark_rows(inventory.stock_ledger(t.products, t.order_lines, t.shop_orders)) == whole


def test_incidents_join_adjacent_red_windows(spark):
    start = dt.datetime(2025, 6, 3, 23, 50)
    errors = {0: 1, 1: 0, 2: 20, 3: 1, 4: None, 5: 5, 7: 1}  # errors of 20 requests per window; the fourth window has none
    rows, number = [], 0
    for window, failed in errors.items():
        for i in range(20 if failed is not None else 0):
            number += 1
            rows.append({"request_id": number, "service": "a", "ts": start + dt.timedelta(minutes=5 * window, seconds=i), "status_code": 503 if i < failed else 404})
    random.seed(1)
    random.shuffle(rows)
    found = traffic.service_incidents(make(spark, "request_log", rows + rows[:30])).orderBy("started_at").collect()
    at = [((r.started_at - start).seconds // 60, (r.ended_at - start).seconds // 60, r.requests, r.errors, r.peak_percent) for r in found]
    assert at == [(0, 5, 20, 1, 5.0), (10, 20, 40, 21, 100.0), (25, 30, 20, 5, 25.0), (35, 40, 20, 1, 5.0)]


def test_visits_end_after_a_long_pause(spark):
    start = dt.datetime(2025, 6, 3, 23, 0)
    minutes = [0, 30, 60, 91, 91, 200]
    rows = [{"request_id": i, "client_ip": " 10.0.0.1 ", "ts": start + dt.timedelta(minutes=m), "status_code": 500, "route": f"/{i}"} for i, m in enumerate(minutes)]
    rows += [{"request_id": 9, "client_ip": " ", "ts": start, "status_code": 200, "route": "/"}]
    found = traffic.visitor_sessions(make(spark, "request_log", rows[::-1] + rows)).orderBy("started_at").collect()
    assert [(r.client_ip, r.requests, r.errors, r.first_route, r.last_route) for r in found] == [("10.0.0.1", 3, 3, "/0", "/2"), ("10.0.0.1", 2, 2, "/3", "/4"), ("10.0.0.1", 1, 1, "/5", "/5")]


@pytest.mark.parametrize("minutes", [0, 1, 7, 30])
def test_visits_equal_a_replay_in_order(spark, minutes):
    random.seed(3)
    start, pause = dt.datetime(2025, 6, 3, 22, 0), dt.timedelta(minutes=minutes)
    rows = [
        {
            "request_id": i, "client_ip": random.choice(["a", "a", "a", " b", "b", "", None]), "user_agent": random.choice(["x", "", None]),
            "ts": start + dt.timedelta(minutes=random.randrange(2000) / 2) if i % 20 else None,
            "status_code": random.choice([200, 500, 599, 600, None]), "route": random.choice(["/1", "/2", None]),
        }
        for i in range(400)
    ]
    visits, last = [], {}
    for r in sorted(rows, key=lambda r: (r["ts"] or dt.datetime.min, r["request_id"])):
        if visitor := (r["client_ip"] or "").strip():
            key = visitor, r["user_agent"] or ""
            visit = last.get(key)
            if visit is None or (visit[3] is None) != (r["ts"] is None) or r["ts"] and r["ts"] - visit[3] > pause:
                visit = last[key] = [*key, r["ts"], r["ts"], 0, 0, r["route"], None]
                visits.append(visit)
            visit[3:] = r["ts"], visit[4] + 1, visit[5] + (r["status_code"] in (500, 599)), visit[6], r["route"]
    found = traffic.visitor_sessions(make(spark, "request_log", rows + rows[:50]), f"{minutes} minutes")
    assert spark_rows(found) == sorted(map(tuple, visits), key=repr)


def test_merging_customers_twice_changes_nothing(spark, sf001):
    t = Tables(spark, sf001)
    report, after = maintenance.merge_duplicate_customers(t.shoppers, t.shop_orders, t.addresses)
    merged = report.where("merged")
    assert merged.count() > 0 and after["customers"].count() == t.shoppers.count() - merged.count()
    assert after["orders"].count() == t.shop_orders.count() and after["orders"].columns == t.shop_orders.columns
    assert after["addresses"].join(merged, "customer_id").count() == after["orders"].join(merged, "customer_id").count() == 0
    again, _ = maintenance.merge_duplicate_customers(after["customers"], after["orders"], after["addresses"])
    assert again.where("merged").count() == 0


def test_cycle_time_percentiles_are_near_their_exact_ranks(spark, sf001):
    events = eventlog.typed_events(eventlog.parse_messages(Tables(spark, sf001).event_messages)).select("aggregate_id", "event_type", "occurred_at").collect()
    first = collections.defaultdict(dict)
    for e in events:
        kinds = first[e.aggregate_id]
        kinds[e.event_type] = min(kinds.get(e.event_type, e.occurred_at), e.occurred_at)
    months = collections.defaultdict(list)
    for kinds in first.values():
        if "OrderCreatedEvent" in kinds:
            months[kinds["OrderCreatedEvent"].date().replace(day=1)].append(kinds)
    frame = spark.createDataFrame([tuple(e) for e in events], "aggregate_id string, event_type string, occurred_at timestamp")
    rows = eventlog.order_cycle_times(frame).collect()
    assert len(rows) == len(months)
    for row in rows:
        orders = months[row.month]
        assert (row.created, row.cancelled) == (len(orders), sum("OrderCancelledEvent" in k for k in orders))
        for kind, name, count in (("OrderConfirmedEvent", "confirm", row.confirmed), ("OrderShippedEvent", "ship", row.shipped)):
            hours = sorted((k[kind] - k["OrderCreatedEvent"]).total_seconds() / 3600 for k in orders if kind in k)
            assert count == len(hours)
            for p in (50, 90):
                value = row[f"{name}_p{p}"]
                if not hours:
                    assert value is None
                    continue
                rank, slack = p * len(hours) / 100, max(1, len(hours) / 100)
                low, high = max(1, int(rank - slack)), min(len(hours), -int(-(rank + slack) // 1))
                assert hours[low - 1] - 1e-9 <= value <= hours[high - 1] + 1e-9
