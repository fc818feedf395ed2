"""Jobs without a SQL restatement, checked against plain-Python versions of their rules
over the whole sf0.01 tables."""

import os

import pyarrow.parquet as pq
import pytest

from orderlens.plans import inventory
from tests.helpers import normalise


def _rows(tables_dir, name, columns):
    return pq.read_table(os.path.join(tables_dir, f"{name}.parquet"), columns=columns).to_pylist()


def _latest_orders(tables_dir):
    heads = {}
    for o in _rows(tables_dir, "shop_orders", ["order_id", "status", "order_date", "delivered_date", "updated_at", "total"]):
        rank = (o["updated_at"] is not None, o["updated_at"] or 0, o["total"])
        if o["order_id"] not in heads or rank > heads[o["order_id"]][0]:
            heads[o["order_id"]] = (rank, o)
    return {k: v[1] for k, v in heads.items()}


def _distinct_lines(tables_dir):
    return list({r["line_id"]: r for r in _rows(tables_dir, "order_lines", None)}.values())


@pytest.mark.parametrize("batch_rows", [10000, 7])
def test_stock_ledger_equals_a_sequential_replay(spark, sf001, batch_rows):
    # With 7-row Arrow batches most products span several batches, so the fold must
    # carry each product's balance across batch boundaries.
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(batch_rows))
    heads = _latest_orders(sf001)
    stock = {p["product_id"]: p["stock"] for p in _rows(sf001, "products", ["product_id", "stock"])}
    moves = []
    for ln in _distinct_lines(sf001):
        o = heads.get(ln["order_id"])
        if o is None or o["status"] == "Cancelled":
            continue
        moves.append((ln["product_id"], o["order_date"], ln["line_id"], 0, ln["quantity"]))
        if o["status"] == "Refunded":
            moves.append((ln["product_id"], o["delivered_date"] or o["order_date"], ln["line_id"], 1, ln["quantity"]))
    moves.sort()
    want, balance, current = [], 0, None
    for product, _, line_id, direction, q in moves:
        if product != current:
            current, balance = product, stock.get(product) or 0
        if q < 0:
            ok = False
        elif direction == 0:
            ok = q <= balance
            balance -= q if ok else 0
        else:
            ok = True
            balance += q
        want.append((product, line_id, "decrease" if direction == 0 else "increase", q, ok, balance))
    try:
        got = [tuple(r) for r in inventory.stock_ledger(spark, sf001).collect()]
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert sorted(got) == sorted(want)
    assert any(not r[4] for r in want)  # the data does exercise rejections


def test_price_changes_equal_a_sequential_scan(spark, sf001):
    opening = {p["product_id"]: p["price"] for p in _rows(sf001, "products", ["product_id", "price"])}
    log = sorted(
        (ln["product_id"], ln["added_at"], ln["line_id"], ln["unit_price"])
        for ln in _distinct_lines(sf001) if ln["unit_price"] >= 0
    )
    want, current, last = [], None, None
    for product, _, line_id, price in log:
        if product != current:
            current, last = product, opening.get(product)
        if price != last:
            want.append((product, line_id, last, price))
        last = price
    got = [tuple(r) for r in inventory.price_changes(spark, sf001).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)


def _blank(v):
    return v is None or v.strip() == ""


def _replay_accounts(tables_dir):
    rows = sorted(
        (r for r in _rows(tables_dir, "account_log", None) if r["user_id"] is not None),
        key=lambda r: (r["user_id"], r["ts"], r["log_id"]),
    )
    users = {}
    for r in rows:
        a, uid = r["action"], r["user_id"]
        if uid not in users:
            if a != "Register":
                continue  # nothing counts before the user's Register
            users[uid] = {}
        u = users[uid]
        if a == "Register":
            u.update(username=r["username"], email=r["email"], first_name=r["first_name"],
                     last_name=r["last_name"], is_active=True, email_confirmed=False)
            u.setdefault("last_login_at", None)
            u.setdefault("token", None)
            u.setdefault("expiry", None)
        elif a == "UpdateProfile" and not _blank(r["first_name"]) and not _blank(r["last_name"]):
            u.update(first_name=r["first_name"], last_name=r["last_name"])
        elif a == "ConfirmEmail":
            u["email_confirmed"] = True
        elif a in ("Activate", "Deactivate"):
            u["is_active"] = a == "Activate"
        elif a == "RecordLogin":
            u["last_login_at"] = r["ts"]
        elif a == "SetRefreshToken" and not _blank(r["token"]) and r["token_expires_at"] is not None \
                and r["token_expires_at"] > r["ts"]:
            u.update(token=r["token"], expiry=r["token_expires_at"])
        elif a == "RevokeRefreshToken":
            u.update(token=None, expiry=None)
    return users


KNOWN_EVENT_TYPES = {"OrderCreatedEvent", "ItemAddedEvent", "OrderConfirmedEvent", "OrderShippedEvent",
                     "OrderCancelledEvent"}


def _time(text):
    import datetime as dt
    import re

    if not isinstance(text, str):
        return None
    try:
        return dt.datetime.fromisoformat(re.sub(r"(\.[0-9]{6})[0-9]+", r"\1", text).replace("Z", "+00:00"))
    except ValueError:
        return None


def _typed_events(tables_dir):
    """Well-formed messages of known types, parsed with json, one per event id."""
    import json
    from decimal import Decimal

    events = {}
    for m in sorted(_rows(tables_dir, "event_messages", None), key=lambda m: (m["timestamp"], m["partition"], m["offset"])):
        try:
            env = json.loads(m["value"])
            payload = json.loads(env["EventData"])
        except (ValueError, TypeError, KeyError):
            continue
        if not isinstance(env, dict) or not isinstance(payload, dict):
            continue
        version, occurred = env.get("Version"), _time(env.get("OccurredAt"))
        if None in (env.get("EventId"), env.get("AggregateId"), occurred) or not isinstance(version, int):
            continue
        if env.get("EventType") not in KNOWN_EVENT_TYPES:
            continue
        price = payload.get("UnitPrice")
        events.setdefault(env["EventId"], {
            "event_id": env["EventId"], "aggregate_id": env["AggregateId"], "version": version,
            "occurred_at": occurred, "event_type": env["EventType"], "customer_id": payload.get("CustomerId"),
            "product_id": payload.get("ProductId"), "product_name": payload.get("ProductName"),
            "unit_price": None if price is None else Decimal(str(price)).quantize(Decimal("0.01")),
            "quantity": payload.get("Quantity"),
            "total": None if payload.get("Total") is None
            else Decimal(str(payload["Total"])).quantize(Decimal("0.01")),
            "shipped_at": _time(payload.get("ShippedAt")),
        })
    return list(events.values())


def _streams(tables_dir):
    """Per aggregate, one event per version (the lowest event id), in version order."""
    per_version = {}
    for e in sorted(_typed_events(tables_dir), key=lambda e: e["event_id"], reverse=True):
        per_version[(e["aggregate_id"], e["version"])] = e  # the lowest event id is written last
    streams = {}
    for (agg, _), e in sorted(per_version.items(), key=lambda kv: kv[0]):
        streams.setdefault(agg, []).append(e)
    return streams


def test_replay_orders_equals_a_sequential_replay(spark, sf001):
    from decimal import Decimal

    from orderlens.plans import eventlog

    streams = _streams(sf001)
    want = []
    for agg, evs in streams.items():
        status, customer, items, total = "Draft", None, {}, Decimal(0)
        for e in evs:
            t = e["event_type"]
            if t == "OrderCreatedEvent":
                customer, total = e["customer_id"], Decimal(0)
            elif t == "ItemAddedEvent":
                q, p = items.get(e["product_id"], (0, e["unit_price"]))
                items[e["product_id"]] = (q + e["quantity"], p)
                total = sum((price * qty for qty, price in items.values()), Decimal(0))
            else:
                status = {"OrderConfirmedEvent": "Confirmed", "OrderShippedEvent": "Shipped",
                          "OrderCancelledEvent": "Cancelled"}[t]
        want.append((agg, customer, status, len(items), sum(q for q, _ in items.values()),
                     normalise(total), evs[-1]["version"]))
    got = [tuple(normalise(v) for v in r) for r in eventlog.replay_orders(spark, sf001).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)


def test_order_views_equal_a_sequential_projection(spark, sf001):
    from decimal import ROUND_HALF_UP, Decimal

    from orderlens.plans import eventlog

    def cents(x):
        return None if x is None else x.quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)

    want = []
    for agg, evs in _streams(sf001).items():
        creates = [i for i, e in enumerate(evs) if e["event_type"] == "OrderCreatedEvent"]
        if not creates:
            continue
        start = evs[creates[-1]]
        view = {"status": "Draft", "total": Decimal(0), "confirmed_at": None, "shipped_at": None}
        items = {}  # product -> [quantity, name, price], in first-add order
        for e in evs[creates[-1] + 1:]:
            t = e["event_type"]
            if t == "ItemAddedEvent":
                items.setdefault(e["product_id"], [0, e["product_name"], e["unit_price"]])[0] += e["quantity"]
                view["total"] = sum((q * p for q, _, p in items.values()), Decimal(0))
            elif t == "OrderConfirmedEvent":
                view.update(status="Confirmed", confirmed_at=e["occurred_at"], total=e["total"])
            elif t == "OrderShippedEvent":
                view.update(status="Shipped", shipped_at=e["shipped_at"])
            elif t == "OrderCancelledEvent":
                view["status"] = "Cancelled"
        lines = tuple((pid, name, price, q, cents(price * q)) for pid, (q, name, price) in items.items())
        want.append(tuple(normalise(v) for v in (
            agg, start["customer_id"], "", "", view["status"], cents(view["total"]),
            sum(q for q, _, _ in items.values()), start["occurred_at"], view["confirmed_at"],
            view["shipped_at"], lines)))
    got = [tuple(normalise(v) for v in r) for r in eventlog.project_order_views(spark, sf001).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)


def _commands(tables_dir):
    """Per order id, its distinct commands in seq order."""
    per_order = {}
    for c in _rows(tables_dir, "order_commands", None):
        per_order.setdefault(c["order_id"], {})[c["seq"]] = c
    return {o: [cs[k] for k in sorted(cs)] for o, cs in per_order.items()}


def test_commands_to_events_equal_a_replay_of_the_rules(spark, sf001):
    from orderlens.plans import lifecycle

    event_of = {"Create": "OrderCreatedEvent", "AddItem": "ItemAddedEvent", "Confirm": "OrderConfirmedEvent",
                "Ship": "OrderShippedEvent", "Cancel": "OrderCancelledEvent"}
    want = []
    for order_id, cmds in _commands(sf001).items():
        status, items, version = None, False, 0
        for c in cmds:
            cmd = c["command"]
            if cmd == "Create":
                ok = status is None
                status = "Draft" if ok else status
            elif status is None:
                ok = False
            elif cmd == "AddItem":
                ok = status == "Draft"
                items = items or ok
            elif cmd == "Confirm":
                ok = status == "Draft" and items
                status = "Confirmed" if ok else status
            elif cmd == "Ship":
                ok = status == "Confirmed"
                status = "Shipped" if ok else status
            elif cmd == "Cancel":
                ok = status != "Shipped"
                status = "Cancelled" if ok else status
            else:
                ok = False
            version += ok
            want.append((order_id, c["seq"], cmd, ok, version if ok else None, event_of[cmd] if ok else None, not ok))
    got = [(r.order_id, r.seq, r.command, r.accepted, r.version, r.event_type, r.reason is not None)
           for r in lifecycle.commands_to_events(spark, sf001).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)


def test_sales_lifecycle_equals_a_replay_of_the_rules(spark, sf001):
    from decimal import ROUND_HALF_UP, Decimal

    from orderlens.plans import lifecycle

    def cents(x):
        return x.quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)

    want = []
    for order_id, cmds in _commands(sf001).items():
        status, items, discount, accepted, rejected = None, {}, Decimal(0), 0, 0
        for c in cmds:
            cmd, q, amount = c["command"], c["quantity"], c["amount"]
            subtotal = sum((p * n for n, p in items.values()), Decimal(0))
            if cmd == "Create":
                ok = status is None
                status = "Draft" if ok else status
            elif status is None:
                ok = False
            elif cmd == "AddItem":
                ok = (status == "Draft" and q is not None and q > 0 and not _blank(c["product_name"])
                      and c["currency"] in ("USD", "EUR", "GBP", "JPY", "MXN")
                      and (c["product_id"] in items or c["currency"] == "USD"))
                if ok:
                    n, p = items.get(c["product_id"], (0, c["unit_price"] if c["unit_price"] is not None else Decimal(0)))
                    items[c["product_id"]] = (n + q, p)
            elif cmd == "RemoveItem":
                ok = status == "Draft" and c["product_id"] in items and len(items) > 1
                if ok:
                    del items[c["product_id"]]
            elif cmd == "ApplyDiscount":
                ok = amount is not None and amount <= subtotal and discount <= 0
                discount = amount if ok else discount
            elif cmd in ("Confirm", "Ship", "Deliver"):
                before, after = {"Confirm": ("Draft", "Confirmed"), "Ship": ("Confirmed", "Shipped"),
                                 "Deliver": ("Shipped", "Delivered")}[cmd]
                ok = status == before and (cmd != "Confirm" or bool(items))
                status = after if ok else status
            elif cmd == "Cancel":
                ok = status not in ("Shipped", "Delivered")
                status = "Cancelled" if ok else status
            else:
                ok = False
            accepted, rejected = accepted + ok, rejected + (not ok)
        subtotal = sum((p * n for n, p in items.values()), Decimal(0))
        tax = subtotal * Decimal("0.15")
        want.append(tuple(normalise(v) for v in (
            order_id, status, len(items), cents(subtotal), cents(discount), cents(tax),
            cents(subtotal + tax - discount), accepted, rejected)))
    got = [tuple(normalise(v) for v in r) for r in lifecycle.sales_order_lifecycle(spark, sf001).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)


def test_retail_lifecycle_equals_a_replay_of_the_rules(spark, sf001):
    from decimal import ROUND_HALF_UP, Decimal

    from orderlens.plans import lifecycle

    def cents(x):
        return x.quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)

    want = []
    for order_id, cmds in _commands(sf001).items():
        status, payment, items, discount, accepted, rejected = None, None, {}, Decimal(0), 0, 0
        for c in cmds:
            cmd, q, price, amount, pid = c["command"], c["quantity"], c["unit_price"], c["amount"], c["product_id"]
            editable = status in ("Pending", "Processing")
            subtotal = sum((p * n for n, p in items.values()), Decimal(0))
            if cmd == "Create":
                ok = status is None
                if ok:
                    status, payment = "Pending", "Pending"
            elif status is None:
                ok = False
            elif cmd == "AddItem":
                ok = editable and q is not None and q > 0 and price is not None and price >= 0
                if ok:
                    n, p = items.get(pid, (0, price))
                    items[pid] = (n + q, p)
            elif cmd == "RemoveItem":
                ok = editable
                if ok:
                    items.pop(pid, None)
            elif cmd == "SetQuantity":
                ok = editable and q is not None and q > 0
                if ok and pid in items:
                    items[pid] = (q, items[pid][1])
            elif cmd == "ApplyDiscount":
                ok = amount is not None and 0 <= amount <= subtotal
                discount = amount if ok else discount
            elif cmd == "Confirm":
                ok = status == "Pending" and bool(items)
                status = "Processing" if ok else status
            elif cmd == "Pay":
                ok = payment != "Completed"
                payment = "Completed" if ok else payment
            elif cmd == "Ship":
                ok = status == "Processing" and payment == "Completed"
                status = "Shipped" if ok else status
            elif cmd == "Deliver":
                ok = status == "Shipped"
                status = "Delivered" if ok else status
            elif cmd == "Cancel":
                ok = editable
                status = "Cancelled" if ok else status
            else:
                ok = False
            accepted, rejected = accepted + ok, rejected + (not ok)
        subtotal = sum((p * n for n, p in items.values()), Decimal(0))
        tax = subtotal * Decimal("0.15")
        want.append(tuple(normalise(v) for v in (
            order_id, status, payment, len(items), cents(subtotal), cents(discount), cents(tax),
            cents(subtotal + tax - discount), accepted, rejected)))
    got = [tuple(normalise(v) for v in r) for r in lifecycle.retail_order_lifecycle(spark, sf001).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)


@pytest.mark.parametrize("accuracy", [10000, 20])
def test_latency_percentiles_stay_within_their_rank_bound(spark, sf001, accuracy):
    # The percentiles are approximate by design, so each returned value is checked to be a
    # real duration of its group whose rank lies within group size / accuracy of the exact
    # rank; the request counts must match exactly.
    import collections
    import math

    from orderlens.operators import traffic
    from orderlens.sources.tables import Tables

    once = {r["request_id"]: r for r in _rows(sf001, "request_log", ["request_id", "ts", "service", "duration_s"])}
    groups = collections.defaultdict(list)
    for r in once.values():
        if r["duration_s"] >= 0:
            groups[(r["service"], normalise(r["ts"]).replace(minute=0, second=0, microsecond=0))].append(r["duration_s"])
    got = traffic.request_latency_percentiles(Tables(spark, sf001).request_log, accuracy).collect()
    assert len(got) == len(groups)
    for row in got:
        values = sorted(groups[(row["service"], normalise(row["hour"]))])
        n = len(values)
        assert row["requests"] == n
        slack = math.ceil(n / accuracy) + 1
        for p, v in ((0.5, row["p50"]), (0.9, row["p90"]), (0.99, row["p99"])):
            assert v in values
            below = sum(1 for x in values if x < v)
            at_most = sum(1 for x in values if x <= v)
            target = math.ceil(p * n)
            assert below + 1 - slack <= target <= at_most + slack, (row, p)
