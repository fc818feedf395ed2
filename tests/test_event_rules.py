"""Golden cases for the event log, order lifecycles, stock ledger and accounts."""

import datetime as dt
import json
import random

from orderlens.operators import eventlog, inventory, lifecycle
from orderlens.operators.catalog import paginate
from orderlens.functions.fold import sorted_fold
from orderlens.session import new_output_dir
from orderlens.streaming import order_views
from pyspark.sql import functions as F
from tests.helpers import D, make, ts

AGG = "a-1"


def message(offset, version, etype, data, event_id=None, broker="2025-03-01 10:00:00", expected=None):
    payload = dict(data)
    envelope = {
        "EventId": event_id or f"e{version}", "AggregateId": AGG, "Version": version,
        "OccurredAt": f"2025-03-01T10:0{version}:00.1234567Z", "EventType": etype,
        "EventData": json.dumps(payload),
        "Metadata": json.dumps({"ExpectedVersion": version - 1 if expected is None else expected}),
    }
    return {
        "topic": "order-events", "partition": 0, "offset": offset, "key": AGG, "value": json.dumps(envelope),
        "headers": "{}", "timestamp": ts(broker),
    }


def _events(spark, msgs):
    return eventlog.dedupe_events(eventlog.typed_events(eventlog.parse_messages(make(spark, "event_messages", msgs))))


def test_projection_takes_confirmed_total_but_replay_does_not(spark):
    msgs = [
        message(0, 1, "OrderCreatedEvent", {"CustomerId": "c"}),
        message(1, 2, "ItemAddedEvent", {"ProductId": "p", "ProductName": "P", "UnitPrice": 50, "Quantity": 2}),
        message(2, 3, "OrderConfirmedEvent", {"Total": 90}),
    ]
    events = _events(spark, msgs)
    view = eventlog.project_order_views(events).collect()[0]
    replay = eventlog.replay_orders(events).collect()[0]
    assert (view.status, view.total, view.item_count) == ("Confirmed", D("90.00"), 2)
    assert (replay.status, replay.total, replay.version, replay.lines) == ("Confirmed", D("100.00"), 3, 1)


def test_streamed_views_equal_the_projection_whatever_arrives_first(spark):
    item = lambda product, price, quantity: {"ProductId": product, "ProductName": "P", "UnitPrice": price, "Quantity": quantity}
    log = {
        1: message(0, 1, "OrderCreatedEvent", {"CustomerId": "c"}),
        2: message(1, 2, "ItemAddedEvent", item("p", 10, 2)),
        3: message(2, 3, "ItemAddedEvent", item("p", 99, 1)),
        4: message(3, 4, "ItemAddedEvent", item("q", 0.5, 3)),
        5: message(4, 5, "OrderConfirmedEvent", {"Total": 20}),
        6: message(5, 6, "ItemAddedEvent", item("p", 1, 1)),
        7: message(6, 7, "OrderShippedEvent", {}),
    }
    rival = message(7, 2, "ItemAddedEvent", item("p", 7, 2), event_id="later")
    source, out, progress = (new_output_dir(spark, name) for name in ("messages", "views", "progress"))
    seen = []
    for part in ([log[5], log[1], log[7]], [log[3], rival], [log[2], log[4], log[6], log[3]]):
        make(spark, "event_messages", part).write.mode("append").parquet(source)
        order_views.stream_order_views(spark, source, out, progress)  # stops and restarts between the parts
        seen += [tuple(r) for r in order_views.current_views(spark, out).collect()]
    assert seen == [
        (AGG, "Draft", D("0.00"), 0, 1, True),
        (AGG, "Draft", D("21.00"), 3, 3, True),
        (AGG, "Shipped", D("41.50"), 7, 7, False),
    ]
    view = eventlog.project_order_views(_events(spark, [*log.values(), rival])).first()
    assert seen[-1][:4] == (view.id, view.status, view.total, view.item_count)


def test_streamed_views_take_no_python_call_per_order(spark, monkeypatch):
    plans = []
    monkeypatch.setattr(order_views, "run_available", lambda views, *_, **__: plans.append(views._jdf.queryExecution().analyzed().toString()))
    source = new_output_dir(spark, "messages")
    make(spark, "event_messages", [message(0, 1, "OrderCreatedEvent", {"CustomerId": "c"})]).write.parquet(source)
    order_views.stream_order_views(spark, source, "", "")
    assert "collect_set" in plans[0] and "Pandas" not in plans[0]


def test_parsing_quarantines_and_truncates_times(spark):
    good = message(0, 1, "OrderCreatedEvent", {"CustomerId": "c"})
    broken = dict(good, offset=1, value=good["value"][:40])
    unknown = message(2, 2, "SomethingElse", {})
    parsed = eventlog.parse_messages(make(spark, "event_messages", [good, broken, unknown]))
    rows = {r.offset: r for r in parsed.collect()}
    assert rows[0].quarantine is None and rows[0].occurred_at == ts("2025-03-01 10:01:00.123456")
    assert rows[1].quarantine == "bad_envelope" and rows[2].quarantine == "unknown_type"


def test_dedupe_is_independent_of_log_order_and_copies(spark):
    msgs = [message(i, i + 1, "ItemAddedEvent", {"ProductId": "p", "ProductName": "P", "UnitPrice": 1, "Quantity": 1}) for i in range(4)]
    copy = dict(msgs[1], offset=10, timestamp=ts("2025-03-02 00:00:00"))
    a = sorted(tuple(r) for r in _events(spark, msgs).drop("copies").collect())
    b = sorted(tuple(r) for r in _events(spark, list(reversed(msgs)) + [copy]).drop("copies").collect())
    assert a == b


def test_export_round_trips_through_ingest(spark):
    msgs = [
        message(0, 1, "OrderCreatedEvent", {"CustomerId": "c"}),
        message(1, 2, "ItemAddedEvent", {"ProductId": "p", "ProductName": "P", "UnitPrice": 12.5, "Quantity": 2}),
        message(2, 3, "OrderShippedEvent", {"ShippedAt": "2025-03-02T00:00:00.1234567Z"}),
    ]
    events = _events(spark, msgs)
    exported = eventlog.export_events(events).select(
        F.lit("t").alias("topic"), F.lit(0).alias("partition"), F.col("version").cast("bigint").alias("offset"),
        "key", "value", F.lit("{}").alias("headers"), F.lit(None).cast("timestamp").alias("timestamp"),
    )
    back = eventlog.typed_events(eventlog.parse_messages(exported))
    cols = ["event_id", "aggregate_id", "version", "occurred_at", "event_type", "customer_id", "product_id", "unit_price", "quantity", "shipped_at"]
    assert sorted(tuple(r) for r in back.select(*cols).collect()) == sorted(tuple(r) for r in events.select(*cols).collect())


def test_append_checks_expected_version(spark):
    msgs = [
        message(0, 1, "OrderCreatedEvent", {"CustomerId": "c"}, expected=0),
        message(1, 2, "ItemAddedEvent", {"ProductId": "p", "ProductName": "P", "UnitPrice": 1, "Quantity": 1}, expected=1),
        message(2, 3, "ItemAddedEvent", {"ProductId": "q", "ProductName": "Q", "UnitPrice": 1, "Quantity": 1}, expected=5),
    ]
    got = {r.expected_version: (r.accepted, r.head_after) for r in eventlog.append_events_checked(_events(spark, msgs)).collect()}
    assert got == {0: (True, 1), 1: (True, 2), 5: (False, 2)}


def _commands(spark, rows):
    out = []
    for seq, (cmd, extra) in enumerate(rows):
        r = {"order_id": "o", "seq": seq, "ts": ts("2025-03-01 00:00:00"), "command": cmd}
        r.update(extra)
        out.append(r)
    return make(spark, "order_commands", out)


ITEM = {"product_id": "p", "product_name": "P", "quantity": 2, "unit_price": D("50.00"), "currency": "USD"}


def test_event_rules_versions_and_repeat_cancel(spark):
    cmds = _commands(spark, [("Create", {}), ("AddItem", ITEM), ("AddItem", ITEM), ("Confirm", {}), ("Cancel", {}), ("Cancel", {})])
    rows = sorted(lifecycle.command_rows(lifecycle.fold_commands(cmds, lifecycle.EventSourcedRules)).collect(), key=lambda r: r.seq)
    assert [r.version for r in rows] == [1, 2, 3, 4, 5, 6]


def test_commands_without_create_are_rejected(spark):
    cmds = _commands(spark, [("AddItem", ITEM), ("Confirm", {})])
    rows = lifecycle.command_rows(lifecycle.fold_commands(cmds, lifecycle.EventSourcedRules)).collect()
    assert all(not r.accepted and r.reason for r in rows)


def test_retail_needs_payment_and_refuses_second_cancel(spark):
    cmds = _commands(spark, [("Create", {}), ("Confirm", {}), ("AddItem", ITEM), ("Ship", {}), ("Confirm", {}), ("Ship", {}), ("Pay", {}), ("Ship", {})])
    folded = lifecycle.fold_commands(cmds, lifecycle.RetailRules)
    acc = {r.seq: r.accepted for r in lifecycle.command_rows(folded).collect()}
    assert acc == {0: True, 1: False, 2: True, 3: False, 4: True, 5: False, 6: True, 7: True}
    final = lifecycle.order_rows(folded, with_payment=True).collect()[0]
    assert (final.status, final.payment_status, final.subtotal, final.total) == ("Shipped", "Completed", D("100.00"), D("115.00"))
    cancels = _commands(spark, [("Create", {}), ("Cancel", {}), ("Cancel", {})])
    acc = {r.seq: r.accepted for r in lifecycle.command_rows(lifecycle.fold_commands(cancels, lifecycle.RetailRules)).collect()}
    assert acc == {0: True, 1: True, 2: False}


def test_sales_discount_locks_and_lines_must_be_usd(spark):
    eur = dict(ITEM, product_id="q", currency="EUR")
    cmds = _commands(spark, [("Create", {}), ("AddItem", ITEM), ("AddItem", eur), ("ApplyDiscount", {"amount": D("10")}), ("ApplyDiscount", {"amount": D("5")})])
    folded = lifecycle.fold_commands(cmds, lifecycle.SalesRules)
    acc = {r.seq: r.accepted for r in lifecycle.command_rows(folded).collect()}
    assert acc == {0: True, 1: True, 2: False, 3: True, 4: False}
    final = lifecycle.order_rows(folded, with_payment=False).collect()[0]
    assert (final.subtotal, final.discount, final.total) == (D("100.00"), D("10.00"), D("105.00"))


def test_stock_ledger_rejects_overdraft(spark):
    products = make(spark, "products", [{"product_id": 1, "stock": 12, "name": "x", "price": D("1")}])
    orders = make(spark, "shop_orders", [
        {"order_id": i, "status": "Pending", "order_date": ts(f"2025-03-0{i} 00:00:00"), "total": D("0")} for i in (1, 2, 3)
    ])
    lines = make(spark, "order_lines", [
        {"line_id": i, "order_id": i, "product_id": 1, "quantity": q, "unit_price": D("1"), "added_at": ts("2025-03-01 00:00:00")}
        for i, q in ((1, 2), (2, 11), (3, 10))
    ])
    ledger = inventory.stock_ledger(products, lines, orders)
    got = {r.line_id: (r.accepted, r.balance) for r in ledger.collect()}
    assert got == {1: (True, 10), 2: (False, 10), 3: (True, 0)}
    alerts = {r.line_id: r.alert for r in inventory.stock_alerts(ledger).collect()}
    assert alerts == {1: "low_stock", 3: "out_of_stock"}


def _log(spark, rows):
    out = []
    for i, (action, extra) in enumerate(rows):
        r = {"log_id": i, "ts": ts("2025-03-01 00:00:00") + dt.timedelta(minutes=i), "action": action}
        r.update(extra)
        out.append(r)
    return make(spark, "account_log", out)


REG = {"user_id": 1, "username": "ann", "email": "ann@x.example", "first_name": "Ann", "last_name": "Lee", "password_hash": "h"}


def test_paginate_last_partial_page(spark):
    df = spark.range(25).select(F.col("id").alias("product_id"), F.lit(D("1.00")).alias("price"))
    rows = paginate(df, 3, 10, [F.col("product_id")], columns=["product_id"]).collect()
    assert [r.position for r in rows] == [21, 22, 23, 24, 25]
    assert (rows[0].total_pages, rows[0].has_previous, rows[0].has_next) == (3, True, False)


def test_fold_streams_across_batches(spark):
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "3")
    try:
        df = spark.range(20).select((F.col("id") % 2).alias("k"), F.col("id").alias("v"))

        class Running(lifecycle._OrderFold.__bases__[0]):
            def start(self, row):
                return {"s": 0}

            def step(self, state, row):
                state["s"] += row["v"]
                return [{"k": row["k"], "v": row["v"], "s": state["s"]}]

        out = {(r.k, r.v): r.s for r in sorted_fold(df, ["k"], ["v"], Running, "k bigint, v bigint, s bigint").collect()}
        assert out[(0, 18)] == sum(range(0, 20, 2)) and out[(1, 19)] == sum(range(1, 20, 2))
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_upsert_order_views_keeps_the_highest_seq_change_per_id(spark):
    view = "id string, status string, total decimal(18,2), item_count int, last_write timestamp"
    base = spark.createDataFrame(
        [
            ("kept", "Created", D("1.00"), 1, ts("2025-03-01 10:00:00")),
            ("saved", "Created", D("2.00"), 2, ts("2025-03-01 10:00:00")),
            ("deleted", "Created", D("3.00"), 3, ts("2025-03-01 10:00:00")),
            ("revived", "Created", D("4.00"), 4, ts("2025-03-01 10:00:00")),
        ],
        view,
    )
    changes = spark.createDataFrame(
        [
            ("saved", "Paid", D("2.50"), 2, ts("2025-03-02 10:00:00"), "save", 3),
            ("saved", "Shipped", D("2.50"), 2, ts("2025-03-03 10:00:00"), "save", 4),
            ("deleted", "Paid", D("3.00"), 3, ts("2025-03-02 10:00:00"), "save", 2),
            ("deleted", None, None, None, None, "delete", 3),
            ("revived", None, None, None, None, "delete", 5),
            ("revived", "Paid", D("4.00"), 4, ts("2025-03-04 10:00:00"), "save", 6),
            ("absent", None, None, None, None, "delete", 1),
            ("new", "Created", D("9.00"), 1, ts("2025-03-05 10:00:00"), "save", 1),
        ],
        view + ", op string, seq int",
    )
    got = {r["id"]: (r["status"], r["total"]) for r in eventlog.upsert_order_views(base, changes).collect()}
    assert got == {
        "kept": ("Created", D("1.00")),
        "saved": ("Shipped", D("2.50")),
        "revived": ("Paid", D("4.00")),
        "new": ("Created", D("9.00")),
    }
