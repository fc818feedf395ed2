"""Order lifecycles: check an order command log against each order model's rules.

Three rule sets share one shape: commands of an order in ``seq`` order, a command
either accepted (changing the order) or rejected with a reason.  Acceptance depends
on the state left by earlier accepted commands, so each order's commands are folded
in order with :func:`orderlens.functions.fold.sorted_fold`.

Each fold emits one row per command (kind 'command') and one per order (kind
'order'); :func:`split_fold` separates them after the result is written once.
"""

from __future__ import annotations

from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions.fold import FoldSpec, sorted_fold

CENT = Decimal("0.01")
TAX = Decimal("0.15")
SALES_CURRENCIES = {"USD", "EUR", "GBP", "JPY", "MXN"}

FOLD_SCHEMA = (
    "kind string, order_id string, seq int, command string, accepted boolean, version int, "
    "event_type string, reason string, status string, payment_status string, lines int, "
    "subtotal decimal(18,2), discount decimal(18,2), tax decimal(18,2), total decimal(18,2), "
    "n_accepted int, n_rejected int"
)

EVENT_TYPES = {
    "Create": "OrderCreatedEvent",
    "AddItem": "ItemAddedEvent",
    "RemoveItem": "ItemRemovedEvent",
    "SetQuantity": "ItemQuantityUpdatedEvent",
    "ApplyDiscount": "DiscountAppliedEvent",
    "Confirm": "OrderConfirmedEvent",
    "Pay": "PaymentProcessedEvent",
    "Ship": "OrderShippedEvent",
    "Deliver": "OrderDeliveredEvent",
    "Cancel": "OrderCancelledEvent",
}


def _blank(v) -> bool:
    return v is None or (isinstance(v, float) and v != v) or str(v).strip() == ""


def _num(v):
    if v is None or (isinstance(v, float) and v != v):
        return None
    return v


def _money(v: Decimal) -> Decimal:
    return v.quantize(CENT, rounding=ROUND_HALF_UP)


class _OrderFold(FoldSpec):
    """Shared bookkeeping; subclasses implement ``decide``."""

    def start(self, row):
        return {
            "order_id": row["order_id"], "created": False, "status": None, "payment": None,
            "items": {}, "discount": Decimal(0), "discount_locked": False,
            "version": 0, "ok": 0, "bad": 0,
        }

    def decide(self, s, row) -> str | None:
        raise NotImplementedError

    def step(self, s, row):
        cmd = row["command"]
        reason = self.decide(s, row)
        out = {
            "kind": "command", "order_id": s["order_id"], "seq": int(row["seq"]), "command": cmd,
            "accepted": reason is None, "version": None, "event_type": None, "reason": reason,
        }
        if reason is None:
            s["ok"] += 1
            s["version"] += 1
            out["version"] = s["version"]
            out["event_type"] = EVENT_TYPES.get(cmd)
        else:
            s["bad"] += 1
        return [out]

    def subtotal(self, s) -> Decimal:
        return sum((p * q for q, p in s["items"].values()), Decimal(0))

    def finish(self, s):
        sub = self.subtotal(s)
        tax = sub * TAX
        return [{
            "kind": "order", "order_id": s["order_id"], "status": s["status"],
            "payment_status": s["payment"], "lines": len(s["items"]),
            "subtotal": _money(sub), "discount": _money(s["discount"]), "tax": _money(tax),
            "total": _money(sub + tax - s["discount"]), "n_accepted": s["ok"], "n_rejected": s["bad"],
        }]

    def add_item(self, s, row):
        pid = row["product_id"]
        q = int(row["quantity"])
        if pid in s["items"]:
            old_q, price = s["items"][pid]
            s["items"][pid] = (old_q + q, price)
        else:
            s["items"][pid] = (q, Decimal(row["unit_price"]) if _num(row["unit_price"]) is not None else Decimal(0))


class EventSourcedRules(_OrderFold):
    """Event-log order: Draft after Create; items only in Draft; no value checks."""

    def decide(self, s, row):
        cmd = row["command"]
        if cmd == "Create":
            if s["created"]:
                return "order already exists"
            s.update(created=True, status="Draft")
            return None
        if not s["created"]:
            return "order not found"
        st = s["status"]
        if cmd == "AddItem":
            if st != "Draft":
                return "items can only be added to a Draft order"
            q = _num(row["quantity"])
            self.add_item(s, {**row, "quantity": 0 if q is None else q})
            return None
        if cmd == "Confirm":
            if st != "Draft" or not s["items"]:
                return "only a Draft order with items can be confirmed"
            s["status"] = "Confirmed"
            return None
        if cmd == "Ship":
            if st != "Confirmed":
                return "only a Confirmed order can be shipped"
            s["status"] = "Shipped"
            return None
        if cmd == "Cancel":
            if st in ("Shipped", "Delivered"):
                return "a shipped order cannot be cancelled"
            s["status"] = "Cancelled"
            return None
        return "unsupported command"


class SalesRules(_OrderFold):
    """Sales order: Draft after Create; USD lines; discount locks once above zero."""

    def decide(self, s, row):
        cmd = row["command"]
        if cmd == "Create":
            if s["created"]:
                return "order already exists"
            s.update(created=True, status="Draft")
            return None
        if not s["created"]:
            return "order not found"
        st = s["status"]
        if cmd == "AddItem":
            q = _num(row["quantity"])
            if st != "Draft":
                return "items can only be added to a Draft order"
            if q is None or q <= 0:
                return "quantity must be positive"
            if _blank(row["product_name"]):
                return "product name is required"
            if row["currency"] not in SALES_CURRENCIES:
                return "unknown currency"
            if row["product_id"] not in s["items"] and row["currency"] != "USD":
                return "currency mismatch"
            self.add_item(s, row)
            return None
        if cmd == "RemoveItem":
            if st != "Draft":
                return "items can only be removed from a Draft order"
            if row["product_id"] not in s["items"]:
                return "item not found"
            if len(s["items"]) == 1:
                return "cannot remove the last item"
            del s["items"][row["product_id"]]
            return None
        if cmd == "ApplyDiscount":
            amt = _num(row["amount"])
            if amt is None:
                return "invalid discount"
            if amt > self.subtotal(s):
                return "discount exceeds subtotal"
            if s["discount_locked"]:
                return "a discount is already applied"
            s["discount"] = Decimal(amt)
            if amt > 0:
                s["discount_locked"] = True
            return None
        if cmd == "Confirm":
            if st != "Draft" or not s["items"]:
                return "only a Draft order with items can be confirmed"
            s["status"] = "Confirmed"
            return None
        if cmd == "Ship":
            if st != "Confirmed":
                return "only a Confirmed order can be shipped"
            s["status"] = "Shipped"
            return None
        if cmd == "Deliver":
            if st != "Shipped":
                return "only a Shipped order can be delivered"
            s["status"] = "Delivered"
            return None
        if cmd == "Cancel":
            if st in ("Shipped", "Delivered"):
                return "a shipped order cannot be cancelled"
            s["status"] = "Cancelled"
            return None
        return "unsupported command"


class RetailRules(_OrderFold):
    """Retail order: Pending after Create; shipping needs a completed payment."""

    def decide(self, s, row):
        cmd = row["command"]
        if cmd == "Create":
            if s["created"]:
                return "order already exists"
            s.update(created=True, status="Pending", payment="Pending")
            return None
        if not s["created"]:
            return "order not found"
        st = s["status"]
        editable = st in ("Pending", "Processing")
        if cmd == "AddItem":
            q, p = _num(row["quantity"]), _num(row["unit_price"])
            if not editable:
                return "order cannot be modified"
            if q is None or q <= 0:
                return "quantity must be positive"
            if p is None or p < 0:
                return "price must not be negative"
            self.add_item(s, row)
            return None
        if cmd == "RemoveItem":
            if not editable:
                return "order cannot be modified"
            s["items"].pop(row["product_id"], None)
            return None
        if cmd == "SetQuantity":
            q = _num(row["quantity"])
            if not editable:
                return "order cannot be modified"
            if q is None or q <= 0:
                return "quantity must be positive"
            if row["product_id"] in s["items"]:
                s["items"][row["product_id"]] = (int(q), s["items"][row["product_id"]][1])
            return None
        if cmd == "ApplyDiscount":
            amt = _num(row["amount"])
            if amt is None or amt < 0 or amt > self.subtotal(s):
                return "discount must be between 0 and the subtotal"
            s["discount"] = Decimal(amt)
            return None
        if cmd == "Confirm":
            if st != "Pending" or not s["items"]:
                return "only a Pending order with items can be confirmed"
            s["status"] = "Processing"
            return None
        if cmd == "Pay":
            if s["payment"] == "Completed":
                return "payment already completed"
            s["payment"] = "Completed"
            return None
        if cmd == "Ship":
            if st != "Processing" or s["payment"] != "Completed":
                return "only a paid Processing order can be shipped"
            s["status"] = "Shipped"
            return None
        if cmd == "Deliver":
            if st != "Shipped":
                return "only a Shipped order can be delivered"
            s["status"] = "Delivered"
            return None
        if cmd == "Cancel":
            if not editable:
                return "only a Pending or Processing order can be cancelled"
            s["status"] = "Cancelled"
            return None
        return "unsupported command"


def fold_commands(commands: DataFrame, rules: type[_OrderFold]) -> DataFrame:
    """Fold each order's distinct commands in seq order under ``rules``.

    Commands are spread once by order; dropping copies and the fold both use that.
    """
    cmds = commands.select(
        "order_id", "seq", "command", "product_id", "product_name", "quantity",
        "unit_price", "currency", "amount",
    ).repartition("order_id").dropDuplicates(["order_id", "seq"])
    return sorted_fold(cmds, ["order_id"], ["seq"], rules, FOLD_SCHEMA)


def command_rows(folded: DataFrame) -> DataFrame:
    return folded.filter(F.col("kind") == "command").select(
        "order_id", "seq", "command", "accepted", "version", "event_type", "reason"
    )


def order_rows(folded: DataFrame, with_payment: bool) -> DataFrame:
    cols = ["order_id", "status"] + (["payment_status"] if with_payment else []) + [
        "lines", "subtotal", "discount", "tax", "total",
        F.col("n_accepted").alias("accepted"), F.col("n_rejected").alias("rejected"),
    ]
    return folded.filter(F.col("kind") == "order").select(*cols)


# The event-sourced rules as a recursive walk: step i applies an order's i-th distinct
# command to the (status, has items, version) left by step i - 1; step 0 is the empty order.
COMMANDS_TO_EVENTS_SQL = """
WITH RECURSIVE
c AS (SELECT DISTINCT ON (order_id, seq) order_id, seq, command FROM order_commands),
n AS (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY seq) AS i FROM c),
walk(order_id, i, seq, command, status, items, version, reason) AS (
  SELECT DISTINCT order_id, CAST(0 AS BIGINT), NULL::INTEGER, NULL::VARCHAR, NULL::VARCHAR, false, 0, NULL::VARCHAR
  FROM n
  UNION ALL
  SELECT order_id, i, seq, command,
         CASE WHEN reason IS NOT NULL THEN status WHEN command = 'Create' THEN 'Draft'
              WHEN command = 'Confirm' THEN 'Confirmed' WHEN command = 'Ship' THEN 'Shipped'
              WHEN command = 'Cancel' THEN 'Cancelled' ELSE status END,
         items OR (reason IS NULL AND command = 'AddItem'),
         version + CASE WHEN reason IS NULL THEN 1 ELSE 0 END,
         reason
  FROM (SELECT n.order_id, n.i, n.seq, n.command, w.status, w.items, w.version,
               CASE WHEN n.command = 'Create' THEN CASE WHEN w.status IS NOT NULL THEN 'order already exists' END
                    WHEN w.status IS NULL THEN 'order not found'
                    WHEN n.command = 'AddItem' THEN
                      CASE WHEN w.status <> 'Draft' THEN 'items can only be added to a Draft order' END
                    WHEN n.command = 'Confirm' THEN
                      CASE WHEN w.status <> 'Draft' OR NOT w.items
                           THEN 'only a Draft order with items can be confirmed' END
                    WHEN n.command = 'Ship' THEN
                      CASE WHEN w.status <> 'Confirmed' THEN 'only a Confirmed order can be shipped' END
                    WHEN n.command = 'Cancel' THEN
                      CASE WHEN w.status IN ('Shipped', 'Delivered') THEN 'a shipped order cannot be cancelled' END
                    ELSE 'unsupported command' END AS reason
        FROM walk w JOIN n ON n.order_id = w.order_id AND n.i = w.i + 1) step)
SELECT order_id, seq, command, reason IS NULL AS accepted,
       CASE WHEN reason IS NULL THEN version END AS version,
       CASE WHEN reason IS NULL THEN CASE command WHEN 'Create' THEN 'OrderCreatedEvent'
            WHEN 'AddItem' THEN 'ItemAddedEvent' WHEN 'Confirm' THEN 'OrderConfirmedEvent'
            WHEN 'Ship' THEN 'OrderShippedEvent' WHEN 'Cancel' THEN 'OrderCancelledEvent' END END AS event_type,
       reason
FROM walk WHERE i > 0
"""
