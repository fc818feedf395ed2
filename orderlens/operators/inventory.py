"""Inventory jobs: the guarded stock ledger, stock alerts and price changes."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions.fold import FoldSpec, sorted_fold
from orderlens.functions.frames import previous_in_order
from orderlens.operators.orders import distinct_lines
from orderlens.sources.sinks import materialize

LOW_STOCK_LIMIT = 10
# Movements of one product that are folded in one task; busier products are cut into slices.
SLICE_MOVEMENTS = 500_000
# Ranges of starting balances after which a slice's effect is continued in a new row.
RANGES = 2000


def stock_movements(products: DataFrame, lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Stock movements with each product's opening balance.

    Lines of orders that are not Cancelled decrease stock at the order date; lines of
    Refunded orders come back as an increase at the delivery date (or order date).
    """
    heads = orders.select("order_id", "status", "order_date", "delivered_date")
    dl = distinct_lines(lines, ["product_id", "quantity"], by=None)
    moved = dl.join(heads.filter(~F.col("status").eqNullSafe("Cancelled")), "order_id")
    dec = moved.select(
        "product_id", "line_id", "quantity", F.col("order_date").alias("at"),
        F.lit("decrease").alias("direction"), F.lit(0).alias("_dir_rank"),
    )
    inc = moved.filter(F.col("status") == "Refunded").select(
        "product_id", "line_id", "quantity", F.coalesce("delivered_date", "order_date").alias("at"),
        F.lit("increase").alias("direction"), F.lit(1).alias("_dir_rank"),
    )
    opening = products.select("product_id", F.col("stock").cast("bigint").alias("opening"))
    return dec.unionByName(inc).join(opening, "product_id", "left")


class _Ledger(FoldSpec):
    def start(self, row):
        opening = row["opening"]
        return {"balance": 0 if opening is None or opening != opening else int(opening)}

    def step(self, state, row):
        q = row["quantity"]
        q = -1 if q is None or q != q else int(q)  # a movement without a quantity is rejected
        b = state["balance"]
        if q < 0:
            ok = False
        elif row["direction"] == "decrease":
            ok = q <= b
            if ok:
                b -= q
        else:
            ok = True
            b += q
        state["balance"] = b
        return [{
            "product_id": row["product_id"], "line_id": row["line_id"], "direction": row["direction"],
            "quantity": q, "accepted": ok, "balance": b,
        }]


class _SliceEffect(FoldSpec):
    """What a slice of movements does to any starting balance.

    Starting balances fall into ranges that have all had the same movements accepted, and so
    changed by the same amount.  A decrease splits a range in which it is accepted from some
    balance on.  When ranges become many, a row is put out and the next one starts afresh, so
    a slice's rows are to be applied one after another.
    """

    def start(self, row):
        state = {key: row[key] for key in ("product_id", "slice", "opening")}
        return state | {"part": 0, "from": np.array([-(2**62)]), "change": np.zeros(1, np.int64)}

    def step(self, state, row):
        quantity = row["quantity"]
        if quantity is None or quantity <= 0:
            return []
        if row["direction"] == "increase":
            state["change"] = state["change"] + quantity
            return []
        start, change = state["from"], state["change"]
        least = quantity - change  # the starting balance from which on a range affords the decrease
        split = np.flatnonzero((least > start) & (least < np.append(start[1:], 2**62)))
        start, change = np.insert(start, split + 1, least[split]), np.insert(change, split + 1, change[split])
        state["from"], state["change"] = start, np.where(start + change >= quantity, change - quantity, change)
        return self.finish(state) if len(start) > RANGES else []

    def finish(self, state):
        row = {key: state[key] for key in ("product_id", "slice", "opening", "part")}
        row |= {"from": state["from"].tolist(), "change": state["change"].tolist()}
        state |= {"part": state["part"] + 1, "from": np.array([-(2**62)]), "change": np.zeros(1, np.int64)}
        return [row]


class _SliceStart(FoldSpec):
    """The balance at which each slice starts, from the effects of the slices before it."""

    def start(self, row):
        return {"balance": row["opening"] or 0}

    def step(self, state, row):
        balance = state["balance"]
        state["balance"] = balance + row["change"][int(np.searchsorted(row["from"], balance, "right")) - 1]
        return [{"product_id": row["product_id"], "slice": row["slice"], "opening": balance}] if row["part"] == 0 else []


def stock_ledger(products: DataFrame, lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Balance after each movement; negative quantities and overdrafts are rejected.

    Not a prefix sum: a rejected decrease leaves the balance unchanged, so acceptance
    depends on earlier outcomes and the rows are folded in (time, line, direction) order.

    A product with very many movements is cut into slices of time.  What a slice does to any
    starting balance is found for all slices at once; going through these few effects in order
    gives the balance at which each slice starts, and then all slices are folded at once.
    """
    moves, order = stock_movements(products, lines, orders), ["at", "line_id", "_dir_rank"]
    ledger = "product_id bigint, line_id bigint, direction string, quantity int, accepted boolean, balance bigint"
    busy = lines.groupBy("product_id").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > SLICE_MOVEMENTS).select("product_id")
    if busy.isEmpty():
        return sorted_fold(moves, ["product_id"], order, _Ledger, ledger)

    spark = moves.sparkSession
    cut = materialize(spark, moves.join(busy, "product_id", "left_semi"), "busy_products")
    spans = cut.groupBy("product_id").agg(
        F.min(F.unix_micros("at")).alias("_first"),
        (F.max(F.unix_micros("at")) - F.min(F.unix_micros("at")) + 1).alias("_span"),
        F.ceil(F.count(F.lit(1)) / SLICE_MOVEMENTS).alias("_slices"),
    )
    place = F.floor((F.unix_micros("at") - F.col("_first")) / F.col("_span") * F.col("_slices")).cast("int")
    sliced = cut.join(spans, "product_id").withColumn("slice", place).select(*cut.columns, "slice")
    key = ["product_id", "slice"]
    effects = sorted_fold(
        sliced, key, order, _SliceEffect, "product_id bigint, slice int, opening bigint, part int, `from` array<bigint>, change array<bigint>"
    )
    starts = sorted_fold(effects, ["product_id"], ["slice", "part"], _SliceStart, "product_id bigint, slice int, opening bigint")
    continued = sliced.drop("opening").join(starts, key)
    return sorted_fold(moves.join(busy, "product_id", "left_anti"), ["product_id"], order, _Ledger, ledger).unionByName(
        sorted_fold(continued, key, order, _Ledger, ledger)
    )


def stock_alerts(ledger: DataFrame, low_limit: int = LOW_STOCK_LIMIT) -> DataFrame:
    """After every accepted decrease: out_of_stock at 0, low_stock from 1 to the limit."""
    dec = ledger.filter((F.col("direction") == "decrease") & F.col("accepted"))
    alert = F.when(F.col("balance") == 0, F.lit("out_of_stock")).when(
        (F.col("balance") >= 1) & (F.col("balance") <= low_limit), F.lit("low_stock")
    )
    return dec.select("product_id", "line_id", alert.alias("alert"), "balance").filter(F.col("alert").isNotNull())


def price_changes(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Old and new price whenever a product's line price changes; negative prices rejected."""
    kept = distinct_lines(lines, ["product_id", "added_at", "unit_price"], by=None)
    log = kept.filter(F.col("unit_price") >= 0).select(
        "product_id", "line_id", "added_at", "unit_price"
    )
    # The previous accepted price is taken per product in daily slices, so a best
    # seller's price log is sorted in many tasks, not one.
    ordered = previous_in_order(
        log, ["product_id"], ["added_at", "line_id"], "unit_price", F.to_date("added_at"), alias="_prev"
    )
    opening = products.select("product_id", F.col("price").alias("opening"))
    prev = ordered.join(opening, "product_id", "left").withColumn(
        "old_price", F.coalesce(F.col("_prev"), F.col("opening"))
    )
    return prev.filter(~F.col("old_price").eqNullSafe(F.col("unit_price"))).select(
        "product_id", "line_id", "old_price", F.col("unit_price").alias("new_price")
    )


# SQL restatement of the price-change feed, used to cross-check it on a second engine.
PRICE_CHANGES_SQL = """
WITH d AS (SELECT DISTINCT line_id, product_id, added_at, unit_price FROM order_lines WHERE unit_price >= 0),
l AS (SELECT *, lag(unit_price) OVER (PARTITION BY product_id ORDER BY added_at, line_id) AS prev FROM d)
SELECT l.product_id, l.line_id, coalesce(l.prev, p.price) AS old_price, l.unit_price AS new_price
FROM l LEFT JOIN products p ON p.product_id = l.product_id
WHERE coalesce(l.prev, p.price) IS DISTINCT FROM l.unit_price
"""

# The guarded ledger as a recursive walk: step i of a product applies its i-th movement
# to the balance left by step i - 1.
_STOCK_LEDGER_SQL = """
WITH RECURSIVE
o AS (SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC NULLS LAST, total DESC) AS rn
        FROM shop_orders) WHERE rn = 1),
d AS (SELECT DISTINCT line_id, order_id, product_id, quantity FROM order_lines),
mv AS (SELECT d.product_id, d.line_id, d.quantity, o.order_date AS moved_at, 0 AS dr
       FROM d JOIN o ON o.order_id = d.order_id WHERE o.status <> 'Cancelled'
       UNION ALL
       SELECT d.product_id, d.line_id, d.quantity, coalesce(o.delivered_date, o.order_date), 1
       FROM d JOIN o ON o.order_id = d.order_id WHERE o.status = 'Refunded'),
n AS (SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY moved_at, line_id, dr) AS i FROM mv),
walk(product_id, i, line_id, dr, quantity, accepted, balance) AS (
  SELECT p.product_id, p.i, p.line_id, p.dr, p.quantity,
         CASE WHEN p.quantity < 0 THEN false WHEN p.dr = 0 THEN p.quantity <= p.b ELSE true END,
         CASE WHEN p.quantity < 0 THEN p.b WHEN p.dr = 0 THEN CASE WHEN p.quantity <= p.b THEN p.b - p.quantity
              ELSE p.b END ELSE p.b + p.quantity END
  FROM (SELECT n.*, coalesce(CAST(pr.stock AS BIGINT), 0) AS b
        FROM n LEFT JOIN products pr ON pr.product_id = n.product_id WHERE n.i = 1) p
  UNION ALL
  SELECT n.product_id, n.i, n.line_id, n.dr, n.quantity,
         CASE WHEN n.quantity < 0 THEN false WHEN n.dr = 0 THEN n.quantity <= w.balance ELSE true END,
         CASE WHEN n.quantity < 0 THEN w.balance WHEN n.dr = 0 THEN CASE WHEN n.quantity <= w.balance
              THEN w.balance - n.quantity ELSE w.balance END ELSE w.balance + n.quantity END
  FROM walk w JOIN n ON n.product_id = w.product_id AND n.i = w.i + 1),
ledger AS (SELECT product_id, line_id, CASE WHEN dr = 0 THEN 'decrease' ELSE 'increase' END AS direction, quantity,
                  accepted, CAST(balance AS BIGINT) AS balance FROM walk)
"""

STOCK_LEDGER_SQL = _STOCK_LEDGER_SQL + "SELECT * FROM ledger"

STOCK_ALERTS_SQL = _STOCK_LEDGER_SQL + """
SELECT product_id, line_id, CASE WHEN balance = 0 THEN 'out_of_stock' ELSE 'low_stock' END AS alert, balance
FROM ledger WHERE direction = 'decrease' AND accepted AND balance BETWEEN 0 AND 10
"""
