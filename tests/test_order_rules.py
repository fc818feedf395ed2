"""Golden cases for line merging, totals, pricing and shipping rules."""

from decimal import Decimal

from pyspark.sql import functions as F

from orderlens.operators import orders, pricing
from orderlens.operators.customers import customer_profiles
from orderlens.sources.tables import Tables
from tests.helpers import D, make, ts

T0 = "2025-03-01 10:00:00"


def line(line_id, order_id, product_id, qty, price, at=T0):
    return {
        "line_id": line_id, "order_id": order_id, "product_id": product_id, "product_name": f"P{product_id}",
        "quantity": qty, "unit_price": D(price), "added_at": ts(at),
    }


def order(order_id, **kw):
    base = {
        "order_id": order_id, "customer_id": 1, "order_date": ts(T0), "status": "Pending",
        "payment_status": "Pending", "subtotal": D("0"), "tax": D("0"), "discount": D("0"), "total": D("0"),
        "currency": "USD", "created_at": ts(T0), "uid": "u", "order_number": f"N{order_id}",
    }
    base.update(kw)
    return base


def test_repeated_adds_merge_with_first_price(spark):
    lines = make(spark, "order_lines", [
        line(1, 10, 7, 2, "50.00", "2025-03-01 10:00:00"),
        line(2, 10, 7, 3, "99.00", "2025-03-01 11:00:00"),
        line(2, 10, 7, 3, "99.00", "2025-03-01 11:00:00"),  # an exact repeated row counts once
    ])
    row = orders.merge_order_lines(lines).collect()[0]
    assert (row.quantity, row.unit_price, row.first_line_id) == (5, Decimal("50.00"), 1)


def test_totals_tax_before_discount(spark):
    lines = make(spark, "order_lines", [
        line(1, 1, 1, 2, "10"), line(2, 1, 2, 1, "15"), line(3, 1, 3, 3, "5"),
        line(4, 2, 1, 1, "100"),
    ])
    heads = make(spark, "shop_orders", [order(1), order(2, discount=D("20")), order(3)])
    got = {r.order_id: r for r in orders.order_totals(heads, lines).collect()}
    assert (got[1].subtotal, got[1].tax, got[1].total, got[1].lines) == (D("50.00"), D("7.50"), D("57.50"), 3)
    assert (got[2].tax, got[2].total) == (D("15.00"), D("95.00"))
    assert (got[3].subtotal, got[3].lines) == (D("0.00"), 0)


def _pricing_inputs(spark, coupon):
    lines = make(spark, "order_lines", [line(1, 1, 1, 1, "200.00")])
    heads = make(spark, "shop_orders", [order(1, coupon_code="SAVE", shipping_address_id=5, order_date=ts("2025-03-10 00:00:00"))])
    shoppers = make(spark, "shoppers", [{"customer_id": 1, "tier": "Vip", "last_name": "X"}])
    addresses = make(spark, "addresses", [{"address_id": 5, "customer_id": 1, "country": " us "}])
    coupons = make(spark, "coupons", [coupon])
    return heads, lines, shoppers, addresses, coupons


def _coupon(**kw):
    c = {"code": "SAVE", "percentage": D("0.10"), "valid_from": ts("2025-01-01 00:00:00"), "valid_to": ts("2025-12-31 00:00:00")}
    c.update(kw)
    return c


def test_price_orders_tier_coupon_tax(spark):
    r = pricing.price_orders(*_pricing_inputs(spark, _coupon())).collect()[0]
    assert (r.after_tier, r.after_coupon, r.total, r.error) == (D("180.00"), D("162.00"), D("174.96"), None)


def test_price_orders_minimum_is_strict_and_tested_after_tier(spark):
    coupon = _coupon(minimum_amount=D("180.00"), minimum_currency="USD")
    r = pricing.price_orders(*_pricing_inputs(spark, coupon)).collect()[0]
    assert r.error == "below_minimum" and r.total is None


def test_price_orders_skips_expired_coupon(spark):
    coupon = _coupon(valid_to=ts("2025-02-01 00:00:00"))
    r = pricing.price_orders(*_pricing_inputs(spark, coupon)).collect()[0]
    assert r.total == D("194.40")


def test_free_shipping_rules(spark):
    lines = make(spark, "order_lines", [line(1, 1, 1, 9, "1.00")] + [line(10 + i, 2, i, 1, "1.00") for i in range(5)] + [line(20, 3, 1, 1, "100.00")])
    heads = make(spark, "shop_orders", [order(1), order(2), order(3)])
    shoppers = make(spark, "shoppers", [{"customer_id": 1, "tier": "Regular", "last_name": "X"}])
    got = {r.order_id: r.free_shipping for r in pricing.free_shipping(heads, lines, shoppers).collect()}
    assert got == {1: False, 2: True, 3: True}


def test_sum_money_mixed_currency_is_an_error(spark):
    heads = make(spark, "shop_orders", [
        order(1, customer_id=1, total=D("100")), order(2, customer_id=1, total=D("50")),
        order(3, customer_id=2, total=D("100")), order(4, customer_id=2, total=D("50"), currency="EUR"),
    ])
    got = {r.customer_id: (r.total, r.currency, r.error) for r in pricing.sum_money(heads).collect()}
    assert got[1] == (D("150.00"), "USD", None)
    assert got[2] == (None, None, "mixed_currency")


def test_age_on_leap_day_birthdays(spark):
    people = make(spark, "shoppers", [
        {"customer_id": 1, "birth_date": ts("2000-02-29 00:00:00").date(), "last_name": "A"},
        {"customer_id": 2, "last_name": "B"},
    ])
    before = {r.customer_id: r.age for r in customer_profiles(people, "2023-02-28").collect()}
    after = {r.customer_id: r.age for r in customer_profiles(people, "2023-03-01").collect()}
    assert before == {1: 22, 2: 0} and after[1] == 23


def test_adjustments_report_errors_and_labels(spark):
    heads = make(spark, "shop_orders", [order(1, total=D("1234.50")), order(2, total=D("10.00")), order(3, total=D("1.00"))])
    adj = spark.createDataFrame(
        [(1, "multiply", None, None, D("1"), None), (2, "subtract", D("5.00"), "EUR", None, None),
         (3, "subtract", D("5.00"), "USD", None, None)],
        "order_id bigint, op string, amount decimal(18,2), currency string, factor decimal(10,4), percentage decimal(5,4)",
    )
    got = {r.order_id: r for r in pricing.adjust_amounts(heads, adj).collect()}
    assert got[1].label == "1,234.50 USD" and got[1].equal_after
    assert got[2].error == "currency_mismatch" and got[2].new_total is None
    assert got[3].error == "negative_result"


def test_refund_rate_counts_units_out_and_back(spark):
    lines = make(spark, "order_lines", [
        line(1, 1, 7, 2, "10"), line(2, 1, 7, 1, "12"),  # repeated adds merge to 3 units
        line(3, 2, 7, 1, "10"), line(3, 2, 7, 1, "10"),  # a copied row counts once
        line(4, 3, 7, 5, "10"),  # cancelled: never went out
        line(5, 4, 8, 4, "10"),  # pending: not out yet
        line(6, 2, 9, 2, "10"),  # product missing from the catalogue
    ])
    heads = make(spark, "shop_orders", [
        order(1, status="Delivered"), order(2, status="Refunded"), order(3, status="Cancelled"), order(4),
    ])
    products = make(spark, "products", [{"product_id": 7, "name": "Seven"}, {"product_id": 8, "name": "Eight"}])
    got = {r.product_id: r for r in orders.refund_rate_by_product(lines, heads, products).collect()}
    assert set(got) == {7, 9}
    assert (got[7].name, got[7].sold_units, got[7].refunded_units, got[7].refund_rate) == ("Seven", 4, 1, 0.25)
    assert (got[9].name, got[9].sold_units, got[9].refunded_units, got[9].refund_rate) == (None, 2, 2, 1.0)


def test_price_orders_rounds_once(spark):
    heads, _, shoppers, addresses, coupons = _pricing_inputs(spark, _coupon(percentage=D("0.1234")))
    lines = make(spark, "order_lines", [line(1, 1, 1, 1, "18.95")])
    shoppers = shoppers.withColumn("tier", F.lit("Premium"))
    addresses = addresses.withColumn("country", F.lit("EU"))
    priced = pricing.price_orders(heads, lines, shoppers, addresses, coupons)
    assert priced.collect()[0].total == D("19.09")


def pushed_filters(frame) -> str:
    """The filters that reach the scan."""
    return next(line for line in frame._jdf.queryExecution().toString().splitlines() if "PushedFilters" in line)


def test_refunded_order_earns_nothing(spark, sf001):
    rows = [
        {**order(1), "status": "Shipped", "total": D("50.00"), "updated_at": ts("2025-03-01 00:00:00")},
        {**order(2), "status": "Refunded", "total": D("70.00"), "updated_at": ts("2025-03-02 00:00:00")},
    ]
    heads = make(spark, "shop_orders", rows)
    assert tuple(orders.total_revenue(heads).first()) == (D("50.00"), 1)
    assert "In(status, [Delivered,Shipped])" in pushed_filters(orders.total_revenue(Tables(spark, sf001).shop_orders))
    assert [r.revenue for r in orders.daily_revenue_by_currency(heads).collect()] == [D("50.00")]
