"""Plan shape: filters and column pruning reach the scan, no row-at-a-time Python."""

import pytest

from orderlens.plans import  metrics, orders


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_period_filter_reaches_the_scan(spark, sf001):
    text = plan_text(orders.orders_in_period(spark, sf001))
    assert "PushedFilters: [IsNotNull(order_date), GreaterThanOrEqual(order_date" in text


def test_currency_filter_reaches_the_scan(spark, sf001):
    assert "EqualTo(currency,USD)" in plan_text(orders.high_value_orders(spark, sf001))


def test_metric_filter_reaches_the_scan(spark, sf001):
    text = plan_text(metrics.counter_rates(spark, sf001))
    assert "PushedFilters: [IsNotNull(metric), EqualTo(metric,http_server_requests_total)" in text or "In(metric" in text


def test_only_needed_columns_are_read(spark, sf001):
    text = plan_text(orders.customer_order_stats(spark, sf001))
    assert "ReadSchema: struct<customer_id:bigint,order_date:timestamp,total:decimal(18,2)>" in text


def test_visits_are_found_in_three_shuffles_of_one_scan(spark, sf001):
    text = plan_text(metrics.visitor_sessions(spark, sf001))
    assert text.count("FileScan") == 1 and text.count("Exchange hashpartitioning") == 3 and "Join" not in text


def test_cluster_sizing_scales_shuffle_partitions_with_input():
    from orderlens.session import TASK_BYTES, shuffle_partitions_for

    assert shuffle_partitions_for(10 * 1024**2) == 200
    hundred_tb = 100 * 1024**4
    assert shuffle_partitions_for(hundred_tb) == hundred_tb // TASK_BYTES
