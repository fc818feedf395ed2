"""Golden cases for counter deltas, histogram quantiles and the traffic reports."""

from orderlens.operators import metrics, traffic
from tests.helpers import make, ts

LABELS = '{instance="a:1",service="orders-api",status_code="500"}'


def sample(metric, labels, at, value):
    return {"metric": metric, "labels": labels, "ts": ts(at), "value": float(value)}


def test_counter_reset_counts_the_new_value(spark):
    rows = [sample("http_server_requests_total", LABELS, f"2025-06-01 00:0{i}:00", v) for i, v in enumerate([10, 15, 3, 8])]
    rows.append(rows[1])  # a repeated scrape row is a copy
    got = metrics.counter_rates(make(spark, "metric_samples", rows), "http_server_requests_total", None, "5 minutes").collect()
    assert len(got) == 1 and got[0].increase == 5 + 3 + 5 and abs(got[0].rate - 13 / 300) < 1e-12


def test_error_rate_null_without_traffic(spark):
    ok = '{service="s",status_code="200"}'
    rows = [sample("http_server_requests_total", ok, "2025-06-01 00:00:00", 1), sample("http_server_requests_total", ok, "2025-06-01 00:01:00", 1)]
    assert metrics.error_rate(make(spark, "metric_samples", rows)).collect()[0].error_percent is None


def test_quantile_interpolates_inside_bucket(spark):
    rows = []
    for le, counts in (("0.1", (0, 50)), ("0.5", (0, 90)), ("+Inf", (0, 100))):
        lab = f'{{le="{le}",service="s"}}'
        rows += [sample("http_server_request_duration_seconds_bucket", lab, "2025-06-01 00:00:10", counts[0]),
                 sample("http_server_request_duration_seconds_bucket", lab, "2025-06-01 00:01:00", counts[1])]
    r = metrics.latency_quantiles(make(spark, "metric_samples", rows)).collect()[0]
    assert abs(r.p50 - 0.1) < 1e-9 and abs(r.p90 - 0.5) < 1e-9 and abs(r.p99 - 0.5) < 1e-9


def test_touching_intervals_do_not_overlap(spark):
    rows = [
        {"request_id": 1, "ts": ts("2025-06-01 10:00:00"), "received_at": ts("2025-06-01 10:00:00"), "service": "s", "method": "GET", "route": "/", "status_code": 200, "duration_s": 1.0},
        {"request_id": 2, "ts": ts("2025-06-01 10:00:01"), "received_at": ts("2025-06-01 10:00:01"), "service": "s", "method": "GET", "route": "/", "status_code": 200, "duration_s": 1.0},
        {"request_id": 3, "ts": ts("2025-06-01 10:00:01.500000"), "received_at": ts("2025-06-01 10:00:02"), "service": "s", "method": "GET", "route": "/", "status_code": 200, "duration_s": 0.2},
        {"request_id": 4, "ts": ts("2025-06-01 23:59:59"), "received_at": ts("2025-06-02 00:00:00"), "service": "s", "method": "GET", "route": "/", "status_code": 200, "duration_s": 5.0},
        {"request_id": 5, "ts": ts("2025-06-02 00:00:01"), "received_at": ts("2025-06-02 00:00:02"), "service": "s", "method": "GET", "route": "/", "status_code": 200, "duration_s": -1.0},
    ]
    got = {str(r.day): r.peak for r in traffic.concurrency_report(make(spark, "request_log", rows)).collect()}
    assert got == {"2025-06-01": 2, "2025-06-02": 1}


def test_tumbling_report_counts_repeats_and_unknown_addresses(spark):
    base = {"service": "s", "method": "GET", "route": "/", "status_code": 200, "duration_s": 0.1}
    rows = [dict(base, request_id=1, ts=ts("2025-06-01 10:00:01"), received_at=ts("2025-06-01 10:00:01"), client_ip=" 10.0.0.1 ")] * 2
    rows.append(dict(base, request_id=2, ts=ts("2025-06-01 10:00:59"), received_at=ts("2025-06-01 10:00:59"), client_ip=None))
    got = {(r.scope, r.key): r.requests for r in traffic.tumbling_quota_report(make(spark, "request_log", rows), 1, 1).collect()}
    assert got == {("service", "s"): 3, ("client_ip", "10.0.0.1"): 2, ("client_ip", "unknown"): 1}


def test_gauge_snapshot_takes_latest_sample_inside_look_back(spark):
    a, b = '{instance="a:1"}', '{instance="b:1"}'
    rows = [
        sample("node_load1", a, "2025-06-04 11:56:00", 1.0),
        sample("node_load1", a, "2025-06-04 11:59:00", 2.0),  # latest of series a
        sample("node_load1", a, "2025-06-04 12:00:01", 9.0),  # after the instant
        sample("node_load1", b, "2025-06-04 11:55:00", 7.0),  # on the open lower bound: out
        sample("node_load1", b, "2025-06-04 12:00:00", 0.5),  # on the closed upper bound: in
        sample("node_memory_MemAvailable_bytes", a, "2025-06-04 11:58:00", 2 * 1048576),
    ]
    got = {r.metric: (r.series, r.value) for r in metrics.gauge_snapshots(make(spark, "metric_samples", rows), at="2025-06-04 12:00:00").collect()}
    assert got == {"node_load1": (2, 2.5), "node_memory_MemAvailable_bytes": (1, 2.0)}
