"""Traffic and service-metric jobs over the request log and metric samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.operators import metrics as m
from orderlens.operators import traffic
from orderlens.sources.tables import Tables


def tumbling_quota_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return traffic.tumbling_quota_report(Tables(spark, tables_dir).request_log, service_limit=100, ip_limit=200)


def sliding_quota_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return traffic.sliding_quota_report(Tables(spark, tables_dir).request_log, limit=100)


def concurrency_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return traffic.concurrency_report(Tables(spark, tables_dir).request_log, limit=50)


def service_incidents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return traffic.service_incidents(Tables(spark, tables_dir).request_log)


def visitor_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return traffic.visitor_sessions(Tables(spark, tables_dir).request_log)


def request_latency_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return traffic.request_latency_percentiles(Tables(spark, tables_dir).request_log)


def counter_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order-service request rates, 404s left out."""
    where = (m.label("status_code") != "404") & m.anchored(m.label("service"), "orders.*")
    rates = m.counter_rates(Tables(spark, tables_dir).metric_samples, "http_server_requests_total", where, "5 minutes")
    return rates.select("metric", "labels", "window_start", "increase", "rate")


def request_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return m.request_totals(Tables(spark, tables_dir).metric_samples)


def rates_by_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    return m.rates_by_label(Tables(spark, tables_dir).metric_samples, ["service", "status_code"], window="1 minute")


def error_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return m.error_rate(Tables(spark, tables_dir).metric_samples)


def latency_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return m.latency_quantiles(Tables(spark, tables_dir).metric_samples)


def latency_heatmap(spark: SparkSession, tables_dir: str) -> DataFrame:
    return m.latency_heatmap(Tables(spark, tables_dir).metric_samples)


def cpu_utilisation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return m.cpu_utilisation(Tables(spark, tables_dir).metric_samples)


def gauge_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gauges at the time of the latest sample."""
    return m.gauge_snapshots(Tables(spark, tables_dir).metric_samples)


def resource_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return m.resource_usage(Tables(spark, tables_dir).metric_samples)


def threshold_bands(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dashboard bands per 5-minute window: errors, host CPU, memory and load."""
    samples = Tables(spark, tables_dir).metric_samples
    errors = m.error_rate(samples).select(
        F.lit("errors").alias("panel"), F.lit("all").alias("key"), "window_start", F.col("error_percent").alias("value")
    )
    cpu = m.cpu_utilisation(samples).filter(F.col("kind") == "host").select(
        F.lit("host_cpu").alias("panel"), F.col("instance").alias("key"), "window_start", F.col("percent").alias("value")
    )
    mem = (
        m.resource_usage(samples.filter(F.col("metric").isin("node_memory_MemAvailable_bytes", "node_memory_MemTotal_bytes")))
        .filter(F.col("kind") == "memory")
        .groupBy(m.label_map(F.col("labels")).getItem("instance").alias("key"), F.window("ts", "5 minutes").start.alias("window_start"))
        .agg(F.avg("value").alias("value"))
        .select(F.lit("memory").alias("panel"), "key", "window_start", "value")
    )
    load = (
        samples.filter(F.col("metric") == "node_load1")
        .dropDuplicates(["metric", "labels", "ts"])
        .groupBy(m.label_map(F.col("labels")).getItem("instance").alias("key"), F.window("ts", "5 minutes").start.alias("window_start"))
        .agg(F.avg("value").alias("value"))
        .select(F.lit("load").alias("panel"), "key", "window_start", "value")
    )
    values = errors.unionByName(cpu).unionByName(mem).unionByName(load)
    return values.select("panel", "key", "window_start", "value", m.band(F.col("panel"), F.col("value")).alias("band"))
