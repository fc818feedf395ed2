"""Time-series questions over scraped metric samples, as DataFrame jobs.

Definitions used throughout:

* A series is a metric plus its label set.  Label regex matches are anchored.
* A sample's delta is ``value - previous`` or, when the counter fell (a process
  restart), ``value``.  A series' first sample has no delta.  A delta belongs to the
  window that holds its later sample.
* Increase is the sum of deltas in a window and rate is increase / window seconds.
  Nothing is extrapolated to window edges.

Deltas need the previous sample of the same series: a ``lag`` per series, taken in
hourly slices of the series.  Everything after that is a plain grouped aggregate.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.frames import previous_in_order

LABEL_PAIR = r'([A-Za-z_][A-Za-z0-9_]*)="((?:[^"\\]|\\.)*)"'


def label_map(labels: Column) -> Column:
    """Parse ``{k="v",...}`` label text into a map."""
    return F.map_from_arrays(
        F.regexp_extract_all(labels, F.lit(LABEL_PAIR), 1),
        F.regexp_extract_all(labels, F.lit(LABEL_PAIR), 2),
    )


def label(name: str) -> Column:
    return F.col("lbl").getItem(name)


def anchored(col: Column, pattern: str) -> Column:
    return col.rlike(f"^(?:{pattern})$")


def samples_of(samples: DataFrame, metrics: Sequence[str]) -> DataFrame:
    """Samples of the given metrics, copies dropped, with parsed labels."""
    return (
        samples.filter(F.col("metric").isin(*metrics))
        .dropDuplicates(["metric", "labels", "ts"])
        .withColumn("lbl", label_map(F.col("labels")))
    )


def counter_deltas(samples: DataFrame, window: str) -> DataFrame:
    """Per-sample deltas with reset handling and the window of the later sample.

    The previous sample is found per series within hourly slices (see
    :func:`previous_in_order`), so a long or hot series is sorted in many tasks.
    """
    with_prev = previous_in_order(
        samples, ["metric", "labels"], ["ts"], "value", F.date_trunc("hour", "ts")
    )
    prev = F.col("_prev")
    delta = F.when(F.col("value") >= prev, F.col("value") - prev).otherwise(F.col("value"))
    d = with_prev.filter(prev.isNotNull()).withColumn("delta", delta)
    return d.withColumn("window_start", F.window("ts", window).start)


def _seconds(window: str) -> int:
    n, unit = window.split()
    return int(n) * {"second": 1, "seconds": 1, "minute": 60, "minutes": 60, "hour": 3600, "hours": 3600}[unit]


def counter_rates(
    samples: DataFrame, metric: str, where: Column | None = None, window: str = "5 minutes"
) -> DataFrame:
    """Per-series increase and rate per window, for series passing the label filter."""
    s = samples_of(samples, [metric])
    if where is not None:
        s = s.filter(F.coalesce(where, F.lit(False)))
    d = counter_deltas(s, window)
    inc = d.groupBy("metric", "labels", "window_start").agg(F.sum("delta").alias("increase"))
    return inc.withColumn("rate", F.col("increase") / _seconds(window))


def request_totals(samples: DataFrame, metric: str = "http_server_requests_total", window: str = "5 minutes") -> DataFrame:
    """Total increase across all series per window."""
    d = counter_deltas(samples_of(samples, [metric]), window)
    return d.groupBy("window_start").agg(F.sum("delta").alias("increase"))


def rates_by_label(
    samples: DataFrame,
    by: Sequence[str] = ("service", "status_code"),
    metric: str = "http_server_requests_total",
    window: str = "1 minute",
) -> DataFrame:
    """Summed rate per window and label values."""
    d = counter_deltas(samples_of(samples, [metric]), window)
    keys = [label(k).alias(k) for k in by]
    return d.groupBy("window_start", *keys).agg((F.sum("delta") / _seconds(window)).alias("rate"))


def error_rate(samples: DataFrame, metric: str = "http_server_requests_total", window: str = "5 minutes") -> DataFrame:
    """100 * increase of 5xx series / increase of all series per window; null with no traffic."""
    d = counter_deltas(samples_of(samples, [metric]), window)
    is5xx = F.coalesce(anchored(label("status_code"), "5.."), F.lit(False))
    g = d.groupBy("window_start").agg(
        F.sum(F.when(is5xx, F.col("delta")).otherwise(0.0)).alias("errors"), F.sum("delta").alias("all")
    )
    return g.select(
        "window_start", F.when(F.col("all") != 0, F.lit(100.0) * F.col("errors") / F.col("all")).alias("error_percent")
    )


def _le_number(le: Column) -> Column:
    return F.when(le == "+Inf", F.lit(float("inf"))).otherwise(le.cast("double"))


def bucket_increases(
    samples: DataFrame, by: Sequence[str], window: str, metric: str = "http_server_request_duration_seconds_bucket"
) -> DataFrame:
    """Increase of each histogram bucket per window and grouping labels, summed over series."""
    d = counter_deltas(samples_of(samples, [metric]), window)
    keys = [label(k).alias(k) for k in by]
    return d.groupBy("window_start", *keys, label("le").alias("le")).agg(F.sum("delta").alias("count")).withColumn(
        "le_num", _le_number(F.col("le"))
    )


def latency_quantiles(
    samples: DataFrame, quantiles: Sequence[float] = (0.5, 0.9, 0.99), window: str = "5 minutes"
) -> DataFrame:
    """Quantiles per service from cumulative buckets, interpolated inside a bucket.

    The first bucket (by numeric bound) whose count reaches q * total is chosen and the
    value interpolated linearly from the previous bound (0 for the first bucket); the
    +Inf bucket gives the largest finite bound.  Null when total is 0.
    """
    b = bucket_increases(samples, ["service"], window)
    w = Window.partitionBy("service", "window_start").orderBy("le_num")
    b = b.withColumn("prev_le", F.coalesce(F.lag("le_num").over(w), F.lit(0.0))).withColumn(
        "prev_count", F.coalesce(F.lag("count").over(w), F.lit(0.0))
    )
    total = F.max(F.when(F.col("le") == "+Inf", F.col("count"))).alias("total")
    finite_max = F.max(F.when(F.col("le_num") < float("inf"), F.col("le_num"))).alias("finite_max")
    aggs = [total, finite_max]
    for i, q in enumerate(quantiles):
        aggs.append(
            F.min_by(
                F.struct("le_num", "prev_le", "count", "prev_count"),
                F.when(F.col("count") >= F.lit(q) * F.col("_total"), F.col("le_num")),
            ).alias(f"b{i}")
        )
    tot = Window.partitionBy("service", "window_start")
    b = b.withColumn("_total", F.max(F.when(F.col("le") == "+Inf", F.col("count"))).over(tot))
    g = b.groupBy("service", "window_start").agg(*aggs)

    def value(i: int, q: float) -> Column:
        c = F.col(f"b{i}")
        frac = (F.lit(q) * F.col("total") - c["prev_count"]) / (c["count"] - c["prev_count"])
        inside = F.when(c["count"] == c["prev_count"], c["le_num"]).otherwise(
            c["prev_le"] + (c["le_num"] - c["prev_le"]) * frac
        )
        v = F.when(c["le_num"] == float("inf"), F.col("finite_max")).otherwise(inside)
        return F.when(F.col("total") > 0, v)

    names = {0.5: "p50", 0.9: "p90", 0.99: "p99"}
    return g.select("service", "window_start", *[value(i, q).alias(names.get(q, f"q{i}")) for i, q in enumerate(quantiles)])


def latency_heatmap(samples: DataFrame, window: str = "1 minute") -> DataFrame:
    """Requests per window and bucket: cumulative and per bucket (less the next lower)."""
    b = bucket_increases(samples, [], window)
    w = Window.partitionBy("window_start").orderBy("le_num")
    return b.select(
        "window_start",
        "le",
        F.col("count").alias("cumulative"),
        (F.col("count") - F.coalesce(F.lag("count").over(w), F.lit(0.0))).alias("per_bucket"),
    )


def cpu_utilisation(samples: DataFrame, window: str = "5 minutes") -> DataFrame:
    """Host busy percent (100 - 100 * mean idle rate over cores) and process CPU percent."""
    secs = _seconds(window)
    idle = counter_deltas(
        samples_of(samples, ["node_cpu_seconds_total"]).filter(label("mode") == "idle"), window
    )
    per_cpu = idle.groupBy(label("instance").alias("instance"), "labels", "window_start").agg(
        (F.sum("delta") / secs).alias("r")
    )
    host = per_cpu.groupBy("instance", "window_start").agg((F.lit(100.0) - F.lit(100.0) * F.avg("r")).alias("percent"))
    proc = counter_deltas(samples_of(samples, ["process_cpu_seconds_total"]), window)
    process = proc.groupBy(label("instance").alias("instance"), "window_start").agg(
        (F.lit(100.0) * F.sum("delta") / secs).alias("percent")
    )
    return host.select(F.lit("host").alias("kind"), "instance", "window_start", "percent").unionByName(
        process.select(F.lit("process").alias("kind"), "instance", "window_start", "percent")
    )


def gauge_snapshots(
    samples: DataFrame,
    at: str | None = None,
    metrics: Sequence[str] = ("http_server_active_requests", "node_load1", "node_memory_MemAvailable_bytes"),
    lookback: str = "5 minutes",
    scale: dict | None = None,
) -> DataFrame:
    """Latest sample per series in (at - lookback, at], summed per metric and rescaled.

    Without ``at`` it is the time of the latest sample of all, found first so that the scan
    can skip older ones.
    """
    scale = scale or {"node_memory_MemAvailable_bytes": 1048576.0}
    latest_at = samples.agg(F.unix_micros(F.max("ts"))).first()[0] if at is None else None
    t = F.lit(at).cast("timestamp") if at is not None else F.timestamp_micros(F.lit(latest_at).cast("long"))
    recent = samples.filter(
        F.col("metric").isin(*metrics) & (F.col("ts") > t - F.expr(f"INTERVAL {lookback}")) & (F.col("ts") <= t)
    )
    latest = recent.groupBy("metric", "labels").agg(F.max_by("value", "ts").alias("v"))
    per_metric = latest.groupBy("metric").agg(F.count(F.lit(1)).alias("series"), F.sum("v").alias("value"))
    divisor = F.lit(1.0)
    for m, d in scale.items():
        divisor = F.when(F.col("metric") == m, F.lit(d)).otherwise(divisor)
    return per_metric.select("metric", "series", (F.col("value") / divisor).alias("value"))


def paired(samples: DataFrame, numerator: str, denominator: str) -> DataFrame:
    """Samples of two metrics with equal labels and time, side by side."""
    s = samples.filter(F.col("metric").isin(numerator, denominator))
    return (
        s.groupBy("labels", "ts")
        .agg(
            F.max(F.when(F.col("metric") == numerator, F.col("value"))).alias("a"),
            F.max(F.when(F.col("metric") == denominator, F.col("value"))).alias("b"),
        )
        .filter(F.col("a").isNotNull() & F.col("b").isNotNull())
    )


def resource_usage(samples: DataFrame) -> DataFrame:
    """Memory use %, disk use % without tmpfs, and uptime seconds."""
    mem = paired(samples, "node_memory_MemAvailable_bytes", "node_memory_MemTotal_bytes").select(
        F.lit("memory").alias("kind"), "labels", "ts", (F.lit(100.0) * (F.lit(1.0) - F.col("a") / F.col("b"))).alias("value")
    )
    disk = (
        paired(samples, "node_filesystem_avail_bytes", "node_filesystem_size_bytes")
        .filter(~F.coalesce(label_map(F.col("labels")).getItem("fstype") == "tmpfs", F.lit(False)))
        .select(
            F.lit("disk").alias("kind"), "labels", "ts", (F.lit(100.0) * (F.lit(1.0) - F.col("a") / F.col("b"))).alias("value")
        )
    )
    up = samples.filter(F.col("metric") == "node_boot_time_seconds").select(
        F.lit("uptime").alias("kind"), "labels", "ts", (F.unix_micros("ts") / 1e6 - F.col("value")).alias("value")
    )
    return mem.unionByName(disk).unionByName(up).dropDuplicates(["kind", "labels", "ts"])


# Dashboard thresholds per panel: value at which yellow starts, value at which red starts.
THRESHOLDS = {
    "errors": (1.0, 5.0),
    "connections": (50.0, 100.0),
    "process_cpu": (50.0, 80.0),
    "host_cpu": (70.0, 90.0),
    "memory": (80.0, 95.0),
    "load": (2.0, 4.0),
    "disk": (80.0, 90.0),
}


def band(panel: Column, value: Column) -> Column:
    """green below yellow, yellow from the yellow step, red from the red step."""
    out = F.lit(None).cast("string")
    for name, (yellow, red) in THRESHOLDS.items():
        out = F.when(
            panel == name,
            F.when(value >= red, "red").when(value >= yellow, "yellow").when(value.isNotNull(), "green"),
        ).otherwise(out)
    return F.when(value.isNotNull(), out)


# Counter deltas of the request counter (copies dropped, resets handled, first sample of
# a series without one), restated in SQL to cross-check the rate jobs on a second engine.
def _request_deltas_sql(window: str) -> str:
    return f"""
WITH s AS (SELECT DISTINCT metric, labels, ts, value FROM metric_samples WHERE metric = 'http_server_requests_total'),
l AS (SELECT *, lag(value) OVER (PARTITION BY metric, labels ORDER BY ts) AS prev,
             CASE WHEN regexp_matches(labels, '[{{,]service="')
                  THEN regexp_extract(labels, '[{{,]service="([^"]*)"', 1) END AS service,
             CASE WHEN regexp_matches(labels, '[{{,]status_code="')
                  THEN regexp_extract(labels, '[{{,]status_code="([^"]*)"', 1) END AS status_code
      FROM s),
d AS (SELECT metric, labels, service, status_code, time_bucket(INTERVAL {window}, ts) AS window_start,
             CASE WHEN value >= prev THEN value - prev ELSE value END AS delta
      FROM l WHERE prev IS NOT NULL)
"""


COUNTER_RATES_SQL = _request_deltas_sql("5 MINUTE") + """
SELECT metric, labels, window_start, sum(delta) AS increase, sum(delta) / 300 AS rate
FROM d WHERE status_code <> '404' AND regexp_full_match(service, 'orders.*')
GROUP BY metric, labels, window_start
"""

REQUEST_TOTALS_SQL = _request_deltas_sql("5 MINUTE") + """
SELECT window_start, sum(delta) AS increase FROM d GROUP BY window_start
"""

RATES_BY_LABEL_SQL = _request_deltas_sql("1 MINUTE") + """
SELECT window_start, service, status_code, sum(delta) / 60 AS rate FROM d GROUP BY window_start, service, status_code
"""

ERROR_RATE_SQL = _request_deltas_sql("5 MINUTE") + """
SELECT window_start,
       CASE WHEN sum(delta) <> 0
            THEN 100.0 * sum(CASE WHEN regexp_full_match(status_code, '5..') THEN delta ELSE 0 END) / sum(delta) END
         AS error_percent
FROM d GROUP BY window_start
"""

LATENCY_HEATMAP_SQL = """
WITH s AS (SELECT DISTINCT metric, labels, ts, value FROM metric_samples
           WHERE metric = 'http_server_request_duration_seconds_bucket'),
l AS (SELECT *, lag(value) OVER (PARTITION BY metric, labels ORDER BY ts) AS prev,
             regexp_extract(labels, '[{,]le="([^"]*)"', 1) AS le
      FROM s),
d AS (SELECT le, time_bucket(INTERVAL 1 MINUTE, ts) AS window_start,
             CASE WHEN value >= prev THEN value - prev ELSE value END AS delta
      FROM l WHERE prev IS NOT NULL),
b AS (SELECT window_start, le, sum(delta) AS cumulative,
             CASE WHEN le = '+Inf' THEN CAST('Infinity' AS DOUBLE) ELSE CAST(le AS DOUBLE) END AS le_num
      FROM d GROUP BY window_start, le)
SELECT window_start, le, cumulative,
       cumulative - coalesce(lag(cumulative) OVER (PARTITION BY window_start ORDER BY le_num), 0) AS per_bucket
FROM b
"""

GAUGE_SNAPSHOTS_SQL = """
WITH r AS (SELECT metric, labels, arg_max(value, ts) AS v FROM metric_samples
           WHERE metric IN ('http_server_active_requests', 'node_load1', 'node_memory_MemAvailable_bytes')
             AND ts > (SELECT max(ts) FROM metric_samples) - INTERVAL 5 MINUTES
           GROUP BY metric, labels)
SELECT metric, count(*) AS series,
       sum(v) / CASE WHEN metric = 'node_memory_MemAvailable_bytes' THEN 1048576.0 ELSE 1.0 END AS value
FROM r GROUP BY metric
"""

RESOURCE_USAGE_SQL = """
WITH p AS (SELECT labels, ts,
                  max(CASE WHEN metric = 'node_memory_MemAvailable_bytes' THEN value END) AS mem_avail,
                  max(CASE WHEN metric = 'node_memory_MemTotal_bytes' THEN value END) AS mem_total,
                  max(CASE WHEN metric = 'node_filesystem_avail_bytes' THEN value END) AS fs_avail,
                  max(CASE WHEN metric = 'node_filesystem_size_bytes' THEN value END) AS fs_size
           FROM metric_samples
           WHERE metric IN ('node_memory_MemAvailable_bytes', 'node_memory_MemTotal_bytes',
                            'node_filesystem_avail_bytes', 'node_filesystem_size_bytes')
           GROUP BY labels, ts)
SELECT 'memory' AS kind, labels, ts, 100.0 * (1 - mem_avail / mem_total) AS value
FROM p WHERE mem_avail IS NOT NULL AND mem_total IS NOT NULL
UNION ALL
SELECT 'disk', labels, ts, 100.0 * (1 - fs_avail / fs_size)
FROM p WHERE fs_avail IS NOT NULL AND fs_size IS NOT NULL
  AND regexp_extract(labels, '[{,]fstype="([^"]*)"', 1) <> 'tmpfs'
UNION ALL
SELECT DISTINCT 'uptime', labels, ts, epoch_us(ts) / 1e6 - value FROM metric_samples WHERE metric = 'node_boot_time_seconds'
"""

LATENCY_QUANTILES_SQL = """
WITH s AS (SELECT DISTINCT metric, labels, ts, value FROM metric_samples
           WHERE metric = 'http_server_request_duration_seconds_bucket'),
l AS (SELECT *, lag(value) OVER (PARTITION BY metric, labels ORDER BY ts) AS prev,
             CASE WHEN regexp_matches(labels, '[{,]service="')
                  THEN regexp_extract(labels, '[{,]service="([^"]*)"', 1) END AS service,
             regexp_extract(labels, '[{,]le="([^"]*)"', 1) AS le
      FROM s),
d AS (SELECT service, le, time_bucket(INTERVAL 5 MINUTE, ts) AS window_start,
             CASE WHEN value >= prev THEN value - prev ELSE value END AS delta
      FROM l WHERE prev IS NOT NULL),
b AS (SELECT service, window_start, le, sum(delta) AS cnt,
             CASE WHEN le = '+Inf' THEN CAST('Infinity' AS DOUBLE) ELSE CAST(le AS DOUBLE) END AS bound
      FROM d GROUP BY service, window_start, le),
c AS (SELECT *, coalesce(lag(bound) OVER w, 0) AS prev_bound, coalesce(lag(cnt) OVER w, 0) AS prev_cnt,
             max(CASE WHEN le = '+Inf' THEN cnt END) OVER (PARTITION BY service, window_start) AS total,
             max(CASE WHEN bound < CAST('Infinity' AS DOUBLE) THEN bound END)
               OVER (PARTITION BY service, window_start) AS finite_max
      FROM b WINDOW w AS (PARTITION BY service, window_start ORDER BY bound)),
q(qv, name) AS (VALUES (CAST(0.5 AS DOUBLE), 'p50'), (CAST(0.9 AS DOUBLE), 'p90'), (CAST(0.99 AS DOUBLE), 'p99')),
pick AS (SELECT c.*, q.qv, q.name,
                row_number() OVER (PARTITION BY service, window_start, q.name ORDER BY bound) AS k
         FROM c, q WHERE cnt >= qv * total),
v AS (SELECT service, window_start, name,
             CASE WHEN total > 0 THEN
               CASE WHEN bound = CAST('Infinity' AS DOUBLE) THEN finite_max
                    WHEN cnt = prev_cnt THEN bound
                    ELSE prev_bound + (bound - prev_bound) * ((qv * total - prev_cnt) / (cnt - prev_cnt)) END
             END AS value
      FROM pick WHERE k = 1),
g AS (SELECT DISTINCT service, window_start FROM b)
SELECT g.service, g.window_start,
       max(CASE WHEN v.name = 'p50' THEN v.value END) AS p50,
       max(CASE WHEN v.name = 'p90' THEN v.value END) AS p90,
       max(CASE WHEN v.name = 'p99' THEN v.value END) AS p99
FROM g LEFT JOIN v ON v.service IS NOT DISTINCT FROM g.service AND v.window_start = g.window_start
GROUP BY g.service, g.window_start
"""

CPU_UTILISATION_SQL = """
WITH s AS (SELECT DISTINCT metric, labels, ts, value FROM metric_samples
           WHERE metric IN ('node_cpu_seconds_total', 'process_cpu_seconds_total')),
l AS (SELECT *, lag(value) OVER (PARTITION BY metric, labels ORDER BY ts) AS prev,
             CASE WHEN regexp_matches(labels, '[{,]instance="')
                  THEN regexp_extract(labels, '[{,]instance="([^"]*)"', 1) END AS instance,
             CASE WHEN regexp_matches(labels, '[{,]mode="')
                  THEN regexp_extract(labels, '[{,]mode="([^"]*)"', 1) END AS mode
      FROM s),
d AS (SELECT metric, labels, instance, mode, time_bucket(INTERVAL 5 MINUTE, ts) AS window_start,
             CASE WHEN value >= prev THEN value - prev ELSE value END AS delta
      FROM l WHERE prev IS NOT NULL),
c AS (SELECT instance, labels, window_start, sum(delta) / 300 AS r FROM d
      WHERE metric = 'node_cpu_seconds_total' AND mode = 'idle' GROUP BY instance, labels, window_start)
SELECT 'host' AS kind, instance, window_start, 100.0 - 100.0 * avg(r) AS percent FROM c GROUP BY instance, window_start
UNION ALL
SELECT 'process', instance, window_start, 100.0 * sum(delta) / 300 FROM d
WHERE metric = 'process_cpu_seconds_total' GROUP BY instance, window_start
"""

_INSTANCE_SQL = """CASE WHEN regexp_matches(labels, '[{,]instance="')
                  THEN regexp_extract(labels, '[{,]instance="([^"]*)"', 1) END"""

THRESHOLD_BANDS_SQL = f"""
WITH e AS ({ERROR_RATE_SQL}),
c AS ({CPU_UTILISATION_SQL}),
r AS ({RESOURCE_USAGE_SQL}),
v AS (SELECT 'errors' AS panel, 'all' AS key, window_start, error_percent AS value FROM e
      UNION ALL SELECT 'host_cpu', instance, window_start, percent FROM c WHERE kind = 'host'
      UNION ALL SELECT 'memory', {_INSTANCE_SQL}, time_bucket(INTERVAL 5 MINUTE, ts), avg(value)
                FROM r WHERE kind = 'memory' GROUP BY 2, 3
      UNION ALL SELECT 'load', {_INSTANCE_SQL}, time_bucket(INTERVAL 5 MINUTE, ts), avg(value)
                FROM (SELECT DISTINCT metric, labels, ts, value FROM metric_samples WHERE metric = 'node_load1')
                GROUP BY 2, 3),
t(panel, yellow, red) AS (VALUES ('errors', 1.0, 5.0), ('host_cpu', 70.0, 90.0), ('memory', 80.0, 95.0),
                                 ('load', 2.0, 4.0))
SELECT v.panel, v.key, v.window_start, v.value,
       CASE WHEN v.value IS NULL THEN NULL WHEN v.value >= t.red THEN 'red' WHEN v.value >= t.yellow THEN 'yellow'
            ELSE 'green' END AS band
FROM v JOIN t ON t.panel = v.panel
"""
