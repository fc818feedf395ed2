"""Traffic reports over the HTTP request log: quota windows, concurrency and latency.

These report the load offered against the service's rate limits; they do not replay
the limiters themselves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.columns import utrim
from orderlens.functions.frames import last_known, previous_in_order


def _report(counts: DataFrame, limit) -> DataFrame:
    return counts.withColumn("excess", F.greatest(F.col("requests") - limit, F.lit(0)).cast("bigint"))


def tumbling_quota_report(requests: DataFrame, service_limit: int = 100, ip_limit: int = 200) -> DataFrame:
    """Requests per one-minute window per service and per client address, with excess.

    Every row counts, repeated ones included.  A missing address is 'unknown'.  Both
    scopes are computed in one aggregation over an expanded (scope, key) pair, so the
    log is read and shuffled once.
    """
    ip = F.coalesce(utrim(F.col("client_ip")), F.lit("unknown"))
    pairs = requests.select(
        F.window("ts", "1 minute").start.alias("window_start"),
        F.explode(
            F.array(
                F.struct(F.lit("service").alias("scope"), F.col("service").alias("key")),
                F.struct(F.lit("client_ip").alias("scope"), ip.alias("key")),
            )
        ).alias("p"),
    )
    counts = pairs.groupBy("p.scope", "p.key", "window_start").agg(F.count(F.lit(1)).alias("requests"))
    limit = F.when(F.col("scope") == "service", F.lit(service_limit)).otherwise(F.lit(ip_limit))
    return _report(counts, limit).select("scope", "key", "window_start", "requests", "excess")


def sliding_quota_report(requests: DataFrame, limit: int = 100) -> DataFrame:
    """Requests per 60-second window sliding by 15 seconds, per service and overall.

    Requests are counted once per service and 15-second slot; a window is the sum of four slots.
    """
    slots = requests.groupBy("service", F.window("ts", "15 seconds").start.alias("slot")).agg(F.count(F.lit(1)).alias("slot_requests"))
    back = F.array(*[F.expr(f"INTERVAL {15 * k} SECONDS") for k in range(4)])
    counts = (
        slots.select("service", "slot", "slot_requests", F.explode(back).alias("back"))
        .select(
            F.explode(F.array(F.col("service"), F.lit("all"))).alias("key"),
            (F.col("slot") - F.col("back")).alias("window_start"),
            "slot_requests",
        )
        .groupBy("key", "window_start")
        .agg(F.sum("slot_requests").alias("requests"))
    )
    return _report(counts, F.lit(limit)).select("key", "window_start", "requests", "excess")


def service_incidents(requests: DataFrame, red_percent: int = 5, minutes: int = 5) -> DataFrame:
    """Unbroken stretches in which a service's error percentage stayed at ``red_percent`` or more.

    Requests are counted per service and window first.  Red windows that follow one another
    have the same distance to their place among the service's red windows, which tells
    incidents apart; they run on across midnight.
    """
    once = requests.select("request_id", "service", "ts", "status_code").dropDuplicates(["request_id"])
    windows = once.groupBy("service", F.window("ts", f"{minutes} minutes").start.alias("start")).agg(
        F.count(F.lit(1)).alias("requests"), F.count_if(F.col("status_code").between(500, 599)).alias("errors")
    )
    red = windows.where(F.col("errors") * 100 >= F.col("requests") * red_percent)
    place = F.row_number().over(Window.partitionBy("service").orderBy("start"))
    return (
        red.withColumn("_run", F.unix_seconds("start") - place * 60 * minutes)
        .groupBy("service", "_run")
        .agg(
            F.min("start").alias("started_at"),
            (F.max("start") + F.expr(f"INTERVAL {minutes} MINUTES")).alias("ended_at"),
            F.sum("requests").alias("requests"),
            F.sum("errors").alias("errors"),
            F.max(F.lit(100.0) * F.col("errors") / F.col("requests")).alias("peak_percent"),
        )
        .drop("_run")
    )


def visitor_sessions(requests: DataFrame, pause: str = "30 minutes") -> DataFrame:
    """Visits: runs of one visitor's requests without a longer pause than ``pause``.

    A visitor is an address with a user agent.  Time is cut into slices as long as ``pause``, a
    fixed length of time.  Requests of one visitor and slice belong to one visit, so they are
    added up first, and only the sums are put in order.  An address with a large share of all
    requests, such as a gateway, has as few sums a day there as any other.
    """
    address = utrim(F.col("client_ip"))
    once = (
        requests.select("request_id", address.alias("client_ip"), F.coalesce("user_agent", F.lit("")).alias("user_agent"), "ts", "status_code", "route")
        .where(F.length("client_ip") > 0)
        .dropDuplicates(["request_id"])
    )
    length = F.expr(f"CAST(INTERVAL {pause} AS INTERVAL DAY TO SECOND)")
    width = F.greatest(F.unix_micros(F.timestamp_micros(F.lit(0)) + length), F.lit(1))
    at, place = F.unix_micros("ts"), F.struct("ts", "request_id", "route")
    visitor = ["client_ip", "user_agent"]
    slices = (
        once.groupBy(*visitor, (at - F.pmod(at, width)).alias("slice"))
        .agg(
            F.min(place).alias("first"),
            F.max(place).alias("last"),
            F.count(F.lit(1)).alias("requests"),
            F.count_if(F.col("status_code").between(500, 599)).alias("errors"),
        )
        .select(
            *visitor, "slice", "requests", "errors",
            F.col("first.ts").alias("from"), F.col("last.ts").alias("to"),
            F.col("first.route").alias("first_route"), F.col("last.route").alias("last_route"),
        )
    )
    marked = previous_in_order(slices, visitor, ["slice"], "to", alias="before")
    starts = F.col("before").isNull() | (F.col("from") > F.col("before") + length)
    opened = last_known(marked.withColumn("start", F.when(starts, F.col("from"))), visitor, ["slice"], "start", alias="started_at")
    order = F.struct("slice")  # not null, unlike the slice of requests without a time
    return opened.groupBy(*visitor, "started_at").agg(
        F.max("to").alias("ended_at"),
        F.sum("requests").alias("requests"),
        F.sum("errors").alias("errors"),
        F.min_by("first_route", order).alias("first_route"),
        F.max_by("last_route", order).alias("last_route"),
    )


def concurrency_report(requests: DataFrame, limit: int = 50) -> DataFrame:
    """Peak overlapping requests per service and UTC day.

    Each distinct request is the half-open interval [ts, ts + duration), clipped to
    days.  Starts count +1 and ends -1; at equal instants ends come first, so touching
    intervals do not overlap.  The running sum is taken in two levels to bound the
    work of any one task: per (service, day, minute) the net change and the peak of the
    running sum inside the minute; then across the minutes of a day.
    """
    once = requests.dropDuplicates(["request_id"]).filter(
        F.col("duration_s").isNotNull() & (F.col("duration_s") >= 0)
    )
    end = F.timestamp_micros(
        (F.unix_micros(F.col("ts")) + F.round(F.col("duration_s") * 1_000_000).cast("bigint"))
    )
    spans = once.select("service", F.col("ts").alias("s"), end.alias("e")).filter(F.col("e") > F.col("s"))
    days = spans.select(
        "service", "s", "e",
        F.explode(F.sequence(F.to_date("s"), F.to_date(F.col("e") - F.expr("INTERVAL 1 MICROSECOND")))).alias("day"),
    )
    day_start = F.to_timestamp(F.col("day"))
    clipped = days.select(
        "service", "day",
        F.greatest(F.col("s"), day_start).alias("s"),
        F.least(F.col("e"), day_start + F.expr("INTERVAL 1 DAY")).alias("e"),
    )
    edges = clipped.select(
        "service", "day",
        F.explode(
            F.array(
                F.struct(F.col("s").alias("at"), F.lit(1).alias("d")),
                F.struct(F.col("e").alias("at"), F.lit(-1).alias("d")),
            )
        ).alias("x"),
    ).select("service", "day", "x.at", "x.d")
    # Net change per instant; ends and starts at the same instant cancel first.
    instants = edges.groupBy("service", "day", "at").agg(
        F.sum(F.when(F.col("d") < 0, F.col("d"))).alias("ends"),
        F.sum(F.when(F.col("d") > 0, F.col("d"))).alias("starts"),
    ).withColumn("minute", F.date_trunc("minute", "at"))
    w_in = Window.partitionBy("service", "day", "minute").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    inner = instants.withColumn(
        "run", F.sum(F.coalesce(F.col("ends"), F.lit(0)) + F.coalesce(F.col("starts"), F.lit(0))).over(w_in)
    )
    per_minute = inner.groupBy("service", "day", "minute").agg(
        F.max("run").alias("local_peak"),
        F.max_by("run", "at").alias("net"),
    )
    w_day = Window.partitionBy("service", "day").orderBy("minute").rowsBetween(Window.unboundedPreceding, -1)
    per_day = per_minute.withColumn("before", F.coalesce(F.sum("net").over(w_day), F.lit(0)))
    peaks = per_day.groupBy("service", "day").agg(F.max(F.col("before") + F.col("local_peak")).alias("peak"))
    return peaks.select("service", "day", F.col("peak").cast("bigint").alias("peak"), (F.col("peak") > limit).alias("over_limit"))


def request_latency_percentiles(requests: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate p50, p90 and p99 duration per service and UTC hour.

    ``percentile_approx`` keeps a bounded sketch per group and merges partial sketches,
    so no group is ever gathered in one place; the default accuracy bounds the rank
    error to 1/accuracy of the group size.
    """
    once = requests.dropDuplicates(["request_id"]).filter(F.col("duration_s") >= 0)
    q = F.percentile_approx("duration_s", [0.5, 0.9, 0.99], accuracy)
    out = once.groupBy("service", F.date_trunc("hour", "ts").alias("hour")).agg(
        F.count(F.lit(1)).alias("requests"), q.alias("q")
    )
    return out.select(
        "service", "hour", "requests",
        F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"),
    )


# SQL restatement of the tumbling report, used to cross-check it on a second engine.
TUMBLING_QUOTA_REPORT_SQL = """
WITH k AS (
  SELECT 'service' AS scope, service AS key, time_bucket(INTERVAL 1 MINUTE, ts) AS window_start FROM request_log
  UNION ALL
  SELECT 'client_ip', coalesce(trim(client_ip), 'unknown'), time_bucket(INTERVAL 1 MINUTE, ts) FROM request_log)
SELECT scope, key, window_start, count(*) AS requests,
       greatest(count(*) - CASE WHEN scope = 'service' THEN 100 ELSE 200 END, 0) AS excess
FROM k GROUP BY scope, key, window_start
"""

SLIDING_QUOTA_REPORT_SQL = """
WITH b AS (SELECT service, time_bucket(INTERVAL 15 SECOND, ts) AS b0 FROM request_log),
w AS (SELECT service, b0 - to_seconds(15 * i) AS window_start FROM b, range(4) t(i)),
k AS (SELECT service AS key, window_start FROM w UNION ALL SELECT 'all', window_start FROM w)
SELECT key, window_start, count(*) AS requests, greatest(count(*) - 100, 0) AS excess
FROM k GROUP BY key, window_start
"""

CONCURRENCY_REPORT_SQL = """
WITH r AS (SELECT DISTINCT ON (request_id) service, ts AS s,
                  ts + to_microseconds(CAST(round(duration_s * 1000000) AS BIGINT)) AS e
           FROM request_log WHERE duration_s IS NOT NULL AND duration_s >= 0),
d AS (SELECT service, s, e, unnest(generate_series(CAST(s AS DATE), CAST(e - INTERVAL 1 MICROSECOND AS DATE),
                                                   INTERVAL 1 DAY)) AS day
      FROM r WHERE e > s),
c AS (SELECT service, CAST(day AS DATE) AS day, greatest(s, CAST(day AS TIMESTAMPTZ)) AS s,
             least(e, CAST(day AS TIMESTAMPTZ) + INTERVAL 1 DAY) AS e FROM d),
x AS (SELECT service, day, s AS instant, 1 AS delta FROM c UNION ALL SELECT service, day, e, -1 FROM c),
w AS (SELECT service, day,
             sum(delta) OVER (PARTITION BY service, day ORDER BY instant, delta ROWS UNBOUNDED PRECEDING) AS run
      FROM x)
SELECT service, day, CAST(max(run) AS BIGINT) AS peak, max(run) > 50 AS over_limit FROM w GROUP BY service, day
"""

# Incidents as islands of red windows: each one starts where the window before it is not red.
SERVICE_INCIDENTS_SQL = """
WITH w AS (SELECT service, time_bucket(INTERVAL 5 MINUTES, ts) AS start, count(*) AS requests,
                  count(*) FILTER (WHERE status_code BETWEEN 500 AND 599) AS errors
           FROM (SELECT DISTINCT ON (request_id) * FROM request_log) GROUP BY ALL),
r AS (SELECT *, CASE WHEN start - lag(start) OVER (PARTITION BY service ORDER BY start) = INTERVAL 5 MINUTES THEN 0 ELSE 1 END AS opens
      FROM w WHERE 100.0 * errors / requests >= 5),
i AS (SELECT *, sum(opens) OVER (PARTITION BY service ORDER BY start) AS number FROM r)
SELECT service, min(start) AS started_at, max(start) + INTERVAL 5 MINUTES AS ended_at, CAST(sum(requests) AS BIGINT) AS requests,
       CAST(sum(errors) AS BIGINT) AS errors, max(100.0 * errors / requests) AS peak_percent
FROM i GROUP BY service, number
"""

VISITOR_SESSIONS_SQL = """
WITH r AS (SELECT DISTINCT request_id, regexp_replace(client_ip, '^[\\s\\x{0B}]+|[\\s\\x{0B}]+$', '', 'g') AS client_ip,
                  coalesce(user_agent, '') AS user_agent, ts, status_code, route FROM request_log),
o AS (SELECT *, CASE WHEN ts - lag(ts) OVER (PARTITION BY client_ip, user_agent ORDER BY ts, request_id) <= INTERVAL 30 MINUTES
                     THEN 0 ELSE 1 END AS opens FROM r WHERE client_ip <> ''),
v AS (SELECT *, sum(opens) OVER (PARTITION BY client_ip, user_agent ORDER BY ts, request_id ROWS UNBOUNDED PRECEDING) AS number FROM o)
SELECT client_ip, user_agent, min(ts) AS started_at, max(ts) AS ended_at, count(*) AS requests,
       count(*) FILTER (WHERE status_code BETWEEN 500 AND 599) AS errors,
       arg_min(route, (ts, request_id)) AS first_route, arg_max(route, (ts, request_id)) AS last_route
FROM v GROUP BY client_ip, user_agent, number
"""
