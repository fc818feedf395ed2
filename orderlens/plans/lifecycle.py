"""Order lifecycle jobs over the order command log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.operators import lifecycle as lc
from orderlens.sources.sinks import materialize, write_aside
from orderlens.sources.tables import Tables


def _folded(spark: SparkSession, tables_dir: str, rules, name: str) -> DataFrame:
    return materialize(spark, lc.fold_commands(Tables(spark, tables_dir).order_commands, rules), name)


def commands_to_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Event-log rules: accepted commands become versioned events, the rest get a reason."""
    rows = lc.command_rows(_folded(spark, tables_dir, lc.EventSourcedRules, "eventlog_commands"))
    write_aside(spark, rows.filter("accepted").select("order_id", "version", "event_type", "seq"), "eventlog_events")
    write_aside(spark, rows.filter(~F.col("accepted")).select("order_id", "seq", "command", "reason"), "eventlog_rejected")
    return rows


def sales_order_lifecycle(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales rules: final orders; emitted events and violations are written aside."""
    folded = _folded(spark, tables_dir, lc.SalesRules, "sales_lifecycle")
    rows = lc.command_rows(folded)
    write_aside(spark, rows.filter("accepted").select("order_id", "seq", "event_type"), "sales_events")
    write_aside(spark, rows.filter(~F.col("accepted")).select("order_id", "seq", "reason"), "sales_violations")
    return lc.order_rows(folded, with_payment=False)


def retail_order_lifecycle(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Retail rules: final orders; violations are written aside."""
    folded = _folded(spark, tables_dir, lc.RetailRules, "retail_lifecycle")
    rows = lc.command_rows(folded)
    write_aside(spark, rows.filter(~F.col("accepted")).select("order_id", "seq", "reason"), "retail_violations")
    return lc.order_rows(folded, with_payment=True)
