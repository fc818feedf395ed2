"""Row comparison helpers shared by the tests."""

from __future__ import annotations

import datetime as dt
import decimal
import os

import duckdb

from orderlens.sources.tables import SCHEMAS


def normalise(value):
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, float):
        return round(value, 9)
    if isinstance(value, decimal.Decimal):
        return decimal.Decimal(value).quantize(decimal.Decimal("0.000001"))
    if isinstance(value, dict):
        return tuple(normalise(v) for v in value.values())
    if isinstance(value, (list, tuple)):
        return tuple(normalise(v) for v in value)
    return value


def spark_rows(df) -> list[tuple]:
    return sorted((tuple(normalise(v) for v in r) for r in df.collect()), key=repr)


def duckdb_rows(tables_dir: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in SCHEMAS:
        path = os.path.join(tables_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rows = con.execute(sql).fetchall()
    return sorted((tuple(normalise(v) for v in r) for r in rows), key=repr)


def make(spark, table: str, rows: list[dict]):
    """A DataFrame of ``table``'s declared schema; unspecified columns are null."""
    from pyspark.sql.types import _parse_datatype_string

    schema = _parse_datatype_string(SCHEMAS[table])
    names = [f.name for f in schema.fields]
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], schema)


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def D(text: str) -> decimal.Decimal:
    return decimal.Decimal(text)
