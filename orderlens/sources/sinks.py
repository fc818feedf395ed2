"""Writing results: side outputs and materialised intermediate tables.

Every write goes to a fresh folder under the shared checkpoint root, so a rerun never
overwrites an earlier result and a lost executor only repeats its own tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderlens.session import new_output_dir


def write_aside(spark: SparkSession, df: DataFrame, name: str, partition_by: list[str] | None = None) -> str:
    """Write ``df`` as parquet to a new folder named for ``name``; return the path."""
    path = new_output_dir(spark, name)
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def materialize(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once and read it back, cutting its lineage.

    Used where one expensive result feeds several outputs: it is computed once, and a
    retry after a lost executor rereads the files instead of recomputing the plan.
    """
    return spark.read.parquet(write_aside(spark, df, name))
