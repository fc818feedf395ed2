"""Connected components of a large graph, by repeated contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.sources.sinks import materialize


def connected_components(spark: SparkSession, edges: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``edges`` (long columns ``a``, ``b``).

    ``component`` is the smallest node reachable.  Every round each node joins the first of
    its neighbours, if that comes before it, and edges inside a merged node go.  The first
    round orders nodes by id, which finishes stars around a smallest node at once; later
    ones use a new random order each, in which even long chains lose a constant share of
    their nodes.  Rounds are stored tables, so nothing is recomputed after a lost executor,
    and no part of the graph reaches the driver.
    """
    left = materialize(spark, edges.select("a", "b").where("a <> b").distinct(), "edges")
    labels = left.select(F.explode(F.array("a", "b")).alias("node")).distinct().withColumn("label", F.col("node"))
    rounds = 0
    while not left.isEmpty():
        order = (lambda c: F.col(c)) if rounds == 0 else (lambda c, seed=rounds: F.xxhash64(F.lit(seed), c))
        both = left.unionByName(left.select(F.col("b").alias("a"), F.col("a").alias("b")))
        joined = (
            both.groupBy("a")
            .agg(F.min(F.struct(order("b").alias("place"), F.col("b").alias("node"))).alias("first"))
            .select("a", F.when(F.col("first.place") < order("a"), F.col("first.node")).otherwise(F.col("a")).alias("to"))
        )
        joined = materialize(spark, joined, "merged_nodes")
        labels = materialize(
            spark,
            labels.join(joined.withColumnRenamed("a", "label"), "label", "left").select(
                "node", F.coalesce("to", "label").alias("label")
            ),
            "labels",
        )
        left = materialize(
            spark,
            left.join(joined.withColumnRenamed("to", "x"), "a")
            .join(joined.select(F.col("a").alias("b"), F.col("to").alias("y")), "b")
            .where("x <> y")
            .select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b"))
            .distinct(),
            "edges",
        )
        rounds += 1
    smallest = labels.groupBy("label").agg(F.min("node").alias("component"))
    return labels.join(smallest, "label").select("node", "component")
