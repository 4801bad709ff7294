"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textlab.llm.common import stored


def connected_components(spark: SparkSession, edges: DataFrame) -> DataFrame:
    """The smallest node reachable from each node: ``node, component``, for nodes of an edge ``a, b``.

    Every node is tied to the smallest of its neighbours, first those above it and then those below,
    until all of a component are tied to its smallest node. The rounds needed grow with the
    logarithm of the longest path. Nodes alone in their component may be missing.
    """

    def lowest(ties: DataFrame) -> DataFrame:
        # Stored, so that joins can split the neighbours of a node that has very many.
        return stored(spark, ties.groupBy("high").agg(F.min("low").alias("least")), "least_neighbours")

    ties = edges.select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).where("high > low").distinct()
    ties, before = stored(spark, ties, "components"), None
    while True:
        both = ties.unionByName(ties.select(F.col("low").alias("high"), F.col("high").alias("low")))
        above = both.join(lowest(both), "high").where("low > high")
        up = above.select(F.col("low").alias("high"), F.least("least", "high").alias("low"))
        ties = stored(spark, up.distinct(), "components")
        least = lowest(ties)
        down = ties.join(least, "high")
        down = down.select("high", F.col("least").alias("low")).unionByName(down.where("low > least").select(F.col("low").alias("high"), F.col("least").alias("low")))
        ties = stored(spark, down.distinct(), "components")
        now = ties.agg(F.count(F.lit(1)), F.sum(F.xxhash64("high", "low").cast("decimal(20,0)"))).first()
        if now == before:
            return ties.select(F.col("high").alias("node"), F.col("low").alias("component"))
        before = now
