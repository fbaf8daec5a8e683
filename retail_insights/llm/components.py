"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retail_insights.llm.tables import ensure_checkpoint_dir


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node reachable, for every node of ``a, b`` edges.

    Alternates two steps until nothing changes: link each node's larger neighbours to its smallest
    one, then link each node and its smaller neighbours to the smallest. The number of rounds grows
    with the logarithm of the longest chain. A node with very many edges is only ever grouped by a
    minimum and joined back, never gathered. Edges with a null end are ignored.
    """
    ensure_checkpoint_dir(edges.sparkSession)

    def linked(pairs: DataFrame, smaller: bool) -> DataFrame:
        lowest = pairs.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("low"))
        joined = pairs.join(lowest, "a")
        if smaller:
            own = lowest.select("a", "low")
            return joined.select(F.col("b").alias("a"), "low").union(own).where("a <> low").distinct()
        return joined.where("b > a").select(F.col("b").alias("a"), "low").where("a <> low").distinct()

    def state(pairs: DataFrame) -> tuple:
        return tuple(pairs.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    now = edges.select("a", "b").dropna().where("a <> b").distinct().checkpoint()
    before, after = None, state(now)
    while before != after:
        both = now.union(now.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = linked(both, smaller=False).toDF("a", "b")
        down = large.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        now = linked(down, smaller=True).toDF("a", "b").checkpoint()
        before, after = after, state(now)
    members = now.toDF("node", "component")
    return members.union(members.select("component", "component").distinct())
