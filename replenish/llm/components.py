"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from replenish.llm.frames import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """node and component (one of its nodes) for every node of `edges` (a, b).

    Each round, every node joins whichever of itself and its neighbours has the
    least hash, and the edges are contracted. A star vanishes in two rounds; of a
    long chain, whose hashes are in no order, more than half goes each round.
    """
    edges = stored(edges.select("a", "b").where("a != b").distinct(), "components")
    members = edges.select(F.col("a").alias("node")).union(edges.select("b")).distinct().withColumn("component", F.col("node"))
    while not edges.isEmpty():
        both = edges.union(edges.select("b", "a"))
        order = lambda c: F.struct(F.xxhash64(c).alias("h"), F.col(c).alias("node"))
        joined = both.groupBy("a").agg(F.least(F.min(order("b")), F.first(order("a")))["node"].alias("to"))
        joined = stored(joined.select(F.col("a").alias("old"), "to"), "components")
        moved = members.join(joined, members.component == joined.old, "left")
        members = stored(moved.select("node", F.coalesce("to", "component").alias("component")), "components")
        ends = edges.join(joined, edges.a == joined.old).select(F.col("to").alias("a"), "b")
        ends = ends.join(joined, ends.b == joined.old).select("a", F.col("to").alias("b"))
        edges = stored(ends.where("a != b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "components")
    return members
