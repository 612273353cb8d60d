"""Connected components of a graph that no single machine could hold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changeflow.llm.tables import saved


def components(edges: DataFrame) -> DataFrame:
    """Give every node of ``edges`` (``a``, ``b``: long) the least node it is
    connected with. Returns ``node`` and ``component``.

    In each round every node points to the neighbour that comes first in a
    random order, if that comes before itself, and is merged with it. A star
    takes two rounds; a path takes about the logarithm of its length. All steps
    are joins and aggregations that combine before the shuffle, so a node with
    very many neighbours doesn't meet them in one task; adaptive execution
    splits its join partition. Nulls and loops are no links; a node with only
    those isn't returned.
    """
    order = F.xxhash64
    rest = saved(edges.where("a != b").selectExpr("cast(a as long) a", "cast(b as long) b").distinct())
    roots = rest.select(F.explode(F.array("a", "b")).alias("node")).distinct().select("node", F.col("node").alias("root"))
    while not rest.isEmpty():
        ways = rest.union(rest.select("b", "a")).toDF("old", "other")
        to = ways.groupBy("old").agg(F.min_by("other", order("other")).alias("other"))
        before = order("other") < order("old")
        to = saved(to.select("old", F.when(before, F.col("other")).otherwise(F.col("old")).alias("new")))
        roots = saved(
            roots.join(to, roots.root == to.old, "left").select("node", F.coalesce("new", "root").alias("root"))
        )
        rest = saved(
            rest.join(to.toDF("a", "c"), "a").join(to.toDF("b", "d"), "b").where("c != d")
            .select(F.least("c", "d").alias("a"), F.greatest("c", "d").alias("b")).distinct()
        )
    least = roots.groupBy("root").agg(F.min("node").alias("component"))
    return roots.join(least, "root").select("node", "component")
