"""Connected components of a distributed graph, by large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.llm.common import stage


def _neighbours(edges: DataFrame) -> DataFrame:
    """Per node, the least node around it, itself included, and how many smaller and larger ones it has.

    The rows are staged, so that a join with the edges can split a node with
    very many neighbours over several tasks.
    """
    both = edges.union(edges.select("b", "a"))
    return stage(both.groupBy("a").agg(
        F.least("a", F.min("b")).alias("least"),
        F.count_if(F.col("b") < F.col("a")).alias("smaller"),
        F.count_if(F.col("b") > F.col("a")).alias("larger")).withColumnRenamed("a", "node"), "neighbours")


def components(edges: DataFrame) -> DataFrame:
    """``node`` and the smallest node of its component, for all nodes but that one.

    ``edges`` has two id columns, ``a`` and ``b``; edges of a node with itself
    do not count.  Two steps take turns, and one with nothing to do is left out:
    nodes with several smaller neighbours link those to the least one, and nodes
    between smaller and larger neighbours link the larger ones to the least node
    around them.  When no such node is left, every component is a star around
    its smallest node.
    """
    edges = stage(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                  .filter("a > b").distinct(), "component-links")
    small_step = False
    while True:
        around = _neighbours(edges)
        deep, wide = around.agg(F.max(F.expr("smaller > 0 and larger > 0")), F.max(F.expr("smaller > 1"))).first()
        if not deep and not wide:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
        small_step = wide and not (small_step and deep)
        if small_step:
            edges = edges.join(around, F.col("a") == F.col("node")).select(
                F.explode(F.array("a", "b")).alias("a"), F.col("least").alias("b"))
        else:
            edges = edges.join(around, F.col("b") == F.col("node")).select("a", F.col("least").alias("b"))
        edges = stage(edges.filter("a > b").distinct(), "component-links")
