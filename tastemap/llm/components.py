"""Connected components of a graph whose edges are rows of a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tastemap.llm.spread import part_of
from tastemap.session import cut_lineage


def _with_least(pairs: DataFrame) -> DataFrame:
    """Pairs (a, b) with the least b that `a` has. The pairs of one `a` are dealt to parts, each with a least b of its own."""
    dealt = pairs.select("a", "b", part_of("b").alias("part"))
    parts = dealt.groupBy("a", "part").agg(F.min("b").alias("least"))
    least = parts.select(F.col("a").alias("node"), F.col("part").alias("there"), F.min("least").over(Window.partitionBy("a")).alias("least"))
    return dealt.join(least, (F.col("a") == F.col("node")) & (F.col("part") == F.col("there"))).select("a", "b", "least")


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for each node of `edges` (a, b); a component is named by its least node.

    Each round hangs the larger neighbours of every node, and then the node itself, on the
    least neighbour, until every component is a star around its least node. A node may have any
    number of larger neighbours: no task gets all of them. The few smaller ones that the first step
    leaves a node with meet in one task. Null ends and loops are ignored.
    """
    now = cut_lineage(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct())
    before = None
    while True:
        state = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if state == before:
            break
        before = state
        both = _with_least(now.union(now.select("b", "a")))
        hung = cut_lineage(both.where("b > a").select(F.col("b").alias("a"), F.least("a", "least").alias("b")).distinct())
        ends = hung.join(hung.groupBy("a").agg(F.min("b").alias("least")), "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("least").alias("b"))
        now = cut_lineage(ends.where("a > b").distinct())
    return now.select(F.col("a").alias("node"), F.col("b").alias("component")).union(now.select("b", "b").distinct())
