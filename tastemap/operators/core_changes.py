"""The pruned core of a purchase graph, kept current from the pairs that changed.

A kid or item can only enter the core through new purchases: every group that enters is linked
with one of them by kids and items outside the core. So those are looked at from the new purchases
on, as far as they have enough purchases at all. Then whoever is new or has lost purchases is
checked against its minimum, and after it only those that were linked with what was dropped.
The result equals a pruning of all pairs from the start.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemap.session import cut_lineage

NODE = ["side", "node"]


def _ends(pairs: DataFrame) -> DataFrame:
    """(side, node, other side, other, n): each pair of (uid, mid, n) from both of its ends."""
    uid = F.col("uid").cast("string")
    return (pairs.select(F.lit("user").alias("side"), uid.alias("node"), F.lit("item").alias("other_side"), F.col("mid").alias("other"), "n")
            .union(pairs.select(F.lit("item"), "mid", F.lit("user"), uid, "n")))


def _neighbours(ends: DataFrame, nodes: DataFrame) -> DataFrame:
    return ends.join(nodes, NODE, "left_semi").select(F.col("other_side").alias("side"), F.col("other").alias("node")).distinct()


def changed_pairs(before: DataFrame, now: DataFrame) -> DataFrame:
    """(uid, mid, change) of the pairs whose count differs between two tables (uid, mid, n)."""
    old = before.select("uid", "mid", F.col("n").alias("was"))
    change = F.coalesce("n", F.lit(0)) - F.coalesce("was", F.lit(0))
    return now.join(old, ["uid", "mid"], "full").select("uid", "mid", change.alias("change")).where("change != 0")


def updated_core(core: DataFrame, now: DataFrame, changes: DataFrame, min_per_user: int = 8, min_per_item: int = 8) -> DataFrame:
    """The core of the pairs ``now`` (uid, mid, n), from the ``core`` before ``changes`` (uid, mid, change)."""
    least = F.when(F.col("side") == "user", min_per_user).otherwise(min_per_item)
    ends = cut_lineage(_ends(now))
    able = cut_lineage(ends.groupBy(*NODE).agg(F.sum("n").alias("n")).where(F.col("n") >= least).select(*NODE))
    members = cut_lineage(_ends(core).select(*NODE).distinct())
    touched = _ends(changes.withColumnRenamed("change", "n"))
    frontier = cut_lineage(touched.where("n > 0").select(*NODE).distinct().join(able, NODE).join(members, NODE, "left_anti"))
    entering = frontier
    while not frontier.isEmpty():
        frontier = cut_lineage(_neighbours(ends, frontier).join(able, NODE).join(members, NODE, "left_anti").join(entering, NODE, "left_anti"))
        entering = cut_lineage(entering.union(frontier))

    held = members.union(entering)
    graph = cut_lineage(ends.join(held, NODE, "left_semi").join(held.select(F.col("side").alias("other_side"), F.col("node").alias("other")), ["other_side", "other"], "left_semi"))
    suspects = cut_lineage(entering.union(touched.where("n < 0").select(*NODE).distinct().join(members, NODE, "left_semi")).distinct())
    gone = suspects.limit(0)
    while not suspects.isEmpty():
        left = graph.join(gone.select(F.col("side").alias("other_side"), F.col("node").alias("other")), ["other_side", "other"], "left_anti")
        n = left.join(suspects, NODE, "left_semi").groupBy(*NODE).agg(F.sum("n").alias("n"))
        dropped = cut_lineage(suspects.join(n, NODE, "left").where(F.coalesce("n", F.lit(0)) < least).select(*NODE))
        gone = cut_lineage(gone.union(dropped))
        suspects = cut_lineage(_neighbours(graph, dropped).join(gone, NODE, "left_anti"))
    users = gone.where("side = 'user'").select(F.col("node").cast("long").alias("uid"))
    items = gone.where("side = 'item'").select(F.col("node").alias("mid"))
    rows = graph.where("side = 'user'").select(F.col("node").cast("long").alias("uid"), F.col("other").alias("mid"), "n")
    return cut_lineage(rows.join(users, "uid", "left_anti").join(items, "mid", "left_anti").select("uid", "mid", "n"))
