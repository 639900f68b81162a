"""Degree pruning of the kid-item graph to a k-core, run to its fixed point.

The loop works on the pair table (uid, mid, n): one row per distinct kid-item pair
with its row count, which is far smaller than the bag and is built with a map-side
combined aggregate, so a hot item costs one partial row per task. Each round drops
users below their minimum, then items below theirs among the rows left, and cuts
the lineage with a reliable checkpoint. The surviving bag is the input restricted
to surviving pairs, since whole users and items are removed.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tastemap.session import cut_lineage

ROUNDS_SCHEMA = T.StructType([
    T.StructField("round", T.IntegerType(), False),
    T.StructField("users_removed", T.LongType(), False),
    T.StructField("items_removed", T.LongType(), False),
    T.StructField("rows_after", T.LongType(), False),
])


@dataclass
class PruneResult:
    pairs: DataFrame          # surviving (user, item, n) pairs, checkpointed
    rounds: list[tuple[int, int, int, int]]


def pair_counts(rows: DataFrame, user: str = "uid", item: str = "mid",
                weight: str | None = None) -> DataFrame:
    """Distinct (user, item) pairs with their row count; NULL keys are dropped first."""
    clean = rows.where(F.col(user).isNotNull() & F.col(item).isNotNull())
    measure = F.sum(weight).cast("long") if weight else F.count(F.lit(1))
    return clean.groupBy(user, item).agg(measure.alias("n"))


def prune_pairs(pairs: DataFrame, user: str = "uid", item: str = "mid",
                min_per_user: int = 8, min_per_item: int = 8, distinct: bool = False,
                max_rounds: int | None = None) -> PruneResult:
    """Iterate user then item pruning over a (user, item, n) pair table to the fixed point.

    Degrees count rows (the sum of n) or, with ``distinct``, partners (pairs). The
    loop ends after the first round that removes nothing; ``max_rounds`` is an
    optional guard that raises rather than return a result that is not a core.
    """
    degree = F.count(F.lit(1)) if distinct else F.sum("n")
    current = cut_lineage(pairs)
    rounds: list[tuple[int, int, int, int]] = []
    number = 0
    while True:
        number += 1
        if max_rounds is not None and number > max_rounds:
            raise RuntimeError(f"pruning did not converge within {max_rounds} rounds")
        # flag every pair with the outcome of this round's user step and item step
        users = current.groupBy(user).agg((degree >= min_per_user).alias("_user_ok"))
        tagged = current.join(users, user)
        items = (tagged.where("_user_ok").groupBy(item)
                 .agg((degree >= min_per_item).alias("_item_ok")))
        tagged = cut_lineage(
            tagged.join(items, item, "left")
            .withColumn("_item_ok", F.coalesce(F.col("_item_ok"), F.lit(False))))
        stats = tagged.agg(
            F.count_distinct(F.when(~F.col("_user_ok"), F.col(user))).alias("users"),
            F.count_distinct(F.when(F.col("_user_ok") & ~F.col("_item_ok"), F.col(item)))
            .alias("items"),
            F.coalesce(F.sum(F.when(F.col("_user_ok") & F.col("_item_ok"), F.col("n"))),
                       F.lit(0)).alias("rows")).first()
        rounds.append((number, int(stats["users"]), int(stats["items"]), int(stats["rows"])))
        current = tagged.where(F.col("_user_ok") & F.col("_item_ok")).select(user, item, "n")
        if stats["users"] == 0 and stats["items"] == 0:
            return PruneResult(current, rounds)


def prune_bag(rows: DataFrame, user: str = "uid", item: str = "mid", min_per_user: int = 8,
              min_per_item: int = 8, distinct: bool = False, weight: str | None = None,
              max_rounds: int | None = None) -> tuple[DataFrame, PruneResult]:
    """Prune a bag of rows; returns the surviving rows (multiplicity kept) and the trace.

    ``weight`` names a multiplicity column when rows are in weighted form.
    """
    result = prune_pairs(pair_counts(rows, user, item, weight), user, item, min_per_user,
                         min_per_item, distinct, max_rounds)
    survivors = rows.join(result.pairs.select(user, item), [user, item], "left_semi")
    return survivors, result


def rounds_frame(spark, result: PruneResult) -> DataFrame:
    """The per-round trace as a DataFrame (one row per round, a handful of rows)."""
    return spark.createDataFrame(result.rounds, ROUNDS_SCHEMA)
