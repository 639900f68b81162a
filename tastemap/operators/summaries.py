"""Counts and rankings over the interaction log: profiles, top items, approximate forms."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tastemap.operators.indexing import global_row_index
from tastemap.session import cut_lineage

TOP_K = 1000


def interaction_profile(rows: DataFrame, stage: str, user: str = "uid", item: str = "mid",
                        weight: str | None = None) -> DataFrame:
    """One row: distinct users, distinct items, rows (repeats count) and density in percent.

    ``weight`` names a multiplicity column when rows are in weighted form. Density is
    NULL when there are no users or items.
    """
    n_rows = F.sum(weight).cast("long") if weight else F.count(F.lit(1))
    agg = rows.agg(F.count_distinct(user).alias("n_users"), F.count_distinct(item).alias("n_items"),
                   F.coalesce(n_rows, F.lit(0)).cast("long").alias("n_rows"))
    return agg.select(F.lit(stage).alias("stage"), "n_users", "n_items", "n_rows",
                      F.try_divide(100.0 * F.col("n_rows"),
                                   (F.col("n_users") * F.col("n_items")).cast("double"))
                      .alias("density_pct"))


def interaction_profile_approx(rows: DataFrame, stage: str, user: str = "uid", item: str = "mid",
                               weight: str | None = None, rsd: float = 0.005) -> DataFrame:
    """The profile with HyperLogLog++ distinct estimates (relative sd ``rsd``), rows exact."""
    n_rows = F.sum(weight).cast("long") if weight else F.count(F.lit(1))
    agg = rows.agg(F.approx_count_distinct(user, rsd).cast("double").alias("n_users_est"),
                   F.approx_count_distinct(item, rsd).cast("double").alias("n_items_est"),
                   F.coalesce(n_rows, F.lit(0)).cast("long").alias("n_rows"))
    return agg.select(F.lit(stage).alias("stage"), "n_users_est", "n_items_est", "n_rows",
                      F.try_divide(100.0 * F.col("n_rows"),
                                   F.col("n_users_est") * F.col("n_items_est"))
                      .alias("density_pct_est"))


def item_counts(rows: DataFrame, item: str = "mid", weight: str | None = None) -> DataFrame:
    measure = F.sum(weight).cast("long") if weight else F.count(F.lit(1))
    return rows.where(F.col(item).isNotNull()).groupBy(item).agg(measure.alias("n_rows"))


def top_items(rows: DataFrame, k: int = TOP_K, item: str = "mid",
              weight: str | None = None) -> DataFrame:
    """The k items with most rows, ties by item ascending; rank 1..k with no ties.

    The count is a map-side combined aggregate, so a hot item costs one partial row
    per task; the top k of the (one row per item) counts is a bounded ordered take.
    """
    counts = item_counts(rows, item, weight)
    order = Window.orderBy(F.desc("n_rows"), F.asc(item))
    return (counts.orderBy(F.desc("n_rows"), F.asc(item)).limit(k)
            .select(item, "n_rows", F.row_number().over(order).cast("int").alias("rank")))


def _misra_gries_partition(item: str, weight: str | None, capacity: int):
    """Per-partition Misra-Gries summary over a stream of Arrow batches."""
    import pandas as pd

    def summarise(batches):
        counts = pd.Series(dtype="int64")
        for batch in batches:
            if weight:
                add = batch.groupby(item)[weight].sum()
            else:
                add = batch[item].value_counts()
            counts = counts.add(add.astype("int64"), fill_value=0).astype("int64")
            if len(counts) > capacity:
                cut = counts.nlargest(capacity + 1).iloc[-1]
                counts = counts[counts > cut] - cut
        yield pd.DataFrame({item: counts.index.astype(object), "cnt": counts.values})

    return summarise


def approx_top_items(rows: DataFrame, k: int = TOP_K, item: str = "mid",
                     weight: str | None = None, capacity: int = 4095) -> DataFrame:
    """Approximate top-k in one pass with mergeable Misra-Gries summaries.

    Each partition keeps at most ``capacity`` counters; summaries are summed per item
    and reduced once more, so the shuffle holds at most partitions x capacity rows
    whatever the number of items. Estimates undercount by at most R / (capacity + 1),
    R being the row count (Agarwal et al., Mergeable Summaries, 2012).
    """
    if capacity < k:
        raise ValueError("capacity must be at least k")
    cols = [item] + ([weight] if weight else [])
    clean = rows.where(F.col(item).isNotNull()).select(*cols)
    local = clean.mapInPandas(_misra_gries_partition(item, weight, capacity),
                              f"{item} string, cnt long")
    merged = cut_lineage(local.groupBy(item).agg(F.sum("cnt").alias("cnt")))  # read twice below
    cut_row = merged.orderBy(F.desc("cnt"), F.asc(item)).offset(capacity).limit(1).first()
    cut = int(cut_row["cnt"]) if cut_row is not None else 0
    reduced = merged.select(item, (F.col("cnt") - F.lit(cut)).alias("n_rows_est")).where(
        F.col("n_rows_est") > 0)
    order = Window.orderBy(F.desc("n_rows_est"), F.asc(item))
    return (reduced.orderBy(F.desc("n_rows_est"), F.asc(item)).limit(k)
            .select(item, "n_rows_est", F.row_number().over(order).cast("int").alias("rank")))
