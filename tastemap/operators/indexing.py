"""Dense indices over sorted keys, computed without funnelling rows into one task.

A global ``row_number()`` with no partition runs in a single task. Instead the keys
are range-partitioned and sorted, checkpointed so the partitioning is fixed, and
each row's index is its position within its partition plus the row count of all
earlier partitions. Only one count per partition is combined, a table whose size
is bounded by the partition count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tastemap.session import cut_lineage

_LOW_BITS = (1 << 33) - 1


def global_row_index(df: DataFrame, order_by: Sequence[str | Column], name: str = "idx",
                     num_partitions: int | None = None) -> DataFrame:
    """Add ``name`` = 0-based position of each row in the total order ``order_by``.

    The order must be total (no ties) for the result to be deterministic.
    """
    spark = df.sparkSession
    parts = num_partitions or max(int(spark.conf.get("spark.sql.shuffle.partitions")), 1)
    cols = [F.col(c) if isinstance(c, str) else c for c in order_by]
    ordered = cut_lineage(df.repartitionByRange(parts, *cols).sortWithinPartitions(*cols))
    tagged = ordered.select("*", F.spark_partition_id().alias("_part"),
                            F.monotonically_increasing_id().alias("_mono"))
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_cnt"))
    offsets = counts.select(
        "_part",
        (F.sum("_cnt").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_offset"))
    offsets = offsets.fillna(0, ["_offset"])
    # one row per partition: a size bounded by the partition count, safe to broadcast
    return (tagged.join(F.broadcast(offsets), "_part")
            .withColumn(name, (F.col("_offset") + F.col("_mono").bitwiseAND(F.lit(_LOW_BITS)))
                        .cast("long"))
            .drop("_part", "_mono", "_offset"))


def dense_ids(keys: DataFrame, column: str, name: str = "idx") -> DataFrame:
    """Number the distinct non-NULL values of ``column`` 0..n-1 in ascending order."""
    distinct = keys.select(column).where(F.col(column).isNotNull()).distinct()
    return global_row_index(distinct, [column], name)


def dense_index(rows: DataFrame, user: str = "uid", item: str = "mid") -> DataFrame:
    """Both axes in one long table: (axis, uid, mid, idx), users and items from 0."""
    users = dense_ids(rows, user).select(F.lit("user").alias("axis"),
                                         F.col(user).alias("uid"),
                                         F.lit(None).cast("string").alias("mid"), "idx")
    items = dense_ids(rows, item).select(F.lit("item").alias("axis"),
                                         F.lit(None).cast("long").alias("uid"),
                                         F.col(item).alias("mid"), "idx")
    return users.unionByName(items)


def user_ids(index: DataFrame) -> DataFrame:
    return index.where(F.col("axis") == "user").select("uid", F.col("idx").alias("user_idx"))


def item_ids(index: DataFrame) -> DataFrame:
    return index.where(F.col("axis") == "item").select("mid", F.col("idx").alias("item_idx"))


def interaction_matrix(pairs: DataFrame, index: DataFrame) -> DataFrame:
    """Long-form weighted matrix (user_idx, item_idx, weight) from (uid, mid, n) pairs."""
    return (pairs.join(user_ids(index), "uid").join(item_ids(index), "mid")
            .select("user_idx", "item_idx", F.col("n").cast("double").alias("weight")))


def matrix_with_ids(pairs: DataFrame, index: DataFrame) -> DataFrame:
    """The matrix cells with both the ids and the indices, for id-keyed random draws."""
    return (pairs.join(user_ids(index), "uid").join(item_ids(index), "mid")
            .select("uid", "mid", "user_idx", "item_idx", F.col("n").cast("double").alias("weight")))
