"""Reproducible holdout split of the interaction matrix.

All random choices are seeded hashes of original ids, so the split does not depend
on partitioning or row order. Per-user choices are top-n filters over a window,
which Spark runs with a partial group limit before the shuffle, so even a user
with a huge number of cells sends at most n candidates per task.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tastemap.functions import seeded_hash
from tastemap.operators.indexing import global_row_index, user_ids
from tastemap.session import cut_lineage

SPLIT_COUNT = 5
FRACTION = 0.2
SEED = 42


def eligible_users(matrix: DataFrame, split_count: int = SPLIT_COUNT) -> DataFrame:
    """Users with at least 2 * split_count cells (distinct items), with their cell count."""
    return (matrix.groupBy("user_idx").agg(F.count(F.lit(1)).alias("n_items"))
            .where(F.col("n_items") >= 2 * split_count))


def sample_eval_users(matrix: DataFrame, index: DataFrame, fraction: float = FRACTION,
                      seed: int = SEED, split_count: int = SPLIT_COUNT) -> DataFrame:
    """floor(fraction * all users) eligible users with the smallest seeded hash of their uid.

    Raises ``ValueError`` when fewer users are eligible than are to be drawn.
    """
    if fraction is None or not 0 < fraction <= 1:
        raise ValueError("fraction must lie in (0, 1]")
    n_users = matrix.select("user_idx").distinct().count()
    wanted = int(math.floor(fraction * n_users))
    eligible = eligible_users(matrix, split_count).join(user_ids(index), "user_idx")
    n_eligible = eligible.count()
    if n_eligible < wanted:
        raise ValueError(f"only {n_eligible} users are eligible for holdout; {wanted} are needed")
    ranked = global_row_index(
        eligible.select("user_idx", "uid", seeded_hash(seed, "user", "uid").alias("h")),
        ["h", "uid"], "draw")
    return ranked.where(F.col("draw") < wanted).select("user_idx", "uid")


def _test_cells(cells: DataFrame, split_count: int, seed: int) -> DataFrame:
    order = Window.partitionBy("user_idx").orderBy("g", "mid")
    return (cells.withColumn("g", seeded_hash(seed, "cell", "uid", "mid"))
            .withColumn("_pos", F.row_number().over(order))
            .where(F.col("_pos") <= split_count)
            .select("user_idx", "item_idx"))


def holdout_split(cells: DataFrame, chosen: DataFrame | None, split_count: int = SPLIT_COUNT,
                  seed: int = SEED) -> DataFrame:
    """Label every cell 'test' or 'train': split_count hashed cells per chosen user go to test.

    ``cells`` carries uid, mid, user_idx, item_idx and weight. With ``chosen`` None,
    every user is chosen and a user with fewer than split_count cells raises.
    The result is checkpointed, since training and scoring read it many times.
    """
    if chosen is None:
        short = (cells.groupBy("user_idx").agg(F.count(F.lit(1)).alias("c"))
                 .where(F.col("c") < split_count).limit(1).count())
        if short:
            raise ValueError(f"a user has fewer than {split_count} cells to hold out")
        candidates = cells
    else:
        candidates = cells.join(chosen.select("user_idx"), "user_idx", "left_semi")
    test = _test_cells(candidates, split_count, seed).withColumn("_test", F.lit(True))
    labelled = (cells.join(test, ["user_idx", "item_idx"], "left")
                .select("user_idx", "item_idx", "weight",
                        F.when(F.col("_test"), F.lit("test")).otherwise(F.lit("train"))
                        .alias("split")))
    return cut_lineage(labelled)


def leakage_check(split: DataFrame, matrix: DataFrame) -> DataFrame:
    """One row (n_train, n_test, n_overlap); raises when cells overlap or go missing."""
    keys = ["user_idx", "item_idx"]
    train = split.where(F.col("split") == "train").select(*keys)
    test = split.where(F.col("split") == "test").select(*keys)
    n_train, n_test = train.count(), test.count()
    n_overlap = train.intersect(test).count()
    n_cells = matrix.count()
    if n_overlap:
        raise ValueError(f"{n_overlap} cells are in both train and test")
    if n_train + n_test != n_cells:
        raise ValueError(f"split has {n_train + n_test} cells, the matrix {n_cells}")
    spark = split.sparkSession
    return spark.createDataFrame([(n_train, n_test, n_overlap)],
                                 "n_train bigint, n_test bigint, n_overlap bigint")


def eval_train(split: DataFrame, chosen: DataFrame) -> DataFrame:
    """Train cells of the chosen users, indices unchanged."""
    return (split.where(F.col("split") == "train")
            .join(chosen.select("user_idx"), "user_idx", "left_semi")
            .select("user_idx", "item_idx", "weight"))


def train_cells(split: DataFrame) -> DataFrame:
    return split.where(F.col("split") == "train").select("user_idx", "item_idx", "weight")


def test_cells(split: DataFrame) -> DataFrame:
    return split.where(F.col("split") == "test").select("user_idx", "item_idx", "weight")
