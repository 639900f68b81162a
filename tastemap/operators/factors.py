"""Factor tables of a ranking model: one row per user and per item of the dense index.

A model is stored long-form as (side, idx, factors, bias), side 'user' or 'item',
so user and item factors partition and join like any other table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemap.functions import uniform_draw

COMPONENTS = 25
SEED = 2018


def init_factors(index: DataFrame, components: int = COMPONENTS, seed: int = SEED) -> DataFrame:
    """Seeded starting factors: each component (uniform - 0.5) / components, biases 0.

    Every component is a hash of (seed, side, idx, component), so the values do not
    depend on partitioning or row order.
    """
    positions = F.sequence(F.lit(0), F.lit(components - 1))
    factors = F.transform(positions, lambda c: (uniform_draw(seed, F.col("axis"), F.col("idx"), c)
                                                - F.lit(0.5)) / F.lit(float(components)))
    return index.select(F.col("axis").alias("side"), F.col("idx").cast("long"),
                        factors.alias("factors"), F.lit(0.0).alias("bias"))


def user_factors(model: DataFrame) -> DataFrame:
    return model.where(F.col("side") == "user").select(F.col("idx").alias("user_idx"), "factors")


def item_factors(model: DataFrame) -> DataFrame:
    return model.where(F.col("side") == "item").select(F.col("idx").alias("item_idx"), "factors")


def scoring_factors(model: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(user_factors, item_factors) whose dot product is the model's ranking score.

    The user bias is the same for every item of a user, so it cannot change a ranking;
    the item bias rides along as one more component, against a constant 1 on the user side.
    """
    users = model.where(F.col("side") == "user").select(
        F.col("idx").alias("user_idx"), F.concat("factors", F.array(F.lit(1.0))).alias("factors"))
    items = model.where(F.col("side") == "item").select(
        F.col("idx").alias("item_idx"),
        F.concat("factors", F.array(F.col("bias").cast("double"))).alias("factors"))
    return users, items
