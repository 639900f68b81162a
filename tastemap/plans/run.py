"""The shared chain from source tables to the split, with each stage built once.

``RecommenderRun`` wires the operators in the order the recommender needs them:
box history and kept purchases, the repeat cohort, 8/8 pruning, dense indices, the
weighted matrix and the seeded holdout split. Stages that later stages read many
times (pruned pairs, indices, matrix, split) are checkpointed once.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastemap.operators import extract, features, indexing, prune, scoring, split
from tastemap.session import cut_lineage
from tastemap.sources import SourceTables


class RecommenderRun:
    """Lazily built stages of one run over the source exports under ``root``."""

    def __init__(self, spark: SparkSession, root: str, *, as_of: str | dt.date | None = None,
                 start: str = extract.DEFAULT_START, lag_days: int = extract.DEFAULT_LAG_DAYS,
                 excluded_skus: Sequence[str] = extract.DEFAULT_EXCLUDED_SKUS,
                 min_per_user: int = 8, min_per_item: int = 8, distinct: bool = False,
                 split_count: int = split.SPLIT_COUNT, fraction: float | None = split.FRACTION,
                 seed: int = split.SEED):
        self.spark = spark
        self.root = root
        self.tables = SourceTables(spark, root)
        self.as_of = as_of
        self.start = start
        self.lag_days = lag_days
        self.excluded_skus = tuple(excluded_skus)
        self.min_per_user = min_per_user
        self.min_per_item = min_per_item
        self.distinct = distinct
        self.split_count = split_count
        self.fraction = fraction
        self.seed = seed

    # extraction -------------------------------------------------------------------------
    @cached_property
    def history(self) -> DataFrame:
        return extract.box_history(self.tables.kid_profiles, self.tables.boxes)

    @cached_property
    def kept_weighted(self) -> DataFrame:
        t = self.tables
        return extract.kept_interactions_weighted(
            t.boxes, t.shop_orders, t.line_items, t.inventory_units, t.return_items,
            t.product_variants, t.variant_sizes, t.variant_genders, start=self.start,
            as_of=self.as_of, lag_days=self.lag_days, excluded_skus=self.excluded_skus)

    @cached_property
    def cohort_weighted(self) -> DataFrame:
        return cut_lineage(extract.repeat_cohort_weighted(
            self.kept_weighted, self.tables.kid_profiles, self.tables.boxes))

    # pruning ----------------------------------------------------------------------------
    @cached_property
    def prune_result(self) -> prune.PruneResult:
        pairs = prune.pair_counts(self.cohort_weighted, "uid", "mid", weight="n")
        return prune.prune_pairs(pairs, "uid", "mid", self.min_per_user, self.min_per_item,
                                 self.distinct)

    @property
    def pairs(self) -> DataFrame:
        """Surviving (uid, mid, n) pairs; n counts rows with repeats."""
        return self.prune_result.pairs

    @cached_property
    def pruned_weighted(self) -> DataFrame:
        return self.cohort_weighted.join(self.pairs.select("uid", "mid"), ["uid", "mid"],
                                         "left_semi")

    # indexing and matrix ----------------------------------------------------------------
    @cached_property
    def index(self) -> DataFrame:
        return cut_lineage(indexing.dense_index(self.pairs))

    @cached_property
    def cells(self) -> DataFrame:
        return cut_lineage(indexing.matrix_with_ids(self.pairs, self.index))

    @property
    def matrix(self) -> DataFrame:
        return self.cells.select("user_idx", "item_idx", "weight")

    # split ------------------------------------------------------------------------------
    @cached_property
    def chosen(self) -> DataFrame | None:
        if self.fraction is None:
            return None
        return cut_lineage(split.sample_eval_users(self.matrix, self.index, self.fraction,
                                                   self.seed, self.split_count))

    @cached_property
    def split(self) -> DataFrame:
        return split.holdout_split(self.cells, self.chosen, self.split_count, self.seed)

    @cached_property
    def chosen_users(self) -> DataFrame:
        """The evaluation users: the drawn ones, or every user when no fraction is set."""
        if self.chosen is not None:
            return self.chosen.select("user_idx")
        return indexing.user_ids(self.index).select("user_idx")

    @cached_property
    def eval_train(self) -> DataFrame:
        return split.eval_train(self.split, self.chosen_users)

    @property
    def train(self) -> DataFrame:
        return split.train_cells(self.split)

    @property
    def test(self) -> DataFrame:
        return split.test_cells(self.split)

    # attributes -------------------------------------------------------------------------
    @cached_property
    def user_attributes(self) -> DataFrame:
        return features.user_attributes(self.history, self.pairs)

    @cached_property
    def onehot_features(self) -> DataFrame:
        return features.onehot_features(self.user_attributes, self.index, self.pruned_weighted,
                                        self.tables.variant_sizes, self.tables.variant_genders)

    @cached_property
    def identity_features(self) -> DataFrame:
        return features.identity_features(self.onehot_features, self.index)

    @cached_property
    def stand_in(self) -> tuple[DataFrame, DataFrame]:
        """(user_factors, item_factors) borrowed from the vector table, for the scoring path."""
        users, items = scoring.stand_in_factors(self.tables.embeddings(), self.index)
        return cut_lineage(users), cut_lineage(items)

    def counts(self) -> dict[str, int]:
        """Users and items of the index, for sizing factor tables."""
        row = (self.index.groupBy().agg(
            F.count(F.when(F.col("axis") == "user", 1)).alias("u"),
            F.count(F.when(F.col("axis") == "item", 1)).alias("i")).first())
        return {"users": int(row["u"]), "items": int(row["i"])}
