"""Named jobs over a folder of source exports: each takes (spark, root) and returns a DataFrame.

These are the entry points a scheduler or notebook calls. ``root`` is the folder
holding ``<table>.parquet`` for every source table.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastemap.operators import bounded_search, catalog, cells, core_changes, extract, hybrid, indexing, integrity, prune, split
from tastemap.operators import evaluation, factors, layouts, neighbours, summaries, training
from tastemap.operators import backtest, incremental, newcomers, next_box, refresh, return_lag, tuning
from tastemap.plans.run import RecommenderRun
from tastemap.session import cut_lineage, ensure_checkpoint_dir
from tastemap.sources import ingest
from tastemap.sources import SourceTables
from tastemap.streaming import cohort, purchases


def _kept_tables(t: SourceTables) -> tuple[DataFrame, ...]:
    return (t.boxes, t.shop_orders, t.line_items, t.inventory_units, t.return_items,
            t.product_variants, t.variant_sizes, t.variant_genders)


# extraction -------------------------------------------------------------------------------
def kid_size_preference(spark: SparkSession, root: str) -> DataFrame:
    """Each kid's tops size from the JSON preferences, and why it is missing when it is."""
    return extract.kid_size_preference(SourceTables(spark, root).kid_profiles)


def box_history(spark: SparkSession, root: str) -> DataFrame:
    """Every final box of each known kid, numbered among the kid's final boxes."""
    return RecommenderRun(spark, root).history


def kept_interactions(spark: SparkSession, root: str) -> DataFrame:
    """Kept pieces of final boxes approved in the window, one row per joined match."""
    return extract.expand_bag(RecommenderRun(spark, root).kept_weighted)


def repeat_cohort(spark: SparkSession, root: str) -> DataFrame:
    """Kept rows of kids with more than one final box time, the recommender's cohort."""
    return extract.expand_bag(RecommenderRun(spark, root).cohort_weighted)


def repeat_kept_top_items(spark: SparkSession, root: str) -> DataFrame:
    """The 1000 items repeat customers keep most often, before pruning."""
    return summaries.top_items(RecommenderRun(spark, root).cohort_weighted, weight="n")


INCREMENTAL_RUNS = ("2026-06-30", "2026-12-31")


def kept_interactions_incremental(spark: SparkSession, root: str,
                                  runs: tuple[str, ...] = INCREMENTAL_RUNS,
                                  folder: str | None = None) -> DataFrame:
    """The stored kept-purchase table after one refresh per as_of date, in order.

    With the folder of earlier runs, each run takes in only the source files that are new.
    """
    folder = folder or incremental.new_table_folder(spark, "kept")
    for as_of in runs:
        stored = purchases.refresh_kept(spark, root, folder, as_of)
    return extract.expand_bag(stored)


def kept_interactions_stream(spark: SparkSession, root: str, as_of: str | None = None,
                             folder: str | None = None, files_at_once: int | None = None) -> DataFrame:
    """Kept purchases maintained from streams of the five activity tables, once all are drained.

    A call with the folder of a job that was stopped goes on from its checkpoint. To keep
    taking in rows without end, run ``purchases.follow_purchases`` with a trigger; each call of
    ``purchases.log_changes`` and ``purchases.store_kept`` then brings the table up to date.
    """
    folder = folder or incremental.new_table_folder(spark, "kept-stream")
    return extract.expand_bag(purchases.refresh_kept(spark, root, folder, as_of, files_at_once=files_at_once))


def repeat_cohort_stream(spark: SparkSession, root: str, folder: str | None = None,
                         files_at_once: int | None = None) -> DataFrame:
    """The repeat cohort and when each kid qualified, from a stream of boxes, once it is drained."""
    folder = folder or incremental.new_table_folder(spark, "cohort-stream")
    cohort.follow_boxes(spark, root, folder, files_at_once=files_at_once).awaitTermination()
    return cohort.current_cohort(spark, root, folder)


def return_lag_report(spark: SparkSession, root: str, as_of: str = "2026-12-31") -> DataFrame:
    """How many pieces that count as kept after 1 to 12 weeks are returned later."""
    t = SourceTables(spark, root)
    return return_lag.return_lag_report(t.boxes, t.shop_orders, t.line_items, t.inventory_units, t.return_items, t.product_variants, as_of=as_of)


# pruning ----------------------------------------------------------------------------------
def core_prune(spark: SparkSession, root: str) -> DataFrame:
    """The 8/8 core of the cohort rows, counting repeated purchases."""
    return extract.expand_bag(RecommenderRun(spark, root).pruned_weighted)


def core_prune_incremental(spark: SparkSession, root: str, runs: tuple[str, ...] = INCREMENTAL_RUNS, folder: str | None = None) -> DataFrame:
    """The 8/8 core (uid, mid, n) after one refresh per as_of date, each from the purchases that changed."""
    folder = folder or incremental.new_table_folder(spark, "kept")
    before = core = spark.createDataFrame([], "uid bigint, mid string, n bigint")
    t = SourceTables(spark, root)
    for as_of in runs:
        kept = purchases.refresh_kept(spark, root, folder, as_of)
        now = cut_lineage(prune.pair_counts(extract.repeat_cohort_weighted(kept, t.kid_profiles, t.boxes), weight="n"))
        core = core_changes.updated_core(core, now, cut_lineage(core_changes.changed_pairs(before, now)))
        before = now
    return core


def core_prune_distinct(spark: SparkSession, root: str) -> DataFrame:
    """The 8/8 core counting distinct partners rather than rows."""
    return extract.expand_bag(RecommenderRun(spark, root, distinct=True).pruned_weighted)


def core_prune_rounds(spark: SparkSession, root: str) -> DataFrame:
    """Users and items each pruning round removed, and the rows left after it."""
    return prune.rounds_frame(spark, RecommenderRun(spark, root).prune_result)


def interaction_profile(spark: SparkSession, root: str) -> DataFrame:
    """Users, items, rows and density before and after pruning."""
    run = RecommenderRun(spark, root)
    return (summaries.interaction_profile(run.cohort_weighted, "before", weight="n")
            .unionByName(summaries.interaction_profile(run.pairs, "after", weight="n")))


def interaction_profile_approx(spark: SparkSession, root: str) -> DataFrame:
    """The same profile with approximate distinct counts."""
    run = RecommenderRun(spark, root)
    return (summaries.interaction_profile_approx(run.cohort_weighted, "before", weight="n")
            .unionByName(summaries.interaction_profile_approx(run.pairs, "after",
                                                              weight="n")))


def user_attributes(spark: SparkSession, root: str) -> DataFrame:
    """Gender and tops size of the kids that survive pruning."""
    return RecommenderRun(spark, root).user_attributes


# indexing ---------------------------------------------------------------------------------
def dense_index(spark: SparkSession, root: str) -> DataFrame:
    """Dense 0-based numbers for surviving kids and items, in id order."""
    return RecommenderRun(spark, root).index


def interaction_matrix(spark: SparkSession, root: str) -> DataFrame:
    """The weighted kid-by-item matrix in long form."""
    return RecommenderRun(spark, root).matrix


def top_items(spark: SparkSession, root: str) -> DataFrame:
    """The 1000 items with the most kept rows after pruning."""
    return summaries.top_items(RecommenderRun(spark, root).pairs, weight="n")


def approx_top_items(spark: SparkSession, root: str) -> DataFrame:
    """The most kept items after pruning, estimated in one pass."""
    return summaries.approx_top_items(RecommenderRun(spark, root).pairs, weight="n")


# split ------------------------------------------------------------------------------------
def eligible_users(spark: SparkSession, root: str) -> DataFrame:
    """Kids with at least ten distinct items."""
    return split.eligible_users(RecommenderRun(spark, root).matrix)


def sample_eval_users(spark: SparkSession, root: str) -> DataFrame:
    """A reproducible fifth of all kids, drawn from the eligible ones."""
    return RecommenderRun(spark, root).chosen


def holdout_split(spark: SparkSession, root: str) -> DataFrame:
    """Five held-out cells per chosen kid; every other cell stays in train."""
    return RecommenderRun(spark, root).split


def holdout_split_all_users(spark: SparkSession, root: str) -> DataFrame:
    """Five held-out cells for every kid, failing when a kid has fewer."""
    return RecommenderRun(spark, root, fraction=None).split


def holdout_leakage_check(spark: SparkSession, root: str) -> DataFrame:
    """Train and test cell counts, failing on overlap or a lost cell."""
    run = RecommenderRun(spark, root)
    return split.leakage_check(run.split, run.matrix)


def eval_train(spark: SparkSession, root: str) -> DataFrame:
    """Train cells of the chosen kids."""
    return RecommenderRun(spark, root).eval_train


# features and catalogue -------------------------------------------------------------------
def onehot_features(spark: SparkSession, root: str) -> DataFrame:
    """One gender-and-size token per kid and per item, numbered per side."""
    return RecommenderRun(spark, root).onehot_features


def identity_features(spark: SparkSession, root: str) -> DataFrame:
    """An identity block before the token block, for both sides."""
    return RecommenderRun(spark, root).identity_features


def item_images(spark: SparkSession, root: str) -> DataFrame:
    """One front-shot url per surviving item."""
    run = RecommenderRun(spark, root)
    return catalog.item_images(run.tables.shots, run.tables.product_variants,
                               run.pairs.select("mid"))


def variant_images(spark: SparkSession, root: str) -> DataFrame:
    """Front-shot urls per variant of the top items."""
    run = RecommenderRun(spark, root)
    top = summaries.top_items(run.pairs, weight="n")
    return catalog.variant_images(run.tables.shots, run.tables.product_variants, top)


def variant_property(spark: SparkSession, root: str) -> DataFrame:
    """The gender property of each variant, from the attribute-value tables."""
    t = SourceTables(spark, root)
    return catalog.variant_property(t.product_variants, t.product_properties, t.property_names)


def ingest_source_tables(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Load the twelve exports into clean tables; counts read, quarantined, dropped, written."""
    out = out or f"{ensure_checkpoint_dir(spark).rstrip('/')}/tastemap-ingest-{uuid.uuid4().hex}"
    return ingest.ingest_sources(spark, root, out)


def reference_integrity_report(spark: SparkSession, root: str) -> DataFrame:
    """NULL and orphan reference counts for each foreign key among the sources."""
    return integrity.reference_integrity_report(SourceTables(spark, root))


# models and scoring -----------------------------------------------------------------------
def factors_init(spark: SparkSession, root: str) -> DataFrame:
    """Seeded starting factors of a 25-component model, biases 0."""
    return factors.init_factors(RecommenderRun(spark, root).index)


def recommend_top_k(spark: SparkSession, root: str) -> DataFrame:
    """The best twenty unseen items of each evaluation kid, on stand-in factors."""
    run = RecommenderRun(spark, root)
    users, items = run.stand_in
    return evaluation.recommend_top_k(users, items, run.chosen_users, run.eval_train)


def batch_recommendations(spark: SparkSession, root: str) -> DataFrame:
    """Twenty new items for every kid, skipping everything the kid kept, on stand-in factors."""
    run = RecommenderRun(spark, root)
    users, items = run.stand_in
    top = evaluation.recommend_top_k(users, items, users, run.matrix)
    return (top.join(indexing.user_ids(run.index), "user_idx")
            .join(indexing.item_ids(run.index), "item_idx")
            .select("uid", "mid", "score", "rank"))


def precision_at_k(spark: SparkSession, root: str) -> DataFrame:
    """Test and train precision at 5 and 20 per evaluation kid, on stand-in factors."""
    run = RecommenderRun(spark, root)
    users, items = run.stand_in
    return evaluation.precision_at_k(users, items, run.test, run.eval_train, run.chosen_users)


def recall_at_k(spark: SparkSession, root: str) -> DataFrame:
    """Test recall at 20 per evaluation kid, on stand-in factors."""
    run = RecommenderRun(spark, root)
    users, items = run.stand_in
    return evaluation.recall_at_k(users, items, run.test, run.eval_train, run.chosen_users)


def ranking_auc(spark: SparkSession, root: str) -> DataFrame:
    """Test AUC per evaluation kid, on stand-in factors."""
    run = RecommenderRun(spark, root)
    users, items = run.stand_in
    return evaluation.ranking_auc(users, items, run.test, run.eval_train, run.chosen_users)


def model_evaluation_summary(spark: SparkSession, root: str) -> DataFrame:
    """Mean test precision, recall and AUC and mean train precision, on stand-in factors."""
    run = RecommenderRun(spark, root)
    users, items = run.stand_in
    args = (users, items, run.test, run.eval_train, run.chosen_users)
    return evaluation.evaluation_summary(evaluation.precision_at_k(*args),
                                         evaluation.recall_at_k(*args),
                                         evaluation.ranking_auc(*args))


#: Epochs of a fully trained model, those of a whole learning curve.
TRAINED = 105


def _fit(spark: SparkSession, root: str, loss: str, epochs: int) -> DataFrame:
    run = RecommenderRun(spark, root)
    return training.model_of(training.fit(run.index, run.train, epochs, loss))


def train_warp(spark: SparkSession, root: str, epochs: int = 1) -> DataFrame:
    """Kid and item factors trained with the WARP loss on the train cells."""
    return _fit(spark, root, "warp", epochs)


def train_bpr(spark: SparkSession, root: str, epochs: int = 1) -> DataFrame:
    """Kid and item factors trained with the BPR loss on the train cells."""
    return _fit(spark, root, "bpr", epochs)


def train_warp_kos(spark: SparkSession, root: str, epochs: int = 1) -> DataFrame:
    """Kid and item factors trained with the k-OS WARP loss on the train cells."""
    return _fit(spark, root, "warp-kos", epochs)


def train_hybrid(spark: SparkSession, root: str, epochs: int = 1) -> DataFrame:
    """Vectors of kid and item features, whose sums are trained with the WARP loss."""
    run = RecommenderRun(spark, root)
    state = hybrid.fit(cut_lineage(run.identity_features), run.train, epochs)
    return state.select("side", F.col("idx").alias("feature_idx"), "factors", "bias")


def train_resume(spark: SparkSession, root: str, first: int = 1, more: int = 1) -> DataFrame:
    """Train WARP for ``first`` epochs, store the state, then resume it for ``more``."""
    run = RecommenderRun(spark, root)
    folder = training.new_state_folder(spark)
    for state in training.train(training.initial_state(run.index), run.train, first,
                                folder=folder):
        pass
    state = training.resume(spark, folder, run.train, more)
    return state.select("side", "idx", "factors", "bias", "epochs_done")


def learning_curve(spark: SparkSession, root: str) -> DataFrame:
    """Mean train and test precision at 20 after 1, 3, 6, ..., 105 WARP epochs."""
    run = RecommenderRun(spark, root)
    return tuning.learning_curve(run.index, run.train, run.test, run.eval_train, run.chosen_users)


def tune_ranking_model(spark: SparkSession, root: str) -> DataFrame:
    """Mean test precision at 5 of one model per components and loss, and the best one."""
    run = RecommenderRun(spark, root)
    return tuning.tune(run.index, run.train, run.test, run.eval_train, run.chosen_users)


def recommend_new_kids(spark: SparkSession, root: str, epochs: int = TRAINED) -> DataFrame:
    """Twenty items for every kid that the purchase matrix does not know, from its gender and size."""
    run = RecommenderRun(spark, root)
    features = cut_lineage(run.identity_features)
    state = hybrid.fit(features, run.train, epochs)
    return newcomers.recommend_new_kids(run.tables.kid_profiles, run.index, run.onehot_features, hybrid.entity_model(state, features),
                                        state, run.kept_weighted)


def recommend_next_box(spark: SparkSession, root: str, epochs: int = TRAINED) -> DataFrame:
    """Twenty new items for every kid with a known size, each as a live variant in that size."""
    run = RecommenderRun(spark, root)
    model = training.model_of(training.fit(run.index, run.train, epochs))
    bias = model.where("side = 'user'").select(F.col("idx").alias("user_idx"), "bias")
    return next_box.recommend_next_box(*factors.scoring_factors(model), bias, run.index, run.train, run.tables.kid_profiles,
                                       run.tables.product_variants, run.tables.variant_sizes)


def recommend_all_kids(spark: SparkSession, root: str, epochs: int = TRAINED) -> DataFrame:
    """Twenty new items for every kid from the trained model, without scoring every item for it."""
    run = RecommenderRun(spark, root)
    users, items = factors.scoring_factors(training.model_of(training.fit(run.index, run.train, epochs)))
    top, _ = bounded_search.top_k_items(users, items, evaluation.RECOMMEND_K, run.matrix)
    return (top.join(indexing.user_ids(run.index), "user_idx").join(indexing.item_ids(run.index), "item_idx").select("uid", "mid", "score", "rank"))


def compare_models(spark: SparkSession, root: str, epochs: int = TRAINED) -> DataFrame:
    """The plain model, the one with features, and a ranking by kept pieces, on the same held-out purchases."""
    run = RecommenderRun(spark, root)
    features = cut_lineage(run.identity_features)
    plain = training.model_of(training.fit(run.index, run.train, epochs))
    summed = cut_lineage(hybrid.entity_model(hybrid.fit(features, run.train, epochs), features))
    return evaluation.compare({"most_kept": evaluation.most_kept_factors(run.train, run.index), "warp": factors.scoring_factors(plain),
                               "warp_features": factors.scoring_factors(summed)}, run.test, run.eval_train, run.chosen_users)


def backtest_over_time(spark: SparkSession, root: str, epochs: int = TRAINED, cutoffs: tuple[str, ...] = backtest.CUTOFFS) -> DataFrame:
    """How well a model of the purchases before each cutoff predicts those of the year after it."""
    t = SourceTables(spark, root)
    kept = extract.kept_interactions_weighted(*_kept_tables(t), box_columns=["approved_at"])
    return backtest.backtest(kept, t.kid_profiles, t.boxes, cutoffs, epochs)


def refresh_model(spark: SparkSession, root: str, as_of: str, folder: str, epochs: int = TRAINED) -> DataFrame:
    """Bring the recommender stored in ``folder`` up to date with the source files that have arrived.

    Merges new and returned purchases into the stored ones, prunes them, numbers what is new and
    trains on. Returns every number with its kid or item and its vector.
    """
    kept = purchases.refresh_kept(spark, root, f"{folder}/kept", as_of)
    t = SourceTables(spark, root)
    cohort_rows = extract.repeat_cohort_weighted(kept, t.kid_profiles, t.boxes)
    core = prune.prune_pairs(prune.pair_counts(cohort_rows, weight="n")).pairs
    stored = refresh.refresh_model(cut_lineage(core), f"{folder}/model", as_of, epochs)
    return stored.select("side", "idx", "uid", "mid", "first_as_of", "active", "factors", "bias")


# product map ------------------------------------------------------------------------------
LAYOUT_NEIGHBOURS = 150


def top_item_vectors(run: RecommenderRun) -> DataFrame:
    """Stand-in vectors of a run's most kept items, without biases, keyed by mid."""
    _, items = run.stand_in
    top = summaries.top_items(run.pairs, weight="n")
    return (top.select("mid").join(indexing.item_ids(run.index), "mid")
            .join(items, "item_idx").select("mid", F.col("factors").alias("vector")))


def export_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Stand-in vectors of the most kept items, without biases, keyed by mid."""
    return top_item_vectors(RecommenderRun(spark, root))


def export_user_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Stand-in vectors of every kid that survives pruning, keyed by uid."""
    run = RecommenderRun(spark, root)
    users, _ = run.stand_in
    return (indexing.user_ids(run.index).join(users, "user_idx")
            .select("uid", F.col("factors").alias("vector")))


def knn_graph(spark: SparkSession, root: str) -> DataFrame:
    """Each top item's 150 nearest other top items by Euclidean distance of their vectors."""
    return _layout_inputs(spark, root)[1]


def _layout_inputs(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame, int]:
    """(top-item vectors, their neighbour graph, number of items that have a vector)."""
    vectors = cut_lineage(export_embeddings(spark, root))
    n = vectors.where("vector is not null").count()
    return vectors, cut_lineage(neighbours.knn_graph(vectors, LAYOUT_NEIGHBOURS, n=n)), n


def tsne_affinities(spark: SparkSession, root: str) -> DataFrame:
    """Symmetric t-SNE input affinities at perplexity 30 over the top items."""
    _, knn, n = _layout_inputs(spark, root)
    return layouts.tsne_affinities(knn, n=n)


def umap_graph(spark: SparkSession, root: str) -> DataFrame:
    """Symmetric fuzzy neighbour weights over 150 neighbours of the top items."""
    _, knn, n = _layout_inputs(spark, root)
    return layouts.umap_graph(knn, n=n)


def tsne_layout(spark: SparkSession, root: str) -> DataFrame:
    """Two-dimensional t-SNE coordinates of the top items."""
    vectors, knn, n = _layout_inputs(spark, root)
    return layouts.tsne_layout(cut_lineage(layouts.tsne_affinities(knn, n=n)), vectors)


def umap_layout(spark: SparkSession, root: str) -> DataFrame:
    """Two-dimensional UMAP coordinates of the top items, seeded."""
    vectors, knn, n = _layout_inputs(spark, root)
    return layouts.umap_layout(cut_lineage(layouts.umap_graph(knn, n=n)), vectors)


def approx_knn_graph(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """About ten nearest other items for every surviving item, from the cells around each."""
    run = RecommenderRun(spark, root)
    _, items = run.stand_in
    vectors = indexing.item_ids(run.index).join(items, "item_idx")
    return cells.approx_knn_graph(vectors.select("mid", F.col("factors").alias("vector")), k)


def map_catalogue(spark: SparkSession, root: str, epochs: int = TRAINED) -> DataFrame:
    """Every surviving item with its trained vector, its image and its place on one t-SNE map of them all."""
    run = RecommenderRun(spark, root)
    items = factors.item_factors(training.model_of(training.fit(run.index, run.train, epochs)))
    vectors = cut_lineage(indexing.item_ids(run.index).join(items, "item_idx").select("mid", F.col("factors").alias("vector")))
    images = catalog.item_images(run.tables.shots, run.tables.product_variants, run.pairs.select("mid"))
    return vectors.join(layouts.map_of_vectors(vectors), "mid").join(images, "mid", "left").select("mid", "url", "vector", "x", "y")
