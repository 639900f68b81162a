"""Relational jobs against their reference SQL, and hand-built cases for the traps."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from support import assert_same, data_dir, duck_views
from tastemap.operators import extract, prune, split, summaries
from tastemap.plans import jobs_sql
from tastemap.plans.run import RecommenderRun


@pytest.fixture(scope="module")
def root():
    return data_dir("sf0.001")


@pytest.fixture(scope="module")
def run(spark, root):
    return RecommenderRun(spark, root)


@pytest.fixture(scope="module")
def con(root):
    return duck_views(root)


def test_kid_size_preference(run, con):
    assert_same(extract.kid_size_preference(run.tables.kid_profiles), con,
                jobs_sql.KID_SIZE_PREFERENCE_SQL)


def test_box_history(run, con):
    assert_same(run.history, con, jobs_sql.BOX_HISTORY_SQL)


def test_kept_interactions(run, con):
    assert_same(extract.expand_bag(run.kept_weighted), con, jobs_sql.KEPT_INTERACTIONS_SQL)


def test_repeat_cohort(run, con):
    assert_same(extract.expand_bag(run.cohort_weighted), con, jobs_sql.REPEAT_COHORT_SQL)


def test_core_prune_and_rounds(spark, run, con):
    assert_same(extract.expand_bag(run.pruned_weighted), con, jobs_sql.CORE_PRUNE_SQL)
    assert_same(prune.rounds_frame(spark, run.prune_result), con, jobs_sql.CORE_PRUNE_ROUNDS_SQL)


def test_core_prune_distinct(spark, root, con):
    distinct = RecommenderRun(spark, root, distinct=True)
    assert_same(extract.expand_bag(distinct.pruned_weighted), con,
                jobs_sql.CORE_PRUNE_DISTINCT_SQL)


def test_index_matrix_split(run, con):
    assert_same(run.index, con, jobs_sql.DENSE_INDEX_SQL)
    assert_same(run.matrix, con, jobs_sql.INTERACTION_MATRIX_SQL)
    assert_same(split.eligible_users(run.matrix), con, jobs_sql.ELIGIBLE_USERS_SQL)
    assert_same(run.chosen, con, jobs_sql.SAMPLE_EVAL_USERS_SQL)
    assert_same(run.split, con, jobs_sql.HOLDOUT_SPLIT_SQL)
    assert_same(run.eval_train, con, jobs_sql.EVAL_TRAIN_SQL)
    assert_same(split.leakage_check(run.split, run.matrix), con,
                jobs_sql.HOLDOUT_LEAKAGE_CHECK_SQL)


def test_profiles_and_top_items(run, con):
    prof = (summaries.interaction_profile(run.cohort_weighted, "before", weight="n")
            .unionByName(summaries.interaction_profile(run.pruned_weighted, "after", weight="n")))
    assert_same(prof, con, jobs_sql.INTERACTION_PROFILE_SQL)
    assert_same(summaries.top_items(run.pruned_weighted, weight="n"), con, jobs_sql.TOP_ITEMS_SQL)
    assert_same(summaries.top_items(run.cohort_weighted, weight="n"), con,
                jobs_sql.REPEAT_KEPT_TOP_ITEMS_SQL)
    assert_same(run.user_attributes, con, jobs_sql.USER_ATTRIBUTES_SQL)


def test_approximate_summaries_within_bounds(run):
    exact = {r["mid"]: r["n_rows"] for r in summaries.item_counts(run.pruned_weighted,
                                                                   weight="n").collect()}
    total = sum(exact.values())
    est = summaries.approx_top_items(run.pruned_weighted, k=10, weight="n", capacity=16).collect()
    assert len(est) <= 10
    for r in est:
        assert abs(r["n_rows_est"] - exact[r["mid"]]) <= total / 17 + 1e-9
    prof = summaries.interaction_profile_approx(run.pruned_weighted, "after", weight="n").first()
    exact_prof = summaries.interaction_profile(run.pruned_weighted, "after", weight="n").first()
    assert abs(prof["n_users_est"] - exact_prof["n_users"]) <= 0.02 * exact_prof["n_users"]
    assert abs(prof["n_items_est"] - exact_prof["n_items"]) <= 0.02 * exact_prof["n_items"]
    assert prof["n_rows"] == exact_prof["n_rows"]


# hand-built cases ----------------------------------------------------------------------------

def test_prune_rounds_on_small_graph(spark):
    rows = spark.createDataFrame([(1, "a"), (1, "b"), (2, "a"), (2, "b"), (3, "b"), (3, "c"),
                                  (4, "c"), (4, "d")], "uid long, mid string")
    survivors, result = prune.prune_bag(rows, min_per_user=2, min_per_item=2)
    assert sorted(map(tuple, survivors.collect())) == [(1, "a"), (1, "b"), (2, "a"), (2, "b")]
    assert [r[3] for r in result.rounds][-1] == 4
    empty, result = prune.prune_bag(rows, min_per_user=3, min_per_item=3)
    assert empty.count() == 0
    assert result.rounds[-1][1:] == (0, 0, 0)


def test_prune_thresholds_apply_to_their_own_axis(spark):
    # kid 5 keeps three items, kids 6 and 7 one each; only item x has three kids
    rows = spark.createDataFrame([(5, "x"), (5, "y"), (5, "z"), (6, "x"), (7, "x")], "uid long, mid string")
    by_user, _ = prune.prune_bag(rows, min_per_user=3, min_per_item=1)
    assert sorted(map(tuple, by_user.collect())) == [(5, "x"), (5, "y"), (5, "z")]
    by_item, _ = prune.prune_bag(rows, min_per_user=1, min_per_item=3)
    assert sorted(map(tuple, by_item.collect())) == [(5, "x"), (6, "x"), (7, "x")]


def test_prune_is_idempotent_and_repeats_count(spark):
    rows = spark.createDataFrame([(1, "a"), (1, "a")], "uid long, mid string")
    kept, _ = prune.prune_bag(rows, min_per_user=2, min_per_item=2)
    assert kept.count() == 2
    again, result = prune.prune_bag(kept, min_per_user=2, min_per_item=2)
    assert again.count() == 2 and len(result.rounds) == 1
    none, _ = prune.prune_bag(rows, min_per_user=2, min_per_item=2, distinct=True)
    assert none.count() == 0


def test_prune_matches_brute_force(spark):
    import random
    rnd = random.Random(3)
    data = [(rnd.randrange(12), f"i{rnd.randrange(9)}") for _ in range(120)]

    def brute(pairs, mu, mi):
        bag = list(pairs)
        while True:
            users = {}
            for u, _ in bag:
                users[u] = users.get(u, 0) + 1
            step = [(u, i) for u, i in bag if users[u] >= mu]
            items = {}
            for _, i in step:
                items[i] = items.get(i, 0) + 1
            step = [(u, i) for u, i in step if items[i] >= mi]
            if len(step) == len(bag):
                return sorted(step)
            bag = step

    rows = spark.createDataFrame(data, "uid long, mid string")
    for mu, mi in [(3, 5), (8, 8), (12, 14)]:
        got, _ = prune.prune_bag(rows, min_per_user=mu, min_per_item=mi)
        assert sorted(map(tuple, got.collect())) == brute(data, mu, mi)


def test_box_ranks_and_cohort(spark):
    t1, t2 = dt.datetime(2020, 1, 1), dt.datetime(2020, 2, 1)
    profiles = spark.createDataFrame([(i, "girl", None) for i in range(1, 6)],
                                     "id long, gender string, preferences string")
    boxes = spark.createDataFrame(
        [(10, 1, "final", t1), (11, 1, "final", t2), (12, 2, "final", t1), (13, 2, "final", t1),
         (14, 3, "final", t1), (15, 3, "final", None), (16, 4, "final", t1), (17, 4, "open", t2),
         (18, 9, "final", t1), (19, 9, "final", t2), (20, 5, "final ", t1), (21, 5, "final ", t2)],
        "id long, kid_profile_id long, state string, approved_at timestamp_ntz")
    hist = {r["box_id"]: r["box_number"] for r in extract.box_history(profiles, boxes).collect()}
    assert hist == {10: 1, 11: 2, 12: 1, 13: 1, 14: 1, 15: 2, 16: 1}
    kids = sorted(r["uid"] for r in extract.repeat_kids(profiles, boxes).collect())
    assert kids == [1, 3]


def test_tops_size_cases(spark):
    # made-up preference documents covering each parse outcome
    docs = [(1, '{"size_preferences": {"tops": "6"}}'), (2, '{"size_preferences": {"tops": 6}}'),
            (3, '{"size_preferences": {}}'), (4, '{"size_preferences": {"tops": "4T"}}'),
            (5, None), (6, '{"size_preferences": {"tops": "6"'), (7, '{}'),
            (8, '{"size_preferences": {"tops": null}}'), (9, '{"size_preferences": {"tops": "-3"}}'),
            (10, '{"size_preferences": {"tops": " 6"}}')]
    profiles = spark.createDataFrame([(i, "boy", d) for i, d in docs],
                                     "id long, gender string, preferences string")
    got = {r["uid"]: (r["tops_raw"], r["size"], r["status"])
           for r in extract.kid_size_preference(profiles).collect()}
    assert got[1] == ("6", 6, "ok") and got[2] == ("6", 6, "ok")
    assert got[3] == (None, None, "missing") and got[4] == ("4T", None, "not_numeric")
    assert got[5] == (None, None, "no_preferences") and got[6] == (None, None, "invalid_json")
    assert got[7][2] == "missing" and got[8] == (None, None, "missing")
    assert got[9] == ("-3", -3, "ok") and got[10] == (" 6", None, "not_numeric")


def test_kept_rules(spark):
    approved = dt.datetime(2020, 5, 1)
    boxes = spark.createDataFrame(
        [(1, 100, 1, "final", approved), (2, 200, 2, "final", dt.datetime(2017, 1, 1)),
         (3, 300, 3, "final", None)],
        "id long, kid_profile_id long, order_id long, state string, approved_at timestamp_ntz")
    orders = spark.createDataFrame([(1,), (2,), (3,)], "id long")
    lines = spark.createDataFrame(
        [(10, 1, 7), (11, 1, 7), (12, 1, 7), (13, 1, 7), (14, 1, 7), (15, 1, 8), (16, 1, 99),
         (20, 2, 7), (30, 3, 7)], "id long, order_id long, variant_id long")
    units = spark.createDataFrame(
        [(110, 11), (120, 12), (130, 13), (140, 14), (141, 14), (150, 15), (160, 16)],
        "id long, line_item_id long")
    returns = spark.createDataFrame(
        [(1, 110, "received"), (2, 120, "expired"), (3, 130, None), (4, 140, "received")],
        "id long, inventory_unit_id long, reception_status string")
    variants = spark.createDataFrame([(7, "A1-K2-B"), (8, "B2-K3-C")], "id long, sku string")
    sizes = spark.createDataFrame([(7, "6"), (8, "6")], "variant_id long, presentation string")
    genders = spark.createDataFrame([(7, "girl"), (8, "girl"), (8, "boy")],
                                    "variant_id long, gender string")
    kept = extract.kept_interactions(boxes, orders, lines, units, returns, variants, sizes,
                                     genders, as_of="2024-01-01")
    per_line = {}
    rows = kept.collect()
    assert all(r["uid"] == 100 for r in rows)
    for r in rows:
        per_line[r["sku"]] = per_line.get(r["sku"], 0) + 1
    # lines 10 (no unit), 12 (expired), 14 (two units, one returned): 3 rows of A1; line 15: 2 rows
    assert per_line == {"A1-K2-B": 3, "B2-K3-C": 2}
    assert {r["mid"] for r in rows} == {"A1", "B2"}


def test_holdout_split_modes(spark):
    counts = {1: 12, 2: 10, 3: 9, 4: 5, 5: 5}
    cells = spark.createDataFrame(
        [(u, f"m{i:02d}", u - 1, i, 1.0) for u, c in counts.items() for i in range(c)],
        "uid long, mid string, user_idx long, item_idx long, weight double")
    index = cells.select(F.lit("user").alias("axis"), "uid", F.lit(None).cast("string").alias("mid"),
                         F.col("user_idx").alias("idx")).distinct()
    matrix = cells.select("user_idx", "item_idx", "weight")
    chosen = split.sample_eval_users(matrix, index, fraction=0.4)
    assert sorted(r["uid"] for r in chosen.collect()) == [1, 2]
    labelled = split.holdout_split(cells, chosen)
    tally = labelled.groupBy("split").count().collect()
    assert {r["split"]: r["count"] for r in tally} == {"test": 10, "train": 31}
    with pytest.raises(ValueError):
        split.sample_eval_users(matrix, index, fraction=0.6)
    everyone = split.holdout_split(cells, None)
    tally = {r["split"]: r["count"] for r in everyone.groupBy("split").count().collect()}
    assert tally == {"test": 25, "train": 16}
    short = cells.where(~((F.col("uid") == 5) & (F.col("mid") == "m04")))
    with pytest.raises(ValueError):
        split.holdout_split(short, None)


def test_sizes_are_read_as_written(spark):
    docs = ['{"size_preferences": {"tops": 6}}', '{"size_preferences": {"tops": 6.0}}', '{"size_preferences": {"tops": "6\\n"}}',
            '{"a": 1, "a": 2, "size_preferences": {"tops": "-4"}}', '{"size_preferences": {"tops": 6', None]
    rows = spark.createDataFrame([(i, d) for i, d in enumerate(docs)], "id long, preferences string")
    got = {r.uid: (r.size, r.status) for r in extract.kid_size_preference(rows).collect()}
    assert got == {0: (6, "ok"), 1: (None, "not_numeric"), 2: (None, "not_numeric"), 3: (-4, "ok"),
                   4: (None, "invalid_json"), 5: (None, "no_preferences")}


def test_a_later_call_sees_new_source_rows(spark, tmp_path):
    import shutil
    from tastemap.plans import jobs
    (tmp_path / "exports").mkdir()
    for name in ("boxes.parquet", "kid_profiles.parquet"):  # contents only, since the source may be read-only
        shutil.copyfile(f"{data_dir('sf0.001')}/{name}", tmp_path / "exports" / name)
    root = str(tmp_path / "exports")
    before = jobs.box_history(spark, root).count()
    boxes = spark.read.parquet(f"{root}/boxes.parquet").withColumn("id", F.col("id") + 10_000_000)
    boxes.write.parquet(f"{root}/more")
    shutil.move(f"{root}/boxes.parquet", f"{root}/more/part-old.parquet")
    shutil.move(f"{root}/more", f"{root}/boxes.parquet")
    assert jobs.box_history(spark, root).count() == 2 * before


@pytest.mark.parametrize("splits, message", [(["train", "test"], "both"), (["train"], "matrix")])
def test_leakage_check_fails_on_overlap_and_on_lost_cells(spark, splits, message):
    matrix = spark.createDataFrame([(0, 0, 1), (0, 1, 1)], "user_idx long, item_idx long, weight long")
    dealt = spark.createDataFrame([(0, 0, 1, s) for s in splits], "user_idx long, item_idx long, weight long, split string")
    with pytest.raises(ValueError, match=message):
        split.leakage_check(dealt, matrix)


def test_approximate_ranking_finds_every_frequent_item(spark):
    rows = spark.range(20_000).selectExpr("if(id % 4 < 3, concat('hot', id % 4), concat('m', id)) mid")
    found = summaries.approx_top_items(rows, k=3, capacity=19).orderBy("rank").collect()
    assert sorted(r.mid for r in found) == ["hot0", "hot1", "hot2"]
    assert all(4000 <= r.n_rows_est <= 5000 for r in found)
