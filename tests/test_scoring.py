"""Block scoring, ranking metrics and recommendations.

The stand-in factor jobs are checked against their reference SQL; the block scorer
is checked against a brute-force numpy ranking on small hand-built factors with
ties, exclusions and several blocks on each side.
"""

import numpy as np
import pytest
from pyspark.sql import functions as F

from support import assert_same, data_dir, duck_views
from tastemap.operators import factors, scoring
from tastemap.plans import jobs, jobs_sql
from tastemap.plans.run import RecommenderRun


@pytest.fixture(scope="module")
def root():
    return data_dir("sf0.001")


@pytest.fixture(scope="module")
def con(root):
    return duck_views(root)


@pytest.fixture(scope="module")
def run(spark, root):
    return RecommenderRun(spark, root)


def test_batch_recommendations(spark, root, con):
    assert_same(jobs.batch_recommendations(spark, root), con, jobs_sql.BATCH_RECOMMENDATIONS_SQL)


def _brute_top_k(u, i, k, skip):
    out = {}
    for a in range(len(u)):
        s = i @ u[a]
        cand = [(-s[b], b) for b in range(len(i)) if (a, b) not in skip]
        cand.sort()
        out[a] = [b for _, b in cand[:k]]
    return out


def test_block_top_k_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr(scoring, "USERS_PER_BLOCK", 3)
    monkeypatch.setattr(scoring, "ITEMS_PER_BLOCK", 4)
    monkeypatch.setattr(scoring, "CHUNK_USERS", 2)
    rng = np.random.default_rng(7)
    # small integer vectors make many exactly equal scores, so ties are exercised
    u = rng.integers(-2, 3, size=(10, 3)).astype(float)
    i = rng.integers(-2, 3, size=(13, 3)).astype(float)
    i[5] = i[11]
    skip = {(0, 1), (0, 2), (3, 0), (3, 12)} | {(9, b) for b in range(11)}
    uf = spark.createDataFrame([(a, u[a].tolist()) for a in range(10)],
                               "user_idx bigint, factors array<double>")
    itf = spark.createDataFrame([(b, i[b].tolist()) for b in range(13)],
                                "item_idx bigint, factors array<double>")
    ex = spark.createDataFrame(sorted(skip), "user_idx bigint, item_idx bigint")
    got = scoring.top_k_items(uf, itf, 4, ex).collect()
    want = _brute_top_k(u, i, 4, skip)
    by_user = {}
    for r in sorted(got, key=lambda r: (r.user_idx, r["rank"])):
        by_user.setdefault(r.user_idx, []).append(r.item_idx)
    assert by_user == want
    assert len(by_user[9]) == 2


def test_factors_init_is_seeded(spark, run):
    first = factors.init_factors(run.index)
    again = factors.init_factors(run.index.repartition(3))
    other = factors.init_factors(run.index, seed=7)
    rows = {(r.side, r.idx): r.factors for r in first.collect()}
    assert rows == {(r.side, r.idx): r.factors for r in again.collect()}
    assert rows != {(r.side, r.idx): r.factors for r in other.collect()}
    flat = np.array([v for f in rows.values() for v in f])
    assert len(next(iter(rows.values()))) == 25
    assert flat.min() >= -0.02 and flat.max() < 0.02
    assert first.where(F.col("bias") != 0).count() == 0
    assert first.count() == run.index.count()
