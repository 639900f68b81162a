"""Searches and updates that look at part of the data only, against those that look at all of it."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from support import assert_same, data_dir, duck_views
from tastemap.operators import core_changes, prune
from tastemap.plans import jobs, jobs_sql


def test_updated_core_equals_pruning_from_the_start(spark):
    random = np.random.default_rng(3)
    pairs = {(int(u), f"i{i}"): 1 + int(random.integers(0, 2)) for u, i in random.integers(0, 40, (260, 2))}
    frame = lambda held: spark.createDataFrame([(*k, n) for k, n in held.items()], "uid long, mid string, n long")
    plain = lambda df: {(r.uid, r.mid): r.n for r in df.collect()}
    sizes, before, core = [], frame({}), frame({})
    for lost, gained in ((0, 0), (12, 0), (0, 25), (10, 60), (150, 0), (0, 0)):
        keys = sorted(pairs)
        for k in random.choice(len(keys), lost, replace=False):
            pairs[keys[k]] -= 1
        pairs |= {(int(u), f"i{i}"): 3 for u, i in random.integers(0, 40, (gained, 2))}
        pairs = {k: n for k, n in pairs.items() if n}
        now = frame(pairs)
        core = core_changes.updated_core(core, now, core_changes.changed_pairs(before, now), 6, 7)
        assert plain(core) == plain(prune.prune_pairs(now, min_per_user=6, min_per_item=7).pairs)
        sizes.append(core.count())
        before = now
    assert len(set(sizes)) > 3


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_core_after_two_refreshes(spark, folder):
    rows = jobs.core_prune_incremental(spark, data_dir(folder))
    assert_same(rows, duck_views(data_dir(folder)), jobs_sql.CORE_PRUNE_INCREMENTAL_SQL)


def test_catalogue_map_has_every_surviving_item(spark):
    root = data_dir("sf0.001")
    found = jobs.map_catalogue(spark, root, epochs=2)
    index = jobs.dense_index(spark, root).where(F.col("axis") == "item")
    assert found.columns == ["mid", "url", "vector", "x", "y"]
    assert sorted(r.mid for r in found.collect()) == sorted(r.mid for r in index.collect())
