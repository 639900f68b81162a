"""Exported vectors and the exact neighbour graph against reference SQL and brute force."""

import numpy as np
import pytest

from support import assert_same, data_dir, duck_views
from tastemap.plans import jobs, jobs_sql


@pytest.fixture(scope="module")
def root():
    return data_dir("sf0.001")


@pytest.fixture(scope="module")
def con(root):
    return duck_views(root)


def test_exports_and_knn(spark, root, con):
    assert_same(jobs.export_embeddings(spark, root), con, jobs_sql.EXPORT_EMBEDDINGS_SQL)
    assert_same(jobs.export_user_embeddings(spark, root), con,
                jobs_sql.EXPORT_USER_EMBEDDINGS_SQL)
    assert_same(jobs.knn_graph(spark, root), con, jobs_sql.KNN_GRAPH_SQL)
