"""Recommenders that grow run by run, boxes in the right size, and returns that come late."""

import pytest

from support import assert_same, data_dir, duck_views
from tastemap.plans import jobs, jobs_sql

CORE = "uid long, mid string, n long"


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_return_lag_report(spark, folder):
    assert_same(jobs.return_lag_report(spark, data_dir(folder)), duck_views(data_dir(folder)), jobs_sql.RETURN_LAG_REPORT_SQL)
