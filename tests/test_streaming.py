"""Streams of source files that arrive in pieces, out of order, with stops in between."""

import datetime as dt
import os
import random
import shutil
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from support import assert_same, data_dir, duck_views
from tastemap.plans import jobs, jobs_sql
from tastemap.plans.run import RecommenderRun
from tastemap.operators import extract
from tastemap.streaming import cohort

ACTIVITY = ["boxes", "shop_orders", "line_items", "inventory_units", "return_items"]


class Exports:
    """A folder of exports whose activity tables arrive as shuffled files."""

    def __init__(self, root, pieces: int, late: list[str]):
        self.root, self.waiting = str(root), []
        for name in os.listdir(data_dir("sf0.001")):
            table, source = name.removesuffix(".parquet"), f"{data_dir('sf0.001')}/{name}"
            if table not in ACTIVITY:
                shutil.copyfile(source, f"{root}/{name}")
                continue
            os.mkdir(f"{root}/{name}")
            rows = pq.read_table(source)
            order = list(range(len(rows)))
            random.Random(table).shuffle(order)
            for i in range(pieces):
                self.waiting.append(((i + pieces * (table in late), table), f"{root}/{name}/part-{i}.parquet", rows.take(order[i::pieces])))
        self.waiting.sort(key=lambda w: w[0])

    def arrive(self, files: int) -> None:
        for _, path, rows in self.waiting[:files]:
            pq.write_table(rows, path)
        self.waiting = self.waiting[files:]


def bag(df):
    return Counter(map(tuple, df.select("uid", "id", "sku", "mid").collect()))


def fresh(spark, root, as_of):
    return bag(extract.expand_bag(RecommenderRun(spark, root, as_of=as_of).kept_weighted))


@pytest.mark.parametrize("late", [["return_items"], ["boxes", "line_items"]])
def test_kept_purchases_after_each_arrival_equal_a_fresh_extraction(spark, tmp_path, late):
    (tmp_path / "exports").mkdir()
    exports, folder = Exports(tmp_path / "exports", 3, late), str(tmp_path / "kept")
    for files, as_of in ((7, "2026-12-31"), (4, "2026-12-31"), (99, "2026-12-31")):
        exports.arrive(files)
        got = jobs.kept_interactions_stream(spark, exports.root, as_of, folder, files_at_once=2)
        assert bag(got) == fresh(spark, exports.root, as_of)
    assert sum(fresh(spark, exports.root, "2026-12-31").values()) > 500


def test_cohort_times_are_corrected_by_late_boxes(spark, tmp_path):
    (tmp_path / "exports").mkdir()
    exports, folder = Exports(tmp_path / "exports", 6, []), str(tmp_path / "cohort")
    for files in (9, 8, 99):
        exports.arrive(files)
        assert_same(jobs.repeat_cohort_stream(spark, exports.root, folder, files_at_once=1), duck_views(exports.root), jobs_sql.REPEAT_COHORT_STREAM_SQL)
    revised = spark.read.schema(cohort.LOG_SCHEMA).parquet(f"{folder}/log").where("revision > 1").count()
    assert revised > 0
