"""Raw ingest: counts against SQL, schema failures, quarantine and a repeatable reload."""

import pytest

from support import assert_same, data_dir, duck_views
from tastemap.plans import jobs_sql
from tastemap.sources import ingest


@pytest.mark.parametrize("scale", ["sf0.001"])
def test_ingest_counts_and_reload(spark, scratch, scale):
    root = data_dir(scale)
    out = f"{scratch}/ingest-{scale}"
    first = ingest.ingest_sources(spark, root, out)
    assert_same(first, duck_views(root), jobs_sql.INGEST_SOURCE_TABLES_SQL)
    clean = sorted(spark.read.parquet(f"{out}/clean/return_items").collect())
    again = ingest.ingest_sources(spark, root, out)
    assert sorted(first.collect()) == sorted(again.collect())
    assert clean == sorted(spark.read.parquet(f"{out}/clean/return_items").collect())


def test_quarantine_and_one_copy(spark, scratch):
    folder = f"{scratch}/raw-shots"
    # made-up export rows for the test: a NULL id, a repeated id and a clean row
    rows = [(None, 1, "p0", "front", 1), (5, 2, "p5", "front", 1), (5, 2, "p5", "front", 1),
            (6, 3, "p6", "back", 2)]
    spark.createDataFrame(rows, "id bigint, variant_id bigint, public_id string, "
                                "shot_type string, position int").write.mode(
        "overwrite").parquet(f"{folder}/shots.parquet")
    report = ingest.ingest_table(spark, folder, "shots", f"{scratch}/out-shots")
    assert report == ("shots", 4, 1, 1, 2)
    assert spark.read.parquet(f"{scratch}/out-shots/quarantine/shots").count() == 1


def test_mistyped_column_fails(spark, scratch):
    folder = f"{scratch}/raw-bad"
    spark.createDataFrame([("x", "y")], "id string, name string").write.mode(
        "overwrite").parquet(f"{folder}/property_names.parquet")
    with pytest.raises(ValueError):
        ingest.ingest_table(spark, folder, "property_names", f"{scratch}/out-bad")
