"""Stages of the corpus pipeline on rows whose ids are null or repeated."""

import corpus_pipeline


def test_near_duplicates_go_whatever_their_ids(spark, documents, prose):
    rows = [(None, prose(1), "a"), (None, prose(1), "b"), (4, prose(2), "a"), (4, prose(2), "a"), (5, prose(3), "a"), (5, prose(1), "c"), (2, prose(3), "d")]
    found = corpus_pipeline.without_near_duplicates(spark, documents(rows), "")
    assert found.columns == ["doc_id", "text", "source"]
    assert sorted(map(tuple, found.collect())) == sorted([rows[5], rows[2], rows[6]])


def test_only_rows_with_benchmark_text_go(spark, documents, prose, scratch):
    spark.createDataFrame([(0, prose(70, 40, 5000))], "item_id long, text string").write.parquet(f"{scratch}/leaks/benchmark.parquet")
    leak = f"{prose(71, 50, 5000)} {prose(70, 40, 5000)}"
    rows = [(None, leak, "a"), (None, prose(72, 90, 5000), "a"), (1, leak, "a"), (1, prose(73, 90, 5000), "a")]
    found = corpus_pipeline.without_benchmark(spark, documents(rows), f"{scratch}/leaks")
    assert {r.text for r in found.collect()} == {rows[1][1], rows[3][1]} and found.count() == 2
