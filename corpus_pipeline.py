"""From raw documents to a mixed and sharded training corpus.

    python corpus_pipeline.py FOLDER

FOLDER holds documents, labels and benchmark as Parquet tables. Every stage takes the
documents that the one before it kept and returns those it keeps, with the same columns; the
last one adds each row's shard and slot. Stages are written as Parquet before the next one
starts, in the folder that the session names in spark.checkpoint.dir.
"""

from __future__ import annotations

import sys
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastemap.llm import decontamination, mixing, near_duplicates, ring, subword_classifier
from tastemap.llm.jobs import GOOD_QUALITY, SHARDS, read_table
from tastemap.llm.words import free_name
from tastemap.session import build_session, ensure_checkpoint_dir


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that a classifier, learned from the labelled ones, scores as bad."""
    model = subword_classifier.learn(docs, read_table(spark, sf_dir, "labels"), "quality")
    score = free_name(docs, "score")
    return subword_classifier.with_scores(docs, model, score=score).where(F.col(score) >= GOOD_QUALITY).select(*docs.columns)


def numbered(docs: DataFrame) -> tuple[DataFrame, str]:
    """`docs` with a number of its own for each row, and that column's name.

    Ids can be null or repeated. The rows are written before use, so that each keeps its number.
    """
    row, spark = free_name(docs, "row"), docs.sparkSession
    path = f"{ensure_checkpoint_dir(spark)}/numbered-{uuid.uuid4().hex}"
    docs.withColumn(row, F.monotonically_increasing_id()).write.option("compression", "zstd").parquet(path)
    return spark.read.parquet(path), row


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates: that with the least id, a null id being last."""
    rows, row = numbered(docs)
    groups = near_duplicates.with_components(rows, row).select(F.col("id").alias(row), "component_id")
    place = F.struct(F.col("doc_id").isNull(), "doc_id", row)
    firsts = rows.select(row, "doc_id").join(groups, row).groupBy("component_id").agg(F.min(place)[row].alias(row))
    return rows.join(firsts.select(row), row, "left_semi").select(*docs.columns)


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a copy of a benchmark item."""
    rows, row = numbered(docs)
    copies = decontamination.find_copies(rows, read_table(spark, sf_dir, "benchmark"), row)
    return rows.join(copies.select(F.col("doc_id").alias(row)).distinct(), row, "left_anti").select(*docs.columns)


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that the sources have their target weights."""
    return mixing.mixed_documents(docs)


def sharded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add the shard and slot of each document."""
    return ring.with_shards(docs, SHARDS)


STAGES = [
    ("quality classifier", good_quality),
    ("near duplicates", without_near_duplicates),
    ("benchmark decontamination", without_benchmark),
    ("source mix", mixed),
    ("sharding", sharded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents in `sf_dir`."""
    docs, folder = read_table(spark, sf_dir, "documents"), f"{ensure_checkpoint_dir(spark)}/corpus-{uuid.uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs


if __name__ == "__main__":
    run(build_session(), sys.argv[1]).groupBy("shard").count().orderBy("shard").show()
