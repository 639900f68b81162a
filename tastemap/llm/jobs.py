"""The operators of this package, applied to whole tables in a folder of Parquet exports.

Each job takes (spark, folder) and returns one row per document or finding, with ids and
digests in place of texts, so results of large tables stay small.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tastemap.llm import (
    class_models,
    decontamination,
    lattice_model,
    line_dedup,
    mixing,
    near_duplicates,
    ring,
    rule_ledger,
    secrets,
    subword_classifier,
    token_files,
)
from tastemap.session import ensure_checkpoint_dir

SHARDS = 8
#: A document is kept if its score for good quality is at least this.
GOOD_QUALITY = 0.3
#: A document is toxic if its score is at least this.
TOXIC = 0.5


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def id_remainder(doc_id: str, parts: int) -> Column:
    """A fixed part number of each document, for holding documents out of learning."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % parts


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Each document without the passages that an earlier document has: the spans removed, the ids of
    the documents that keep them, and the text that is left. Both lists are empty where nothing was removed."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    clean = line_dedup.without_repeats(docs)
    clean = clean.withColumn("removed", F.coalesce("removed", F.array().cast(clean.schema["removed"].dataType)))
    return clean.select("doc_id", F.size("removed").alias("n_removed"), F.array_distinct("removed.first_rank").alias("first_doc_ids"),
                        F.transform("removed", lambda r: F.struct(r["start"].alias("start"), r["end"].alias("end"))).alias("removed"), "text")


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """All secrets of each document, the number of each basic kind, and a digest of the basic spans."""
    found = secrets.find_secrets(read_table(spark, folder, "documents").select("doc_id", "text"))
    basic = [rule.kind for rule in secrets.BASE_RULES]
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")
    return found.select(
        "doc_id", *[count(kind).alias(f"n_{kind}") for kind in basic],
        F.sha2(listed(F.filter("secrets", lambda s: s["kind"].isin(basic))), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"))


def document_shards(spark: SparkSession, folder: str, shards: int = SHARDS) -> DataFrame:
    """The shard and slot of each document, with equal numbers of rows in all shards."""
    docs = read_table(spark, folder, "documents").select(
        "doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"))
    return ring.with_shards(docs, shards).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The quality score of each document, from a model that never saw a fifth of the labels."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    labels = read_table(spark, folder, "labels").where(id_remainder("doc_id", 5) != 0)
    scored = subword_classifier.with_scores(docs, subword_classifier.learn(docs, labels, "quality"))
    return scored.select("doc_id", (id_remainder("doc_id", 5) == 0).alias("held_out"), "score", (F.col("score") >= GOOD_QUALITY).cast("int").alias("predicted"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity score of each document, from two language models that never saw a fifth of the labels."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    labels = read_table(spark, folder, "labels").where(id_remainder("doc_id", 5) != 0)
    scored = class_models.with_scores(docs, class_models.learn(docs, labels, "toxic"))
    return scored.select("doc_id", F.coalesce(id_remainder("doc_id", 5) == 0, F.lit(False)).alias("held_out"), "score", (F.col("score") >= TOXIC).cast("int").alias("predicted"))


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """The measurements, failed rules and verdict of each document."""
    ledger = rule_ledger.judge(rule_ledger.measure(read_table(spark, folder, "documents").select("doc_id", "text")))
    return ledger.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         (~rule_ledger.passes("base")).alias("base_failed"), rule_ledger.passes("v2").alias("kept"), "failures")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of the sources takes."""
    mix = mixing.with_copies(read_table(spark, folder, "documents").select("doc_id", "source", "text"))
    return mix.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "copies")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near duplicates of each document, by four-word shingles; its first one is kept."""
    docs = read_table(spark, folder, "documents")
    groups = near_duplicates.with_components(docs, words=4, percent=80)
    return groups.select(F.col("id").alias("doc_id"), "n_shingles", "component_id", (F.col("id") == F.col("component_id")).alias("kept"))


def benchmark_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a copy of a benchmark item, exact or edited, with the share copied."""
    return decontamination.find_copies(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def text_likelihood(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """The log probability of each document, learned from all but a seventh of them.

    `tokenizers` is the folder of public vocabularies, by default that in TOKENIZER_DIR.
    """
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    ranks = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    scores = lattice_model.score_texts(docs, id_remainder("doc_id", 7) != 2, ranks)
    return scores.select(F.col("id").alias("doc_id"), F.coalesce(id_remainder("id", 7) == 2, F.lit(False)).alias("held_out"),
                         "n_tokens", "n_known", "train_tokens", "base_score", "score")


def token_records(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Write the token ids of all documents to record files, read them back and digest them."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    tokenizer = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    files = f"{ensure_checkpoint_dir(spark)}/tokens-{uuid.uuid4().hex}"
    index = token_files.write_token_files(docs, files, tokenizer)
    return token_files.with_digests(index, files).select("doc_id", "start", "n_tokens", "ids_crc32")
