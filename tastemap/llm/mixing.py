"""Mixing sources to target weights by repeating documents.

The words of each source are added up, each source gets a target, and its repetition rate
is target / size. A document is taken floor(rate) times, and once more with a probability
equal to the rest. That draw is a hash of the seed and the document, so reruns agree and no
task depends on another. Everything is made of built-in functions.

A source without words has target 0 and rate 0. Null is a source of its own. Rows with equal
id and text draw alike.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tastemap.llm.words import free_name, word_count

WEIGHTS = (3, 1, 2)
SHARE = 1.5
MOST_REPEATS = 2.0
#: Up to so many sources, their rates are sent to every task; beyond it they are joined.
BROADCAST_SOURCES = 10_000
#: What the mix finds out about each row.
ADDED = ("size", "source_size", "target", "copies")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = SHARE, most: float = MOST_REPEATS) -> DataFrame:
    """Targets of (source, source_size): `share` of all words, dealt by weight under a cap.

    Sources in code point order, null last, take the weights in turn. No target exceeds
    `most` times its source; what a cap cuts off is dealt to the others by weight. All
    uncapped sources then get one level of words per unit of weight. If the sources that
    reach their cap first are known, the level is what they leave over the weights of the
    rest; trying each possible number of them, the right level is the highest.
    """
    everything = Window.partitionBy()
    by_name = Window.orderBy(F.col("source").isNull(), "source")
    ranked = sizes.withColumn("weight", F.element_at(
        F.array(*map(F.lit, weights)), (F.row_number().over(by_name) - 1) % len(weights) + 1).cast("double"))
    ranked = ranked.withColumn("cap", most * F.col("source_size"))
    fullest = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").isNull(), "source")
    before = fullest.rowsBetween(Window.unboundedPreceding, -1)
    onward = fullest.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    left = share * F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(before), F.lit(0.0))
    levels = ranked.withColumn("level", left / F.sum("weight").over(onward))
    target = F.least(F.col("cap"), F.col("weight") * F.max("level").over(everything))
    return levels.select("source", "source_size", "weight", target.alias("target"))


def _planned(docs: DataFrame, size: Column | None, doc_id: str, text: str, source: str, seed: int, **plan) -> tuple[DataFrame, dict[str, str]]:
    """`docs` with the columns of ADDED under free names, and those names."""
    names = {name: free_name(docs, name) for name in (*ADDED, "mixed_source")}
    sized = docs.withColumn(names["size"], word_count(F.col(text)) if size is None else size)
    totals = sized.groupBy(F.col(source).alias("source")).agg(F.sum(names["size"]).alias("source_size"))
    rates = source_targets(totals, **plan).select(
        F.col("source").alias(names["mixed_source"]), F.col("source_size").alias(names["source_size"]), F.col("target").alias(names["target"]))
    known = rates.limit(BROADCAST_SOURCES + 1).collect()
    if len(known) <= BROADCAST_SOURCES:
        rates = F.broadcast(docs.sparkSession.createDataFrame(known, rates.schema))
    whole, target = F.col(names["source_size"]), F.col(names["target"])
    rate = F.when(whole > 0, target / whole).otherwise(0.0)
    draw = F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(doc_id), F.col(text)), 11) / float(1 << 53)
    copies = (F.floor(rate) + F.when(draw < rate - F.floor(rate), 1).otherwise(0)).cast("int")
    joined = sized.join(rates, F.col(source).eqNullSafe(F.col(names["mixed_source"])), "left")
    return joined.withColumn(names["copies"], copies).drop(names["mixed_source"]), names


def with_copies(docs: DataFrame, size: Column | None = None, doc_id: str = "doc_id", text: str = "text",
                source: str = "source", seed: int = 0, **plan) -> DataFrame:
    """Add size, source_size, target and copies (how often the mix takes the row).

    They replace columns of the same name, unless that is the id, the text or the source.
    """
    planned, names = _planned(docs, size, doc_id, text, source, seed, **plan)
    kept = [c for c in docs.columns if c not in ADDED or c in (doc_id, text, source)]
    return planned.select(*kept, *[F.col(names[c]).alias(c) for c in ADDED])


def mixed_documents(docs: DataFrame, size: Column | None = None, doc_id: str = "doc_id", text: str = "text",
                    source: str = "source", seed: int = 0, **plan) -> DataFrame:
    """The mix itself: each row as often as it is taken, with the columns of `docs` as they are."""
    planned, names = _planned(docs, size, doc_id, text, source, seed, **plan)
    copies = names["copies"]
    return planned.where(F.col(copies) > 0).withColumn(copies, F.explode(F.sequence(F.lit(1), F.col(copies)))).select(*docs.columns)
