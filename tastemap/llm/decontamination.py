"""Training passages that copy benchmark items, also when words were changed.

Every run of three words of an item is a possible seed. Seeds are the rare ones, whose words, by
their shares of the whole corpus, would meet by chance less than once in a billion words, and
beside them the rarest of every few runs, so that no stretch of an item is without one. Seeds are
joined with the runs of all documents. Around each seed that they share, the item is aligned with
the document (Smith-Waterman over words). The score is the share of the item that the best
alignment covers; a long enough excerpt counts too, whatever its share.

Tasks hold no items while they read documents, only a filter of bounded size that drops nearly all
runs which are no seeds. So any number of items takes two passes over the texts.

Words are compared in lower case, without ASCII punctuation. An item of one or two words is found
where these are rare, or where a document has no other words; one without words matches nothing.
Null texts are empty. A document or item that occurs twice is reported for each copy.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tastemap.llm.hash_filter import HashFilter
from tastemap.llm.spread import spread_join
from tastemap.llm.text_arrays import SPACES, Words, byte_map, chunks, shingles
from tastemap.session import cut_lineage

SEED_WORDS = 3
RARE = 1e-9
#: Of so many runs in a row, one is a seed at least.
STRETCH = 8
#: Share of an item that an alignment must cover, net of changed, added and lost words.
LEAST_SCORE = 0.5
#: Words of an excerpt that count whatever the item's length, net likewise.
EXCERPT = 40
#: Places by which an alignment may drift from its seed.
DRIFT = 16

_TABLE = byte_map(separators=SPACES + bytes(b for b in range(33, 127) if not chr(b).isalnum()))


def _lists(values: list[np.ndarray]) -> pa.Array:
    """An Arrow column of lists of 64-bit integers."""
    bounds = np.cumsum([0, *map(len, values)])
    return pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(np.concatenate([np.zeros(0, np.int64), *(v.view(np.int64) for v in values)])))


def _words(items: DataFrame) -> DataFrame:
    """(item, id, words) with the hashes of each item's words."""
    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunks(batch.column("text")):
                found = Words(chunk, _TABLE)
                rows = batch.slice(chunk.rows.start, len(chunk.bounds) - 1)
                yield pa.RecordBatch.from_arrays([rows.column("item"), rows.column("id"), _lists(np.split(found.hashes, found.first[1:-1]))], ["item", "id", "words"])

    return items.mapInArrow(listed, T.StructType([items.schema["item"], items.schema["id"], T.StructField("words", T.ArrayType(T.LongType()))]))


def seeds_of(words: np.ndarray, chance: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The seeds of an item and their places in it; `chance` is each word's share of the corpus."""
    runs, _ = shingles(words, np.array([0, len(words)]), SEED_WORDS)
    if len(words) < SEED_WORDS:  # the whole item is its only run; as a part of longer texts it must be rare
        inside, _ = shingles(words, np.array([0, len(words)]), max(len(words), 1))
        seeds = np.concatenate([runs, inside[:int(np.prod(chance) < RARE)]])
        return seeds, np.zeros(len(seeds), np.int64)
    together = np.array([np.prod(chance[k:k + SEED_WORDS]) for k in range(len(runs))])
    rarest = [k + int(np.argmin(together[k:k + STRETCH])) for k in range(0, len(runs), STRETCH)]
    places = np.union1d(np.flatnonzero(together < RARE), rarest).astype(np.int64)
    return runs[places], places


def _word_shares(docs: DataFrame, held: DataFrame) -> DataFrame:
    """(word, share): how often each word of the items occurs among all words of `docs`."""
    vocabulary = HashFilter(held.select(F.explode("words").alias("word")).distinct())

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunks(batch.column("text")):
                words = Words(chunk, _TABLE).hashes
                kinds, n = np.unique(words[vocabulary.places(words)], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array([*kinds.view(np.int64).tolist(), None], pa.int64()), pa.array([*n.tolist(), len(words)], pa.int64())], ["word", "n"])

    counts = cut_lineage(docs.select("text").mapInArrow(counted, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")))  # a null word counts all
    total = counts.where("word is null").first()
    return counts.where("word is not null").select("word", (F.col("n") / max(total["n"] if total else 0, 1)).alias("share"))


def _seeds(held: DataFrame, shares: DataFrame) -> DataFrame:
    """(seed, item, place) for each seed of each item."""
    def picked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for item, places, words, chance in zip(*(batch.column(c) for c in ("item", "place", "word", "share"))):
                order = np.argsort(places.values.to_numpy())
                seeds, at = seeds_of(words.values.to_numpy()[order].view(np.uint64), chance.values.to_numpy()[order])
                yield pa.RecordBatch.from_arrays([pa.array(seeds.view(np.int64)), pa.array(np.full(len(seeds), item.as_py())), pa.array(at)], ["seed", "item", "place"])

    listed = held.select("item", F.posexplode("words").alias("place", "word")).join(shares, "word", "left")
    # a word that no document has is as rare as can be
    lists = [F.collect_list(F.coalesce(c, F.lit(0.0)) if c == "share" else F.col(c)).alias(c) for c in ("place", "word", "share")]
    return listed.groupBy("item").agg(*lists).mapInArrow(picked, "seed long, item long, place long")


def _hits(docs: DataFrame, seeds: DataFrame, sizes: list[int]) -> DataFrame:
    """(id, words, seeds, places) of documents that seem to have seeds: all their words, and the runs in question."""
    known = HashFilter(seeds.select("seed").distinct())

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunks(batch.column("text")):
                found, texts, places, runs = Words(chunk, _TABLE), [], [], []
                for size in sizes:
                    hashes, bounds = shingles(found.hashes, found.first, size)
                    at = known.places(hashes)
                    texts.append(np.searchsorted(bounds, at, "right") - 1)
                    places.append(at - bounds[texts[-1]])
                    runs.append(hashes[at])
                texts, places, runs = map(np.concatenate, (texts, places, runs))
                order = np.argsort(texts, kind="stable")
                rows, first = np.unique(texts[order], return_index=True)
                if len(rows):
                    words = [found.hashes[found.first[i]:found.first[i + 1]] for i in rows]
                    yield pa.RecordBatch.from_arrays(
                        [batch.column("id").take(pa.array(rows + chunk.rows.start)), _lists(words), *(_lists(np.split(x[order], first[1:])) for x in (runs, places))],
                        ["id", "words", "seeds", "places"])

    lists = [T.StructField(c, T.ArrayType(T.LongType())) for c in ("words", "seeds", "places")]
    return docs.mapInArrow(searched, T.StructType([docs.schema["id"], *lists]))


def alignment_score(item: np.ndarray, text: np.ndarray) -> float:
    """The best local alignment of two word sequences, as a share of the item's length.

    An equal word counts 1; a changed, added or lost one costs 1. Costs along the text are a
    running maximum, so each word of the item takes a few array operations.
    """
    places, above, best = np.arange(len(text) + 1), np.zeros(len(text) + 1, np.int64), 0
    for word in item:
        row = np.maximum(above - 1, 0)
        row[1:] = np.maximum(row[1:], above[:-1] + np.where(text == word, 1, -1))
        above = np.maximum.accumulate(row + places) - places
        best = max(best, int(above.max()))
    return best / max(len(item), 1)


def _aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        pairs = zip(batch.column("wanted"), batch.column("near"))
        scores = [alignment_score(item.values.to_numpy(), text.values.to_numpy()) for item, text in pairs]
        yield pa.RecordBatch.from_arrays([batch.column("row"), batch.column("item"), pa.array(scores, pa.float64())], ["row", "item", "score"])


def find_copies(docs: DataFrame, items: DataFrame, doc_id: str = "doc_id", text: str = "text", item_id: str = "item_id",
                item_text: str = "text", least: float = LEAST_SCORE, excerpt: int = EXCERPT) -> DataFrame:
    """(doc_id, item_id, score) for each document that holds a copy of an item, or an excerpt of so many words."""
    given = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text"))
    chosen = items.select(F.col(item_id).alias("id"), F.col(item_text).alias("text")).where("text is not null")
    held = cut_lineage(_words(cut_lineage(chosen.withColumn("item", F.monotonically_increasing_id()))).where(F.size("words") > 0))
    seeds = cut_lineage(_seeds(held, _word_shares(given, held)))
    short = held.select(F.size("words").alias("n")).where(F.col("n") < SEED_WORDS).distinct().collect()  # a row for each size
    rows = cut_lineage(_hits(given, seeds, [SEED_WORDS, *(r.n for r in short)]).withColumn("row", F.monotonically_increasing_id()))

    runs = rows.select("row", F.explode(F.arrays_zip("seeds", "places")).alias("run")).select("row", F.col("run.seeds").alias("seed"), F.col("run.places").alias("there"))
    spots = spread_join(runs, seeds, ["seed"], "row").select("row", "item", F.floor((F.col("there") - F.col("place")) / DRIFT).alias("step")).distinct()
    pairs = spread_join(spots, held.select("item", F.col("words").alias("wanted")), ["item"], "row")
    begin = F.greatest((F.col("step") - 1) * DRIFT, F.lit(0))
    end = (F.col("step") + 2) * DRIFT + F.size("wanted")
    near = pairs.join(rows.select("row", "words"), "row").select("row", "item", "wanted", F.slice("words", (begin + 1).cast("int"), F.greatest(end - begin, F.lit(0)).cast("int")).alias("near"))
    best = near.mapInArrow(_aligned, "row long, item long, score double").groupBy("row", "item").agg(F.max("score").alias("score"))
    named = spread_join(best, held.select("item", F.col("id").alias("item_id"), F.size("words").alias("n")), ["item"], "row")
    return (named.where((F.col("score") >= least) | (F.col("score") * F.col("n") >= excerpt))
            .join(rows.select("row", F.col("id").alias("doc_id")), "row").select("doc_id", "item_id", "score"))
