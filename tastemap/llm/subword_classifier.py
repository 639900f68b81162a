"""A text classifier over learned vectors of words, word pairs and character n-grams.

Each feature is hashed to one of a fixed number of vectors. A document is the mean of its
features' vectors, and a softmax over two classes is put on top. Vectors and weights are
learned together by stochastic gradient descent in numpy.

A word equal to the one before it counts as one special word, so that repetition is seen in
words that were never met. The model is learned from a bounded sample of labelled texts;
every text is scored whole. An empty or null text has no features and gets the score of the
bias alone.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tastemap.llm.text_arrays import Chunk, Words, byte_map, chunks, mixed, sums

#: Vectors, and the number that stands for "no feature here".
BUCKETS = NONE = 1 << 18
SIZES = (3, 4, 5)
#: Labelled texts used for training at most: those with the lowest hashes of their ids.
SAMPLE = 3000

_TABLE = byte_map(lower=False)


def features(chunk: Chunk) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Feature numbers of each kind in the order of the texts, and where each text's begin."""
    words = Words(chunk, _TABLE)
    follows = np.ones(len(words.hashes), bool)
    follows[words.first[:-1][words.first[:-1] < len(follows)]] = False
    before = np.roll(words.hashes, 1)
    single = np.where(follows & (words.hashes == before), np.uint64(1), words.hashes)
    yield (single >> np.uint64(40)).astype(np.int32) % BUCKETS, words.first
    pairs = mixed(np.roll(single, 1) * np.uint64(3) + single)
    yield np.where(follows, (pairs >> np.uint64(40)).astype(np.int32) % BUCKETS, NONE), words.first
    data = np.concatenate([[0], words.data, np.zeros(max(SIZES), np.uint8)]).astype(np.uint32)
    for size in SIZES:  # n-grams of one word, its two borders included
        n = len(words.data)
        code, whole = np.full(n, size, np.uint32), np.ones(n, bool)
        for k in range(size):
            code = (code ^ data[k:k + n]) * np.uint32(0x01000193)
            if 0 < k < size - 1:
                whole &= data[k:k + n] != 0
        yield np.where(whole, (code ^ (code >> np.uint32(15))) % np.uint32(BUCKETS), NONE).astype(np.int32), chunk.bounds


class SubwordClassifier:
    """Learned by `fit`; afterwards only each feature's part in the decision is kept.

    The softmax of two classes depends on the difference of their sums alone. The sums are
    linear in the mean vector, so one number per feature gives the same scores as its vector.
    """

    def __init__(self, parts: np.ndarray, bias: float):
        self.parts, self.bias = parts, bias

    @classmethod
    def fit(cls, texts: pa.Array, labels: np.ndarray, size: int = 8, epochs: int = 5, rate: float = 0.5, seed: int = 0) -> SubwordClassifier:
        """Learn from texts labelled 0 or 1, in a seeded order."""
        bags = []
        for chunk in chunks(texts):
            kinds = list(features(chunk))
            for i in range(len(chunk.bounds) - 1):
                found, n = np.unique(np.concatenate([f[b[i]:b[i + 1]] for f, b in kinds]), return_counts=True)
                n = n[found != NONE].astype(np.float32)
                bags.append((found[found != NONE], n / max(n.sum(), 1)))
        random = np.random.default_rng(seed)
        vectors = random.uniform(-1 / size, 1 / size, (BUCKETS, size)).astype(np.float32)
        weights, bias, steps, step = np.zeros((2, size), np.float32), np.zeros(2, np.float32), epochs * max(len(bags), 1), 0
        for _ in range(epochs):
            for i in random.permutation(len(bags)):
                found, share = bags[i]
                now = rate * (1 - step / steps)
                mean = share @ vectors[found]
                out = np.exp((z := weights @ mean + bias) - z.max())
                error = out / out.sum()
                error[labels[i]] -= 1
                # the root keeps the steps of long texts, whose features have small shares, from vanishing
                vectors[found] -= now * len(found) ** 0.5 * share[:, None] * (error @ weights)
                weights -= now * np.outer(error, mean)
                bias -= now * 0.1 * error
                step += 1
        return cls(np.append(vectors @ (weights[1] - weights[0]), 0).astype(np.float32), float(bias[1] - bias[0]))

    def scores(self, texts: pa.Array) -> np.ndarray:
        """The probability of label 1 for each text."""
        out = []
        for chunk in chunks(texts):
            total = count = 0
            for found, bounds in features(chunk):
                total = total + sums(self.parts[found].astype(np.float64), bounds)
                count = count + sums(found != NONE, bounds)
            out.append(1 / (1 + np.exp(-(total / np.maximum(count, 1) + self.bias))))
        return np.concatenate(out) if out else np.zeros(0)


def learn(docs: DataFrame, labels: DataFrame, label: str, doc_id: str = "doc_id", text: str = "text", sample: int = SAMPLE) -> SubwordClassifier:
    """Fit on the texts of up to `sample` labelled ids, chosen by hash, so a rerun takes the same.

    Rows with a null id, text or label teach nothing. An id with several texts teaches each.
    """
    known = labels.select(F.col(doc_id).alias("_id"), F.col(label).cast("int").alias("_label")).dropna()
    chosen = known.orderBy(F.xxhash64("_id"), "_id").limit(sample)
    rows = (docs.select(F.col(doc_id).alias("_id"), F.col(text).alias("_text")).dropna()
            .join(F.broadcast(chosen), "_id").orderBy("_id", "_text").toArrow())
    return SubwordClassifier.fit(rows["_text"].combine_chunks(), rows["_label"].to_numpy())


def with_scores(docs: DataFrame, model: SubwordClassifier, text: str = "text", score: str = "score") -> DataFrame:
    """Add the model's probability of label 1; a column named as `score` is replaced."""
    kept = [c for c in docs.columns if c != score]
    at = kept.index(text)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(model.scores(batch.column(at)))], [*kept, score])

    return docs.select(*kept).mapInArrow(scored, T.StructType([*(docs.schema[c] for c in kept), T.StructField(score, T.DoubleType())]))
