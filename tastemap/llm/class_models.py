"""Toxicity, or any label of 0 and 1, by two Kneser-Ney language models that share their backoff.

One bigram model is learned from the texts labelled 1 and one from those labelled 0. Both back
off to the bigram counts of all learned texts, scaled by how much likelier the class makes the
word by itself; that likelihood backs off to shared counts as well. So an expression that
neither class has often enough is scored alike by both. A text's evidence is the difference of
its two log-likelihoods divided by its number of words.

Two choices keep the subject and language of a text out of its score. An n-gram counts once per
text, however often the text repeats it. A word whose two probabilities are within a factor of
`margin` of one another counts as scored alike.

Words are runs of letters, digits and characters outside ASCII; A-Z is lower-cased. Texts
without words have no evidence and get the score of the calibration alone.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tastemap.llm.text_arrays import Chunk, Words, byte_map, chunks, mixed, sums

#: Learned from at most so many texts of each label, those of the lowest hashes, ...
SAMPLE = 1500
#: ... and at most so many bytes of them.
SAMPLE_BYTES = 16 << 20
DISCOUNT = 0.75
#: Words of fewer learned texts are one unknown word, and rarer bigrams count for the backoff alone.
SUPPORT = 3
MARGIN = 8.0
#: One learned text in so many is held back from the models, to turn evidence into probability.
CALIBRATION = 4

_UNKNOWN = np.uint64(1)
_TABLE = byte_map(separators=bytes(c for c in range(128) if not chr(c).isalnum()))


def _bigrams(chunk: Chunk) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of each word and of the one before it (0 at a text's start), and the texts' first words."""
    words = Words(chunk, _TABLE)
    before = np.roll(words.hashes, 1)
    before[words.first[:-1][words.first[:-1] < len(before)]] = 0
    return before, words.hashes, words.first


def _pair(before: np.ndarray, word: np.ndarray) -> np.ndarray:
    return mixed(before * np.uint64(3) + word)


class Ratios:
    """Log ratios by key; other keys have that of the unknown word, or 0."""

    def __init__(self, values: pd.Series):
        values = values.sort_index()
        self.keys = values.index.to_numpy(np.uint64)
        self.values = np.append(values.to_numpy(np.float32), np.float32(values.get(_UNKNOWN, 0.0)))

    def of(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The value of each key, and whether it has one of its own."""
        if not len(self.keys):
            return np.full(len(keys), self.values[-1]), np.zeros(len(keys), bool)
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        known = self.keys[at] == keys
        return self.values[np.where(known, at, -1)], known


class ClassModels:
    """Both models, as the log ratio of their probabilities for every bigram that either has seen.

    A bigram that neither has seen is scored by the backoff weights of its first word and the
    probabilities of its second one.
    """

    def __init__(self, counts: pd.DataFrame, discount: float = DISCOUNT, support: int = SUPPORT, margin: float = MARGIN):
        """`counts` has text, before, word and label, one row for each text and bigram."""
        texts = counts.groupby("word")["text"].nunique()
        known = texts.index[texts >= support].append(pd.Index([0], dtype=np.uint64)).to_numpy()
        counts = counts.assign(**{c: counts[c].where(counts[c].isin(known), _UNKNOWN) for c in ("before", "word")}).drop_duplicates()
        self.margin, self.slope, self.offset = float(np.log(margin)), 1.0, 0.0
        pairs = counts.groupby(["before", "word", "label"]).size().unstack(fill_value=0).reindex(columns=[0, 1], fill_value=0)
        seen = pairs > 0
        contexts = seen.groupby("word").sum()
        shared = (contexts.sum(axis=1) + 1) / (contexts.to_numpy().sum() + len(contexts) + 1)
        total, kinds = np.maximum(contexts.sum(), 1), (contexts > 0).sum()
        backoff = (discount * kinds / total).where(kinds > 0, 1.0)
        word = ((contexts - discount).clip(lower=0) / total).add(pd.concat([shared * backoff[0], shared * backoff[1]], axis=1, keys=[0, 1]))
        after = pairs.groupby("before").sum()
        rest = (discount * seen.groupby("before").sum() / after.where(after > 0)).fillna(1.0)
        first, second = pairs.index.get_level_values("before"), pairs.index.get_level_values("word")
        own = (pairs - discount).clip(lower=0).to_numpy() / np.maximum(after.loc[first].to_numpy(), 1)
        both, alone = after.sum(axis=1).loc[first].to_numpy(), shared.loc[second].to_numpy()
        either = (pairs.sum(axis=1).to_numpy() - discount + discount * pairs.groupby("before").size().loc[first].to_numpy() * alone) / both
        chance = own + rest.loc[first].to_numpy() * (either / alone)[:, None] * word.loc[second].to_numpy()
        ratio = lambda table: np.log(table[1]) - np.log(table[0])
        often = pairs.sum(axis=1).to_numpy() >= support
        codes = _pair(first.to_numpy(np.uint64), second.to_numpy(np.uint64))
        self.pairs = Ratios(pd.Series(np.log(chance[:, 1] / chance[:, 0])[often], codes[often]))
        self.words, self.rests = (Ratios(ratio(table)) for table in (word, rest))

    @classmethod
    def fit(cls, texts: pa.Array, labels: np.ndarray, weight: float = 1.0, **how) -> ClassModels:
        """Learn from texts labelled 0 or 1; `weight` is how much more often label 1 is among them than elsewhere."""
        found, at = [], 0
        for chunk in chunks(texts):
            before, word, first = _bigrams(chunk)
            found.append(pd.DataFrame({"text": np.repeat(np.arange(len(first) - 1) + at, np.diff(first)), "before": before, "word": word}))
            at += len(first) - 1
        counts = pd.concat([*found, pd.DataFrame({"text": [], "before": [], "word": []}).astype({"text": int, "before": np.uint64, "word": np.uint64})])
        counts = counts.drop_duplicates()
        counts["label"] = np.asarray(labels, int)[counts["text"]]
        held = np.arange(len(labels)) % CALIBRATION == 0
        model = cls(counts[~held[counts["text"]]], **how)
        model.calibrate(model.evidence(texts)[held], np.asarray(labels)[held], weight)
        return model

    def calibrate(self, evidence: np.ndarray, labels: np.ndarray, weight: float) -> None:
        """Choose slope and offset of the score by logistic regression, drawn slightly to a plain guess."""
        spread = float(np.std(evidence)) if evidence.any() else 1.0
        spread = spread or 1.0
        x = np.column_stack([evidence / spread, np.ones(len(evidence))])
        at, pull = np.zeros(2), np.diag([0.01, 0.01])
        for _ in range(50):
            chance = 1 / (1 + np.exp(-np.clip(x @ at, -30, 30)))
            bend = x.T @ (x * (chance * (1 - chance))[:, None]) + pull
            step = np.linalg.solve(bend, x.T @ (labels - chance) - pull @ at)
            at += step / max(1.0, np.abs(step).max())
        self.slope, self.offset = float(at[0]) / spread, float(at[1] - np.log(weight))

    def evidence(self, texts: pa.Array) -> np.ndarray:
        """The log-likelihood ratio per word of each text."""
        out = [np.zeros(0)]
        for chunk in chunks(texts):
            before, word, first = _bigrams(chunk)
            ratio, known = self.pairs.of(_pair(before, word))
            ratio = np.where(known, ratio, self.rests.of(before)[0] + self.words.of(word)[0]).astype(np.float64)
            ratio = np.sign(ratio) * np.maximum(np.abs(ratio) - self.margin, 0)
            out.append(sums(ratio, first) / np.maximum(np.diff(first), 1))
        return np.concatenate(out)

    def scores(self, texts: pa.Array) -> np.ndarray:
        """The probability of label 1 for each text."""
        return 1 / (1 + np.exp(-np.clip(self.slope * self.evidence(texts) + self.offset, -500, 500)))


def learn(docs: DataFrame, labels: DataFrame, label: str, doc_id: str = "doc_id", text: str = "text",
          sample: int = SAMPLE, sample_bytes: int = SAMPLE_BYTES) -> ClassModels:
    """Fit on up to `sample` texts and `sample_bytes` of each label, chosen by hash, so a rerun takes the same.

    Rows with a null id, text or label teach nothing. An id with several texts or labels teaches
    each; repeated rows count once. Without any labelled text all scores are 0.5.
    """
    known = labels.select(F.col(doc_id).alias("id"), F.col(label).cast("int").alias("label")).dropna().where("label in (0, 1)").distinct()
    texts = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text")).dropna()
    rows = (texts.select("id", F.xxhash64("id", "text").alias("key"), F.octet_length("text").cast("long").alias("size"))
            .join(known, "id").groupBy("label", "key").agg(F.min("size").alias("size")))
    shares = {r["label"]: r["count"] for r in rows.groupBy("label").count().collect()}
    chosen = None
    for one in (0, 1):  # an ordered limit keeps few rows in every task, and the sums run over those alone
        lowest = rows.where(F.col("label") == one).orderBy("key").limit(sample)
        lowest = lowest.withColumn("all", F.sum("size").over(Window.orderBy("key"))).where(F.col("all") <= sample_bytes)
        chosen = lowest if chosen is None else chosen.union(lowest)
    chosen = docs.sparkSession.createDataFrame(chosen.select("label", "key").collect(), "label int, key long")
    found = (texts.withColumn("key", F.xxhash64("id", "text")).join(F.broadcast(chosen), "key").groupBy("label", "key")
             .agg(F.first("text").alias("text")).orderBy("key", "label").toArrow())
    labels_found = found["label"].to_numpy()
    taken = np.maximum(np.bincount(labels_found, minlength=2), 1)
    weight = (taken[1] / taken[0]) / (max(shares.get(1, 1), 1) / max(shares.get(0, 1), 1))
    return ClassModels.fit(found["text"].combine_chunks(), labels_found, weight)


def with_scores(docs: DataFrame, model: ClassModels, text: str = "text", score: str = "score") -> DataFrame:
    """Add the model's probability of label 1; a column named as `score` is replaced."""
    kept = [c for c in docs.columns if c != score]
    at = kept.index(text)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(model.scores(batch.column(at)))], [*kept, score])

    return docs.select(*kept).mapInArrow(scored, T.StructType([*(docs.schema[c] for c in kept), T.StructField(score, T.DoubleType())]))
