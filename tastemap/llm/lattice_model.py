"""Likelihood of texts under a unigram model that sums over all ways to cut a word in pieces.

The pieces and their first scores come from an existing public vocabulary. A word is a
lattice of pieces; the forward recursion adds up, in log space, all paths through it. Words
of the training texts are long pieces of their own, with their counts, discounted by what
the counts of rare words suggest. What the discount frees goes to the short pieces, so every
text has a probability:

    P(word) = (count - discount) / N + (discount * V / N) * sum over cuts of the pieces' product

N and V count all and distinct training tokens. The short pieces are learned from the distinct
training words by expectation-maximisation. A text is its words, in lower case, and one end;
its probability is the product of theirs. A null text is empty: its only token is the end.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastemap.llm.text_arrays import SPACES, Words, byte_map, chunks, range_hashes, sums
from tastemap.session import cut_lineage

#: The most frequent words are sent to every task; the scores of all others are joined.
FREQUENT = 100_000
#: Longer pieces, mostly runs of one sign, are left out of the vocabulary.
LONGEST = 16

_TABLE = byte_map()


def read_pieces(ranks_file: str) -> tuple[list[bytes], np.ndarray]:
    """Lower-case pieces of a byte-level vocabulary, and weights that fall with their ranks."""
    with open(ranks_file, "rb") as f:
        ranks = [(base64.b64decode(piece), int(rank)) for piece, rank in map(bytes.split, f)]
    fit = [(p, r) for p, r in ranks if len(p) <= LONGEST and p == p.lower() and not set(p[1:]) & set(SPACES) and (p[:1] == b" " or p[0] not in SPACES)]
    return [p for p, _ in fit], np.array([1 / (r + 1) for _, r in fit])


class Pieces:
    """Pieces with log probabilities: those that begin a word, with a space, and those inside one.

    Each of the two groups adds up to 1; the second includes the end of the word.
    """

    def __init__(self, pieces: list[bytes], weights: np.ndarray):
        ends = np.cumsum([len(p) for p in pieces])
        keys = range_hashes(np.frombuffer(b"".join(pieces), np.uint8), np.concatenate([[0], ends[:-1]]), ends)
        order = np.argsort(keys)
        self.keys, self.first = keys[order], np.array([p[:1] == b" " for p in pieces] + [False])[np.append(order, len(order))]
        self.update(np.append(weights[order], weights.sum() / 4))

    def update(self, weights: np.ndarray) -> None:
        """Take new weights of the pieces, in the order of `keys`, and of the end of a word."""
        weights = weights + 1e-3 * weights.mean()
        self.logs = np.log(weights / np.where(self.first, weights[self.first].sum(), weights[~self.first].sum()))

    def _found(self, data: np.ndarray, size: int) -> np.ndarray:
        """piece[w, j, k]: what ends before place j + 1 of word w and is k + 1 long; -1 for none."""
        count = len(data) // size
        ends = np.repeat(np.arange(1, size + 1), LONGEST)
        begins = ends - np.tile(np.arange(1, LONGEST + 1), size)
        base = np.arange(count)[:, None] * size
        inside = np.maximum(begins, 0)
        keys = range_hashes(data, (base + inside).ravel(), (base + ends).ravel())
        piece = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        fits = (self.keys[piece] == keys) & np.tile(begins >= 0, count)
        return np.where(fits, piece, -1).reshape(count, size, LONGEST)

    def forward(self, words: list[bytes], counts: np.ndarray | None = None) -> np.ndarray:
        """The log probability of each word, all of one length, over all cuts.

        With `counts`, the expected uses of each piece in these words are added to it.
        """
        size = len(words[0]) + 1
        data = np.frombuffer(b"".join(b" " + w for w in words), np.uint8)
        piece = self._found(data, size)
        logs = np.where(piece >= 0, self.logs[piece], -np.inf)
        to = np.full((len(words), size + LONGEST), -np.inf)  # to[:, LONGEST - 1 + j]: all paths to place j
        to[:, LONGEST - 1] = 0
        for j in range(size):
            to[:, LONGEST + j] = np.logaddexp.reduce(to[:, j:j + LONGEST][:, ::-1] + logs[:, j], axis=1)
        total = to[:, -1]
        if counts is not None:
            back = np.full((len(words), size + LONGEST), -np.inf)  # back[:, j]: all paths on from place j
            back[:, size] = 0
            step = np.arange(LONGEST)
            for j in range(size - 1, -1, -1):
                reach = np.minimum(j + step, size - 1)
                on = np.where(j + step < size, logs[:, reach, step], -np.inf)
                back[:, j] = np.logaddexp.reduce(on + back[:, j + 1:j + 1 + LONGEST], axis=1)
            ends = np.arange(size)[:, None]
            before = to[:, LONGEST - 1 + ends - step]
            used = np.exp(before + logs + back[:, ends + 1] - total[:, None, None])
            counts += np.bincount(piece[piece >= 0], used[piece >= 0], len(counts))
            counts[-1] += len(words)
        return total + self.logs[-1]

    def scores(self, words: list[bytes], counts: np.ndarray | None = None) -> np.ndarray:
        """As `forward`, for words of any lengths."""
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        out = np.zeros(len(words))
        for size in np.unique(sizes):
            same = np.flatnonzero(sizes == size)
            most = max(1, 20_000 // (int(size) + 1))
            for k in range(0, len(same), most):
                out[same[k:k + most]] = self.forward([words[i] for i in same[k:k + most]], counts)
        return out


def word_counts(docs: DataFrame) -> DataFrame:
    """(key, word, n) of every word in (text, learn); n counts it in rows where `learn` is true."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            learn, tables = batch.column("learn").to_numpy(zero_copy_only=False), []
            for chunk in chunks(batch.column("text")):
                words = Words(chunk, _TABLE)
                keys, first, at = np.unique(words.hashes, return_index=True, return_inverse=True)
                n = np.bincount(at, np.repeat(learn[chunk.rows], np.diff(words.first)), len(keys)).astype(np.int64)
                raw = words.data.tobytes()
                found = [raw[i:j] for i, j in zip(words.starts[first].tolist(), words.ends[first].tolist())]
                tables.append(pa.table({"key": keys.view(np.int64), "word": pa.array(found, pa.binary()), "n": n}))
            if tables:
                whole = pa.concat_tables(tables).group_by("key", use_threads=False).aggregate([("word", "first"), ("n", "sum")])
                yield from whole.select(["key", "word_first", "n_sum"]).rename_columns(["key", "word", "n"]).to_batches()

    return docs.select("text", "learn").mapInArrow(counted, "key long, word binary, n long").groupBy("key").agg(F.first("word").alias("word"), F.sum("n").alias("n"))


def fitted(pieces: Pieces, words: DataFrame) -> Pieces:
    """The pieces with the weights that they have, on average, in the distinct training words."""
    def used(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(pieces.logs))
        for batch in batches:
            pieces.scores(batch.column("word").to_pylist(), counts)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(counts))), pa.array(counts)], ["piece", "n"])

    sums = words.where("n > 0").select("word").mapInArrow(used, "piece long, n double").groupBy("piece").agg(F.sum("n").alias("n")).toArrow()
    weights = np.zeros(len(pieces.logs))
    weights[sums["piece"].to_numpy()] = sums["n"].to_numpy()
    if weights.any():
        pieces.update(weights)
    return pieces


def score_texts(docs: DataFrame, learn: Column, ranks_file: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(id, n_tokens, n_known, train_tokens, base_score, score) of each row of `docs`.

    Rows where `learn` is true are the training texts. `score` is the log10 probability under
    the model, `base_score` that under word counts with one added to each. Words are told
    apart by hashes of 64 bits.
    """
    given = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text"), F.coalesce(learn, F.lit(False)).alias("learn"))
    words = cut_lineage(word_counts(given))
    seen = words.where("n > 0").agg(F.count("*"), F.sum("n"), F.count_if(F.col("n") == 1), F.count_if(F.col("n") == 2)).first()
    texts = given.where("learn").count()
    kinds, total = seen[0] + (texts > 0), (seen[1] or 0) + texts
    discount = min(max(seen[2] / max(seen[2] + 2 * seen[3], 1), 0.1), 0.9)
    free, end = (discount * max(seen[0], 1) / total, texts / total) if total else (0.5, 0.5)
    pieces = fitted(Pieces(*read_pieces(ranks_file)), words)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n = batch.column("n").to_numpy()
            spelled = np.log(free) + pieces.scores(batch.column("word").to_pylist())
            counted = np.log(np.maximum(n - discount, 1e-300) / max(total, 1))
            yield pa.RecordBatch.from_arrays([batch.column("key"), batch.column("n"), pa.array(np.logaddexp(spelled, counted) / np.log(10))], ["key", "n", "log"])

    model = cut_lineage(words.mapInArrow(scored, "key long, n long, log double"))
    top = model.orderBy(F.desc("n"), "key").limit(FREQUENT).toArrow()
    order = np.argsort(top["key"].to_numpy().view(np.uint64))
    frequent = docs.sparkSession.sparkContext.broadcast(tuple(top[c].to_numpy()[order] for c in ("key", "n", "log")))

    def looked_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A row for each word that is not frequent; the first of a text has the sums of its others."""
        keys, counts, logs = frequent.value
        keys = np.append(keys.view(np.uint64), np.uint64(0))
        counts, logs = np.append(counts, 0), np.append(logs, 0.0)
        known, base = (counts > 0).astype(np.int64), np.log10(counts + 1)
        base[-1] = 0
        for batch in batches:
            for chunk in chunks(batch.column("text")):
                found = Words(chunk, _TABLE)
                at = np.searchsorted(keys[:-1], found.hashes)
                rare = keys[at] != found.hashes
                at[rare] = len(keys) - 1
                bounds = np.concatenate([[0], np.cumsum(rare)])[found.first]
                n = np.diff(bounds)
                rows = np.repeat(np.arange(len(n)), np.maximum(n, 1))
                leads = np.concatenate([[True], rows[1:] != rows[:-1]])
                word = np.zeros(len(rows), np.int64)
                none = np.repeat(n == 0, np.maximum(n, 1))
                word[~none] = found.hashes[rare].view(np.int64)
                part = batch.slice(chunk.rows.start, len(n))
                lead = lambda values: pa.array(np.where(leads, values[rows], 0))
                yield pa.RecordBatch.from_arrays([
                    part.column("doc").take(pa.array(rows)), pa.array(word, mask=none), part.column("id").take(pa.array(rows, mask=~leads)),
                    pa.array(leads.astype(np.int64)), lead(np.diff(found.first)), lead(sums(known[at], found.first)),
                    lead(sums(base[at], found.first)), lead(sums(logs[at], found.first))], ["doc", "key", "id", "rows", "n", "known", "base", "log"])

    kind = docs.schema[doc_id].dataType.simpleString()
    parts = given.select(F.xxhash64("id", "text").alias("doc"), "id", "text").mapInArrow(
        looked_up, f"doc long, key long, id {kind}, rows long, n long, known long, base double, log double")
    rare = model.select("key", (F.col("n") > 0).cast("long").alias("_known"), F.log10(F.col("n") + 1).alias("_base"), F.col("log").alias("_log"))
    plus = lambda c: F.sum(F.col(c) + F.coalesce(f"_{c}", F.lit(0))).alias(c)
    sums_ = parts.join(rare, "key", "left").groupBy("doc").agg(F.max("id").alias("id"), F.sum("rows").alias("rows"), F.sum("n").alias("n"), *map(plus, ("known", "base", "log")))
    # rows equal in id and text were added up together
    each = sums_.withColumn("row", F.explode(F.sequence(F.lit(1), F.col("rows"))))
    tokens = (F.col("n") / F.col("rows")).cast("long") + 1
    return each.select(
        "id", tokens.alias("n_tokens"), ((F.col("known") / F.col("rows")).cast("long") + int(texts > 0)).alias("n_known"), F.lit(total).cast("long").alias("train_tokens"),
        (F.col("base") / F.col("rows") + float(np.log10(texts + 1)) - tokens * float(np.log10(total + kinds + 1))).alias("base_score"),
        (F.col("log") / F.col("rows") + float(np.log10(end))).alias("score"))
