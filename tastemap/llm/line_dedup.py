"""Removal of passages, sentences, lines and paragraphs that an earlier document already has.

Every unit of every text is normalised and hashed. The digests are grouped over all
documents: the unit that comes first by document rank and place stays, the others go.
Offsets are code points of the original text, end exclusive, so a removal can be traced or
undone.

Units are of two kinds. Sentences are units, and neighbours too short to be one are joined; a
line, paragraph or text of which something is still left over is a unit as a whole. Beside
them, runs of words are picked by their hashes alone, wherever they stand, so that every
passage of `passage` words that two texts share has a run picked in both, and the picked runs
leave no gap inside it.

Units of fewer than `min_words` words always stay; in scripts without spaces, two characters
count as a word. A null or empty text has no units, and a null rank comes last. Rows equal in
rank and text count as one document: they keep and lose the same units.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemap.llm.text_arrays import mixed, sequence_hashes
from tastemap.llm.words import free_name
from tastemap.session import cut_lineage

#: What ends a unit.
LINES, PARAGRAPHS = r"\n", r"\n[\x20\t\r]*\n"
#: Also cuts a line at its sentences, so that a passage is found behind other text in its line.
SENTENCES = r"\n|(?<=[.!?])[\x20\t]+|(?<=[。！？])"
#: White space and ASCII punctuation, which normalisation turns into one space.
BREAKS = re.compile(r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
#: First and last characters of scripts without spaces: Thai and Lao, Burmese, Khmer, kana, Chinese.
UNSPACED = [(0x0E00, 0x0EFF), (0x1000, 0x109F), (0x1780, 0x17FF), (0x3040, 0x30FF), (0x3400, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x3FFFF)]

_IN_WORD = np.array([not BREAKS.match(chr(c)) for c in range(128)] + [True])


class TextWords:
    """The words of a text in lower case, each hashed once; units are compared by the words they hold.

    A character of a script without spaces is a word here, and half a word of a unit's length.
    """

    def __init__(self, text: str):
        lower = text.lower()
        if len(lower) != len(text):
            lower = "".join(c.lower() if len(c.lower()) == 1 else c for c in text)
        codes = np.frombuffer(lower.encode("utf-32-le", "surrogatepass"), np.uint32)
        inside = np.concatenate([[False], _IN_WORD[np.minimum(codes, 128)], [False]])
        edge = inside[1:] != inside[:-1]
        begins = edge & inside[1:]
        self.runs, self.unspaced = begins.cumsum(), None  # how many begin up to each place
        if not text.isascii():
            alone = np.zeros(len(inside), bool)
            for first, last in UNSPACED:
                alone[1:-1] |= (codes >= first) & (codes <= last)
            if alone.any():
                self.unspaced = alone[1:].cumsum()
                edge |= alone[1:] | alone[:-1]
                begins = edge & inside[1:]
        self.starts, self.ends = np.flatnonzero(begins), np.flatnonzero(edge & inside[:-1])
        self.hashes = sequence_hashes(mixed(codes.astype(np.uint64) + np.uint64(1)), self.starts, self.ends)

    def length(self, start: int, stop: int) -> int:
        """The number of words of text[start:stop], which begins and ends between words."""
        if start == stop:
            return 0
        among = lambda counts: counts.item(stop - 1) - (counts.item(start - 1) if start else 0)
        return among(self.runs) + (among(self.unspaced) // 2 if self.unspaced is not None else 0)

    def digests(self, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """128 bits for the words of each (start, end), in two halves."""
        first, last = self.starts.searchsorted(places[:, 0]), self.starts.searchsorted(places[:, 1])
        return sequence_hashes(self.hashes, first, last), sequence_hashes(mixed(self.hashes + np.uint64(1)), first, last)


def spans(text: str, ends: re.Pattern, start: int, stop: int) -> Iterator[tuple[int, int]]:
    """Start and end of each part of text[start:stop], without what ends it."""
    for m in ends.finditer(text, start, stop):
        yield start, m.start()
        start = m.end()
    yield start, stop


def add_units(found: list[tuple[int, int]], text: str, words: TextWords, start: int, stop: int, levels: list[re.Pattern], least: int) -> int:
    """Add the units of text[start:stop] to `found`, and return how many words are in none."""
    if not levels:
        size = words.length(start, stop)
        if size < least:
            return size
        found.append((start, stop))
        return 0
    before, left, run = len(found), 0, (start, start, 0)
    for a, b in [*spans(text, levels[0], start, stop), (stop, stop)]:
        known = len(found)
        size = add_units(found, text, words, a, b, levels[1:], least) if a < b else 0
        if size:
            run = (run[0] if run[2] else a, b, run[2] + size)
        elif run[2] and (len(found) > known or a == stop):
            if run[2] >= least:
                found.append(run[:2])
            else:
                left += run[2]
            run = (b, b, 0)
    if left and len(found) > before:
        found.append((start, stop))
        return 0
    return left


def picked_runs(words: TextWords, passage: int) -> Iterator[tuple[int, int]]:
    """Start and end of runs of half a passage and one word, at least one in each passage.

    Of all runs that begin close together the one of least hash is picked, so the choice
    depends on the words of the passage alone.
    """
    size, n = passage // 2 + 1, len(words.hashes)
    if n < passage:
        return
    first = np.arange(n - size + 1)
    runs = sequence_hashes(words.hashes, first, first + size)
    near = np.lib.stride_tricks.sliding_window_view(runs, passage - size + 1)
    picks = np.unique(near.argmin(1) + np.arange(len(near)))
    last = None
    for pick, after in zip(picks.tolist(), [*picks[1:].tolist(), n]):
        if last is None or runs[pick] != runs[last] or after - last > size:  # one word over and over needs no run at each place
            last = pick
            yield int(words.starts[pick]), int(words.ends[pick + size - 1])


def unit_digests(docs: DataFrame, rank: str = "doc_id", text: str = "text", ends: str = SENTENCES, min_words: int = 5, passage: int = 50) -> DataFrame:
    """One row for each unit that is long enough: rank, copy, start, end, and a digest in two halves, low and high."""
    above = {PARAGRAPHS: [], LINES: [PARAGRAPHS]}.get(ends, [PARAGRAPHS, LINES])
    levels = [re.compile(level) for level in [*above, ends]]

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, places, found = [], [np.zeros((0, 2), np.int64)], [np.zeros((2, 0), np.uint64)]
            for row, whole in enumerate(batch.column("text")):
                whole, units = whole.as_py(), []
                if not whole:
                    continue
                words = TextWords(whole)
                add_units(units, whole, words, 0, len(whole), levels, min_words)
                units = np.array(list(dict.fromkeys([*units, *picked_runs(words, passage)])), np.int64).reshape(-1, 2)
                rows.append((row, len(units)))
                places.append(units)
                found.append(np.stack(words.digests(units)))
            at = np.repeat(*np.array(rows, np.int64).reshape(-1, 2).T)
            kept = batch.select(["rank", "copy"]).take(pa.array(at))
            numbers = [*np.concatenate(places).T, *np.concatenate(found, 1).view(np.int64)]
            yield pa.RecordBatch.from_arrays([*kept.columns, *(pa.array(np.ascontiguousarray(x)) for x in numbers)],
                                             ["rank", "copy", "start", "end", "low", "high"])

    kind = docs.schema[rank].dataType.simpleString()
    given = docs.select(F.col(rank).alias("rank"), F.xxhash64(text).alias("copy"), F.col(text).alias("text"))
    return given.mapInArrow(digests, f"rank {kind}, copy long, start long, end long, low long, high long")


def repeated_units(docs: DataFrame, rank: str = "doc_id", text: str = "text", **how) -> DataFrame:
    """The units to remove: rank, copy, start, end, and the rank of the document that keeps its own.

    Half digests are counted first, so that only units which occur again are handled with their
    places. Counts and the first unit of each digest are found by every task over its own rows
    before any are shuffled, so a line that a third of all documents share costs no more. A
    unit that overlaps the first one in the same text is a part of it and stays.
    """
    found = unit_digests(docs, rank, text, **how)
    again = found.groupBy("low").agg(F.count("*").alias("n")).where("n > 1").select("low")
    found = cut_lineage(found.join(again, "low", "left_semi"))
    place = F.struct(F.col("rank").isNull().alias("last"), "rank", "copy", "start", "end")
    firsts = found.groupBy("low", "high").agg(F.min(place).alias("first"), F.count("*").alias("n")).where("n > 1")
    own = F.col("rank").eqNullSafe(F.col("first.rank")) & (F.col("copy") == F.col("first.copy"))
    return (found.join(firsts, ["low", "high"]).where(~(own & (F.col("start") < F.col("first.end"))))
            .select("rank", "copy", "start", "end", F.col("first.rank").alias("first_rank")).distinct())


def apart(units: list) -> list[tuple]:
    """(start, end, first_rank) of what the units cover, in order and without overlaps."""
    out = []
    for unit in sorted(units, key=lambda u: (u["start"], -u["end"])):
        start, end, first = unit["start"], unit["end"], unit["first_rank"]
        if out and end <= out[-1][1]:
            continue
        if out and start <= out[-1][1]:
            if first == out[-1][2]:
                out[-1] = (out[-1][0], end, first)
                continue
            start = out[-1][1]
        out.append((start, end, first))
    return out


def without_repeats(docs: DataFrame, rank: str = "doc_id", text: str = "text", removed: str = "removed", **how) -> DataFrame:
    """`docs` with the repeated units cut out of `text`, and their original spans in `removed`.

    `removed` is an array of (start, end, first_rank) without overlaps, null where nothing was removed. A
    removed unit goes with the line end or space that follows it. A column of that name is replaced.
    """
    docs = docs.drop(removed) if removed not in (rank, text) else docs
    kind = docs.schema[rank].dataType.simpleString()
    merged = F.udf(apart, f"array<struct<start:bigint,end:bigint,first_rank:{kind}>>", useArrow=True)
    gone = (repeated_units(docs, rank, text, **how).groupBy("rank", "copy")
            .agg(F.collect_list(F.struct("start", "end", "first_rank")).alias("gone")).withColumn("gone", merged("gone")))
    copy, key_rank, key_copy, spans_gone = (free_name(docs, n) for n in ("copy", "key_rank", "key_copy", "gone"))
    joined = docs.withColumn(copy, F.xxhash64(text)).join(
        gone.select(F.col("rank").alias(key_rank), F.col("copy").alias(key_copy), F.col("gone").alias(spans_gone)),
        F.col(rank).eqNullSafe(F.col(key_rank)) & (F.col(copy) == F.col(key_copy)), "left")

    @F.udf("string", useArrow=True)
    def cut(whole, spans):
        if not spans:
            return whole
        kept, at = [], 0
        for span in spans:
            kept.append(whole[at:span["start"]])
            at = span["end"] + (whole[span["end"]:span["end"] + 1] in ("\n", " "))
        return "".join(kept) + whole[at:]

    columns = [cut(F.col(text), F.col(spans_gone)).alias(c) if c == text else F.col(c) for c in docs.columns]
    return joined.select(*columns, F.col(spans_gone).alias(removed))
