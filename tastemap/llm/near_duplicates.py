"""Near-duplicate documents by circulant MinHash, banding and exact verification.

A document is the set of its distinct word shingles. One permutation places the shingles on
a circle, and a second one, shifted by one place more each time, ranks them for every
coordinate of the signature. Documents that agree on all coordinates of a band are
candidates; links are confirmed on the full sets.

Work is kept in proportion to the input:

1. Equal sets are one class from the start, however many copies there are.
2. A set with more than a fifth of its shingles in no other candidate cannot reach a
   similarity of 0.8 with anything, so it leaves before any pair is looked at. The same holds
   for other thresholds.
3. What is left is put in clusters of candidates. Tasks compare clusters, or blocks of a large
   one, each with the cluster's first document, and return only links that join parts not joined
   yet, never all pairs. Copies of one text are joined by then, however many there are. Blocks
   are compared with each other only in large clusters that still have several parts.

A null or empty text has no shingles and is linked with nothing. A text of fewer words than a
shingle is one shingle. A row with a null id has a null component, and rows of equal id
count as one document, linked with all that one of them is linked with.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemap.llm.components import connected_components
from tastemap.llm.spread import spread_join
from tastemap.llm.text_arrays import Words, byte_map, chunks, mixed, shingles
from tastemap.session import cut_lineage

#: 32 bands of 4 coordinates miss a pair of similarity 0.8 once in twenty million times.
BANDS, ROWS = 32, 4
#: Shingles that one block of a cluster holds about, and one that is compared with other blocks.
BLOCK, LARGE_BLOCK = 100_000, 2_000_000

_TABLE = byte_map()


#: Odd factors of the two permutations: that which places shingles, and that which ranks places.
PLACING, RANKING = (0x85EBCA6B, 0xC2B2AE35), (0x7FEB352D, 0x846CA68B)


def _permuted(x: np.ndarray, factors: tuple[int, int]) -> np.ndarray:
    """A permutation of the 32-bit integers, in place."""
    x ^= x >> np.uint32(16)
    x *= np.uint32(factors[0])
    x ^= x >> np.uint32(15)
    x *= np.uint32(factors[1])
    x ^= x >> np.uint32(16)
    return x


def signatures(hashes: np.ndarray, starts: np.ndarray, size: int) -> np.ndarray:
    """`size` coordinates for each set; sets begin at `starts` and are not empty."""
    places = _permuted((hashes >> np.uint64(32)).astype(np.uint32), PLACING)
    return np.stack([np.minimum.reduceat(_permuted(places + np.uint32(shift), RANKING), starts) for shift in range(size)], 1)


def shingle_sets(texts: pa.Array, words: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each chunk of texts: the distinct shingles, set by set, and the bounds of the sets."""
    for chunk in chunks(texts):
        found = Words(chunk, _TABLE)
        runs, bounds = shingles(found.hashes, found.first, words)
        sets = [np.unique(runs[a:b]) for a, b in zip(bounds, bounds[1:])]
        yield np.concatenate(sets), np.concatenate([[0], np.cumsum([len(s) for s in sets])])


def _features(docs: DataFrame, words: int, bands: int, rows: int) -> DataFrame:
    """(id, n, low, high, bands): the set's size, a digest of 128 bits, and its band hashes."""
    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for flat, bounds in shingle_sets(batch.column("text"), words):
                n = np.diff(bounds)
                full = n > 0
                low, high, bucket = np.zeros(len(n), np.int64), np.zeros(len(n), np.int64), np.zeros((len(n), bands), np.int64)
                if full.any():
                    starts = bounds[:-1][full]
                    low[full] = np.add.reduceat(flat, starts).view(np.int64)
                    high[full] = np.add.reduceat(mixed(flat + np.uint64(1)), starts).view(np.int64)
                    signature = signatures(flat, starts, bands * rows).reshape(-1, bands, rows).astype(np.uint64)
                    code = np.zeros(signature.shape[:2], np.uint64)
                    for row in range(rows):
                        code = mixed(code * np.uint64(3) + signature[:, :, row])
                    bucket[full] = code.view(np.int64)
                lists = pa.ListArray.from_arrays(pa.array(np.arange(len(n) + 1, dtype=np.int32) * bands), pa.array(bucket.ravel()))
                yield pa.RecordBatch.from_arrays([batch.column("id")[at:at + len(n)], pa.array(n), pa.array(low), pa.array(high), lists],
                                                 ["id", "n", "low", "high", "bands"])
                at += len(n)

    return docs.mapInArrow(measured, "id long, n long, low long, high long, bands array<long>")


def _sets(docs: DataFrame, words: int) -> DataFrame:
    """(id, shingles) of each text."""
    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for flat, bounds in shingle_sets(batch.column("text"), words):
                lists = pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(flat.view(np.int64)))
                yield pa.RecordBatch.from_arrays([batch.column("id")[at:at + len(lists)], lists], ["id", "shingles"])
                at += len(lists)

    return docs.mapInArrow(listed, "id long, shingles array<long>")


def joining_links(ids: np.ndarray, sets: list[np.ndarray], side: np.ndarray, part: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Links between sets with 100 * intersection >= percent * union that join separate parts.

    `part` numbers what is joined already. Where there are two sides, only links between them are
    looked for. Sets are taken by size, and each meets the next ones as long as their size allows a link.
    If nothing was joined before, each set is returned with the least id of its part instead, which
    joins the same parts and leaves less to do for whoever follows the links.
    """
    order = np.argsort([len(s) for s in sets], kind="stable")
    ids, side, part, sets = ids[order], side[order], part[order], [sets[i] for i in order]
    size = np.array([len(s) for s in sets])
    starts = np.concatenate([[0], np.cumsum(size)])
    _, flat = np.unique(np.concatenate(sets), return_inverse=True)
    mark, links = np.zeros(flat.max() + 1, bool), []
    both, fresh = len(set(side)) > 1, len(set(part)) == len(part)
    for i in range(len(sets) - 1):
        end = int(np.searchsorted(size, size[i] * 100 // percent, "right"))
        apart = part[i + 1:end] != part[i]
        if both:
            apart &= side[i + 1:end] != side[i]
        if not apart.any():
            continue
        own = flat[starts[i]:starts[i + 1]]
        mark[own] = True
        shared = np.add.reduceat(mark[flat[starts[i + 1]:starts[end]]], starts[i + 1:end] - starts[i + 1], dtype=np.int64)
        mark[own] = False
        linked = apart & (100 * shared >= percent * (size[i] + size[i + 1:end] - shared))
        for j in np.flatnonzero(linked) + i + 1:
            if part[j] != part[i]:
                links.append((int(ids[i]), int(ids[j])))
                part[part == part[j]] = part[i]
    if fresh:
        least = pd.Series(ids).groupby(part).transform("min").to_numpy()
        return list(zip(ids[ids != least].tolist(), least[ids != least].tolist()))
    return links


def _in_blocks(clusters: DataFrame, size: int) -> DataFrame:
    """Add the number of blocks of each row's cluster, and the row's own block, to (cluster, id, n)."""
    sizes = clusters.groupBy("cluster").agg(F.ceil(F.sum("n") / size).cast("int").alias("blocks"))
    return spread_join(clusters, sizes, ["cluster"], "id").withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))


def _compared(rows: DataFrame, group: list[str], percent: int) -> DataFrame:
    """Links (a, b) inside each group of rows with id, shingles, block and part."""
    def compared(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        sets = [np.asarray(s, np.int64) for s in rows["shingles"]]
        return pd.DataFrame(joining_links(rows["id"].to_numpy(), sets, rows["block"].to_numpy(), rows["part"].to_numpy(copy=True), percent), columns=["a", "b"], dtype="int64")

    return rows.select(*group, "id", "shingles", "block", "part").groupBy(*group).applyInPandas(compared, "a long, b long")


def _linked(clusters: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """(node, component) of the links inside each cluster of (cluster, id), with the shingles of each id in `sets`."""
    dealt = cut_lineage(_in_blocks(clusters.join(sets.select("id", F.size("shingles").alias("n")), "id"), BLOCK))
    every = F.when(F.col("id") == F.col("cluster"), F.sequence(F.lit(0), F.col("blocks") - 1)).otherwise(F.array("block"))
    rows = dealt.select("cluster", "id", F.explode(every).alias("group"), F.lit(0).alias("block"), F.col("id").alias("part"))
    links = cut_lineage(_compared(sets.join(rows, "id"), ["cluster", "group"], percent))
    joined = connected_components(links)
    large = (dealt.where("blocks > 1").join(joined, F.col("id") == F.col("node"), "left")
             .select("cluster", "id", "n", F.coalesce("component", "id").alias("part")))
    apart = large.groupBy("cluster").agg(F.min("part").alias("least"), F.max("part").alias("most")).where("least < most").select("cluster")
    still = cut_lineage(spread_join(large, apart, ["cluster"], "id"))
    if still.isEmpty():
        return joined
    rows = _in_blocks(still, LARGE_BLOCK).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    rows = rows.withColumns({"first": F.least("block", "other"), "second": F.greatest("block", "other")})
    return connected_components(links.union(_compared(sets.join(rows, "id"), ["cluster", "first", "second"], percent)))


def with_components(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", words: int = 5, percent: int = 80,
                    bands: int = BANDS, rows: int = ROWS) -> DataFrame:
    """(id, n_shingles, component_id) for each row of `docs`; ids are integers.

    `component_id` is the least id that links lead to, the own one included.
    """
    given = docs.select(F.col(doc_id).cast("long").alias("id"), F.col(text).alias("text"))
    found = cut_lineage(_features(given, words, bands, rows))
    classes = cut_lineage(found.where("n > 0 and id is not null").groupBy("low", "high", "n").agg(F.min("id").alias("id"), F.first("bands").alias("bands")))

    entries = classes.select("id", F.posexplode("bands").alias("band", "bucket"))
    shared = entries.groupBy("band", "bucket").agg(F.min("id").alias("least"), F.max("id").alias("most")).where("least < most")
    candidates = cut_lineage(entries.join(shared, ["band", "bucket"]).select("id").distinct())
    sets = cut_lineage(_sets(given.join(candidates, "id"), words))
    alone = (sets.select("id", F.explode("shingles").alias("shingle")).groupBy("shingle").agg(F.min("id").alias("id"), F.max("id").alias("other"))
             .where("id = other").groupBy("id").agg(F.count("*").alias("own")))
    live = cut_lineage(sets.join(alone, "id", "left").where(F.coalesce("own", F.lit(0)) * 100 <= (100 - percent) * F.size("shingles")).select("id"))

    entries = entries.join(live, "id")
    shared = entries.groupBy("band", "bucket").agg(F.min("id").alias("least"), F.max("id").alias("most")).where("least < most")
    near = entries.join(shared, ["band", "bucket"]).select(F.col("id").alias("a"), F.col("least").alias("b"))
    clusters = connected_components(near).select(F.col("node").alias("id"), F.col("component").alias("cluster"))
    components = _linked(clusters, sets, percent).select(F.col("node").alias("id"), "component")
    named = classes.join(components, "id", "left").select("low", "high", "n", F.coalesce("component", "id").alias("component"))
    rows = spread_join(found.where("id is not null"), named, ["low", "high", "n"], "id", "left")
    return (rows.select("id", F.col("n").alias("n_shingles"), F.coalesce("component", "id").alias("component_id"))
            .union(found.where("id is null").select("id", "n", "id")))
