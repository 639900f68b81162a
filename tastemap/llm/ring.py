"""Shards on a consistent-hash ring with virtual nodes and bounded loads.

Keys and the virtual nodes of each shard are hashed to places on a ring. A key belongs to
the next node clockwise. A shard takes no more rows than its capacity; the keys that are too
many for it go on clockwise to the next nodes whose shards have room. Capacities add up to
the number of rows and differ by one at most, so counts do as well. With another number of
shards, only the arcs of the new nodes and the overflow change places.

Rows are only counted by arc (a stretch between two nodes) on Spark; what goes on from each
arc is worked out from these counts, whose number is fixed by the nodes. A row then needs
its number within its arc to know its shard and its gapless slot there.

A null key is replaced by the hash of the row's other columns. Equal rows are dealt one by one.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tastemap.llm.text_arrays import mixed
from tastemap.llm.words import free_name

NODES = 128


def ring_nodes(shards: int, nodes: int = NODES) -> tuple[np.ndarray, np.ndarray]:
    """Places of all virtual nodes in clockwise order, as signed 64-bit integers, and their shards."""
    owner = np.repeat(np.arange(shards), nodes)
    seeds = owner.astype(np.uint64) * np.uint64(1 << 32) + np.tile(np.arange(nodes, dtype=np.uint64), shards)
    places = mixed(seeds + np.uint64(1)).view(np.int64)
    order = np.argsort(places, kind="stable")
    return places[order], owner[order]


def dealt(counts: list[int], owner: np.ndarray, shards: int) -> list[tuple[int, int, int, int, int]]:
    """Pieces (arc, first row, end row, shard, first slot) that put every row of every arc in a shard.

    Each shard first takes from its own arcs, in ring order, as far as its capacity goes.
    Then the rest of each arc walks on clockwise.
    """
    total = sum(counts)
    room = [total // shards + (s < total % shards) for s in range(shards)]
    used, pieces, rest = [0] * shards, [], []

    def take(arc: int, start: int, shard: int) -> int:
        n = min(counts[arc] - start, room[shard] - used[shard])
        if n:
            pieces.append((arc, start, start + n, shard, used[shard]))
            used[shard] += n
        return start + n

    for arc, shard in enumerate(owner):
        rest.append(take(arc, 0, int(shard)))
    for arc in range(len(owner)):
        step = arc
        while rest[arc] < counts[arc]:
            step = (step + 1) % len(owner)
            rest[arc] = take(arc, rest[arc], int(owner[step]))
    return pieces


def with_shards(docs: DataFrame, shards: int, key: str = "doc_id", nodes: int = NODES) -> DataFrame:
    """Add shard (0 to shards - 1) and slot (gapless from 0 in each shard) to each row.

    Columns of these names are replaced.
    """
    docs = docs.drop(*[c for c in ("shard", "slot") if c != key])
    places, owner = ring_nodes(shards, nodes)
    place, arc, row, piece = (free_name(docs, n) for n in ("place", "arc", "row", "piece"))
    others = [F.col(c) for c in docs.columns if c != key]
    hashed = F.when(F.col(key).isNotNull() | F.lit(not others), F.xxhash64(key)).otherwise(F.xxhash64(*(others or [F.lit(0)])))

    @F.pandas_udf("int")
    def next_node(at: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(places, at.to_numpy()) % len(places))

    placed = docs.withColumn(place, hashed).withColumn(arc, next_node(place))
    counts = [0] * len(places)
    for found in placed.groupBy(arc).count().collect():
        counts[found[0]] = found[1]
    pieces = docs.sparkSession.createDataFrame(dealt(counts, owner, shards), "arc int, start long, end long, shard int, slot long")
    pieces = pieces.select(F.struct("*").alias(piece))
    numbered = placed.withColumn(row, F.row_number().over(Window.partitionBy(arc).orderBy(place, key)) - 1)
    part = F.col(piece)
    here = (F.col(arc) == part["arc"]) & (F.col(row) >= part["start"]) & (F.col(row) < part["end"])
    return numbered.join(F.broadcast(pieces), here).select(
        *[F.col(c) for c in docs.columns], part["shard"].alias("shard"), (part["slot"] + F.col(row) - part["start"]).alias("slot"))
