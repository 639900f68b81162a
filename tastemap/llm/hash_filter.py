"""A small table that tells, for nearly all 64-bit hashes, that a set does not hold them (a Bloom filter)."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bits of a hash from which each probe is read, and the size of the largest table: 2 ** 28 bits or 32 MB.
PROBES = (0, 12, 24, 36)
MOST = 28


class HashFilter:
    """Holds every hash of the one column of `hashes`, and others rarely; large sets only make it less exact.

    The table has at least 64 bits a hash, up to its bounded size, and is put together by Spark.
    """

    def __init__(self, hashes: DataFrame):
        size = min(hashes.count().bit_length() + 6, MOST)
        self.last = np.uint64((1 << size) - 1)
        (name,) = hashes.columns
        places = hashes.select(F.explode(F.array(*[F.shiftrightunsigned(name, probe).bitwiseAND((1 << size) - 1) for probe in PROBES])).alias("place"))
        bit = F.call_function("shiftleft", F.lit(1).cast("long"), (F.col("place") % 64).cast("int"))
        table = places.groupBy(F.shiftright("place", 6).alias("at")).agg(F.bit_or(bit).alias("bits")).toArrow()
        self.table = np.zeros(1 << size - 6, np.uint64)
        self.table[table["at"].to_numpy()] = table["bits"].to_numpy().view(np.uint64)

    def places(self, hashes: np.ndarray) -> np.ndarray:
        """Where `hashes` has a value that the set may hold."""
        left = np.arange(len(hashes))
        for probe in PROBES:
            at = hashes[left] >> np.uint64(probe) & self.last
            left = left[(self.table[at >> np.uint64(6)] >> (at & np.uint64(63)) & np.uint64(1)).astype(bool)]
        return left
