"""Bloom filters of one fixed size for thinning rows before a join.

The filter's bits are set by a Spark aggregation, so the driver receives a
fixed number of bytes however many keys there are.  Keys that pass must still
be joined: a filter only lets through too much, never too little.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bits of a filter (2 MB).
BITS = 1 << 24

PROBES = 3

#: Bits in each row of Spark's bitmap aggregation.
_ROW_BITS = 32768


def _probes(key: Column) -> Column:
    """Bit numbers, from 1, of a 64-bit key: three stretches of its bits."""
    return F.array(*[F.shiftrightunsigned(key, 20 * k).bitwiseAND(BITS - 1) + 1 for k in range(PROBES)])


def bloom_filter(keys: DataFrame) -> np.ndarray:
    """Filter over the single BIGINT column of ``keys``, as bytes."""
    rows = (keys.select(F.explode(_probes(F.col(keys.columns[0]))).alias("bit"))
            .groupBy(F.bitmap_bucket_number("bit").alias("bucket"))
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position("bit")).alias("bits")).collect())
    table = np.zeros((BITS // _ROW_BITS, _ROW_BITS // 8), np.uint8)
    for row in rows:
        table[row["bucket"] - 1] = np.frombuffer(row["bits"], np.uint8)
    return table.ravel()


def may_contain(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Places of the keys (unsigned 64-bit) that the filter lets through."""
    places = np.arange(len(keys))
    for k in range(PROBES):
        bits = (keys[places] >> np.uint64(20 * k)).astype(np.uint32) & np.uint32(BITS - 1)
        places = places[(table[bits >> 3] >> (bits & 7).astype(np.uint8)) & 1 == 1]
    return places
