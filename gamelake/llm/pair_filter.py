"""A filter of fixed size that tells which pairs of words a table may hold.

Tasks that read texts use it to leave out expressions that can't matter, before
these are shuffled. It never rules out a pair of the table. The fuller it is, the
more others it lets through, which an exact join must drop.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bits of the filter, which goes to every task: 8 MB.
CELLS = 1 << 26
_SHIFT = np.uint64(64 - CELLS.bit_length() + 1)


def hashes(words: Iterable[str], scope: str = "") -> np.ndarray:
    """A hash of every word, different for each scope."""
    seed = xxhash.xxh32_intdigest(scope)
    return np.array([xxhash.xxh64_intdigest(w, seed) for w in words], dtype=np.uint64)


def cells(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Cells that pairs of words fall in, from the hashes of the words."""
    mixed = (first * np.uint64(0x9E3779B97F4A7C15)) ^ second
    return ((mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)) >> _SHIFT


def holds(pairs: np.ndarray, first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Whether the filter may hold each pair, given the hashes of its words."""
    at = cells(first, second)
    return (pairs[at >> np.uint64(6)] >> (at & np.uint64(63))) & np.uint64(1) == 1


def filter_of(table: DataFrame) -> np.ndarray:
    """The filter for the pairs in `table` (scope, first, second: string)."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = zip(*(c.to_pylist() for c in batch.columns), strict=True)
            words = np.array([hashes(pair, scope) for scope, *pair in rows], dtype=np.uint64).reshape(-1, 2)
            at = cells(words[:, 0], words[:, 1])
            bits = np.uint64(1) << (at & np.uint64(63))
            columns = [pa.array((at >> np.uint64(6)).view(np.int64)), pa.array(bits.view(np.int64))]
            yield pa.RecordBatch.from_arrays(columns, ["block", "bits"])

    made = table.select("scope", "first", "second").mapInArrow(run, "block long, bits long")
    blocks = made.groupBy("block").agg(F.bit_or("bits").alias("bits")).toPandas()
    found = np.zeros(CELLS // 64, dtype=np.uint64)
    found[blocks["block"].to_numpy(np.int64)] = blocks["bits"].to_numpy(np.int64).view(np.uint64)
    return found
