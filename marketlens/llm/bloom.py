"""Bloom filters of hashes, built on the executors and broadcast.

A filter has 16 bits per row, between 2**16 and 2**29 bits (64 MB). Beyond
that size it lets more rows through than it must, but it never misses one, so
callers that check what passes stay exact at any size.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PROBES = 4
MOST_BITS = 1 << 29
_SLICE = 1 << 16


def _positions(hashes: np.ndarray, bits: int, probes: int) -> np.ndarray:
    """The bits of each hash, one row per hash; ``bits`` is a power of two."""
    low, high = hashes & np.uint64(0xFFFFFFFF), (hashes >> np.uint64(32)) | np.uint64(1)
    steps = np.arange(probes, dtype=np.uint64)
    return ((low[:, None] + steps * high[:, None]) & np.uint64(bits - 1)).astype(np.int64)


def hash_filter(hashes: DataFrame, rows: int, times: int = 1, probes: int = PROBES) -> Callable[[Column], Column]:
    """A test for hashes that occur at least ``times`` (1 or 2) times.

    ``hashes`` has one column of type long and about ``rows`` rows. The test
    is true for each such hash, and for few others: with two, every bit of a
    repeated hash is set twice, so a bit set once rules the hash out. Two
    ``probes`` instead of four halve the work and let through 1.4% instead of 0.3%.
    """
    bits = min(MOST_BITS, max(_SLICE, 1 << (16 * max(rows, 1) - 1).bit_length()))

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, again = np.zeros((2, bits // 8), np.uint8)
        for batch in batches:
            hashes = batch.column(0).to_numpy(zero_copy_only=False).view(np.uint64)
            for start in range(0, len(hashes), _SLICE):
                places, counts = np.unique(_positions(hashes[start:start + _SLICE], bits, probes), return_counts=True)
                bytes_hit, heads = np.unique(places >> 3, return_index=True)
                marks = np.uint8(1) << (places & 7).astype(np.uint8)
                new = np.bitwise_or.reduceat(marks, heads)
                twice = np.bitwise_or.reduceat(np.where(counts > 1, marks, 0).astype(np.uint8), heads)
                again[bytes_hit] |= (seen[bytes_hit] & new) | twice
                seen[bytes_hit] |= new
        for part in np.flatnonzero(seen.reshape(-1, _SLICE // 8).any(axis=1)):
            own = slice(part * _SLICE // 8, (part + 1) * _SLICE // 8)
            low = [np.flatnonzero(np.unpackbits(some[own], bitorder="little")).astype(np.uint16).tobytes()
                   for some in (seen, again)]
            yield pa.RecordBatch.from_pydict(
                {"part": pa.array([part], pa.int32()),
                 "seen": pa.array(low[:1], pa.binary()), "again": pa.array(low[1:], pa.binary())})

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slices: dict[int, np.ndarray] = {}
        for batch in batches:
            for row in batch.to_pylist():
                times_set = slices.setdefault(row["part"], np.zeros(_SLICE, np.uint8))
                seen = np.frombuffer(row["seen"], np.uint16)
                times_set[seen] = np.minimum(times_set[seen] + 1, 2)
                times_set[np.frombuffer(row["again"], np.uint16)] = 2
        for part, times_set in slices.items():
            packed = np.packbits(times_set >= times, bitorder="little").tobytes()
            yield pa.RecordBatch.from_pydict(
                {"part": pa.array([part], pa.int32()), "bits": pa.array([packed], pa.binary())})

    table = np.zeros(bits // 8, np.uint8)
    merged = (hashes.mapInArrow(mark, "part int, seen binary, again binary")
              .repartition("part").mapInArrow(merge, "part int, bits binary"))
    for part, packed in merged.toLocalIterator():  # at most MOST_BITS in all
        table[part * _SLICE // 8:(part + 1) * _SLICE // 8] = np.frombuffer(packed, np.uint8)
    shared = hashes.sparkSession.sparkContext.broadcast(table)

    def test(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            at = _positions(batch.to_numpy(zero_copy_only=False).view(np.uint64), bits, probes)
            hit = (shared.value[at >> 3] >> (at & 7).astype(np.uint8)) & 1
            yield pa.array(hit.all(axis=1))

    return F.arrow_udf(test, "boolean")
