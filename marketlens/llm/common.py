"""Helpers shared by the corpus operators."""

import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from marketlens.session import shared_folder

#: The white space that separates words: blank, tab, line feed, vertical tab, form feed, return.
SPACE = r"[\x20\x09-\x0D]"
WORD = r"[^\x20\x09-\x0D]+"


def text_function(start: Callable[[], Callable[[bytes], object]],
                  returns: pa.DataType, sql_type: str) -> Callable[..., Column]:
    """A column function over whole texts that runs in Arrow batches.

    ``start`` is called once per task and returns the function from one UTF-8
    text to its value; NULL texts reach it as empty ones. ``bytes.split()``
    cuts such a text at exactly the white space of ``SPACE``. Given a struct
    column instead, the function gets each row's fields as a dictionary.
    """
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        value = start()
        for batch in batches:
            texts = batch if pa.types.is_struct(batch.type) else batch.cast(pa.binary())
            yield pa.array((value(t.as_py() or b"") for t in texts), returns, size=len(texts))

    return F.arrow_udf(run, sql_type)


class WordIds(dict):
    """64-bit ids of words, remembered up to ``limit`` words at a time."""

    def __init__(self, limit: int = 200_000):
        super().__init__()
        self.limit = limit

    def __missing__(self, word: bytes) -> int:
        if len(self) >= self.limit:
            self.clear()
        value = self[word] = xxh64_intdigest(word)
        return value

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


_BASE = 0x9E3779B97F4A7C15
_powers = {base: np.ones(1, np.uint64) for base in (_BASE, pow(_BASE, -1, 1 << 64))}


def powers(count: int, inverse: bool = False) -> np.ndarray:
    """The first ``count`` powers of the hash base, or of its inverse, modulo 2**64."""
    base = pow(_BASE, -1, 1 << 64) if inverse else _BASE
    if len(_powers[base]) < count:
        steps = np.full(max(count, 1 << 15), base, np.uint64)
        steps[0] = 1
        _powers[base] = np.cumprod(steps)
    return _powers[base][:count]


def running_hash(ids: np.ndarray) -> np.ndarray:
    """``out[i]`` is the sum of ``ids[t] * base**t`` over t < i, modulo 2**64."""
    out = np.zeros(len(ids) + 1, np.uint64)
    np.cumsum(ids * powers(len(ids)), out=out[1:])
    return out


def window_hashes(ids: np.ndarray, size: int) -> np.ndarray:
    """One hash for each run of ``size`` ids; equal runs have equal hashes."""
    if len(ids) < size:
        return np.zeros(0, np.uint64)
    sums = running_hash(ids)
    hashes = (sums[size:] - sums[:-size]) * powers(len(ids) - size + 1, inverse=True)
    return (hashes ^ (hashes >> np.uint64(31))) * np.uint64(0xD6E8FEB86659FD93)


def covered(starts: np.ndarray, size: int, count: int) -> np.ndarray:
    """Which of ``count`` words lie in a window of ``size`` words that begins where ``starts`` is true."""
    edges = np.zeros(count + 1, np.int64)
    at = np.flatnonzero(starts)
    np.add.at(edges, at, 1)
    np.add.at(edges, at + size, -1)
    return np.cumsum(edges[:-1]) > 0


def whole_row(docs: DataFrame) -> Column:
    """All columns of a row as one struct, so that added columns cannot clash with them."""
    return F.struct(*[docs[f"`{name}`"] for name in docs.columns])


def stored(rows: DataFrame) -> DataFrame:
    """The same rows, written to the shared folder and read from there.

    Like a checkpoint, but in columns and compressed: for tables of many rows.
    """
    path = f"{shared_folder(rows.sparkSession)}/stored-{uuid.uuid4().hex}"
    rows.write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def numbered(rows: DataFrame, name: str, *order: Column) -> DataFrame:
    """Add ``name``: the row's place, from 0, in the whole table sorted by ``order``.

    The table is range-partitioned and stored; a place is the number of rows
    in earlier partitions plus the place in its own, so no task holds more
    than one partition.
    """
    stored = rows.orderBy(*order).checkpoint()
    tag = F.monotonically_increasing_id()
    placed = stored.select("*", F.shiftright(tag, 33).alias("_part"),
                           tag.bitwiseAND(F.lit((1 << 33) - 1)).alias("_place"))
    counts = placed.groupBy("_part").agg(F.count("*").alias("_rows"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        "_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_before"))
    return (placed.join(F.broadcast(offsets), "_part")  # one row per partition
            .select(*rows.columns, (F.col("_before") + F.col("_place")).alias(name)))
