"""Importance resampling: draw the documents that look most like a target set.

Runs of one to three words are hashed into buckets by CRC-32. A bucket's gain
is the logarithm of how much more often the target set uses it than the
documents do; the gains over a document's runs add up to its weight. Gumbel
noise that depends on doc_id alone is added, and the highest scores are drawn:
a weighted sample without replacement, the same in each run.

CRC-32 is linear: a span's checksum is a constant of its length, XORed with
one contribution for each byte that depends on the byte and its distance from
the span's end. These lie in a table, so the checksums of all spans of a text
are a table look-up and one ``bitwise_xor.reduceat``. Spans longer than the
table are folded block by block.
"""

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.common import numbered, text_function

LONGEST_RUN = 3
_REACH = 256
_WORDS = 1 << 16
#: A-Z become a-z; what is neither a digit, a letter nor part of a character beyond ASCII, a blank.
_PLAIN = bytes(byte if byte >= 128 or chr(byte).isalnum() else 32 for byte in bytes(range(256)).lower())


class SpanChecksums:
    """CRC-32 of many spans of one buffer at a time."""

    def __init__(self):
        zeros = bytes(_REACH)
        self.of_length = np.array([zlib.crc32(zeros[:n]) for n in range(_REACH + 1)], np.uint32)
        single = np.array([zlib.crc32(bytes([byte])) for byte in range(256)], np.uint32) ^ self.of_length[1]
        rows = [np.zeros(256, np.uint32), single]  # by distance from the end; 0 lies behind it
        while len(rows) <= _REACH:
            rows.append((rows[-1] >> np.uint32(8)) ^ single[rows[-1] & np.uint32(255)])
        self.table = np.concatenate(rows)

    def adjacent(self, buffer: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Checksums of spans that follow each other with one byte between them and one after the last."""
        first, lengths = starts[0], ends - starts
        at = np.repeat(ends, lengths + 1)
        at -= np.arange(first, ends[-1] + 1)
        np.minimum(at, _REACH, out=at)
        at <<= 8
        at |= buffer[first:ends[-1] + 1]
        found = np.bitwise_xor.reduceat(self.table[at], starts - first)
        found ^= self.of_length[np.minimum(lengths, _REACH)]
        for long in np.flatnonzero(lengths > _REACH):
            found[long] = self.folded(buffer[starts[long]:ends[long]])
        return found

    def folded(self, span: np.ndarray) -> int:
        """The checksum of one span of any length."""
        column = np.arange(_REACH, 0, -1) << 8
        state, whole = 0, -(-len(span) // _REACH) * _REACH
        for start in range(len(span) - whole, len(span), _REACH << 8):  # strips bound the memory
            strip = span[max(start, 0):start + (_REACH << 8)]
            blocks = np.concatenate([np.zeros(max(-start, 0), np.uint8), strip]).reshape(-1, _REACH)
            for block in np.bitwise_xor.reduce(self.table[column | blocks], axis=1).tolist():
                for byte in range(4):  # the state acts like four bytes at the head of the block
                    block ^= int(self.table[(_REACH - byte) << 8 | (state >> 8 * byte) & 255])
                state = block
        # What the initial register adds for this length.
        return state ^ _zeros_checksum(len(span))


def _zeros_checksum(length: int) -> int:
    value, block = 0, bytes(1 << 16)
    for start in range(0, length, len(block)):
        value = zlib.crc32(block[:length - start], value)
    return value


def word_runs(text: bytes, checksums: SpanChecksums) -> Iterator[tuple[int, np.ndarray]]:
    """(words, checksums of the runs that start among them) for stretches of a UTF-8 text."""
    words = text.translate(_PLAIN).split()
    for begin in range(0, len(words), _WORDS):
        part = words[begin:begin + _WORDS + LONGEST_RUN - 1]
        own = min(_WORDS, len(words) - begin)
        buffer = np.frombuffer(b" ".join(part) + b" ", np.uint8)
        ends = np.flatnonzero(buffer == 32)
        starts = np.concatenate([[0], ends[:-1] + 1])
        found = []
        for size in range(1, LONGEST_RUN + 1):
            count = min(own, len(part) - size + 1)
            for offset in range(min(size, max(count, 0))):  # runs of one offset do not overlap
                heads = slice(offset, count, size)
                tails = slice(offset + size - 1, count + size - 1, size)
                found.append(checksums.adjacent(buffer, starts[heads], ends[tails]))
        yield own, np.concatenate(found)


def bucket_counts(texts: DataFrame, buckets: int) -> np.ndarray:
    """How many word runs of the one text column of ``texts`` fall into each bucket."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        checksums, total = SpanChecksums(), np.zeros(buckets, np.int64)
        for batch in batches:
            for text in batch.column(0):
                for _, runs in word_runs(text.as_py() or b"", checksums):
                    total += np.bincount(runs % np.uint32(buckets), minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"bucket": pa.array(used, pa.int64()), "runs": pa.array(total[used])})

    counts = np.zeros(buckets, np.int64)
    binary = texts.select(F.col(texts.columns[0]).cast("binary"))
    for row in binary.mapInArrow(count, "bucket long, runs long").groupBy("bucket").agg(
            F.sum("runs").alias("runs")).collect():  # at most one row a bucket
        counts[row["bucket"]] = row["runs"]
    return counts


def gains(documents: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of target to document frequency by bucket, rounded down."""
    size = len(documents)
    of_documents, of_target = float(documents.sum() + size), float(target.sum() + size)
    return np.array([math.floor(1000 * math.log((t + 1.0) * of_documents / ((s + 1.0) * of_target)))
                     for s, t in zip(documents.tolist(), target.tolist())], np.int64)


def drawn(docs: DataFrame, target: DataFrame, percent: int = 5, least_words: int = 20,
          buckets: int = 10_000, seed: int = 42) -> DataFrame:
    """One row per document: doc_id, n_features, weight, score, rank.

    ``docs`` has doc_id and text, ``target`` has text; both are counted whole.
    ``percent`` of the documents with ``least_words`` words or more are drawn;
    ``rank`` is their place from 1 on, and NULL for all others. Equal scores
    go to the smaller doc_id. A NULL text or one without words has no features
    and weight 0. A row without doc_id keeps its weight but has no score and is
    never drawn. Repeated rows each have their own rank. Without documents the result is empty;
    without target texts common runs lose weight. Further columns are ignored.
    Tasks hold one stretch of 65,536 words at a time, however long a text is.
    """
    gain = gains(bucket_counts(docs.select("text"), buckets), bucket_counts(target.select("text"), buckets))

    def start():
        checksums = SpanChecksums()

        def weigh(text: bytes) -> dict:
            found = [(words, len(runs), int(gain[runs % np.uint32(buckets)].sum()))
                     for words, runs in word_runs(text, checksums)]
            return dict(zip(("n_words", "n_features", "weight"), map(sum, zip(*found)) if found else (0, 0, 0)))
        return weigh

    sums = text_function(
        start, pa.struct([(name, pa.int64()) for name in ("n_words", "n_features", "weight")]),
        "struct<n_words:long,n_features:long,weight:long>")
    chance = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("doc_id").cast("string")), 256),
                                1, 8), 16, 10).cast("double")
    noise = F.floor(-1000 * F.log(-F.log((chance + 0.5) / float(1 << 32))))
    weighed = (docs.select("doc_id", sums("text").alias("sums"))
               .select("doc_id", "sums.*").withColumn("score", F.col("weight") + noise).checkpoint())
    large = (F.col("n_words") >= least_words) & F.col("score").isNotNull()
    ranked = numbered(weighed.filter(large), "place", F.desc("score"), F.asc("doc_id"))
    places = weighed.filter(F.col("n_words") >= least_words).count() * percent // 100
    rank = F.when(F.col("place") < places, F.col("place") + 1)
    return ranked.unionByName(weighed.filter(~large).withColumn("place", F.lit(None).cast("long"))).select(
        "doc_id", "n_features", "weight", "score", rank.alias("rank"))
