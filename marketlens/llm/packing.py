"""Packing token sequences of documents into training sequences of a fixed size.

Documents longer than a sequence are cut; all other pieces stay whole. Pieces
are placed one after the other into the open sequence that they fill best. A
fixed number of sequences is open at a time, listed by free space; a bitset
tells which amounts of free space there are, so the best fit is its lowest set
bit from the piece's length on. If none fits and no more may be opened, the
fullest closes.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.tokens import byte_encoder, vocabulary


class OpenSequences:
    """At most ``most`` open sequences of ``capacity`` tokens."""

    def __init__(self, capacity: int, most: int):
        self.capacity, self.most = capacity, most
        self.spaces = 0
        self.by_space: list[list[int]] = [[] for _ in range(capacity)]
        self.open = self.started = 0

    def _take(self, spaces: int, shift: int = 0) -> tuple[int, int]:
        """Remove one of the sequences with the least space in ``spaces``; (number, space)."""
        space = (spaces & -spaces).bit_length() - 1 + shift
        number = self.by_space[space].pop()
        if not self.by_space[space]:
            self.spaces ^= 1 << space
        self.open -= 1
        return number, space

    def place(self, length: int) -> tuple[int, int]:
        """The number of the sequence that takes a piece, and the piece's place in it."""
        fitting = self.spaces >> length
        if fitting:
            number, space = self._take(fitting, length)
        else:
            if self.open == self.most:
                self._take(self.spaces)
            number, space = self.started, self.capacity
            self.started += 1
        if space > length:
            self.by_space[space - length].append(number)
            self.spaces |= 1 << (space - length)
            self.open += 1
        return number, self.capacity - space


def pieces(docs: DataFrame, capacity: int, end: int, path: str | None = None) -> DataFrame:
    """The tokens of each document and the token ``end``, cut to ``capacity``: doc_id, piece, start, length, tokens.

    Only the first piece of a document may be shorter than ``capacity``.
    """
    definition = vocabulary(docs.sparkSession, "byte_bpe_50k.json", path)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = byte_encoder(definition.value)
        for batch in batches:
            rows, found = [], []
            for row, text in enumerate(batch.column(1)):
                ids = np.append(encoder.encode_to_numpy(text.as_py() or "", allowed_special="all"), end)
                edges = np.arange(len(ids), 0, -capacity)[::-1].tolist()
                for piece, (start, stop) in enumerate(zip([0, *edges], edges)):
                    rows.append(row)
                    found.append((piece, start, stop - start, ids[start:stop].astype("<u4").tobytes()))
            columns = list(zip(*found)) or [()] * 4
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(rows, pa.int32())), pa.array(columns[0], pa.int32()),
                 pa.array(columns[1], pa.int64()), pa.array(columns[2], pa.int64()),
                 pa.array(columns[3], pa.binary())], ["doc_id", "piece", "start", "length", "tokens"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        cut, f"doc_id {kind}, piece int, start long, length long, tokens binary")


def packed(docs: DataFrame, capacity: int = 1024, end: int = 2, most_open: int = 4096,
           cell: int = 4000, path: str | None = None) -> DataFrame:
    """Pack all documents: doc_id, piece, start, length, tokens, sequence_id, offset.

    ``tokens`` holds a piece's ids as little-endian unsigned 32-bit integers;
    the pieces of one ``sequence_id`` in order of ``offset`` are a training
    sequence. ``path`` is a byte-level vocabulary file, by default
    ``byte_bpe_50k.json`` in the folder ``TOKENIZER_DIR`` names. The documents
    are dealt at random into cells of about ``cell``, packed side by side from
    the longest piece to the shortest, so that short pieces fill what long ones
    leave. The number of cells grows with the corpus, and a task holds the
    numbers of ``most_open`` sequences at most. NULL and empty texts are one piece, the end
    token alone. Repeated rows are packed once each. Without documents the result is
    empty. Further columns are ignored.
    """
    cells = docs.count() // cell + 1
    spread = F.xxhash64("doc_id", "piece", F.crc32("tokens"))
    dealt = (pieces(docs, capacity, end, path).withColumn("spread", spread)
             .withColumn("cell", F.pmod("spread", F.lit(cells)))
             .repartition("cell").sortWithinPartitions("cell", F.desc("length"), "spread", "doc_id", "piece"))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now = None
        for batch in batches:
            places = []
            for own, length in zip(batch.column("cell").to_pylist(), batch.column("length").to_pylist()):
                if own != now:
                    now, sequences = own, OpenSequences(capacity, most_open)
                number, offset = sequences.place(length)
                places.append((own + cells * number, offset))
            columns = list(zip(*places)) or [()] * 2
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:5], pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.int64())],
                names=result.names)

    result = dealt.select(dealt.columns[:5]).schema.add("sequence_id", "long").add("offset", "long")
    return dealt.mapInArrow(pack, result)
