"""How the tokens of two tokenizers line up, over a whole corpus.

Both token sequences of a text cover the same bytes. Wherever an A and a B
token end at the same byte, the two are linked, and a group of tokens ends. An
id pair that is linked often across the corpus is a likely translation from
one vocabulary to the other.

The links are counted through an inverted index. Documents are dealt into
blocks; in each block a pair has a compressed bitmap of the documents that
hold it (only the 16-bit words that are not zero, with their places), and one
more such bitmap for each binary digit of the further links in a document.
Population counts of these planes give the links of a pair, those of the first
its documents. The postings then lead each pair's count back to its documents.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.tokens import byte_encoder, piece_encoder, vocabulary

_BLOCK_BITS = 12
_LINKS = 1 << 22


class Vocabulary:
    """The bytes and the written number of each token id."""

    def __init__(self, tokens: list[bytes]):
        self.bytes = tokens
        self.lengths = np.array([len(token) for token in tokens], np.int64)
        # The number followed by each of the marks that may come after it.
        self.written = np.array([f"{number}{mark}" for mark in ",|;" for number in range(len(tokens))], object)

    def covers(self, ids: np.ndarray, text: bytes) -> bool:
        return b"".join(map(self.bytes.__getitem__, ids.tolist())) == text


def piece_bytes(encoder) -> list[bytes]:
    """What each id of a sentence-piece model stands for in a text."""
    return [bytes([int(encoder.id_to_piece(i)[3:-1], 16)]) if encoder.is_byte(i)
            else encoder.id_to_piece(i).replace("▁", " ").encode() for i in range(encoder.get_piece_size())]


def grouped(a: np.ndarray, b: np.ndarray, ends_a: np.ndarray, ends_b: np.ndarray,
            first: Vocabulary, second: Vocabulary) -> tuple[np.ndarray, np.ndarray, str]:
    """The linked tokens of each side and all groups, written as ``a1,a2|b1;a3|b2,b3``."""
    last_a = np.isin(ends_a, ends_b, assume_unique=True)
    last_b = np.isin(ends_b, ends_a, assume_unique=True)
    group_a, group_b = np.cumsum(last_a) - last_a, np.cumsum(last_b) - last_b
    out = np.empty(len(a) + len(b), object)
    # A token comes after its own side's earlier ones and after the other side's of earlier groups.
    before = np.concatenate([[0], np.flatnonzero(last_b) + 1])
    out[np.arange(len(a)) + before[group_a]] = first.written[a + last_a * len(first.bytes)]
    up_to = np.flatnonzero(last_a) + 1
    out[np.arange(len(b)) + up_to[group_b]] = second.written[b + last_b * (2 * len(second.bytes))]
    return a[last_a], b[last_b], "".join(out.tolist())[:-1]


def aligned(docs: DataFrame, byte_path: str | None = None, piece_path: str | None = None) -> DataFrame:
    """One row per document: doc_id, n_a, n_b, n_groups, n_links, groups, links.

    A encodes a blank and the text by a byte-level vocabulary, B the text by a
    sentence-piece model; special tokens written in a text are plain text. By
    default the files are ``byte_bpe_50k.json`` and ``piece_bpe_32k.model`` in
    the folder ``TOKENIZER_DIR`` names; their ids must lie below 65,536.
    ``groups`` lists the ids between common token ends, ``a1,a2|b1;a3|b2,b3``.
    ``links`` packs the linked pairs as little-endian unsigned 32-bit integers,
    ``a * 65536 + b``. Texts that are NULL or empty, or that one of the two
    does not reproduce, have no tokens: zeros and empty columns. Repeated rows
    stay repeated; further columns are ignored.
    """
    spark = docs.sparkSession
    byte_file = vocabulary(spark, "byte_bpe_50k.json", byte_path)
    piece_file = vocabulary(spark, "piece_bpe_32k.model", piece_path)

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode_a, encode_b = byte_encoder(byte_file.value), piece_encoder(piece_file.value)
        first = Vocabulary([encode_a.decode_single_token_bytes(i) for i in range(encode_a.n_vocab)])
        second = Vocabulary(piece_bytes(encode_b))

        def row(text: str) -> tuple:
            whole = b" " + text.encode()
            a = encode_a.encode_to_numpy(" " + text, disallowed_special=()).astype(np.int64)
            b = np.array(encode_b.encode(text), np.int64)
            ends_a, ends_b = np.cumsum(first.lengths[a]), np.cumsum(second.lengths[b])
            if not text or not len(b) or ends_b[-1] != len(whole) or not (
                    second.covers(b, whole) and first.covers(a, whole)):
                return 0, 0, 0, "", b""
            linked_a, linked_b, groups = grouped(a, b, ends_a, ends_b, first, second)
            return len(a), len(b), len(linked_a), groups, (linked_a << 16 | linked_b).astype("<u4").tobytes()

        for batch in batches:
            for start in range(0, len(batch), 500):  # groups are longer than texts
                part = batch.slice(start, 500)
                n_a, n_b, links, groups, pairs = zip(*[row(text.as_py() or "") for text in part.column(1)])
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(n_a, pa.int64()), pa.array(n_b, pa.int64()),
                     pa.array(links, pa.int64()), pa.array(links, pa.int64()), pa.array(groups, pa.string()),
                     pa.array(pairs, pa.binary())],
                    ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups", "links"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        align, f"doc_id {kind}, n_a long, n_b long, n_groups long, n_links long, groups string, links binary")


def _packed(values: np.ndarray, edges: np.ndarray) -> pa.Array:
    """The stretches of ``values`` between ``edges`` as one binary value each."""
    offsets = (edges * values.itemsize).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(edges) - 1,
                                 [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(values))])


def _heads(sorted_values: np.ndarray) -> np.ndarray:
    """Where each run of equal values begins, and the length of the whole."""
    changes = np.flatnonzero(sorted_values[1:] != sorted_values[:-1]) + 1
    return np.concatenate([[0], changes, [len(sorted_values)]])


def bitmaps(block: int, pairs: np.ndarray, places: np.ndarray) -> Iterator[pa.RecordBatch]:
    """The planes of each pair in one block, given the place of the document of each link."""
    keys = np.sort(pairs.astype(np.uint64) << np.uint64(_BLOCK_BITS) | places.astype(np.uint64))
    edges = _heads(keys)
    keys, further = keys[edges[:-1]], np.diff(edges) - 1
    for digit in range(-1, int(further.max()).bit_length()):
        own = keys if digit < 0 else keys[(further >> digit) & 1 == 1]
        if not len(own):
            continue
        words = own >> np.uint64(4)
        heads = _heads(words)[:-1]
        bits = np.bitwise_or.reduceat(np.uint16(1) << (own & np.uint64(15)).astype(np.uint16), heads)
        words = words[heads]
        holders = words >> np.uint64(_BLOCK_BITS - 4)
        edges = _heads(holders)
        count = len(edges) - 1
        yield pa.RecordBatch.from_pydict({
            "pair": pa.array(holders[edges[:-1]].astype(np.int64)),
            "block": pa.array(np.full(count, block)), "digit": pa.array(np.full(count, digit, np.int32)),
            "places": _packed((words & np.uint64((1 << _BLOCK_BITS - 4) - 1)).astype(np.uint8), edges),
            "bits": _packed(bits, edges)})


def _inverted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held, size, now = [], 0, None
    for batch in batches:
        for row, links in zip(batch.column(0).to_pylist(), batch.column(1)):
            pairs = np.frombuffer(links.as_py(), "<u4")
            if held and (row >> _BLOCK_BITS != now or size >= _LINKS):
                yield from _flushed(now, held)
                held, size = [], 0
            if len(pairs):
                now = row >> _BLOCK_BITS
                held.append((row & (1 << _BLOCK_BITS) - 1, pairs))
                size += len(pairs)
    if held:
        yield from _flushed(now, held)


def _flushed(block: int, held: list[tuple[int, np.ndarray]]) -> Iterator[pa.RecordBatch]:
    places, pairs = zip(*held)
    return bitmaps(block, np.concatenate(pairs), np.repeat(places, [len(own) for own in pairs]))


def _returned(docs: pa.Table, postings: pa.Table) -> pa.Table:
    """Add up the counts of each document's links in one block."""
    best, total = np.zeros((2, 1 << _BLOCK_BITS), np.int64)
    if len(postings):
        places = [np.frombuffer(value.as_py(), np.uint8) for value in postings["places"]]
        bits = np.frombuffer(b"".join(postings["bits"].to_pylist()), np.uint16)
        row = np.repeat(np.arange(len(places)), [len(own) for own in places])
        places = np.concatenate(places).astype(np.int64) << 4
        times = np.int64(1) << np.maximum(postings["digit"].to_numpy(), 0).astype(np.int64)
        counts, tops = times * postings["links"].to_numpy(), times * postings["best"].to_numpy()
        for bit in range(16):
            held = np.flatnonzero(bits >> np.uint16(bit) & np.uint16(1))
            np.add.at(total, places[held] + bit, counts[row[held]])
            np.add.at(best, places[held] + bit, tops[row[held]])
    place = docs["row"].to_numpy() & (1 << _BLOCK_BITS) - 1
    return docs.drop(["row", "block"]).append_column("n_best", pa.array(best[place])).append_column(
        "count_sum", pa.array(total[place]))


def pair_counts(postings: DataFrame) -> DataFrame:
    """(pair, links, documents, best): ``best`` is 1 if no other A id has more links to the pair's B id."""
    held, further = F.bitmap_count("bits"), F.col("digit") >= 0
    counts = postings.groupBy("pair").agg(
        F.sum(F.when(further, held * F.expr("shiftleft(1L, digit)")).otherwise(held)).alias("links"),
        F.sum(F.when(further, 0).otherwise(held)).alias("documents"))
    counts = counts.withColumn("b", F.col("pair").bitwiseAND(F.lit(0xFFFF)))
    most = counts.groupBy("b").agg(F.max("links").alias("most"))
    return counts.join(most, "b").select(
        "pair", "links", "documents", (F.col("links") == F.col("most")).cast("long").alias("best"))


def scored(alignments: DataFrame) -> DataFrame:
    """Replace ``links`` by n_best and count_sum.

    ``count_sum`` adds up, over a document's links, how often their pair is
    linked in all documents; ``n_best`` counts the links whose pair is the most
    frequent one of its B id, ties included. Documents without links get zeros.
    All other columns stay; ``row`` and ``block`` are taken. An empty table stays empty.
    """
    stored = alignments.checkpoint().withColumn("row", F.monotonically_increasing_id())
    postings = stored.select("row", "links").mapInArrow(
        _inverted, "pair long, block long, digit int, places binary, bits binary").checkpoint()
    counted = postings.join(pair_counts(postings).drop("documents"), "pair")
    docs = stored.drop("links").withColumn("block", F.shiftright("row", _BLOCK_BITS))
    result = docs.drop("row", "block").schema.add("n_best", "long").add("count_sum", "long")
    return docs.groupBy("block").cogroup(counted.groupBy("block")).applyInArrow(_returned, result)
