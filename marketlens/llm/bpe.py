"""Byte-pair encoding and decoding with a public word vocabulary.

A piece of text is held as its symbols and, beside them, the ranks of adjacent
pairs. The least rank is sought, the boundary between its two symbols deleted
and the ranks of the two neighbouring pairs refreshed, until no pair can be
merged. Pieces are words, so the arrays stay short; a very long piece keeps its
ranks in a heap instead, with the same result. Ranks are filed by the left
symbol of their pair, so that looking one up makes no pair.
"""

import heapq
import json
import os
import struct
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

_NEVER = 1 << 62
_SHORT = 200
_ID_BITS = 24
_ROWS = 250


def byte_letters() -> list[str]:
    """The printable letter that stands for each byte in byte-level vocabularies.

    Printable Latin-1 characters stand for themselves, the other bytes in turn
    for the characters from U+0100 on.
    """
    letters, free = [], 256
    for byte in range(256):
        if 33 <= byte <= 126 or 161 <= byte <= 172 or 174 <= byte:
            letters.append(chr(byte))
        else:
            letters.append(chr(free))
            free += 1
    return letters


class WordPairs:
    """The encoder and decoder of one vocabulary file, given as its JSON text."""

    def __init__(self, definition: str, remembered: int = 100_000):
        parts = json.loads(definition)
        model, added = parts["model"], parts["added_tokens"]
        ids = dict(model["vocab"])
        suffix = model["end_of_word_suffix"]
        self.merges: list[dict[int, int]] = [{}] * (max(ids.values()) + 1)  # by left, then right symbol
        for rank, (left, right) in enumerate(model["merges"]):
            after = self.merges[ids[left]] = self.merges[ids[left]] or {}
            after[ids[right]] = rank << _ID_BITS | ids[left + right]
        letters = byte_letters()
        self.inner = [ids[letter] for letter in letters]
        self.final = [ids[letter + suffix] for letter in letters]
        self.special = {token["content"]: token["id"] for token in added}
        self.tokens = {number: token for token, number in [*ids.items(), *self.special.items()]}
        self.marks = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")")
        # Besides them, four control characters that split() alone takes for white space.
        self.odd = [*self.special, *"\x1C\x1D\x1E\x1F"]
        # Contractions, runs of letters, single digits, runs of other signs.
        self.pieces = regex.compile(
            r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\p{White_Space}\p{L}\p{N}]+")
        self.remembered = remembered
        self.words: dict[str, bytes] = {}   # by word as written
        self.known: dict[str, bytes] = {}   # by lower-case piece

    def encode(self, text: str) -> bytes:
        """The ids of a text as little-endian unsigned 32-bit integers."""
        if any(mark in text for mark in self.odd):
            return b"".join(self.special[part].to_bytes(4, "little") if part in self.special
                            else self._pieces(part) for part in self.marks.split(text))
        known = self.words
        return b"".join([known.get(word) or self._word(word) for word in text.split()])  # no piece holds white space

    def _word(self, word: str) -> bytes:
        if word.isascii() and word.isalpha():  # a single piece
            piece = word.lower()
            ids = self.known.get(piece) or self._remember(piece)
        else:
            ids = self._pieces(word)
        if len(word) <= _SHORT:
            if len(self.words) >= self.remembered:
                self.words.clear()
            self.words[word] = ids
        return ids

    def _pieces(self, text: str) -> bytes:
        # Letter by letter, a final sigma is lower-cased like any other.
        plain = unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()
        return b"".join([self.known.get(piece) or self._remember(piece)
                         for piece in self.pieces.findall(plain)])

    def decode(self, ids: bytes) -> str:
        """The tokens of packed ids, separated by blanks; special tokens included."""
        return " ".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))

    def _remember(self, piece: str) -> bytes:
        raw = piece.encode()
        symbols = [self.inner[byte] for byte in raw]
        symbols[-1] = self.final[raw[-1]]
        merge = self.merge_short if len(symbols) <= _SHORT else self.merge_long
        merged = merge(symbols)
        packed = struct.pack(f"<{len(merged)}I", *merged)
        if len(self.known) >= self.remembered:
            self.known.clear()
        if len(symbols) <= _SHORT:
            self.known[piece] = packed
        return packed

    def merge_short(self, symbols: list[int]) -> list[int]:
        merges = self.merges
        ranks = [merges[left].get(right, _NEVER) for left, right in zip(symbols, symbols[1:])]
        while ranks and (least := min(ranks)) != _NEVER:
            at = ranks.index(least)
            new = symbols[at] = least & ((1 << _ID_BITS) - 1)
            del symbols[at + 1], ranks[at]
            if at:
                ranks[at - 1] = merges[symbols[at - 1]].get(new, _NEVER)
            if at < len(ranks):
                ranks[at] = merges[new].get(symbols[at + 1], _NEVER)
        return symbols

    def merge_long(self, symbols: list[int]) -> list[int]:
        count = len(symbols)
        after, before = list(range(1, count + 1)), list(range(-1, count - 1))
        heap = [(rank, i) for i, (left, right) in enumerate(zip(symbols, symbols[1:]))
                if (rank := self.merges[left].get(right)) is not None]
        heapq.heapify(heap)
        while heap:
            rank, at = heapq.heappop(heap)
            other = after[at] if symbols[at] >= 0 else count
            if other >= count or self.merges[symbols[at]].get(symbols[other]) != rank:
                continue  # one of the two has been merged since
            symbols[at], symbols[other] = rank & ((1 << _ID_BITS) - 1), -1
            after[at] = after[other]
            if after[at] < count:
                before[after[at]] = at
            for left in (before[at], at):
                if left >= 0 and after[left] < count:
                    new = self.merges[symbols[left]].get(symbols[after[left]])
                    if new is not None:
                        heapq.heappush(heap, (new, left))
        return [symbol for symbol in symbols if symbol >= 0]


def coded(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
          vocabulary: str | None = None) -> DataFrame:
    """One row per document: doc_id, n_tokens, tokens, decoded.

    ``tokens`` packs the ids as little-endian unsigned 32-bit integers, ready
    for a training file; ``decoded`` is the text they stand for.
    ``vocabulary`` is a vocabulary file the calling machine can read, by
    default ``word_bpe_49k.json`` in the folder ``TOKENIZER_DIR`` names. NULL
    texts count as empty and have no tokens. Repeated rows stay repeated;
    further columns of ``docs`` are ignored.
    """
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(path, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = WordPairs(definition.value)
        for batch in batches:
            for start in range(0, len(batch), _ROWS):  # results are larger than texts
                part = batch.slice(start, _ROWS)
                tokens = [coder.encode(text.as_py() or "") for text in part.column(1)]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array([len(ids) // 4 for ids in tokens], pa.int64()),
                     pa.array(tokens, pa.binary()), pa.array(map(coder.decode, tokens), pa.string())],
                    ["doc_id", "n_tokens", "tokens", "decoded"])

    kind = docs.schema[doc_id].dataType.simpleString()
    return docs.select(docs[doc_id].alias("doc_id"), docs[text]).mapInArrow(
        code, f"doc_id {kind}, n_tokens long, tokens binary, decoded string")
