"""Repeated lines: copies of an earlier line, or within one letter or one word of it.

Deletion neighbourhood: two lines are one edited letter apart (replaced, added or
left out) exactly if deleting one letter of either or both gives equal texts at
matching places. Each line's variants are hashed, equal hashes are grouped, and a
group keeps only its earliest line, to which the others are compared; no pairs
within a group are written. Words are treated like letters.

A line can only have such a neighbour if the longer part before or after the
edited letter or word, at least half of the line, is also found in another line.
That is checked first, so few lines need variants.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.llm.bloom import hash_filter
from marketlens.llm.common import WORD, WordIds, powers, stored, text_function
from marketlens.llm.components import components

_MIX = np.uint64(0x9E3779B97F4A7C15)


def _seal(hashes: np.ndarray, *marks: np.ndarray | int) -> np.ndarray:
    """Hashes that also depend on ``marks``, as signed numbers."""
    hashes = hashes.view(np.uint64)
    for mark in marks:
        hashes = (hashes ^ (hashes >> np.uint64(29))) * _MIX + np.asarray(mark).astype(np.uint64)
    return (hashes ^ (hashes >> np.uint64(32))).view(np.int64)


class _Parts:
    """The words or letters of many lines in one array, with running hashes."""

    def __init__(self, counts: Iterable[int], ids: np.ndarray):
        self.counts = np.array(list(counts), np.int64)
        self.starts = np.cumsum(self.counts) - self.counts
        self.line = np.repeat(np.arange(len(self.counts)), self.counts)
        self.ids, self.place = ids, np.arange(len(ids)) - self.starts[self.line]
        self.back = powers(int(self.counts.max(initial=0)) + 1, inverse=True)
        self.sums = np.zeros(len(ids) + 1, np.uint64)
        np.cumsum(ids * powers(len(self.back))[self.place], out=self.sums[1:])

    def hashes(self, start: np.ndarray, end: np.ndarray, place: np.ndarray) -> np.ndarray:
        """The hash of the parts from ``start`` to ``end``, the first of which stands at ``place``."""
        return (self.sums[end] - self.sums[start]) * self.back[place]


def _words(lines: list[str], known: WordIds) -> _Parts:
    split = [line.encode().split() for line in lines]
    return _Parts(map(len, split), known.of(list(chain.from_iterable(split))))


def _letters(lines: list[str]) -> _Parts:
    codes = np.frombuffer("".join(lines).encode("utf-32-le"), np.uint32)
    return _Parts(map(len, lines), _seal(codes.astype(np.uint64), 1, 2).view(np.uint64))


def _halves(line: Column, words: Column, least_words: int) -> Column:
    """Hashes of the first and the last half of a line's words and letters, without repeats.

    Of two lines one part apart, the longer of ``n`` parts, the first or the last
    ``n // 2`` parts are equal. The line may be either of the two, so halves for ``n``
    and ``n + 1`` are listed. The last bit of a hash tells letters from words; lines
    of fewer than ``least_words`` words have letters only.
    """
    def ends(count: Column, first: Callable, last: Callable, letters: int) -> list[Column]:
        found = [F.xxhash64(part(half), F.lit(end)) for part_count in (count, count + 1)
                 for half in [F.shiftright(part_count, 1)] for end, part in enumerate((first, last))]
        return [hashed.bitwiseAND(F.lit(-2)).bitwiseOR(F.lit(letters)) for hashed in found]

    count = F.size(words)
    of_words = ends(count, lambda half: F.slice(words, F.lit(1), half),
                    lambda half: F.slice(words, count - half + 1, half), 0)
    of_letters = ends(F.char_length(line), lambda half: F.left(line, half), lambda half: F.right(line, half), 1)
    return F.array_distinct(F.when(count >= least_words, F.array(*of_words, *of_letters))
                            .otherwise(F.array(*of_letters)))


#: What a hash stands for: the line with a part replaced, with a part left out, or whole.
_REPLACED, _SHORTER, _WHOLE = range(3)
#: Letters of the lines whose variants are made at once, unless one line has more.
_AT_ONCE = 1 << 19


def _variants_of(parts: _Parts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of lines without each part, alone and together with its place, and of whole lines.

    Returns the number of the line, the role and the hash of each variant.
    """
    count, line, place = parts.counts, parts.line, parts.place
    start, at, ends = parts.starts[line], np.arange(len(line)), parts.starts + count
    # The parts behind the one left out move one place forward.
    without = parts.sums[at] - parts.sums[start] + parts.hashes(at + 1, ends[line], np.ones_like(at))
    # Leaving out either of two equal neighbours gives the same line.
    new = (place == 0) | (parts.ids != np.roll(parts.ids, 1))
    found = [(line, _seal(without, count[line], place, 3)),
             (line[new], _seal(without[new], count[line[new]] - 1)),
             (np.arange(len(count)), _seal(parts.sums[ends] - parts.sums[parts.starts], count))]
    return (np.concatenate([of for of, _ in found]),
            np.repeat(np.arange(3, dtype=np.int8), [len(of) for of, _ in found]),
            np.concatenate([hashes for _, hashes in found]))


def _variants(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From (id, line, by_words, by_letters) to one row (id, role, hash) per variant."""
    known = WordIds()
    for batch in batches:
        ids, lines, *wanted = (column.to_pylist() for column in batch.columns)
        for parts_of, chosen in zip((lambda some: _words(some, known), _letters), wanted):
            own = [i for i, take in enumerate(chosen) if take]
            piece = np.cumsum([len(lines[i]) for i in own]) // _AT_ONCE
            for some in np.split(np.array(own, np.int64), np.flatnonzero(np.diff(piece)) + 1):
                of, roles, hashes = _variants_of(parts_of([lines[i] for i in some]))
                yield pa.RecordBatch.from_pydict({
                    "id": np.array([ids[i] for i in some], np.int64)[of], "role": roles, "hash": hashes})


def _one_part_apart():
    def differ_once(a: Sequence, b: Sequence) -> bool:
        a, b = sorted((a, b), key=len)
        if len(b) - len(a) > 1:
            return False
        same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
        return a[same + (len(a) == len(b)):] == b[same + 1:]

    def apart(row: dict) -> bool:
        a, b = row["line"], row["kept"]
        return differ_once(a, b) or differ_once(a.encode().split(), b.encode().split())
    return text_function(lambda: apart, pa.bool_(), "boolean")


def repeated_lines(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                   least_words: int = 6) -> DataFrame:
    """One row per line to drop: doc_id, line_no, keep_doc_id, keep_line_no, words_apart.

    Lines end at line feeds and are numbered from 0; those without a word are
    left alone. A line goes if an earlier one (by doc_id, then line_no; NULL
    ids come first) has the same text, differs from it in one letter (replaced,
    added or left out; blanks and marks count as letters) or, with ``least_words``
    words or more, in one word. It is reported with the earliest such line or,
    if that one goes too, with the line that stays for it; ``words_apart`` is 0
    for the same text and else 1. An empty table has no such lines. A line's
    letters are compared whole, however long it is.
    Repeated rows of one document hold the same lines at the same places, so neither
    makes the other go. NULL texts have no lines;
    further columns of ``docs`` are ignored.
    """
    lines = (docs.select(docs[doc_id].alias("doc_id"), F.posexplode(F.split(docs[text], "\n"))
                         .alias("line_no", "line"))
             .filter(F.col("line").rlike(WORD)).withColumn("key", F.unhex(F.md5("line"))))
    key_id, place = F.xxhash64("key"), F.struct("doc_id", "line_no")
    words = F.array_remove(F.split(F.translate("line", "\t\v\f\r", " " * 4), " "), "")
    placed = stored(lines.select("*", words.alias("words")).select(
        "doc_id", "line_no", "key", _halves(F.col("line"), F.col("words"), least_words).alias("halves")))
    first = stored(placed.groupBy("key").agg(F.min(place).alias("first"), F.count("*").alias("rows")))

    # Lines that share a half with another line, each once.
    halves = placed.select(key_id.alias("id"), F.explode("halves").alias("half"))
    shared = stored(halves.groupBy("half").agg(F.min("id").alias("a"), F.max("id").alias("b"))
                    .filter("a <> b").select("half"))
    by_letters = F.col("half").bitwiseAND(F.lit(1)) == 1
    ids = stored(halves.filter(hash_filter(shared, shared.count())("half")).groupBy("id")
                 .agg(F.max(~by_letters).alias("by_words"), F.max(by_letters).alias("by_letters")))
    texts = stored(lines.filter(hash_filter(ids.select("id"), ids.count())(key_id)).groupBy("key")
                   .agg(F.any_value("line").alias("line")).join(first, "key")
                   .select(key_id.alias("id"), "key", "line", "first").join(ids, "id"))

    variants = stored(texts.select("id", "line", "by_words", "by_letters").mapInArrow(
        _variants, "id long, role byte, hash long"))
    repeated = hash_filter(variants.select("hash"), variants.count(), times=2, probes=2)
    met = stored(variants.filter(repeated(F.col("hash"))).join(texts.select("id", "first"), "id"))
    earliest = F.struct("first", "id")
    groups = met.groupBy("hash").agg(*[
        F.min(F.when(F.col("role") == role, earliest)).alias(f"of{role}")
        for role in (_REPLACED, _SHORTER, _WHOLE)]).checkpoint()
    # A line meets others that lack a part at the same place; one that lacks a part, whole lines.
    other = (F.when(F.col("role") == _REPLACED, F.col(f"of{_REPLACED}"))
             .when(F.col("role") == _SHORTER, F.col(f"of{_WHOLE}")).otherwise(F.col(f"of{_SHORTER}")))
    best = (met.join(groups, "hash").withColumn("kept", other)
            .filter(F.col("kept.first") < F.col("first")).groupBy("id").agg(F.min("kept").alias("kept")))
    links = (best.select("id", F.col("kept").alias("b"), F.col("kept.id").alias("kept_id"))
             .join(texts.select("id", "line", earliest.alias("a")), "id")
             .join(texts.select(F.col("id").alias("kept_id"), F.col("line").alias("kept")), "kept_id")
             .filter(_one_part_apart()(F.struct("line", "kept"))).select("a", "b"))
    # Each link leads to an earlier line, so the earliest one that a chain reaches is the one that stays.
    near = (components(links).filter("node <> component")
            .select(F.col("node.id").alias("id"), F.col("component.first").alias("near"))
            .join(texts.select("id", "key"), "id").select("key", "near"))

    # Only lines found twice, or near an earlier one, are joined back.
    keeps = first.join(near, "key", "left").filter("rows > 1 or near is not null").checkpoint()
    back = hash_filter(keeps.select(key_id), keeps.count())(key_id)
    nearer = F.coalesce(F.col("near") < F.col("first"), F.lit(False))
    return (placed.drop("halves").filter(back).join(keeps, "key")
            .withColumn("keep", F.when(nearer, F.col("near")).otherwise(F.col("first")))
            .filter(F.col("keep") < place)
            .select("doc_id", "line_no", F.col("keep.doc_id").alias("keep_doc_id"),
                    F.col("keep.line_no").alias("keep_line_no"), nearer.cast("int").alias("words_apart")))
