"""Passages that repeat across a corpus, by hashes of word windows.

Every document is compared with all others and itself. Of the short word runs in
each window the one with the least hash is an anchor, so equal windows have equal
anchors wherever they stand, and about one word in fifteen begins one. Of a document
whose anchor is also found elsewhere, the windows with that anchor are looked up by
their hashes; those found elsewhere cover the words that repeat. So passages of a
whole window or more are found, and those completely. Texts without a repeated
anchor are never shuffled.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.llm.bloom import hash_filter
from marketlens.llm.common import WordIds, covered, text_function, window_hashes

_ANCHOR = 8  # words
_LONGS = pa.list_(pa.int64())


def _anchors(ids: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of all short runs, and for each window the least of them."""
    size = min(_ANCHOR, window)
    runs, reach = window_hashes(ids, size), window - size + 1
    least, width = runs, 1
    while 2 * width <= reach:
        least, width = np.minimum(least[:-width], least[width:]), 2 * width
    if width < reach:
        least = np.minimum(least[:width - reach], least[reach - width:])
    return runs, least


def _found(chosen: np.ndarray, everywhere: np.ndarray) -> dict[str, np.ndarray]:
    """Distinct hashes of a text, and those of them it holds more than once."""
    distinct = np.unique(chosen)
    ordered = np.sort(everywhere)
    twice = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    return {"once": distinct.view(np.int64),
            "twice": np.intersect1d(distinct, twice, assume_unique=True).view(np.int64)}


_FOUND = pa.struct([("once", _LONGS), ("twice", _LONGS)])
_FOUND_SQL = "struct<once: array<long>, twice: array<long>>"


def _seek_anchors(window: int):
    def start():
        known = WordIds()

        def seek(text: bytes):
            words = text.split()
            if len(words) < window:
                return {"once": [], "twice": []}
            runs, least = _anchors(known.of(words), window)
            return _found(least, runs)
        return seek
    return text_function(start, _FOUND, _FOUND_SQL)


def _seek_windows(window: int):
    """Of (text, anchors): the hashes of the windows whose anchor is among ``anchors``."""
    def start():
        known = WordIds()

        def seek(row: dict):
            words = row["text"].encode().split()
            if len(words) < window or not row["anchors"]:
                return {"once": [], "twice": []}
            ids = known.of(words)
            near = np.isin(_anchors(ids, window)[1].view(np.int64), row["anchors"])
            windows = window_hashes(ids, window)[near]
            return _found(windows, windows)
        return seek
    return text_function(start, _FOUND, _FOUND_SQL)


def _cut(window: int):
    """Of (text, copied, windows): the words kept, and the spans of words removed."""
    def start():
        known = WordIds()

        def cut(row: dict):
            words = row["text"].encode().split()
            gone = np.zeros(len(words), bool)
            if len(words) >= window and row["copied"]:
                gone[:] = True
            elif len(words) >= window and row["windows"]:
                hashes = window_hashes(known.of(words), window).view(np.int64)
                gone = covered(np.isin(hashes, row["windows"]), window, len(words))
            edges = np.flatnonzero(np.diff(np.concatenate(([0], gone, [0]))))
            return {"n_words": len(words), "n_removed": int(gone.sum()),
                    "factors": edges.reshape(-1, 2).tolist(),
                    "kept": b" ".join([w for w, g in zip(words, gone.tolist()) if not g]).decode()}
        return cut
    return text_function(
        start, pa.struct([("n_words", pa.int64()), ("n_removed", pa.int64()),
                          ("factors", pa.list_(_LONGS)), ("kept", pa.string())]),
        "struct<n_words: long, n_removed: long, factors: array<array<long>>, kept: string>")


def _shared(found: DataFrame, name: str) -> DataFrame:
    """From (id, found): per text the hashes found in another text or twice in its own."""
    def seen(hashes: str, owner: Column) -> Column:
        return F.transform(f"found.{hashes}", lambda h: F.struct(h.alias("hash"), owner.alias("owner")))

    # A second place in one text counts as one more owner, the complement of its id.
    owners = found.select(F.explode(F.concat(
        seen("once", F.col("id")), seen("twice", F.bitwise_not("id")))).alias("seen")).select("seen.*")
    shared = (owners.groupBy("hash").agg(F.min("owner").alias("a"), F.max("owner").alias("b"))
              .filter("a <> b").select("hash").checkpoint())
    places = found.select("id", F.explode("found.once").alias("hash"))
    return (places.join(shared, "hash", "left_semi")
            .groupBy("id").agg(F.collect_set("hash").alias(name)))


def without_repeats(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                    window: int = 35) -> DataFrame:
    """One row per document: doc_id, n_words, n_removed, factors, kept.

    A word is removed if a run of ``window`` words around it also begins
    anywhere else, in the same document or another; no occurrence stays.
    ``factors`` lists the removed spans as [first word, word after the last],
    ``kept`` has the other words joined by blanks. NULL texts have no words.
    Repeated rows are repetitions like any other. Further columns of ``docs``
    are ignored; an empty table gives no rows.
    """
    texts = F.coalesce(docs[text], F.lit(""))
    keyed = docs.select(docs[doc_id].alias("doc_id"), texts.alias("text"), F.md5(texts).alias("key"))
    key_id = F.xxhash64("key")
    anchors = keyed.select("key", key_id.alias("id"),
                           _seek_anchors(window)("text").alias("found")).checkpoint()
    copied = anchors.groupBy("key", "id").agg((F.count("*") > 1).alias("copied"))
    marked = (copied.join(_shared(anchors, "anchors"), "id", "left")
              .filter(F.col("copied") | F.col("anchors").isNotNull()).drop("id").checkpoint())
    touched = hash_filter(marked.select(key_id), marked.count())(key_id)

    # Each text that may hold a repetition, once. The filter lets a few others through.
    suspects = (keyed.filter(touched).groupBy("key").agg(F.any_value("text").alias("text"))
                .join(marked, "key", "left").withColumn("id", key_id).checkpoint())
    windows = suspects.select("id", _seek_windows(window)(F.struct("text", "anchors")).alias("found"))
    cut = suspects.join(_shared(windows.checkpoint(), "windows"), "id", "left").select(
        "key", _cut(window)(F.struct("text", "copied", "windows")).alias("cut"))
    whole = F.struct("text", F.lit(False).alias("copied"), F.lit(None).cast("array<long>").alias("windows"))
    return (keyed.filter(~touched).select("doc_id", _cut(window)(whole).alias("cut"))
            .unionByName(keyed.filter(touched).select("doc_id", "key").join(cut, "key")
                         .select("doc_id", "cut"))
            .select("doc_id", "cut.*"))
