"""Near duplicates by SimHash fingerprints that differ in few bits.

Fingerprints within ``d`` bits of each other share at least ``8 - d`` of their
eight bytes in place. The inverted index therefore has an entry for every
choice of ``8 - d`` positions with the bytes found there: two fingerprints meet
in an entry exactly if their tally of shared positional bytes reaches that
minimum, and then their bits are compared. Entries for single bytes would hold
1/256 of all fingerprints each; these hold at most ``256**d``, whatever the
size of the corpus, and only near copies of one text fill them.
"""

from functools import reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_digest

from marketlens.llm.bloom import hash_filter
from marketlens.llm.common import stored, text_function, whole_row
from marketlens.llm.components import components


def fingerprint(text: bytes, shingle: int = 3) -> int:
    """The 64-bit SimHash of a text's word shingles, as a signed number.

    A bit is set if it is set in over half of the shingles' hashes. A text of
    fewer words is one shingle; a text without words has the fingerprint 0.
    """
    words = text.lower().split()  # on bytes, lower() changes A-Z only
    if not words:
        return 0
    ends = np.cumsum([len(w) + 1 for w in words])
    joined, size = b" ".join(words), min(shingle, len(words))
    starts = [0, *ends[:len(words) - size].tolist()]
    hashes = b"".join([xxh64_digest(joined[a:b], 42)
                       for a, b in zip(starts, (ends[size - 1:] - 1).tolist())])
    bits = np.unpackbits(np.frombuffer(hashes, np.uint8).reshape(-1, 8), axis=1)
    most = 2 * bits.sum(axis=0, dtype=np.uint32) > len(bits)
    return int(np.packbits(most).view(">i8")[0])


def fingerprints(shingle: int = 3):
    """:func:`fingerprint` as a column function."""
    return text_function(lambda: lambda text: fingerprint(text, shingle), pa.int64(), "long")


def linked_fingerprints(prints: DataFrame, distance: int = 2) -> DataFrame:
    """Links (a, b) between the distinct values of ``fp`` that differ in at most ``distance`` bits."""
    masks = []
    for places in combinations(range(8), 8 - distance):
        mask = reduce(int.__or__, (0xFF << 8 * p for p in places))
        masks.append(mask - (1 << 64) if mask >> 63 else mask)
    entries = prints.select("fp", F.explode(F.array(*[
        F.struct(F.lit(i).cast("byte").alias("places"), F.col("fp").bitwiseAND(F.lit(m)).alias("bytes"))
        for i, m in enumerate(masks)])).alias("entry"))
    lists = (entries.groupBy("entry.places", "entry.bytes").agg(F.collect_list("fp").alias("fps"))
             .filter(F.size("fps") > 1))
    pairs = F.flatten(F.transform("fps", lambda a: F.transform(
        F.filter("fps", lambda b: (b > a) & (F.bit_count(a.bitwiseXOR(b)) <= distance)),
        lambda b: F.struct(a.alias("a"), b.alias("b")))))
    return lists.select(F.explode(pairs).alias("pair")).select("pair.*").distinct()


def _groups(prints: DataFrame, distance: int) -> DataFrame:
    """(fp, group) for each distinct ``fp``; the group is the smallest fingerprint it reaches."""
    reached = components(linked_fingerprints(prints, distance))
    return (prints.join(reached, prints["fp"] == reached["node"], "left")
            .select(*prints.columns, F.coalesce("component", "fp").alias("group")))


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                    shingle: int = 3, distance: int = 2) -> DataFrame:
    """One row per document: doc_id, fingerprint (16 hexadecimal digits), component_id.

    ``component_id`` is the smallest doc_id that chains of links reach, the
    document's own included (NULL if all of them are NULL). NULL and blank
    texts have the fingerprint 0 and are linked like any other. Repeated rows
    stay repeated; further columns of ``docs`` are ignored.
    """
    rows = docs.select(docs[doc_id].alias("doc_id"),
                       fingerprints(shingle)(docs[text]).alias("fp")).checkpoint()
    prints = rows.groupBy("fp").agg(F.min("doc_id").alias("first")).checkpoint()
    groups = _groups(prints, distance).checkpoint()
    first = groups.groupBy("group").agg(F.min("first").alias("component_id"))
    labels = groups.join(first, "group").select("fp", "component_id")
    return rows.join(labels, "fp").select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def one_of_each_group(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                      shingle: int = 3, distance: int = 2) -> DataFrame:
    """The documents with one row for each group of near duplicates, all columns kept.

    The smallest doc_id stays (NULL last). Documents whose fingerprint stands
    alone pass straight through; only the others are shuffled. The rows are
    stored with their fingerprints, so that no text is read twice and no task
    needs a Python worker for the fingerprints beside the one of the filter.
    """
    keyed = stored(docs.select(
        whole_row(docs).alias("row"), fingerprints(shingle)(docs[text]).alias("fp"),
        docs[doc_id].alias("id"), F.xxhash64(docs[text]).alias("text_hash")))
    prints = keyed.groupBy("fp").agg(F.count("*").alias("rows")).checkpoint()
    groups = _groups(prints, distance).checkpoint()
    crowded = (groups.groupBy("group").agg(F.sum("rows").alias("all")).filter("all > 1")
               .join(groups, "group").select("fp", "group").checkpoint())
    grouped = hash_filter(crowded.select(F.xxhash64("fp")), crowded.count())
    alone = keyed.filter(~grouped(F.xxhash64("fp"))).select("row")
    rank = F.struct(F.col("id").isNull(), F.col("id"), F.col("text_hash"))
    best = (keyed.filter(grouped(F.xxhash64("fp"))).join(crowded, "fp", "left")
            .groupBy(F.coalesce("group", "fp").alias("group")).agg(F.min_by("row", rank).alias("row")))
    return alone.unionByName(best.select("row")).select("row.*")
