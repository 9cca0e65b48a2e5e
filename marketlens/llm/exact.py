"""Exact duplicates: documents whose texts are equal but for white space.

Two passes. The first sets the bits of every text's hash in a Bloom filter that
tells which bits were set twice; the second lets each document whose hash
cannot be repeated pass straight through, and shuffles only the others, which
are then grouped by the SHA-256 of the text without white space.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.llm.bloom import hash_filter
from marketlens.llm.common import SPACE, whole_row


def text_key(text: Column) -> Column:
    """SHA-256 of the text without white space, in hexadecimal; NULL counts as empty."""
    return F.sha2(F.regexp_replace(F.coalesce(text, F.lit("")), f"{SPACE}+", ""), 256)


def duplicate_report(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: doc_id, keep_id, group_size, kept, text_sha256.

    Of equal texts the one with the most code points stays, then the smallest
    doc_id (NULL last). Rows that agree in text and doc_id are copies too: one
    of them is kept. NULL and blank texts are equal to each other. An empty
    table gives no rows; further columns of ``docs`` are ignored.
    """
    rows = docs.select(docs[doc_id].alias("doc_id"), text_key(docs[text]).alias("text_sha256"),
                       F.coalesce(F.length(docs[text]), F.lit(0)).alias("length")).checkpoint()
    key = F.xxhash64("text_sha256")
    repeated = hash_filter(rows.select(key), rows.count(), times=2)
    once = rows.filter(~repeated(key)).select(
        "doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"),
        F.lit(True).alias("kept"), "text_sha256")

    # Rows alike in all three columns are counted here and laid out again below. The groups are
    # stored, so that Spark can split a large one among the tasks of the join.
    again = (rows.filter(repeated(key)).groupBy("text_sha256", "doc_id", "length")
             .agg(F.count("*").alias("rows")))
    rank = F.struct(-F.col("length"), F.col("doc_id").isNull(), F.col("doc_id"))
    groups = again.groupBy("text_sha256").agg(
        F.min(rank).alias("best"), F.sum("rows").alias("group_size")).checkpoint()
    dealt = (again.join(groups, "text_sha256")
             .withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), F.col("rows")))))
    return once.unionByName(dealt.select(
        "doc_id", F.col("best.doc_id").alias("keep_id"), "group_size",
        ((F.col("copy") == 1) & rank.eqNullSafe(F.col("best"))).alias("kept"), "text_sha256"))


def without_copies(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents with one row for each group of equal texts, all columns kept.

    The rules are those of :func:`duplicate_report`.
    """
    keyed = docs.select(whole_row(docs).alias("row"), text_key(docs[text]).alias("key"),
                        docs[doc_id].alias("id"), docs[text].alias("text"))
    key = F.xxhash64("key")
    repeated = hash_filter(keyed.select(key), docs.count(), times=2)
    rank = F.struct(-F.coalesce(F.length("text"), F.lit(0)), F.col("id").isNull(), F.col("id"),
                    F.xxhash64("text"))
    best = (keyed.filter(repeated(key)).groupBy("key").agg(F.min_by("row", rank).alias("row")))
    return keyed.filter(~repeated(key)).select("row").unionByName(best.select("row")).select("row.*")
