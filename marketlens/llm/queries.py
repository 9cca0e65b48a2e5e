"""The corpus operators applied to the ``documents`` table in a folder.

Each function takes (spark, data_dir) and covers every row and the whole texts.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm import (
    alignment, bpe, exact, language, licenses, lines, mixing, packing, passages, quality, resampling,
    shards, simhash)


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """The standard licence notices found in each document."""
    return licenses.license_matches(_documents(spark, data_dir), licenses.standard_notices(spark))


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The lines that repeat an earlier one exactly or but for one letter or one word."""
    return lines.repeated_lines(_documents(spark, data_dir))


def byte_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents in 40 shards of near-equal bytes, copies of a text together."""
    return shards.balanced_shards(_documents(spark, data_dir), shards=40).withColumns(
        {"law": F.lit("bytes"), "grown_shard": F.lit(None).cast("int")})


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count of each document and the SHA-256 of its ids and of its decoded text."""
    coded = bpe.coded(_documents(spark, data_dir))
    return coded.select("doc_id", "n_tokens", F.sha2("tokens", 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of each document, learnt from the labels of those not held out."""
    docs = _documents(spark, data_dir)
    apart = language.held_out(F.col("doc_id"))
    trees = language.learn(docs.filter(~apart & F.col("doc_id").isNotNull()))
    return docs.select("doc_id", apart.alias("held_out"),
                       language.predicted_language(docs, trees).alias("found")).select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each document the one that stays for its text, and the size of their group."""
    return exact.duplicate_report(_documents(spark, data_dir))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The words a mix of 150% of the corpus takes from each document."""
    taken = mixing.repetitions(_documents(spark, data_dir).select("doc_id", "text", "source"))
    return taken.select("row.doc_id", "size", "source_size", "target",
                        (F.col("size") * F.col("copies")).alias("taken"), "copies")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality counts of each document and whether the rules together keep it."""
    counted = _documents(spark, data_dir).select(
        "doc_id", quality.text_features()("text").alias("features")).checkpoint()
    return quality.judged(counted).select("doc_id", *[f"features.{name}" for name in quality.FEATURES[:5]],
                       "base_failed", "kept", "good")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The words each document keeps once passages of 35 words found elsewhere are cut out."""
    rows = passages.without_repeats(_documents(spark, data_dir), window=35)
    return rows.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fingerprint of each document and the smallest doc_id among its near duplicates."""
    return simhash.near_duplicates(_documents(spark, data_dir), shingle=3, distance=2)


def target_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twentieth of the documents drawn for its likeness to the ``benchmark`` texts."""
    return resampling.drawn(_documents(spark, data_dir), spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """The place of each document's pieces in training sequences of 1,024 tokens."""
    pieces = packing.packed(_documents(spark, data_dir))
    return pieces.select("doc_id", "piece", "start", "length", F.crc32("tokens").alias("ids_crc32"),
                         "sequence_id", "offset")


def token_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """How two tokenizers line up on each document, and how common its links are."""
    rows = alignment.aligned(_documents(spark, data_dir))
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("")
    return alignment.scored(rows.withColumn("groups_sha256", digest).drop("groups"))
