"""A training corpus from raw documents: filter, deduplicate twice, mix and encode.

``STAGES`` lists the steps in order. Each takes (spark, docs, data_dir) and
returns a DataFrame; all but the last return the columns of ``docs``.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession

from marketlens.llm import bpe, exact, mixing, quality, simhash
from marketlens.session import shared_folder


def quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that the quality rules together reject."""
    return quality.without_poor(docs)


def exact_dedup(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group whose texts are equal but for white space."""
    return exact.without_copies(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return simhash.one_of_each_group(docs, shingle=3, distance=2)


def source_mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or leave out documents so that the sources reach their target weights."""
    return mixing.mixed(docs)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The token ids of each document and the text they decode to."""
    return bpe.coded(docs)


STAGES = [
    ("quality rules", quality_rules),
    ("exact dedup", exact_dedup),
    ("near dedup", near_dedup),
    ("source mix", source_mix),
    ("encode", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table; each result is stored and read again."""
    folder = f"{shared_folder(spark)}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for place, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{place}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
