"""Public tokenizers, opened once a Python worker from files the calling machine reads."""

import json
import os
from functools import lru_cache

import sentencepiece
import tiktoken
from pyspark.broadcast import Broadcast
from pyspark.sql import SparkSession

from marketlens.llm.bpe import byte_letters

#: Contractions, then letters, digits and other signs with a blank before them, then white space.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def vocabulary(spark: SparkSession, name: str, path: str | None = None) -> Broadcast:
    """The file at ``path``, by default ``name`` in the folder ``TOKENIZER_DIR`` names, for all tasks."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return spark.sparkContext.broadcast(file.read())


@lru_cache(maxsize=1)
def byte_encoder(definition: bytes) -> tiktoken.Encoding:
    """The byte-level encoder of a JSON vocabulary file whose ids follow the order of its merges."""
    parts = json.loads(definition)
    byte = {letter: value for value, letter in enumerate(byte_letters())}
    ranks = {bytes(map(byte.__getitem__, token)): number
             for token, number in parts["model"]["vocab"].items()}
    special = {token["content"]: token["id"] for token in parts["added_tokens"]}
    return tiktoken.Encoding("byte-level", pat_str=SPLIT, mergeable_ranks={
        token: number for token, number in ranks.items() if number not in special.values()},
        special_tokens=special)


@lru_cache(maxsize=1)
def piece_encoder(definition: bytes) -> sentencepiece.SentencePieceProcessor:
    """The encoder of a sentence-piece model file."""
    return sentencepiece.SentencePieceProcessor(model_proto=definition)
