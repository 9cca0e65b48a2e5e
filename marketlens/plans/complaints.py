"""Which words in review comments go with unhappy customers, per product category."""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator

import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, functions as F

from marketlens.functions.arith import safe_divide

LOW_SCORES = (1, 2)


def different_words(text: Column) -> Column:
    """The different words of a text, in lower case with composed accents.

    A word is a longest run of letters with their combining marks. Spark has
    no Unicode normalisation of its own, so this runs in Arrow batches.
    """
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        word = regex.compile(r"\p{L}[\p{L}\p{M}]*")
        for batch in batches:
            texts = [unicodedata.normalize("NFC", (value or "").lower()) for value in batch.to_pylist()]
            yield pa.array([sorted(set(word.findall(value))) for value in texts], pa.list_(pa.string()))

    return F.arrow_udf(run, "array<string>")(text)


def complaint_words(reviews: DataFrame, items: DataFrame, products: DataFrame) -> DataFrame:
    """Reviews and low scores per category and word, beside the category's own share of low scores.

    ``reviews`` are the raw reviews, each counted; those without a score drop.
    ``items`` are staged line items and ``products`` is ``dim_product``: a review
    belongs once to each category among its order's known products. The share
    of the category is taken over its reviews with any word.
    """
    categories = (items.select("order_id", "product_id").join(products, "product_id")
                  .select("order_id", "product_category").distinct())
    text = F.concat_ws("\n", "review_comment_title", "review_comment_message")
    worded = (reviews.where(F.col("review_score").isNotNull())
              .select("order_id", F.col("review_score").isin(*LOW_SCORES).cast("bigint").alias("low"),
                      different_words(text).alias("words"))
              .where(F.size("words") > 0))
    # NULL stands for any word, so the category's own counts come from the same aggregate.
    counts = (worded.join(categories, "order_id")
              .select("product_category", "low", F.explode(F.array_append("words", F.lit(None))).alias("word"))
              .groupBy("product_category", "word").agg(F.count(F.lit(1)).alias("reviews"), F.sum("low").alias("low_reviews")))
    share = safe_divide(F.col("low_reviews"), F.col("reviews"))
    overall = counts.where(F.col("word").isNull()).select("product_category", share.alias("category_low_share"))
    return counts.where(F.col("word").isNotNull()).join(overall, "product_category").select(
        "product_category", "word", "reviews", "low_reviews", share.alias("low_share"), "category_low_share")
