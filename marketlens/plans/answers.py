"""How long customers wait for an answer to their review, by merchant and month."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from marketlens.functions.dates import hours_between, month_start, to_day


def review_answer_delay(reviews: DataFrame, items: DataFrame) -> DataFrame:
    """Reviews, unanswered reviews and mean hours to the answer per merchant and month.

    ``reviews`` is ``stg_order_reviews`` (one review per order). A review
    counts once for every merchant with items in its order, and in the month
    it was created. Answers dated before the review count as negative hours;
    the mean is NULL when none is answered.
    """
    sold = items.select("order_id", F.col("seller_id").alias("merchant_id")).distinct()
    hours = hours_between("review_answer_timestamp", "review_creation_date")
    return (reviews.join(sold, "order_id")
            .groupBy("merchant_id", month_start(to_day("review_creation_date")).alias("month_start"))
            .agg(F.count("*").alias("reviews"),
                 F.count_if(F.col("review_answer_timestamp").isNull()).alias("unanswered"),
                 F.avg(hours).alias("avg_answer_hours")))


REVIEW_ANSWER_DELAY_SQL = """
WITH latest AS (
  SELECT order_id, review_creation_date AS created, review_answer_timestamp AS answered
  FROM order_reviews
  QUALIFY row_number() OVER (
    PARTITION BY order_id ORDER BY review_answer_timestamp DESC NULLS LAST, review_id,
    review_score NULLS LAST, review_creation_date) = 1)
SELECT seller_id AS merchant_id, CAST(date_trunc('month', created) AS DATE) AS month_start,
       count(*) AS reviews, count(*) - count(answered) AS unanswered,
       avg(epoch(answered - created) / 3600.0) AS avg_answer_hours
FROM latest JOIN (SELECT DISTINCT order_id, seller_id FROM order_items) USING (order_id)
GROUP BY ALL"""
