"""Customer satisfaction by product category over time.

Each delivered item carries the score of its order's latest review, so an
order's score weighs by its item count, as in the merchant KPIs. Items take
their own product's display category. Per purchase month and category this
gives the items sold, how many carry a score, the mean score and the share
of scored items rated 1 or 2.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from marketlens.functions.arith import safe_divide
from marketlens.functions.dates import month_start
from marketlens.plans.marts import DELIVERED

LOW_SCORES = (1, 2)
CATEGORY_REVIEW_TREND_COLUMNS = ("month_start", "product_category", "items", "reviewed_items",
                                 "avg_review_score", "low_score_share")


def category_review_trend(fct: DataFrame, products: DataFrame,
                          status: str = DELIVERED) -> DataFrame:
    """Item-weighted review scores per purchase month and product category.

    ``fct`` is ``fct_orders`` and ``products`` is ``dim_product``; items of
    unknown products drop. All measures are partial aggregates, so a
    category holding most items is combined map-side.
    """
    p = products.select("product_id", "product_category")
    sold = fct.where(F.col("order_status") == status).join(p, "product_id")
    score = F.col("review_score")
    out = sold.groupBy(month_start("order_purchase_date").alias("month_start"),
                       "product_category").agg(
        F.count(F.lit(1)).alias("items"),
        F.count(score).alias("reviewed_items"),
        F.avg(score).alias("avg_review_score"),
        F.count_if(score.isin(*LOW_SCORES)).alias("_low"))
    return out.select("month_start", "product_category", "items", "reviewed_items",
                      "avg_review_score",
                      safe_divide(F.col("_low"), F.col("reviewed_items")).alias("low_score_share"))
