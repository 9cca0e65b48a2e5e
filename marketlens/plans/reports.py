"""Queries behind the dashboard panels.

Default categories are chosen inside the plan (an aggregate, a one-row
top-1 and a broadcast semi join), so no value travels through the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from marketlens.functions.arith import safe_divide


def _scorecard_measures():
    return [F.sum("gmv").cast("decimal(38,2)").alias("total_gmv"),
            F.sum("orders").cast("bigint").alias("total_orders"),
            safe_divide(F.sum("gmv"), F.sum("orders")).alias("avg_order_value"),
            F.avg("avg_review_score").alias("avg_review_score")]


def scorecards(benchmarks: DataFrame) -> DataFrame:
    """Total GMV, merchant-orders, their ratio and the mean merchant-month review score.

    ``total_orders`` counts an order once per merchant it bought from.
    """
    return benchmarks.agg(*_scorecard_measures())


def scorecards_by_category(benchmarks: DataFrame) -> DataFrame:
    """The scorecards per primary category."""
    return benchmarks.groupBy("primary_category").agg(*_scorecard_measures())


def _only(df: DataFrame, column: str, value: DataFrame | str) -> DataFrame:
    if isinstance(value, str):
        return df.where(F.col(column) == value)
    return df.join(F.broadcast(value.select(column)), column, "left_semi")


def largest_gmv_category(benchmarks: DataFrame) -> DataFrame:
    """One row: the primary category with the largest summed GMV (ties by name)."""
    totals = benchmarks.groupBy("primary_category").agg(F.sum("gmv").alias("_gmv"))
    return (totals.orderBy(F.col("_gmv").desc_nulls_last(), F.col("primary_category"))
            .limit(1).select("primary_category"))


def merchant_vs_peers(benchmarks: DataFrame, category: str | None = None) -> DataFrame:
    """Monthly GMV deviation from the median peer for one category's merchants."""
    chosen = category if category is not None else largest_gmv_category(benchmarks)
    return peer_panel(_only(benchmarks, "primary_category", chosen))


def peer_panel(benchmarks: DataFrame) -> DataFrame:
    """The columns of the merchant-against-peers panel."""
    return benchmarks.select(
        "merchant_id", "month_start", "gmv", "category_median_gmv", "category_peer_count",
        "gmv_vs_median_pct")


def payment_share(payment_mix: DataFrame) -> DataFrame:
    """Each payment method's share of the month's volume."""
    return payment_mix.select("month_start", "payment_type", "share_of_monthly_volume")


def sales_outlook(stacked: DataFrame, top: DataFrame | None = None,
                  category: str | None = None) -> DataFrame:
    """Actual and forecast weekly sales of one category (default: the top-ranked one)."""
    if category is not None:
        chosen: DataFrame | str = category
    else:
        chosen = top.where(F.col("sales_rank") == 1).select("product_category")
    return _only(stacked, "product_category", chosen).select(
        "week_start", "series_type", "sales", "lower_bound", "upper_bound")


# ---------------------------------------------------------------------------
