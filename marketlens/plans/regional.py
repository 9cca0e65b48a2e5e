"""Merchant benchmarks against peers of the same state as well as the same category.

A seller competes most directly with sellers shipping from the same state,
whose freight costs and delivery times are alike. This sets each
merchant-month against the median of merchants sharing its primary
category, its state and the month, with the same rules as the category
benchmark: delivered sales only, peers include the merchant itself, and a
zero median gives NULL deviations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from marketlens.functions.arith import safe_divide
from marketlens.operators.quantiles import exact_medians
from marketlens.plans.marts import materialized_peers

REGION_KEYS = ("merchant_state", "primary_category", "month_start")
REGION_BENCHMARK_COLUMNS = (
    "merchant_id", "merchant_city", "merchant_state", "primary_category", "month_start", "gmv",
    "orders", "avg_order_value", "regional_median_gmv", "regional_median_aov",
    "regional_peer_count", "gmv_vs_regional_median_pct", "aov_vs_regional_median_pct")


def region_benchmark(kpis: DataFrame, merchants: DataFrame) -> DataFrame:
    """Each delivered merchant-month against its state-and-category peers that month.

    ``kpis`` is ``merchant_monthly_kpis`` and ``merchants`` is
    ``dim_merchant``. Medians are exact and never gather a large peer group
    in one task; the per-group table is joined back once.
    """
    keys = list(REGION_KEYS)
    labelled = materialized_peers(kpis, merchants)
    counts = labelled.groupBy(*keys).agg(F.count(F.lit(1)).alias("regional_peer_count"))
    medians = exact_medians(labelled, keys, {"regional_median_gmv": F.col("gmv"),
                                             "regional_median_aov": F.col("avg_order_value")})
    groups = counts.join(medians, keys, "left")
    out = labelled.join(groups, keys)
    gmv, aov = F.col("gmv").cast("double"), F.col("avg_order_value")
    med_gmv, med_aov = F.col("regional_median_gmv"), F.col("regional_median_aov")
    return out.select(
        *REGION_BENCHMARK_COLUMNS[:-2],
        safe_divide(gmv - med_gmv, med_gmv).alias("gmv_vs_regional_median_pct"),
        safe_divide(aov - med_aov, med_aov).alias("aov_vs_regional_median_pct"))


# The median is the middle value, or the mean of the two middle values.
