"""Marts: merchant benchmarks, weekly category sales and payment mix.

Three status scopes apply. Sales marts count orders whose status is exactly
'delivered'; the payment mix keeps every non-NULL status except 'canceled';
lifetime metrics and the primary category ignore status. GMV never includes
freight.
"""

from __future__ import annotations

import datetime as dt
from math import ceil, log2

from pyspark.sql import DataFrame, functions as F

from marketlens.functions.arith import safe_divide
from marketlens.functions.dates import month_start, week_start
from marketlens.operators.quantiles import approx_medians, exact_medians
from marketlens.operators.shares import share_of_total

DELIVERED = "delivered"
CANCELED = "canceled"
WEEKLY_WINDOW = (dt.date(2017, 1, 2), dt.date(2018, 8, 19))

KPI_COLUMNS = ("merchant_id", "month_start", "gmv", "orders", "avg_order_value",
               "avg_review_score", "avg_delivery_days")
BENCHMARK_COLUMNS = ("merchant_id", "merchant_city", "merchant_state", "primary_category",
                     "month_start", "gmv", "orders", "avg_order_value", "avg_review_score",
                     "avg_delivery_days", "category_median_gmv", "category_median_aov",
                     "category_peer_count", "gmv_vs_median_pct", "aov_vs_median_pct")


def delivered_sales(fct: DataFrame, status: str = DELIVERED) -> DataFrame:
    """Fact rows of orders whose status is exactly ``status``.

    The equality reaches the order table's scan as a pushed filter.
    """
    return fct.where(F.col("order_status") == status)


def merchant_monthly_kpis(fct: DataFrame, status: str = DELIVERED) -> DataFrame:
    """Delivered KPIs per merchant and purchase month.

    gmv sums item revenue (repeated rows each time, NULL prices skipped);
    orders counts distinct orders; the review and delivery means are over
    item rows, so an order weighs by its item count.
    """
    kpis = (delivered_sales(fct, status)
            .groupBy("merchant_id", month_start("order_purchase_date").alias("month_start"))
            .agg(F.sum("item_revenue").alias("gmv"),
                 F.count_distinct("order_id").alias("orders"),
                 F.avg("review_score").alias("avg_review_score"),
                 F.avg("delivery_days").alias("avg_delivery_days")))
    return kpis.select("merchant_id", "month_start", "gmv", "orders",
                       safe_divide(F.col("gmv"), F.col("orders")).alias("avg_order_value"),
                       "avg_review_score", "avg_delivery_days")


PEER_KEYS = ["primary_category", "month_start"]


def with_primary_category(kpis: DataFrame, merchants: DataFrame) -> DataFrame:
    """Merchant-months with their merchant's place and primary category."""
    m = merchants.select("merchant_id", "merchant_city", "merchant_state", "primary_category")
    return kpis.join(m, "merchant_id")


def peer_medians(labelled: DataFrame) -> DataFrame:
    """Exact median GMV and AOV with peer count per primary category and month.

    ``labelled`` holds merchant-month KPI rows with their merchant's
    primary category. The peer count includes rows with NULL metrics.
    """
    counts = labelled.groupBy(*PEER_KEYS).agg(F.count(F.lit(1)).alias("category_peer_count"))
    medians = exact_medians(labelled, PEER_KEYS, {"category_median_gmv": F.col("gmv"),
                                                  "category_median_aov": F.col("avg_order_value")})
    return (counts.join(medians, PEER_KEYS, "left")
                  .select(*PEER_KEYS, "category_median_gmv", "category_median_aov",
                          "category_peer_count"))


def materialized_peers(kpis: DataFrame, merchants: DataFrame) -> DataFrame:
    """Labelled merchant-months, checkpointed to the shared folder.

    The exact median reads its input in several passes, and the benchmark
    joins it back once more; checkpointing the merchant-month rows (the mart
    grain, far smaller than the facts) keeps the facts from being read and
    joined again for every pass, and cuts the lineage a lost executor would
    otherwise recompute.
    """
    return with_primary_category(kpis, merchants).checkpoint()


def category_peer_medians(kpis: DataFrame, merchants: DataFrame) -> DataFrame:
    """Exact peer medians of merchants listed in ``merchants`` (``dim_merchant``)."""
    return peer_medians(materialized_peers(kpis, merchants))


def peer_median_approx(kpis: DataFrame, merchants: DataFrame,
                       accuracy: int = 10_000) -> DataFrame:
    """Peer medians from a mergeable quantile sketch, rank error ``n / accuracy``."""
    return approx_medians(
        with_primary_category(kpis, merchants), PEER_KEYS,
        {"approx_median_gmv": F.col("gmv"), "approx_median_aov": F.col("avg_order_value")},
        accuracy, also=[F.count(F.lit(1)).alias("category_peer_count")])


def benchmark(kpis: DataFrame, merchants: DataFrame) -> DataFrame:
    """Each merchant-month set against the median of its category peers that month.

    The medians are computed once per (category, month) group and joined
    back; that group table is small, so adaptive execution broadcasts it
    instead of shuffling the merchant-months a second time.
    """
    labelled = materialized_peers(kpis, merchants)
    medians = peer_medians(labelled)
    out = labelled.join(medians, ["primary_category", "month_start"])
    gmv = F.col("gmv").cast("double")
    aov = F.col("avg_order_value")
    return out.select(
        *BENCHMARK_COLUMNS[:-2],
        safe_divide(gmv - F.col("category_median_gmv"), F.col("category_median_gmv"))
        .alias("gmv_vs_median_pct"),
        safe_divide(aov - F.col("category_median_aov"), F.col("category_median_aov"))
        .alias("aov_vs_median_pct"))


def mart_weekly_category_sales(fct: DataFrame, products: DataFrame,
                               start: dt.date = WEEKLY_WINDOW[0],
                               end: dt.date = WEEKLY_WINDOW[1],
                               status: str = DELIVERED) -> DataFrame:
    """Delivered revenue and distinct orders per Monday week and product category.

    Each item takes its own product's category (``products`` is
    ``dim_product``). Purchases outside ``start``..``end`` (both included)
    and items of unknown products drop; weeks without sales are absent.
    """
    sales = (delivered_sales(fct, status)
             .where(F.col("order_purchase_date").between(F.lit(start), F.lit(end)))
             .join(products.select("product_id", "product_category"), "product_id"))
    return (sales.groupBy(week_start("order_purchase_date").alias("week_start"),
                          "product_category")
                 .agg(F.sum("item_revenue").alias("total_sales"),
                      F.count_distinct("order_id").alias("orders")))


def mart_payment_mix(payments: DataFrame, excluded_status: str = CANCELED) -> DataFrame:
    """Monthly payment-method mix of orders not in ``excluded_status``.

    ``payments`` is ``fct_payments``. NULL statuses drop too. The share of
    the month's volume is computed over the aggregated rows (a handful of
    methods per month), never over the legs.
    """
    kept = payments.where(F.col("order_status") != excluded_status)
    agg = (kept.groupBy(month_start("order_purchase_date").alias("month_start"), "payment_type")
               .agg(F.count(F.lit(1)).alias("payment_count"),
                    F.sum("payment_value").alias("payment_volume"),
                    F.avg("payment_installments").alias("avg_installments")))
    return share_of_total(agg, ["month_start"], "payment_volume", "share_of_monthly_volume")


def merchant_month_order_sketches(fct: DataFrame, relative_error: float = 0.01,
                                  status: str = DELIVERED) -> DataFrame:
    """A mergeable count sketch (HyperLogLog) of the delivered orders per merchant and month.

    A sketch holds the few orders of a small merchant as they are and fills
    its registers only for a large one, so most take well under a kilobyte.
    """
    registers_log2 = min(max(ceil(2 * log2(1.04 / relative_error)), 4), 21)
    return (delivered_sales(fct, status)
            .groupBy("merchant_id", month_start("order_purchase_date").alias("month_start"))
            .agg(F.hll_sketch_agg("order_id", F.lit(registers_log2)).alias("orders")))


def merchant_month_orders_approx(fct: DataFrame, relative_error: float = 0.01,
                                 status: str = DELIVERED) -> DataFrame:
    """Approximate distinct delivered orders per merchant and month."""
    sketches = merchant_month_order_sketches(fct, relative_error, status)
    return sketches.select("merchant_id", "month_start", F.greatest(
        F.lit(1), F.hll_sketch_estimate("orders")).cast("bigint").alias("approx_orders"))


# ---------------------------------------------------------------------------
