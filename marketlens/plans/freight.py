"""How much freight adds to what buyers pay, by the state the seller ships from.

Per purchase month and seller state of delivered items: the items sold,
their revenue, their freight, freight as a share of revenue and the mean
freight per item. Freight is summed exactly; the ratio is taken once at the
end.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from marketlens.functions.arith import safe_divide
from marketlens.functions.dates import month_start
from marketlens.plans.marts import DELIVERED

FREIGHT_SHARE_COLUMNS = ("month_start", "seller_state", "items", "item_revenue",
                         "freight_value", "freight_share", "avg_freight_per_item")


def freight_share_by_state(lines: DataFrame, sellers: DataFrame,
                           status: str = DELIVERED) -> DataFrame:
    """Freight against item revenue per purchase month and seller state.

    ``lines`` are sold items with their order header (``fct_orders`` or its
    review-free form) and ``sellers`` is ``stg_sellers``; items of sellers
    not exported drop. Sums and counts are partial aggregates, so a state
    holding most items is combined map-side before the shuffle.
    """
    s = sellers.select(F.col("seller_id").alias("merchant_id"), "seller_state")
    sold = lines.where(F.col("order_status") == status).join(s, "merchant_id")
    out = sold.groupBy(month_start("order_purchase_date").alias("month_start"),
                       "seller_state").agg(
        F.count(F.lit(1)).alias("items"),
        F.sum("item_revenue").alias("item_revenue"),
        F.sum("freight_value").alias("freight_value"),
        F.avg(F.col("freight_value").cast("double")).alias("avg_freight_per_item"))
    return out.select("month_start", "seller_state", "items", "item_revenue", "freight_value",
                      safe_divide(F.col("freight_value"), F.col("item_revenue"))
                      .alias("freight_share"),
                      "avg_freight_per_item")
