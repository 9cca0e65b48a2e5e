"""What each order's customer paid, set against what its items and freight cost.

Orders that are underpaid, overpaid or missing on one side show as a
difference or a NULL, whatever their status.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F


def payment_reconciliation(orders: DataFrame, items: DataFrame, payments: DataFrame) -> DataFrame:
    """One row per order found in any of the three staging models.

    ``charged`` is price plus freight over the order's items, NULL without
    items or if any price is missing; ``paid`` sums the payment legs, NULL
    without any. Repeated rows count each time, so a doubled export row shows
    as a difference. Sums are exact and are taken before the joins, which all
    use the order id.
    """
    cost = F.sum(F.col("item_price") + F.col("freight_value"))
    charged = items.groupBy("order_id").agg(
        F.when(F.count_if(F.col("item_price").isNull()) == 0, cost)
        .cast("decimal(28,2)").alias("charged"))
    paid = payments.groupBy("order_id").agg(
        F.sum("payment_value").cast("decimal(28,2)").alias("paid"))
    return (orders.select("order_id", "order_status")
            .join(charged, "order_id", "full").join(paid, "order_id", "full")
            .select("order_id", "order_status", "charged", "paid",
                    (F.col("paid") - F.col("charged")).alias("difference")))


PAYMENT_RECONCILIATION_SQL = """
WITH ids AS (
  SELECT order_id FROM shop_orders UNION SELECT order_id FROM order_items
  UNION SELECT order_id FROM order_payments)
SELECT order_id,
       (SELECT max(order_status) FROM shop_orders o WHERE o.order_id = ids.order_id) AS order_status,
       c.charged, p.paid, p.paid - c.charged AS difference
FROM ids
LEFT JOIN (SELECT order_id, CASE WHEN bool_and(price IS NOT NULL) THEN sum(price + freight_value) END AS charged
           FROM order_items GROUP BY order_id) c USING (order_id)
LEFT JOIN (SELECT order_id, sum(payment_value) AS paid
           FROM order_payments GROUP BY order_id) p USING (order_id)"""
