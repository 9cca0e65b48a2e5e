"""Delivery punctuality: how often delivered orders arrive after their estimated date.

An order is late when its customer delivery falls on a calendar day after
the estimated delivery day; the days late are the midnights between them.
Orders are counted once each (order ids are unique in the orders export),
in their purchase month, under the state of the customer who placed them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from marketlens.functions.arith import safe_divide
from marketlens.functions.dates import days_between, month_start, to_day
from marketlens.plans.marts import DELIVERED
from marketlens.plans.sql import with_ctes
from marketlens.plans.staging import STG_CUSTOMERS_CTE, STG_ORDERS_CTE

DELIVERY_PUNCTUALITY_COLUMNS = ("month_start", "customer_state", "delivered_orders",
                                "late_orders", "late_rate", "avg_delivery_days",
                                "avg_days_late")


def delivery_punctuality(orders: DataFrame, customers: DataFrame,
                         status: str = DELIVERED) -> DataFrame:
    """Per purchase month and customer state: delivered and late orders, rates and means.

    ``orders`` is ``stg_orders`` and ``customers`` is ``stg_customers``.
    Only orders with status ``status`` and a customer delivery time count;
    orders whose customer is not exported drop. ``avg_days_late`` is over
    the late orders only (NULL when none is late). Every measure is a
    partial aggregate, so a state holding most orders is combined map-side.
    """
    done = (orders.where((F.col("order_status") == status)
                         & F.col("order_delivered_customer_date").isNotNull())
            .select("order_id", "customer_id", "delivery_days",
                    month_start("order_purchase_date").alias("month_start"),
                    days_between(to_day("order_delivered_customer_date"),
                                 to_day("order_estimated_delivery_date")).alias("_late_by")))
    placed = done.join(customers.select("customer_id", "customer_state"), "customer_id")
    late = F.col("_late_by") > 0
    out = placed.groupBy("month_start", "customer_state").agg(
        F.count(F.lit(1)).alias("delivered_orders"),
        F.count_if(late).alias("late_orders"),
        F.avg("delivery_days").alias("avg_delivery_days"),
        F.avg(F.when(late, F.col("_late_by"))).alias("avg_days_late"))
    return out.select(
        "month_start", "customer_state", "delivered_orders", "late_orders",
        safe_divide(F.col("late_orders"), F.col("delivered_orders")).alias("late_rate"),
        "avg_delivery_days", "avg_days_late")


DELIVERY_PUNCTUALITY_SQL = with_ctes(STG_ORDERS_CTE, STG_CUSTOMERS_CTE, """done AS (
  SELECT order_id, customer_id, delivery_days,
         CAST(date_trunc('month', order_purchase_date) AS DATE) AS month_start,
         CAST(CAST(order_delivered_customer_date AS DATE)
              - CAST(order_estimated_delivery_date AS DATE) AS BIGINT) AS late_by
  FROM stg_orders
  WHERE order_status = 'delivered' AND order_delivered_customer_date IS NOT NULL)""",
                                     select="""
SELECT d.month_start, c.customer_state, CAST(count(*) AS BIGINT) AS delivered_orders,
       CAST(count(*) FILTER (WHERE d.late_by > 0) AS BIGINT) AS late_orders,
       count(*) FILTER (WHERE d.late_by > 0) / count(*) AS late_rate,
       avg(d.delivery_days) AS avg_delivery_days,
       avg(CASE WHEN d.late_by > 0 THEN d.late_by END) AS avg_days_late
FROM done d JOIN stg_customers c ON d.customer_id = c.customer_id
GROUP BY d.month_start, c.customer_state""")
