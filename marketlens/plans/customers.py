"""Repeat and returning customers per purchase month.

Customers are exported once per order, so the only link between orders of
the same person is ``customer_unique_id``. Per month of delivered
purchases this counts the people buying, the people placing two or more
orders in that month, and the people whose first delivered purchase was in
an earlier month.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from marketlens.functions.arith import safe_divide
from marketlens.functions.dates import month_start
from marketlens.plans.marts import DELIVERED
from marketlens.plans.sql import with_ctes
from marketlens.plans.staging import STG_CUSTOMERS_CTE, STG_ORDERS_CTE

CUSTOMER_REPEAT_RATE_COLUMNS = ("month_start", "customers", "orders", "repeat_customers",
                                "repeat_rate", "returning_customers", "returning_rate")


def customer_repeat_rate(orders: DataFrame, customers: DataFrame,
                         status: str = DELIVERED) -> DataFrame:
    """Per purchase month: people, orders, repeat and returning people and their rates.

    ``orders`` is ``stg_orders`` and ``customers`` is ``stg_customers``;
    orders whose customer is not exported drop. Orders are first reduced to
    one row per (month, person), at most one per calendar month for each
    person however many orders they place, so the per-person window that
    finds the first month never holds more than a calendar's worth of rows.
    """
    bought = (orders.where(F.col("order_status") == status)
              .select("order_id", "customer_id",
                      month_start("order_purchase_date").alias("month_start")))
    people = bought.join(customers.select("customer_id", "customer_unique_id"), "customer_id")
    per_month = people.groupBy("month_start", "customer_unique_id").agg(
        F.count_distinct("order_id").alias("_orders"))
    first = F.min("month_start").over(Window.partitionBy("customer_unique_id"))
    flagged = per_month.withColumn("_first", first)
    out = flagged.groupBy("month_start").agg(
        F.count(F.lit(1)).alias("customers"),
        F.sum("_orders").alias("orders"),
        F.count_if(F.col("_orders") >= 2).alias("repeat_customers"),
        F.count_if(F.col("_first") < F.col("month_start")).alias("returning_customers"))
    return out.select(
        "month_start", "customers", "orders", "repeat_customers",
        safe_divide(F.col("repeat_customers"), F.col("customers")).alias("repeat_rate"),
        "returning_customers",
        safe_divide(F.col("returning_customers"), F.col("customers")).alias("returning_rate"))


CUSTOMER_REPEAT_RATE_SQL = with_ctes(STG_ORDERS_CTE, STG_CUSTOMERS_CTE, """per_month AS (
  SELECT CAST(date_trunc('month', o.order_purchase_date) AS DATE) AS month_start,
         c.customer_unique_id, count(DISTINCT o.order_id) AS n
  FROM stg_orders o JOIN stg_customers c ON o.customer_id = c.customer_id
  WHERE o.order_status = 'delivered'
  GROUP BY 1, 2)""", """flagged AS (
  SELECT *, min(month_start) OVER (PARTITION BY customer_unique_id) AS first_month
  FROM per_month)""", select="""
SELECT month_start, CAST(count(*) AS BIGINT) AS customers, CAST(sum(n) AS BIGINT) AS orders,
       CAST(count(*) FILTER (WHERE n >= 2) AS BIGINT) AS repeat_customers,
       count(*) FILTER (WHERE n >= 2) / count(*) AS repeat_rate,
       CAST(count(*) FILTER (WHERE first_month < month_start) AS BIGINT) AS returning_customers,
       count(*) FILTER (WHERE first_month < month_start) / count(*) AS returning_rate
FROM flagged GROUP BY month_start""")
