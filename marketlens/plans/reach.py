"""How many different merchants, products and buyers a category reaches over any span of months.

Distinct counts of months do not add up, since the same merchant sells in many
of them. So each category and month keeps mergeable count sketches
(HyperLogLog) of its merchants, products and buyers; a span is answered by
merging the sketches of its months, without reading any sale again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, functions as F

from marketlens.functions.dates import month_start
from marketlens.plans.marts import delivered_sales

COUNTED = ("merchants", "products", "buyers")
SKETCH_SIZE = 14  # 2**14 registers: a standard error of 0.8%, 16 KB at most


def monthly_summaries(lines: DataFrame, products: DataFrame, customers: DataFrame) -> DataFrame:
    """(product_category, month_start, merchants, products, buyers): one sketch per count.

    ``lines`` are sold items (``fct_orders``), ``products`` is ``dim_product``
    and ``customers`` tells the person behind a customer_id; items of unknown
    products drop, unknown customers count as no buyer.
    """
    people = customers.select("customer_id", "customer_unique_id")
    sales = (delivered_sales(lines).select("merchant_id", "product_id", "customer_id", "order_purchase_date")
             .join(products.select("product_id", "product_category"), "product_id")
             .join(people, "customer_id", "left"))
    sketch = lambda column: F.hll_sketch_agg(column, F.lit(SKETCH_SIZE))
    return sales.groupBy("product_category", month_start("order_purchase_date").alias("month_start")).agg(
        sketch("merchant_id").alias("merchants"), sketch("product_id").alias("products"),
        sketch("customer_unique_id").alias("buyers"))


def category_reach(summaries: DataFrame, spans: Sequence[int] = (3, 12)) -> DataFrame:
    """Distinct counts per category, month with sales and span that ends with it.

    A span of n is the month and the n - 1 calendar months before it. Each
    summary is dealt to the months whose spans hold it, so categories of any
    age take one aggregate.
    """
    held_by = summaries.select("*", F.explode(F.array(*map(F.lit, spans))).alias("span_months")).withColumn(
        "_later", F.explode(F.sequence(F.lit(0), F.col("span_months") - 1)))
    counts = held_by.groupBy(
        "product_category", F.add_months("month_start", F.col("_later")).alias("month_start"),
        F.col("span_months").cast("bigint").alias("span_months")).agg(
        F.min("_later").alias("_nearest"),
        *[F.coalesce(F.hll_sketch_estimate(F.hll_union_agg(name)), F.lit(0)).cast("bigint").alias(name)
          for name in COUNTED])
    return counts.where(F.col("_nearest") == 0).drop("_nearest")
