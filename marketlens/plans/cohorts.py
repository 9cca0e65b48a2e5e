"""Merchant cohorts: do sellers keep selling after their first month?

A merchant joins the cohort of the month of its first delivered sale. For
each cohort and each month from then on in which any of its merchants sold,
this counts the cohort's merchants with a delivered sale that month and
their share of the cohort.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from marketlens.functions.arith import safe_divide

COHORT_COLUMNS = ("cohort_month", "month_start", "months_since_first", "cohort_size",
                  "active_merchants", "retention_rate")


def merchant_cohort_retention(kpis: DataFrame) -> DataFrame:
    """Active merchants per first-sale cohort and month.

    ``kpis`` is ``merchant_monthly_kpis``: one row per merchant and month
    with a delivered sale, so each merchant has at most one row per
    calendar month and the per-merchant window that finds its first month
    never holds more than a calendar's worth of rows.
    """
    active = kpis.select("merchant_id", "month_start").distinct()
    first = F.min("month_start").over(Window.partitionBy("merchant_id"))
    tagged = active.withColumn("cohort_month", first)
    counts = tagged.groupBy("cohort_month", "month_start").agg(
        F.count(F.lit(1)).alias("active_merchants"))
    sizes = (tagged.where(F.col("month_start") == F.col("cohort_month"))
             .groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size")))
    out = counts.join(sizes, "cohort_month")
    return out.select(
        "cohort_month", "month_start",
        F.months_between("month_start", "cohort_month").cast("bigint").alias("months_since_first"),
        "cohort_size", "active_merchants",
        safe_divide(F.col("active_merchants"), F.col("cohort_size")).alias("retention_rate"))
