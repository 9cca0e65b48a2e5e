"""Applying batches of new raw rows to the stored merchant benchmarks in place.

A batch can change the KPIs of old months (late items, orders or reviews), the
peer medians of those months, and a merchant's lifetime primary category, which
moves all of that merchant's months to another peer group. No raw table is read
again for that:

* the monthly KPIs are kept by a ``StreamingMart``, which reads only the stored
  months that a batch touches;
* the revenue of each merchant and category is kept per batch, so the primary
  categories follow from a sum over these few rows.

The benchmarks of the touched months, and of the months of every merchant whose
primary category changed, are computed from the stored KPIs and replaced with
dynamic partition overwrite; all other months stay as stored.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, functions as F

from marketlens.operators.ranking import dominant_label
from marketlens.plans import core, marts, staging
from marketlens.sources.storage import TableStore
from marketlens.streaming.marts import MERCHANT_MONTHLY_KPIS, StreamingMart

GROWING = MERCHANT_MONTHLY_KPIS.sources
MART_SCHEMA = (
    "merchant_id string, merchant_city string, merchant_state string, primary_category string, "
    "gmv decimal(28,2), orders bigint, avg_order_value double, avg_review_score double, "
    "avg_delivery_days double, category_median_gmv double, category_median_aov double, "
    "category_peer_count bigint, gmv_vs_median_pct double, aov_vs_median_pct double, "
    "month_start date")


class BenchmarkTable:
    """The merchant benchmarks stored under ``root``, kept current by batches."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.store = TableStore(spark, self.root)
        self.kpis = StreamingMart(spark, MERCHANT_MONTHLY_KPIS, f"{self.root}/kpis")

    def _replace(self, rows: DataFrame, name: str, partition: str) -> None:
        (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(partition).parquet(f"{self.root}/{name}"))

    def read(self) -> DataFrame:
        """The stored benchmarks."""
        rows = self.spark.read.schema(MART_SCHEMA).parquet(f"{self.root}/mart_merchant_benchmarks")
        return rows.select(*marts.BENCHMARK_COLUMNS)

    def _merchants(self, lookups: Mapping[str, DataFrame], items: DataFrame, batch_id: int) -> DataFrame:
        """Every merchant's place and primary category with the items of this batch."""
        products = core.dim_product(
            staging.stg_products(lookups["products"]),
            staging.stg_category_translation(lookups["product_category_translation"]))
        revenue = (staging.stg_order_items(items).join(products, "product_id")
                   .groupBy("seller_id", "product_category").agg(F.sum("item_price").alias("revenue")))
        self._replace(revenue.withColumn("batch", F.lit(batch_id)), "category_revenue", "batch")
        primary = dominant_label(self.spark.read.parquet(f"{self.root}/category_revenue"),
                                 "seller_id", "product_category", "revenue", total="_total")
        return (staging.stg_sellers(lookups["sellers"]).join(primary, "seller_id", "left")
                .select(F.col("seller_id").alias("merchant_id"), F.col("seller_city").alias("merchant_city"),
                        F.col("seller_state").alias("merchant_state"),
                        F.coalesce("product_category", F.lit("unknown")).alias("primary_category")))

    def apply(self, batch: Mapping[str, DataFrame], lookups: Mapping[str, DataFrame], batch_id: int) -> DataFrame:
        """Take in the new rows of orders, items and reviews; returns the stored benchmarks.

        ``lookups`` holds sellers, products and category translations. Batches
        are numbered from 0, the first one being the initial load. A batch that
        was stopped is applied again under its number and changes nothing twice.
        """
        months = self.kpis.absorb(batch, batch_id)
        merchants = self._merchants(lookups, batch["order_items"], batch_id).checkpoint()
        kpis = self.kpis.result()
        if self.store.exists("state", "merchants"):
            before = self.store.read("state", "merchants").select(
                "merchant_id", F.col("primary_category").alias("_before"))
            moved = merchants.join(before, "merchant_id").where(F.col("primary_category") != F.col("_before"))
            rows = kpis.join(moved, "merchant_id", "left_semi").select("month_start").distinct().collect()
            months = sorted({*months, *[r.month_start for r in rows]})  # bounded by the calendar
        touched = marts.benchmark(kpis.where(F.col("month_start").isin(months)), merchants)
        self._replace(touched, "mart_merchant_benchmarks", "month_start")
        # Stored last: a run stopped before this finds the same changes again.
        self.store.write(merchants, "state", "merchants")
        return self.read()
