"""The model graph: every staging, core and mart model over one set of raw tables.

Models are built lazily and at most once per graph, so a DataFrame shared
by several marts (the item fact, the merchant dimension) is one plan
fragment that Spark can reuse.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession, functions as F

from marketlens.plans import core, marts, staging

# The sixteen models in dependency order, and the models each one reads.
MODEL_INPUTS: dict[str, tuple[str, ...]] = {
    "stg_orders": (),
    "stg_order_items": (),
    "stg_order_payments": (),
    "stg_order_reviews": (),
    "stg_products": (),
    "stg_sellers": (),
    "stg_customers": (),
    "stg_category_translation": (),
    "dim_date": (),
    "dim_product": ("stg_products", "stg_category_translation"),
    "dim_merchant": ("stg_sellers", "stg_order_items", "dim_product"),
    "fct_orders": ("stg_order_items", "stg_orders", "stg_order_reviews"),
    "fct_payments": ("stg_order_payments", "stg_orders"),
    "mart_merchant_benchmarks": ("fct_orders", "dim_merchant"),
    "mart_weekly_category_sales": ("fct_orders", "dim_product"),
    "mart_payment_mix": ("fct_payments",),
}
STAGING_MODELS = tuple(m for m in MODEL_INPUTS if m.startswith("stg_"))


class Models:
    """Lazily built models over a mapping of raw table name to DataFrame.

    ``overrides`` replaces any model by a given DataFrame (for example the
    stored copy of a table), so later models read it instead of rebuilding.
    """

    def __init__(self, spark: SparkSession, raw: Mapping[str, DataFrame],
                 overrides: Mapping[str, DataFrame] | None = None):
        self.spark = spark
        self.raw = raw
        self._overrides = dict(overrides or {})

    def get(self, name: str) -> DataFrame:
        if name in self._overrides:
            return self._overrides[name]
        return getattr(self, name)

    def use(self, name: str, df: DataFrame) -> None:
        """Make later models read ``df`` as model ``name``."""
        self._overrides[name] = df

    # staging
    @cached_property
    def stg_orders(self) -> DataFrame:
        return staging.stg_orders(self.raw["shop_orders"])

    @cached_property
    def stg_order_items(self) -> DataFrame:
        return staging.stg_order_items(self.raw["order_items"])

    @cached_property
    def stg_order_payments(self) -> DataFrame:
        return staging.stg_order_payments(self.raw["order_payments"])

    @cached_property
    def stg_order_reviews(self) -> DataFrame:
        return staging.stg_order_reviews(self.raw["order_reviews"])

    @cached_property
    def stg_products(self) -> DataFrame:
        return staging.stg_products(self.raw["products"])

    @cached_property
    def stg_sellers(self) -> DataFrame:
        return staging.stg_sellers(self.raw["sellers"])

    @cached_property
    def stg_customers(self) -> DataFrame:
        return staging.stg_customers(self.raw["customers"])

    @cached_property
    def stg_category_translation(self) -> DataFrame:
        return staging.stg_category_translation(self.raw["product_category_translation"])

    # core
    @cached_property
    def dim_date(self) -> DataFrame:
        return core.dim_date_for_orders(self.raw["shop_orders"])

    @cached_property
    def dim_product(self) -> DataFrame:
        return core.dim_product(self.get("stg_products"), self.get("stg_category_translation"))

    @cached_property
    def primary_category(self) -> DataFrame:
        return core.primary_category(self.get("stg_order_items"), self.get("dim_product"))

    @cached_property
    def merchant_lifetime_activity(self) -> DataFrame:
        return core.merchant_lifetime_activity(self.get("stg_order_items"))

    @cached_property
    def dim_merchant(self) -> DataFrame:
        return core.dim_merchant(self.get("stg_sellers"), self.get("stg_order_items"),
                                 self.get("dim_product"))

    @cached_property
    def fct_orders(self) -> DataFrame:
        return core.fct_orders(self.get("stg_order_items"), self.get("stg_orders"),
                               self.get("stg_order_reviews"))

    @cached_property
    def order_lines(self) -> DataFrame:
        if "fct_orders" in self._overrides:
            return self._overrides["fct_orders"]
        return core.order_lines(self.get("stg_order_items"), self.get("stg_orders"))

    @cached_property
    def fct_payments(self) -> DataFrame:
        return core.fct_payments(self.get("stg_order_payments"), self.get("stg_orders"))

    # marts
    @cached_property
    def merchant_monthly_kpis(self) -> DataFrame:
        return marts.merchant_monthly_kpis(self.get("fct_orders"))

    @cached_property
    def merchant_monthly_sales(self) -> DataFrame:
        """The monthly KPIs with NULL review scores, for readers that need no reviews."""
        return marts.merchant_monthly_kpis(
            self.get("order_lines").withColumn("review_score", F.lit(None).cast("double")))

    @cached_property
    def category_peer_medians(self) -> DataFrame:
        return marts.category_peer_medians(self.get("merchant_monthly_sales"),
                                           self.get("dim_merchant"))

    @cached_property
    def mart_merchant_benchmarks(self) -> DataFrame:
        return marts.benchmark(self.get("merchant_monthly_kpis"), self.get("dim_merchant"))

    @cached_property
    def mart_weekly_category_sales(self) -> DataFrame:
        return marts.mart_weekly_category_sales(self.get("order_lines"), self.get("dim_product"))

    @cached_property
    def mart_payment_mix(self) -> DataFrame:
        return marts.mart_payment_mix(self.get("fct_payments"))
