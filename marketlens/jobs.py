"""Job entry points: each takes a session and the folder of raw Parquet tables.

A job builds its model over the raw tables in ``data_dir`` and returns the
result as a DataFrame. Jobs whose model is a published table (facts and
marts) write it first, replacing the stored contents, and return the
stored copy. Tables are stored under the session's shared folder
(``spark.checkpoint.dir``), in a sub-folder keyed by the input folder.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from marketlens.plans import marts
from marketlens.plans.models import Models
from marketlens.session import shared_folder
from marketlens.sources.storage import TableStore
from marketlens.sources.tables import raw_tables

ANALYTICS = "analytics"


def workspace_store(spark: SparkSession, data_dir: str) -> TableStore:
    """The table store for outputs derived from the tables in ``data_dir``."""
    tag = hashlib.sha1(os.path.abspath(data_dir).encode()).hexdigest()[:12]
    return TableStore(spark, f"{shared_folder(spark)}/marketlens/{tag}")


def models(spark: SparkSession, data_dir: str) -> Models:
    """The lazily built model graph over the raw tables in ``data_dir``."""
    return Models(spark, raw_tables(spark, data_dir))


def _stored(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return workspace_store(spark, data_dir).write(models(spark, data_dir).get(name), ANALYTICS,
                                                  name)


# staging
def run_stg_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return models(spark, data_dir).stg_orders


def run_stg_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return models(spark, data_dir).stg_order_items


def run_stg_order_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    return models(spark, data_dir).stg_order_payments


def run_stg_order_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return models(spark, data_dir).stg_order_reviews


def run_stg_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return models(spark, data_dir).stg_products


def run_stg_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    return models(spark, data_dir).stg_sellers


def run_stg_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return models(spark, data_dir).stg_customers


def run_stg_category_translation(spark: SparkSession, data_dir: str) -> DataFrame:
    return models(spark, data_dir).stg_category_translation


# core
def run_dim_product(spark: SparkSession, data_dir: str) -> DataFrame:
    return models(spark, data_dir).dim_product


def run_dim_merchant(spark: SparkSession, data_dir: str) -> DataFrame:
    return models(spark, data_dir).dim_merchant


def run_primary_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return models(spark, data_dir).primary_category


def run_merchant_lifetime_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return models(spark, data_dir).merchant_lifetime_activity


def run_dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """The date dimension over the whole calendar years the orders' dates span."""
    from marketlens.plans.core import dim_date_for_orders
    return dim_date_for_orders(models(spark, data_dir).stg_orders)


def run_merchant_geography(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each seller placed on the centroid of its zip prefix's distinct points."""
    from marketlens.plans.geography import merchant_geography
    m = models(spark, data_dir)
    return merchant_geography(m.stg_sellers, m.raw["geolocation"])


def run_fct_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the item fact, replace the stored table and return it."""
    return _stored(spark, data_dir, "fct_orders")


def run_fct_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the payment fact, replace the stored table and return it."""
    return _stored(spark, data_dir, "fct_payments")


# marts
def run_merchant_monthly_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return models(spark, data_dir).merchant_monthly_kpis


def run_category_peer_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    return models(spark, data_dir).category_peer_medians


def run_mart_merchant_benchmarks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the flagship benchmark mart, replace the stored table and return it."""
    return _stored(spark, data_dir, "mart_merchant_benchmarks")


def run_mart_weekly_category_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the weekly category mart, replace the stored table and return it."""
    return _stored(spark, data_dir, "mart_weekly_category_sales")


def run_mart_payment_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the payment mix mart, replace the stored table and return it."""
    return _stored(spark, data_dir, "mart_payment_mix")


def run_merchant_region_benchmarks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each merchant-month against the median of its state-and-category peers."""
    from marketlens.plans.regional import region_benchmark
    m = models(spark, data_dir)
    return region_benchmark(m.merchant_monthly_kpis, m.dim_merchant)


def run_peer_median_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    m = models(spark, data_dir)
    return marts.peer_median_approx(m.merchant_monthly_sales, m.dim_merchant)


def run_merchant_month_orders_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.merchant_month_orders_approx(models(spark, data_dir).order_lines)


def run_category_review_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Item-weighted review scores per purchase month and product category."""
    from marketlens.plans.satisfaction import category_review_trend
    m = models(spark, data_dir)
    return category_review_trend(m.fct_orders, m.dim_product)


def run_freight_share_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Freight against item revenue per purchase month and seller state."""
    from marketlens.plans.freight import freight_share_by_state
    m = models(spark, data_dir)
    return freight_share_by_state(m.order_lines, m.stg_sellers)


def run_payment_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each order's customer paid against what its items and freight cost."""
    from marketlens.plans.reconciliation import payment_reconciliation
    m = models(spark, data_dir)
    return payment_reconciliation(m.stg_orders, m.stg_order_items, m.stg_order_payments)


def run_review_answer_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hours from a review to its answer, per merchant and month of the review."""
    from marketlens.plans.answers import review_answer_delay
    m = models(spark, data_dir)
    return review_answer_delay(m.stg_order_reviews, m.stg_order_items)


def run_late_delivery_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the risk of late delivery on earlier orders, store it, and score the new ones."""
    from marketlens.plans.risk import at_purchase, late_delivery_risk, train_risk
    raw = raw_tables(spark, data_dir)
    placed = at_purchase(raw["shop_orders"], raw["order_items"], raw["customers"], raw["sellers"])
    return late_delivery_risk(placed, train_risk(workspace_store(spark, data_dir), placed))


def run_complaint_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words in review comments with the share of low scores that goes with them."""
    from marketlens.plans.complaints import complaint_words
    m = models(spark, data_dir)
    return complaint_words(m.raw["order_reviews"], m.stg_order_items, m.dim_product)


def run_category_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct merchants, products and buyers per category over 3 and 12 months."""
    from marketlens.plans.reach import category_reach, monthly_summaries
    m = models(spark, data_dir)
    summaries = monthly_summaries(m.order_lines, m.dim_product, m.stg_customers)
    return category_reach(workspace_store(spark, data_dir).write(summaries, ANALYTICS, "category_month_reach"))


def run_merchant_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merchants still selling in each month after their first delivered sale."""
    from marketlens.plans.cohorts import merchant_cohort_retention
    return merchant_cohort_retention(models(spark, data_dir).merchant_monthly_kpis)


def run_customer_repeat_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """People buying per month, and how many of them repeat or return."""
    from marketlens.plans.customers import customer_repeat_rate
    m = models(spark, data_dir)
    return customer_repeat_rate(m.stg_orders, m.stg_customers)


def run_delivery_punctuality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Late deliveries per purchase month and customer state."""
    from marketlens.plans.delivery import delivery_punctuality
    m = models(spark, data_dir)
    return delivery_punctuality(m.stg_orders, m.stg_customers)


# data checks
def run_check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line items without a price."""
    from marketlens.operators.checks import not_null
    return not_null(models(spark, data_dir).stg_order_items, "item_price")


def run_check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated item-fact keys with their counts."""
    from marketlens.operators.checks import unique
    return unique(models(spark, data_dir).order_lines, "order_item_key")


def run_check_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    from marketlens.plans.quality import accepted_values_report
    return accepted_values_report(models(spark, data_dir).get)


def run_check_relationships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows without their parent; the item fact is checked without its reviews."""
    from marketlens.plans.quality import relationships_report
    m = models(spark, data_dir)
    return relationships_report(lambda name: m.order_lines if name == "fct_orders" else m.get(name))


def run_check_composite_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    from marketlens.operators.checks import unique_combination
    return unique_combination(models(spark, data_dir).stg_order_items,
                              ["order_id", "order_item_id"])


def run_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failures of each of the 38 checks over freshly built models.

    Dimensions and facts are stored as they are built, since later models read them again.
    """
    from marketlens.plans.quality import SUITE, run_checks
    m, store = models(spark, data_dir), workspace_store(spark, data_dir)
    for name in ("dim_product", "dim_merchant", "fct_orders", "fct_payments"):
        m.use(name, store.write(m.get(name), ANALYTICS, name))
    return run_checks(SUITE, m.get)


def run_review_ties_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    from marketlens.plans.quality import review_ties_audit
    return review_ties_audit(raw_tables(spark, data_dir)["order_reviews"])


# reports
def _scored_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dated merchant-months with their primary category, without any median."""
    m = models(spark, data_dir)
    return marts.with_primary_category(m.merchant_monthly_kpis, m.dim_merchant).where(
        "month_start is not null")


def run_report_scorecards(spark: SparkSession, data_dir: str) -> DataFrame:
    from marketlens.plans.reports import scorecards
    return scorecards(_scored_months(spark, data_dir))


def run_report_scorecards_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    from marketlens.plans.reports import scorecards_by_category
    return scorecards_by_category(_scored_months(spark, data_dir))


def run_report_merchant_vs_peers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The category is chosen first, so only its medians are taken."""
    from marketlens.plans.reports import largest_gmv_category, peer_panel
    m = models(spark, data_dir)
    months = marts.with_primary_category(m.merchant_monthly_sales, m.dim_merchant)
    chosen = largest_gmv_category(months.where("month_start is not null"))
    merchants = m.dim_merchant.join(F.broadcast(chosen), "primary_category", "left_semi")
    return peer_panel(marts.benchmark(m.merchant_monthly_sales, merchants))


def run_report_payment_share(spark: SparkSession, data_dir: str) -> DataFrame:
    from marketlens.plans.reports import payment_share
    return payment_share(models(spark, data_dir).mart_payment_mix)


# forecast
def run_top_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    from marketlens.plans.forecast import top_categories
    return top_categories(models(spark, data_dir).mart_weekly_category_sales)


def _training(spark: SparkSession, data_dir: str) -> DataFrame:
    from marketlens.plans.forecast import top_categories, training_set
    weekly = models(spark, data_dir).mart_weekly_category_sales
    return training_set(weekly, top_categories(weekly))


def run_forecast_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    return _training(spark, data_dir)


def run_weekly_series_regularized(spark: SparkSession, data_dir: str) -> DataFrame:
    from marketlens.plans.forecast import weekly_series
    return weekly_series(_training(spark, data_dir), "linear")


def run_weekly_series_zero_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    from marketlens.plans.forecast import weekly_series
    return weekly_series(_training(spark, data_dir), "zero")


def run_forecast_fixed_order(spark: SparkSession, data_dir: str) -> DataFrame:
    from marketlens.plans.forecast import fixed_order_forecast, weekly_series
    return fixed_order_forecast(weekly_series(_training(spark, data_dir), "linear"))


def run_forecast_model_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the per-category models and store them under one fixed name."""
    from marketlens.plans.refresh import train_forecast
    return train_forecast(workspace_store(spark, data_dir), models(spark, data_dir))


def run_category_sales_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, then publish the forecast view over the stored model."""
    from marketlens.plans.refresh import publish_forecast_views, train_forecast
    store = workspace_store(spark, data_dir)
    m = models(spark, data_dir)
    train_forecast(store, m)
    return publish_forecast_views(store)["category_sales_forecast"]


def run_actuals_and_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    from marketlens.plans.refresh import publish_forecast_views, train_forecast
    store = workspace_store(spark, data_dir)
    m = models(spark, data_dir)
    train_forecast(store, m)
    return publish_forecast_views(store)["actuals_and_forecast"]


def run_report_sales_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    from marketlens.plans.forecast import top_categories
    from marketlens.plans.refresh import publish_forecast_views, train_forecast
    from marketlens.plans.reports import sales_outlook
    store = workspace_store(spark, data_dir)
    m = models(spark, data_dir)
    train_forecast(store, m)
    views = publish_forecast_views(store)
    return sales_outlook(views["actuals_and_forecast"],
                         top_categories(m.get("mart_weekly_category_sales")))


def run_forecast_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and store the model, publish both views, report their row counts."""
    from marketlens.plans.refresh import forecast_refresh
    return forecast_refresh(workspace_store(spark, data_dir), models(spark, data_dir))


def run_forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecasts made at past weeks beside what was then sold; their accuracy is stored too."""
    from marketlens.plans.refresh import replay_forecast
    return replay_forecast(workspace_store(spark, data_dir), run_weekly_series_regularized(spark, data_dir))


def run_merchant_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each merchant's expected sales over four weeks, with the forecast of four weeks earlier."""
    from marketlens.plans.outlook import merchant_outlook
    return merchant_outlook(models(spark, data_dir).order_lines)


def run_published_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the raw tables, publish the lasting views and count what a new session reads by name."""
    from marketlens.plans.models import STAGING_MODELS
    from marketlens.plans.refresh import publish_forecast_views, train_forecast
    from marketlens.plans.views import publish_views, published_views
    from marketlens.sources.csv_load import RAW_NAMESPACE, raw_tables_from_store
    from marketlens.sources.schemas import RAW_TABLES
    store = workspace_store(spark, data_dir)
    for name, table in raw_tables(spark, data_dir).items():
        store.write(table, RAW_NAMESPACE, name)
    m = Models(spark, raw_tables_from_store(store, tables=RAW_TABLES))
    publish_views(store, STAGING_MODELS)
    train_forecast(store, m)
    publish_forecast_views(store)
    later = TableStore(spark.newSession(), store.root)
    counts = [(name, view.count()) for name, view in published_views(later).items()]
    return spark.createDataFrame(counts, "view_name string, row_count bigint")


def run_warehouse_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and check every model over the raw tables; one report row per node."""
    from marketlens.plans.warehouse import build_warehouse
    result = build_warehouse(spark, raw_tables(spark, data_dir), workspace_store(spark, data_dir))
    return result.to_df(spark)


def run_quarantined_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Set bad raw rows aside and refresh on the rest; counts the rows set aside."""
    from marketlens.plans.quarantine import quarantined_refresh
    return quarantined_refresh(spark, raw_tables(spark, data_dir), workspace_store(spark, data_dir))
