"""Staging models: typed, renamed and deduplicated views of the raw tables.

Nothing is filtered here except the review deduplication; dirty values
(odd status spellings, NULL prices, repeated rows) pass through so that the
data checks can report them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from marketlens.functions.dates import days_between, to_day
from marketlens.functions.text import title_case
from marketlens.operators.ranking import first_by_order
from marketlens.plans.sql import title_case_sql, with_ctes


def stg_orders(orders: DataFrame) -> DataFrame:
    """Orders with the purchase date and calendar days from purchase to delivery.

    ``delivery_days`` counts midnights crossed (negative when the delivery
    is dated before the purchase, NULL without a delivery time).
    """
    purchase_date = to_day("order_purchase_timestamp")
    return orders.select(
        "order_id", "customer_id", "order_status", "order_purchase_timestamp",
        purchase_date.alias("order_purchase_date"),
        "order_approved_at", "order_delivered_carrier_date", "order_delivered_customer_date",
        "order_estimated_delivery_date",
        days_between(to_day("order_delivered_customer_date"), purchase_date).alias("delivery_days"))


def stg_order_items(items: DataFrame) -> DataFrame:
    """Line items as exported, with ``price`` renamed to ``item_price``."""
    return items.select(
        "order_id", "order_item_id", "product_id", "seller_id", "shipping_limit_date",
        F.col("price").cast("decimal(18,2)").alias("item_price"),
        F.col("freight_value").cast("decimal(18,2)").alias("freight_value"))


def stg_order_payments(payments: DataFrame) -> DataFrame:
    """Payment legs as exported, with an exact two-place decimal value."""
    return payments.select(
        "order_id", "payment_sequential", "payment_type", "payment_installments",
        F.col("payment_value").cast("decimal(18,2)").alias("payment_value"))


def stg_order_reviews(reviews: DataFrame) -> DataFrame:
    """The most recently answered review of each order, comment text dropped.

    Order of preference: latest answer time (NULL times last), then the
    smallest review_id, the lowest score (NULL last) and the earliest
    creation date; rows still tied are alike in every output column.
    """
    latest = first_by_order(
        reviews.select("review_id", "order_id", "review_score", "review_creation_date",
                       "review_answer_timestamp"),
        ["order_id"],
        [F.col("review_answer_timestamp").desc_nulls_last(), F.col("review_id").asc(),
         F.col("review_score").asc_nulls_last(), F.col("review_creation_date").asc()])
    return latest.select("review_id", "order_id", "review_score", "review_creation_date",
                         "review_answer_timestamp")


def stg_products(products: DataFrame) -> DataFrame:
    """Products with the two misspelt length column names corrected."""
    return products.select(
        "product_id", "product_category_name",
        F.col("product_name_lenght").alias("product_name_length"),
        F.col("product_description_lenght").alias("product_description_length"),
        "product_photos_qty", "product_weight_g", "product_length_cm", "product_height_cm",
        "product_width_cm")


def stg_sellers(sellers: DataFrame) -> DataFrame:
    """Sellers with title-cased city names."""
    return sellers.select("seller_id", "seller_zip_code_prefix",
                          title_case("seller_city").alias("seller_city"), "seller_state")


def stg_customers(customers: DataFrame) -> DataFrame:
    """Order-scoped customers with title-cased city names; people are not merged."""
    return customers.select("customer_id", "customer_unique_id", "customer_zip_code_prefix",
                            title_case("customer_city").alias("customer_city"),
                            "customer_state")


def stg_category_translation(translation: DataFrame) -> DataFrame:
    """Category name translations passed through."""
    return translation.select("product_category_name", "product_category_name_english")


# ---------------------------------------------------------------------------
# Cross-check SQL (DuckDB) for the staging models.

STG_ORDERS_CTE = """stg_orders AS (
  SELECT order_id, customer_id, order_status, order_purchase_timestamp,
         CAST(order_purchase_timestamp AS DATE) AS order_purchase_date,
         order_approved_at, order_delivered_carrier_date, order_delivered_customer_date,
         order_estimated_delivery_date,
         CAST(CAST(order_delivered_customer_date AS DATE) - CAST(order_purchase_timestamp AS DATE)
              AS BIGINT) AS delivery_days
  FROM shop_orders)"""

STG_ORDER_ITEMS_CTE = """stg_order_items AS (
  SELECT order_id, order_item_id, product_id, seller_id, shipping_limit_date,
         CAST(price AS DECIMAL(18,2)) AS item_price, CAST(freight_value AS DECIMAL(18,2)) AS freight_value
  FROM order_items)"""

STG_ORDER_PAYMENTS_CTE = """stg_order_payments AS (
  SELECT order_id, payment_sequential, payment_type, payment_installments,
         CAST(payment_value AS DECIMAL(18,2)) AS payment_value
  FROM order_payments)"""

STG_ORDER_REVIEWS_CTE = """stg_order_reviews AS (
  SELECT review_id, order_id, review_score, review_creation_date, review_answer_timestamp
  FROM (SELECT *, row_number() OVER (
          PARTITION BY order_id
          ORDER BY review_answer_timestamp DESC NULLS LAST, review_id ASC,
                   review_score ASC NULLS LAST, review_creation_date ASC) AS rn
        FROM order_reviews)
  WHERE rn = 1)"""

STG_PRODUCTS_CTE = """stg_products AS (
  SELECT product_id, product_category_name, product_name_lenght AS product_name_length,
         product_description_lenght AS product_description_length, product_photos_qty,
         product_weight_g, product_length_cm, product_height_cm, product_width_cm
  FROM products)"""

STG_SELLERS_CTE = f"""stg_sellers AS (
  SELECT seller_id, seller_zip_code_prefix, {title_case_sql('seller_city')} AS seller_city,
         seller_state
  FROM sellers)"""

STG_CUSTOMERS_CTE = f"""stg_customers AS (
  SELECT customer_id, customer_unique_id, customer_zip_code_prefix,
         {title_case_sql('customer_city')} AS customer_city, customer_state
  FROM customers)"""

STG_CATEGORY_TRANSLATION_CTE = """stg_category_translation AS (
  SELECT product_category_name, product_category_name_english
  FROM product_category_translation)"""

STG_ORDERS_SQL = with_ctes(STG_ORDERS_CTE, select="SELECT * FROM stg_orders")
STG_ORDER_ITEMS_SQL = with_ctes(STG_ORDER_ITEMS_CTE, select="SELECT * FROM stg_order_items")
STG_ORDER_PAYMENTS_SQL = with_ctes(STG_ORDER_PAYMENTS_CTE,
                                   select="SELECT * FROM stg_order_payments")
STG_ORDER_REVIEWS_SQL = with_ctes(STG_ORDER_REVIEWS_CTE, select="SELECT * FROM stg_order_reviews")
STG_PRODUCTS_SQL = with_ctes(STG_PRODUCTS_CTE, select="SELECT * FROM stg_products")
STG_SELLERS_SQL = with_ctes(STG_SELLERS_CTE, select="SELECT * FROM stg_sellers")
STG_CUSTOMERS_SQL = with_ctes(STG_CUSTOMERS_CTE, select="SELECT * FROM stg_customers")
STG_CATEGORY_TRANSLATION_SQL = with_ctes(STG_CATEGORY_TRANSLATION_CTE,
                                         select="SELECT * FROM stg_category_translation")
