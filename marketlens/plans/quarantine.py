"""Setting aside raw rows that would fail a data check, and refreshing on the rest.

Every row is set aside for the first reason that fits:

* ``status``, ``type``, ``score``: an order status, payment type or review score off its list;
* ``price``, ``order``, ``parent``: a line item without a price, without a kept order, or whose
  product or seller is unknown;
* ``repeat``: line items or payment legs that share their key with others. One of them stays if
  all are alike in every column, otherwise none does, since nothing tells which one is right.

Orders set aside take their line items with them, but not their payments and reviews.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from marketlens.plans.refresh import forecast_refresh
from marketlens.plans.warehouse import BuildFailed, build_warehouse
from marketlens.sources.schemas import ORDER_STATUSES, PAYMENT_TYPES, REVIEW_SCORES
from marketlens.sources.storage import TableStore

SCREENED_NAMESPACE = "screened"
QUARANTINE_NAMESPACE = "quarantine"
SCREENED = ("shop_orders", "order_items", "order_payments", "order_reviews")
REASON = "_reason"


def _off_list(column: str, allowed: tuple, reason: str) -> Column:
    return F.when(~F.col(column).isin(*allowed), F.lit(reason))


def _known(rows: DataFrame, parent: DataFrame, column: str, flag: str) -> DataFrame:
    """Add ``flag``: true if ``column`` is found in ``parent``, NULL if not."""
    keys = parent.select(column).distinct().withColumn(flag, F.lit(True))
    return rows.join(keys, column, "left")


def _without_repeats(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Give rows that share ``keys`` with others the reason ``repeat``, but for one if all are alike.

    Rows alike are counted first, so a key that very many rows share is
    combined before the shuffle, and laid out again afterwards.
    """
    columns = [c for c in rows.columns if c != REASON]
    alike = rows.where(F.col(REASON).isNull()).groupBy(*columns).agg(F.count(F.lit(1)).alias("_rows"))
    kinds = (alike.groupBy(*[F.col(k).alias(f"_{k}") for k in keys])
             .agg(F.count(F.lit(1)).alias("_kinds")))
    same_key = reduce(Column.__and__, [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys])
    laid_out = (alike.join(kinds, same_key)
                .select(*columns, "_kinds",
                        F.explode(F.sequence(F.lit(1).cast("bigint"), "_rows")).alias("_copy")))
    repeated = F.when((F.col("_kinds") > 1) | (F.col("_copy") > 1), F.lit("repeat"))
    return rows.where(F.col(REASON).isNotNull()).unionByName(
        laid_out.select(*columns, repeated.alias(REASON)))


def screen(raw: Mapping[str, DataFrame], store: TableStore) -> dict[str, DataFrame]:
    """Store the tables that can hold bad rows, each row with the reason to set it aside or NULL."""
    def keep(name: str, rows: DataFrame) -> DataFrame:
        return store.write(rows, SCREENED_NAMESPACE, name)

    orders = keep("shop_orders", raw["shop_orders"].withColumn(
        REASON, _off_list("order_status", ORDER_STATUSES, "status")))
    items = _known(raw["order_items"], orders.where(F.col(REASON).isNull()), "order_id", "_order")
    items = _known(items, raw["products"], "product_id", "_product")
    items = _known(items, raw["sellers"], "seller_id", "_seller")
    reason = (F.when(F.col("price").isNull(), F.lit("price"))
              .when(F.col("_order").isNull(), F.lit("order"))
              .when(F.col("_product").isNull() | F.col("_seller").isNull(), F.lit("parent")))
    return {
        "shop_orders": orders,
        "order_items": keep("order_items", _without_repeats(
            items.select(*raw["order_items"].columns, reason.alias(REASON)),
            ["order_id", "order_item_id"])),
        "order_payments": keep("order_payments", _without_repeats(
            raw["order_payments"].withColumn(REASON, _off_list("payment_type", PAYMENT_TYPES, "type")),
            ["order_id", "payment_sequential"])),
        "order_reviews": keep("order_reviews", raw["order_reviews"].withColumn(
            REASON, _off_list("review_score", REVIEW_SCORES, "score")))}


def quarantine(raw: Mapping[str, DataFrame], store: TableStore) -> tuple[dict[str, DataFrame], DataFrame]:
    """(the raw tables with the rows that are kept, a count of the others).

    The rows set aside are stored whole, with their reason, in one quarantine
    table for each raw table. The count has one row per table_name, order_id and reason.
    """
    kept, counts = dict(raw), []
    for name, rows in screen(raw, store).items():
        kept[name] = rows.where(F.col(REASON).isNull()).drop(REASON)
        aside = store.write(rows.where(F.col(REASON).isNotNull()).withColumnRenamed(REASON, "reason"),
                            QUARANTINE_NAMESPACE, name)
        counts.append(aside.groupBy(F.lit(name).alias("table_name"), "order_id", "reason")
                      .agg(F.count(F.lit(1)).alias("n")))
    return kept, reduce(DataFrame.unionByName, counts)


def quarantined_refresh(spark: SparkSession, raw: Mapping[str, DataFrame], store: TableStore) -> DataFrame:
    """Build and check all models on the rows that are kept, then refresh the forecast.

    Returns the count of the rows set aside. Raises ``BuildFailed`` if a check
    fails all the same; the forecast then stays as it was.
    """
    kept, aside = quarantine(raw, store)
    build = build_warehouse(spark, kept, store)
    if not build.passed:
        raise BuildFailed("a data check failed on the kept rows")
    forecast_refresh(store, build.models)
    return aside
