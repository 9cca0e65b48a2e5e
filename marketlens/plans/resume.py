"""A refresh that makes only what is missing or out of date.

A relation is finished once its table is committed in the store. Like a build
tool, the refresh makes a relation if it was never finished or if something it
reads has been made later. After a stop it therefore keeps what is finished,
makes the rest, and half-written files stay invisible. An export counts as
changed if its files, their sizes or their times differ from those it was
loaded from; its table and all that depends on it are then made again.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import SparkSession, functions as F

from marketlens.plans.models import MODEL_INPUTS, STAGING_MODELS, Models
from marketlens.plans.refresh import publish_forecast_views, train_forecast
from marketlens.plans.views import (
    FORECAST_VIEW, MODEL_NAME, MODELS_NAMESPACE, STACKED_VIEW, VIEWS_NAMESPACE, open_view, publish_views)
from marketlens.plans.warehouse import ANALYTICS
from marketlens.sources.csv_load import (
    RAW_NAMESPACE, MissingFilesError, missing_files, load_raw, raw_tables_from_store)
from marketlens.sources.schemas import DEFAULT_FILE_NAMES, RAW_TABLES
from marketlens.sources.storage import TableStore

LOADED_FROM = "loaded_from"
#: The raw table that each model reads itself.
RAW_INPUTS = {
    "stg_orders": "shop_orders", "stg_order_items": "order_items", "stg_order_payments": "order_payments",
    "stg_order_reviews": "order_reviews", "stg_products": "products", "stg_sellers": "sellers",
    "stg_customers": "customers", "stg_category_translation": "product_category_translation",
    "dim_date": "shop_orders"}


def place_of(model: str) -> tuple[str, str]:
    """Namespace and name under which a model is stored or published."""
    return (VIEWS_NAMESPACE if model in STAGING_MODELS else ANALYTICS), model


def _out_of_date(store: TableStore, made: tuple[str, str], sources: Iterable[tuple[str, str]]) -> bool:
    """Whether ``made`` was never finished, or before one of its ``sources``."""
    own = store.current_version(*made)
    return own is None or any(own < store.current_version(*source) for source in sources)


def _files(spark: SparkSession, path: str) -> str:
    """The files of an export with their sizes and times."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    rows = files.select("path", "length", F.col("modificationTime").cast("double")).orderBy("path").collect()
    return repr([tuple(row) for row in rows])


def load_changed(spark: SparkSession, export_dir: str, store: TableStore,
                 file_names: Mapping[str, str] = DEFAULT_FILE_NAMES) -> list[str]:
    """Load the exports that were never loaded or have changed since; returns their tables."""
    absent = missing_files(spark, export_dir, file_names)
    if absent:
        raise MissingFilesError(absent)
    loaded = []
    for table in RAW_TABLES:
        files = _files(spark, f"{export_dir.rstrip('/')}/{file_names[table]}")
        if store.exists(RAW_NAMESPACE, table) and store.exists(LOADED_FROM, table) and (
                store.read(LOADED_FROM, table).first()["files"] == files):
            continue
        load_raw(spark, export_dir, store, file_names=file_names, tables=[table])
        store.write(spark.range(1).select(F.lit(files).alias("files")), LOADED_FROM, table)
        loaded.append(table)
    return loaded


def resume_refresh(spark: SparkSession, export_dir: str, store: TableStore) -> list[str]:
    """Load, build all models and refresh the forecast, as far as that is not done yet.

    Data checks are left to ``build_warehouse``. Returns the names of the
    relations made, in order.
    """
    made = load_changed(spark, export_dir, store)
    models = Models(spark, raw_tables_from_store(store))
    for name, inputs in MODEL_INPUTS.items():
        sources = [place_of(model) for model in inputs]
        if name in RAW_INPUTS:
            sources.append((RAW_NAMESPACE, RAW_INPUTS[name]))
        if _out_of_date(store, place_of(name), sources):
            if name in STAGING_MODELS:
                publish_views(store, [name])
            else:
                store.write(models.get(name), ANALYTICS, name)
            made.append(name)
        models.use(name, open_view(store, name) if name in STAGING_MODELS else store.read(ANALYTICS, name))
    forecast = (MODELS_NAMESPACE, MODEL_NAME)
    if _out_of_date(store, forecast, [(ANALYTICS, "mart_weekly_category_sales")]):
        train_forecast(store, models)
    if any(_out_of_date(store, (VIEWS_NAMESPACE, view), [forecast]) for view in (FORECAST_VIEW, STACKED_VIEW)):
        publish_forecast_views(store)
        made += [FORECAST_VIEW, STACKED_VIEW]
    return made
