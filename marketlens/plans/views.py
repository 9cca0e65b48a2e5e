"""Views that outlast the session that publishes them.

A view is a model over stored tables, listed by name in the table store. Any
later session that reaches the store opens it by that name; a staging view
therefore shows new rows as soon as its raw table is replaced.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame

from marketlens.plans import forecast as fc
from marketlens.plans.models import STAGING_MODELS, Models
from marketlens.sources.csv_load import read_raw_table
from marketlens.sources.schemas import RAW_TABLES
from marketlens.sources.storage import TableStore

VIEWS_NAMESPACE = "views"
MODELS_NAMESPACE = "models"
MODEL_NAME = "category_sales_forecast"
ACTUALS_NAME = "weekly_category_sales"
FORECAST_VIEW = "category_sales_forecast"
STACKED_VIEW = "actuals_and_forecast"


VIEWS = (*STAGING_MODELS, FORECAST_VIEW, STACKED_VIEW)


class _StoredRaw(dict):
    """The raw tables of a store, opened when a model first reads them."""

    def __init__(self, store: TableStore):
        super().__init__()
        self.store = store

    def __missing__(self, name: str) -> DataFrame:
        if name not in RAW_TABLES:
            raise KeyError(name)
        return read_raw_table(self.store, name)


def publish_views(store: TableStore, names: Iterable[str], horizon: int = fc.HORIZON,
                  confidence: float = fc.CONFIDENCE) -> None:
    """List ``names`` as published; publishing again replaces a view's settings."""
    for name in names:
        if name not in VIEWS:
            raise ValueError(f"no view is defined under the name {name}")
        settings = store.spark.range(1).selectExpr(
            f"{int(horizon)} AS horizon", f"{float(confidence)}D AS confidence")
        store.write(settings, VIEWS_NAMESPACE, name)


def open_view(store: TableStore, name: str) -> DataFrame:
    """The published view ``name`` as its stored tables are now, also for SQL in this session.

    Raises ``FileNotFoundError`` if it was never published.
    """
    settings = store.read(VIEWS_NAMESPACE, name).first()
    if name in STAGING_MODELS:
        view = Models(store.spark, _StoredRaw(store)).get(name)
    else:
        view = fc.forecast(store.read(MODELS_NAMESPACE, MODEL_NAME), settings["horizon"],
                           settings["confidence"])
        if name == STACKED_VIEW:
            view = fc.actuals_and_forecast(store.read(MODELS_NAMESPACE, ACTUALS_NAME), view)
    view.createOrReplaceTempView(name)
    return view


def published_views(store: TableStore) -> dict[str, DataFrame]:
    """Every view published in ``store``, opened by name."""
    return {name: open_view(store, name) for name in VIEWS if store.exists(VIEWS_NAMESPACE, name)}
