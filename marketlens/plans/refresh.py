"""Forecast refresh: train and store the model, then publish its views.

The model is stored under one fixed name, replacing the previous model;
the forecast view reads the stored model, so every reader sees the same
fit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from marketlens.plans import forecast as fc
from marketlens.plans.models import Models
from marketlens.plans.views import (
    ACTUALS_NAME, FORECAST_VIEW, MODEL_NAME, MODELS_NAMESPACE, STACKED_VIEW, open_view, publish_views)
from marketlens.sources.storage import TableStore

BACKTEST_NAME = "forecast_backtest"
ACCURACY_NAME = "forecast_accuracy"


def train_forecast(store: TableStore, models: Models, k: int = fc.TOP_K,
                   horizon: int = fc.HORIZON) -> DataFrame:
    """Fit one model per top category and store the model rows under ``MODEL_NAME``.

    The weekly sales are stored beside the model and shown with its forecasts;
    ``models`` reads them from there afterwards.
    """
    weekly = store.write(models.get("mart_weekly_category_sales"), MODELS_NAMESPACE, ACTUALS_NAME)
    models.use("mart_weekly_category_sales", weekly)
    series = fc.weekly_series(fc.training_set(weekly, fc.top_categories(weekly, k)), "linear")
    return store.write(fc.fit_models(series, horizon), MODELS_NAMESPACE, MODEL_NAME)


def publish_forecast_views(store: TableStore, horizon: int = fc.HORIZON,
                           confidence: float = fc.CONFIDENCE) -> dict[str, DataFrame]:
    """Publish the forecast view and the actuals-plus-forecast view for later sessions."""
    names = (FORECAST_VIEW, STACKED_VIEW)
    publish_views(store, names, horizon, confidence)
    return {name: open_view(store, name) for name in names}


def replay_forecast(store: TableStore, series: DataFrame) -> DataFrame:
    """Store the forecasts replayed at past weeks, and how good they were per category."""
    replayed = store.write(fc.backtest(series), MODELS_NAMESPACE, BACKTEST_NAME)
    store.write(fc.accuracy(replayed), MODELS_NAMESPACE, ACCURACY_NAME)
    return replayed


def forecast_refresh(store: TableStore, models: Models) -> DataFrame:
    """Train, store, publish; one row per published view with its row count."""
    train_forecast(store, models)
    views = publish_forecast_views(store)
    spark = store.spark
    counts = [(name, df.count()) for name, df in views.items()]
    return spark.createDataFrame(counts, "relation_name string, row_count bigint")
