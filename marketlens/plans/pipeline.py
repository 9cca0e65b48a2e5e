"""The daily refresh: load the raw exports, build and check, then the forecast.

Steps run in order and a failed step is retried; once a step has failed
all its attempts, every later step is skipped, so the forecast is never
refreshed on data that failed a check. Meant to run daily at 06:00 UTC;
missed days are not caught up.
"""

from __future__ import annotations

import datetime as dt
import logging
import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from marketlens.plans.models import STAGING_MODELS, Models
from marketlens.plans.refresh import publish_forecast_views, train_forecast
from marketlens.plans.views import VIEWS_NAMESPACE, publish_views
from marketlens.plans.warehouse import ANALYTICS, BuildFailed, build_warehouse
from marketlens.sources.csv_load import load_raw, raw_tables_from_store
from marketlens.sources.storage import TableStore

log = logging.getLogger(__name__)

STEPS = ("ingest", "build", "forecast_model", "forecast_views")
SCHEDULE = "0 6 * * *"          # daily at 06:00 UTC
RETRIES = 2                      # a failed step runs at most three times
RETRY_DELAY = dt.timedelta(minutes=5)
STEP_REPORT_SCHEMA = "step_name string, status string, attempts bigint"


def next_run(after: dt.datetime) -> dt.datetime:
    """The next scheduled start strictly after ``after`` (UTC); no catch-up of missed days."""
    after = after.astimezone(dt.timezone.utc) if after.tzinfo else after.replace(
        tzinfo=dt.timezone.utc)
    today = after.replace(hour=6, minute=0, second=0, microsecond=0)
    return today if today > after else today + dt.timedelta(days=1)


def run_with_retries(step: Callable[[], object], retries: int = RETRIES,
                     delay: dt.timedelta = RETRY_DELAY,
                     sleep: Callable[[float], None] = time.sleep) -> tuple[str, int]:
    """Run ``step`` up to ``1 + retries`` times, ``delay`` apart; (status, attempts)."""
    for attempt in range(1, retries + 2):
        try:
            step()
            return "succeeded", attempt
        except Exception:
            log.exception("attempt %d of %d failed", attempt, retries + 1)
            if attempt == retries + 1:
                return "failed", attempt
            sleep(delay.total_seconds())
    raise AssertionError("unreachable")


class Refresh:
    """One refresh run over a folder of raw exports into a table store."""

    def __init__(self, spark: SparkSession, export_dir: str, store: TableStore):
        self.spark = spark
        self.export_dir = export_dir
        self.store = store

    def ingest(self) -> None:
        load_raw(self.spark, self.export_dir, self.store)

    def build(self) -> None:
        publish_views(self.store, [name for name in STAGING_MODELS
                                   if not self.store.exists(VIEWS_NAMESPACE, name)])
        result = build_warehouse(self.spark, raw_tables_from_store(self.store), self.store)
        self.build_report = result.report
        if not result.passed:
            raise BuildFailed("a data check failed or a model was skipped")

    def forecast_model(self) -> None:
        weekly = self.store.read(ANALYTICS, "mart_weekly_category_sales")
        train_forecast(self.store, Models(self.spark, raw_tables_from_store(self.store),
                                          overrides={"mart_weekly_category_sales": weekly}))

    def forecast_views(self) -> None:
        publish_forecast_views(self.store)


def daily_refresh(spark: SparkSession, export_dir: str, store: TableStore,
                  retries: int = RETRIES, retry_delay: dt.timedelta = RETRY_DELAY,
                  sleep: Callable[[float], None] = time.sleep) -> DataFrame:
    """Run the four steps; one row per step with its status and number of attempts."""
    run = Refresh(spark, export_dir, store)
    rows: list[tuple[str, str, int]] = []
    blocked = False
    for name in STEPS:
        if blocked:
            rows.append((name, "skipped", 0))
            continue
        status, attempts = run_with_retries(getattr(run, name), retries, retry_delay, sleep)
        rows.append((name, status, attempts))
        blocked = status == "failed"
    return spark.createDataFrame(rows, STEP_REPORT_SCHEMA)
