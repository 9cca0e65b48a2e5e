"""Weekly category sales forecast: training set, series grids, fits and views.

The forecast covers the top categories of the weekly mart. Each category's
series is put on a gap-free Monday grid and gathered into one row; it has one
value per week (at most a few hundred), whatever the volume of sales behind
it. Every candidate order of an ARIMA model is a row of its own, so Spark fits
them side by side and keeps the one with the lowest AICc per series. Forecast
rows are plain expressions over the stored model rows.
"""

from __future__ import annotations

from statistics import NormalDist

import numpy as np
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window, functions as F

from marketlens.operators import arima
from marketlens.operators.ranking import top_groups
from marketlens.operators.series import regularize

HORIZON = 4
CONFIDENCE = 0.9
TOP_K = 10
MOST_TERMS = 3        # autoregressive and moving-average terms of a model together
YEAR_WEEKS = 52       # weeks of history before the first replayed forecast


def z_value(confidence: float) -> float:
    """Two-sided standard normal quantile for a ``confidence`` interval."""
    return NormalDist().inv_cdf(0.5 + confidence / 2.0)


def top_categories(weekly: DataFrame, k: int = TOP_K) -> DataFrame:
    """The ``k`` categories with the largest summed weekly sales, ranked 1..k."""
    top = top_groups(weekly, "product_category", "total_sales", k,
                     total="category_sales", rank="sales_rank")
    return top.select("product_category", "category_sales", "sales_rank")


def training_set(weekly: DataFrame, top: DataFrame) -> DataFrame:
    """All weekly rows of the top categories, sales as double.

    ``top`` has at most ``k`` rows, a bound fixed by construction, so it is
    broadcast into a semi join.
    """
    return (weekly.join(F.broadcast(top.select("product_category")), "product_category",
                        "left_semi")
                  .select("week_start", "product_category",
                          F.col("total_sales").cast("double").alias("total_sales")))


def weekly_series(training: DataFrame, fill: str = "linear") -> DataFrame:
    """Each series on a Monday grid; missing weeks filled linearly or with zero."""
    return regularize(training, "product_category", "week_start", "total_sales", fill=fill)


def fixed_order_forecast(series: DataFrame, horizon: int = HORIZON,
                         confidence: float = CONFIDENCE) -> DataFrame:
    """Random-walk forecasts without drift, written as Spark expressions.

    The forecast is the last value; the step variance ``s2`` is the mean
    squared week-on-week change (sum over n - 1 changes), so the bounds
    are ``last -/+ z * sqrt(h * s2)``. A single point has NULL bounds.
    """
    z = z_value(confidence)
    ordered = Window.partitionBy("product_category").orderBy("week_start")
    y = F.col("total_sales")
    steps = series.select("product_category", "week_start", y,
                          (y - F.lag(y).over(ordered)).alias("_change"))
    stats = steps.groupBy("product_category").agg(
        F.max_by(y, "week_start").alias("_last"), F.max("week_start").alias("_last_week"),
        F.count(F.lit(1)).alias("_n"), F.sum(F.col("_change") ** 2).alias("_ss"))
    s2 = F.try_divide(F.col("_ss"), (F.col("_n") - 1).cast("double"))
    h = F.col("_h")
    half = F.lit(z) * F.sqrt(h.cast("double") * s2)
    return (stats.select("*", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("_h"))
            .select("product_category",
                    F.date_add("_last_week", h * 7).alias("week_start"),
                    F.col("_last").alias("forecast_value"),
                    (F.col("_last") - half).alias("prediction_interval_lower_bound"),
                    (F.col("_last") + half).alias("prediction_interval_upper_bound")))


def _fitted(history: Column, horizon: int) -> Column:
    """The model of the row's candidate order for a series given as an array, or NULL."""
    cloudpickle.register_pickle_by_value(arima)

    def fit(history: list, p: int, d: int, q: int, with_constant: bool) -> dict | None:
        sales = np.array(history, float)
        known = np.flatnonzero(np.isfinite(sales))
        weeks = np.arange(known[0], known[-1] + 1)
        # Weeks without sales at the end are forecast too, so that the horizon starts after them.
        unsold = len(sales) - 1 - int(known[-1])
        model = arima.fit(np.interp(weeks, known, sales[known]), p, d, q, with_constant, horizon + unsold)
        if model:
            model |= {"observations": len(weeks), "mean": model["mean"][unsold:],
                      "se": model["se"] and model["se"][unsold:]}
        return model

    udf = F.udf(fit, "constant double, ar array<double>, ma array<double>, sigma2 double, aicc double, "
                     "observations bigint, mean array<double>, se array<double>", useArrow=True)
    return udf(history, "p", "d", "q", "with_constant")


def best_models(histories: DataFrame, horizon: int = HORIZON) -> DataFrame:
    """Add ``model``, the best ARIMA model, to each row with a series in ``history``.

    ``histories`` has one row per series and further columns that tell them
    apart. The candidates have up to ``MOST_TERMS`` terms and are taken as they
    are or as weekly changes, with a constant or without; all are scored on the
    same weeks. Ties go to the fewer terms.
    """
    terms = F.explode(F.sequence(F.lit(0), F.lit(MOST_TERMS)))
    keys = [c for c in histories.columns if c != "history"]
    candidates = (histories.withColumn("p", terms).withColumn("q", terms)
                  .where(F.col("p") + F.col("q") <= MOST_TERMS)
                  .withColumn("d", F.explode(F.array(F.lit(0), F.lit(1))))
                  .withColumn("with_constant", F.explode(F.array(F.lit(False), F.lit(True)))))
    # The rows are few but slow, so they are dealt to all cores by number.
    cores = histories.sparkSession.sparkContext.defaultParallelism
    fitted = candidates.repartition(cores).withColumn("fit", _fitted(F.col("history"), horizon))
    model = F.struct("p", "d", "q", "with_constant", "fit.*")
    order = F.struct(F.col("fit").isNull(), F.coalesce("fit.aicc", F.lit(float("inf"))),
                     F.col("p") + F.col("q"), "d", "p", "with_constant")
    return fitted.groupBy(*keys).agg(F.min_by(model, order).alias("model"))


def _histories(series: DataFrame, *columns: str) -> DataFrame:
    """One row per category with its weeks in order; categories without any sales drop."""
    week = F.struct("week_start", "total_sales", *columns)
    return (series.groupBy("product_category").agg(F.sort_array(F.collect_list(week)).alias("weeks"))
            .where(F.exists("weeks", lambda w: w["total_sales"].isNotNull())))


def fit_models(series: DataFrame, horizon: int = HORIZON) -> DataFrame:
    """One fitted ARIMA model row per series.

    Weeks with NULL sales (no priced item) between others are interpolated for
    the fit. The forecast starts after the last week of the series, whether or
    not that week has sales. A series without any sales has no model.
    """
    histories = _histories(series).select(
        "product_category", F.element_at("weeks", -1)["week_start"].alias("last_week"),
        F.col("weeks.total_sales").alias("history"))
    m = lambda name: F.col(f"model.{name}")
    return best_models(histories, horizon).select(
        "product_category", m("p").alias("ar_order"), m("d").alias("diff_order"), m("q").alias("ma_order"),
        m("with_constant"), m("constant"), m("ar").alias("ar_coefficients"), m("ma").alias("ma_coefficients"),
        m("sigma2"), m("aicc"), m("observations"), "last_week", F.lit(horizon).alias("horizon"),
        m("mean").alias("forecast_mean"), m("se").alias("forecast_se"))


def backtest(series: DataFrame, horizon: int = HORIZON, confidence: float = CONFIDENCE) -> DataFrame:
    """Forecasts made at past weeks beside the sales that followed.

    ``series`` is a weekly grid with the flag ``imputed``. From the 52nd week
    of a category on, each week with sales is an origin: a model is chosen and
    fitted on the weeks up to it alone, and its forecasts are set against the
    weeks with sales among the next ``horizon``. The naive forecast repeats the
    origin's sales.
    """
    seen = lambda w: ~w["imputed"] & w["total_sales"].isNotNull()
    weeks = _histories(series, "imputed").select("product_category", "weeks", F.posexplode("weeks").alias("at", "week"))
    origins = weeks.where((F.col("at") >= YEAR_WEEKS - 1) & seen(F.col("week"))).select(
        "product_category", F.col("week.week_start").alias("origin_week"),
        F.col("week.total_sales").alias("naive_forecast"),
        F.filter(F.slice("weeks", F.col("at") + 2, F.lit(horizon)), seen).alias("later"),
        F.slice("weeks.total_sales", F.lit(1), F.col("at") + 1).alias("history")).where(F.size("later") > 0)
    made = best_models(origins, horizon).withColumn("next", F.explode("later"))
    ahead = F.datediff("next.week_start", "origin_week") / 7
    mean, se = (F.element_at(f"model.{name}", ahead.cast("int")) for name in ("mean", "se"))
    reach = F.lit(z_value(confidence)) * se
    return made.select(
        "product_category", "origin_week", F.col("next.week_start").alias("week_start"),
        F.col("next.total_sales").alias("actual_sales"), "naive_forecast", mean.alias("forecast_value"),
        (mean - reach).alias("lower_bound"), (mean + reach).alias("upper_bound"))


def accuracy(replayed: DataFrame) -> DataFrame:
    """Per category, the mean absolute error of both forecasts and the share of sales within the bounds."""
    miss = lambda name: F.avg(F.abs(F.col("actual_sales") - F.col(name)))
    within = F.col("actual_sales").between(F.col("lower_bound"), F.col("upper_bound"))
    return replayed.groupBy("product_category").agg(
        miss("forecast_value").alias("forecast_error"), miss("naive_forecast").alias("naive_error"),
        F.avg(within.cast("double")).alias("within_bounds"), F.count(F.lit(1)).alias("forecasts"))


def forecast(model: DataFrame, horizon: int = HORIZON,
             confidence: float = CONFIDENCE) -> DataFrame:
    """Forecast rows with prediction intervals from stored model rows.

    Rejects a horizon longer than the one the model was trained for.
    """
    z = z_value(confidence)
    h = F.col("_pos") + 1
    se = F.col("forecast_se")[F.col("_pos")]
    mean = F.col("_mean")
    guard = F.when(F.col("horizon") < F.lit(horizon),
                   F.raise_error(F.lit(f"forecast horizon {horizon} exceeds the trained one")))
    rows = model.select("product_category", "last_week", "forecast_se", "horizon",
                        F.posexplode("forecast_mean").alias("_pos", "_mean"))
    return (rows.where(F.col("_pos") < horizon)
            .select("product_category",
                    F.coalesce(guard.cast("date"), F.date_add("last_week", h * 7))
                    .alias("week_start"),
                    mean.alias("forecast_value"),
                    (mean - F.lit(z) * se).alias("prediction_interval_lower_bound"),
                    (mean + F.lit(z) * se).alias("prediction_interval_upper_bound")))


def actuals_and_forecast(weekly: DataFrame, predictions: DataFrame) -> DataFrame:
    """Actual weekly sales of every category stacked on the forecasts."""
    actual = weekly.select("product_category", "week_start",
                           F.col("total_sales").cast("double").alias("sales"),
                           F.lit(None).cast("double").alias("lower_bound"),
                           F.lit(None).cast("double").alias("upper_bound"),
                           F.lit("actual").alias("series_type"))
    predicted = predictions.select("product_category", "week_start",
                                   F.col("forecast_value").alias("sales"),
                                   F.col("prediction_interval_lower_bound").alias("lower_bound"),
                                   F.col("prediction_interval_upper_bound").alias("upper_bound"),
                                   F.lit("forecast").alias("series_type"))
    return actual.unionByName(predicted)


# ---------------------------------------------------------------------------
