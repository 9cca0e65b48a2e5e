"""Forecast laws on the given tables and interval coverage on simulated series."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from marketlens import jobs
from marketlens.plans import marts
from marketlens.plans.forecast import accuracy, backtest, fit_models


def weekly(spark, series):
    """Weekly series as a regular grid, by category name."""
    monday = dt.date(2016, 1, 4)
    return spark.createDataFrame(
        [(name, monday + dt.timedelta(weeks=i), None if v is None else float(v), False)
         for name, values in series.items() for i, v in enumerate(values)],
        "product_category string, week_start date, total_sales double, imputed boolean")


def simulated(seed, weeks=100, phi=0.6):
    shocks = np.random.default_rng(seed).normal(0.0, 1.0, weeks)
    x = np.zeros(weeks)
    for t in range(1, weeks):
        x[t] = phi * x[t - 1] + shocks[t]
    return 100.0 + x


def test_best_model_finds_an_autoregression(spark):
    models = fit_models(weekly(spark, {f"s{i}": simulated(i, 150) for i in range(30)})).collect()
    plain = [m.ar_coefficients[0] for m in models if (m.ar_order, m.diff_order, m.ma_order) == (1, 0, 0)]
    assert len(plain) > 10 and 0.5 < np.mean(plain) < 0.7


def test_replayed_bounds_hold_nine_in_ten(spark):
    replayed = backtest(weekly(spark, {f"s{i}": simulated(i, 64) for i in range(40)}))
    rows = accuracy(replayed).agg(F.avg("within_bounds"), F.avg("forecast_error"), F.avg("naive_error"),
                                  F.sum("forecasts")).first()
    assert 0.84 <= rows[0] <= 0.95 and rows[1] < rows[2]
    assert rows[3] == 40 * sum(min(4, 64 - at) for at in range(52, 65))


def test_later_sales_do_not_change_a_replayed_forecast(spark):
    values = [*simulated(1, 60)]
    values[30] = values[55] = None
    other = [*values[:57], 500.0, None, 1.0]
    made = [{(r.origin_week, r.week_start): r for r in backtest(weekly(spark, {"a": v})).collect()}
            for v in (values, other)]
    last = dt.date(2016, 1, 4) + dt.timedelta(weeks=56)
    early = [k for k in made[0] if k[0] <= last and k in made[1]]
    assert len(early) > 10 and all(k[0] != last - dt.timedelta(weeks=1) for k in made[0])
    for key in early:
        assert [made[0][key][c] for c in ("forecast_value", "lower_bound", "upper_bound", "naive_forecast")] == [
            made[1][key][c] for c in ("forecast_value", "lower_bound", "upper_bound", "naive_forecast")]


def test_short_and_constant_series_repeat_their_last_value(spark):
    models = {m.product_category: m for m in fit_models(weekly(spark, {"one": [5], "flat": [3] * 20})).collect()}
    assert models["one"].forecast_mean == [5.0] * 4 and models["one"].forecast_se is None
    assert models["flat"].forecast_mean == [3.0] * 4 and models["flat"].forecast_se == [0.0] * 4


def test_category_forecast_laws(spark, sf001):
    fc = jobs.run_category_sales_forecast(spark, sf001)
    rows = fc.orderBy("product_category", "week_start").collect()
    top = jobs.run_top_categories(spark, sf001).count()
    assert len(rows) == 4 * top
    by_cat: dict[str, list] = {}
    for r in rows:
        by_cat.setdefault(r.product_category, []).append(r)
    weekly = jobs.run_mart_weekly_category_sales(spark, sf001)
    last = {r.product_category: r.last for r in weekly.groupBy("product_category").agg(
        F.max("week_start").alias("last")).collect()}
    for cat, rs in by_cat.items():
        widths = []
        for h, r in enumerate(rs, start=1):
            assert (r.week_start - last[cat]).days == 7 * h
            lo, hi = r.prediction_interval_lower_bound, r.prediction_interval_upper_bound
            assert np.isfinite([lo, r.forecast_value, hi]).all()
            assert lo <= r.forecast_value <= hi
            widths.append(hi - lo)
        assert all(b >= a - 1e-9 for a, b in zip(widths, widths[1:]))


def test_actuals_and_forecast_row_count(spark, sf001):
    stacked = jobs.run_actuals_and_forecast(spark, sf001)
    mart = jobs.run_mart_weekly_category_sales(spark, sf001).count()
    top = jobs.run_top_categories(spark, sf001).count()
    assert stacked.count() == mart + 4 * top
    assert stacked.select("product_category", "week_start").distinct().count() == mart + 4 * top


def test_forecast_refresh_counts_repeat(spark, sf001):
    first = {r.relation_name: r.row_count for r in jobs.run_forecast_refresh(spark, sf001).collect()}
    second = {r.relation_name: r.row_count for r in jobs.run_forecast_refresh(spark, sf001).collect()}
    assert first == second
    assert first["category_sales_forecast"] == 40


def test_horizon_longer_than_trained_is_rejected(spark, sf001):
    from marketlens.plans.forecast import forecast
    model = jobs.run_forecast_model_fit(spark, sf001)
    with pytest.raises(Exception):
        forecast(model, horizon=5).collect()


def test_approx_queries_within_stated_error(spark, sf001):
    exact = jobs.run_merchant_monthly_kpis(spark, sf001).select("merchant_id", "month_start",
                                                               "orders")
    approx = jobs.run_merchant_month_orders_approx(spark, sf001)
    joined = exact.join(approx, ["merchant_id", "month_start"], "full").collect()
    assert all(r.orders is not None and r.approx_orders is not None for r in joined)
    err = [abs(r.approx_orders - r.orders) / r.orders for r in joined]
    assert max(err) <= 0.20 and np.mean([e <= 0.05 for e in err]) >= 0.95
    med = jobs.run_category_peer_medians(spark, sf001)
    appr = jobs.run_peer_median_approx(spark, sf001)
    appr = appr.withColumnRenamed("category_peer_count", "peers")
    both = med.join(appr, ["primary_category", "month_start"]).collect()
    assert len(both) == med.count() == appr.count()
    assert all(r.category_peer_count == r.peers for r in both)


def test_order_sketches_of_small_merchants_are_small(spark):
    lines = spark.createDataFrame(
        [("m", f"o{n % 3}", dt.date(2018, 1, 5), "delivered") for n in range(6)] +
        [("n", None, dt.date(2018, 1, 5), "delivered"), ("m", "o9", dt.date(2018, 1, 5), "shipped")],
        "merchant_id string, order_id string, order_purchase_date date, order_status string")
    sketches = marts.merchant_month_order_sketches(lines)
    assert all(len(r.orders) < 200 for r in sketches.collect())
    assert {r.merchant_id: r.approx_orders for r in marts.merchant_month_orders_approx(lines).collect()} == {
        "m": 3, "n": 1}
