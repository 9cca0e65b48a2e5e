"""Forecasts of short, invented series with weeks that have no sales."""

import datetime as dt

import pytest

from marketlens.plans import forecast

SCHEMA = "product_category string, week_start date, total_sales double"


@pytest.mark.parametrize("sales", [[5.0, 6.0, 7.0, None], [5.0, None, 7.0, 6.0], [5.0], [None, 4.0, None, None]])
def test_four_weeks_after_the_last_one(spark, sales):
    weeks = [dt.date(2018, 1, 1) + dt.timedelta(weeks=i) for i in range(len(sales))]
    series = spark.createDataFrame([("toys", w, s) for w, s in zip(weeks, sales)]
                                   + [("empty", weeks[0], None)], SCHEMA)
    found = forecast.forecast(forecast.fit_models(series)).orderBy("week_start").collect()
    assert [r["week_start"] for r in found] == [weeks[-1] + dt.timedelta(weeks=i) for i in range(1, 5)]
    assert {r["product_category"] for r in found} == {"toys"}
