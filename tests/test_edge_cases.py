"""Hand-built rows with known answers for the models and operators.

All rows below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from marketlens.functions.text import title_case
from marketlens.operators import checks
from marketlens.operators.quantiles import approx_medians, exact_medians
from marketlens.operators.series import regularize
from marketlens.plans import marts, quality, staging
from marketlens.plans.forecast import fixed_order_forecast, top_categories
from marketlens.sources.schemas import SCHEMAS

D = dt.date
T = dt.datetime


def raw(spark, table, rows):
    return spark.createDataFrame(rows, SCHEMAS[table])


def test_title_case(spark):
    df = spark.createDataFrame([("mogi-guacu",), ("sao paulo/sp",), (None,), ("VILA NOVA",),
                                ("são joão d'oeste",), ("  rio  ",), ("2nd st",), ("",)], "c string")
    out = [r[0] for r in df.select(title_case("c")).collect()]
    assert out == ["Mogi-Guacu", "Sao Paulo/Sp", None, "Vila Nova", "São João D'Oeste",
                   "  Rio  ", "2nd St", ""]
    twice = df.select(title_case(title_case("c"))).collect()
    assert [r[0] for r in twice] == out


def test_delivery_days_counts_midnights(spark):
    orders = raw(spark, "shop_orders", [
        ("o1", "c1", "delivered", T(2018, 1, 1, 23, 50), None, None, T(2018, 1, 2, 0, 10),
         T(2018, 1, 20)),
        ("o2", "c2", "shipped", T(2018, 1, 1), None, None, None, T(2018, 1, 20)),
        ("o3", "c3", "delivered", T(2018, 1, 5), None, None, T(2018, 1, 3), T(2018, 1, 20))])
    out = {r.order_id: r.delivery_days for r in staging.stg_orders(orders).collect()}
    assert out == {"o1": 1, "o2": None, "o3": -2}


def test_latest_review_per_order(spark):
    reviews = raw(spark, "order_reviews", [
        ("r1", "o1", 3, None, None, T(2018, 1, 1), T(2018, 1, 10)),
        ("r2", "o1", 4, None, None, T(2018, 1, 1), T(2018, 1, 12)),
        ("r3", "o1", 5, None, None, T(2018, 1, 1), None),
        ("r5", "o2", 2, None, None, T(2018, 1, 1), T(2018, 1, 9)),
        ("r4", "o2", 1, None, None, T(2018, 1, 1), T(2018, 1, 9)),
        ("r6", "o3", None, None, None, T(2018, 1, 1), None),
        ("r6", "o3", 2, None, None, T(2018, 1, 1), None)])
    out = {r.order_id: (r.review_id, r.review_score)
           for r in staging.stg_order_reviews(reviews).collect()}
    assert out == {"o1": ("r2", 4), "o2": ("r4", 1), "o3": ("r6", 2)}


def _items(spark, rows):
    return staging.stg_order_items(raw(spark, "order_items", rows))


def _labelled(spark, rows):
    return spark.createDataFrame(rows, "merchant_id string, primary_category string, "
                                       "month_start date, gmv decimal(28,2), "
                                       "avg_order_value double")


def test_peer_median_examples(spark):
    m = D(2018, 1, 1)
    rows = [(f"m{i}", "c", m, Decimal(v), float(v)) for i, v in enumerate([10, 20, 40, 100])]
    rows += [(f"z{i}", "z", m, Decimal(v), float(v)) for i, v in enumerate([0, 0, 5])]
    rows += [("lone", "l", m, Decimal(7), 7.0), ("nul", "n", m, None, None)]
    med = {r.primary_category: r for r in marts.peer_medians(_labelled(spark, rows)).collect()}
    assert med["c"].category_median_gmv == 30.0 and med["c"].category_peer_count == 4
    assert med["z"].category_median_gmv == 0.0
    assert med["l"].category_median_gmv == 7.0
    assert med["n"].category_median_gmv is None and med["n"].category_peer_count == 1


def test_benchmark_deviations(spark):
    m = D(2018, 1, 1)
    kpis = spark.createDataFrame(
        [(f"m{i}", m, Decimal(v), 1, float(v), 5.0, 3.0) for i, v in enumerate([10, 20, 40, 100])]
        + [(f"z{i}", m, Decimal(v), 1, float(v), 5.0, 3.0) for i, v in enumerate([0, 0, 5])]
        + [("lone", m, Decimal(7), 1, 7.0, 5.0, 3.0)],
        "merchant_id string, month_start date, gmv decimal(28,2), orders bigint, "
        "avg_order_value double, avg_review_score double, avg_delivery_days double")
    dims = spark.createDataFrame(
        [(f"m{i}", "x", "SP", "c") for i in range(4)] + [(f"z{i}", "x", "SP", "z") for i in range(3)]
        + [("lone", "x", "SP", "l")],
        "merchant_id string, merchant_city string, merchant_state string, primary_category string")
    out = {r.merchant_id: r.gmv_vs_median_pct for r in marts.benchmark(kpis, dims).collect()}
    for i, want in enumerate([-2 / 3, -1 / 3, 1 / 3, 7 / 3]):
        assert out[f"m{i}"] == pytest.approx(want)
    assert out["z0"] is None and out["z2"] is None
    assert out["lone"] == 0.0


def _fact_inputs(spark):
    orders = staging.stg_orders(raw(spark, "shop_orders", [
        ("o1", "c1", "delivered", T(2018, 3, 5, 10), None, None, T(2018, 3, 9), T(2018, 4, 1)),
        ("o2", "c2", "delivered", T(2018, 3, 6, 10), None, None, T(2018, 3, 8), T(2018, 4, 1)),
        ("o3", "c3", "Delivered", T(2018, 3, 6, 10), None, None, T(2018, 3, 8), T(2018, 4, 1))]))
    ts = T(2018, 3, 10)
    items = _items(spark, [("o1", i, "p1", "s1", ts, Decimal("10.00"), Decimal("2.00"))
                           for i in (1, 2, 3)]
                   + [("o2", 1, "p1", "s1", ts, Decimal("10.00"), Decimal("2.00")),
                      ("o3", 1, "p1", "s1", ts, Decimal("99.00"), Decimal("2.00")),
                      ("o9", 1, "p1", "s1", ts, Decimal("99.00"), Decimal("2.00"))])
    reviews = staging.stg_order_reviews(raw(spark, "order_reviews", [
        ("r1", "o1", 5, None, None, T(2018, 3, 10), T(2018, 3, 11)),
        ("r2", "o2", 1, None, None, T(2018, 3, 10), T(2018, 3, 11))]))
    return items, orders, reviews


def test_series_fill(spark):
    df = spark.createDataFrame([("a", D(2018, 1, 1), 10.0), ("a", D(2018, 1, 15), 30.0),
                                ("b", D(2018, 1, 1), 5.0)],
                               "product_category string, week_start date, total_sales double")
    lin = {(r.product_category, r.week_start): (r.total_sales, r.imputed) for r in
           regularize(df, "product_category", "week_start", "total_sales").collect()}
    assert lin == {("a", D(2018, 1, 1)): (10.0, False), ("a", D(2018, 1, 8)): (20.0, True),
                   ("a", D(2018, 1, 15)): (30.0, False), ("b", D(2018, 1, 1)): (5.0, False)}
    zero = {(r.product_category, r.week_start): r.total_sales for r in
            regularize(df, "product_category", "week_start", "total_sales", fill="zero").collect()}
    assert zero[("a", D(2018, 1, 8))] == 0.0


def test_random_walk_forecast(spark):
    df = spark.createDataFrame([("a", D(2018, 1, 1) + dt.timedelta(weeks=i), v, False)
                                for i, v in enumerate([10.0, 12.0, 11.0, 13.0])]
                               + [("b", D(2018, 1, 1), 4.0, False)],
                               "product_category string, week_start date, total_sales double, "
                               "imputed boolean")
    out = {(r.product_category, r.week_start): r for r in fixed_order_forecast(df).collect()}
    first = out[("a", D(2018, 1, 29))]
    assert first.forecast_value == 13.0
    assert first.prediction_interval_upper_bound - 13.0 == pytest.approx(2.849, abs=1e-3)
    assert out[("a", D(2018, 2, 19))].prediction_interval_upper_bound - 13.0 == pytest.approx(
        5.698, abs=1e-3)
    assert out[("b", D(2018, 1, 8))].prediction_interval_lower_bound is None


def test_top_categories_tie_goes_to_earlier_name(spark):
    weekly = spark.createDataFrame(
        [(D(2018, 1, 1), f"c{i:02d}", Decimal(100 - i), 1) for i in range(9)]
        + [(D(2018, 1, 1), "tie_b", Decimal(50), 1), (D(2018, 1, 1), "tie_a", Decimal(50), 1)],
        "week_start date, product_category string, total_sales decimal(28,2), orders bigint")
    top = {r.product_category: r.sales_rank for r in top_categories(weekly).collect()}
    assert len(top) == 10 and top["tie_a"] == 10 and "tie_b" not in top


def test_checks_return_violations(spark):
    df = spark.createDataFrame([("a",), ("a",), ("b",), (None,), (None,)], "k string")
    assert checks.not_null(df, "k").count() == 2
    assert [tuple(r) for r in checks.unique(df, "k").collect()] == [("a", 2)]
    scores = spark.createDataFrame([(5,), (6,), (None,)], "s bigint")
    assert [tuple(r) for r in checks.accepted_values(scores, "s", [1, 2, 3, 4, 5]).collect()] == [
        ("6", 1)]
    child = spark.createDataFrame([("a",), ("z",), (None,)], "k string")
    parent = spark.createDataFrame([("a",)], "k string")
    assert [tuple(r) for r in checks.relationships(child, "k", parent, "k").collect()] == [("z", 1)]
    pairs = spark.createDataFrame([("o1", 1), ("o1", 1), ("o1", 2), ("o2", None), ("o2", None)],
                                  "order_id string, order_item_id bigint")
    got = sorted(tuple(r) for r in checks.unique_combination(
        pairs, ["order_id", "order_item_id"]).collect())
    assert got == [("o1", 1, 2), ("o2", None, 2)]


def test_suite_has_38_checks():
    assert len(quality.SUITE) == 38
    assert len({c.node_name for c in quality.SUITE}) == 38


def test_review_ties(spark):
    reviews = raw(spark, "order_reviews", [
        ("r1", "o1", 3, None, None, T(2018, 1, 1), T(2018, 1, 10)),
        ("r2", "o1", 4, None, None, T(2018, 1, 1), T(2018, 1, 10)),
        ("r3", "o2", 5, None, None, T(2018, 1, 1), None),
        ("r4", "o2", 5, None, None, T(2018, 1, 1), None),
        ("r5", "o3", 5, None, None, T(2018, 1, 1), T(2018, 1, 2)),
        ("r6", "o3", 5, None, None, T(2018, 1, 1), None),
        ("r7", "o4", 5, None, None, T(2018, 1, 1), None)])
    out = {r.order_id: (r.reviews, r.answered, r.tied)
           for r in quality.review_ties_audit(reviews).collect()}
    assert out == {"o1": (2, 2, True), "o2": (2, 0, True), "o3": (2, 1, False)}


def test_exact_median_equals_percentile_on_skewed_groups(spark):
    # One hot group with many ties and a long tail, plus many small groups.
    rows = [("hot", float(v % 97) if v % 5 else 7.0) for v in range(30_000)]
    rows += [(f"g{i % 300}", float((i * 7919) % 1000) / 10.0) for i in range(3_000)]
    rows += [("hot", None), ("one", 3.0), ("one", None), ("two", 1.0), ("two", 2.0)]
    df = spark.createDataFrame(rows, "g string, v double")
    want = {r.g: r.m for r in df.groupBy("g").agg(F.percentile("v", 0.5).alias("m")).collect()}
    # Brackets from half of a group's ranks down to a sliver of them.
    for accuracy in (40, 1_000, 10_000):
        got = {r.g: r.m for r in exact_medians(df, ["g"], {"m": F.col("v")}, accuracy).collect()}
        assert got.keys() == want.keys()
        for k in want:
            assert got[k] == pytest.approx(want[k], rel=1e-12), (accuracy, k)


def test_approx_median_rank_bounds(spark):
    rows = [("g", float(v)) for v in range(1, 2001)] + [("one", 3.5)]
    df = spark.createDataFrame(rows, "g string, v double")
    out = {r.g: r.m for r in approx_medians(df, ["g"], {"m": F.col("v")}).collect()}
    assert 980 <= out["g"] <= 1020
    assert out["one"] == 3.5
