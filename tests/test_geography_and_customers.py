"""Calendar, geography, regional peers, customers, punctuality, reviews and freight.

All rows below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest

from marketlens.plans import staging
from marketlens.plans.customers import customer_repeat_rate
from marketlens.plans.geography import merchant_geography
from marketlens.sources.schemas import SCHEMAS

D = dt.date
T = dt.datetime


def raw(spark, table, rows):
    return spark.createDataFrame(rows, SCHEMAS[table])


def _order(oid, cid, status, bought, delivered=None, estimated=None):
    return (oid, cid, status, bought, None, None, delivered, estimated or bought)


def test_centroid_uses_distinct_points_and_keeps_unplaced_sellers(spark):
    sellers = staging.stg_sellers(raw(spark, "sellers", [
        ("s1", "01001", "sao paulo", "SP"), ("s2", "99999", "curitiba", "PR"),
        ("s3", "01001", "sao paulo", "SP")]))
    geo = raw(spark, "geolocation", [
        ("01001", -23.0, -46.0, "sao paulo", "SP"), ("01001", -23.0, -46.0, "sao paulo", "SP"),
        ("01001", -23.0, -46.0, "sao paulo", "SP"), ("01001", -24.0, -47.0, "sao paulo", "SP"),
        ("1001", -10.0, -10.0, "x", "SP")])
    out = {r.merchant_id: r for r in merchant_geography(sellers, geo).collect()}
    assert set(out) == {"s1", "s2", "s3"}
    assert (out["s1"].latitude, out["s1"].longitude, out["s1"].geo_points) == (-23.5, -46.5, 2)
    assert out["s1"].merchant_city == "Sao Paulo"
    assert (out["s2"].latitude, out["s2"].longitude, out["s2"].geo_points) == (None, None, None)


def test_repeat_and_returning_customers(spark):
    orders = staging.stg_orders(raw(spark, "shop_orders", [
        _order("o1", "c1", "delivered", T(2018, 1, 3)),
        _order("o2", "c2", "delivered", T(2018, 1, 20)),      # same person as c1
        _order("o3", "c3", "delivered", T(2018, 2, 2)),       # same person, next month
        _order("o4", "c4", "delivered", T(2018, 2, 7)),
        _order("o5", "c5", "canceled", T(2018, 1, 9)),        # not delivered
        _order("o6", "c9", "delivered", T(2018, 2, 9))]))     # customer not exported
    customers = staging.stg_customers(raw(spark, "customers", [
        ("c1", "p1", "01001", "x", "SP"), ("c2", "p1", "01001", "x", "SP"),
        ("c3", "p1", "01001", "x", "SP"), ("c4", "p2", "01001", "x", "SP"),
        ("c5", "p3", "01001", "x", "SP")]))
    out = {r.month_start: r for r in customer_repeat_rate(orders, customers).collect()}
    jan, feb = out[D(2018, 1, 1)], out[D(2018, 2, 1)]
    assert (jan.customers, jan.orders, jan.repeat_customers, jan.returning_customers) == (1, 2, 1, 0)
    assert (jan.repeat_rate, jan.returning_rate) == (1.0, 0.0)
    assert (feb.customers, feb.orders, feb.repeat_customers, feb.returning_customers) == (2, 2, 0, 1)
    assert feb.returning_rate == pytest.approx(0.5)
    assert set(out) == {D(2018, 1, 1), D(2018, 2, 1)}


def test_repeated_order_rows_count_once(spark):
    rows = [_order("o1", "c1", "delivered", T(2018, 1, 3))] * 3
    orders = staging.stg_orders(raw(spark, "shop_orders", rows))
    customers = staging.stg_customers(raw(spark, "customers", [("c1", "p1", "01001", "x", "SP")]))
    r = customer_repeat_rate(orders, customers).first()
    assert (r.customers, r.orders, r.repeat_customers) == (1, 1, 0)


def test_late_deliveries_by_customer_state(spark):
    from marketlens.plans.delivery import delivery_punctuality
    orders = staging.stg_orders(raw(spark, "shop_orders", [
        # Delivered late in the evening of the estimated day: on time.
        _order("o1", "c1", "delivered", T(2018, 1, 3), T(2018, 1, 10, 23, 0), T(2018, 1, 10)),
        _order("o2", "c2", "delivered", T(2018, 1, 4), T(2018, 1, 13, 8, 0), T(2018, 1, 10)),
        _order("o3", "c3", "delivered", T(2018, 1, 5), None, T(2018, 1, 10)),
        _order("o4", "c4", "shipped", T(2018, 1, 5), T(2018, 1, 30), T(2018, 1, 10)),
        _order("o5", "c5", "delivered", T(2018, 1, 6), T(2018, 1, 8), T(2018, 1, 10))]))
    customers = staging.stg_customers(raw(spark, "customers", [
        ("c1", "p1", "01001", "x", "SP"), ("c2", "p2", "01001", "x", "SP"),
        ("c3", "p3", "01001", "x", "SP"), ("c4", "p4", "01001", "x", "SP"),
        ("c5", "p5", "20000", "y", "RJ")]))
    out = {r.customer_state: r for r in delivery_punctuality(orders, customers).collect()}
    sp, rj = out["SP"], out["RJ"]
    assert (sp.delivered_orders, sp.late_orders, sp.late_rate) == (2, 1, 0.5)
    assert (sp.avg_delivery_days, sp.avg_days_late) == (8.0, 3.0)
    assert (rj.delivered_orders, rj.late_orders, rj.avg_days_late) == (1, 0, None)


def test_regional_peers_are_cut_by_state(spark):
    from pyspark.sql import functions as F

    from marketlens.plans.regional import region_benchmark
    jan = D(2018, 1, 1)
    kpis = spark.createDataFrame(
        [("m1", jan, 10, 1, 10.0), ("m2", jan, 30, 1, 30.0), ("m3", jan, 100, 2, 50.0)],
        "merchant_id string, month_start date, gmv int, orders int, avg_order_value double"
    ).withColumn("gmv", F.col("gmv").cast("decimal(28,2)"))
    merchants = spark.createDataFrame(
        [("m1", "A", "SP", "toys"), ("m2", "A", "SP", "toys"), ("m3", "B", "RJ", "toys")],
        "merchant_id string, merchant_city string, merchant_state string, "
        "primary_category string")
    out = {r.merchant_id: r for r in region_benchmark(kpis, merchants).collect()}
    assert (out["m1"].regional_median_gmv, out["m1"].regional_peer_count) == (20.0, 2)
    assert out["m1"].gmv_vs_regional_median_pct == -0.5
    assert (out["m3"].regional_median_gmv, out["m3"].gmv_vs_regional_median_pct) == (100.0, 0.0)


def test_merchant_cohorts(spark):
    from marketlens.plans.cohorts import merchant_cohort_retention
    jan, feb, mar = D(2018, 1, 1), D(2018, 2, 1), D(2018, 3, 1)
    kpis = spark.createDataFrame(
        [("m1", jan), ("m2", jan), ("m1", mar), ("m3", feb), ("m3", mar), ("m2", mar)],
        "merchant_id string, month_start date")
    out = {(r.cohort_month, r.month_start): r for r in merchant_cohort_retention(kpis).collect()}
    assert set(out) == {(jan, jan), (jan, mar), (feb, feb), (feb, mar)}
    assert (out[(jan, mar)].cohort_size, out[(jan, mar)].active_merchants,
            out[(jan, mar)].months_since_first, out[(jan, mar)].retention_rate) == (2, 2, 2, 1.0)
    assert out[(feb, feb)].retention_rate == 1.0
