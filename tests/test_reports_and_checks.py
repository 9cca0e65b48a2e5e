"""Dashboard values worked out by hand, and the check report against one query per check.

The benchmark, payment and sales rows are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from marketlens.plans import reports
from marketlens.plans.models import MODEL_INPUTS, Models
from marketlens.plans.quality import SUITE, run_checks
from marketlens.sources.tables import raw_tables

JAN, FEB = dt.date(2018, 1, 1), dt.date(2018, 2, 1)


@pytest.fixture(scope="module")
def benchmarks(spark):
    return spark.createDataFrame(
        [("m1", "toys", JAN, Decimal(100), 4, 5.0, 75.0, 2, 1 / 3), ("m2", "toys", JAN, Decimal(50), 1, None, 75.0, 2, -1 / 3),
         ("m1", "toys", FEB, Decimal(30), 2, 3.0, 30.0, 1, 0.0), ("m3", "books", JAN, Decimal(160), 3, 1.0, 160.0, 1, 0.0),
         ("m4", "unknown", FEB, None, 1, None, None, 1, None)],
        "merchant_id string, primary_category string, month_start date, gmv decimal(28,2), orders bigint, "
        "avg_review_score double, category_median_gmv double, category_peer_count bigint, gmv_vs_median_pct double")


def test_scorecards(benchmarks):
    # 340 over 11 merchant-orders; the review score is the mean over three merchant-months that have one.
    assert tuple(reports.scorecards(benchmarks).first()) == (Decimal(340), 11, pytest.approx(340 / 11), 3.0)
    assert {tuple(r) for r in reports.scorecards_by_category(benchmarks).collect()} == {
        ("toys", Decimal(180), 7, 180 / 7, 4.0), ("books", Decimal(160), 3, 160 / 3, 1.0),
        ("unknown", None, 1, None, None)}
    assert tuple(reports.scorecards(benchmarks.limit(0)).first()) == (None, None, None, None)


def test_merchants_against_peers_of_the_largest_category(benchmarks):
    toys = {("m1", JAN, Decimal(100), 75.0, 2, 1 / 3), ("m2", JAN, Decimal(50), 75.0, 2, -1 / 3),
            ("m1", FEB, Decimal(30), 30.0, 1, 0.0)}
    assert {tuple(r) for r in reports.merchant_vs_peers(benchmarks).collect()} == toys
    assert {r.merchant_id for r in reports.merchant_vs_peers(benchmarks, "books").collect()} == {"m3"}


def test_payment_share_and_sales_outlook(spark):
    mix = spark.createDataFrame([(JAN, "card", 3, 0.75), (JAN, "voucher", 1, 0.25)],
                                "month_start date, payment_type string, payment_count bigint, share_of_monthly_volume double")
    assert [tuple(r) for r in reports.payment_share(mix).collect()] == [(JAN, "card", 0.75), (JAN, "voucher", 0.25)]
    stacked = spark.createDataFrame(
        [("toys", JAN, 5.0, None, None, "actual"), ("toys", FEB, 6.0, 4.0, 8.0, "forecast"), ("books", JAN, 9.0, None, None, "actual")],
        "product_category string, week_start date, sales double, lower_bound double, upper_bound double, series_type string")
    top = spark.createDataFrame([("books", 2), ("toys", 1)], "product_category string, sales_rank int")
    assert {tuple(r) for r in reports.sales_outlook(stacked, top).collect()} == {
        (JAN, "actual", 5.0, None, None), (FEB, "forecast", 6.0, 4.0, 8.0)}
    assert reports.sales_outlook(stacked, category="books").count() == 1


@pytest.mark.parametrize("folder", ["odd", "sf0001"])
def test_one_pass_counts_what_each_check_finds(spark, request, folder):
    models = Models(spark, raw_tables(spark, request.getfixturevalue(folder)))
    for name in MODEL_INPUTS:
        models.use(name, models.get(name).checkpoint())
    found = {tuple(r)[:3]: r.failures for r in run_checks(SUITE, models.get, count_rows=["stg_orders"]).collect()}
    assert found.pop(("stg_orders", "row_count", "row_count")) == models.get("stg_orders").count()
    want = {}
    for check in SUITE:
        rows = check.violations(models.get)
        want[check.table, check.kind, check.column] = (
            sum(r.n for r in rows.collect()) if check.kind == "relationships" else rows.count())
    assert found == want and any(want.values())


def test_report_reads_each_model_once(spark, sf0001):
    models = Models(spark, raw_tables(spark, sf0001))
    asked = []
    run_checks(SUITE, lambda name: asked.append(name) or models.get(name))
    assert len(asked) == len(set(asked))
