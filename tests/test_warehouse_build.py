"""The level-by-level warehouse build over small hand-made raw tables.

All rows below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from marketlens.plans.models import MODEL_INPUTS
from marketlens.plans.quality import SUITE
from marketlens.plans.warehouse import build_warehouse
from marketlens.sources.schemas import SCHEMAS
from marketlens.sources.storage import TableStore

T = dt.datetime


def _raw(spark, items_extra=()):
    rows = {
        "shop_orders": [
            ("o1", "c1", "delivered", T(2018, 1, 3), None, None, T(2018, 1, 9), T(2018, 1, 20)),
            ("o2", "c2", "delivered", T(2018, 1, 5), None, None, T(2018, 1, 8), T(2018, 1, 20)),
            ("o3", "c3", "shipped", T(2018, 2, 1), None, None, None, T(2018, 2, 20))],
        "order_items": [
            ("o1", 1, "p1", "s1", T(2018, 1, 4), Decimal("10.00"), Decimal("1.00")),
            ("o2", 1, "p2", "s2", T(2018, 1, 6), Decimal("30.00"), Decimal("2.00")),
            ("o3", 1, "p1", "s1", T(2018, 2, 2), Decimal("5.00"), Decimal("1.00")),
            *items_extra],
        "order_payments": [("o1", 1, "credit_card", 1, Decimal("11.00")),
                           ("o2", 1, "boleto", 1, Decimal("32.00")),
                           ("o3", 1, "voucher", 1, Decimal("6.00"))],
        "order_reviews": [("r1", "o1", 5, None, None, T(2018, 1, 10), T(2018, 1, 11)),
                          ("r2", "o2", 3, None, None, T(2018, 1, 9), None)],
        "products": [("p1", "beleza_saude", 10, 100, 1, 500, 10, 10, 10),
                     ("p2", None, 10, 100, 1, 500, 10, 10, 10)],
        "sellers": [("s1", "01001", "sao paulo", "SP"), ("s2", "20000", "rio de janeiro", "RJ")],
        "customers": [("c1", "u1", "01001", "sao paulo", "SP"),
                      ("c2", "u2", "01001", "sao paulo", "SP"),
                      ("c3", "u1", "01001", "sao paulo", "SP")],
        "geolocation": [("01001", -23.5, -46.6, "sao paulo", "SP")],
        "product_category_translation": [("beleza_saude", "health_beauty")],
    }
    return {t: spark.createDataFrame(r, SCHEMAS[t]) for t, r in rows.items()}


def test_clean_tables_build_every_model_and_pass_every_check(spark, scratch):
    result = build_warehouse(spark, _raw(spark), TableStore(spark, scratch))
    assert result.passed
    report = {name: (kind, status, n) for name, kind, status, n in result.report}
    assert len(report) == len(MODEL_INPUTS) + len(SUITE)
    assert report["stg_orders"] == ("model", "built", 3)
    assert report["fct_orders"] == ("model", "built", 3)
    assert report["dim_date"] == ("model", "built", 365)
    assert report["mart_merchant_benchmarks"] == ("model", "built", 2)
    assert report["fct_orders.relationships.merchant_id"] == ("check", "pass", 0)
    # Report rows keep the build order: each model, then its checks.
    names = [r[0] for r in result.report]
    assert names.index("fct_orders") < names.index("fct_orders.unique.order_item_key") \
        < names.index("fct_payments")


def test_failed_check_skips_only_what_reads_the_model(spark, scratch):
    # An item of an unknown order fails the items' foreign key check.
    orphan = ("o9", 1, "p1", "s1", T(2018, 1, 4), Decimal("1.00"), Decimal("0.00"))
    result = build_warehouse(spark, _raw(spark, [orphan]), TableStore(spark, scratch))
    status = {name: st for name, _, st, _ in result.report}
    assert not result.passed
    assert status["stg_order_items.relationships.order_id"] == "fail"
    assert status["fct_payments"] == "built" and status["mart_payment_mix"] == "built"
    for downstream in ("dim_merchant", "fct_orders", "mart_merchant_benchmarks",
                       "mart_weekly_category_sales"):
        assert status[downstream] == "skipped"
    assert status["fct_orders.unique.order_item_key"] == "skipped"
