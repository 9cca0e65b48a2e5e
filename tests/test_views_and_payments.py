"""Lasting views, payment reconciliation and review answers. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import numpy as np
import pytest

from marketlens.operators import arima
from marketlens.plans import staging
from marketlens.plans.answers import review_answer_delay
from marketlens.plans.reconciliation import payment_reconciliation
from marketlens.plans.views import open_view, publish_views
from marketlens.sources.schemas import SCHEMAS
from marketlens.sources.storage import TableStore

T = dt.datetime


def raw(spark, table, rows):
    return spark.createDataFrame(rows, SCHEMAS[table])


def _item(order, number, seller, price, freight="0"):
    return (order, number, "p1", seller, T(2018, 1, 1),
            None if price is None else Decimal(price), Decimal(freight))


def test_payments_against_charges(spark):
    orders = staging.stg_orders(raw(spark, "shop_orders", [
        (o, "c", "canceled", T(2018, 1, 1), None, None, None, T(2018, 1, 9)) for o in ("a", "b", "c")]))
    items = staging.stg_order_items(raw(spark, "order_items", [
        _item("a", 1, "s", "10", "2"), _item("a", 2, "s", "5", "1"),
        _item("b", 1, "s", "7"), _item("b", 2, "s", None), _item("x", 1, "s", "3")]))
    payments = staging.stg_order_payments(raw(spark, "order_payments", [
        ("a", 1, "voucher", 1, Decimal(10)), ("a", 2, "boleto", 1, Decimal(9)),
        ("b", 1, "boleto", 1, Decimal(7)), ("y", 1, "boleto", 1, Decimal(4))]))
    got = {r.order_id: tuple(r)[1:] for r in payment_reconciliation(orders, items, payments).collect()}
    assert got == {"a": ("canceled", 18, 19, 1), "b": ("canceled", None, 7, None),
                   "c": ("canceled", None, None, None), "x": (None, 3, None, None),
                   "y": (None, None, 4, None)}


def test_answer_hours_count_once_per_merchant(spark):
    reviews = staging.stg_order_reviews(raw(spark, "order_reviews", [
        ("r1", "a", 5, None, None, T(2018, 1, 5), T(2018, 1, 6, 12, 30)),
        ("r2", "b", 1, None, None, T(2018, 1, 7), None),
        ("r3", "no items", 1, None, None, T(2018, 1, 7), None)]))
    items = staging.stg_order_items(raw(spark, "order_items", [
        _item("a", 1, "s", "1"), _item("a", 2, "s", "1"), _item("a", 3, "t", "1"), _item("b", 1, "u", "1")]))
    got = {r.merchant_id: tuple(r)[1:] for r in review_answer_delay(reviews, items).collect()}
    month = dt.date(2018, 1, 1)
    assert got == {"s": (month, 1, 0, 36.5), "t": (month, 1, 0, 36.5), "u": (month, 1, 1, None)}


def test_later_session_reads_a_view_over_the_current_table(spark, scratch):
    store = TableStore(spark, scratch)
    store.write(raw(spark, "sellers", [("s1", "01001", "sao paulo", "SP")]), "raw", "sellers")
    publish_views(store, ["stg_sellers"])
    later = TableStore(spark.newSession(), scratch)
    assert [r.seller_city for r in open_view(later, "stg_sellers").collect()] == ["Sao Paulo"]
    assert later.spark.table("stg_sellers").count() == 1
    store.write(raw(spark, "sellers", []), "raw", "sellers")
    assert open_view(later, "stg_sellers").count() == 0
    with pytest.raises(FileNotFoundError):
        open_view(later, "stg_orders")


def test_version_follows_the_last_commit_when_the_clock_is_behind(spark, scratch, monkeypatch):
    store = TableStore(spark, scratch)
    store.write(spark.range(1), "raw", "t")
    monkeypatch.setattr("marketlens.sources.storage.time.time_ns", lambda: 5)
    assert store.write(spark.range(2), "raw", "t").count() == 2


@pytest.mark.parametrize("length", range(2, 12))
def test_series_too_short_for_any_order_keep_their_last_value(length):
    sales = [3.0, 9.0, 4.0, 1.0, 7.0, 2.0, 8.0, 5.0, 6.0, 1.5, 7.5][:length]
    orders = [(p, d, q, c) for p in range(3) for d in range(2) for q in range(3) for c in (False, True)]
    fits = {order: arima.fit(np.array(sales), *order, 2) for order in orders}
    assert fits[0, 1, 0, False]["mean"] == [sales[-1]] * 2
    if length < 8:
        assert [order for order, fit in fits.items() if fit] == [(0, 1, 0, False)]
