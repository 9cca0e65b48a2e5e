"""The risk of late delivery tells late orders from punctual ones, and uses nothing that comes later."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from marketlens.plans.risk import START, at_purchase, late_delivery_risk, train_risk
from marketlens.sources.storage import TableStore
from marketlens.sources.tables import raw_tables


def scored(spark, root, raw, orders):
    placed = at_purchase(orders, raw["order_items"], raw["customers"], raw["sellers"])
    return late_delivery_risk(placed, train_risk(TableStore(spark, root), placed))


def test_late_orders_have_the_higher_risk(spark, scratch, data_root):
    raw = raw_tables(spark, os.path.join(data_root, "sf0.1"))
    rows = scored(spark, scratch, raw, raw["shop_orders"]).toPandas()
    assert rows["late_probability"].between(0, 1).all()
    assert len(rows) == raw["shop_orders"].where(F.to_date("order_purchase_timestamp") >= F.lit(START)).count()
    known = rows.dropna()
    late = known["was_late"].astype(bool)
    ranks = known["late_probability"].rank()
    pairs = (ranks[late].sum() - late.sum() * (late.sum() + 1) / 2) / (late.sum() * (~late).sum())
    assert late.sum() >= 100 and pairs >= 0.8
    assert abs(known["late_probability"].mean() - late.mean()) < 0.05


def test_later_events_and_other_orders_change_no_risk(spark, scratch, sf001):
    raw = raw_tables(spark, sf001)
    new = F.to_date("order_purchase_timestamp") >= F.lit(START)
    changed = raw["shop_orders"].where(~new | (F.xxhash64("order_id") % 2 == 0)).withColumns({
        "order_status": F.lit("canceled"), "order_delivered_customer_date": F.when(
            F.to_date("order_delivered_customer_date") < F.lit(START), F.col("order_delivered_customer_date"))})
    before = {r.order_id: r.late_probability for r in scored(spark, f"{scratch}/a", raw, raw["shop_orders"]).collect()}
    after = scored(spark, f"{scratch}/b", raw, changed).collect()
    assert 0 < len(after) < len(before)
    assert all(abs(before[r.order_id] - r.late_probability) < 1e-9 and r.was_late is None for r in after)
