"""The outlook of a merchant beats repeating its last sales, and its replay knows nothing of later ones."""

from __future__ import annotations

import datetime as dt
import math
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from marketlens.plans.models import Models
from marketlens.plans.outlook import merchant_outlook
from marketlens.sources.tables import raw_tables

END = dt.date(2018, 8, 19)
COLUMNS = "merchant_id string, order_status string, order_purchase_date date, item_revenue decimal(18,2)"


def test_replayed_forecasts_beat_the_last_sales_and_bounds_hold(spark, data_root):
    facts = Models(spark, raw_tables(spark, os.path.join(data_root, "sf0.1"))).order_lines
    rows = merchant_outlook(facts).collect()
    sold = (facts.where("order_status = 'delivered' and order_purchase_date between '2018-06-25' and '2018-07-22'")
            .groupBy("merchant_id").agg(F.sum("item_revenue").alias("sold")))
    last = {r.merchant_id: float(r.sold or 0) for r in sold.collect()}
    assert len(rows) == len({r.merchant_id for r in rows}) >= 1000
    for r in rows:
        assert 0 <= r.lower_bound <= r.expected_sales <= r.upper_bound < math.inf
    replayed = [r for r in rows if r.replay_sales is not None]
    assert all(r.replay_lower <= r.replay_sales <= r.replay_upper for r in replayed)
    miss = sum(abs(r.replay_sales - float(r.actual_sales)) for r in replayed)
    assert miss < 0.9 * sum(abs(last.get(r.merchant_id, 0) - float(r.actual_sales)) for r in replayed)
    assert 0.85 <= sum(r.replay_lower <= float(r.actual_sales) <= r.replay_upper for r in replayed) / len(replayed) <= 0.97


def test_later_sales_change_no_replay(spark, sf001):
    facts = Models(spark, raw_tables(spark, sf001)).order_lines
    late = F.col("order_purchase_date") > F.lit(END - dt.timedelta(28))
    changed = facts.withColumn("item_revenue", F.when(late, F.col("item_revenue") * 7).otherwise(F.col("item_revenue")))
    before, after = ({r.merchant_id: r for r in merchant_outlook(some).collect()} for some in (facts, changed))
    assert before.keys() == after.keys()
    for merchant, r in before.items():
        now = after[merchant]
        assert now.actual_sales == 7 * r.actual_sales
        for name in ("replay_sales", "replay_lower", "replay_upper"):
            assert now[name] == (None if r[name] is None else pytest.approx(r[name]))


def test_steady_new_and_unpriced_merchants(spark):
    period = lambda age: END - dt.timedelta(28 * age + 3)
    rows = [("steady", "delivered", period(age), Decimal(50)) for age in range(10) for _ in range(2)]
    rows += [("new", "delivered", END, Decimal(30)), ("new", "canceled", END, Decimal(999)),
             ("unpriced", "delivered", period(1), None), ("later", "delivered", END + dt.timedelta(1), Decimal(5)),
             ("stopped", "delivered", period(2), Decimal(80))]
    found = {r.merchant_id: r for r in merchant_outlook(spark.createDataFrame(rows, COLUMNS)).collect()}
    assert found.keys() == {"steady", "new", "unpriced", "stopped"}
    assert (found["steady"].expected_sales, found["steady"].replay_sales) == pytest.approx((100, 100))
    assert (found["new"].expected_sales, found["new"].replay_sales, found["new"].actual_sales) == (30, None, 30)
    assert (found["unpriced"].expected_sales, found["unpriced"].replay_sales, found["unpriced"].actual_sales) == (0, 0, 0)
    assert 0 < found["stopped"].expected_sales < found["stopped"].replay_sales < 80


def test_no_sales_no_rows(spark):
    assert merchant_outlook(spark.createDataFrame([], COLUMNS)).count() == 0


def test_a_first_sale_leaves_nothing_to_learn_from(spark):
    row, = merchant_outlook(spark.createDataFrame([("a", "delivered", END, Decimal(40))], COLUMNS)).collect()
    assert (row.expected_sales, row.lower_bound, row.upper_bound, row.replay_lower) == (40, 0, 80, None)
