"""Streaming ingest and streaming marts end equal to their batch results.

The rows below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

from marketlens.plans import marts
from marketlens.sources.schemas import SCHEMAS
from marketlens.streaming.ingest import start_csv_ingest
from marketlens.streaming.marts import PAYMENT_MIX, StreamingMart

T = dt.datetime


def _orders(spark, rows):
    return spark.createDataFrame(rows, SCHEMAS["shop_orders"])


def _payments(spark, rows):
    return spark.createDataFrame(rows, SCHEMAS["order_payments"])


def test_csv_ingest_takes_each_file_once(spark, scratch):
    incoming = os.path.join(scratch, "incoming")
    os.makedirs(incoming)
    header = ",".join(SCHEMAS["order_items"].fieldNames()) + "\n"
    row = "o1,1,p1,s1,2018-01-01 00:00:00,10.00,1.00\n"
    target, ckpt = os.path.join(scratch, "raw"), os.path.join(scratch, "ckpt")
    with open(os.path.join(incoming, "a.csv"), "w") as fh:
        fh.write(header + row + row)
    start_csv_ingest(spark, incoming, target, ckpt).awaitTermination()
    with open(os.path.join(incoming, "b.csv"), "w") as fh:
        fh.write(header + "o2,1,p1,s1,2018-01-02 00:00:00,5.00,1.00\n")
    start_csv_ingest(spark, incoming, target, ckpt).awaitTermination()
    start_csv_ingest(spark, incoming, target, ckpt).awaitTermination()
    assert spark.read.parquet(target).count() == 3


def _batch(spark, orders=(), payments=()):
    from pyspark.sql import functions as F
    o = _orders(spark, list(orders)).withColumn("_source", F.lit("shop_orders"))
    p = _payments(spark, list(payments)).withColumn("_source", F.lit("order_payments"))
    return o.unionByName(p, allowMissingColumns=True)


def test_waiting_rows_are_written_once(spark, scratch):
    order = ("o1", "c", "delivered", T(2018, 1, 3), None, None, None, T(2018, 2, 1))
    legs = [("o1", 1, "voucher", 1, Decimal("5.00")), ("never", 1, "voucher", 1, Decimal("5.00"))]
    mart = StreamingMart(spark, PAYMENT_MIX, os.path.join(scratch, "state"))
    mart._apply(_batch(spark, payments=legs), 0)
    for number in (1, 2):
        mart._apply(_batch(spark), number)
    stored = lambda: sorted((r.order_id, r._month is None, r._batch) for r in spark.read.parquet(
        mart.bronze_path("order_payments")).collect())
    assert stored() == [("never", True, 0), ("o1", True, 0)]
    mart._apply(_batch(spark, orders=[order]), 3)
    mart._apply(_batch(spark), 4)
    assert stored() == [("never", True, 0), ("o1", False, 3), ("o1", True, 0)]
    assert mart.result().first().payment_count == 1


def test_week_across_two_months_is_recomputed_whole(spark, scratch):
    from pyspark.sql import functions as F

    from marketlens.streaming.marts import WEEKLY_CATEGORY_SALES

    # The week of Monday 2018-01-29 runs into February.
    orders = [("o1", "c", "delivered", T(2018, 1, 30), None, None, None, T(2018, 2, 9)),
              ("o2", "c", "delivered", T(2018, 2, 2), None, None, None, T(2018, 2, 9))]
    items = [("o1", 1, "p1", "s1", T(2018, 1, 31), Decimal("10.00"), Decimal("1.00")),
             ("o2", 1, "p1", "s1", T(2018, 2, 3), Decimal("7.00"), Decimal("1.00"))]
    lookups = {"products": spark.createDataFrame(
                   [("p1", "beleza_saude", 1, 1, 1, 1, 1, 1, 1)], SCHEMAS["products"]),
               "product_category_translation": spark.createDataFrame(
                   [("beleza_saude", "health_beauty")], SCHEMAS["product_category_translation"])}
    mart = StreamingMart(spark, WEEKLY_CATEGORY_SALES, os.path.join(scratch, "state"), lookups)

    def batch(o, i):
        a = _orders(spark, o).withColumn("_source", F.lit("shop_orders"))
        b = spark.createDataFrame(i, SCHEMAS["order_items"]).withColumn(
            "_source", F.lit("order_items"))
        return a.unionByName(b, allowMissingColumns=True)

    mart._apply(batch(orders[:1], items[:1]), 0)
    # Only the February order arrives now; the week must still hold the January one.
    mart._apply(batch(orders[1:], items[1:]), 1)
    rows = [tuple(r) for r in mart.result().collect()]
    assert rows == [(dt.date(2018, 1, 29), "health_beauty", Decimal("17.00"), 2)]


def test_a_partition_gets_one_file_from_a_batch_of_many_files(spark, scratch):
    source = os.path.join(scratch, "incoming")
    legs = [(f"o{n}", 1, "voucher", 1, Decimal("5.00")) for n in range(40)]
    orders = [(leg[0], "c", "delivered", T(2018, 1 + n % 2, 3), None, None, None, T(2018, 4, 1))
              for n, leg in enumerate(legs)]
    _orders(spark, orders).repartition(8).write.parquet(f"{source}/shop_orders")
    _payments(spark, legs).repartition(8).write.parquet(f"{source}/order_payments")
    mart = StreamingMart(spark, PAYMENT_MIX, os.path.join(scratch, "state"))
    mart.start({t: f"{source}/{t}" for t in PAYMENT_MIX.sources}).awaitTermination()
    for table in PAYMENT_MIX.sources:
        assert len(spark.read.parquet(mart.bronze_path(table)).inputFiles()) == 2  # one a month
    assert sorted(r.payment_count for r in mart.result().collect()) == [20, 20]
