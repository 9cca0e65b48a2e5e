"""Bad rows set aside, rows streamed into loaded tables, and a refresh that succeeds.

The small tables are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os
import shutil
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from marketlens.plans import pipeline, quarantine
from marketlens.plans.views import published_views
from marketlens.sources.csv_load import load_raw, raw_tables_from_store, read_raw_table
from marketlens.sources.schemas import DEFAULT_FILE_NAMES, RAW_TABLES, SCHEMAS
from marketlens.sources.storage import TableStore
from marketlens.sources.tables import raw_tables
from marketlens.streaming.ingest import start_raw_append
from tests.exports import write_export

DAY = dt.datetime(2018, 1, 5)


def table(spark, name, rows):
    """Rows given by their first columns; the rest are NULL."""
    width = len(SCHEMAS[name])
    return spark.createDataFrame([(*row, *[None] * (width - len(row))) for row in rows], SCHEMAS[name])


def small_tables(spark):
    def item(order, n, product="p", seller="s", price=5):
        return order, n, product, seller, DAY, None if price is None else Decimal(price)

    return {
        "shop_orders": table(spark, "shop_orders", [
            ("a", "c1", "delivered", DAY), ("b", "c2", "Delivered", DAY), ("c", "c3", None, DAY)]),
        "order_items": table(spark, "order_items", [
            item("a", 1), item("a", 1),                          # alike: one stays
            item("a", 2), item("a", 2, price=6), item("a", 2),   # one differs: none stays
            item("a", 3, price=None), item("a", 3),              # only the second one remains to count
            item("b", 1), item("z", 1),                          # order set aside, order unknown
            item("c", 1, product="q"), item("c", 2, seller="t"), item("c", 3)]),
        "order_payments": table(spark, "order_payments", [
            ("a", 1, "cash"), ("b", 1, "boleto"), ("b", 1, "boleto"), ("c", 1, None), ("c", 1, "voucher")]),
        "order_reviews": table(spark, "order_reviews", [
            ("r", "a", 0), ("r", "a", 5), ("r", "b", None), ("r", "z", 6)]),
        "products": table(spark, "products", [("p",)]), "sellers": table(spark, "sellers", [("s",)])}


def test_first_reason_that_fits(spark, scratch):
    raw = small_tables(spark)
    store = TableStore(spark, scratch)
    kept, aside = quarantine.quarantine(raw, store)
    assert {tuple(r) for r in aside.collect()} == {
        ("shop_orders", "b", "status", 1), ("order_items", "a", "price", 1), ("order_items", "a", "repeat", 4),
        ("order_items", "b", "order", 1), ("order_items", "z", "order", 1), ("order_items", "c", "parent", 2),
        ("order_payments", "a", "type", 1), ("order_payments", "b", "repeat", 1),
        ("order_payments", "c", "repeat", 2), ("order_reviews", "a", "score", 1), ("order_reviews", "z", "score", 1)}
    assert sorted(map(tuple, kept["order_items"].select("order_id", "order_item_id").collect())) == [
        ("a", 1), ("a", 3), ("c", 3)]
    for name in quarantine.SCREENED:  # every row is in one place, unchanged
        rest = store.read(quarantine.QUARANTINE_NAMESPACE, name).drop("reason")
        both = kept[name].select(*raw[name].columns).unionByName(rest)
        assert both.exceptAll(raw[name]).isEmpty() and raw[name].exceptAll(both).isEmpty()


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_refresh_completes_on_kept_rows(spark, scratch, request, folder):
    raw, store = raw_tables(spark, request.getfixturevalue(folder)), TableStore(spark, scratch)
    aside = quarantine.quarantined_refresh(spark, raw, store)
    assert aside.count() == aside.select("table_name", "order_id", "reason").distinct().count() > 0
    assert {"category_sales_forecast", "actuals_and_forecast"} <= set(published_views(store))


def test_whole_refresh_succeeds_on_clean_exports(spark, scratch, sf0001):
    kept, _ = quarantine.quarantine(raw_tables(spark, sf0001), TableStore(spark, f"{scratch}/screen"))
    for name in RAW_TABLES:
        write_export(kept[name], f"{scratch}/exports/{DEFAULT_FILE_NAMES[name]}")
    store = TableStore(spark, f"{scratch}/warehouse")
    report = pipeline.daily_refresh(spark, f"{scratch}/exports", store, sleep=pytest.fail)
    assert [tuple(r) for r in report.collect()] == [(step, "succeeded", 1) for step in pipeline.STEPS]
    views = published_views(store)
    assert views["category_sales_forecast"].count() > 0
    assert views["stg_order_items"].count() == kept["order_items"].count()


def test_streamed_rows_join_the_loaded_ones_until_the_next_load(spark, scratch):
    exports, incoming = f"{scratch}/exports", f"{scratch}/incoming"
    os.makedirs(exports)
    os.makedirs(incoming)
    header = ",".join(SCHEMAS["order_items"].fieldNames()) + "\n"
    line = "o{},1,p,s,2018-01-01 00:00:00,1.00,0.00\n"
    for name in RAW_TABLES:
        with open(f"{exports}/{DEFAULT_FILE_NAMES[name]}", "w") as file:
            file.write(",".join(SCHEMAS[name].fieldNames()) + "\n")
            file.write((line.format(0) * 2) if name == "order_items" else "")
    store = TableStore(spark, f"{scratch}/warehouse")
    load_raw(spark, exports, store)
    orders = lambda: sorted(r.order_id for r in read_raw_table(store, "order_items").collect())
    assert orders() == ["o0", "o0"]
    for part, numbers in enumerate([(1, 1), (2,), ()]):
        with open(f"{scratch}/part", "w") as file:
            file.write(header + "".join(line.format(n) for n in numbers))
        shutil.move(f"{scratch}/part", f"{incoming}/{part}.csv")
        for _ in range(2):  # a second start finds nothing new
            start_raw_append(store, "order_items", incoming, f"{scratch}/checkpoint").awaitTermination()
    assert orders() == ["o0", "o0", "o1", "o1", "o2"]
    assert raw_tables_from_store(store)["order_items"].where(F.col("price") == 1).count() == 5
    load_raw(spark, exports, store)
    assert orders() == ["o0", "o0"]
    with open(f"{incoming}/later.csv", "w") as file:
        file.write(header + line.format(3))
    start_raw_append(store, "order_items", incoming, f"{scratch}/checkpoint").awaitTermination()
    assert orders() == ["o0", "o0", "o3"]
