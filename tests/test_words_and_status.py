"""Words that go with low review scores, and order counts kept while statuses stream in.

All rows are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import random
import unicodedata
from collections import Counter

from marketlens.plans.complaints import complaint_words
from marketlens.sources.schemas import SCHEMAS
from marketlens.streaming import status
from marketlens.streaming.status import CHANGES_SCHEMA, OrderStatusCounts


def test_complaint_words(spark):
    def review(order, score, title, message):
        return "r", order, score, title, message, None, None
    reviews = spark.createDataFrame(
        [review("a", 1, None, "Não chegou!"), review("a", 5, "chegou", unicodedata.normalize("NFD", "CHEGOU... É3é")),
         review("a", None, None, "sem nota"), review("a", 2, None, " 12 !"), review("b", 2, "Só\nisso", None),
         review("b", 2, "Só\nisso", None), review("c", 1, None, "perdido"), review("z", 1, None, "nada")],
        SCHEMAS["order_reviews"])
    items = spark.createDataFrame([("a", "p"), ("a", "p"), ("a", "q"), ("b", "r"), ("c", "unknown")],
                                  "order_id string, product_id string")
    products = spark.createDataFrame([("p", "toys"), ("q", "toys"), ("r", "books")],
                                     "product_id string, product_category string")
    assert sorted(map(tuple, complaint_words(reviews, items, products).collect())) == [
        ("books", "isso", 2, 2, 1.0, 1.0), ("books", "só", 2, 2, 1.0, 1.0),
        ("toys", "chegou", 2, 1, 0.5, 0.5), ("toys", "não", 1, 1, 1.0, 0.5), ("toys", "é", 1, 0, 0.0, 0.5)]
    assert complaint_words(reviews.limit(0), items, products).count() == 0


def test_each_order_stands_at_its_newest_status_after_every_batch(spark, scratch):
    pick = random.Random(3)
    months = [dt.datetime(2018, m, 5) for m in (1, 2)]
    changes = [(f"o{n}", "c", status, months[n % 2], None, None, None, None, version)
               for n in range(40) for version, status in enumerate(["created", None, pick.choice(["delivered", None])], 1)]
    changes += pick.choices(changes, k=30)
    pick.shuffle(changes)
    counts, newest = OrderStatusCounts(spark, f"{scratch}/counts"), {}
    for start in range(0, len(changes), 50):
        some = changes[start:start + 50]
        spark.createDataFrame(some, CHANGES_SCHEMA.replace(":", " ")).coalesce(2).write.mode("append").parquet(
            f"{scratch}/incoming")
        for _ in range(2):  # starting again without new files changes nothing
            counts.start(f"{scratch}/incoming").awaitTermination()
        for order, _, status, bought, *_, version in some:
            newest[order] = max(newest.get(order, (0,)), (version, bought.date().replace(day=1), status),
                                key=lambda state: state[0])
        want = Counter(state[1:] for state in newest.values())
        assert {(r.month_start, r.order_status): r.orders for r in counts.result().collect()} == want


def test_moves_of_a_batch_written_again_count_once(spark, scratch):
    counts = OrderStatusCounts(spark, scratch)
    moves = spark.createDataFrame([(dt.date(2018, 1, 1), "created", 1)] * 3,
                                  "month_start date, order_status string, orders bigint")
    for _ in range(2):
        counts._write(moves, 0)
    assert [r.orders for r in counts.result().collect()] == [3]


def test_order_states_outlast_many_batches_and_a_batch_that_runs_again(spark, scratch, monkeypatch):
    monkeypatch.setattr(status, "_SPAN", 2)
    counts, month = OrderStatusCounts(spark, scratch), dt.date(2018, 1, 1)
    schema = "order_id string, version bigint, month_start date, order_status string"
    batches = [[], [("a", 1, month, "created"), (None, 1, month, "created")], [("b", 2, month, "shipped")],
               [("a", 1, month, "created"), ("b", 1, month, "created")],
               [("a", 2, month, "shipped"), (None, 1, month, "created")], [("b", 3, month, None)]]
    for number, rows in enumerate(batches):
        for _ in range(2):
            counts._apply(spark.createDataFrame(rows, schema), number)
    assert {(r.order_status, r.orders) for r in counts.result().collect()} == {
        ("created", 1), ("shipped", 1), (None, 1)}


def test_orders_are_not_handled_one_by_one(spark, scratch):
    orders = spark.range(300_000).selectExpr(
        "cast(id as string) order_id", "'c' customer_id", "'created' order_status",
        "timestamp_ntz'2018-01-05 00:00:00' order_purchase_timestamp", "1L version")
    orders.write.parquet(f"{scratch}/incoming")
    counts = OrderStatusCounts(spark, f"{scratch}/counts")
    query = counts.start(f"{scratch}/incoming")
    query.awaitTermination()
    assert [tuple(r) for r in counts.result().collect()] == [(dt.date(2018, 1, 1), "created", 300_000)]
    assert not query.lastProgress["stateOperators"]
