"""Table replacement, typed CSV scans and the raw load's failure rules.

The CSV texts below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os

import pytest

from marketlens.sources.csv_load import (
    MissingFilesError, RawLoadError, load_raw, missing_files, read_csv)
from marketlens.sources.schemas import DEFAULT_FILE_NAMES, RAW_TABLES, SCHEMAS
from marketlens.sources.storage import TableStore
from marketlens.sources.upsert import merge_snapshot


def test_replace_is_whole_and_stopped_write_is_invisible(spark, scratch):
    store = TableStore(spark, scratch)
    store.write(spark.range(3), "ns", "t")
    store.write(spark.range(5), "ns", "t")
    assert store.read("ns", "t").count() == 5
    spark.range(100).write.parquet(f"{store.table_path('ns', 't')}/v-stopped")
    assert store.read("ns", "t").count() == 5


def test_stored_keys_take_less_than_their_digits(spark, scratch):
    store = TableStore(spark, scratch)
    store.write(spark.range(0, 20_000, 1, 1).selectExpr("md5(cast(id as string)) AS key"), "ns", "keys")
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(store.table_path("ns", "keys"))
    assert sum(r.length for r in files.select("length").collect()) < 0.7 * 32 * 20_000
    assert store.read("ns", "keys").distinct().count() == 20_000


def test_csv_scan_keeps_text_exactly(spark, scratch):
    path = os.path.join(scratch, "reviews.csv")
    with open(path, "w", encoding="utf-8", newline="") as fh:
        fh.write("review_id,order_id,review_score,review_comment_title,review_comment_message,"
                 "review_creation_date,review_answer_timestamp\n")
        fh.write('r1,o1,5,,"said ""great"", then\nleft\r\nagain",2018-01-01 00:00:00,'
                 "2018-01-02 10:11:12\n")
        fh.write('r2,o2,,"  ","çà 😀 ",2018-01-01 00:00:00,\n')
    rows = {r.review_id: r for r in read_csv(spark, path, SCHEMAS["order_reviews"]).collect()}
    assert rows["r1"].review_comment_message == 'said "great", then\nleft\r\nagain'
    assert rows["r1"].review_comment_title is None
    assert rows["r1"].review_answer_timestamp == dt.datetime(2018, 1, 2, 10, 11, 12)
    assert rows["r2"].review_comment_title == "  "
    assert rows["r2"].review_comment_message == "çà 😀 "
    assert rows["r2"].review_score is None and rows["r2"].review_answer_timestamp is None


def test_zip_prefix_keeps_leading_zero(spark, scratch):
    path = os.path.join(scratch, "sellers.csv")
    with open(path, "w") as fh:
        fh.write("seller_id,seller_zip_code_prefix,seller_city,seller_state\ns1,01037,x,SP\n")
    assert read_csv(spark, path, SCHEMAS["sellers"]).first().seller_zip_code_prefix == "01037"


def _write_minimal_exports(folder, skip=()):
    os.makedirs(folder, exist_ok=True)
    for t in RAW_TABLES:
        if t in skip:
            continue
        with open(os.path.join(folder, DEFAULT_FILE_NAMES[t]), "w") as fh:
            fh.write(",".join(SCHEMAS[t].fieldNames()) + "\n")


def test_missing_files_stop_before_any_write(spark, scratch):
    exports = os.path.join(scratch, "exports")
    _write_minimal_exports(exports, skip=("order_payments", "geolocation"))
    store = TableStore(spark, os.path.join(scratch, "wh"))
    assert [t for t, _ in missing_files(spark, exports)] == ["order_payments", "geolocation"]
    with pytest.raises(MissingFilesError) as err:
        load_raw(spark, exports, store)
    assert len(err.value.missing) == 2
    assert not store.namespace_exists("raw")


def test_bad_record_stops_the_load(spark, scratch):
    exports = os.path.join(scratch, "exports")
    _write_minimal_exports(exports)
    with open(os.path.join(exports, DEFAULT_FILE_NAMES["order_payments"]), "a") as fh:
        fh.write("o1,1,credit_card,one,10.00\n")
    store = TableStore(spark, os.path.join(scratch, "wh"))
    with pytest.raises(RawLoadError) as err:
        load_raw(spark, exports, store)
    status = {t: s for t, s, _ in err.value.report}
    assert status["order_items"] == "loaded" and status["order_payments"] == "failed"
    assert status["product_category_translation"] == "not_attempted"
    assert not store.exists("raw", "order_payments")
    assert "record 1 of" in str(err.value) and err.value.record.column_name == "payment_installments"


def test_other_failures_are_not_called_bad_records(spark, scratch):
    class FullDisk(TableStore):
        def write(self, *_):
            raise OSError("no space left")

    _write_minimal_exports(scratch)
    with pytest.raises(OSError, match="no space left"):
        load_raw(spark, scratch, FullDisk(spark, f"{scratch}/wh"))


def test_quoted_empty_text_is_no_null(spark, scratch):
    path = os.path.join(scratch, "sellers.csv")
    with open(path, "w") as fh:
        fh.write('seller_id,seller_zip_code_prefix,seller_city,seller_state\ns1,"",,SP\n')
    assert tuple(read_csv(spark, path, SCHEMAS["sellers"]).first()) == ("s1", "", None, "SP")


def test_snapshot_merge_replaces_whole_rows(spark):
    base = spark.createDataFrame([("a", "shipped", 1), ("b", "delivered", 2)],
                                 "order_id string, status string, v bigint")
    update = spark.createDataFrame([("a", "delivered", None), ("c", "created", 3)],
                                   "order_id string, status string, v bigint")
    once = merge_snapshot(base, update, ["order_id"])
    twice = merge_snapshot(once, update, ["order_id"])
    want = {("a", "delivered", None), ("b", "delivered", 2), ("c", "created", 3)}
    assert {tuple(r) for r in once.collect()} == want == {tuple(r) for r in twice.collect()}
