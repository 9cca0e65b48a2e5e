"""Distinct counts over spans of months, and the list of records that do not fit their schema."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from marketlens.plans.models import Models
from marketlens.plans.reach import COUNTED, category_reach, monthly_summaries
from marketlens.sources.bad_records import bad_record_report, bad_records
from marketlens.sources.schemas import DEFAULT_FILE_NAMES, RAW_TABLES, SCHEMAS
from marketlens.sources.tables import raw_tables


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_reach_is_close_to_exact_counts(spark, request, folder):
    m = Models(spark, raw_tables(spark, request.getfixturevalue(folder)))
    found = category_reach(monthly_summaries(m.order_lines, m.dim_product, m.stg_customers))
    people = m.stg_customers.select("customer_id", "customer_unique_id")
    sales = (m.order_lines.where("order_status = 'delivered'").join(m.dim_product, "product_id")
             .join(people, "customer_id", "left")
             .select("product_category", F.trunc("order_purchase_date", "month").alias("month"),
                     "merchant_id", "product_id", "customer_unique_id")).toPandas()
    rows = found.toPandas()
    months = sales[["product_category", "month"]].drop_duplicates()
    assert len(rows) == 2 * len(months) > 0
    for row in rows.sample(min(300, len(rows)), random_state=1).itertuples():
        first = (row.month_start.replace(day=1).toordinal() - 30.4 * (row.span_months - 0.5))
        own = sales[(sales.product_category == row.product_category) & (sales.month <= row.month_start)
                    & (sales.month.map(lambda d: d.toordinal()) > first)]
        for name, column in zip(COUNTED, ("merchant_id", "product_id", "customer_unique_id")):
            exact = own[column].nunique()
            assert abs(getattr(row, name) - exact) <= max(1, 0.05 * exact)


# Records made up for the test, good and bad, in one review export.
HEADER = ",".join(SCHEMAS["order_reviews"].fieldNames())
GOOD = ['r1,o1,5,,"said ""great"", then\nleft, again",2018-01-01 00:00:00,2018-01-02 10:11:12',
        'r2,o2,,"n/a","  ",2018-01-01 00:00:00,', 'r3,o3,4,"",n/a,2018-01-01 00:00:00,']
BAD = [('r4,o4,five,,"a ""b"",\nc",2018-01-01 00:00:00,', "review_score"),
       ('r5,o5,5,,,01/02/2018,soon', "review_creation_date"),
       ('r6,o6,5,"x, y",,2018-01-01 00:00:00', None), ('r7,o7,5,,,2018-01-01 00:00:00,,more', None),
       ('r8,o8,x,,', None), ('r9', None)]


def test_bad_records_by_place_column_and_text(spark, scratch):
    records = [GOOD[0], BAD[0], BAD[1], GOOD[1], *BAD[2:], GOOD[2]]
    folder = os.path.join(scratch, "reviews.csv")
    os.makedirs(folder)
    for part, some in enumerate((records[:4], records[4:])):
        with open(f"{folder}/part-{part}.csv", "w", newline="") as file:
            file.write("\n".join([HEADER, *[r if isinstance(r, str) else r[0] for r in some]]) + "\n")
    found = bad_records(spark, folder, SCHEMAS["order_reviews"])
    assert found.count() == len(BAD)
    assert sorted(map(tuple, found.collect())) == [
        (number, column, text) for number, r in enumerate(records, 1) if not isinstance(r, str)
        for text, column in [r]]


def test_undamaged_exports_give_no_rows(spark, scratch):
    for name in RAW_TABLES:
        with open(os.path.join(scratch, DEFAULT_FILE_NAMES[name]), "w", newline="") as file:
            file.write(",".join(SCHEMAS[name].fieldNames()) + "\n")
            file.write("\n".join(GOOD) if name == "order_reviews" else "")
    assert bad_record_report(spark, scratch).count() == 0
