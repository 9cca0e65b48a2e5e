"""The data-check suite over the built models, and audits of the review choice.

Each check is a query whose rows are violations; an empty result passes.
The suite runs the 38 checks of the warehouse: unique and not-NULL keys,
required columns, allowed values, foreign keys and the composite line-item
key.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, functions as F

from marketlens.operators import checks as ops
from marketlens.plans.sql import with_ctes
from marketlens.plans.staging import (
    STG_ORDER_ITEMS_CTE, STG_ORDER_PAYMENTS_CTE, STG_ORDER_REVIEWS_CTE, STG_ORDERS_CTE)
from marketlens.sources.schemas import ORDER_STATUSES, PAYMENT_TYPES, REVIEW_SCORES

REPORT_COLUMNS = ("table_name", "check_name", "column_name", "failures")


@dataclass(frozen=True)
class Check:
    """One data check on one model's column (or columns, comma separated)."""

    table: str
    kind: str
    column: str
    values: tuple = ()
    parent: str | None = None
    parent_column: str | None = None

    @property
    def node_name(self) -> str:
        return f"{self.table}.{self.kind}.{self.column}"

    @property
    def reads(self) -> tuple[str, ...]:
        return (self.table,) + ((self.parent,) if self.parent else ())

    def violations(self, get: Callable[[str], DataFrame]) -> DataFrame:
        """The violating rows (or values with their counts)."""
        df = get(self.table)
        if self.kind == "not_null":
            return ops.not_null(df, self.column)
        if self.kind == "unique":
            return ops.unique(df, self.column)
        if self.kind == "accepted_values":
            return ops.accepted_values(df, self.column, self.values)
        if self.kind == "relationships":
            return ops.relationships(df, self.column, get(self.parent), self.parent_column)
        if self.kind == "unique_combination":
            return ops.unique_combination(df, self.column.split(","))
        raise ValueError(self.kind)


def _key(table: str, column: str) -> list[Check]:
    return [Check(table, "unique", column), Check(table, "not_null", column)]


KEY_COLUMNS = (("stg_orders", "order_id"), ("stg_order_reviews", "order_id"),
               ("stg_products", "product_id"), ("stg_sellers", "seller_id"),
               ("stg_customers", "customer_id"), ("dim_merchant", "merchant_id"),
               ("dim_product", "product_id"), ("dim_date", "date_day"),
               ("fct_orders", "order_item_key"), ("fct_payments", "payment_key"))
REQUIRED_COLUMNS = (("stg_order_items", "order_id"), ("stg_order_items", "item_price"),
                    ("stg_order_payments", "order_id"), ("fct_orders", "merchant_id"),
                    ("fct_payments", "payment_value"), ("mart_merchant_benchmarks", "merchant_id"),
                    ("mart_merchant_benchmarks", "month_start"),
                    ("mart_merchant_benchmarks", "gmv"),
                    ("mart_weekly_category_sales", "week_start"),
                    ("mart_weekly_category_sales", "product_category"),
                    ("mart_payment_mix", "payment_type"))
ACCEPTED = (Check("stg_orders", "accepted_values", "order_status", ORDER_STATUSES),
            Check("stg_order_payments", "accepted_values", "payment_type", PAYMENT_TYPES),
            Check("stg_order_reviews", "accepted_values", "review_score", REVIEW_SCORES))
RELATIONSHIPS = (Check("stg_order_items", "relationships", "order_id", parent="stg_orders",
                       parent_column="order_id"),
                 Check("fct_orders", "relationships", "merchant_id", parent="dim_merchant",
                       parent_column="merchant_id"),
                 Check("fct_orders", "relationships", "product_id", parent="dim_product",
                       parent_column="product_id"))
COMPOSITE = (Check("stg_order_items", "unique_combination", "order_id,order_item_id"),)

SUITE: tuple[Check, ...] = (
    *[c for t, col in KEY_COLUMNS for c in _key(t, col)],
    *[Check(t, "not_null", col) for t, col in REQUIRED_COLUMNS],
    *ACCEPTED, *RELATIONSHIPS, *COMPOSITE)


ROW_COUNT = "row_count"


#: How the values that a check collects turn into failures: every row counts, every different
#: value, every value found more than once, or every row whose value no parent row has.
_ROWS, _VALUES, _REPEATS, _ORPHANS = "rows", "values", "repeats", "orphans"
_RULES = {ROW_COUNT: _ROWS, "not_null": _ROWS, "accepted_values": _VALUES, "unique": _REPEATS,
          "unique_combination": _REPEATS, "relationships": _ORPHANS}


def _collected(check: Check) -> tuple[Column, Column]:
    """(whether a row of the check's table is collected, the value it is collected under)."""
    if check.kind == ROW_COUNT:
        return F.lit(True), F.lit(None)
    if check.kind == "unique_combination":
        return F.lit(True), F.to_json(F.struct(*check.column.split(",")), {"ignoreNullFields": "false"})
    column = F.col(check.column)
    if check.kind == "not_null":
        return column.isNull(), F.lit(None)
    off_list = ~column.isin(*check.values) if check.kind == "accepted_values" else F.lit(True)
    return column.isNotNull() & off_list, column


def run_checks(checks: Sequence[Check], get: Callable[[str], DataFrame],
               count_rows: Sequence[str] = ()) -> DataFrame:
    """(table_name, check_name, column_name, failures) for every check.

    Each model is read once, whatever the number of its checks: a row is laid
    out as the values that its model's checks collect, and one aggregate counts
    the values of all checks together, told apart by their MD5 digests, which are
    shorter than most keys. Each model named in ``count_rows`` also
    gets its row count (check_name 'row_count', failures holding the count).
    """
    checks = [*checks, *[Check(table, ROW_COUNT, ROW_COUNT) for table in count_rows]]
    collected: dict[str, list[Column]] = defaultdict(list)
    for number, check in enumerate(checks):
        def entry(wanted: Column, value: Column, parent: bool = False) -> Column:
            return F.when(wanted, F.struct(F.lit(number).alias("number"), F.lit(_RULES[check.kind]).alias("rule"),
                                           F.unhex(F.md5(value.cast("string"))).alias("value"),
                                           F.lit(parent).alias("parent")))
        collected[check.table].append(entry(*_collected(check)))
        if check.parent:
            key = F.col(check.parent_column)
            collected[check.parent].append(entry(key.isNotNull(), key, parent=True))
    values = reduce(DataFrame.unionByName, [
        get(table).select(F.explode(F.array_compact(F.array(*entries))).alias("entry")).select("entry.*")
        for table, entries in collected.items()])
    found = values.groupBy("number", "rule", "value").agg(
        F.count_if(~F.col("parent")).alias("rows"), F.max("parent").alias("known"))
    rule, rows = F.col("rule"), F.col("rows")
    failures = (F.when(rule == _ROWS, rows).when(rule == _VALUES, 1)
                .when(rule == _REPEATS, (rows > 1).cast("bigint")).when(~F.col("known"), rows).otherwise(0))
    names = values.sparkSession.createDataFrame(
        [(number, c.table, c.kind, c.column) for number, c in enumerate(checks)],
        "number int, table_name string, check_name string, column_name string")
    return names.join(found.groupBy("number").agg(F.sum(failures).alias("failures")), "number", "left").select(
        *REPORT_COLUMNS[:3], F.coalesce("failures", F.lit(0)).cast("bigint").alias("failures"))


def _labelled(df: DataFrame, table: str, column: str) -> DataFrame:
    return df.select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"),
                     "value", "n")


def accepted_values_report(get: Callable[[str], DataFrame]) -> DataFrame:
    """Off-list values of order status, payment type and review score, with counts."""
    return reduce(DataFrame.unionByName,
                  [_labelled(c.violations(get), c.table, c.column) for c in ACCEPTED])


def relationships_report(get: Callable[[str], DataFrame]) -> DataFrame:
    """Child keys without a parent for the three foreign keys, with row counts."""
    return reduce(DataFrame.unionByName,
                  [_labelled(c.violations(get), c.table, c.column) for c in RELATIONSHIPS])


def review_ties_audit(reviews: DataFrame) -> DataFrame:
    """Orders with two or more review rows, and whether the latest answer is tied.

    ``tied`` is true when several rows share the latest non-NULL answer time
    or when no row has one. Counting rows per (order, answer time) first is
    a partial aggregate, so an order with very many reviews is still
    combined map-side.
    """
    per_time = reviews.groupBy("order_id", "review_answer_timestamp").agg(
        F.count(F.lit(1)).alias("_rows"))
    per_order = per_time.groupBy("order_id").agg(
        F.sum("_rows").alias("reviews"),
        F.sum(F.when(F.col("review_answer_timestamp").isNotNull(), F.col("_rows"))
              .otherwise(0)).alias("answered"),
        F.max_by("_rows", "review_answer_timestamp").alias("_at_latest"))
    return (per_order.where(F.col("reviews") >= 2)
            .select("order_id", F.col("reviews").cast("bigint"),
                    F.col("answered").cast("bigint"),
                    ((F.col("answered") == 0) | (F.col("_at_latest") >= 2)).alias("tied")))


# ---------------------------------------------------------------------------
# Cross-check SQL (DuckDB).

CHECK_NOT_NULL_SQL = with_ctes(STG_ORDER_ITEMS_CTE,
                               select="SELECT * FROM stg_order_items WHERE item_price IS NULL")

CHECK_COMPOSITE_UNIQUE_SQL = with_ctes(STG_ORDER_ITEMS_CTE, select="""SELECT order_id,
order_item_id, count(*) AS n FROM stg_order_items GROUP BY 1, 2 HAVING count(*) > 1""")

CHECK_ACCEPTED_VALUES_SQL = with_ctes(
    STG_ORDERS_CTE, STG_ORDER_PAYMENTS_CTE, STG_ORDER_REVIEWS_CTE, select="""
SELECT 'stg_orders' AS table_name, 'order_status' AS column_name, order_status AS value,
       count(*) AS n
FROM stg_orders WHERE order_status NOT IN ('created', 'approved', 'invoiced', 'processing',
  'shipped', 'delivered', 'canceled', 'unavailable') GROUP BY 3
UNION ALL
SELECT 'stg_order_payments', 'payment_type', payment_type, count(*) FROM stg_order_payments
WHERE payment_type NOT IN ('credit_card', 'boleto', 'voucher', 'debit_card', 'not_defined')
GROUP BY 3
UNION ALL
SELECT 'stg_order_reviews', 'review_score', CAST(review_score AS VARCHAR), count(*)
FROM stg_order_reviews WHERE review_score NOT IN (1, 2, 3, 4, 5) GROUP BY 3""")

REVIEW_TIES_AUDIT_SQL = """
WITH per_order AS (
  SELECT order_id, count(*) AS reviews, count(review_answer_timestamp) AS answered,
         max(review_answer_timestamp) AS latest
  FROM order_reviews GROUP BY order_id HAVING count(*) >= 2)
SELECT p.order_id, p.reviews, p.answered,
       p.answered = 0 OR (SELECT count(*) FROM order_reviews r
                          WHERE r.order_id = p.order_id
                            AND r.review_answer_timestamp = p.latest) >= 2 AS tied
FROM per_order p"""
