"""Marts kept up to date while raw rows stream in, late rows included.

Each source table is a file stream. The streams are unioned into one
query, so one checkpoint covers them all. Every micro-batch is

1. filed into a bronze copy of each source, partitioned by the purchase
   month of the row's order and by batch id. Orders carry their own
   month. A line item, payment leg or review whose order is not there yet
   waits under a NULL month in its batch, where it is written once; each
   batch files the waiting rows of its own new orders. A replayed batch
   rewrites exactly its own partitions from the same inputs, so a restart
   never doubles or loses rows.
2. used to find the mart partitions it can change (the purchase weeks or
   months of its new orders and of the orders of every row it filed; each
   filed row keeps its order's mart partition), and those partitions are
   recomputed from the bronze month partitions that hold them, then
   replaced with dynamic partition overwrite.

So a batch reads the order index (order id, month and mart partition of
every order: narrow columns, restricted at once to the orders the batch
needs), the rows that have waited and the bronze partitions of the months it
touches; it never rescans the other months.
No row is ever dropped for lateness. Order ids are unique, as in the
orders export, so a row is filed under exactly one month. The touched
partitions are bounded by the calendar (weeks or months), so they are
gathered on the driver and turned into partition filters.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from marketlens.functions.dates import month_start, to_day, week_start
from marketlens.plans import core, marts, staging
from marketlens.sources.schemas import SCHEMAS

_SOURCE = "_source"
_BATCH = "_batch"
_MONTH = "_month"
_PART = "_part"
ORDERS = "shop_orders"


@dataclass(frozen=True)
class MartSpec:
    """How one mart is partitioned and recomputed for a set of touched partitions."""

    name: str
    sources: tuple[str, ...]
    partition_col: str
    columns: tuple[str, ...]
    schema: str
    # raw orders -> the mart partition value of each order
    order_partition: Callable[[DataFrame], Column]
    # a mart partition value -> the purchase months whose orders it holds
    months_of: Callable[[dt.date], tuple[dt.date, ...]]
    compute: Callable[[Mapping[str, DataFrame], Mapping[str, DataFrame]], DataFrame]


def _purchase_month(orders: DataFrame) -> Column:
    return month_start(to_day(orders["order_purchase_timestamp"]))


def _months_of_week(week: dt.date) -> tuple[dt.date, ...]:
    return tuple(sorted({week.replace(day=1), (week + dt.timedelta(days=6)).replace(day=1)}))


def _weekly_compute(b: Mapping[str, DataFrame], lookups: Mapping[str, DataFrame]) -> DataFrame:
    fct = core.order_lines(staging.stg_order_items(b["order_items"]),
                           staging.stg_orders(b["shop_orders"]))
    products = core.dim_product(staging.stg_products(lookups["products"]),
                                staging.stg_category_translation(
                                    lookups["product_category_translation"]))
    return marts.mart_weekly_category_sales(fct, products)


def _payment_compute(b: Mapping[str, DataFrame], lookups: Mapping[str, DataFrame]) -> DataFrame:
    return marts.mart_payment_mix(core.fct_payments(staging.stg_order_payments(b["order_payments"]),
                                                    staging.stg_orders(b["shop_orders"])))


def _kpi_compute(b: Mapping[str, DataFrame], lookups: Mapping[str, DataFrame]) -> DataFrame:
    fct = core.fct_orders(staging.stg_order_items(b["order_items"]),
                          staging.stg_orders(b["shop_orders"]),
                          staging.stg_order_reviews(b["order_reviews"]))
    return marts.merchant_monthly_kpis(fct)


WEEKLY_CATEGORY_SALES = MartSpec(
    "mart_weekly_category_sales", ("shop_orders", "order_items"), "week_start",
    ("week_start", "product_category", "total_sales", "orders"),
    "product_category string, total_sales decimal(28,2), orders bigint, week_start date",
    lambda o: week_start(to_day(o["order_purchase_timestamp"])), _months_of_week, _weekly_compute)
PAYMENT_MIX = MartSpec(
    "mart_payment_mix", ("shop_orders", "order_payments"), "month_start",
    ("month_start", "payment_type", "payment_count", "payment_volume", "avg_installments",
     "share_of_monthly_volume"),
    "payment_type string, payment_count bigint, payment_volume decimal(28,2), "
    "avg_installments double, share_of_monthly_volume double, month_start date",
    _purchase_month, lambda m: (m,), _payment_compute)
MERCHANT_MONTHLY_KPIS = MartSpec(
    "merchant_monthly_kpis", ("shop_orders", "order_items", "order_reviews"), "month_start",
    marts.KPI_COLUMNS,
    "merchant_id string, gmv decimal(28,2), orders bigint, avg_order_value double, "
    "avg_review_score double, avg_delivery_days double, month_start date",
    _purchase_month, lambda m: (m,), _kpi_compute)


class StreamingMart:
    """Keeps ``spec``'s mart in ``<root>/mart`` current from file streams of its sources."""

    def __init__(self, spark: SparkSession, spec: MartSpec, root: str,
                 lookups: Mapping[str, DataFrame] | None = None):
        self.spark = spark
        self.spec = spec
        self.root = root.rstrip("/")
        self.lookups = dict(lookups or {})

    @property
    def mart_path(self) -> str:
        return f"{self.root}/mart"

    def bronze_path(self, table: str) -> str:
        return f"{self.root}/bronze/{table}"

    def _bronze(self, table: str) -> DataFrame:
        """The bronze copy of ``table``; line items, legs and reviews also carry ``_part``."""
        extra = [] if table == ORDERS else [T.StructField(_PART, T.DateType())]
        fields = SCHEMAS[table].fields + extra + [T.StructField(_MONTH, T.DateType()),
                                                  T.StructField(_BATCH, T.LongType())]
        schema = T.StructType(fields)
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self.bronze_path(table))
        if not path.getFileSystem(self.spark._jsc.hadoopConfiguration()).exists(path):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(self.bronze_path(table))

    def _waiting(self, table: str, batch_id: int) -> DataFrame:
        """Rows of ``table`` that came before batch ``batch_id`` and before their order."""
        df = self._bronze(table)
        return (df.where(F.col(_MONTH).isNull() & (F.col(_BATCH) < batch_id))
                .select(*SCHEMAS[table].fieldNames()))

    @staticmethod
    def _write(df: DataFrame, path: str, *partitions: str) -> None:
        """Replace the partitions that ``df`` has rows of.

        Rows of a partition are brought together first. Otherwise every task
        writes a file into every partition, and their number grows with both.
        """
        (df.hint("rebalance", F.col(partitions[0])).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy(*partitions).parquet(path))

    def _apply(self, batch_df: DataFrame, batch_id: int) -> None:
        # Every use of one source would read the files of all sources again.
        batch_df.persist()
        try:
            self.absorb({t: batch_df.where(F.col(_SOURCE) == t) for t in self.spec.sources}, batch_id)
        finally:
            batch_df.unpersist()

    def absorb(self, batch: Mapping[str, DataFrame], batch_id: int) -> list[dt.date]:
        """Take in the new rows of each source; returns the mart partitions they changed."""
        spec = self.spec
        stamp = F.lit(batch_id).cast("bigint")
        rows = {t: batch[t].select(*SCHEMAS[t].fieldNames()) for t in spec.sources}
        new_orders = rows[ORDERS]
        self._write(new_orders.withColumns({_MONTH: _purchase_month(new_orders), _BATCH: stamp}),
                    self.bronze_path(ORDERS), _MONTH, _BATCH)
        children = [t for t in spec.sources if t != ORDERS]
        bronze_orders = self._bronze(ORDERS)
        wanted = reduce(DataFrame.unionByName, [rows[t].select("order_id") for t in children])
        index = bronze_orders.select("order_id", _MONTH, spec.order_partition(bronze_orders).alias(_PART), _BATCH)
        # The index entries of the orders this batch's rows belong to, kept for this batch.
        own = index.join(wanted, "order_id", "left_semi").drop(_BATCH).persist()
        arrived = index.where(F.col(_BATCH) == batch_id).drop(_BATCH)
        try:
            for t in children:
                filed = rows[t].join(own, "order_id", "left").unionByName(
                    self._waiting(t, batch_id).join(arrived, "order_id"))
                self._write(filed.withColumn(_BATCH, stamp), self.bronze_path(t), _MONTH, _BATCH)
            # Rows that waited belong to new orders, all other filed rows to ``own``.
            touched = new_orders.select(spec.order_partition(new_orders).alias(_PART)).unionByName(own.select(_PART))
            parts = sorted(r[0] for r in touched.where(F.col(_PART).isNotNull()).distinct().collect())
        finally:
            own.unpersist()
        if not parts:
            return parts
        months = sorted({m for p in parts for m in spec.months_of(p)})
        in_months = F.col(_MONTH).isin(months)
        orders = (bronze_orders.where(in_months)
                  .where(spec.order_partition(bronze_orders).isin(parts))
                  .drop(_MONTH, _BATCH))
        restricted = {t: self._bronze(t).where(in_months & F.col(_PART).isin(parts))
                      .select(*SCHEMAS[t].fieldNames()) for t in children}
        restricted[ORDERS] = orders
        fresh = spec.compute(restricted, self.lookups)
        out = fresh.select(*[c for c in spec.columns if c != spec.partition_col],
                           spec.partition_col)
        self._write(out, self.mart_path, spec.partition_col)
        return parts

    @property
    def checkpoint_path(self) -> str:
        return f"{self.root}/checkpoint"

    def start(self, source_dirs: Mapping[str, str], checkpoint_dir: str | None = None,
              available_now: bool = True) -> StreamingQuery:
        """Start the query over the Parquet file streams in ``source_dirs``.

        Bronze partitions are named by batch id, so the state
        under ``root`` belongs to one checkpoint; it defaults to a folder
        inside ``root`` so the two always move together.
        """
        checkpoint_dir = checkpoint_dir or self.checkpoint_path
        streams = [self.spark.readStream.schema(SCHEMAS[t]).parquet(source_dirs[t])
                   .withColumn(_SOURCE, F.lit(t)) for t in self.spec.sources]
        union = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), streams)
        writer = (union.writeStream.foreachBatch(self._apply)
                  .option("checkpointLocation", checkpoint_dir))
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
            processingTime="1 minute")
        return writer.start()

    def result(self) -> DataFrame:
        """The current mart, columns in their published order."""
        df = self.spark.read.schema(self.spec.schema).parquet(self.mart_path)
        return df.select(*self.spec.columns)
