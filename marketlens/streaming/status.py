"""Orders standing at each status, while status changes stream in late, repeated and out of order.

An order's state is the highest version received so far. Whenever a newer one
arrives, the order leaves one status and enters another; only these moves are
written, summed per batch, so the counts are a sum over a few rows per batch.

The states are stored beside the moves, and a batch finds those of its own orders
by a join. After every ``_SPAN`` batches the newest state of each order is carried
into a new folder, so what a batch reads does not grow with the number of batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery

from marketlens.functions.dates import month_start, to_day
from marketlens.sources.schemas import SCHEMAS

CHANGES_SCHEMA = SCHEMAS["shop_orders"].simpleString().removeprefix("struct<").removesuffix(">") + ",version:bigint"
_STATE = "struct<version:bigint,month_start:date,order_status:string>"
_ORDERS_SCHEMA = f"order_id string, state {_STATE}, before {_STATE}, batch bigint"
_SPAN = 20
_CARRIED = -1  # stands for all batches of earlier folders


class OrderStatusCounts:
    """Counts of orders per purchase month and status under ``root``, kept by one stream."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @staticmethod
    def _replace(rows: DataFrame, batch_id: int, path: str) -> None:
        (rows.withColumn("batch", F.lit(batch_id)).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("batch").parquet(path))

    def _write(self, moves: DataFrame, batch_id: int) -> None:
        self._replace(moves.groupBy("month_start", "order_status").agg(F.sum("orders").alias("orders")),
                      batch_id, f"{self.root}/moves")

    def _orders(self, span: int) -> DataFrame:
        """The orders moved by the batches of one span, and every order's state before it."""
        return self.spark.read.schema(_ORDERS_SCHEMA).parquet(f"{self.root}/orders/{span}")

    def _apply(self, changes: DataFrame, batch_id: int) -> None:
        """Store the orders that ``changes`` move, then their moves."""
        span, nothing = batch_id // _SPAN, F.lit(None).cast(_STATE)
        path = f"{self.root}/orders/{span}"
        if batch_id % _SPAN == 0:
            carried = (self._orders(span - 1).groupBy("order_id").agg(F.max("state").alias("state"))
                       .withColumn("before", nothing) if span
                       else self.spark.createDataFrame([], _ORDERS_SCHEMA).drop("batch"))
            self._replace(carried, _CARRIED, path)
        # Hashes only narrow the stored states down; the aggregate tells orders apart.
        own = changes.select(F.xxhash64("order_id").alias("_hash"))
        known = (self._orders(span).where(F.col("batch") < batch_id)
                 .join(own, F.xxhash64("order_id") == F.col("_hash"), "left_semi")
                 .select("order_id", nothing.alias("state"), F.col("state").alias("before")))
        new = changes.select("order_id", F.struct("version", "month_start", "order_status").alias("state"),
                             nothing.alias("before"))
        moved = (new.unionByName(known).groupBy("order_id")
                 .agg(F.max("state").alias("state"), F.max("before").alias("before"))
                 .where(F.col("before").isNull() | (F.col("state.version") > F.col("before.version"))))
        self._replace(moved, batch_id, path)

        stored = self._orders(span).where(F.col("batch") == batch_id)
        step = lambda state, orders: stored.where(F.col(state).isNotNull()).select(
            f"{state}.month_start", f"{state}.order_status", F.lit(orders).cast("bigint").alias("orders"))
        self._write(step("state", 1).unionByName(step("before", -1)), batch_id)

    def start(self, source_dir: str, available_now: bool = True) -> StreamingQuery:
        """Start on the Parquet files in ``source_dir``: orders with a ``version`` that grows per order.

        The orders' states and the moves of a batch are stored under its
        number, and a batch that runs again after a stop replaces both, so no
        order is lost or counted twice.
        """
        rows = self.spark.readStream.schema(CHANGES_SCHEMA.replace(":", " ")).parquet(source_dir).select(
            "order_id", "version", month_start(to_day("order_purchase_timestamp")).alias("month_start"), "order_status")
        writer = rows.writeStream.foreachBatch(self._apply).option("checkpointLocation", f"{self.root}/checkpoint")
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
        return writer.start()

    def result(self) -> DataFrame:
        """One row per month and status where orders stand now; NULL is a status of its own."""
        moves = self.spark.read.schema("month_start date, order_status string, orders bigint, batch bigint").parquet(
            f"{self.root}/moves")
        return (moves.groupBy("month_start", "order_status").agg(F.sum("orders").alias("orders"))
                .where(F.col("orders") > 0))
