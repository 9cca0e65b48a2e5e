"""Streaming ingest of raw export files as they arrive.

The file source remembers every file it has taken in the checkpoint, and
the Parquet file sink commits each micro-batch in its own metadata log, so
each file's rows land in the raw table exactly once across stops and
restarts. The schema is declared, never inferred.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from marketlens.sources.csv_load import streamed_path
from marketlens.sources.schemas import CSV_READ_OPTIONS, SCHEMAS
from marketlens.sources.storage import TableStore


def _csv_stream(spark: SparkSession, source_dir: str, schema: T.StructType,
                max_files_per_trigger: int | None) -> DataFrame:
    reader = spark.readStream.schema(schema).options(**CSV_READ_OPTIONS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.csv(source_dir)


def _triggered(writer: DataStreamWriter, available_now: bool) -> DataStreamWriter:
    return (writer.trigger(availableNow=True) if available_now
            else writer.trigger(processingTime="30 seconds"))


def start_csv_ingest(spark: SparkSession, source_dir: str, target_dir: str,
                     checkpoint_dir: str, schema: T.StructType = SCHEMAS["order_items"],
                     available_now: bool = True,
                     max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start appending the rows of every new CSV file in ``source_dir`` to ``target_dir``.

    With ``available_now`` the query takes every file present and stops;
    otherwise it keeps watching the folder. Files must appear whole (write
    elsewhere, then move them in).
    """
    rows = _csv_stream(spark, source_dir, schema, max_files_per_trigger)
    writer = (rows.writeStream.format("parquet")
              .option("checkpointLocation", checkpoint_dir).outputMode("append"))
    return _triggered(writer, available_now).start(target_dir)


def start_raw_append(store: TableStore, table: str, source_dir: str, checkpoint_dir: str,
                     available_now: bool = True,
                     max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start adding the rows of every new CSV file in ``source_dir`` to a loaded raw table.

    Each batch is one partition beside the version that is current when it is
    written, and a batch that runs again after a stop replaces that partition,
    so no row is lost or doubled. A later full load starts a new version
    without streamed rows; its export is expected to hold them. The stream may
    go on across loads, with the same checkpoint.
    """
    def append(rows: DataFrame, batch_id: int) -> None:
        (rows.withColumn("_batch", F.lit(batch_id)).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("_batch")
         .parquet(streamed_path(store, table)))

    rows = _csv_stream(store.spark, source_dir, SCHEMAS[table], max_files_per_trigger)
    writer = rows.writeStream.foreachBatch(append).option("checkpointLocation", checkpoint_dir)
    return _triggered(writer, available_now).start()
