"""Listing every record of the raw exports that does not fit its declared schema.

The load stops at the first bad record (``csv_load``). This report reads all
exports in a mode that goes on after one, so that a single repair mends them all.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window, functions as F
from pyspark.sql import types as T

from marketlens.sources.schemas import CSV_READ_OPTIONS, DEFAULT_FILE_NAMES, RAW_TABLES, SCHEMAS

_RECORD = "_record"
_LENIENT = CSV_READ_OPTIONS | {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": _RECORD, "columnPruning": "false"}
#: A quoted field, in which commas and line ends are text.
_QUOTED = r'(^|,)"(?:[^"]|"")*"'


def bad_records(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """(record_number, column_name, record_text) of each bad record of one export.

    Records are numbered from 1 without the header; the files of an export
    that is a folder follow each other by name. ``column_name`` is the first
    column whose value does not parse, and NULL if the number of fields is wrong.
    """
    rows = (spark.read.schema(T.StructType([*schema.fields, T.StructField(_RECORD, T.StringType())]))
            .options(**_LENIENT).csv(path)
            .select("*", F.col("_metadata.file_path").alias("_file"), F.monotonically_increasing_id().alias("_id")))
    # Rows of one file have consecutive ids, so a file's first id and its rows place all of them.
    files = rows.groupBy("_file").agg(F.min("_id").alias("_first"), F.count(F.lit(1)).alias("_rows"))
    earlier = Window.orderBy("_file").rowsBetween(Window.unboundedPreceding, -1)
    files = files.select("_file", "_first", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_before"))

    names = schema.fieldNames()
    written = F.from_csv(_RECORD, ", ".join(f"`{n}` string" for n in names),
                         CSV_READ_OPTIONS | {"mode": "PERMISSIVE", "header": "false"})
    commas = F.regexp_count(F.regexp_replace(_RECORD, _QUOTED, "$1"), F.lit(","))
    unparsed = F.coalesce(*[F.when(F.col(f"_written.{n}").isNotNull() & F.col(n).isNull(), F.lit(n)) for n in names])
    # Stored with all columns: Spark parses only what is read, and a value not parsed is never bad.
    bad = rows.where(F.col(_RECORD).isNotNull()).checkpoint().withColumn("_written", written)
    return bad.join(files, "_file").select(
        (F.col("_before") + F.col("_id") - F.col("_first") + 1).alias("record_number"),
        F.when(commas == len(names) - 1, unparsed).alias("column_name"), F.col(_RECORD).alias("record_text"))


def bad_record_report(spark: SparkSession, data_dir: str, file_names: Mapping[str, str] = DEFAULT_FILE_NAMES,
                      tables: Sequence[str] = RAW_TABLES) -> DataFrame:
    """The bad records of all exports in ``data_dir``, with their table_name; nothing is written."""
    return reduce(DataFrame.unionByName, [
        bad_records(spark, f"{data_dir.rstrip('/')}/{file_names[t]}", SCHEMAS[t]).select(
            F.lit(t).alias("table_name"), "*") for t in tables])
