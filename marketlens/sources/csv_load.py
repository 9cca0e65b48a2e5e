"""Typed CSV scans and the all-or-nothing load of the nine raw exports.

Exports have one header row, comma separators, double-quoted fields with
inner quotes doubled, newlines inside quoted fields and an empty unquoted
field for NULL. Columns bind to the declared schema by position; no type
is ever inferred, and a record that does not fit its schema fails the load
instead of turning into NULLs.

A ``multiLine`` CSV file cannot be split between tasks, so at scale an
export should arrive as a folder of many files; ``read_csv`` accepts a
file, a folder or a glob, and each file becomes its own task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import types as T

from marketlens.sources.bad_records import bad_records
from marketlens.sources.schemas import CSV_READ_OPTIONS, DEFAULT_FILE_NAMES, RAW_TABLES, SCHEMAS
from marketlens.sources.storage import TableStore

RAW_NAMESPACE = "raw"


class MissingFilesError(RuntimeError):
    """Raised before any write when expected export files are absent."""

    def __init__(self, missing: Sequence[tuple[str, str]]):
        self.missing = list(missing)
        names = ", ".join(f for _, f in self.missing)
        super().__init__(f"missing raw export files: {names}")


class RawLoadError(RuntimeError):
    """Raised when a table's export holds a record that does not fit its schema.

    ``report`` lists (table_name, status, row_count) for every table:
    'loaded', 'failed' or 'not_attempted'.
    """

    def __init__(self, table: str, report: list[tuple[str, str, int | None]], path: str, record: Row):
        self.table = table
        self.report = report
        self.record = record
        super().__init__(f"record {record.record_number} of {path} does not fit raw table {table}: "
                         f"{record.record_text}")


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Scan CSV export(s) at ``path`` into typed rows under ``schema``."""
    return spark.read.schema(schema).options(**CSV_READ_OPTIONS).csv(path)


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return bool(p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p))


def missing_files(spark: SparkSession, data_dir: str,
                  file_names: Mapping[str, str] = DEFAULT_FILE_NAMES,
                  tables: Sequence[str] = RAW_TABLES) -> list[tuple[str, str]]:
    """(table_name, file_name) of every expected export absent from ``data_dir``.

    Names match exactly, case included; other files in the folder are ignored.
    """
    base = data_dir.rstrip("/")
    return [(t, file_names[t]) for t in tables
            if not _exists(spark, f"{base}/{file_names[t]}")]


def load_raw(spark: SparkSession, data_dir: str, store: TableStore,
             namespace: str = RAW_NAMESPACE,
             file_names: Mapping[str, str] = DEFAULT_FILE_NAMES,
             tables: Sequence[str] = RAW_TABLES) -> DataFrame:
    """Load the raw exports into ``namespace``, replacing each table's contents.

    All files are checked first: if any is missing, nothing is written and
    ``MissingFilesError`` names them all. Tables then load one at a time in
    the given order. Each table's row count is taken from the written
    table, so every record has been parsed. A bad record raises
    ``RawLoadError``, which names it, and any other failure its own error; that table keeps its previous contents (a replacement
    only becomes visible once complete), later tables are not attempted,
    and earlier ones stay loaded. Returns (table_name, row_count).
    """
    absent = missing_files(spark, data_dir, file_names, tables)
    if absent:
        raise MissingFilesError(absent)
    store.create_namespace(namespace)
    report: list[tuple[str, str, int | None]] = []
    base = data_dir.rstrip("/")
    for i, table in enumerate(tables):
        path = f"{base}/{file_names[table]}"
        try:
            stored = store.write(read_csv(spark, path, SCHEMAS[table]), namespace, table)
            report.append((table, "loaded", stored.count()))
        except Exception as exc:
            bad = bad_records(spark, path, SCHEMAS[table]).orderBy("record_number").first()
            if bad is None:  # not the export's fault
                raise
            report.append((table, "failed", None))
            report.extend((t, "not_attempted", None) for t in tables[i + 1:])
            raise RawLoadError(table, report, path, bad) from exc
    return spark.createDataFrame([(t, n) for t, _, n in report],
                                 "table_name string, row_count bigint")


def load_report(spark: SparkSession, report: list[tuple[str, str, int | None]]) -> DataFrame:
    """The (table_name, status, row_count) report of a load as a DataFrame."""
    return spark.createDataFrame(report, "table_name string, status string, row_count bigint")


def streamed_path(store: TableStore, table: str, namespace: str = RAW_NAMESPACE) -> str:
    """Where rows that stream in after the current load of ``table`` are added.

    The folder belongs to one loaded version, so the next load leaves it behind.
    """
    return f"{store.table_path(namespace, table)}/{store.current_version(namespace, table)}-streamed"


def read_raw_table(store: TableStore, table: str, namespace: str = RAW_NAMESPACE) -> DataFrame:
    """The stored raw table: its loaded rows and those streamed in since."""
    streamed = streamed_path(store, table, namespace)
    loaded = store.read(namespace, table)
    if not _exists(store.spark, streamed):
        return loaded
    added = store.spark.read.schema(SCHEMAS[table]).parquet(streamed)
    return loaded.unionByName(added.select(*loaded.columns))


def raw_tables_from_store(store: TableStore, namespace: str = RAW_NAMESPACE,
                          tables: Sequence[str] = RAW_TABLES) -> dict[str, DataFrame]:
    """The stored raw tables, by name, with the rows streamed in since they were loaded."""
    return {t: read_raw_table(store, t, namespace) for t in tables}
