"""Reading the raw tables from a folder of Parquet files."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession

from marketlens.sources.schemas import RAW_TABLES


def read_parquet_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Scan ``<folder>/<name>.parquet``; filters and projections reach the scan."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


class RawTables(Mapping):
    """Lazily opened raw tables of one folder, looked up by table name.

    Nothing is read until a model uses a table, and each table is scanned
    through its own DataFrame so Catalyst can prune columns per use.
    """

    def __init__(self, spark: SparkSession, folder: str,
                 names: Iterable[str] = RAW_TABLES):
        self.spark = spark
        self.folder = folder
        self._names = tuple(names)
        self._cache: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._names:
            raise KeyError(name)
        if name not in self._cache:
            self._cache[name] = read_parquet_table(self.spark, self.folder, name)
        return self._cache[name]

    def __iter__(self):
        return iter(self._names)

    def __len__(self) -> int:
        return len(self._names)


def raw_tables(spark: SparkSession, folder: str) -> RawTables:
    """The nine raw marketplace tables stored as Parquet under ``folder``."""
    return RawTables(spark, folder)
