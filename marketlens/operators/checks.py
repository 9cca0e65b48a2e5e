"""Data-quality checks: each returns the violating rows, so empty means pass."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, functions as F


def not_null(df: DataFrame, col: str) -> DataFrame:
    """Every row whose ``col`` is NULL, with all of the relation's columns."""
    return df.where(F.col(col).isNull())


def unique(df: DataFrame, col: str) -> DataFrame:
    """(col, n) for each non-NULL value occurring in two or more rows."""
    return (df.where(F.col(col).isNotNull())
              .groupBy(col).agg(F.count(F.lit(1)).alias("n"))
              .where(F.col("n") > 1))


def accepted_values(df: DataFrame, col: str, values: Iterable) -> DataFrame:
    """(value, n) for each non-NULL value outside ``values``; comparison is exact."""
    c = F.col(col)
    return (df.where(c.isNotNull() & ~c.isin(list(values)))
              .groupBy(c.cast("string").alias("value"))
              .agg(F.count(F.lit(1)).alias("n")))


def relationships(child: DataFrame, col: str, parent: DataFrame, field: str) -> DataFrame:
    """(value, n) for each non-NULL child key that matches no parent key."""
    keys = child.select(F.col(col).cast("string").alias("value")).where(F.col("value").isNotNull())
    parents = parent.select(F.col(field).cast("string").alias("value"))
    return (keys.join(parents, "value", "left_anti")
                .groupBy("value").agg(F.count(F.lit(1)).alias("n")))


def unique_combination(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """(cols..., n) for each repeated combination; NULL parts group together."""
    return (df.groupBy(*cols).agg(F.count(F.lit(1)).alias("n"))
              .where(F.col("n") > 1))
