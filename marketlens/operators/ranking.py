"""Keep-one-row-per-key and top-k operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F


def first_by_order(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Keep, for each key, the first row under ``order`` (a total tie-break is the caller's).

    Written as ``row_number() = 1`` so Spark plans a ``WindowGroupLimit``:
    each map task first keeps its own top row per key, so even a key that
    holds a large share of the rows sends only one row per task through the
    shuffle.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return (df.withColumn("_rank", F.row_number().over(w))
              .where(F.col("_rank") == 1)
              .drop("_rank"))


def dominant_label(df: DataFrame, entity: str, label: str, measure: str,
                   total: str = "label_total") -> DataFrame:
    """The label carrying the largest summed ``measure`` for each entity.

    Returns (entity, label, total). NULL totals rank last and ties go to the
    label first in byte order. The sum is a partial aggregate, so the rows
    are combined map-side before the shuffle.
    """
    totals = df.groupBy(entity, label).agg(F.sum(measure).alias(total))
    return first_by_order(totals, [entity], [F.col(total).desc_nulls_last(), F.col(label).asc()])


def top_groups(df: DataFrame, key: str, measure: str, k: int = 10,
               total: str = "total", rank: str = "rank") -> DataFrame:
    """The ``k`` keys with the largest summed ``measure``, numbered 1..k.

    Ties go to the key first in byte order and NULL totals rank last. The
    limit is the feature here: Spark plans ``TakeOrderedAndProject``, so no
    full sort happens and at most ``k`` rows reach the numbering window.
    """
    totals = df.groupBy(key).agg(F.sum(measure).alias(total))
    order = [F.col(total).desc_nulls_last(), F.col(key).asc()]
    top = totals.orderBy(*order).limit(k)
    return top.withColumn(rank, F.row_number().over(Window.orderBy(*order)).cast("bigint"))
