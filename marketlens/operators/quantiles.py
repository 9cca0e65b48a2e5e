"""Exact and approximate group medians that never gather a group in one task.

A peer group may hold a large share of all rows, so neither median puts a
whole group into one task's memory.

``exact_medians`` works in three bounded passes, the same for groups of every
size. A mergeable quantile sketch (``percentile_approx``) brackets the middle
ranks of each group between two values ``lo`` and ``hi``. Counting the rows
below, equal to and between them is again a partial aggregate. Only the rows
strictly between ``lo`` and ``hi`` are ranked exactly; there are at most about
``22 n / accuracy`` of them, whatever ties the data holds. The bracket is ten
times as wide as the sketch's error bound, so it holds both middle ranks; the
counts check that, and the job fails rather than return another value.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F

_METRIC = "_metric"
_VALUE = "_value"


def _long(df: DataFrame, keys: Sequence[str], values: Mapping[str, Column]) -> DataFrame:
    wide = df.select(*keys, *[c.cast("double").alias(n) for n, c in values.items()])
    return (wide.unpivot(list(keys), list(values), _METRIC, _VALUE)
                .where(F.col(_VALUE).isNotNull()))


def _wide(long: DataFrame, keys: Sequence[str], names: Sequence[str], col: str) -> DataFrame:
    return long.groupBy(*keys).pivot(_METRIC, list(names)).agg(F.first(col))


def exact_medians(df: DataFrame, keys: Sequence[str], values: Mapping[str, Column],
                  accuracy: int = 10_000) -> DataFrame:
    """Exact median of each value column per group, as double.

    ``values`` maps output names to columns. NULLs are skipped; a group
    whose values are all NULL gets no row for that column (NULL once the
    result is joined to its groups). With an even count the median is the
    mean of the two middle values.
    """
    medians = _bracket_medians(_long(df, keys, values), [*keys, _METRIC], accuracy)
    return _wide(medians, keys, list(values), "_median")


def _bracket_medians(long: DataFrame, g: Sequence[str], accuracy: int) -> DataFrame:
    """(group, ``_median``) without gathering any group in one task."""
    v = F.col(_VALUE)
    delta = min(10.0 / accuracy, 0.5)
    stats = (long.groupBy(*g)
             .agg(F.count(v).alias("_n"),
                  F.percentile_approx(v, [0.5 - delta, 0.5 + delta], accuracy).alias("_b"))
             .select(*g, "_n", F.col("_b")[0].alias("_lo"), F.col("_b")[1].alias("_hi")))
    lo, hi = F.col("_lo"), F.col("_hi")
    placed = long.join(stats, g)
    counts = (placed.groupBy(*g, "_n", "_lo", "_hi")
              .agg(F.count_if(v < lo).alias("_c_lt"),
                   F.count_if(v == lo).alias("_c_lo"),
                   F.count_if((v > lo) & (v < hi)).alias("_c_mid"),
                   F.count_if((v == hi) & (hi > lo)).alias("_c_hi")))
    between = (placed.where((v > lo) & (v < hi))
               .select(*g, v, F.row_number().over(Window.partitionBy(*g).orderBy(v)).alias("_r")))

    n = F.col("_n")
    targets = counts.select(
        *counts.columns,
        F.explode(F.array(F.floor((n + 1) / 2).cast("bigint"),
                          (F.floor(n / 2) + 1).cast("bigint"))).alias("_k"))
    off = F.col("_k") - F.col("_c_lt")
    c_lo, c_mid, c_hi = F.col("_c_lo"), F.col("_c_mid"), F.col("_c_hi")
    targets = targets.select(
        *g, "_lo", "_hi", "_n",
        F.when((off >= 1) & (off <= c_lo), F.lit("lo"))
         .when((off > c_lo) & (off <= c_lo + c_mid), F.lit("mid"))
         .when((off > c_lo + c_mid) & (off <= c_lo + c_mid + c_hi), F.lit("hi"))
         .alias("_where"),
        (off - c_lo).alias("_r"))
    picked = (targets.join(between, [*g, "_r"], "left")
              .select(*g, "_where",
                      F.when(F.col("_where") == "lo", lo)
                       .when(F.col("_where") == "hi", hi)
                       .otherwise(v).alias("_pick")))
    missed = F.count_if(F.col("_where").isNull()) > 0
    return picked.groupBy(*g).agg(
        F.when(missed, F.raise_error(F.lit("a median lies outside its bracket")).cast("double"))
        .otherwise(F.avg("_pick")).alias("_median"))


def approx_medians(df: DataFrame, keys: Sequence[str], values: Mapping[str, Column],
                   accuracy: int = 10_000, also: Sequence[Column] = ()) -> DataFrame:
    """Approximate median of each value column per group, as double.

    A mergeable sketch per group: the returned value's rank lies within
    ``n / accuracy`` of the middle rank. NULLs are skipped. The aggregates in
    ``also`` are taken in the same pass.
    """
    return df.groupBy(*keys).agg(*[
        F.percentile_approx(c.cast("double"), 0.5, accuracy).alias(name)
        for name, c in values.items()], *also)
