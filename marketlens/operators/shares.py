"""Share-of-total operator."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, functions as F


def share_of_total(df: DataFrame, partition_keys: Sequence[str], measure: str,
                   out: str) -> DataFrame:
    """Append ``measure`` divided by its sum over the partition, as double.

    NULL when the partition total is 0 or NULL. Meant for already aggregated
    rows (a handful per partition), so the window stays small.
    """
    total = F.sum(measure).over(Window.partitionBy(*partition_keys))
    return df.withColumn(out, F.try_divide(F.col(measure).cast("double"), total.cast("double")))
