"""Regular weekly grids for time series."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F


def regularize(df: DataFrame, id_col: str, time_col: str, value_col: str,
               fill: str = "linear", step_days: int = 7,
               flag_col: str = "imputed") -> DataFrame:
    """Put each series on a gap-free grid from its first to its last time.

    Observed points keep their value and get ``flag_col`` false. Missing
    points get ``flag_col`` true and, with ``fill='linear'``, the value on
    the straight line in time between the nearest observed points before
    and after; with ``fill='zero'``, 0. No point is added before the first
    or after the last observation. Each series is one window partition of at
    most one row per step, so the work per task is bounded by the time span,
    not by the data volume behind the values.
    """
    if fill not in ("linear", "zero"):
        raise ValueError(f"unknown fill {fill!r}")
    t, val = F.col(time_col), F.col(value_col)
    bounds = df.groupBy(id_col).agg(F.min(t).alias("_first"), F.max(t).alias("_last"))
    grid = bounds.select(
        id_col,
        F.explode(F.sequence("_first", "_last", F.make_dt_interval(F.lit(step_days))))
         .alias(time_col))
    observed = df.select(id_col, time_col, value_col, F.lit(True).alias("_seen"))
    full = grid.join(observed, [id_col, time_col], "left")
    seen = F.col("_seen").isNotNull()
    if fill == "zero":
        value = F.when(seen, val).otherwise(F.lit(0.0))
        return full.select(id_col, time_col, value.cast("double").alias(value_col),
                           (~seen).alias(flag_col))
    point = F.when(seen, F.struct(t.alias("t"), val.alias("v")))
    ordered = Window.partitionBy(id_col).orderBy(time_col)
    before = F.last(point, ignorenulls=True).over(
        ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    after = F.first(point, ignorenulls=True).over(
        ordered.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    full = full.select(id_col, time_col, value_col, "_seen",
                       before.alias("_prev"), after.alias("_next"))
    p_t, p_v = F.col("_prev.t"), F.col("_prev.v")
    n_t, n_v = F.col("_next.t"), F.col("_next.v")
    span = F.datediff(n_t, p_t).cast("double")
    line = p_v + (n_v - p_v) * F.datediff(t, p_t).cast("double") / span
    value = F.when(seen, val).otherwise(line)
    return full.select(id_col, time_col, value.cast("double").alias(value_col),
                       (~seen).alias(flag_col))
