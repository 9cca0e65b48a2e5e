"""Each merchant's sales over the next four weeks, beside the same forecast made four weeks earlier.

Sales are summed into periods of four weeks, counted back from the last day. A
forecast is the mean of a merchant's periods since its first sale, in which
older ones weigh less and less. How fast they fade, and how wide the bounds
are, is learned from forecasts replayed at earlier periods.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, functions as F

from marketlens.plans.marts import WEEKLY_WINDOW

PERIOD_DAYS = 28
REPLAYS = 6                                # earlier periods that a forecast learns from
FADING = (0.0, 0.1, 0.2, 0.35, 0.5, 0.7)   # share of its weight that a period loses to the next older one
CONFIDENCE = 0.9


def _period_sales(facts: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """(merchant_id, periods, first): sales by age in periods, and the age of the first sale.

    Sales are summed per merchant and period first, so a merchant holds one
    entry per period however much it sells.
    """
    age = F.floor(F.datediff(F.lit(end), "order_purchase_date") / PERIOD_DAYS).cast("int")
    return (facts.where((F.col("order_status") == "delivered")
                        & F.col("order_purchase_date").between(F.lit(start), F.lit(end)))
            .groupBy("merchant_id", age.alias("age"))
            .agg(F.coalesce(F.sum("item_revenue"), F.lit(0)).cast("decimal(28,2)").alias("sales"))
            .groupBy("merchant_id").agg(F.collect_list(F.struct("age", "sales")).alias("periods"),
                                        F.max("age").alias("first")))


def _sales_at(age: Column) -> Column:
    found = F.filter("periods", lambda period: period["age"] == age)
    return F.coalesce(F.get(found, F.lit(0))["sales"], F.lit(0).cast("decimal(28,2)"))


def _faded_mean() -> Column:
    """The mean of the periods from ``origin`` back to the first sale, the latest weighing most."""
    weight = lambda age: F.pow(1 - F.col("fading"), age - F.col("origin"))
    sales = F.aggregate(F.filter("periods", lambda p: p["age"] >= F.col("origin")), F.lit(0.0),
                        lambda total, p: total + p["sales"].cast("double") * weight(p["age"]))
    weights = F.aggregate(F.sequence("origin", "first"), F.lit(0.0), lambda total, age: total + weight(age))
    return sales / weights


def merchant_outlook(facts: DataFrame, start: dt.date = WEEKLY_WINDOW[0],
                     end: dt.date = WEEKLY_WINDOW[1]) -> DataFrame:
    """One row per merchant with delivered sales from ``start`` to ``end``, both included.

    expected_sales is the forecast for the four weeks after ``end``;
    replay_sales is the one for the last four weeks, made from earlier sales
    only and NULL for merchants without any; actual_sales is what was sold
    then. The bounds hold 90% of the sales that followed earlier forecasts of
    like size. Where there are none to learn from, they reach from zero to
    twice the forecast.
    """
    origins = F.explode(F.sequence(F.lit(0), F.least(F.col("first"), F.lit(REPLAYS + 1))))
    made = (_period_sales(facts, start, end).select("*", origins.alias("origin"))
            .select("*", F.explode(F.array(*map(F.lit, FADING))).alias("fading"))
            .select("merchant_id", "origin", "fading", _faded_mean().alias("forecast"),
                    _sales_at(F.col("origin") - 1).alias("sold"), _sales_at(F.lit(0)).alias("latest"))
            .withColumn("level", F.floor(F.log2(1 + F.col("forecast"))))).checkpoint()

    # The forecasts of both origins learn from those made in the periods before them.
    earlier = (made.select("*", F.explode(F.array(F.lit(0), F.lit(1))).alias("learner"))
               .where((F.col("origin") - F.col("learner")).between(1, REPLAYS)))
    error = F.avg(F.abs(F.col("sold") - F.col("forecast")))
    chosen = (earlier.groupBy("learner", "fading").agg(error.alias("error"))
              .groupBy("learner").agg(F.min_by("fading", F.struct("error", "fading")).alias("fading")))
    ratio = F.col("sold").cast("double") / (1 + F.col("forecast"))
    tail = (1 - CONFIDENCE) / 2
    # Where merchants often sell nothing, nothing lies below the bounds, so all misses may lie above.
    shares = F.percentile_approx(ratio, [tail, CONFIDENCE, 1 - tail], 10_000)
    spread = (earlier.join(F.broadcast(chosen), ["learner", "fading"])  # two rows
              .groupBy("learner", "level").agg(shares.alias("s"))
              .select(F.col("learner").alias("origin"), "level", F.col("s")[0].alias("low"),
                      F.when(F.col("s")[0] > 0, F.col("s")[2]).otherwise(F.col("s")[1]).alias("high")))

    best = chosen.select(F.col("learner").alias("origin"), F.col("fading").alias("best"))
    scale = 1 + F.col("forecast")
    final = (made.where("origin < 2").join(F.broadcast(best), "origin", "left")  # two rows
             .where(F.col("fading") == F.coalesce("best", F.lit(FADING[0])))
             .join(F.broadcast(spread), ["origin", "level"], "left")  # two rows for each doubling of sales
             .withColumn("lower", F.least("forecast", F.coalesce(F.col("low") * scale, F.lit(0.0))))
             .withColumn("upper", F.greatest("forecast", F.coalesce(F.col("high") * scale, 2 * F.col("forecast")))))
    at = lambda origin, name: F.max(F.when(F.col("origin") == origin, F.col(name)))
    return final.groupBy("merchant_id").agg(
        at(0, "forecast").alias("expected_sales"), at(0, "lower").alias("lower_bound"), at(0, "upper").alias("upper_bound"),
        at(1, "forecast").alias("replay_sales"), at(1, "lower").alias("replay_lower"), at(1, "upper").alias("replay_upper"),
        F.max("latest").alias("actual_sales"))
