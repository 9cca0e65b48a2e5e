"""The probability that a new order will arrive late, known when it is placed.

A logistic regression learns from earlier deliveries. It is stored as one row
of weights, so orders are scored by plain expressions, each on its own.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, functions as F

from marketlens.functions.dates import to_day
from marketlens.sources.storage import TableStore

MODELS_NAMESPACE = "models"
RISK_MODEL = "late_delivery_risk"
START = dt.date(2018, 6, 1)


def at_purchase(orders: DataFrame, items: DataFrame, customers: DataFrame, sellers: DataFrame) -> DataFrame:
    """(order_id, purchased, delivered, promised, features) of each order.

    The features are what is known at purchase: the days promised, the items
    and their freight, the month, and how many items come from the customer's
    own state. Orders without items, and items without freight, count as zero.
    ``items`` are summed per order and state first, so a large order stays small.
    """
    sold = (items.join(sellers.select("seller_id", "seller_state"), "seller_id", "left")
            .groupBy("order_id", "seller_state").agg(F.count(F.lit(1)).alias("items"), F.sum("freight_value").alias("freight")))
    placed = orders.join(customers.select("customer_id", "customer_state"), "customer_id", "left").select(
        "order_id", "customer_state", to_day("order_purchase_timestamp").alias("purchased"),
        to_day("order_delivered_customer_date").alias("delivered"),
        to_day("order_estimated_delivery_date").alias("promised"))
    near = F.when(F.col("seller_state") == F.col("customer_state"), F.col("items"))
    total = lambda column: F.coalesce(F.sum(column).cast("double"), F.lit(0.0))
    rows = placed.join(sold, "order_id", "left").groupBy("order_id", "purchased", "delivered", "promised").agg(
        total("items").alias("items"), total("freight").alias("freight"), total(near).alias("near"))
    days = F.coalesce(F.datediff("promised", "purchased").cast("double"), F.lit(0.0))
    season = 2 * F.pi() * F.month("purchased") / 12
    return rows.select("order_id", "purchased", "delivered", "promised", F.array(
        days, F.pow(days / 10, 2), F.log1p("items"), F.log1p("freight"), F.log1p("near"),
        F.sin(season), F.cos(season)).alias("features"))


def train_risk(store: TableStore, placed: DataFrame, start: dt.date = START) -> DataFrame:
    """Learn from the orders placed and delivered before ``start``; stores and returns the weights."""
    known = placed.where((F.col("purchased") < F.lit(start)) & (F.col("delivered") < F.lit(start))).select(
        array_to_vector("features").alias("features"), (F.col("delivered") > F.col("promised")).cast("double").alias("label"))
    model = LogisticRegression(regParam=1e-4).fit(known.where(F.col("label").isNotNull()))
    weights = [float(w) for w in model.coefficients]
    return store.write(store.spark.createDataFrame(
        [(weights, float(model.intercept))], "weights array<double>, intercept double"), MODELS_NAMESPACE, RISK_MODEL)


def late_delivery_risk(placed: DataFrame, model: DataFrame, start: dt.date = START) -> DataFrame:
    """(order_id, late_probability, was_late) of the orders placed from ``start`` on.

    ``was_late`` is NULL until the order is delivered.
    """
    weights, intercept = model.first()
    score = sum((w * F.element_at("features", n) for n, w in enumerate(weights, 1)), F.lit(intercept))
    return (placed.where(F.col("purchased") >= F.lit(start))
            .select("order_id", (1 / (1 + F.exp(-score))).alias("late_probability"),
                    (F.col("delivered") > F.col("promised")).alias("was_late")))
