"""Mixing sources to target weights by capped water-filling.

Every source gets words in proportion to its weight. A source that would be
repeated more than ``most_epochs`` times is held at that cap and its excess goes
to the others by weight, again and again until none is above its cap. A target
is then met by whole repetitions of the source and, for the fraction left, by
its documents in seeded order until their words reach it.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.llm.common import WORD, numbered, whole_row

_BUCKETS_LOG2 = 16
_MOST_BROADCAST = 50_000


def fill_to_caps(sources: DataFrame, budget: float, most_epochs: float) -> DataFrame:
    """Add ``target`` to a stored table of sources (``words``, ``weight``).

    The targets add up to ``budget``, or to all caps if that is less.
    """
    cap = F.col("words") * F.lit(float(most_epochs))
    level, clamped = 0.0, -1
    while True:
        full = cap <= F.col("weight") * F.lit(level)
        fixed, free, count = sources.agg(
            F.sum(F.when(full, cap)), F.sum(F.when(~full, F.col("weight"))),
            F.count_if(full)).first()
        if not free or count == clamped:
            break
        level, clamped = (budget - (fixed or 0.0)) / free, count
    return sources.withColumn("target", F.least(cap, F.col("weight") * F.lit(level)) if free else cap)


def _first_reaching(parts: DataFrame, plans: DataFrame) -> DataFrame:
    """Add ``cut`` to each plan: the first part at which its source's words reach ``rest``, and those before."""
    so_far = (Window.partitionBy("source").orderBy("bucket")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (parts.withColumn("after", F.sum("words").over(so_far))
            .join(plans, F.col("source").eqNullSafe(F.col("name")))
            .filter(F.col("after") >= F.col("rest")).groupBy(*plans.columns)
            .agg(F.min(F.struct("bucket", (F.col("after") - F.col("words")).alias("before"))).alias("cut")))


def repetitions(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", source: str = "source",
                weights: tuple[float, ...] = (5.0, 2.0, 1.0), share: float = 1.5,
                most_epochs: int = 2, seed: int = 17) -> DataFrame:
    """How often the mix takes each document: row (all its columns), size, source_size, target, copies.

    Sizes are words (NULL text: none). Sources sorted by code point, NULL last,
    weigh ``weights``, repeating; together they get ``share`` of all words. The
    words taken from a source differ from its target by half a document at
    most, and no document is taken more than ``most_epochs`` times. The same
    rows and seed give the same mix; of rows that agree in doc_id and text,
    which one is taken makes no difference. An empty table gives no rows.
    """
    shuffled = F.xxhash64(F.lit(seed), docs[doc_id], docs[text])
    rows = docs.select(whole_row(docs).alias("row"), docs[source].alias("source"),
                       F.coalesce(F.regexp_count(docs[text], F.lit(WORD)), F.lit(0))
                       .cast("long").alias("size"), shuffled.alias("order"))
    bucket = F.shiftrightunsigned("order", 64 - _BUCKETS_LOG2)
    buckets = (rows.groupBy("source", bucket.alias("bucket")).agg(F.sum("size").alias("words"))
               .checkpoint())

    totals = numbered(buckets.groupBy("source").agg(F.sum("words").alias("words")), "place",
                      F.col("source").asc_nulls_last())
    turn = F.col("place") % len(weights)
    weight = reduce(lambda rest, i: F.when(turn == i, float(weights[i])).otherwise(rest),
                    range(1, len(weights)), F.lit(float(weights[0])))
    totals = totals.withColumn("weight", weight).checkpoint()
    budget = share * (totals.agg(F.sum("words")).first()[0] or 0)
    plans = fill_to_caps(totals, budget, most_epochs).select(
        F.col("source").alias("name"), F.col("words").alias("source_size"), "target",
        F.when(F.col("words") > 0, F.floor(F.col("target") / F.col("words"))).otherwise(0)
        .cast("int").alias("epochs"))
    plans = plans.withColumn("rest", F.col("target") - F.col("epochs") * F.col("source_size"))

    # The bucket in which the seeded order reaches the fraction; only its rows need sorting. Runs of
    # buckets are summed first, so that no task has to sort all buckets of a source.
    run = F.shiftright("bucket", _BUCKETS_LOG2 // 2)
    runs = buckets.groupBy("source", run.alias("bucket")).agg(F.sum("words").alias("words"))
    near = _first_reaching(runs, plans.select("name", "rest")).select(
        "name", "rest", F.col("cut.bucket").alias("run"), F.col("cut.before").alias("earlier")).checkpoint()
    inside = (buckets.join(near, F.col("source").eqNullSafe(F.col("name")) & (run == F.col("run")))
              .select("source", "bucket", "words"))
    cuts = (_first_reaching(inside, near.select("name", (F.col("rest") - F.col("earlier")).alias("rest"), "earlier"))
            .select("name", F.struct("cut.bucket", (F.col("cut.before") + F.col("earlier")).alias("before"))
                    .alias("cut")))
    plans = plans.join(cuts.withColumnRenamed("name", "cut_name"),
                       F.col("name").eqNullSafe(F.col("cut_name")), "left").checkpoint()

    if plans.count() <= _MOST_BROADCAST:  # one row per source; beyond that, rows meet it in a shuffle
        plans = F.broadcast(plans)
    planned = rows.join(plans, rows["source"].eqNullSafe(plans["name"])).withColumn("bucket", bucket)

    def taken(table: DataFrame, extra: Column) -> DataFrame:
        return table.select("row", "size", "source_size", "target",
                            (F.col("epochs") + extra.cast("int")).alias("copies"))

    at_cut = F.coalesce(F.col("bucket") == F.col("cut.bucket"), F.lit(False))
    reached = F.sum("size").over(Window.partitionBy("source").orderBy("order").rowsBetween(
        Window.unboundedPreceding, Window.currentRow))
    sides = taken(planned.filter(~at_cut), F.coalesce(F.col("bucket") < F.col("cut.bucket"), F.lit(False)))
    middle = planned.filter(at_cut).withColumn("middle", F.col("cut.before") + reached - F.col("size") / 2)
    return sides.unionByName(taken(middle, F.col("middle") < F.col("rest")))


def mixed(docs: DataFrame, **settings) -> DataFrame:
    """The documents, each repeated as often as :func:`repetitions` says, all columns kept."""
    return (repetitions(docs, **settings).filter("copies > 0")
            .select("row", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("row.*"))
