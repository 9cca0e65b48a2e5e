"""Connected components of a graph held as a table of links."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def components(links: DataFrame) -> DataFrame:
    """For links (a, b): one row (node, component) per node, with the smallest node it reaches.

    Large-star and small-star steps alternate until every node hangs on the
    smallest one of its component. The number of links never grows, the number
    of rounds follows the logarithm of the component's size, and each round is
    stored, so a lost executor repeats one round at most. Nodes that occur in
    no link have no row.
    """
    links = (links.filter("a <> b")
             .select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low"))
             .distinct().checkpoint())
    state = None
    while True:
        now = links.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if now == state or not now[0]:
            break
        state = now
        # Large star: hang the larger neighbours of a node on the smallest one.
        ends = links.unionByName(links.select(F.col("low").alias("high"), F.col("high").alias("low")))
        least = ends.groupBy("high").agg(F.min("low").alias("low")).select(
            F.col("high").alias("node"), F.least("high", "low").alias("least"))
        large = (links.join(least, links["low"] == least["node"])
                 .select("high", F.col("least").alias("low")).distinct())
        # Small star: hang a node and its smaller neighbours on the smallest of them.
        least = large.groupBy("high").agg(F.min("low").alias("least"))
        links = (large.join(least, "high")
                 .select(F.explode(F.array(
                     F.struct("high", F.col("least").alias("low")),
                     F.struct(F.col("low").alias("high"), F.col("least").alias("low")))).alias("link"))
                 .select("link.*").filter("high <> low").distinct().checkpoint())
    return (links.select(F.col("high").alias("node"), F.col("low").alias("component"))
            .unionByName(links.select(F.col("low").alias("node"), F.col("low").alias("component")))
            .distinct())
