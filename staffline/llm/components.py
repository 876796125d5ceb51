"""Connected components of a link table, by Spark joins and groupings alone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staffline.llm.staging import stored


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of the links (a, b); the component is its smallest node.

    Large-star and small-star steps take turns until every node hangs on the
    smallest one.  Each step keeps the number of links about the same, and its
    result is written down, so lost executors cost one step at most.
    """
    links = stored(links.where("a <> b").select("a", "b"), "links")
    while True:
        both = links.union(links.select(F.col("b"), F.col("a"))).toDF("node", "other")
        least = both.groupBy("node").agg(F.min("other").alias("low")).selectExpr("node", "least(node, low) AS low")
        large = both.join(least, "node").where("other > node").selectExpr("other AS a", "low AS b").distinct()
        down = large.where("a <> b")
        low = down.groupBy("a").agg(F.min("b").alias("low"))
        small = down.join(low, "a").select(F.explode(F.array(F.struct(F.col("a"), F.col("low").alias("b")),
                                                             F.struct(F.col("b").alias("a"), F.col("low").alias("b")))).alias("l"))
        after = stored(small.select("l.*").where("a <> b").distinct(), "links")
        same = F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))
        if links.agg(F.count("*"), same).first() == after.agg(F.count("*"), same).first():
            roots = after.select(F.col("a").alias("node"), F.col("b").alias("component"))
            return roots.union(after.select("b", "b").distinct())
        links = after
