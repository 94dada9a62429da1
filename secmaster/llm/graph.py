"""Connected components of a link table, without any group or table on one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from secmaster.llm.tables import stored


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """Return (node, component) for every node of ``links``; component is the smallest node reachable.

    Alternates two steps until nothing changes: every node hands its larger
    neighbours to its smallest one, then its smaller neighbours. Each step
    groups by node with a running minimum, so a hub with very many
    neighbours is only ever reduced, never gathered. Links with a null end are ignored.
    """
    ends = links.select(F.greatest(a, b).alias("hi"), F.least(a, b).alias("lo"))
    edges = stored(ends.where(f"{a} IS NOT NULL AND {b} IS NOT NULL AND hi > lo").distinct(), "links")
    before = None
    while True:
        both = edges.select("hi", "lo").union(edges.select("lo", "hi")).toDF("node", "near")
        least = both.groupBy("node").agg(F.min("near").alias("m")).withColumn("m", F.least("m", "node"))
        large = both.where("near > node").join(least, "node").select(F.col("near").alias("hi"), F.col("m").alias("lo")).distinct()
        least = large.groupBy("hi").agg(F.min("lo").alias("m"))
        small = large.join(least, "hi")
        edges = stored(small.select("hi", F.col("m").alias("lo"))
                       .union(small.where("lo > m").select("lo", "m")).distinct(), "links")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("hi", "lo").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    roots = edges.select(F.col("lo").alias("node"), F.col("lo").alias("component")).distinct()
    return edges.select(F.col("hi").alias("node"), F.col("lo").alias("component")).union(roots)
