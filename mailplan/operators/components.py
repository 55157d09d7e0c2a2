"""Connected components of a link table, in a number of rounds that grows with
the logarithm of the longest chain."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailplan.session import cut_lineage


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (columns a, b).

    ``component`` is the smallest node reachable.  Links are undirected; rows
    with a null end are ignored, and a node linked only to itself is returned
    as its own component.

    Every round re-hangs each node's larger neighbours, and then its smaller
    ones, on the smallest node it can see, so chains halve instead of moving
    one step.  It stops when a round leaves the links as they were; by then
    each node hangs on its component's smallest node.  Minima are combined
    before the shuffle, and only joins see all links of a hub, which adaptive
    execution can split."""
    links = links.where(F.col("a").isNotNull() & F.col("b").isNotNull())
    edges = cut_lineage(links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct())
    lone = edges.where("u = v").select("u", "v")
    hung = edges.where("u <> v")
    before = None
    while True:
        both = hung.unionByName(hung.select(F.col("v").alias("u"), F.col("u").alias("v")))
        low = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        larger = both.join(low, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        low = larger.groupBy("u").agg(F.min("v").alias("m"))
        smaller = (larger.join(low, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
                   .unionByName(low.select("u", F.col("m").alias("v"))).distinct())
        hung = cut_lineage(smaller)
        now = hung.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v"))).first()
        if now == before:
            break
        before = now
    roots = hung.select(F.col("v").alias("u"), "v").distinct()
    return (hung.unionByName(roots).unionByName(lone).groupBy(F.col("u").alias("node"))
            .agg(F.min("v").alias("component")))
