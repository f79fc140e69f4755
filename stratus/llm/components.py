"""Connected components of a graph given as links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratus.session import scratch_path, write_and_read


def _towards_smallest(links: DataFrame, both_ways: bool) -> DataFrame:
    """One half-round: hang neighbours on the smallest node that each node sees.

    With ``both_ways``, every node hands its larger neighbours to the smallest node around
    it; otherwise it hands itself and its smaller neighbours to the smallest of them.
    """
    seen = links.union(links.select("b", "a")) if both_ways else links
    roots = seen.groupBy("a").agg(F.min("b").alias("root"))
    roots = roots.select("a", F.least("root", "a").alias("root")) if both_ways else roots
    joined = seen.join(roots, "a")
    if both_ways:
        return joined.where("b > a").select(F.col("b").alias("a"), F.col("root").alias("b"))
    moved = joined.where("b != root").select(F.col("b").alias("a"), F.col("root").alias("b"))
    return moved.union(roots.select("a", F.col("root").alias("b"))).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, its smallest reachable node, for every node in a link.

    ``links`` has the columns ``a`` and ``b``; links to oneself and repeated links do no harm.
    Large-star and small-star rounds alternate until every node hangs on its component's
    smallest; the number of rounds grows with the logarithm of the graph.  Each round is
    written to shared storage, which cuts the lineage and survives a lost executor.
    """
    spark = links.sparkSession
    directed = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    current = write_and_read(directed.distinct(), scratch_path(spark, "links"))
    state = None
    while True:
        found = current.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if found == state or not found[0]:
            return current.select(F.col("a").alias("node"), F.col("b").alias("component"))
        state = found
        stars = _towards_smallest(_towards_smallest(current, True), False)
        current = write_and_read(stars, scratch_path(spark, "links"))
