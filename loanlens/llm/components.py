"""Connected components of a graph of any size, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanlens.llm.common import saved


def _with_lowest(pairs: DataFrame) -> DataFrame:
    """(u, v) plus ``low``, the smallest of u and everything that u is paired with."""
    low = pairs.groupBy("u").agg(F.min("v").alias("low"))
    return pairs.join(low, "u").select("u", "v", F.least("u", "low").alias("low"))


def _contract(edges: DataFrame) -> DataFrame:
    """One round: hang larger neighbours, then smaller ones, on the smallest node each node sees."""
    both = edges.union(edges.select("v", "u"))
    large = _with_lowest(both).filter("v > u").select(F.col("v").alias("u"), F.col("low").alias("v")).distinct()
    seen = _with_lowest(large)
    return (
        seen.select("u", F.col("low").alias("v"))
        .union(seen.select(F.col("v").alias("u"), F.col("low").alias("v")))
        .filter("u > v")
        .distinct()
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node with a link; the component is its smallest node.

    ``edges`` has two long columns. Order, repeats, self-links and nulls don't matter. Each
    round writes the contracted edges to the checkpoint folder, and the rounds, whose number
    grows with the logarithm of the longest chain, end when a round changes nothing. The
    driver sees one fingerprint of the edges a round, never the edges.
    """
    a, b = edges.columns
    now = saved(
        edges.filter(F.col(a) != F.col(b))
        .select(F.greatest(a, b).cast("long").alias("u"), F.least(a, b).cast("long").alias("v")).distinct(),
        "links",
    )
    mark = F.struct(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)")))
    before, after = None, now.select(mark).first()[0]
    while before != after:
        now = saved(_contract(now), "links")
        before, after = after, now.select(mark).first()[0]
    return now.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
        now.select("v", "v").distinct()
    )
