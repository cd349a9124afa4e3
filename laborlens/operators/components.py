"""Connected components of an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from laborlens.session import stored


def _star(edges: DataFrame, keep: str) -> DataFrame:
    """Hang neighbours of every node on the smallest node among them.

    The minimum is aggregated first and joined back, so a node with very many
    neighbours is combined early and its rows can be split between tasks.
    """
    roots = edges.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("root"))
    return edges.join(roots, "u").where(keep).select(F.col("v").alias("u"), F.col("root").alias("v"))


def connected_components(edges: DataFrame) -> DataFrame:
    """Label nodes with the smallest node they are connected to.

    ``edges`` has two columns ``u`` and ``v`` of one type that can be ordered.
    Returns ``node`` and ``component`` for every node with an edge to another
    one, the smallest included.  Alternates between stars over larger and over
    smaller neighbours, which needs a number of passes that grows with the
    logarithm of the longest path; every pass is written, so a lost executor
    costs one.
    """
    edges = stored(edges.where("u != v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct(), "edges")
    seen = None
    while True:
        both = edges.union(edges.select("v", "u"))
        large = _star(both, "v > u").where("u != v").distinct()
        # Smaller neighbours, and the node itself, hang on the smallest.
        roots = large.groupBy("u").agg(F.min("v").alias("root"))
        small = large.join(roots, "u").where("v != root").select(F.col("v").alias("u"), F.col("root").alias("v"))
        edges = stored(small.union(roots.select("u", "root")).distinct(), "edges")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == seen:
            break
        seen = state
    own = edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(own)
