"""Connected components of a graph whose edges are a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moistura.session import reliable_checkpoint


def _hang_on_least(pairs: DataFrame) -> DataFrame:
    """Join every pair (a, b) with the least neighbour of a, itself included."""
    least = pairs.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("least"))
    return pairs.join(least, "a")


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node of ``edges`` (a, b: long) with the least node it is connected to.

    Returns (node, component). Alternates the large-star and small-star steps
    of Kiveris et al. (2014): each rewrites edges to point at smaller nodes and
    never adds any, so a hub stays a list of edges that a skew join can split.
    Edges with a null end and loops are ignored. Lineage is cut by a reliable
    checkpoint in every turn.
    """
    edges = reliable_checkpoint(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                                .where("a is not null and b is not null and a <> b").distinct())
    state = None
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _hang_on_least(both).where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        small = _hang_on_least(large)
        edges = reliable_checkpoint(
            small.select("a", F.col("least").alias("b"))
            .union(small.where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b")))
            .distinct())
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
