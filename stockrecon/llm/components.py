"""Connected components of a link table, by joins alone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import stored


def _stars(links: DataFrame, larger: bool) -> DataFrame:
    """Link each node's larger (or smaller) neighbours to the smallest node around it."""
    both = links.select("a", "b").union(links.select(F.col("b"), F.col("a"))) if larger else links.select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("root"))
    joined = both.join(least, "a")
    moved = joined.filter("b > a") if larger else joined
    out = moved.select(F.col("b").alias("a"), F.col("root").alias("b"))
    if not larger:
        out = out.union(least.select("a", F.col("root").alias("b")))
    return out.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of (a, b), where root is the smallest node reachable.

    Alternates between large and small stars until nothing changes, which takes about
    the logarithm of the longest chain. Every step is written to the shared checkpoint
    folder. Loops and repeated links are allowed; no links give no rows.
    """
    links = stored(links.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    state = None
    while True:
        links = stored(_stars(_stars(links, larger=True), larger=False))
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
                links.select(F.col("b"), F.col("b")).distinct())
        state = now
