"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.expressions import staged


def _star(edges: DataFrame, large: bool) -> DataFrame:
    """Link each node's larger (or smaller) neighbours to the smallest node around it."""
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    near = both if large else both.where("b < a")
    least = near.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    linked = near.join(staged(least, "component-minima"), "a")
    moved = linked.where("b > a") if large else linked
    out = moved.select(F.col("b").alias("a"), F.col("m").alias("b"))
    if not large:
        out = out.unionByName(least.select("a", F.col("m").alias("b")))
    return staged(out.where("a <> b").distinct(), "component-edges")


def _mark(edges: DataFrame) -> tuple:
    """Count and order-free sum of the edges; equal marks mean equal tables."""
    return edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()


def connected_components(edges: DataFrame) -> DataFrame:
    """(``node``, ``root``) for each node of ``edges`` (``a``, ``b``) but the roots themselves.

    The root is the component's smallest node. Each round shortens every path,
    so the number of rounds grows with the logarithm of the longest one. Edges
    that already lead to the smallest node are confirmed in a single round.
    """
    ordered = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    now = staged(ordered.distinct(), "component-edges")
    before, state = None, _mark(now)
    while state != before:
        now = _star(_star(now, large=True), large=False)
        before, state = state, _mark(now)
    return now.select(F.col("a").alias("node"), F.col("b").alias("root"))
