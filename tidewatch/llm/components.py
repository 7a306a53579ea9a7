"""Connected components of a graph held as a table of links.

Alternates two steps until nothing changes.  In the large step every node hands
its larger neighbours to its smallest neighbour; in the small step it hands over
itself and its smaller neighbours.  Each step is a grouped minimum and a join, so
no task holds a component, and the number of rounds grows with the logarithm of
a component's size rather than with its length.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewatch.sources.tables import materialise


def _hand_over(near: DataFrame, larger: bool) -> DataFrame:
    """Link neighbours of each node ``u`` to the smallest node around it."""
    least = near.groupBy("u").agg(F.least("u", F.min("v")).alias("low"))
    linked = near.join(least, "u")
    if larger:
        return linked.filter(F.col("v") > F.col("u")).select(F.col("v").alias("u"), F.col("low").alias("v"))
    return linked.select(F.col("v").alias("u"), F.col("low").alias("v")).union(
        least.select("u", F.col("low").alias("v")))


def component_labels(links: DataFrame) -> DataFrame:
    """(node, label) for every node of ``links`` (two columns of one orderable type).

    The label is the smallest node that can be reached.  Links of a node to
    itself and repeated links change nothing.
    """
    a, b = (F.col(f"`{c}`") for c in links.columns)
    edges = materialise(links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
                        .filter("u != v").distinct(), "links")
    state = None
    while True:
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = _hand_over(both, larger=True).filter("u != v").distinct()
        edges = materialise(_hand_over(large, larger=False).filter("u != v").distinct(), "links")
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    return edges.select(F.col("u").alias("node"), F.col("v").alias("label")).union(
        edges.select(F.col("v").alias("node"), F.col("v").alias("label")).distinct())
