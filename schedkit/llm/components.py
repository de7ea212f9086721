"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from schedkit.session import materialize


def _point_to_least(neighbours: DataFrame, name: str) -> DataFrame:
    """(node, other, least): every row of (node, other) with the smallest id among
    the node and its others.  The minima are written first, so that the join stands
    alone and Spark can split the rows of a node with very many links."""
    least = materialize(
        neighbours.groupBy("node").agg(F.min("other").alias("least"))
        .select("node", F.least("node", "least").alias("least")), f"{name}-least")
    return neighbours.join(least, "node")


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b); the component is the
    smallest node id that can be reached.

    Alternates two steps until nothing changes: each node hands its smallest
    neighbour first to its larger, then to its smaller neighbours.  The number of
    steps grows with the logarithm of the longest chain, and no step gathers the
    neighbours of a node.  Links of a node to itself and repeated links are allowed;
    rows with a null end are ignored.  No links give no rows.
    """
    pairs = materialize(
        links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("other"))
        .filter("a IS NOT NULL AND b IS NOT NULL").distinct(), "links")
    nodes = pairs.select("node").union(pairs.select("other")).distinct()
    state = None
    while True:
        found = pairs.filter("node != other").agg(
            F.count("*"), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first()
        if found == state or not found[0]:
            break
        state = found
        proper = pairs.filter("node != other")
        both = proper.union(proper.select("other", "node"))
        larger = materialize(
            _point_to_least(both, "larger").filter("other > node")
            .select(F.col("other").alias("node"), F.col("least").alias("other")).distinct(), "larger")
        smaller = _point_to_least(larger, "smaller")
        pairs = materialize(
            smaller.select(F.explode(F.array("node", "other")).alias("node"),
                           F.col("least").alias("other"))
            .filter("node != other").distinct(), "smaller")
    return (nodes.join(pairs, "node", "left")
            .select("node", F.coalesce("other", "node").alias("component")))
