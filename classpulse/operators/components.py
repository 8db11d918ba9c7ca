"""Connected components of an undirected graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from classpulse.session import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node of ``src, dst`` with the smallest node id of its component: ``node, component``.

    Alternates two steps until the edges stop changing: each edge's larger end
    is linked to the smallest neighbour of its smaller end, then all smaller
    neighbours of a node are linked to the smallest of them. Both only need a
    combinable ``min`` per node and a join on stored tables, so a hub node is
    reduced before the shuffle and split by adaptive execution in the join.
    The number of rounds grows with the logarithm of the longest chain; there
    is no cap on it. Edges are read once. Rows with a NULL end are ignored; a
    node linked only with itself is its own component.
    """
    known = stored(
        edges.where("src IS NOT NULL AND dst IS NOT NULL")
        .select(F.greatest("src", "dst").alias("u"), F.least("src", "dst").alias("v"))
        .distinct(),
        "edges",
    )
    alone = known.where("u = v").select(F.col("u").alias("node"), F.col("v").alias("component"))
    links = known.where("u <> v")
    mark = None
    while True:
        seen = links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v"))).first()
        if seen == mark or seen[0] == 0:
            break
        mark = seen
        links = _round(links)
    return links.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(
        links.select(F.col("v").alias("node"), F.col("v").alias("component"))
    ).unionByName(alone).groupBy("node").agg(F.min("component").alias("component"))


def _round(links: DataFrame) -> DataFrame:
    """One round over edges ``u > v``; returns edges of the same components, closer to stars."""
    lowest = stored(
        links.select(F.col("v").alias("node"), F.col("v").alias("low"))
        .unionByName(links.select(F.col("u").alias("node"), F.col("v").alias("low")))
        .groupBy("node").agg(F.min("low").alias("low")),
        "lowest",
    )
    raised = stored(
        links.join(lowest, links.v == lowest.node).select("u", F.col("low").alias("v")).distinct(), "raised"
    )
    nearest = stored(raised.groupBy("u").agg(F.min("v").alias("low")), "nearest")
    others = raised.join(nearest, "u").where("v <> low").select(F.col("v").alias("u"), F.col("low").alias("v"))
    return stored(others.unionByName(nearest.select("u", F.col("low").alias("v"))).distinct(), "links")
