"""Connected components of an undirected graph held as an edge DataFrame.

Alternating star contraction.  In each round every node first hands its
larger neighbours to its smallest neighbour (large star), then hands its
smaller neighbours to the smallest of them (small star).  Long paths shrink
by a constant factor per round, so rounds grow with the logarithm of the
longest path, and the edges end as one star per component.  Every step is a
grouped minimum (combined before the shuffle) and an equi-join, never a
per-node neighbour list, so a hub with most of the edges needs no large row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import checkpoint_root


def _large_star(links: DataFrame, keys: list[str]) -> DataFrame:
    """Link every larger neighbour of a node to the node's smallest neighbour (or the node itself)."""
    both = links.unionByName(links.select(*keys, F.col("lo").alias("hi"), F.col("hi").alias("lo")))
    least = both.groupBy(*keys, "hi").agg(F.min("lo").alias("_min"))
    least = least.select(*keys, F.col("hi").alias("lo"), F.least("hi", "_min").alias("_min"))
    return links.join(least, [*keys, "lo"]).select(*keys, "hi", F.col("_min").alias("lo"))


def _small_star(links: DataFrame, keys: list[str]) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    least = links.groupBy(*keys, "hi").agg(F.min("lo").alias("_min"))
    moved = links.join(least, [*keys, "hi"]).filter(F.col("lo") != F.col("_min"))
    return (
        moved.select(*keys, F.col("lo").alias("hi"), F.col("_min").alias("lo"))
        .unionByName(least.select(*keys, "hi", F.col("_min").alias("lo")))
        .distinct()
    )


def connected_components(edges: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Map every node of ``edges`` (columns ``src``, ``dst`` plus ``keys``) to the smallest node of its component.

    ``keys`` split the graph into independent graphs (for example one per
    feed).  A self-loop makes its node a component of its own; edges with a
    null end are ignored.  Returns ``keys``, ``node``, ``component``.  Rounds
    stop only when the links no longer change; each round is checkpointed in
    the session's shared checkpoint folder.
    """
    keys = list(keys)
    checkpoint_root(edges.sparkSession)
    edges = edges.filter(F.col("src").isNotNull() & F.col("dst").isNotNull()).select(
        *keys, F.greatest("src", "dst").alias("hi"), F.least("src", "dst").alias("lo")
    ).distinct().checkpoint()
    links, before = edges.filter(F.col("hi") != F.col("lo")), None
    while True:
        state = links.agg(
            F.count(F.lit(1)), F.sum(F.xxhash64(*keys, "hi", "lo").cast("decimal(38,0)"))
        ).first()
        if state == before or not state[0]:
            break
        before = state
        links = _small_star(_large_star(links, keys), keys).checkpoint()
    stars = links.select(*keys, F.col("hi").alias("node"), F.col("lo").alias("component"))
    own = edges.select(*keys, F.explode(F.array("hi", "lo")).alias("node")).withColumn("component", F.col("node"))
    return stars.unionByName(own).groupBy(*keys, "node").agg(F.min("component").alias("component"))
