"""Connected components of an undirected graph given as a table of links.

The links are rewritten round by round until every component is a star
around its smallest node. A round has two steps (Kiveris et al., "Connected
Components in MapReduce and Beyond"): every node first hands the smallest id
it knows to its larger neighbours, then to its smaller ones. Chains shrink
geometrically, so the number of rounds follows the logarithm of the longest
chain and needs no limit.

The smallest neighbour is a partially aggregated minimum joined back to the
links, never a gathered neighbour list: a node with very many links is
reduced inside every map task, and its rows in the join are ordinary rows
that adaptive execution may split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hoptally.sources.workspace import materialize


def _downhill(links: DataFrame, a: str, b: str) -> DataFrame:
    """Distinct links between different nodes, as ``(high, low)`` with ``high > low``."""
    x, y = F.col(a), F.col(b)
    return (
        links.where(x.isNotNull() & y.isNotNull() & (x != y))
        .select(F.greatest(x, y).alias("high"), F.least(x, y).alias("low"))
        .distinct()
    )


def _hand_up(links: DataFrame) -> DataFrame:
    """Link every node's larger neighbours to the smallest node it knows."""
    known = links.select(F.col("low").alias("node"), F.col("low").alias("seen")).unionByName(
        links.select(F.col("high").alias("node"), F.col("low").alias("seen"))
    )
    smallest = known.groupBy("node").agg(F.min("seen").alias("root"))
    return links.join(smallest, links["low"] == smallest["node"]).select(
        "high", F.col("root").alias("low")
    ).distinct()


def _hand_down(links: DataFrame) -> DataFrame:
    """Link every node, and its smaller neighbours, to the smallest of those neighbours."""
    smallest = links.groupBy(F.col("high").alias("node")).agg(F.min("low").alias("root"))
    siblings = (
        links.join(smallest, links["high"] == smallest["node"])
        .where(F.col("low") != F.col("root"))
        .select(F.col("low").alias("high"), F.col("root").alias("low"))
    )
    own = smallest.select(F.col("node").alias("high"), F.col("root").alias("low"))
    return siblings.unionByName(own).distinct()


def _state(links: DataFrame) -> tuple:
    """Row count and an order-free checksum of a link table."""
    row = links.agg(
        F.count(F.lit(1)), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))
    ).first()
    return tuple(row)


def component_roots(links: DataFrame, a: str, b: str) -> DataFrame:
    """``node, root`` for every node that is not the smallest of its component.

    ``a`` and ``b`` name the two ends of each link and must have one ordered
    type. Nulls, self-links, repeats and direction are ignored. Nodes absent
    from the result are roots, or have no links: they stand for themselves.
    """
    current = materialize(_downhill(links, a, b), "component-links")
    state = _state(current)
    while state[0]:
        current = materialize(_hand_down(_hand_up(current)), "component-links")
        previous, state = state, _state(current)
        if state == previous:
            break
    return current.select(F.col("high").alias("node"), F.col("low").alias("root"))
