"""Groups of users who all reach each other along follow edges.

Forward-backward colouring (Orzan, "On Distributed Verification and Verified
Distribution"), in rounds over what is left of the graph:

1. A user without an edge in or without one out is a group alone and leaves, as
   often as that frees others.
2. Every user takes the least id from which a chain of edges leads to it.
3. Users from which a chain within one colour leads to the user of that name form its
   group and leave. The name is the group's least id, as all of its members reach each other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hoptally.operators.edges import distinct_edge_pairs
from hoptally.sources.workspace import Intermediates, materialize


def _trimmed(edges: DataFrame, tables: Intermediates) -> DataFrame:
    """``edges`` without those of users that lack an edge in or an edge out."""
    left, rows = edges, edges.count()
    while rows:
        kept = left.join(left.select(F.col("b").alias("a")).distinct(), "a", "left_semi")
        kept = kept.join(left.select(F.col("a").alias("b")).distinct(), "b", "left_semi").select("a", "b")
        left = tables.store(kept, "trimmed-edges")
        before, rows = rows, left.count()
        if rows == before:
            break
    return left


def _coloured(edges: DataFrame, tables: Intermediates) -> DataFrame:
    """``node, colour``: the least id that reaches each node along ``edges``."""
    colours = tables.store(
        edges.select(F.inline(F.array(F.struct(F.col("a").alias("node")), F.struct(F.col("b").alias("node"))))).distinct().select("node", F.col("node").alias("colour"), F.lit(True).alias("new")),
        "colours",
    )
    # Only nodes whose colour has changed pass it on.
    while not colours.where("new").isEmpty():
        passed = edges.join(colours.where("new").select(F.col("node").alias("a"), "colour"), "a").groupBy(F.col("b").alias("node")).agg(F.min("colour").alias("passed"))
        better = F.coalesce(F.col("passed") < F.col("colour"), F.lit(False))
        colours = tables.store(
            colours.join(passed, "node", "left").select("node", F.when(better, F.col("passed")).otherwise(F.col("colour")).alias("colour"), better.alias("new")),
            "colours",
        )
    return colours.drop("new")


def _leading_back(edges: DataFrame, colours: DataFrame, tables: Intermediates) -> DataFrame:
    """``node, colour``: nodes from which a chain within their colour leads to the node of that name."""
    ends = [colours.select(F.col("node").alias(end), F.col("colour").alias(f"of_{end}")) for end in "ab"]
    inside = tables.store(
        edges.join(ends[0], "a").join(ends[1], "b").where("of_a = of_b").select("a", "b"), "edges-of-one-colour"
    )
    found = tables.store(colours.where("node = colour").withColumn("new", F.lit(True)), "leading-back")
    while not found.where("new").isEmpty():
        earlier = inside.join(found.where("new").select(F.col("node").alias("b"), "colour"), "b").select(F.col("a").alias("node"), "colour").distinct()
        fresh = earlier.join(found, "node", "left_anti").withColumn("new", F.lit(True))
        found = tables.store(found.withColumn("new", F.lit(False)).unionByName(fresh), "leading-back")
    return found.drop("new")


def strong_components(edges: DataFrame) -> DataFrame:
    """``user_id, component_id, component_size`` for every id in an edge; ``component_id`` is the least of the component."""
    d = distinct_edge_pairs(edges)
    with Intermediates(edges.sparkSession) as tables:
        pairs = tables.store(d, "pairs")
        users = pairs.select(F.inline(F.array(F.struct("user_id"), F.struct(F.col("follower_id").alias("user_id"))))).distinct()
        left = tables.store(pairs.where("user_id != follower_id").select(F.col("user_id").alias("a"), F.col("follower_id").alias("b")), "edges-left")
        groups = tables.store(left.select(F.col("a").alias("node"), F.col("b").alias("colour")).limit(0), "groups")
        while True:
            left = _trimmed(left, tables)
            if left.isEmpty():
                break
            found = _leading_back(left, _coloured(left, tables), tables)
            groups = tables.store(groups.unionByName(found), "groups")
            for end in "ab":
                left = left.join(found.select(F.col("node").alias(end)), end, "left_anti")
            left = tables.store(left.select("a", "b"), "edges-left")
        sizes = groups.groupBy("colour").agg(F.count(F.lit(1)).alias("size"))
        named = users.join(groups.join(sizes, "colour").withColumnRenamed("node", "user_id"), "user_id", "left")
        return materialize(
            named.select("user_id", F.coalesce("colour", "user_id").alias("component_id"), F.coalesce("size", F.lit(1)).cast("long").alias("component_size")),
            "strong-components",
        )
