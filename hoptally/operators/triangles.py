"""How tightly knit the circle around each user is.

Every link between users is directed from the end of fewer links to the
other. A user then has few outgoing links, at most the square root of twice all
links, however many lead to them. A triangle is two outgoing links of one user whose
ends are linked, so it is found exactly once, and no hub makes pairs of all its neighbours.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hoptally.operators.edges import distinct_edge_pairs
from hoptally.sources.workspace import materialize


def user_clustering(edges: DataFrame) -> DataFrame:
    """``user_id, linked_users, triangles, clustering`` for every user linked to at least two others.

    Users are linked when either follows the other. ``clustering`` is the share of the pairs of
    linked users that are linked to each other.
    """
    d = distinct_edge_pairs(edges).where("user_id != follower_id")
    links = materialize(
        d.select(F.least("user_id", "follower_id").alias("a"), F.greatest("user_id", "follower_id").alias("b")).distinct(), "links"
    )
    ends = links.select(F.inline(F.array(F.struct(F.col("a").alias("user_id")), F.struct(F.col("b").alias("user_id")))))
    degrees = materialize(ends.groupBy("user_id").agg(F.count(F.lit(1)).alias("linked_users")), "link-counts")
    a, b = (degrees.select(F.col("user_id").alias(end), F.struct("linked_users", "user_id").alias(f"by_{end}")) for end in "ab")
    directed = materialize(
        links.join(a, "a").join(b, "b").select(F.least("by_a", "by_b").alias("low"), F.greatest("by_a", "by_b").alias("high")), "directed-links"
    )
    second = directed.select("low", F.col("high").alias("other"))
    closing = directed.select(F.col("low").alias("high"), F.col("high").alias("other"))
    found = directed.join(second, "low").where("high < other").join(closing, ["high", "other"])
    corners = found.select(F.explode(F.array("low.user_id", "high.user_id", "other.user_id")).alias("user_id"))
    triangles = corners.groupBy("user_id").agg(F.count(F.lit(1)).alias("triangles"))
    n = F.col("linked_users")
    return degrees.where("linked_users > 1").join(triangles, "user_id", "left").select(
        "user_id",
        "linked_users",
        F.coalesce("triangles", F.lit(0)).cast("long").alias("triangles"),
        (F.coalesce("triangles", F.lit(0)) / (n * (n - 1) / 2)).alias("clustering"),
    )
