"""Follower sets, neighbourhoods and exact two-hop reach.

``F(u)`` is the set of distinct followers of ``u``. The two-hop reach set is
``R(u) = F(u) ∪ ⋃ {F(v) : v ∈ F(u)}``: followers and followers of followers.
A user can be in its own reach (after a mutual follow or a self-follow), and
a user without followers has no reach row.

Reach is counted and listed in blocks of the follow graph, where all paths
between some users and some members meet (see ``reach_blocks``): no path is
shuffled, and a user with a huge audience is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hoptally.operators.edges import distinct_edge_pairs
from hoptally.operators.reach_blocks import (
    NumberedEdges, counts_in_cells, most_paths_in_cells, number_edges, rows_in_cells, sets_in_cells, sizes_in_cells,
)
from hoptally.operators.relational import gather_sorted, top_k, top_k_per_group
from hoptally.operators.skew import path_join, two_hop_paths
from hoptally.sources.workspace import materialize


def _stored_pairs(edges: DataFrame) -> DataFrame:
    """Distinct usable edges, stored once for the several jobs and branches that read them."""
    return materialize(distinct_edge_pairs(edges), "distinct-edges")


def follower_sets(edges: DataFrame) -> DataFrame:
    """``user_id, followers``: each user's distinct followers, sorted by bytes; never empty."""
    return gather_sorted(distinct_edge_pairs(edges), "user_id", "follower_id", "followers")


def follower_counts(edges: DataFrame) -> DataFrame:
    """``user_id, followers``: the number of distinct followers of each followed user."""
    return distinct_edge_pairs(edges).groupBy("user_id").agg(F.count(F.lit(1)).alias("followers"))


def following_counts(edges: DataFrame) -> DataFrame:
    """``follower_id, following``: the number of distinct users each account follows."""
    return (
        distinct_edge_pairs(edges).groupBy("follower_id").agg(F.count(F.lit(1)).alias("following"))
    )


def user_degrees(edges: DataFrame) -> DataFrame:
    """Every id of the graph with ``followers`` and ``following`` counts, zeros included."""
    d = distinct_edge_pairs(edges)
    per_end = d.select(
        F.inline(
            F.array(
                F.struct(
                    F.col("user_id").alias("node"),
                    F.lit(1).alias("is_followed"),
                    F.lit(0).alias("is_following"),
                ),
                F.struct(
                    F.col("follower_id").alias("node"),
                    F.lit(0).alias("is_followed"),
                    F.lit(1).alias("is_following"),
                ),
            )
        )
    )
    return per_end.groupBy(F.col("node").alias("user_id")).agg(
        F.sum("is_followed").cast("bigint").alias("followers"),
        F.sum("is_following").cast("bigint").alias("following"),
    )


def neighbor_cogroup(edges: DataFrame) -> DataFrame:
    """Per endpoint id: ``recipients`` of its follower set and its ``followers``.

    ``followers`` is F(node); ``recipients`` is every ``u`` with node in F(u),
    plus node itself when F(node) is non-empty. Both sorted, possibly empty.
    """
    d = distinct_edge_pairs(edges)
    as_user = d.select(
        F.col("user_id").alias("node"),
        F.col("user_id").alias("recipient"),
        F.col("follower_id").alias("follower"),
    )
    as_follower = d.select(
        F.col("follower_id").alias("node"),
        F.col("user_id").alias("recipient"),
        F.lit(None).cast("string").alias("follower"),
    )
    return as_user.unionByName(as_follower).groupBy("node").agg(
        F.sort_array(F.collect_set("recipient")).alias("recipients"),
        F.sort_array(F.collect_set("follower")).alias("followers"),
    )


def propagate_followers(edges: DataFrame) -> DataFrame:
    """``user_id, via_id, followers``: F(v) handed to each recipient u of v.

    Recipients of ``v`` (with F(v) non-empty) are ``v`` itself and every
    ``u`` that ``v`` follows. The union of a user's rows is its reach set.
    """
    d = distinct_edge_pairs(edges)
    sets = gather_sorted(d, "user_id", "follower_id", "followers").withColumnRenamed(
        "user_id", "via_id"
    )
    recipients = (
        d.select(F.col("user_id"), F.col("follower_id").alias("via_id"))
        .unionByName(d.select(F.col("user_id"), F.col("user_id").alias("via_id")))
        .distinct()
    )
    return recipients.join(sets, "via_id").select("user_id", "via_id", "followers")


def two_hop_join(edges: DataFrame, **skew) -> DataFrame:
    """Distinct two-step paths ``(user_id, via_id, follower_id)``: v in F(u), w in F(v)."""
    return two_hop_paths(_stored_pairs(edges), **skew)


def reach_pairs(edges: DataFrame, **blocks) -> DataFrame:
    """``user_id, member, hops``: each member of R(u), hops 1 if a direct follower, else 2."""
    rows = rows_in_cells(number_edges(edges), later_hop=1, **blocks)
    return rows.select("user_id", "member", (F.col("at") + 1).alias("hops"))


def reach_members(edges: DataFrame, **blocks) -> DataFrame:
    """Distinct ``(user_id, member)`` pairs of the two-hop reach."""
    return rows_in_cells(number_edges(edges), **blocks).select("user_id", "member")


def reach_counts(edges: DataFrame, **blocks) -> DataFrame:
    """``user_id, reach``: |R(u)| for every user with a follower, counted without building sets."""
    return counts_in_cells(number_edges(edges), **blocks).select("user_id", F.col("members").alias("reach"))


def reach_breakdown(edges: DataFrame, **blocks) -> DataFrame:
    """``user_id, direct, reach, second_hop_only`` per user with a follower."""
    counts = counts_in_cells(number_edges(edges), **blocks).withColumnRenamed("members", "reach")
    return counts.withColumn("second_hop_only", F.col("reach") - F.col("direct"))


def reach_histogram(edges: DataFrame, **blocks) -> DataFrame:
    """``reach, users``: how many users have each reach size."""
    return reach_counts(edges, **blocks).groupBy("reach").agg(F.count(F.lit(1)).alias("users"))


def two_hop_reach(edges: DataFrame, **blocks) -> DataFrame:
    """``user_id, reach_set``: R(u) sorted by bytes, for every user with a follower."""
    return sets_in_cells(number_edges(edges), **blocks).select("user_id", "reach_set")


def top_reach(edges: DataFrame, k: int = 10, **blocks) -> DataFrame:
    """``user_id, reach, rank``: the k users of largest reach, ties by id bytes, rank 1 largest."""
    return top_k(reach_counts(edges, **blocks), "user_id", "reach", k).select(
        "user_id", "reach", "rank"
    )


def hub_fanout(edges: DataFrame) -> DataFrame:
    """``node, followers, following, paths`` for every id that is followed and follows someone."""
    d = distinct_edge_pairs(edges)
    followers = d.groupBy(F.col("user_id").alias("node")).agg(F.count(F.lit(1)).alias("followers"))
    following = d.groupBy(F.col("follower_id").alias("node")).agg(
        F.count(F.lit(1)).alias("following")
    )
    return followers.join(following, "node").withColumn(
        "paths", F.col("followers") * F.col("following")
    )


def mutual_follows(edges: DataFrame) -> DataFrame:
    """``user_a, user_b``: unordered pairs of different ids following each other, a < b."""
    d = distinct_edge_pairs(edges).where(F.col("user_id") != F.col("follower_id"))
    forward = d.where(F.col("user_id") < F.col("follower_id")).select(
        F.col("user_id").alias("user_a"), F.col("follower_id").alias("user_b")
    )
    backward = d.where(F.col("user_id") > F.col("follower_id")).select(
        F.col("follower_id").alias("user_a"), F.col("user_id").alias("user_b")
    )
    return forward.join(backward, ["user_a", "user_b"], "left_semi")


def self_follows(edges: DataFrame) -> DataFrame:
    """``user_id, copies``: ids with a self-follow and the number of such records."""
    return (
        edges.where(F.col("user_id").isNotNull() & (F.col("user_id") == F.col("follower_id")))
        .groupBy("user_id")
        .agg(F.count(F.lit(1)).alias("copies"))
    )


def follow_back_counts(edges: DataFrame) -> DataFrame:
    """``user_id, followers, followed_back, not_followed_back``; self-follows ignored."""
    d = distinct_edge_pairs(edges).where(F.col("user_id") != F.col("follower_id"))
    back = d.select(
        F.col("follower_id").alias("user_id"),
        F.col("user_id").alias("follower_id"),
        F.lit(1).alias("_back"),
    )
    flagged = d.join(back, ["user_id", "follower_id"], "left")
    return (
        flagged.groupBy("user_id")
        .agg(
            F.count(F.lit(1)).alias("followers"),
            F.count("_back").alias("followed_back"),
        )
        .withColumn("not_followed_back", F.col("followers") - F.col("followed_back"))
    )


def follow_suggestions(edges: DataFrame, k: int = 5, **blocks) -> DataFrame:
    """``user_id, rank, suggested_id, paths``: up to k accounts followed by the accounts x follows.

    A candidate ``c`` for ``x`` is followed by some ``g`` that ``x`` follows,
    is not ``x`` and is not yet followed by ``x``; ``paths`` counts the
    distinct such ``g``. Ranked by paths, ties by id bytes. Paths are counted
    where they meet, and only the best of each block are shuffled.
    """
    # Candidates lie two steps along the follows, which is against the way that reach goes.
    turned = edges.select(F.col("follower_id").alias("user_id"), F.col("user_id").alias("follower_id"))
    counted = most_paths_in_cells(number_edges(turned), k, **blocks).withColumnRenamed("member", "suggested_id")
    return top_k_per_group(counted, ["user_id"], "suggested_id", "paths", k).select("user_id", "rank", "suggested_id", "paths")


def reach_members_of(edges: DataFrame, users: DataFrame, **skew) -> DataFrame:
    """Distinct ``(user_id, member)`` reach pairs of the given ``users`` only.

    ``users`` (one ``user_id`` column) must be small, such as a top-k list:
    it is broadcast to restrict the first hop before any join. The second hop
    goes through the salted path join, so a hub among their followers is
    spread over several tasks.
    """
    d = _stored_pairs(edges)
    first = d.join(F.broadcast(users.select("user_id").distinct()), "user_id")
    second = path_join(
        first.select(F.col("user_id").alias("u"), F.col("follower_id").alias("v")),
        d.select(F.col("user_id").alias("v"), F.col("follower_id").alias("w")),
        **skew,
    )
    return (
        first.select("user_id", F.col("follower_id").alias("member"))
        .unionByName(second.select(F.col("u").alias("user_id"), F.col("w").alias("member")))
        .distinct()
    )


def top_reach_overlap(edges: DataFrame, k: int = 10, **skew) -> DataFrame:
    """``user_a, user_b, shared, union_size, jaccard`` for each pair of the k users of largest reach.

    Each member is reduced to the ranks of the top users that reach it, and
    members are counted by such a list. Only then are pairs made, from one row
    for each list. A list of all ranks with no members adds the pairs that
    share nothing.
    """
    # The ranking has at most k rows and feeds every later step: it is
    # computed once and used as a small local table, not re-derived per use.
    top = edges.sparkSession.createDataFrame(
        top_reach(edges, k).collect(), "user_id string, reach bigint, rank int"
    )
    ranks = F.sort_array(F.collect_list("rank")).alias("ranks")
    shared_by = (
        reach_members_of(edges, top, **skew)
        .join(F.broadcast(top), "user_id")
        .groupBy("member")
        .agg(ranks)
        .groupBy("ranks")
        .agg(F.count(F.lit(1)).alias("members"))
    )
    everyone = top.agg(ranks).select("ranks", F.lit(0).cast("long").alias("members"))
    pairs = F.flatten(
        F.transform(
            "ranks",
            lambda i: F.transform(F.filter("ranks", lambda j: j > i), lambda j: F.struct(i.alias("i"), j.alias("j"))),
        )
    )
    counted = (
        shared_by.unionByName(everyone)
        .select(F.explode(pairs).alias("pair"), "members")
        .groupBy("pair")
        .agg(F.sum("members").alias("shared"))
    )
    one, other = (
        F.broadcast(top.select(F.col("rank").alias(f"rank_{n}"), F.struct("user_id", "reach").alias(n))) for n in "ij"
    )
    named = counted.join(one, F.col("pair.i") == F.col("rank_i")).join(other, F.col("pair.j") == F.col("rank_j"))
    return named.select(
        F.least("i.user_id", "j.user_id").alias("user_a"),
        F.greatest("i.user_id", "j.user_id").alias("user_b"),
        "shared",
        (F.col("i.reach") + F.col("j.reach") - F.col("shared")).alias("union_size"),
    ).withColumn("jaccard", F.col("shared") / F.col("union_size"))


def reach_seed_users(edges: DataFrame, k: int = 10, **blocks) -> DataFrame:
    """``rank, user_id, gain, covered``: up to k users picked one by one to reach the most people together.

    Each pick adds the most members that no earlier pick reaches, ties by id
    bytes; picking ends when nobody adds one. Members are counted anew for
    each pick, from the edges to those not reached yet, which dwindle as audiences overlap.
    """
    numbered = number_edges(edges)
    d, ids = numbered
    left, picks, covered = d, [], 0
    while len(picks) < k:
        gains = counts_in_cells(numbered, reached=left, **blocks)
        best = gains.orderBy(F.col("members").desc(), "user_id").first()
        if best is None:
            break
        covered += best.members
        picks.append((len(picks) + 1, best.user_id, best.members, covered))
        if len(picks) < k:
            user = ids.where(F.col("id") == best.user_id).select(F.col("number").alias("user"))
            first = d.join(F.broadcast(user), "user").select("follower")
            second = d.join(first.select(F.col("follower").alias("user")), "user", "left_semi").select("follower")
            left = materialize(left.join(first.unionByName(second).distinct(), "follower", "left_anti").select(*d.columns), "edges-to-reach")
    return edges.sparkSession.createDataFrame(picks, "rank int, user_id string, gain bigint, covered bigint")


def _numbered_by(edges: DataFrame, period: str) -> tuple[NumberedEdges, Column]:
    """Numbered edges dated by ``period``, a date or whole number, and the column that turns ``at`` back into it."""
    if isinstance(edges.schema[period].dataType, T.DateType):
        return number_edges(edges.withColumn("at", F.unix_date(period)), "at"), F.date_from_unix_date("at").alias(period)
    return number_edges(edges, period), F.col("at").alias(period)


def reach_gained(edges: DataFrame, period: str, **blocks) -> DataFrame:
    """``user_id, <period>, gained``: how many members of its reach each user gained in each period.

    ``edges`` carries the ``period`` of each record. An edge exists
    from its earliest period; a two-hop path from the later of its two edges;
    a member from its earliest direct edge or path.
    """
    numbered, since = _numbered_by(edges, period)
    return sizes_in_cells(numbered, **blocks).select("user_id", since, F.col("members").alias("gained"))


def reach_sets_gained(edges: DataFrame, period: str, **blocks) -> DataFrame:
    """``user_id, added, <period>``: the members that ``reach_gained`` counts, as sorted sets."""
    numbered, since = _numbered_by(edges, period)
    return sets_in_cells(numbered, **blocks).select("user_id", F.col("reach_set").alias("added"), since)


def reach_growth(edges: DataFrame, period: str, **blocks) -> DataFrame:
    """``user_id, <period>, gained, reach``: members each user gained per period, and reach after it.

    Only periods in which a user gained members have a row. The running sum
    is a window per user over at most one row per period, so a user with a
    huge reach still contributes only one row per period to it.
    """
    per_user = Window.partitionBy("user_id").orderBy(period).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return reach_gained(edges, period, **blocks).withColumn("reach", F.sum("gained").over(per_user).cast("bigint"))


def reach_counts_within(edges: DataFrame, group: str, **skew) -> DataFrame:
    """``<group>, user_id, reach``: two-hop reach counted from each group's own edges only.

    Paths never cross groups: the join key is the pair (group, intermediate
    user), so the path join, its hub salting and the pair de-duplication all
    run once for every group together.
    """
    d = (
        edges.where(F.col(group).isNotNull() & F.col("user_id").isNotNull() & F.col("follower_id").isNotNull())
        .select(group, "user_id", "follower_id")
        .distinct()
    )
    left = d.select(
        F.col(group).alias("g"),
        F.col("user_id").alias("u"),
        F.struct(F.col(group).alias("g"), F.col("follower_id").alias("id")).alias("v"),
    )
    right = d.select(
        F.struct(F.col(group).alias("g"), F.col("user_id").alias("id")).alias("v"),
        F.col("follower_id").alias("w"),
    )
    second = path_join(left, right, **skew).select(
        F.col("g").alias(group), F.col("u").alias("user_id"), F.col("w").alias("member")
    )
    direct = d.select(group, "user_id", F.col("follower_id").alias("member"))
    return (
        direct.unionByName(second)
        .distinct()
        .groupBy(group, "user_id")
        .agg(F.count(F.lit(1)).alias("reach"))
    )
