"""Two-hop reach and its building blocks against hand-checked graphs and a Python model."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from made_frames import edges_df

import models
from hoptally.operators import graph as G
from hoptally.operators import reach_blocks
from hoptally.operators.relational import union_sets

GRAPHS = {
    "comment": ([("A", "B"), ("A", "D"), ("C", "A")], {"A": "BD", "C": "ABD"}),
    "chain": ([("A", "B"), ("B", "C"), ("C", "D")], {"A": "BC", "B": "CD", "C": "D"}),
    "diamond": (
        [("A", "B"), ("A", "B"), ("A", "C"), ("B", "D"), ("C", "D"), ("A", "D")],
        {"A": "BCD", "B": "D", "C": "D"},
    ),
    "mutual": ([("A", "B"), ("B", "A")], {"A": "AB", "B": "AB"}),
    "loop": ([("A", "A")], {"A": "A"}),
    "triangle": ([("A", "B"), ("B", "C"), ("C", "A")], {"A": "BC", "B": "AC", "C": "AB"}),
}


def reach_of(df):
    return {r.user_id: sorted(r.reach_set) for r in G.two_hop_reach(df).collect()}


@pytest.mark.parametrize("name", sorted(GRAPHS))
def test_reach_goldens(spark, name):
    pairs, expected = GRAPHS[name]
    assert reach_of(edges_df(spark, pairs)) == {u: sorted(m) for u, m in expected.items()}


def test_ids_are_exact_strings(spark):
    got = reach_of(edges_df(spark, [("7", "x"), ("007", "y"), ("z", "7")]))
    assert got == {"007": ["y"], "7": ["x"], "z": ["7", "x"]}


def test_null_endpoints_and_no_edges(spark):
    assert reach_of(edges_df(spark, [("A", None), (None, "A"), ("A", "B")])) == {"A": ["B"]}
    assert reach_of(edges_df(spark, [])) == {}


def random_pairs(seed, n_nodes=30, n_edges=120):
    rng = random.Random(seed)
    ids = [str(i) for i in range(n_nodes)] + ["007", "", "7"]
    return [(rng.choice(ids), rng.choice(ids)) for _ in range(n_edges)]


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_reach_counts_and_pairs_match_model(spark, seed):
    pairs = random_pairs(seed)
    model = models.reach_sets(pairs)
    df = edges_df(spark, pairs)
    assert {r.user_id: r.reach for r in G.reach_counts(df).collect()} == {u: len(s) for u, s in model.items()}
    direct = models.follower_map(pairs)
    got = {(r.user_id, r.member): r.hops for r in G.reach_pairs(df).collect()}
    assert got == {(u, m): 1 if m in direct[u] else 2 for u, s in model.items() for m in s}
    breakdown = {r.user_id: (r.direct, r.reach, r.second_hop_only) for r in G.reach_breakdown(df).collect()}
    assert breakdown == {u: (len(direct[u]), len(s), len(s) - len(direct[u])) for u, s in model.items()}


@pytest.mark.parametrize("seed", [4, 5])
def test_set_valued_route_equals_reach_sets(spark, seed):
    pairs = random_pairs(seed)
    df = edges_df(spark, pairs)
    merged = union_sets(G.propagate_followers(df), "user_id", "followers", "members")
    assert {r.user_id: r.members for r in merged.collect()} == {
        u: sorted(s) for u, s in models.reach_sets(pairs).items()
    }


def test_repeating_and_repartitioning_edges_changes_nothing(spark):
    pairs = random_pairs(6)
    base = reach_of(edges_df(spark, pairs))
    doubled = edges_df(spark, pairs + pairs[::-1]).repartition(7)
    assert reach_of(doubled) == base


def test_cogroup_lists_recipients_and_followers(spark):
    df = edges_df(spark, [("A", "B"), ("A", "D"), ("C", "A")])
    got = {r.node: (r.recipients, r.followers) for r in G.neighbor_cogroup(df).collect()}
    assert got == {
        "A": (["A", "C"], ["B", "D"]),
        "B": (["A"], []),
        "C": (["C"], ["A"]),
        "D": (["A"], []),
    }


def test_hub_is_salted_without_changing_paths(spark):
    hub = [("H", f"f{i}") for i in range(100)] + [(f"u{j}", "H") for j in range(20)]
    df = edges_df(spark, hub)
    plain = G.two_hop_join(df, salt=False)
    salted = G.two_hop_join(df, paths_per_task=100)
    assert plain.count() == 2000
    assert sorted(map(tuple, salted.collect())) == sorted(map(tuple, plain.collect()))
    reach = {r.user_id: r.reach for r in G.reach_counts(df, paths_per_task=100).collect()}
    assert reach["H"] == 100 and all(reach[f"u{j}"] == 101 for j in range(20))


def test_hubs_are_keys_with_more_than_one_share_of_the_paths(spark):
    from hoptally.operators.skew import hub_table

    rows = []
    for name, n in [("H1", 40), ("H2", 30), ("H3", 11)]:
        rows += [(name, f"{name}f{i}") for i in range(n)] + [(f"{name}u{j}", name) for j in range(10)]
    df = edges_df(spark, rows)
    left = df.select(F.col("follower_id").alias("v"))
    right = df.select(F.col("user_id").alias("v"))
    # The three keys have 400, 300 and 110 paths, so a fifth of all is 162.
    hubs = {r.v: r.down * r.across for r in hub_table(left, right, paths_per_task=100, shares=5).collect()}
    assert hubs == {"H1": 3, "H2": 2}
    cut = G.two_hop_join(df, paths_per_task=100, shares=5)
    assert sorted(map(tuple, cut.collect())) == sorted(map(tuple, G.two_hop_join(df, salt=False).collect()))


def test_a_hub_large_on_both_sides_is_split_on_both(spark):
    from hoptally.operators.skew import hub_grid

    assert hub_grid(1000, 1000, 10_000) == (10, 10)
    assert hub_grid(1_000_000, 1, 10_000) == (100, 1)
    assert hub_grid(1, 1_000_000, 10_000) == (1, 100)
    df = edges_df(spark, [("H", f"f{i}") for i in range(60)] + [(f"u{j}", "H") for j in range(60)])
    got = sorted(map(tuple, G.two_hop_join(df, paths_per_task=200).collect()))
    assert got == sorted((f"u{j}", "H", f"f{i}") for i in range(60) for j in range(60))


def test_seed_users_add_the_most_new_members(spark):
    rng = random.Random(11)
    users = [f"u{i}" for i in range(60)]
    pairs = [(rng.choice(users), rng.choice(users)) for _ in range(70)]
    reach, seen, want = models.reach_sets(pairs), set(), []
    while len(want) < 10:
        gain, user = min((-len(set(r) - seen), u) for u, r in reach.items())
        if not gain:
            break
        seen |= set(reach[user])
        want.append((len(want) + 1, user, -gain, len(seen)))
    assert [tuple(r) for r in G.reach_seed_users(edges_df(spark, pairs)).collect()] == want
    assert G.reach_seed_users(edges_df(spark, [("a", None)])).collect() == []


@pytest.mark.parametrize("room", [1 << 20, 16, 0])
def test_paths_through_crowded_accounts_are_not_listed(monkeypatch, room):
    rng = np.random.default_rng(5)
    hub = np.stack([np.zeros(90, int), np.arange(10, 100)])
    edges = np.unique(np.concatenate([rng.integers(0, 100, (2, 300)), hub, hub[::-1, :40], [[1], [1]]], axis=1), axis=1)
    numbered = np.concatenate([edges, np.zeros((1, edges.shape[1]), int)]).astype(np.int32)
    listed = []

    def distinct_pairs(by_user, by_member, bits, listing=reach_blocks._distinct_pairs):
        listed.append(by_member)
        return listing(by_user, by_member, bits)

    for name, value in {"PATHS_PER_JOIN": 5, "PATHS_AT_ONCE": 50, "CROWD_BYTES": room, "_distinct_pairs": distinct_pairs}.items():
        monkeypatch.setattr(reach_blocks, name, value)
    got = {}
    for rows in reach_blocks._member_counts(numbered, numbered.copy(), 0):
        got |= {u: (size, direct) for u, size, _, direct in zip(*(column.tolist() for column in rows))}
    pairs = [tuple(edge) for edge in edges.T.tolist()]
    followers = models.follower_map(pairs)
    assert got == {u: (len(members), len(followers[u])) for u, members in models.reach_sets(pairs).items()}
    assert (0 in listed[0][0]) == (room == 0)


def test_top_reach_ladder_and_ties(spark):
    ladder = [(f"u{i:02d}", f"f{j}") for i in range(1, 13) for j in range(i)]
    got = [(r.user_id, r.reach, r.rank) for r in G.top_reach(edges_df(spark, ladder)).orderBy("rank").collect()]
    assert got == [(f"u{i:02d}", i, 13 - i) for i in range(12, 2, -1)]
    ties = [(str(i), "f") for i in range(1, 13)]
    got = [r.user_id for r in G.top_reach(edges_df(spark, ties)).orderBy("rank").collect()]
    assert got == ["1", "10", "11", "12", "2", "3", "4", "5", "6", "7"]


def test_follow_suggestions_rank_by_paths(spark):
    # x follows g1, g2 and e; g1 follows c, d and x; g2 follows c and e.
    pairs = [("g1", "x"), ("g2", "x"), ("c", "g1"), ("c", "g2"), ("d", "g1"), ("e", "x"), ("e", "g2"), ("x", "g1")]
    got = [(r.user_id, r.rank, r.suggested_id, r.paths) for r in G.follow_suggestions(edges_df(spark, pairs)).collect()]
    assert sorted(got) == [("g1", 1, "e", 1), ("g1", 2, "g2", 1), ("x", 1, "c", 2), ("x", 2, "d", 1)]


def test_follow_suggestions_are_counted_in_blocks(spark, capsys):
    pairs = random_pairs(9) + [("n1", "n1"), ("n2", None)]
    follows = {}
    for u, x in set(pairs) - {("n2", None)}:
        follows.setdefault(x, set()).add(u)
    want = []
    for x, followed in follows.items():
        paths = Counter(c for g in followed for c in follows.get(g, ()) if c != x and c not in followed)
        best = sorted(paths, key=lambda c: (-paths[c], c.encode()))[:3]
        want += [(x, rank, c, paths[c]) for rank, c in enumerate(best, 1)]
    for blocks in ({}, {"paths_per_task": 20}):
        found = G.follow_suggestions(edges_df(spark, pairs), k=3, **blocks)
        found.explain()
        assert "Join" not in capsys.readouterr().out
        assert sorted(map(tuple, found.collect())) == sorted(want)


def test_mutual_self_and_follow_back(spark):
    pairs = [("a", "b"), ("b", "a"), ("b", "a"), ("c", "c"), ("c", "a"), ("a", "c")]
    df = edges_df(spark, pairs)
    assert sorted(map(tuple, G.mutual_follows(df).collect())) == [("a", "b"), ("a", "c")]
    assert [tuple(r) for r in G.self_follows(df).collect()] == [("c", 1)]
    back = {r.user_id: (r.followers, r.followed_back, r.not_followed_back) for r in G.follow_back_counts(df).collect()}
    assert back == {"a": (2, 2, 0), "b": (1, 1, 0), "c": (1, 1, 0)}


def test_top_reach_overlap_pairs(spark):
    pairs = [("A", "x"), ("A", "y"), ("B", "y"), ("B", "z")]
    got = [tuple(r) for r in G.top_reach_overlap(edges_df(spark, pairs), k=10).collect()]
    assert got == [("A", "B", 1, 3, 1 / 3)]


@pytest.mark.parametrize("seed", [3, 11])
def test_reach_growth_matches_reach_recomputed_each_day(spark, seed):
    rng = random.Random(seed)
    users = [f"u{i}" for i in range(12)]
    # Made-up dated follow records, with repeats delivered on later days.
    rows = [(rng.choice(users), rng.choice(users), rng.randrange(6)) for _ in range(60)]
    rows += [(u, f, d + 2) for u, f, d in rows[:10]]
    df = spark.createDataFrame(rows, "user_id string, follower_id string, day int")
    got = {(r.user_id, r.day): (r.gained, r.reach) for r in G.reach_growth(df, "day").collect()}
    want, before = {}, {}
    for day in sorted({d for _, _, d in rows}):
        now = {u: len(r) for u, r in models.reach_sets([(u, f) for u, f, d in rows if d <= day]).items()}
        for u, n in now.items():
            if n > before.get(u, 0):
                want[(u, day)] = (n - before.get(u, 0), n)
        before = now
    assert got == want


@pytest.mark.parametrize("k", [5, 10, 20])
def test_top_reach_overlap_matches_brute_force_for_every_k(spark, k):
    rng = random.Random(k)
    users = [f"u{i:02d}" for i in range(30)]
    pairs = [(rng.choice(users), rng.choice(users)) for _ in range(120)]
    reach = models.reach_sets(pairs)
    top = sorted(reach, key=lambda u: (-len(reach[u]), u.encode()))[:k]
    want = {}
    for a in top:
        for b in top:
            if a < b:
                shared = len(reach[a] & reach[b])
                union = len(reach[a] | reach[b])
                want[(a, b)] = (shared, union, shared / union)
    got = {(r.user_a, r.user_b): (r.shared, r.union_size, r.jaccard) for r in G.top_reach_overlap(edges_df(spark, pairs), k=k).collect()}
    assert got == want


def test_reach_within_groups_never_crosses_groups_and_salts_hubs(spark):
    rng = random.Random(5)
    users = [f"u{i}" for i in range(10)]
    rows = [(rng.choice("ab"), rng.choice(users), rng.choice(users)) for _ in range(80)]
    # A hub in file "a" that also appears, with few edges, in file "b".
    rows += [("a", "H", f"f{i}") for i in range(30)] + [("a", f"g{j}", "H") for j in range(10)]
    rows += [("b", "H", "f0"), ("b", "g0", "H"), ("b", None, "H")]
    df = spark.createDataFrame(rows, "source_file string, user_id string, follower_id string")
    want = {}
    for g in "ab":
        for u, r in models.reach_sets([(x, y) for f, x, y in rows if f == g]).items():
            want[(g, u)] = len(r)
    for kwargs in [{}, {"paths_per_task": 50}]:
        got = {(r.source_file, r.user_id): r.reach for r in G.reach_counts_within(df, "source_file", **kwargs).collect()}
        assert got == want


@pytest.mark.parametrize("reach", [G.two_hop_reach, G.reach_counts, G.reach_pairs, G.reach_breakdown, G.reach_histogram, G.top_reach])
def test_reach_is_made_in_blocks_and_not_by_joining_paths(spark, reach, capsys):
    pairs = random_pairs(8)
    found = reach(edges_df(spark, pairs))
    found.explain()
    assert "Join" not in capsys.readouterr().out
    assert sorted(map(tuple, reach(edges_df(spark, pairs), paths_per_task=20).collect())) == sorted(map(tuple, found.collect()))


def test_a_block_expands_few_paths_at_a_time(monkeypatch):
    rng = np.random.default_rng(5)
    user, follower = np.unique(rng.integers(1, 30, (2, 200)), axis=1).astype(np.int32)
    since = rng.integers(0, 4, len(user)).astype(np.int32)
    want = {}
    for u, w, at in zip(user, follower, since):
        for x, first in [(u, at), *((x, max(first, at)) for x, v, first in zip(user, follower, since) if v == u)]:
            want[x, w] = min(first, want.get((x, w), first))
    edges = np.stack((user, follower, since))
    monkeypatch.setattr(reach_blocks, "PATHS_AT_ONCE", 7)
    pieces = list(reach_blocks._distinct_pairs(edges, edges, 2))
    assert len(pieces) > 5 and len({u for piece in pieces for u in set(piece[0])}) == sum(len(set(piece[0])) for piece in pieces)
    assert {(u, w): at for piece in pieces for u, w, at in zip(*piece)} == want


def test_paths_are_counted_across_pieces(monkeypatch):
    rng = np.random.default_rng(6)
    user, follower = np.unique(rng.integers(1, 12, (2, 90)), axis=1).astype(np.int32)
    want = Counter((u, w, 0) for u, w in zip(user, follower))
    want.update((u, w, 1) for u, v in zip(user, follower) for x, w in zip(user, follower) if x == v)
    second = np.zeros_like(user)
    monkeypatch.setattr(reach_blocks, "PATHS_AT_ONCE", 7)
    pieces = list(reach_blocks._counted_pairs(np.stack((user, follower, second + 1)), np.stack((user, follower, second)), 1))
    rows = [row for piece in pieces for row in zip(*piece)]
    assert len(pieces) > 5 and len(rows) == len(want)
    assert {(u, w, at): paths for u, w, at, paths in rows} == want
