"""Groups of users: communities, and the tables that jobs of many rounds leave behind."""

from __future__ import annotations

import random
from pathlib import Path

import pytest
from made_frames import edges_df
from models import closure_sets
from hoptally.operators.strong_components import strong_components
from hoptally.operators.triangles import user_clustering
from hoptally.sources.workspace import shared_dir


def _planted():
    """Four groups of made-up users, who follow mostly each other, and one account that follows everyone."""
    rng = random.Random(7)
    groups = [[f"{name}{i:02}" for i in range(25)] for name in "abcd"]
    pairs = [(u, rng.choice(group)) for group in groups for u in group for _ in range(6)]
    everyone = [u for group in groups for u in group]
    pairs += [(u, rng.choice(everyone)) for u in everyone] + [(u, "hub") for u in everyone]
    return pairs + [("x", "x"), ("y", None)] + pairs[:50]


def _left_behind(spark):
    return {p.name for p in Path(shared_dir(spark).removeprefix("file:")).iterdir() if p.is_dir()}


@pytest.mark.parametrize("seed", range(3))
def test_strong_components_equal_mutual_reach(spark, seed):
    rng = random.Random(seed)
    users = [str(i) for i in range(60)]
    pairs = [(rng.choice(users), rng.choice([*users, None])) for _ in range(60 + 30 * seed)]
    # A long chain, closed to a ring in one case, and a user with a self-follow only.
    pairs += [(f"c{i:02}", f"c{i + 1:02}") for i in range(12)] + [("c12", "c00")] * seed + [("self", "self")]
    before = _left_behind(spark)
    got = {r.user_id: (r.component_id, r.component_size) for r in strong_components(edges_df(spark, pairs)).collect()}
    reached = closure_sets(pairs)
    nodes = {x for pair in pairs if None not in pair for x in pair}
    want = {}
    for u in nodes:
        group = {u} | {v for v in reached.get(u, ()) if u in reached.get(v, ())}
        want[u] = (min(group), len(group))
    assert got == want
    assert {name.rsplit("-", 1)[0] for name in _left_behind(spark) - before} == {"strong-components"}


def test_triangles_with_one_very_large_hub(spark):
    rng = random.Random(9)
    users = [f"u{i:03}" for i in range(300)]
    pairs = [(u, "hub") for u in users] + [(rng.choice(users), rng.choice(users)) for _ in range(900)] + [("hub", "u001"), ("a", None)]
    near = {}
    for a, b in pairs:
        if b is not None and a != b:
            near.setdefault(a, set()).add(b)
            near.setdefault(b, set()).add(a)
    want = {}
    for u, circle in near.items():
        if len(circle) > 1:
            closed = sum(len(near[v] & circle) for v in circle) // 2
            want[u] = (len(circle), closed, closed / (len(circle) * (len(circle) - 1) / 2))
    got = {r.user_id: (r.linked_users, r.triangles, r.clustering) for r in user_clustering(edges_df(spark, pairs)).collect()}
    assert got == want
