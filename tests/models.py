"""Plain-Python models of the graph results, used as brute-force references in tests."""

from __future__ import annotations

from collections import defaultdict, deque


def follower_map(pairs):
    f = defaultdict(set)
    for u, w in pairs:
        if u is not None and w is not None:
            f[u].add(w)
    return f


def reach_sets(pairs):
    """R(u) = F(u) united with F(v) for every v in F(u), for users with a follower."""
    f = follower_map(pairs)
    out = {}
    for u, fu in f.items():
        r = set(fu)
        for v in fu:
            r |= f.get(v, set())
        out[u] = r
    return out


def reach_within(pairs, k):
    f = follower_map(pairs)
    out = {}
    for u, fu in f.items():
        r = set(fu)
        for _ in range(k - 1):
            r = r | set().union(*[f.get(v, set()) for v in r])
        out[u] = r
    return out


def closure_sets(pairs):
    """Everyone whom a chain of edges leads to from each user, by depth-first search."""
    f = follower_map(pairs)
    out = {}
    for u in f:
        seen, waiting = set(), list(f[u])
        while waiting:
            w = waiting.pop()
            if w not in seen:
                seen.add(w)
                waiting.extend(f.get(w, ()))
        out[u] = seen
    return out


def closure(pairs):
    """Audience size and depth of every user with a follower, by breadth-first search."""
    f = follower_map(pairs)
    out = {}
    for u in f:
        dist = {}
        q = deque([(w, 1) for w in f[u]])
        while q:
            w, d = q.popleft()
            if w in dist:
                continue
            dist[w] = d
            for x in f.get(w, ()):
                if x not in dist:
                    q.append((x, d + 1))
        out[u] = (len(dist), max(dist.values()))
    return out


def components(pairs):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        if a is None or b is None:
            continue
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb, key=lambda s: s.encode())] = min(ra, rb, key=lambda s: s.encode())
    groups = defaultdict(list)
    for x in list(parent):
        groups[find(x)].append(x)
    out = {}
    for members in groups.values():
        smallest = min(members, key=lambda s: s.encode())
        for m in members:
            out[m] = (smallest, len(members))
    return out


def page_rank(pairs, d=0.85, rounds=300):
    edges = {(u, w) for u, w in pairs if u is not None and w is not None and u != w}
    nodes = sorted({x for e in edges for x in e})
    n = len(nodes)
    out_deg = defaultdict(int)
    followers = defaultdict(list)
    for u, w in edges:
        out_deg[w] += 1
        followers[u].append(w)
    s = {x: 1.0 / n for x in nodes}
    for _ in range(rounds):
        dangling = sum(s[x] for x in nodes if out_deg[x] == 0)
        s = {
            u: (1 - d) / n + d * (sum(s[f] / out_deg[f] for f in followers[u]) + dangling / n)
            for u in nodes
        }
    return s
