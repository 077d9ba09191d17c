"""Two-hop reach without a row for each path: the follow matrix times itself, block by block.

Users are dealt to the rows of a grid and reached members to its columns. The
cell of a row and a column gets the edges of its users and the edges that lead
to its members. All paths between them meet in that cell, which drops the
repeats at once. What Spark shuffles are copies of the edges, as packed
numbers, instead of the paths, which grow much faster than the edges. A cell
holds a bounded number of edges on either side and expands a bounded number of
paths at a time, whatever the size of the graph or of its hubs.

Members are counted without listing all paths. The followers of a crowded
account are joined to each other way as one bit for every member of the cell, so the
work doesn't grow with the square of an account's size.

Edges may carry a whole number ``at``, such as the day since which they exist.
A path has the larger number of its two edges, and a member the smallest one of
all ways to it.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable, Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hoptally.operators.relational import number_in_order
from hoptally.operators.skew import key_fanout
from hoptally.sources.workspace import materialize

# Paths that a cell expands in all, which takes it a few seconds.
PATHS_PER_CELL = 100_000_000
# Edges that a cell holds on either side, at 12 bytes each.
EDGES_PER_SIDE = 32_000_000
# Paths that a cell expands and sorts at a time.
PATHS_AT_ONCE = 1 << 22
# Bits that are joined in the time that it takes to expand and sort a path, and paths that one more join costs in any case.
BITS_PER_PATH, PATHS_PER_JOIN = 4096, 1000
# Bytes that a cell may use for the bits of crowded accounts.
CROWD_BYTES = 1 << 28
# Rows that a cell gives out at a time.
ROWS_AT_ONCE = 1 << 20

# What a packed row holds: edges by user or by reached member, or the ids of users or members.
USERS, MEMBERS, USER_IDS, MEMBER_IDS = range(4)
PACKED = "side int, line int, numbers binary, ids array<string>"

# Pairs of a cell: its users and members by number, and ``at``.
Pairs = tuple[np.ndarray, np.ndarray, np.ndarray]


def _dealt(side: int, lines: int, key: np.ndarray, numbers: np.ndarray, ids: pa.Array | None = None) -> Iterator[pa.RecordBatch]:
    """A packed row for each grid line, with the columns of ``numbers`` and the ``ids`` that ``key`` deals to it."""
    for line in range(lines):
        here = np.flatnonzero(key % lines == line)
        if len(here):
            texts = pa.array([None], pa.list_(pa.string()))
            if ids is not None:
                texts = pa.ListArray.from_arrays(pa.array([0, len(here)], pa.int32()), ids.take(pa.array(here)))
            kinds = (pa.array([value], pa.int32()) for value in (side, line))
            yield pa.record_batch([*kinds, pa.array([numbers[:, here].tobytes()]), texts], ["side", "line", "numbers", "ids"])


def _unpacked(batches: Iterator[pa.RecordBatch]) -> tuple[np.ndarray, np.ndarray, Callable, Callable]:
    """The edges of a cell by user and by member, and functions that give the ids of user and member numbers."""
    numbers, ids = defaultdict(list), defaultdict(list)
    for batch in batches:
        for row, side in enumerate(batch.column("side").to_pylist()):
            rows = 3 if side in (USERS, MEMBERS) else 1
            numbers[side].append(np.frombuffer(batch.column("numbers")[row].as_buffer(), np.int32).reshape(rows, -1))
            ids[side].append(batch.column("ids")[row].values)

    def names(side: int) -> Callable[[np.ndarray], pa.Array]:
        known = np.concatenate([np.zeros((1, 0), np.int32), *numbers[side]], axis=1)[0]
        order = np.argsort(known)
        texts = pa.concat_arrays([pa.array([], pa.string()), *ids[side]]).take(pa.array(order))
        return lambda wanted: texts.take(pa.array(np.searchsorted(known[order], wanted)))

    by_user, by_member = (np.concatenate([np.zeros((3, 0), np.int32), *numbers.pop(side, [])], axis=1) for side in (USERS, MEMBERS))
    return by_user, by_member, names(USER_IDS), names(MEMBER_IDS)


def _path_keys(by_user: np.ndarray, by_member: np.ndarray, bits: int) -> tuple[np.ndarray, int, Iterator[tuple[np.ndarray, bool]]]:
    """The users of a cell, the bits of member and ``at`` in a key, and a key for each path, in pieces.

    A key holds the place of its user, the member and ``at``. Pieces go by
    users, and each tells whether it is the last.
    """
    follow, member, second = by_member[:, np.argsort(by_member[0])]
    # A step from each user to itself makes its own followers members, too.
    users = np.unique(by_user[0])
    user, via, first = np.concatenate((by_user, np.stack((users, users, np.zeros_like(users)))), axis=1)
    begin, end = np.searchsorted(follow, via), np.searchsorted(follow, via, "right")
    order = np.argsort(user)
    order = order[(end > begin)[order]]
    user, first, begin, count = np.searchsorted(users, user[order]), first[order], begin[order], (end - begin)[order]
    paths = np.cumsum(count)
    cuts = np.searchsorted(paths, np.arange(PATHS_AT_ONCE, paths[-1] if len(paths) else 0, PATHS_AT_ONCE))
    cuts = np.unique([0, *cuts, len(paths)])
    width = int(member.max(initial=0)).bit_length() + bits

    def pieces() -> Iterator[tuple[np.ndarray, bool]]:
        for low, high in zip(cuts[:-1], cuts[1:]):
            n = count[low:high]
            place = np.repeat(begin[low:high] - np.cumsum(n) + n, n) + np.arange(n.sum())
            keys = np.repeat(user[low:high] << width, n) | member[place].astype(np.int64) << bits
            if bits:
                keys |= np.maximum(np.repeat(first[low:high], n), second[place])
            yield keys, high == len(paths)

    return users, width, pieces()


def _distinct_pairs(by_user: np.ndarray, by_member: np.ndarray, bits: int) -> Iterator[Pairs]:
    """Every pair of a cell once, in order of user and member; the pairs of a user come in one piece."""
    users, width, pieces = _path_keys(by_user, by_member, bits)
    held = np.zeros(0, np.int64)
    for keys, last in pieces:
        keys = np.sort(np.concatenate((held, keys)))
        keys = keys[np.diff(keys >> bits, prepend=-1) != 0]
        # The last user may go on in the next piece.
        whole = len(keys) if last else np.searchsorted(keys, keys[-1] >> width << width)
        keys, held = keys[:whole], keys[whole:]
        if whole:
            yield users[keys >> width], keys >> bits & (1 << width - bits) - 1, keys & (1 << bits) - 1


def _counted_pairs(by_user: np.ndarray, by_member: np.ndarray, bits: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Like ``_distinct_pairs``, but each pair comes once for every ``at`` of its paths, with their number."""
    users, width, pieces = _path_keys(by_user, by_member, bits)
    held = held_counts = np.zeros(0, np.int64)
    for keys, last in pieces:
        keys.sort()
        starts = np.flatnonzero(np.diff(keys, prepend=-1))
        counts = np.concatenate((held_counts, np.diff(starts, append=len(keys))))
        keys = np.concatenate((held, keys[starts]))
        # Both parts are in order, which makes this a merge.
        order = np.argsort(keys, kind="stable")
        keys = keys[order]
        starts = np.flatnonzero(np.diff(keys, prepend=-1))
        keys, counts = keys[starts], np.add.reduceat(counts[order], starts)
        whole = len(keys) if last else np.searchsorted(keys, keys[-1] >> width << width)
        held, held_counts = keys[whole:], counts[whole:]
        keys, counts = keys[:whole], counts[:whole]
        if whole:
            yield users[keys >> width], keys >> bits & (1 << width - bits) - 1, keys & (1 << bits) - 1, counts


def _crowds(by_user: np.ndarray, by_member: np.ndarray, everyone: int) -> tuple[np.ndarray, np.ndarray]:
    """The crowded accounts of a cell, and for each a row of bits that tells which of ``everyone`` follow it.

    These are the accounts with most paths among those whose paths cost more than joining bits.
    ``by_member`` is in order of the accounts, with members from 0 to ``everyone - 1``.
    """
    accounts, starts, counts = np.unique(by_member[0], return_index=True, return_counts=True)
    costly = np.flatnonzero(counts > PATHS_PER_JOIN + everyone / BITS_PER_PATH)
    via = np.sort(by_user[1])
    paths = counts[costly] * (np.searchsorted(via, accounts[costly], "right") - np.searchsorted(via, accounts[costly]) + 1)
    size = -(-everyone // 64) * 8
    crowded = np.sort(costly[np.argsort(-paths)[: CROWD_BYTES // max(size, 1)]])
    bits = np.zeros((len(crowded), size), np.uint8)
    for row, start, count in zip(bits, starts[crowded], counts[crowded]):
        follows = np.zeros(size * 8, bool)
        follows[by_member[1, start : start + count]] = True
        row[:] = np.packbits(follows, bitorder="little")
    return accounts[crowded], bits


def _member_counts(by_user: np.ndarray, by_member: np.ndarray, _: int) -> Iterator[tuple[np.ndarray, ...]]:
    """The users of a cell, how many members each has, 0 for ``at``, and how many of the members follow the user."""
    by_member = by_member[:, np.argsort(by_member[0])]
    everyone, by_member[1] = np.unique(by_member[1], return_inverse=True)
    users = np.unique(by_user[0])
    direct = np.searchsorted(by_member[0], users, "right") - np.searchsorted(by_member[0], users)
    crowds, bits = _crowds(by_user, by_member, len(everyone))

    # As with other paths, a step from each user to itself counts its own followers.
    user, via = np.concatenate((by_user[:2], np.stack((users, users))), axis=1)
    joins = np.isin(via, crowds)
    user, crowd = np.searchsorted(users, user[joins]), np.searchsorted(crowds, via[joins])
    order = np.argsort(user)
    wide, starts = np.unique(user[order], return_index=True)
    crowds_of = dict(zip(wide.tolist(), np.split(crowd[order], starts[1:])))

    def joined(user: int, others: np.ndarray) -> int:
        held = reduce(np.bitwise_or, (bits[n] for n in crowds_of.pop(user)))
        known = held[others >> 3] >> (others & 7).astype(np.uint8) & 1
        return int(np.bitwise_count(held.view(np.uint64)).sum(dtype=np.int64)) + len(others) - np.count_nonzero(known)

    sizes = np.zeros(len(users), np.int64)
    for user, member, _ in _distinct_pairs(by_user, by_member[:, ~np.isin(by_member[0], crowds)], 0):
        found, starts, counts = np.unique(user, return_index=True, return_counts=True)
        places = np.searchsorted(users, found)
        sizes[places] = counts
        for n in np.flatnonzero(np.isin(places, wide)):
            sizes[places[n]] = joined(int(places[n]), member[starts[n] : starts[n] + counts[n]])
    for place in list(crowds_of):
        sizes[place] = joined(place, np.zeros(0, np.int64))
    reached = np.flatnonzero(sizes)
    for start in range(0, len(reached), ROWS_AT_ONCE):
        rows = reached[start : start + ROWS_AT_ONCE]
        yield users[rows], sizes[rows], np.zeros(len(rows), np.int64), direct[rows]


class NumberedEdges(NamedTuple):
    """Distinct edges between numbered users, stored for the jobs that read them."""

    edges: DataFrame  # user, follower, at: all int
    ids: DataFrame  # id, number: numbers follow the byte order of ids


def number_edges(edges: DataFrame, at: str | None = None) -> NumberedEdges:
    """Each usable edge once, with the least ``at`` of its records, or 0."""
    usable = edges.where(F.col("user_id").isNotNull() & F.col("follower_id").isNotNull())
    least = F.min(at) if at else F.lit(0)
    d = materialize(usable.groupBy("user_id", "follower_id").agg(least.cast("int").alias("at")), "distinct-edges")
    ids = number_in_order(d.select(F.explode(F.array("user_id", "follower_id")).alias("id")).distinct(), "id")
    ids = materialize(ids.select("id", F.col("position").cast("int").alias("number")), "user-numbers")
    for end, number in (("user_id", "user"), ("follower_id", "follower")):
        d = d.join(ids.select(F.col("id").alias(end), F.col("number").alias(number)), end)
    return NumberedEdges(materialize(d.select("user", "follower", "at"), "numbered-edges"), ids)


def _in_cells(
    numbered: NumberedEdges,
    schema: str,
    result: Callable[[tuple[np.ndarray, ...], Callable, Callable], list],
    later_hop: int,
    paths_per_task: int,
    reached: DataFrame | None = None,
    list_members: bool = False,
    whole_users: bool = False,
    pairs_of: Callable[..., Iterator[tuple[np.ndarray, ...]]] = _distinct_pairs,
    work: Column | None = None,
) -> tuple[DataFrame, bool]:
    """``result`` of the pairs of every cell, and whether each user lies in a single cell.

    ``later_hop`` is the least ``at`` of members two steps away. Only the followers
    in ``reached``, some of the edges, count as members. ``whole_users`` asks for
    as few columns as the edges allow. ``work`` is what the paths through one
    account cost, if not their number, from the columns of ``key_fanout``.
    """
    d, ids = numbered
    reached = d if reached is None else reached
    held = [
        side.agg(F.count(F.lit(1)), F.coalesce(F.min("at"), F.lit(0)), F.coalesce(F.max("at"), F.lit(0))).first()
        for side in (d, reached)
    ]
    lowest, highest = min(low for _, low, _ in held), max(high for _, _, high in held)
    least_down, least_across = (max(1, math.ceil(edge_count / EDGES_PER_SIDE)) for edge_count, _, _ in held)
    fanout = key_fanout(d.select(F.col("follower").alias("v")), reached.select(F.col("user").alias("v")))
    cells = math.ceil((fanout.agg(F.sum("paths" if work is None else work)).first()[0] or 0) / paths_per_task)
    bits = max(highest - lowest, later_hop).bit_length()
    across = least_across if whole_users else max(least_across, math.isqrt(cells))
    down = max(least_down, math.ceil(cells / across))

    def pack_users(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            user, follower, since = (column.to_numpy() for column in batch.columns)
            yield from _dealt(USERS, down, user, np.stack((user, follower, np.maximum(since - np.int32(lowest), np.int32(later_hop)))))

    def pack_members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            user, follower, since = (column.to_numpy() for column in batch.columns)
            yield from _dealt(MEMBERS, across, follower, np.stack((user, follower, since - np.int32(lowest))))

    def pack_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            number = batch.column("number").to_numpy()
            yield from _dealt(USER_IDS, down, number, number[None], batch.column("id"))
            if list_members:
                yield from _dealt(MEMBER_IDS, across, number, number[None], batch.column("id"))

    def expand(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        by_user, by_member, user_ids, member_ids = _unpacked(batches)
        for user, member, since, *counts in pairs_of(by_user, by_member, bits):
            yield pa.record_batch(result((user, member, since + lowest, *counts), user_ids, member_ids), names)

    packed = (
        d.mapInArrow(pack_users, PACKED)
        .unionByName(reached.mapInArrow(pack_members, PACKED))
        .unionByName(ids.mapInArrow(pack_ids, PACKED))
    )
    by_row = F.col("side").isin(USERS, USER_IDS)
    copies = packed.withColumn("other", F.explode(F.sequence(F.lit(0), F.when(by_row, across - 1).otherwise(down - 1))))
    cell = F.when(by_row, F.col("line") * across + F.col("other")).otherwise(F.col("other") * across + F.col("line"))
    names = [column.split()[0] for column in schema.split(", ")]
    return copies.select(cell.alias("cell"), "side", "numbers", "ids").groupBy("cell").applyInArrow(expand, schema), across == 1


def sizes_in_cells(
    numbered: NumberedEdges, later_hop: int = 0, paths_per_task: int = PATHS_PER_CELL, reached: DataFrame | None = None
) -> DataFrame:
    """``user_id, at, members``: how many members of its two-hop reach each user has with each ``at``."""

    def sizes(pairs: Pairs, user_ids: Callable, _: Callable) -> list:
        user, _, since = pairs
        # Pairs are in order of users.
        both, n = np.unique(user.astype(np.int64) << 32 | since - since.min(), return_counts=True)
        return [user_ids(both >> 32), pa.array((both & 0xFFFFFFFF) + since.min(), pa.int32()), pa.array(n)]

    parts, _ = _in_cells(numbered, "user_id string, at int, members long", sizes, later_hop, paths_per_task, reached)
    return parts.groupBy("user_id", "at").agg(F.sum("members").alias("members"))


def counts_in_cells(numbered: NumberedEdges, paths_per_task: int = PATHS_PER_CELL, reached: DataFrame | None = None) -> DataFrame:
    """``user_id, direct, members``: the size of each user's two-hop reach, and how many of its members follow the user.

    Like ``sizes_in_cells`` for edges of any ``at``, but paths through crowded accounts aren't listed.
    """

    def counts(found: tuple[np.ndarray, ...], user_ids: Callable, _: Callable) -> list:
        user, members, _, direct = found
        return [user_ids(user), pa.array(direct, pa.int64()), pa.array(members)]

    everyone = numbered.ids.count()
    work = F.least("paths", F.col("left_rows") * (everyone / BITS_PER_PATH + PATHS_PER_JOIN))
    parts, _ = _in_cells(
        numbered, "user_id string, direct long, members long", counts, 0, paths_per_task, reached, pairs_of=_member_counts, work=work
    )
    return parts.groupBy("user_id").agg(F.sum("direct").alias("direct"), F.sum("members").alias("members"))


def rows_in_cells(numbered: NumberedEdges, later_hop: int = 0, paths_per_task: int = PATHS_PER_CELL) -> DataFrame:
    """``user_id, member, at``: every member of each user's two-hop reach once."""

    def rows(pairs: Pairs, user_ids: Callable, member_ids: Callable) -> list:
        return [user_ids(pairs[0]), member_ids(pairs[1]), pa.array(pairs[2], pa.int32())]

    return _in_cells(numbered, "user_id string, member string, at int", rows, later_hop, paths_per_task, list_members=True)[0]


def sets_in_cells(numbered: NumberedEdges, paths_per_task: int = PATHS_PER_CELL) -> DataFrame:
    """``user_id, at, reach_set``: the members of each user's two-hop reach with each ``at``, as a sorted set."""

    def sets(pairs: Pairs, user_ids: Callable, member_ids: Callable) -> list:
        user, member, since = pairs
        if since.min() < since.max():
            order = np.lexsort((member, since, user))
            user, member, since = user[order], member[order], since[order]
        starts = np.flatnonzero((np.diff(user, prepend=-1) != 0) | (np.diff(since, prepend=since[0]) != 0))
        members = pa.ListArray.from_arrays(pa.array([*starts, len(user)], pa.int32()), member_ids(member))
        return [user_ids(user[starts]), pa.array(since[starts], pa.int32()), members]

    schema = "user_id string, at int, reach_set array<string>"
    parts, whole = _in_cells(numbered, schema, sets, 0, paths_per_task, list_members=True, whole_users=True)
    if whole:
        return parts
    return parts.groupBy("user_id", "at").agg(F.sort_array(F.flatten(F.collect_list("reach_set"))).alias("reach_set"))


def most_paths_in_cells(numbered: NumberedEdges, k: int, paths_per_task: int = PATHS_PER_CELL) -> DataFrame:
    """``user_id, member, paths``: the members exactly two steps from each user with the most paths to them.

    ``numbered`` has no ``at``, and a user is no member of its own. Each cell gives the first ``k`` of its
    members for a user, ties by id bytes, so the first ``k`` of all are among them.
    """

    def most(pairs: tuple[np.ndarray, ...], user_ids: Callable, member_ids: Callable) -> list:
        user, member, since, paths = pairs
        # A direct follower comes first with the lower ``at``.
        first = (np.diff(user, prepend=-1) != 0) | (np.diff(member, prepend=-1) != 0)
        user, member, paths = (column[first & (since > 0) & (user != member)] for column in (user, member, paths))
        order = np.lexsort((-paths, user))
        user, member, paths = user[order], member[order], paths[order]
        best = np.arange(len(user)) - np.searchsorted(user, user) < k
        return [user_ids(user[best]), member_ids(member[best]), pa.array(paths[best])]

    schema = "user_id string, member string, paths long"
    return _in_cells(numbered, schema, most, 1, paths_per_task, list_members=True, pairs_of=_counted_pairs)[0]
