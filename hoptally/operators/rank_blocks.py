"""Scores passed along the follow graph, block by block.

Users are dealt to blocks by number. A block keeps the scores of its users and
the edges by which they follow others as packed numbers. In each round it adds
up what its users give to each other block, so that Spark shuffles sums and
packed edges, and no row for each edge.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hoptally.operators.reach_blocks import NumberedEdges
from hoptally.sources.workspace import Intermediates, materialize

EDGES_PER_BLOCK = 1 << 19
STATE = "block int, following binary, scores binary, idle double, change double"


def _state(block: int, following: np.ndarray, scores: np.ndarray, change: float) -> dict[str, pa.Array]:
    """A row of ``STATE``; ``idle`` is the score of users who follow nobody."""
    return {
        "block": pa.array([block], pa.int32()),
        "following": pa.array([following.tobytes()]),
        "scores": pa.array([scores.tobytes()]),
        "idle": pa.array([scores[following == 0].sum()]),
        "change": pa.array([change]),
    }


def rank_in_blocks(numbered: NumberedEdges, damping: float, tolerance: float, max_rounds: int) -> DataFrame:
    """``user_id, score``: the stationary scores that ``follower_rank`` describes."""
    d, ids = numbered
    n = ids.count()
    if not n:
        return ids.select(F.col("id").alias("user_id"), F.lit(0.0).alias("score"))
    blocks = math.ceil(d.count() / EDGES_PER_BLOCK)

    def held(block: int) -> np.ndarray:
        """Which places of a block have a user: numbers go from 1 to ``n``."""
        number = np.arange(n // blocks + 1) * blocks + block
        return (number >= 1) & (number <= n)

    def pack(edges: pa.Table) -> pa.Table:
        user, follower = (edges.column(name).to_numpy() for name in ("user", "follower"))
        order = np.lexsort((user, user % blocks))
        packed = (user[order].tobytes(), (follower[order] // blocks).tobytes())
        return pa.table([pa.array([follower[0] % blocks], pa.int32()), *(pa.array([p]) for p in packed)], ["block", "users", "places"])

    def start(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                users = held(row["block"])
                following = np.bincount(np.frombuffer(row["places"] or b"", np.int32), minlength=len(users))
                yield pa.record_batch(_state(row["block"], following.astype(np.int32), users / n, 1.0))

    def give(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                users, places, following = (
                    np.frombuffer(batch.column(name)[row].as_buffer(), np.int32) for name in ("users", "places", "following")
                )
                scores = np.frombuffer(batch.column("scores")[row].as_buffer())
                starts = np.flatnonzero(np.diff(users, prepend=-1))
                given = np.add.reduceat((scores / np.maximum(following, 1))[places], starts)
                users = users[starts]
                cuts = np.flatnonzero(np.diff(users % blocks, prepend=-1))
                parts = ([part.tobytes() for part in np.split(values, cuts[1:])] for values in (users // blocks, given))
                yield pa.record_batch([pa.array(users[cuts] % blocks, pa.int32()), *map(pa.array, parts)], ["block", "places", "given"])

    def receive(base: float):
        def update(rows: pa.Table) -> pa.Table:
            block = rows.column("block")[0].as_py()
            users = held(block)
            received = np.zeros(len(users))
            for row in rows.select(["places", "given", "following", "scores"]).to_pylist():
                if row["scores"] is None:
                    received[np.frombuffer(row["places"], np.int32)] += np.frombuffer(row["given"])
                else:
                    following, before = np.frombuffer(row["following"], np.int32), np.frombuffer(row["scores"])
            scores = np.where(users, base + damping * received, 0.0)
            change = np.abs(scores - before)[users] / scores[users]
            return pa.table(_state(block, following, scores, float(change.max(initial=0))))

        return update

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                places = np.flatnonzero(held(row["block"]))
                numbers = pa.array(places * blocks + row["block"], pa.int32())
                yield pa.record_batch([numbers, pa.array(np.frombuffer(row["scores"])[places])], ["number", "score"])

    with Intermediates(d.sparkSession) as tables:
        by_block = d.select("user", "follower").groupBy((F.col("follower") % blocks).alias("block"))
        packed = tables.store(by_block.applyInArrow(pack, "block int, users binary, places binary"), "packed-follows")
        every = d.sparkSession.range(blocks).select(F.col("id").cast("int").alias("block"))
        state = tables.store(every.join(packed.select("block", "places"), "block", "left").mapInArrow(start, STATE), "scores")
        for _ in range(max_rounds):
            idle = state.agg(F.sum("idle")).first()[0]
            given = packed.join(state.select("block", "following", "scores"), "block").mapInArrow(give, "block int, places binary, given binary")
            rows = given.unionByName(state.select("block", "following", "scores"), allowMissingColumns=True)
            base = (1 - damping + damping * idle) / n
            state = tables.store(rows.groupBy("block").applyInArrow(receive(base), STATE), "scores")
            change = state.agg(F.max("change")).first()[0]
            if change < tolerance:
                break
        else:
            raise RuntimeError(f"scores still changed by {change:.2g} after {max_rounds} rounds")
        scores = state.select("block", "scores").mapInArrow(unpack, "number int, score double")
        return materialize(scores.join(ids, "number").select(F.col("id").alias("user_id"), "score"), "follower-rank")
