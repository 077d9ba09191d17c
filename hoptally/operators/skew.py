"""Skew-aware path joins through intermediate users.

A path join pairs every row ``(u, v)`` of a left table with every edge
``(v, w)``. An intermediate ``v`` with many left rows and many edges produces
``left(v) * right(v)`` rows from one join key: a single task would receive
the whole product, which adaptive skew handling can miss because it looks
at join input sizes, not output sizes.

Hubs are found from per-key row counts computed by Spark. A hub's product is
cut into a grid of cells: left rows are dealt over the grid's rows and right
rows over its columns, each by a hash of its other endpoint, and every row is
copied along its own line of cells. Each path then arises in exactly one cell,
and a hub that is large on both sides is copied about as often on either.

A hub is a key with more than one share of all paths, when the paths are cut
into ``shares`` parts. No more than ``shares`` keys can have that many, which
bounds the broadcast hub table and the number of cells without a cap.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Join output rows that one task handles well; no key with fewer is a hub.
DEFAULT_PATHS_PER_TASK = 4_000_000
# Parts into which all paths are cut to tell hubs.
DEFAULT_SHARES = 10_000


def hub_grid(left_rows: int, right_rows: int, paths_per_cell: float) -> tuple[int, int]:
    """Rows and columns of the grid that cuts a hub into cells of ``paths_per_cell``, with the fewest copies."""
    cells = left_rows * right_rows / paths_per_cell
    down = min(max(1, round(math.sqrt(cells * left_rows / right_rows))), math.ceil(cells))
    return down, math.ceil(cells / down)


def key_fanout(left: DataFrame, right: DataFrame) -> DataFrame:
    """Per join key ``v``: ``left_rows``, ``right_rows`` and ``paths`` (their product)."""
    lc = left.groupBy("v").agg(F.count(F.lit(1)).alias("left_rows"))
    rc = right.groupBy("v").agg(F.count(F.lit(1)).alias("right_rows"))
    return lc.join(rc, "v").withColumn("paths", F.col("left_rows") * F.col("right_rows"))


def hub_table(
    left: DataFrame,
    right: DataFrame,
    paths_per_task: int = DEFAULT_PATHS_PER_TASK,
    shares: int = DEFAULT_SHARES,
) -> DataFrame:
    """``v, down, across``: the hubs of a path join with the grid that each is cut into.

    One distributed top-k job finds the ``shares`` keys of largest output. A key
    that is not among them has less than one share of their paths, so no hub is
    missed. The result is a local table of at most ``shares`` rows.
    """
    fanout = key_fanout(left, right)
    largest = (
        fanout.where(F.col("paths") > F.lit(paths_per_task))
        .orderBy(F.col("paths").desc(), F.col("v"))
        .limit(shares)
        .collect()
    )
    share = max(paths_per_task, sum(r.paths for r in largest) / shares)
    rows = [(r.v, *hub_grid(r.left_rows, r.right_rows, share)) for r in largest if r.paths > share]
    # The key keeps the join key's type, which may be a struct of several columns.
    schema = T.StructType(
        [
            T.StructField("v", fanout.schema["v"].dataType),
            T.StructField("down", T.IntegerType()),
            T.StructField("across", T.IntegerType()),
        ]
    )
    return left.sparkSession.createDataFrame(rows, schema)


def _in_cells(side: DataFrame, hubs: DataFrame, other_end: str, dealt: str, copied: str) -> DataFrame:
    """``side`` with the grid lines ``down_at`` and ``across_at`` of its cells; both are 0 for keys that are no hubs.

    Each row of a hub is dealt to one line of ``dealt`` and copied to all of ``copied``.
    """
    joined = side.join(F.broadcast(hubs), "v", "left")
    line = F.coalesce(F.pmod(F.xxhash64(other_end), F.col(dealt).cast("long")).cast("int"), F.lit(0))
    lines = F.sequence(F.lit(0), F.coalesce(F.col(copied), F.lit(1)) - 1)
    return joined.select(*side.columns, line.alias(f"{dealt}_at"), F.explode(lines).alias(f"{copied}_at"))


def path_join(
    left: DataFrame,
    right: DataFrame,
    paths_per_task: int = DEFAULT_PATHS_PER_TASK,
    shares: int = DEFAULT_SHARES,
    salt: bool = True,
) -> DataFrame:
    """Inner join of ``left(u, v, ...)`` with ``right(v, w, ...)`` on ``v``, hubs cut into cells.

    The result has every column of both sides (``v`` once). Rows are exactly
    those of the plain equi-join.
    """
    hubs = hub_table(left.select("v"), right.select("v"), paths_per_task, shares) if salt else None
    if hubs is None or hubs.isEmpty():
        return left.join(right, "v")
    left_cells = _in_cells(left, hubs, "u", dealt="down", copied="across")
    right_cells = _in_cells(right, hubs, "w", dealt="across", copied="down")
    return left_cells.join(right_cells, ["v", "down_at", "across_at"]).drop("down_at", "across_at")


def two_hop_paths(
    distinct_edges: DataFrame,
    paths_per_task: int = DEFAULT_PATHS_PER_TASK,
    shares: int = DEFAULT_SHARES,
    salt: bool = True,
    carry: tuple[str, ...] = (),
) -> DataFrame:
    """All two-step paths ``(user_id u, via_id v, follower_id w)`` with ``v`` in F(u), ``w`` in F(v).

    ``distinct_edges`` must hold distinct ``(user_id, follower_id)`` pairs,
    so every path appears exactly once. Each ``carry`` column of the edge
    table comes out twice: ``<name>_1`` from edge ``(u, v)`` and ``<name>_2``
    from edge ``(v, w)``.
    """
    left = distinct_edges.select(
        F.col("user_id").alias("u"),
        F.col("follower_id").alias("v"),
        *[F.col(c).alias(f"{c}_1") for c in carry],
    )
    right = distinct_edges.select(
        F.col("user_id").alias("v"),
        F.col("follower_id").alias("w"),
        *[F.col(c).alias(f"{c}_2") for c in carry],
    )
    joined = path_join(left, right, paths_per_task, shares, salt)
    return joined.select(
        F.col("u").alias("user_id"),
        F.col("v").alias("via_id"),
        F.col("w").alias("follower_id"),
        *[f"{c}_1" for c in carry],
        *[f"{c}_2" for c in carry],
    )
