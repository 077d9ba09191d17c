"""A Merkle manifest of a dataset: one root digest, and for every row a proof that it belongs to it.

Rows are the leaves of a tree for their group, and the groups' roots are the
leaves of one more tree. Sixteen neighbouring digests are hashed to one on
the next level. An aligned block of 256 digests keeps each of its levels as one
string of hexadecimal digits, so that parents are hashes of substrings of fixed
width and the siblings of a digest are the substrings beside it. The roots of
blocks are then the leaves of the next, 256 times smaller tier.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hoptally.operators.relational import number_in_order
from hoptally.sources.workspace import materialize

# Digests hashed to one, and levels and digests of a block; levels are counted in hexadecimal digits.
RUN = 16
BLOCK_LEVELS = 2
BLOCK = RUN**BLOCK_LEVELS
# Hexadecimal digits of a digest.
WIDTH = 64
# Neighbouring rows that look up their group together.
STRETCH = 1 << 20


def row_digest(*columns: Column) -> Column:
    """SHA-256 of a row's values, each as ``-`` if null, else with its number of bytes before it."""
    values = [c.cast("string") for c in columns]
    return F.sha2(
        F.concat(*(F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in values)), 256
    )


def _digests(level: str, start: Column, count: Column | int) -> Column:
    """``count`` digests of a level string from number ``start`` on, as bytes; fewer at its end."""
    return F.substr(level, (start * WIDTH + 1).cast("int"), F.lit(count).cast("int") * WIDTH)


def _parents(level: str) -> Column:
    """The level string above ``level``, as bytes."""
    runs = F.sequence(F.lit(0), F.floor((F.octet_length(level) - 1) / (RUN * WIDTH)).cast("int"))
    hashed = F.transform(runs, lambda run: F.sha2(_digests(level, run * RUN, RUN), 256))
    return F.array_join(hashed, "").cast("binary")


def _blocks(nodes: DataFrame) -> DataFrame:
    """The aligned blocks of ``tree, place, levels, digest, row``: their rows, level strings and the ``top`` digest.

    ``levels`` counts those between a node and the root of its tree.
    """
    blocks = (
        nodes.groupBy("tree", "levels", F.floor(F.col("place") / BLOCK).alias("block"))
        .agg(F.array_sort(F.collect_list(F.struct("place", "digest", "row"))).alias("nodes"))
        .withColumn("level_0", F.array_join("nodes.digest", "").cast("binary"))
    )
    for level in range(BLOCK_LEVELS):
        below = f"level_{level}"
        above = F.when(F.col("levels") > level, _parents(below)).otherwise(F.col(below))
        blocks = blocks.withColumn(f"level_{level + 1}", above)
    return blocks.withColumn("top", F.col(f"level_{BLOCK_LEVELS}").cast("string")).drop(f"level_{BLOCK_LEVELS}")


def _siblings(level: int) -> Column:
    """The digests before and after a node's own in its run on a level of its block."""
    at = F.floor(F.col("place") % BLOCK / RUN**level)
    first = at - at % RUN
    return F.struct(
        _digests(f"level_{level}", first, at - first).cast("string").alias("before"),
        _digests(f"level_{level}", at + 1, first + RUN - 1 - at).cast("string").alias("after"),
    )


def _levels(nodes: Column) -> Column:
    """Levels from the leaves to the root of a tree: the hexadecimal digits of its last leaf's number."""
    return F.when(nodes <= 1, 0).otherwise(F.length(F.hex(nodes - 1)))


def _prove(nodes: DataFrame, trees: int = 0) -> DataFrame:
    """``tree, row, path, subroot, root`` for nodes ``tree, place, levels, digest, row``.

    ``subroot`` is the root of a node's tree. The roots of as many as ``trees`` trees are the leaves of one more, which gives ``root``.
    """
    blocks = materialize(_blocks(nodes), "merkle-blocks")
    tops = blocks.select(
        "tree", F.col("block").alias("place"), "levels", F.col("top").alias("digest"), F.struct("block").alias("row")
    )
    if not tops.where(F.col("levels") > BLOCK_LEVELS).isEmpty():
        left = F.greatest(F.col("levels") - BLOCK_LEVELS, F.lit(0))
        above = _prove(tops.withColumn("levels", left), trees).select("tree", "row.block", F.col("path").alias("above"), "subroot", "root")
    elif trees:
        roots = tops.select(
            F.lit(0).alias("tree"), F.col("tree").alias("place"), _levels(F.lit(trees)).alias("levels"), "digest", F.struct("tree").alias("row")
        )
        above = blocks.select("tree", "block", F.col("top").alias("subroot")).join(
            _prove(roots).select("row.tree", F.col("path").alias("above"), "root"), "tree"
        )
    else:
        none = F.array().cast("array<struct<before:string,after:string>>")
        above = blocks.select("tree", "block", none.alias("above"), F.col("top").alias("subroot"), F.col("top").alias("root"))
    path = F.array_compact(F.array(*(F.when(F.col("levels") > level, _siblings(level)) for level in range(BLOCK_LEVELS))))
    return (
        blocks.drop("top")
        .join(above, ["tree", "block"])
        .withColumn("node", F.explode("nodes"))
        .select("*", "node.place", "node.row")
        .select("tree", "row", F.concat(path, "above").alias("path"), "subroot", "root")
    )


def add_proofs(df: DataFrame, group: str, order: str, digest: str) -> DataFrame:
    """``df`` with ``path``, ``subroot`` and ``root``: each row's way up to the root of its group and of all rows.

    ``path`` lists for each level the digests before and after the row's own, as
    long strings of hexadecimal digits, so that ``fold`` leads from the row's ``digest``
    to ``root``. Leaves stand in ascending order of ``order``, then of ``digest``;
    groups in theirs, null first. Equal rows are leaves of their own. No rows give no root.
    Input columns with the names of the new ones are replaced.

    Keep only narrow columns in ``df``: 256 rows at a time are one value.
    """
    kept = [c for c in df.columns if c.lower() not in ("path", "subroot", "root")]
    key = F.struct(F.col(group).alias("group"), F.col(order).alias("order"), F.col(digest).alias("digest"))
    # Digests are stored before rows are sorted, which reads them twice.
    rows = materialize(df.select(key.alias("key"), F.struct(*kept).alias("row")), "row-digests")
    leaves = number_in_order(rows, "key", "position")
    groups = leaves.groupBy("key.group").agg(F.min("position").alias("first"), F.count(F.lit(1)).alias("leaves"))
    trees = materialize(number_in_order(groups, "group", "tree"), "merkle-trees")
    # A group is looked up once for each stretch of positions, so that none gathers in one task.
    last = F.col("first") + F.col("leaves") - 1
    stretches = trees.select(
        F.col("group").alias("of"),
        (F.col("tree") - 1).alias("tree"),
        "first",
        _levels(F.col("leaves")).alias("levels"),
        F.explode(F.sequence(F.floor(F.col("first") / STRETCH), F.floor(last / STRETCH))).alias("stretch"),
    )
    here = (F.floor(leaves["position"] / STRETCH) == stretches["stretch"]) & leaves["key.group"].eqNullSafe(stretches["of"])
    nodes = leaves.join(stretches, here).select(
        "tree", (F.col("position") - F.col("first")).alias("place"), "levels", "key.digest", "row"
    )
    return _prove(nodes, trees.count()).select("row.*", "path", "subroot", "root")


def fold(digest: Column, path: Column) -> Column:
    """The root that ``digest`` leads to with the siblings in ``path``: the dataset's own only for an unchanged row."""
    return F.aggregate(path, digest, lambda below, level: F.sha2(F.concat(level["before"], below, level["after"]), 256))


def path_digest(path: Column) -> Column:
    """SHA-256 of all siblings in ``path``, one after another."""
    return F.sha2(F.array_join(F.transform(path, lambda level: F.concat(level["before"], level["after"])), ""), 256)
