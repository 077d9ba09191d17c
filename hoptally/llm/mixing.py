"""Mixing of sources to target weights under one token budget.

Sources are the leaves of a tree, for instance domain, language, source. Each
level splits its parent's budget by weight. A node that holds too little for its
share leaves the rest to its siblings; only what they can't take either goes
back up and is shared out among the parent's siblings.

A leaf fills its budget from seeded epochs: whole passes over its documents,
then the start of one more pass in an order given by the seed, up to the last document
that fits.

Everything is DataFrame work. A leaf of any size stays spread over many
tasks: documents are counted in slices of that order, and only the slice in which the budget runs out
is put in order.
"""

from __future__ import annotations

from functools import reduce
from itertools import chain

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hoptally.sources.workspace import materialize

# Slices of a leaf's order; one of them is sorted.
SLICES = 4096
# Leaves up to which their budgets are sent to every task; a longer table is joined by shuffle.
BROADCAST_LEAVES = 100_000


def _weight(path: list[Column], weights: dict[tuple[str, ...], float]) -> Column:
    """Weight of the node that ``path`` leads to: 1 where ``weights`` doesn't name it."""
    named = {"\x1f".join(k): float(v) for k, v in weights.items() if len(k) == len(path)}
    if not named:
        return F.lit(1.0)
    table = F.create_map(*(F.lit(x) for x in chain.from_iterable(named.items())))
    return F.coalesce(F.try_element_at(table, F.concat_ws("\x1f", *path)), F.lit(1.0))


def leaf_budgets(
    leaves: DataFrame,
    levels: list[str],
    weights: dict[tuple[str, ...], float],
    total: Column,
    max_epochs: int,
) -> DataFrame:
    """``levels..., tokens, budget`` for a table of leaves with their ``tokens``.

    ``weights`` maps a path from the root, such as ``("web", "en")``, to its
    weight among its siblings. A leaf takes at most ``max_epochs`` times its tokens.
    """
    budget = leaves.withColumn("limit", F.col("tokens") * F.lit(float(max_epochs))).withColumn("share", total)
    for depth in range(1, len(levels) + 1):
        parent, node = levels[: depth - 1], levels[:depth]
        siblings = Window.partitionBy(*parent) if parent else Window.partitionBy(F.lit(0))
        nodes = budget.groupBy(*node).agg(F.sum("limit").alias("room"), F.first("share").alias("given"))
        nodes = nodes.withColumn("weight", _weight([F.col(c) for c in node], weights))
        # In the order of room for each unit of weight, nodes are full up to some point; the rest share evenly.
        order = siblings.orderBy(F.col("room") / F.col("weight"), *node)
        before = order.rowsBetween(Window.unboundedPreceding, -1)
        after = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
        left = F.col("given") - F.coalesce(F.sum("room").over(before), F.lit(0.0))
        nodes = nodes.where("weight > 0").withColumn(
            "full", F.col("room") * F.sum("weight").over(after) <= left * F.col("weight")
        )
        spare = F.col("given") - F.coalesce(F.sum(F.when(F.col("full"), F.col("room"))).over(siblings), F.lit(0.0))
        open_weight = F.sum(F.when(~F.col("full"), F.col("weight"))).over(siblings)
        nodes = nodes.withColumn(
            "allotted", F.when(F.col("full"), F.col("room")).otherwise(spare * F.col("weight") / open_weight)
        ).select(*(F.col(c).alias(f"_{c}") for c in node), "allotted")
        same = reduce(Column.__and__, (budget[c].eqNullSafe(nodes[f"_{c}"]) for c in node))
        budget = budget.join(nodes, same).select(*levels, "tokens", "limit", F.col("allotted").alias("share"))
    return budget.select(*levels, "tokens", F.floor(F.col("share") + 0.5).alias("budget"))


def mix(
    df: DataFrame,
    levels: dict[str, Column],
    key: str,
    tokens: Column,
    weights: dict[tuple[str, ...], float],
    total: int | None = None,
    max_epochs: int = 4,
    seed: int = 0,
) -> DataFrame:
    """The rows that fill the budget, with ``mix_epoch``, the pass over its source that a row comes from.

    ``levels`` gives the columns of the tree from the root down; ``tokens`` is a row's size, at least 1. Without ``total``, the
    budget is as large as the input. Null levels are nodes of their own, named
    ``""`` in ``weights``. A row is taken once for each epoch, so rows repeat where a source is
    small for its weight. The order within a leaf hashes ``key``; rows that share a key stand next to
    each other in an order of their content's hash. An existing column ``mix_epoch`` is replaced.
    """
    names = [f"mix_level_{i}" for i in range(len(levels))]
    place = F.xxhash64(F.lit(seed), F.col(key).cast("string"))
    # The input's columns travel together, so that their names can't clash with those used here.
    kept = [c for c in df.columns if c.lower() != "mix_epoch"]
    rows = df.select(
        F.struct(*kept).alias("row"),
        *(F.coalesce(c.cast("string"), F.lit("")).alias(n) for n, c in zip(names, levels.values())),
        F.greatest(tokens.cast("long"), F.lit(1)).alias("mix_tokens"),
        place.alias("mix_place"),
    ).withColumn("mix_slice", F.pmod("mix_place", F.lit(SLICES)))
    slices = materialize(
        rows.groupBy(*names, "mix_slice").agg(F.sum("mix_tokens").alias("slice_tokens")), "leaf-slices"
    )
    leaves = slices.groupBy(*names).agg(F.sum("slice_tokens").cast("double").alias("tokens"))
    if total is None:
        total = slices.agg(F.sum("slice_tokens")).first()[0] or 0
    budgets = leaf_budgets(leaves, names, weights, F.lit(float(total)), max_epochs)
    so_far = Window.partitionBy(*names).orderBy("mix_slice")
    # The slice in which the last, partial epoch ends, and what is left of the budget there.
    upto = slices.withColumn("upto", F.sum("slice_tokens").over(so_far)).join(budgets, names)
    partial = F.col("budget") % F.col("tokens")
    ends = materialize(
        upto.groupBy(*names).agg(
            F.first(F.floor(F.col("budget") / F.col("tokens"))).cast("int").alias("whole_epochs"),
            F.min(F.when(F.col("upto") > partial, F.col("mix_slice"))).alias("last_slice"),
            F.min(F.when(F.col("upto") > partial, partial - F.col("upto") + F.col("slice_tokens"))).alias("rest"),
        ),
        "leaf-budgets",
    )
    if ends.count() <= BROADCAST_LEAVES:
        ends = F.broadcast(ends)
    given = rows.join(ends, names)
    epochs = F.col("whole_epochs") + (F.col("mix_slice") < F.col("last_slice")).cast("int")
    sure = given.where(epochs > 0).withColumn("mix_epoch", F.explode(F.sequence(F.lit(0), epochs - 1)))
    in_order = Window.partitionBy(*names).orderBy("mix_place", F.col("row")[key], F.xxhash64("row"))
    cut = (
        given.where("mix_slice = last_slice")
        .withColumn("mix_upto", F.sum("mix_tokens").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
        .where(F.col("mix_upto") <= F.col("rest"))
        .withColumn("mix_epoch", F.col("whole_epochs"))
    )
    columns = ["row.*", "mix_epoch"]
    return sure.select(columns).unionByName(cut.select(columns))
