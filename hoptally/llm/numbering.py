"""Gapless numbering of rows within integer groups, without gathering any group."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hoptally.sources.workspace import materialize


def unused_name(df: DataFrame, name: str) -> str:
    """``name``, lengthened until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def _nth_in_run(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each element's 0-based occurrence number, with the distinct keys and their counts."""
    order = np.argsort(keys, kind="stable")
    distinct, starts, counts = np.unique(keys[order], return_index=True, return_counts=True)
    nth = np.empty(len(keys), np.int64)
    nth[order] = np.arange(len(keys)) - np.repeat(starts, counts)
    return nth, distinct, counts


def number_in_groups(df: DataFrame, group: str, position: str) -> DataFrame:
    """``df`` with ``position``: 0, 1, 2, ... without gaps among the rows of each ``group``.

    ``group`` is a non-null integer column. An existing column named ``position`` is replaced. Every task numbers the rows it
    streams, group by group; the numbered rows are stored once, and each
    task's offset is a prefix sum over one row per task and group. A group of
    any size stays spread over the tasks that read it.
    """
    task_id, nth_in_task = unused_name(df, "_task"), unused_name(df, "_nth")

    # Only the groups go to Python; the other columns may be large.
    def count_up(groups: Iterator[pd.Series]) -> Iterator[pd.Series]:
        seen = {}
        for keys in groups:
            nth, distinct, counts = _nth_in_run(keys.to_numpy())
            before = np.array([seen.get(k, 0) for k in distinct.tolist()], np.int64)
            if len(keys):
                nth += before[np.searchsorted(distinct, keys.to_numpy())]
            seen.update(zip(distinct.tolist(), (before + counts).tolist()))
            yield pd.Series(nth)

    nth = F.pandas_udf(count_up, "long").asNondeterministic()
    numbered = materialize(
        df.select("*", F.spark_partition_id().alias(task_id), nth(F.col(group)).alias(nth_in_task)), "numbered-rows"
    )
    sizes = numbered.groupBy(group, task_id).agg((F.max(nth_in_task) + 1).alias("rows_here"))
    before = Window.partitionBy(group).orderBy(task_id).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        F.col(group).alias("in_group"),
        F.col(task_id).alias("by_task"),
        F.coalesce(F.sum("rows_here").over(before), F.lit(0)).alias("rows_before"),
    )
    # Stored, so that Spark knows their size and sends them to all tasks while they are few; then no rows are shuffled.
    offsets = materialize(offsets, "row-offsets")
    same = (numbered[group] == offsets["in_group"]) & (numbered[task_id] == offsets["by_task"])
    return numbered.join(offsets, same).select(
        *(numbered[c] for c in df.columns if c.lower() != position.lower()),
        (numbered[nth_in_task] + offsets["rows_before"]).alias(position),
    )


def one_of_each(df: DataFrame, key: str, largest: bool, groups_by: Callable[[DataFrame, str], DataFrame]) -> DataFrame:
    """One row of ``df`` for each group: that of the largest or smallest ``key``, null last, and any one of those that share it.

    Keys may repeat, so rows are stored with numbers of their own. ``groups_by`` takes
    these rows and the name of their number, and returns it with the ``group`` of each row.
    """
    number = unused_name(df, "row")
    rows = materialize(df.withColumn(number, F.monotonically_increasing_id()), "numbered-documents")
    groups = groups_by(rows, number).select(F.col(number).alias("number"), "group")
    known = F.col("key").isNotNull() if largest else F.col("key").isNull()
    best = (F.max if largest else F.min)(F.struct(known, "key", "number"))["number"]
    chosen = (
        groups.join(rows.select(F.col(number).alias("number"), F.col(key).alias("key")), "number")
        .groupBy("group")
        .agg(best.alias("chosen"))
    )
    return rows.join(chosen, rows[number] == chosen["chosen"], "left_semi").drop(number)


def repeats(df: DataFrame, key: str) -> bool:
    """Whether any two rows share a ``key``."""
    return not df.groupBy(key).count().where("count > 1").isEmpty()
