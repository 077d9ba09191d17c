"""Keyed sums, set unions, set sizes, top-k rankings and ordered numbering.

All aggregates run partial-then-final, so a key that holds a large share of
the rows is combined inside each map task before the shuffle. Set unions
de-duplicate ``(key, member)`` pairs on both columns first, which spreads a
large set over many tasks, and only then gather each key's members.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hoptally.sources.workspace import shared_dir


def sum_by_key(df: DataFrame, key: str, value: str, out: str = "total") -> DataFrame:
    """One row per distinct ``key``: ``out`` = sum of non-null ``value`` (0 when all are null), bigint."""
    return df.groupBy(key).agg(
        F.coalesce(F.sum(F.col(value).cast("bigint")), F.lit(0).cast("bigint")).alias(out)
    )


def set_members(df: DataFrame, key: str, array_col: str, member: str = "member") -> DataFrame:
    """Distinct ``(key, member)`` pairs of a set-valued column; null arrays and null members add nothing."""
    return (
        df.select(key, F.explode(array_col).alias(member))
        .where(F.col(member).isNotNull())
        .distinct()
    )


def gather_sorted(pairs: DataFrame, key: str, member: str, out: str) -> DataFrame:
    """Collect distinct ``(key, member)`` pairs into one byte-ordered array per key."""
    return pairs.groupBy(key).agg(F.sort_array(F.collect_list(member)).alias(out))


def union_sets(df: DataFrame, key: str, array_col: str, out: str = "members") -> DataFrame:
    """Union of all of a key's arrays, distinct and sorted; keys with no member get no row."""
    return gather_sorted(set_members(df, key, array_col, "_m"), key, "_m", out)


def set_size(df: DataFrame, key: str, array_col: str, out: str = "size") -> DataFrame:
    """Number of distinct non-null members over all of a key's arrays, without building the sets."""
    return set_members(df, key, array_col, "_m").groupBy(key).agg(F.count(F.lit(1)).alias(out))


def row_distinct_size(array_col: str) -> F.Column:
    """Distinct non-null members of one array value; 0 for null or empty arrays."""
    members = F.array_compact(F.array_distinct(F.coalesce(F.col(array_col), F.array().cast("array<string>"))))
    return F.size(members).cast("bigint")


def top_k(df: DataFrame, key: str, score: str, k: int = 10, rank: str = "rank") -> DataFrame:
    """The ``k`` rows of highest ``score``, ties by ``key`` bytes ascending, with ``rank`` 1..k.

    The limit plans as a per-partition top-k followed by one merge of at most
    ``k`` rows per partition; the rank is numbered over those ``k`` rows only.
    """
    best = df.orderBy(F.col(score).desc(), F.col(key).asc()).limit(k)
    order = Window.orderBy(F.col(score).desc(), F.col(key).asc())
    return best.withColumn(rank, F.row_number().over(order).cast("int"))


def ascending(ranked: DataFrame, rank: str = "rank") -> DataFrame:
    """A ranking emitted smallest score first: rank k first, rank 1 last."""
    return ranked.orderBy(F.col(rank).desc())


def top_k_per_group(
    df: DataFrame, group: list[str], key: str, score: str, k: int = 10, rank: str = "rank"
) -> DataFrame:
    """Per group, the ``k`` rows of highest ``score``, ties by ``key`` ascending, ranked 1..k.

    A ``row_number() <= k`` filter plans with a partial group limit before
    the shuffle, so no group sends more than ``k`` rows per map task.
    """
    w = Window.partitionBy(*group).orderBy(F.col(score).desc(), F.col(key).asc())
    return df.withColumn(rank, F.row_number().over(w).cast("int")).where(F.col(rank) <= k)


def number_in_order(df: DataFrame, key: str, position: str = "position") -> DataFrame:
    """Every row with its 1-based ``position`` in ascending byte order of ``key``.

    The sort range-partitions the rows; the sorted rows are checkpointed to
    the shared folder so positions are read from one fixed copy, then each
    partition's offset comes from a prefix sum over one row per partition.
    No task ever holds more than one sorted partition.
    """
    shared_dir(df.sparkSession)
    numbered = (
        df.orderBy(F.col(key).asc())
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_row", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    sizes = numbered.groupBy("_part").agg(
        F.count(F.lit(1)).alias("_n"), F.min("_row").alias("_first")
    )
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    offsets = sizes.select(
        "_part", "_first", (F.sum("_n").over(before) - F.col("_n")).alias("_offset")
    )
    return numbered.join(F.broadcast(offsets), "_part").select(
        *[c for c in df.columns],
        (F.col("_row") - F.col("_first") + F.col("_offset") + 1).alias(position),
    )
