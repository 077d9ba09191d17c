"""Approximate operators with bounded memory: distinct counts, reach estimates, quantiles, heavy hitters.

* Distinct tokens: a HyperLogLog sketch whose registers, and the estimate
  read from them, depend only on the set of values: it is the same however
  the input is ordered or partitioned.
* Reach estimates: one theta sketch of F(v) per user, unioned per user over
  its own followers' sketches. Memory per user is bounded by the sketch size
  and small sets are counted exactly; no pair table is built.
* Heavy hitters: a Misra-Gries summary per task of at most ``counters``
  words, merged by summing. Every estimate undercounts by at most
  T / (counters + 1) for T token occurrences.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hoptally.operators.edges import distinct_edge_pairs
from hoptally.operators.relational import top_k

# log2 of theta sketch nominal entries: sets up to 4096 members are exact, larger ones ~1.6% error.
THETA_LG_ENTRIES = 12
# Largest relative standard error of distinct counts.
DISTINCT_ERROR = 0.01
# Misra-Gries counters per task: estimates within T/4097 of the exact count.
HEAVY_HITTER_COUNTERS = 4096


def approx_distinct(values: DataFrame, column: str) -> DataFrame:
    """One row, ``estimate``: HyperLogLog estimate of the distinct non-null values of ``column``."""
    return values.agg(
        F.approx_count_distinct(column, DISTINCT_ERROR).cast("double").alias("estimate")
    )


def approx_reach_counts(edges: DataFrame) -> DataFrame:
    """``user_id, reach_estimate`` for every user with a follower, from unioned theta sketches."""
    d = distinct_edge_pairs(edges)
    own = d.groupBy(F.col("user_id").alias("v")).agg(
        F.theta_sketch_agg("follower_id", THETA_LG_ENTRIES).alias("sketch")
    )
    # u receives F(v) for every follower v of u, and its own F(u).
    handed = d.select("user_id", F.col("follower_id").alias("v")).join(own, "v")
    mine = own.select(F.col("v").alias("user_id"), "sketch")
    return (
        handed.select("user_id", "sketch")
        .unionByName(mine)
        .groupBy("user_id")
        .agg(F.theta_union_agg("sketch", THETA_LG_ENTRIES).alias("sketch"))
        .select("user_id", F.theta_sketch_estimate("sketch").cast("double").alias("reach_estimate"))
    )


def approx_top_reach(edges: DataFrame, k: int = 10) -> DataFrame:
    """``user_id, reach_estimate, rank``: the k users of largest estimated reach."""
    return top_k(approx_reach_counts(edges), "user_id", "reach_estimate", k).select(
        "user_id", "reach_estimate", "rank"
    )


def quantiles(values: DataFrame, column: str, qs: list[float], accuracy: int = 100_000) -> DataFrame:
    """``q, <column>_at``: approximate quantiles (values of the data); q = 1.0 is the exact maximum."""
    approx = values.agg(F.percentile_approx(column, [q for q in qs if q < 1.0], accuracy).alias("v"), F.max(column).alias("mx"))
    inner = [q for q in qs if q < 1.0]
    rows = [F.struct(F.lit(q).alias("q"), F.col("v").getItem(i).alias("at")) for i, q in enumerate(inner)]
    if any(q >= 1.0 for q in qs):
        rows.append(F.struct(F.lit(1.0).alias("q"), F.col("mx").alias("at")))
    return approx.select(F.inline(F.array(*rows)))


def _misra_gries(counters: int):
    def summarise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        summary = pd.Series(dtype="int64")
        for batch in batches:
            counts = batch["word"].value_counts()
            summary = summary.add(counts, fill_value=0).astype("int64")
            if len(summary) > counters:
                cut = summary.nlargest(counters + 1).iloc[-1]
                summary = summary[summary > cut] - cut
        yield pd.DataFrame({"word": summary.index.astype(object), "n": summary.values.astype("int64")})

    return summarise


def heavy_hitters(words: DataFrame, counters: int = HEAVY_HITTER_COUNTERS) -> DataFrame:
    """``word, count_estimate``: summed per-task Misra-Gries summaries of a ``word`` column.

    Each task keeps at most ``counters`` words. An estimate never exceeds the
    exact count and falls short of it by at most T / (counters + 1).
    """
    summaries = words.select("word").mapInPandas(_misra_gries(counters), "word string, n long")
    return summaries.groupBy("word").agg(F.sum("n").cast("bigint").alias("count_estimate"))
