"""Approximate queries: reach estimates, reach quantiles, distinct tokens and top words."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hoptally.operators import graph as G
from hoptally.operators import sketches as S
from hoptally.operators import text as X
from hoptally.operators.relational import top_k
from hoptally.sources import read_table

# Quantile levels reported for planning reach jobs.
REACH_QUANTILES = [0.5, 0.9, 0.99, 0.999, 1.0]


def _edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "follow_edges").select("user_id", "follower_id")


def approx_reach_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every user's reach size estimated from bounded-size sketches."""
    return S.approx_reach_counts(_edges(spark, tables_dir))


def approx_top_reach(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The k users of largest estimated reach."""
    return S.approx_top_reach(_edges(spark, tables_dir), k)


def approx_reach_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate quantiles of exact reach sizes over users, the top one exact."""
    reach = G.reach_counts(_edges(spark, tables_dir))
    return S.quantiles(reach, "reach", REACH_QUANTILES).select(
        F.col("q").cast("double").alias("q"), F.col("at").cast("bigint").alias("reach_at")
    )


def approx_distinct_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated number of distinct corpus tokens."""
    words = X.words(read_table(spark, tables_dir, "corpus_lines"))
    return S.approx_distinct(words, "word").withColumnRenamed("estimate", "distinct_tokens_estimate")


def approx_top_words(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The k most frequent tokens from bounded per-task summaries."""
    words = X.words(read_table(spark, tables_dir, "corpus_lines"))
    return top_k(S.heavy_hitters(words), "word", "count_estimate", k)
