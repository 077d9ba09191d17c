"""Queries over stored partial results: partial follower sets and partial word counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hoptally.operators.relational import row_distinct_size, set_size as _set_size
from hoptally.operators.relational import sum_by_key as _sum_by_key
from hoptally.operators.relational import top_k as _top_k
from hoptally.operators.relational import union_sets as _union_sets
from hoptally.sources import read_table


def adjacency_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored partial set row exactly as stored, read with the declared schema."""
    return read_table(spark, tables_dir, "partial_sets").select("set_id", "user_id", "followers", "task")


def union_sets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One merged, sorted member set per user of the stored partial sets."""
    return _union_sets(read_table(spark, tables_dir, "partial_sets"), "user_id", "followers", "members")


def set_size(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Size of each user's merged stored set."""
    return _set_size(read_table(spark, tables_dir, "partial_sets"), "user_id", "followers", "size")


def stored_row_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct non-null members of each stored row, before merging."""
    return read_table(spark, tables_dir, "partial_sets").select(
        "set_id", "user_id", row_distinct_size("followers").alias("size")
    )


def sum_by_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored partial word counts merged into one 64-bit total per word."""
    return _sum_by_key(read_table(spark, tables_dir, "partial_counts"), "word", "n", "total")


def top_k(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The k words of highest merged count, emitted smallest total first (rank k first)."""
    totals = _sum_by_key(read_table(spark, tables_dir, "partial_counts"), "word", "n", "total")
    return _top_k(totals, "word", "total", k).orderBy(F.col("rank").desc())


# Reference SQL (DuckDB) over the stored tables registered as views, stating each result exactly.

STORED_SETS_SQL = "SELECT set_id, user_id, followers, task FROM partial_sets"

_MEMBERS_SQL = """
WITH m AS (
  SELECT DISTINCT user_id, member FROM (
    SELECT user_id, unnest(followers) AS member FROM partial_sets
  ) WHERE member IS NOT NULL
)"""

MERGED_SETS_SQL = _MEMBERS_SQL + """
SELECT user_id, list_sort(list(member)) AS members FROM m GROUP BY user_id"""

MERGED_SET_SIZES_SQL = _MEMBERS_SQL + "\nSELECT user_id, count(*) AS size FROM m GROUP BY user_id"

TOP_MERGED_SETS_SQL = _MEMBERS_SQL + """
SELECT * FROM (
  SELECT user_id, count(*) AS size, CAST(row_number() OVER (ORDER BY count(*) DESC, user_id) AS INTEGER) AS rank
  FROM m GROUP BY user_id
) WHERE rank <= 10"""

STORED_ROW_SIZES_SQL = """
SELECT set_id, user_id,
       coalesce(len(list_distinct(list_filter(followers, lambda x: x IS NOT NULL))), 0) AS size
FROM partial_sets"""

WORD_TOTALS_SQL = """
SELECT word, CAST(coalesce(sum(n), 0) AS BIGINT) AS total FROM partial_counts GROUP BY word"""

TOP_WORD_TOTALS_SQL = """
SELECT * FROM (
  SELECT word, CAST(coalesce(sum(n), 0) AS BIGINT) AS total,
         CAST(row_number() OVER (ORDER BY coalesce(sum(n), 0) DESC, word) AS INTEGER) AS rank
  FROM partial_counts GROUP BY word
) WHERE rank <= 10 ORDER BY rank DESC"""
