"""Queries that store results and read them back, checking the sinks end to end.

Outputs go to fresh folders under the session's shared folder, which stay in
place so the returned lazy DataFrames can be read at any later time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hoptally.operators import graph as G
from hoptally.operators import text as X
from hoptally.operators.relational import top_k
from hoptally.plans import jobs
from hoptally.sources import (
    REFUSE_EXISTING,
    REPLACE,
    fresh_dir,
    read_parquet,
    read_table,
    read_tsv,
    table_path,
    write_parquet,
    write_tsv,
)
from hoptally.sources.sinks import SET_TABLE


def tsv_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Corpus word counts written as ``word<TAB>count`` text and read back as raw lines."""
    out = fresh_dir(spark, "word-counts-tsv")
    write_tsv(X.word_count(read_table(spark, tables_dir, "corpus_lines")), "word", "word_count", out, REFUSE_EXISTING)
    return spark.read.text(out).withColumnRenamed("value", "line")


def adjacency_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Follower sets stored as a typed Parquet table (replacing any earlier one) and read back."""
    out = fresh_dir(spark, "follower-sets")
    write_parquet(G.follower_sets(read_table(spark, tables_dir, "follow_edges")), out, REPLACE)
    return read_parquet(spark, out, SET_TABLE)


def overwrite_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All word counts written to a folder, then replaced there by the top 10; read back."""
    out = fresh_dir(spark, "word-counts-replaced")
    counts = X.word_count(read_table(spark, tables_dir, "corpus_lines"))
    write_tsv(counts, "word", "word_count", out, REFUSE_EXISTING)
    write_tsv(top_k(counts, "word", "word_count", 10), "word", "word_count", out, REPLACE)
    return read_tsv(spark, out, "word", "word_count")


def merge_stored_sets_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored partial sets merged per user into a Parquet table, read back."""
    return jobs.merge_stored_sets_job(
        spark, table_path(tables_dir, "partial_sets"), fresh_dir(spark, "merged-sets")
    )


def rank_stored_sets_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten users of largest merged stored set, written as text and read back ranked."""
    return jobs.rank_stored_sets_job(
        spark, table_path(tables_dir, "partial_sets"), fresh_dir(spark, "set-ranking")
    )


def edge_list_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored edge-list lines ingested into an edge table (with a reject folder), read back."""
    base = fresh_dir(spark, "edge-ingest")
    report = jobs.edge_list_ingest(
        spark, read_table(spark, tables_dir, "follow_lines"), f"{base}/edges", f"{base}/rejects"
    )
    return spark.read.parquet(report.edges_path)



# Reference SQL (DuckDB) over the stored tables registered as views, stating each result exactly.

WORD_COUNT_LINES_SQL = """
WITH t AS (
  SELECT list_filter(regexp_split_to_array(value, '[ \\t\\n\\r\\f]+'), lambda x: x <> '') AS words
  FROM corpus_lines WHERE value IS NOT NULL
)
SELECT word || chr(9) || CAST(count(*) AS VARCHAR) AS line FROM (SELECT unnest(words) AS word FROM t) GROUP BY word"""

TOP_WORD_COUNTS_SQL = """
WITH t AS (
  SELECT list_filter(regexp_split_to_array(value, '[ \\t\\n\\r\\f]+'), lambda x: x <> '') AS words
  FROM corpus_lines WHERE value IS NOT NULL
)
SELECT word, count(*) AS word_count FROM (SELECT unnest(words) AS word FROM t)
GROUP BY word ORDER BY word_count DESC, word LIMIT 10"""
