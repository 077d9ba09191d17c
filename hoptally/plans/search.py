"""The search index of the stored corpus lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hoptally.operators import search_index
from hoptally.sources import fresh_dir, read_table


def corpus_index_job(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Build the positional index of the corpus, store it at ``path`` and read it back."""
    path = path or fresh_dir(spark, "corpus-index")
    search_index.store_index(search_index.build_index(read_table(spark, tables_dir, "corpus_lines")), path)
    return search_index.read_index(spark, path)


# Reference SQL (DuckDB) over the stored tables registered as views, stating the result exactly.

CORPUS_INDEX_SQL = r"""
WITH t AS (
  SELECT file_path, line_no, line_id, regexp_extract_all(value, '[^ \t\n\r\f]+') AS words
  FROM corpus_lines WHERE value IS NOT NULL
),
s AS (
  SELECT *, coalesce(sum(len(words)) OVER (
    PARTITION BY file_path ORDER BY line_no, line_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
  ), 0) AS start FROM t
),
w AS (SELECT file_path, start, unnest(words) AS word, generate_subscripts(words, 1) AS nth FROM s)
SELECT word, file_path, list((start + nth)::BIGINT ORDER BY start + nth) AS positions FROM w GROUP BY 1, 2"""
