"""Corpus queries over stored corpus lines, and edge-list line checks.

Each function takes a session and the folder holding the stored tables and
returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hoptally.functions import edge_fields, line_pieces
from hoptally.operators import edges as E
from hoptally.operators import associations as A
from hoptally.operators import text as X
from hoptally.operators.relational import ascending, number_in_order, top_k
from hoptally.sources import (
    REPLACE, fresh_dir, read_parquet, read_table, read_tsv, write_parquet, write_tsv,
)


def _corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "corpus_lines")


def word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token frequencies of the whole corpus."""
    return X.word_count(_corpus(spark, tables_dir))


def word_count_per_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token frequencies within each corpus file."""
    return X.word_count_per_file(_corpus(spark, tables_dir))


def word_counts_by_collection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token frequencies per collection plus corpus totals (collection null)."""
    return X.word_counts_by_collection(_corpus(spark, tables_dir))


def word_bigram_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Frequencies of adjacent token pairs within each corpus line."""
    return X.bigram_counts(_corpus(spark, tables_dir))


def word_associations(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """The words that most keep each corpus word company, beyond what chance explains."""
    return A.word_associations(_corpus(spark, tables_dir), k)


def top_words_by_collection(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Each corpus collection's k most frequent tokens."""
    return X.top_words_by_collection(_corpus(spark, tables_dir), k)


def word_document_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per token, the number of files holding it and its total count."""
    return X.word_document_counts(_corpus(spark, tables_dir))


def top_words(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The k most frequent tokens, written as ``word<TAB>count`` lines, smallest count first, and read back."""
    folder = fresh_dir(spark, "top-words")
    top = X.top_words(_corpus(spark, tables_dir), k)
    write_tsv(top.repartition(1).sortWithinPartitions(F.desc("rank")), "word", "word_count", folder)
    return ascending(top_k(read_tsv(spark, folder, "word", "word_count"), "word", "word_count", k))


def file_keywords(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Each file's k most distinguishing tokens: frequent in the file, found in few others."""
    return X.file_keywords(_corpus(spark, tables_dir), k)


def top_words_per_file(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Each file's k most frequent tokens."""
    return X.top_words_per_file(_corpus(spark, tables_dir), k)


def corpus_token_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines, null lines, token occurrences and distinct tokens of the corpus."""
    return X.corpus_token_stats(_corpus(spark, tables_dir))


def merged_word_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fresh corpus counts added to stored partial counts, stored as a table and read back."""
    folder = fresh_dir(spark, "word-totals")
    return store_word_totals(spark, tables_dir, folder)


def store_word_totals(spark: SparkSession, tables_dir: str, path: str) -> DataFrame:
    """Merge corpus and stored counts into the table at ``path``, replacing an earlier one; returns its rows."""
    totals = X.merged_word_totals(_corpus(spark, tables_dir), read_table(spark, tables_dir, "partial_counts"))
    write_parquet(totals, path, REPLACE)
    return read_parquet(spark, path, totals.schema)


def repeated_corpus_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Boilerplate line texts found in at least two corpus files."""
    return X.repeated_lines(_corpus(spark, tables_dir))


def split_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Corpus values expanded into their non-empty lines."""
    return X.split_lines(_corpus(spark, tables_dir))


def tokenize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per token occurrence, numbered within each value."""
    return X.tokenize(_corpus(spark, tables_dir))


def sort_by_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Corpus word counts with their position in byte order of the word."""
    return number_in_order(X.word_count(_corpus(spark, tables_dir)), "word", "position")


def parse_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Edge pieces of the stored edge-list lines."""
    return E.parse_edges(read_table(spark, tables_dir, "follow_lines"))


def malformed_edge_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every edge-list value or piece that yields no edge, with the reason."""
    return E.rejected_pieces(read_table(spark, tables_dir, "follow_lines"))


def edge_file_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per edge-list file: lines, null lines, edge pieces and rejected pieces.

    Pieces are classified inside each row with array functions, so the whole
    report is one partial-then-final aggregation with no explode or join.
    """
    lines = read_table(spark, tables_dir, "follow_lines")
    pieces = F.coalesce(line_pieces("value"), F.array().cast("array<string>"))
    edge_count = F.size(F.filter(pieces, lambda p: F.size(edge_fields(p)) == 2))
    return lines.groupBy("file_path").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("value").isNull()).alias("null_lines"),
        F.sum(edge_count).cast("bigint").alias("edges"),
        F.sum(F.size(pieces) - edge_count).cast("bigint").alias("rejected"),
    )


# Reference SQL (DuckDB) over the stored tables registered as views, stating each result exactly.
# Tokens split at runs of space, tab, line feed, carriage return and form feed.

_TOKENS_SQL = """
WITH t AS (
  SELECT line_id, file_path,
         list_filter(regexp_split_to_array(value, '[ \\t\\n\\r\\f]+'), lambda x: x <> '') AS words
  FROM corpus_lines WHERE value IS NOT NULL
),
w AS (SELECT line_id, file_path, unnest(words) AS word FROM t)"""

WORD_COUNT_SQL = _TOKENS_SQL + "\nSELECT word, count(*) AS word_count FROM w GROUP BY word"

WORD_COUNT_PER_FILE_SQL = _TOKENS_SQL + """
SELECT file_path, word, count(*) AS word_count FROM w GROUP BY file_path, word"""

WORD_COUNTS_BY_COLLECTION_SQL = _TOKENS_SQL + """,
wc AS (
  SELECT CASE WHEN len(string_split(file_path, '/')) >= 3 THEN string_split(file_path, '/')[2] ELSE '' END
         AS collection, word
  FROM w
)
SELECT collection, word, count(*) AS word_count FROM wc GROUP BY collection, word
UNION ALL
SELECT NULL, word, count(*) FROM wc GROUP BY word"""

WORD_BIGRAM_COUNTS_SQL = """
WITH t AS (
  SELECT list_filter(regexp_split_to_array(value, '[ \\t\\n\\r\\f]+'), lambda x: x <> '') AS words
  FROM corpus_lines WHERE value IS NOT NULL
),
p AS (SELECT words, unnest(generate_series(1, len(words) - 1)) AS i FROM t)
SELECT words[i] AS first, words[i + 1] AS second, count(*) AS pair_count FROM p GROUP BY 1, 2"""

TOP_WORDS_BY_COLLECTION_SQL = _TOKENS_SQL + """
SELECT * FROM (
  SELECT collection, word, count(*) AS word_count,
         CAST(row_number() OVER (PARTITION BY collection ORDER BY count(*) DESC, word) AS INTEGER) AS rank
  FROM (
    SELECT CASE WHEN len(string_split(file_path, '/')) >= 3 THEN string_split(file_path, '/')[2] ELSE '' END
           AS collection, word
    FROM w
  ) GROUP BY collection, word
) WHERE rank <= 10"""

WORD_DOCUMENT_COUNTS_SQL = _TOKENS_SQL + """
SELECT word, count(DISTINCT file_path) AS files, count(*) AS occurrences FROM w GROUP BY word"""

TOP_WORDS_SQL = _TOKENS_SQL + """
SELECT * FROM (
  SELECT word, count(*) AS word_count,
         CAST(row_number() OVER (ORDER BY count(*) DESC, word) AS INTEGER) AS rank
  FROM w GROUP BY word
) WHERE rank <= 10 ORDER BY rank DESC"""

TOP_WORDS_PER_FILE_SQL = _TOKENS_SQL + """
SELECT * FROM (
  SELECT file_path, word, count(*) AS word_count,
         CAST(row_number() OVER (PARTITION BY file_path ORDER BY count(*) DESC, word) AS INTEGER) AS rank
  FROM w GROUP BY file_path, word
) WHERE rank <= 10"""

CORPUS_TOKEN_STATS_SQL = _TOKENS_SQL + """
SELECT (SELECT count(value) FROM corpus_lines) AS lines,
       (SELECT count(*) FROM corpus_lines WHERE value IS NULL) AS null_lines,
       (SELECT count(*) FROM w) AS tokens,
       (SELECT count(DISTINCT word) FROM w) AS distinct_tokens"""

MERGED_WORD_TOTALS_SQL = _TOKENS_SQL + """
SELECT word, CAST(sum(n) AS BIGINT) AS total FROM (
  SELECT word, 1 AS n FROM w
  UNION ALL
  SELECT word, coalesce(n, 0) FROM partial_counts
) GROUP BY word"""

REPEATED_CORPUS_LINES_SQL = """
SELECT value, count(DISTINCT file_path) AS files, count(*) AS occurrences
FROM corpus_lines
WHERE regexp_matches(value, '[^\\t\\n\\x0B\\f\\r \\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}]')
GROUP BY value HAVING count(DISTINCT file_path) >= 2"""

SPLIT_LINES_SQL = """
WITH s AS (
  SELECT line_id, list_filter(string_split(value, chr(10)), lambda x: x <> '') AS pieces
  FROM corpus_lines WHERE value IS NOT NULL
)
SELECT line_id, CAST(unnest(range(1, len(pieces) + 1)) AS INTEGER) AS piece_no, unnest(pieces) AS line
FROM s"""

TOKENS_SQL = """
WITH t AS (
  SELECT line_id, list_filter(regexp_split_to_array(value, '[ \\t\\n\\r\\f]+'), lambda x: x <> '') AS words
  FROM corpus_lines WHERE value IS NOT NULL
)
SELECT line_id, CAST(unnest(range(1, len(words) + 1)) AS INTEGER) AS token_no, unnest(words) AS word
FROM t"""

WORDS_IN_ORDER_SQL = _TOKENS_SQL + """
SELECT word, count(*) AS word_count, row_number() OVER (ORDER BY word) AS position
FROM w GROUP BY word"""

# Edge-list pieces: cut at line feeds, trailing whitespace (space, tab, line feed, vertical tab,
# form feed, carriage return) removed, split at whitespace runs.
_PIECES_SQL = """
WITH s AS (
  SELECT line_id, file_path, value, list_filter(string_split(value, chr(10)), lambda x: x <> '') AS pieces
  FROM follow_lines
),
pc AS (
  SELECT line_id, file_path, CAST(unnest(range(1, len(pieces) + 1)) AS INTEGER) AS piece_no,
         unnest(pieces) AS piece
  FROM s WHERE value IS NOT NULL
),
f AS (
  SELECT *, regexp_replace(piece, '[ \\t\\n\\x0B\\f\\r]+$', '') AS stripped FROM pc
),
fl AS (
  SELECT *, CASE WHEN stripped = '' THEN []
                 ELSE regexp_split_to_array(stripped, '[ \\t\\n\\x0B\\f\\r]+') END AS fields
  FROM f
)"""

EDGE_PIECES_SQL = _PIECES_SQL + """
SELECT line_id, piece_no, fields[1] AS user_id, fields[2] AS follower_id FROM fl WHERE len(fields) = 2"""

REJECTED_PIECES_SQL = _PIECES_SQL + """
SELECT line_id, 0 AS piece_no, value AS piece, CASE WHEN value IS NULL THEN 'null' ELSE 'empty' END AS reason
FROM s WHERE value IS NULL OR len(pieces) = 0
UNION ALL
SELECT line_id, piece_no, piece, CASE WHEN len(fields) < 2 THEN 'too_few_fields' ELSE 'too_many_fields' END
FROM fl WHERE len(fields) <> 2"""

EDGE_FILE_STATS_SQL = _PIECES_SQL + """
SELECT l.file_path, l.lines, l.null_lines, coalesce(p.edges, 0) AS edges, coalesce(p.rejected, 0) AS rejected
FROM (SELECT file_path, count(*) AS lines, count(*) FILTER (WHERE value IS NULL) AS null_lines
      FROM follow_lines GROUP BY file_path) l
LEFT JOIN (SELECT file_path, count(*) FILTER (WHERE len(fields) = 2) AS edges,
                  count(*) FILTER (WHERE len(fields) <> 2) AS rejected
           FROM fl GROUP BY file_path) p USING (file_path)"""

FILE_KEYWORDS_SQL = """
WITH t AS (
  SELECT file_path, list_filter(regexp_split_to_array(value, '[ \\t\\n\\r\\f]+'), lambda x: x <> '') AS words
  FROM corpus_lines WHERE value IS NOT NULL
),
c AS (SELECT file_path, word, count(*) AS word_count FROM (SELECT file_path, unnest(words) AS word FROM t) GROUP BY ALL),
w AS (
  SELECT *, count(*) OVER (PARTITION BY word) AS files,
    round(word_count * ln((SELECT count(DISTINCT file_path) FROM c) / count(*) OVER (PARTITION BY word)), 6) AS weight
  FROM c
)
SELECT file_path, CAST(row_number() OVER (PARTITION BY file_path ORDER BY weight DESC, word) AS INTEGER) AS rank,
  word, word_count, files, weight
FROM w QUALIFY rank <= 10"""

WORD_ASSOCIATIONS_SQL = """
WITH t AS (
  SELECT line_id, regexp_extract_all(value, '[^ \\t\\n\\r\\f]+') AS w FROM corpus_lines WHERE value IS NOT NULL
),
o AS (SELECT line_id, unnest(w) AS word, generate_subscripts(w, 1) AS place FROM t),
near AS (
  SELECT x.word, y.word AS associate, count(*) AS near_count
  FROM o x JOIN (SELECT line_id, word, place, unnest([-5, -4, -3, -2, -1, 1, 2, 3, 4, 5]) AS away FROM o) y
    ON x.line_id = y.line_id AND x.place = y.place + y.away
  GROUP BY ALL
),
r AS (SELECT word, sum(near_count)::DOUBLE AS total FROM near GROUP BY 1),
s AS (
  SELECT n.*, round((near_count - a.total * b.total / (SELECT sum(total) FROM r)) / sqrt(near_count), 6) AS strength
  FROM near n JOIN r a USING (word) JOIN r b ON b.word = associate WHERE n.word <> associate
)
SELECT word, row_number() OVER (PARTITION BY word ORDER BY strength DESC, associate) AS rank, associate, near_count, strength
FROM s WHERE strength > 0
QUALIFY rank <= 5"""
