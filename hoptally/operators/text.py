"""Corpus operators: line splitting, tokenizing and word frequencies.

Token counts are always aggregated partial-then-final: each map task
combines its own occurrences of ``the`` before the shuffle, so the most
frequent words never arrive at one task as raw rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hoptally.functions import collection_of, has_visible_char, line_pieces, tokens
from hoptally.operators.relational import top_k, top_k_per_group


def split_lines(lines: DataFrame, line_id: str = "line_id", value: str = "value") -> DataFrame:
    """``line_id, piece_no, line``: the non-empty pieces of each value cut at line feeds."""
    return lines.select(F.col(line_id).alias("line_id"), F.posexplode(line_pieces(value))).select(
        "line_id", (F.col("pos") + 1).cast("int").alias("piece_no"), F.col("col").alias("line")
    )


def tokenize(lines: DataFrame, line_id: str = "line_id", value: str = "value") -> DataFrame:
    """``line_id, token_no, word``: one row per token occurrence, numbered in order within its value."""
    return lines.select(F.col(line_id).alias("line_id"), F.posexplode(tokens(value))).select(
        "line_id", (F.col("pos") + 1).cast("int").alias("token_no"), F.col("col").alias("word")
    )


def words(lines: DataFrame, value: str = "value", keep: tuple[str, ...] = ()) -> DataFrame:
    """One ``word`` row per token occurrence of every non-null value, carrying ``keep`` columns."""
    return lines.select(*keep, F.explode(tokens(value)).alias("word"))


def word_count(lines: DataFrame, value: str = "value") -> DataFrame:
    """``word, word_count``: occurrences of every distinct token."""
    return words(lines, value).groupBy("word").agg(F.count(F.lit(1)).alias("word_count"))


def word_count_per_file(lines: DataFrame, file_col: str = "file_path", value: str = "value") -> DataFrame:
    """``file_path, word, word_count``: token occurrences within each file."""
    return (
        words(lines, value, (file_col,))
        .groupBy(F.col(file_col).alias("file_path"), "word")
        .agg(F.count(F.lit(1)).alias("word_count"))
    )


def top_words(lines: DataFrame, k: int = 10, value: str = "value") -> DataFrame:
    """``word, word_count, rank``: the k most frequent tokens, ties by word bytes."""
    return top_k(word_count(lines, value), "word", "word_count", k)


def top_words_per_file(
    lines: DataFrame, k: int = 10, file_col: str = "file_path", value: str = "value"
) -> DataFrame:
    """``file_path, word, word_count, rank``: each file's k most frequent tokens."""
    return top_k_per_group(
        word_count_per_file(lines, file_col, value), ["file_path"], "word", "word_count", k
    )


def bigram_counts(lines: DataFrame, value: str = "value") -> DataFrame:
    """``first, second, pair_count``: how often token ``second`` directly follows ``first``.

    Pairs are taken within each stored value, in token order. Each row's
    pairs are built with array functions in the scan stage, so the only
    shuffle is the partial-then-final count.
    """
    t = F.col("_tokens")
    n = F.greatest(F.size(t) - 1, F.lit(0))
    pairs = F.zip_with(
        F.slice(t, 1, n),
        F.slice(t, 2, n),
        lambda a, b: F.struct(a.alias("first"), b.alias("second")),
    )
    # The token array is projected once, so the split runs once per value.
    return (
        lines.select(tokens(value).alias("_tokens"))
        .select(F.explode(pairs).alias("p"))
        .groupBy(F.col("p.first").alias("first"), F.col("p.second").alias("second"))
        .agg(F.count(F.lit(1)).alias("pair_count"))
    )


def top_words_by_collection(
    lines: DataFrame, k: int = 10, file_col: str = "file_path", value: str = "value"
) -> DataFrame:
    """``collection, word, word_count, rank``: each collection's k most frequent tokens.

    Counts are aggregated per ``(collection, word)`` first; the ranking then
    keeps at most k rows per collection in every map task before its shuffle,
    so a large collection never sends its whole vocabulary to one task.
    """
    counts = (
        words(lines, value, (file_col,))
        .groupBy(collection_of(file_col).alias("collection"), "word")
        .agg(F.count(F.lit(1)).alias("word_count"))
    )
    return top_k_per_group(counts, ["collection"], "word", "word_count", k)


def word_counts_by_collection(
    lines: DataFrame, file_col: str = "file_path", value: str = "value"
) -> DataFrame:
    """``collection, word, word_count`` per collection, plus corpus totals with collection null.

    One grouping-sets aggregate computes both levels from a single scan; the
    partial aggregation runs for both grouping sets in the map tasks.
    """
    w = words(lines, value, (file_col,)).withColumn("collection", collection_of(file_col))
    return (
        w.rollup("word", "collection")
        .agg(F.count(F.lit(1)).alias("word_count"), F.grouping_id().alias("_g"))
        .where(F.col("_g") < 3)
        .select("collection", "word", "word_count")
    )


def word_document_counts(lines: DataFrame, file_col: str = "file_path", value: str = "value") -> DataFrame:
    """``word, files, occurrences``: distinct files holding each token and its total count."""
    return (
        word_count_per_file(lines, file_col, value)
        .groupBy("word")
        .agg(F.count(F.lit(1)).alias("files"), F.sum("word_count").cast("bigint").alias("occurrences"))
    )


def file_keywords(
    lines: DataFrame, k: int = 10, file_col: str = "file_path", value: str = "value"
) -> DataFrame:
    """``<file>, rank, word, word_count, files, weight``: each file's k tokens of highest tf-idf weight.

    The weight is the count in the file times the logarithm of all files over
    those that hold the token, rounded to six decimals.
    """
    counts = word_count_per_file(lines, file_col, value)
    holders = counts.groupBy("word").agg(F.count(F.lit(1)).alias("files"))
    total = counts.select(file_col).distinct().count()
    weight = F.round(F.col("word_count") * F.log(F.lit(float(total)) / F.col("files")), 6)
    weighed = counts.join(holders, "word").withColumn("weight", weight)
    return top_k_per_group(weighed, [file_col], "word", "weight", k).select(
        file_col, "rank", "word", "word_count", "files", "weight"
    )


def corpus_token_stats(lines: DataFrame, value: str = "value") -> DataFrame:
    """One row: ``lines``, ``null_lines``, ``tokens``, ``distinct_tokens``."""
    per_line = lines.agg(
        F.count(value).alias("lines"),
        F.count_if(F.col(value).isNull()).alias("null_lines"),
    )
    totals = word_count(lines, value).agg(
        F.coalesce(F.sum("word_count"), F.lit(0)).cast("bigint").alias("tokens"),
        F.count(F.lit(1)).alias("distinct_tokens"),
    )
    return per_line.join(totals, how="inner")


def merged_word_totals(
    lines: DataFrame, partial_counts: DataFrame, value: str = "value"
) -> DataFrame:
    """``word, total``: fresh token counts of ``lines`` plus stored partial counts, per word."""
    fresh = words(lines, value).select("word", F.lit(1).cast("bigint").alias("n"))
    stored = partial_counts.select(
        "word", F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n")
    )
    return fresh.unionByName(stored).groupBy("word").agg(F.sum("n").cast("bigint").alias("total"))


def repeated_lines(
    lines: DataFrame, file_col: str = "file_path", value: str = "value", min_files: int = 2
) -> DataFrame:
    """``value, files, occurrences``: visible line texts found in at least ``min_files`` files."""
    return (
        lines.where(has_visible_char(value))
        .groupBy(F.col(value).alias("value"))
        .agg(
            F.count_distinct(file_col).alias("files"),
            F.count(F.lit(1)).alias("occurrences"),
        )
        .where(F.col("files") >= min_files)
    )
