"""Spelling of the stored corpus lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hoptally.operators import spelling
from hoptally.sources import read_table


def misspelt_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words one edit away from a more frequent word of the corpus, with that word."""
    return spelling.suggestions(spelling.plain_word_counts(read_table(spark, tables_dir, "corpus_lines")))
