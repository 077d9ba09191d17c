"""Declared schemas and readers for the stored tables the jobs consume.

Every table is read with a declared schema rather than an inferred one, so a
job fails fast on a drifted file instead of silently changing types, and the
Parquet scan only reads the columns a plan asks for.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

FOLLOW_EDGES = T.StructType(
    [
        T.StructField("user_id", T.StringType()),
        T.StructField("follower_id", T.StringType()),
        T.StructField("followed_at", T.TimestampType()),
        T.StructField("loaded_at", T.TimestampType()),
        T.StructField("source_file", T.StringType()),
    ]
)

UNFOLLOWS = T.StructType(
    [
        T.StructField("user_id", T.StringType()),
        T.StructField("follower_id", T.StringType()),
        T.StructField("unfollowed_at", T.TimestampType()),
        T.StructField("loaded_at", T.TimestampType()),
        T.StructField("source_file", T.StringType()),
    ]
)

FOLLOW_LINES = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("file_path", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("value", T.StringType()),
    ]
)

CORPUS_LINES = FOLLOW_LINES

PARTIAL_SETS = T.StructType(
    [
        T.StructField("set_id", T.LongType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("followers", T.ArrayType(T.StringType())),
        T.StructField("task", T.StringType()),
    ]
)

PARTIAL_COUNTS = T.StructType(
    [
        T.StructField("word", T.StringType()),
        T.StructField("n", T.LongType()),
        T.StructField("task", T.StringType()),
    ]
)

SCHEMAS = {
    "follow_edges": FOLLOW_EDGES,
    "unfollows": UNFOLLOWS,
    "follow_lines": FOLLOW_LINES,
    "corpus_lines": CORPUS_LINES,
    "partial_sets": PARTIAL_SETS,
    "partial_counts": PARTIAL_COUNTS,
}


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` inside a folder of ``<name>.parquet`` tables."""
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one stored table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))
