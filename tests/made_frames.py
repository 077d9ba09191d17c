"""DataFrames of made-up rows for tests."""

from __future__ import annotations


def edges_df(spark, pairs):
    """An edge table from ``(user_id, follower_id)`` pairs."""
    return spark.createDataFrame(pairs, "user_id string, follower_id string")


def lines_df(spark, values):
    """A line table from text values, numbered from 0."""
    return spark.createDataFrame(
        [(i, "f", i + 1, v) for i, v in enumerate(values)],
        "line_id long, file_path string, line_no long, value string",
    )
