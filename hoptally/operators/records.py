"""Quality and de-duplication of delivered follow records.

Delivered records repeat: exact copies, and re-deliveries of an edge in a
later file. These operators measure and remove that noise before graph work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hoptally.functions import utc_day

# A record is late when followed_at lies more than seven days of 24 hours before loaded_at.
LATE_AFTER_MICROS = 7 * 24 * 3600 * 1_000_000


def is_late(followed_at: str = "followed_at", loaded_at: str = "loaded_at") -> F.Column:
    """True when the follow time lies more than seven days before the load time, in any time zone."""
    return F.unix_micros(loaded_at) - F.unix_micros(followed_at) > LATE_AFTER_MICROS


def distinct_edges(records: DataFrame) -> DataFrame:
    """``user_id, follower_id, first_loaded_at, copies`` per distinct edge with both ends present."""
    return (
        records.where(F.col("user_id").isNotNull() & F.col("follower_id").isNotNull())
        .groupBy("user_id", "follower_id")
        .agg(F.min("loaded_at").alias("first_loaded_at"), F.count(F.lit(1)).alias("copies"))
    )


def duplicate_edges(records: DataFrame) -> DataFrame:
    """``user_id, follower_id, copies, files`` for edges delivered at least twice."""
    return (
        records.where(F.col("user_id").isNotNull() & F.col("follower_id").isNotNull())
        .groupBy("user_id", "follower_id")
        .agg(F.count(F.lit(1)).alias("copies"), F.count_distinct("source_file").alias("files"))
        .where(F.col("copies") >= 2)
    )


def null_endpoint_edges(records: DataFrame) -> DataFrame:
    """``source_file, rows_dropped, rows_total`` for files with a record lacking an endpoint."""
    unusable = F.col("user_id").isNull() | F.col("follower_id").isNull()
    return (
        records.groupBy("source_file")
        .agg(F.count_if(unusable).alias("rows_dropped"), F.count(F.lit(1)).alias("rows_total"))
        .where(F.col("rows_dropped") > 0)
    )


def follow_record_quality(records: DataFrame) -> DataFrame:
    """Per UTC load day: rows, distinct rows, null endpoints, null follow times, late and future rows.

    Distinct rows are counted from an exact de-duplication of whole records
    grouped by day, so a day with many copies is spread across tasks by
    record content rather than gathered in one.
    """
    cols = ["user_id", "follower_id", "followed_at", "loaded_at", "source_file"]
    with_day = records.select(*cols, utc_day("loaded_at").alias("day"))
    per_record = with_day.groupBy("day", *cols).agg(F.count(F.lit(1)).alias("_copies"))
    return per_record.groupBy("day").agg(
        F.sum("_copies").cast("bigint").alias("rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.sum(
            F.when(F.col("user_id").isNull() | F.col("follower_id").isNull(), F.col("_copies")).otherwise(0)
        ).cast("bigint").alias("null_endpoint"),
        F.sum(F.when(F.col("followed_at").isNull(), F.col("_copies")).otherwise(0))
        .cast("bigint")
        .alias("null_followed_at"),
        F.sum(F.when(is_late(), F.col("_copies")).otherwise(0)).cast("bigint").alias("late"),
        F.sum(F.when(F.col("followed_at") > F.col("loaded_at"), F.col("_copies")).otherwise(0))
        .cast("bigint")
        .alias("future"),
    )
