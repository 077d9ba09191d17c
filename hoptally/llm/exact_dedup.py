"""Exact duplicates of whole texts, safe for groups of any size.

Equal texts are combined in three steps: inside each map task, then in
salted groups, then across the salts. Each step compares the full texts, not
only their digests. After the first step a task sends one row for a text,
however many copies it has read, and the salt spreads what many tasks send
for one text, so no task ever holds a whole group.
"""

from __future__ import annotations

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hoptally.llm.numbering import one_of_each, repeats
from hoptally.sources.workspace import materialize

# Groups that the copies of one text are spread over before they are combined for good.
SALTS = 32


def ascii_lower(text: Column) -> Column:
    """``text`` with A to Z in lower case and every other character as it is."""

    @F.arrow_udf("string")
    def lower(texts: pa.Array) -> pa.Array:
        return pc.ascii_lower(texts)

    return lower(text)


def duplicate_groups(df: DataFrame, key: str, text: str) -> DataFrame:
    """One row for each row of ``df``: ``key, keep_id, group_size, kept, text_sha256``.

    Texts are equal when they are identical after lower-casing A to Z; a null
    text equals an empty one. ``keep_id`` is the largest key of the group and
    ``kept`` tells whether the row is that one. Rows that repeat both key and
    text stand or fall together. ``text_sha256`` is the digest of the
    lower-cased text.
    """
    rows = df.select(
        F.col(key).alias("id"), ascii_lower(F.coalesce(F.col(text), F.lit(""))).alias("normal")
    ).withColumn("digest", F.sha2("normal", 256))
    salted = (
        rows.withColumn("salt", F.spark_partition_id() % SALTS)
        .groupBy("digest", "salt", "normal")
        .agg(F.max("id").alias("keep_id"), F.count(F.lit(1)).alias("size"))
    )
    groups = materialize(
        salted.groupBy("digest", "normal")
        .agg(F.max("keep_id").alias("keep_id"), F.sum("size").alias("group_size"))
        .drop("normal"),
        "equal-texts",
    )
    shared = groups.groupBy("digest").count().where("count > 1").drop("count")
    if shared.isEmpty():
        members = rows.select("id", "digest").join(groups, "digest")
    else:
        members = _told_apart(rows, groups, shared)
    return members.select(
        F.col("id").alias(key),
        "keep_id",
        "group_size",
        F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.col("digest").alias("text_sha256"),
    )


def _told_apart(rows: DataFrame, groups: DataFrame, shared: DataFrame) -> DataFrame:
    """Members and their groups where different texts share a digest: there the texts decide."""
    plain = rows.select("id", "digest").join(groups.join(shared, "digest", "left_anti"), "digest")
    clashing = rows.join(shared, "digest", "left_semi")
    sizes = clashing.groupBy("digest", "normal").agg(
        F.max("id").alias("keep_id"), F.count(F.lit(1)).alias("group_size")
    )
    told = clashing.join(sizes, ["digest", "normal"]).select("digest", "id", "keep_id", "group_size")
    return plain.unionByName(told)


def drop_duplicates(df: DataFrame, key: str, text: str) -> DataFrame:
    """The rows of ``df`` that stay when one row of each group of equal texts is kept, also where keys repeat."""
    if repeats(df, key):
        return one_of_each(
            df, key, True, lambda rows, number: duplicate_groups(rows, number, text).withColumnRenamed("keep_id", "group")
        )
    kept = duplicate_groups(df, key, text).where("kept").select(key)
    return df.join(kept, df[key].eqNullSafe(kept[key]), "left_semi")
