"""Edge-list ingestion and edge-table cleaning.

``follower_id`` follows ``user_id``. Ids are opaque strings: ``007`` and ``7``
are different users and nothing is trimmed or case-folded. A record with a
null endpoint is not an edge.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hoptally.functions import edge_fields, field, field_count_reason, line_pieces


def usable_edges(edges: DataFrame, user: str = "user_id", follower: str = "follower_id") -> DataFrame:
    """Edge rows with both endpoints present, as ``(user_id, follower_id)``; repeats kept."""
    # Renames only where needed: the same scan, filter and de-duplication then
    # plan identically in every branch of a query, and Spark reuses one shuffle.
    cols = [
        F.col(user) if user == "user_id" else F.col(user).alias("user_id"),
        F.col(follower) if follower == "follower_id" else F.col(follower).alias("follower_id"),
    ]
    return edges.where(F.col(user).isNotNull() & F.col(follower).isNotNull()).select(*cols)


def distinct_edge_pairs(edges: DataFrame) -> DataFrame:
    """One row per distinct ``(user_id, follower_id)`` with both endpoints present.

    The de-duplication shuffles on both columns, so a heavily followed user
    is spread across tasks by follower, and partial aggregation drops map-side
    repeats before the shuffle.
    """
    return usable_edges(edges).distinct()


def edge_pieces(
    lines: DataFrame, line_id: str = "line_id", value: str = "value", keep: tuple[str, ...] = ()
) -> DataFrame:
    """Every non-empty piece of every value cut at line feeds, with its fields.

    Output: ``line_id``, ``piece_no`` (1, 2, ... within the value), ``piece``,
    ``fields`` (array), plus the ``keep`` columns. Null values give no pieces.
    """
    return (
        lines.select(F.col(line_id).alias("line_id"), *keep, F.posexplode(line_pieces(value)))
        .select(
            "line_id",
            *keep,
            (F.col("pos") + 1).cast("int").alias("piece_no"),
            F.col("col").alias("piece"),
        )
        .withColumn("fields", edge_fields("piece"))
    )


def parse_edges(lines: DataFrame, line_id: str = "line_id", value: str = "value") -> DataFrame:
    """Edge pieces of edge-list text: ``line_id, piece_no, user_id, follower_id``; repeats kept."""
    return (
        edge_pieces(lines, line_id, value)
        .where(F.size("fields") == 2)
        .select(
            "line_id",
            "piece_no",
            field("fields", 0).alias("user_id"),
            field("fields", 1).alias("follower_id"),
        )
    )


def parse_edge_lines(lines: DataFrame, value: str = "value") -> DataFrame:
    """Edges of single text lines (one piece per row): ``user_id, follower_id``."""
    fields = edge_fields(value)
    return (
        lines.select(fields.alias("fields"))
        .where(F.size("fields") == 2)
        .select(field("fields", 0).alias("user_id"), field("fields", 1).alias("follower_id"))
    )


def rejected_pieces(lines: DataFrame, line_id: str = "line_id", value: str = "value") -> DataFrame:
    """Everything in edge-list text that yields no edge, with the reason.

    A null value is reported once with ``piece_no`` 0 and reason ``null``; a
    value with no non-empty piece once with ``piece_no`` 0, the value as its
    piece and reason ``empty``; every other non-edge piece with its number and
    reason ``too_few_fields`` or ``too_many_fields``.
    """
    whole = lines.select(
        F.col(line_id).alias("line_id"),
        F.col(value).alias("value"),
        line_pieces(value).alias("pieces"),
    )
    whole_rejects = whole.where(F.col("value").isNull() | (F.size("pieces") == 0)).select(
        "line_id",
        F.lit(0).cast("int").alias("piece_no"),
        F.col("value").alias("piece"),
        F.when(F.col("value").isNull(), F.lit("null")).otherwise(F.lit("empty")).alias("reason"),
    )
    piece_rejects = (
        edge_pieces(lines, line_id, value)
        .select("line_id", "piece_no", "piece", field_count_reason("fields").alias("reason"))
        .where(F.col("reason").isNotNull())
    )
    return whole_rejects.unionByName(piece_rejects)


def edge_endpoints(edges: DataFrame) -> DataFrame:
    """Each edge row under both endpoints: ``(u, u, f)`` and ``(f, u, null)``; repeats kept."""
    e = usable_edges(edges)
    both = F.array(
        F.struct(F.col("user_id").alias("node"), "user_id", "follower_id"),
        F.struct(
            F.col("follower_id").alias("node"),
            "user_id",
            F.lit(None).cast("string").alias("follower_id"),
        ),
    )
    return e.select(F.inline(both))
