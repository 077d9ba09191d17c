"""Words that occur near each other more often than chance explains.

Pairs are counted once for both orders, partially in every task before the shuffle, so
common words never arrive as raw occurrences. All that follows works on distinct pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hoptally.functions import tokens
from hoptally.sources.workspace import Intermediates, materialize


def near_pair_counts(lines: DataFrame, places: int = 5, value: str = "value") -> DataFrame:
    """``low, high, n``: how often two tokens stand at most ``places`` apart in one value; ``low`` is the smaller or the same."""
    # Each token takes only the next few along, so a very long value stays linear in size.
    t = F.col("tokens")
    following = F.transform(t, lambda word, i: F.struct(word.alias("word"), F.slice(t, i + 2, places).alias("next")))
    pairs = (
        lines.select(tokens(value).alias("tokens"))
        .select(F.inline(following))
        .select("word", F.explode("next").alias("other"))
    )
    return pairs.groupBy(F.least("word", "other").alias("low"), F.greatest("word", "other").alias("high")).agg(
        F.count(F.lit(1)).alias("n")
    )


def _both_orders(pairs: DataFrame, *columns: str) -> DataFrame:
    """``word, associate`` and ``columns``: every pair of ``low`` and ``high`` from both sides."""
    ends = (F.struct(F.col(x).alias("word"), F.col(y).alias("associate"), *columns) for x, y in (("low", "high"), ("high", "low")))
    return pairs.select(F.inline(F.array(*ends)))


def word_associations(lines: DataFrame, k: int = 5, places: int = 5, value: str = "value") -> DataFrame:
    """``word, rank, associate, near_count, strength``: each word's ``k`` strongest companions, ties by bytes.

    ``strength`` is what ``near_count`` exceeds its expectation by, in units of its own square
    root, to 6 decimals. Only companions above 0 count.
    """
    with Intermediates(lines.sparkSession) as tables:
        counts = tables.store(near_pair_counts(lines, places, value), "near-pairs")
        # A word beside itself makes two pairs of the same word, one for each order.
        ordered = _both_orders(counts, "n")
        totals = tables.store(ordered.groupBy("word").agg(F.sum("n").alias("total")), "near-totals")
        everything = totals.agg(F.sum("total")).first()[0] or 0
        # Both totals are joined before the pairs are turned around, to half as many rows.
        first, second = (totals.select(F.col("word").alias(c), F.col("total").alias(f"{c}_total")) for c in ("low", "high"))
        expected = F.col("low_total").cast("double") * F.col("high_total") / F.lit(float(everything))
        strength = F.round((F.col("n") - expected) / F.sqrt("n"), 6)
        strong = (
            counts.where("low != high").join(first, "low").join(second, "high")
            .select("low", "high", F.col("n").alias("near_count"), strength.alias("strength"))
            .where("strength > 0")
        )
        # Spark keeps the k best of each word in every task before it shuffles them.
        best = Window.partitionBy("word").orderBy(F.desc("strength"), "associate")
        ranked = _both_orders(strong, "near_count", "strength").withColumn("rank", F.row_number().over(best))
        return materialize(
            ranked.where(F.col("rank") <= k).select("word", "rank", "associate", "near_count", "strength"), "word-associations"
        )
