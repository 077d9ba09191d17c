"""Bottom-k sketches of texts: small fingerprints that compare and merge.

A sketch keeps the k smallest hashes of a text's word shingles, in ascending
order. From sketches alone one can estimate how much two texts resemble each
other, how much of one is contained in the other, and how many distinct
shingles a text has; the sketch of a whole is the merger of its parts'
sketches. A sketch with fewer than k hashes holds all of them, and its
estimates are exact.

Everything here is a column expression over ``array<bigint>`` columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Hashes kept: the standard error of a resemblance estimate is at most 1 / (2 * sqrt(k)), 4.4 % for 128.
HASHES = 128
SHINGLE_WORDS = 5
WHITE_SPACE = r"\s+"


def word_hashes(text: Column) -> Column:
    """A hash for each word of ``text``, in order; a null text has no words."""
    words = F.array_remove(F.split(F.coalesce(text, F.lit("")), WHITE_SPACE), "")
    return F.transform(words, lambda w: F.xxhash64(w))


def sketch_of_words(words: str, k: int = HASHES, shingle_words: int = SHINGLE_WORDS) -> Column:
    """The sketch of a text from the column ``words`` of its word hashes.

    ``words`` must be a column, not an expression, so that it is computed
    once. A text with fewer words than a shingle is one shingle; a text without words has an empty sketch.
    """
    w = F.col(words)
    following = [lambda i, n=n: F.get(w, i + n) for n in range(1, shingle_words)]
    shingles = F.transform(
        F.slice(w, 1, F.greatest(F.size(w) - (shingle_words - 1), F.least(F.size(w), F.lit(1)))),
        lambda first, i: F.xxhash64(first, *(after(i) for after in following)),
    )
    return F.slice(F.array_distinct(F.slice(F.sort_array(shingles), 1, F.size(shingles))), 1, k)


def merge(a: Column, b: Column, k: int = HASHES) -> Column:
    """The sketch of two parts taken together."""
    return F.slice(F.sort_array(F.array_union(a, b)), 1, k)


def merge_groups(df: DataFrame, group: str, sketch: str, k: int = HASHES) -> DataFrame:
    """``group, sketch``: the merged sketch of each group's rows, without gathering a group.

    Null sketches and null hashes are ignored; a group without hashes has no row.
    """
    hashes = df.select(F.col(group).alias("part_of"), F.explode(sketch).alias("hash")).distinct()
    # A hash among the k smallest of a group is among the k smallest of its salted part.
    for keys in (["part_of", F.pmod("hash", F.lit(64))], ["part_of"]):
        hashes = hashes.groupBy(*keys).agg(F.sort_array(F.collect_set("hash")).alias("all")).select(
            "part_of", F.explode(F.slice("all", 1, k)).alias("hash")
        )
    return hashes.groupBy(F.col("part_of").alias(group)).agg(
        F.sort_array(F.collect_set("hash")).alias(sketch)
    )


def _common(a: Column, b: Column, among: Column) -> Column:
    return F.size(F.array_intersect(F.array_intersect(a, b), among))


def resemblance(a: Column, b: Column, k: int = HASHES) -> Column:
    """Estimated share of distinct shingles, of all that either text has, that both have; 1 for two texts without any."""
    union = merge(a, b, k)
    return F.when(F.size(union) == 0, 1.0).otherwise(_common(a, b, union) / F.size(union))


def distinct_shingles(a: Column, k: int = HASHES) -> Column:
    """Estimated number of distinct shingles."""
    kth = F.element_at(a, k).cast("double") + F.lit(2.0**63)
    return F.when(F.size(a) < k, F.size(a).cast("double")).otherwise((k - 1) * F.lit(2.0**64) / kth)


def containment(a: Column, b: Column, k: int = HASHES) -> Column:
    """Estimated share of the distinct shingles of ``a`` that ``b`` has too; 1 when ``a`` has none."""
    both = resemblance(a, b, k) * distinct_shingles(merge(a, b, k), k)
    return F.when(F.size(a) == 0, 1.0).otherwise(F.least(F.lit(1.0), both / distinct_shingles(a, k)))


def to_text(sketch: Column) -> Column:
    """The sketch as text, 16 hexadecimal digits a hash."""
    return F.array_join(F.transform(sketch, lambda h: F.lpad(F.lower(F.hex(h)), 16, "0")), "")
