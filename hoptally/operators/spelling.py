"""Likely misspellings: words one edit away from a more frequent word.

Comparing all words is hopeless, but words one edit apart share a *remainder*,
what is left of a word without one of its characters. Where one word is a character
longer, its remainder is the other word. Where a character was replaced, both have
the same remainder with that character missing at the same place.

Each remainder needs only its most frequent word as a suggestion for all others, so
no pairs are made, however many words share one. Remainders are told by 64-bit
hashes, which take the time of reading a word once for all of its characters.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hoptally.functions import tokens
from hoptally.sources.workspace import materialize

# From the first to the last letter, mark or number of a token.
PLAIN_WORD = r"(?s)[\p{L}\p{M}\p{N}](?:.*[\p{L}\p{M}\p{N}])?"
# Odd numbers, so that the base of the hash can be divided by; the second is the inverse of the first, modulo 2 ** 64.
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 2**64)


def plain_word(token: Column) -> Column:
    """``token`` in lower case, without what surrounds its letters, marks and numbers; empty if it has none."""
    return F.lower(F.regexp_extract(token, PLAIN_WORD, 0))


def plain_word_counts(lines: DataFrame, value: str = "value") -> DataFrame:
    """``word, word_count`` of all plain words."""
    counts = lines.select(F.explode(tokens(value)).alias("token")).groupBy("token").agg(F.count(F.lit(1)).alias("n"))
    words = counts.select(plain_word(F.col("token")).alias("word"), "n").where("word != ''")
    return words.groupBy("word").agg(F.sum("n").alias("word_count"))


def remainder_hashes(word: str) -> np.ndarray:
    """The hash of ``word``, then those of all its remainders, in order of the missing character."""
    codes = np.frombuffer(word.encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint64)
    mixed = (codes + np.uint64(1)) * np.uint64(0xD6E8FEB86659FD93)
    mixed ^= mixed >> np.uint64(32)
    powers = np.cumprod(np.full(len(codes), BASE, np.uint64))
    before = np.concatenate((np.zeros(1, np.uint64), np.cumsum(mixed * powers)))
    after = (before[-1] - before[1:]) * np.uint64(INVERSE)
    return np.concatenate((before[-1:], before[:-1] + after)).view(np.int64)


def _hashes(word: Column) -> Column:
    @F.arrow_udf("array<long>")
    def hashed(words: pa.Array) -> pa.Array:
        found = [remainder_hashes(w) for w in words.to_pylist()]
        ends = np.cumsum([0, *map(len, found)])
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate([*found, np.empty(0, np.int64)])))

    return hashed(word)


def suggestions(words: DataFrame) -> DataFrame:
    """``word, word_count, suggestion, suggestion_count`` for each word one edit apart from a more frequent one.

    ``words`` holds every ``word`` once with its ``word_count``. An edit inserts, deletes or
    replaces one character. The most frequent such word is suggested, of equals the least by bytes.
    """
    hashed = materialize(
        words.select("word", "word_count", _hashes(F.col("word")).alias("hashes"), F.char_length("word").alias("length")), "word-hashes"
    )
    # The order of suggestions: most frequent first, then by bytes.
    itself = F.struct((-F.col("word_count")).alias("rank"), "word")
    whole = hashed.select("word", "length", F.get("hashes", F.lit(0)).alias("hash"), itself.alias("best"))
    cut = hashed.select(
        "word", "length", itself.alias("itself"), F.posexplode(F.slice("hashes", 2, F.col("length"))).alias("place", "hash")
    )
    shorter = cut.join(whole.select("hash", (F.col("length") + 1).alias("length"), "best"), ["hash", "length"])
    longer = whole.drop("best").join(
        cut.groupBy("hash", (F.col("length") - 1).alias("length")).agg(F.min("itself").alias("best")), ["hash", "length"]
    )
    same = ["hash", "length", "place"]
    replaced = cut.join(cut.groupBy(*same).agg(F.min("itself").alias("best")), same)
    best = (
        shorter.select("word", "best")
        .unionByName(longer.select("word", "best"))
        .unionByName(replaced.select("word", "best"))
        .groupBy("word")
        .agg(F.min("best").alias("best"))
    )
    return (
        hashed.join(best, "word")
        .where(-F.col("best.rank") > F.col("word_count"))
        .select("word", "word_count", F.col("best.word").alias("suggestion"), (-F.col("best.rank")).alias("suggestion_count"))
    )
