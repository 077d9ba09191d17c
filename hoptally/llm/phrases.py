"""Collocations: short phrases that occur far more often than their words by chance.

Frequent phrases are found by partitioning (Savasere, Omiecinski and Navathe,
"An Efficient Algorithm for Mining Association Rules in Large Databases").
The corpus falls into a few shards, each mined completely at a support
lowered in proportion to its share. A phrase that is frequent in the whole
corpus is frequent in at least one shard, so the union of what the shards find
misses nothing, and a second pass counts just these candidates exactly.

A shard is mined by as many tasks as read it. The first pass shuffles only
hashes with their counts; words travel in the second pass, for candidates
alone. Two phrases with one hash make at most a needless candidate.
"""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hoptally.sources.workspace import materialize

# With more shards the lowered support soon reaches 1, where every phrase is a candidate.
SHARDS = 3
# Text that is tokenized and counted at a time.
SLICE_BYTES = 1 << 22
# Candidates are marked in a table of this many bits, 16 MB at any corpus size. Where two share a bit, the exact count decides.
MARK_BITS = 27
# Rows of a frequent word are spread over this many groups when phrases look up their parts.
SALTS = 8
# Phrases of a language are ranked in this many parts, before the first of all parts are ranked together.
RANKED_PARTS = 64
# What ends a piece of text: no phrase goes across it.
PIECE_ENDS = b".,;:!?\n\x0b\x0c\r"
NORMAL = bytes.maketrans(
    string.ascii_uppercase.encode() + PIECE_ENDS + b"\t",
    string.ascii_lowercase.encode() + b"\n" * len(PIECE_ENDS) + b" ",
)


def _words(texts: list[bytes], longest: int) -> tuple[pa.Array, np.ndarray]:
    """The distinct tokens of ``texts`` and the number of each token in order, 0 for the end of a piece."""
    joined = b"\n".join([b"", *texts, b""]).translate(NORMAL).replace(b"\n", b" \n ")
    tokens = pc.split_pattern(pa.array([joined], pa.large_binary()), " ").values
    coded = tokens.filter(pc.greater(pc.binary_length(tokens), 0)).dictionary_encode()
    # More piece ends follow, so that a phrase may be looked for anywhere.
    return coded.dictionary, np.concatenate((coded.indices.to_numpy(), np.zeros(longest, np.int32))).astype(np.int64)


def _occurrences(
    distinct: pa.Array, words: np.ndarray, group: bytes, longest: int, marked: int, marks: np.ndarray | None
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each length up to ``longest``, where phrases start that may be frequent, with their hashes.

    ``marks`` tells which phrases of up to ``marked`` words are candidates. Longer ones
    are told by their parts, which are at least as frequent.
    """
    seed = xxhash.xxh64_intdigest(group)
    hashes = np.array([xxhash.xxh64_intdigest(w, seed) for w in distinct.to_pylist()], np.uint64)[words]
    phrases, places, likely = hashes.copy(), np.flatnonzero(words), words > 0
    for length in range(1, longest + 1):
        if length > 1:
            places = places[likely[places + 1]]
            mixed = (phrases[places] ^ hashes[places + length - 1]) * np.uint64(0x9E3779B97F4A7C15)
            phrases[places] = mixed ^ (mixed >> np.uint64(32))
        if length <= marked:
            bit = (phrases[places] >> np.uint64(64 - MARK_BITS)).astype(np.int64)
            places = places[(marks[bit >> 6] >> (bit & 63).astype(np.uint64) & np.uint64(1)).astype(bool)]
        yield length, places, phrases[places]
        likely = np.zeros(len(words), bool)
        likely[places] = True


def _distinct(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A gapless number for each distinct key, with a place and the count of each number."""
    coded = pa.array(keys).dictionary_encode()
    numbers = coded.indices.to_numpy()
    place = np.empty(len(coded.dictionary), np.int64)
    place[numbers] = np.arange(len(keys))
    return numbers, place, np.bincount(numbers, minlength=len(place))


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, list[bytes]]]:
    """Groups and texts of a task, with at most ``SLICE_BYTES`` or one text at a time."""
    for batch in batches:
        texts = batch.column("text").cast(pa.binary())
        groups = batch.column("lang").dictionary_encode()
        for number, group in enumerate(groups.dictionary.to_pylist()):
            held, size = [], 0
            for row in np.flatnonzero(groups.indices.to_numpy() == number).tolist():
                text = texts[row].as_py()
                if held and size + len(text) > SLICE_BYTES:
                    yield group, held
                    held, size = [], 0
                held.append(text)
                size += len(text)
            yield group, held


def _marks(candidates: DataFrame) -> np.ndarray:
    """A bit table with the leading bits of every ``hash``; its size doesn't depend on the number of candidates."""
    bit = F.shiftrightunsigned("hash", 64 - MARK_BITS)
    rows = (
        candidates.groupBy((bit / 64).cast("int").alias("at"))
        .agg(F.bit_or(F.expr(f"shiftleft(1L, cast(shiftrightunsigned(hash, {64 - MARK_BITS}) % 64 as int))")).alias("bits"))
        .toArrow()
    )
    marks = np.zeros(1 << (MARK_BITS - 6), np.uint64)
    marks[rows["at"].to_numpy()] = rows["bits"].to_numpy().view(np.uint64)
    return marks


def frequent_phrases(df: DataFrame, text: str, lang: str, longest: int, min_count: int) -> DataFrame:
    """``lang, words, phrase, count``: phrases of up to ``longest`` words that occur ``min_count`` times in a language.

    A row with 0 words and no phrase holds the number of all words of its language.
    """
    rows = df.select(F.coalesce(F.col(lang), F.lit("und")).alias("lang"), F.coalesce(F.col(text), F.lit("")).alias("text"))

    # Equal shares add up to one, so the lowered supports miss nothing, whatever the shards really hold.
    support = -(-min_count // SHARDS)
    marks, marked = None, 0

    def mine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group, texts in _slices(batches):
            distinct, words = _words(texts, upto)
            for length, _, hashes in _occurrences(distinct, words, group.encode(), upto, marked, shared and shared.value):
                if length > marked:
                    _, place, counts = _distinct(hashes.view(np.int64))
                    yield pa.record_batch({"hash": hashes[place].view(np.int64), "count": counts})

    # Words and pairs are mined together; longer phrases, one word at a time, of what was found before.
    shared = None
    for upto in range(min(2, longest), longest + 1):
        found = (
            rows.mapInArrow(mine, "hash long, count long")
            .groupBy((F.spark_partition_id() % SHARDS).alias("shard"), "hash")
            .agg(F.sum("count").alias("count"))
            .where(F.col("count") >= support)
        )
        marks = _marks(found) if marks is None else marks | _marks(found)
        shared, marked = df.sparkSession.sparkContext.broadcast(marks), upto

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group, texts in _slices(batches):
            distinct, words = _words(texts, longest)
            parts = [(0, pa.array([None], pa.string()), np.array([np.count_nonzero(words)]))]
            for length, places, _ in _occurrences(distinct, words, group.encode(), longest, longest, shared.value):
                # Told apart by their words, not by hashes.
                numbers = words[places]
                for nth in range(1, length):
                    numbers = _distinct(numbers)[0] * np.int64(len(distinct)) + words[places + nth]
                _, place, counts = _distinct(numbers)
                spelt = (distinct.take(pa.array(words[places[place] + nth])) for nth in range(length))
                parts.append((length, pc.binary_join_element_wise(*spelt, pa.scalar(b" ", distinct.type)).cast(pa.string()), counts))
            for length, phrases, counts in parts:
                same = [pa.array([value], kind).take(pa.array(np.zeros(len(counts), np.int64))) for value, kind in ((group, pa.string()), (length, pa.int32()))]
                yield pa.record_batch([*same, phrases, pa.array(counts)], ["lang", "words", "phrase", "count"])

    return (
        rows.mapInArrow(count, "lang string, words int, phrase string, count long")
        .groupBy("lang", "words", "phrase")
        .agg(F.sum("count").alias("count"))
        .where((F.col("words") == 0) | (F.col("count") >= min_count))
    )


def _with_counts(cuts: DataFrame, parts: DataFrame, part: str, count: str) -> DataFrame:
    """``cuts`` with the count of the phrase in column ``part``. Single words, which many phrases share, are salted."""
    known = parts.select(
        "lang",
        F.col("phrase").alias(part),
        F.col("count").alias(count),
        F.explode(F.sequence(F.lit(0), F.when(F.col("words") == 1, SALTS - 1).otherwise(0))).alias("salt"),
    )
    salt = F.when(F.instr(part, " ") == 0, F.pmod(F.hash("phrase"), F.lit(SALTS))).otherwise(0)
    return cuts.withColumn("salt", salt).join(known, ["lang", part, "salt"]).drop("salt")


def collocations(
    df: DataFrame,
    text: str,
    lang: str,
    longest: int = 3,
    min_count: int = 10,
    absorbed_percent: int = 50,
    best: int = 2000,
) -> DataFrame:
    """``lang, rank, phrase, a, l, r, n, score``: each language's ``best`` collocations of 2 to ``longest`` words.

    Words are runs of characters other than space and tab, with A to Z in
    lower case; punctuation and line ends cut the text into pieces that no
    phrase crosses. ``a`` counts the phrase, ``l`` and ``r`` its two parts at
    the cut of lowest score, ``n`` all words of the language. The score is
    ``1000000 * a * a / (l * r)``, rounded down. A phrase is left out
    when a longer frequent one holds it and has ``absorbed_percent`` of its
    occurrences. Ties go to the phrase of more occurrences, then of lesser bytes.

    Null texts are empty and a null language is ``und``. Every row counts,
    repeated ones too; a table without frequent phrases gives no rows. Other
    columns are not read.
    """
    found = materialize(frequent_phrases(df, text, lang, longest, min_count), "frequent-phrases")
    phrases = found.where("words > 1").withColumn("split", F.split("phrase", " ", -1))
    words = F.col("words")

    def part(start: Column, length: Column) -> Column:
        return F.array_join(F.slice("split", start, length), " ")

    inner = F.transform(
        F.sequence(F.lit(2), words - 1),
        lambda n: F.transform(F.sequence(F.lit(1), words - n + 1), lambda start: part(start, n)),
    )
    holders = (
        phrases.where("words > 2")
        .select("lang", F.explode(F.flatten(inner)).alias("phrase"), F.col("count").alias("held"))
        .groupBy("lang", "phrase")
        .agg(F.max("held").alias("held"))
    )
    absorbed = F.coalesce(100 * F.col("held") >= absorbed_percent * F.col("count"), F.lit(False))
    cut = F.col("cut")
    cuts = (
        phrases.join(holders, ["lang", "phrase"], "left")
        .where(~absorbed)
        .select("lang", "phrase", "words", "split", F.col("count").alias("a"), F.explode(F.sequence(F.lit(1), words - 1)).alias("cut"))
        .select("lang", "phrase", "a", "cut", part(F.lit(1), cut).alias("first"), part(cut + 1, words - cut).alias("rest"))
    )
    counted = _with_counts(_with_counts(cuts, found, "first", "l"), found, "rest", "r")
    # Decimals hold the products, which may pass 64 bits.
    exact = {c: F.col(c).cast("decimal(15,0)") for c in "alr"}
    scored = counted.withColumns({f"{c}_exact": value for c, value in exact.items()}).withColumn(
        "score", F.expr("cast(1000000 as decimal(7,0)) * a_exact * a_exact div (l_exact * r_exact)")
    )
    lowest = (
        scored.groupBy("lang", "phrase", "a")
        .agg(F.min(F.struct("score", "cut", "l", "r")).alias("cut"))
        .select("lang", "phrase", "a", "cut.score", "cut.l", "cut.r")
    )
    # The second ranking gets a bounded number of rows, however many phrases a language has.
    ranked = lowest.withColumn("part", F.pmod(F.hash("phrase"), F.lit(RANKED_PARTS)))
    for group in (["lang", "part"], ["lang"]):
        order = Window.partitionBy(*group).orderBy(F.desc("score"), F.desc("a"), "phrase")
        ranked = ranked.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)
    totals = found.where("words = 0").select("lang", F.col("count").alias("n"))
    return ranked.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
