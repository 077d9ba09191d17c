"""A positional search index: where each word stands in each file of a corpus.

Tokens are numbered through a file, over all its lines. Lines are sorted over
the cluster, so a file may span many tasks; each stretch of a file within one
task starts after the tokens of the stretches before it.

The stored index is cut into parts by a hash of the word and sorted by word
within its files. Looking up a word opens one part, and of its files only the blocks
whose range of words holds it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hoptally.functions import tokens
from hoptally.sources.workspace import materialize

PARTS = 64
SCHEMA = "word string, file_path string, positions array<long>, part int"


def part_of(word: Column) -> Column:
    """The part of the index that holds ``word``."""
    return F.pmod(F.xxhash64(word), F.lit(PARTS)).cast("int")


def numbered_tokens(lines: DataFrame) -> DataFrame:
    """``word, file_path, position``: each token of ``file_path, line_no, line_id, value`` with its number in its file, from 1.

    Lines count in order of ``line_no``, then ``line_id``. Null values hold no tokens.
    """
    order = ["file_path", "line_no", "line_id"]
    split = materialize(
        lines.where("value is not null")
        .repartitionByRange(*order)
        .select(*order, tokens("value").alias("words"), F.spark_partition_id().alias("stretch")),
        "corpus-in-order",
    )
    sizes = split.groupBy("file_path", "stretch").agg(F.sum(F.size("words")).alias("held"))
    before = Window.partitionBy("file_path").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("file_path", "stretch", F.coalesce(F.sum("held").over(before), F.lit(0)).alias("start"))
    earlier = Window.partitionBy("file_path", "stretch").orderBy("line_no", "line_id").rowsBetween(Window.unboundedPreceding, -1)
    # Only sizes are summed along a file; the words join their line's start afterwards.
    places = (
        split.select(*order, "stretch", F.size("words").alias("size"))
        .withColumn("within", F.coalesce(F.sum("size").over(earlier), F.lit(0)))
        .join(starts, ["file_path", "stretch"])
        .select("line_id", (F.col("start") + F.col("within")).alias("start"))
    )
    return (
        split.select("line_id", "file_path", "words")
        .join(places, "line_id")
        .select("file_path", "start", F.posexplode("words").alias("nth", "word"))
        .select("word", "file_path", (F.col("start") + F.col("nth") + 1).alias("position"))
    )


def build_index(lines: DataFrame) -> DataFrame:
    """``word, file_path, positions``: the ascending token numbers of every word in every file that holds it."""
    return numbered_tokens(lines).groupBy("word", "file_path").agg(F.sort_array(F.collect_list("position")).alias("positions"))


def store_index(index: DataFrame, path: str) -> None:
    """Write the index to a new folder at ``path``, so that a word is found without reading all of it."""
    (
        index.withColumn("part", part_of(F.col("word")))
        .repartitionByRange("part", "word", "file_path")
        .sortWithinPartitions("part", "word", "file_path")
        .write.partitionBy("part")
        .parquet(path)
    )


def read_index(spark: SparkSession, path: str) -> DataFrame:
    """The whole stored index."""
    return spark.read.schema(SCHEMA).parquet(path).drop("part")


def look_up(spark: SparkSession, path: str, word: str) -> DataFrame:
    """``file_path, positions``: where the stored index says that ``word`` occurs."""
    part = spark.range(1).select(part_of(F.lit(word))).first()[0]
    stored = spark.read.schema(SCHEMA).parquet(path)
    return stored.where((F.col("part") == part) & (F.col("word") == word)).select("file_path", "positions")


def look_up_phrase(spark: SparkSession, path: str, phrase: list[str]) -> DataFrame:
    """``file_path, positions``: where the words of ``phrase`` follow one another, by the number of the first."""
    found = look_up(spark, path, phrase[0])
    for nth, word in enumerate(phrase[1:], 1):
        ahead = F.array_repeat(F.lit(nth), F.size("positions"))
        starts = F.zip_with("positions", ahead, lambda position, by: position - by)
        after = look_up(spark, path, word).select("file_path", starts.alias("starts"))
        found = found.join(after, "file_path").select("file_path", F.array_intersect("positions", "starts").alias("positions"))
    return found.where(F.size("positions") > 0)
