"""From raw documents to packed training sequences, in five stages.

Each stage takes ``(spark, docs, tables_dir)`` and returns a DataFrame, which is
written and read again before the next one. All but the last return documents
with the columns they came with.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hoptally.llm import exact_dedup, packing, quality, queries, simhash
from hoptally.llm.numbering import unused_name
from hoptally.sources.workspace import materialize


def keep_good_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality model, learnt from ``labels``, does not reject."""
    model = queries.quality_model(docs, queries.table(spark, tables_dir, "labels"))
    score = unused_name(docs, "score")
    return quality.add_score(docs, "text", model, score).where(F.col(score) >= queries.KEEP_FROM).drop(score)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return exact_dedup.drop_duplicates(docs, "doc_id", "text")


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return simhash.keep_one_of_each(docs, "doc_id", "text")


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents in the proportions of the training mixture; those of scarce sources repeat."""
    return queries.mixed(docs).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of all documents in pieces, each with its place in a training sequence."""
    pieces = packing.token_pieces(docs, "doc_id", "text", queries.SEQUENCE_TOKENS)
    # Stored first, so that no task encodes and numbers at once, in two Python processes.
    return packing.pack(materialize(pieces, "token-pieces"), "length", queries.SEQUENCE_TOKENS)


STAGES = [
    ("quality", keep_good_texts),
    ("exact duplicates", drop_exact_copies),
    ("near duplicates", drop_near_copies),
    ("source mixture", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages, one after another, on the ``documents`` table."""
    docs = queries.table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
