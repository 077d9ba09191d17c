"""The operators of this package applied to whole tables of a folder.

Every function takes ``(spark, tables_dir)``, reads the tables it needs in
full and returns one DataFrame.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hoptally.llm import (
    exact_dedup, html_text, mixing, packing, phrases, quality, repeated_text, sharding, simhash, subwords,
)

SEQUENCE_TOKENS = 2048
SHARDS = 8
# Every fifth label, by a hash of its document's id, is held out to measure the model.
FOLDS = 5
KEEP_FROM = 0.3

# Shares of the training mixture: encyclopaedic, technical and general web sources, then languages.
DOMAINS = {"reference": ("src1", "src2", "src3", "src4"), "technical": ("src5", "src6", "src7")}
MIXTURE = {
    ("reference",): 0.25,
    ("technical",): 0.2,
    ("web",): 0.55,
    **{
        (domain, lang): share
        for domain in ("reference", "technical", "web")
        for lang, share in (("en", 0.6), ("de", 0.15), ("fr", 0.15), ("es", 0.1))
    },
}


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The whole table ``name`` of a folder."""
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place of every piece of every document in training sequences of 2048 tokens."""
    pieces = packing.token_pieces(table(spark, tables_dir, "documents"), "doc_id", "text", SEQUENCE_TOKENS)
    digests = pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return packing.pack(digests, "length", SEQUENCE_TOKENS)


def held_out(key: str) -> Column:
    """Whether the labels of a document are kept from training."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % FOLDS == 0


def quality_model(documents: DataFrame, labels: DataFrame) -> quality.AdditiveModel:
    """The quality model learnt from the labels that aren't held out."""
    return quality.train(documents, labels.where(~held_out("doc_id")), "doc_id", "text", "quality")


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document, and whether it is good enough to train on."""
    documents = table(spark, tables_dir, "documents")
    model = quality_model(documents, table(spark, tables_dir, "labels"))
    return quality.add_score(documents.select("doc_id", "text"), "text", model).select(
        "doc_id",
        F.coalesce(held_out("doc_id"), F.lit(False)).alias("held_out"),
        "score",
        (F.col("score") >= KEEP_FROM).cast("int").alias("predicted"),
    )


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every web page, without what surrounds it."""
    pages = table(spark, tables_dir, "pages").select("page_id", "url", "html")
    texts = html_text.add_main_text(pages, "html").drop("html")
    return texts.withColumn("n_chars", F.char_length("text").cast("long"))


def exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document, the copy of its text that stays and how many copies there are."""
    return exact_dedup.duplicate_groups(table(spark, tables_dir, "documents"), "doc_id", "text")


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shard and slot of every document, now and with one more shard."""
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = table(spark, tables_dir, "documents").select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    return sharding.assign_shards(rows, "doc_id", SHARDS)


def mixture_levels() -> dict[str, Column]:
    """The source tree of ``MIXTURE``: domain, language, source."""
    domain = F.lit("web")
    for name, sources in DOMAINS.items():
        domain = F.when(F.col("source").isin(*sources), name).otherwise(domain)
    return {"domain": domain, "lang": F.col("lang"), "source": F.col("source")}


def mixed(documents: DataFrame) -> DataFrame:
    """Documents in the proportions of ``MIXTURE``, in words, with the epoch each one comes from."""
    words = F.regexp_count("text", F.lit(r"\S+"))
    return mixing.mix(documents, mixture_levels(), "doc_id", F.coalesce(words, F.lit(0)), MIXTURE)


def source_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A training mixture of all documents by domain, language and source."""
    return mixed(table(spark, tables_dir, "documents"))


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash fingerprint of every document and the group of near-duplicates it belongs to."""
    found = simhash.near_duplicates(table(spark, tables_dir, "documents"), "doc_id", "text")
    digits = F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    return found.select("doc_id", digits.alias("fingerprint"), "component_id")


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without byte strings of 400 or more that occur again."""
    kept = repeated_text.without_repeats(table(spark, tables_dir, "documents"), "doc_id", "text")
    # A cut may leave part of a character, which a string can't hold.
    text = F.make_valid_utf8(F.col("kept").cast("string"))
    return kept.select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"), text.alias("text")
    )


def collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2000 phrases of two or three words that most hold together, for each language."""
    return phrases.collocations(table(spark, tables_dir, "documents"), "text", "lang")


def subword_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Subword ids of every document and the text they decode to, as digests."""
    ids = table(spark, tables_dir, "documents").select("doc_id", subwords.encode(F.col("text")).alias("ids"))
    return ids.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2(subwords.decode(F.col("ids")), 256).alias("decoded_sha256"),
    )
