"""Row filters where keys and rows repeat, columns with clashing names, and every stage of the corpus pipeline."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from hoptally.llm import exact_dedup, mixing, quality, simhash

# Two identical rows, a copy under another row's key, and rows without a key.
ROWS = [(1, "same text here"), (1, "same text here"), (2, "Same text here"), (2, "some other words entirely"), (None, "x"), (None, "x"), (3, None)]


@pytest.mark.parametrize("keep", [exact_dedup.drop_duplicates, simhash.keep_one_of_each])
def test_one_row_stays_where_keys_repeat(spark, keep):
    df = spark.createDataFrame(ROWS, "id long, text string").repartition(3)
    assert sorted((r.text or "").lower() for r in keep(df, "id", "text").collect()) == ["", "same text here", "some other words entirely", "x"]


def test_columns_named_like_internal_ones(spark):
    names = "mix_level_0 mix_tokens mix_place mix_slice rest last_slice whole_epochs row target labelled features".split()
    df = spark.range(60).select("id", F.concat(F.lit("text "), "id").alias("text"), *(F.lit(7).alias(n) for n in names))
    mixed = mixing.mix(df, {"kind": F.col("id") % 2}, "id", F.lit(10), {})
    assert mixed.columns == [*df.columns, "mix_epoch"]
    assert mixed.where(" and ".join(f"{n} = 7" for n in names)).count() == mixed.count() > 0
    assert "mix_epoch" in mixing.mix(mixed, {"kind": F.col("id") % 2}, "id", F.lit(10), {}).columns
    labels = spark.range(60).select("id", (F.col("id") % 2).alias("quality"))
    quality.train(df, labels, "id", "text", "quality")


def test_every_stage_works_on_what_the_one_before_kept(spark, data_root):
    folder = f"{data_root}/sf0.001"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    docs = docs.unionByName(docs.limit(5))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, folder)
        assert kept.columns == docs.columns, name
        if "duplicates" in name:
            assert kept.count() <= docs.count()
            assert kept.groupBy("doc_id").count().where("count > 1").isEmpty()
        assert not kept.isEmpty()
        docs = kept
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
    assert packed.groupBy("sequence_id").agg(F.sum("length").alias("n")).where("n > 2048").isEmpty()
    assert packed.where("piece = 0").count() == docs.count()
