"""Every operator on nulls, empty and long texts, repeated rows, empty tables and clashing column names."""

import pytest
from pyspark.sql import functions as F

from hoptally.llm import (
    chat, exact_dedup, html_text, mixing, packing, quality, repeated_text, sharding, simhash,
)

SCHEMA = "id long, text string, source string, number long, score double, slot long, offset long, _task int"


def _odd_rows():
    long = " ".join(f"word{i % 977}" for i in range(60_000))
    texts = [None, "", " ", "one", "One", "two words", long, long, "é" * 900, "ab" * 900]
    rows = [(i, t, None if i % 3 else "s", i, 0.5, 1, 2, 3) for i, t in enumerate(texts)]
    return [*rows, rows[3], (None, "no id", None, None, None, None, None, None)]


def _learnt():
    import numpy as np

    values = np.random.default_rng(0).random((200, len(quality.FEATURES)))
    return quality.fit(values, (values[:, 0] > 0.5).astype(float))


OPERATORS = {
    "sharding": lambda d: sharding.assign_shards(d, "id", 4),
    "exact": lambda d: exact_dedup.duplicate_groups(d, "id", "text"),
    "near": lambda d: simhash.near_duplicates(d, "id", "text"),
    "repeats": lambda d: repeated_text.without_repeats(d, "id", "text"),
    "quality": lambda d: quality.add_score(d, "text", _learnt()),
    "html": lambda d: html_text.add_main_text(d, "text"),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_one_row_for_each_row(spark, name):
    rows = _odd_rows()
    assert len(OPERATORS[name](spark.createDataFrame(rows, SCHEMA)).collect()) == len(rows)
    assert OPERATORS[name](spark.createDataFrame([], SCHEMA)).collect() == []


def test_packing_places_every_piece_once(spark):
    df = spark.createDataFrame(_odd_rows(), SCHEMA)
    packed = packing.pack(packing.token_pieces(df, "id", "text", 64), "length", 64).collect()
    used = {}
    for row in packed:
        assert len(row.ids) == 4 * row.length
        used.setdefault(row.sequence_id, []).append((row.offset, row.length))
    for places in used.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 64
    assert sum(r.piece == 0 for r in packed) == len(_odd_rows())
    empty = packing.token_pieces(spark.createDataFrame([], SCHEMA), "id", "text", 64)
    assert packing.pack(empty, "length", 64).collect() == []


def test_mixing_keeps_columns_and_whole_tree(spark):
    df = spark.createDataFrame(_odd_rows(), SCHEMA)
    mixed = mixing.mix(df, {"source": F.col("source")}, "id", F.char_length("text"), {("s",): 3.0})
    assert mixed.columns == [*df.columns, "mix_epoch"]
    assert mixed.count() > 0
    empty = spark.createDataFrame([], SCHEMA)
    assert mixing.mix(empty, {"source": F.col("source")}, "id", F.lit(1), {}).collect() == []


def test_conversations_with_nulls_and_repeated_turns(spark):
    # Made-up turns: missing roles, texts and turn numbers, and one turn delivered twice.
    turns = [(1, None, None, "a"), (1, 0, "user", None), (1, 1, "assistant", "b"), (1, 1, "assistant", "b"), (2, 0, "user", "c")]
    df = spark.createDataFrame(turns, "c long, t long, r string, x string")
    found = {r.c: r for r in chat.conversation_digests(chat.reply_examples(df, "c", "t", "r", "x"), "c").collect()}
    assert (found[1].n_turns, found[1].loss_chars) == (4, 2)
    assert (found[2].n_turns, found[2].loss_chars) == (1, 0)
