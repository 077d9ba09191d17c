"""Stored results that grow with their input: streams over part files, resumed upserts, replaced tables."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from hoptally.operators import records, relational, sketches
from hoptally.plans import text

UTC = dt.timezone.utc


def _record(user, follower, day):
    return (user, follower, None, dt.datetime(2024, 1, day, 12, tzinfo=UTC), f"f{day}")


def _write_edges(spark, folder, rows, parts=1):
    schema = "user_id string, follower_id string, followed_at timestamp, loaded_at timestamp, source_file string"
    df = spark.createDataFrame(rows, schema).repartition(parts)
    df.write.mode("append").parquet(f"{folder}/follow_edges.parquet")


def _sets(df):
    return {r[0]: r[1] for r in df.collect()}


def test_top_words_come_smallest_first(spark, data_root):
    rows = text.top_words(spark, f"{data_root}/sf0.001").collect()
    assert [r["rank"] for r in rows] == list(range(10, 0, -1))
    assert [r.word_count for r in rows] == sorted(r.word_count for r in rows)


def test_stored_word_totals_are_replaced(spark, data_root, scratch):
    first = text.store_word_totals(spark, f"{data_root}/sf0.001", f"{scratch}/totals").count()
    assert text.store_word_totals(spark, f"{data_root}/sf0.001", f"{scratch}/totals").count() == first


def test_seven_days_are_seven_times_24_hours(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    # The clocks change between the two times in New York.
    loaded, followed = dt.datetime(2024, 3, 14, 12, tzinfo=UTC), dt.datetime(2024, 3, 7, 12, 30, tzinfo=UTC)
    rows = spark.createDataFrame([(followed, loaded), (followed - dt.timedelta(hours=1), loaded)], "followed_at timestamp, loaded_at timestamp")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        assert [r[0] for r in rows.select(records.is_late()).collect()] == [False, True]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_null_sets_have_size_zero_without_ansi_mode(spark):
    df = spark.createDataFrame([(None,), ([],), (["a", "a", None],)], "s array<string>")
    try:
        spark.conf.set("spark.sql.ansi.enabled", "false")
        assert [r[0] for r in df.select(relational.row_distinct_size("s")).collect()] == [0, 0, 1]
    finally:
        spark.conf.unset("spark.sql.ansi.enabled")


def test_distinct_estimates_do_not_depend_on_order(spark):
    df = spark.range(100_000).select(F.col("id").cast("string").alias("w"))
    found = {
        sketches.approx_distinct(d, "w").first()[0] for d in (df, df.repartition(7), df.orderBy(F.desc("w")))
    }
    assert len(found) == 1 and abs(found.pop() - 100_000) < 5_000


def test_heavy_hitters_fall_short_by_a_bounded_count(spark):
    words = [w for i in range(1, 200) for w in [f"w{i}"] * (2000 // i)]
    df = spark.createDataFrame([(w,) for w in words], "word string").repartition(3)
    got = {r.word: r.count_estimate for r in sketches.heavy_hitters(df, 50).collect()}
    for i in range(1, 20):
        assert 0 <= 2000 // i - got.get(f"w{i}", 0) <= len(words) / 51


def test_reach_estimates_are_exact_for_small_audiences(spark):
    edges = spark.createDataFrame([("a", "b"), ("b", "c"), ("b", "a"), ("c", "d")], "user_id string, follower_id string")
    got = {r.user_id: r.reach_estimate for r in sketches.approx_reach_counts(edges).collect()}
    assert got == {"a": 3.0, "b": 4.0, "c": 1.0}
