"""Tokenizing, line splitting and word counting on small hand-made corpora."""

from __future__ import annotations

from made_frames import lines_df

from hoptally.operators.associations import word_associations
from hoptally.operators import text as X

# Made-up text exercising every separator rule: tabs, runs of spaces, form feed, CRLF,
# a vertical tab and a no-break space that stay inside tokens, and quotes kept as text.
SAMPLE = 'the cat\tthe  The\n\ncat, cat\fdog\r\nx\x0by x\xa0y "q"\n'


def test_word_count_keeps_case_punctuation_and_odd_spaces(spark):
    got = {r.word: r.word_count for r in X.word_count(lines_df(spark, [SAMPLE])).collect()}
    assert got == {
        '"q"': 1,
        "The": 1,
        "cat": 2,
        "cat,": 1,
        "dog": 1,
        "the": 2,
        "x\x0by": 1,
        "x\xa0y": 1,
    }


def test_tokenize_numbers_tokens_and_skips_null_and_blank(spark):
    df = lines_df(spark, ["  a b\t", None, "   ", "\fc", ""])
    got = sorted((r.line_id, r.token_no, r.word) for r in X.tokenize(df).collect())
    assert got == [(0, 1, "a"), (0, 2, "b"), (3, 1, "c")]


def test_split_lines_keeps_carriage_returns_and_blank_pieces(spark):
    df = lines_df(spark, ["a\r\n\nb\n  \n", None, "\n\n", "single"])
    got = sorted((r.line_id, r.piece_no, r.line) for r in X.split_lines(df).collect())
    assert got == [(0, 1, "a\r"), (0, 2, "b"), (0, 3, "  "), (3, 1, "single")]


def test_corpus_token_stats_counts_nulls_and_repeats(spark):
    df = lines_df(spark, ["a b a", None, "a", "   "])
    row = X.corpus_token_stats(df).first()
    assert (row.lines, row.null_lines, row.tokens, row.distinct_tokens) == (3, 1, 4, 2)


def test_merged_totals_exceed_32_bits(spark):
    lines = lines_df(spark, ["big big"])
    partial = spark.createDataFrame(
        [("big", 2**31 - 1), ("big", 2**31 - 1), ("", 3), ("none", None)], "word string, n long"
    )
    got = {r.word: r.total for r in X.merged_word_totals(lines, partial).collect()}
    assert got == {"big": 2 * (2**31 - 1) + 2, "": 3, "none": 0}


def test_collection_rows_sum_to_corpus_rows(spark):
    df = spark.createDataFrame(
        [(0, "corpus/a/d1", 1, "x y"), (1, "corpus/b/d2", 1, "x"), (2, "flat", 1, "x")],
        "line_id long, file_path string, line_no long, value string",
    )
    got = {(r.collection, r.word): r.word_count for r in X.word_counts_by_collection(df).collect()}
    assert got == {("a", "x"): 1, ("a", "y"): 1, ("b", "x"): 1, ("", "x"): 1, (None, "x"): 3, (None, "y"): 1}


def test_top_words_per_file_breaks_ties_by_word(spark):
    df = spark.createDataFrame(
        [(0, "f1", 1, "b a c c"), (1, "f2", 1, "z")],
        "line_id long, file_path string, line_no long, value string",
    )
    got = sorted(
        (r.file_path, r.rank, r.word, r.word_count) for r in X.top_words_per_file(df, k=2).collect()
    )
    assert got == [("f1", 1, "c", 2), ("f1", 2, "a", 1), ("f2", 1, "z", 1)]


def test_repeated_lines_ignore_unicode_blank_values(spark):
    df = spark.createDataFrame(
        [
            (0, "f1", 1, "boiler"),
            (1, "f2", 1, "boiler"),
            (2, "f2", 2, "boiler"),
            (3, "f1", 2, "　\xa0 "),
            (4, "f2", 3, "　\xa0 "),
            (5, "f1", 3, "only once"),
        ],
        "line_id long, file_path string, line_no long, value string",
    )
    got = [(r.value, r.files, r.occurrences) for r in X.repeated_lines(df).collect()]
    assert got == [("boiler", 2, 3)]


def test_bigram_counts_match_brute_force(spark):
    import re
    from collections import Counter

    values = [SAMPLE, None, "", "   ", "solo", "a b a b a", "a\tb\n a"]
    want = Counter()
    for v in values:
        if v is None:
            continue
        t = [w for w in re.split(r"[ \t\n\r\f]+", v) if w]
        want.update(zip(t, t[1:]))
    got = {(r.first, r.second): r.pair_count for r in X.bigram_counts(lines_df(spark, values)).collect()}
    assert got == dict(want)


def test_top_words_by_collection_ranks_within_each_collection(spark):
    df = spark.createDataFrame(
        [
            (0, "corpus/news/a.txt", 1, "b b a c"),
            (1, "corpus/news/b.txt", 1, "a c c"),
            (2, "corpus/fiction/c.txt", 1, "z y y"),
            (3, "top.txt", 1, "q"),
        ],
        "line_id long, file_path string, line_no long, value string",
    )
    got = sorted(tuple(r) for r in X.top_words_by_collection(df, k=2).collect())
    assert got == [
        ("", "q", 1, 1),
        ("fiction", "y", 2, 1),
        ("fiction", "z", 1, 2),
        ("news", "a", 2, 2),
        ("news", "c", 3, 1),
    ]


def test_associations_of_a_pair_that_always_meets(spark):
    # "a b" far from everything else; "c" only beside itself; null and empty values.
    lines = lines_df(spark, ["a b", "a b", "c c", "x", "", None])
    got = {(r.word, r.associate): (r.rank, r.near_count, r.strength) for r in word_associations(lines).collect()}
    # 2 pairs of 6 in each order, where chance gives 2 * 2 / 6.
    assert got == {pair: (1, 2, round((2 - 4 / 6) / 2**0.5, 6)) for pair in (("a", "b"), ("b", "a"))}
    assert word_associations(lines_df(spark, [None])).collect() == []
