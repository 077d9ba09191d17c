"""Suggestions for misspelt words against comparing all words, on made-up vocabularies and the stored corpus."""

from __future__ import annotations

import random
import re
import unicodedata
from collections import Counter

import pytest

from hoptally.operators import spelling


def _suggestions(counts):
    """Every edit of every word, looked up."""
    alphabet = {c for w in counts for c in w}
    found = {}
    for word, n in counts.items():
        near = {word[:i] + word[i + 1 :] for i in range(len(word))}
        near |= {word[:i] + c + word[i:] for i in range(len(word) + 1) for c in alphabet}
        near |= {word[:i] + c + word[i + 1 :] for i in range(len(word)) for c in alphabet}
        better = [(-counts[w], w.encode(), w) for w in near if counts.get(w, 0) > n]
        if better:
            count, _, best = min(better)
            found[word] = (n, best, -count)
    return found


@pytest.mark.parametrize("letters,longest", [("ab", 6), ("abcdeé😀", 4)])
def test_suggestions_equal_trying_every_edit(spark, letters, longest):
    rng = random.Random(longest)
    counts = Counter("".join(rng.choices(letters, k=rng.randint(1, longest))) for _ in range(900))
    counts["x" * 30_000], counts["x" * 29_999] = 1, 2
    df = spark.createDataFrame(list(counts.items()), "word string, word_count long").repartition(4)
    got = {r.word: (r.word_count, r.suggestion, r.suggestion_count) for r in spelling.suggestions(df).collect()}
    assert got.pop("x" * 30_000) == (1, "x" * 29_999, 2)
    del counts["x" * 30_000], counts["x" * 29_999]
    assert got == _suggestions(counts)


def test_plain_words(spark):
    values = ["\"Ὀδυσσεύς ΟΔΟΣ ...", "don't-- (x)", None, "", "--- é!  É \x0b", "İ 1st a "]
    df = spark.createDataFrame([(v,) for v in values], "value string")
    got = {r.word: r.word_count for r in spelling.plain_word_counts(df).collect()}
    want = Counter()
    for token in re.findall(r"[^ \t\n\r\f]+", " ".join(v or "" for v in values)):
        kept = [i for i, c in enumerate(token) if unicodedata.category(c)[0] in "LMN"]
        if kept:
            want[token[kept[0] : kept[-1] + 1].lower()] += 1
    assert got == dict(want)
