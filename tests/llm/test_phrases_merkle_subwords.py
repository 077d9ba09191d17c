"""Collocations, Merkle proofs and subword ids against brute-force versions, on small made-up rows."""

import hashlib
import random
import re
from collections import Counter, defaultdict

import pyarrow as pa
import pytest
import sentencepiece
from pyspark.sql import functions as F

from hoptally.llm import merkle, phrases, subwords

# Names that the operators use inside, next to a text and a language.
ODD_SCHEMA = "id long, text string, lang string, salt string, row int, levels int, place int, path string, tree int"


def _collocations(rows, longest, min_count, absorbed, best):
    counts, words = defaultdict(Counter), Counter()
    upper_to_lower = {i: i + 32 for i in range(65, 91)}
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(upper_to_lower)):
            found = re.findall(r"[^ \t]+", piece)
            words[lang] += len(found)
            for n in range(1, longest + 1):
                counts[lang].update(tuple(found[i : i + n]) for i in range(len(found) - n + 1))
    result = set()
    for lang, count in counts.items():
        frequent = {p: a for p, a in count.items() if a >= min_count}
        held = {}
        for p, a in frequent.items():
            for n in range(2, len(p)):
                for i in range(len(p) - n + 1):
                    held[p[i : i + n]] = max(a, held.get(p[i : i + n], 0))
        scored = []
        for p, a in frequent.items():
            if len(p) > 1 and 100 * held.get(p, 0) < absorbed * a:
                score, k = min((1_000_000 * a * a // (count[p[:k]] * count[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), count[p[:k]], count[p[k:]]))
        for rank, (score, a, p, left, right) in enumerate(sorted(scored)[:best], 1):
            result.add((lang, rank, p.decode(), -a, left, right, words[lang], -score))
    return result


def _phrase_rows():
    rng = random.Random(1)
    words = ["New", "york", "the", "é", "a", "b\x0bc", "\t", "x.", "one", "two", "three", "\n"]
    rows = [(rng.choice(["en", "de", None, "und"]), " ".join(rng.choices(words, [9, 9, 5, 1, 5, 1, 1, 2, 3, 3, 3, 1], k=rng.randint(0, 40)))) for _ in range(300)]
    return [*rows, ("en", None), ("en", ""), ("fr", "never twice"), rows[0], ("en", "long words " * 20_000)]


@pytest.mark.parametrize("longest,min_count", [(2, 10), (3, 10), (4, 5)])
def test_collocations_match_plain_counts(spark, longest, min_count):
    rows = _phrase_rows()
    df = spark.createDataFrame([(i, t, lang, *[None] * 6) for i, (lang, t) in enumerate(rows)], ODD_SCHEMA).repartition(5)
    got = phrases.collocations(df, "text", "lang", longest, min_count, best=20)
    assert {tuple(r) for r in got.collect()} == _collocations(rows, longest, min_count, 50, 20)


def test_phrases_of_a_language_are_ranked_in_parts_first(spark):
    df = spark.createDataFrame([("one two " * 20, "en")], "text string, lang string")
    plan = phrases.collocations(df, "text", "lang", best=2000)._jdf.queryExecution().optimizedPlan().toString()
    rankings = re.findall(r"row_number\(\) windowspecdefinition\(lang#\d+, (\w+)", plan)
    assert sorted(rankings) == ["part", "score"]


def test_no_phrases_in_an_empty_table(spark):
    assert phrases.collocations(spark.createDataFrame([], ODD_SCHEMA), "text", "lang").collect() == []


def _sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _levels(digests):
    levels = [digests]
    while len(levels[-1]) > 1:
        levels.append([_sha(*levels[-1][i : i + 16]) for i in range(0, len(levels[-1]), 16)])
    return levels


def _siblings(levels, at):
    path = []
    for level in levels[:-1]:
        first = at - at % 16
        path.append(("".join(level[first:at]), "".join(level[at + 1 : first + 16])))
        at //= 16
    return path


@pytest.mark.parametrize("sizes", [{"a": 1}, {None: 1, "b": 300, "a": 17, "é": 16}, {f"g{i:03}": 1 + i % 3 for i in range(40)}, {"a": 5000, "b": 2}])
def test_merkle_paths_lead_to_the_root(spark, sizes):
    rows = [(i, group) for i, group in enumerate(g for g, n in sizes.items() for _ in range(n))]
    random.Random(2).shuffle(rows)
    df = spark.createDataFrame(rows, "id long, lang string").repartition(3)
    proven = merkle.add_proofs(df.withColumn("digest", merkle.row_digest(F.col("id"), F.col("lang"))), "lang", "id", "digest")
    got = proven.withColumn("folded", merkle.fold(F.col("digest"), F.col("path"))).collect()
    leaves = defaultdict(list)
    for i, group in sorted(rows):
        leaves[group].append(_sha(f"{len(str(i))}:{i}", "-" if group is None else f"{len(group.encode())}:{group}"))
    order = sorted(leaves, key=lambda g: (g is not None, (g or "").encode()))
    trees = {g: _levels(leaves[g]) for g in order}
    top = _levels([trees[g][-1][0] for g in order])
    assert len(got) == len(rows)
    for row in got:
        own = trees[row.lang]
        at = own[0].index(row.digest)
        assert [tuple(p) for p in row.path] == _siblings(own, at) + _siblings(top, order.index(row.lang))
        assert (row.subroot, row.root, row.folded) == (own[-1][0], top[-1][0], top[-1][0])


def test_merkle_proofs_of_odd_rows(spark):
    rows = [(None, None, None, "s", 1, 2, 3, "p", 4), (1, "a" * 300_000, "en", *[None] * 6), (1, "", "en", *[None] * 6)]
    df = spark.createDataFrame([*rows, rows[0], rows[0]], ODD_SCHEMA).withColumn("digest", merkle.row_digest(F.col("id"), F.col("text")))
    got = merkle.add_proofs(df, "lang", "id", "digest").withColumn("folded", merkle.fold(F.col("digest"), F.col("path"))).collect()
    assert len(got) == 5 and all(r.folded == r.root for r in got)
    assert merkle.add_proofs(df.where("false"), "lang", "id", "digest").collect() == []


def test_a_changed_row_leads_elsewhere(spark):
    df = spark.range(40).select("id", F.lit("g").alias("g"), merkle.row_digest(F.col("id")).alias("digest"))
    proven = merkle.add_proofs(df, "g", "id", "digest")
    assert proven.where(merkle.fold(merkle.row_digest(F.col("id") + 1), F.col("path")) == F.col("root")).count() == 0


def _subword_texts(model):
    rng = random.Random(3)
    pieces = [model.id_to_piece(i) for i in range(3, model.get_piece_size())]
    texts = ["", " ", "  a ", "\n\t", "x▁y", "a\x00b", "<s><0x0A><unk>", "日本語 😀a😀", "ab" * 900, "a" * 5000, "group" * 200, " " * 33, "word " * 60_000]
    for _ in range(500):
        texts.append("".join(rng.choices(pieces, k=rng.randint(1, 30))))
        # Parts that make better pieces with each other than alone.
        texts.append("".join(rng.choices(["the", " ", "graph", "aph", "group", "s", "oup", "é"], k=60)))
        texts.append("".join(chr(rng.choice([rng.randint(0, 767), rng.randint(0, 0xD7FF), rng.randint(0x1F300, 0x1F6FF)])) for _ in range(30)))
    return texts


def test_subword_ids_match_the_library(spark):
    path = subwords.model_file()
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    texts = _subword_texts(model)
    df = spark.createDataFrame([(i, t) for i, t in enumerate([*texts, None])], "id long, text string").repartition(4)
    ids = df.select("id", subwords.encode(F.col("text"), path).alias("ids"))
    got = {r.id: r for r in ids.select("*", subwords.decode(F.col("ids"), path).alias("decoded")).collect()}
    for i, text in enumerate([*texts, ""]):
        want = model.encode(text)
        assert got[i].ids == want
        assert got[i].decoded == model.decode(want)


def test_any_ids_decode_as_in_the_library():
    words = subwords.vocabulary(subwords.model_file())
    model = sentencepiece.SentencePieceProcessor(model_file=subwords.model_file())
    rng = random.Random(4)
    # Bytes that make no character, unknown ids and runs of spaces.
    lists = [[rng.choice([0, 13, 131, 132, 200, 230, 250, 259, 264, 28705, rng.randrange(3, 32000)]) for _ in range(rng.randint(0, 8))] for _ in range(3000)]
    assert words.decode(pa.array(lists, pa.list_(pa.int32()))).to_pylist() == [model.decode(ids) for ids in lists]
    assert words.decode(pa.array([], pa.list_(pa.int32()))).to_pylist() == []
