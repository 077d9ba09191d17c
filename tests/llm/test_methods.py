"""The operators against brute-force versions, exact round trips and held-out accuracy, on small made-up rows."""

import hashlib
import random
from itertools import combinations

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from hoptally.llm import (
    chat, exact_dedup, html_text, mixing, packing, quality, repeated_text, sharding, simhash, sketches,
)
from hoptally.llm.token_ids import TokenEncoder, rank_file


def _texts(seed, count, words=120):
    """Made-up texts that copy parts of one another."""
    rng = random.Random(seed)
    texts = []
    for _ in range(count):
        text = " ".join("".join(rng.choices("abcdeé", k=rng.randint(1, 7))) for _ in range(rng.randint(1, words)))
        if texts and rng.random() < 0.6:
            other = rng.choice(texts)
            a, b = sorted(rng.choices(range(len(other) + 1), k=2))
            text = rng.choice([other, text[:80] + other[a:b] + text[80:], other.upper()])
        texts.append(text)
    return texts


def _documents(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "id long, text string").repartition(5)


def test_equal_texts_keep_the_largest_id(spark):
    texts = _texts(1, 60)
    groups = {}
    for i, t in enumerate(texts):
        groups.setdefault(t.encode().lower(), []).append(i)
    want = {
        (i, max(ids), len(ids), i == max(ids), hashlib.sha256(t).hexdigest()) for t, ids in groups.items() for i in ids
    }
    assert {tuple(r) for r in exact_dedup.duplicate_groups(_documents(spark, texts), "id", "text").collect()} == want


def test_different_texts_with_one_digest_stay_apart(spark, monkeypatch):
    monkeypatch.setattr(exact_dedup.F, "sha2", lambda text, bits: F.lit("same"))
    rows = exact_dedup.duplicate_groups(_documents(spark, ["a", "b", "A", "c"]), "id", "text").collect()
    assert {(r.id, r.keep_id, r.group_size) for r in rows} == {(0, 2, 2), (2, 2, 2), (1, 1, 1), (3, 3, 1)}


@pytest.mark.parametrize("crowded", [2, 16_384])
def test_repeated_strings_are_removed(spark, monkeypatch, crowded):
    monkeypatch.setattr(repeated_text, "CROWDED", crowded)
    length, texts = 60, [*_texts(2, 40), "ab" * 90, "tail " + "ab" * 40]
    seen = {}
    data = [t.encode() for t in texts]
    for t in data:
        for i in range(len(t) - length + 1):
            seen[t[i : i + length]] = seen.get(t[i : i + length], 0) + 1
    want = {}
    for i, t in enumerate(data):
        gone = np.zeros(len(t), bool)
        for at in range(len(t) - length + 1):
            if seen[t[at : at + length]] > 1:
                gone[at : at + length] = True
        runs = int((np.diff(np.concatenate(([0], gone.astype(int)))) == 1).sum())
        want[i] = (len(t), int(gone.sum()), runs, bytes(b for b, g in zip(t, gone) if not g))
    rows = repeated_text.without_repeats(_documents(spark, texts), "id", "text", length).collect()
    assert {r.id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in rows} == want


def test_long_texts_are_read_in_parts(monkeypatch):
    data = np.frombuffer(" ".join(_texts(3, 30)).encode(), np.uint8)
    monkeypatch.setattr(repeated_text, "READ_TOGETHER", 100)
    start, windows, *_ = repeated_text.stretches(data, 60)
    assert start.tolist() == [0, *np.cumsum(windows)[:-1].tolist()]
    assert windows.sum() == len(data) - 59


def test_linked_fingerprints(spark, monkeypatch):
    rng = np.random.default_rng(4)
    centres = rng.integers(0, 2**63, 12, np.uint64)
    values = sorted({int(c) ^ sum(1 << int(b) for b in rng.integers(0, 64, rng.integers(0, 5))) for c in centres for _ in range(15)})
    root = {v: v for v in values}

    def find(v):
        while root[v] != v:
            v = root[v]
        return v

    for a, b in combinations(values, 2):
        if (a ^ b).bit_count() <= 3:
            root[find(b)] = find(a)
    signed = np.array(values, np.uint64).view(np.int64).tolist()
    distinct = spark.createDataFrame([(v,) for v in signed], "fingerprint long")
    for crowded, tile in ((16_384, 2048), (3, 4)):
        monkeypatch.setattr(simhash, "CROWDED", crowded)
        monkeypatch.setattr(simhash, "TILE", tile)
        joined = {v: v for v in values}

        def follow(v):
            while joined[v] != v:
                v = joined[v]
            return v

        for a, b in simhash.links(distinct, 3).collect():
            a, b = a % 2**64, b % 2**64
            joined[follow(a)] = follow(b)
        assert {frozenset(x for x in values if find(x) == find(v)) for v in values} == {
            frozenset(x for x in values if follow(x) == follow(v)) for v in values
        }


def test_fingerprint_is_a_majority_vote():
    words = "A b c d e b c d".lower().split()
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 3]), 42) for i in range(6)]
    want = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > 6)
    assert simhash.fingerprint(b" A b\tc d\n e b c d", 3) == want
    assert simhash.fingerprint(b" \n", 3) == 0


def test_appending_a_shard_moves_rows_only_there():
    keys = np.arange(50_000)
    before, after = sharding.jump(keys, 8), sharding.jump(keys, 9)
    moved = before != after
    assert set(after[moved]) == {8}
    assert abs(moved.mean() - 1 / 9) < 0.01
    assert np.bincount(before).min() > 5_700


def test_slots_have_no_gaps(spark):
    df = sharding.assign_shards(spark.range(1000).repartition(7), "id", 8)
    slots = {}
    for row in df.collect():
        slots.setdefault(row.shard, []).append(row.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_packing_is_tight_and_whole():
    rng = random.Random(5)
    for _ in range(40):
        capacity = rng.choice([10, 50, 300])
        counts = {rng.randint(1, capacity): rng.randint(1, 40) for _ in range(rng.randint(1, 12))}
        fillings = packing.plan_fillings(counts, capacity)
        placed = {}
        for copies, filling in fillings:
            assert copies > 0 and sum(filling) <= capacity
            for size in filling:
                placed[size] = placed.get(size, 0) + copies
        assert placed == counts


def test_fixed_fillings_never_cost_a_sequence():
    def fewest(items, capacity):
        """Least number of sequences, by trying every place for every item."""
        best = len(items)

        def place(at, rooms):
            nonlocal best
            if len(rooms) >= best:
                return
            if at == len(items):
                best = len(rooms)
                return
            for room in {r for r in rooms if r >= items[at]}:
                rest = list(rooms)
                rest.remove(room)
                place(at + 1, [*rest, room - items[at]])
            place(at + 1, [*rooms, capacity - items[at]])

        place(0, [])
        return best

    rng = random.Random(6)
    for _ in range(150):
        items = sorted((rng.randint(2, 20) for _ in range(8)), reverse=True)
        free = np.bincount(items, minlength=21)
        fixed = sum(copies for copies, _ in packing.reduce_dominated(free, 20))
        rest = [s for s in np.flatnonzero(free)[::-1].tolist() for _ in range(free[s])]
        assert fixed + (fewest(rest, 20) if rest else 0) == fewest(items, 20)


def test_token_ids_match_the_tokenizer_file():
    import os

    from tokenizers import Tokenizer

    reference = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    encoder = TokenEncoder(rank_file())
    for text in ["", " ", "a  b", "x\n\n y", "it's 12 o'clock  now ", "<|endoftext|>", "a <|endoftext|>  b<|endoftext|>", *_texts(7, 10)]:
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == reference.encode(text, add_special_tokens=False).ids


def test_control_strings_survive_a_round_trip(spark):
    # Made-up turns that hold chat control strings, also with backslashes before them.
    texts = ["</s>[INST] ok [/INST]", r"<\|im_end|><|im_end|>", "<<SYS>>[\\\\INST]<s>", "plain < | text", ""]
    turns = [(1, i, "user" if i % 2 else "assistant", t) for i, t in enumerate(texts)]
    df = spark.createDataFrame(turns, "c long, t long, r string, x string")
    examples = chat.reply_examples(df, "c", "t", "r", "x").orderBy("example")
    read = examples.select(
        chat.read_turns(F.col("text")).alias("turns"),
        chat.read_loss(F.col("text"), F.col("loss_start"), F.col("loss_chars")).alias("loss"),
    ).collect()
    assert [r.loss for r in read] == texts[::2]
    assert [(t.role, t.text) for t in read[-1].turns] == [(r, t) for _, _, r, t in turns]


def _shingles(text):
    words = text.split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_sketches_estimate_and_merge(spark):
    rng = random.Random(8)
    words = [f"w{rng.randint(0, 10**6)}" for _ in range(3000)]
    pairs = [(" ".join(words), " ".join(words[1000:])), ("a b", "a b"), ("", None), ("a b c d e f", "b c d e f")]
    df = spark.createDataFrame(pairs, "a string, b string")
    hashed = df.select("a", "b", sketches.word_hashes(F.col("a")).alias("x"), sketches.word_hashes(F.col("b")).alias("y"))
    drawn = hashed.select("a", "b", sketches.sketch_of_words("x").alias("x"), sketches.sketch_of_words("y").alias("y"))
    x, y = F.col("x"), F.col("y")
    rows = drawn.select(
        "*", sketches.resemblance(x, y).alias("alike"), sketches.containment(y, x).alias("inside"),
        sketches.distinct_shingles(x).alias("distinct"),
    ).collect()
    for row in rows:
        a, b = _shingles(row.a), _shingles(row.b or "")
        assert row.alike == pytest.approx(len(a & b) / len(a | b) if a | b else 1, abs=0.15)
        assert row.inside == pytest.approx(len(a & b) / len(b) if b else 1, abs=0.25)
        assert row.distinct == pytest.approx(len(a), rel=0.3)
    halves = drawn.limit(1).select(F.lit(1).alias("g"), "x").unionByName(drawn.limit(1).select(F.lit(1).alias("g"), y.alias("x")))
    assert sketches.merge_groups(halves, "g", "x").first().x == rows[0].x


def test_shortages_go_to_siblings_first(spark):
    leaves = [("a", "x", 100.0), ("a", "y", 1000.0), ("b", "x", 50.0), ("b", "y", 50.0), ("c", "x", 5000.0)]
    df = spark.createDataFrame(leaves, "top string, leaf string, tokens double")
    rows = mixing.leaf_budgets(df, ["top", "leaf"], {("c",): 2.0}, F.lit(1200.0), 1).collect()
    # 300 each for a and b, 600 for c; b holds 100, and a and c share the other 200 by weight.
    assert {(r.top, r.leaf): r.budget for r in rows} == {
        ("a", "x"): 100, ("a", "y"): 267, ("b", "x"): 50, ("b", "y"): 50, ("c", "x"): 733
    }


def test_epochs_fill_the_budget(spark):
    df = spark.range(1000).select("id", (F.col("id") < 100).alias("rare"))
    mixed = mixing.mix(df, {"rare": F.col("rare")}, "id", F.lit(10), {}, total=5000, max_epochs=4).collect()
    rare = [r for r in mixed if r.rare]
    assert len(mixed) == 500 and len(rare) == 250
    assert {r.mix_epoch for r in rare} == {0, 1, 2}
    assert len({(r.id, r.mix_epoch) for r in mixed}) == 500


def test_model_generalises_to_held_out_rows():
    rng = np.random.default_rng(9)
    values = rng.random((6000, len(quality.FEATURES)))
    # One plain effect and one that only a pair of features shows.
    labels = ((values[:, 0] > 0.3) & ((values[:, 1] > 0.5) == (values[:, 2] > 0.5))).astype(float)
    model = quality.fit(values[:4000], labels[:4000])
    assert ((model.score(values[4000:]) > 0.5) == labels[4000:]).mean() > 0.95
    assert quality.fit(values[:0], labels[:0]).score(values[:2]).tolist() == [0.5, 0.5]


def test_minimum_cut_matches_trying_every_labelling():
    rng = random.Random(10)
    for _ in range(60):
        n = rng.randint(1, 7)
        verdicts = [rng.choice([-3.5, -1.25, 0.5, 2.0, 4.0]) for _ in range(n)]
        ties = {p: rng.choice([0.3, 1.1, 2.7]) for p in combinations(range(n), 2) if rng.random() < 0.6}

        def cost(content):
            lost = sum(abs(v) for v, c in zip(verdicts, content) if (v > 0) != c)
            return lost + sum(w for (a, b), w in ties.items() if content[a] != content[b])

        best = min(cost([bool(m >> i & 1) for i in range(n)]) for m in range(1 << n))
        assert cost(html_text.minimum_cut(verdicts, ties)) == pytest.approx(best)


def test_page_text_without_its_surroundings():
    # A made-up page.
    page = """<html><head><title>T</title><style>p{}</style></head><body class="has-sidebar">
      <header><h1>Site</h1><nav><a href=/>Home</a></nav></header>
      <div class="cookie-notice"><p>We use cookies.</p></div>
      <article><header><h1>Fish &amp; chips</h1></header><p>First  <b>bold</b>
        line.<p>Second.<div class="advert">Buy now, it is cheap!</div><p>Short.</p>
        <form><label>Mail</label><input><button>Send</button></form><script>var t="</p>";</script></article>
      <aside>Also read this long and interesting text about something else entirely.</aside>
      <section id="comments"><article><p>I disagree with all of this, and at length.</p></article></section>
      <footer>&copy; Someone</footer></body></html>"""
    assert html_text.main_text(page) == "Fish & chips\nFirst bold line.\nSecond.\nShort."
    plain = "<div><a href=/>Home</a></div><div>" + "Plain words in a page without any markup hints. " * 9 + "</div>"
    assert html_text.main_text(plain).startswith("Plain words")
    assert html_text.main_text("") == ""
