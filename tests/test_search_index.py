"""The positional index against plain numbering, and look-ups that open only a part of it."""

from __future__ import annotations

import random
import re
from collections import defaultdict
from pathlib import Path

from hoptally.operators import search_index


def _lines():
    rng = random.Random(6)
    words = ["the", "a", "The", "x\x0by", "é", "one", "two", "\t", "\n", " "]
    rows = []
    for i in range(600):
        value = rng.choice([None, "", " \t"]) if i % 9 == 0 else " ".join(rng.choices(words, k=rng.randint(1, 12)))
        rows.append((i, f"f{min(rng.randrange(9), 3)}", rng.randrange(100), value))
    return rows


def _positions(rows):
    found, count = defaultdict(list), defaultdict(int)
    for _, file, _, value in sorted(rows, key=lambda r: (r[1], r[2], r[0])):
        for word in re.findall(r"[^ \t\n\r\f]+", value or ""):
            count[file] += 1
            found[word, file].append(count[file])
    return found


def test_index_and_look_ups(spark, scratch):
    rows = _lines()
    df = spark.createDataFrame(rows, "line_id long, file_path string, line_no long, value string").repartition(7)
    path = f"{scratch}/index"
    search_index.store_index(search_index.build_index(df), path)
    want = _positions(rows)
    assert {(r.word, r.file_path): r.positions for r in search_index.read_index(spark, path).collect()} == want

    # A look-up still works after all other parts of the index are spoilt on purpose.
    part = spark.range(1).select(search_index.part_of(search_index.F.lit("the"))).first()[0]
    spoilt = [file for file in Path(path).glob("part=*/*.parquet") if file.parent.name != f"part={part}"]
    assert spoilt
    for file in spoilt:
        file.write_bytes(b"made up for this test")
        file.with_name(f".{file.name}.crc").unlink(missing_ok=True)
    got = {r.file_path: r.positions for r in search_index.look_up(spark, path, "the").collect()}
    assert got == {file: places for (word, file), places in want.items() if word == "the"}
    assert search_index.look_up(spark, path, "the").where("file_path = 'none'").collect() == []


def test_phrases_are_found_across_lines(spark, scratch):
    rows = [(1, "f", 1, "one two"), (2, "f", 2, None), (3, "f", 3, "three one two three"), (4, "g", 1, "two one")]
    df = spark.createDataFrame(rows, "line_id long, file_path string, line_no long, value string")
    search_index.store_index(search_index.build_index(df), f"{scratch}/index")
    got = search_index.look_up_phrase(spark, f"{scratch}/index", ["one", "two", "three"]).collect()
    assert [(r.file_path, r.positions) for r in got] == [("f", [1, 4])]
