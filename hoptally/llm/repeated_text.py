"""Removal of long byte strings that occur more than once, within or across documents.

A byte goes if it lies in a string of ``length`` bytes that starts anywhere
else too. Equal strings are neighbours in a suffix array. Suffixes that can't
have such a neighbour, or surely have one, need not be sorted, and they are
told by anchors: every window of ``length`` bytes names the least, by hash, of
the short strings in it, its leading token. Equal windows name the same token
at the same place.

1. Each document is cut into stretches of windows with one anchor. A stretch
   whose token is nowhere else holds no repeats. Where two stretches are equal,
   all their windows repeat.
2. The suffixes in all other stretches are range-partitioned by leading token,
   with splitters that Spark samples. A token's suffixes stay in one bucket,
   so no equal pair is parted by a boundary.
3. A bucket sorts its suffixes block by block, as multikey quicksort does:
   only those that still tie with a neighbour are sorted by the next block.
   Suffixes that tie over the whole length are repeats.

A leading token with too many different stretches for one task is left out of
the buckets. There every window is named by a fingerprint, and names are
counted.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hoptally.sources.workspace import materialize

TOKEN = 32
BLOCKS = 8
# Different stretches of one leading token that are sorted in one task.
CROWDED = 16_384
# A stretch that makes up more than one in so many rows is found by broadcast; there are fewer of them than this.
SHARES = 1_000
# Stretches sorted together, and windows of a text that are read at once.
SORTED_TOGETHER = 2_048
READ_TOGETHER = 1 << 20

BASE = 0x9E3779B97F4A7C15
MIX = np.uint64(0xD6E8FEB86659FD93)
HALF = np.uint64(32)


class RollingHash:
    """64-bit polynomial hashes of any substring of a byte array, from one pass over it."""

    _powers = _inverse = np.ones(1, np.uint64)

    def __init__(self, data: np.ndarray):
        n = len(data) + 1
        if n > len(RollingHash._powers):
            for name, base in (("_powers", BASE), ("_inverse", pow(BASE, -1, 1 << 64))):
                steps = np.full(n, base, np.uint64)
                steps[0] = 1
                setattr(RollingHash, name, np.multiply.accumulate(steps))
        self._sums = np.zeros(n, np.uint64)
        np.cumsum((data + np.uint64(1)) * self._powers[: n - 1], out=self._sums[1:])

    def __call__(self, starts: np.ndarray, length: int | np.ndarray) -> np.ndarray:
        return mixed((self._sums[starts + length] - self._sums[starts]) * self._inverse[starts])


def mixed(hashes: np.ndarray) -> np.ndarray:
    """``hashes`` with every bit depending on all others."""
    hashes = (hashes ^ (hashes >> HALF)) * MIX
    return hashes ^ (hashes >> HALF)


def _running_least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` neighbouring values."""
    blocks = np.full(-(-len(values) // width) * width, np.iinfo(np.uint64).max, np.uint64)
    blocks[: len(values)] = values
    blocks = blocks.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, 1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], 1)[:, ::-1].ravel()
    windows = len(values) - width + 1
    return np.minimum(behind[:windows], ahead[width - 1 : width - 1 + windows])


def stretches(data: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """``start, windows, to_anchor, lead, context`` of each run of windows with one anchor.

    ``to_anchor`` leads from the first window's start to the anchor; ``lead`` names
    the token there and ``context`` all text that the windows cover.
    """
    found = []
    for first in range(0, len(data) - length + 1, READ_TOGETHER):
        part = data[first : first + READ_TOGETHER + length - 1]
        rolling = RollingHash(part)
        places = np.arange(len(part) - TOKEN + 1)
        tokens = rolling(places, TOKEN)
        least = _running_least((tokens >> HALF << HALF) | places.astype(np.uint64), length - TOKEN + 1)
        anchors = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)
        start = np.flatnonzero(np.concatenate(([True], anchors[1:] != anchors[:-1])))
        windows = np.diff(np.append(start, len(anchors)))
        anchor = anchors[start]
        context = rolling(start, windows + length - 1) + mixed((windows * 65_536 + anchor - start).astype(np.uint64))
        found.append((start + first, windows, anchor - start, tokens[anchor].view(np.int64), context.view(np.int64)))
    if not found:
        return tuple(np.zeros(0, np.int64) for _ in range(5))
    return tuple(map(np.concatenate, zip(*found)))


def repeated_windows(
    texts: list[bytes], windows: np.ndarray, to_anchor: np.ndarray, lead: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Stretch and place in it of every window that ties with another over its whole length."""
    sizes = np.array([len(t) for t in texts])
    rolling = RollingHash(np.frombuffer(b"".join(texts), np.uint8))
    owner = np.repeat(np.arange(len(texts)), windows)
    place = np.arange(len(owner)) - np.repeat(np.cumsum(windows) - windows, windows)
    suffix = (np.cumsum(sizes) - sizes)[owner] + place
    # Equal windows have the same token at the same distance.
    name = mixed(lead.view(np.uint64)[owner] + (to_anchor[owner] - place).astype(np.uint64))
    tied = np.arange(len(owner))
    cuts = [length * i // BLOCKS for i in range(BLOCKS + 1)]
    for begin, end in zip(cuts, cuts[1:]):
        if not len(tied):
            break
        name = mixed(name * MIX + rolling(suffix[tied] + begin, end - begin))
        order = np.argsort(name)
        equal = np.concatenate(([False], name[order][1:] == name[order][:-1], [False]))
        order = order[equal[1:] | equal[:-1]]
        tied, name = tied[order], name[order]
    tied.sort()
    return owner[tied], place[tied]


def _spans(batch: pa.RecordBatch, owner: np.ndarray, place: np.ndarray, length: int) -> pa.RecordBatch:
    """Byte ranges that runs of neighbouring windows cover."""
    new = np.flatnonzero(np.concatenate(([True], (owner[1:] != owner[:-1]) | (place[1:] != place[:-1] + 1))))
    last = np.append(new[1:], len(owner)) - 1
    rows = pa.array(owner[new])
    start = batch.column("start").to_numpy()[owner[new]]
    return pa.RecordBatch.from_arrays(
        [
            batch.column("id").take(rows),
            batch.column("version").take(rows),
            pa.array(start + place[new]),
            pa.array(start + place[last] + length),
        ],
        names=["id", "version", "begin", "end"],
    )


def _whole_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows sorted by ``lead`` in batches that never part a lead."""
    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        lead = batch.column("lead").to_numpy()
        cuts = np.flatnonzero(lead[1:] != lead[:-1]) + 1
        at = 0
        if waiting and batch.num_rows and waiting[-1].column("lead")[-1].as_py() != lead[0]:
            cuts = np.concatenate(([0], cuts))
        for cut in cuts.tolist():
            if sum(b.num_rows for b in waiting) + cut - at >= SORTED_TOGETHER:
                yield pa.concat_batches([*waiting, batch.slice(at, cut - at)])
                waiting, at = [], cut
        if at < batch.num_rows:
            waiting.append(batch.slice(at))
    if waiting:
        yield pa.concat_batches(waiting)


def repeated_spans(df: DataFrame, key: str, text: str, length: int) -> DataFrame:
    """``id, version, begin, end``: byte ranges of repeated strings; they may overlap.

    ``version`` is a hash of the text, which tells rows apart that repeat a key.
    """
    rows = _versions(df, key, text)
    kind = df.schema[key].dataType.simpleString()
    places = f"id {kind}, version long, start long, windows long, to_anchor long, lead long"

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [stretches(np.frombuffer(t.as_buffer(), np.uint8), length) for t in batch.column(2)]
            row = pa.array(np.repeat(np.arange(len(found)), [len(f[0]) for f in found]))
            columns = [pa.array(np.concatenate(c)) for c in zip(*found)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(row), batch.column(1).take(row), *columns],
                names=["id", "version", "start", "windows", "to_anchor", "lead", "context"],
            )

    anchored = materialize(rows.mapInArrow(read, places + ", context long"), "anchored-stretches")
    contexts = anchored.groupBy("lead", "context").agg(
        F.count(F.lit(1)).alias("copies"),
        F.min(F.struct("id", "version", "start", "windows", "to_anchor")).alias("one"),
    )
    tokens = contexts.groupBy("lead").agg(F.count(F.lit(1)).alias("contexts")).where("contexts > 1")
    repeated = contexts.where("copies > 1").select("lead", "context", "copies")
    frequent = F.broadcast(repeated.where(F.col("copies") > anchored.count() / SHARES))
    others = anchored.join(frequent, ["lead", "context"], "left_anti")
    equal = anchored.join(frequent, ["lead", "context"], "left_semi").unionByName(
        others.join(repeated, ["lead", "context"], "left_semi")
    )
    found = equal.select("id", "version", F.col("start").alias("begin"), (F.col("start") + F.col("windows") + length - 1).alias("end"))

    # One of each kind of stretch is sorted among the others of its token.
    doubtful = materialize(contexts.join(tokens, "lead").select("one.*", "lead", "contexts"), "doubtful-stretches")
    crowded = F.col("contexts") > CROWDED
    cut = f"{places}, text binary"
    spans = f"id {kind}, version long, begin long, end long"

    def texts_of(chosen: DataFrame) -> DataFrame:
        wanted = chosen.groupBy("id", "version").agg(
            F.collect_list(F.struct("start", "windows", "to_anchor", "lead")).alias("wanted")
        )
        same = rows["id"].eqNullSafe(wanted["id"]) & (rows["version"] == wanted["version"])
        # Rows that repeat key and text would be cut out twice.
        joined = wanted.join(rows, same).select(wanted["id"], wanted["version"], "wanted", rows["text"])
        return joined.select("id", "version", "text", F.inline("wanted")).select(
            "id", "version", "start", "windows", "to_anchor", "lead",
            F.substring("text", F.col("start").cast("int") + 1, (F.col("windows") + length - 1).cast("int")).alias("text"),
        )

    def sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _whole_tokens(batches):
            owner, place = repeated_windows(
                batch.column("text").to_pylist(),
                *(batch.column(c).to_numpy() for c in ("windows", "to_anchor", "lead")),
                length,
            )
            if len(owner):
                yield _spans(batch, owner, place, length)

    buckets = texts_of(doubtful.where(~crowded)).repartitionByRange("lead").sortWithinPartitions("lead")
    found = found.unionByName(buckets.mapInArrow(sort, spans))
    if not doubtful.where(crowded).isEmpty():
        found = found.unionByName(_counted_windows(texts_of(doubtful.where(crowded)), kind, length))
    return found


def _counted_windows(stretched: DataFrame, kind: str, length: int) -> DataFrame:
    """Repeated windows of stretches with any number of others: each is named, and names are counted."""

    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, (text, windows, start) in enumerate(
                zip(*(batch.column(c).to_pylist() for c in ("text", "windows", "start")))
            ):
                rolling, places = RollingHash(np.frombuffer(text, np.uint8)), np.arange(windows)
                row = pa.array(np.full(windows, at))
                halves = (rolling(places + n * (length // 2), length - length // 2).view(np.int64) for n in (0, 1))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").take(row), batch.column("version").take(row), pa.array(start + places), *map(pa.array, halves)],
                    names=["id", "version", "begin", "head", "tail"],
                )

    named = materialize(
        stretched.mapInArrow(name, f"id {kind}, version long, begin long, head long, tail long"), "named-windows"
    )
    twice = named.groupBy("head", "tail").agg(F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    return named.join(twice, ["head", "tail"], "left_semi").select(
        "id", "version", "begin", (F.col("begin") + length).alias("end")
    )


def _versions(df: DataFrame, key: str, text: str) -> DataFrame:
    said = F.coalesce(F.col(text), F.lit("")).cast("binary")
    return df.select(F.col(key).alias("id"), F.xxhash64(said).alias("version"), said.alias("text"))


def without_repeats(df: DataFrame, key: str, text: str, length: int = 400) -> DataFrame:
    """``key, n_bytes, n_removed, n_spans, kept`` for every row of ``df``.

    ``kept`` holds the bytes of the text that lie in no string of ``length``
    bytes that also starts elsewhere, in this or another row; cuts may part a
    character. ``n_spans`` counts the runs of removed bytes. A null text is
    empty, and texts shorter than ``length`` stay whole. Rows that repeat
    a text are repeats of each other, whatever their keys.
    """
    rows = _versions(df, key, text)
    spans = (
        repeated_spans(df, key, text, length)
        .groupBy("id", "version")
        .agg(F.collect_list(F.struct("begin", "end")).alias("spans"))
    )
    same = rows["id"].eqNullSafe(spans["id"]) & (rows["version"] == spans["version"])
    joined = rows.join(spans, same, "left").select(rows["id"], "text", "spans.begin", "spans.end")
    kind = df.schema[key].dataType.simpleString()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, begins, ends in zip(*(batch.column(c).to_pylist() for c in (1, 2, 3))):
                kept, at, removed, runs = [], 0, 0, 0
                for begin, end in sorted(zip(begins or (), ends or ())):
                    if begin > at or not runs:
                        kept.append(text[at:begin])
                        runs += 1
                    removed += max(0, end - max(at, begin))
                    at = max(at, end)
                kept.append(text[at:])
                rows.append((len(text), removed, runs, b"".join(kept)))
            sizes, removals, runs, kept = zip(*rows) if rows else ((),) * 4
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(c, pa.int64()) for c in (sizes, removals, runs)), pa.array(kept, pa.binary())],
                names=[key, "n_bytes", "n_removed", "n_spans", "kept"],
            )

    return joined.mapInArrow(cut, f"`{key}` {kind}, n_bytes long, n_removed long, n_spans long, kept binary")
