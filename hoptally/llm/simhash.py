"""Near-duplicate texts by SimHash fingerprints and exact Hamming distance.

A text's fingerprint takes a majority vote, bit by bit, over the hashes of its
word shingles. Two fingerprints within a few bits of each other are linked,
and linked texts form components.

Only distinct fingerprints are compared. The 64 bits are cut into bands; two
fingerprints that differ in at most ``radius`` bits agree on all bands but
``radius`` of them, so comparing those that share such a choice of bands finds every
link. Fingerprints that share bands are compared in tiles with exclusive-or and
bit counts. Within a crowded group, tiles whose population counts differ by
more than the radius are never brought together.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hoptally.llm.numbering import one_of_each, repeats
from hoptally.operators.components import component_roots
from hoptally.sources.workspace import materialize

SEED = 42
WORD = re.compile(rb"[^\x20\x09-\x0D]+")
# Bands beyond the radius on which linked fingerprints agree: more make smaller groups and more copies.
AGREEING_BANDS = 2
# Fingerprints compared at once, and the group size beyond which a group is dealt out by population count.
TILE = 2048
CROWDED = 16_384


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Bitwise majority over the shingle hashes of a text; 0 for a text without words."""
    words = WORD.findall(text.lower())
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = np.concatenate(([0], ends[:-1])).tolist()
    ends = (ends - 1)[min(shingle_words, len(words)) - 1 :].tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(line[a:b], SEED) for a, b in zip(starts, ends)], "<u8")
    votes = np.zeros(64, np.int64)
    for part in range(0, len(hashes), 65_536):
        bits = np.unpackbits(hashes[part : part + 65_536].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        votes += bits.sum(0, dtype=np.int64)
    return int(np.packbits(2 * votes > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(df: DataFrame, key: str, text: str, shingle_words: int) -> DataFrame:
    """``id, fingerprint`` of every row, the fingerprint as a signed long."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            signs = np.array(
                [fingerprint(t.as_py() or b"", shingle_words) for t in batch.column(1)], np.uint64
            )
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(signs.view(np.int64))], names=["id", "fingerprint"]
            )

    rows = df.select(F.col(key).alias("id"), F.col(text).cast("binary").alias("text"))
    return rows.mapInArrow(sign, f"id {df.schema[key].dataType.simpleString()}, fingerprint long")


def _band_masks(radius: int) -> list[int]:
    """Bit masks of every choice of bands on which two linked fingerprints may agree."""
    bands = radius + AGREEING_BANDS
    edges = [64 * i // bands for i in range(bands + 1)]
    masks = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]
    return [sum(chosen) for chosen in combinations(masks, AGREEING_BANDS)]


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def _smallest_linked(values: np.ndarray, radius: int) -> np.ndarray:
    """For each fingerprint of one group, the position of the first in its linked component."""
    order = np.argsort(np.bitwise_count(values), kind="stable")
    tiled, ones = values[order], np.bitwise_count(values[order]).astype(np.int64)
    root = np.arange(len(values))
    for a in range(0, len(tiled), TILE):
        left = tiled[a : a + TILE]
        for b in range(a, len(tiled), TILE):
            if ones[b] - ones[min(a + TILE, len(tiled)) - 1] > radius:
                break
            x, y = np.nonzero(np.bitwise_count(left[:, None] ^ tiled[None, b : b + TILE]) <= radius)
            _hook(root, x + a, y + b)
    first = np.empty(len(values), np.int64)
    first[order] = order[root]
    return first


def _hook(root: np.ndarray, x: np.ndarray, y: np.ndarray) -> None:
    """Join the components of each pair ``x[i], y[i]``; ``root`` holds flat trees before and after."""
    while True:
        a, b = root[x], root[y]
        apart = a != b
        if not apart.any():
            return
        x, y = x[apart], y[apart]
        np.minimum.at(root, np.maximum(a, b)[apart], np.minimum(a, b)[apart])
        while not np.array_equal(root, flat := root[root]):
            root[:] = flat


def links(distinct: DataFrame, radius: int) -> DataFrame:
    """``a, b``: links that connect all fingerprints within ``radius`` bits, a tree for each group.

    ``distinct`` holds each fingerprint once, in the column ``fingerprint``.
    """
    masks = F.array(*(F.lit(_signed(m)) for m in _band_masks(radius)))
    keyed = distinct.select(
        "fingerprint", F.posexplode(masks).alias("choice", "mask")
    ).select("fingerprint", "choice", F.col("fingerprint").bitwiseAND(F.col("mask")).alias("band"))
    sizes = keyed.groupBy("choice", "band").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    # In a crowded group a cell compares one population count with those up to ``radius`` above it.
    ones = F.bit_count("fingerprint")
    cells = F.when(F.col("size") > CROWDED, F.sequence(ones - radius, ones)).otherwise(
        F.array(F.lit(-1))
    )
    dealt = keyed.join(sizes, ["choice", "band"]).select(
        "choice", "band", F.explode(cells).alias("cell"), "fingerprint"
    )
    ordered = dealt.repartition("choice", "band", "cell").sortWithinPartitions("choice", "band", "cell")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in _runs(batches):
            if len(group) > 1:
                values = group.view(np.uint64)
                first = _smallest_linked(values, radius)
                linked = np.flatnonzero(first != np.arange(len(group)))
                if linked.size:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(group[linked]), pa.array(group[first[linked]])], names=["a", "b"]
                    )

    return ordered.mapInArrow(compare, "a long, b long")


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """The fingerprints of each run of rows that agree on every other column."""
    last, parts = None, []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = np.stack([batch.column(i).to_numpy().astype(np.int64) for i in range(3)], 1)
        values = batch.column(3).to_numpy()
        cuts = np.flatnonzero((keys[1:] != keys[:-1]).any(1)) + 1
        for start, part in zip([0, *cuts.tolist()], np.split(values, cuts)):
            key = tuple(keys[start].tolist())
            if key != last and parts:
                yield np.concatenate(parts)
                parts = []
            last = key
            parts.append(part)
    if parts:
        yield np.concatenate(parts)


def near_duplicates(
    df: DataFrame, key: str, text: str, shingle_words: int = 3, radius: int = 3
) -> DataFrame:
    """``key, fingerprint, component_id`` for every row of ``df``.

    ``fingerprint`` is a signed long. ``component_id`` is the smallest key that can
    be reached over fingerprints at most ``radius`` bits apart, the row's own
    included. Null and empty texts have the fingerprint 0 and are linked like
    any other; a text of fewer words than a shingle is one shingle. Rows that
    repeat a key are rows like any other.
    """
    signed = materialize(fingerprints(df, key, text, shingle_words), "fingerprints")
    distinct = materialize(
        signed.groupBy("fingerprint").agg(F.min("id").alias("smallest")), "distinct-fingerprints"
    )
    roots = component_roots(links(distinct, radius), "a", "b")
    rooted = distinct.join(roots, distinct["fingerprint"] == roots["node"], "left").select(
        "fingerprint", "smallest", F.coalesce("root", "fingerprint").alias("root")
    )
    smallest = rooted.groupBy("root").agg(F.min("smallest").alias("component_id"))
    named = rooted.join(smallest, "root").select("fingerprint", "component_id")
    return signed.join(named, "fingerprint").select(
        F.col("id").alias(key), "fingerprint", "component_id"
    )


def keep_one_of_each(
    df: DataFrame, key: str, text: str, shingle_words: int = 3, radius: int = 3
) -> DataFrame:
    """One row of each near-duplicate component of ``df``, that of the smallest key, also where keys repeat."""
    if repeats(df, key):
        return one_of_each(
            df,
            key,
            False,
            lambda rows, number: near_duplicates(rows, number, text, shingle_words, radius).withColumnRenamed("component_id", "group"),
        )
    found = near_duplicates(df, key, text, shingle_words, radius)
    kept = found.where(F.col(key).eqNullSafe(F.col("component_id"))).select(key)
    return df.join(kept, df[key].eqNullSafe(kept[key]), "left_semi")
