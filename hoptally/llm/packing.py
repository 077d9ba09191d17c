"""Packing of token sequences with as little padding as possible.

Documents become token ids, long ones are cut, and the pieces are packed into
sequences of one fixed length. Packing depends on the pieces' lengths alone,
and there are no more lengths than a sequence has tokens. So Spark counts the
pieces of each length, the counts are packed, and every piece finds its place
from its length and its number among the pieces of that length. What is
gathered is one count for each length, at any corpus size.

The counts are first shrunk by Martello and Toth's reduction: a small set of
lengths that no other filling of a sequence can better is fixed for good. Best fit
decreasing packs the remainder.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hoptally.llm.numbering import number_in_groups, unused_name
from hoptally.llm.token_ids import rank_file, token_encoder

# Ends every document.
SEPARATOR = np.array([0], "<u4").tobytes()
# Tokens sent on in one Arrow batch.
BATCH_TOKENS = 1_000_000

# A filling: how many sequences have it, and the lengths in it.
Filling = tuple[int, tuple[int, ...]]


def token_pieces(
    df: DataFrame, key: str, text: str, length: int = 2048, tokenizer_dir: str | None = None
) -> DataFrame:
    """``key, piece, start, length, ids``: every document's token ids, cut where they exceed ``length``.

    ``ids`` holds little-endian unsigned 32-bit ids and ends with id 0 in a
    document's last piece. All pieces but the first have ``length`` ids. A
    null or empty text is the single id 0.
    """
    path = rank_file(tokenizer_dir)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = token_encoder(path)
        for batch in batches:
            rows, tokens = [], 0
            for at, text in enumerate(batch.column(1)):
                ids = encoder.encode(text.as_py() or "") + SEPARATOR
                total = len(ids) // 4
                cuts = [0, *range(total % length or length, total + 1, length)]
                for piece, (start, end) in enumerate(zip(cuts, cuts[1:])):
                    rows.append((at, piece, start, end - start, ids[4 * start : 4 * end]))
                tokens += total
                if tokens >= BATCH_TOKENS:
                    yield _piece_batch(batch, rows)
                    rows, tokens = [], 0
            if rows:
                yield _piece_batch(batch, rows)

    kind = df.schema[key].dataType.simpleString()
    return df.select(F.col(key), F.col(text)).mapInArrow(
        encode, f"`{key}` {kind}, piece int, start long, length long, ids binary"
    )


def _piece_batch(batch: pa.RecordBatch, rows: list[tuple]) -> pa.RecordBatch:
    at, piece, start, length, ids = zip(*rows)
    return pa.RecordBatch.from_arrays(
        [
            batch.column(0).take(pa.array(at)),
            pa.array(piece, pa.int32()),
            pa.array(start, pa.int64()),
            pa.array(length, pa.int64()),
            pa.array(ids, pa.binary()),
        ],
        names=[batch.schema.names[0], "piece", "start", "length", "ids"],
    )


def _shortest(sizes: np.ndarray, free: np.ndarray, pieces: int) -> float:
    """Total length of the ``pieces`` shortest free pieces with one of ``sizes``; infinite if there are fewer."""
    head = sizes[:pieces]
    chosen = np.repeat(head, np.minimum(free[head], pieces))[:pieces]
    return chosen.sum() if len(chosen) == pieces else np.inf


def _dominating(free: np.ndarray, big: int, capacity: int) -> tuple[int, ...] | None:
    """Lengths that fill a sequence with ``big`` at least as well as any others, where that is provable.

    ``free`` counts the other free pieces by length. One filling dominates another when each
    piece of the other, or group of them, fits in place of a piece of its own.
    """
    room = capacity - big
    sizes = np.flatnonzero(free[: room + 1])
    if not len(sizes):
        return (big,)
    best = int(sizes[-1])
    if best == room or _shortest(sizes, free, 2) > room:
        return (big, best)
    if _shortest(sizes, free, 3) <= room:
        return None
    # At most two others fit: the fullest pair decides.
    others = np.searchsorted(sizes, room - sizes, "right") - 1
    others = np.minimum(others, np.arange(len(sizes)))
    others = np.where((others == np.arange(len(sizes))) & (free[sizes] < 2), others - 1, others)
    sums = np.where(others >= 0, sizes + sizes[others], 0)
    if sums.max() <= best:
        return (big, best)
    if sums[-1] == sums.max() and others[-1] >= 0:
        partner = int(sizes[others[-1]])
        if _shortest(sizes[sizes > partner], free, 2) > room:
            return (big, best, partner)
    return None


def reduce_dominated(free: np.ndarray, capacity: int) -> list[Filling]:
    """Fix every provably best filling and take its pieces out of ``free``."""
    fixed: list[Filling] = []
    shrinking = True
    while shrinking:
        shrinking = False
        for big in np.flatnonzero(free)[::-1].tolist():
            while free[big]:
                free[big] -= 1
                filling = _dominating(free, big, capacity)
                free[big] += 1
                if filling is None:
                    break
                uses = Counter(filling)
                copies = int(min(free[s] // n for s, n in uses.items()))
                for s, n in uses.items():
                    free[s] -= copies * n
                fixed.append((copies, filling))
                shrinking = True
    return fixed


def best_fit(free: np.ndarray, capacity: int) -> list[Filling]:
    """Pack pieces from long to short, each into the fullest sequence that still has room."""
    open_by_room: dict[int, list[Filling]] = {}

    def put(copies: int, filling: tuple[int, ...], room: int) -> None:
        if copies:
            open_by_room.setdefault(room, []).append((copies, filling))

    for size in np.flatnonzero(free)[::-1].tolist():
        left = int(free[size])
        for room in sorted(r for r in open_by_room if r >= size):
            each = room // size
            waiting = open_by_room.pop(room)
            while waiting and left:
                copies, filling = waiting.pop()
                filled = min(copies, left // each)
                put(filled, filling + (size,) * each, room - each * size)
                left -= filled * each
                if filled < copies and left:
                    put(1, filling + (size,) * left, room - left * size)
                    filled, left = filled + 1, 0
                put(copies - filled, filling, room)
            for copies, filling in waiting:
                put(copies, filling, room)
            if not left:
                break
        each = capacity // size
        put(left // each, (size,) * each, capacity - each * size)
        put(int(left % each > 0), (size,) * (left % each), capacity - left % each * size)
    return [filling for fillings in open_by_room.values() for filling in fillings]


def plan_fillings(counts: dict[int, int], capacity: int) -> list[Filling]:
    """Fillings that place ``counts[length]`` pieces of every length."""
    free = np.zeros(capacity + 1, np.int64)
    for size, count in counts.items():
        free[size] = count
    return reduce_dominated(free, capacity) + best_fit(free, capacity)


def _places(fillings: list[Filling]) -> np.ndarray:
    """Rows ``length, first number, first sequence, pieces a sequence, offset``, sorted: where pieces go."""
    rows, used, sequence = [], Counter(), 0
    for copies, filling in fillings:
        offset = 0
        for size, each in sorted(Counter(filling).items(), reverse=True):
            rows.append((size, used[size], sequence, each, offset))
            used[size] += copies * each
            offset += size * each
        sequence += copies
    return np.array(sorted(rows), np.int64).reshape(-1, 5)


def pack(pieces: DataFrame, length: str, capacity: int = 2048) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``: places in sequences of at most ``capacity`` tokens.

    ``length`` names a column of lengths from 1 to ``capacity``, without
    nulls. The pieces of a sequence follow one another from offset 0 without
    gaps. Equal rows are packed each for itself; no rows give no sequences. Input columns
    named ``sequence_id`` or ``offset`` are replaced.
    """
    number = unused_name(pieces, "number")
    numbered = number_in_groups(pieces, length, number)
    counts = {r[0]: r[1] for r in numbered.groupBy(length).count().collect()}
    places = _places(plan_fillings(counts, capacity))
    shift = np.int64(40)
    keys = (places[:, 0] << shift) + places[:, 1]
    rest = [c for c in pieces.columns if c.lower() not in ("sequence_id", "offset")]

    def place(size: pd.Series, nth: pd.Series) -> pd.DataFrame:
        size, nth = size.to_numpy().astype(np.int64), nth.to_numpy()
        row = places[np.searchsorted(keys, (size << shift) + nth, "right") - 1]
        nth = nth - row[:, 1]
        return pd.DataFrame({"sequence_id": row[:, 2] + nth // row[:, 3], "offset": row[:, 4] + nth % row[:, 3] * size})

    # Only lengths and numbers go to Python; token ids stay where they are.
    placed = F.pandas_udf(place, "sequence_id long, offset long")(length, number)
    return numbered.select(*rest, placed.alias(number)).select(*rest, f"{number}.sequence_id", f"{number}.offset")
