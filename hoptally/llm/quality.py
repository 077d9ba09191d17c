"""Document quality from a generalised additive model with pairwise interactions.

Every feature of a text falls into a bin, and a lookup table gives the bin's
share of the score; some pairs of features have a table in two dimensions. The
tables are learnt by cyclic boosting: very shallow trees, one feature after
another, each fitted to what is still unexplained (Lou et al., "Accurate
Intelligible Models with Pairwise Interactions"). Scoring adds up table entries.

The model learns from a bounded sample of labelled rows, on the Spark driver; every
document is read and scored in parallel.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Labelled rows learnt from: those with the smallest hash of their key.
TRAINING_ROWS = 20_000
BINS, PAIR_BINS, PAIRS = 32, 8, 8
ROUNDS, PAIR_ROUNDS, RATE, SMOOTHING = 120, 40, 0.15, 5.0

FEATURES = (
    "log_bytes", "upper", "digits", "full_stops", "exclamations", "symbols", "non_ascii", "white_space",
    "line_feeds", "word_length", "distinct_words", "distinct_lines", "capitalised_words",
)


def _byte_classes() -> np.ndarray:
    """One column for each class of bytes that features count."""
    classes = [
        range(65, 91), range(97, 123), range(48, 58), b".,;:?", b"!", b"#$%&*+/<=>@[\\]^_`{|}~",
        range(128, 256), b" \t\r\n\f\v", b"\n",
    ]
    table = np.zeros((256, len(classes)))
    for column, members in enumerate(classes):
        table[list(members), column] = 1
    return table


BYTE_CLASSES = _byte_classes()


def text_features(text: bytes) -> np.ndarray:
    """Values of ``FEATURES`` for one whole text; all of them 0 for an empty one."""
    if not text:
        return np.zeros(len(FEATURES))
    counts = np.bincount(np.frombuffer(text, np.uint8), minlength=256) @ BYTE_CLASSES
    upper, lower, digits, stops, exclamations, symbols, other, white, feeds = counts
    words, lines = text.split(), text.split(b"\n")
    n, size = max(1, len(words)), len(text)
    return np.array(
        [
            np.log(size), upper / max(1, upper + lower), digits / size, stops / n, exclamations / n,
            symbols / n, other / size, white / size, feeds / n, (size - white) / n, len(set(words)) / n,
            len(set(lines)) / len(lines), sum(w[:1].isupper() for w in words) / n,
        ]
    )


@dataclass
class AdditiveModel:
    """Bin edges and lookup tables; a score is the logistic function of the entries' sum."""

    edges: list[np.ndarray]
    coarse: list[np.ndarray]
    intercept: float
    tables: list[np.ndarray]
    pairs: dict[tuple[int, int], np.ndarray]

    def score(self, features: np.ndarray) -> np.ndarray:
        total = np.full(len(features), self.intercept)
        for column, (edges, table) in enumerate(zip(self.edges, self.tables)):
            total += table[np.searchsorted(edges, features[:, column], "right")]
        for (a, b), table in self.pairs.items():
            total += table[
                np.searchsorted(self.coarse[a], features[:, a], "right"),
                np.searchsorted(self.coarse[b], features[:, b], "right"),
            ]
        return 1 / (1 + np.exp(-total))


def _gain(g: np.ndarray, h: np.ndarray) -> np.ndarray:
    return g * g / (h + SMOOTHING)


def _line_tree(g: np.ndarray, h: np.ndarray, depth: int = 2) -> np.ndarray:
    """Steps of a tree with up to ``depth`` levels over the bins of one feature."""
    left_g, left_h = np.cumsum(g)[:-1], np.cumsum(h)[:-1]
    whole_g, whole_h = g.sum(), h.sum()
    if depth and len(g) > 1:
        gains = _gain(left_g, left_h) + _gain(whole_g - left_g, whole_h - left_h)
        cut = int(gains.argmax()) + 1
        if gains[cut - 1] > _gain(whole_g, whole_h) + 1e-9:
            return np.concatenate([_line_tree(g[:cut], h[:cut], depth - 1), _line_tree(g[cut:], h[cut:], depth - 1)])
    return np.full(len(g), whole_g / (whole_h + SMOOTHING))


def _quadrants(g: np.ndarray, h: np.ndarray) -> tuple[float, np.ndarray]:
    """Gain and steps of the best tree that cuts each of two features once."""
    low = [np.cumsum(np.cumsum(x, 0), 1) for x in (g, h)]
    parts = []
    for c in low:
        a, rows, columns = c[:-1, :-1], c[:-1, -1:], c[-1:, :-1]
        parts.append([a, rows - a, columns - a, c[-1, -1] - rows - columns + a])
    gains = sum(_gain(pg, ph) for pg, ph in zip(*parts))
    i, j = np.unravel_index(gains.argmax(), gains.shape)
    values = [pg[i, j] / (ph[i, j] + SMOOTHING) for pg, ph in zip(*parts)]
    steps = np.empty_like(g)
    steps[: i + 1, : j + 1], steps[: i + 1, j + 1 :], steps[i + 1 :, : j + 1], steps[i + 1 :, j + 1 :] = values
    return float(gains[i, j]), steps


def fit(features: np.ndarray, labels: np.ndarray) -> AdditiveModel:
    """Learn the tables from rows of features and labels 0 or 1; without rows every score is 0.5."""
    n, width = len(labels), features.shape[1]
    if not n:
        nothing = [np.zeros(0)] * width
        return AdditiveModel(nothing, nothing, 0.0, [np.zeros(1)] * width, {})

    def cuts(bins: int) -> list[np.ndarray]:
        return [np.unique(np.quantile(x, np.arange(1, bins) / bins)) for x in features.T]

    edges, coarse = cuts(BINS), cuts(PAIR_BINS)
    binned = [np.searchsorted(e, x, "right") for e, x in zip(edges, features.T)]
    blocks = [np.searchsorted(e, x, "right") for e, x in zip(coarse, features.T)]
    rate = (labels.sum() + 1) / (n + 2)
    intercept = float(np.log(rate / (1 - rate)))
    total = np.full(n, intercept)
    tables = [np.zeros(len(e) + 1) for e in edges]

    def slopes() -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-total))
        return labels - p, p * (1 - p)

    for _ in range(ROUNDS):
        for table, at in zip(tables, binned):
            g, h = (np.bincount(at, x, len(table)) for x in slopes())
            steps = RATE * _line_tree(g, h)
            table += steps
            total += steps[at]

    shapes = {
        (a, b): (len(coarse[a]) + 1, len(coarse[b]) + 1)
        for a, b in combinations(range(width), 2)
        if len(coarse[a]) and len(coarse[b])
    }

    def pair_tree(pair: tuple[int, int]) -> tuple[float, np.ndarray]:
        rows, columns = shapes[pair]
        at = blocks[pair[0]] * columns + blocks[pair[1]]
        return _quadrants(*(np.bincount(at, x, rows * columns).reshape(rows, columns) for x in slopes()))

    strongest = sorted(shapes, key=lambda pair: -pair_tree(pair)[0])[:PAIRS]
    pairs = {pair: np.zeros(shapes[pair]) for pair in strongest}
    for _ in range(PAIR_ROUNDS):
        for (a, b), table in pairs.items():
            steps = RATE * pair_tree((a, b))[1]
            table += steps
            total += steps[blocks[a], blocks[b]]
    return AdditiveModel(edges, coarse, intercept, tables, pairs)


def _features_of(texts: pa.Array) -> np.ndarray:
    return np.array([text_features(t.as_py() or b"") for t in texts]).reshape(-1, len(FEATURES))


def train(df: DataFrame, labels: DataFrame, key: str, text: str, label: str) -> AdditiveModel:
    """A model of ``label`` (0 or 1) from the texts that ``labels`` marks by ``key``.

    At most ``TRAINING_ROWS`` labels are used. Null keys and labels are left
    out; a null text counts as empty.
    """
    chosen = (
        labels.where(F.col(key).isNotNull() & F.col(label).isin(0, 1))
        .select(F.col(key).alias("labelled"), F.col(label).cast("double").alias("target"))
        .orderBy(F.xxhash64("labelled"), "labelled", "target")
        .limit(TRAINING_ROWS)
    )

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = _features_of(batch.column(0))
            yield pa.RecordBatch.from_arrays(
                [pa.array(values.tolist(), pa.list_(pa.float64())), batch.column(1)], names=["features", "target"]
            )

    texts = df.select(F.col(key).alias("labelled"), F.col(text).cast("binary").alias("text"))
    rows = (
        texts.join(F.broadcast(chosen), "labelled")
        .select("text", "target")
        .mapInArrow(measure, "features array<double>, target double")
        # Repeated keys can't make more of them.
        .orderBy(F.xxhash64("features", "target"))
        .limit(TRAINING_ROWS)
        .toArrow()
    )
    features = np.array(rows.column("features").to_pylist()).reshape(-1, len(FEATURES))
    # Rows come in any order; sums of floats don't.
    order = np.lexsort([rows.column("target").to_numpy(), *features.T])
    return fit(features[order], rows.column("target").to_numpy()[order])


def add_score(df: DataFrame, text: str, model: AdditiveModel, score: str = "score") -> DataFrame:
    """``df`` with the model's ``score`` of ``text``, from 0 to 1; a null text counts as empty."""

    @F.arrow_udf("double")
    def scored(texts: pa.Array) -> pa.Array:
        return pa.array(model.score(_features_of(texts)))

    return df.withColumn(score, scored(F.col(text).cast("binary")))
