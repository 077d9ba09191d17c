"""Encoding to and decoding from the ids of a SentencePiece BPE vocabulary.

The vocabulary is read from its model file; merging is done here, for all new
words of a batch at once. Their symbols lie in one flat array. In each round
every word looks up its adjacent pairs, merges the pair that makes the best
piece, leftmost first, and the array closes up; words in which no pair makes
a piece are done. Each task remembers the words it has encoded.
"""

from __future__ import annotations

import codecs
import os
import re
import sys
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column
from pyspark.sql import functions as F

MODEL_FILE = "piece_bpe_32k.model"
# How pieces write a space.
SPACE = "▁"
LATIN = "A-Za-zÀ-ÖØ-öø-ɏ"
# Ways to cut a text into words by neighbouring characters alone: letters apart from others, at spaces only, not at all.
WORDS = [
    re.compile(f"{SPACE}*[{LATIN}]+|{SPACE}*[^{SPACE}{LATIN}]+|{SPACE}+"),
    re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+"),
    re.compile(r"(?s).+"),
]
# Encoded words that a task remembers at most.
KNOWN_WORDS = 500_000
# Texts are encoded this many characters, or one text, at a time.
SLICE_CHARS = 1 << 22
NO_PIECE = np.iinfo(np.int64).max
UNKNOWN = " ⁇ "


def model_file(tokenizer_dir: str | None = None) -> str:
    """Path of the model file in ``tokenizer_dir``, by default the folder TOKENIZER_DIR names."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], MODEL_FILE)


def _replace_byte(error: UnicodeDecodeError) -> tuple[str, int]:
    return "�", error.start + 1


codecs.register_error("replace-each-byte", _replace_byte)


class Subwords:
    """A vocabulary whose texts start with a space of their own and keep all other white space."""

    def __init__(self, path: str):
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        size = model.get_piece_size()
        names = [model.id_to_piece(i) for i in range(size)]
        self.bytes = np.zeros(256, np.int64)
        surfaces = [name.replace(SPACE, " ").encode() for name in names]
        plain = {}
        for i, name in enumerate(names):
            if model.is_byte(i):
                self.bytes[int(name[1:-1], 16)] = i
                surfaces[i] = bytes([int(name[1:-1], 16)])
            elif model.is_control(i):
                surfaces[i] = b""
            elif model.is_unknown(i):
                surfaces[i] = UNKNOWN.encode()
            else:
                plain[name] = i
        self.size = size
        # The second half serves texts that start with the piece: their own space is left out.
        self.surfaces = pa.array(surfaces + [s[s.startswith(b" ") and not model.is_unknown(i) :] for i, s in enumerate(surfaces)], pa.binary())
        self.silent = np.array([not s for s in surfaces])
        self._read_pairs(plain, model)
        # The shortest words that no piece goes beyond are encoded each for itself.
        self.words = next(w for w in WORDS if all(len(w.findall(name)) == 1 for name in plain))
        self.known: dict[str, bytes] = {}

    def _read_pairs(self, plain: dict[str, int], model: sentencepiece.SentencePieceProcessor) -> None:
        """Which pairs of symbols make which piece, and how good it is."""
        # A symbol is a piece by its id, or a character that only occurs inside pieces.
        symbols = dict(plain)
        for name in plain:
            for char in name:
                symbols.setdefault(char, self.size + len(symbols))
        self.limit = self.size + len(symbols) + 1
        self.chars = np.full(sys.maxunicode + 1, self.limit - 1, np.int64)
        for symbol, i in symbols.items():
            if len(symbol) == 1:
                self.chars[ord(symbol)] = i
        scores = {name: model.get_score(i) for name, i in plain.items()}
        order = {score: rank for rank, score in enumerate(sorted(set(scores.values()), reverse=True))}
        pairs, overtaken, holders = {}, set(), {}
        for name, i in plain.items():
            holders.setdefault(scores[name], []).append(i)
            for cut in range(1, len(name)):
                a, b = name[:cut], name[cut:]
                if a in symbols and b in symbols:
                    pairs[symbols[a] * self.limit + symbols[b]] = (order[scores[name]], i)
                    overtaken |= {plain[s] for s in (a, b) if s in plain and scores[s] <= scores[name]}
        self.pairs = np.array(sorted(pairs), np.int64)
        self.ranks, self.made = np.array([pairs[k] for k in self.pairs.tolist()], np.int64).reshape(-1, 2).T
        # A new piece may at once be part of a better one, before its next occurrence is merged: those go one at a time.
        overtaken |= {i for ids in holders.values() if len(ids) > 1 for i in ids}
        self.one_by_one = np.isin(self.made, list(overtaken))

    def _find_pairs(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """How good the piece is that each pair makes, and where the pair stands in the table."""
        keys = left * self.limit + right
        found = np.minimum(np.searchsorted(self.pairs, keys), len(self.pairs) - 1)
        return np.where(self.pairs[found] == keys, self.ranks[found], NO_PIECE), found

    def _merge(self, symbols: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merge the ``symbols`` of each ``word`` until no pair makes a piece; returns them with their first places."""
        at = np.arange(len(symbols))
        rank, found = self._find_pairs(symbols, np.append(symbols[1:], self.limit - 1))
        rank[:-1][word[:-1] != word[1:]] = NO_PIECE
        done = []
        while len(symbols):
            starts = np.flatnonzero(np.diff(word, prepend=-1))
            lengths = np.diff(np.append(starts, len(word)))
            best = np.repeat(np.minimum.reduceat(rank, starts), lengths)
            # Words without a pair are done and leave the array.
            still = best < NO_PIECE
            done.append((symbols[~still], at[~still]))
            chosen = np.flatnonzero(still & (rank == best))
            if not len(chosen):
                break
            # Of pairs that overlap, every other one merges, from the left.
            nth = np.arange(len(chosen))
            nth -= np.maximum.accumulate(np.where(np.diff(chosen, prepend=-2) != 1, nth, 0))
            first = np.diff(word[chosen], prepend=-1) != 0
            chosen = chosen[np.where(self.one_by_one[found[chosen]], first, nth % 2 == 0)]
            symbols[chosen] = self.made[found[chosen]]
            still[chosen + 1] = False
            changed = (np.cumsum(still) - 1)[chosen]
            symbols, word, at, rank, found = (part[still] for part in (symbols, word, at, rank, found))
            # Only pairs with a new piece have changed.
            changed = np.concatenate((changed, np.maximum(changed - 1, 0)))
            after = np.minimum(changed + 1, len(symbols) - 1)
            rank[changed], found[changed] = self._find_pairs(symbols[changed], symbols[after])
            rank[changed[(word[changed] != word[after]) | (after == changed)]] = NO_PIECE
        symbols, at = (np.concatenate(part) for part in zip(*done))
        order = np.argsort(at)
        return symbols[order], at[order]

    def _encode_words(self, words: list[str]) -> None:
        """Remember the ids of ``words``, little-endian unsigned 32-bit numbers."""
        chars = np.frombuffer("".join(words).encode("utf-32-le"), "<u4")
        word = np.repeat(np.arange(len(words)), [len(w) for w in words])
        symbols, at = self._merge(self.chars[chars], word)
        ends = np.cumsum(np.bincount(word[at], minlength=len(words))).tolist()
        ids = symbols.astype("<u4").tobytes()
        self.known.update((text, ids[4 * a : 4 * b]) for text, a, b in zip(words, [0, *ends], ends))
        # Characters that no piece stands for are spelt out in bytes.
        for n in np.unique(word[at[symbols >= self.size]]).tolist():
            spelt = [
                self.bytes[list(chr(chars[at[i]]).encode())] if symbols[i] >= self.size else symbols[i : i + 1]
                for i in range(ends[n - 1] if n else 0, ends[n])
            ]
            self.known[words[n]] = np.concatenate(spelt).astype("<u4").tobytes()

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of every text, little-endian unsigned 32-bit numbers; none for an empty text."""
        split = [self.words.findall(SPACE + t.replace(" ", SPACE)) if t else [] for t in texts]
        if len(self.known) > KNOWN_WORDS:
            self.known.clear()
        new = list(set().union(*split) - self.known.keys())
        if new:
            self._encode_words(new)
        return [b"".join(map(self.known.__getitem__, words)) for words in split]

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """The text of every list of ids. Bytes that are no character become U+FFFD, each for itself; control ids are left out."""
        flat, ends = ids.flatten().to_numpy().astype(np.int64), np.cumsum(ids.value_lengths().fill_null(0).to_numpy())
        spoken = np.flatnonzero(~self.silent[flat])
        starts = np.concatenate(([0], ends[:-1]))
        leading = np.searchsorted(spoken, starts)
        leading = spoken[leading[leading < np.searchsorted(spoken, ends)]]
        flat[leading] += self.size
        pieces = self.surfaces.take(pa.array(flat))
        offsets = np.frombuffer(pieces.buffers()[1], np.int32)[np.concatenate(([0], ends))]
        whole = pa.Array.from_buffers(pa.binary(), len(ids), [None, pa.py_buffer(offsets.tobytes()), pieces.buffers()[2]])
        try:
            return whole.cast(pa.string())
        except pa.ArrowInvalid:
            return pa.array([b.decode("utf-8", "replace-each-byte") for b in whole.to_pylist()], pa.string())


@cache
def vocabulary(path: str) -> Subwords:
    """The vocabulary at ``path``, one for each worker process."""
    return Subwords(path)


def _slices(texts: Iterator[str]) -> Iterator[list[str]]:
    held, size = [], 0
    for text in texts:
        if held and size + len(text) > SLICE_CHARS:
            yield held
            held, size = [], 0
        held.append(text)
        size += len(text)
    yield held


def encode(text: Column, path: str | None = None) -> Column:
    """The ids of ``text`` as ``array<int>``; a null text is empty and has none."""
    path = path or model_file()

    @F.arrow_udf("array<int>")
    def ids_of(texts: pa.Array) -> pa.Array:
        words = vocabulary(path)
        parts = [ids for held in _slices(t.as_py() or "" for t in texts) for ids in words.encode(held)]
        ends = np.cumsum([0, *map(len, parts)]) // 4
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(parts), "<i4")))

    return ids_of(text)


def decode(ids: Column, path: str | None = None) -> Column:
    """The text that ``ids`` stand for; no ids, or null, give an empty text."""
    path = path or model_file()

    @F.arrow_udf("string")
    def text_of(lists: pa.Array) -> pa.Array:
        return vocabulary(path).decode(lists)

    return text_of(ids)
