"""Token ids of whole texts, from a byte-level BPE rank file."""

from __future__ import annotations

import base64
import os
import re
from functools import cache

import tiktoken

RANK_FILE = "byte_bpe_50k.tiktoken"
# The vocabulary's one special token.
SPECIAL = {"<|endoftext|>": 50256}
# The pattern that splits texts for this vocabulary, up to its last part.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|"
# White space goes in one piece, but for the last character before a word.
ANY_SPACE = r"\s+(?!\S)|\s+"
# The same where no two white-space characters meet; without the look-ahead it runs half as long again.
SINGLE_SPACE = r"\s"
ADJACENT_SPACE = re.compile(r"\s\s")


def rank_file(tokenizer_dir: str | None = None) -> str:
    """Path of the rank file in ``tokenizer_dir``, by default the folder TOKENIZER_DIR names."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANK_FILE)


class TokenEncoder:
    """Encodes texts to little-endian unsigned 32-bit token ids; ``<|endoftext|>`` in a text is the token of that name."""

    def __init__(self, path: str):
        with open(path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self._any, self._single = (
            tiktoken.Encoding("byte-bpe", pat_str=WORDS + space, mergeable_ranks=ranks, special_tokens=SPECIAL)
            for space in (ANY_SPACE, SINGLE_SPACE)
        )

    def encode(self, text: str) -> bytes:
        """The ids of ``text`` as bytes, four per id."""
        encoding = self._any if ADJACENT_SPACE.search(text) else self._single
        return encoding.encode_to_numpy(text, allowed_special="all").astype("<u4", copy=False).tobytes()


@cache
def token_encoder(path: str) -> TokenEncoder:
    """The encoder for the rank file at ``path``, one for each worker process."""
    return TokenEncoder(path)
