"""Built-in column expressions: tokens, line pieces, edge fields and UTC calendar days."""
from hoptally.functions.text import collection_of, has_visible_char, line_pieces, tokens

__all__ = [
    "collection_of",
    "has_visible_char",
    "line_pieces",
    "tokens",
]
