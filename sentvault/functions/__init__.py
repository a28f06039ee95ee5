"""Column-level building blocks: line and sentence cutting, rendering, number parsing."""

from sentvault.functions.text import (
    parse_long,
    render,
    sentence_count,
    split_lines,
    split_sentences,
    text_sentences,
)

__all__ = [
    "parse_long",
    "render",
    "sentence_count",
    "split_lines",
    "split_sentences",
    "text_sentences",
]
