"""Column-level functions shared by batch and streaming jobs."""

from valence.functions.text import (
    ascii_strip,
    corpus_tokens,
    decode_utf8,
    encode_utf8,
    fold_ascii_case,
    fold_word,
    is_valid_utf8,
    tweet_tokens,
    window_end,
    window_start,
)

__all__ = [
    "ascii_strip", "corpus_tokens", "decode_utf8", "encode_utf8", "fold_ascii_case",
    "fold_word", "is_valid_utf8", "tweet_tokens", "window_end", "window_start",
]
