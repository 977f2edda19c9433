"""Column expressions for post and corpus text.

All of these are built-in Spark expressions, so they run inside whole-stage
code generation with no Python in the hot path.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A-Z and a-z, for case folding that leaves every other letter alone.
UPPER_ASCII = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
LOWER_ASCII = "abcdefghijklmnopqrstuvwxyz"

# Code points above U+007F (Java regex, code-point aware).
NON_ASCII_PATTERN = r"[^\x00-\x7F]"
# Runs of ASCII whitespace: tab, newline, vertical tab, form feed, carriage return, space.
ASCII_SPACE_RUN_PATTERN = r"[\t\n\x0B\f\r ]+"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def fold_ascii_case(c) -> Column:
    """Lowercase A-Z only; accented and other letters are kept as they are."""
    return F.translate(_col(c), UPPER_ASCII, LOWER_ASCII)


def fold_word(word: str) -> str:
    """Python twin of :func:`fold_ascii_case` for parameters such as tracked words."""
    return word.translate(str.maketrans(UPPER_ASCII, LOWER_ASCII))


def ascii_strip(c) -> Column:
    """Delete every code point above U+007F, without transliteration; null gives ''."""
    return F.regexp_replace(F.coalesce(_col(c), F.lit("")), NON_ASCII_PATTERN, "")


def tweet_tokens(c) -> Column:
    """Distinct tokens of a post as the lexicon scorer sees them.

    ASCII strip, lowercase, split on single spaces only (so punctuation, tabs
    and newlines stay inside tokens and empty tokens from leading, trailing or
    double spaces are kept), then distinct in order of first occurrence. Empty
    or null text gives ``['']``.
    """
    return F.array_distinct(F.split(F.lower(ascii_strip(c)), " ", -1))


def corpus_tokens(c) -> Column:
    """Ordered word tokens of a corpus line, repeats kept.

    Lowercase A-Z only, split on runs of ASCII whitespace and keep pieces of at
    least three UTF-8 bytes; blank lines give an empty array.
    """
    pieces = F.split(fold_ascii_case(F.coalesce(_col(c), F.lit(""))), ASCII_SPACE_RUN_PATTERN, -1)
    return F.filter(pieces, lambda t: F.octet_length(t) >= 3)


def decode_utf8(c) -> Column:
    """Decode a binary payload as UTF-8, replacing invalid bytes by U+FFFD; null gives ''."""
    return F.coalesce(F.make_valid_utf8(_col(c).cast("string")), F.lit(""))


def is_valid_utf8(c) -> Column:
    """True when the binary payload is well-formed UTF-8 (null stays null)."""
    return F.is_valid_utf8(_col(c).cast("string"))


def encode_utf8(c) -> Column:
    """Encode text as UTF-8 bytes, byte for byte."""
    return F.encode(_col(c), "UTF-8")


def window_start(ts, seconds: int) -> Column:
    """Start of the epoch-aligned tumbling window of ``seconds`` holding ``ts``."""
    width = int(seconds) * 1_000_000
    micros = F.unix_micros(_col(ts))
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(width)))


def window_end(start, seconds: int) -> Column:
    return F.timestamp_micros(F.unix_micros(_col(start)) + F.lit(int(seconds) * 1_000_000))
