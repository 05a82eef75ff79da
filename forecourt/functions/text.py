"""Text tokenization and number formatting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import array_remove, format_number, lower, split

# Split on runs of U+0009 to U+000D and U+0020; no-break and ideographic spaces are not delimiters.
WORD_SPLIT_PATTERN = r"\s+"

# Terms are runs of letters, combining marks and digits in any script.
TERM_SPLIT_PATTERN = r"[^\p{L}\p{M}\p{N}]+"


def words(text: Column | str) -> Column:
    """Split text on whitespace, preserving case, punctuation and empty leading/trailing tokens."""
    return split(text, WORD_SPLIT_PATTERN)


def terms(text: Column | str) -> Column:
    """Tokenize text into lowercase terms without punctuation, for use as model features."""
    return array_remove(split(lower(text), TERM_SPLIT_PATTERN), "")


def whole_number_text(number: Column | str) -> Column:
    """Format as a whole number such as ``1,234``, with half-even rounding, regardless of locale."""
    return format_number(number, 0)
