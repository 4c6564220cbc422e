"""Text cleaning for manually entered register fields."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from maisonry.functions.columns import ColumnOrName, as_column

# The code points with Unicode's White_Space property.
_WHITESPACE_CODE_POINTS = (
    *range(0x09, 0x0E),
    0x20,
    0x85,
    0xA0,
    0x1680,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
)
WHITESPACE = "".join(map(chr, _WHITESPACE_CODE_POINTS))


def strip_text(text: ColumnOrName) -> Column:
    """Strip leading and trailing Unicode whitespace; ``trim`` would leave tabs and non-breaking spaces."""
    return F.btrim(text, F.lit(WHITESPACE))


def strip_to_null(text: ColumnOrName) -> Column:
    """Strip whitespace and convert empty strings to null."""
    return F.nullif(strip_text(text), F.lit(""))


def equals_stripped(text: ColumnOrName, expected: str) -> Column:
    """Check whether the stripped text equals ``expected``.

    Only the rare padded values are stripped, and the expression allows predicate pushdown.
    """
    text = as_column(text)
    return (text == expected) | (
        text.contains(expected) & (strip_text(text) == expected)
    )


def is_not_blank(text: ColumnOrName) -> Column:
    """Check whether the text is non-empty after stripping, short-circuiting on a visible ASCII first character."""
    return as_column(text).between("!", "~") | (strip_text(text) != "")


def pad_department(code: ColumnOrName) -> Column:
    """Zero-pad a department code to two characters; a plain ``lpad`` would truncate ``971`` to ``97``."""
    code = as_column(code)
    return F.when(F.length(code) < 2, F.lpad(code, 2, "0")).otherwise(code)


def trigrams(text: ColumnOrName) -> Column:
    """Return the distinct character trigrams of the lowercased words in a string.

    Each word is padded with two leading spaces and one trailing space, which gives its prefix more weight.
    """
    padded_text = F.concat(F.lit(" "), F.lower(text), F.lit(" "))
    padded_words = F.regexp_replace(padded_text, r"[^\p{L}\p{Nd}]++", " |  ")
    return F.array_distinct(
        F.regexp_extract_all(padded_words, F.lit(r"(?=([^|]{3}))."), 1)
    )
