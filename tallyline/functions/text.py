"""Text expressions: the two tokenizers, trimming and byte decoding.

Each function returns a Column, so it stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Runs of characters for which Java's Character.isWhitespace is false.  This is
# the record tokenizer's notion of a field: tab, LF, VT, FF, CR, U+001C..U+001F,
# space and the Unicode space separators other than the no-break ones split
# fields; U+00A0, U+2007 and U+202F do not.
NON_WHITESPACE_RUN = r"\P{javaWhitespace}+"

# Leading or trailing characters at or below U+0020, which is what trimming a
# dataset line removes (spaces, tabs, carriage returns and other controls).
# \z rather than $ so that a final line separator is not treated as the end.
CONTROL_EDGES = r"^[\x00-\x20]+|[\x00-\x20]+\z"


def single_space_tokens(line: Column) -> Column:
    """Split a line on each single space U+0020.

    Leading and inner empty tokens are kept as the word ``''``, trailing empty
    tokens are dropped, an empty line is one ``''`` and a line of only spaces
    has no tokens.  Case, punctuation, tabs and carriage returns are kept.
    A null line gives a null array, which ``explode`` turns into no rows.
    """
    stripped = F.rtrim(line)  # rtrim removes U+0020 only
    return (
        F.when(line == "", F.array(F.lit("")))
        .when(stripped == "", F.array().cast("array<string>"))
        .otherwise(F.split(stripped, " "))
    )


def whitespace_tokens(line: Column) -> Column:
    """Maximal runs of non-whitespace characters (the record field splitter)."""
    return F.regexp_extract_all(line, F.lit(NON_WHITESPACE_RUN), 0)


def java_trim(line: Column) -> Column:
    """Remove leading and trailing characters whose code point is U+0020 or below."""
    return F.regexp_replace(line, CONTROL_EDGES, "")


def decode_utf8(value: Column) -> Column:
    """Decode bytes as UTF-8, replacing each invalid sequence with U+FFFD."""
    return F.make_valid_utf8(value.cast("string"))
