"""Tokenizers for plain text lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Words are separated by exactly these five characters: space, tab, LF, CR and
# form feed.  Vertical tab, no-break and ideographic spaces belong to words.
WORD_SEPARATORS = r"[ \t\n\r\f]+"

# A number is a run of ASCII digits with at most one directly preceding minus.
NUMBER_PATTERN = r"-?[0-9]+"


def words(value: Column) -> Column:
    """The words of a line, in order; empty for blank lines, null for null."""
    return F.array_remove(F.split(value, WORD_SEPARATORS), "")


def numbers(value: Column) -> Column:
    """The integer-looking substrings of a line, left to right, as text."""
    return F.regexp_extract_all(value, F.lit(NUMBER_PATTERN), 0)


# An encoded surrogate, whole or without its last byte, with each byte read as one Latin-1 character.
_SURROGATE = r"\xED[\xA0-\xBF][\x80-\xBF]?"


def repaired_utf8(value: Column) -> Column:
    """Text whose broken bytes read as U+FFFD, one for each broken sequence.

    A broken sequence is the longest beginning of a character that breaks off,
    an encoded surrogate, or else a single byte.  Valid text stays as it is.
    """
    # Spark reads each byte of a surrogate as a broken sequence, so it first becomes one broken byte.
    characters = F.decode(value.cast("binary"), "ISO-8859-1")
    single = F.encode(F.regexp_replace(characters, _SURROGATE, "\u00FF"), "ISO-8859-1").cast("string")
    return F.when(F.is_valid_utf8(value), value).otherwise(F.make_valid_utf8(single))
