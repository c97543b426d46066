"""Column expressions for trimming and splitting strings and parsing numbers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# All Unicode whitespace, as characters and as a regex. Spark's built-in trim only removes spaces.
WHITE_SPACE = (
    " \n\r\t\v\f\x1c\x1d\x1e\x1f\x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007"
    "\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
)
SPACE = r"(?U:[\s\x1c-\x1f])"
_LINE_BREAK = r"[\v\x1c-\x1e]"


def strip(text: Column) -> Column:
    """Trim leading and trailing Unicode whitespace."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def first_line(text: Column) -> Column:
    """Return the first non-blank line, trimmed."""
    return strip(F.substring_index(strip(text), "\n", 1))


def nonblank_lines(text: Column) -> Column:
    """Split text into non-blank lines. Lines may retain trailing whitespace."""
    # Split on a single character, since splitting on a regex would recompile it for every row.
    normalized = F.regexp_replace(strip(text), f"{_LINE_BREAK}{SPACE}*+", "\n")
    return F.array_remove(F.split(normalized, "\n"), "")


def matches(text: Column, pattern: str) -> Column:
    """Check whether the entire string matches. Unlike ``$``, this rejects a trailing newline."""
    return text.rlike(rf"\A(?:{pattern})\z")


def first_match(text: Column, pattern: str) -> Column:
    """Return group 1 of the first match, or null (not an empty string) if there is no match."""
    return F.get(F.regexp_extract_all(text, F.lit(pattern)), 0)


def parse_integer(text: Column) -> Column:
    """Parse an optional sign and ASCII digits as a bigint; other input and overflow yield null."""
    return first_match(text, r"\A([+-]?[0-9]+)\z").try_cast("bigint")


def remove_commas(text: Column) -> Column:
    """Remove thousands separators."""
    return F.replace(text, F.lit(","))


def clean_integer(text: Column) -> Column:
    """Parse a signed integer, ignoring commas and outer whitespace: ``" -1,234 "`` becomes -1234."""
    return parse_integer(strip(remove_commas(text)))


def parse_score(text: Column) -> Column:
    """Parse a listed score. Only digits and commas are allowed, so ``"-5"`` yields null."""
    return first_match(remove_commas(strip(text)), r"\A([0-9]+)\z").try_cast("bigint")


def parse_count(text: Column) -> Column:
    """Parse one to nine ASCII digits as a 32-bit integer, returning null for any other input."""
    return first_match(text, r"\A([0-9]{1,9})\z").try_cast("int")


def plain_form(name: Column) -> Column:
    """Normalize a processor name to lowercase ASCII alphanumerics, removing trademark markers."""
    # Lowercase last, because lowercasing maps some non-ASCII letters to ASCII ones.
    return F.lower(F.regexp_replace(name, r"(?i)\((?:r|tm)\)|[^a-z0-9]", ""))
