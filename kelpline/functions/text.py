"""Cleaning and parsing of manually entered text. These expressions never raise on malformed input."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    lit,
    lower,
    regexp_replace,
    substring,
    trim,
    when,
)

# The code points with the Unicode property White_Space.
_ASCII_SPACES = (0x09, 0x0A, 0x0B, 0x0C, 0x0D, 0x20)
_OTHER_SPACES = (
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
WHITE_SPACE = "".join(map(chr, _ASCII_SPACES + _OTHER_SPACES))

DATE_PATTERN = r"\A(?!0000)\d\d\d\d-\d\d?-\d\d?\z"
_DECIMAL_PATTERN = (
    r"\A *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"
)


def trim_space(text: Column) -> Column:
    """Strip leading and trailing Unicode whitespace.

    Trimming against 25 characters is slow, so text that starts and ends in visible ASCII skips it.
    """
    is_trimmed = F.ascii(text).between(33, 126) & F.ascii(
        substring(text, -1, 1)
    ).between(33, 126)
    return when(is_trimmed, text).otherwise(btrim(text, lit(WHITE_SPACE)))


def normalize_whitespace(name: Column) -> Column:
    """Trim a name and collapse consecutive whitespace into a single space."""
    return trim(regexp_replace(name, f"[{WHITE_SPACE}]+", " "))


def normal_form(name: Column) -> Column:
    """Lowercase a name and normalize its whitespace."""
    return lower(normalize_whitespace(name))


def parse_day(text: Column) -> Column:
    """Parse a valid date in strict yyyy-M-d format; return null otherwise.

    A plain cast would also accept '2019' and '2019-06-04T10:00'.
    """
    return when(text.rlike(DATE_PATTERN), text.try_cast("date"))


def parse_number(text: Column) -> Column:
    """Parse a finite decimal literal, ignoring surrounding spaces; return null otherwise.

    A plain cast would also accept '1d', 'nan' and 'inf'.
    """
    number = text.try_cast("double")
    return when(text.rlike(_DECIMAL_PATTERN) & (F.abs(number) < float("inf")), number)
