"""Text-processing column expressions shared by several operators."""

import json
import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    from_json,
    greatest,
    least,
    length,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    sequence,
    transform,
    translate,
    when,
)

# A word is a sequence of any characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def nested_literal(value, data_type: str) -> Column:
    """Build a nested literal of any size, passing it to the JVM in a single call."""
    return from_json(lit(json.dumps(value)), data_type)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once per row.

    A plain column is not enough: the optimizer may inline it into a lambda, where it is evaluated once per element.
    """
    return transform(array(value), body)[0]


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def lower_ascii(text: Column | str) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    translated = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return when(octet_length(text) == length(text), lower(text)).otherwise(translated)


def extract_words(text: Column | str, pattern: str = WORD_PATTERN) -> Column:
    """Tokenize text into an array of words. Null yields an empty array."""
    return regexp_extract_all(null_to_empty(text), lit(pattern), 0)


def index_range(count: Column) -> Column:
    """Return the array [0, 1, ..., count - 1], or an empty array if ``count`` is not positive."""
    return when(count > 0, sequence(lit(0), count - 1)).otherwise(
        array().cast("array<int>")
    )


def shingles(words: Column, size: int, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to each sliding window of ``size`` words.

    Input with fewer words yields one shorter shingle, and empty input yields none.
    """

    def build_shingles(tokens: Column) -> Column:
        num_shingles = least(
            F.size(tokens), greatest(F.size(tokens) - size + 1, lit(1))
        )
        return transform(
            index_range(num_shingles),
            lambda start: func(F.slice(tokens, start + 1, size)),
        )

    return let(words, build_shingles)


def min_count_for_fraction(count: Column, fraction: float) -> Column:
    """Return ``ceil(count * fraction)``, using decimal arithmetic to avoid floating-point error."""
    return ceil(count * lit(repr(fraction)).cast("decimal(12,10)")).cast("int")
