"""Parse uploaded CSV text into typed rows and rejected lines.

Spark's CSV parser silently repairs stray quotes and malformed numbers, which would load a corrupt file as if it
were valid, and it drops some characters from text. Each line is therefore validated against the export format,
and only valid lines are split into fields.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    explode,
    lit,
    posexplode,
    regexp_extract_all,
    replace,
    sequence,
    size,
    split,
    when,
)
from pyspark.sql.types import DataType, DoubleType, LongType

from kelpline.sources.schemas import OBSERVATIONS

LINES_PER_BLOCK = 2000

_UPLOAD = ("upload_id", "state", "file_name")

# Possessive quantifiers keep matching linear in time and avoid stack overflows on long free-text fields.
_ANY_FIELD = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'
_NUMBERS = {
    LongType(): r"-?[0-9]{1,18}+",
    DoubleType(): r"-?[0-9]{1,18}+(?:\.[0-9]++)?+",
}


def _field_pattern(data_type: DataType) -> str:
    if data_type not in _NUMBERS:
        return _ANY_FIELD
    value_pattern = f"(?:{_NUMBERS[data_type]}|NA)?+"
    return f'(?:"{value_pattern}"|{value_pattern})'


_SOUND_LINE = (
    r"\A" + ",".join(_field_pattern(field.dataType) for field in OBSERVATIONS) + r"\z"
)
_RIGHT_LENGTH = r"\A" + ",".join([_ANY_FIELD] * len(OBSERVATIONS)) + r"\z"
_WELL_QUOTED = rf"\A{_ANY_FIELD}(?:,{_ANY_FIELD})*+\z"


def rejection_reason(line: Column) -> Column:
    """Return the reason a line is rejected ('quoting', 'field_count' or 'number'), or null if it is valid."""
    return (
        when(line.rlike(_SOUND_LINE), None)
        .when(~line.rlike(_WELL_QUOTED), "quoting")
        .when(~line.rlike(_RIGHT_LENGTH), "field_count")
        .otherwise("number")
    )


def _split_fields(line: Column, parts: Column) -> Column:
    """Split a valid line into fields, keeping quotes. Reuses the comma-split ``parts`` unless a field has a comma."""
    regex_fields = regexp_extract_all(
        concat(line, lit(",")), lit(f"({_ANY_FIELD}),"), 1
    )
    return when(size(parts) > len(OBSERVATIONS), regex_fields).otherwise(parts)


def _unquoted_field_sql(place: int) -> str:
    """Build a SQL expression that unquotes the element of ``fields`` at index ``place``."""
    field = f"fields[{place}]"
    return f"""if(startswith({field}, '"'), replace(substr({field}, 2, length({field}) - 2), '""', '"'), {field})"""


def _split_into_distinct_blocks(uploads: DataFrame) -> DataFrame:
    """Split uploads into deduplicated blocks of ``lines``.

    A single shuffle both drops duplicate upload messages and distributes the parsing of large files. Duplicates
    are exact copies, so whole blocks can be compared by hash without a sort.
    """
    lines = split(replace("content", lit("\r\n"), lit("\n")), "\n")
    block_starts = sequence(lit(1), size("lines"), lit(LINES_PER_BLOCK))
    return (
        uploads.select(*_UPLOAD, lines.alias("lines"))
        .withColumn("first_line", explode(block_starts))
        .withColumn("lines", F.slice("lines", col("first_line"), LINES_PER_BLOCK))
        .distinct()
    )


def split_upload_lines(uploads: DataFrame) -> DataFrame:
    """Split each distinct upload into numbered lines, with a rejection ``reason`` for invalid ones.

    Line 1 is the header. It is not validated and is kept even if empty, so every upload produces at least one row;
    other empty lines are dropped.
    """
    is_data = col("line_number") > 1
    return (
        _split_into_distinct_blocks(uploads)
        .select(*_UPLOAD, "first_line", posexplode("lines").alias("offset", "line"))
        .select(
            *_UPLOAD,
            (col("first_line") + col("offset")).cast("long").alias("line_number"),
            "line",
        )
        .filter(~is_data | (col("line") != ""))
        .withColumn("reason", when(is_data, rejection_reason(col("line"))))
    )


def parse_lines(lines: DataFrame) -> DataFrame:
    """Replace the text of each accepted line with its eleven typed columns, which are null for all other lines."""
    is_accepted = (col("line_number") > 1) & col("reason").isNull()
    parsed = lines.withColumn(
        "parts", when(is_accepted, split("line", ","))
    ).withColumns(
        {
            "fields": _split_fields(col("line"), col("parts")),
            "line": when(~is_accepted, col("line")),
        }
    )
    unquote_exprs = (
        f"{_unquoted_field_sql(index)} AS {field.name}"
        for index, field in enumerate(OBSERVATIONS)
    )
    cast_exprs = (
        f"CAST(if({field.name} IN ('', 'NA'), NULL, {field.name}) AS {field.dataType.simpleString()}) AS {field.name}"
        for field in OBSERVATIONS
    )
    return parsed.selectExpr(*lines.columns, *unquote_exprs).selectExpr(
        *lines.columns, *cast_exprs
    )
