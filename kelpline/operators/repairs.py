"""Repairs for unambiguous data entry errors.

Each input row produces one output row. Counts are never changed and no row is removed, because duplicate
entries and extreme stipe counts can only be verified against the original datasheet.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    desc,
    first,
    lit,
    lower,
    nullif,
    regexp_replace,
    struct,
    upper,
    when,
    year,
)

from kelpline.functions.geo import great_circle_m, round_metres
from kelpline.functions.logic import all_not_null
from kelpline.functions.text import parse_day, normalize_whitespace
from kelpline.operators.consistency import find_unknown_codes
from kelpline.operators.joins import join_lookup
from kelpline.operators.sites import SITE_KEY

_MONTH_DAY_YEAR_PATTERN = r"\A([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})\z"
_COMPARED_COLUMNS = ("shannon_index", "species_richness", "ca_region")


def site_corrections(observations: DataFrame) -> DataFrame:
    """Map whitespace and case variants of each ``site`` to its canonical name (``right_site``), per state.

    The canonical name is single-spaced. Mixed-case variants are preferred, then the most frequent.
    """
    normalized = col("tidy")
    name_window = Window.partitionBy("state", lower(normalized))
    has_mixed_case = (normalized != upper(normalized)) & (
        normalized != lower(normalized)
    )
    return (
        observations.groupBy("state", "site")
        .count()
        .withColumn("tidy", normalize_whitespace(col("site")))
        .withColumn(
            "uses",
            F.sum("count").over(
                Window.partitionBy("state", lower(normalized), normalized)
            ),
        )
        .withColumn(
            "right_site",
            first(normalized).over(
                name_window.orderBy(has_mixed_case.desc(), desc("uses"), normalized)
            ),
        )
        .filter((col("right_site") != col("site")) & (col("right_site") != ""))
        .select("state", "site", "right_site")
    )


def code_corrections(observations: DataFrame, species_list: DataFrame) -> DataFrame:
    """Map each unknown ``classcode`` to its closest match in the species list (``right_code``), skipping ties."""
    codes = find_unknown_codes(observations, species_list).filter(
        all_not_null("suggestion") & ~col("is_tied")
    )
    return codes.select("classcode", col("suggestion").alias("right_code"))


def _repaired_values() -> dict[str, Column]:
    parsed_date = col("day")
    return {
        "site": coalesce("right_site", "site"),
        # The whole coast is west of Greenwich, so longitudes must be negative.
        "longitude": when(col("longitude") > 0, -col("longitude")).otherwise(
            col("longitude")
        ),
        "survey_year": coalesce("survey_year", year(parsed_date)),
        "survey_date": coalesce(parsed_date.cast("string"), "survey_date"),
        "classcode": coalesce("right_code", "classcode"),
    }


def repair_observations(
    observations: DataFrame, site_lookup: DataFrame, code_lookup: DataFrame
) -> DataFrame:
    """Apply site and code corrections, fix longitude signs, format dates as yyyy-MM-dd and fill missing years.

    ``repaired_columns`` lists the columns changed in each row, or is null if none changed.
    """
    raw_date = col("survey_date")
    repairs = _repaired_values()
    ymd_date = when(
        raw_date.contains("/"),
        regexp_replace(raw_date, _MONTH_DAY_YEAR_PATTERN, "$3-$1-$2"),
    ).otherwise(raw_date)
    changed_columns = concat_ws(
        ",",
        *(when(~col(name).eqNullSafe(col(f"new_{name}")), name) for name in repairs),
    )
    joined = join_lookup(
        join_lookup(observations, site_lookup, ["state", "site"], "left"),
        code_lookup,
        ["classcode"],
        "left",
    )
    return (
        joined.withColumn("day", parse_day(ymd_date))
        .withColumns({f"new_{name}": value for name, value in repairs.items()})
        .select(
            *(
                col(f"new_{name}").alias(name) if name in repairs else name
                for name in observations.columns
            ),
            nullif(changed_columns, lit("")).alias("repaired_columns"),
        )
    )


def diff_marts(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the named sites that differ between two biodiversity marts for one year, with before and after values.

    ``change`` is 'added', 'removed' or 'changed', and ``moved_m`` is the distance between the two positions.
    """

    def add_suffix(mart: DataFrame, suffix: str) -> DataFrame:
        measures = (
            col(name).alias(f"{name}_{suffix}")
            for name in (*_COMPARED_COLUMNS, "latitude", "longitude")
        )
        return mart.filter(all_not_null("site_name")).select(*SITE_KEY, *measures)

    def build_comparison_struct(suffix: str) -> Column:
        return struct(
            *(col(f"{name}_{suffix}").alias(name) for name in _COMPARED_COLUMNS)
        )

    old = build_comparison_struct("before")
    new = build_comparison_struct("after")
    distance = great_circle_m(
        *map(
            col,
            (
                "latitude_before",
                "longitude_before",
                "latitude_after",
                "longitude_after",
            ),
        )
    )
    change_type = (
        when(old.shannon_index.isNull(), "added")
        .when(new.shannon_index.isNull(), "removed")
        .when((old != new) | (col("moved_m") > 0), "changed")
    )
    return (
        add_suffix(before, "before")
        .join(add_suffix(after, "after"), list(SITE_KEY), "full")
        .withColumn("moved_m", round_metres(distance))
        .select(
            *SITE_KEY,
            change_type.alias("change"),
            *(
                f"{name}_{suffix}"
                for name in _COMPARED_COLUMNS
                for suffix in ("before", "after")
            ),
            "moved_m",
        )
        .filter(all_not_null("change"))
    )
