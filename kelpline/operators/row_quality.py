"""Row-level data quality checks: missing values, protocol violations, duplicates and outliers."""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    explode,
    floor,
    get,
    inline,
    length,
    lit,
    struct,
    when,
)
from pyspark.sql.types import DoubleType, LongType, StringType

from kelpline.functions.logic import all_not_null
from kelpline.functions.species import is_canopy, is_holdfast
from kelpline.functions.text import parse_day, trim_space
from kelpline.operators.joins import join_lookup
from kelpline.operators.sites import SITE_YEAR_KEY, filter_valid_site_years
from kelpline.protocol import (
    ABSENCE_FROM_YEAR,
    FULL_TRANSECT_M,
    GIANT_KELP,
    MAX_TRANSECTS,
    MIN_DISTANCE_M,
)
from kelpline.sources.schemas import OBSERVATION_COLUMNS, OBSERVATIONS

# The raw columns that the staging tests require. A missing distance is only a warning.
REQUIRED_COLUMNS = (
    "site",
    "latitude",
    "longitude",
    "survey_year",
    "survey_date",
    "transect",
    "classcode",
    "amount",
)


def severity() -> Column:
    """Return a raw row's staging test severity: 'error', 'warn', or null if it passes."""
    is_complete = (
        all_not_null(*REQUIRED_COLUMNS) & parse_day(col("survey_date")).isNotNull()
    )
    return when(~is_complete, "error").when(col("distance").isNull(), "warn")


def failed_columns() -> Column:
    """Return the comma-separated names of a raw row's columns that fail the staging tests."""
    checked_columns = {name: col(name) for name in (*REQUIRED_COLUMNS, "distance")}
    checked_columns["survey_date"] = parse_day(checked_columns["survey_date"])
    return concat_ws(
        ",", *(when(column.isNull(), name) for name, column in checked_columns.items())
    )


def _build_report_spine(spark: SparkSession, **dimensions: Sequence[str]) -> DataFrame:
    """Build one row per combination of dimension values, so reports include groups with no data."""
    spine = spark.range(1, numPartitions=1).select()
    for name, values in dimensions.items():
        spine = spine.withColumn(name, explode(lit(list(values))))
    return spine


def _protocol_rules() -> Mapping[str, Column]:
    species = col("species")
    parsed_date = col("day")
    year = col("survey_year")
    amount, stipes = col("amount"), col("stipes")
    return {
        "distance_range": ~col("distance").between(MIN_DISTANCE_M, FULL_TRANSECT_M),
        "transect_range": ~col("transect").between(1, MAX_TRANSECTS),
        "negative_count": (amount < 0) | (stipes < 0),
        "kelp_amount": (species == GIANT_KELP) & (amount > 1),
        "stipes_missing": is_canopy(species) & (amount > 0) & stipes.isNull(),
        "stipes_not_canopy": stipes.isNotNull()
        & species.isNotNull()
        & ~is_canopy(species),
        "late_zero": (amount == 0) & (year >= ABSENCE_FROM_YEAR),
        "bad_date": col("survey_date").isNotNull() & parsed_date.isNull(),
        "year_mismatch": F.year(parsed_date) != year,
    }


def protocol_violations(observations: DataFrame, states: Sequence[str]) -> DataFrame:
    """Count the rows and distinct sites that violate each protocol rule per state, including zero counts."""
    rules = _protocol_rules()
    violated_rules = when(
        reduce(or_, rules.values()),
        array(*(when(rule, name) for name, rule in rules.items())),
    )
    site_counts = (
        observations.withColumns(
            {
                "species": trim_space(col("classcode")),
                "day": parse_day(col("survey_date")),
            }
        )
        .select("state", "site", explode(violated_rules).alias("rule_name"))
        .filter(all_not_null("rule_name"))
        .groupBy("state", "rule_name", "site")
        .count()
    )
    spine = _build_report_spine(
        observations.sparkSession, state=states, rule_name=list(rules)
    )
    return (
        site_counts.unionByName(spine, allowMissingColumns=True)
        .groupBy("state", "rule_name")
        .agg(
            coalesce(F.sum("count"), lit(0)).alias("violations"),
            count("site").alias("sites"),
        )
    )


def count_null_distances(observations: DataFrame) -> DataFrame:
    """Count rows with a null distance per site-year. They are harmless if all are zero-amount placeholders."""
    placeholder_count = count_if(col("amount") == 0)
    return (
        observations.filter(col("distance").isNull())
        .groupBy("state", col("site").alias("site_name"), "survey_year")
        .agg(
            count("*").alias("null_rows"),
            placeholder_count.alias("placeholder_rows"),
            count_if(is_holdfast()).alias("kelp_rows"),
            (placeholder_count == count("*")).alias("is_harmless"),
        )
    )


def find_duplicate_entries(observations: DataFrame) -> DataFrame:
    """Find exact duplicate rows. Canopy kelps are excluded: they have one row per plant, so duplicates can be valid."""
    return (
        observations.filter(~is_canopy(trim_space(col("classcode"))))
        .groupBy("state", *OBSERVATION_COLUMNS)
        .agg(count("*").alias("copies"))
        .filter(col("copies") > 1)
        .withColumn("excess_amount", col("amount") * (col("copies") - 1))
    )


def _quantile_of_histogram(probability: float, window: WindowSpec) -> Column:
    """Interpolate a quantile over ``window`` from distinct ``stipes`` values and their cumulative count ``up_to``."""
    position = (col("holdfasts") - 1) * probability
    lower, upper = (
        F.min(when(col("up_to") > index, col("stipes").cast("double"))).over(window)
        for index in (floor(position), ceil(position))
    )
    return lower + (position - floor(position)) * (upper - lower)


def stipe_outliers(observations: DataFrame, iqr_multiplier: float = 3.0) -> DataFrame:
    """Find holdfasts whose stipe count exceeds ``Q3 + iqr_multiplier * IQR`` for their site-year.

    Exact quartiles are computed from a histogram, so the window processes one row per distinct stipe count.
    Plants are then joined on site-year and stipe count, which limits skew by spreading large sites across tasks.
    """
    plants = filter_valid_site_years(observations).filter(
        is_holdfast() & all_not_null("stipes")
    )
    running_window = Window.partitionBy(*SITE_YEAR_KEY).orderBy("stipes")
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    q1, q3 = (
        _quantile_of_histogram(probability, full_window) for probability in (0.25, 0.75)
    )
    outlier_bins = (
        plants.groupBy(*SITE_YEAR_KEY, "stipes")
        .count()
        .withColumns(
            {
                "up_to": F.sum("count").over(running_window),
                "holdfasts": F.sum("count").over(full_window),
            }
        )
        .withColumn("upper_fence", q3 + iqr_multiplier * (q3 - q1))
        .filter(col("stipes") > col("upper_fence"))
    )
    return (
        join_lookup(plants, outlier_bins, (*SITE_YEAR_KEY, "stipes"))
        .withColumnRenamed("transect", "transect_number")
        .select(
            *SITE_YEAR_KEY,
            "survey_date",
            "transect_number",
            "stipes",
            "upper_fence",
            "holdfasts",
        )
    )


def profile(observations: DataFrame, states: Sequence[str]) -> DataFrame:
    """Profile each raw column per state in one scan: null count, exact distinct count, range and maximum length.

    Values are pre-aggregated before the shuffle, so a skewed value shuffles only one row per task.
    """
    value_types = {"text": StringType(), "whole": LongType(), "fraction": DoubleType()}
    column_structs = (
        struct(
            lit(position).alias("position"),
            *(
                (
                    col(field.name)
                    if field.dataType == data_type
                    else lit(None).cast(data_type)
                ).alias(name)
                for name, data_type in value_types.items()
            ),
        )
        for position, field in enumerate(OBSERVATIONS)
    )
    value_counts = (
        observations.select("state", inline(array(*column_structs)))
        .groupBy("state", "position", *value_types)
        .count()
        .withColumn("column_name", get(lit(list(OBSERVATION_COLUMNS)), "position"))
    )
    numeric_value = coalesce(col("whole").cast("double"), col("fraction"))
    has_value = col("text").isNotNull() | numeric_value.isNotNull()
    spine = _build_report_spine(
        observations.sparkSession, state=states, column_name=OBSERVATION_COLUMNS
    )
    return (
        value_counts.unionByName(spine, allowMissingColumns=True)
        .groupBy("state", "column_name")
        .agg(
            coalesce(F.sum("count"), lit(0)).alias("row_count"),
            coalesce(F.sum(when(~has_value, col("count"))), lit(0)).alias("null_count"),
            count_if(has_value).alias("distinct_count"),
            F.min(numeric_value).alias("min_value"),
            F.max(numeric_value).alias("max_value"),
            F.max(length("text")).cast("long").alias("max_length"),
        )
    )
