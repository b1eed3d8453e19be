"""Consistency checks across observations: mismatched spellings, coordinates and depths."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    first,
    levenshtein,
    lit,
    lower,
    product,
    sequence,
    shiftright,
    struct,
    when,
)

from kelpline.functions.geo import great_circle_m, round_metres
from kelpline.functions.logic import all_not_null
from kelpline.functions.means import mean_position, partial_position_aggs
from kelpline.functions.species import is_canopy, is_holdfast
from kelpline.functions.text import normal_form, trim_space
from kelpline.operators.joins import join_lookup
from kelpline.operators.sites import (
    SITE_KEY,
    SITE_YEAR_KEY,
    filter_named_sites,
    filter_valid_site_years,
)
from kelpline.operators.transects import TRANSECT_KEY, filter_identified_transects

# Approximate probability that a canopy plant shares its stipe count with another on a transect entered only once.
CHANCE_DUPLICATE_THRESHOLD = 0.2


def find_unknown_codes(
    observations: DataFrame, species_list: DataFrame, max_edits: int = 2
) -> DataFrame:
    """Find codes missing from the species list and suggest the closest known code within ``max_edits``, if any.

    ``is_tied`` is true when another known code has the same edit distance.

    Codes are trimmed and lower-cased for comparison. Distinct codes are paired by an equi-join on length,
    which each edit changes by at most one, so long free-text remarks never reach the edit distance comparison.
    """
    normalized_code = lower(trim_space(col("classcode")))
    length = F.length(normalized_code)
    unknown_codes = (
        observations.filter(all_not_null("classcode"))
        .groupBy("classcode")
        .agg(count("*").alias("row_count"))
        .join(species_list, "classcode", "left_anti")
        .withColumns({"typed": normalized_code, "typed_length": length})
    )
    known_codes = species_list.select(
        col("classcode").alias("suggestion"),
        normalized_code.alias("meant"),
        explode(sequence(length - max_edits, length + max_edits)).alias(
            "reachable_length"
        ),
    )
    edits = levenshtein("typed", "meant").cast("long")
    nearest = F.min(struct(edits.alias("edit_distance"), "suggestion"))
    last_tied_suggestion = F.max(struct(-edits, "suggestion"))["suggestion"]
    return (
        unknown_codes.join(
            known_codes,
            (col("typed_length") == col("reachable_length")) & (edits <= max_edits),
            "left",
        )
        .groupBy("classcode", "row_count")
        .agg(
            nearest.alias("nearest"),
            (nearest["suggestion"] != last_tied_suggestion).alias("is_tied"),
        )
        .select(
            "classcode",
            "row_count",
            "nearest.suggestion",
            "nearest.edit_distance",
            "is_tied",
        )
    )


def find_name_variants(observations: DataFrame) -> DataFrame:
    """Find site names that differ only in case or whitespace and map each to the most frequent spelling."""
    name_window = (
        Window.partitionBy("state", normal_form(col("site_name")))
        .orderBy(desc("row_count"), "site_name")
        .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    return (
        filter_named_sites(observations)
        .groupBy(*SITE_KEY)
        .agg(count("*").alias("row_count"))
        .withColumns(
            {
                "canonical_name": first("site_name").over(name_window),
                "ways": count("*").over(name_window),
            }
        )
        .filter(col("ways") > 1)
        .select(*SITE_KEY, "canonical_name", "row_count")
    )


def compute_gps_drift(observations: DataFrame) -> DataFrame:
    """Compute each site's centroid and the mean and maximum distance of its rows from it, in whole metres."""
    row_count = col("count")
    positions = (
        filter_named_sites(observations)
        .filter(all_not_null("latitude", "longitude"))
        .groupBy(*SITE_KEY, "latitude", "longitude")
        .count()
    )
    centroids = (
        positions.groupBy(*SITE_KEY)
        .agg(*partial_position_aggs(weight=row_count))
        .select(*SITE_KEY, *mean_position())
    )
    row_positions = positions.withColumnsRenamed(
        {"latitude": "row_latitude", "longitude": "row_longitude"}
    )
    drift = great_circle_m(
        *map(col, ("latitude", "longitude", "row_latitude", "row_longitude"))
    )
    return (
        join_lookup(row_positions, centroids, SITE_KEY)
        .withColumn("drift", drift)
        .groupBy(*SITE_KEY, "latitude", "longitude")
        .agg(
            count("*").alias("positions"),
            round_metres(F.sum(col("drift") * row_count) / F.sum(row_count)).alias(
                "mean_drift_m"
            ),
            round_metres(F.max("drift")).alias("max_drift_m"),
        )
    )


def _has_multiple_values(column: str) -> Column:
    """Return an aggregate that is true if the column has more than one distinct value, counting null as a value."""
    return coalesce(
        (F.min(column) != F.max(column)) | count(column).between(1, count("*") - 1),
        lit(False),
    )


def split_transects(observations: DataFrame) -> DataFrame:
    """Find transects whose Giant Kelp rows differ in coordinates or depth and therefore form multiple fragments."""
    return (
        filter_identified_transects(observations.filter(is_holdfast()))
        .groupBy(*TRANSECT_KEY, "latitude", "longitude", "depth_ft")
        .count()
        .groupBy(*TRANSECT_KEY)
        .agg(
            count("*").alias("fragments"),
            F.sum("count").alias("plant_count"),
            F.max("count").alias("largest_fragment_plants"),
            (
                _has_multiple_values("latitude") | _has_multiple_values("longitude")
            ).alias("position_differs"),
            _has_multiple_values("depth_ft").alias("depth_differs"),
        )
        .filter(col("fragments") > 1)
    )


def find_duplicated_transects(
    observations: DataFrame, min_share: float = 0.8, max_chance: float = 0.01
) -> DataFrame:
    """Find transects where over ``min_share`` of distinct entries occur an even number of times, beyond coincidence.

    An entry is a species with its amount, stipes and distance. ``min_share`` allows for typos in the second
    copy. An understory species has one row per transect, so a single duplicate is conclusive. Canopy plants often
    have identical values, so their duplicates count only if the probability that all are coincidental is at most
    ``max_chance``. ``excess_rows`` and ``excess_stipes`` are the rows and stipes added by the second copy.
    """
    occurrences = col("count")
    code = trim_space(col("classcode"))
    is_doubled = occurrences % 2 == 0
    probability = when(
        is_doubled,
        when(is_canopy(code) | code.isNull(), CHANCE_DUPLICATE_THRESHOLD).otherwise(
            0.0
        ),
    )
    excess_rows = when(is_doubled, shiftright(occurrences, 1))
    return (
        filter_identified_transects(observations)
        .groupBy(*TRANSECT_KEY, "classcode", "amount", "stipes", "distance")
        .count()
        .groupBy(*TRANSECT_KEY)
        .agg(
            F.sum(occurrences).alias("row_count"),
            count("*").alias("entries"),
            count_if(is_doubled).alias("doubled_entries"),
            F.sum(excess_rows).alias("excess_rows"),
            coalesce(F.sum(excess_rows * col("stipes")), lit(0)).alias("excess_stipes"),
            product(probability).alias("chance"),
        )
        .filter(
            (col("chance") <= max_chance)
            & (col("doubled_entries") / col("entries") > min_share)
        )
        .drop("chance")
    )


def find_unmatched_sites(counts: DataFrame, observations: DataFrame) -> DataFrame:
    """Find the site-years in ``counts`` that have no observations with exactly the same site name.

    ``likely_site`` is that year's most frequent observed name that differs only in case or whitespace.
    """
    is_observed = col("is_observed")
    observed_rows = col("observed_rows")
    count_keys, observation_keys = (
        filter_valid_site_years(df).select(
            *SITE_YEAR_KEY, lit(flag).alias("is_observed")
        )
        for df, flag in ((counts, False), (observations, True))
    )
    name_window = Window.partitionBy(
        "state", "survey_year", normal_form(col("site_name"))
    )
    most_frequent_name = first(when(observed_rows > 0, col("site_name")))
    return (
        count_keys.unionByName(observation_keys)
        .groupBy(*SITE_YEAR_KEY)
        .agg(
            count_if(~is_observed).alias("row_count"),
            count_if(is_observed).alias("observed_rows"),
        )
        .withColumn(
            "likely_site",
            most_frequent_name.over(
                name_window.orderBy(observed_rows.desc(), "site_name")
            ),
        )
        .filter(observed_rows == 0)
        .select(*SITE_YEAR_KEY, "row_count", "likely_site")
    )
