"""Match observations against the protocol's species list, counting unobserved species as zero.

Arrays and maps in this module contain only listed codes, so their size is bounded by the species list.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    bit_get,
    bit_or,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    lag,
    least,
    lit,
    map_contains_key,
    map_from_entries,
    sequence,
    struct,
    try_divide,
    when,
)

from kelpline.functions.logic import all_not_null
from kelpline.functions.masks import mask_bit
from kelpline.functions.text import trim_space
from kelpline.operators.joins import join_lookup
from kelpline.operators.sites import SITE_KEY, SITE_YEAR_KEY, filter_valid_site_years
from kelpline.operators.transects import TRANSECT_KEY, filter_identified_transects

# Maximum number of codes to pivot into columns. Beyond this, sparse columns cost more memory than they save.
MAX_CODE_COLUMNS = 24


def _add_listed_species(df: DataFrame, species_list: DataFrame) -> DataFrame:
    """Add ``species``: the row's trimmed code if it is listed, else null."""
    species_lookup = species_list.select("classcode", "classcode").toDF(
        "code", "species"
    )
    return join_lookup(
        df.withColumn("code", trim_space(col("classcode"))),
        species_lookup,
        ["code"],
        "left",
    )


def _expand_by_species_code(
    df: DataFrame, species_list: DataFrame, year: str = "survey_year"
) -> DataFrame:
    """Repeat each row for every ``classcode`` on the species list in its ``year``."""
    last_change_year = lit(species_list.agg(F.max("first_year")).first()[0]).cast(
        "long"
    )
    codes_by_year = species_list.select(
        "classcode",
        explode(sequence("first_year", last_change_year)).alias("list_year"),
    )
    return join_lookup(
        df.withColumn("list_year", least(year, last_change_year)),
        codes_by_year,
        ["list_year"],
    )


def _collect_species_by_site_year(
    observations: DataFrame, species_list: DataFrame
) -> DataFrame:
    """Collect the listed codes with a positive amount into ``found`` for each surveyed site-year."""
    return (
        _add_listed_species(filter_valid_site_years(observations), species_list)
        .select(
            *SITE_YEAR_KEY, when(col("amount") > 0, col("species")).alias("species")
        )
        .distinct()
        .groupBy(*SITE_YEAR_KEY)
        .agg(collect_list("species").alias("found"))
    )


def _counts_from_columns(
    df: DataFrame, species_list: DataFrame, codes: Sequence[str]
) -> DataFrame:
    """Compute ``amount`` and ``is_recorded`` per transect and listed code, in one shuffle of a row per transect."""

    def get_code_index(name: str) -> Column:
        return coalesce(
            *(when(col(name) == code, index) for index, code in enumerate(codes))
        )

    conditions = {
        f"amount_{index}": col("position") == index for index in range(len(codes))
    }
    sums = (
        F.sum(when(condition, col("amount"))).alias(name)
        for name, condition in conditions.items()
    )
    transects = (
        df.withColumn("position", get_code_index("species"))
        .groupBy(*TRANSECT_KEY)
        .agg(bit_or(mask_bit(col("position"))).alias("recorded"), *sums)
    )
    return (
        _expand_by_species_code(transects, species_list)
        .withColumn("position", get_code_index("classcode"))
        .withColumn(
            "amount",
            coalesce(
                *(when(condition, col(name)) for name, condition in conditions.items())
            ),
        )
        .withColumn("is_recorded", bit_get("recorded", "position") == 1)
    )


def _counts_from_maps(df: DataFrame, species_list: DataFrame) -> DataFrame:
    """Like ``_counts_from_columns`` for any list size, but first shuffles a row per transect and recorded code."""
    code, counts = col("classcode"), col("counts")
    entry = when(all_not_null("species"), struct("species", "amount"))
    transects = (
        df.groupBy(*TRANSECT_KEY, "species")
        .agg(F.sum("amount").alias("amount"))
        .groupBy(*TRANSECT_KEY)
        .agg(map_from_entries(collect_list(entry)).alias("counts"))
    )
    count_columns = {
        "amount": counts[code],
        "is_recorded": map_contains_key(counts, code),
    }
    return _expand_by_species_code(transects, species_list).withColumns(count_columns)


def zero_filled_counts(observations: DataFrame, species_list: DataFrame) -> DataFrame:
    """Sum the amount of every listed code on every transect; ``is_filled`` flags zero-filled rows.

    Counts are aggregated into one row per transect, and zeros are added only after the last shuffle.
    """
    with_species = _add_listed_species(
        filter_identified_transects(observations), species_list
    )
    codes = [
        code
        for [code] in species_list.select("classcode")
        .limit(MAX_CODE_COLUMNS + 1)
        .collect()
    ]
    if 0 < len(codes) <= MAX_CODE_COLUMNS:
        counts = _counts_from_columns(with_species, species_list, codes)
    else:
        counts = _counts_from_maps(with_species, species_list)
    is_filled = ~col("is_recorded")
    amount = when(is_filled, 0).otherwise(col("amount"))
    return counts.select(
        *TRANSECT_KEY, "classcode", amount.alias("amount"), is_filled.alias("is_filled")
    )


def species_occupancy(observations: DataFrame, species_list: DataFrame) -> DataFrame:
    """Compute the fraction of surveyed sites where each listed code was present, per state and year."""
    surveyed = count("*")
    present = count_if(array_contains("found", col("classcode")))
    return (
        _expand_by_species_code(
            _collect_species_by_site_year(observations, species_list), species_list
        )
        .groupBy("state", "survey_year", "classcode")
        .agg(
            surveyed.alias("sites_surveyed"),
            present.alias("sites_present"),
            (present / surveyed).alias("occupancy"),
        )
    )


def count_gains_and_losses(
    observations: DataFrame, species_list: DataFrame
) -> DataFrame:
    """Count the revisited sites that gained, retained or lost each listed code since the previous visit.

    A site counts for a code only if the code was already listed in the site's previous survey year. The
    rates are gains per site that lacked the code and losses per site that had it, or null if there are no such sites.
    """
    site_window = Window.partitionBy(*SITE_KEY).orderBy("survey_year")
    revisits = (
        _collect_species_by_site_year(observations, species_list)
        .withColumns(
            {
                "before": lag("found").over(site_window),
                "previous_year": lag("survey_year").over(site_window),
            }
        )
        .filter(all_not_null("previous_year"))
    )
    is_present, was_present = (
        array_contains(column, col("classcode")) for column in ("found", "before")
    )
    gained = count_if(is_present & ~was_present)
    lost = count_if(was_present & ~is_present)
    return (
        _expand_by_species_code(revisits, species_list, year="previous_year")
        .groupBy("state", "survey_year", "classcode")
        .agg(
            count("*").alias("sites_revisited"),
            gained.alias("sites_gained"),
            count_if(is_present & was_present).alias("sites_kept"),
            lost.alias("sites_lost"),
            try_divide(gained, count_if(~was_present)).alias("gain_rate"),
            try_divide(lost, count_if(was_present)).alias("loss_rate"),
        )
    )
