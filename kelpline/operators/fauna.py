"""Fish and invertebrate models: size distributions and the effect of kelp loss on density."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count_if,
    lag,
    lead,
    lit,
    struct,
    try_divide,
    when,
)

from kelpline.functions.logic import all_not_null, null_to_false
from kelpline.functions.species import valid_species_code, extrapolate, is_holdfast
from kelpline.operators.joins import join_lookup
from kelpline.operators.sites import SITE_KEY, SITE_YEAR_KEY
from kelpline.operators.transects import count_transects, filter_identified_transects
from kelpline.protocol import ABSENCE_FROM_YEAR
from kelpline.sources.scratch import materialize

_KELP_OUTCOMES = ("lost", "kept")


def _per_30m() -> Column:
    return F.sum(extrapolate(col("amount"), col("distance"))).alias("per_30m")


def _filter_counted_species(df: DataFrame) -> DataFrame:
    return df.withColumn("species", valid_species_code()).filter(
        all_not_null("species")
    )


def size_structure(fish: DataFrame) -> DataFrame:
    """Compute fish per transect by species, size class, state and year. Non-positive sizes form a null class.

    The window functions run after aggregation, on one row per size class.
    """
    valid_fish = filter_identified_transects(fish).filter(all_not_null("state"))
    state_year = ["state", "survey_year"]
    size = col("size_cm")
    per_transect = col("per_30m") / col("transects")
    size_classes = _filter_counted_species(valid_fish).groupBy(
        *state_year, "species", when(size > 0, size).alias("size_cm")
    )
    size_classes = size_classes.agg(F.sum("amount").alias("individuals"), _per_30m())

    sized_density = when(size.isNotNull(), per_transect)
    window = Window.partitionBy(*state_year, "species").orderBy(size)
    total = F.sum(sized_density).over(
        window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    return join_lookup(
        size_classes, count_transects(valid_fish, state_year), state_year
    ).select(
        *state_year,
        "species",
        size,
        "individuals",
        per_transect.alias("per_transect"),
        try_divide(sized_density, total).alias("share"),
        when(
            size.isNotNull(), try_divide(F.sum(sized_density).over(window), total)
        ).alias("cumulative_share"),
    )


def _pair_site_years(algae: DataFrame, animals: DataFrame) -> DataFrame:
    """Return each programme's site-years with their ``transects`` and the kelp outcome of each consecutive-year pair.

    ``before`` holds the outcome of the pair starting in that year, and ``after`` that of the pair ending in it.
    """
    kelp = algae.groupBy(*SITE_YEAR_KEY).agg(
        bool_or(null_to_false(is_holdfast())).alias("has_kelp")
    )
    site_years = count_transects(animals, ["programme", *SITE_YEAR_KEY]).join(
        kelp, list(SITE_YEAR_KEY)
    )
    survey = struct("survey_year", "has_kelp")
    window = Window.partitionBy("programme", *SITE_KEY).orderBy("survey_year")

    def classify(first: Column, second: Column) -> Column:
        is_pair = first["has_kelp"] & (
            first["survey_year"] == second["survey_year"] - 1
        )
        return when(is_pair, when(second["has_kelp"], "kept").otherwise("lost"))

    outcomes = {
        "before": classify(survey, lead(survey).over(window)),
        "after": classify(lag(survey).over(window), survey),
    }
    return (
        site_years.withColumns(outcomes)
        .filter(coalesce(*outcomes).isNotNull())
        .drop("has_kelp")
    )


def kelp_loss_effects(
    observations: DataFrame, programmes: Mapping[str, DataFrame]
) -> DataFrame:
    """Compare each animal species' mean density before and after kelp loss with that at sites that kept their kelp.

    ``effect_ratio`` is the relative change where kelp was lost divided by that where it was kept; 1 means no effect.
    """

    def filter_eligible(df: DataFrame) -> DataFrame:
        return filter_identified_transects(df).filter(
            all_not_null("state") & (col("survey_year") >= ABSENCE_FROM_YEAR)
        )

    programme_dfs = (
        filter_eligible(df).withColumn("programme", lit(name))
        for name, df in programmes.items()
    )
    animals = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        programme_dfs,
    )
    site_years = materialize(_pair_site_years(filter_eligible(observations), animals))
    keys = ["programme", *SITE_YEAR_KEY]

    groups = [
        (outcome, period)
        for outcome in _KELP_OUTCOMES
        for period in ("before", "after")
    ]
    density = col("per_30m") / col("transects")
    sums = (
        F.sum(when(col(period) == outcome, density).otherwise(0.0)).alias(
            f"{outcome}_{period}"
        )
        for outcome, period in groups
    )
    abundance = join_lookup(
        _filter_counted_species(animals).groupBy(*keys, "species").agg(_per_30m()),
        site_years,
        keys,
    )
    counts = [
        count_if(col("before") == outcome).alias(f"{outcome}_pairs")
        for outcome in _KELP_OUTCOMES
    ]
    totals = join_lookup(
        abundance.groupBy("programme", "species").agg(*sums),
        site_years.groupBy("programme").agg(*counts),
        keys[:1],
    )
    means = (
        try_divide(f"{outcome}_{period}", f"{outcome}_pairs").alias(
            f"{outcome}_{period}"
        )
        for outcome, period in groups
    )
    ratio = try_divide(
        col("lost_after") * col("kept_before"), col("lost_before") * col("kept_after")
    )
    return totals.select(
        "programme", "species", "lost_pairs", "kept_pairs", *means
    ).withColumn("effect_ratio", ratio)
