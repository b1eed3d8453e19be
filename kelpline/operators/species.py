"""Species occurrence and density metrics, relative to all surveyed transects."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_prepend,
    bit_count,
    bit_or,
    bitwise_not,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    explode_outer,
    expr,
    floor,
    greatest,
    lit,
    pmod,
    posexplode,
    row_number,
    sequence,
    size,
    sort_array,
    try_divide,
    when,
    zeroifnull,
)

from kelpline.functions.logic import all_not_null
from kelpline.functions.masks import mask_bit, mask_block
from kelpline.functions.species import valid_species_code, extrapolate, recode_species
from kelpline.functions.text import trim_space
from kelpline.operators.joins import join_lookup
from kelpline.operators.sites import SITE_YEAR_KEY
from kelpline.operators.transects import (
    TRANSECT_KEY,
    count_transects,
    filter_identified_transects,
)
from kelpline.protocol import MAX_TRANSECTS, UNIDENTIFIED_KELP
from kelpline.sources.scratch import checkpoint

# Pair generation for long species lists is split across tasks, in chunks of this many species_a values.
FIRST_SPECIES_PER_TASK = 64


def _present_species(code: Column) -> Column:
    """Return the species with size bins merged, or null if it is unidentified or has no positive amount."""
    return when((col("amount") > 0) & (code != UNIDENTIFIED_KELP), recode_species(code))


def _survey_totals(rows: DataFrame) -> DataFrame:
    """Aggregate ``individuals``, ``transects_present`` and summed ``densities`` per survey and counted species.

    Transects are pivoted into columns, so the site, date and species key is shuffled once for all of them.
    Transect numbers outside the protocol range go into additional blocks of ``MAX_TRANSECTS``, one row per block.
    """
    transect = col("transect_number")
    # Use integer ceiling division so the result is exact for every bigint.
    block = expr(f"transect_number DIV {MAX_TRANSECTS}") + (
        transect % MAX_TRANSECTS > 0
    ).cast("long")
    transect_conditions = [col("place") == slot for slot in range(MAX_TRANSECTS)]
    amounts = [
        F.sum(when(condition, col("amount"))) for condition in transect_conditions
    ]
    distances = [
        F.max(when(condition, col("distance"))) for condition in transect_conditions
    ]
    return (
        rows.withColumns(
            {
                "species": valid_species_code(),
                "block": block,
                "place": pmod(transect, MAX_TRANSECTS),
            }
        )
        .filter(all_not_null("species"))
        .groupBy(*SITE_YEAR_KEY, "survey_date", "block", "species")
        .agg(
            sum(zeroifnull(amount) for amount in amounts).alias("individuals"),
            sum(amount.isNotNull().cast("long") for amount in amounts).alias(
                "transects_present"
            ),
            sum(
                zeroifnull(amount / distance)
                for amount, distance in zip(amounts, distances)
            ).alias("densities"),
        )
    )


def species_density(observations: DataFrame) -> DataFrame:
    """Compute individuals per metre by site-year and species, averaged over occupied and over all transects."""
    valid_rows = filter_identified_transects(observations)
    density_sum = col("densities")
    sum_aggs = (
        F.sum(name).alias(name)
        for name in ("individuals", "transects_present", "densities")
    )
    species_totals = (
        _survey_totals(valid_rows).groupBy(*SITE_YEAR_KEY, "species").agg(*sum_aggs)
    )
    return join_lookup(
        species_totals, count_transects(valid_rows, SITE_YEAR_KEY), SITE_YEAR_KEY
    ).select(
        *SITE_YEAR_KEY,
        "species",
        "individuals",
        "transects_present",
        col("transects").alias("transects_surveyed"),
        (density_sum / col("transects_present")).alias("per_meter_present"),
        (density_sum / col("transects")).alias("per_meter_overall"),
    )


def _incidence(observations: DataFrame) -> DataFrame:
    """Count occupied (``present``) and total (``surveyed``) transects per site-year and species."""
    transect = col("transect_number")
    block_key = (*SITE_YEAR_KEY, "survey_date", "block")
    preceding_window = (
        Window.partitionBy(*block_key)
        .orderBy("species")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    seen_mask = coalesce(bit_or("mask").over(preceding_window), lit(0))
    return (
        filter_identified_transects(observations)
        .withColumns(
            {
                "block": mask_block(transect),
                "species": _present_species(col("classcode")),
            }
        )
        .groupBy(*block_key, "species")
        .agg(bit_or(mask_bit(transect)).alias("mask"))
        .withColumn(
            "first_seen", bit_count(col("mask").bitwiseAND(bitwise_not(seen_mask)))
        )
        .groupBy(*SITE_YEAR_KEY, "species")
        .agg(
            F.sum(bit_count("mask")).alias("present"),
            F.sum("first_seen").alias("first_seen"),
        )
        .withColumn(
            "surveyed", F.sum("first_seen").over(Window.partitionBy(*SITE_YEAR_KEY))
        )
    )


def rarefied_richness(observations: DataFrame, sample_size: int = 3) -> DataFrame:
    """Compute each site-year's exact expected species count on ``sample_size`` transects; null if it has fewer."""
    surveyed = col("surveyed")
    miss_probability = lit(1.0)
    for draw in range(sample_size):
        miss_probability *= try_divide(
            surveyed - col("present") - draw, surveyed - draw
        )
    expected_richness = F.sum(
        when(all_not_null("species"), 1 - miss_probability).otherwise(0.0)
    )
    return (
        _incidence(observations)
        .groupBy(*SITE_YEAR_KEY)
        .agg(
            F.max(surveyed).alias("transects"),
            count("species").alias("observed_richness"),
            when(F.max(surveyed) >= sample_size, expected_richness).alias(
                "rarefied_richness"
            ),
        )
    )


def depth_profile(observations: DataFrame, band_ft: int = 10) -> DataFrame:
    """Compute species frequency and density per state and depth band, binning transects by maximum depth."""
    band_key = ("state", "depth_band_ft")
    transect_window = Window.partitionBy(*TRANSECT_KEY)
    transects = col("transects")
    species_totals = checkpoint(
        filter_identified_transects(observations)
        .groupBy(*TRANSECT_KEY, valid_species_code().alias("species"))
        .agg(
            F.max("depth_ft").alias("depth_ft"),
            F.sum(extrapolate(col("amount"), col("distance"))).alias("per_30m"),
        )
        .withColumn(
            "is_first", row_number().over(transect_window.orderBy("species")) == 1
        )
        .withColumn(
            "depth_band_ft",
            floor(F.max("depth_ft").over(transect_window) / band_ft) * band_ft,
        )
        .filter(all_not_null("depth_band_ft"))
        .groupBy(*band_key, "species")
        .agg(
            count("*").alias("transects_present"),
            count_if("is_first").alias("firsts"),
            F.sum("per_30m").alias("per_30m"),
        )
    )
    band_totals = species_totals.groupBy(*band_key).agg(
        F.sum("firsts").alias("transects")
    )
    return join_lookup(
        species_totals.filter(all_not_null("species")), band_totals, band_key
    ).select(
        *band_key,
        "species",
        transects,
        "transects_present",
        (col("transects_present") / transects).alias("frequency"),
        (col("per_30m") / transects).alias("mean_per_30m"),
    )


def _pair_counts(observations: DataFrame) -> DataFrame:
    """Count transects per state and species pair, with ``species_a <= species_b``.

    A self-pair holds that species' transect count, and the (null, null) pair holds the total transect count.
    """
    members, start = col("members"), col("start")
    chunk_starts = sequence(
        lit(0), greatest(size(members) - 1, lit(0)), lit(FIRST_SPECIES_PER_TASK)
    )
    assemblages = (
        filter_identified_transects(observations)
        .withColumn("code", trim_space(col("classcode")))
        .select(*TRANSECT_KEY, _present_species(col("code")).alias("species"))
        .distinct()
        .groupBy(*TRANSECT_KEY)
        .agg(sort_array(collect_list("species")).alias("members"))
        .select("state", members, explode(chunk_starts).alias("start"))
        .groupBy("state", members, start)
        .count()
    )
    left_species = array_prepend(
        F.slice(members, start + 1, FIRST_SPECIES_PER_TASK), lit(None).cast("string")
    )
    right_species = when(
        col("offset") > 0, F.slice(members, start + col("offset"), size(members))
    )
    return (
        assemblages.select("*", posexplode(left_species).alias("offset", "species_a"))
        .filter((col("offset") > 0) | (start == 0))
        .select(
            "state",
            "species_a",
            explode_outer(right_species).alias("species_b"),
            "count",
        )
        .groupBy("state", "species_a", "species_b")
        .agg(F.sum("count").alias("together"))
    )


def cooccurrence(observations: DataFrame) -> DataFrame:
    """Compute the shared transect count, Jaccard index and lift for each species pair, per state.

    To avoid self-joining observations or transects, transects are first counted by species set, and each
    distinct set then contributes its count to its pairs. A set of m species yields m(m-1)/2 result rows,
    so no set is large relative to the output.
    """
    counts = checkpoint(_pair_counts(observations))
    species_a = col("species_a")
    species_b = col("species_b")
    count_ab = col("together")
    marginals = counts.filter(species_a == species_b)
    pairs = counts.filter(species_a < species_b)
    pairs = join_lookup(
        pairs,
        marginals.select("state", species_a, count_ab.alias("with_a")),
        ["state", "species_a"],
    )
    pairs = join_lookup(
        pairs,
        marginals.select("state", species_b, count_ab.alias("with_b")),
        ["state", "species_b"],
    )
    pairs = join_lookup(
        pairs,
        counts.filter(species_a.isNull()).select("state", count_ab.alias("transects")),
        ["state"],
    )
    count_a = col("with_a")
    count_b = col("with_b")
    return pairs.select(
        "state",
        species_a,
        species_b,
        count_ab,
        (count_ab / (count_a + count_b - count_ab)).alias("jaccard"),
        (
            count_ab.cast("double")
            * col("transects")
            / (count_a.cast("double") * count_b)
        ).alias("lift"),
    )
