"""Canopy kelp models: density per transect, inferred absences and the site-year mart.

All three are built from *fragments*: groups of a transect's rows with the same coordinates and depth. Most
transects have one fragment, but GPS drift or a second depth splits them. Fragment aggregation is the only step
that shuffles observations, so a job that needs several of the models can compute the fragments once.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_or,
    bool_or,
    col,
    count,
    count_if,
    inline,
    lit,
    struct,
    try_divide,
    when,
)

from kelpline.functions.logic import all_not_null, null_to_false
from kelpline.functions.masks import mask_bit, mask_block
from kelpline.functions.means import (
    DecimalMean,
    mean_position,
    merge_position_aggs,
    partial_position_aggs,
)
from kelpline.functions.species import extrapolate
from kelpline.operators.joins import join_lookup
from kelpline.operators.staging import stage_history
from kelpline.protocol import ABSENCE_FROM_YEAR, GIANT_KELP

_TRANSECT_KEY = ("site_name", "survey_year", "survey_date", "transect_number")
_FRAGMENT_KEY = (
    "site_name",
    "latitude",
    "longitude",
    "survey_year",
    "survey_date",
    "transect_number",
    "depth_ft",
)
_DENSITY_MEASURES = (
    "plant_count",
    "total_stipes",
    "distance_surveyed_m",
    "is_subsampled",
    "stipes_per_meter",
    "stipes_per_30m_extrapolated",
)
_MEAN_DENSITY = DecimalMean("stipes_per_meter", 4)


def _is_plant(species: str) -> Column:
    return col("is_presence_record") & (col("species_common_name") == species)


def plants(history: DataFrame, species: str = GIANT_KELP) -> DataFrame:
    """Return the staged presence records for the species, one row per plant."""
    return history.filter(_is_plant(species))


def _aggregate_plants(
    history: DataFrame, species: str, keys: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    is_plant = col("is_plant")
    return (
        history.withColumn("is_plant", null_to_false(_is_plant(species)))
        .groupBy(*keys)
        .agg(
            count("*").alias("row_count"),
            count_if(is_plant).alias("plant_count"),
            F.sum(when(is_plant, col("stipe_count"))).alias("total_stipes"),
            F.max(when(is_plant, col("distance_surveyed_m"))).alias(
                "distance_surveyed_m"
            ),
            bool_or(is_plant & col("is_subsampled")).alias("is_subsampled"),
            bool_or(is_plant & all_not_null(*_TRANSECT_KEY)).alias("confirms_kelp"),
            *extra_aggs,
        )
    )


def _with_densities(totals: DataFrame) -> DataFrame:
    stipes = col("total_stipes")
    distance = col("distance_surveyed_m")
    return totals.withColumns(
        {
            "stipes_per_meter": F.round(try_divide(stipes, distance), 4),
            "stipes_per_30m_extrapolated": F.round(extrapolate(stipes, distance), 1),
        }
    )


def aggregate_fragments(history: DataFrame, species: str = GIANT_KELP) -> DataFrame:
    """Aggregate all staged rows by fragment, computing plant measures for ``species`` only.

    ``confirms_kelp`` is true when the fragment has plants and its transect key has no nulls.
    """
    return _with_densities(_aggregate_plants(history, species, _FRAGMENT_KEY))


def summarize_observations(raw: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Aggregate a region's raw rows in a single scan into a summary shared by the models and reports.

    Rows are grouped by fragment and by ``bad_date``, the raw text of an invalid survey date. Any
    ``extra_aggs`` are evaluated over the staged columns.
    """
    history = stage_history(raw, col("survey_date").alias("bad_date"))
    history = history.withColumn(
        "bad_date", when(col("survey_date").isNull(), col("bad_date"))
    )
    return _aggregate_plants(
        history, GIANT_KELP, [*_FRAGMENT_KEY, "bad_date"], *extra_aggs
    )


def fragments_from_summary(summary: DataFrame) -> DataFrame:
    """Derive ``aggregate_fragments`` from stored ``summarize_observations`` output, reshuffling only undated rows."""
    merge_funcs = dict.fromkeys(("row_count", "plant_count", "total_stipes"), F.sum)
    merge_funcs |= dict.fromkeys(
        ("distance_surveyed_m", "is_subsampled", "confirms_kelp"), F.max
    )
    undated = summary.filter(col("survey_date").isNull()).groupBy(*_FRAGMENT_KEY)
    undated = undated.agg(
        *(merge_func(name).alias(name) for name, merge_func in merge_funcs.items())
    )
    return _with_densities(
        summary.filter(all_not_null("survey_date"))
        .select(*_FRAGMENT_KEY, *merge_funcs)
        .union(undated)
    )


def invalid_dates_from_summary(summary: DataFrame) -> DataFrame:
    """Derive ``count_invalid_dates`` from stored ``summarize_observations`` output."""
    keys = "site_name", "survey_year", col("bad_date").alias("survey_date")
    return (
        summary.filter(all_not_null("bad_date"))
        .groupBy(*keys)
        .agg(F.sum("row_count").alias("row_count"))
    )


def absences_from_summary(summary: DataFrame) -> DataFrame:
    """Run ``infer_absences`` on stored ``summarize_observations`` output with a single join.

    Going through ``fragments_from_summary`` would need a separate join for each side of its union.
    """
    return infer_absences(summary.select(*_FRAGMENT_KEY, "confirms_kelp").distinct())


def transect_density(fragments: DataFrame) -> DataFrame:
    """Return plant counts, stipe counts and stipe densities for the fragments that have plants.

    Fragments built from the output of ``plants`` alone are sufficient input.
    """
    return fragments.filter(col("plant_count") > 0).select(
        *_FRAGMENT_KEY, *_DENSITY_MEASURES
    )


def infer_absences(
    fragments: DataFrame, from_year: int = ABSENCE_FROM_YEAR
) -> DataFrame:
    """Create a zero-count record for each fragment from ``from_year`` onwards whose transect has no confirmed kelp.

    A transect with a null site, date or number cannot be matched to any plant, so it counts as absent.
    """
    recent = fragments.filter(col("survey_year") >= from_year)
    candidates = recent.filter(~col("confirms_kelp"))
    kelp_transects = recent.filter("confirms_kelp").select(*_TRANSECT_KEY).distinct()
    zero = lit(0).cast("long")
    return join_lookup(candidates, kelp_transects, _TRANSECT_KEY, "left_anti").select(
        *_FRAGMENT_KEY,
        zero.alias("plant_count"),
        zero.alias("total_stipes"),
        # Legacy behaviour: absence records store the depth in this column. No mart reads it, so it is left unchanged.
        col("depth_ft").alias("distance_surveyed_m"),
        lit(False).alias("is_subsampled"),
        lit(0.0).alias("stipes_per_meter"),
        lit(0.0).alias("stipes_per_30m_extrapolated"),
        lit(True).alias("is_absence_record"),
    )


def _merge_fragments(fragments: DataFrame, from_year: int) -> DataFrame:
    """Aggregate fragments to one row per transect and flag the transects that count as absences."""
    return fragments.groupBy(*_TRANSECT_KEY).agg(
        *partial_position_aggs(weight=col("row_count")),
        *_MEAN_DENSITY.partials(),
        F.sum("plant_count").alias("plant_count"),
        F.sum("total_stipes").alias("total_stipes"),
        F.sum("stipes_per_30m_extrapolated").alias("extrapolated"),
        count_if(col("plant_count") > 0).alias("kelp_fragments"),
        bool_or("is_subsampled").alias("is_subsampled"),
        ((col("survey_year") >= from_year) & ~bool_or("confirms_kelp")).alias(
            "is_absent"
        ),
    )


def _aggregate_site_years(transects: DataFrame) -> DataFrame:
    """Roll transects up to site-years, with presence and absence measures in separate columns.

    Three distinct counts of transect numbers would make Spark expand every row into four. Instead, the numbers
    are encoded in bitmasks and the set bits are counted.
    """
    conditions = {
        "present": col("plant_count") > 0,
        "absent": col("is_absent"),
        "subsampled": col("is_subsampled"),
    }
    dated_kinds = ("present", "absent")
    bit = mask_bit(col("transect_number"))
    survey_date = col("survey_date")
    common_aggs = [
        *merge_position_aggs(),
        *_MEAN_DENSITY.merged(),
        *(
            F.sum(name).alias(name)
            for name in (
                "plant_count",
                "total_stipes",
                "extrapolated",
                "kelp_fragments",
            )
        ),
        *(bool_or(name).alias(name) for name in ("is_subsampled", "is_absent")),
    ]
    blocks = transects.groupBy(
        "site_name", "survey_year", mask_block(col("transect_number"))
    ).agg(
        *common_aggs,
        *(
            bit_or(when(condition, bit).otherwise(0)).alias(f"mask_{kind}")
            for kind, condition in conditions.items()
        ),
        *(
            F.min(when(conditions[kind], survey_date)).alias(f"first_{kind}")
            for kind in dated_kinds
        ),
        *(
            F.max(when(conditions[kind], survey_date)).alias(f"last_{kind}")
            for kind in dated_kinds
        ),
    )
    # A site has only about one block per year, and the downstream window over its years reuses this partitioning.
    return (
        blocks.repartition("site_name")
        .groupBy("site_name", "survey_year")
        .agg(
            *common_aggs,
            *(
                F.sum(bit_count(f"mask_{kind}")).alias(f"numbers_{kind}")
                for kind in conditions
            ),
            *(F.min(f"first_{kind}").alias(f"first_{kind}") for kind in dated_kinds),
            *(F.max(f"last_{kind}").alias(f"last_{kind}") for kind in dated_kinds),
        )
    )


def _mart_records() -> Column:
    """Build an array of a site-year's presence and absence records, each with an ``applies`` flag."""
    zero = lit(0).cast("long")
    plants_per_fragment = try_divide("plant_count", "kelp_fragments")
    presence_absence_cols = {
        "transects_surveyed": (col("numbers_present"), col("numbers_absent")),
        "transects_subsampled": (col("numbers_subsampled"), zero),
        "total_stipes_site": (col("total_stipes"), zero),
        "avg_stipes_per_meter": (F.round(_MEAN_DENSITY.value(), 4), lit(0.0)),
        "total_stipes_extrapolated": (F.round("extrapolated", 1), lit(0.0)),
        "total_plants_site": (col("plant_count"), zero),
        "avg_plants_per_transect": (F.round(plants_per_fragment, 1), lit(0.0)),
        "any_transects_subsampled": (col("is_subsampled"), lit(False)),
        "earliest_survey_date": (col("first_present"), col("first_absent")),
        "latest_survey_date": (col("last_present"), col("last_absent")),
        "is_absence_record": (lit(False), lit(True)),
        "applies": (col("plant_count") > 0, col("is_absent")),
    }
    return array(
        *(
            struct(
                *(
                    pair[index].alias(name)
                    for name, pair in presence_absence_cols.items()
                )
            )
            for index in (0, 1)
        )
    )


def kelp_mart(fragments: DataFrame, from_year: int = ABSENCE_FROM_YEAR) -> DataFrame:
    """Build the kelp mart per site and year, with each site's coordinates averaged over all its rows.

    A site-year has a presence row if any transect has kelp and an absence row if any has none, so it can
    have both. Transects are counted by distinct number: a repeat survey in a year adds plants but no transects.

    This is equivalent to joining the roll-ups of ``transect_density`` and ``infer_absences`` to the site history,
    but takes one pass and no join. The only window runs on one row per site-year.
    """
    site_years = _aggregate_site_years(_merge_fragments(fragments, from_year)).select(
        "site_name",
        "survey_year",
        _mart_records().alias("records"),
        *merge_position_aggs(Window.partitionBy("site_name")),
    )
    has_site_name = col("site_name").isNotNull()
    return (
        site_years.select(
            "site_name", *mean_position(places=6), "survey_year", inline("records")
        )
        .filter("applies")
        .drop("applies")
        .withColumns(
            {axis: when(has_site_name, col(axis)) for axis in ("latitude", "longitude")}
        )
    )
