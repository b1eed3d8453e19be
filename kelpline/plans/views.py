"""Staging and intermediate models as persistent views over the raw files.

The catalog stores views as SQL text, so these queries duplicate the logic in ``plans.models``. Tests verify
that both implementations return the same rows.
"""

from pyspark.sql import SparkSession

from kelpline.functions.indices import INDEX_DECIMAL_PLACES
from kelpline.functions.text import DATE_PATTERN, WHITE_SPACE
from kelpline.operators.diversity import ZERO_TOLERANCE
from kelpline.plans.descriptions import MODELS, SOURCES
from kelpline.protocol import (
    ABSENCE_FROM_YEAR,
    CANOPY_KELPS,
    FULL_TRANSECT_M,
    GIANT_KELP,
    SIZE_BINS,
    UNIDENTIFIED_KELP,
)
from kelpline.sources.catalog import identifier, publish_view, quoted
from kelpline.sources.raw import ALGAE_CA, WEST_COAST

_FULL_TRANSECT_LITERAL = f"{FULL_TRANSECT_M}D"
_FRAGMENT_KEY = "site_name, latitude, longitude, survey_year, survey_date, transect_number, depth_ft"


def _deterministic_mean(column: str) -> str:
    """Return SQL for a mean that is independent of row order, matching ``functions.means``."""
    scaled = f"rint({column} * 1e6)"
    count = f"count({column})"
    return f"try_divide(sum({scaled}), {count} * 1e6) + try_divide(sum({column} - {scaled} / 1e6), {count})"


def _biodiversity_views(database: str, year: int) -> dict[str, str]:
    state_queries = (
        f"SELECT *, {quoted(state)} AS state FROM {database}.{table.name}"
        for state, table in WEST_COAST.items()
    )
    size_bin_cases = " ".join(
        f"WHEN {quoted(code)} THEN {quoted(species)}"
        for code, species in SIZE_BINS.items()
    )
    return {
        "stage_west_coast": f"""
            SELECT site AS site_name, survey_year AS year, classcode,
                   CASE classcode {size_bin_cases} ELSE classcode END AS species,
                   amount AS amount_raw, stipes AS stipes_raw, distance,
                   try_divide(amount, distance) * {_FULL_TRANSECT_LITERAL} AS amount_extrapolated,
                   try_divide(stipes, distance) * {_FULL_TRANSECT_LITERAL} AS stipes_extrapolated, latitude, longitude, state,
                   (species IN ({", ".join(map(quoted, CANOPY_KELPS))})) IS TRUE AS is_canopy_kelp,
                   species <=> {quoted(UNIDENTIFIED_KELP)} AS is_no_blade_kelp
            FROM ({" UNION ALL ".join(state_queries)}) WHERE survey_year = {year:d}
        """,
        "normalized_abundance": f"""
            SELECT site_name, year, state, species, sum(term) AS normalized_amount
            FROM (
                SELECT *, if(is_canopy_kelp, stipes_extrapolated, amount_extrapolated) AS term
                FROM {database}.stage_west_coast WHERE NOT is_no_blade_kelp
            )
            GROUP BY ALL HAVING sum(term) > sum(abs(term)) * {ZERO_TOLERANCE}
        """,
        "shannon_diversity": f"""
            SELECT site_name, year, state,
                   round(greatest(ln(sum(n)) - sum(n * ln(n)) / sum(n), 0D), {INDEX_DECIMAL_PLACES}) AS shannon_index,
                   count(species) AS species_richness
            FROM (SELECT *, normalized_amount AS n FROM {database}.normalized_abundance) GROUP BY ALL
        """,
        "west_coast_sites": f"""
            SELECT site_name, state, {_deterministic_mean("latitude")} AS latitude, {_deterministic_mean("longitude")} AS longitude
            FROM {database}.stage_west_coast GROUP BY ALL
        """,
    }


def _kelp_views(database: str) -> dict[str, str]:
    escaped_whitespace = "".join(f"\\u{ord(char):04X}" for char in WHITE_SPACE)
    density_expr = "try_divide(sum(stipe_count), max(distance_surveyed_m))"
    return {
        "stage_history": f"""
            SELECT site AS site_name, latitude, longitude, survey_year,
                   if(survey_date RLIKE {quoted(DATE_PATTERN)}, try_cast(survey_date AS DATE), NULL) AS survey_date,
                   depth_ft, transect AS transect_number, btrim(classcode, '{escaped_whitespace}') AS species_common_name,
                   amount, stipes AS stipe_count, distance AS distance_surveyed_m,
                   amount <=> 1 AS is_presence_record, (distance < {_FULL_TRANSECT_LITERAL}) IS TRUE AS is_subsampled
            FROM {database}.{ALGAE_CA.name}
        """,
        "site_history": f"""
            SELECT site_name, round({_deterministic_mean("latitude")}, 6) AS latitude, round({_deterministic_mean("longitude")}, 6) AS longitude,
                   min(survey_year) AS first_survey_year, max(survey_year) AS last_survey_year,
                   count(DISTINCT survey_year) AS years_surveyed
            FROM {database}.stage_history GROUP BY ALL
        """,
        "kelp_transect_density": f"""
            SELECT {_FRAGMENT_KEY}, count(*) AS plant_count, sum(stipe_count) AS total_stipes,
                   max(distance_surveyed_m) AS distance_surveyed_m, bool_or(is_subsampled) AS is_subsampled,
                   round({density_expr}, 4) AS stipes_per_meter,
                   round({density_expr} * {_FULL_TRANSECT_LITERAL}, 1) AS stipes_per_30m_extrapolated
            FROM {database}.stage_history WHERE is_presence_record AND species_common_name = {quoted(GIANT_KELP)}
            GROUP BY ALL
        """,
        "kelp_absences": f"""
            SELECT *, 0L AS plant_count, 0L AS total_stipes, depth_ft AS distance_surveyed_m, false AS is_subsampled,
                   0D AS stipes_per_meter, 0D AS stipes_per_30m_extrapolated, true AS is_absence_record
            FROM (
                SELECT {_FRAGMENT_KEY}
                FROM (SELECT DISTINCT {_FRAGMENT_KEY} FROM {database}.stage_history)
                ANTI JOIN {database}.kelp_transect_density USING (site_name, survey_year, survey_date, transect_number)
                WHERE survey_year >= {ABSENCE_FROM_YEAR}
            )
        """,
    }


def publish_views(spark: SparkSession, data_dir: str, year: int) -> None:
    """Create or replace the state table views and the eight model views in the current database."""
    for table in WEST_COAST.values():
        publish_view(
            spark, table.name, table.query(spark, data_dir), SOURCES[table.name]
        )
    database = identifier(spark.catalog.currentDatabase())
    for name, query in (
        _biodiversity_views(database, year) | _kelp_views(database)
    ).items():
        publish_view(spark, name, query, MODELS[name])
