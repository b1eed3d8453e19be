"""The staging and intermediate models in DuckDB SQL."""

from kelpline.plans import shared_sql as shared

_FRAGMENT_KEY = "site_name, latitude, longitude, survey_year, survey_date, transect_number, depth_ft"


def history(source_sql: str) -> str:
    """Return the query that stages the full history of a raw table."""
    return f"""
    SELECT site AS site_name, latitude, longitude, survey_year, {shared.day("r.survey_date")} AS survey_date,
           depth_ft, transect AS transect_number, {shared.CODE} AS species_common_name, amount,
           stipes AS stipe_count, distance AS distance_surveyed_m,
           (amount = 1) IS TRUE AS is_presence_record, (distance < 30) IS TRUE AS is_subsampled
    FROM ({source_sql}) r
    """


def site_history(source_sql: str) -> str:
    """Return the site history query for a raw table."""
    return f"""
    SELECT site AS site_name, {shared.rounded_mean("latitude", 6)} AS latitude,
           {shared.rounded_mean("longitude", 6)} AS longitude, min(survey_year) AS first_survey_year,
           max(survey_year) AS last_survey_year, count(DISTINCT survey_year) AS years_surveyed
    FROM ({source_sql}) GROUP BY site
    """


def transect_density(source_sql: str) -> str:
    """Return the Giant Kelp transect density query for a raw table."""
    return f"""
    SELECT *, round(total_stipes / nullif(distance_surveyed_m, 0), 4) AS stipes_per_meter,
           round(total_stipes / nullif(distance_surveyed_m, 0) * 30, 1) AS stipes_per_30m_extrapolated
    FROM (
        SELECT {_FRAGMENT_KEY}, count(*) AS plant_count, sum(stipe_count)::BIGINT AS total_stipes,
               max(distance_surveyed_m) AS distance_surveyed_m, bool_or(is_subsampled) AS is_subsampled
        FROM ({history(source_sql)}) WHERE species_common_name = 'Giant Kelp' AND amount = 1 GROUP BY {_FRAGMENT_KEY}
    )
    """


def absences(source_sql: str) -> str:
    """Return the Giant Kelp absences query for a raw table."""
    return f"""
    SELECT DISTINCT {_FRAGMENT_KEY}, 0::BIGINT AS plant_count, 0::BIGINT AS total_stipes,
           depth_ft AS distance_surveyed_m, false AS is_subsampled, 0::DOUBLE AS stipes_per_meter,
           0::DOUBLE AS stipes_per_30m_extrapolated, true AS is_absence_record
    FROM ({history(source_sql)})
    ANTI JOIN ({transect_density(source_sql)}) USING (site_name, survey_year, survey_date, transect_number)
    WHERE survey_year >= 2018
    """


def _stage_counts(source_sql: str) -> str:
    return f"""
    SELECT site AS site_name, survey_year AS year, classcode, {shared.species()} AS species,
           amount AS amount_raw, stipes AS stipes_raw, distance,
           amount / nullif(distance, 0) * 30 AS amount_extrapolated,
           stipes / nullif(distance, 0) * 30 AS stipes_extrapolated, latitude, longitude, state,
           (classcode IN {shared.CANOPY_KELPS}) IS TRUE AS is_canopy_kelp,
           (classcode = 'No Blade Kelp') IS TRUE AS is_no_blade_kelp
    FROM ({source_sql}) WHERE survey_year = 2025
    """


def _parse_number(column: str) -> str:
    number_pattern = r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *"
    cast_expr = f"try_cast(trim({column}) AS DOUBLE)"
    return f"if(regexp_full_match({column}, '{number_pattern}') AND isfinite({cast_expr}), {cast_expr}, NULL) AS {column}"


BAJA = f"""
SELECT 'BC' AS state, * REPLACE ({_parse_number("amount")}, {_parse_number("stipes")}, {_parse_number("distance")}) FROM algae_baja
"""

STAGE_HISTORY_SQL = history(shared.CALIFORNIA)
STAGE_WEST_COAST_SQL = _stage_counts(shared.WEST_COAST)
STAGE_NEW_REGION_SQL = _stage_counts(BAJA)
SITE_HISTORY_SQL = site_history(shared.CALIFORNIA)
KELP_TRANSECT_DENSITY_SQL = transect_density(shared.CALIFORNIA)
KELP_ABSENCES_SQL = absences(shared.CALIFORNIA)

INVALID_SURVEY_DATES_SQL = f"""
SELECT site AS site_name, survey_year, survey_date, count(*) AS row_count
FROM algae_ca WHERE survey_date IS NOT NULL AND {shared.day("survey_date")} IS NULL GROUP BY ALL
"""

NORMALIZED_ABUNDANCE_SQL = f"""
SELECT site AS site_name, survey_year AS year, state, species, abundance AS normalized_amount
FROM ({shared.abundances(shared.SNAPSHOT)})
"""

SHANNON_DIVERSITY_SQL = f"""
SELECT site AS site_name, survey_year AS year, state, abs(round(sum(p * ln(p)), 4)) AS shannon_index,
       count(species) AS species_richness
FROM ({shared.abundances(shared.SNAPSHOT)}) GROUP BY ALL
"""

WEST_COAST_SITES_SQL = f"""
SELECT site AS site_name, state, avg(latitude) AS latitude, avg(longitude) AS longitude
FROM ({shared.SNAPSHOT}) GROUP BY ALL
"""
