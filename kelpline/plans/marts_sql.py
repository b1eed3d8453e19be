"""The marts in DuckDB SQL, composed from the intermediate models."""

from kelpline.plans import models_sql as models
from kelpline.plans import shared_sql as shared

_INDICES = """
h AS shannon_index, richness AS species_richness,
if(richness > 1, round(h / ln(greatest(richness, 2)), 4), 0) AS pielou_evenness, round(exp(h), 4) AS hill_1d
"""


def biodiversity(source_sql: str) -> str:
    """Return the biodiversity mart query for all years in the source observations."""
    return f"""
    SELECT site AS site_name, survey_year AS year, state, latitude, longitude, {_INDICES},
           if(state = 'CA', region, NULL) AS ca_region
    FROM ({shared.communities(source_sql)})
    """


def kelp_mart(source_sql: str) -> str:
    """Return the Giant Kelp mart query for a raw table."""
    return f"""
    WITH sheets AS MATERIALIZED ({source_sql}), records AS (
        SELECT site_name, survey_year, count(DISTINCT transect_number) AS transects_surveyed,
               count(DISTINCT transect_number) FILTER (is_subsampled) AS transects_subsampled,
               sum(total_stipes)::BIGINT AS total_stipes_site,
               {shared.rounded_mean("stipes_per_meter", 4)} AS avg_stipes_per_meter,
               round(sum(stipes_per_30m_extrapolated), 1) AS total_stipes_extrapolated,
               sum(plant_count)::BIGINT AS total_plants_site,
               {shared.rounded_mean("plant_count", 1)} AS avg_plants_per_transect,
               bool_or(is_subsampled) AS any_transects_subsampled, min(survey_date) AS earliest_survey_date,
               max(survey_date) AS latest_survey_date, is_absence_record
        FROM (
            FROM ({models.absences("FROM sheets")})
            UNION ALL SELECT *, false FROM ({models.transect_density("FROM sheets")})
        ) GROUP BY site_name, survey_year, is_absence_record
    )
    SELECT site_name, latitude, longitude, records.* EXCLUDE (site_name)
    FROM records LEFT JOIN ({models.site_history("FROM sheets")}) USING (site_name)
    """


BIODIVERSITY_MART_SQL = biodiversity(shared.SNAPSHOT)
BIODIVERSITY_ALL_YEARS_SQL = biodiversity(
    f"FROM ({shared.WEST_COAST}) WHERE {shared.HAS_SITE_YEAR}"
)
NEW_REGION_MART_SQL = biodiversity(
    f"FROM ({shared.WEST_COAST} UNION ALL {models.BAJA}) WHERE survey_year = 2025"
)
GIANT_KELP_MART_SQL = kelp_mart(shared.CALIFORNIA)
WEST_COAST_KELP_MART_SQL = " UNION ALL ".join(
    f"SELECT '{state}' AS state, * FROM ({kelp_mart(f'FROM algae_{state.lower()}')})"
    for state in ("CA", "OR", "WA")
)


def _fauna_mart(table: str) -> str:
    return f"""
    WITH counts AS (SELECT *, site AS site_name FROM {table} WHERE survey_year = 2025),
    totals AS (
        SELECT state, site_name, classcode, sum(amount / nullif(distance, 0) * 30) AS total FROM counts GROUP BY ALL
    ),
    shares AS (
        SELECT state, site_name, total / sum(total) OVER (PARTITION BY state, site_name) AS p
        FROM totals WHERE classcode IS NOT NULL AND total > 1e-9
    ),
    sites AS (
        SELECT site_name, state, latitude, longitude, coalesce(seen, false) AS is_surveyed,
               coalesce(abs(round(sum(p * ln(p)), 4)), 0) AS h, count(p) AS richness
        FROM ({models.WEST_COAST_SITES_SQL})
        LEFT JOIN (SELECT DISTINCT state, site_name, true AS seen FROM counts) USING (state, site_name)
        LEFT JOIN shares USING (state, site_name)
        GROUP BY ALL
    )
    SELECT site_name, state, latitude, longitude, is_surveyed, {_INDICES} FROM sites
    """


INVERTEBRATE_MART_SQL = (
    f"FROM ({_fauna_mart('invert_counts')}) WHERE site_name IS NOT NULL"
)
FISH_MART_SQL = _fauna_mart("fish_counts")
