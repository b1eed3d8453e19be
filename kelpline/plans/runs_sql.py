"""DuckDB reference queries for the results of full pipeline runs."""

from kelpline.plans import marts_sql as marts
from kelpline.plans import models_sql as models
from kelpline.plans.loading_sql import LOAD_RAW_CSV_SQL

_MODELS = {
    "stage_history": ("staging", "view", models.STAGE_HISTORY_SQL),
    "stage_west_coast": ("staging", "view", models.STAGE_WEST_COAST_SQL),
    "normalized_abundance": ("intermediate", "view", models.NORMALIZED_ABUNDANCE_SQL),
    "shannon_diversity": ("intermediate", "view", models.SHANNON_DIVERSITY_SQL),
    "west_coast_sites": ("intermediate", "view", models.WEST_COAST_SITES_SQL),
    "site_history": ("intermediate", "view", models.SITE_HISTORY_SQL),
    "kelp_transect_density": ("intermediate", "view", models.KELP_TRANSECT_DENSITY_SQL),
    "kelp_absences": ("intermediate", "view", models.KELP_ABSENCES_SQL),
    "biodiversity_mart": ("marts", "table", marts.BIODIVERSITY_MART_SQL),
    "giant_kelp_mart": ("marts", "table", marts.GIANT_KELP_MART_SQL),
}
_TRANSECT_KEY = "site_name, survey_year, survey_date, transect_number"
_NOT_NULL_COLUMNS = {
    "stage_history": f"""{_TRANSECT_KEY}, latitude, longitude, species_common_name, amount, distance_surveyed_m,
        is_presence_record, is_subsampled""",
    "kelp_transect_density": f"{_TRANSECT_KEY}, plant_count, total_stipes, distance_surveyed_m, is_subsampled",
    "site_history": "site_name, latitude, longitude, first_survey_year, last_survey_year, years_surveyed",
    "kelp_absences": f"{_TRANSECT_KEY}, is_absence_record",
    "giant_kelp_mart": "site_name, latitude, longitude, survey_year, transects_surveyed, is_absence_record",
}
_STATUS = "CASE WHEN failures = 0 THEN 'pass' WHEN severity = 'warn' THEN 'warn' ELSE 'fail' END AS status"

RUN_ALL_MODELS_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS model, '{layer}' AS layer, '{materialization}' AS materialized, count(*) AS row_count FROM ({sql})"
    for name, (layer, materialization, sql) in _MODELS.items()
)

_NULL_COUNTS = " UNION ALL ".join(f"""
    SELECT '{name}' AS model, column_name, 'not_null' AS test_name, failures
    FROM (SELECT count(*) - count(COLUMNS(*)) FROM (SELECT {columns} FROM ({_MODELS[name][2]})))
    UNPIVOT (failures FOR column_name IN ({columns}))
    """ for name, columns in _NOT_NULL_COLUMNS.items())

RUN_DATA_TESTS_SQL = f"""
SELECT model, column_name, test_name,
       if(model = 'stage_history' AND column_name = 'distance_surveyed_m', 'warn', 'error') AS severity,
       failures, {_STATUS}
FROM (
    {_NULL_COUNTS}
    UNION ALL SELECT 'site_history', 'site_name', 'unique', count(site_name)
    FROM (SELECT site_name FROM ({models.SITE_HISTORY_SQL}) GROUP BY ALL HAVING count(*) > 1)
)
"""

CHECK_BIODIVERSITY_MART_SQL = f"""
WITH counts AS (
    SELECT count(*) - count(site_name) AS site_name_not_null, count(*) - count(latitude) AS latitude_not_null,
           count(*) - count(longitude) AS longitude_not_null, count(*) FILTER (copies > 1) AS one_row_per_site,
           count(*) FILTER (pielou_evenness < 0 OR pielou_evenness > 1.0001) AS evenness_range,
           count(*) FILTER (shannon_index > ln(greatest(species_richness, 1)) + 0.0001) AS shannon_ceiling,
           count(*) FILTER (species_richness < 4 OR species_richness > 13) AS richness_usual
    FROM (SELECT *, count(*) OVER (PARTITION BY state, site_name) AS copies FROM ({marts.BIODIVERSITY_MART_SQL}))
)
SELECT test_name, if(test_name = 'richness_usual', 'warn', 'error') AS severity, failures, {_STATUS}
FROM (UNPIVOT counts ON COLUMNS(*) INTO NAME test_name VALUE failures)
"""

REBUILD_FROM_UPLOADS_SQL = f"""
WITH loaded AS MATERIALIZED ({LOAD_RAW_CSV_SQL})
{marts.biodiversity("FROM loaded WHERE survey_year = 2025 AND state IN ('CA', 'OR', 'WA')")}
"""
