"""DuckDB reference queries for the Giant Kelp analyses with exact results, and for the inputs to the others."""

from kelpline.plans import shared_sql as shared
from kelpline.plans.shared_sql import HAS_TRANSECT, IS_KELP, TRANSECT_KEY

KELP_TRANSECTS_SQL = shared.kelp_transects(shared.CALIFORNIA)

YEARLY_KELP_DENSITY_SQL = f"""
SELECT site AS site_name, survey_year, avg(density) AS density
FROM ({KELP_TRANSECTS_SQL}) WHERE density IS NOT NULL GROUP BY ALL
"""

HOLDFAST_STIPES_SQL = f"""
SELECT state, site AS site_name, survey_year, survey_date, transect AS transect_number, stipes
FROM ({shared.WEST_COAST}) WHERE {IS_KELP} AND survey_year IS NOT NULL AND stipes IS NOT NULL
"""

_YEARLY_HOLDFASTS = f"""
SELECT site AS site_name, survey_year, count(*) FILTER ({IS_KELP}) AS n
FROM algae_ca WHERE {shared.HAS_SITE_YEAR} GROUP BY ALL
"""

KELP_SITE_YEAR_OCCUPANCY_SQL = f"""
SELECT site AS site_name, survey_year, count(*) AS transects, count(*) FILTER (holdfasts > 0) AS transects_with_kelp,
       CASE WHEN max(holdfasts) = 0 THEN 'absent' WHEN min(holdfasts) > 0 THEN 'present'
            ELSE 'patchy' END AS kelp_status,
       avg(if(holdfasts = 0, 0, density)) AS mean_stipes_per_meter
FROM ({KELP_TRANSECTS_SQL}) WHERE survey_year >= 2018 GROUP BY ALL
"""

KELP_STATUS_GRID_SQL = f"""
WITH years AS (FROM ({_YEARLY_HOLDFASTS}) WHERE survey_year BETWEEN 2006 AND 2025)
SELECT site_name, survey_year,
       CASE WHEN n IS NULL THEN 'unsurveyed' WHEN n > 0 THEN 'present' WHEN survey_year >= 2018 THEN 'absent'
            ELSE 'unreliable' END AS kelp_status,
       if(n = 0 AND survey_year < 2018, NULL, n) AS holdfasts,
       max(survey_year) FILTER (n > 0) OVER (PARTITION BY site_name ORDER BY survey_year) AS last_present_year
FROM (SELECT site_name, unnest(range(2006, 2026)) AS survey_year FROM (SELECT DISTINCT site_name FROM years))
LEFT JOIN years USING (site_name, survey_year)
"""

KELP_LOSS_SPELLS_SQL = f"""
WITH years AS ({_YEARLY_HOLDFASTS}), absent_in AS (
    SELECT a.site_name, a.survey_year, max(p.survey_year) FILTER (p.survey_year < a.survey_year) AS last_seen_year,
           min(p.survey_year) FILTER (p.survey_year > a.survey_year) AS recovered_year
    FROM years a JOIN years p USING (site_name) WHERE a.n = 0 AND a.survey_year >= 2018 AND p.n > 0 GROUP BY ALL
)
SELECT site_name, min(survey_year) AS first_absent_year, max(survey_year) AS last_absent_year,
       count(*) AS absent_years, last_seen_year, recovered_year
FROM absent_in WHERE last_seen_year IS NOT NULL GROUP BY ALL
"""

KELP_YEAR_OVER_YEAR_SQL = f"""
SELECT site_name, survey_year, density AS stipes_per_meter, lag(survey_year) OVER w AS previous_year,
       density / nullif(lag(density) OVER w, 0) AS change_ratio,
       avg(density) OVER (w RANGE BETWEEN 2 PRECEDING AND CURRENT ROW) AS three_year_mean
FROM ({YEARLY_KELP_DENSITY_SQL}) WINDOW w AS (PARTITION BY site_name ORDER BY survey_year)
"""

KELP_SITE_TRENDS_SQL = f"""
SELECT site_name, count(*) AS years_used, min(survey_year) AS first_year, max(survey_year) AS last_year,
       avg(density) AS mean_density, regr_slope(density, survey_year) AS slope_per_year
FROM ({YEARLY_KELP_DENSITY_SQL}) GROUP BY ALL HAVING count(*) >= 3
"""

REGIONAL_KELP_ROLLUP_SQL = f"""
SELECT coalesce(region, 'All') AS ca_region, survey_year, count(DISTINCT site) AS sites, count(*) AS transects,
       sum(holdfasts)::BIGINT AS holdfasts, avg(density) AS mean_stipes_per_meter
FROM ({KELP_TRANSECTS_SQL})
JOIN (SELECT site, {shared.ca_region("avg(latitude)")} AS region FROM algae_ca WHERE {HAS_TRANSECT} GROUP BY site)
USING (site) GROUP BY CUBE (region, survey_year) HAVING count(*) > 0
"""

KELP_MAP_GRID_SQL = f"""
SELECT cell_latitude, cell_longitude, survey_year, count(DISTINCT (state, site)) AS sites, count(*) AS transects,
       count(*) FILTER (has_kelp) AS transects_with_kelp, coalesce(sum(scaled), 0) / count(*) AS stipes_per_30m
FROM (
    SELECT {TRANSECT_KEY}, floor(min(latitude) * 4) / 4 AS cell_latitude, floor(min(longitude) * 4) / 4 AS cell_longitude,
           bool_or({IS_KELP}) AS has_kelp,
           sum(stipes / nullif(distance, 0) * 30) FILTER ({IS_KELP} AND distance > 0) AS scaled
    FROM ({shared.WEST_COAST}) WHERE {HAS_TRANSECT} GROUP BY ALL
) WHERE cell_latitude IS NOT NULL AND cell_longitude IS NOT NULL GROUP BY ALL
"""
