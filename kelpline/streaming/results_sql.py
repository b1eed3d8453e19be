"""DuckDB reference queries for the tests: each stream's expected output once all rows have arrived."""

from kelpline.plans import shared_sql as shared
from kelpline.plans.loading_sql import LINES
from kelpline.plans.runs_sql import REBUILD_FROM_UPLOADS_SQL
from kelpline.plans.shared_sql import DISTINCT_UPDATES, IS_KELP, LATEST_UPDATES

STREAM_CSV_INGEST_SQL = f"""
SELECT upload_id, state, count(line) - count(reason) AS accepted_lines, count(reason) AS rejected_lines
FROM (SELECT DISTINCT upload_id, state FROM algae_uploads) LEFT JOIN ({LINES}) USING (upload_id, state) GROUP BY ALL
"""

STREAM_UPLOAD_MARTS_SQL = REBUILD_FROM_UPLOADS_SQL

STREAM_BIODIVERSITY_SQL = f"""
SELECT state, site AS site_name, survey_year, h AS shannon_index, richness AS species_richness
FROM ({shared.communities(LATEST_UPDATES)}) WHERE survey_year IS NOT NULL
"""

STREAM_TRANSECT_DENSITY_SQL = f"""
SELECT state, site AS site_name, survey_date, transect AS transect_number, batch_id, count(*) AS plant_count,
       sum(stipes)::BIGINT AS total_stipes, max(distance) AS distance_surveyed_m,
       round(sum(stipes) / nullif(max(distance), 0), 4) AS stipes_per_meter
FROM ({LATEST_UPDATES}) WHERE {IS_KELP} AND transect IS NOT NULL GROUP BY ALL
"""

STREAM_ABSENCES_SQL = f"""
SELECT state, site AS site_name, survey_year, survey_date, transect AS transect_number, batch_id, count(*) AS row_count
FROM ({LATEST_UPDATES}) WHERE survey_year >= 2018 AND transect IS NOT NULL GROUP BY ALL HAVING NOT bool_or({IS_KELP})
"""

STREAM_QUALITY_MONITOR_SQL = f"""
SELECT *, CASE WHEN error_rows > 0 THEN 'fail' WHEN warn_rows > 0 THEN 'warn' ELSE 'pass' END AS status
FROM (
    SELECT received_at::DATE AS received_day, state, count(*) AS row_count, count(DISTINCT batch_id) AS batches,
           count(*) FILTER (is_error) AS error_rows, count(*) FILTER (NOT is_error AND distance IS NULL) AS warn_rows
    FROM (
        SELECT *, NOT ({shared.HAS_TRANSECT}) OR latitude IS NULL OR longitude IS NULL OR classcode IS NULL
                  OR amount IS NULL OR {shared.day("survey_date")} IS NULL AS is_error
        FROM ({DISTINCT_UPDATES})
    ) GROUP BY ALL
)
"""

STREAM_SITE_CHECK_SQL = f"""
SELECT batch_id, u.state, u.site AS site_name, count(*) AS row_count, k.site IS NOT NULL AS is_known_site,
       round(max({shared.distance_m("k", "u")}))::BIGINT AS max_offset_m
FROM ({DISTINCT_UPDATES}) u LEFT JOIN (
    SELECT state, site, avg(latitude) AS latitude, avg(longitude) AS longitude FROM ({shared.WEST_COAST}) GROUP BY ALL
) k ON k.state = u.state AND k.site = u.site
WHERE u.site IS NOT NULL GROUP BY ALL
"""
