"""DuckDB reference queries for incremental updates. Mart refreshes are expressed as full rebuilds."""

from kelpline.plans import marts_sql as marts
from kelpline.plans import shared_sql as shared

MERGE_SURVEY_UPDATES_SQL = f"""
WITH newest AS (FROM ({shared.LATEST_UPDATES}) WHERE state IN ('CA', 'OR', 'WA'))
SELECT state, batch_id, {shared.OBSERVATION_COLUMNS} FROM newest
UNION ALL
SELECT state, NULL, {shared.OBSERVATION_COLUMNS} FROM ({shared.WEST_COAST}) ANTI JOIN newest USING (state, site, survey_date)
"""

REFRESH_KELP_MART_SQL = marts.kelp_mart(
    f"FROM ({MERGE_SURVEY_UPDATES_SQL}) WHERE state = 'CA'"
)
REFRESH_BIODIVERSITY_MART_SQL = marts.biodiversity(
    f"FROM ({MERGE_SURVEY_UPDATES_SQL}) WHERE survey_year = 2025"
)

UPDATE_CHANGE_LOG_SQL = f"""
WITH versions AS (
    SELECT state, site, survey_date, batch_id, count(*) AS n, coalesce(sum(stipes), 0)::BIGINT AS total
    FROM ({shared.SURVEY_UPDATES}) WHERE state IN ('CA', 'OR', 'WA') GROUP BY ALL
), originals AS (
    SELECT state, site, survey_date, count(*) AS first_n, sum(stipes)::BIGINT AS first_total
    FROM ({shared.WEST_COAST}) GROUP BY ALL
)
SELECT state, site AS site_name, survey_date, batch_id, row_number() OVER w AS version,
       if(coalesce(lag(n) OVER w, first_n) IS NULL, 'insert', 'replace') AS change_type,
       coalesce(lag(n) OVER w, first_n, 0) AS rows_before, n AS rows_after,
       coalesce(lag(total) OVER w, first_total, 0) AS stipes_before, total AS stipes_after,
       lead(n) OVER w IS NULL AS is_current
FROM versions LEFT JOIN originals USING (state, site, survey_date)
WINDOW w AS (PARTITION BY state, site, survey_date ORDER BY batch_id)
"""
