"""DuckDB reference queries for the fish and invertebrate analyses."""

from kelpline.plans.shared_sql import CODE, HAS_TRANSECT, IS_KELP, WEST_COAST

_IS_COUNTED = "classcode IS NOT NULL AND amount > 0 AND distance > 0"

FISH_SIZE_STRUCTURE_SQL = f"""
WITH sheets AS (FROM fish_counts WHERE state IS NOT NULL AND {HAS_TRANSECT}),
effort AS (SELECT state, survey_year, count(DISTINCT (site, survey_date, transect)) AS n FROM sheets GROUP BY ALL),
classes AS (
    SELECT state, survey_year, {CODE} AS species, if(size_cm > 0, size_cm, NULL) AS size_cm,
           sum(amount)::BIGINT AS individuals, sum(amount / distance * 30 / n) AS per_transect
    FROM sheets JOIN effort USING (state, survey_year) WHERE {_IS_COUNTED} GROUP BY ALL
)
SELECT *, per_transect / sum(per_transect) OVER w AS share,
       sum(per_transect) OVER (w ORDER BY size_cm) / sum(per_transect) OVER w AS cumulative_share
FROM classes WHERE size_cm IS NOT NULL WINDOW w AS (PARTITION BY state, survey_year, species)
UNION ALL SELECT *, NULL, NULL FROM classes WHERE size_cm IS NULL
"""

KELP_LOSS_EFFECTS_SQL = f"""
WITH animals AS (
    FROM (
        SELECT *, 'fish' AS programme FROM fish_counts
        UNION ALL BY NAME SELECT *, 'invertebrate' AS programme FROM invert_counts
    ) WHERE {HAS_TRANSECT} AND survey_year >= 2018
),
kelp AS (
    SELECT state, site, survey_year, bool_or({IS_KELP}) AS has FROM ({WEST_COAST}) WHERE {HAS_TRANSECT} GROUP BY ALL
),
visits AS (
    SELECT programme, state, site, survey_year, has, count(DISTINCT (survey_date, transect)) AS n
    FROM animals JOIN kelp USING (state, site, survey_year) GROUP BY ALL
),
sides AS (
    SELECT programme, state, site, b.has AS kept, step, a.survey_year + step AS survey_year
    FROM visits a JOIN visits b USING (programme, state, site), (VALUES (0), (1)) steps(step)
    WHERE a.has AND b.survey_year = a.survey_year + 1
),
densities AS (
    SELECT programme, state, site, survey_year, {CODE} AS species, sum(amount / distance * 30 / n) AS seen
    FROM animals JOIN visits USING (programme, state, site, survey_year) WHERE {_IS_COUNTED} GROUP BY ALL
),
filled AS (
    SELECT programme, species, kept, step, coalesce(seen, 0) AS density
    FROM sides JOIN (SELECT DISTINCT programme, species FROM densities) USING (programme)
    LEFT JOIN densities USING (programme, state, site, survey_year, species)
)
SELECT programme, species, count(*) FILTER (NOT kept) // 2 AS lost_pairs, count(*) FILTER (kept) // 2 AS kept_pairs,
       avg(density) FILTER (NOT kept AND step = 0) AS lost_before,
       avg(density) FILTER (NOT kept AND step = 1) AS lost_after,
       avg(density) FILTER (kept AND step = 0) AS kept_before, avg(density) FILTER (kept AND step = 1) AS kept_after,
       lost_after * kept_before / nullif(lost_before * kept_after, 0) AS effect_ratio
FROM filled GROUP BY programme, species HAVING max(density) > 0
"""
