"""DuckDB reference queries for the species-level analyses."""

from kelpline.plans import shared_sql as shared
from kelpline.plans.shared_sql import CODE, TRANSECT_KEY, WEST_COAST

_OBSERVATIONS_CTE = f"sheets AS MATERIALIZED (SELECT *, {CODE} AS code FROM ({WEST_COAST}) WHERE {shared.HAS_TRANSECT})"
_TRANSECTS_CTE = f"transects AS (SELECT {TRANSECT_KEY}, max(depth_ft) AS depth FROM sheets GROUP BY ALL)"
_IS_COUNTED = "code IS NOT NULL AND amount > 0 AND distance > 0"

ALL_SPECIES_DENSITY_SQL = f"""
WITH {_OBSERVATIONS_CTE}, {_TRANSECTS_CTE}
SELECT state, site AS site_name, survey_year, code AS species, sum(total)::BIGINT AS individuals,
       count(*) AS transects_present, n AS transects_surveyed, avg(total / searched) AS per_meter_present,
       sum(total / searched / n) AS per_meter_overall
FROM (
    SELECT {TRANSECT_KEY}, code, sum(amount) AS total, max(distance) AS searched FROM sheets WHERE {_IS_COUNTED} GROUP BY ALL
)
JOIN (SELECT state, site, survey_year, count(*) AS n FROM transects GROUP BY ALL) USING (state, site, survey_year)
GROUP BY ALL
"""

ZERO_FILLED_COUNTS_SQL = f"""
WITH {_OBSERVATIONS_CTE}, {_TRANSECTS_CTE}
SELECT state, site AS site_name, survey_year, survey_date, transect AS transect_number, code AS classcode,
       if(n IS NULL, 0, total)::BIGINT AS amount, n IS NULL AS is_filled
FROM (SELECT {TRANSECT_KEY}, classcode AS code FROM transects JOIN indicator_species ON first_year <= survey_year)
LEFT JOIN (SELECT {TRANSECT_KEY}, code, sum(amount) AS total, count(*) AS n FROM sheets GROUP BY ALL)
USING ({TRANSECT_KEY}, code)
"""

SPECIES_OCCUPANCY_SQL = f"""
WITH sheets AS (SELECT *, {CODE} AS code FROM ({WEST_COAST}) WHERE {shared.HAS_SITE_YEAR}),
years AS (SELECT state, survey_year, count(DISTINCT site) AS sites_surveyed FROM sheets GROUP BY ALL),
found AS (
    SELECT state, survey_year, code AS classcode, count(DISTINCT site) AS n FROM sheets WHERE amount > 0
    GROUP BY state, survey_year, code
)
SELECT state, survey_year, classcode, sites_surveyed, coalesce(n, 0) AS sites_present,
       coalesce(n, 0) / sites_surveyed AS occupancy
FROM years JOIN indicator_species ON first_year <= survey_year LEFT JOIN found USING (state, survey_year, classcode)
"""

SPECIES_GAINS_AND_LOSSES_SQL = f"""
WITH sheets AS (SELECT *, {CODE} AS code FROM ({WEST_COAST}) WHERE {shared.HAS_SITE_YEAR}), finds AS (
    SELECT state, site, survey_year, s.classcode, first_year,
           bool_or((code = s.classcode AND amount > 0) IS TRUE) AS has
    FROM sheets, indicator_species s GROUP BY ALL
), revisits AS (
    SELECT *, lag(has) OVER w AS had FROM finds WINDOW w AS (PARTITION BY state, site, classcode ORDER BY survey_year)
    QUALIFY first_year <= lag(survey_year) OVER w
)
SELECT state, survey_year, classcode, count(*) AS sites_revisited, count(*) FILTER (has > had) AS sites_gained,
       count(*) FILTER (has AND had) AS sites_kept, count(*) FILTER (has < had) AS sites_lost,
       avg(has::INT) FILTER (NOT had) AS gain_rate, avg(1 - has::INT) FILTER (had) AS loss_rate
FROM revisits GROUP BY ALL
"""

SPECIES_COOCCURRENCE_SQL = f"""
WITH {_OBSERVATIONS_CTE}, {_TRANSECTS_CTE}, present AS (
    SELECT *, count(*) OVER (PARTITION BY state, species) AS holders
    FROM (
        SELECT DISTINCT {TRANSECT_KEY}, {shared.species("code")} AS species
        FROM sheets WHERE amount > 0 AND code <> 'No Blade Kelp'
    )
)
SELECT state, a.species AS species_a, b.species AS species_b, count(*) AS together,
       count(*) / (a.holders + b.holders - count(*)) AS jaccard, count(*) * n / (a.holders * b.holders) AS lift
FROM present a JOIN present b USING ({TRANSECT_KEY})
JOIN (SELECT state, count(*) AS n FROM transects GROUP BY ALL) USING (state)
WHERE a.species < b.species GROUP BY state, a.species, b.species, a.holders, b.holders, n
"""

RAREFIED_RICHNESS_SQL = f"""
WITH {_OBSERVATIONS_CTE}, {_TRANSECTS_CTE}, held AS (
    SELECT state, site, survey_year, {shared.species()} AS species, count(DISTINCT (survey_date, transect)) AS k
    FROM sheets WHERE amount > 0 AND classcode <> 'No Blade Kelp' GROUP BY ALL
)
SELECT state, site AS site_name, survey_year, n AS transects, count(species) AS observed_richness,
       if(n < 3, NULL, coalesce(sum(1 - (n - k) * (n - k - 1) * (n - k - 2) / nullif(n * (n - 1) * (n - 2), 0)), 0))
           AS rarefied_richness
FROM (SELECT state, site, survey_year, count(*) AS n FROM transects GROUP BY ALL)
LEFT JOIN held USING (state, site, survey_year) GROUP BY state, site, survey_year, n
"""

DEPTH_PROFILE_SQL = f"""
WITH {_OBSERVATIONS_CTE}, {_TRANSECTS_CTE}, banded AS (
    SELECT {TRANSECT_KEY}, (floor(depth / 10) * 10)::BIGINT AS depth_band_ft,
           count(*) OVER (PARTITION BY state, floor(depth / 10)) AS n
    FROM transects WHERE depth IS NOT NULL
)
SELECT state, depth_band_ft, code AS species, n AS transects, count(DISTINCT ({TRANSECT_KEY})) AS transects_present,
       count(DISTINCT ({TRANSECT_KEY})) / n AS frequency, sum(amount / distance * 30) / n AS mean_per_30m
FROM sheets JOIN banded USING ({TRANSECT_KEY}) WHERE {_IS_COUNTED} GROUP BY state, depth_band_ft, code, n
"""
