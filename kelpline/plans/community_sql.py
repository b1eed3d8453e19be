"""DuckDB reference queries for the community analyses with exact results, and for the inputs to the others."""

from kelpline.plans import shared_sql as shared
from kelpline.plans.marts_sql import BIODIVERSITY_MART_SQL
from kelpline.plans.shared_sql import abundances, communities

_NAMED_SNAPSHOT = f"{shared.SNAPSHOT} AND site IS NOT NULL"
_SITE_YEARS = f"FROM ({shared.WEST_COAST}) WHERE {shared.HAS_SITE_YEAR}"
_IDENTIFIED = f"{_SITE_YEARS} AND classcode IS NOT NULL"

SPECIES_SHARES_SQL = f"""
SELECT state, site AS site_name, species, abundance AS normalized_amount, sum(abundance) OVER w AS site_total,
       p AS share, rank() OVER (w ORDER BY round(abundance, 6) DESC) AS abundance_rank
FROM ({abundances(_NAMED_SNAPSHOT)}) WINDOW w AS (PARTITION BY state, site)
"""

COMPOSITION_SQL = f"""
SELECT state, site AS site_name, species, p AS share FROM ({abundances(f"{_IDENTIFIED} AND survey_year = 2025")})
"""

TRANSECT_ABUNDANCE_SQL = f"""
SELECT state, site AS site_name, survey_date, transect, {shared.species()} AS species,
       sum(if(classcode IN {shared.CANOPY_KELPS}, stipes, amount) / nullif(distance, 0) * 30)
           FILTER (classcode IS DISTINCT FROM 'No Blade Kelp') AS abundance
{shared.SNAPSHOT} AND {shared.HAS_TRANSECT} GROUP BY ALL
"""

TOP_SITES_BY_HILL_SQL = f"""
SELECT region, row_number() OVER (PARTITION BY region ORDER BY round(exp(h), 4) DESC, site) AS site_rank,
       site AS site_name, h AS shannon_index, round(exp(h), 4) AS hill_1d
FROM ({communities(_NAMED_SNAPSHOT)}) QUALIFY site_rank <= 10
"""

DIVERSITY_CLASSES_SQL = f"""
SELECT *, sites / sum(sites) OVER (PARTITION BY region) AS share
FROM (
    SELECT region, CASE WHEN taxa = 0 THEN 'no_species' WHEN taxa = 1 THEN 'one_species' WHEN h < 1 THEN 'low'
                        WHEN h < 2 THEN 'moderate' WHEN h <= 3 THEN 'good' ELSE 'high' END AS diversity_class,
           count(*) AS sites
    FROM ({communities(_NAMED_SNAPSHOT)}) GROUP BY ALL
)
"""

REGIONAL_DIVERSITY_SQL = f"""
WITH shares AS (FROM ({abundances(_IDENTIFIED)}) JOIN ({communities(_IDENTIFIED)}) USING (state, site, survey_year)),
inside AS (
    SELECT region, survey_year, count(*) AS sites, exp(avg(entropy)) AS alpha
    FROM (SELECT region, survey_year, site, -sum(p * ln(p)) AS entropy FROM shares GROUP BY ALL) GROUP BY ALL
), pooled AS (
    SELECT region, survey_year, sites, alpha, exp(-sum(total / sites * ln(total / sites))) AS gamma
    FROM (SELECT region, survey_year, species, sum(p) AS total FROM shares GROUP BY ALL)
    JOIN inside USING (region, survey_year) GROUP BY ALL
)
SELECT region, survey_year, sites, alpha, gamma / alpha AS beta, gamma FROM pooled
"""

_MATRIX_SPECIES = (
    "Giant Kelp",
    "Feather Boa Kelp",
    "Southern Sea Palm",
    "Torn Kelp",
    "Laminaria Spp",
    "Horn Weed",
    "Wire Weed",
)
_MATRIX_SPECIES_COLUMNS = ", ".join(
    f"coalesce(sum(abundance) FILTER (species = '{name}'), 0) AS {name.lower().replace(' ', '_')}"
    for name in _MATRIX_SPECIES
)

COMMUNITY_MATRIX_SQL = f"""
SELECT state, site AS site_name, survey_year, {_MATRIX_SPECIES_COLUMNS},
       coalesce(sum(abundance) FILTER ((species IN {_MATRIX_SPECIES}) IS NOT TRUE), 0) AS other_species
FROM (SELECT DISTINCT state, site, survey_year {_SITE_YEARS})
LEFT JOIN ({abundances(_SITE_YEARS)}) USING (state, site, survey_year) GROUP BY ALL
"""

COMMUNITY_TURNOVER_SQL = f"""
WITH shares AS ({abundances(_IDENTIFIED)}), years AS (
    SELECT *, lag(survey_year) OVER w AS previous_year, lag(n) OVER w AS previous_n
    FROM (SELECT state, site, survey_year, count(*) AS n FROM shares GROUP BY ALL)
    WINDOW w AS (PARTITION BY state, site ORDER BY survey_year)
)
SELECT y.state, y.site AS site_name, y.survey_year, previous_year, n - count(b.p) AS species_gained,
       previous_n - count(b.p) AS species_lost, count(b.p) AS species_kept,
       sum(least(a.p, coalesce(b.p, 0))) AS similarity
FROM years y JOIN shares a USING (state, site, survey_year)
LEFT JOIN shares b ON b.state = y.state AND b.site = y.site AND b.survey_year = previous_year AND b.species = a.species
WHERE previous_year IS NOT NULL GROUP BY y.state, y.site, y.survey_year, previous_year, n, previous_n
"""

SUBSAMPLING_EFFECT_SQL = f"""
SELECT state, survey_year, {shared.species()} AS species, count(*) AS row_count,
       count(*) FILTER (distance < 30) AS subsampled_rows, sum(n)::BIGINT AS raw_total,
       sum(n / distance * 30) AS extrapolated_total, sum(n / distance * 30) / sum(n) AS uplift
FROM (SELECT *, if(classcode IN {shared.CANOPY_KELPS}, stipes, amount) AS n FROM ({shared.WEST_COAST}))
WHERE survey_year IS NOT NULL AND classcode IS NOT NULL AND n > 0 AND distance > 0 GROUP BY ALL
"""

URCHINS_AND_DIVERSITY_SQL = f"""
SELECT state, site AS site_name, survey_year, h AS shannon_index, invert_transects,
       coalesce(urchins, 0) / nullif(invert_transects, 0) AS urchins_per_transect
FROM ({communities(_SITE_YEARS)}) JOIN (
    SELECT state, site, survey_year,
           count(DISTINCT (survey_date, transect)) FILTER ({shared.HAS_TRANSECT}) AS invert_transects,
           sum(amount / distance * 30) FILTER (
               {shared.HAS_TRANSECT} AND amount > 0 AND distance > 0 AND classcode LIKE '%Urchin%'
           ) AS urchins
    FROM (SELECT * REPLACE (nullif(distance, 0) AS distance) FROM invert_counts) GROUP BY ALL
) USING (state, site, survey_year)
"""

DIVERSITY_HOTSPOTS_SQL = f"""
WITH sites AS (
    SELECT *, count(*) OVER () AS n, avg(hill_1d) OVER () AS m,
           if(min(hill_1d) OVER () < max(hill_1d) OVER (), stddev_pop(hill_1d) OVER (), NULL) AS s
    FROM ({BIODIVERSITY_MART_SQL}) WHERE site_name IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL
), around AS (
    SELECT a.state, a.site_name, a.hill_1d, a.n, a.m, a.s, count(*) AS k, avg(b.hill_1d) AS local_mean
    FROM sites a, sites b WHERE {shared.distance_m("a", "b")} <= 10000 GROUP BY ALL
)
SELECT state, site_name, hill_1d, k AS sites_nearby, local_mean,
       CASE WHEN k < n THEN (local_mean - m) / (s * sqrt((n - k) / (k * (n - 1)))) END AS z_score,
       CASE WHEN z_score >= 1.96 THEN 'high' WHEN z_score <= -1.96 THEN 'low' ELSE 'neither' END AS spot
FROM around
"""
