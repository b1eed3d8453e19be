"""The data-quality reports in DuckDB SQL."""

from kelpline.plans import shared_sql as shared
from kelpline.plans.shared_sql import (
    CANOPY_KELPS,
    CODE,
    HAS_SITE_YEAR,
    HAS_TRANSECT,
    IS_KELP,
    WEST_COAST,
)

QUARANTINE_FAILING_ROWS_SQL = f"""
SELECT *, if(failed_columns = 'distance', 'warn', 'error') AS severity
FROM (
    SELECT *, concat_ws(
        ',', if(site IS NULL, 'site', NULL), if(latitude IS NULL, 'latitude', NULL),
        if(longitude IS NULL, 'longitude', NULL), if(survey_year IS NULL, 'survey_year', NULL),
        if({shared.day("survey_date")} IS NULL, 'survey_date', NULL), if(transect IS NULL, 'transect', NULL),
        if(classcode IS NULL, 'classcode', NULL), if(amount IS NULL, 'amount', NULL),
        if(distance IS NULL, 'distance', NULL)
    ) AS failed_columns
    FROM algae_ca
) WHERE failed_columns <> ''
"""

_RULES = {
    "distance_range": "distance < 5 OR distance > 30",
    "transect_range": "transect < 1 OR transect > 6",
    "negative_count": "amount < 0 OR stipes < 0",
    "kelp_amount": "code = 'Giant Kelp' AND amount > 1",
    "stipes_missing": f"code IN {CANOPY_KELPS} AND amount > 0 AND stipes IS NULL",
    "stipes_not_canopy": f"code NOT IN {CANOPY_KELPS} AND stipes IS NOT NULL",
    "late_zero": "amount = 0 AND survey_year >= 2018",
    "bad_date": "survey_date IS NOT NULL AND parsed IS NULL",
    "year_mismatch": "year(parsed) <> survey_year",
}
_RULE_COUNTS = " UNION ALL ".join(f"""
    SELECT state, '{name}' AS rule_name, count(*) FILTER ({predicate}) AS violations,
           count(DISTINCT site) FILTER ({predicate}) AS sites
    FROM sheets GROUP BY state
    """ for name, predicate in _RULES.items())

PROTOCOL_VIOLATIONS_SQL = f"""
WITH sheets AS MATERIALIZED (
    SELECT *, {CODE} AS code, {shared.day("survey_date")} AS parsed
    FROM (VALUES ('CA'), ('OR'), ('WA')) states(state) LEFT JOIN ({WEST_COAST}) USING (state)
)
{_RULE_COUNTS}
"""

NULL_DISTANCE_REPORT_SQL = f"""
SELECT state, site AS site_name, survey_year, count(*) AS null_rows, count(*) FILTER (amount = 0) AS placeholder_rows,
       count(*) FILTER ({IS_KELP}) AS kelp_rows, bool_and((amount = 0) IS TRUE) AS is_harmless
FROM ({WEST_COAST}) WHERE distance IS NULL GROUP BY ALL
"""

REPEATED_ENTRIES_SQL = f"""
SELECT state, {shared.OBSERVATION_COLUMNS}, count(*) AS copies, amount * (count(*) - 1) AS excess_amount
FROM ({WEST_COAST}) WHERE ({CODE} IN {CANOPY_KELPS}) IS NOT TRUE
GROUP BY state, {shared.OBSERVATION_COLUMNS} HAVING count(*) > 1
"""

STIPE_OUTLIERS_SQL = f"""
SELECT state, site AS site_name, survey_year, survey_date, transect AS transect_number, stipes,
       4 * quantile_cont(stipes, 0.75) OVER w - 3 * quantile_cont(stipes, 0.25) OVER w AS upper_fence,
       count(*) OVER w AS holdfasts
FROM ({WEST_COAST}) WHERE {IS_KELP} AND {HAS_SITE_YEAR} AND stipes IS NOT NULL
WINDOW w AS (PARTITION BY state, site, survey_year) QUALIFY stipes > upper_fence
"""


def _column_profile(state: str, column: str) -> str:
    is_string = column in ("site", "survey_date", "classcode")
    numeric_expr, length_expr = (
        ("NULL", f"length({column})") if is_string else (column, "NULL")
    )
    return f"""
    SELECT '{state}' AS state, '{column}' AS column_name, count(*) AS row_count,
           count(*) - count({column}) AS null_count, count(DISTINCT {column}) AS distinct_count,
           min({numeric_expr})::DOUBLE AS min_value, max({numeric_expr})::DOUBLE AS max_value, max({length_expr})::BIGINT AS max_length
    FROM algae_{state.lower()}
    """


SOURCE_PROFILE_SQL = " UNION ALL ".join(
    _column_profile(state, column)
    for state in ("CA", "OR", "WA")
    for column in shared.OBSERVATION_COLUMNS.split(", ")
)

# DuckDB's levenshtein counts bytes. Valid codes are ASCII, so non-ASCII characters can safely be replaced with '?'.
UNKNOWN_SPECIES_CODES_SQL = f"""
WITH typed AS (
    SELECT classcode, count(*) AS row_count FROM ({WEST_COAST}) ANTI JOIN indicator_species USING (classcode)
    WHERE classcode IS NOT NULL GROUP BY ALL
), near AS (
    SELECT t.classcode, s.classcode AS suggestion, levenshtein(
        regexp_replace(lower({shared.trimmed("t.classcode")}), '[^[:ascii:]]', '?', 'g'),
        lower({shared.trimmed("s.classcode")})
    ) AS edit_distance
    FROM typed t, indicator_species s WHERE edit_distance <= 2
    QUALIFY row_number() OVER (PARTITION BY t.classcode ORDER BY edit_distance, suggestion) = 1
)
FROM typed LEFT JOIN near USING (classcode)
"""


def _normalize_name(column: str) -> str:
    return f"lower(regexp_replace({shared.trimmed(column)}, '{shared.WHITESPACE_PATTERN}+', ' ', 'g'))"


SITE_NAME_VARIANTS_SQL = f"""
SELECT state, site AS site_name, first_value(site) OVER (w ORDER BY row_count DESC, site) AS canonical_name, row_count
FROM (SELECT state, site, count(*) AS row_count FROM ({WEST_COAST}) WHERE site IS NOT NULL GROUP BY ALL)
WINDOW w AS (PARTITION BY state, {_normalize_name("site")})
QUALIFY count(*) OVER w > 1
"""

GPS_DRIFT_REPORT_SQL = f"""
WITH located AS (FROM ({WEST_COAST}) WHERE site IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL),
centres AS (SELECT state, site, avg(latitude) AS latitude, avg(longitude) AS longitude FROM located GROUP BY ALL)
SELECT state, site AS site_name, c.latitude, c.longitude, count(DISTINCT (r.latitude, r.longitude)) AS positions,
       round(avg({shared.distance_m("c", "r")}))::BIGINT AS mean_drift_m,
       round(max({shared.distance_m("c", "r")}))::BIGINT AS max_drift_m
FROM located r JOIN centres c USING (state, site) GROUP BY ALL
"""

SPLIT_TRANSECTS_SQL = f"""
SELECT site AS site_name, survey_year, survey_date, transect AS transect_number, count(*) AS fragments,
       sum(n)::BIGINT AS plant_count, max(n) AS largest_fragment_plants,
       count(DISTINCT [latitude, longitude]) > 1 AS position_differs, count(DISTINCT [depth_ft]) > 1 AS depth_differs
FROM (
    SELECT site, survey_year, survey_date, transect, latitude, longitude, depth_ft, count(*) AS n
    FROM algae_ca WHERE {HAS_TRANSECT} AND {IS_KELP} GROUP BY ALL
) GROUP BY ALL HAVING count(*) > 1
"""

DOUBLED_TRANSECTS_SQL = f"""
SELECT state, site AS site_name, survey_year, survey_date, transect AS transect_number, sum(n)::BIGINT AS row_count,
       count(*) AS entries, count(*) FILTER (n % 2 = 0) AS doubled_entries,
       (sum(n // 2) FILTER (n % 2 = 0))::BIGINT AS excess_rows,
       coalesce(sum(n // 2 * stipes) FILTER (n % 2 = 0), 0)::BIGINT AS excess_stipes
FROM (SELECT * EXCLUDE (latitude, longitude, depth_ft), count(*) AS n FROM ({WEST_COAST}) GROUP BY ALL)
WHERE {HAS_TRANSECT} GROUP BY ALL
HAVING 5 * doubled_entries > 4 * entries AND (doubled_entries >= 3 OR bool_or(n % 2 = 0 AND {CODE} NOT IN {CANOPY_KELPS}))
"""

UNMATCHED_INVERTEBRATE_SITES_SQL = f"""
WITH algae AS (SELECT state, site, survey_year, count(*) AS n FROM ({WEST_COAST}) GROUP BY ALL)
SELECT state, site AS site_name, survey_year, row_count, (
    SELECT first(a.site ORDER BY n DESC, a.site) FROM algae a
    WHERE a.state = i.state AND a.survey_year = i.survey_year AND {_normalize_name("a.site")} = {_normalize_name("i.site")}
) AS likely_site
FROM (SELECT state, site, survey_year, count(*) AS row_count FROM invert_counts GROUP BY ALL) i
ANTI JOIN algae USING (state, site, survey_year) WHERE {HAS_SITE_YEAR}
"""
