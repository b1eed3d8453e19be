"""The data repairs and their impact on the biodiversity mart in DuckDB SQL."""

from kelpline.plans import marts_sql as marts
from kelpline.plans import shared_sql as shared
from kelpline.plans.quality_sql import UNKNOWN_SPECIES_CODES_SQL

_YEAR_FIRST_DATE = (
    r"regexp_replace(survey_date, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$', '\3-\1-\2')"
)

_SITE_CORRECTIONS = f"""
WITH spelled AS (
    SELECT state, site, regexp_replace({shared.trimmed("site")}, '{shared.WHITESPACE_PATTERN}+', ' ', 'g') AS tidy
    FROM ({shared.WEST_COAST})
), best AS (
    SELECT DISTINCT ON (state, lower(tidy)) state, tidy FROM spelled WHERE tidy <> '' GROUP BY state, tidy
    ORDER BY tidy IN (upper(tidy), lower(tidy)), count(*) DESC, tidy
)
SELECT DISTINCT s.state, site AS site_name, b.tidy AS canonical_name
FROM spelled s JOIN best b ON s.state = b.state AND lower(s.tidy) = lower(b.tidy)
"""

_CODE_CORRECTIONS = f"""
FROM ({UNKNOWN_SPECIES_CODES_SQL}) t WHERE 1 = (
    SELECT count(*) FROM indicator_species s WHERE edit_distance = levenshtein(
        regexp_replace(lower({shared.trimmed("t.classcode")}), '[^[:ascii:]]', '?', 'g'), lower(s.classcode)
    )
)
"""

REPAIR_TYPING_ERRORS_SQL = f"""
SELECT r.state, coalesce(canonical_name, r.site) AS site, latitude, 0 - abs(r.longitude) AS longitude,
       coalesce(r.survey_year, year(parsed)) AS survey_year, coalesce(parsed::VARCHAR, r.survey_date) AS survey_date,
       depth_ft, transect, coalesce(suggestion, r.classcode) AS classcode, amount, stipes, distance,
       nullif(concat_ws(
           ',', if(canonical_name <> r.site, 'site', NULL), if(r.longitude > 0, 'longitude', NULL),
           if(r.survey_year IS NULL AND parsed IS NOT NULL, 'survey_year', NULL),
           if(parsed::VARCHAR <> r.survey_date, 'survey_date', NULL), if(suggestion IS NOT NULL, 'classcode', NULL)
       ), '') AS repaired_columns
FROM (SELECT *, {shared.day(_YEAR_FIRST_DATE)} AS parsed FROM ({shared.WEST_COAST})) r
LEFT JOIN ({_SITE_CORRECTIONS}) n ON n.state = r.state AND n.site_name = r.site
LEFT JOIN ({_CODE_CORRECTIONS}) c ON c.classcode = r.classcode
"""

REPAIR_EFFECT_SQL = f"""
FROM (
    SELECT state, site_name,
           CASE WHEN a.year IS NULL THEN 'added' WHEN b.year IS NULL THEN 'removed' ELSE 'changed' END AS change,
           a.shannon_index AS shannon_index_before, b.shannon_index AS shannon_index_after,
           a.species_richness AS species_richness_before, b.species_richness AS species_richness_after,
           a.ca_region AS ca_region_before, b.ca_region AS ca_region_after,
           round({shared.distance_m("a", "b")})::BIGINT AS moved_m
    FROM ({marts.BIODIVERSITY_MART_SQL}) a
    FULL JOIN ({marts.biodiversity(f"FROM ({REPAIR_TYPING_ERRORS_SQL}) WHERE survey_year = 2025")}) b
    USING (state, site_name)
)
WHERE site_name IS NOT NULL AND (
    change <> 'changed' OR moved_m > 0 OR shannon_index_before <> shannon_index_after
    OR species_richness_before <> species_richness_after OR ca_region_before <> ca_region_after
)
"""
