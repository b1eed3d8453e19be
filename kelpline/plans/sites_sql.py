"""DuckDB reference queries for the site network analyses. Spatial queries compare all pairs of sites."""

from kelpline.plans import shared_sql as shared


def _positions(source_sql: str) -> str:
    return f"""
    SELECT *, row_number() OVER (ORDER BY state, site) AS id FROM (
        SELECT state, site, avg(latitude) AS latitude, avg(longitude) AS longitude
        FROM ({source_sql}) WHERE site IS NOT NULL GROUP BY ALL
    )
    """


SURVEY_COVERAGE_SQL = f"""
WITH runs AS (
    SELECT state, site, min(survey_year) AS start, max(survey_year) AS finish, count(*) AS n
    FROM (
        SELECT *, survey_year - row_number() OVER (PARTITION BY state, site ORDER BY survey_year) AS run
        FROM (SELECT DISTINCT state, site, survey_year FROM ({shared.WEST_COAST}) WHERE {shared.HAS_SITE_YEAR})
    ) GROUP BY state, site, run
)
SELECT state, site AS site_name, min(start) AS first_year, max(finish) AS last_year, sum(n)::BIGINT AS years_surveyed,
       sum(n) / (max(finish) - min(start) + 1) AS coverage, count(*) - 1 AS gaps,
       coalesce(max(gap), 0) AS longest_gap, max(n) AS longest_run
FROM (SELECT *, start - lag(finish) OVER (PARTITION BY state, site ORDER BY start) - 1 AS gap FROM runs) GROUP BY ALL
"""

EXACT_SURVEY_EFFORT_SQL = f"""
SELECT state, survey_year, count(*) AS row_count, count(DISTINCT site) AS sites,
       count(DISTINCT (site, survey_year, survey_date)) AS surveys, count(DISTINCT ({shared.TRANSECT_KEY})) AS transects
FROM ({shared.WEST_COAST}) WHERE {shared.HAS_TRANSECT} GROUP BY GROUPING SETS ((state, survey_year), (state))
"""

NEAREST_SITES_SQL = f"""
WITH sites AS (FROM ({_positions(shared.SNAPSHOT)}) WHERE latitude IS NOT NULL AND longitude IS NOT NULL)
SELECT a.state, a.site AS site_name,
       row_number() OVER (PARTITION BY a.id ORDER BY round({shared.distance_m("a", "b")}), b.id) AS neighbour_rank,
       b.state AS neighbour_state, b.site AS neighbour_site, round({shared.distance_m("a", "b")})::BIGINT AS distance_m
FROM sites a JOIN sites b ON a.id <> b.id QUALIFY neighbour_rank <= 3
"""

SITE_COMPLEXES_SQL = f"""
WITH RECURSIVE sites AS MATERIALIZED ({_positions(shared.WEST_COAST)}),
links AS MATERIALIZED (SELECT a.id, b.id AS other FROM sites a JOIN sites b ON {shared.distance_m("a", "b")} <= 300),
reached(id, other) AS (
    SELECT id, id FROM sites UNION SELECT r.id, l.other FROM reached r JOIN links l ON l.id = r.other
)
SELECT s.state, s.site AS site_name, f.state AS complex_state, f.site AS complex_site, complex_size
FROM (SELECT id, min(other) AS first_id, count(*) AS complex_size FROM reached GROUP BY id) c
JOIN sites s USING (id) JOIN sites f ON f.id = first_id
"""
