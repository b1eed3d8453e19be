"""Shared SQL fragments for the DuckDB reference queries used to verify job output in tests.

The queries favour clarity over scalability and share no code with the jobs. They read the raw tables
through views of the same names and never run on Spark.
"""

OBSERVATION_COLUMNS = "site, latitude, longitude, survey_year, survey_date, depth_ft, transect, classcode, amount, stipes, distance"
WHITESPACE_PATTERN = r"[\t-\r\x{85}\pZ]"


def trimmed(expr: str) -> str:
    """Return SQL that strips leading and trailing Unicode whitespace."""
    return f"regexp_replace({expr}, '^{WHITESPACE_PATTERN}+|{WHITESPACE_PATTERN}+$', '', 'g')"


def day(expr: str) -> str:
    """Return SQL that parses a yyyy-M-d string as a date, yielding null for invalid input."""
    return (
        f"CASE WHEN regexp_full_match({expr}, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}') AND {expr} NOT LIKE '0000%' "
        f"THEN try_cast({expr} AS DATE) END"
    )


def rounded_mean(expr: str, scale: int) -> str:
    """Return SQL for the mean of values with up to nine decimal places, rounded using integer arithmetic."""
    total = f"sum(round({expr} * 1e9)::HUGEINT)"
    count = f"(count({expr}) * {10 ** (9 - scale)})"
    return f"sign({total}) * ((2 * abs({total}) + {count}) // nullif(2 * {count}, 0)) / 1e{scale}"


def ca_region(latitude: str) -> str:
    """Return SQL that maps a mean latitude to its California region."""
    return (
        f"CASE WHEN round({latitude}, 10) >= 37.83 THEN 'Northern' "
        f"WHEN round({latitude}, 10) >= 34.45 THEN 'Central' ELSE 'Southern' END"
    )


def distance_m(a: str, b: str) -> str:
    """Return SQL for the great-circle distance in metres between the coordinates of two table aliases."""
    haversine = (
        f"pow(sin(radians({b}.latitude - {a}.latitude) / 2), 2) + cos(radians({a}.latitude))"
        f" * cos(radians({b}.latitude)) * pow(sin(radians({b}.longitude - {a}.longitude) / 2), 2)"
    )
    return (
        f"(2 * 6371000 * atan2(sqrt(abs({haversine})), sqrt(abs(1 - ({haversine})))))"
    )


CALIFORNIA = f"SELECT 'CA' AS state, {OBSERVATION_COLUMNS} FROM algae_ca"
WEST_COAST = f"""
{CALIFORNIA}
UNION ALL SELECT 'OR', {OBSERVATION_COLUMNS} FROM algae_or
UNION ALL SELECT 'WA', {OBSERVATION_COLUMNS} FROM algae_wa
"""
SNAPSHOT = f"FROM ({WEST_COAST}) WHERE survey_year = 2025"

CODE = trimmed("classcode")
IS_KELP = f"coalesce(amount = 1 AND {CODE} = 'Giant Kelp', false)"
CANOPY_KELPS = "('Giant Kelp', 'Feather Boa Kelp')"
TRANSECT_KEY = "state, site, survey_year, survey_date, transect"
HAS_SITE_YEAR = "site IS NOT NULL AND survey_year IS NOT NULL"
HAS_TRANSECT = f"{HAS_SITE_YEAR} AND survey_date IS NOT NULL AND transect IS NOT NULL"


def species(code: str = "classcode") -> str:
    """Return SQL that maps size-bin codes to their species and leaves other codes unchanged."""
    return f"if({code} IN ('Southern Sea Palm (<30)', 'Southern Sea Palm (>30)'), 'Southern Sea Palm', {code})"


def abundances(source_sql: str) -> str:
    """Return SQL for positive ``abundance`` and its proportion ``p`` per state, site, survey_year and species."""
    return f"""
    SELECT *, abundance / sum(abundance) OVER (PARTITION BY state, site, survey_year) AS p
    FROM (
        SELECT state, site, survey_year, {species()} AS species,
               sum(if(classcode IN {CANOPY_KELPS}, stipes, amount) / nullif(distance, 0) * 30) AS abundance
        FROM ({source_sql}) WHERE classcode IS DISTINCT FROM 'No Blade Kelp' GROUP BY ALL
    ) WHERE abundance > 1e-9
    """


def communities(source_sql: str) -> str:
    """Return SQL for the coordinates, rounded Shannon index ``h``, ``richness`` and ``taxa`` count per site-year."""
    return f"""
    SELECT s.*, coalesce(h, 0) AS h, coalesce(richness, 0) AS richness, coalesce(taxa, 0) AS taxa,
           if(s.state = 'CA', {ca_region("latitude")}, s.state) AS region
    FROM (
        SELECT state, site, survey_year, avg(latitude) AS latitude, avg(longitude) AS longitude
        FROM ({source_sql}) GROUP BY ALL
    ) s LEFT JOIN (
        SELECT state, site, survey_year, abs(round(sum(p * ln(p)), 4)) AS h,
               count(species) AS richness, count(*) AS taxa
        FROM ({abundances(source_sql)}) GROUP BY ALL
    ) d ON s.state = d.state AND s.site = d.site AND s.survey_year = d.survey_year
    """


def kelp_transects(source_sql: str) -> str:
    """Return SQL for the ``holdfasts`` and ``density`` of each transect with a complete key."""
    return f"""
    SELECT {TRANSECT_KEY}, count(*) FILTER (kelp) AS holdfasts,
           if(max(distance) FILTER (kelp) > 0, sum(stipes) FILTER (kelp) / max(distance) FILTER (kelp), NULL) AS density
    FROM (SELECT *, {IS_KELP} AS kelp FROM ({source_sql}) WHERE {HAS_TRANSECT}) GROUP BY ALL
    """


DISTINCT_UPDATES = "SELECT DISTINCT ON (row_id) * FROM algae_updates"
SURVEY_UPDATES = (
    f"FROM ({DISTINCT_UPDATES}) WHERE site IS NOT NULL AND survey_date IS NOT NULL"
)
LATEST_UPDATES = f"{SURVEY_UPDATES} QUALIFY batch_id = max(batch_id) OVER (PARTITION BY state, site, survey_date)"
