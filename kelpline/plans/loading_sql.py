"""DuckDB reference queries for the CSV loader."""

_FIELD_PATTERN = '(?:"(?:[^"]|"")*"|[^",]*)'


def _all_match(positions: tuple[int, ...], pattern: str) -> str:
    return " AND ".join(
        f"coalesce(regexp_full_match(f[{position}], '{pattern}'), true)"
        for position in positions
    )


LINES = f"""
WITH numbered AS (
    SELECT upload_id, state, file_name, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_number
    FROM (SELECT DISTINCT ON (upload_id) *, regexp_split_to_array(content, '\\r?\\n') AS lines FROM algae_uploads)
), split AS (
    SELECT *, [
        nullif(nullif(if(field LIKE '"%', replace(field[2:-2], '""', '"'), field), 'NA'), '')
        FOR field IN regexp_extract_all(line || ',', '({_FIELD_PATTERN}),', 1)
    ] AS f
    FROM numbered WHERE line_number > 1 AND line <> ''
)
SELECT *, CASE
    WHEN NOT regexp_full_match(line || ',', '({_FIELD_PATTERN},)+') THEN 'quoting'
    WHEN len(f) <> 11 THEN 'field_count'
    WHEN NOT ({_all_match((4, 7, 9, 10), "-?[0-9]{1,18}")}) THEN 'number'
    WHEN NOT ({_all_match((2, 3, 6, 11), "-?[0-9]{1,18}([.][0-9]+)?")}) THEN 'number'
END AS reason
FROM split
"""

LOAD_RAW_CSV_SQL = f"""
SELECT upload_id, state, f[1] AS site, f[2]::DOUBLE AS latitude, f[3]::DOUBLE AS longitude,
       f[4]::BIGINT AS survey_year, f[5] AS survey_date, f[6]::DOUBLE AS depth_ft, f[7]::BIGINT AS transect,
       f[8] AS classcode, f[9]::BIGINT AS amount, f[10]::BIGINT AS stipes, f[11]::DOUBLE AS distance
FROM (SELECT upload_id, state, if(reason IS NULL, f, NULL) AS f FROM ({LINES}) WHERE reason IS NULL)
"""

REJECTED_CSV_LINES_SQL = f"""
SELECT upload_id, file_name, line_number, reason, line FROM ({LINES}) WHERE reason IS NOT NULL
"""
