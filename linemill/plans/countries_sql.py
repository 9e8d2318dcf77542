"""DuckDB reference SQL for the champion country queries."""

from linemill.plans.common_sql import (
    CHAMPION_REPORT,
    CHAMPIONS,
    PLAYERS,
    normalise_token,
)

NATIONALITY_COUNTS = f"""
WITH {PLAYERS}
SELECT nationality, count(*) AS n, IF(nationality < 'L', 1, 0) AS file_no
FROM players GROUP BY nationality
"""

LISTED_COUNTRY_COUNTS = f"""
WITH {PLAYERS}, {CHAMPIONS}
SELECT nationality AS country, count(*) AS n
FROM players
WHERE nationality IN (SELECT country FROM champion_fields WHERE wins_text IS NOT NULL)
GROUP BY nationality
"""

CHAMPION_REPORT_LINES = f"""
WITH {CHAMPION_REPORT}
SELECT *, country || ' win: ' || wins || ' times, boots count:  ' || chr(9) || n AS report_line
FROM report
"""

CHAMPION_PLAYER_COUNTS = f"""
WITH {CHAMPION_REPORT}
SELECT country, n FROM report
"""

CHAMPION_REPORT_CHANGES = f"""
WITH {CHAMPION_REPORT},
old_report AS (
    SELECT country, max(wins) AS old_wins, count(DISTINCT p.line_id) AS old_n
    FROM champion_fields c
    LEFT JOIN players p ON nationality = country AND p.delivered_on < DATE '2023-08-01'
    WHERE wins IS NOT NULL AND c.delivered_on < DATE '2023-08-01'
    GROUP BY country
)
SELECT country, old_wins, old_n, wins, n,
    CASE
        WHEN old_n IS NULL THEN 'added'
        WHEN old_wins = wins AND old_n = n THEN 'same'
        ELSE 'changed'
    END AS outcome
FROM report LEFT JOIN old_report USING (country)
"""

PLAYERS_WITH_WINS = f"""
WITH {PLAYERS}, {CHAMPIONS}
SELECT line_id, player_name, club, country, wins
FROM players JOIN champions ON nationality = country
"""

TAGGED_INPUTS = f"""
WITH {PLAYERS}, {CHAMPIONS}
SELECT 'champions' AS origin, line_id, country, wins FROM champion_fields
UNION ALL
SELECT 'players', line_id, nationality, NULL FROM player_fields
"""

JOIN_VARIANTS = f"""
WITH {CHAMPION_REPORT},
lookup AS ({LISTED_COUNTRY_COUNTS}),
warehouse AS (
    SELECT country,
        count(DISTINCT c.line_id) AS champion_rows,
        count(DISTINCT p.line_id) AS player_rows,
        nullif(count(p.line_id), 0) AS n
    FROM champion_fields c LEFT JOIN player_fields p ON nationality = country
    WHERE country <> ''
    GROUP BY country
)
SELECT country, champion_rows, player_rows,
    lookup.n AS lookup_n, report.n AS report_n, warehouse.n AS warehouse_n,
    lookup.n IS NOT DISTINCT FROM report.n AND report.n IS NOT DISTINCT FROM warehouse.n AS agree
FROM warehouse LEFT JOIN lookup USING (country) LEFT JOIN report USING (country)
"""

NON_CHAMPION_COUNTS = f"""
WITH {PLAYERS}, {CHAMPIONS}
SELECT nationality, count(*) AS n, count(*) / (SELECT count(*) FROM players) AS player_share
FROM players
WHERE nationality NOT IN (SELECT country FROM champions)
GROUP BY nationality
"""

# DuckDB's levenshtein() operates on bytes, so check for an insertion, deletion or substitution at
# each character position instead.
NATIONALITY_NEAR_MISSES = f"""
WITH {PLAYERS}, {CHAMPIONS},
countries AS (SELECT DISTINCT country, {normalise_token("country")} AS b FROM champion_fields),
spellings AS (
    SELECT nationality AS spelling, {normalise_token("nationality")} AS a, count(*) AS n
    FROM player_fields
    WHERE nationality NOT IN (SELECT country FROM countries)
    GROUP BY nationality
)
SELECT spelling, country, IF(a = b, 0, 1) AS distance, n
FROM spellings JOIN countries ON abs(length(a) - length(b)) <= 1
WHERE a <> '' AND b <> '' AND list_bool_or([
    left(a, i) = left(b, i) AND (
        substr(a, i + 2) IN (substr(b, i + 1), substr(b, i + 2))
        OR substr(a, i + 1) = substr(b, i + 2)
    )
    FOR i IN range(length(a) + 1)
])
QUALIFY row_number() OVER (PARTITION BY spelling ORDER BY distance, country) = 1
"""
