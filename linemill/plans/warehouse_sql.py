"""DuckDB reference SQL for the expected results of the warehouse queries."""

from linemill.plans.common_sql import (
    CHAMPIONS,
    PLAYER_COLUMNS,
    PLAYERS,
    as_number,
    is_capitalised,
)

CHAMPION_PLAYER_PAIRS = rf"""
WITH {PLAYERS}, {CHAMPIONS}
SELECT country, count(*) AS n
FROM champion_fields JOIN player_fields ON nationality = country
WHERE country NOT IN ('', '\N')
GROUP BY country
"""

LOADED_PLAYERS = rf"""
WITH {PLAYERS}
SELECT nullif(COLUMNS(*), '\N') FROM (SELECT {PLAYER_COLUMNS} FROM player_fields)
"""

CHAMPIONS_LOADED_TWICE = rf"""
WITH {CHAMPIONS},
loaded AS (
    SELECT nullif(country, '\N') AS country, nullif(wins_text, '\N') AS wins FROM champion_fields
)
SELECT * FROM loaded UNION ALL SELECT * FROM loaded
"""

CHAMPION_ARCHIVE_PAIRS = f"""
WITH {CHAMPIONS}
SELECT country, count(*) AS n
FROM champion_fields JOIN player_archive ON nationality = country
WHERE country <> ''
GROUP BY country
"""

CLUB_CHAMPION_SHARE = f"""
WITH {CHAMPIONS}
SELECT club_id, count(*) AS n, count(country) AS n_champion,
    count(country) / count(*) AS champion_share,
    coalesce(sum({as_number("market_value")}) FILTER (country IS NOT NULL), 0) AS champion_value
FROM player_archive LEFT JOIN champions ON nationality = country
WHERE {is_capitalised("nationality")} AND club_id <> ''
GROUP BY club_id
"""

SQUAD_VALUE_ROLLUP = f"""
WITH used AS (
    SELECT nationality, coalesce(field_position, '') AS field_position,
        {as_number("market_value")} AS worth
    FROM player_archive WHERE {is_capitalised("nationality")}
),
levels AS (
    SELECT 2 AS depth, * FROM used
    UNION ALL SELECT 1, nationality, '*', worth FROM used
    UNION ALL SELECT 0, '*', '*', worth FROM used
)
SELECT depth, nationality, field_position, count(*) AS n, count(worth) AS n_valued,
    min(worth) AS min_value, max(worth) AS max_value, avg(worth) AS mean_value
FROM levels GROUP BY depth, nationality, field_position
"""

TOP_PLAYERS_PER_CHAMPION = f"""
WITH {CHAMPIONS},
best AS (
    SELECT country, player_name, max({as_number("market_value")}) AS worth
    FROM player_archive JOIN champions ON nationality = country
    WHERE player_name <> ''
    GROUP BY country, player_name
)
SELECT country,
    row_number() OVER (PARTITION BY country ORDER BY worth DESC, player_name)::INTEGER AS place,
    player_name,
    worth AS market_value
FROM best WHERE worth IS NOT NULL
QUALIFY place <= 3
"""

URGENT_ORDERS_PER_CUSTOMER = """
SELECT c_custkey, c_nationkey, count(o_orderkey) AS n
FROM customer LEFT JOIN orders ON o_custkey = c_custkey AND o_orderpriority = '1-URGENT'
WHERE c_acctbal > 9000 AND NOT isnan(c_acctbal)
GROUP BY c_custkey, c_nationkey
"""
