"""DuckDB reference SQL for the data quality queries."""

from linemill.plans.common_sql import (
    CHAMPIONS,
    COMMENTS,
    PLAYER_COLUMNS,
    PLAYERS,
    as_int,
    as_number,
    as_time,
    is_capitalised,
    with_attribute_arrays,
)


def _attribute_rows(table: str) -> str:
    return f"""
    SELECT line_id, attr_name, attr_values[list_position(attr_names, attr_name)] AS attr_value
    FROM (SELECT *, unnest(list_distinct(attr_names)) AS attr_name FROM {with_attribute_arrays(table)})
    """


DELIMITED_INPUT_CHECK = f"""
WITH {PLAYERS}, {CHAMPIONS},
verdicts AS (
    SELECT 'players' AS origin, file_name, line_id,
        len(fields) < 12 AS malformed, NOT {is_capitalised("nationality")} AS dropped
    FROM player_fields
    UNION ALL
    SELECT 'champions', file_name, line_id, wins IS NULL, false FROM champion_fields
)
SELECT origin, file_name, count(*) AS n_lines,
    count(*) FILTER (malformed) AS n_malformed,
    count(*) FILTER (dropped) AS n_dropped,
    min(line_id) FILTER (malformed) AS first_malformed,
    NOT bool_or(malformed) AS strict_ok
FROM verdicts GROUP BY origin, file_name
"""

DUMP_INPUT_CHECK = f"""
WITH {COMMENTS}
SELECT file_name, outcome, count(*) AS n, min(line_id) AS first_line_id
FROM comment_fields GROUP BY file_name, outcome
"""

PLAYER_FIELD_PROFILE = f"""
WITH {PLAYERS},
readings AS (
    SELECT field, text,
        field IN ('player_name', 'club', 'field_position', 'nationality') AS is_text,
        CASE
            WHEN is_text THEN NULL
            WHEN field IN ('market_value', 'fpl_value') THEN {as_number("text")}
            WHEN field = 'fpl_sel' THEN {as_number("regexp_extract(text, '^(.*)%$', 1)")}
            WHEN field = 'club_id' THEN {as_int("text", "BIGINT")}
            ELSE {as_int("text")}
        END AS figure
    FROM players UNPIVOT INCLUDE NULLS (text FOR field IN ({PLAYER_COLUMNS}))
)
SELECT field,
    count(*) FILTER (text IS NULL) AS n_absent,
    count(*) FILTER (text = '') AS n_empty,
    count(*) FILTER (NOT is_text AND text <> '' AND figure IS NULL) AS n_unfit,
    min(figure) AS lowest,
    max(figure) AS highest
FROM readings GROUP BY field
"""

REPEATED_LINE_AUDIT = """
WITH lines AS (
    SELECT 'champions' AS origin, * FROM champion_lines
    UNION ALL SELECT 'comments', * FROM comment_lines
    UNION ALL SELECT 'players', * FROM player_lines
    UNION ALL SELECT 'tokens', * FROM token_lines
    UNION ALL SELECT 'users', * FROM user_lines
),
copies AS (
    SELECT origin, delivered_on,
        row_number() OVER same_text AS copy_no, first(delivered_on) OVER same_text AS first_day
    FROM lines WINDOW same_text AS (PARTITION BY origin, line ORDER BY delivered_on, line_id)
)
SELECT origin, delivered_on, count(*) AS n_lines,
    count(*) FILTER (copy_no = 1) AS n_new,
    count(*) FILTER (copy_no > 1 AND delivered_on = first_day) AS n_repeated,
    count(*) FILTER (delivered_on > first_day) AS n_seen_before
FROM copies GROUP BY origin, delivered_on
"""

XML_ATTRIBUTE_ROWS = _attribute_rows("comment_lines")

XML_ATTRIBUTE_PROFILE = f"""
SELECT origin, attr_name, count(*) AS n_lines,
    count(*) FILTER (attr_value = '') AS n_empty,
    count({as_int("attr_value", "BIGINT")}) AS n_bigint,
    count({as_time("attr_value")}) AS n_time,
    count(DISTINCT attr_value) AS n_distinct,
    max(length(attr_value))::INTEGER AS longest
FROM (
    SELECT 'comments' AS origin, * FROM ({_attribute_rows("comment_lines")})
    UNION ALL
    SELECT 'users', * FROM ({_attribute_rows("user_lines")})
)
GROUP BY origin, attr_name
"""
