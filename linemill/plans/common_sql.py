"""DuckDB SQL fragments for parsing raw lines, shared by the ``_sql`` modules.

The SQL prioritizes readability over speed and shares no code with the Spark implementation.
"""


def as_int(expr: str, sql_type: str = "INTEGER") -> str:
    """Return SQL that parses a string as an integer, or null if invalid."""
    return f"IF(regexp_full_match({expr}, '[+-]?[0-9]+'), TRY_CAST({expr} AS {sql_type}), NULL)"


def as_number(expr: str) -> str:
    """Return SQL that parses a string as an unsigned decimal number, or null if invalid."""
    return f"IF(regexp_full_match({expr}, '[0-9]+([.][0-9]+)?'), TRY_CAST({expr} AS DOUBLE), NULL)"


def format_time(time: str) -> str:
    """Return SQL that formats a timestamp in the dump files' format."""
    return f"strftime({time}, '%Y-%m-%dT%H:%M:%S.%g')"


def as_time(expr: str) -> str:
    """Return SQL that parses a string as a timestamp, or null if it does not round-trip exactly."""
    timestamp = f"TRY_CAST({expr} AS TIMESTAMP)"
    return f"IF({format_time(timestamp)} = {expr} AND year({timestamp}) BETWEEN 1 AND 9999, {timestamp}, NULL)"


def is_capitalised(expr: str) -> str:
    """Return SQL that checks for a single-line string starting with an uppercase ASCII letter."""
    return rf"regexp_full_match({expr}, '[A-Z][^\r\n\x{{85}}\x{{2028}}\x{{2029}}]*')"


def normalise_token(expr: str) -> str:
    """Return SQL that uppercases and trims a token."""
    return rf"regexp_replace(upper(replace({expr}, 'ß', 'ss')), '^[\x00- ]+|[\x00- ]+$', '', 'g')"


def three_way_output_no(key: str) -> str:
    """Return SQL for a key's output partition by first letter: 1 for A-K, 2 for L-Z, else 0."""
    return f"IF({is_capitalised(key)}, IF({key} < 'L', 1, 2), 0)"


def attribute(name: str) -> str:
    """Return SQL for an attribute's last value in a row from :func:`with_attribute_arrays`."""
    return f"attr_values[list_position(attr_names, '{name}')]"


def with_attribute_arrays(table: str) -> str:
    """Return a subquery adding arrays of each line's attribute names and values, both reversed."""
    attribute_pattern = r"""'([^ \t-\r=]+)="([^"]*)"'"""
    return f"""(
        SELECT *,
            list_reverse(regexp_extract_all(line, {attribute_pattern}, 1)) AS attr_names,
            list_reverse(regexp_extract_all(line, {attribute_pattern}, 2)) AS attr_values
        FROM {table}
    )"""


COMMENTS = f"""
comment_fields AS (
    SELECT *,
        {attribute("Id")} AS comment_id,
        {attribute("PostId")} AS post_id,
        {attribute("UserId")} AS user_id,
        {attribute("Text")} AS body,
        {attribute("CreationDate")} AS creation_date,
        {as_int(attribute("Score"))} AS score,
        {as_time("creation_date")} AS created_at,
        CASE
            WHEN len(attr_names) = 0 THEN 'no_attributes'
            WHEN list_has_any(attr_names, ['encoding', 'version']) THEN 'prolog'
            WHEN creation_date IS NULL THEN 'no_date'
            WHEN user_id IS NULL THEN 'no_user'
            WHEN created_at IS NULL THEN 'bad_time'
            ELSE 'ok'
        END AS outcome
    FROM {with_attribute_arrays("comment_lines")}
),
records AS (SELECT * FROM comment_fields WHERE outcome IN ('ok', 'bad_time')),
timed_records AS (SELECT * FROM comment_fields WHERE outcome = 'ok')"""

ACCOUNTS = f"""
listings AS (
    SELECT line_id, delivered_on,
        {attribute("Id")} AS user_id,
        {attribute("Location")} AS location,
        {as_int(attribute("Reputation"))} AS reputation,
        {as_time(attribute("CreationDate"))} AS joined_at
    FROM {with_attribute_arrays("user_lines")}
    WHERE user_id IS NOT NULL
),
accounts AS (
    SELECT * FROM listings
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY delivered_on DESC, line_id DESC) = 1
),
reputable AS (
    SELECT user_id, max(reputation) AS reputation
    FROM listings WHERE reputation >= 1000 GROUP BY user_id
)"""

PLAYER_COLUMNS = (
    "player_name, club, age, field_position, position_cat, market_value, page_views, fpl_value, "
    "fpl_sel, fpl_points, region_code, nationality, new_foreign, age_cat, club_id, big_club, "
    "new_signing"
)

_PLAYER_FIELDS = ", ".join(
    f"fields[{index}] AS {name}"
    for index, name in enumerate(PLAYER_COLUMNS.split(", "), start=1)
)

PLAYERS = f"""
player_fields AS (
    SELECT *, {_PLAYER_FIELDS}
    FROM (SELECT *, string_split(line, ',') AS fields FROM player_lines)
),
players AS (SELECT * FROM player_fields WHERE {is_capitalised("nationality")})"""

CHAMPIONS = f"""
champion_fields AS (
    SELECT *,
        string_split(line, ',')[1] AS country,
        string_split(line, ',')[2] AS wins_text,
        {as_int("wins_text")} AS wins
    FROM champion_lines
),
champions AS (
    SELECT country, max(wins) AS wins FROM champion_fields WHERE wins IS NOT NULL GROUP BY country
)"""

CHAMPION_REPORT = f"""{PLAYERS}, {CHAMPIONS},
report AS (
    SELECT country, wins, count(nationality) AS n
    FROM champions LEFT JOIN players ON nationality = country
    GROUP BY country, wins
)"""

TOKENS = f"""
raw_tokens AS (
    SELECT line_id, file_name, delivered_on, unnest(string_split(rtrim(line, ','), ',')) AS token
    FROM token_lines
    WHERE line = '' OR rtrim(line, ',') <> ''
),
tokens AS (SELECT *, {normalise_token("token")} AS word FROM raw_tokens)"""
