"""DuckDB reference SQL for the single-step queries."""

from linemill.plans.common_sql import (
    ACCOUNTS,
    CHAMPION_REPORT,
    CHAMPIONS,
    COMMENTS,
    PLAYER_COLUMNS,
    PLAYERS,
    TOKENS,
    as_int,
    attribute,
    is_capitalised,
    three_way_output_no,
    format_time,
    with_attribute_arrays,
)

KEYWORD_LINES = "SELECT line FROM token_lines"

PLAYER_TEXT_FIELDS = f"WITH {PLAYERS} SELECT {PLAYER_COLUMNS} FROM player_fields"

ACCOUNT_ATTRIBUTES = f"""
SELECT
    {attribute("Id")} AS user_id,
    {attribute("DisplayName")} AS display_name,
    {attribute("AboutMe")} AS about_me,
    list_unique(attr_names)::INTEGER AS n_attributes
FROM {with_attribute_arrays("user_lines")}
"""

CLUB_COUNTS = "SELECT club, count(*) AS n FROM player_archive GROUP BY club"

CLUB_COUNT_LINES = (
    rf"SELECT coalesce(club, '\N') || chr(9) || n AS line FROM ({CLUB_COUNTS})"
)

LOADED_SQUADS = rf"""
WITH {PLAYERS}
SELECT nullif(COLUMNS(['player_name', 'club', 'age']), '\N') FROM player_fields
"""

WHOLE_ARCHIVE = "SELECT * FROM player_archive"

NAMES_AND_NATIONALITIES = f"""
WITH {PLAYERS} SELECT line_id, player_name, nationality FROM player_fields
"""

CAPITALISED_NATIONALITIES = f"""
SELECT row_id, nationality FROM player_archive WHERE {is_capitalised("nationality")}
"""

RECORD_KEYS = f"WITH {COMMENTS} SELECT line_id, user_id, creation_date FROM records"

RAW_TOKENS = f"WITH {TOKENS} SELECT line_id, token FROM tokens"

NORMALISED_TOKENS = f"WITH {TOKENS} SELECT line_id, token, word FROM tokens"

ACTIVE_REPUTABLE_COUNTS = f"""
WITH {COMMENTS}, {ACCOUNTS}
SELECT user_id, count(*) AS n FROM records SEMI JOIN reputable USING (user_id) GROUP BY user_id
"""

ALL_REPUTABLE_COUNTS = f"""
WITH {COMMENTS}, {ACCOUNTS}
SELECT user_id, count(line_id) AS n
FROM reputable LEFT JOIN records USING (user_id)
GROUP BY user_id
"""

BEST_REPUTATION_AND_COUNT = f"""
WITH {COMMENTS}, {ACCOUNTS}
SELECT user_id, max(reputation) AS reputation, count(DISTINCT records.line_id) AS n
FROM listings LEFT JOIN records USING (user_id)
GROUP BY user_id
"""

LISTING_COMMENT_PAIRS = f"""
WITH {COMMENTS}, {ACCOUNTS}
SELECT user_id, count(*) AS n FROM listings JOIN records USING (user_id) GROUP BY user_id
"""

CHAMPION_LINE_PAIRS = f"""
WITH {PLAYERS}, {CHAMPIONS}
SELECT country, count(*) AS n
FROM champion_fields JOIN player_fields ON nationality = country
WHERE country <> ''
GROUP BY country
"""

LISTINGS_IN_ID_ORDER = f"""
WITH {ACCOUNTS}
SELECT user_id, line_id, row_number() OVER (ORDER BY user_id, line_id) AS place FROM listings
"""

ROUTED_NATIONALITY_COUNTS = f"""
SELECT nationality, count(*) AS n, {three_way_output_no("nationality")} AS partition_no
FROM player_archive GROUP BY nationality
"""

MOST_VIEWED_ROWS = f"""
SELECT row_id, player_name, {as_int("page_views")} AS page_views
FROM player_archive ORDER BY 3 DESC NULLS LAST, row_id LIMIT 5
"""

TAGGED_USER_IDS = f"""
WITH {COMMENTS}, {ACCOUNTS}
SELECT 'comments' AS origin, line_id, user_id FROM records
UNION ALL
SELECT 'users', line_id, user_id FROM listings
"""

ARCHIVE_INTS = f"""
SELECT row_id,
    {as_int("age")} AS age,
    {as_int("page_views")} AS page_views,
    {as_int("fpl_points")} AS fpl_points
FROM player_archive
"""

PARSED_TIMES = (
    f"WITH {COMMENTS} SELECT line_id, creation_date, created_at FROM comment_fields"
)

PRINTED_SIGN_UP_TIMES = f"""
WITH {ACCOUNTS}
SELECT user_id, {format_time("min(joined_at)")} AS joined_at FROM listings GROUP BY user_id
"""

REPORT_SENTENCES = f"""
WITH {CHAMPION_REPORT}
SELECT country || ' win: ' || wins || ' times, boots count:  ' AS sentence, n FROM report
"""
