"""DuckDB reference SQL for the load, upsert and export queries."""

from linemill.plans.common_sql import (
    COMMENTS,
    PLAYERS,
    as_int,
    as_number,
    three_way_output_no,
)

TYPED_COMMENTS = f"""
WITH {COMMENTS}
SELECT line_id,
    {as_int("comment_id", "BIGINT")} AS comment_id,
    {as_int("post_id", "BIGINT")} AS post_id,
    score, user_id, created_at, body
FROM timed_records
WHERE {as_int("timed_records.comment_id", "BIGINT")} IS NOT NULL
"""

QUARANTINED_COMMENTS = f"""
WITH {COMMENTS}
SELECT line_id, file_name, IF(outcome = 'ok', 'bad_id', outcome) AS reason, line
FROM comment_fields
WHERE outcome <> 'ok' OR {as_int("comment_id", "BIGINT")} IS NULL
"""

TYPED_PLAYERS = f"""
WITH {PLAYERS}
SELECT line_id, player_name, club,
    {as_int("age")} AS age,
    field_position,
    {as_int("position_cat")} AS position_cat,
    {as_number("market_value")} AS market_value,
    {as_int("page_views")} AS page_views,
    {as_number("fpl_value")} AS fpl_value,
    IF(ends_with(fpl_sel, '%'), {as_number("left(fpl_sel, -1)")}, NULL) AS fpl_sel,
    {as_int("fpl_points")} AS fpl_points,
    {as_int("region_code")} AS region_code,
    nationality,
    {as_int("new_foreign")} AS new_foreign,
    {as_int("age_cat")} AS age_cat,
    {as_int("club_id", "BIGINT")} AS club_id,
    {as_int("big_club")} AS big_club,
    {as_int("new_signing")} AS new_signing
FROM players
"""

QUARANTINED_PLAYERS = f"""
WITH {PLAYERS}
SELECT line_id, file_name,
    IF(len(fields) < 12, 'too_few_fields', 'nationality_not_capitalised') AS reason, line
FROM player_fields
WHERE line_id NOT IN (SELECT line_id FROM players)
"""

USER_ACTIVITY_WITH_DELIVERY = f"""
WITH {COMMENTS}
SELECT user_id, min(created_at) AS first_seen, max(created_at) AS last_seen, count(*) AS n,
    max(delivered_on) AS last_delivery
FROM records GROUP BY user_id
"""

CURRENT_COMMENTS = f"""
WITH {COMMENTS}
SELECT comment_id, line_id, delivered_on, user_id, score, body,
    count(*) OVER (PARTITION BY comment_id) AS copies
FROM records WHERE comment_id <> ''
QUALIFY row_number() OVER (PARTITION BY comment_id ORDER BY delivered_on DESC, line_id DESC) = 1
"""

CURRENT_ROSTER = f"""
WITH {PLAYERS}
SELECT player_name, nationality, club, {as_number("market_value")} AS market_value,
    min(delivered_on) OVER player AS first_delivery, delivered_on AS last_delivery
FROM players WHERE player_name <> ''
WINDOW player AS (PARTITION BY player_name, nationality)
QUALIFY row_number() OVER (player ORDER BY delivered_on DESC, line_id DESC) = 1
"""

ROUTED_PLAYER_LINES = f"""
WITH {PLAYERS}
SELECT {three_way_output_no("nationality")} AS output_no, line FROM player_fields
"""

RECORDS_IN_USER_ORDER = f"""
WITH {COMMENTS}
SELECT line_id, user_id, row_number() OVER (ORDER BY user_id, line_id) AS place FROM records
"""
