"""DuckDB reference SQL for the queries that track changes between deliveries."""

from linemill.plans.common_sql import ACCOUNTS, COMMENTS, PLAYERS

ACCOUNT_HISTORY = f"""
WITH {ACCOUNTS},
daily AS (
    SELECT * FROM listings QUALIFY line_id = max(line_id) OVER (PARTITION BY user_id, delivered_on)
)
SELECT b.user_id, b.delivered_on AS valid_from,
    lead(b.delivered_on) OVER (PARTITION BY b.user_id ORDER BY b.delivered_on) AS valid_until,
    b.reputation, b.location
FROM daily b ASOF LEFT JOIN daily a ON a.user_id = b.user_id AND b.delivered_on > a.delivered_on
WHERE a.user_id IS NULL
    OR a.reputation IS DISTINCT FROM b.reputation
    OR a.location IS DISTINCT FROM b.location
"""

PLAYER_TRANSFERS = f"""
WITH {PLAYERS},
daily AS (
    SELECT player_name, nationality, delivered_on, arg_max(club, line_id) AS club
    FROM players WHERE player_name <> '' AND club NOT IN ('', '\\N') GROUP BY ALL
)
SELECT player_name, nationality, delivered_on,
    lag(club) OVER (PARTITION BY player_name, nationality ORDER BY delivered_on) AS from_club,
    club AS to_club
FROM daily QUALIFY from_club <> to_club
"""

COMMENT_EDITS = f"""
WITH {COMMENTS},
daily AS (
    SELECT comment_id, delivered_on, score, body FROM records WHERE comment_id <> ''
    QUALIFY line_id = max(line_id) OVER (PARTITION BY comment_id, delivered_on)
)
SELECT b.comment_id, b.delivered_on, a.score AS old_score, b.score,
    a.body IS DISTINCT FROM b.body AS text_changed
FROM daily b ASOF JOIN daily a ON a.comment_id = b.comment_id AND b.delivered_on > a.delivered_on
WHERE text_changed OR a.score IS DISTINCT FROM b.score
"""

DELIVERY_LATENESS = f"""
WITH {COMMENTS},
arrivals AS (
    SELECT date_trunc('month', created_at)::DATE AS month, delivered_on, count(*) AS n
    FROM timed_records GROUP BY ALL
)
SELECT month, a.delivered_on,
    (date_diff('month', month, a.delivered_on) - 1)::INTEGER AS months_late,
    a.n,
    sum(b.n) FILTER (b.delivered_on <= a.delivered_on) / sum(b.n) AS share_so_far
FROM arrivals a JOIN arrivals b USING (month)
GROUP BY month, a.delivered_on, a.n
"""
