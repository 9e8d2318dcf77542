"""DuckDB reference SQL for the commenter network queries."""

from linemill.plans.common_sql import COMMENTS

COMMENTER_COMPONENTS = f"""
WITH RECURSIVE {COMMENTS},
pairs AS MATERIALIZED (
    SELECT DISTINCT user_id, post_id FROM records WHERE user_id <> '' AND post_id <> ''
),
smallest (user_id, component) USING KEY (user_id) AS (
    SELECT DISTINCT user_id, user_id FROM pairs
    UNION ALL
    SELECT user_id, min(offer)
    FROM (
        SELECT post_id, min(component) AS offer
        FROM smallest JOIN pairs USING (user_id) GROUP BY post_id
    )
    JOIN pairs USING (post_id)
    JOIN recurring.smallest USING (user_id)
    WHERE offer < component
    GROUP BY user_id
)
SELECT user_id, component, count(*) OVER (PARTITION BY component) AS n_users FROM smallest
"""

REPLY_RANK = f"""
WITH RECURSIVE {COMMENTS},
turns AS MATERIALIZED (
    SELECT user_id, lag(user_id) OVER (PARTITION BY post_id ORDER BY created_at, line_id) AS target
    FROM timed_records WHERE user_id <> '' AND post_id <> ''
),
replies AS MATERIALIZED (
    SELECT user_id, target, 1 / count(*) OVER (PARTITION BY user_id) AS part
    FROM turns WHERE target <> user_id
),
ranks AS (
    SELECT 0 AS step, user_id, 1 / count(*) OVER () AS influence,
        user_id NOT IN (SELECT user_id FROM replies) AS is_idle
    FROM (SELECT DISTINCT user_id FROM turns)
    UNION ALL
    SELECT step + 1, user_id,
        0.85 * coalesce(received, 0)
            + (0.15 + 0.85 * sum(IF(is_idle, influence, 0)) OVER ()) / count(*) OVER (),
        is_idle
    FROM ranks LEFT JOIN (
        SELECT target, sum(influence * part) AS received
        FROM ranks JOIN replies USING (user_id) GROUP BY target
    ) ON target = user_id
    WHERE step < 20
)
SELECT user_id, influence FROM ranks WHERE step = 20
"""
