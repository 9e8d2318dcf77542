"""DuckDB reference SQL for the streaming output tables after the final delivery."""

from linemill.plans.common_sql import ACCOUNTS, CHAMPION_REPORT, COMMENTS

USER_ACTIVITY = f"""
WITH {COMMENTS}
SELECT user_id, min(created_at) AS first_seen, max(created_at) AS last_seen, count(*) AS n
FROM records GROUP BY user_id
"""

PLAYERS_PER_CHAMPION = f"""
WITH {CHAMPION_REPORT}
SELECT country, wins, n FROM report
"""

HOURLY_ACTIVITY = f"""
WITH {COMMENTS}
SELECT date_trunc('hour', created_at) AS hour_start, count(*) AS n,
    coalesce(sum(score), 0)::BIGINT AS score_sum
FROM records
WHERE delivered_on - created_at::DATE BETWEEN 0 AND 45
GROUP BY hour_start
"""

UNTIMELY_RECORDS = f"""
WITH {COMMENTS}
SELECT line_id, file_name, delivered_on, line,
    CASE
        WHEN created_at IS NULL THEN 'bad_time'
        WHEN delivered_on < created_at::DATE THEN 'dated_after_delivery'
        WHEN delivered_on > created_at::DATE + 45 THEN 'too_late'
    END AS reason
FROM records WHERE reason IS NOT NULL
"""

DISTINCT_RECORDS = f"""
WITH {COMMENTS}
SELECT DISTINCT line, comment_id, user_id, created_at FROM records
"""

REPUTABLE_COMMENTS = f"""
WITH {COMMENTS}, {ACCOUNTS}
SELECT line_id, user_id, reputation, created_at FROM records JOIN reputable USING (user_id)
"""

FIRST_WEEK_COMMENTS = f"""
WITH {COMMENTS}, {ACCOUNTS}
SELECT line_id, joined_at, user_id, created_at
FROM records JOIN (SELECT DISTINCT user_id, joined_at FROM listings) USING (user_id)
WHERE created_at >= joined_at AND created_at < joined_at + INTERVAL 168 HOUR
"""
