"""DuckDB reference SQL for the comment activity queries."""

from linemill.plans.common_sql import COMMENTS, format_time

USER_ACTIVITY_AS_TEXT = f"""
WITH {COMMENTS}
SELECT user_id,
    {format_time("min(created_at)")} AS first_seen,
    {format_time("max(created_at)")} AS last_seen,
    count(*) AS n
FROM records GROUP BY user_id
"""

POST_THREAD_SUMMARY = f"""
WITH {COMMENTS}
SELECT post_id,
    min(created_at) AS first_seen,
    first(user_id ORDER BY created_at, line_id) FILTER (created_at IS NOT NULL) AS first_user,
    max(created_at) AS last_seen,
    last(user_id ORDER BY created_at, line_id) FILTER (created_at IS NOT NULL) AS last_user,
    count(*) AS n,
    count(DISTINCT user_id) AS n_users,
    coalesce(sum(score), 0)::BIGINT AS score_sum
FROM records WHERE post_id <> '' GROUP BY post_id
"""

DAILY_ACTIVITY = f"""
WITH {COMMENTS},
spans AS (
    SELECT user_id, min(created_at) AS first_seen, max(created_at) AS last_seen
    FROM timed_records GROUP BY user_id
)
SELECT created_at::DATE AS activity_date, count(*) AS n, count(DISTINCT user_id) AS n_users,
    count(DISTINCT user_id) FILTER (created_at = first_seen) AS n_first,
    count(DISTINCT user_id) FILTER (created_at = last_seen) AS n_last
FROM timed_records JOIN spans USING (user_id)
GROUP BY activity_date
"""

COHORT_RETENTION = f"""
WITH {COMMENTS},
members AS (
    SELECT user_id, date_trunc('month', min(created_at))::DATE AS cohort
    FROM timed_records GROUP BY user_id
),
sizes AS (SELECT cohort, count(*) AS cohort_size FROM members GROUP BY cohort)
SELECT cohort,
    date_diff('month', cohort, created_at::DATE)::INTEGER AS months_after,
    count(DISTINCT user_id) AS n_users,
    cohort_size,
    count(DISTINCT user_id) / cohort_size AS retention
FROM timed_records JOIN members USING (user_id) JOIN sizes USING (cohort)
GROUP BY cohort, months_after, cohort_size
"""

USER_SESSIONS = f"""
WITH {COMMENTS},
gaps AS (
    SELECT user_id, created_at,
        epoch_ms(created_at)
            - lag(epoch_ms(created_at)) OVER (PARTITION BY user_id ORDER BY created_at) AS gap
    FROM timed_records
),
visits AS (
    SELECT *,
        count(*) FILTER (gap > 1800000) OVER (PARTITION BY user_id ORDER BY created_at) AS visit
    FROM gaps
)
SELECT user_id, min(created_at) AS first_seen, max(created_at) AS last_seen, count(*) AS n
FROM visits GROUP BY user_id, visit
"""
