"""DuckDB reference SQL for the Bloom filter queries whose results do not depend on hashing."""

from linemill.plans.common_sql import ACCOUNTS, COMMENTS

TOP_USER_COMMENTS = f"""
WITH {COMMENTS}, {ACCOUNTS},
top_users AS (
    SELECT user_id FROM listings WHERE reputation IS NOT NULL
    GROUP BY user_id ORDER BY max(reputation) DESC, user_id LIMIT 10
)
SELECT user_id, file_name, line_id, created_at FROM records JOIN top_users USING (user_id)
"""
