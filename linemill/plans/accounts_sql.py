"""DuckDB reference SQL for the queries that join comments with accounts."""

from linemill.plans.common_sql import ACCOUNTS, CHAMPIONS, COMMENTS

USER_COMMENT_COUNTS = f"""
WITH {COMMENTS}, {ACCOUNTS}
SELECT user_id, reputation, count(records.line_id) AS n
FROM accounts LEFT JOIN records USING (user_id)
GROUP BY user_id, reputation
"""

REPUTABLE_USER_ACTIVITY = f"""
WITH {COMMENTS}, {ACCOUNTS}
SELECT user_id, reputation, min(created_at) AS first_seen, max(created_at) AS last_seen,
    count(line_id) AS n
FROM reputable LEFT JOIN records USING (user_id)
GROUP BY user_id, reputation
"""

ORPHAN_COMMENTERS = f"""
WITH {COMMENTS}, {ACCOUNTS},
known AS (SELECT user_id, min(delivered_on) AS known_since FROM listings GROUP BY user_id)
SELECT user_id, min(delivered_on) AS first_delivery, known_since, count(*) AS n,
    count(*) FILTER (known_since IS NULL OR known_since > delivered_on) AS n_orphans
FROM records LEFT JOIN known USING (user_id)
GROUP BY user_id, known_since
HAVING n_orphans > 0
"""

USER_ID_NEAR_MISSES = rf"""
WITH {COMMENTS}, {ACCOUNTS}
SELECT user_id, regexp_replace(trim(user_id, ' '), '^0*([0-9])', '\1') AS account_id, count(*) AS n
FROM records
WHERE user_id NOT IN (SELECT user_id FROM listings) AND account_id IN (SELECT user_id FROM listings)
GROUP BY user_id
"""

CHAMPION_COUNTRY_ACTIVITY = f"""
WITH {COMMENTS}, {ACCOUNTS}, {CHAMPIONS}
SELECT country, wins, count(DISTINCT accounts.user_id) AS n_users, count(records.line_id) AS n
FROM champions LEFT JOIN accounts ON location = country LEFT JOIN records USING (user_id)
GROUP BY country, wins
"""

COMMENTS_WITH_KNOWN_ACCOUNT = f"""
WITH {COMMENTS}, {ACCOUNTS}
SELECT records.line_id, records.user_id, created_at, listings.delivered_on AS listed_on,
    reputation, location AS user_location
FROM records LEFT JOIN listings
    ON listings.user_id = records.user_id AND listings.delivered_on <= created_at::DATE
QUALIFY row_number() OVER (
    PARTITION BY records.line_id ORDER BY listings.delivered_on DESC, listings.line_id DESC
) = 1
"""
