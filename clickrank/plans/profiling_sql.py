"""DuckDB reference queries for the profiling jobs with exact results."""

from clickrank.plans.shared_sql import VISITS

USER_COVERAGE_CHECK = """
WITH strangers AS (
    SELECT user_id FROM session_log
    WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT id FROM train_users UNION SELECT id FROM test_users))
SELECT (SELECT count(*) FROM train_users) AS train_rows,
       (SELECT count(*) FROM test_users) AS test_rows,
       (SELECT count(*) FROM session_log) AS log_rows,
       (SELECT count(DISTINCT id) FROM test_users) AS test_ids,
       (SELECT count(*) FROM (SELECT id FROM test_users GROUP BY id HAVING count(*) > 1)) AS repeated_test_ids,
       (SELECT count(*) FROM train_users WHERE id IN (SELECT user_id FROM session_log)) AS train_with_events,
       (SELECT count(DISTINCT id) FROM test_users WHERE id IN (SELECT user_id FROM session_log)) AS test_with_events,
       (SELECT count(*) FROM train_users WHERE id IN (SELECT id FROM test_users)) AS ids_in_both,
       (SELECT count(*) FROM session_log WHERE user_id IS NULL) AS null_user_rows,
       (SELECT count(DISTINCT user_id) FROM strangers) AS unknown_users,
       (SELECT count(*) FROM strangers) AS unknown_user_rows"""

DESTINATION_ACTIVITY_PROFILE = f"""
WITH {VISITS},
doers AS (
    SELECT country_destination AS label, action, count(DISTINCT id) AS users
    FROM recoded JOIN train_users ON id = user_id GROUP BY ALL),
habits AS (
    SELECT country_destination AS label, count(*) AS users, sum(events)::BIGINT AS events,
           avg(sessions) AS mean_sessions, median(coalesce(median_pages_per_visit, 0)) AS median_pages
    FROM visit_stats JOIN train_users ON id = user_id GROUP BY ALL)
SELECT * FROM habits
JOIN (SELECT label, first(action ORDER BY users DESC, action) AS top_action FROM doers GROUP BY label) USING (label)"""

VISIT_LENGTH_QUANTILES = f"""
WITH {VISITS}
SELECT label, unnest([50, 90, 99]) AS percent, visits, unnest(quantiles) AS pages
FROM (SELECT country_destination AS label, count(*) AS visits, quantile_disc(pages, [0.5, 0.9, 0.99]) AS quantiles
      FROM visits JOIN train_users ON id = user_id WHERE closed GROUP BY ALL)"""

HEAVY_USERS = """
SELECT user_id, count(*) AS events, (sum(count(*)) OVER ())::BIGINT AS total_events
FROM session_log WHERE user_id IS NOT NULL GROUP BY user_id QUALIFY count(*) * 1000 >= total_events"""
