"""DuckDB reference queries for the clickstream jobs."""

from clickrank.plans.shared_sql import RECODED, VISITS

CLEAN_EVENTS = f"WITH {RECODED} SELECT seq, user_id, action, secs / 60 AS mins_elapsed FROM recoded"

SEGMENT_VISITS = f"WITH {VISITS} SELECT seq, user_id, visit_no, is_break FROM numbered"

VISIT_TABLE = f"WITH {VISITS} SELECT user_id, visit_no, first_seq, last_seq, pages, closed FROM visits"

USER_VISIT_STATS = f"WITH {VISITS} SELECT * FROM visit_stats"

USER_ACTIVITY = f"""
WITH {VISITS},
counts AS (SELECT user_id, action, count(*) AS events FROM recoded GROUP BY ALL)
SELECT * FROM visit_stats JOIN (
    SELECT user_id, count(*)::INT AS actions, max(events) AS top_action_events,
           first(action ORDER BY events DESC, action) AS top_action
    FROM counts GROUP BY user_id) USING (user_id)"""

ACTION_COUNT_MATRIX = f"WITH {RECODED} SELECT user_id, action, count(*) AS events FROM recoded GROUP BY ALL"

DISTINCT_EVENTS = """
SELECT min(seq) AS seq, user_id, action, secs_elapsed, count(*) AS copies
FROM (SELECT * REPLACE (CASE WHEN NOT isnan(secs_elapsed) THEN secs_elapsed END AS secs_elapsed) FROM session_log)
GROUP BY user_id, action, secs_elapsed"""
