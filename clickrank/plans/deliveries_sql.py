"""DuckDB reference queries for the batch delivery jobs."""

from clickrank.plans.shared_sql import RECODED, VISITS

_LATEST = "(SELECT max(batch_no) FROM session_log)"

_PARTIALS = """
partials AS (
    SELECT user_id, batch_no, count(*) AS events, min(seq) AS first_seq, max(seq) AS last_seq,
           count(*) OVER (PARTITION BY user_id) AS batches
    FROM session_log WHERE user_id IS NOT NULL GROUP BY user_id, batch_no)"""

SPLIT_USERS_BY_BATCH = f"""
WITH {_PARTIALS}
SELECT * EXCLUDE (batches), batches > 1 AS needs_merge,
       EXISTS (SELECT 1 FROM partials e
               WHERE e.user_id = p.user_id AND e.batch_no < p.batch_no AND e.last_seq > p.first_seq) AS out_of_order
FROM partials p"""

RECURRING_USERS = (
    f"WITH {_PARTIALS} SELECT DISTINCT user_id, batches FROM partials WHERE batches > 1"
)

PARTIALS_TO_MERGE = (
    f"WITH {_PARTIALS} SELECT * EXCLUDE (batches) FROM partials WHERE batches > 1"
)

COMPLETE_PARTIALS = (
    f"WITH {_PARTIALS} SELECT * EXCLUDE (batches) FROM partials WHERE batches = 1"
)

MERGE_ACTIVITY_BATCHES = f"""
WITH {RECODED},
totals AS (
    SELECT user_id, 'action_' || action AS feature, count(*) AS value FROM recoded GROUP BY ALL
    UNION ALL
    SELECT user_id, 'sessions', count(*) FILTER (secs > 1200) FROM recoded GROUP BY user_id)
SELECT * FROM totals
JOIN (SELECT user_id, count(DISTINCT batch_no) AS batches FROM recoded GROUP BY ALL) USING (user_id)"""

CONFORM_TO_MANIFEST = f"""
WITH {RECODED},
known AS (
    SELECT action, (row_number() OVER (ORDER BY action) - 1)::INT AS position
    FROM recoded WHERE batch_no < {_LATEST} GROUP BY action)
SELECT user_id, coalesce(position, -1) AS position, known.action, count(*) AS events
FROM recoded LEFT JOIN known ON known.action = recoded.action
WHERE batch_no = {_LATEST} GROUP BY ALL"""

UPSERT_LATEST_BATCH = f"""
WITH {VISITS},
variety AS (
    SELECT user_id, count(DISTINCT action) AS actions, count(*) FILTER (batch_no = {_LATEST}) AS recent
    FROM recoded GROUP BY user_id)
SELECT user_id, CASE recent WHEN 0 THEN 'unchanged' WHEN events THEN 'inserted' ELSE 'updated' END AS change,
       events, actions, sessions, coalesce(median_pages_per_visit, 0) AS median_pages_per_visit
FROM visit_stats JOIN variety USING (user_id)"""
