"""DuckDB SQL for the expected contents of the streaming output tables once all input is processed."""

from clickrank.plans.shared_sql import FEATURES, RECODED, TOP_FIVE, USER_GAINS, VISITS

STREAM_CLEAN_EVENTS = f"WITH {RECODED} SELECT seq, user_id, action, secs / 60 AS mins_elapsed, batch_no FROM recoded"

STREAM_ACTION_COUNTS = f"""
WITH {RECODED}
SELECT user_id, action, count(*) AS events, max(seq) AS last_seq FROM recoded GROUP BY ALL"""

STREAM_VISIT_STATS = f"WITH {VISITS} SELECT * FROM visit_stats"

STREAM_SCORE_FEATURES = f"""
WITH {FEATURES}
SELECT id, feature, value FROM cells JOIN manifest USING (feature)
WHERE side = 'score' AND kind <> 'indicator' AND (value <> 0 OR feature = 'sessions')
UNION ALL
SELECT id, feature, 1 FROM user_levels JOIN manifest ON feature = attribute || '_' || level WHERE side = 'score'"""

STREAM_TOP5_RANKINGS = f"WITH {TOP_FIVE} SELECT * FROM top_five"

STREAM_NDCG = f"""
WITH {USER_GAINS}
SELECT submission, count(*) AS users, count(hit_rank) AS hits, avg(gain) AS ndcg
FROM user_gains WHERE label IS NOT NULL GROUP BY submission"""
