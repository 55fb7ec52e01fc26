"""DuckDB reference queries for the evaluation jobs."""

from clickrank.plans.shared_sql import BASELINE_GAIN, TOP_FIVE, USER_GAINS

NDCG_PER_USER = f"""
WITH {USER_GAINS}
SELECT submission, id, label, hit_rank, gain AS ndcg FROM user_gains WHERE label IS NOT NULL"""

EVALUATE_RANKINGS = f"""
WITH {USER_GAINS}
SELECT submission, count(label) AS users, count(*) - count(label) AS unknown_ids, count(hit_rank) AS hits,
       avg(gain) FILTER (label IS NOT NULL) AS ndcg
FROM user_gains GROUP BY submission"""

NDCG_BY_CUTOFF = f"""
WITH {USER_GAINS}
SELECT submission, k, count(*) AS users, avg(CASE WHEN hit_rank <= k THEN gain ELSE 0 END) AS ndcg,
       count(*) FILTER (hit_rank <= k) / count(*) AS hit_rate
FROM (SELECT *, unnest([1, 2, 3, 4, 5]) AS k FROM user_gains WHERE label IS NOT NULL) GROUP BY submission, k"""

NDCG_BY_DESTINATION = f"""
WITH {USER_GAINS},
mistakes AS (
    SELECT submission, country_destination AS label, country, count(DISTINCT id) AS users
    FROM submitted_guesses JOIN train_users USING (id) WHERE rank = 1 AND country <> country_destination GROUP BY ALL)
SELECT submission, label, count(*) AS users, count(*) FILTER (hit_rank = 1) AS first_hits, avg(gain) AS ndcg,
       (SELECT first(country ORDER BY m.users DESC, country) FROM mistakes m
        WHERE m.submission = g.submission AND m.label = g.label) AS mistaken_for
FROM user_gains g WHERE label IS NOT NULL GROUP BY submission, label"""

BASELINE_NDCG = f"""
WITH members AS (
    SELECT country_destination AS label,
           unnest(['all', CASE WHEN id IN (SELECT user_id FROM session_log) THEN 'with_events'
                               ELSE 'without_events' END]) AS population
    FROM train_users)
SELECT population, count(label) AS users, avg({BASELINE_GAIN}) FILTER (label IS NOT NULL) AS ndcg,
       avg((label = 'NDF')::INT) AS accuracy
FROM (VALUES ('all'), ('with_events'), ('without_events')) p(population) LEFT JOIN members USING (population)
GROUP BY population"""

MODEL_LEADERBOARD = f"""
WITH {TOP_FIVE},
hits AS (
    SELECT model, id, country_destination AS label, min(rank) FILTER (country = country_destination) AS hit_rank
    FROM top_five JOIN train_users USING (id) GROUP BY ALL),
models AS (
    SELECT model, count(*) AS users, avg(coalesce(1 / log2(hit_rank + 1), 0)) AS ndcg,
           count(*) FILTER (hit_rank = 1) / count(*) AS accuracy, avg({BASELINE_GAIN}) AS baseline_ndcg
    FROM hits GROUP BY model)
SELECT model, row_number() OVER (ORDER BY round(ndcg, 6) DESC, model)::INT AS place, * EXCLUDE (model) FROM models"""
