"""Common table expressions shared by the DuckDB reference queries.

They favour simplicity over scalability, to serve as an independent check on the Spark jobs.
"""

CATEGORICALS = """['gender', 'signup_method', 'language', 'affiliate_channel', 'affiliate_provider',
    'first_affiliate_tracked', 'signup_app', 'first_device_type', 'first_browser']"""

BASELINE_GAIN = "coalesce(1 / log2(list_position(['NDF', 'US', 'other', 'FR', 'IT'], label) + 1), 0)"

RECODED = """
recoded AS (
    SELECT seq, user_id, batch_no,
           CASE WHEN l.action IS NULL THEN 'message_post' ELSE coalesce(a.canonical, l.action) END AS action,
           CASE WHEN NOT isnan(secs_elapsed) THEN secs_elapsed END AS secs
    FROM session_log l LEFT JOIN action_aliases a ON a.action = l.action
    WHERE user_id IS NOT NULL)"""

VISITS = f"""{RECODED},
marked AS (SELECT *, CASE WHEN secs < 1200 THEN false ELSE true END AS is_break FROM recoded),
numbered AS (
    SELECT *, count(*) FILTER (is_break) OVER (
        PARTITION BY user_id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS visit_no
    FROM marked),
visits AS (
    SELECT user_id, visit_no, min(seq) AS first_seq, max(seq) AS last_seq, count(*) FILTER (NOT is_break) AS pages,
           bool_or(is_break) AS closed, count(*) AS events, count(*) FILTER (secs > 1200) AS sessions
    FROM numbered GROUP BY user_id, visit_no),
visit_stats AS (
    SELECT user_id, sum(events)::BIGINT AS events, sum(sessions)::BIGINT AS sessions,
           count(*) FILTER (closed) AS closed_visits, median(pages::DOUBLE) FILTER (closed) AS median_pages_per_visit
    FROM visits GROUP BY user_id)"""

PROFILES = f"""
profiles AS (
    SELECT 'train' AS side, * RENAME (country_destination AS label) FROM train_users
    UNION ALL BY NAME
    SELECT DISTINCT 'score' AS side, * FROM test_users),
dated AS (
    SELECT *,
           CASE WHEN strftime(day_read, '%Y-%m-%d') = date_account_created THEN day_read END AS created,
           CASE WHEN strftime(time_read, '%Y%m%d%H%M%S') = timestamp_first_active::VARCHAR THEN time_read END AS active
    FROM (SELECT *, try_strptime(date_account_created, '%Y-%m-%d') AS day_read,
                 try_strptime(timestamp_first_active::VARCHAR, '%Y%m%d%H%M%S') AS time_read
          FROM profiles)),
user_levels AS (
    SELECT side, id, unnest({CATEGORICALS}) AS attribute,
           unnest([gender, signup_method, language, affiliate_channel, affiliate_provider,
                   first_affiliate_tracked, signup_app, first_device_type, first_browser]) AS level
    FROM profiles),
levels AS (
    SELECT side, attribute, level, attribute || '_' || level AS feature, count(*) AS ids,
           row_number() OVER (PARTITION BY side, attribute ORDER BY level) - 1 AS level_no
    FROM user_levels WHERE level IS NOT NULL GROUP BY side, attribute, level)"""

FEATURES = f"""{VISITS},{PROFILES},
fixed_features (block, place, feature, kind) AS (VALUES
    (0, 0, 'age', 'numeric'), (0, 1, 'signup_flow', 'numeric'),
    (1, 0, 'account_created_day', 'date'), (1, 1, 'account_created_month', 'date'),
    (1, 2, 'account_created_year', 'date'), (1, 3, 'first_active_day', 'date'),
    (1, 4, 'first_active_month', 'date'), (1, 5, 'first_active_year', 'date'),
    (4, 0, 'sessions', 'visit'), (4, 1, 'median_pages_per_visit', 'visit')),
manifest AS (
    SELECT (row_number() OVER (ORDER BY block, place, feature) - 1)::INT AS position, feature, kind
    FROM (SELECT * FROM fixed_features
          UNION ALL
          SELECT 2, list_position({CATEGORICALS}, attribute), feature, 'indicator'
          FROM levels WHERE side = 'train' AND level_no > 0
          UNION ALL
          SELECT DISTINCT 3, 0, 'action_' || action, 'action' FROM recoded)),
kept_users AS (SELECT * FROM dated WHERE side = 'score' OR id IN (SELECT user_id FROM recoded)),
raw_cells AS (
    SELECT side, id,
           unnest(['age', 'signup_flow', 'account_created_day', 'account_created_month', 'account_created_year',
                   'first_active_day', 'first_active_month', 'first_active_year',
                   'sessions', 'median_pages_per_visit']) AS feature,
           unnest([CASE WHEN NOT isnan(age) THEN age END, signup_flow, day(created), month(created), year(created),
                   day(active), month(active), year(active), sessions, median_pages_per_visit]) AS value
    FROM kept_users LEFT JOIN visit_stats ON user_id = id
    UNION ALL
    SELECT side, id, feature, 1 FROM user_levels JOIN levels USING (side, attribute, level) WHERE level_no > 0
    UNION ALL
    SELECT side, id, 'action_' || action, count(*) FROM kept_users JOIN recoded ON user_id = id GROUP BY ALL),
cells AS (
    SELECT side, id, label, feature, coalesce(value, 0)::DOUBLE AS value
    FROM raw_cells JOIN kept_users USING (side, id))"""

# Fold -1 holds out no users, so its scores are computed on the full training set.
SCORES = f"""{FEATURES},
folded AS (
    SELECT id, label, (ntile(5) OVER (PARTITION BY label ORDER BY seq, id) - 1)::INT AS fold
    FROM kept_users WHERE side = 'train'),
outside AS (SELECT f.fold::INT AS fold, id, label FROM range(-1, 5) f(fold) JOIN folded u ON u.fold <> f.fold),
shares AS (
    SELECT fold, label, count(*) / sum(count(*)) OVER (PARTITION BY fold) AS share FROM outside GROUP BY fold, label),
sums AS (
    SELECT fold, label, feature, sum(value) AS observed, bool_or(value < 0 OR isinf(value)) AS spoilt
    FROM cells JOIN outside USING (id, label) WHERE side = 'train' GROUP BY ALL),
totals AS (
    SELECT fold, position, feature, kind, coalesce(sum(observed), 0) AS total, bool_or(spoilt) AS spoilt
    FROM (SELECT *, unnest(range(-1, 5))::INT AS fold FROM manifest) LEFT JOIN sums USING (fold, feature)
    GROUP BY ALL),
scores AS (
    SELECT fold, position, feature, kind, total,
           sum((coalesce(observed, 0) - total * share) ^ 2 / (total * share))
               FILTER (total <> 0 AND NOT t.spoilt) AS score
    FROM totals t LEFT JOIN shares USING (fold) LEFT JOIN sums USING (fold, label, feature)
    GROUP BY ALL),
best AS (
    SELECT *, row_number() OVER (
        PARTITION BY fold ORDER BY round(score, 6) DESC NULLS LAST, position DESC)::INT AS score_rank
    FROM scores
    WHERE feature <> 'age'
      AND (kind <> 'indicator' OR feature IN (SELECT feature FROM levels WHERE side = 'score' AND level_no > 0))
    QUALIFY score_rank <= 150),
selected AS (
    SELECT feature, (row_number() OVER (ORDER BY position) - 1)::INT AS position, score_rank, score
    FROM best WHERE fold = -1)"""

MODEL_INPUT = f"""{SCORES},
dense AS (
    SELECT side, id, u.label, position, feature, coalesce(value, 0) AS value
    FROM (SELECT side, id, label, unnest((SELECT list(feature) FROM selected)) AS feature FROM kept_users) u
    JOIN selected USING (feature) LEFT JOIN cells USING (side, id, feature)),
moments AS (
    SELECT side, feature, count(*) AS users, avg(value) AS mean,
           CASE WHEN min(value) = max(value) THEN 0 ELSE stddev_pop(value) END AS deviation
    FROM dense GROUP BY side, feature),
scaled AS (
    SELECT side, id, label, position, CASE WHEN deviation = 0 THEN 0 ELSE (value - mean) / deviation END AS value
    FROM dense JOIN moments USING (side, feature))"""

USER_GAINS = """
user_gains AS (
    SELECT *, coalesce(1 / log2(hit_rank + 1), 0) AS gain
    FROM (SELECT submission, id, country_destination AS label,
                 min(rank) FILTER (rank BETWEEN 1 AND 5 AND country = country_destination) AS hit_rank
          FROM submitted_guesses LEFT JOIN train_users USING (id) GROUP BY ALL))"""

TOP_FIVE = """
top_five AS (
    SELECT model, id, row_number() OVER (PARTITION BY model, id ORDER BY max(prob) DESC, country)::INT AS rank,
           country, max(prob) AS prob
    FROM outside_scores WHERE country IS NOT NULL AND NOT isnan(prob)
    GROUP BY model, id, country QUALIFY rank <= 5)"""
