"""DuckDB SQL reference queries for the vocabulary jobs."""

from clickrank.plans.shared_sql import FEATURES, PROFILES

USER_DATE_FEATURES = f"""
WITH {PROFILES}
SELECT side, id,
       day(created)::INT AS account_created_day, month(created)::INT AS account_created_month,
       year(created)::INT AS account_created_year,
       day(active)::INT AS first_active_day, month(active)::INT AS first_active_month,
       year(active)::INT AS first_active_year,
       (date_account_created IS NOT NULL AND created IS NULL)::INT
           + (timestamp_first_active IS NOT NULL AND active IS NULL)::INT AS invalid_dates
FROM dated"""

FEATURE_MANIFEST = f"WITH {FEATURES} SELECT * FROM manifest"

ENCODE_WITH_TRAINING_LEVELS = f"""
WITH {PROFILES}
SELECT id, attribute, level,
       CASE WHEN level IS NULL THEN 'missing' WHEN level_no IS NULL THEN 'unseen'
            WHEN level_no = 0 THEN 'dropped' ELSE 'encoded' END AS status,
       nullif(level_no - 1, -1)::INT AS slot
FROM (FROM user_levels WHERE side = 'score') LEFT JOIN (FROM levels WHERE side = 'train') USING (attribute, level)"""

ALIGN_FEATURE_COLUMNS = f"""
WITH {PROFILES}
SELECT feature,
       CASE WHEN count(*) FILTER (level_no > 0) = 2 THEN 'both'
            ELSE min(side) FILTER (level_no > 0) || '_only' END AS status,
       coalesce(max(ids) FILTER (side = 'train'), 0) AS train_ids,
       coalesce(max(ids) FILTER (side = 'score'), 0) AS score_ids
FROM levels GROUP BY feature HAVING max(level_no) > 0"""

LABEL_INDEX = """
SELECT country_destination AS country, (row_number() OVER (ORDER BY country_destination) - 1)::INT AS label_no,
       count(*) AS users, count(*) / sum(count(*)) OVER () AS share
FROM train_users WHERE id IN (SELECT user_id FROM session_log) GROUP BY country_destination"""
