"""DuckDB reference queries for the feature jobs."""

from clickrank.plans.shared_sql import FEATURES, MODEL_INPUT, SCORES

FEATURES_TRAIN = f"WITH {FEATURES} SELECT id, label, feature, value FROM cells WHERE side = 'train' AND value <> 0"

FEATURES_SCORE = f"""
WITH {FEATURES}
SELECT id, feature, value FROM cells WHERE side = 'score' AND (value <> 0 OR feature = 'sessions')"""

FEATURE_TABLE_IDS = f"WITH {FEATURES} SELECT side, id FROM kept_users"

PREPARE_DATASET = (
    f"WITH {MODEL_INPUT} SELECT * FROM dense WHERE value <> 0 OR position = 0"
)

RESUME_AFTER_STOP = f"""
WITH {SCORES}
SELECT 'features_train' AS stage, 1 AS built_in_run, (SELECT count(*) FROM kept_users WHERE side = 'train') AS users,
       (SELECT count(*) FROM manifest)::INT AS features
UNION ALL
SELECT 'features_score', 2, (SELECT count(*) FROM kept_users WHERE side = 'score'),
       ((SELECT count(*) FROM manifest WHERE kind <> 'indicator')
        + (SELECT count(*) FROM levels WHERE side = 'score' AND level_no > 0))::INT
UNION ALL
SELECT 'prepare_dataset', 2, (SELECT count(*) FROM kept_users), (SELECT count(*) FROM selected)::INT"""
