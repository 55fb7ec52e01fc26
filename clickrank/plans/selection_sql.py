"""DuckDB reference queries for the feature selection and scaling jobs."""

from clickrank.plans.shared_sql import MODEL_INPUT, SCORES

CHI2_SCORES = f"WITH {SCORES} SELECT feature, total, score FROM scores WHERE fold = -1"

SELECTED_FEATURES = f"WITH {SCORES} SELECT * FROM selected"

SELECTION_BY_FOLD = f"""
WITH {SCORES}
SELECT fold, feature, score, count(*) OVER (PARTITION BY feature)::INT AS folds_kept FROM best WHERE fold >= 0"""

FEATURE_DRIFT = f"""
WITH {SCORES},
candidates AS (
    SELECT feature FROM manifest
    WHERE feature <> 'age'
      AND (kind <> 'indicator' OR feature IN (SELECT feature FROM levels WHERE side = 'score' AND level_no > 0))),
value_counts AS (
    SELECT feature, coalesce(value, 0) AS level, count_if(side = 'train') AS train, count_if(side = 'score') AS score
    FROM (SELECT side, id, unnest((SELECT list(feature) FROM candidates)) AS feature FROM kept_users)
    LEFT JOIN cells USING (side, id, feature)
    GROUP BY ALL),
steps AS (
    SELECT feature, score,
           abs(sum(train) OVER so_far / sum(train) OVER whole - sum(score) OVER so_far / sum(score) OVER whole) AS gap,
           level NOT BETWEEN min(level) FILTER (train > 0) OVER whole
                     AND max(level) FILTER (train > 0) OVER whole AS beyond
    FROM value_counts
    WHERE (SELECT count(DISTINCT side) FROM kept_users) = 2
    WINDOW whole AS (PARTITION BY feature), so_far AS (PARTITION BY feature ORDER BY level))
SELECT feature, feature IN (SELECT feature FROM selected) AS selected, max(gap) AS drift,
       sum(score * beyond::INT)::BIGINT AS outside_users
FROM candidates LEFT JOIN steps USING (feature)
GROUP BY feature"""

SCALER_STATISTICS = f"WITH {MODEL_INPUT} SELECT * FROM moments"

STANDARDIZE_SCORING_FEATURES = (
    f"WITH {MODEL_INPUT} SELECT id, position, value FROM scaled WHERE side = 'score'"
)

STANDARDIZE_WITH_TRAINING_STATISTICS = f"""
WITH {MODEL_INPUT}
SELECT id, position, CASE WHEN deviation > 0 THEN (value - mean) / deviation ELSE 0 END AS value
FROM (FROM dense WHERE side = 'score') LEFT JOIN (FROM moments WHERE side = 'train') USING (feature)"""
