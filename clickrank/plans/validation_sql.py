"""DuckDB SQL reference queries for the jobs that split users by file order."""

STRATIFIED_FOLDS = """
SELECT id, country_destination AS label,
       (ntile(5) OVER (PARTITION BY country_destination ORDER BY seq, id) - 1)::INT AS fold
FROM train_users"""

FIRST_TRAINING_ROWS = """
SELECT id, (row_number() OVER (ORDER BY seq, id) - 1)::INT AS position, country_destination AS label
FROM train_users WHERE id IN (SELECT user_id FROM session_log) QUALIFY position < 20000"""
