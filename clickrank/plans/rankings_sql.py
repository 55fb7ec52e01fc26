"""DuckDB reference queries for the model-free ranking jobs."""

from clickrank.plans.shared_sql import TOP_FIVE

CONSTANT_BASELINE = """
SELECT id, unnest([1, 2, 3, 4, 5]) AS rank, unnest(['NDF', 'US', 'other', 'FR', 'IT']) AS country
FROM (SELECT DISTINCT id FROM test_users)"""

SEGMENT_FREQUENCY_RANKING = """
WITH known AS (SELECT gender, language, country_destination AS label, count(*) AS users FROM train_users GROUP BY ALL),
matched AS (
    SELECT id, label, users,
           u.gender IS NOT DISTINCT FROM k.gender AND u.language IS NOT DISTINCT FROM k.language AS is_alike,
           bool_or(is_alike) OVER (PARTITION BY id) AS has_peers
    FROM (SELECT DISTINCT * FROM test_users) u JOIN known k ON k.users > 0),
votes AS (
    SELECT id, label AS country, coalesce(sum(users) FILTER (is_alike OR NOT has_peers), 0) AS votes
    FROM matched GROUP BY ALL)
SELECT id, row_number() OVER (PARTITION BY id ORDER BY votes DESC, country)::INT AS rank, country,
       votes / sum(votes) OVER (PARTITION BY id) AS prob, (sum(votes) OVER (PARTITION BY id))::BIGINT AS peers
FROM votes QUALIFY rank <= 5"""

EXPORT_TOP5_RANKINGS = f"WITH {TOP_FIVE} SELECT * FROM top_five"
