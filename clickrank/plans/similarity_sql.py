"""Brute-force DuckDB SQL reference queries for the exact nearest-neighbour jobs."""

from clickrank.plans.shared_sql import MODEL_INPUT

_POINTS = f"""{MODEL_INPUT},
points AS MATERIALIZED (SELECT side, id, label, list(value ORDER BY position) AS place FROM scaled GROUP BY ALL)"""

_NEIGHBOURS = f"""{_POINTS},
neighbours AS (
    SELECT q.id, p.id AS neighbour_id, p.label, list_distance(q.place, p.place) AS distance,
           row_number() OVER (PARTITION BY q.id ORDER BY round(distance, 6), p.id)::INT AS rank
    FROM points q JOIN points p ON q.side = 'score' AND p.side = 'train'
    QUALIFY rank <= 12)"""

KNN_NEIGHBOURS = (
    f"WITH {_NEIGHBOURS} SELECT id, rank, neighbour_id, label, distance FROM neighbours"
)

RANK_WITH_KNN = f"""
WITH {_NEIGHBOURS},
votes AS (
    SELECT id, country, count(*) FILTER (label = country) / count(*) AS prob
    FROM (SELECT id, label, unnest((SELECT list(DISTINCT label) FROM folded)) AS country FROM neighbours)
    GROUP BY ALL)
SELECT id, row_number() OVER (PARTITION BY id ORDER BY prob DESC, country)::INT AS rank, country, prob
FROM votes QUALIFY rank <= 5"""

KNN_CROSS_VALIDATION = f"""
WITH {_POINTS},
placed AS (SELECT * FROM folded JOIN points USING (id, label) WHERE side = 'train'),
nearest AS (
    SELECT q.id, p.label AS guess FROM placed q JOIN placed p ON p.fold <> q.fold
    QUALIFY row_number() OVER (PARTITION BY q.id ORDER BY round(list_distance(q.place, p.place), 6), p.id) <= 12),
guesses AS (
    SELECT id, guess FROM nearest GROUP BY id, guess
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY count(*) DESC, guess) = 1),
by_fold AS (
    SELECT fold, count(*) AS users, count(*) FILTER (guess = label) AS correct, correct / users AS accuracy
    FROM folded LEFT JOIN guesses USING (id) GROUP BY fold)
SELECT *, avg(accuracy) OVER () AS mean_accuracy, 2 * stddev_pop(accuracy) OVER () AS spread FROM by_fold"""
