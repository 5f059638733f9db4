-- Runs of equal budget and revenue.
WITH fetches AS (
    SELECT * FROM {{valid_updates}} QUALIFY update_id = max(update_id) OVER (PARTITION BY id, fetched_at)
), marked AS (
    SELECT *, [budget, revenue] IS DISTINCT FROM lag([budget, revenue]) OVER (PARTITION BY id ORDER BY fetched_at)
               AS starts
    FROM fetches
), versions AS (
    SELECT id AS tmdb_id, version_no, budget, revenue, min(fetched_at) AS valid_from, count(*) AS n_fetches
    FROM (SELECT *, count(*) FILTER (starts) OVER (PARTITION BY id ORDER BY fetched_at) AS version_no FROM marked)
    GROUP BY ALL
)
SELECT tmdb_id, version_no, budget, revenue, valid_from, lead(valid_from) OVER film AS valid_to, n_fetches,
       revenue - lag(revenue) OVER film AS revenue_change
FROM versions
WINDOW film AS (PARTITION BY tmdb_id ORDER BY version_no)
