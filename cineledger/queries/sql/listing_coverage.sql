-- How far each year's listed films have come.
WITH listed AS (
    SELECT DISTINCT request_year, id, id IN (SELECT id FROM raw_films) AS cached,
           id IN (SELECT tmdb_id FROM {{clean_films}}) AS clean, id IN (SELECT tmdb_id FROM films) AS kept
    FROM {{candidate_films}}
)
SELECT request_year, count(*) AS n_listed, count(*) FILTER (cached) AS n_cached,
       count(*) FILTER (clean) AS n_clean, count(*) FILTER (kept) AS n_stored,
       count(*) FILTER (clean AND NOT kept) AS n_awaiting_load
FROM listed
GROUP BY request_year
