-- The clean films in the store's types.
SELECT * REPLACE (try_cast(vote_average::VARCHAR AS DECIMAL(4, 2)) AS vote_average,
                  try_cast(popularity::VARCHAR AS DECIMAL(10, 3)) AS popularity)
FROM {{clean_films}}
