-- The distinct pairs that raw records mention, and whether cleaning keeps their film.
SELECT DISTINCT tmdb_id, genre_id, coalesce(tmdb_id IN (SELECT tmdb_id FROM {{clean_films}}), false) AS film_survives
FROM {{record_genres}}
