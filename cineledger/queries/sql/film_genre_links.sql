-- The genres of the clean films, from all their copies.
SELECT DISTINCT tmdb_id, genre_id
FROM {{record_genres}}
WHERE tmdb_id IN (SELECT tmdb_id FROM {{clean_films}})
