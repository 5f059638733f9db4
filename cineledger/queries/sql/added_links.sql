-- The links that loading the clean films adds.
SELECT film_id, genre_id
FROM {{film_genre_links}}
JOIN {{upsert_films}} USING (tmdb_id)
JOIN {{load_conditions}} ON all_accepted
EXCEPT
SELECT film_id, genre_id FROM film_genres
