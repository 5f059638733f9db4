-- The stored films' links after the load.
SELECT tmdb_id, genre_id, film_id, true AS is_new FROM {{added_links}} JOIN {{upsert_films}} USING (film_id)
UNION ALL
SELECT tmdb_id, genre_id, film_id, false FROM film_genres JOIN films USING (film_id)
