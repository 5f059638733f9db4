-- The stored links after the main job.
SELECT film_id, genre_id FROM {{added_links}} JOIN {{load_conditions}} ON gate_passes
UNION ALL
SELECT film_id, genre_id FROM film_genres
