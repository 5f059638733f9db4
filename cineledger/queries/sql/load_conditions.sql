-- One row: what stands in the way of loading the clean films, and the last surrogate id in use.
SELECT *, genres_accepted AND films_accepted AND links_accepted AS all_accepted
FROM (
    SELECT NOT EXISTS (SELECT 1 FROM {{quality_gate}} WHERE status = 'FAIL') AS gate_passes,
           NOT EXISTS (SELECT 1 FROM {{merged_genres}} WHERE refused) AS genres_accepted,
           NOT EXISTS (SELECT 1 FROM {{clean_films}} WHERE abs(popularity) >= 9999999.9995) AS films_accepted,
           NOT EXISTS (SELECT 1 FROM {{film_genre_links}} ANTI JOIN {{merged_genres}} USING (genre_id))
               AS links_accepted,
           greatest(0, (SELECT max(film_id) FROM films), (SELECT max(film_id) FROM film_genres)) AS last_id
)
