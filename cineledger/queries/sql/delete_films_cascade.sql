-- Films and link counts after the withdrawn films have been deleted.
SELECT film_id, tmdb_id, count(genre_id) AS n_links
FROM films
FULL JOIN film_genres USING (film_id)
WHERE NOT EXISTS (SELECT 1 FROM {{latest_details}} WHERE id = tmdb_id AND http_status = 404)
GROUP BY ALL
