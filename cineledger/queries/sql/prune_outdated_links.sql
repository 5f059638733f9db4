-- The stored links that lead nowhere or that the cache no longer confirms.
SELECT film_id, genre_id,
       CASE WHEN f.tmdb_id IS NULL THEN 'no_film' WHEN name IS NULL THEN 'no_genre'
            WHEN c.tmdb_id IS NOT NULL AND n.tmdb_id IS NULL THEN 'unconfirmed' END AS reason
FROM film_genres
LEFT JOIN films f USING (film_id)
LEFT JOIN genres USING (genre_id)
LEFT JOIN (SELECT DISTINCT tmdb_id FROM {{film_genre_links}}) c ON c.tmdb_id = f.tmdb_id
LEFT JOIN (SELECT tmdb_id, genre_id AS confirmed FROM {{film_genre_links}}) n
       ON n.tmdb_id = f.tmdb_id AND n.confirmed = genre_id
WHERE reason IS NOT NULL
