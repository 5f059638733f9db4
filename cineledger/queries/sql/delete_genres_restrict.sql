-- What becomes of each genre when the retired ones are deleted.
SELECT genre_id, name,
       CASE WHEN genre_id IN (SELECT id FROM raw_genres) THEN 'not_requested' WHEN n_links > 0 THEN 'refused'
            ELSE 'deleted' END AS outcome,
       n_links, n_links > 0 OR genre_id IN (SELECT id FROM raw_genres) AS still_stored
FROM (SELECT genre_id, name, count(film_id) AS n_links FROM genres LEFT JOIN film_genres USING (genre_id) GROUP BY ALL)
