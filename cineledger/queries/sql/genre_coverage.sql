-- Films per genre.
SELECT (row_number() OVER (ORDER BY count(*) DESC, name))::INT AS rank_no, name, count(*) AS n_films,
       count(film_id) AS n_links
FROM genres
LEFT JOIN film_genres USING (genre_id)
GROUP BY name
