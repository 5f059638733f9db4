-- The sizes of the three tables.
SELECT *, round(n_links / nullif(n_films, 0), 2) AS genres_per_film
FROM (SELECT (SELECT count(*) FROM films) AS n_films, (SELECT count(*) FROM genres) AS n_genres,
             (SELECT count(*) FROM film_genres) AS n_links)
