-- The analysis view.
SELECT film_id, tmdb_id, imdb_id, title, release_date, release_year, budget, revenue, revenue - budget AS profit,
       CASE WHEN budget > 0 THEN revenue / budget END AS roi,
       runtime, vote_count, vote_average, popularity, original_language,
       (SELECT string_agg(name, ', ' ORDER BY name) FROM film_genres l JOIN genres USING (genre_id)
        WHERE l.film_id = films.film_id) AS genres
FROM films
