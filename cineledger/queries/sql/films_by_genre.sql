-- Each stored film once per known genre.
SELECT films.*, name AS genre_name, (release_year // 10 * 10) || 's' AS decade,
       CASE WHEN budget > 0 THEN revenue / budget END AS roi
FROM films
JOIN film_genres USING (film_id)
JOIN genres USING (genre_id)
