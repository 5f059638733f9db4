-- Each clean film once per known genre.
SELECT tmdb_id, genre_id, name AS genre_name, decade, budget, profit, roi, vote_average
FROM {{clean_films}}
JOIN {{film_metrics}} USING (tmdb_id)
JOIN {{film_genre_links}} USING (tmdb_id)
JOIN raw_genres ON id = genre_id
