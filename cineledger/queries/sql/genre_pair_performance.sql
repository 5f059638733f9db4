-- Films that share two genres.
WITH members AS (
    SELECT *, count(*) OVER (PARTITION BY genre_name) AS genre_size
    FROM {{films_by_genre}}
    WHERE budget > 0 AND revenue > 0
)
SELECT a.genre_name AS genre_a, b.genre_name AS genre_b, count(*) AS n_films,
       count(*) * (SELECT count(DISTINCT film_id) FROM members) / (min(a.genre_size) * min(b.genre_size)) AS lift,
       median(a.roi) AS median_roi, avg(a.vote_average) AS avg_rating
FROM members a
JOIN members b ON b.film_id = a.film_id AND a.genre_name < b.genre_name
GROUP BY a.genre_name, b.genre_name
