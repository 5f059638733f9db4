-- The ten highest mean returns.
SELECT (row_number() OVER (ORDER BY round(favg(roi), 2) DESC, genre_name))::INT AS rank_no, genre_name AS genre,
       round(favg(roi), 2) AS avg_roi, count(*) AS n_films
FROM {{films_by_genre}}
WHERE budget > 0
GROUP BY genre_name
QUALIFY rank_no <= 10
