-- The raw records as they come back from their JSON files.
SELECT src_file, row_number() OVER (PARTITION BY src_file ORDER BY r.src_pos) - 1 AS src_pos, id, r.title,
       r.release_date, n.budget, n.vote_average, len(genres)::INT AS n_genres, len(genre_ids)::INT AS n_genre_ids
FROM raw_films r
JOIN {{normalize_films}} n USING (src_file, src_pos)
