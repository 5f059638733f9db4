-- Each clean film's known genres as two lists.
SELECT tmdb_id, string_agg(genre_id, ',' ORDER BY genre_id) AS genre_ids,
       string_agg(genre_name, ', ' ORDER BY genre_name) AS genres
FROM {{film_genre_fanout}}
GROUP BY tmdb_id
