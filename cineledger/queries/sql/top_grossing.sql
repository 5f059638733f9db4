-- The five highest revenues.
SELECT (row_number() OVER (ORDER BY revenue DESC, tmdb_id))::INT AS rank_no, tmdb_id, title, release_year, revenue,
       vote_average
FROM films
QUALIFY rank_no <= 5
