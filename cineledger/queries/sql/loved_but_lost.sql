-- The five best-rated losses.
SELECT (row_number() OVER (ORDER BY vote_average DESC, vote_count DESC, tmdb_id))::INT AS rank_no, tmdb_id, title,
       release_year, vote_average, budget, revenue, revenue - budget AS profit
FROM films
WHERE profit < 0 AND vote_average >= 7.5
QUALIFY rank_no <= 5
