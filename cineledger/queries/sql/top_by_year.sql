-- The ten highest revenues of each recent year.
SELECT release_year, (row_number() OVER (PARTITION BY release_year ORDER BY revenue DESC, tmdb_id))::INT AS rank_no,
       tmdb_id, title, release_date, budget, revenue, vote_average, vote_count
FROM films
WHERE release_year IN (2025, 2026)
QUALIFY rank_no <= 10
