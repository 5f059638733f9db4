-- The five closest budgets, by comparing all films of a genre set.
WITH members AS (
    SELECT tmdb_id, release_year, budget, revenue, list(genre_id ORDER BY genre_id) AS genre_set
    FROM films
    JOIN film_genres USING (film_id)
    WHERE budget > 0 AND revenue > 0 AND release_year IS NOT NULL
    GROUP BY ALL
)
SELECT f.tmdb_id,
       (row_number() OVER (PARTITION BY f.tmdb_id ORDER BY abs(f.budget - c.budget), c.tmdb_id))::INT AS rank_no,
       c.tmdb_id AS comparable_id, abs(f.budget - c.budget) AS budget_gap, c.revenue / c.budget AS comparable_roi
FROM members f
JOIN members c ON c.genre_set = f.genre_set AND f.release_year - c.release_year BETWEEN 1 AND 5
QUALIFY rank_no <= 5
