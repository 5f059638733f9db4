-- Ratings in each tenth by revenue.
SELECT decile, count(*) AS n_films, min(revenue) AS min_revenue, max(revenue) AS max_revenue,
       avg(vote_average) AS avg_rating, median(vote_average::DOUBLE) AS median_rating
FROM (
    SELECT *, (10 * (row_number() OVER (ORDER BY revenue, tmdb_id) - 1) // count(*) OVER () + 1)::INT AS decile
    FROM films
    WHERE revenue > 0 AND vote_average IS NOT NULL
)
GROUP BY decile
