-- Correlations of revenue with rating.
WITH points AS (
    SELECT genre_name, unnest([decade, 'all']) AS decade, revenue, vote_average::DOUBLE AS rating
    FROM {{films_by_genre}}
    WHERE revenue > 0 AND vote_average IS NOT NULL AND release_year IS NOT NULL
), ranked AS (
    SELECT *, (rank() OVER by_revenue + count(*) OVER by_revenue) / 2 AS revenue_rank,
           (rank() OVER by_rating + count(*) OVER by_rating) / 2 AS rating_rank
    FROM points
    WINDOW by_revenue AS (PARTITION BY genre_name, decade ORDER BY revenue),
           by_rating AS (PARTITION BY genre_name, decade ORDER BY rating)
)
SELECT genre_name, decade, count(*) AS n_films,
       CASE WHEN count(DISTINCT revenue) > 1 AND count(DISTINCT rating) > 1 THEN corr(ln(revenue), rating) END
           AS pearson,
       CASE WHEN pearson IS NOT NULL THEN corr(revenue_rank, rating_rank) END AS spearman
FROM ranked
GROUP BY genre_name, decade
