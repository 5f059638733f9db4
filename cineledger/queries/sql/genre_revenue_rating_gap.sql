-- Mean revenue and rating percentiles within the release year.
WITH placed AS (
    SELECT film_id,
           (rank() OVER by_revenue - 1 + count(*) OVER by_revenue) / 2 / count(*) OVER whole AS revenue_pct,
           (rank() OVER by_rating - 1 + count(*) OVER by_rating) / 2 / count(*) OVER whole AS rating_pct
    FROM films
    WHERE revenue > 0 AND vote_average IS NOT NULL AND release_year IS NOT NULL
    WINDOW whole AS (PARTITION BY release_year), by_revenue AS (PARTITION BY release_year ORDER BY revenue),
           by_rating AS (PARTITION BY release_year ORDER BY vote_average)
), gaps AS (
    SELECT genre_name, decade, release_year // 10 AS decade_no, count(*) AS n_films,
           avg(revenue_pct) AS revenue_pct, avg(rating_pct) AS rating_pct, avg(revenue_pct - rating_pct) AS gap
    FROM {{films_by_genre}}
    JOIN placed USING (film_id)
    GROUP BY ALL
)
SELECT g.* EXCLUDE (decade_no), g.gap - earlier.gap AS gap_change
FROM gaps g
LEFT JOIN gaps earlier ON earlier.genre_name = g.genre_name AND earlier.decade_no = g.decade_no - 1
