-- Each genre from year to year.
WITH parts AS (
    SELECT *, revenue / count(*) OVER (PARTITION BY film_id) AS part FROM {{films_by_genre}}
), cells AS (
    SELECT name, year::INT AS year, count(film_id) AS n_films, coalesce(sum(revenue), 0)::BIGINT AS total_revenue,
           coalesce(sum(part), 0) AS amount
    FROM (SELECT name, unnest(range(2000, 2027)) AS year FROM genres)
    LEFT JOIN parts ON genre_name = name AND release_year = year
    GROUP BY ALL
)
SELECT c.name AS genre_name, c.year AS release_year, c.n_films, c.total_revenue,
       c.amount / nullif(round(sum(c.amount) OVER (PARTITION BY c.year)), 0) AS revenue_share,
       CASE WHEN earlier.total_revenue > 0 THEN c.total_revenue / earlier.total_revenue END AS revenue_ratio,
       (SELECT avg(vote_average) FROM parts p
        WHERE p.genre_name = c.name AND p.release_year BETWEEN greatest(c.year - 2, 2000) AND c.year) AS rating_3y,
       c.year = 2026 AS incomplete
FROM cells c
LEFT JOIN cells earlier ON earlier.name = c.name AND earlier.year = c.year - 1
