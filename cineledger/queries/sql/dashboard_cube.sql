-- Figures for every combination of genre, decade and budget tier.
WITH facts AS (
    SELECT film_id, vote_average, revenue - budget AS profit, (release_year // 10 * 10) || 's' AS decade,
           round_even(revenue / budget * 1000, 0) > 2000 AS is_hit,
           CASE WHEN budget <= 10000000 THEN 'Low (<$10M)' WHEN budget <= 50000000 THEN 'Mid ($10-50M)'
                WHEN budget <= 150000000 THEN 'High ($50-150M)' ELSE 'Blockbuster (>=$150M)' END AS budget_tier
    FROM films
    WHERE budget > 0 AND revenue > 0 AND release_year <= 2025
), memberships AS (
    SELECT film_id, genre_name FROM {{films_by_genre}}
    UNION ALL
    SELECT film_id, NULL FROM films
)
SELECT genre_name, decade, budget_tier, count(*) AS n_films, count(*) FILTER (is_hit) AS n_hits,
       sum(profit)::BIGINT AS total_profit, avg(vote_average) AS avg_rating
FROM facts
JOIN memberships USING (film_id)
GROUP BY genre_name, CUBE (decade, budget_tier)
