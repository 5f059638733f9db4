-- Derived figures of each clean film.
SELECT tmdb_id, revenue - budget AS profit,
       round_even(revenue::DOUBLE / budget::DOUBLE * 1000, 0) / 1000 AS roi,
       round_even(profit::DOUBLE / revenue::DOUBLE * 1000, 0) / 1000 AS profit_margin,
       CASE WHEN budget <= 10000000 THEN 'Low (<$10M)' WHEN budget <= 50000000 THEN 'Mid ($10-50M)'
            WHEN budget <= 150000000 THEN 'High ($50-150M)' ELSE 'Blockbuster (>=$150M)' END AS budget_tier,
       CASE WHEN roi <= 1 THEN 'Flop (<1x)' WHEN roi <= 2 THEN 'Profitable (1-2x)' ELSE 'Hit (>=2x)' END
           AS performance,
       (release_year // 10 * 10) || 's' AS decade
FROM {{clean_films}}
