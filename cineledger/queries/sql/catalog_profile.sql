-- The catalog in one row.
SELECT min(release_year) AS y_min, max(release_year) AS y_max, sum(budget)::BIGINT AS sum_budget,
       sum(revenue)::BIGINT AS sum_revenue, sum_revenue - sum_budget AS sum_profit,
       (round(sum(vote_average * 100)::DOUBLE / count(vote_average)) / 100)::DECIMAL(4, 2) AS avg_rating,
       round(sum(runtime)::DOUBLE / count(runtime))::BIGINT AS avg_runtime,
       count(DISTINCT original_language) AS n_languages
FROM films
