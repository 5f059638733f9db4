-- Nulls and Kolmogorov-Smirnov distances between the clean films and the stored ones.
WITH sides AS (
    SELECT true AS in_batch, release_year, budget, revenue, runtime, vote_count,
           vote_average::VARCHAR::DECIMAL(30, 2) AS vote_average, popularity::VARCHAR::DECIMAL(30, 3) AS popularity
    FROM {{clean_films}}
    UNION ALL
    SELECT false, release_year, budget, revenue, runtime, vote_count, vote_average, popularity FROM films
), cells AS (
    SELECT in_batch, year_label,
           unnest(['budget', 'revenue', 'runtime', 'vote_count', 'vote_average', 'popularity']) AS measure,
           unnest([budget, revenue, runtime, vote_count, vote_average, popularity]) AS amount
    FROM sides, unnest([coalesce(release_year::VARCHAR, 'unknown'), 'all']) AS labels(year_label)
), shares AS (
    SELECT *, abs(count(amount) FILTER (in_batch) OVER so_far / nullif(count(amount) FILTER (in_batch) OVER whole, 0)
                  - count(amount) FILTER (NOT in_batch) OVER so_far
                    / nullif(count(amount) FILTER (NOT in_batch) OVER whole, 0)) AS gap
    FROM cells
    WINDOW whole AS (PARTITION BY year_label, measure), so_far AS (PARTITION BY year_label, measure ORDER BY amount)
)
SELECT year_label, measure,
       count(amount) FILTER (in_batch) AS n_batch, count(*) FILTER (in_batch AND amount IS NULL) AS nulls_batch,
       count(amount) FILTER (NOT in_batch) AS n_stored,
       count(*) FILTER (NOT in_batch AND amount IS NULL) AS nulls_stored,
       max(gap) AS distance
FROM shares
GROUP BY ALL
