-- Mean, trimmed and pooled returns.
WITH placed AS (
    SELECT *,
           row_number() OVER (PARTITION BY genre_name, decade ORDER BY roi)
               BETWEEN count(*) OVER whole // 20 + 1 AND count(*) OVER whole - count(*) OVER whole // 20 AS kept
    FROM {{films_by_genre}}
    WHERE budget > 0 AND revenue > 0 AND release_year IS NOT NULL
    WINDOW whole AS (PARTITION BY genre_name, decade)
)
SELECT genre_name, decade, count(*) AS n_films, avg(roi) AS mean_roi, avg(roi) FILTER (kept) AS trimmed_roi,
       min(roi) FILTER (kept) AS low_roi, max(roi) FILTER (kept) AS high_roi,
       sum(revenue) / sum(budget) AS pooled_roi
FROM placed
GROUP BY ALL
