-- Shares of the final revenue per week after release.
WITH weekly AS (
    SELECT ((u.fetch_date - f.release_date) // 7)::INT AS week_no, u.revenue / f.revenue AS share
    FROM {{valid_updates}} u
    JOIN {{latest_updates}} f ON f.id = u.id AND u.fetch_date >= f.release_date
    QUALIFY row_number() OVER (PARTITION BY u.id, week_no ORDER BY u.fetched_at DESC, u.update_id DESC) = 1
)
SELECT week_no, count(*) AS n_films, avg(share) AS mean_share, median(share) AS median_share
FROM weekly
GROUP BY week_no
