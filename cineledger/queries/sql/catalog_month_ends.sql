-- Each film's latest update before the end of each month, summed per release year.
WITH months AS (
    SELECT unnest(generate_series(date_trunc('month', min(fetch_date)), max(fetch_date), INTERVAL 1 MONTH))::DATE
               AS month_start
    FROM {{valid_updates}}
), states AS (
    SELECT *
    FROM months
    JOIN {{valid_updates}} ON fetch_date < month_start + INTERVAL 1 MONTH
    QUALIFY row_number() OVER (PARTITION BY month_start, id ORDER BY fetched_at DESC, update_id DESC) = 1
)
SELECT month_start, year(release_date)::INT AS release_year, count(*) AS n_films,
       count(*) FILTER (fetch_date >= month_start) AS n_refreshed,
       count(*) FILTER (revenue > budget) AS n_in_profit, sum(revenue)::BIGINT AS total_revenue
FROM states
GROUP BY ALL
