-- The ten largest gains of each week.
WITH closings AS (
    SELECT id, date_trunc('week', fetch_date)::DATE AS week_start, revenue
    FROM {{valid_updates}}
    QUALIFY row_number() OVER (PARTITION BY id, week_start ORDER BY fetched_at DESC, update_id DESC) = 1
)
SELECT c.week_start,
       (row_number() OVER (PARTITION BY c.week_start ORDER BY c.revenue - earlier.revenue DESC, c.id))::INT
           AS rank_no,
       c.id AS tmdb_id, c.revenue, c.revenue - earlier.revenue AS gain
FROM closings c
JOIN closings earlier ON earlier.id = c.id AND earlier.week_start = c.week_start - 7
WHERE c.revenue > earlier.revenue
QUALIFY rank_no <= 10
